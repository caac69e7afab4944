"""Backfill end-of-day gold totals from a release and the change feeds.

Daily registry snapshots are never materialized. The latest change per company or partnership per day is converted to
count deltas, which are rolled up into deltas of each company's contribution to the totals and then summed cumulatively
by day. Cost scales with the size of the release plus the changes, regardless of the number of days. Each window
partition holds at most one row per day.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmlake.changes.feeds import CHANGE_ORDER, is_delete, get_latest_changes
from firmlake.functions.conversions import utc_day
from firmlake.operators.skew import balanced_join
from firmlake.plans.gold import DEFAULT_RULES, BusinessRules
from firmlake.registry import COMPANIES, PARTNERS
from firmlake.scratch import save
from firmlake.sources.tables import Table

# Baseline rows from the release have a null day, so they sort first.
_DAY_COLUMN = "gold_day"


def compute_daily_totals(
    companies: DataFrame,
    partners: DataFrame,
    company_changes: DataFrame,
    partner_changes: DataFrame,
    rules: BusinessRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the end-of-day gold totals for each UTC day on which a change took effect.

    ``n_companies`` is the gold row count, ``n_partners`` is the sum of partner counts, and ``n_foreign`` and
    ``n_targets`` count flagged rows. Changes follow merge semantics, so those with a null company key are ignored.
    """
    company_conditions = {"n_rows": F.lit(True), "n_sized": rules.has_target_size()}
    partner_conditions = {
        "n_named": F.isnotnull("nome_socio"),
        "n_abroad": F.col("tipo_socio") == rules.foreign_type,
    }
    company_deltas = _compute_count_deltas(
        companies, company_changes, COMPANIES.key, company_conditions
    )
    partner_deltas = _compute_count_deltas(
        partners.dropna(subset="cnpj"),
        partner_changes,
        PARTNERS.key,
        partner_conditions,
    )
    deltas = company_deltas.unionByName(partner_deltas, allowMissingColumns=True)
    running_counts = _compute_running_totals(
        deltas, ["cnpj"], [*company_conditions, *partner_conditions]
    )

    total_exprs = {
        "n_companies": F.col("n_rows"),
        "n_partners": F.col("n_rows") * F.col("n_named"),
        "n_foreign": F.when(F.col("n_abroad") > 0, F.col("n_rows")).otherwise(0),
        "n_targets": F.when(
            F.col("n_named") > rules.more_than, F.col("n_sized")
        ).otherwise(0),
    }
    total_deltas = _diff_from_previous_day(
        running_counts.withColumns(total_exprs), ["cnpj"], list(total_exprs)
    )
    return _compute_running_totals(total_deltas, [], list(total_exprs)).dropna(
        subset=_DAY_COLUMN
    )


def overwrite_date_range(
    table: Table,
    totals: DataFrame,
    first_day: date | None = None,
    last_day: date | None = None,
) -> Table:
    """Atomically overwrite a date range (default: all days) with its rows from ``totals``, preserving other days."""
    day = F.col(_DAY_COLUMN)
    in_range = day.between(first_day or day, last_day or day)
    new_rows = totals.where(in_range)
    return table.replace(
        new_rows.unionByName(table.read().where(~in_range))
        if table.exists()
        else new_rows
    )


def _compute_count_deltas(
    release: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    conditions: Mapping[str, Column],
) -> DataFrame:
    """Return each company's count of rows matching each condition, as a release baseline plus daily deltas."""
    match_flags = [
        F.when(~is_delete() & condition, 1).otherwise(0).alias(name)
        for name, condition in conditions.items()
    ]
    dated_changes = changes.dropna(subset="cnpj").withColumn(
        _DAY_COLUMN, utc_day(F.col("changed_at"))
    )
    latest = get_latest_changes(
        dated_changes.select(*key, _DAY_COLUMN, *CHANGE_ORDER, *match_flags),
        [*key, _DAY_COLUMN],
    )
    daily_counts = save(latest.select(*key, _DAY_COLUMN, *conditions))

    count_exprs = [
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    baseline = (
        balanced_join(release, daily_counts.select(*key), key, "semi", null_safe=True)
        .groupBy(*key)
        .agg(*count_exprs)
    )
    history = daily_counts.frame.unionByName(baseline, allowMissingColumns=True)
    deltas = (
        _diff_from_previous_day(history, key, list(conditions))
        .dropna(subset=_DAY_COLUMN)
        .select("cnpj", _DAY_COLUMN, *conditions)
    )
    return deltas.unionByName(
        release.groupBy("cnpj").agg(*count_exprs), allowMissingColumns=True
    )


def _diff_from_previous_day(
    df: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*key).orderBy(_DAY_COLUMN)
    return df.withColumns(
        {name: F.col(name) - F.lag(name, default=0).over(window) for name in columns}
    )


def _compute_running_totals(
    deltas: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    daily = deltas.groupBy(*key, _DAY_COLUMN).agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in columns)
    )
    return daily.withColumns(
        {
            name: F.sum(name).over(Window.partitionBy(*key).orderBy(_DAY_COLUMN))
            for name in columns
        }
    )
