"""Reconstruct point-in-time company state from the change feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.changes.feeds import CHANGE_ORDER, is_delete, get_latest_changes
from firmlake.operators.ordering import OrderedGroups
from firmlake.registry import INSERT


def build_history(company_changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of company name, capital and size from changes with string-typed fields.

    Each period is valid from its opening change (inclusive) to the next change that alters the state or
    deletes the company (exclusive). ``valid_to`` is null for open periods.
    """
    fields = {
        "razao_social": "razao_social",
        "capital_text": "capital_social",
        "cod_porte": "cod_porte",
    }
    tracked_cols = [
        F.when(~is_delete(), F.col(source)).alias(name)
        for name, source in fields.items()
    ]
    state = F.struct(is_delete().alias("deleted"), *tracked_cols).alias("state")
    states = company_changes.dropna(subset="cnpj").select(
        "cnpj", "changed_at", "change_id", state
    )
    periods = (
        OrderedGroups.of(
            get_latest_changes(states, ["cnpj", "changed_at"]), ["cnpj"], ["changed_at"]
        )
        .with_previous("state_before", F.col("state"))
        .where(~F.col("state").eqNullSafe(F.col("state_before")))
        .with_next("valid_to", F.col("changed_at"))
        .rows()
    )
    return periods.where(~F.col("state.deleted")).select(
        "cnpj",
        F.col("changed_at").alias("valid_from"),
        "valid_to",
        *(f"state.{name}" for name in fields),
    )


def join_size_as_of(
    partner_changes: DataFrame, company_changes: DataFrame, companies: DataFrame
) -> DataFrame:
    """Join each distinct partner change to its company's size code as of the change time.

    ``source`` is 'change' if the code comes from the latest company change at or before that time, or 'deleted'
    if that change was a delete. Otherwise it falls back to 'release', then 'unknown'. All three inputs are unioned
    into one sorted timeline per key, avoiding a many-to-many join of partner and company changes on hot keys.
    """
    baseline = companies.groupBy("cnpj").agg(
        _build_size_struct(F.min("cod_porte"), F.lit("release"))
    )
    baseline = _filter_to_changed_keys(partner_changes, baseline)
    size_changes = company_changes.dropna(subset="cnpj").select(
        "cnpj",
        "changed_at",
        "change_id",
        _build_size_struct(
            F.when(~is_delete(), F.col("cod_porte")),
            F.when(is_delete(), "deleted").otherwise("change"),
        ),
    )
    size_events = get_latest_changes(size_changes, ["cnpj", "changed_at"]).unionByName(
        baseline, allowMissingColumns=True
    )
    partner_events = partner_changes.select(
        "change_id", "cnpj", "changed_at"
    ).distinct()
    events = size_events.unionByName(
        partner_events, allowMissingColumns=True
    ).withColumn("is_asked", F.isnull("size"))

    # Release rows have a null timestamp and sort first. On ties, company changes sort before partner changes.
    timeline = OrderedGroups.of(
        events, ["cnpj"], ["changed_at", "is_asked", "change_id"]
    )
    enriched = (
        timeline.with_previous("size_then", F.col("size")).rows().where("is_asked")
    )
    source = F.coalesce("size_then.source", F.lit("unknown")).alias("source")
    return enriched.select(
        "change_id", "cnpj", "changed_at", "size_then.cod_porte", source
    )


def find_conflicts(company_changes: DataFrame, companies: DataFrame) -> DataFrame:
    """Return distinct changes that conflict with the release and earlier changes, suggesting gaps in the feed.

    ``conflict`` is 'already_registered' for an insert, and 'already_deleted' or 'never_registered' for an
    update or delete. Merges still apply conflicting changes.
    """
    columns = ("change_id", "cnpj", "changed_at", "change_kind")
    changes = company_changes.select(*columns, (~is_delete()).alias("exists"))
    baseline = _filter_to_changed_keys(
        changes, companies.select("cnpj").distinct()
    ).withColumn("exists", F.lit(True))
    events = (
        changes.unionByName(baseline, allowMissingColumns=True)
        .dropna(subset="cnpj")
        .distinct()
    )

    # Release rows have a null timestamp and sort first.
    timeline = (
        OrderedGroups.of(events, ["cnpj"], CHANGE_ORDER)
        .with_previous("existed", F.col("exists"))
        .rows()
    )
    kind = F.col("change_kind")
    existed = F.col("existed")
    conflict = (
        F.when((kind == INSERT) & existed, "already_registered")
        .when((kind != INSERT) & ~existed, "already_deleted")
        .when((kind != INSERT) & existed.isNull(), "never_registered")
    )
    return timeline.select(*columns, conflict.alias("conflict")).dropna(
        subset="conflict"
    )


def _filter_to_changed_keys(changes: DataFrame, df: DataFrame) -> DataFrame:
    """Filter ``df`` (one row per key) to the keys in ``changes``, usually a small fraction of the registry."""
    return df.join(changes.select("cnpj").distinct(), "cnpj")


def _build_size_struct(size_code: Column, source: Column) -> Column:
    return F.struct(size_code.alias("cod_porte"), source.alias("source")).alias("size")
