"""Diff two releases. Releases are unioned and aggregated rather than joined, to avoid skew from hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.functions.aggregates import any_match
from firmlake.operators.skew import balanced_join
from firmlake.plans.gold import DEFAULT_RULES, BusinessRules
from firmlake.registry import PARTNERSHIP_KEY
from firmlake.scratch import save

COMPARED_FIELDS = (
    "razao_social",
    "natureza_juridica",
    "qualificacao_responsavel",
    "capital_social",
    "cod_porte",
)

# Maps each gold column to its name in the version diff.
_INDICATORS = {
    "qtde_socios": "qtde_socios",
    "flag_socio_estrangeiro": "foreign",
    "doc_alvo": "doc_alvo",
}


def union_releases(
    prior: DataFrame, current: DataFrame, columns: Sequence[Column | str]
) -> DataFrame:
    """Union the given columns of two releases, adding an ``is_current`` flag to identify the source release."""
    prior_rows = prior.select(*columns).withColumn("is_current", F.lit(False))
    return prior_rows.unionByName(
        current.select(*columns).withColumn("is_current", F.lit(True))
    )


def diff_companies(
    prior: DataFrame, current: DataFrame, fields: Sequence[str] = COMPARED_FIELDS
) -> DataFrame:
    """Return company keys that were 'added', 'removed' or 'changed', with the names of the changed fields.

    A field has changed if its set of distinct values for the key differs, so duplicate rows have no effect. Whole rows
    are compared first, and only the few keys that differ are unpivoted for a field-level comparison.
    """
    combined = _union_non_null_keys(prior, current, ["cnpj", *fields])
    differing_keys = save(
        _flag_release_presence(combined, ["cnpj", *fields])
        .where(_is_in_one_release())
        .select("cnpj")
        .distinct()
    )
    candidates = balanced_join(combined, differing_keys, "cnpj", "semi")
    unpivoted = candidates.select(
        "cnpj", "is_current", F.posexplode(F.array(*fields)).alias("field", "value")
    )
    changed_names = [
        F.when(F.bool_or(_is_in_one_release() & (F.col("field") == position)), name)
        for position, name in enumerate(fields)
    ]
    by_key = _flag_release_presence(unpivoted, ["cnpj", "field", "value"]).groupBy(
        "cnpj"
    )
    by_key = by_key.agg(
        _classify_change("added", "removed", "changed"),
        F.concat_ws(",", *changed_names).alias("changed_fields"),
    )
    changed_fields = F.when(F.col("change") == "changed", F.col("changed_fields"))
    return by_key.dropna(subset="change").withColumn("changed_fields", changed_fields)


def diff_partners(prior: DataFrame, current: DataFrame) -> DataFrame:
    """Return partnerships that were added ('joined'), removed ('left') or whose role set changed ('role_changed')."""
    role_key = [*PARTNERSHIP_KEY, "codigo_qualificacao_socio"]
    roles = _flag_release_presence(
        _union_non_null_keys(prior, current, role_key), role_key
    )
    return (
        roles.groupBy(*PARTNERSHIP_KEY)
        .agg(_classify_change("joined", "left", "role_changed"))
        .dropna(subset="change")
    )


def diff_gold(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return keys whose indicators differ between two gold versions, with nulls for a version missing the key.

    Rows with the same key are aggregated into one, which is a target if any of them is.
    """
    version_filters = {"old": ~F.col("is_current"), "new": F.col("is_current")}
    agg_exprs = [
        F.max(F.when(in_version, F.col(indicator))).alias(f"{version}_{name}")
        for indicator, name in _INDICATORS.items()
        for version, in_version in version_filters.items()
    ]
    by_key = (
        _union_non_null_keys(old, new, ["cnpj", *_INDICATORS])
        .groupBy("cnpj")
        .agg(*agg_exprs)
    )
    names = _INDICATORS.values()
    before, after = (
        F.struct(*(F.col(f"{version}_{name}").alias(name) for name in names))
        for version in version_filters
    )
    return by_key.where(before != after)


def explain_target_changes(
    prior_companies: DataFrame,
    prior_partners: DataFrame,
    companies: DataFrame,
    partners: DataFrame,
    rules: BusinessRules = DEFAULT_RULES,
) -> DataFrame:
    """Return company keys that 'gained' or 'lost' the target flag, with the reason.

    ``reason`` is 'registered' or 'removed' if the company is in only one release. Otherwise it names the
    rule condition whose result changed: 'size', 'partners' or 'size_and_partners'.
    """
    has_target_size = F.coalesce(rules.has_target_size(), F.lit(False)).alias(
        "fits_size"
    )
    size_flags = _union_non_null_keys(
        prior_companies, companies, ["cnpj", has_target_size]
    )
    partner_names = _union_non_null_keys(
        prior_partners, partners, ["cnpj", "nome_socio"]
    )
    rule_exprs = [
        F.struct(
            F.bool_or(F.when(in_release, F.col("fits_size"))).alias("fits_size"),
            (F.count(F.when(in_release, F.col("nome_socio"))) > rules.more_than).alias(
                "fits_count"
            ),
        ).alias(release)
        for release, in_release in {
            "old": ~F.col("is_current"),
            "new": F.col("is_current"),
        }.items()
    ]
    by_key = (
        size_flags.unionByName(partner_names, allowMissingColumns=True)
        .groupBy("cnpj")
        .agg(*rule_exprs)
    )

    old, new = F.col("old"), F.col("new")
    was_target, is_target = (
        F.coalesce(flags["fits_size"] & flags["fits_count"], F.lit(False))
        for flags in (old, new)
    )
    reason = (
        F.when(old["fits_size"].isNull(), "registered")
        .when(new["fits_size"].isNull(), "removed")
        .when(old["fits_size"] == new["fits_size"], "partners")
        .when(old["fits_count"] == new["fits_count"], "size")
        .otherwise("size_and_partners")
    )
    change = F.when(is_target, "gained").otherwise("lost")
    return by_key.where(was_target != is_target).select(
        "cnpj", change.alias("change"), reason.alias("reason")
    )


def label_partnership_churn(
    prior: DataFrame, current: DataFrame, **attributes: Column
) -> DataFrame:
    """Return one row per prior partnership with a non-null name, labeled ``has_left`` if absent from ``current``.

    Each attribute is computed from the prior release only, as the minimum over the partnership's rows.
    """
    prior_rows = prior.select(
        *PARTNERSHIP_KEY, *(expr.alias(name) for name, expr in attributes.items())
    )
    current_rows = current.select(*PARTNERSHIP_KEY, F.lit(True).alias("is_current"))
    combined = prior_rows.unionByName(current_rows, allowMissingColumns=True).dropna(
        subset=["cnpj", "nome_socio"]
    )
    partnerships = combined.groupBy(*PARTNERSHIP_KEY).agg(
        F.bool_or(F.isnull("is_current")).alias("in_prior"),
        (~any_match(F.col("is_current"))).alias("has_left"),
        *(F.min(name).alias(name) for name in attributes),
    )
    return partnerships.where("in_prior").drop("in_prior")


def _union_non_null_keys(
    prior: DataFrame, current: DataFrame, columns: Sequence[Column | str]
) -> DataFrame:
    return union_releases(prior, current, columns).dropna(subset="cnpj")


def _flag_release_presence(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per distinct combination of ``columns``, with flags for the releases that contain it."""
    in_prior = F.bool_or(~F.col("is_current"))
    in_current = F.bool_or("is_current")
    return df.groupBy(*columns).agg(
        in_prior.alias("in_prior"), in_current.alias("in_current")
    )


def _is_in_one_release() -> Column:
    return F.col("in_prior") != F.col("in_current")


def _classify_change(
    added_label: str, removed_label: str, changed_label: str
) -> Column:
    """Aggregate ``_flag_release_presence`` output into a change label per group, or null if unchanged."""
    return (
        F.when(~F.bool_or("in_prior"), added_label)
        .when(~F.bool_or("in_current"), removed_label)
        .when(F.bool_or(_is_in_one_release()), changed_label)
        .alias("change")
    )
