"""Data quality checks for company keys and the impact of duplicate and unmatched keys on the gold layer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.functions.aggregates import any_match, sum_where
from firmlake.functions.identifiers import repair_key
from firmlake.operators.relational import fill_defaults, add_flag
from firmlake.operators.skew import balanced_join
from firmlake.plans.gold import (
    DEFAULT_RULES,
    PARTNER_SUMMARY_DEFAULTS,
    BusinessRules,
    summarize_partners,
)
from firmlake.registry import PARTNERSHIP_KEY
from firmlake.scratch import save


def reconcile_layers(companies: DataFrame, partners: DataFrame) -> DataFrame:
    """Return a single row reconciling company and partner row counts with the gold layer.

    Each partner row is classified as null-key, orphan, nameless or counted, in that order of precedence.
    ``gold_partner_total`` exceeds ``counted_rows`` when company keys are duplicated.
    """
    company_counts = companies.groupBy("cnpj").agg(F.count("*").alias("n_companies"))
    counts_by_key = company_counts.join(
        summarize_partners(partners), "cnpj", "full"
    ).fillna(0)
    n_companies = F.col("n_companies")
    n_rows = F.col("n_rows")
    n_named = F.col("qtde_socios")
    always_true = F.lit(True)
    is_null_key = F.col("cnpj").isNull()
    is_matched = n_companies > 0
    return counts_by_key.agg(
        sum_where(always_true, n_companies).alias("company_rows"),
        sum_where(always_true, n_rows).alias("partner_rows"),
        sum_where(is_null_key, n_rows).alias("null_key_rows"),
        sum_where(~is_null_key & ~is_matched, n_rows).alias("orphan_rows"),
        sum_where(is_matched, n_rows - n_named).alias("nameless_rows"),
        sum_where(is_matched, n_named).alias("counted_rows"),
        sum_where(always_true, n_companies).alias("gold_rows"),
        sum_where(always_true, n_companies * n_named).alias("gold_partner_total"),
        sum_where(n_named == 0, n_companies).alias("gold_zero_rows"),
    )


def find_duplicate_keys(raw_companies: DataFrame) -> DataFrame:
    """Return duplicate company keys. ``n_versions`` is 1 for exact duplicates and greater for conflicting rows.

    Pass the fields as strings so that different representations of the same number count as separate versions.
    """
    versions = (
        raw_companies.dropna(subset="cnpj")
        .groupBy(*raw_companies.columns)
        .agg(F.count("*").alias("n_rows"))
    )
    size_code = F.struct("cod_porte")
    key_stats = versions.groupBy("cnpj").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("n_versions"),
        (F.min(size_code) != F.max(size_code)).alias("size_conflict"),
    )
    return key_stats.where(F.col("n_rows") > 1)


def find_orphan_keys(companies: DataFrame, partners: DataFrame) -> DataFrame:
    """Return partner keys with no matching company, flagging those that match after repairing both sides."""
    company_keys = companies.select("cnpj").dropna().distinct()
    partner_keys = (
        partners.dropna(subset="cnpj").groupBy("cnpj").agg(F.count("*").alias("n_rows"))
    )
    orphans = partner_keys.join(company_keys, "cnpj", "anti").withColumn(
        "repaired_key", repair_key(F.col("cnpj"))
    )
    repaired_keys = company_keys.select(
        repair_key(F.col("cnpj")).alias("company_key")
    ).distinct()
    # Unrepairable keys fall back to their original value, which matches nothing, to avoid skew on a null join key.
    joined = orphans.join(
        repaired_keys,
        F.coalesce("repaired_key", "cnpj") == F.col("company_key"),
        "left",
    )
    return joined.select(
        "cnpj",
        "n_rows",
        "repaired_key",
        F.col("company_key").isNotNull().alias("repair_matches"),
    )


def measure_key_repair_impact(
    companies: DataFrame, partners: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Return company keys whose indicators would change after key repair, with the before and after values."""
    repaired_key = repair_key(F.col("cnpj")).alias("repaired_key")
    summary = save(summarize_partners(partners, rules)).frame
    repaired_summary = summary.groupBy(repaired_key).agg(
        F.sum("qtde_socios").alias("repaired_qtde_socios"),
        F.bool_or("flag_socio_estrangeiro").alias("repaired_foreign"),
    )
    company_keys = companies.groupBy("cnpj").agg(
        any_match(rules.has_target_size()).alias("has_target_size")
    )
    company_keys = fill_defaults(
        company_keys.join(summary, "cnpj", "left"), PARTNER_SUMMARY_DEFAULTS
    )
    comparison = company_keys.select("*", repaired_key).join(
        repaired_summary, "repaired_key"
    )

    count = F.col("qtde_socios")
    repaired_count = F.col("repaired_qtde_socios")
    has_changed = (count != repaired_count) | (
        F.col("flag_socio_estrangeiro") != F.col("repaired_foreign")
    )
    return comparison.where(has_changed).select(
        "cnpj",
        "repaired_key",
        count,
        "flag_socio_estrangeiro",
        (F.col("has_target_size") & (count > rules.more_than)).alias("doc_alvo"),
        repaired_count,
        "repaired_foreign",
        (F.col("has_target_size") & (repaired_count > rules.more_than)).alias(
            "repaired_doc_alvo"
        ),
    )


def recount_distinct_partners(
    companies: DataFrame, partners: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Return company rows with duplicate partners, with the target flag before and after deduplication."""
    named_partners = partners.dropna(subset=["cnpj", "nome_socio"])
    partnerships = named_partners.groupBy(*PARTNERSHIP_KEY).agg(
        F.count("*").alias("n_rows")
    )
    partner_counts = partnerships.groupBy("cnpj").agg(
        F.sum("n_rows").alias("qtde_socios"), F.count("*").alias("distinct_socios")
    )
    overcounted_keys = partner_counts.where(
        F.col("qtde_socios") != F.col("distinct_socios")
    )
    joined = balanced_join(
        companies.select("cnpj", "cod_porte"), overcounted_keys, "cnpj"
    )
    joined = add_flag(joined, "doc_alvo", rules.is_target())
    return add_flag(
        joined, "doc_alvo_distinct", rules.is_target("distinct_socios")
    ).drop("cod_porte")
