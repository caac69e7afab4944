"""Gold layer: each company's partner count, foreign-partner flag and target flag."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.functions.aggregates import any_match, count_non_null
from firmlake.operators.relational import (
    join_summary,
    fill_defaults,
    add_flag,
    preview,
    project_output,
)
from firmlake.operators.skew import balanced_join
from firmlake.registry import FOREIGN, SMALL
from firmlake.scratch import save

GOLD_COLUMNS = ("cnpj", "qtde_socios", "flag_socio_estrangeiro", "doc_alvo")
PARTNER_SUMMARY_DEFAULTS = {"qtde_socios": 0, "flag_socio_estrangeiro": False}


@dataclass(frozen=True)
class BusinessRules:
    """Rules for the gold indicators. By default, a target is a small company with more than one named partner."""

    foreign_type: int = FOREIGN
    size_code: str = SMALL
    more_than: int = 1

    def has_target_size(self) -> Column:
        """Check whether a company row has the target size. Codes are compared as strings, so '3' differs from '03'."""
        return F.col("cod_porte") == self.size_code

    def is_target(self, count_column: str = "qtde_socios") -> Column:
        """Check whether a company row is a target, using the partner count in ``count_column``."""
        return self.has_target_size() & (F.col(count_column) > self.more_than)


DEFAULT_RULES = BusinessRules()


def summarize_partners(
    partners: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Count rows and named partners per key (including null), and flag any foreign partner, named or not."""
    return partners.groupBy("cnpj").agg(
        F.count("*").alias("n_rows"),
        count_non_null("nome_socio").alias("qtde_socios"),
        any_match(F.col("tipo_socio") == rules.foreign_type).alias(
            "flag_socio_estrangeiro"
        ),
    )


def add_indicators(
    companies: DataFrame, partners: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Add the three indicators to every company row.

    Partners are aggregated before the join, so a company with millions of partners shuffles only one row per
    task, and duplicate company rows are preserved without inflating the counts.
    """
    joined = join_summary(
        companies, summarize_partners(partners, rules).drop("n_rows"), "cnpj"
    )
    return add_flag(
        fill_defaults(joined, PARTNER_SUMMARY_DEFAULTS), "doc_alvo", rules.is_target()
    )


def build_gold(
    companies: DataFrame, partners: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Build gold with one row per company row, including duplicates and null keys. Only ``cnpj`` can be null."""
    return project_output(add_indicators(companies, partners, rules), GOLD_COLUMNS)


def build_initial_gold(
    companies: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Build the gold table with default partner indicators, before any partner data is available."""
    df = companies.withColumns(
        {name: F.lit(default) for name, default in PARTNER_SUMMARY_DEFAULTS.items()}
    )
    df = df.withColumn("qtde_socios", F.col("qtde_socios").cast("bigint"))
    return project_output(add_flag(df, "doc_alvo", rules.is_target()), GOLD_COLUMNS)


def indicators_by_key(
    companies: DataFrame, partners: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Return the indicators and maximum capital per non-null company key. A key is a target if any of its rows is."""
    by_key = companies.where(F.col("cnpj").isNotNull()).groupBy("cnpj")
    by_key = by_key.agg(
        any_match(rules.has_target_size()).alias("has_target_size"),
        F.max("capital_social").alias("capital_social"),
    )
    joined = fill_defaults(
        by_key.join(summarize_partners(partners, rules), "cnpj", "left"),
        PARTNER_SUMMARY_DEFAULTS,
    )
    is_target = F.col("has_target_size") & (F.col("qtde_socios") > rules.more_than)
    return add_flag(joined, "doc_alvo", is_target).select(
        *GOLD_COLUMNS, "capital_social"
    )


def preview_gold(gold: DataFrame, n: int = 10) -> DataFrame:
    """Return a deterministic preview of the first ``n`` gold rows, ordered by key with nulls last."""
    return preview(gold, n, [F.col("cnpj").asc_nulls_last(), "doc_alvo"])


def build_gold_preview(
    companies: DataFrame,
    partners: DataFrame,
    n: int = 10,
    rules: BusinessRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the same rows as ``preview_gold`` without building the full gold table or shuffling either input.

    Within a key, only rows of the target size can be targets. Sorting by key and target-size flag therefore
    selects the same company rows, and only their partners need to be aggregated.
    """
    order = [
        F.col("cnpj").asc_nulls_last(),
        F.coalesce(rules.has_target_size(), F.lit(False)),
    ]
    top_companies = save(preview(companies.select("cnpj", "cod_porte"), n, order))
    return preview_gold(
        build_gold(
            top_companies.frame,
            balanced_join(partners, top_companies, "cnpj", "semi"),
            rules,
        ),
        n,
    )
