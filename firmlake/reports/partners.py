"""Partner reports by country, entry month, legal form, representative and portfolio."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmlake.changes.releases import label_partnership_churn
from firmlake.functions.aggregates import sum_amounts
from firmlake.operators.skew import balanced_join
from firmlake.registry import CORPORATE, FOREIGN, PARTNER_KEY, PARTNERSHIP_KEY, PERSON

_PARTNER_TYPE_BY_COUNT_COLUMN = {
    "n_corporate": CORPORATE,
    "n_person": PERSON,
    "n_foreign": FOREIGN,
}


def count_foreign_by_country(
    key_indicators: DataFrame, partners: DataFrame, codes: DataFrame
) -> DataFrame:
    """Count foreign partner rows and their associated companies and target companies per country."""
    foreign_counts = (
        partners.where(F.col("tipo_socio") == FOREIGN)
        .groupBy("pais", "cnpj")
        .agg(F.count("*").alias("n_rows"))
    )
    joined = foreign_counts.join(
        key_indicators.select("cnpj", "doc_alvo"), "cnpj", "left"
    )
    totals = joined.groupBy("pais").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("doc_alvo").alias("n_companies"),
        F.count_if("doc_alvo").alias("n_targets"),
    )
    countries = (
        codes.where(F.col("code_list") == "pais")
        .select("code", "description")
        .toDF("pais", "country_name")
    )
    return totals.join(countries, "pais", "left").select(
        "pais", "country_name", "n_rows", "n_companies", "n_targets"
    )


def list_portfolios(
    key_indicators: DataFrame, partners: DataFrame, min_companies: int = 2
) -> DataFrame:
    """Return the company count, target count and total capital per named partner.

    Only partners in at least ``min_companies`` registered companies are included.
    """
    named_partners = partners.dropna(subset=["cnpj", "nome_socio"]).select(
        *PARTNERSHIP_KEY
    )
    holdings = balanced_join(
        named_partners,
        key_indicators.select("cnpj", "doc_alvo", "capital_social"),
        "cnpj",
    ).distinct()
    portfolios = holdings.groupBy(*PARTNER_KEY).agg(
        F.count("*").alias("n_companies"),
        F.count_if("doc_alvo").alias("n_targets"),
        sum_amounts(F.col("capital_social")).alias("total_capital"),
    )
    return portfolios.where(F.col("n_companies") >= min_companies)


def count_monthly_entries(partners: DataFrame) -> DataFrame:
    """Count partner entries by type and month, with running and rolling 12-month totals. Empty months are omitted."""
    month = F.trunc("entered_on", "month").alias("entry_month")
    grouped = partners.dropna(subset="entered_on").groupBy("tipo_socio", month)
    # Aggregation leaves one row per type and month, so window partitions stay small regardless of partner count.
    month_window = Window.partitionBy("tipo_socio").orderBy(
        F.year("entry_month") * 12 + F.month("entry_month")
    )
    return grouped.agg(F.count("*").alias("n_entries")).withColumns(
        {
            "running_entries": F.sum("n_entries").over(month_window),
            "last_12_months": F.sum("n_entries").over(
                month_window.rangeBetween(-11, Window.currentRow)
            ),
        }
    )


def measure_retention(
    prior_partners: DataFrame, current_partners: DataFrame
) -> DataFrame:
    """Compute counts and retention rates of the prior release's named partnerships by entry year (null if unknown)."""
    cohorts = label_partnership_churn(
        prior_partners, current_partners, entry_year=F.year("entered_on")
    ).groupBy("entry_year")
    counts = cohorts.agg(
        F.count("*").alias("n_partnerships"),
        F.count_if(~F.col("has_left")).alias("n_stayed"),
    )
    return counts.withColumn("retention", F.col("n_stayed") / F.col("n_partnerships"))


def tabulate_partner_mix(companies: DataFrame, partners: DataFrame) -> DataFrame:
    """Count distinct company keys and their partner rows by type for each legal form.

    A key with multiple legal forms is counted under each one.
    """
    type_counts = {
        name: F.count_if(F.col("tipo_socio") == code)
        for name, code in _PARTNER_TYPE_BY_COUNT_COLUMN.items()
    }
    count_exprs = {**type_counts, "n_other": F.count("*") - sum(type_counts.values())}
    partner_counts = partners.groupBy("cnpj").agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    company_forms = (
        companies.dropna(subset="cnpj").select("cnpj", "natureza_juridica").distinct()
    )
    totals = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_exprs]
    return (
        company_forms.join(partner_counts, "cnpj", "left")
        .groupBy("natureza_juridica")
        .agg(F.count("*").alias("n_companies"), *totals)
    )


def measure_representatives(partners: DataFrame) -> DataFrame:
    """Count distinct foreign partners, companies and countries per legal representative."""
    represented_partners = partners.where(F.col("tipo_socio") == FOREIGN).dropna(
        subset="representative_name"
    )
    return represented_partners.groupBy(
        "representative_name", "representative_document"
    ).agg(
        F.count_distinct("nome_socio").alias("n_partners"),
        F.count_distinct("cnpj").alias("n_companies"),
        F.count_distinct("pais").alias("n_countries"),
    )
