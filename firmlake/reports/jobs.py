"""Job entry points that run the reports and exports on a directory of extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.plans.gold import add_indicators, indicators_by_key
from firmlake.plans.warehouse import Warehouse
from firmlake.reports.capital import (
    estimate_quantiles,
    find_capital_outliers,
    rank_by_capital,
    summarize_capital,
)
from firmlake.reports.companies import (
    add_code_descriptions,
    find_succession_candidates,
    add_responsible_partners,
)
from firmlake.reports.exports import export_targets, paginate_partners
from firmlake.reports.partners import (
    count_foreign_by_country,
    count_monthly_entries,
    list_portfolios,
    measure_representatives,
    measure_retention,
    tabulate_partner_mix,
)
from firmlake.reports.sketches import (
    estimate_distinct,
    find_frequent_partners,
    sketch_entry_years,
)
from firmlake.reports.targets import (
    cube_indicators,
    compute_target_dates,
    draw_audit_sample,
    sweep_thresholds,
)
from firmlake.sources.extracts import Extracts


def indicator_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate indicators by size code and legal form, with subtotals for each dimension and a grand total."""
    extracts = Extracts(spark, data_dir)
    return cube_indicators(add_indicators(extracts.companies(), extracts.partners()))


def target_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the targets the rule would select for each combination of size code and partner threshold."""
    extracts = Extracts(spark, data_dir)
    return sweep_thresholds(add_indicators(extracts.companies(), extracts.partners()))


def target_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date each target first had two of its current partners, and its latest partner entry date."""
    extracts = Extracts(spark, data_dir)
    return compute_target_dates(extracts.companies(), extracts.partners())


def gold_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic 1% sample of companies for manual audit, stratified by flag combination."""
    extracts = Extracts(spark, data_dir)
    return draw_audit_sample(
        indicators_by_key(extracts.companies(), extracts.partners())
    )


def capital_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact total, median, 99th percentile and top 1% total of capital per size code."""
    return summarize_capital(Extracts(spark, data_dir).companies())


def approx_capital_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate six percentiles of capital for each legal form, without sorting."""
    return estimate_quantiles(Extracts(spark, data_dir).companies())


def top_capital_per_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten companies by capital per legal form, with their partner counts."""
    extracts = Extracts(spark, data_dir)
    return rank_by_capital(extracts.companies(), extracts.partners())


def capital_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return companies with capital at least 100 times above or below the median for their size and legal form."""
    return find_capital_outliers(Extracts(spark, data_dir).companies())


def enriched_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich companies with legal form and responsible role descriptions from the lookup tables."""
    extracts = Extracts(spark, data_dir)
    return add_code_descriptions(extracts.companies(), extracts.codes())


def responsible_partner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each company's contact: the earliest-joining partner in its declared responsible role."""
    extracts = Extracts(spark, data_dir)
    return add_responsible_partners(extracts.companies(), extracts.partners())


def succession_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return companies likely to change ownership because all their partners are in the oldest age bands."""
    extracts = Extracts(spark, data_dir)
    partners = extracts.partners()
    return find_succession_candidates(
        indicators_by_key(extracts.companies(), partners), partners
    )


def foreign_partners_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count foreign partners and their associated companies and target companies per country."""
    extracts = Extracts(spark, data_dir)
    partners = extracts.partners()
    return count_foreign_by_country(
        indicators_by_key(extracts.companies(), partners), partners, extracts.codes()
    )


def partner_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company count, target count and total capital for each partner in multiple companies."""
    extracts = Extracts(spark, data_dir)
    partners = extracts.partners()
    return list_portfolios(indicators_by_key(extracts.companies(), partners), partners)


def monthly_partner_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count partner entries by type and month, with running and rolling 12-month totals."""
    return count_monthly_entries(Extracts(spark, data_dir).partners())


def partner_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the partner retention rate since the prior release for each entry-year cohort."""
    extracts = Extracts(spark, data_dir)
    return measure_retention(extracts.prior_partners(), extracts.partners())


def partner_mix_by_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count corporate, individual, foreign and other partners per legal form."""
    extracts = Extracts(spark, data_dir)
    return tabulate_partner_mix(extracts.companies(), extracts.partners())


def representative_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct foreign partners, companies and countries per legal representative."""
    return measure_representatives(Extracts(spark, data_dir).partners())


def approx_distinct_partners(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write HyperLogLog sketches per entry year and use them to estimate distinct partner and company counts."""
    sketch_table = Warehouse.at(spark, warehouse_dir).table("gold/entry_year_sketches")
    return estimate_distinct(
        sketch_table.replace(
            sketch_entry_years(Extracts(spark, data_dir).partners())
        ).read()
    )


def frequent_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return partners that appear in at least 1 in 500 partner rows, typically nominees and holding companies."""
    return find_frequent_partners(Extracts(spark, data_dir).partners())


def target_company_export(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export target companies with their names and capital as delimited files, and read them back."""
    extracts = Extracts(spark, data_dir)
    output_table = Warehouse.at(spark, warehouse_dir).table("exports/targets")
    return export_targets(
        extracts.companies(), extracts.partners(), output_table
    ).read()


def company_partner_documents(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export each company as JSON documents of up to 500 nested partners, and return a summary row per document."""
    extracts = Extracts(spark, data_dir)
    pages = paginate_partners(extracts.companies(), extracts.partners())
    documents = (
        Warehouse.at(spark, warehouse_dir)
        .table("exports/company_documents")
        .replace(pages, "json")
        .read()
    )
    partner_names = F.col("partners.nome_socio")
    return documents.select(
        "cnpj",
        "page",
        F.size("partners").alias("n_partners"),
        F.try_element_at(partner_names, F.lit(1)).alias("first_partner"),
        F.try_element_at(partner_names, F.lit(-1)).alias("last_partner"),
    )
