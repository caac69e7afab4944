"""Standalone jobs that each run one refresh step on an extracts folder, listed in pipeline order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.functions.aggregates import any_match, count_non_null
from firmlake.functions.conversions import decimal_comma, exact_amount, lenient_int
from firmlake.operators.relational import (
    Field,
    apply_layout,
    join_summary,
    fill_defaults,
    add_flag,
    preview,
    project_output,
    require_non_empty,
)
from firmlake.plans.gold import (
    DEFAULT_RULES,
    GOLD_COLUMNS,
    PARTNER_SUMMARY_DEFAULTS,
    summarize_partners,
)
from firmlake.plans.serving import configured_database, read_published
from firmlake.plans.silver import to_silver
from firmlake.plans.warehouse import Warehouse
from firmlake.registry import COMPANIES, FOREIGN
from firmlake.sources.delimited import scan_delimited
from firmlake.sources.extracts import Extracts
from firmlake.sources.tables import Table

SUMMARY_TABLE = "partner_summary"


def scanned_company_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the extracted company files without loading them into a table."""
    return scan_delimited(
        spark,
        Extracts(spark, data_dir).landed_text_files(),
        COMPANIES.suffix,
        COMPANIES.width,
    )


def replaced_bronze_companies(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the bronze company table after overwriting the prior release with the current one."""
    return _store_both_releases(spark, data_dir, warehouse_dir).read()


def previous_bronze_companies(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the version of the bronze company table that the current release replaced."""
    table = _store_both_releases(spark, data_dir, warehouse_dir)
    return table.read(table.version() - 1)


def checked_partner_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate that the raw partner table is not empty and return its rows."""
    return require_non_empty(
        Extracts(spark, data_dir).table("raw_partners"), "raw_partners"
    )


def named_company_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company columns that the silver layer renames but keeps as strings."""
    layout = [field for field in COMPANIES.silver_layout if field.convert is None]
    return apply_layout(Extracts(spark, data_dir).table("raw_companies"), layout)


def converted_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's legal form and role codes as raw strings and parsed integers."""
    layout = (
        Field(0, "cnpj"),
        Field(2, "natureza_text"),
        Field(2, "natureza_juridica", lenient_int),
        Field(3, "qualificacao_text"),
        Field(3, "qualificacao_responsavel", lenient_int),
    )
    return apply_layout(Extracts(spark, data_dir).table("raw_companies"), layout)


def converted_capital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's capital as the raw string, silver's 32-bit float and an amount exact to the cent."""
    layout = (
        Field(0, "cnpj"),
        Field(4, "capital_text"),
        Field(4, "capital_social", decimal_comma),
        Field(4, "capital_exact", exact_amount),
    )
    return apply_layout(Extracts(spark, data_dir).table("raw_companies"), layout)


def silver_company_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five silver company rows, ordered by all columns."""
    companies = to_silver(COMPANIES, Extracts(spark, data_dir).table("raw_companies"))
    return preview(
        companies, 5, [F.col(name).asc_nulls_last() for name in companies.columns]
    )


def named_partner_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the partner rows with a non-null name for each CNPJ."""
    return (
        Extracts(spark, data_dir)
        .partners()
        .groupBy("cnpj")
        .agg(count_non_null("nome_socio").alias("qtde_socios"))
    )


def foreign_partner_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each CNPJ has a foreign partner."""
    has_foreign = any_match(F.col("tipo_socio") == FOREIGN).alias(
        "flag_socio_estrangeiro"
    )
    return Extracts(spark, data_dir).partners().groupBy("cnpj").agg(has_foreign)


def companies_with_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join companies to the partner summary, leaving nulls for companies without partners."""
    extracts = Extracts(spark, data_dir)
    summary = summarize_partners(extracts.partners()).drop("n_rows")
    return join_summary(
        extracts.companies().select("cnpj", "cod_porte"), summary, "cnpj"
    )


def companies_with_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the joined summary with a count of 0 and a false flag for companies without partners."""
    return fill_defaults(
        companies_with_summary(spark, data_dir), PARTNER_SUMMARY_DEFAULTS
    )


def companies_with_target_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the target flag alongside the size code and partner count it is derived from."""
    return add_flag(
        companies_with_defaults(spark, data_dir), "doc_alvo", DEFAULT_RULES.is_target()
    )


def published_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the gold output columns without writing the table."""
    return project_output(companies_with_target_flag(spark, data_dir), GOLD_COLUMNS)


def published_partner_summary(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the partner summary to the serving database for querying alongside gold, and read it back."""
    database = configured_database(spark)
    table = Warehouse.at(spark, warehouse_dir).table(f"gold/{SUMMARY_TABLE}")
    database.replace(
        SUMMARY_TABLE,
        table.replace(summarize_partners(Extracts(spark, data_dir).partners())).read(),
    )
    return read_published(database, SUMMARY_TABLE)


def _store_both_releases(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> Table:
    extracts = Extracts(spark, data_dir)
    table = Warehouse.at(spark, warehouse_dir).bronze(COMPANIES)
    return table.replace(extracts.table("prior_companies")).replace(
        extracts.table("raw_companies")
    )
