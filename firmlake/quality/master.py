"""Company master table with one cleaned row per repaired key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.functions.aggregates import nulls_last
from firmlake.functions.conversions import lenient_int
from firmlake.functions.identifiers import repair_key
from firmlake.functions.text import squeeze_spaces
from firmlake.operators.relational import apply_layout
from firmlake.plans.warehouse import Warehouse
from firmlake.registry import COMPANIES, SIZE_CODES
from firmlake.sources.tables import Table

_ATTRIBUTES = ("razao_social", "natureza_juridica", "capital_social", "cod_porte")


def clean_companies(companies: DataFrame) -> DataFrame:
    """Clean companies and deduplicate by repaired key, keeping the row with the fewest nulls.

    Ties are broken by the smallest values, compared column by column.
    """
    size_code_map = F.create_map(
        *(F.lit(item) for code in SIZE_CODES for item in (int(code), code))
    )
    cleaned = companies.withColumns(
        {
            "cnpj": repair_key(F.col("cnpj")),
            "razao_social": squeeze_spaces(F.col("razao_social")),
            "cod_porte": F.try_element_at(
                size_code_map, lenient_int(F.col("cod_porte"))
            ),
        }
    )
    n_nulls = sum(F.isnull(name).cast("int") for name in _ATTRIBUTES)
    grouped = cleaned.dropna(subset="cnpj").groupBy("cnpj")
    most_complete_row = F.min(F.struct(n_nulls, *nulls_last(*_ATTRIBUTES)))
    deduplicated = grouped.agg(
        most_complete_row.alias("best"), F.count("*").alias("n_source_rows")
    )
    return deduplicated.select(
        "cnpj", *(f"best.{name}" for name in _ATTRIBUTES), "n_source_rows"
    )


def store_company_master(warehouse: Warehouse, bronze: DataFrame) -> Table:
    """Overwrite the company master and write bronze rows with unrepairable keys, unchanged, to a reject table."""
    warehouse.table("silver/rejected_companies").replace(
        bronze.where(repair_key(F.col("_c0")).isNull())
    )
    master = clean_companies(apply_layout(bronze, COMPANIES.full_layout))
    return warehouse.table("silver/company_master").replace(master)
