"""Column-level profiling and data quality checks."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.functions.aggregates import sum_where
from firmlake.functions.conversions import lenient_int
from firmlake.functions.identifiers import has_valid_check_digits, registration_key
from firmlake.registry import CORPORATE, Dataset


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact null counts, distinct counts, lengths and the mode for each column of all-string tables.

    Each table is scanned once and values are aggregated before the shuffle, so constant columns are
    cheap to profile. Ties for the mode are broken by the smallest value.
    """
    unpivoted = reduce(
        DataFrame.unionByName,
        (_unpivot_columns(name, df) for name, df in tables.items()),
    )
    value_counts = unpivoted.groupBy("dataset", "column_name", "value").agg(
        F.sum("n").alias("n")
    )
    value, frequency = F.col("value"), F.col("n")
    return value_counts.groupBy("dataset", "column_name").agg(
        F.sum(frequency).alias("n_rows"),
        sum_where(value.isNull(), frequency).alias("n_null"),
        F.count(value).alias("n_distinct"),
        F.min(F.length(value)).alias("min_length"),
        F.max(F.length(value)).alias("max_length"),
        F.min(F.when(value.isNotNull(), F.struct(-frequency, value)))["value"].alias(
            "top_value"
        ),
        F.max(F.when(value.isNotNull(), frequency).otherwise(0)).alias("top_count"),
    )


def find_conversion_losses(bronze_tables: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Count values that become null during silver type conversion, grouped by silver column and raw value."""
    losses = []
    for dataset, df in bronze_tables.items():
        converted_fields = [field for field in dataset.silver_layout if field.convert]
        failed_values = df.select(
            *(
                F.when(f.value().isNull(), F.col(f.source)).alias(f.name)
                for f in converted_fields
            )
        )
        losses.append(
            failed_values.unpivot([], None, "column_name", "raw_value").dropna()
        )
    return (
        reduce(DataFrame.unionByName, losses)
        .groupBy("column_name", "raw_value")
        .agg(F.count("*").alias("n_rows"))
    )


def find_unknown_codes(
    companies: DataFrame, partners: DataFrame, codes: DataFrame
) -> DataFrame:
    """Count occurrences of each legal form, role and country code missing from its lookup table."""
    company_codes = _unpivot_codes(
        companies,
        natureza_juridica=("natureza", F.col("natureza_juridica")),
        qualificacao_responsavel=("qualificacao", F.col("qualificacao_responsavel")),
    )
    partner_codes = _unpivot_codes(
        partners,
        codigo_qualificacao_socio=(
            "qualificacao",
            lenient_int(F.col("codigo_qualificacao_socio")),
        ),
        pais=("pais", F.col("pais")),
    )
    grouped_codes = company_codes.unionByName(partner_codes).groupBy(
        "column_name", "code_list", "code"
    )
    unknown_codes = grouped_codes.agg(F.count("*").alias("n_rows")).join(
        codes, ["code_list", "code"], "anti"
    )
    return unknown_codes.select("column_name", "code", "n_rows")


def check_corporate_documents(companies: DataFrame, partners: DataFrame) -> DataFrame:
    """Validate each distinct corporate partner document number.

    The status is the first match among 'malformed', 'bad_check_digits', 'unknown_company' and 'ok'.
    """
    document = F.col("documento_socio")
    corporate_partners = partners.where(F.col("tipo_socio") == CORPORATE)
    documents = corporate_partners.groupBy(document).agg(F.count("*").alias("n_rows"))
    # Malformed documents use their raw value as the join key; a null key would send them all to one task.
    documents = documents.withColumn(
        "cnpj", F.coalesce(registration_key(document), document)
    )
    company_keys = (
        companies.select("cnpj").distinct().withColumn("is_known", F.lit(True))
    )
    status = (
        F.when(registration_key(document).isNull(), "malformed")
        .when(~has_valid_check_digits(document), "bad_check_digits")
        .when(F.col("is_known").isNull(), "unknown_company")
        .otherwise("ok")
    )
    return documents.join(company_keys, "cnpj", "left").select(
        document, "n_rows", status.alias("status")
    )


def _unpivot_columns(dataset_name: str, df: DataFrame) -> DataFrame:
    """Unpivot to one row per cell (``n=1``), plus a placeholder per column (``n=0``) so empty tables are profiled."""
    unpivoted = df.unpivot([], None, "column_name", "value").withColumn("n", F.lit(1))
    column_name = F.explode(F.lit(df.columns)).alias("column_name")
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        column_name, F.lit(0).alias("n")
    )
    return unpivoted.unionByName(placeholders, allowMissingColumns=True).withColumn(
        "dataset", F.lit(dataset_name)
    )


def _unpivot_codes(df: DataFrame, **columns: tuple[str, Column]) -> DataFrame:
    code_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(code_list).alias("code_list"),
            code.alias("code"),
        )
        for name, (code_list, code) in columns.items()
    ]
    return df.select(F.inline(F.array(*code_structs))).dropna(subset="code")
