"""Helpers for building inputs and comparing results."""

import io
import zipfile
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.cli import parse_arguments
from firmlake.definitions import build_standalone_query

_COMPANY_SCHEMA = {f"_c{position}": pa.string() for position in range(7)}
_PARTNER_SCHEMA = {f"_c{position}": pa.string() for position in range(11)}
_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_FEED_SCHEMA = {
    "change_id": pa.int64(),
    "change_kind": pa.string(),
    "changed_at": _TIMESTAMP_TYPE,
    "published_at": _TIMESTAMP_TYPE,
}

EXTRACT_SCHEMAS = {
    "raw_companies": _COMPANY_SCHEMA,
    "prior_companies": _COMPANY_SCHEMA,
    "raw_partners": _PARTNER_SCHEMA,
    "prior_partners": _PARTNER_SCHEMA,
    "company_changes": _FEED_SCHEMA | _COMPANY_SCHEMA,
    "partner_changes": _FEED_SCHEMA | _PARTNER_SCHEMA,
    "landed_archives": {"archive_name": pa.string(), "file_bytes": pa.binary()},
    "landed_lines": {
        "file_name": pa.string(),
        "line_no": pa.int64(),
        "line_text": pa.string(),
    },
    "registry_codes": {
        "code_list": pa.string(),
        "code": pa.string(),
        "description": pa.string(),
    },
}


def make_extract_table(name: str, rows) -> pa.Table:
    """Build an Arrow table with the named extract's schema, padding short rows with nulls."""
    schema = EXTRACT_SCHEMAS[name]
    return pa.Table.from_pylist(
        [dict(zip(schema, row, strict=False)) for row in rows], pa.schema(schema)
    )


def write_extracts(directory: Path, **tables) -> str:
    """Write each extract as Parquet and return the directory path. Omitted tables are written empty."""
    directory.mkdir(parents=True, exist_ok=True)
    for name in EXTRACT_SCHEMAS:
        pq.write_table(
            make_extract_table(name, tables.get(name, [])),
            directory / f"{name}.parquet",
        )
    return str(directory)


def at(minutes: float) -> datetime:
    """Return the UTC timestamp ``minutes`` after the start of the change feed."""
    return datetime(2025, 9, 15, tzinfo=UTC) + timedelta(minutes=minutes)


def make_change(change_id: int, change_kind: str, minutes: float, *fields) -> tuple:
    """Build a change feed row with ``published_at`` equal to ``changed_at``."""
    return (change_id, change_kind, at(minutes), at(minutes), *fields)


def zip_bytes(
    members: Mapping[str, bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def write_landing_files(directory: Path, files: Mapping[str, bytes]) -> str:
    """Write files to a directory and return its path."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (directory / name).write_bytes(content)
    return str(directory)


def row_multiset(data: DataFrame | pa.Table) -> Counter:
    """Count occurrences of each row as a tuple. Timestamps for the same instant compare equal across time zones."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return Counter(zip(*(column.to_pylist() for column in table.columns), strict=True))


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the extracts in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in EXTRACT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        return pa.table(connection.sql(statement))


def select(data_dir: str, query: str) -> list[tuple]:
    """Run a query against the typed tables from the SQL definitions and return its rows."""
    return list(
        row_multiset(run_sql(data_dir, build_standalone_query(query))).elements()
    )


def run_command(spark: SparkSession, *argv) -> None:
    """Run a CLI command using the test Spark session."""
    args = parse_arguments([str(arg) for arg in argv])
    args.run(spark, args)


def with_failing_evaluation(df: DataFrame) -> DataFrame:
    """Return a DataFrame with the same columns that raises an error when evaluated."""
    name, dtype = df.dtypes[0]
    return df.withColumn(
        name, F.when(F.rand() >= 0, F.raise_error("made-up failure")).cast(dtype)
    )


def max_partition_size(df: DataFrame) -> int:
    return max(
        Counter(
            row[0] for row in df.select(F.spark_partition_id(), "*").collect()
        ).values()
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of rows its Spark tasks read from files."""
    sc = spark.sparkContext._jsc.sc()
    first_stage_id = sc.dagScheduler().nextStageId()
    action()
    sc.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, sc.dagScheduler().nextStageId())
    return sum(
        sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
