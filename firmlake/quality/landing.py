"""Pre-ingestion data quality checks for files in the landing zone."""

import hashlib
import io
import operator
import zipfile
from collections.abc import Iterator
from functools import partial, reduce
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from firmlake.operators.skew import with_group_aggregates
from firmlake.plans.warehouse import Warehouse
from firmlake.registry import COMPANIES, DATASETS, PARTNERS
from firmlake.scratch import save
from firmlake.sources.archives import CHUNK_BYTES, inflate
from firmlake.sources.delimited import EXTRACTED_DIALECT, Dialect, is_blank, split_lines
from firmlake.sources.files import list_files, open_file
from firmlake.sources.tables import Table

_MEMBER_COUNT_COLUMNS = {
    COMPANIES.suffix: "company_members",
    PARTNERS.suffix: "partner_members",
}
_CONTENT_COLUMNS = (*_MEMBER_COUNT_COLUMNS.values(), "other_members", "unpacked_bytes")
_AUDIT_SCHEMA = pa.schema(
    {
        "archive_name": "string",
        "n_bytes": "int64",
        "digest": "binary",
        **dict.fromkeys(_CONTENT_COLUMNS, "int64"),
    }
)


def audit_archives(files: DataFrame) -> DataFrame:
    """Validate each file as a ZIP archive, summarize its contents and detect duplicates.

    Each input row needs an ``archive_name`` and either ``file_bytes`` or a ``uri`` to read from.
    Member counts and uncompressed size are null unless the file is ``readable``. ``copy_of`` is the
    smallest name among byte-identical files, or null for that file itself. Only digests are shuffled.
    """
    file_stats = save(
        files.mapInArrow(_inspect_files, from_arrow_schema(_AUDIT_SCHEMA))
    )
    return with_group_aggregates(
        file_stats, ["digest"], original=F.min("archive_name")
    ).select(
        "archive_name",
        "n_bytes",
        F.col("unpacked_bytes").isNotNull().alias("readable"),
        *_CONTENT_COLUMNS,
        F.nullif(F.col("original"), F.col("archive_name")).alias("copy_of"),
    )


def audit_folder(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Audit every file in a landing directory, regardless of name or size."""
    return audit_archives(
        list_files(spark, landing_dir, suffix="").withColumnRenamed(
            "name", "archive_name"
        )
    )


def classify_line_error(
    line: Column, n_fields: int, dialect: Dialect = EXTRACTED_DIALECT
) -> Column:
    """Return the first error that applies to a line, or null if it is valid.

    The order of precedence is 'bad_quoting', 'too_few_fields', 'too_many_fields', 'bad_key'.
    """

    def has_fields(first_pattern: str, quantifier: str) -> Column:
        return line.rlike(
            rf"\A{first_pattern}(?:{dialect.separator_pattern}{dialect.field_pattern}){{{quantifier}}}+\z"
        )

    # Nearly all lines are valid, so check that case first with a single regex match.
    return (
        F.when(has_fields('(?:"[0-9]{8}"|[0-9]{8})', f"{n_fields - 1}"), F.lit(None))
        .when(~has_fields(dialect.field_pattern, "0,"), "bad_quoting")
        .when(~has_fields(dialect.field_pattern, f"{n_fields - 1},"), "too_few_fields")
        .when(has_fields(dialect.field_pattern, f"{n_fields},"), "too_many_fields")
        .otherwise("bad_key")
    )


def ingest_with_quarantine(
    warehouse: Warehouse, lines: DataFrame, dialect: Dialect = EXTRACTED_DIALECT
) -> Table:
    """Load valid lines into bronze, quarantine the rest and return the quarantine table.

    ``lines`` must have ``file_name``, ``line_no`` and ``line_text`` columns. Every non-blank line of a company
    or partner file is written to exactly one of the two destinations.
    """
    line = F.col("line_text")
    dataset_filters = {
        dataset: F.col("file_name").endswith(dataset.suffix) for dataset in DATASETS
    }
    reason = F.coalesce(
        *(
            F.when(condition, classify_line_error(line, dataset.width, dialect))
            for dataset, condition in dataset_filters.items()
        )
    )
    data_lines = lines.where(
        reduce(operator.or_, dataset_filters.values()) & ~is_blank(line)
    )
    classified_lines = save(
        data_lines.select("file_name", "line_no", line, reason.alias("reason"))
    )
    for dataset, condition in dataset_filters.items():
        valid_lines = classified_lines.frame.where(
            condition & F.isnull("reason")
        ).select(line)
        warehouse.bronze(dataset).replace(
            split_lines(valid_lines, dataset.width, dialect)
        )
    quarantine = warehouse.table("bronze/quarantine").replace(
        classified_lines.frame.dropna(subset="reason")
    )
    classified_lines.discard()
    return quarantine


def _inspect_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            [_inspect_file(file) for file in batch.to_pylist()], _AUDIT_SCHEMA
        )


def _inspect_file(file: dict) -> dict:
    with (
        open_file(file["uri"]) if "uri" in file else io.BytesIO(file["file_bytes"])
    ) as stream:
        hasher = hashlib.sha256()
        for chunk in iter(partial(stream.read, CHUNK_BYTES), b""):
            hasher.update(chunk)
        metadata = {
            "archive_name": file["archive_name"],
            "n_bytes": stream.tell(),
            "digest": hasher.digest(),
        }
        return metadata | _summarize_archive(stream)


def _summarize_archive(stream: BinaryIO) -> dict[str, int]:
    """Return an archive's member counts and uncompressed size, or an empty dict if decompression fails."""
    stats = dict.fromkeys(_CONTENT_COLUMNS, 0)
    try:
        with zipfile.ZipFile(stream) as archive:
            for entry in archive.infolist():
                count_columns = (
                    name
                    for suffix, name in _MEMBER_COUNT_COLUMNS.items()
                    if entry.filename.endswith(suffix)
                )
                stats[next(count_columns, "other_members")] += 1
                stats["unpacked_bytes"] += sum(map(len, inflate(archive, entry)))
    except MemoryError:
        raise
    except Exception:
        return {}
    return stats
