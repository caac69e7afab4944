"""Populate a landing folder by downloading files or restoring them from tables of previously landed data."""

from collections.abc import Iterator, Sequence
from functools import partial
from urllib.parse import unquote, urlsplit
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.folders import make_folder
from firmlake.sources.files import encode_file_name, write_file

LINES_PER_PART = 200_000

_DOWNLOAD_CHUNK_BYTES = 1 << 20
_WRITE_RESULT_SCHEMA = "n_bytes bigint"


def download_files(
    spark: SparkSession, urls: Sequence[str], folder: str, timeout_seconds: float = 300
) -> None:
    """Stream each URL to the folder, one task per URL. The run fails if a download exhausts its task retries."""
    folder = make_folder(spark, folder)
    urls = list(urls)

    def download(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for url in (urls[index] for index in batch["id"].to_pylist()):
                name = encode_file_name(unquote(urlsplit(url).path.rsplit("/", 1)[-1]))
                yield pa.record_batch(
                    {
                        "n_bytes": [
                            write_file(folder, name, _fetch(url, timeout_seconds))
                        ]
                    }
                )

    if urls:
        _execute_writes(
            spark.range(len(urls), numPartitions=len(urls)).mapInArrow(
                download, _WRITE_RESULT_SCHEMA
            )
        )


def restore_binary_files(files: DataFrame, folder: str) -> str:
    """Write each (``archive_name``, ``file_bytes``) row to a file in the folder and return the folder path."""
    folder = make_folder(files.sparkSession, folder)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [
                write_file(
                    folder, encode_file_name(name.as_py()), [content.as_buffer()]
                )
                for name, content in zip(
                    batch["archive_name"], batch["file_bytes"], strict=True
                )
            ]
            yield pa.record_batch({"n_bytes": pa.array(sizes, pa.int64())})

    _execute_writes(
        files.select("archive_name", "file_bytes").mapInArrow(
            write_batches, _WRITE_RESULT_SCHEMA
        )
    )
    return folder


def restore_text_files(
    lines: DataFrame, folder: str, lines_per_part: int = LINES_PER_PART
) -> str:
    """Write (``file_name``, ``line_no``, ``line_text``) rows to UTF-8 files in the folder and return the folder path.

    Large files are split into parts with the same suffix, so that no task holds an entire large file in memory.
    """
    folder = make_folder(lines.sparkSession, folder)

    def write_part(part: pa.Table) -> pa.Table:
        name = encode_file_name(part["file_name"][0].as_py(), part["piece"][0].as_py())
        text = "\n".join(part.sort_by("line_no")["line_text"].to_numpy()) + "\n"
        return pa.table({"n_bytes": [write_file(folder, name, [text.encode()])]})

    part_number = F.floor((F.col("line_no") - 1) / lines_per_part).alias("piece")
    parts = lines.select("file_name", part_number, "line_no", "line_text").groupBy(
        "file_name", "piece"
    )
    _execute_writes(parts.applyInArrow(write_part, _WRITE_RESULT_SCHEMA))
    return folder


def _fetch(url: str, timeout_seconds: float) -> Iterator[bytes]:
    with urlopen(
        Request(url, headers={"User-Agent": "firmlake"}), timeout=timeout_seconds
    ) as response:
        bytes_received = 0
        for chunk in iter(partial(response.read, _DOWNLOAD_CHUNK_BYTES), b""):
            bytes_received += len(chunk)
            yield chunk
        if bytes_received != int(
            response.headers.get("Content-Length", bytes_received)
        ):
            raise OSError(
                f"The download of {url} broke off after {bytes_received} bytes"
            )


def _execute_writes(writes: DataFrame) -> None:
    writes.write.format("noop").mode("append").save()
