"""Stream-based file I/O on shared storage, for use inside Spark tasks."""

import re
import uuid
from collections.abc import Iterable
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.folders import qualify_path

# Characters that could allow path traversal, hide a file from Spark, break Hadoop paths or mimic a part prefix.
_UNSAFE_NAME_PATTERN = re.compile(r"\A[._]|[\x00-\x1f%/\\:*?\[\]{}~]")
_PART_PREFIX_PATTERN = r"\A[0-9]+~"


def encode_file_name(name: str, part_number: int = 0) -> str:
    """Percent-encode unsafe characters in an untrusted file name. Ordinary names and suffixes are unchanged.

    A large text file may be split into parts; all but the first are prefixed with their part number.
    """
    escaped = _UNSAFE_NAME_PATTERN.sub(lambda match: f"%{ord(match.group()):02X}", name)
    return f"{part_number:06d}~{escaped}" if part_number else escaped


def source_file_name() -> Column:
    """Return the original file name for each row of a file scan, reversing ``encode_file_name``."""
    encoded_name = _unescape(F.col("_metadata.file_name"))
    return _unescape(F.regexp_replace(encoded_name, _PART_PREFIX_PATTERN, ""))


def list_files(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """List the ``name`` and ``uri`` of each file ending in ``suffix``, including empty files that Spark scans skip."""
    folder = qualify_path(spark, folder)
    file_system, path = _resolve_filesystem(folder)
    entries = file_system.get_file_info(fs.FileSelector(path))
    names = sorted(
        entry.base_name
        for entry in entries
        if entry.is_file and entry.base_name.endswith(suffix)
    )
    listing = {
        "name": [unquote(name) for name in names],
        "uri": [f"{folder}/{name}" for name in names],
    }
    return spark.createDataFrame(
        pa.table(listing, pa.schema({"name": pa.string(), "uri": pa.string()}))
    )


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_file(path)


def write_file(folder: str, name: str, chunks: Iterable[bytes]) -> int:
    """Stream chunks to a file and return the number of bytes written.

    Data goes to a temporary file that is renamed on completion, so task failures and duplicate attempts are safe.
    """
    file_system, path = _resolve_filesystem(folder)
    temp_path = f"{path}/.{uuid.uuid4().hex}.part"
    stream = file_system.open_output_stream(temp_path, compression=None)
    try:
        with stream:
            n_bytes = sum(stream.write(chunk) for chunk in chunks)
    except Exception:
        file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, f"{path}/{name}")
    return n_bytes


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Hadoop path to an Arrow file system and path, mapping the s3a scheme to s3."""
    scheme, path = uri.split(":", 1)
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + path.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, safe='/:@')}"
    )


def _unescape(text: Column) -> Column:
    decoded = F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    return F.coalesce(F.when(text.contains("%"), decoded), text)
