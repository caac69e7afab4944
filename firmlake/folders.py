"""Helpers to list and move paths and to read and write small text files on any file system Spark can access."""

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path or URI."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that it resolves identically on every node."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder if it does not exist and return its qualified path."""
    file_system, hadoop_path = resolve_path(spark, path)
    if not file_system.mkdirs(hadoop_path):
        raise OSError(f"Cannot create the folder {path}")
    return qualify_path(spark, path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, excluding hidden ones that start with '.' or '_'."""
    return [
        entry.getPath().getName() for entry in _glob_status(spark, f"{folder}/[^._]*")
    ]


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    return len(_glob_status(spark, pattern)) > 0


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder. The target path must not already exist."""
    file_system, destination = resolve_path(spark, target)
    if file_system.exists(destination):
        raise FileExistsError(target)
    if not file_system.rename(resolve_path(spark, source)[1], destination):
        raise OSError(f"Cannot move {source} to {target}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    file_system, hadoop_path = resolve_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    file_system, hadoop_path = resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _glob_status(spark: SparkSession, pattern: str):
    file_system, hadoop_path = resolve_path(spark, pattern)
    return file_system.globStatus(hadoop_path) or []
