"""Corpus table readers and the document conventions shared by all operators."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake import folders
from firmlake.functions.aggregates import nulls_last
from firmlake.llm.staging import materialize
from firmlake.operators.skew import balanced_join

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SMALL_TABLE_BYTES = 64 << 20


@dataclass(frozen=True)
class Corpus:
    """A folder of tables, each stored as ``NAME.parquet``."""

    spark: SparkSession
    folder: str

    def documents(self) -> DataFrame:
        """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
        return read_texts(self.spark, f"{self.folder}/documents.parquet")

    def labels(self) -> DataFrame:
        """Read the labels for a subset of documents: ``doc_id``, ``quality`` (0 or 1) and ``toxic`` (0 or 1)."""
        return self.spark.read.parquet(f"{self.folder}/labels.parquet")

    def embeddings(self) -> DataFrame:
        """Read the embeddings table: ``vec_id`` and ``embedding`` (an array of floats)."""
        return self.spark.read.parquet(f"{self.folder}/embeddings.parquet")


def read_texts(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table.

    Text processing is expensive, so a small table with few files is repartitioned across all cores.
    """
    df = spark.read.parquet(path)
    n_cores = spark.sparkContext.defaultParallelism
    if (
        len(df.inputFiles()) < n_cores
        and folders.get_size_bytes(spark, path) <= _SMALL_TABLE_BYTES
    ):
        return df.repartition(n_cores)
    return df


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the given columns to a pseudo-random number in [0, 1), so that task retries produce the same value."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def document_key() -> Column:
    """Build a composite document key from ``doc_id`` and a hash of ``text``.

    Unlike the id alone, the key is never null and distinguishes different texts that share an id. Keys sort by id,
    nulls last, and this order determines which duplicate is kept.
    """
    return F.struct(*nulls_last("doc_id"), F.xxhash64("text").alias("text_hash")).alias(
        "document"
    )


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all its columns, for each kept document key.

    ``decisions`` holds the ``document`` key and ``kept`` flag of every row. Documents are joined only against keys
    with at least one row to drop, and text is aggregated only for duplicate rows of a kept key.
    """
    key_stats = decisions.groupBy("document").agg(
        F.bool_or("kept").alias("stays"), F.count("*").alias("n_rows")
    )
    affected_keys = materialize(
        key_stats.where(~F.col("stays") | (F.col("n_rows") > 1)),
        n_repeated=F.count_if("stays"),
    )
    joined = balanced_join(
        docs.select(document_key(), F.struct("*").alias("row")),
        affected_keys,
        "document",
        "left",
    )
    kept_docs = joined.where(F.isnull("stays"))
    if affected_keys.metrics["n_repeated"]:
        kept_docs = kept_docs.union(joined.where("stays").dropDuplicates(["document"]))
    return kept_docs.select("row.*")
