"""Exact deduplication against a persistent digest index, using only built-in Spark functions.

The index is a table bucketed and sorted by digest. Each batch is reduced to its distinct digests, filtered with a
sort-merge anti join against the index, and appended. The index is never shuffled or rewritten, and duplicates are
identified without shuffling any text.

Texts are compared after collapsing each run of ASCII whitespace to a single space. Null is treated as empty.
"""

import uuid
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake import folders
from firmlake.llm.corpus import document_key, filter_kept_documents, sanitize_text
from firmlake.llm.staging import materialize
from firmlake.operators.skew import balanced_join, get_shuffle_parallelism

# Matches any whitespace run except a single space, which is by far the most common and needs no replacement.
_IRREGULAR_SPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def text_digest(text: Column | str = "text") -> Column:
    """Return the 32-byte SHA-256 digest of the whitespace-normalised text."""
    return F.unhex(
        F.sha2(F.regexp_replace(sanitize_text(text), _IRREGULAR_SPACE, " "), 256)
    )


class DigestIndex:
    """Index of ingested texts, storing each ``digest`` with the ``keep_id`` of the document that introduced it.

    The index is stored in ``folder`` and persists across sessions. ``n_buckets`` is fixed when the folder is first
    used. Allow one bucket per ten million texts; the default is one per shuffle partition. Concurrent writers are
    not supported. Use the index as a context manager, which registers it in the session catalog until exit.
    """

    def __init__(self, spark: SparkSession, folder: str, n_buckets: int | None = None):
        self._spark = spark
        self._folder = folders.qualify_path(spark, folder)
        self._table = f"digest_index_{uuid.uuid4().hex}"
        bucket_count_path = f"{self._folder}/_buckets"
        if not folders.exists(spark, bucket_count_path):
            folders.write_text(
                spark,
                bucket_count_path,
                str(n_buckets or get_shuffle_parallelism(spark)),
            )
        self.n_buckets = int(folders.read_text(spark, bucket_count_path))
        if n_buckets not in (None, self.n_buckets):
            raise ValueError(
                f"The index in {folder} has {self.n_buckets} buckets, not {n_buckets}"
            )

    def __enter__(self) -> Self:
        location = self._folder.replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"CREATE TABLE {self._table} (digest BINARY, keep_id BIGINT) USING parquet"
            f" CLUSTERED BY (digest) SORTED BY (digest) INTO {self.n_buckets} BUCKETS LOCATION '{location}'"
        )
        return self

    def __exit__(self, *_) -> None:
        # The table is external, so dropping it removes the catalog entry but keeps the data files.
        self._spark.sql(f"DROP TABLE {self._table}")

    def entries(self) -> DataFrame:
        """Return one row per distinct text ingested so far."""
        return self._spark.table(self._table)

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return the rows whose ``digest`` is not in the index."""
        return digests.join(self.entries().hint("merge"), "digest", "anti")

    def ingest(self, docs: DataFrame) -> DataFrame:
        """Index a batch (``doc_id``, ``text``; other columns are ignored) and return each row's deduplication result.

        The result has the ``document`` key, ``doc_id``, ``keep_id``, ``group_size`` (rows in this batch with the same
        text), ``kept`` and ``digest``. The canonical document for a text has the smallest id, nulls last, in the
        earliest batch containing it. If that row is repeated, exactly one copy is kept. An empty batch yields no rows.

        Ingestion is idempotent: re-ingesting a batch adds nothing and returns the same result, so retries are safe.
        """
        # The row id distinguishes duplicate rows. It is stable because it is materialized before use.
        row_id = F.monotonically_increasing_id().alias("row")
        rows = materialize(
            docs.select(document_key(), text_digest().alias("digest"), row_id)
        )
        sort_key = F.struct("document", "row")
        first_id = F.col("first.document.doc_id")
        groups = materialize(
            rows.frame.groupBy("digest").agg(
                F.min(sort_key).alias("first"), F.count("*").alias("group_size")
            )
        )

        new_entries = self.unseen(groups.frame.select("digest", first_id))
        new_entries.repartition(self.n_buckets, "digest").write.insertInto(self._table)

        indexed_groups = materialize(
            groups.frame.join(self.entries().hint("merge"), "digest")
        )
        groups.discard()
        is_kept = (sort_key == F.col("first")) & first_id.eqNullSafe(F.col("keep_id"))
        return balanced_join(rows, indexed_groups.frame, "digest").select(
            "document",
            "document.doc_id",
            "keep_id",
            "group_size",
            is_kept.alias("kept"),
            "digest",
        )

    def new_documents(self, docs: DataFrame) -> DataFrame:
        """Ingest a batch and return the rows kept after deduplication, with all their columns."""
        return filter_kept_documents(docs, self.ingest(docs))
