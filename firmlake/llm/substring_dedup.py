"""Substring deduplication: remove passages that already occur in an earlier document.

The compacted de Bruijn graph generates candidate spans, a few per repeated passage instead of one per word. Each
candidate's words are then read and hashed, and the span is removed only if its digest matches a span in an earlier
document. Collisions between the graph's short window hashes therefore never cause a removal.
"""

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from firmlake.llm.arrays import apply_text_udf
from firmlake.llm.corpus import sanitize_text
from firmlake.llm.de_bruijn import DOCUMENT_KEY_COLUMNS, find_repeated_path_visits
from firmlake.llm.staging import materialize
from firmlake.operators.skew import balanced_join

_BYTES_PER_WORD = 5
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "n_words": pa.int32()}))
_REMOVAL_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed": _SPANS_TYPE,
    }
)


def remove_repeated_spans(
    docs: DataFrame, window: int = 13, n_passes: int = 2
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``text`` (the remaining words, joined by single spaces), ``n_words``,
    ``n_removed`` and the ``removed`` spans, each with a ``start`` (zero-based word offset) and ``n_words``.

    Words are split on ASCII whitespace; null text has none. Windows are matched against the input, before any removal.
    Repeats within a document or between rows with the same id are kept. Rows with a null id are excluded from
    matching. Other columns are ignored. A higher ``n_passes`` uses less disk at the cost of more reads.
    """
    texts, n_bytes = _with_variants(docs)
    texts_with_id = texts.where(F.col("doc_id").isNotNull())
    candidates = find_repeated_path_visits(
        texts_with_id, window, n_bytes // _BYTES_PER_WORD, n_passes
    )
    repeated_spans = materialize(
        _collect_spans_by_document(
            verify_repeated_spans(texts_with_id, candidates.frame)
        )
    )
    candidates.discard()

    removal_result = apply_text_udf(
        _remove_spans_batch,
        "text",
        from_arrow_type(_REMOVAL_RESULT_TYPE).simpleString(),
        "spans",
    )
    texts_with_spans = balanced_join(
        texts, repeated_spans, DOCUMENT_KEY_COLUMNS, "left"
    )
    return texts_with_spans.select("doc_id", removal_result.alias("cut")).select(
        "doc_id", "cut.*"
    )


def verify_repeated_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Return the spans whose words match a span in a document with a smaller id."""
    texts_with_spans = balanced_join(
        texts, _collect_spans_by_document(spans), DOCUMENT_KEY_COLUMNS
    )
    digests = apply_text_udf(_hash_spans, "text", "array<binary>", "spans")
    exploded = texts_with_spans.withColumn("digest", digests).select(
        *DOCUMENT_KEY_COLUMNS, F.inline(F.arrays_zip("spans", "digest"))
    )
    hashed_spans = materialize(
        exploded.select(*DOCUMENT_KEY_COLUMNS, "spans.*", "digest")
    )
    first_ids = materialize(
        hashed_spans.frame.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    )
    return balanced_join(hashed_spans, first_ids, "digest").where(
        F.col("first_id") < F.col("doc_id")
    )


def _with_variants(docs: DataFrame) -> tuple[DataFrame, int]:
    """Return the texts with a ``variant`` column, and their total size in bytes.

    ``variant`` distinguishes texts with a duplicate or null id, and is 0 otherwise.
    """
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    counts = texts.groupBy("doc_id").count()
    duplicate_ids = materialize(counts.where(F.col("count") > 1))
    variant = F.when(
        F.col("count").isNotNull() | F.col("doc_id").isNull(), F.hash("text")
    ).otherwise(0)
    keyed_texts = balanced_join(texts, duplicate_ids, "doc_id", "left").select(
        "doc_id", variant.alias("variant"), "text"
    )
    return keyed_texts, docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def _collect_spans_by_document(spans: DataFrame) -> DataFrame:
    """Collect each document's distinct ``spans`` into a sorted array, whose size is bounded by its word count."""
    return spans.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        F.sort_array(F.collect_set(F.struct("start", "n_words"))).alias("spans")
    )


def _iter_words_and_spans(
    texts: pa.Array, spans: pa.Array
) -> Iterator[tuple[list[bytes], list[tuple[int, int]]]]:
    """Yield each text's words as bytes, along with its spans as (start, end) pairs."""
    starts, lengths = (field.to_numpy() for field in spans.flatten().flatten())
    bounds = zip(starts.tolist(), (starts + lengths).tolist(), strict=True)
    for text, n_spans in zip(
        texts.cast(pa.binary()),
        spans.value_lengths().fill_null(0).to_pylist(),
        strict=True,
    ):
        yield text.as_py().split(), [next(bounds) for _ in range(n_spans)]


def _hash_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    digests = [
        [
            hashlib.blake2b(b" ".join(words[start:end]), digest_size=16).digest()
            for start, end in bounds
        ]
        for words, bounds in _iter_words_and_spans(texts, spans)
    ]
    return pa.array(digests, pa.list_(pa.binary()))


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(
        [
            _remove_spans_from_words(words, bounds)
            for words, bounds in _iter_words_and_spans(texts, spans)
        ],
        _REMOVAL_RESULT_TYPE,
    )


def _remove_spans_from_words(
    words: list[bytes], bounds: list[tuple[int, int]]
) -> tuple:
    """Remove sorted, possibly overlapping spans from a list of words."""
    kept_words, removed_spans, cursor = [], [], 0
    for start, end in bounds:
        if removed_spans and start <= cursor:
            start = removed_spans.pop()[0]
        kept_words += words[cursor:start]
        cursor = max(cursor, end)
        removed_spans.append((start, cursor - start))
    kept_words += words[cursor:]
    return (
        b" ".join(kept_words),
        len(words),
        len(words) - len(kept_words),
        removed_spans,
    )
