"""Find the repeated subgraph of a corpus's de Bruijn graph and compact it into paths.

Each window of k words is an edge from the node of its first k - 1 words to the node of its last k - 1. A document
is a walk that visits one edge at each coordinate: ``doc_id``, ``variant`` and the ``start`` of the window.
The source of an edge is the smallest coordinate that visits it.

A node is non-branching if the visits entering through one edge are exactly those leaving through one other edge.
Each edge therefore stores two checksums, over the entry and exit positions of its later visits, and joining one to
the other finds the non-branching nodes. A path of such nodes is contiguous in its source document, so its two
endpoints can be paired there in a single step, regardless of its length.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmlake.llm import arrays
from firmlake.llm.staging import materialize
from firmlake.operators.skew import balanced_join, get_shuffle_parallelism
from firmlake.scratch import MaterializedFrame

DOCUMENT_KEY_COLUMNS = ["doc_id", "variant"]

_BUCKET_EDGES = 500_000
_CHUNK_BYTES = 4 << 20
_FAN_OUT = 8_192

# Visit roles: a later visit, or the earliest known visit to an edge found in one document (private) or several (shared).
_LATER, _PRIVATE, _SHARED = range(3)
_FIELDS = {
    "edge": "long",
    "doc_id": "long",
    "variant": "int",
    "start": "int",
    "role": "byte",
    "entering": "long",
    "leaving": "long",
}
_VISIT_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in _FIELDS.items())
_PACKED_SCHEMA = ", ".join(
    ["bucket int", *(f"{name} array<{dtype}>" for name, dtype in _FIELDS.items())]
)

_Visits = dict[str, np.ndarray]


def find_repeated_path_visits(
    texts: DataFrame, k: int, n_words: int, n_passes: int
) -> MaterializedFrame:
    """Return each coordinate where a document enters a non-branching path shared with another, and its ``n_words``.

    ``texts`` has non-null ``doc_id``, ``variant`` and ``text`` columns and about ``n_words`` words in total. Edges
    are identified by a 64-bit hash, so the caller must compare the actual words to rule out collisions. Each of the
    ``n_passes`` over the texts shuffles only one shard of the edges, which reduces peak disk usage.
    """
    n_buckets = max(
        2 * get_shuffle_parallelism(texts.sparkSession),
        n_words // (n_passes * _BUCKET_EDGES),
    )
    shards = [
        materialize(_find_repeated_edges(texts, k, share, n_passes, n_buckets))
        for share in range(n_passes)
    ]
    visits = reduce(
        DataFrame.unionByName, (materialized.frame for materialized in shards)
    )

    paths = materialize(_compact(visits.where(F.col("role") == _SHARED), k))
    later_visits = visits.where(F.col("role") == _LATER).select(
        "edge", *DOCUMENT_KEY_COLUMNS, "start"
    )
    path_visits = balanced_join(
        later_visits, paths.frame.select("edge", "n_words"), "edge"
    ).unionByName(paths.frame)
    result = materialize(path_visits.drop("edge"))
    for materialized in (*shards, paths):
        materialized.discard()
    return result


def _compact(edges: DataFrame, k: int) -> DataFrame:
    """Return one row per maximal non-branching path, with its first ``edge``, source coordinate and ``n_words``."""
    outgoing = edges.select(
        *DOCUMENT_KEY_COLUMNS, "start", F.col("entering").alias("traffic"), "edge"
    )
    incoming = edges.select(
        *DOCUMENT_KEY_COLUMNS,
        (F.col("start") + 1).alias("start"),
        F.col("leaving").alias("traffic"),
        "role",
    )
    nodes = outgoing.join(incoming, [*DOCUMENT_KEY_COLUMNS, "start", "traffic"], "full")
    endpoints = nodes.where(F.col("edge").isNull() | F.col("role").isNull())
    next_endpoint = F.lead("start").over(
        Window.partitionBy(*DOCUMENT_KEY_COLUMNS).orderBy(
            "start", F.asc_nulls_first("edge")
        )
    )
    paths = endpoints.select(
        "edge",
        *DOCUMENT_KEY_COLUMNS,
        "start",
        (next_endpoint - F.col("start") + k - 1).alias("n_words"),
    )
    return paths.where(F.col("edge").isNotNull())


def _find_repeated_edges(
    texts: DataFrame, k: int, share: int, n_shards: int, n_buckets: int
) -> DataFrame:
    """For edge shard ``share``, return the sources of edges found in multiple documents, plus all later visits.

    Nearly all edges are visited once, so they are shuffled as packed arrays and never exploded into rows. Each chunk
    of texts emits an edge only once, however frequent it is, and spreads its later visits over all buckets. To keep
    the arrays long, each task writes to at most ``_FAN_OUT`` bucket ranges, which further shuffle stages subdivide.
    """
    span = 1
    while span * _FAN_OUT < n_buckets:
        span *= _FAN_OUT

    def map_batches(
        span: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in arrays.iter_chunks(batch["text"], _CHUNK_BYTES):
                yield _pack_visits(
                    _merge(_extract_edge_visits(batch[row_slice], k, share, n_shards)),
                    n_buckets,
                    range(0, n_buckets, span),
                )

    def reduce_bucket(packed: pa.Table) -> pa.Table:
        visits = _merge(_unpack_visits(packed))
        return pa.table(visits).filter(visits["role"] != _PRIVATE)

    packed = texts.mapInArrow(partial(map_batches, span), _PACKED_SCHEMA)
    while span > 1:
        packed, span = _repack_buckets(packed, n_buckets, span), span // _FAN_OUT
    return packed.groupBy("bucket").applyInArrow(reduce_bucket, _VISIT_SCHEMA)


def _repack_buckets(packed: DataFrame, n_buckets: int, span: int) -> DataFrame:
    """Repack visits from ranges of ``span`` buckets into narrower ranges, in groups about the size of one bucket."""

    def repack(group: pa.Table) -> pa.Table:
        first_bucket = group["bucket"][0].as_py()
        targets = range(
            first_bucket, min(first_bucket + span, n_buckets), span // _FAN_OUT
        )
        return pa.table(_pack_visits(_merge(_unpack_visits(group)), n_buckets, targets))

    salt = F.pmod(F.xxhash64("edge", "doc_id"), F.lit(span))
    return (
        packed.withColumn("part", salt)
        .groupBy("bucket", "part")
        .applyInArrow(repack, _PACKED_SCHEMA)
    )


def _extract_edge_visits(
    chunk: pa.RecordBatch, k: int, share: int, n_shards: int
) -> _Visits:
    """Extract a chunk's visits to the edges in shard ``share``, initialising each as its edge's only visit."""
    words = arrays.split_words(chunk["text"])
    n_windows = np.maximum(0, np.diff(words.offsets) - k + 1)
    window_starts = arrays.concat_ranges(words.offsets[:-1], n_windows)
    edges = arrays.hash_windows(arrays.hash_strings(words.distinct)[words.codes], k)[
        window_starts
    ]
    shard_indices = np.flatnonzero((edges >> 32).astype(np.uint32) % n_shards == share)
    row_indices = np.repeat(np.arange(len(chunk)), n_windows)[shard_indices]
    return {
        "edge": edges[shard_indices].view(np.int64),
        "doc_id": chunk["doc_id"].to_numpy()[row_indices],
        "variant": chunk["variant"].to_numpy()[row_indices],
        "start": (window_starts[shard_indices] - words.offsets[row_indices]).astype(
            np.int32
        ),
        "role": np.full(len(shard_indices), _PRIVATE, np.int8),
        "entering": np.zeros(len(shard_indices), np.int64),
        "leaving": np.zeros(len(shard_indices), np.int64),
    }


def _merge(visits: _Visits) -> _Visits:
    """Merge each edge's candidate first visits into the one with the smallest coordinate, in place."""
    edge, doc_id, variant, start, role = (
        visits[name] for name in ("edge", *DOCUMENT_KEY_COLUMNS, "start", "role")
    )
    candidates = np.flatnonzero(role != _LATER)
    candidates = candidates[np.argsort(edge[candidates])]
    is_run_start = arrays.run_start_mask(edge[candidates])
    duplicates = candidates[~(is_run_start & np.roll(is_run_start, -1))]
    duplicates = duplicates[
        np.lexsort(
            (
                start[duplicates],
                variant[duplicates],
                doc_id[duplicates],
                edge[duplicates],
            )
        )
    ]
    is_first = arrays.run_start_mask(edge[duplicates])
    group_starts = np.flatnonzero(is_first)
    first_visits = duplicates[is_first]

    position_key = arrays.mix64(
        arrays.mix64(doc_id[duplicates]) + variant[duplicates].astype(np.uint64)
    )
    position_key += start[duplicates].astype(np.uint64)
    for checksum, node_key in (
        ("entering", position_key + 1),
        ("leaving", position_key + 2),
    ):
        increments = arrays.mix64(node_key).view(np.int64) * ~is_first
        totals = np.add.reduceat(
            visits[checksum][duplicates] + increments, group_starts
        )
        visits[checksum][duplicates] = 0
        visits[checksum][first_visits] = totals

    is_shared = (
        np.maximum.reduceat(doc_id[duplicates], group_starts) > doc_id[first_visits]
    )
    merged_roles = np.where(
        is_shared, _SHARED, np.maximum.reduceat(role[duplicates], group_starts)
    )
    role[duplicates] = _LATER
    role[first_visits] = merged_roles
    return visits


def _pack_visits(visits: _Visits, n_buckets: int, targets: range) -> pa.RecordBatch:
    """Pack visits into one row of arrays per bucket range, where ``targets`` holds the start of each range.

    Visit order is preserved because the coordinates compress well in that order.
    """
    hash_bucket = visits["edge"].astype(np.uint32) % n_buckets - targets.start
    salted_bucket = (visits["edge"] + np.arange(len(hash_bucket))).astype(np.uint32) % (
        targets.stop - targets.start
    )
    target_indices = (
        np.where(visits["role"] == _LATER, salted_bucket, hash_bucket) // targets.step
    )
    order = np.argsort(target_indices.astype(np.uint16), kind="stable")
    starts = np.flatnonzero(arrays.run_start_mask(target_indices[order]))
    offsets = pa.array(np.append(starts, len(order)), pa.int32())
    columns = {
        name: pa.ListArray.from_arrays(offsets, values[order])
        for name, values in visits.items()
    }
    return pa.record_batch(
        {
            "bucket": np.array(targets, np.int32)[target_indices[order[starts]]],
            **columns,
        }
    )


def _unpack_visits(packed: pa.Table) -> _Visits:
    return {name: pc.list_flatten(packed[name]).to_numpy().copy() for name in _FIELDS}
