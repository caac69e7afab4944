"""Self-join of documents by the Jaccard similarity of their word n-grams, with Bayesian candidate pruning.

1. Documents with identical shingle sets are deduplicated into one node, so duplicates add no further cost.
2. MinHash LSH assigns nodes to buckets. Buckets with the same minimum node (the anchor) form a candidate group, so a
   node's shingles are shuffled once per group instead of once per band. Large groups are partitioned into tiles.
3. Within a tile, the MinHash signatures of candidate pairs are compared incrementally. A pair is pruned as soon as
   the posterior probability that it meets the threshold falls below a tolerance (Satuluri and Parthasarathy, 2012).
   The remaining pairs are verified by computing the exact Jaccard similarity of their shingle sets.

Text is lowercased and split on ASCII whitespace. A text with fewer words than the shingle size yields one shingle.
Null or blank text yields no shingles and matches no other document. Only ``doc_id`` and ``text`` are read.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.graphs.components import connected_components
from firmlake.llm import arrays
from firmlake.llm.corpus import document_key, filter_kept_documents
from firmlake.llm.staging import materialize
from firmlake.operators.skew import (
    balanced_join,
    join_pair_attributes,
    get_shuffle_parallelism,
)
from firmlake.scratch import MaterializedFrame

_SHINGLE_BATCH_SIZE = 2048
_SHINGLES_PER_BLOCK = 1 << 20


@dataclass(frozen=True)
class JaccardConfig:
    """Similarity threshold, LSH and pruning parameters for the Jaccard self-join.

    The join produces no false positives. With the defaults, a pair exactly at the threshold shares no band with
    probability 3e-6, and is even less likely to be pruned. ``step`` is the number of MinHash values compared between
    posterior checks. Each tile compares two strips of about ``strip_nodes`` nodes each.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_bands: int = 32
    band_rows: int = 5
    tolerance: float = 1e-7
    step: int = 32
    strip_nodes: int = 224

    def __post_init__(self):
        if not 0 < self.threshold < 1 or not 0 < self.n_bands < 64:
            raise ValueError(
                "The threshold must lie strictly between 0 and 1, and there can be 1 to 63 bands"
            )

    def pruning_schedule(self) -> list[tuple[slice, int]]:
        """Return each step's signature slice and the minimum cumulative match count needed to avoid pruning.

        After m matches in n values, a uniform prior becomes Beta(m + 1, n - m + 1). Its mass above the threshold t
        equals the probability that Binomial(n + 1, t) is at most m.
        """
        n_hashes = self.n_bands * self.band_rows
        t = self.threshold
        schedule = []
        for start, n in pairwise([*range(0, n_hashes, self.step), n_hashes]):
            posteriors = accumulate(
                math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m) for m in range(n)
            )
            schedule.append(
                (
                    slice(start, n),
                    sum(posterior < self.tolerance for posterior in posteriors),
                )
            )
        return schedule


class SimilarPairs(NamedTuple):
    """Similarity join result with one representative per distinct shingle set.

    ``pairs`` has ``doc_a``, ``doc_b`` and ``jaccard`` for each pair of similar representatives. ``members`` has one
    row per input row, mapping its ``doc_id`` to its ``representative``, the smallest id with the same shingle set.
    """

    pairs: DataFrame
    members: DataFrame


def find_similar_pairs(
    docs: DataFrame, config: JaccardConfig = JaccardConfig()
) -> SimilarPairs:
    """Return the similar document pairs. The pair count is quadratic in the size of a near-duplicate cluster."""
    doc_sketches, nodes = _deduplicate_shingle_sets(docs, config)
    links = materialize(
        _search_tiles(
            docs, nodes, config, _list_links, "a long, b long, jaccard double"
        )
    )
    doc_links = join_pair_attributes(
        links, nodes.frame.select("node", "first.document"), "node"
    )
    pairs = doc_links.select(
        F.least("document_a", "document_b")["doc_id"].alias("doc_a"),
        F.greatest("document_a", "document_b")["doc_id"].alias("doc_b"),
        "jaccard",
    )
    representatives = nodes.frame.select(
        "shingle_set", F.col("first.document.doc_id").alias("representative")
    )
    return SimilarPairs(
        pairs,
        balanced_join(doc_sketches, representatives, "shingle_set").select(
            "document.doc_id", "representative"
        ),
    )


def assign_similarity_classes(
    docs: DataFrame, config: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Assign each input row to a similarity class, its connected component in the similarity graph.

    Returns one row per input row with the ``document`` key, ``doc_id``, ``class_id`` (the smallest id in the class,
    nulls last), ``class_size``, ``n_links`` (the number of other similar rows, including duplicate texts and rows)
    and ``kept`` (true for exactly one row per class). Tiles emit only counts and a spanning forest, so individual
    pairs are never materialized as rows.
    """
    doc_sketches, nodes = _deduplicate_shingle_sets(docs, config)
    link_summary = materialize(
        _search_tiles(
            docs, nodes, config, _summarise_links, "node long, root long, n_links long"
        )
    ).frame
    components = connected_components(
        link_summary.select(F.col("root").alias("a"), F.col("node").alias("b"))
    )
    degrees = link_summary.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    labeled_nodes = (
        nodes.frame.drop("bands")
        .join(degrees, "node", "left")
        .join(components, "node", "left")
    )
    labeled_nodes = materialize(
        labeled_nodes.withColumn("component", F.coalesce("component", "node"))
    )

    classes = labeled_nodes.frame.groupBy("component").agg(
        F.min("first").alias("best"), F.sum("n_copies").alias("class_size")
    )
    return balanced_join(
        doc_sketches, balanced_join(labeled_nodes, classes, "component"), "shingle_set"
    ).select(
        "document",
        "document.doc_id",
        F.col("best.document.doc_id").alias("class_id"),
        "class_size",
        (F.coalesce("n_links", F.lit(0)) + F.col("n_copies") - 1).alias("n_links"),
        (F.struct("document", "row") == F.col("best")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each similarity class, preserving all columns."""
    return filter_kept_documents(docs, assign_similarity_classes(docs, config))


def _deduplicate_shingle_sets(
    docs: DataFrame, config: JaccardConfig
) -> tuple[MaterializedFrame, MaterializedFrame]:
    """Return each row's ``shingle_set`` digest, and a table with one ``node`` per distinct shingle set."""

    def compute_digests_and_bands(texts: pa.Array) -> pa.Array:
        shingle_sets, signatures = _compute_sketches(texts, config)
        digests = pa.array(
            [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets], pa.binary()
        )
        bands = pa.array(
            list(arrays.band_keys(signatures, config.n_bands)), pa.list_(pa.int64())
        )
        is_blank = pa.array(
            [not len(shingles) for shingles in shingle_sets], pa.bool_()
        )
        return pa.StructArray.from_arrays(
            [digests, bands], ["digest", "bands"], mask=is_blank
        )

    sketch = arrays.apply_text_udf(
        compute_digests_and_bands, "text", "struct<digest: binary, bands: array<long>>"
    )
    shingle_set = F.coalesce(
        "sketch.digest", F.to_json("document").cast("binary")
    ).alias("shingle_set")
    sketched = docs.select(document_key(), sketch.alias("sketch"))
    doc_sketches = materialize(
        sketched.select(
            "document",
            F.monotonically_increasing_id().alias("row"),
            shingle_set,
            "sketch.bands",
        )
    )
    distinct_sets = doc_sketches.frame.groupBy("shingle_set").agg(
        F.min(F.struct("document", "row")).alias("first"),
        F.count("*").alias("n_copies"),
        F.first("bands").alias("bands"),
    )
    return doc_sketches, materialize(
        distinct_sets.withColumn("node", F.col("first.row"))
    )


def _build_candidate_groups(nodes: MaterializedFrame) -> MaterializedFrame:
    """Return one row per (``anchor``, ``node``) in non-singleton buckets, with a ``band_mask`` of those buckets."""
    bucket_entries = nodes.frame.select(
        "node", F.posexplode("bands").alias("band", "bucket")
    )
    buckets = bucket_entries.groupBy("bucket").agg(
        F.min("node").alias("anchor"), F.max("node").alias("last")
    )
    shared_buckets = materialize(
        buckets.where(F.col("anchor") < F.col("last")).drop("last")
    )
    members = balanced_join(bucket_entries, shared_buckets, "bucket").groupBy(
        "anchor", "node"
    )
    return materialize(
        members.agg(F.bit_or(F.expr("shiftleft(1L, band)")).alias("band_mask"))
    )


def _sketch_candidates(
    docs: DataFrame,
    nodes: MaterializedFrame,
    members: MaterializedFrame,
    config: JaccardConfig,
) -> MaterializedFrame:
    """Compute shingles and signatures for candidate nodes only, as those of all nodes would exceed the corpus size."""

    def compute_serialized_sketches(texts: pa.Array) -> pa.Array:
        columns = [
            pa.array([row.tobytes() for row in rows], pa.binary())
            for rows in _compute_sketches(texts, config)
        ]
        return pa.StructArray.from_arrays(columns, ["shingles", "signature"])

    candidate_nodes = materialize(
        nodes.frame.select("first.document", "node", "n_copies").join(
            members.frame, "node", "semi"
        )
    )
    candidate_texts = balanced_join(
        docs.select(document_key(), "text"), candidate_nodes, "document"
    ).dropDuplicates(["node"])
    sketch = arrays.apply_text_udf(
        compute_serialized_sketches,
        "text",
        "struct<shingles: binary, signature: binary>",
    )
    sketched = candidate_texts.select(
        "node", "n_copies", sketch.alias("sketch")
    ).select("node", "n_copies", "sketch.*")
    return materialize(sketched.withColumn("n_shingles", F.length("shingles") / 8))


def _search_tiles(
    docs: DataFrame,
    nodes: MaterializedFrame,
    config: JaccardConfig,
    build_output: Callable[..., dict[str, np.ndarray]],
    schema: str,
) -> DataFrame:
    """Find each link once, and return the result of applying ``build_output`` to each tile and its links."""
    members = _build_candidate_groups(nodes)
    sketches = _sketch_candidates(docs, nodes, members, config)
    member_sketches = members.frame.join(sketches.frame, "node")
    n_strips = F.ceil(
        F.greatest(
            F.count("*") / config.strip_nodes, F.sum("n_shingles") / _SHINGLES_PER_BLOCK
        )
    )
    group_sizes = member_sketches.groupBy("anchor").agg(
        n_strips.alias("n_strips"), F.sum("n_shingles").alias("load")
    )
    group_sizes = materialize(
        group_sizes, load=F.sum(F.col("load") * F.col("n_strips"))
    )

    # Hash each node to one strip, then replicate it to every tile that pairs that strip with itself or another.
    strip = F.pmod(F.xxhash64("node"), F.col("n_strips"))
    paired_strip = F.explode(F.sequence(F.lit(0), F.col("n_strips") - 1))
    replicated = balanced_join(members, group_sizes, "anchor").withColumns(
        {"strip": strip, "facing": paired_strip}
    )
    tiled = replicated.join(sketches.frame, "node").select(
        _build_tile_key("anchor", "strip", "facing"),
        "strip",
        "node",
        "n_copies",
        "band_mask",
        "shingles",
        "signature",
    )
    schedule = config.pruning_schedule()

    def search_tile(tile: pa.Table) -> pa.Table:
        return pa.table(build_output(tile, _find_links(tile, config, schedule)))

    n_partitions = max(
        get_shuffle_parallelism(docs.sparkSession),
        math.ceil((group_sizes.metrics["load"] or 0) / (8 * _SHINGLES_PER_BLOCK)),
    )
    return (
        tiled.repartition(n_partitions, "tile")
        .groupBy("tile")
        .applyInArrow(search_tile, schema)
    )


def _build_tile_key(anchor_col: str, *strip_cols: str) -> Column:
    return F.struct(
        anchor_col,
        F.least(*strip_cols).alias("low"),
        F.greatest(*strip_cols).alias("high"),
    ).alias("tile")


def _compute_sketches(
    texts: pa.Array, config: JaccardConfig
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the sorted distinct shingle hashes and the MinHash signature of each text."""
    words = arrays.split_words(pc.utf8_lower(texts))
    shingle_size = config.shingle_words
    n_words = np.diff(words.offsets)
    offsets = arrays.lengths_to_offsets(np.maximum(n_words, shingle_size))
    padded_hashes = np.zeros(offsets[-1], np.uint64)
    padded_hashes[arrays.concat_ranges(offsets[:-1], n_words)] = arrays.hash_strings(
        words.distinct
    )[words.codes]
    window_hashes = arrays.hash_windows(padded_hashes, shingle_size)
    n_windows = np.maximum(n_words - shingle_size + 1, n_words > 0)

    multipliers = arrays.generate_odd_multipliers(
        config.n_bands * config.band_rows
    ).astype(np.uint32)
    shingle_sets = []
    signatures = np.full(
        (len(texts), len(multipliers)), np.iinfo(np.uint32).max, np.uint32
    )
    for start, count, signature in zip(offsets, n_windows, signatures, strict=False):
        shingles = np.sort(window_hashes[start : start + count])
        shingle_sets.append(shingles[arrays.run_start_mask(shingles)])
        for batch_start in range(0, len(shingle_sets[-1]), _SHINGLE_BATCH_SIZE):
            batch = shingle_sets[-1][
                batch_start : batch_start + _SHINGLE_BATCH_SIZE
            ].astype(np.uint32)
            np.minimum(
                signature,
                np.multiply.outer(multipliers, batch).min(axis=1),
                out=signature,
            )
    return shingle_sets, signatures


_Links = Iterator[tuple[int, np.ndarray, np.ndarray]]


def _find_links(
    tile: pa.Table, config: JaccardConfig, schedule: list[tuple[slice, int]]
) -> _Links:
    """Yield (row index, indices of later matching rows, Jaccard similarities) for each tile row with such matches."""
    shingle_sets = [
        np.frombuffer(shingles, np.uint64) for shingles in tile["shingles"].to_pylist()
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    distinct_shingles, codes = np.unique(
        np.concatenate(shingle_sets), return_inverse=True
    )
    shingle_sets, shingle_mask = np.split(codes, np.cumsum(sizes[:-1])), np.zeros(
        len(distinct_shingles), np.int32
    )
    for row, candidates in _prune_candidates(tile, config, schedule):
        shingle_mask[shingle_sets[row]] = 1
        candidate_shingles = np.concatenate(
            [shingle_sets[candidate] for candidate in candidates.tolist()]
        )
        n_shared = np.add.reduceat(
            shingle_mask[candidate_shingles],
            arrays.lengths_to_offsets(sizes[candidates])[:-1],
            dtype=np.int32,
        )
        shingle_mask[shingle_sets[row]] = 0
        similarity = n_shared / (sizes[row] + sizes[candidates] - n_shared)
        if (is_match := similarity >= config.threshold).any():
            yield row, candidates[is_match], similarity[is_match]


def _prune_candidates(
    tile: pa.Table, config: JaccardConfig, schedule: list[tuple[slice, int]]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield this tile's candidate pairs that pass pruning. A pair belongs to the tile with its first shared bucket."""
    signatures = np.frombuffer(
        b"".join(tile["signature"].to_pylist()), np.uint32
    ).reshape(tile.num_rows, -1)
    bands = arrays.band_keys(signatures, config.n_bands)
    band_masks = tile["band_mask"].to_numpy()
    strips = tile["strip"].to_numpy()
    is_diagonal = tile["tile"][0]["low"] == tile["tile"][0]["high"]
    for row in range(tile.num_rows - 1):
        later_rows = slice(row + 1, None)
        is_candidate = (band_masks[later_rows] & band_masks[row] != 0) & (
            is_diagonal | (strips[later_rows] != strips[row])
        )
        candidates = row + 1 + np.flatnonzero(is_candidate)
        first_shared_band = (bands[candidates] == bands[row]).argmax(axis=1)
        candidates = candidates[band_masks[row] >> first_shared_band & 1 == 1]
        n_matches = np.zeros(len(candidates), np.int64)
        for hash_slice, min_matches in schedule:
            if not len(candidates):
                break
            n_matches += (
                signatures[candidates, hash_slice] == signatures[row, hash_slice]
            ).sum(axis=1)
            candidates = candidates[n_matches >= min_matches]
            n_matches = n_matches[n_matches >= min_matches]
        if len(candidates):
            yield row, candidates


def _list_links(tile: pa.Table, links: _Links) -> dict[str, np.ndarray]:
    nodes = tile["node"].to_numpy()
    chunks = [(nodes[:0], nodes[:0], np.zeros(0))]
    chunks += [
        (np.full(len(neighbors), nodes[row]), nodes[neighbors], similarity)
        for row, neighbors, similarity in links
    ]
    return dict(
        zip(
            ("a", "b", "jaccard"),
            map(np.concatenate, zip(*chunks, strict=True)),
            strict=True,
        )
    )


def _summarise_links(tile: pa.Table, links: _Links) -> dict[str, np.ndarray]:
    """Return each linked node with its linked document count and the root of its connected component in the tile."""
    nodes = tile["node"].to_numpy()
    n_copies = tile["n_copies"].to_numpy()
    roots = nodes.copy()
    n_links = np.zeros(len(nodes), np.int64)
    for row, neighbors, _ in links:
        n_links[row] += n_copies[neighbors].sum()
        n_links[neighbors] += n_copies[row]
        if (roots[neighbors] != roots[row]).any():
            roots_to_merge = np.append(roots[neighbors], roots[row])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    is_linked = n_links > 0
    return {
        "node": nodes[is_linked],
        "root": roots[is_linked],
        "n_links": n_links[is_linked],
    }
