"""Exact top-k search by integer inner product, with MaxScore pruning (Turtle and Flood, 1995).

Each dimension is treated as a term whose postings are the vector components in that dimension. Vectors are partitioned
into shards and queries into blocks. Each (block, shard) tile is searched independently, then the results are merged.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmlake.llm.arrays import list_offsets
from firmlake.llm.staging import materialize
from firmlake.scratch import MaterializedFrame

_HITS_SCHEMA = pa.schema(
    dict.fromkeys(("query_row", "query_id", "vec_id", "score"), pa.int64())
)
_SEED_TERMS = 8
_MAX_SCORE = 9.2e18


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component x to floor(scale * x). Return null if any component is null or not finite."""
    is_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    shard_cells: int = 1 << 21,
    block_cells: int = 1 << 20,
) -> DataFrame:
    """Return the top ``k`` vectors per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``vector`` (an integer array); other columns are ignored. Ties are broken by the
    smaller id, and a query never matches its own id. Rows with a null id, vector or component are dropped. Short and
    empty vectors are zero-padded. Neither vectors nor queries are deduplicated. If either input is empty, the result
    is empty. Raises ``OverflowError`` if the components are large enough for scores to exceed 64 bits.

    Each task holds about ``shard_cells`` vector components and ``block_cells`` query components.
    """
    staged_queries = _stage_vectors(queries)
    staged_vectors = _stage_vectors(vectors)
    n_terms = max(
        staged_queries.metrics["n_terms"] or 1, staged_vectors.metrics["n_terms"] or 1
    )
    if (staged_queries.metrics["mass"] or 0) * (
        staged_vectors.metrics["peak"] or 0
    ) > _MAX_SCORE:
        raise OverflowError(
            "These vectors' inner products may not fit 64 bits; quantize them on a smaller scale"
        )

    n_blocks = max(1, math.ceil(staged_queries.n_rows * n_terms / block_cells))
    n_cores = vectors.sparkSession.sparkContext.defaultParallelism
    n_shards = max(
        math.ceil(n_cores / n_blocks),
        math.ceil(staged_vectors.n_rows * n_terms / shard_cells),
    )
    blocks = staged_queries.frame.withColumns(
        {"block": _assign_partition(n_blocks), "shard": _explode_partitions(n_shards)}
    )
    shards = staged_vectors.frame.withColumns(
        {"block": _explode_partitions(n_blocks), "shard": _assign_partition(n_shards)}
    )

    # Tiles are small but compute-heavy, so fix the partition count to stop Spark from coalescing by size.
    tile_keys = ["block", "shard"]
    n_tasks = min(n_blocks * n_shards, 64 * n_cores)
    blocks, shards = (
        df.repartition(n_tasks, *tile_keys).groupBy(*tile_keys)
        for df in (blocks, shards)
    )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_tile(block, shard, k, n_terms)

    hits = blocks.cogroup(shards).applyInArrow(
        search, "query_row long, query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


class Shard:
    """Inverted index over a shard of vectors: ``postings[term, row]``, plus each term's minimum and maximum."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.k = ids, k
        self.postings = np.ascontiguousarray(vectors.T)
        self.lowest, self.highest = self.postings.min(axis=1), self.postings.max(axis=1)
        impact_order = np.argsort(self.postings, axis=1)
        self.lowest_rows = impact_order[:, : 2 * k]
        self.highest_rows = impact_order[:, -2 * k :]

    def search(self, query: np.ndarray, own_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` rows."""
        rows, scores = self.competitive(query, own_id)
        top_indices = np.lexsort((self.ids[rows], -scores))[: self.k]
        return self.ids[rows[top_indices]], scores[top_indices]

    def competitive(
        self, query: np.ndarray, own_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows left after MaxScore pruning and their scores, including possible ties for rank k."""
        upper_bounds = np.maximum(
            0, np.maximum(query * self.lowest, query * self.highest)
        )
        terms = np.argsort(upper_bounds)
        terms = terms[query[terms] != 0]
        threshold = self._first_threshold(query, terms[-_SEED_TERMS:], own_id)

        # The lowest-impact terms are non-essential while their cumulative upper bound stays below the threshold.
        cumulative_bounds = np.concatenate([[0], np.cumsum(upper_bounds[terms])])
        n_non_essential = int(np.searchsorted(cumulative_bounds[1:], threshold))
        scores = np.zeros(len(self.ids), np.int64)
        for term in terms[n_non_essential:]:
            scores += query[term] * self.postings[term]

        rows = np.flatnonzero(
            (scores + cumulative_bounds[n_non_essential] >= threshold)
            & (self.ids != own_id)
        )
        scores = scores[rows]
        for n_remaining in reversed(range(n_non_essential)):
            scores += (
                query[terms[n_remaining]] * self.postings[terms[n_remaining]][rows]
            )
            candidate_indices = np.flatnonzero(
                scores + cumulative_bounds[n_remaining] >= threshold
            )
            rows = rows[candidate_indices]
            scores = scores[candidate_indices]
        return rows, scores

    def _first_threshold(
        self, query: np.ndarray, seed_terms: np.ndarray, own_id: int
    ) -> int:
        """Return a lower bound on the k-th best score, using the highest-impact postings of the seed terms."""
        seed_rows = np.where(
            query[seed_terms, None] > 0,
            self.highest_rows[seed_terms],
            self.lowest_rows[seed_terms],
        )
        rows = np.unique(seed_rows[self.ids[seed_rows] != own_id])
        if len(rows) < self.k:
            return np.iinfo(np.int64).min
        return np.sort(query @ self.postings[:, rows])[-self.k]


def _stage_vectors(df: DataFrame) -> MaterializedFrame:
    """Materialize the valid rows, each with a unique row id so that duplicates also partition evenly."""
    valid_rows = df.where(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )
    with_row_ids = valid_rows.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("vec_id").cast("long"),
        F.col("vector").cast("array<long>"),
    )
    magnitudes = F.transform("vector", lambda x: F.abs(x.cast("double")))
    l1_norm = F.aggregate(magnitudes, F.lit(0.0), lambda acc, x: acc + x)
    return materialize(
        with_row_ids,
        n_terms=F.max(F.size("vector")),
        mass=F.max(l1_norm),
        peak=F.max(F.array_max(magnitudes)),
    )


def _assign_partition(n_partitions: int) -> Column:
    return F.pmod(F.hash("row"), F.lit(n_partitions))


def _explode_partitions(n_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))


def _search_tile(block: pa.Table, shard: pa.Table, k: int, n_terms: int) -> pa.Table:
    if not block.num_rows or not shard.num_rows:
        return _HITS_SCHEMA.empty_table()
    index = Shard(shard["vec_id"].to_numpy(), _pad_vectors(shard["vector"], n_terms), k)
    query_ids = block["vec_id"].to_numpy()
    ids, scores = zip(
        *map(index.search, _pad_vectors(block["vector"], n_terms), query_ids),
        strict=True
    )
    query_indices = np.repeat(
        np.arange(block.num_rows), [len(hit_ids) for hit_ids in ids]
    )
    columns = [
        block["row"].to_numpy()[query_indices],
        query_ids[query_indices],
        np.concatenate(ids),
        np.concatenate(scores),
    ]
    return pa.table(columns, schema=_HITS_SCHEMA)


def _pad_vectors(vectors: pa.ChunkedArray, n_terms: int) -> np.ndarray:
    list_array = vectors.combine_chunks()
    matrix = np.zeros((len(list_array), n_terms), np.int64)
    matrix[np.arange(n_terms) < np.diff(list_offsets(list_array))[:, None]] = (
        list_array.flatten().to_numpy()
    )
    return matrix
