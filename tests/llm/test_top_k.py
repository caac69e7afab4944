import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from firmlake.llm import jobs
from firmlake.llm.definitions import NEAREST_EMBEDDINGS_SQL
from firmlake.llm.top_k import Shard, top_k
from tests.llm.support import run_sql
from tests.support import row_multiset

SMALL_MATRICES = arrays(
    np.int64,
    st.tuples(st.integers(1, 40), st.integers(1, 12)),
    elements=st.integers(-3, 3),
)


def brute_force(vectors, query_id, k):
    scores = vectors @ vectors[query_id]
    ranked = sorted(
        (-score, vec_id)
        for vec_id, score in enumerate(scores.tolist())
        if vec_id != query_id
    )
    return [(vec_id, -score) for score, vec_id in ranked[:k]]


def frame(spark, vectors):
    rows = [
        (vec_id, vector, "extra", "extra")
        for vec_id, vector in enumerate(vectors.tolist())
    ]
    return spark.createDataFrame(
        rows, "vec_id long, vector array<long>, shard string, score string"
    )


def test_job_matches_reference_sql(spark, any_corpus):
    result_df = jobs.nearest_embeddings(spark, any_corpus)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert row_multiset(result_df) == row_multiset(
        run_sql(any_corpus, NEAREST_EMBEDDINGS_SQL)
    )


@given(SMALL_MATRICES, st.integers(1, 5))
def test_shard_search_matches_brute_force(vectors, k):
    ids, scores = Shard(np.arange(len(vectors)), vectors, k).search(
        vectors[0], own_id=0
    )
    assert list(zip(ids, scores, strict=True)) == brute_force(vectors, 0, k)


def test_shard_prunes_most_candidates():
    vectors = np.random.default_rng(0).normal(0, 128, (5_000, 64)).astype(np.int64)
    candidates, _ = Shard(np.arange(len(vectors)), vectors, 10).competitive(
        vectors[0], own_id=0
    )
    assert 10 <= len(candidates) < 500


def test_matches_brute_force_with_multiple_shards_and_blocks(spark):
    vectors = np.random.default_rng(1).integers(-2, 3, (300, 6))
    vectors[::3] = vectors[0]
    vectors_df = frame(spark, vectors)
    queries_df = vectors_df.where("vec_id < 20").union(vectors_df.where("vec_id = 0"))
    result_df = top_k(queries_df, vectors_df, 7, shard_cells=120, block_cells=30)
    hits = (
        (query_id, enumerate(brute_force(vectors, query_id, 7), 1))
        for query_id in [0, *range(20)]
    )
    assert sorted(row_multiset(result_df).elements()) == sorted(
        (query_id, rank, *hit) for query_id, ranked in hits for rank, hit in ranked
    )


def test_large_scores_are_exact_and_potential_overflow_raises(spark):
    vectors_df = frame(spark, np.full((2, 64), 2**28 + 1))
    assert set(row_multiset(top_k(vectors_df, vectors_df, 1).select("score"))) == {
        (64 * (2**28 + 1) ** 2,)
    }
    vectors_df = frame(spark, np.full((2, 2), 2**40))
    with pytest.raises(OverflowError):
        top_k(vectors_df, vectors_df, 1)
