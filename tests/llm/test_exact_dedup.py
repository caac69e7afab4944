import pytest

from firmlake.llm import jobs
from firmlake.llm.definitions import EXACT_DUPLICATES_SQL
from firmlake.llm.exact_dedup import DigestIndex, text_digest
from tests.llm.support import documents, edge_case_documents, run_sql
from tests.support import row_multiset, get_physical_plan


def ingest_and_collect(index, docs):
    return sorted(
        row_multiset(index.ingest(docs).select("doc_id", "keep_id", "kept")).elements()
    )


def test_job_matches_reference_sql(spark, any_corpus, any_scale):
    assert row_multiset(jobs.exact_duplicates(spark, any_corpus)) == row_multiset(
        run_sql(any_corpus, EXACT_DUPLICATES_SQL)
    )


def test_deduplicates_new_batch_against_persisted_index(spark, tmp_path):
    index_dir = str(tmp_path / "it's an index")
    with DigestIndex(spark, index_dir, n_buckets=3) as index:
        assert ingest_and_collect(
            index, documents(spark, [(5, "a b"), (6, "a\t b")])
        ) == [(5, 5, True), (6, 5, False)]

    new_session = spark.newSession()
    batch_df = documents(
        new_session, [(1, "a\nb"), (7, "new"), (8, "new"), (9, "a b ")]
    )
    expected = [(1, 5, False), (7, 7, True), (8, 7, False), (9, 9, True)]
    with DigestIndex(new_session, index_dir) as index:
        assert ingest_and_collect(index, batch_df) == expected
        assert ingest_and_collect(index, batch_df) == expected
        assert (index.n_buckets, index.entries().count()) == (3, 3)
    with pytest.raises(ValueError, match="3 buckets"):
        DigestIndex(new_session, index_dir, n_buckets=4)


def test_anti_join_does_not_shuffle_bucketed_index(spark, tmp_path):
    docs = documents(spark, [(1, "a"), (2, "b")])
    with DigestIndex(spark, str(tmp_path / "index")) as index:
        assert "Python" not in get_physical_plan(index.ingest(docs))
        digests = (
            spark.range(9)
            .selectExpr("string(id) AS text")
            .select(text_digest().alias("digest"))
        )
        plan = get_physical_plan(index.unseen(digests))
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1


def test_new_documents_returns_one_original_row_per_digest(spark, tmp_path):
    docs = documents(spark, edge_case_documents())
    with DigestIndex(spark, str(tmp_path / "index")) as index:
        deduped_df = index.new_documents(docs)
    assert deduped_df.columns == docs.columns
    assert not row_multiset(deduped_df) - row_multiset(docs)
    assert row_multiset(deduped_df.select(text_digest())) == row_multiset(
        docs.select(text_digest()).distinct()
    )
