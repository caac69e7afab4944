import hashlib
from collections import Counter

import pytest

import corpus_pipeline
from firmlake.llm.corpus import Corpus
from firmlake.scratch import save
from tests.llm.support import documents, edge_case_documents, read_rows
from tests.llm.test_jaccard_join import brute_force_links
from tests.support import row_multiset

FILTERS = dict(corpus_pipeline.STAGES[:-1])


def test_output_preserves_original_text_and_has_no_near_duplicates(spark, any_corpus):
    rows = read_rows(any_corpus, "documents", "doc_id", "text")
    original_texts = {
        (doc_id, hashlib.sha256((text or "").encode()).hexdigest()): text
        for doc_id, text in rows
    }
    result = row_multiset(
        corpus_pipeline.run(spark, any_corpus).select("doc_id", "decoded_sha256")
    )
    assert bool(result) == bool(rows)
    assert not brute_force_links(
        [(key[0], original_texts[key]) for key in result.elements()]
    )


def test_each_filter_removes_rows_from_previous_stage_output(spark, sample_dir):
    docs = Corpus(spark, sample_dir).documents()
    for apply_filter in FILTERS.values():
        filtered_df = save(apply_filter(spark, docs, sample_dir)).frame
        assert filtered_df.dtypes == docs.dtypes
        assert Counter() < row_multiset(filtered_df) < row_multiset(docs)
        docs = filtered_df
    assert row_multiset(
        corpus_pipeline.run(spark, sample_dir).select("doc_id")
    ) == row_multiset(docs.select("doc_id"))


@pytest.mark.parametrize(("name", "apply"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_column_name_collisions(
    spark, odd_corpus, name, apply
):
    docs = documents(spark, edge_case_documents())
    result_df = apply(spark, docs, odd_corpus)
    if name in FILTERS:
        assert result_df.columns == docs.columns and Counter() < row_multiset(
            result_df
        ) <= row_multiset(docs)
    else:
        assert row_multiset(result_df.select("doc_id")) == row_multiset(
            docs.select("doc_id")
        )
