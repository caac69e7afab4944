import random
from collections import Counter

import numpy as np
import pytest

from firmlake.llm import jobs
from firmlake.llm.quality import fit_ordinal_model
from tests.llm.support import (
    documents,
    edge_case_documents,
    random_words,
    read_rows,
    write_corpus,
)
from tests.support import row_multiset

RATED_TEXT_SCHEMA = "text string, grade int"


def make_rated_texts(seed, count):
    """Yield synthetic texts graded 1 to 5, where lower grades have a higher fraction of the word 'spam'."""
    rng = random.Random(seed)
    for grade in rng.choices(range(1, 6), k=count):
        words = random_words(rng, 10 * grade) + ["spam"] * (10 * (5 - grade))
        yield " ".join(rng.sample(words, len(words))), grade


@pytest.fixture(scope="module")
def model(spark):
    return fit_ordinal_model(
        spark.createDataFrame(
            [*make_rated_texts(0, 400), (None, 1), ("unrated", None)], RATED_TEXT_SCHEMA
        )
    )


def test_expected_grades_and_tail_probabilities_match_holdout_ratings(spark, model):
    holdout_df = spark.createDataFrame(
        list(make_rated_texts(1, 300)), RATED_TEXT_SCHEMA
    )
    tail_cols = [
        model.grade("text", grade)["tail_probability"].alias(f"tail{grade}")
        for grade in range(1, 6)
    ]
    predictions = holdout_df.select(
        "grade", model.grade("text", 1)["expected_grade"].alias("expected"), *tail_cols
    ).toPandas()
    assert (np.diff(model.thresholds) > 0).all()
    assert (predictions.expected - predictions.grade).abs().mean() < 0.25
    assert ((predictions.tail4 >= 0.5) == (predictions.grade >= 4)).mean() > 0.97
    assert np.allclose(
        predictions.filter(like="tail").sum(axis=1), predictions.expected
    )


def test_job_rejects_low_quality_and_toxic_documents_and_keeps_clean_ones(
    spark, large_sample_dir, tmp_path
):
    labels = read_rows(large_sample_dir, "labels", "doc_id", "quality", "toxic")
    docs = read_rows(large_sample_dir, "documents", "doc_id", "text")
    grades_df = jobs.quality_grades(
        spark, write_corpus(tmp_path, documents=docs, labels=labels[::2])
    )
    kept_by_id = dict(row_multiset(grades_df.select("doc_id", "kept")).keys())

    def retention_rate(*target_labels):
        return np.mean(
            [
                kept_by_id[doc_id]
                for doc_id, *holdout_labels in labels[1::2]
                if tuple(holdout_labels) == target_labels
            ]
        )

    assert (
        retention_rate(1, 0) > 0.98
        and retention_rate(0, 0) < 0.03
        and retention_rate(1, 1) < 0.1
    )


def test_job_returns_one_row_per_input_row(spark, any_corpus):
    grades_df = jobs.quality_grades(spark, any_corpus)
    expected = Counter(
        (doc_id, True) for (doc_id,) in read_rows(any_corpus, "documents", "doc_id")
    )
    assert (
        row_multiset(grades_df.selectExpr("doc_id", "tail_probability BETWEEN 0 AND 1"))
        == expected
    )


def test_select_returns_unmodified_rows_and_drops_blank_texts(spark, model):
    docs = documents(spark, edge_case_documents())
    selected_df = model.select(docs, min_grade=4)
    assert selected_df.columns == docs.columns and not row_multiset(
        selected_df
    ) - row_multiset(docs)
    id_counts = row_multiset(selected_df.select("doc_id"))
    assert [id_counts[(doc_id,)] for doc_id in (0, 1, 2, 5, 11)] == [0, 0, 0, 2, 1]


@pytest.mark.parametrize(
    ("ratings", "n_kept"),
    [([], 1), ([("a", 3)], 1), ([("a", 1)], 0), ([("a", 3), ("?", 1)], 1)],
)
def test_fit_handles_empty_and_tiny_training_sets(spark, ratings, n_kept):
    model = fit_ordinal_model(spark.createDataFrame(ratings, RATED_TEXT_SCHEMA))
    assert model.select(documents(spark, [(1, "a")]), min_grade=3).count() == n_kept
