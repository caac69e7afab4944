import random
import zlib
from collections import Counter

import numpy as np
import pytest

from firmlake.llm import jobs
from firmlake.llm.language_id import fit_language_model, subword_bags
from firmlake.llm.training import draw_sample
from tests.llm.support import documents, random_words, read_rows, write_corpus
from tests.support import row_multiset

# Three synthetic languages; the first two share most of their letters.
ALPHABETS = {"aa": "abcdefgh", "bb": "abcdefgz", "cc": "пример"}


def make_labeled_texts(seed, n_docs, n_words):
    rng = random.Random(seed)
    languages = rng.choices(list(ALPHABETS), [10, 5, 1], k=n_docs)
    return [
        (doc_id, " ".join(random_words(rng, n_words, ALPHABETS[lang])), lang)
        for doc_id, lang in enumerate(languages)
    ]


def is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 4 == 2


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(documents(spark, make_labeled_texts(0, 600, 30)))


def predict(spark, model, rows):
    predictions = documents(spark, rows).select(
        "doc_id", "lang", model.predict("text").alias("guess")
    )
    return (
        predictions.selectExpr("doc_id", "lang AS truth", "guess.*")
        .toPandas()
        .sort_values("doc_id")
    )


def test_predicts_held_out_languages_accurately(spark, sample_dir):
    true_labels = dict(read_rows(sample_dir, "documents", "doc_id", "lang"))
    held_out = jobs.document_languages(spark, sample_dir).where("held_out").collect()
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out]) >= 0.98
    )


def test_job_returns_prediction_for_every_row(spark, any_corpus):
    rows = read_rows(any_corpus, "documents", "doc_id", "text")
    expected = Counter(
        (doc_id, is_held_out(doc_id), not any(map(str.isalpha, text or "")), True)
        for doc_id, text in rows
    )
    result = jobs.document_languages(spark, any_corpus)
    assert (
        row_multiset(
            result.selectExpr(
                "doc_id", "held_out", "lang_pred = 'und'", "score BETWEEN 0 AND 1"
            )
        )
        == expected
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory):
    rows = make_labeled_texts(1, 200, 10)
    mislabeled_rows = [
        (doc_id, text, "xx" if is_held_out(doc_id) else lang)
        for doc_id, text, lang in rows
    ]
    folders = [
        write_corpus(tmp_path_factory.mktemp("corpus"), documents=docs)
        for docs in (rows, mislabeled_rows)
    ]
    assert row_multiset(jobs.document_languages(spark, folders[0])) == row_multiset(
        jobs.document_languages(spark, folders[1])
    )


def test_scores_are_calibrated_and_low_confidence_predictions_are_rejected(
    spark, model
):
    predictions = predict(spark, model, make_labeled_texts(2, 2_000, 2))
    is_correct = predictions.lang == predictions.truth
    assert abs(predictions.score.mean() - is_correct.mean()) < 0.05
    assert 0.3 < predictions.accepted.mean() < 0.95
    assert is_correct[predictions.accepted].mean() > 0.97 > is_correct.mean()


def test_rejects_texts_without_letters_or_in_unknown_script(spark, model):
    predictions = predict(
        spark, model, list(enumerate([None, "", "12 + 3", "καλημέρα κόσμε"]))
    )
    assert (
        list(predictions.lang[:3]) == ["und"] * 3
        and list(predictions.score[:3]) == [0] * 3
    )
    assert not predictions.accepted.any()


def test_sample_is_bounded_and_keeps_rare_labels(spark):
    rows = [(text, "common") for _, text, _ in make_labeled_texts(3, 1_000, 5)] + [
        ("seldom seen", "rare"),
        ("no label", None),
    ] * 2
    labeled_df = spark.createDataFrame(rows, "text string, label string")
    assert (
        0
        < len(
            draw_sample(
                labeled_df, subword_bags, max_rows=50, max_values=500
            ).bags.values
        )
        <= 500
    )
    sample = draw_sample(labeled_df, subword_bags, max_rows=50)
    assert list(sample.classes) == ["common", "rare"]
    assert len(sample.targets) <= 50 and (sample.targets == 1).sum() == 1
