import random
from collections import Counter

import pytest

from firmlake.llm import de_bruijn, jobs
from firmlake.llm.de_bruijn import find_repeated_path_visits
from firmlake.llm.definitions import REPEATED_PASSAGES_SQL
from firmlake.llm.substring_dedup import remove_repeated_spans, verify_repeated_spans
from tests.llm.support import documents, random_words, run_sql, split
from tests.support import row_multiset

TEXT_SCHEMA = "doc_id long, variant int, text string"


def brute_force(rows, window):
    def enumerate_ngrams(words):
        return enumerate(
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        )

    first_ids = {
        ngram: doc_id
        for doc_id, text in sorted(rows, reverse=True)
        for _, ngram in enumerate_ngrams(split(text))
    }
    for doc_id, text in rows:
        words = split(text)
        starts = [
            start
            for start, ngram in enumerate_ngrams(words)
            if first_ids[ngram] < doc_id
        ]
        removed_indices = {
            start + offset for start in starts for offset in range(window)
        }
        yield doc_id, " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        ), len(words), len(removed_indices)


def test_job_matches_reference_sql(spark, any_corpus):
    assert row_multiset(jobs.repeated_passages(spark, any_corpus)) == row_multiset(
        run_sql(any_corpus, REPEATED_PASSAGES_SQL)
    )


def make_overlapping_rows(letters, seed):
    rng = random.Random(seed)
    rows = [
        (rng.randrange(60), " ".join(rng.choices(letters, k=rng.randrange(30)) * 2))
        for _ in range(70)
    ]
    return rows + [(doc_id, rows[0][1]) for doc_id in range(50, 85)] + rows[:5]


def test_small_fan_out_and_chunk_size_do_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(de_bruijn, "_FAN_OUT", 3)
    monkeypatch.setattr(de_bruijn, "_CHUNK_BYTES", 300)
    rows = make_overlapping_rows("abc", seed=0)
    assert row_multiset(
        remove_repeated_spans(documents(spark, rows), 6).drop("removed")
    ) == Counter(brute_force(rows, 6))


@pytest.mark.parametrize(
    ("letters", "window", "n_passes"), [("ab", 9, 1), ("abcde", 4, 3)]
)
def test_matches_brute_force_on_graphs_with_branches_and_cycles(
    spark, any_scale, letters, window, n_passes
):
    rows = make_overlapping_rows(letters, seed=window)
    deduplicated_df = remove_repeated_spans(documents(spark, rows), window, n_passes)
    assert row_multiset(deduplicated_df.drop("removed")) == Counter(
        brute_force(rows, window)
    )


def test_repeated_passage_path_splits_only_at_branch_points(spark):
    words = random_words(random.Random(0), 500)
    rows = [
        (1, 0, " ".join(["a", "b", *words])),
        (2, 0, " ".join([*words, "c"])),
        (3, 0, " ".join(words[:100])),
    ]

    def collect_visits(text_rows):
        visits = find_repeated_path_visits(
            spark.createDataFrame(text_rows, TEXT_SCHEMA), 13, n_words=1_000, n_passes=2
        )
        return sorted(
            row_multiset(visits.frame.select("doc_id", "start", "n_words")).elements()
        )

    assert collect_visits(rows[:2]) == [(1, 2, 500), (2, 0, 500)]
    assert collect_visits(rows) == [
        (1, 2, 100),
        (1, 90, 412),
        (2, 0, 100),
        (2, 88, 412),
        (3, 0, 100),
    ]


def test_span_verification_requires_identical_words(spark):
    texts_df = spark.createDataFrame(
        [(1, 0, "a b c"), (2, 0, "x a b d"), (3, 0, "a\tb d")], TEXT_SCHEMA
    )
    candidates = [(1, 0, 0, 3), (2, 0, 1, 3), (3, 0, 0, 3)]
    spans_df = spark.createDataFrame(
        candidates, "doc_id long, variant int, start int, n_words int"
    )
    assert list(
        row_multiset(
            verify_repeated_spans(texts_df, spans_df).select("doc_id", "first_id")
        )
    ) == [(3, 2)]


def test_overlapping_removed_spans_are_merged(spark):
    docs = documents(spark, [(1, "a b c"), (2, "c d e"), (3, "x a b c d e y a b c")])
    row = remove_repeated_spans(docs, window=3).where("doc_id = 3").first()
    assert (row.text, [tuple(span) for span in row.removed]) == (
        "x y",
        [(1, 5), (7, 3)],
    )
