import math
import random
from collections import Counter
from itertools import combinations

import pytest

from firmlake.llm import jobs
from firmlake.llm.jaccard_join import (
    JaccardConfig,
    drop_near_duplicates,
    find_similar_pairs,
    assign_similarity_classes,
)
from tests.llm.support import (
    connected_component_labels,
    documents,
    replace_random_words,
    edge_case_documents,
    random_words,
    read_rows,
    split,
)
from tests.support import row_multiset


def shingles(text):
    words = split(text and text.lower())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_links(rows):
    """Return the Jaccard similarity of each similar pair, keyed by row indices.

    Blank rows match only their exact duplicates.
    """
    sets = [shingles(text) or {(doc_id, text)} for doc_id, text, *_ in rows]
    pairs = (
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if not sets[a].isdisjoint(sets[b])
    )
    similarities = {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for a, b in pairs
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    }


def brute_force_classes(rows):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    edges = brute_force_links(rows)
    labels = connected_component_labels(len(rows), edges)
    degrees = Counter(node for edge in edges for node in edge)
    return Counter(
        (
            rows[index][0],
            rows[label][0],
            labels.count(label),
            degrees[index],
            index == label,
        )
        for index, label in enumerate(labels)
    )


def near_duplicate_rows():
    """Return near duplicates on both sides of the threshold, a chain of edits, and one text in a third of the rows."""
    rng = random.Random(3)
    original = random_words(rng, 150)
    chain = [random_words(rng, 100)]
    while len(chain) < 25:
        chain.append(replace_random_words(rng, chain[-1], 2))
    texts = [
        *(replace_random_words(rng, original, rng.randint(1, 4)) for _ in range(100)),
        *chain,
        *[original] * 70,
    ]
    rng.shuffle(texts)
    return [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]


def test_job_matches_brute_force(spark, any_corpus):
    rows = read_rows(any_corpus, "documents", "doc_id", "text")
    assert row_multiset(
        jobs.near_duplicate_classes(spark, any_corpus)
    ) == brute_force_classes(rows)


def test_clusters_spanning_multiple_tiles_retain_all_edges(spark, any_scale):
    classes = assign_similarity_classes(
        documents(spark, near_duplicate_rows()), JaccardConfig(strip_nodes=16)
    )
    assert row_multiset(classes.drop("document")) == brute_force_classes(
        near_duplicate_rows()
    )


def test_pairs_are_listed_once_between_representatives(spark):
    rows = near_duplicate_rows()
    first_ids = {text: doc_id for doc_id, text in reversed(rows)}
    pairs, members = find_similar_pairs(
        documents(spark, rows), JaccardConfig(strip_nodes=16)
    )
    edges = brute_force_links(rows).items()
    assert row_multiset(pairs) == Counter(
        (*pair, score) for pair, score in edges if set(pair) <= set(first_ids.values())
    )
    assert row_multiset(members) == Counter(
        (doc_id, first_ids[text]) for doc_id, text in rows
    )


def test_similarity_threshold_is_inclusive(spark):
    first = random_words(random.Random(4), 14)
    second = random_words(random.Random(5), 13)
    rows = list(enumerate(map(" ".join, [first, first[:12], second, second[:11]])))
    assert list(row_multiset(find_similar_pairs(documents(spark, rows)).pairs)) == [
        (0, 1, 0.8)
    ]


def test_keeps_one_original_row_per_similarity_class(spark):
    docs = documents(spark, edge_case_documents())
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and not row_multiset(
        deduped_df
    ) - row_multiset(docs)
    expected = Counter(
        row[:1]
        for row in brute_force_classes(edge_case_documents()).elements()
        if row[-1]
    )
    assert row_multiset(deduped_df.select("doc_id")) == expected


@pytest.mark.parametrize(
    ("similarity", "least", "most"), [(0.8, 1 - 3e-6, 1 + 1e-9), (0.5, 0, 0.001)]
)
def test_pruning_retains_similar_pairs_and_drops_dissimilar_pairs(
    similarity, least, most
):
    survival_probs = Counter({0: 1.0})
    for hash_slice, min_matches in JaccardConfig().pruning_schedule():
        n = hash_slice.stop - hash_slice.start
        previous_probs = survival_probs
        survival_probs = Counter()
        for matches, probability in previous_probs.items():
            for k in range(max(0, min_matches - matches), n + 1):
                likelihood = (
                    math.comb(n, k) * similarity**k * (1 - similarity) ** (n - k)
                )
                survival_probs[matches + k] += probability * likelihood
    assert least <= survival_probs.total() <= most
