"""Tests for intermediate data volume in MinHash candidate generation. All names are synthetic."""

import random
import string
from collections import Counter

from firmlake.matching import minhash
from tests.support import row_multiset

SCHEMA = "item bigint, name string"


def random_words(count, length):
    rng = random.Random(0)
    return [
        "".join(rng.choices(string.ascii_uppercase, k=length)) for _ in range(count)
    ]


def test_only_colliding_lsh_bands_produce_rows(spark, monkeypatch):
    names = list(enumerate(random_words(2000, 30), start=65_000))
    near_duplicates = [
        (item, f"{name}S")
        for item, (_, name) in zip((-(2**63), -1, 2**63 - 1), names, strict=False)
    ]
    find_pairs = minhash.pairs_sharing_signature
    signature_dfs = []
    monkeypatch.setattr(
        minhash,
        "pairs_sharing_signature",
        lambda df: signature_dfs.append(df) or find_pairs(df),
    )
    candidates_df = minhash.find_candidate_pairs(
        spark.createDataFrame(names + near_duplicates, SCHEMA)
    )
    assert row_multiset(candidates_df) == Counter(
        [(-(2**63), 65_000), (-1, 65_001), (65_002, 2**63 - 1)]
    )
    assert signature_dfs[0].count() <= 2 * len(near_duplicates) * minhash.N_BANDS


def test_partially_similar_names_do_not_cause_quadratic_candidates(spark):
    names = [
        (item, f"{word} COMERCIO E SERVICOS LTDA")
        for item, word in enumerate(random_words(1500, 12))
    ]
    assert minhash.find_candidate_pairs(
        spark.createDataFrame(names, SCHEMA)
    ).count() < len(names)
