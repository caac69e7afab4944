import math
import random
import re
import unicodedata
from collections import Counter

import pytest

from firmlake.matching import search
from firmlake.matching.jobs import match_owners_by_name
from tests.support import row_multiset, select, write_extracts


def tokenize(name: str) -> set[str]:
    unaccented = "".join(
        char
        for char in unicodedata.normalize("NFD", name)
        if unicodedata.category(char)[0] != "M"
    )
    return set(re.findall("[A-Z0-9]+", unaccented.upper()))


def brute_force_search(data_dir) -> dict[tuple, float | None]:
    companies = set(
        select(data_dir, "SELECT cnpj, razao_social FROM companies WHERE cnpj NOT NULL")
    )
    keys = {key for key, _ in companies}
    corpus = {row: tokenize(row[1]) for row in companies if row[1] is not None}
    doc_freq = Counter(token for tokens in corpus.values() for token in tokens)

    def sum_squared_idf(tokens):
        return math.fsum(
            (1 + math.log((1 + len(corpus)) / (1 + doc_freq[token]))) ** 2
            for token in tokens
        )

    best_matches = {}
    for name, document in select(
        data_dir,
        "SELECT nome_socio, documento_socio FROM partners WHERE tipo_socio = 1",
    ):
        if name is None or (
            re.fullmatch("[0-9]{14}", document or "") and document[:8] in keys
        ):
            continue
        query_tokens = tokenize(name)
        candidates = (
            (entry, tokens) for entry, tokens in corpus.items() if query_tokens & tokens
        )
        scores = {
            entry: sum_squared_idf(query_tokens & tokens)
            / math.sqrt(sum_squared_idf(query_tokens) * sum_squared_idf(tokens))
            for entry, tokens in candidates
        }
        matches = [entry for entry, score in scores.items() if round(score, 9) >= 0.7]
        entry = min(
            matches,
            key=lambda entry: (-round(scores[entry], 9), entry),
            default=(None, None),
        )
        best_matches[name, *entry] = scores.get(entry)
    return best_matches


def assert_equals_brute_force(spark, data_dir) -> dict[tuple, float | None]:
    rows = row_multiset(match_owners_by_name(spark, data_dir))
    matches = {row[:3]: row[3] for row in rows}
    assert rows.total() == len(matches)
    assert matches == {
        match: score and pytest.approx(score, rel=1e-9)
        for match, score in brute_force_search(data_dir).items()
    }
    return matches


def test_search_matches_brute_force_on_sample_registry(spark, sample_dir):
    assert any(assert_equals_brute_force(spark, sample_dir).values())


@pytest.mark.usefixtures("as_if_large")
def test_search_matches_brute_force_on_edge_cases_with_hot_keys(spark, odd_dir):
    assert any(assert_equals_brute_force(spark, odd_dir).values())


def test_search_returns_no_rows_for_empty_tables(spark, empty_dir):
    assert not assert_equals_brute_force(spark, empty_dir)


def test_search_matches_brute_force_with_common_tokens_and_tied_scores(
    spark, tmp_path, monkeypatch, any_scale
):
    rng = random.Random(0)
    vocabulary = [f"W{n}" for n in range(40)]

    def generate_name(*rare_tokens):
        return " ".join(
            rng.choices(
                [*vocabulary, *vocabulary[:5] * 4, *rare_tokens], k=rng.randint(1, 7)
            )
        )

    monkeypatch.setattr(search, "_STRIP_ENTRIES", 16)
    companies = [(f"{rng.randrange(500):08d}", generate_name()) for _ in range(700)]
    partners = [("1", "1", generate_name("unseen", "-"), None) for _ in range(400)]
    matches = assert_equals_brute_force(
        spark, write_extracts(tmp_path, raw_companies=companies, raw_partners=partners)
    )
    assert (
        sum(score is not None and score < 0.99 for score in matches.values()) > 100
        and None in matches.values()
    )
