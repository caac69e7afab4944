"""Tests comparing name matching with brute-force results. All names and document numbers are synthetic."""

import math
import random
import statistics
import string
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from firmlake.definitions import load_sql_definition
from firmlake.matching import edits, jobs
from firmlake.matching.minhash import find_candidate_pairs
from firmlake.matching.trigrams import trigram_similarity
from firmlake.network import sisters
from firmlake.network.jobs import shared_partner_pairs
from tests.support import row_multiset, run_sql, select, write_extracts


def test_name_variants_match_reference_for_skewed_document_key(
    spark, tmp_path, any_scale
):
    rng, names = random.Random(2), []
    for length in [*range(1, 15), 40, 3000] * 2:
        base_chars = rng.choices("ABC", k=length)
        for n_edits in (0, 1, 1, 2, 2, 2, 2, 2, 3, 3):
            chars = base_chars.copy()
            for _ in range(n_edits):
                position = rng.randrange(len(chars) + 1)
                chars[position : position + rng.randrange(2)] = rng.choice(
                    ["", "A", "b", "Ç"]
                )
            names.append("".join(chars))
    data_dir = write_extracts(
        tmp_path, raw_partners=[("1", "2", name, "***123456**") for name in names]
    )
    expected = run_sql(data_dir, load_sql_definition("matching/partner_name_variants"))
    assert row_multiset(jobs.partner_name_variants(spark, data_dir)) == row_multiset(
        expected
    )


def test_long_common_prefix_does_not_cause_quadratic_candidates(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(8)
    names = [
        "MARIA APARECIDA " + "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ", k=7))
        for _ in range(1500)
    ]
    for name in names[:40]:
        names += [
            name[1:],
            name[:-2],
            f"{name}AB",
            f"X{name[1:-1]}",
            name.replace("I", "Y", 2),
            name.lower(),
        ]
    data_dir = write_extracts(
        tmp_path, raw_partners=[("1", "2", name, "***123456**") for name in names]
    )
    find_pairs = edits.pairs_sharing_signature
    candidates = []
    monkeypatch.setattr(
        edits,
        "pairs_sharing_signature",
        lambda *args: candidates.append(find_pairs(*args)) or candidates[0],
    )
    expected = run_sql(data_dir, load_sql_definition("matching/partner_name_variants"))
    assert row_multiset(jobs.partner_name_variants(spark, data_dir)) == row_multiset(
        expected
    )
    assert candidates[0].distinct().count() < 10 * len(names)


def test_high_degree_partner_does_not_generate_candidate_pairs(
    spark, tmp_path, monkeypatch
):
    partners = [
        (f"{n:04d}", "2", name, "***123456**")
        for n in range(2000)
        for name in ("NOMINEE", f"OWNER {n // 2}")
    ]
    find_pairs = sisters.pairs_sharing_signature
    candidates = []
    monkeypatch.setattr(
        sisters,
        "pairs_sharing_signature",
        lambda df: candidates.append(find_pairs(df)) or candidates[0],
    )
    pairs_df = shared_partner_pairs(
        spark, write_extracts(tmp_path, raw_partners=partners)
    )
    assert row_multiset(pairs_df) == Counter(
        (f"{n:04d}", f"{n + 1:04d}", 2, 1.0) for n in range(0, 2000, 2)
    )
    assert candidates[0].count() == 1000


@pytest.mark.parametrize("extracts", ["sample_dir", "odd_dir", "empty_dir"])
def test_similar_names_have_no_false_positives_and_high_recall(
    spark, extracts, request
):
    data_dir = request.getfixturevalue(extracts)
    names_query = "SELECT FOLD_NAME(razao_social) AS name, min(cnpj) FROM companies WHERE cnpj IS NOT NULL GROUP BY 1"
    min_key_by_name = dict(
        select(data_dir, f"FROM ({names_query}) WHERE length(name) > 2")
    )
    trigrams = {
        name: {name[n : n + 3] for n in range(len(name) - 2)}
        for name in sorted(min_key_by_name)
    }
    expected = set()
    for (a, trigrams_a), (b, trigrams_b) in combinations(trigrams.items(), 2):
        n_shared = len(trigrams_a & trigrams_b)
        if 9 * n_shared >= 4 * (len(trigrams_a) + len(trigrams_b)):
            expected.add(
                (
                    a,
                    b,
                    min_key_by_name[a],
                    min_key_by_name[b],
                    n_shared / len(trigrams_a | trigrams_b),
                )
            )
    actual = row_multiset(jobs.similar_company_names(spark, data_dir))
    assert actual <= Counter(expected)
    assert len(actual) >= 0.97 * len(expected)


def test_similarity_uses_distinct_trigrams_of_full_name(spark):
    expected = {
        ("ABAB A", "ABAB"): 2 / 4,
        ("AAAA", "AAA"): 1.0,
        ("ABC", "BCD"): 0.0,
        ("A" * 6000 + "B", "A" * 6000 + "C"): 1 / 3,
    }
    pairs_df = spark.createDataFrame(list(expected), "a string, b string").coalesce(1)
    actual = row_multiset(
        pairs_df.withColumn("similarity", trigram_similarity(F.col("a"), F.col("b")))
    )
    assert {(a, b): similarity for a, b, similarity in actual} == expected


def test_common_tokens_yield_few_candidates_without_losing_matches(spark):
    rng = random.Random(4)
    prefixes = [
        "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ", k=16)) for _ in range(3000)
    ]
    rows = [
        (2 * n + variant, f"{prefix} COMERCIO E SERVICOS LTDA{'S' * variant}")
        for n, prefix in enumerate(prefixes)
        for variant in (0, 1)
    ]
    candidates = row_multiset(
        find_candidate_pairs(spark.createDataFrame(rows, "item bigint, name string"))
    )
    assert len(candidates) < 0.02 * math.comb(len(rows), 2)
    assert sum(a // 2 == b // 2 for a, b in candidates) == len(prefixes)


def test_high_recall_for_large_clusters_just_above_similarity_threshold(
    spark, tmp_path
):
    rng = random.Random(5)
    prefixes = [
        "LABORATORIO PROGRESSO LTDA FILIAL ",
        "TRANSPORTADORA VALE DO SUL UNIDADE N ",
        "COOPERATIVA AGRICOLA BOM JESUS POSTO ",
        "FARMACIA E DROGARIA POPULAR LOJA NUM ",
    ]
    alphabet = string.ascii_uppercase + string.digits
    clusters = [
        sorted({prefix + "".join(rng.choices(alphabet, k=4)) for _ in range(420)})
        for prefix in prefixes
    ]
    data_dir = write_extracts(
        tmp_path,
        raw_companies=[("1", name) for cluster in clusters for name in cluster],
    )
    actual = set(
        row_multiset(
            jobs.similar_company_names(spark, data_dir).select("name_a", "name_b")
        )
    )
    for cluster in clusters:
        trigrams = {
            name: {name[n : n + 3] for n in range(len(name) - 2)} for name in cluster
        }
        similarity = {
            (a, b): len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b])
            for a, b in combinations(cluster, 2)
        }
        expected = {pair for pair, score in similarity.items() if score >= 0.8}
        assert 0.8 <= statistics.median(similarity.values()) <= 0.82
        assert len(actual & expected) >= 0.97 * len(expected)
        actual -= expected
    assert not actual


PERSON = "***123456**"
ABROAD = (None, "37", None, "013", "***777777**")
PARTNERS = {
    "ana": [
        ("1", "2", "ANA MARIA LIMA", PERSON),
        ("2", "X", " ana  mária lima", f" {PERSON}"),
        ("3", "2", "ANA MARIA LIMMA", PERSON[1:]),
        ("4", "2", 'ANA "NINA" MARIA LIMA', PERSON),
        ("5", "2", "ANA MARIA LIMA DOS SANTOS", PERSON),
        ("1", "2", "ANA MARIA LIMA", None),
        ("2", "2", None, PERSON),
        ("3", "2", "N/D", PERSON),
    ],
    "a namesake with other digits": [("6", "2", "ANA MARIA LIMA", "***654321**")],
    "a namesake who could be either": [("7", "2", "ANA MARIA LIMA", "***000000**")],
    "another person with the same digits": [
        ("8", "2", "JOSÉ DE SOUZA", PERSON),
        ("9", "2", "JOSE DE SOUZA", "***000000**"),
    ],
    "no name, and no lead in the company": [("10", "2", None, PERSON)],
    "a holding": [
        ("1", "1", "ALFA S.A.", "12345678000195"),
        ("2", "1", "ALFA RENOMEADA", "12345678000276"),
        (None, "1", None, "12345678000195 "),
    ],
    "another company of that name": [("3", "1", "ALFA S.A.", "87654321000100")],
    "a foreigner": [
        ("1", "3", "ИВАН ПЕТРОВ", *ABROAD),
        ("2", "3", "Иван Петрав", *ABROAD),
        ("3", None, "ИВАН ПЕТРОВ", *ABROAD[:-1], "***888888**"),
    ],
    "another foreigner with that representative": [
        ("1", "3", "ОЛЬГА СМИРНОВА", *ABROAD)
    ],
    "a name that is continued": [
        ("1", "2", "ANA MARIA SILVA COSTA", "***222222**"),
        ("2", "2", "ANA MARIA SILVA COSTA JUNIOR", "***222222**"),
    ],
    "a name that opens like it and sorts first": [
        ("3", "2", "ANA MARIA SILVA ALVES", "***222222**")
    ],
    "a short name": [("1", "3", "王伟", None, "37", None, "160", "***333333**")],
    "a short name two edits away": [
        ("2", "3", "李娜", None, "37", None, "249", "***333333**")
    ],
    "a short name from the same country": [
        ("3", "3", "张敏", None, "37", None, "160", "***333333**")
    ],
    "a foreigner whose country is not always given": [
        ("1", "3", "JOHANN SCHMIDT", None, "37", None, "023", "***333333**"),
        ("2", "3", "JOHANN SCHMIDT", None, "37", None, None, "***333333**"),
    ],
    "a like name from another country": [
        ("3", "3", "JOHAN SCHMIDT", None, "37", None, "764", "***333333**")
    ],
    "a company whose number is once mistyped": [
        ("1", "1", "ALFA LTDA", "11222333000181"),
        ("2", "1", "ALFA LTDA.", "11222333000199"),
        ("3", "1", "ALVA LTDA", "11222333000100"),
    ],
    "a company whose wrong number has that key": [
        ("4", "1", "OMEGA MINERACAO SA", "11222333999999")
    ],
    "nothing at all": [(None, None, None, None)],
}


def test_resolved_identities_match_ground_truth(spark, tmp_path, any_scale):
    rows = [row for mentions in PARTNERS.values() for row in mentions]
    data_dir = write_extracts(
        tmp_path, raw_partners=rows[1:] * 2, prior_partners=rows[:3]
    )
    result_df = jobs.resolve_partner_identities(spark, data_dir)
    row_by_mention = {}
    mentions_by_partner = defaultdict(set)
    for row in result_df.collect():
        row_by_mention[row[:3]] = row
        mentions_by_partner[row.partner_id].add(row[:3])
    expected = [
        {(row[0], row[2], row[3]) for row in mentions} for mentions in PARTNERS.values()
    ]
    assert set(map(frozenset, mentions_by_partner.values())) == set(
        map(frozenset, expected)
    )
    assert result_df.count() == len(rows)
    assert row_by_mention["2", None, PERSON].canonical_name == "ANA MARIA LIMA"
    assert row_by_mention["1", "ANA MARIA LIMA", PERSON][-2:] == (True, False)


def generate_mentions(n_partners):
    """Yield (true partner ID, row) pairs with document collisions, typos, name suffixes and missing documents."""
    rng = random.Random(6)
    words = [
        "".join(rng.choices("ABCDEILMNORSTU", k=rng.randint(3, 8))) for _ in range(60)
    ]
    for partner_id in range(n_partners):
        name = " ".join(rng.choices(words, k=3))
        document = f"***{rng.randint(1, 400):06d}**"
        country = str(rng.randint(1, 5))
        for mention_index in range(rng.randint(1, 5)):
            position = rng.randrange(len(name))
            typo = f"{name[:position]}X{name[position + 1 :]}"
            spelling = (
                rng.choice([name, name.lower(), typo, f"{name} FILHO"])
                if mention_index
                else name
            )
            company = f"{partner_id}-{mention_index}"
            if partner_id % 10 == 0:
                yield partner_id, (
                    company,
                    "3",
                    spelling,
                    None,
                    "37",
                    None,
                    country,
                    document,
                )
            else:
                yield partner_id, (
                    company,
                    "2",
                    spelling,
                    document if rng.random() < 0.97 else "***000000**",
                )


def test_generated_partners_are_resolved_with_high_precision_and_recall(
    spark, tmp_path
):
    mentions = list(generate_mentions(3000))
    true_ids = {row[0]: partner_id for partner_id, row in mentions}
    result_df = jobs.resolve_partner_identities(
        spark, write_extracts(tmp_path, raw_partners=[row for _, row in mentions])
    )
    predicted_ids = dict(row_multiset(result_df.select("cnpj", "partner_id")).keys())

    def count_pairs(labels):
        return sum(math.comb(size, 2) for size in Counter(labels).values())

    n_true_positives = count_pairs(
        (true_ids[mention], predicted_ids[mention]) for mention in true_ids
    )
    assert n_true_positives / count_pairs(predicted_ids.values()) > 0.995
    assert n_true_positives / count_pairs(true_ids.values()) > 0.96


@pytest.mark.parametrize("extracts", ["odd_dir", "empty_dir"])
def test_every_mention_gets_exactly_one_identity(spark, extracts, request):
    data_dir = request.getfixturevalue(extracts)
    result_df = jobs.resolve_partner_identities(spark, data_dir).dropna(
        subset="partner_id"
    )
    mentions = select(
        data_dir,
        "SELECT DISTINCT cnpj, nome_socio, documento_socio FROM partner_releases",
    )
    assert row_multiset(
        result_df.select("cnpj", "nome_socio", "documento_socio")
    ) == Counter(mentions)
