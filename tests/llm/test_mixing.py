import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from firmlake.llm import jobs, recipe
from firmlake.llm.mixing import OTHER, Dimension, Mixture, rake
from firmlake.operators.skew import BROADCAST_SETTING
from tests.llm.support import documents, read_rows, split
from tests.support import row_multiset, settings

SHARES = {
    "source": {"web": 0.4, "books": 0.4, OTHER: 0.2},
    "lang": {"en": 0.5, "de": 0.5},
}


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with correlated source and language, using ``n_chars`` as the token count."""
    rng, rows = random.Random(0), []
    for doc_id, source in enumerate(
        rng.choices(["web", "books", "news", None], [70, 20, 5, 5], k=20_000)
    ):
        lang = "en" if rng.random() < (0.8 if source == "web" else 0.4) else "de"
        rows.append((doc_id, "text", lang, source, rng.randint(1, 100)))
    return documents(spark, rows)


def fit(docs, shares, budget):
    dimensions = {
        name: Dimension(F.col(name), target_shares)
        for name, target_shares in shares.items()
    }
    return Mixture.fit(docs, dimensions, F.col("n_chars"), budget)


def test_sample_matches_target_marginals(docs):
    mixture = fit(docs, SHARES, budget=0.3)
    sample_df = mixture.sample(docs)
    assert mixture.deviation <= 1e-9 and sample_df.columns == docs.columns
    assert (
        row_multiset(sample_df)
        == row_multiset(mixture.sample(docs.repartition(7)))
        != row_multiset(mixture.sample(docs, seed=1))
    )

    sample_pdf = sample_df.toPandas().replace({"news": OTHER, None: OTHER})
    assert sample_pdf.n_chars.sum() == pytest.approx(
        0.3 * docs.agg(F.sum("n_chars")).first()[0], rel=0.03
    )
    for name, target_shares in SHARES.items():
        assert dict(
            sample_pdf.groupby(name).n_chars.sum() / sample_pdf.n_chars.sum()
        ) == pytest.approx(target_shares, abs=0.02)


def test_rare_value_is_fully_sampled_and_unlisted_values_are_excluded(docs):
    rates = fit(
        docs, {"source": {"web": 1, "news": 1, "absent": 1}}, budget=0.4
    ).rates.toPandas()
    probabilities = {row.cell["source"]: row.probability for row in rates.itertuples()}
    assert probabilities == pytest.approx({"news": 1, OTHER: 0, "web": 0.5}, abs=0.02)
    assert rates.probability @ rates.n_tokens == pytest.approx(
        0.4 * rates.n_tokens.sum()
    )


def test_high_cardinality_dimensions_match_per_value_marginals(spark, any_scale):
    word_counts = [2_000] + [4] * 999 + [2] * 1_400
    rows = [
        (n, "word " * n_words, f"lang {n // 6 if n else 'hot'}", f"source {n}", 0)
        for n, n_words in enumerate(word_counts)
    ]
    docs = documents(spark, rows)
    for varying_col, constant_col in (("source", "lang"), ("lang", "source")):
        input_df = docs.withColumn(constant_col, F.lit("same"))
        draws_df = recipe.calibrate_default_mixture(input_df).draw(input_df)
        draws_pdf = draws_df.select(
            f"row.{varying_col}",
            recipe.count_words("row.text").alias("n_tokens"),
            "probability",
        ).toPandas()
        weights = (
            draws_pdf.groupby(varying_col).n_tokens.sum() ** recipe.MIXTURE_EXPONENT
        )
        expected_tokens = (
            (draws_pdf.n_tokens * draws_pdf.probability)
            .groupby(draws_pdf[varying_col])
            .sum()
        )
        assert np.allclose(
            expected_tokens,
            recipe.MIXTURE_BUDGET * sum(word_counts) * weights / weights.sum(),
        )


@pytest.mark.parametrize("shares", [None, {"web": 1, "news": 1, "absent": 1}])
def test_distributed_fit_matches_in_memory_fit(
    spark, docs, shares, as_if_large, monkeypatch
):
    def fit_rates():
        dimensions = {
            "source": Dimension(F.col("source"), shares, 0.2),
            "lang": Dimension(F.col("lang"), exponent=0.5),
        }
        mixture = Mixture.fit(
            docs, dimensions, F.col("n_chars"), budget=0.4, max_sweeps=2
        )
        return {"deviation": mixture.deviation} | {
            row.cell: row.probability for row in mixture.rates.collect()
        }

    with settings(spark, {BROADCAST_SETTING: str(1 << 20)}):
        in_memory_rates = fit_rates()
    monkeypatch.delattr("firmlake.llm.mixing.rake")
    assert (
        fit_rates() == pytest.approx(in_memory_rates, rel=1e-9)
        and 1 in in_memory_rates.values()
    )


def test_documents_without_tokens_are_never_sampled(spark, any_scale):
    docs = documents(spark, [(1, "", None, None, 0)])
    assert row_multiset(
        fit(docs, {"source": None}, budget=0.5).rates.select("probability")
    ) == {(0.0,): 1}


def test_raking_fully_samples_all_cells_of_a_saturated_value():
    cell_totals = np.array([9_999.0, 1, 10_000, 90_000])
    margins = [
        (np.array([0, 0, 1, 1]), np.array([1e4, 1e4])),
        (np.array([0, 1, 0, 1]), np.array([15e3, 5e3])),
    ]
    probabilities, deviation = rake(
        cell_totals, margins, tolerance=1e-9, max_sweeps=1_000
    )
    assert deviation <= 1e-9 and list(probabilities[:2]) == [1, 1]


def test_raking_preserves_corpus_odds_ratio():
    cell_totals = np.array([400.0, 100, 100, 200])
    margins = [
        (np.array([0, 0, 1, 1]), np.array([50.0, 50])),
        (np.array([0, 1, 0, 1]), np.array([30.0, 70])),
    ]
    (a, b, c, d), deviation = rake(
        cell_totals, margins, tolerance=1e-12, max_sweeps=100
    )
    assert deviation <= 1e-12 and a * d == pytest.approx(b * c)


def test_raking_reports_deviation_for_conflicting_targets():
    margins = [
        (np.array([0, 1]), np.array([10.0, 90])),
        (np.array([0, 1]), np.array([50.0, 50])),
    ]
    probabilities, deviation = rake(
        np.array([100.0, 100]), margins, tolerance=1e-9, max_sweeps=1_000
    )
    assert deviation == pytest.approx(0.4) and list(probabilities) == pytest.approx(
        [0.5, 0.5]
    )


def test_job_returns_one_row_per_input_row(spark, any_corpus):
    rows = read_rows(any_corpus, "documents", "doc_id", "text")
    result_df = jobs.corpus_mixture(spark, any_corpus).selectExpr(
        "doc_id", "n_tokens", "probability BETWEEN 0 AND 1"
    )
    assert row_multiset(result_df) == Counter(
        (doc_id, len(split(text)), True) for doc_id, text in rows
    )


def test_job_meets_token_budget_and_rebalances_languages(spark, sample_dir):
    result_pdf = jobs.corpus_mixture(spark, sample_dir).toPandas()
    expected_tokens = (
        (result_pdf.n_tokens * result_pdf.probability).groupby(result_pdf.lang).sum()
    )
    weights = result_pdf.groupby("lang").n_tokens.sum() ** recipe.MIXTURE_EXPONENT
    assert np.allclose(
        expected_tokens,
        recipe.MIXTURE_BUDGET * result_pdf.n_tokens.sum() * weights / weights.sum(),
        rtol=1e-4,
    )
