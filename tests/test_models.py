"""Tests evaluating the models on holdout data."""

import random
from collections import Counter

import numpy as np
import pytest

from firmlake.models import jobs
from tests.support import row_multiset, select, write_extracts

HOLDOUT_PREDICATE = "coalesce(right(cnpj, 1) IN ('0', '5'), false)"
KNOWN_COLUMNS = {
    jobs.impute_size_code: (
        f"SELECT cnpj, if(cod_porte IN ('01', '03', '05'), cod_porte, NULL), {HOLDOUT_PREDICATE} FROM companies"
    ),
    jobs.estimate_capital: "SELECT cnpj FROM companies",
    jobs.legal_form_from_name: (
        f"SELECT cnpj, razao_social, natureza_juridica, {HOLDOUT_PREDICATE} FROM companies WHERE razao_social IS NOT NULL"
    ),
    jobs.partner_exit_risk: (
        f"SELECT cnpj, nome_socio, documento_socio, NOT bool_or(is_current), {HOLDOUT_PREDICATE} FROM partner_releases"
        " WHERE cnpj IS NOT NULL AND nome_socio IS NOT NULL GROUP BY 1, 2, 3 HAVING bool_or(NOT is_current)"
    ),
    jobs.company_segments: "SELECT cnpj, capital_social, qtde_socios FROM gold WHERE capital_social >= 0",
}


def split(predictions_df, label_col):
    labeled = predictions_df.toPandas().dropna(subset=label_col)
    return labeled[~labeled.held_out], labeled[labeled.held_out]


def test_size_predictions_beat_majority_baseline_on_large_sample(
    spark, large_sample_dir
):
    train, holdout = split(jobs.impute_size_code(spark, large_sample_dir), "known_size")
    baseline_accuracy = (holdout.known_size == train.known_size.mode()[0]).mean()
    assert (
        holdout.known_size == holdout.predicted_size
    ).mean() > baseline_accuracy + 0.23


def test_capital_estimates_beat_mean_baseline(spark, sample_dir):
    train, holdout = split(jobs.estimate_capital(spark, sample_dir), "log_capital")
    baseline_mae = (holdout.log_capital - train.log_capital.mean()).abs().mean()
    assert (
        holdout.log_capital - holdout.predicted_log_capital
    ).abs().mean() < 0.65 * baseline_mae


def test_exit_risk_exceeds_auc_threshold_and_is_calibrated(spark, sample_dir):
    _, holdout = split(jobs.partner_exit_risk(spark, sample_dir), "has_left")
    positive_scores = holdout.exit_risk[holdout.has_left]
    negative_scores = holdout.exit_risk[~holdout.has_left]
    assert (
        np.sign(
            np.subtract.outer(positive_scores.to_numpy(), negative_scores.to_numpy())
        ).mean()
        + 1
    ) / 2 > 0.62
    assert holdout.exit_risk.mean() == pytest.approx(holdout.has_left.mean(), abs=0.02)


def test_legal_form_classifier_learns_many_classes_from_rare_keywords(spark, tmp_path):
    rng = random.Random(0)
    words = [
        "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ", k=8)) for _ in range(1430)
    ]
    keywords, noise_words = words[:230], words[230:]
    examples = [
        (key, form, keyword)
        for form, keyword in enumerate(keywords)
        for key in ("1", "2", "3", "5")
    ]
    companies = [
        (key, f"{rng.choice(noise_words)} {keyword}", str(form))
        for key, form, keyword in examples
    ]
    companies += [
        ("1", " ".join(rng.choices(noise_words, k=4)), "2062") for _ in range(3000)
    ]
    data_dir = write_extracts(tmp_path, raw_companies=companies)
    _, holdout = split(jobs.legal_form_from_name(spark, data_dir), "known_form")
    assert len(holdout) == 230 and (holdout.known_form == holdout.predicted_form).all()


@pytest.mark.parametrize("extracts", ["sample_dir", "large_sample_dir"])
def test_segments_have_low_within_cluster_variance(spark, extracts, request):
    result = jobs.company_segments(spark, request.getfixturevalue(extracts)).toPandas()
    features = np.log1p(result[["capital_social", "qtde_socios"]].to_numpy(float))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(result.segment) == set(range(6))
    centroids = np.array(
        [features[result.segment == segment].mean(axis=0) for segment in range(6)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == result.segment).mean() > 0.99
    assert ((features - centroids[result.segment]) ** 2).sum() < 0.24 * (
        features**2
    ).sum()


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("job", KNOWN_COLUMNS, ids=lambda job: job.__name__)
def test_every_edge_case_row_gets_a_prediction(spark, odd_dir, job):
    result_df = job(spark, odd_dir)
    expected = select(odd_dir, KNOWN_COLUMNS[job])
    predictions_df = result_df.dropna(subset=result_df.columns[-1])
    assert row_multiset(
        predictions_df.select(result_df.columns[: len(expected[0])])
    ) == Counter(expected)


@pytest.mark.parametrize("training_forms", [["2062"], ["2062", "2135"]])
def test_holdout_rows_do_not_leak_into_training(spark, tmp_path, training_forms):
    companies = [("00000001", f"FORM {form}", form) for form in training_forms]
    companies += [("00000005", "HELD OUT", "9999")] * 50
    result_df = jobs.legal_form_from_name(
        spark, write_extracts(tmp_path, raw_companies=companies)
    )
    assert {row.predicted_form for row in result_df.collect()} == set(
        map(int, training_forms)
    )


@pytest.mark.parametrize("everyone_stays", [True, False])
def test_exit_risk_with_single_class_labels(spark, tmp_path, everyone_stays):
    prior_rows = [(str(n), "2", "NAME") for n in range(10)]
    data_dir = write_extracts(
        tmp_path,
        prior_partners=prior_rows,
        raw_partners=prior_rows if everyone_stays else [],
    )
    assert row_multiset(
        jobs.partner_exit_risk(spark, data_dir).select("exit_risk")
    ) == {(0.0 if everyone_stays else 1.0,): 10}


def test_empty_training_set_raises_error(spark, tmp_path):
    with pytest.raises(ValueError, match="known_size"):
        jobs.impute_size_code(
            spark, write_extracts(tmp_path, raw_companies=[("00000001",)])
        )


@pytest.mark.parametrize("job", KNOWN_COLUMNS, ids=lambda job: job.__name__)
def test_empty_input_returns_no_predictions(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()
