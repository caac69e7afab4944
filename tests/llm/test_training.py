import numpy as np
import pytest

from firmlake.llm.language_id import fit_language_model
from firmlake.llm.quality import fit_ordinal_model, text_bags
from firmlake.llm.training import draw_sample


@pytest.fixture(scope="module")
def labelled(spark):
    """Synthetic single-word texts with imbalanced labels: one majority, one rare and one very rare class."""
    labels = ["0"] * 5_000 + ["1"] * 40 + ["2"] * 2
    return spark.createDataFrame(
        [(f"word{n}", label) for n, label in enumerate(labels)],
        "text string, label string",
    )


def test_feature_limit_lowers_quota_equally_for_all_labels(labelled):
    baseline_sample = draw_sample(labelled, text_bags, max_rows=150)
    capped_sample = draw_sample(
        labelled,
        text_bags,
        max_rows=150,
        max_values=22 * len(baseline_sample.bags.of(0)[0]),
    )
    assert list(np.bincount(capped_sample.targets)) == [10, 10, 2]
    assert np.allclose(
        np.bincount(capped_sample.targets, capped_sample.weights),
        np.bincount(baseline_sample.targets, baseline_sample.weights),
    )


@pytest.mark.parametrize(("max_values", "labels"), [(0, []), (100, ["0", "1", "2"])])
def test_language_and_quality_models_respect_feature_limit(
    labelled, max_values, labels
):
    assert (
        fit_language_model(
            labelled.toDF("text", "lang"), max_values=max_values
        ).languages
        == labels
    )
    assert list(
        fit_ordinal_model(labelled.toDF("text", "grade"), max_values=max_values).grades
    ) == list(map(float, labels))
