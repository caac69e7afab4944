"""Test Naive Bayes against a reference implementation of its formula. All tokens are synthetic."""

import math
import random
import re
from collections import Counter

import pytest

from firmlake.models.bayes import predict_naive_bayes
from firmlake.operators.skew import BROADCAST_SETTING
from firmlake.scratch import save
from tests.support import row_multiset, get_physical_plan, settings


def predict_label(training_rows, tokens):
    class_counts = Counter(label for _, label, _ in training_rows)

    def score(label):
        prior = class_counts[label] / len(training_rows)
        token_counts = [
            sum(
                token in row_tokens and label == row_label
                for row_tokens, row_label, _ in training_rows
            )
            for token in tokens
        ]
        return sum(
            round(log_term * 1e6)
            for log_term in [
                math.log(prior),
                *(math.log1p(n / (100 * prior)) for n in token_counts),
            ]
        )

    return max(sorted(class_counts), key=score)


@pytest.mark.parametrize(
    "broadcast_bytes",
    [0, 3_000, 1 << 20],
    ids=["no_token", "some_tokens", "all_tokens"],
)
def test_matches_reference_without_shuffling_scores_at_any_broadcast_threshold(
    spark, broadcast_bytes
):
    rng = random.Random(0)
    token_lists = [
        sorted({f"t{int(rng.paretovariate(0.5)) + n % 5}" for _ in range(4)})
        for n in range(400)
    ]
    training_rows = [(tokens, n % 5, 1) for n, tokens in enumerate(token_lists[:300])]
    items = list(enumerate([*token_lists[250:], [], ["unseen"]]))
    with settings(
        spark,
        {
            BROADCAST_SETTING: str(broadcast_bytes),
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        predictions_df = predict_naive_bayes(
            spark.createDataFrame(
                training_rows, "tokens array<string>, label int, weight long"
            ),
            save(spark.createDataFrame(items, "item int, tokens array<string>")),
        )
        assert not re.search(
            r"Exchange hashpartitioning\(item#\d+, label",
            get_physical_plan(predictions_df),
        )
        assert row_multiset(predictions_df) == Counter(
            (item, predict_label(training_rows, tokens)) for item, tokens in items
        )
