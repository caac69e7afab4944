"""Quality grading by ordinal regression with a cumulative logit link (McCullagh, 1980).

A text's score is a weighted sum of its hashed features, and ordered thresholds map the score to grades:
P(grade >= g) = sigmoid(score - threshold of g). The model is fitted on a bounded sample. It has a fixed size, so it is
serialized with the tasks and inference needs no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.llm import arrays
from firmlake.llm.training import (
    DEFAULT_MAX_VALUES,
    SparseFeatures,
    Sample,
    draw_sample,
)

_BUCKET_BITS = 20
_STEM_CHARS = 5
_LEARNING_RATE, _DAMPING = 2.0, 0.1
_MIN_THRESHOLD_GAP = 0.01

# Word shape encoding: each run of uppercase letters, other letters or digits collapses to a single symbol.
_WORD_SHAPE_PATTERNS = (
    (r"[\p{Ll}\p{Lo}\p{M}]+", "a"),
    (r"\p{Lu}+", "A"),
    (r"\p{N}+", "0"),
)
_SENTENCE_PUNCTUATION = "\"'()[].,:;!?"


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted ordinal regression model. ``grades`` are ascending, and each except the lowest has a threshold."""

    grades: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def grade(self, text: Column | str, min_grade: float) -> Column:
        """Predict the ``expected_grade`` of a whole text and its ``tail_probability``, P(grade >= ``min_grade``).

        Null or blank text gets the lowest grade with probability 1. A model fitted without any labels returns nulls.
        """

        def grade_texts(texts: pa.Array) -> pa.Array:
            columns = [pa.nulls(len(texts), pa.float64())] * 2
            if len(self.grades):
                probabilities = self._probabilities(text_bags(texts))
                columns = [
                    probabilities @ self.grades,
                    np.minimum(1, probabilities @ (self.grades >= min_grade)),
                ]
            return pa.StructArray.from_arrays(
                columns, ["expected_grade", "tail_probability"]
            )

        return arrays.apply_text_udf(
            grade_texts, text, "expected_grade double, tail_probability double"
        )

    def select(
        self, docs: DataFrame, min_grade: float, min_probability: float = 0.5
    ) -> DataFrame:
        """Filter to rows whose ``text`` is accepted, keeping all columns. Duplicate rows get the same result."""
        return docs.where(
            is_accepted(
                self.grade("text", min_grade)["tail_probability"], min_probability
            )
        )

    def _probabilities(self, features: SparseFeatures) -> np.ndarray:
        """Return a probability matrix with one row per text and one column per grade."""
        sizes = np.diff(features.offsets)
        rows = np.repeat(np.arange(len(sizes)), sizes)
        scores = np.bincount(
            rows, self.weights[features.buckets] * features.values, len(sizes)
        )
        tail_probabilities = (
            _sigmoid(scores[:, None] - self.thresholds) * (sizes > 0)[:, None]
        )
        return -np.diff(tail_probabilities, axis=1, prepend=1, append=0)


def fit_ordinal_model(
    rated_docs: DataFrame,
    max_rows: int = 6_000,
    l1_penalty: float = 0.03,
    n_steps: int = 200,
    max_values: int = DEFAULT_MAX_VALUES,
) -> OrdinalModel:
    """Fit a model to the ``text`` and numeric ``grade`` of at most ``max_rows`` rows by penalised maximum likelihood.

    ``l1_penalty`` applies to the feature weights. Rows without a grade or without words are ignored, duplicates count
    once, and a text with several grades counts once per grade. If the rows have more than ``max_values`` features in
    total, the row quota is reduced equally for all grades.
    """
    labelled = rated_docs.select("text", F.col("grade").cast("double").alias("label"))
    sample = draw_sample(labelled, text_bags, max_rows, max_values)
    weights = np.zeros(1 << _BUCKET_BITS, np.float32)
    if len(sample.classes) < 2:
        return OrdinalModel(sample.classes, weights, np.zeros(0))
    buckets, fitted_weights, thresholds = _maximise_likelihood(
        sample, l1_penalty, n_steps
    )
    weights[buckets] = fitted_weights
    return OrdinalModel(sample.classes, weights, thresholds)


def is_accepted(tail_probability: Column, min_probability: float = 0.5) -> Column:
    """Check that the probability is at least ``min_probability``. Nulls pass, as they give no reason to reject."""
    return F.coalesce(tail_probability >= min_probability, F.lit(True))


def text_bags(texts: pa.Array) -> SparseFeatures:
    """Extract hashed bag-of-words features: each word's lowercase form, stem and shape.

    The shape feature also encodes whether the word repeats the previous one. A feature's value is the square root of
    its relative frequency, so it does not grow with text length.
    """
    words = arrays.split_words(texts)
    normalized, shapes = (
        pc.utf8_lower(pc.ascii_trim(words.distinct, _SENTENCE_PUNCTUATION)),
        words.distinct,
    )
    for pattern, symbol in _WORD_SHAPE_PATTERNS:
        shapes = pc.replace_substring_regex(shapes, pattern, symbol)
    stems = pc.utf8_slice_codeunits(normalized, 0, _STEM_CHARS)
    features = [
        _hash_to_buckets(strings, seed)[words.codes]
        for seed, strings in enumerate((normalized, stems, shapes))
    ]

    n_words = np.diff(words.offsets)
    rows = np.repeat(np.arange(len(texts)), n_words)
    features[-1] ^= arrays.run_start_mask(words.codes) | arrays.run_start_mask(rows)
    keys, counts = np.unique(
        np.concatenate([rows << _BUCKET_BITS | part for part in features]),
        return_counts=True,
    )
    rows, buckets = np.divmod(keys, 1 << _BUCKET_BITS)
    return SparseFeatures(
        buckets,
        np.sqrt(counts / n_words[rows]),
        np.searchsorted(rows, np.arange(len(texts) + 1)),
    )


def _hash_to_buckets(strings: pa.Array, seed: int) -> np.ndarray:
    encoded = strings.dictionary_encode()
    buckets = arrays.hash_strings(encoded.dictionary, seed) >> (64 - _BUCKET_BITS)
    return buckets.astype(np.int64)[encoded.indices.to_numpy()]


class _NegativeLogLikelihood:
    """The negative log-likelihood of a sample, using mean-centred features that occur in more than one example."""

    def __init__(self, sample: Sample):
        features = sample.bags
        self._targets = sample.targets
        self._importance = sample.weights / sample.weights.mean()
        is_used = np.bincount(features.buckets) > 1
        entries = np.flatnonzero(is_used[features.buckets])
        self.buckets = np.flatnonzero(is_used)
        self._sizes = np.diff(np.searchsorted(entries, features.offsets))
        self._columns = (np.cumsum(is_used) - 1)[features.buckets[entries]]
        self._values = features.values[entries]
        self.means = np.bincount(self._columns, self._values) / len(self._targets)

    def gradient(self, weights: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Return the partial derivatives with respect to the weights, followed by those for the thresholds."""
        terms = np.append(
            weights.astype(np.float32)[self._columns] * self._values, np.float32(0)
        )
        scores = (
            np.add.reduceat(terms, arrays.lengths_to_offsets(self._sizes)[:-1])
            * (self._sizes > 0)
            - self.means @ weights
        )
        cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
        lower = cutpoints[self._targets]
        upper = cutpoints[self._targets + 1]
        prob_below = _sigmoid(lower - scores)
        prob_above = _sigmoid(scores - upper)
        gap_term = np.exp(lower - upper) / -np.expm1(lower - upper)

        score_grad = self._importance * (prob_above - prob_below)
        weight_grad = np.bincount(
            self._columns, np.repeat(score_grad, self._sizes) * self._values
        )
        lower_grad = np.bincount(
            self._targets, self._importance * (prob_below + gap_term)
        )
        neg_upper_grad = np.bincount(
            self._targets, self._importance * (prob_above + gap_term)
        )
        return np.concatenate(
            [
                weight_grad - self.means * score_grad.sum(),
                lower_grad[1:] - neg_upper_grad[:-1],
            ]
        )


def _maximise_likelihood(
    sample: Sample, l1_penalty: float, n_steps: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run proximal gradient descent with adaptive rates; return the used buckets, their weights and the thresholds."""
    loss = _NegativeLogLikelihood(sample)
    share_below = (
        np.cumsum(np.bincount(sample.targets, sample.weights))[:-1]
        / sample.weights.sum()
    )
    weights = np.zeros(len(loss.buckets))
    thresholds = np.log(share_below / (1 - share_below))
    momentum = 0.0
    second_moment = 0.0
    spacing = _MIN_THRESHOLD_GAP * np.arange(len(thresholds))
    for step in range(n_steps):
        gradient = loss.gradient(weights, thresholds)
        momentum = 0.9 * momentum + 0.1 * gradient
        second_moment = 0.95 * second_moment + 0.05 * gradient**2
        rates = (
            _LEARNING_RATE * (1 - step / n_steps) / (np.sqrt(second_moment) + _DAMPING)
        )
        weights, thresholds = np.split(
            np.concatenate([weights, thresholds]) - rates * momentum, [len(weights)]
        )
        weights = np.sign(weights) * np.maximum(
            0, np.abs(weights) - l1_penalty * rates[: len(weights)]
        )
        thresholds = np.maximum.accumulate(thresholds - spacing) + spacing
    return loss.buckets, weights, thresholds + loss.means @ weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(values / 2))
