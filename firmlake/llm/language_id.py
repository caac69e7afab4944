"""Language identification from averaged embeddings of hashed subwords and a linear softmax (Joulin et al., 2017).

The model is trained with stochastic gradient descent on a bounded sample. Its size is fixed by its hyperparameters,
so it is serialized with each task and prediction requires no shuffle.
"""

import math
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.llm.arrays import (
    generate_odd_multipliers,
    lengths_to_offsets,
    apply_text_udf,
)
from firmlake.llm.training import (
    DEFAULT_MAX_VALUES,
    SparseFeatures,
    Sample,
    draw_sample,
)

UNDETERMINED = "und"

_BUCKET_BITS = 17
_MAX_SUBWORD_LENGTH = 4
_LEARNING_RATE = 0.5
_MIN_STEPS = 4_000
_CALIBRATION_SHARE = 0.2
_SNIPPET_WORDS = (1, 2, 4, 8)


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with one ``embeddings`` row per subword bucket and one ``output`` column per language.

    Logits are divided by ``temperature``, which is scaled up for short texts and doubles at ``shortness`` distinct
    subwords. Predictions with a probability at or below ``min_score`` are rejected.
    """

    languages: list[str]
    embeddings: np.ndarray
    output: np.ndarray
    temperature: float = 1.0
    shortness: float = 0.0
    min_score: float = 0.5

    def predict(self, text: Column | str) -> Column:
        """Return the most likely ``lang`` for the full text, its calibrated ``score`` and an ``accepted`` flag.

        Ties are broken by language sort order. Text that is null or contains no letters gets 'und' with score 0.
        """
        return apply_text_udf(
            self._predict_texts, text, "lang string, score double, accepted boolean"
        )

    def _predict_texts(self, texts: pa.Array) -> pa.Array:
        features = subword_bags(texts)
        lang_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        n_subwords = np.diff(features.offsets)
        valid_rows = np.flatnonzero(n_subwords)
        if self.languages and len(valid_rows):
            probabilities = self.probabilities(
                np.array([self.logits(*features.of(row)) for row in valid_rows]),
                n_subwords[valid_rows],
            )
            lang_indices[valid_rows], scores[valid_rows] = probabilities.argmax(
                axis=1
            ), probabilities.max(axis=1)
        langs = pa.array([*self.languages, UNDETERMINED], pa.string()).take(
            lang_indices
        )
        return pa.StructArray.from_arrays(
            [langs, scores, scores > self.min_score], ["lang", "score", "accepted"]
        )

    def logits(self, buckets: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
        """Compute one logit per language from the mean embedding of a bag of subwords."""
        return (
            frequencies @ self.embeddings.take(buckets, axis=0) @ self.output
        ).astype(np.float64)

    def probabilities(self, logits: np.ndarray, n_subwords: np.ndarray) -> np.ndarray:
        """Convert each row of logits to calibrated probabilities."""
        return _softmax(
            logits / (self.temperature * (1 + self.shortness / n_subwords[:, None]))
        )


def fit_language_model(
    docs: DataFrame,
    max_rows: int = 4_000,
    embedding_dim: int = 16,
    n_epochs: int = 3,
    target_precision: float = 0.99,
    max_values: int = DEFAULT_MAX_VALUES,
) -> LanguageModel:
    """Train on ``text`` and ``lang`` from at most ``max_rows`` rows, skipping rows with no label or no letters.

    20% of the sample is held out to calibrate the scores and choose a rejection threshold at which accepted
    predictions reach ``target_precision``. With no usable training data, the model predicts 'und' for every text.
    If the total feature count exceeds ``max_values``, the row quota is reduced equally for every language.
    """
    sample = draw_sample(
        docs.select("text", F.col("lang").alias("label")),
        subword_bags,
        max_rows,
        max_values,
    )
    rng = np.random.default_rng(0)
    output_weights = rng.normal(
        0, 1 / math.sqrt(embedding_dim), (embedding_dim, len(sample.classes))
    )
    # Initialize embeddings to zero so that subwords unseen in training do not favor any language.
    embeddings = np.zeros((1 << _BUCKET_BITS, embedding_dim), np.float32)
    model = LanguageModel(
        sample.classes.tolist(), embeddings, output_weights.astype(np.float32)
    )
    if not model.languages:
        return model

    rows_by_language = [
        np.flatnonzero(sample.targets == target)
        for target in range(len(sample.classes))
    ]
    calibration_rows = np.concatenate(
        [rows[: int(len(rows) * _CALIBRATION_SHARE)] for rows in rows_by_language]
    )
    train_rows = np.setdiff1d(np.arange(len(sample.targets)), calibration_rows)
    n_epochs = max(n_epochs, math.ceil(_MIN_STEPS / len(train_rows)))
    _run_sgd(
        model,
        sample,
        np.concatenate([rng.permutation(train_rows) for _ in range(n_epochs)]),
    )
    return (
        _calibrate_model(model, sample, calibration_rows, target_precision)
        if len(calibration_rows)
        else model
    )


def subword_bags(texts: pa.Array) -> SparseFeatures:
    """Hash each text's character n-grams (n = 1 to 4) into buckets and return each bucket's relative frequency.

    Text is lowercased, each run of non-letters is collapsed to one space, and both ends are padded with one space.
    """
    code_points = [
        np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
        for text in pc.utf8_lower(texts).to_pylist()
    ]
    is_letter = _build_letter_table(
        np.concatenate([np.zeros(1, np.uint32), *code_points])
    )
    multipliers = generate_odd_multipliers(_MAX_SUBWORD_LENGTH).astype(np.uint32)
    buckets = [np.zeros(0, np.uint32)]
    frequencies = [np.zeros(0, np.float32)]
    for text in code_points:
        letter_mask = is_letter[text]
        keep_mask = letter_mask | np.roll(letter_mask, 1)
        keep_mask[0] = letter_mask.any()
        characters = (text * letter_mask)[keep_mask] + np.uint32(1)
        hashes = [characters * multipliers[0]]
        for length in range(1, _MAX_SUBWORD_LENGTH):
            hashes.append((hashes[-1][:-1] ^ characters[length:]) * multipliers[length])
        distinct_buckets, counts = np.unique(
            np.concatenate(hashes) >> (32 - _BUCKET_BITS), return_counts=True
        )
        buckets.append(distinct_buckets)
        frequencies.append((counts / counts.sum()).astype(np.float32))
    return SparseFeatures(
        np.concatenate(buckets),
        np.concatenate(frequencies),
        lengths_to_offsets([len(chunk) for chunk in buckets[1:]]),
    )


def _run_sgd(model: LanguageModel, sample: Sample, row_order: np.ndarray) -> None:
    """Run one SGD step per example. Per-embedding AdaGrad rates let rare subwords train as fast as common ones."""
    squared_grad_sums = np.full(len(model.embeddings), 1e-12, np.float32)
    for step, row in enumerate(row_order):
        buckets, frequencies = sample.bags.of(row)
        vectors = model.embeddings.take(buckets, axis=0)
        hidden = frequencies @ vectors
        error = _softmax(hidden @ model.output)
        error[sample.targets[row]] -= 1
        gradient = model.output @ error
        learning_rate = _LEARNING_RATE * (1 - step / len(row_order))
        model.output[:] -= (
            learning_rate / (1 + hidden @ hidden) * np.outer(hidden, error)
        )
        squared_grad_sums[buckets] += frequencies**2 * (gradient @ gradient)
        model.embeddings[buckets] = vectors - np.outer(
            learning_rate * frequencies / np.sqrt(squared_grad_sums[buckets]), gradient
        )


def _calibrate_model(
    model: LanguageModel, sample: Sample, rows: np.ndarray, target_precision: float
) -> LanguageModel:
    """Fit the temperature and rejection threshold on full texts plus snippets, since errors come from short texts."""
    excerpts = [(sample.excerpts[row].split(), row) for row in rows]
    snippets = [
        (" ".join(words[1 : 1 + n_words]), row)
        for words, row in excerpts
        for n_words in _SNIPPET_WORDS
    ]
    snippet_features = subword_bags(pa.array([text for text, _ in snippets]))
    examples = [(sample.bags.of(row), row) for row in rows]
    examples += [
        (snippet_features.of(i), snippets[i][1])
        for i in np.flatnonzero(np.diff(snippet_features.offsets))
    ]
    logits = np.array([model.logits(*bag) for bag, _ in examples])
    n_subwords = np.array([len(bag[0]) for bag, _ in examples])
    labels = sample.targets[[row for _, row in examples]]

    def log_loss(candidate: LanguageModel) -> float:
        return -np.log(
            candidate.probabilities(logits, n_subwords)[np.arange(len(labels)), labels]
            + 1e-12
        ).mean()

    param_grid = product(
        np.geomspace(0.05, 5, 21).tolist(), np.geomspace(1, 4096, 25).tolist()
    )
    best_model = min(
        (
            replace(model, temperature=temperature, shortness=shortness)
            for temperature, shortness in param_grid
        ),
        key=log_loss,
    )
    scores = best_model.probabilities(logits, n_subwords).max(axis=1)

    # Choose the threshold on the shorter half of the examples only, so easy texts cannot mask errors on hard ones.
    short_indices = np.flatnonzero(n_subwords <= np.median(n_subwords))
    ranked_indices = short_indices[np.argsort(-scores[short_indices])]
    n_errors = np.cumsum((logits.argmax(axis=1) != labels)[ranked_indices])
    # Add a margin for sampling noise. With too few examples to estimate precision, rely on the calibrated score itself.
    precisions = 1 - (n_errors + np.sqrt(n_errors + 1)) / np.arange(
        1, len(ranked_indices) + 1
    )
    n_accepted = np.flatnonzero(precisions >= target_precision).max(initial=-1) + 1
    max_rejected_score = scores[ranked_indices[n_accepted:]].max(
        initial=model.min_score
    )
    return replace(
        best_model, min_score=min(target_precision, float(max_rejected_score))
    )


def _build_letter_table(code_points: np.ndarray) -> np.ndarray:
    table = np.zeros(code_points.max() + 1, bool)
    table[code_points] = True
    distinct_code_points = np.flatnonzero(table)
    table[distinct_code_points] = np.asarray(
        pc.utf8_is_alpha(pa.array(map(chr, distinct_code_points), pa.string()))
    )
    return table


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
