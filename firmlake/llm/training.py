"""Size-bounded stratified sampling of labelled texts for classifier training."""

from collections.abc import Callable
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmlake.llm.arrays import list_offsets, apply_text_udf
from firmlake.llm.corpus import sanitize_text, deterministic_uniform
from firmlake.llm.staging import materialize
from firmlake.operators.skew import balanced_join

DEFAULT_MAX_VALUES = 1 << 24

_EXCERPT_CHARS = 200


class SparseFeatures(NamedTuple):
    """Sparse feature vectors in CSR layout: ``offsets[i]:offsets[i + 1]`` slices text ``i``'s buckets and values."""

    buckets: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def of(self, text_index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the buckets and values of one text."""
        span = slice(self.offsets[text_index], self.offsets[text_index + 1])
        return self.buckets[span], self.values[span]

    def to_arrow(self) -> pa.Array:
        flat_arrays = (self.buckets.astype(np.int32), self.values.astype(np.float32))
        list_arrays = [
            pa.ListArray.from_arrays(self.offsets, array) for array in flat_arrays
        ]
        return pa.StructArray.from_arrays(list_arrays, ["buckets", "values"])

    @classmethod
    def from_arrow(cls, features: pa.Array) -> Self:
        buckets, values = features.flatten()
        return cls(
            buckets.flatten().to_numpy(),
            values.flatten().to_numpy(),
            list_offsets(buckets),
        )


class Sample(NamedTuple):
    """Training examples in pseudo-random order.

    Each has the label ``classes[target]``, represents ``weight`` input rows, and includes a mid-text excerpt.
    """

    bags: SparseFeatures
    classes: np.ndarray
    targets: np.ndarray
    weights: np.ndarray
    excerpts: list[str]


def draw_sample(
    labelled: DataFrame,
    featurize: Callable[[pa.Array], SparseFeatures],
    max_rows: int,
    max_values: int = DEFAULT_MAX_VALUES,
) -> Sample:
    """Collect features for at most ``max_rows`` distinct (``text``, ``label``) examples, computed on the full text.

    Sampling is stratified with an equal quota per label, so minority classes stay represented. It is based on a hash
    of the text and independent of partitioning. Examples with a null label or text, or no features, are dropped.
    If the feature count would exceed ``max_values`` (8 bytes each), the quota is lowered equally for all labels.
    Labels under the quota keep all their examples; the others are downsampled and their weights increased.
    """
    examples = labelled.select("label", "text").dropna()
    label_counts = materialize(examples.groupBy("label").count())
    rate = F.least(F.lit(1.0), max_rows / max(1, label_counts.n_rows) / F.col("count"))
    candidates = balanced_join(examples, label_counts, "label").withColumns(
        {"rate": rate, "draw": deterministic_uniform("text", "label")}
    )
    sampled = candidates.where(F.col("draw") < F.col("rate")).dropDuplicates(["draw"])

    features_col = apply_text_udf(
        lambda texts: featurize(texts).to_arrow(),
        "text",
        "buckets array<int>, values array<float>",
    )
    repartitioned = sampled.repartition(
        labelled.sparkSession.sparkContext.defaultParallelism
    )
    excerpt_start = F.greatest(
        F.lit(1), F.shiftright(F.length("text") - _EXCERPT_CHARS, 1)
    )
    excerpt = F.substring(sanitize_text(), excerpt_start, _EXCERPT_CHARS).alias(
        "excerpt"
    )
    featurized = materialize(
        repartitioned.select(
            "draw", "label", "rate", excerpt, features_col.alias("bag")
        )
    )
    non_empty = featurized.frame.where(F.size("bag.buckets") > 0)
    sample = (
        _sample_round_robin(non_empty, max_rows, max_values).toArrow().sort_by("draw")
    )
    featurized.discard()

    classes, targets = np.unique(sample["label"].to_numpy(), return_inverse=True)
    features = SparseFeatures.from_arrow(sample["bag"].combine_chunks())
    weights = (
        sample["n_drawn"].to_numpy()
        / np.bincount(targets)[targets]
        / sample["rate"].to_numpy()
    )
    return Sample(features, classes, targets, weights, sample["excerpt"].to_pylist())


def _sample_round_robin(
    examples: DataFrame, max_rows: int, max_values: int
) -> DataFrame:
    """Sample round-robin across labels until either limit is reached. ``n_drawn`` is the label's input row count."""
    label_window = Window.partitionBy("label")
    rank = F.row_number().over(label_window.orderBy("draw"))
    n_drawn = F.count("*").over(label_window)
    ranked = examples.select(
        "draw",
        rank.alias("turn"),
        n_drawn.alias("n_drawn"),
        F.size("bag.buckets").alias("size"),
    )
    candidates = ranked.orderBy("turn", "draw").limit(max_rows).toArrow()
    selected = candidates.select(["draw", "n_drawn"]).slice(
        0, np.count_nonzero(np.cumsum(candidates["size"]) <= max_values)
    )
    return examples.join(
        F.broadcast(examples.sparkSession.createDataFrame(selected)), "draw"
    )
