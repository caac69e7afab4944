"""Sample a corpus to match target token shares across several dimensions, such as source, language and topic.

Spark sums the tokens in each cell, a combination of one value per dimension. Iterative proportional fitting, or raking
(Deming and Stephan, 1940), then adjusts the cells' sampling rates until every dimension matches its target marginal,
and each document is sampled at its cell's rate. The number of cells is unbounded: rates are fitted in memory if the
cells are small enough to broadcast, and otherwise with the same algorithm on Spark.
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.llm.corpus import sanitize_text, deterministic_uniform
from firmlake.llm.staging import materialize
from firmlake.operators.skew import balanced_join, fits_broadcast, with_group_aggregates
from firmlake.scratch import MaterializedFrame

OTHER = "(other)"

_MAX_FACTOR = 1e12


@dataclass(frozen=True)
class Dimension:
    """A stratification dimension, with a target token share for each ``value``.

    ``shares`` sets the targets explicitly, as relative weights. If omitted, each value's target is its current share
    raised to ``exponent``: 1 preserves the shares and 0 makes them uniform. Nulls and values missing from ``shares``
    are grouped as ``OTHER``, which may also have a share. Every other value has its own target.
    """

    value: Column
    shares: Mapping[str, float] | None = None
    exponent: float = 1.0


@dataclass(frozen=True)
class Mixture:
    """Calibrated sampling rates.

    ``rates`` holds ``n_tokens`` and ``probability`` for each ``cell``. ``deviation`` is the largest remaining
    difference between an expected share and its target; it exceeds the tolerance if the dimensions' targets conflict.
    """

    cell: Column
    rates: DataFrame
    deviation: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        dimensions: Mapping[str, Dimension],
        n_tokens: Column,
        budget: float,
        tolerance: float = 1e-9,
        max_sweeps: int = 1_000,
    ) -> Self:
        """Fit sampling rates that select the fraction ``budget`` of all tokens.

        A value with fewer tokens than its target is sampled in full, and the shortfall is spread proportionally over
        the others. Null and negative token counts are treated as 0. Cells without tokens get probability 0, and empty
        input produces no cells.
        """
        cell = F.struct(
            *(_label(dimension).alias(name) for name, dimension in dimensions.items())
        ).alias("cell")
        cells = materialize(
            _sum_tokens(
                docs.select(cell, F.greatest(n_tokens, F.lit(0)).alias("n_tokens")),
                F.col("cell"),
            )
        )
        fit_rates = (
            _fit_rates_in_memory
            if fits_broadcast(docs.sparkSession, cells.n_bytes)
            else _fit_rates_on_spark
        )
        return cls(cell, *fit_rates(cells, dimensions, budget, tolerance, max_sweeps))

    def draw(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Return each ``row`` of ``docs`` as a struct, with its ``cell``, ``probability`` and ``sampled`` flag.

        The random draw depends only on ``doc_id``, ``text`` and the seed, so duplicate rows get the same result.
        Cells not seen during fitting have probability 0.
        """
        random_value = deterministic_uniform("doc_id", "text", F.lit(seed)).alias(
            "chance"
        )
        rates = materialize(self.rates.select("cell", "probability"))
        # Materializing makes the cell's fields nullable, and a salted join needs the same key type on both sides.
        cell = self.cell.cast(rates.frame.schema["cell"].dataType).alias("cell")
        joined = balanced_join(
            docs.select(F.struct("*").alias("row"), cell, random_value),
            rates,
            "cell",
            "left",
        )
        joined = joined.fillna({"probability": 0.0})
        return joined.select(
            "row",
            "cell",
            "probability",
            (F.col("chance") < F.col("probability")).alias("sampled"),
        )

    def sample(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Return the sampled rows with all their columns."""
        return self.draw(docs, seed).where("sampled").select("row.*")


def topic_by_keywords(
    text: Column | str, topics: Mapping[str, Sequence[str]], default: str
) -> Column:
    """Return the first topic with a keyword anywhere in the text, or ``default``, for corpora without topic labels."""
    content = sanitize_text(text)
    matches = [
        F.when(reduce(operator.or_, map(content.contains, keywords)), topic)
        for topic, keywords in topics.items()
    ]
    return F.coalesce(*matches, F.lit(default))


def rake(
    cell_tokens: np.ndarray,
    margins: Sequence[tuple[np.ndarray, np.ndarray]],
    tolerance: float,
    max_sweeps: int,
) -> tuple[np.ndarray, float]:
    """Return each cell's sampling probability and the largest deviation from a target share.

    A margin pairs each cell's value index with each value's token target. A cell's probability is the product of one
    factor per margin, capped at 1; in later sweeps the other cells compensate for capped ones. Cells of a value that
    must be sampled in full start at the maximum factor, because they would otherwise converge to 1 very slowly.
    """
    is_exhausted = np.any(
        [
            (targets >= np.bincount(codes, cell_tokens))[codes]
            for codes, targets in margins
        ],
        axis=0,
    )
    factors, deviation = (
        np.where(is_exhausted, _MAX_FACTOR, 1.0) * (cell_tokens > 0),
        0.0,
    )

    def sum_expected_tokens(codes: np.ndarray) -> np.ndarray:
        return np.bincount(codes, np.minimum(1, factors) * cell_tokens)

    for _ in range(max_sweeps if cell_tokens.any() else 0):
        for codes, targets in margins:
            expected_tokens = sum_expected_tokens(codes)
            ratios = np.divide(
                targets,
                expected_tokens,
                out=np.ones(len(targets)),
                where=expected_tokens > 0,
            )
            factors = np.minimum(factors * ratios[codes], _MAX_FACTOR)
        errors = (
            np.abs(sum_expected_tokens(codes) - targets).max() / max(targets.sum(), 1)
            for codes, targets in margins
        )
        if (deviation := max(errors)) <= tolerance:
            break
    return np.minimum(1, factors), float(deviation)


def _sum_tokens(df: DataFrame, key: Column) -> DataFrame:
    return df.groupBy(key).agg(F.sum("n_tokens").cast("double").alias("n_tokens"))


def _label(dimension: Dimension) -> Column:
    value = dimension.value.cast("string")
    has_target = (
        value.isNotNull()
        if dimension.shares is None
        else value.isin(list(dimension.shares))
    )
    return F.when(has_target, value).otherwise(OTHER)


def _fit_rates_in_memory(
    cells: MaterializedFrame,
    dimensions: Mapping[str, Dimension],
    budget: float,
    tolerance: float,
    max_sweeps: int,
) -> tuple[DataFrame, float]:
    table = cells.frame.toArrow().sort_by("cell")
    cell_tokens = table["n_tokens"].to_numpy()
    margins = [
        _compute_marginal_targets(labels, cell_tokens, dimension, budget)
        for labels, dimension in zip(
            table["cell"].flatten(), dimensions.values(), strict=True
        )
    ]
    probabilities, deviation = rake(cell_tokens, margins, tolerance, max_sweeps)
    rates = table.append_column("probability", pa.array(probabilities))
    return cells.frame.sparkSession.createDataFrame(rates), deviation


def _compute_marginal_targets(
    labels: pa.ChunkedArray,
    cell_tokens: np.ndarray,
    dimension: Dimension,
    budget: float,
) -> tuple[np.ndarray, np.ndarray]:
    names, codes = np.unique(
        labels.cast(pa.large_binary()).to_numpy(), return_inverse=True
    )
    available = np.bincount(codes, cell_tokens)
    if dimension.shares is None:
        weights = available**dimension.exponent
    else:
        weights = np.array(
            [dimension.shares.get(name.decode(), 0.0) for name in names], np.float64
        )

    # Allocate in the order in which values run out of tokens, so each shortfall is redistributed to the rest.
    targets = np.zeros(len(names))
    remaining_tokens = budget * cell_tokens.sum()
    order = np.flatnonzero(weights > 0)
    order = order[np.argsort(available[order] / weights[order])]
    for code, remaining_weight in zip(
        order, np.cumsum(weights[order][::-1])[::-1], strict=True
    ):
        targets[code] = min(
            available[code], remaining_tokens * weights[code] / remaining_weight
        )
        remaining_tokens -= targets[code]
    return codes, targets


def _fit_rates_on_spark(
    cells: MaterializedFrame,
    dimensions: Mapping[str, Dimension],
    budget: float,
    tolerance: float,
    max_sweeps: int,
) -> tuple[DataFrame, float]:
    """Run the ``rake`` algorithm on Spark, tracking each cell's ``factor`` and its value and target per dimension."""
    margins = {f"value_{index}": f"goal_{index}" for index in range(len(dimensions))}
    for (value_col, target_col), (name, dimension) in zip(
        margins.items(), dimensions.items(), strict=True
    ):
        cells = cells.select("*", F.col("cell")[name].alias(value_col))
        targets = _compute_token_targets(cells.frame, value_col, dimension, budget)
        cells = _advance(
            cells,
            balanced_join(
                cells,
                targets.select(value_col, F.col("goal").alias(target_col)),
                value_col,
            ),
        )
        targets.discard()

    is_exhausted = reduce(
        operator.or_, (F.col(target_col)["is_spent"] for target_col in margins.values())
    )
    initial_factor = (
        F.when(F.col("n_tokens") == 0, 0.0)
        .when(is_exhausted, _MAX_FACTOR)
        .otherwise(1.0)
    )
    cells = cells.select("*", initial_factor.alias("factor"))
    deviation = 0.0
    probability = F.least("factor", F.lit(1.0))
    expected_tokens = F.sum(probability * F.col("n_tokens"))
    all_margins = F.array(
        *(
            F.struct(F.col(v).alias("value"), F.col(t).alias("goal"))
            for v, t in margins.items()
        )
    )
    error = F.abs(expected_tokens - F.max("col.goal.target")) / F.max("col.goal.total")
    for _ in range(max_sweeps):
        for value_col, target_col in margins.items():
            ratio = F.when(
                F.col("reached") > 0, F.col(target_col)["target"] / F.col("reached")
            ).otherwise(1.0)
            factor = F.least(F.col("factor") * ratio, F.lit(_MAX_FACTOR))
            with_totals = with_group_aggregates(
                cells, [value_col], reached=expected_tokens
            )
            cells = _advance(
                cells, with_totals.withColumn("factor", factor).drop("reached")
            )
        by_value = cells.frame.select(
            "n_tokens", "factor", F.posexplode(all_margins)
        ).groupBy("pos", "col.value")
        if (
            deviation := by_value.agg(error.alias("gap")).agg(F.max("gap")).first()[0]
            or 0.0
        ) <= tolerance:
            break
    return (
        cells.frame.select("cell", "n_tokens", probability.alias("probability")),
        deviation,
    )


def _compute_token_targets(
    cells: DataFrame, value_col: str, dimension: Dimension, budget: float
) -> MaterializedFrame:
    """Compute a ``goal`` struct for each value of a dimension.

    It holds the token ``target``, whether that exhausts the value (``is_spent``), and the ``total`` of all targets.
    """
    available = F.col("n_tokens")
    weight = F.col("weight")
    if dimension.shares is None:
        share = available**dimension.exponent
    else:
        explicit_shares = (
            F.when(F.col(value_col) == name, float(share))
            for name, share in dimension.shares.items()
        )
        share = F.coalesce(*explicit_shares, F.lit(0.0))
    totals = materialize(
        _sum_tokens(cells, F.col(value_col)).withColumn("weight", share),
        n_tokens=F.sum(available),
    )
    token_budget = budget * (totals.metrics["n_tokens"] or 0.0)

    # Water-filling: raise the tokens per unit of weight to compensate for exhausted values until no more run out.
    tokens_per_weight, prev_n_exhausted = 0.0, -1
    while True:
        is_exhausted = (weight > 0) & (available <= tokens_per_weight * weight)
        aggs = (
            F.count_if(is_exhausted),
            F.sum(F.when(is_exhausted, available)),
            F.sum(F.when(~is_exhausted, weight)),
        )
        n_exhausted, allocated, remaining_weight = (
            totals.frame.where(weight > 0).agg(*aggs).first()
        )
        if n_exhausted == prev_n_exhausted or not remaining_weight:
            break
        tokens_per_weight = max(
            tokens_per_weight, (token_budget - (allocated or 0.0)) / remaining_weight
        )
        prev_n_exhausted = n_exhausted

    target = F.when(
        weight > 0, F.least(available, tokens_per_weight * weight)
    ).otherwise(0.0)
    targets = totals.frame.select(
        value_col, target.alias("target"), (target >= available).alias("is_spent")
    )
    saved_targets = _advance(totals, targets, total=F.sum("target"))
    total = F.lit(max(saved_targets.metrics["total"] or 0.0, 1.0)).alias("total")
    return saved_targets.select(
        value_col, F.struct("target", "is_spent", total).alias("goal")
    )


def _advance(
    previous: MaterializedFrame, df: DataFrame, **metrics: Column
) -> MaterializedFrame:
    """Materialize ``df``, then discard the previous result it was computed from."""
    saved = materialize(df, **metrics)
    previous.discard()
    return saved
