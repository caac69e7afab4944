"""Exact order statistics for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.operators.ordering import OrderedGroups
from firmlake.operators.skew import balanced_join
from firmlake.scratch import save


def rank_distinct_values(
    df: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Return one row per group and distinct value, with its frequency and ascending rank within the group.

    ``n_copies`` counts the rows with that value, ``n_below`` those with a smaller value, and ``n_values`` all
    non-null values in the group. Null also gets a row but does not count toward the ranks.
    """
    value_counts = df.groupBy(*keys, value_column).agg(F.count("*").alias("n_copies"))
    weight = F.when(F.col(value_column).isNotNull(), F.col("n_copies")).otherwise(0)
    ordered = OrderedGroups.of(value_counts, keys, [value_column])
    totals = save(ordered.rows().groupBy(*keys).agg(F.sum(weight).alias("n_values")))
    return balanced_join(
        ordered.with_total_before("n_below", weight).rows(),
        totals,
        keys,
        null_safe=True,
    )


def percentile_position(n: Column, percent: int) -> Column:
    """Compute ``ceil(n * percent / 100)`` without floating-point error."""
    return F.call_function("div", n * percent + 99, F.lit(100))


def discrete_percentile(value_column: str, percent: int) -> Column:
    """Aggregate ``rank_distinct_values`` output to the value at rank ``ceil(n * percent / 100)`` (no interpolation)."""
    position = percentile_position(F.col("n_values"), percent)
    return F.max(F.when(F.col("n_below") < position, F.col(value_column)))
