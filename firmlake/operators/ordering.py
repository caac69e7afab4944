"""Skew-resistant window operations (ranks, running totals, lag/lead) that spread hot groups across tasks.

A regular window sorts each group in a single task. Here, hot groups are first range-partitioned into buckets.
The window runs per bucket, and the carry-over from preceding buckets comes from a one-row-per-bucket summary.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from firmlake.operators.skew import (
    equi_join,
    find_hot_keys,
    is_hot_key,
    get_shuffle_parallelism,
)
from firmlake.scratch import save

_BUCKET_COLUMN = "_slice"
_CARRY_COLUMN = "_carry"
# Windows hash-partition buckets across tasks, so the load is balanced only with several buckets per task.
_BUCKETS_PER_TASK = 4


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``, ascending with nulls first. Create instances with ``of``.

    The ``order`` columns must uniquely identify each row within its group.
    """

    _sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    _has_slices: bool

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "OrderedGroups":
        """Detect hot groups and range-partition them into buckets of roughly equal size."""
        materialized = save(df)
        hot_keys = find_hot_keys(materialized, keys)
        unbucketed = materialized.frame.withColumn(
            _BUCKET_COLUMN, F.lit(None).cast("int")
        )
        if not hot_keys:
            return cls(unbucketed, keys, order, False)
        n_buckets = _BUCKETS_PER_TASK * get_shuffle_parallelism(df.sparkSession)
        partitioned = materialized.frame.where(
            is_hot_key(keys, hot_keys)
        ).repartitionByRange(n_buckets, *keys, *order)
        # Range boundaries are sampled. Materialize the result so that rows and summaries use the same buckets.
        bucketed = save(
            partitioned.withColumn(_BUCKET_COLUMN, F.spark_partition_id())
        ).frame
        return cls(
            unbucketed.where(~is_hot_key(keys, hot_keys)).unionByName(bucketed),
            keys,
            order,
            True,
        )

    def rows(self) -> DataFrame:
        """Return the DataFrame, including any columns added so far."""
        return self._sliced.drop(_BUCKET_COLUMN)

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter the rows; subsequent operations see only those that match."""
        return replace(self, _sliced=self._sliced.where(condition))

    def with_total_before(self, name: str, weight: Column) -> "OrderedGroups":
        """Add the sum of ``weight`` over the group's preceding rows. A weight of 1 gives the zero-based position."""
        zero = F.lit(0)
        return self._scan(
            name,
            weight,
            F.sum,
            F.sum(weight),
            lambda a, b: F.nvl(a, zero) + F.nvl(b, zero),
            F.asc,
        )

    def with_previous(self, name: str, value: Column) -> "OrderedGroups":
        """Add the last non-null value among the group's preceding rows."""
        last_in_bucket = F.max_by(
            value, F.when(value.isNotNull(), F.struct(*self.order))
        )
        return self._scan(
            name, value, _last_non_null, last_in_bucket, F.coalesce, F.asc
        )

    def with_next(self, name: str, value: Column) -> "OrderedGroups":
        """Add the first non-null value among the group's following rows."""
        first_in_bucket = F.min_by(
            value, F.when(value.isNotNull(), F.struct(*self.order))
        )
        return self._scan(
            name, value, _last_non_null, first_in_bucket, F.coalesce, F.desc
        )

    def _scan(
        self,
        name: str,
        value: Column,
        accumulate: Callable[[Column], Column],
        bucket_summary: Column,
        combine: Callable[[Column, Column], Column],
        direction: Callable[[str], Column],
    ) -> "OrderedGroups":
        """Compute an exclusive prefix scan in the given sort direction, first within buckets and then across them."""
        within_bucket = accumulate(value).over(
            _preceding_rows_window(
                [*self.keys, _BUCKET_COLUMN], [direction(c) for c in self.order]
            )
        )
        if not self._has_slices:
            return replace(
                self,
                _sliced=self._sliced.withColumn(
                    name, combine(within_bucket, F.lit(None))
                ),
            )
        by_bucket = self._sliced.where(F.col(_BUCKET_COLUMN).isNotNull()).groupBy(
            *self.keys, _BUCKET_COLUMN
        )
        across_buckets = accumulate(F.col(_CARRY_COLUMN)).over(
            _preceding_rows_window(self.keys, [direction(_BUCKET_COLUMN)])
        )
        carryovers = by_bucket.agg(bucket_summary.alias(_CARRY_COLUMN)).withColumn(
            _CARRY_COLUMN, across_buckets
        )
        # Safe to broadcast: at most one row per hot key plus one per range partition, regardless of input size.
        df = self._sliced.withColumn(name, within_bucket)
        df = equi_join(
            df,
            F.broadcast(carryovers),
            [*self.keys, _BUCKET_COLUMN],
            "left",
            null_safe=True,
        )
        return replace(
            self,
            _sliced=df.withColumn(
                name, combine(F.col(name), F.col(_CARRY_COLUMN))
            ).drop(_CARRY_COLUMN),
        )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a one-based ``position`` column.

    For ``n`` below 1000, Spark applies the limit in each task before the shuffle, so hot groups do not cause skew.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", position).where(F.col("position") <= n)


def assign_sequential_ids(
    df: DataFrame, keys: Sequence[str], name: str, last_id: int = 0
) -> DataFrame:
    """Assign consecutive IDs from ``last_id + 1`` to materialized rows with unique keys, stable across task retries.

    Rows are hash-bucketed by key and numbered within each bucket. There are only a few bucket offsets per task.
    """
    bucketed = df.withColumn(
        _BUCKET_COLUMN,
        F.pmod(
            F.xxhash64(*keys),
            _BUCKETS_PER_TASK * get_shuffle_parallelism(df.sparkSession),
        ),
    )
    n_preceding = F.zeroifnull(
        F.sum("count").over(_preceding_rows_window([], [F.col(_BUCKET_COLUMN)]))
    )
    offsets = (
        bucketed.groupBy(_BUCKET_COLUMN)
        .count()
        .select(_BUCKET_COLUMN, (n_preceding + last_id).alias(_CARRY_COLUMN))
    )
    row_id = F.col(_CARRY_COLUMN) + F.row_number().over(
        Window.partitionBy(_BUCKET_COLUMN).orderBy(*keys)
    )
    return (
        bucketed.join(F.broadcast(offsets), _BUCKET_COLUMN)
        .withColumn(name, row_id)
        .drop(_BUCKET_COLUMN, _CARRY_COLUMN)
    )


def _preceding_rows_window(keys: Sequence[str], order: Sequence[Column]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _last_non_null(value: Column) -> Column:
    return F.last(value, ignorenulls=True)
