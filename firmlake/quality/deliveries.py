"""Delivery-level checks: distribution drift between releases and change feed timeliness."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.changes.feeds import is_late, publication_delay_seconds
from firmlake.changes.releases import union_releases
from firmlake.functions.conversions import utc_day
from firmlake.operators.skew import with_group_aggregates
from firmlake.scratch import save

# Wide enough for any row count, and narrow enough that the product of two counts is exact.
_COUNT_TYPE = "decimal(18,0)"


def measure_drift(
    prior: DataFrame, current: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compare the value distributions of string columns between two releases, treating null as a value.

    ``drift`` is the total variation distance: the fraction of rows that would have to change value for the
    distributions to match. It is near 0 for a healthy release, near 1 when fields have shifted or been recoded,
    and null if either release is empty.
    """
    unpivoted = union_releases(prior, current, columns).unpivot(
        "is_current", None, "column_name", "value"
    )
    counts = unpivoted.groupBy("column_name", "value").agg(
        F.count_if(~F.col("is_current")).alias("n_prior"),
        F.count_if("is_current").alias("n_current"),
    )
    n_prior = F.col("n_prior")
    n_current = F.col("n_current")
    totals = {"prior_rows": F.sum(n_prior), "current_rows": F.sum(n_current)}
    prior_rows, current_rows = (F.col(name).cast(_COUNT_TYPE) for name in totals)
    scaled_drift = F.sum(
        F.greatest(n_current * prior_rows - n_prior * current_rows, F.lit(0))
    )
    return (
        with_group_aggregates(save(counts), ["column_name"], **totals)
        .groupBy("column_name", *totals)
        .agg(
            F.count_if(n_prior == 0).alias("n_new_values"),
            F.count_if(n_current == 0).alias("n_vanished_values"),
            F.try_divide(
                scaled_drift.cast("double"), (prior_rows * current_rows).cast("double")
            ).alias("drift"),
        )
    )


def audit_feed(feed: DataFrame) -> DataFrame:
    """Report distinct changes, redeliveries, late changes and the maximum delay per UTC publication date."""
    changes = feed.groupBy("change_id", "changed_at", "published_at").agg(
        F.count("*").alias("n_deliveries")
    )
    return changes.groupBy(utc_day(F.col("published_at")).alias("published_on")).agg(
        F.count("*").alias("n_changes"),
        F.sum(F.col("n_deliveries") - 1).alias("n_redeliveries"),
        F.count_if(is_late()).alias("n_late"),
        F.max(publication_delay_seconds()).alias("max_delay_seconds"),
    )
