"""Change feed helpers. Changes can arrive late, out of order or more than once; duplicates share a ``change_id``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.operators.relational import Field, apply_layout
from firmlake.registry import DELETE, FEED_COLUMNS

# The order in which changes take effect.
CHANGE_ORDER = ("changed_at", "change_id")

LATE_HOURS = 48


def parse_change_feed(feed: DataFrame, layout: Sequence[Field]) -> DataFrame:
    """Rename and cast a feed's payload columns using ``layout``, keeping the feed metadata columns."""
    return apply_layout(feed, layout, keep=list(FEED_COLUMNS))


def is_delete() -> Column:
    """Return whether a change is a delete. All other change kinds contain the full new row."""
    return F.col("change_kind") == DELETE


def publication_delay_seconds() -> Column:
    """Return the seconds between a change's effective time and its first publication."""
    return (F.unix_micros("published_at") - F.unix_micros("changed_at")) / 1_000_000


def is_late(hours: int = LATE_HOURS) -> Column:
    """Return whether a change's publication delay exceeds ``hours``."""
    return publication_delay_seconds() > hours * 3600


def get_latest_changes(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest change per key by effective order. Uses an aggregation to support hot keys and streaming."""
    value_cols = [name for name in changes.columns if name not in key]
    latest = F.max(
        F.struct(
            *CHANGE_ORDER, *(name for name in value_cols if name not in CHANGE_ORDER)
        )
    )
    return (
        changes.groupBy(*key)
        .agg(latest.alias("last"))
        .select(*key, *(f"last.{name}" for name in value_cols))
    )
