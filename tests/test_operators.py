import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from firmlake.operators.ordering import OrderedGroups, top_n_per_group
from firmlake.operators.pairs import pairs_sharing_signature
from firmlake.operators.relational import preview, require_non_empty
from firmlake.operators.skew import (
    BROADCAST_SETTING,
    HOT_KEY_SETTING,
    balanced_join,
    find_hot_keys,
    with_group_aggregates,
)
from firmlake.scratch import save
from tests.support import row_multiset, max_partition_size, get_physical_plan, settings

SHUFFLE_ONLY_CONF = {
    HOT_KEY_SETTING: "1000",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def skewed(spark):
    """Return a 30,000-row DataFrame in which a third of the keys are null."""
    return spark.range(30_000, numPartitions=32).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).alias("key"), "id"
    )


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join(spark, as_if_large, how, null_safe):
    left = spark.createDataFrame(
        [(key, n % 2) for key in (1, 2, None) for n in range(9)] + [(3, 0)],
        "key int, x int",
    )
    right = spark.createDataFrame(
        [(1, "a"), (1, "b"), (None, "c"), (3, "d"), (4, "e")], "key bigint, y string"
    )
    expected = left.join(
        right,
        left.key.eqNullSafe(right.key) if null_safe else left.key == right.key,
        how,
    )
    assert len(find_hot_keys(left, ["key"])) == 3
    assert row_multiset(
        balanced_join(left, right, "key", how, null_safe=null_safe)
    ) == row_multiset(expected.drop(right.key))


def test_skew_join_rejects_join_types_unsafe_to_salt(skewed):
    with pytest.raises(ValueError, match="full"):
        balanced_join(skewed, skewed, "key", "full")


def test_salted_join_distributes_hot_key_across_partitions(spark, skewed):
    with settings(spark, SHUFFLE_ONLY_CONF):
        key_counts = skewed.groupBy("key").count()
        assert max_partition_size(skewed.join(key_counts, "key", "left")) > 10_000
        assert (
            max_partition_size(balanced_join(skewed, key_counts, "key", "left")) < 3_000
        )


def test_salt_is_deterministic_when_lost_shuffle_output_is_recomputed(spark, skewed):
    with settings(spark, SHUFFLE_ONLY_CONF):
        partitions = (
            balanced_join(skewed, skewed.groupBy("key").count(), "key", "left")
            .rdd.glom()
            .map(set)
        )
        before = partitions.collect()
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        assert partitions.collect() == before


@pytest.mark.parametrize(
    "content", ["x" * 100, list(range(12))], ids=["text", "numbers"]
)
def test_lookup_is_broadcast_only_below_threshold(spark, skewed, content):
    lookup = spark.range(1000).select(
        F.col("id").alias("key"), F.lit(content).alias("content")
    )
    for threshold, is_broadcast in (("1000000", True), ("100000", False)):
        with settings(spark, SHUFFLE_ONLY_CONF | {BROADCAST_SETTING: threshold}):
            assert (
                "BroadcastHashJoin"
                in get_physical_plan(balanced_join(skewed, save(lookup), "key"))
            ) == is_broadcast


def test_rows_of_unknown_size_are_never_broadcast(spark, skewed):
    nested = save(
        spark.range(1).select(
            F.col("id").alias("key"), F.array(F.lit("text")).alias("items")
        )
    )
    with settings(spark, SHUFFLE_ONLY_CONF):
        assert "Broadcast" not in get_physical_plan(
            balanced_join(skewed, nested, "key")
        )


def test_group_aggregates_match_window_without_partition_skew(spark, skewed):
    aggregates = {"n": F.count("*"), "last": F.max("id")}
    with settings(spark, SHUFFLE_ONLY_CONF):
        windowed = skewed.withColumns(
            {
                name: agg.over(Window.partitionBy("key"))
                for name, agg in aggregates.items()
            }
        )
        result = with_group_aggregates(skewed, ["key"], **aggregates)
        assert row_multiset(result) == row_multiset(windowed)
        assert (
            max_partition_size(result) < 3_000 < 10_000 < max_partition_size(windowed)
        )


def test_ordered_groups_match_window_functions(spark, any_scale):
    rng = random.Random(3)
    data = [
        (
            rng.choice([None, None, "hot", "hot", str(n // 2)]),
            n,
            rng.choice([None] * 20 + [n]),
        )
        for n in range(300)
    ]
    df = spark.createDataFrame(
        [*data, ("hot", None, 7)], "key string, place int, value int"
    )
    window = Window.partitionBy("key").orderBy("place")
    value = F.col("value")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = window.rowsBetween(1, Window.unboundedFollowing)
    expected = df.select(
        "*",
        F.coalesce(F.sum(value).over(preceding), F.lit(0)),
        F.last(value, ignorenulls=True).over(preceding),
        F.first(value, ignorenulls=True).over(following),
    )
    groups = OrderedGroups.of(df, ["key"], ["place"])
    result = (
        groups.with_total_before("total", value)
        .with_previous("previous", value)
        .with_next("next", value)
    )
    assert row_multiset(result.rows()) == row_multiset(expected)


def test_ordered_groups_distribute_hot_key_across_partitions(spark, skewed):
    with settings(spark, SHUFFLE_ONLY_CONF):
        ranked = (
            OrderedGroups.of(skewed, ["key"], ["id"])
            .with_total_before("position", F.lit(1))
            .rows()
        )
        assert max_partition_size(ranked) < 3_000
        assert ranked.where("key IS NULL AND position <> id / 3").isEmpty()


def test_top_n_applies_partial_limit_before_shuffle(skewed):
    top = top_n_per_group(skewed, ["key"], [F.desc("id")], 2)
    assert "Partial" in get_physical_plan(top).split("Exchange")[1]
    assert row_multiset(top.where("key IS NULL")) == {
        (None, 29_997, 1): 1,
        (None, 29_994, 2): 1,
    }


def test_tiling_emits_each_pair_once_per_signature(spark, any_scale):
    groups = {"large": range(23), "small": (1, 2), "single": (5,)}
    rows = [(signature, item) for signature in groups for item in groups[signature]]
    signatures = spark.createDataFrame(rows, "signature string, item int")
    expected = Counter(
        pair for items in groups.values() for pair in combinations(items, 2)
    )
    assert row_multiset(pairs_sharing_signature(signatures, tile_items=4)) == expected


def test_probe_rows_are_not_paired_with_each_other(spark):
    rows = [
        (0, 1, True),
        (0, 2, False),
        (0, 2, True),
        (0, 3, True),
        (9, 4, True),
        (9, 5, True),
    ]
    signatures = spark.createDataFrame(
        rows, "signature int, item int, is_probe boolean"
    )
    assert row_multiset(pairs_sharing_signature(signatures)) == {(1, 2): 1, (2, 3): 1}


def test_require_non_empty_accepts_all_null_row(spark):
    df = spark.createDataFrame([(None,)], "key string")
    assert require_non_empty(df, "keys") is df
    with pytest.raises(ValueError, match="keys"):
        require_non_empty(df.dropna(), "keys")


def test_preview_avoids_global_sort(skewed):
    assert preview(skewed, 5).count() == 5
    assert "TakeOrderedAndProject" in get_physical_plan(preview(skewed, 5, ["key"]))
