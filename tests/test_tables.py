import random
import shutil
from collections import Counter

import pytest
from pyspark.errors import PySparkException

from firmlake.operators.lookup import sort_partitions_by_key
from firmlake.scratch import save
from firmlake.sources.tables import Table
from tests.support import (
    row_multiset,
    with_failing_evaluation,
    get_physical_plan,
    settings,
)

SCHEMA = "key string, value int"


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), max_patches=2)


def test_reading_missing_table_raises(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_replace_keeps_earlier_versions_readable(spark, table):
    v1_df = table.replace(spark.createDataFrame([("a", 1)], SCHEMA)).read()
    table.replace(v1_df.selectExpr("key", "value + 1 AS value"))
    assert table.version() == 2
    assert row_multiset(table.read()) == {("a", 2): 1}
    assert row_multiset(table.read(1)) == row_multiset(v1_df) == {("a", 1): 1}
    with pytest.raises(FileNotFoundError):
        table.read(3)


def test_failed_writes_leave_table_unchanged(spark, table):
    table.replace(spark.createDataFrame([("a", 1)], SCHEMA))
    updates_df = spark.createDataFrame([("a", 2), ("b", 3)], SCHEMA)
    failing_df = updates_df.union(with_failing_evaluation(updates_df))
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    with pytest.raises(PySparkException):
        table.replace_keys(failing_df, ["key"])
    assert (table.version(), row_multiset(table.read())) == (1, {("a", 1): 1})
    assert row_multiset(table.replace(updates_df).read()) == row_multiset(updates_df)


def test_upserts_and_deletes_match_in_memory_model_across_compactions(
    spark, table, any_scale
):
    rng = random.Random(1)
    keys = [None, "", "a", "b", "c", "d"]
    expected = [("a", 0)] * 9 + [(key, 0) for key in keys]
    table.replace(spark.createDataFrame(expected, SCHEMA))
    lookup_keys = save(
        spark.createDataFrame([(key,) for key in keys[:3]], "key string")
    )
    for step in range(1, 8):
        updates, deleted_keys = [
            (rng.choice(keys), step) for _ in range(3)
        ], rng.sample(keys, 2)
        deletes_df = spark.createDataFrame(
            [(key,) for key in deleted_keys], "key string"
        )
        table.replace_keys(spark.createDataFrame(updates, SCHEMA), ["key"], deletes_df)
        expected = [
            row for row in expected if row[0] not in [*deleted_keys, *dict(updates)]
        ] + updates
        assert row_multiset(table.read()) == Counter(expected)
        assert row_multiset(table.read_keys(lookup_keys)) == Counter(
            row for row in expected if row[0] in keys[:3]
        )


def test_upsert_writes_only_changed_rows(spark, table, tmp_path):
    table.replace(spark.range(1000).selectExpr("string(id) AS key", "int(id) AS value"))
    table.replace_keys(spark.createDataFrame([("1", 5)], SCHEMA), ["key"])
    (patch_dir,) = (tmp_path / "table").glob("v*2-*")
    assert spark.read.parquet(str(patch_dir)).count() == 1


def large_table(spark, tmp_path):
    df = spark.range(400_000, numPartitions=2).selectExpr(
        "md5(string(id)) AS key", "int(id) AS value"
    )
    return Table(spark, str(tmp_path / "large"), max_patches=3).replace(
        sort_partitions_by_key(df, "key")
    )


def test_small_key_lookup_is_pushed_down_to_scan(spark, tmp_path):
    table = large_table(spark, tmp_path).replace_keys(
        spark.createDataFrame([("new", 0)], SCHEMA), ["key"]
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result = table.read_keys(save(spark.sql("SELECT md5('7') AS key")))
        assert [row.value for row in result.collect()] == [7]
    assert "EqualTo(key,8f14e45f" in get_physical_plan(result)
    base_scan = result._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < base_scan.metrics().apply("numOutputRows").value() <= 400_000 / 8


def test_repeated_small_upserts_do_not_rewrite_large_table(spark, tmp_path):
    table = large_table(spark, tmp_path)
    base_files = set(table.read().inputFiles())
    for step in range(20):
        updates_df = spark.sql(f"SELECT 'key {step % 5}' AS key, {-1 - step} AS value")
        table.replace_keys(
            updates_df, ["key"], removed=spark.sql(f"SELECT md5('{step}') AS key")
        )
    assert base_files <= set(table.read().inputFiles())
    assert row_multiset(table.read().where("value < 20")) == {
        (f"key {step % 5}", -1 - step): 1 for step in range(15, 20)
    }


def test_retained_versions_are_readable_after_deleting_expired_directories(
    spark, table
):
    table.replace(spark.sql("SELECT 'a' AS key, 1 AS value"))
    for version in range(2, 7):
        table.replace_keys(spark.sql(f"SELECT 'a' AS key, {version} AS value"), ["key"])
    expired_dirs = table.expired_folders(keep_versions=2)
    assert len(expired_dirs) == 4
    for path in expired_dirs:
        shutil.rmtree(path)
    assert [row_multiset(table.read(version)) for version in (5, 6)] == [
        {("a", 5): 1},
        {("a", 6): 1},
    ]


def test_only_unpatched_version_is_readable_as_plain_parquet(spark, table):
    df = spark.createDataFrame([("a", 1)], SCHEMA)
    table.replace(df.union(df)).replace(df)
    assert row_multiset(spark.read.parquet(table.files_folder())) == row_multiset(df)
    with pytest.raises(ValueError, match="patched"):
        table.replace_keys(df, ["key"]).files_folder()


def test_mismatched_key_or_schema_is_rejected(spark, table):
    df = spark.createDataFrame([("a", 1)], SCHEMA)
    table.replace(df).replace_keys(df, ["key"])
    with pytest.raises(ValueError, match="updated by"):
        table.replace_keys(df, ["value"])
    with pytest.raises(ValueError, match="no part of"):
        table.read_keys(save(df.select("value")))
    with pytest.raises(ValueError, match="holds"):
        table.replace_keys(df.selectExpr("key", "string(value) AS value"), ["key"])
