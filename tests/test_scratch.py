from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from firmlake.scratch import SHARED_FOLDER_SETTING, cleanup_scratch, save, scratch_path
from tests.support import settings as session_settings


def make_stub_session(master, conf, spark=None):
    """Return a SparkSession stub whose master and config are independent of the active session."""
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf=conf,
        sparkContext=context,
        _jvm=spark and spark._jvm,
        _jsc=spark and spark._jsc,
    )


def test_scratch_path_uses_configured_shared_directory():
    assert scratch_path(
        make_stub_session("yarn", {SHARED_FOLDER_SETTING: "hdfs:///shared/"}), "x"
    ).startswith("hdfs:///shared/")


def test_scratch_path_falls_back_to_local_directory_only_in_local_mode():
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        scratch_path(make_stub_session("yarn", {}), "x")
    assert scratch_path(make_stub_session("local[2]", {}), "x").startswith("file:")


def test_cleanup_removes_only_files_from_current_run(spark, tmp_path):
    (tmp_path / "firmlake-of-another-run").mkdir()
    session = make_stub_session("local", {SHARED_FOLDER_SETTING: str(tmp_path)}, spark)
    spark.range(1).write.parquet(scratch_path(session, "x"))
    cleanup_scratch(session)
    assert [path.name for path in tmp_path.iterdir()] == ["firmlake-of-another-run"]


def test_save_collects_metrics_and_truncates_lineage(spark):
    saved = save(spark.range(10).withColumn("noise", F.uuid()), largest=F.max("id"))
    assert (saved.n_rows, saved.metrics) == (10, {"largest": 9})
    assert saved.frame.inputFiles()
    assert saved.frame.exceptAll(saved.frame).isEmpty()


@pytest.mark.parametrize("coalescing", ["true", "false"])
def test_small_result_with_many_shuffle_partitions_is_saved_as_one_file(
    spark, coalescing
):
    conf = {
        "spark.sql.shuffle.partitions": "50",
        "spark.sql.adaptive.coalescePartitions.enabled": coalescing,
    }
    with session_settings(spark, conf):
        saved = save(
            spark.range(1000).groupBy((F.col("id") % 100).alias("key")).count()
        )
    assert (saved.n_rows, len(saved.frame.inputFiles())) == (100, 1)
