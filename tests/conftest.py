import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from firmlake.operators.skew import BROADCAST_SETTING, HOT_KEY_SETTING
from firmlake.plans.warehouse import Warehouse
from firmlake.scratch import cleanup_scratch
from tests.odd_registry import edge_case_tables
from tests.support import settings, write_extracts


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """A SparkSession in a time zone far from UTC, to expose any dependence on the session time zone."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.sql.warehouse.dir", str(base_dir / "catalog"))
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", f"-Dderby.system.home={base_dir}")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    cleanup_scratch(session)
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Extracts of about five thousand companies."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Extracts of about fifty thousand companies."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Small edge-case extracts with many nulls, duplicates, ties and malformed values."""
    return write_extracts(tmp_path_factory.mktemp("odd"), **edge_case_tables(seed=7))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Extracts with no rows."""
    return write_extracts(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    """Force the large-input code paths by lowering the hot key threshold and disabling broadcast joins."""
    with settings(
        spark,
        {
            HOT_KEY_SETTING: "4",
            BROADCAST_SETTING: "0",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        yield


@pytest.fixture(params=["small", "as_if_large"])
def any_scale(request) -> None:
    """Run a test on both the small-input and large-input code paths."""
    if request.param == "as_if_large":
        request.getfixturevalue("as_if_large")
