"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from firmlake.plans.gold import build_gold
from firmlake.reports.exports import paginate_partners
from firmlake.sources.extracts import Extracts
from tests.support import get_physical_plan, settings


@pytest.fixture
def gold_plan(spark, sample_dir):
    extracts = Extracts(spark, sample_dir)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        return get_physical_plan(build_gold(extracts.companies(), extracts.partners()))


def test_gold_prunes_columns_and_pushes_down_filters(gold_plan):
    read_schemas = re.findall(r"ReadSchema: struct<(.*?)>", gold_plan)
    assert read_schemas == ["_c0:string,_c5:string", "_c0:string,_c1:string,_c2:string"]
    assert "PushedFilters: [IsNotNull(_c0)]" in gold_plan


def test_gold_shuffles_each_table_once_and_preaggregates_partners(gold_plan):
    assert gold_plan.count("Exchange") == 2
    assert "partial_count" in gold_plan.rsplit("Exchange", 1)[1]


def test_gold_uses_no_python_udfs_or_forced_broadcasts(gold_plan):
    assert not re.search("Python|Arrow|Broadcast", gold_plan)


def test_pagination_without_skew_shuffles_each_table_once(spark, sample_dir):
    extracts = Extracts(spark, sample_dir)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            get_physical_plan(
                paginate_partners(extracts.companies(), extracts.partners())
            ).count("Exchange")
            == 2
        )
