import pytest
from pyspark.errors import PySparkException

from firmlake.changes.jobs import (
    incremental_gold_update,
    merge_company_changes,
    merge_partner_changes,
)
from firmlake.changes.merge import merge_changes, update_gold
from firmlake.changes.releases import diff_companies
from firmlake.plans.gold import build_gold
from firmlake.quality.jobs import conversion_losses
from firmlake.registry import COMPANIES, PARTNERS
from firmlake.sources.extracts import Extracts
from tests.support import row_multiset, with_failing_evaluation, get_physical_plan


def test_replaying_change_feeds_is_idempotent(spark, odd_dir, warehouse):
    extracts = Extracts(spark, odd_dir)
    first_run_rows = row_multiset(
        incremental_gold_update(spark, odd_dir, warehouse.root).drop("touched")
    )
    update_gold(
        warehouse, extracts.table("company_changes"), extracts.table("partner_changes")
    )
    assert row_multiset(warehouse.gold.read()) == first_run_rows
    assert (
        row_multiset(
            build_gold(
                warehouse.silver(COMPANIES).read(), warehouse.silver(PARTNERS).read()
            )
        )
        == first_run_rows
    )


def test_failed_merge_leaves_table_unchanged(spark, odd_dir, warehouse):
    rows_before = row_multiset(merge_partner_changes(spark, odd_dir, warehouse.root))
    changes_df = (
        Extracts(spark, odd_dir)
        .table("partner_changes")
        .replace("I", "D", "change_kind")
    )
    with pytest.raises(PySparkException):
        merge_changes(
            warehouse, PARTNERS, changes_df.union(with_failing_evaluation(changes_df))
        )
    assert row_multiset(warehouse.silver(PARTNERS).read()) == rows_before


def test_diff_explodes_fields_only_for_changed_companies(spark, sample_dir):
    extracts = Extracts(spark, sample_dir)
    plan = get_physical_plan(
        diff_companies(extracts.prior_companies(), extracts.companies())
    )
    assert plan.count("Generate") == 1 and plan.index("Generate") < plan.index(
        "LeftSemi"
    )
