"""Tests for erasing former partner data. All names and document numbers are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from firmlake.changes.erasure import erase_former_partner_data
from firmlake.changes.jobs import erase_former_partners
from firmlake.plans.gold import summarize_partners
from firmlake.plans.silver import store_silver
from firmlake.registry import PARTNERS
from firmlake.scratch import scratch_path
from firmlake.sources.extracts import Extracts
from firmlake.sources.tables import Table
from tests.support import (
    row_multiset,
    with_failing_evaluation,
    count_rows_read,
    write_extracts,
)

GONE = [
    ("1", "2", "GONE ANA", "***987654**"),
    (None, "1", "GONE ANA", "***987654**"),
    ("2", "03", "GONE LI", None),
]
RETAINED_PARTNERS = [
    ("1", "2", "BIA", None),
    ("1", "1", "OLD HOLDING", "00000002000100"),
    ("1", "2", None, "***111111**"),
]


@pytest.fixture
def layers(spark, tmp_path, warehouse):
    """Return the erasure arguments: bronze table, silver table, current partners and audit table."""
    data_dir = write_extracts(
        tmp_path / "extracts",
        prior_partners=GONE + RETAINED_PARTNERS,
        raw_partners=[("9", "1", "BIA")],
    )
    extracts = Extracts(spark, data_dir)
    bronze = warehouse.bronze(PARTNERS).replace(extracts.prior_bronze(PARTNERS))
    return (
        bronze,
        store_silver(warehouse, PARTNERS, bronze.read()),
        extracts.partners(),
        warehouse.table("erasures"),
    )


def contains_former_partners(files) -> bool:
    return any(
        marker in str(pq.read_table(file).to_pylist())
        for file in files
        for marker in ("GONE", "987654")
    )


def test_erasure_purges_former_partners_from_all_files_and_preserves_indicators(
    spark, warehouse, layers
):
    _, silver, _, audit = layers
    scratch_dir = Path(scratch_path(spark, "probe").removeprefix("file:")).parent
    summary = row_multiset(summarize_partners(silver.read()))
    scratch_files = set(scratch_dir.rglob("*.parquet"))
    assert contains_former_partners(Path(warehouse.root).rglob("*.parquet"))

    assert erase_former_partner_data(*layers) == []
    assert not contains_former_partners(Path(warehouse.root).rglob("*.parquet"))
    assert set(scratch_dir.rglob("*.parquet")) == scratch_files
    assert row_multiset(summarize_partners(silver.read())) == summary
    assert row_multiset(audit.read().select("layer", "n_erased_rows")) == {
        ("bronze", 3): 1,
        ("silver", 3): 1,
    }


def test_erasure_is_idempotent(layers):
    bronze, silver, _, audit = layers
    erase_former_partner_data(*layers)
    after_first_run = row_multiset(bronze.read()), row_multiset(silver.read())
    erase_former_partner_data(*layers)
    assert (row_multiset(bronze.read()), row_multiset(silver.read())) == after_first_run
    assert row_multiset(audit.read().select("n_erased_rows")) == {(3,): 2, (0,): 2}


def test_failed_erasure_leaves_tables_readable_and_retry_succeeds(
    warehouse, layers, monkeypatch
):
    bronze, silver, *_ = layers
    replace = Table.replace
    with monkeypatch.context() as patch:
        patch.setattr(
            Table,
            "replace",
            lambda table, df: replace(
                table, with_failing_evaluation(df) if table is silver else df
            ),
        )
        with pytest.raises(Exception, match="made-up failure"):
            erase_former_partner_data(*layers)
    assert (
        row_multiset(bronze.read()).total()
        == row_multiset(silver.read()).total()
        == len(GONE + RETAINED_PARTNERS)
    )
    assert erase_former_partner_data(*layers) == []
    assert not contains_former_partners(Path(warehouse.root).rglob("*.parquet"))


def test_directories_from_another_writer_are_reported_but_not_deleted(
    warehouse, layers
):
    bronze, silver, *other_args = layers
    unerased_dirs = [bronze.files_folder(), silver.files_folder()]
    assert (
        erase_former_partner_data(
            warehouse.bronze(PARTNERS), warehouse.silver(PARTNERS), *other_args
        )
        == unerased_dirs
    )
    assert all(Path(directory).exists() for directory in unerased_dirs)


@pytest.mark.parametrize(("is_large", "n_passes"), [(False, 5), (True, 6)])
def test_audit_counts_add_no_scan_and_hot_key_detection_adds_one(
    spark, tmp_path, request, is_large, n_passes
):
    if is_large:
        request.getfixturevalue("as_if_large")
    rows = (GONE + RETAINED_PARTNERS) * 100
    data_dir = write_extracts(
        tmp_path, prior_partners=rows, raw_partners=[("9", "1", "BIA")]
    )
    # Each layer takes one scan to write and one to rewrite; another scan of silver finds the partners to erase.
    assert (
        count_rows_read(spark, lambda: erase_former_partners(spark, data_dir))
        // len(rows)
        == n_passes
    )


@pytest.mark.usefixtures("any_scale")
@pytest.mark.parametrize(
    ("rows", "n_erased"),
    [
        ([], 0),
        (RETAINED_PARTNERS, 0),
        (
            (GONE + RETAINED_PARTNERS) * 5
            + [
                ("3", "2", "ERASED", None),
                ("3", "2", "ERASED", "***222222**"),
                (None,),
            ],
            16,
        ),
    ],
)
def test_audit_count_matches_changed_rows(spark, tmp_path, warehouse, rows, n_erased):
    data_dir = write_extracts(
        tmp_path / "extracts", prior_partners=rows, raw_partners=[("9", "1", "BIA")]
    )
    assert erase_former_partners(spark, data_dir, warehouse.root).count() == len(rows)
    audit_df = warehouse.table("retained/erasures").read()
    assert row_multiset(audit_df.select("layer", "n_erased_rows")) == {
        ("bronze", n_erased): 1,
        ("silver", n_erased): 1,
    }
