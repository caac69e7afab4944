from datetime import date

from firmlake.changes.jobs import backfill_daily_gold
from tests.support import row_multiset, make_change, write_extracts

MINUTES_PER_DAY = 24 * 60


def test_backfill_overwrites_only_the_requested_date_range(spark, tmp_path, warehouse):
    release = {
        "raw_companies": [("1", "ALFA", None, None, None, "03")] * 2,
        "raw_partners": [("1", "2", "ANA")],
    }
    changes = [
        make_change(n, "I", n * MINUTES_PER_DAY, "1", "2", f"PARTNER {n}")
        for n in range(4)
    ]
    backfill_daily_gold(
        spark,
        write_extracts(tmp_path / "first", **release, partner_changes=changes),
        warehouse.root,
    )

    corrected_dir = write_extracts(
        tmp_path / "second",
        **release,
        partner_changes=[make_change(1, "U", MINUTES_PER_DAY, "1", "3", "ANA")],
    )
    result_df = backfill_daily_gold(
        spark, corrected_dir, warehouse.root, date(2025, 9, 16), date(2025, 9, 17)
    )
    assert sorted(row_multiset(result_df).elements()) == [
        (date(2025, 9, 15), 2, 4, 0, 2),
        (date(2025, 9, 16), 2, 2, 2, 0),
        (date(2025, 9, 18), 2, 10, 0, 2),
    ]


def test_backfill_reports_zeros_without_companies_and_ignores_null_key_changes(
    spark, tmp_path
):
    changes = [
        make_change(1, "D", 0, "1"),
        make_change(2, "I", MINUTES_PER_DAY, None, "BETA"),
    ]
    data_dir = write_extracts(
        tmp_path, raw_companies=[("1", "ALFA")], company_changes=changes
    )
    assert row_multiset(backfill_daily_gold(spark, data_dir)) == {
        (date(2025, 9, 15), 0, 0, 0, 0): 1
    }
