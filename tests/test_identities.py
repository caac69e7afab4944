"""Tests for intermediate data volume in entity resolution. All names and document numbers are synthetic."""

import random
import string

from firmlake import scratch
from firmlake.definitions import load_sql_definition
from firmlake.matching import edits, jobs
from firmlake.operators import screening
from tests.support import row_multiset, run_sql, write_extracts


def test_unlinked_mentions_are_not_rewritten_at_every_step(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(0)
    names = ["".join(rng.choices(string.ascii_uppercase, k=20)) for _ in range(1000)]
    rows = [
        (str(n), "2", name, f"***{n // 5 + 1:06d}**") for n, name in enumerate(names)
    ]
    spellings = [
        "ANA LIMA",
        "ANA  LIMA",
        "ANA  LIMA",
        "ana lima",
        "ana lima",
        "Ana Lima",
        "Ana Lima",
    ]
    rows += [
        (str(n), "2", name, "***999999**")
        for n, spelling in enumerate(spellings)
        for name in (spelling, "N/D")
    ]
    original_write = scratch.write_measured
    write_metrics = []

    def spy_write(df, path, **metrics):
        write_metrics.append(original_write(df, path, **metrics))
        return dict(write_metrics[-1])

    monkeypatch.setattr(scratch, "write_measured", spy_write)
    result_df = jobs.resolve_partner_identities(
        spark, write_extracts(tmp_path, raw_partners=rows)
    )
    assert row_multiset(result_df.select("canonical_name")) == {
        (name,): 1 for name in names
    } | {("Ana Lima",): 14}
    assert sum(step["n_rows"] for step in write_metrics) < 2.2 * len(rows)


def test_name_variants_skip_signature_matching_for_small_blocks(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(1)
    names = ["".join(rng.choices("ABÇ b.", k=rng.randint(1, 7))) for _ in range(300)]
    rows = [("1", "2", name, f"***{n % 5 + 1:06d}**") for n, name in enumerate(names)]
    data_dir = write_extracts(tmp_path, raw_partners=rows)
    monkeypatch.delattr(edits, "pairs_sharing_signature")
    expected = row_multiset(
        run_sql(data_dir, load_sql_definition("matching/partner_name_variants"))
    )
    assert (
        expected
        and row_multiset(jobs.partner_name_variants(spark, data_dir)) == expected
    )


def test_undersized_bloom_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(screening, "_MAX_WORDS", 8)
    df = spark.range(2000).selectExpr("id", "nullif(id % 1000, 0) AS key")
    candidates_df, unmatched_df = screening.split_by_bloom_filter(
        df, scratch.save(df.where("id < 100")), ["key"]
    )
    assert row_multiset(candidates_df) + row_multiset(unmatched_df) == row_multiset(df)
    assert row_multiset(df.where("id % 1000 < 100")) <= row_multiset(candidates_df)
    assert unmatched_df.count() > 1500
