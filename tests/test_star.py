from collections import Counter

import pytest

from firmlake.changes import star as star_module
from firmlake.changes.jobs import registry_star_schema
from firmlake.changes.star import StarSchema
from firmlake.operators.skew import balanced_join, is_hot_key
from firmlake.sources.extracts import Extracts
from tests.support import (
    row_multiset,
    count_rows_read,
    select,
    settings,
    write_extracts,
)


def assert_models_both_releases(spark, data_dir, warehouse):
    report = registry_star_schema(spark, data_dir, warehouse.root)
    star = StarSchema(warehouse)
    partners = select(
        data_dir,
        "SELECT is_current, cnpj, nome_socio, documento_socio FROM partner_releases",
    )
    companies = select(
        data_dir,
        "SELECT is_current, cnpj, min(razao_social) FROM company_releases GROUP BY ALL",
    )
    company_names = {
        key: name for _, key, name in sorted(companies, key=lambda row: row[0])
    }
    valid_rows = Counter(row for row in partners if None not in row[1:3])
    assert row_multiset(report.drop("company_sk", "partner_sk")) == Counter(
        (
            "current" if is_current else "prior",
            key,
            name,
            document,
            n,
            key in company_names,
            company_names.get(key),
        )
        for (is_current, key, name, document), n in valid_rows.items()
    )
    assert (
        sum(star.rejected(release).read().count() for release in (1, 2))
        == len(partners) - valid_rows.total()
    )

    for dimension, key, source_rows in (
        ("company", ["cnpj"], [row[:2] for row in partners + companies]),
        (
            "partner",
            ["nome_socio", "documento_socio"],
            [(row[0], *row[2:]) for row in partners],
        ),
    ):
        members = sorted(
            row_multiset(
                star.dimension(dimension).select(f"{dimension}_sk", *key)
            ).elements()
        )
        all_keys = {row[1:] for row in source_rows if row[1] is not None}
        prior_keys = {
            row[1:] for row in source_rows if row[1] is not None and not row[0]
        }
        assert [row[0] for row in members] == list(range(1, len(all_keys) + 1))
        assert {row[1:] for row in members} == all_keys
        assert {row[1:] for row in members[: len(prior_keys)]} == prior_keys
        assert set(row_multiset(report.select(f"{dimension}_sk", *key))) <= set(members)


def test_star_schema_models_sample_registry(spark, sample_dir, warehouse):
    assert_models_both_releases(spark, sample_dir, warehouse)


@pytest.mark.usefixtures("as_if_large")
def test_star_schema_handles_edge_cases_with_hot_keys(spark, odd_dir, warehouse):
    assert_models_both_releases(spark, odd_dir, warehouse)


def test_star_schema_returns_no_rows_for_empty_tables(spark, empty_dir):
    assert registry_star_schema(spark, empty_dir).isEmpty()


def test_reloading_prior_release_is_idempotent(spark, tmp_path, warehouse):
    partners = [("1", "2", "ANA"), ("2", "2", "BIA")]
    data_dir = write_extracts(
        tmp_path / "extracts",
        prior_companies=[("1", "OLD NAME"), ("2", "LOST NAME")],
        raw_companies=[("1", "RENAMED"), ("2", None)],
        prior_partners=partners,
        raw_partners=[*partners, ("0", "2", "ABEL")],
    )
    before = row_multiset(registry_star_schema(spark, data_dir, warehouse.root))
    extracts = Extracts(spark, data_dir)
    star = StarSchema(warehouse)
    star.load("prior", extracts.prior_companies(), extracts.prior_partners())
    assert row_multiset(star.report()) == before
    assert {(row[1], row[-1]) for row in before} == {
        ("0", None),
        ("1", "RENAMED"),
        ("2", None),
    }


def test_hot_key_detection_does_not_rescan_per_join(spark, large_sample_dir):
    tables = ("prior_companies", "prior_partners", "raw_companies", "raw_partners")
    n_input = sum(
        Extracts(spark, large_sample_dir).table(name).count() for name in tables
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            n_input
            <= count_rows_read(
                spark, lambda: registry_star_schema(spark, large_sample_dir)
            )
            < 8 * n_input
        )


@pytest.mark.usefixtures("as_if_large")
def test_each_join_salts_exactly_its_new_and_existing_hot_keys(
    spark, tmp_path, monkeypatch
):
    # Synthetic data: one company with five partners, and one partner with a null document in six companies.
    partners = [("0", "2", f"P{n}") for n in range(5)] + [
        (str(n), "2", "ANA") for n in range(1, 7)
    ]
    hot_row_counts = []

    def spy_on_skew_join(left, right, key, *, hot, **kwargs):
        hot_row_counts.append(left.where(is_hot_key(key, hot)).count())
        return balanced_join(left, right, key, hot=hot, **kwargs)

    monkeypatch.setattr(star_module, "balanced_join", spy_on_skew_join)
    data_dir = write_extracts(tmp_path, prior_partners=partners, raw_partners=partners)
    assert registry_star_schema(spark, data_dir).count() == 22
    # Each load joins a single release; the report joins both releases.
    assert hot_row_counts == [5, 6, 5, 6, 10, 12]


def test_dimension_members_from_incomplete_and_duplicate_rows_persist_after_empty_release(
    spark, tmp_path, warehouse
):
    # Synthetic partner records.
    rows = [("1", "2", None), (None, "2", "ANA"), (None, "2", None), ("2", "2", "BIA")]
    data_dir = write_extracts(tmp_path / "extracts", prior_partners=rows * 2)
    assert_models_both_releases(spark, data_dir, warehouse)
