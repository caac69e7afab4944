"""Tests for behavior the SQL definitions cannot express: estimate error bounds, output files and auxiliary tables."""

import csv
import json
from bisect import bisect_left, bisect_right
from collections import Counter
from pathlib import Path
from urllib.parse import urlsplit

import pytest

from firmlake.quality.jobs import clean_company_master, quarantine_bad_lines
from firmlake.registry import DATASETS
from firmlake.reports import jobs
from tests.support import row_multiset, select, write_extracts


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def get_input_files(df):
    return [Path(urlsplit(uri).path) for uri in df.inputFiles()]


def test_approx_distinct_counts_are_within_three_percent(spark, data_dir):
    not_null_filter = (
        "cnpj IS NOT NULL AND nome_socio IS NOT NULL AND entered_on IS NOT NULL"
    )
    rows = select(
        data_dir,
        f"SELECT year(entered_on), cnpj, nome_socio, documento_socio FROM partners WHERE {not_null_filter}",
    )
    result = jobs.approx_distinct_partners(spark, data_dir).collect()
    assert {row.entry_year: row.n_rows for row in result} == Counter(
        row[0] for row in rows
    )
    for year, _, *estimates in result:
        year_rows = [row for row in rows if row[0] == year]
        exact = [
            {row[2:] for row in year_rows},
            {row[1] for row in year_rows},
            {row[2:] for row in rows if row[0] <= year},
        ]
        assert estimates == pytest.approx(list(map(len, exact)), rel=0.03)


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    rows = select(
        data_dir,
        "SELECT natureza_juridica, capital_social FROM companies WHERE capital_social IS NOT NULL",
    )
    result = jobs.approx_capital_quantiles(spark, data_dir).collect()
    expected_keys = {
        (legal_form, percentile)
        for legal_form, _ in rows
        for percentile in (10, 25, 50, 75, 90, 99)
    }
    assert Counter(row[:2] for row in result) == Counter(expected_keys)
    for legal_form, percentile, n, capital in result:
        amounts = sorted(
            amount for row_legal_form, amount in rows if row_legal_form == legal_form
        )
        min_rank = bisect_left(amounts, capital) + 1
        max_rank = bisect_right(amounts, capital)
        tolerance = n / 1000 + 1
        assert n == len(amounts) and min_rank <= max_rank
        assert min_rank - tolerance <= n * percentile / 100 <= max_rank + tolerance


def test_csv_export_round_trips_special_characters(spark, tmp_path):
    names = [
        " spaces ",
        'a "quote"; b',
        '"',
        "back\\",
        '\\"',
        "AÇÚ",
        "two\nlines",
        "cr\r\nlf\r",
        "cnpj",
        "#",
        None,
    ]
    keys = [f" {n:03d}" for n in range(len(names))]
    companies = [
        (key, name, None, None, "1,50", "03")
        for key, name in zip(keys, names, strict=True)
    ]
    data_dir = write_extracts(
        tmp_path,
        raw_companies=companies,
        raw_partners=[(key, "2", "P") for key in keys * 2],
    )
    for _ in range(2):
        exported = jobs.target_company_export(
            spark, data_dir, str(tmp_path / "warehouse")
        )
        assert row_multiset(exported.select("cnpj", "razao_social")) == Counter(
            zip(keys, names, strict=True)
        )
    parsed_names = {}
    for path in get_input_files(exported):
        with path.open(encoding="utf-8", newline="") as file:
            parsed_names |= {
                row["cnpj"]: row["razao_social"] or None
                for row in csv.DictReader(file, delimiter=";")
            }
    assert parsed_names == dict(zip(keys, names, strict=True))


def test_document_partners_are_deduplicated_and_sorted(spark, tmp_path, any_scale):
    sorted_partners = [
        (f"N{n:04d}", document) for n in range(400) for document in ("", "***1", None)
    ]
    sizes = {"none": 0, "full": 500, "over": 501, "huge": 1200}
    partners = [
        (key, "2", *partner)
        for key, size in sizes.items()
        for partner in reversed(sorted_partners[:size] + sorted_partners[: size // 9])
    ]
    data_dir = write_extracts(
        tmp_path, raw_companies=[(key,) for key in sizes], raw_partners=partners
    )
    documents = jobs.company_partner_documents(spark, data_dir)
    pages = {
        (page["cnpj"], page["page"]): [
            (item["nome_socio"], item.get("documento_socio"))
            for item in page["partners"]
        ]
        for path in get_input_files(documents)
        for page in map(json.loads, path.read_text().splitlines())
    }
    assert pages == {
        (key, start // 500 + 1): sorted_partners[start : min(size, start + 500)]
        for key, size in sizes.items()
        for start in range(0, size or 1, 500)
    }


def test_every_input_line_is_in_bronze_or_quarantine(spark, odd_dir, warehouse):
    quarantine = quarantine_bad_lines(spark, odd_dir, warehouse.root)
    for dataset in DATASETS:
        query = f"SELECT COLUMNS('_c') FROM landed_rows WHERE ends_with(file_name, '{dataset.suffix}')"
        input_rows = select(odd_dir, query)
        valid_rows = row_multiset(warehouse.bronze(dataset).read())
        assert valid_rows <= Counter(row[: dataset.width] for row in input_rows)
        assert valid_rows.total() + quarantine.where(
            quarantine.file_name.endswith(dataset.suffix)
        ).count() == len(input_rows)


def test_master_and_rejected_row_counts_reconcile_with_input(spark, odd_dir, warehouse):
    master = clean_company_master(spark, odd_dir, warehouse.root)
    rejected = select(
        odd_dir,
        "FROM raw_companies WHERE _c0 IS NULL OR NOT regexp_full_match(_c0, ' *[0-9]{1,8} *')",
    )
    assert row_multiset(warehouse.table("silver/rejected_companies").read()) == Counter(
        rejected
    )
    n_cleaned = sum(row.n_source_rows for row in master.collect())
    assert n_cleaned + len(rejected) == len(select(odd_dir, "FROM raw_companies"))
