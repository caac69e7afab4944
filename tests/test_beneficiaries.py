import random
import re
from collections import defaultdict

import numpy as np
import pytest

from firmlake.network import beneficiaries
from firmlake.network.beneficiaries import SHARE_TOLERANCE, find_beneficial_owners
from firmlake.scratch import save
from firmlake.sources.extracts import Extracts
from tests.support import row_multiset, select, write_extracts


def corporate_partner_row(owner: int, owned: int) -> tuple:
    return (f"{owned:08d}", "1", "HOLDING", f"{owner:08d}000100")


def individual_partner_row(name: str, company: int) -> tuple:
    return (f"{company:08d}", "2", name, None)


def solve_shares_directly(data_dir) -> dict[tuple, float]:
    """Compute ownership shares of at least 25% by matrix inversion. Damping keeps the matrix invertible with closed cycles."""
    corporate_owners = defaultdict(set)
    individual_owners = defaultdict(set)
    rows = select(
        data_dir,
        "SELECT cnpj, tipo_socio, nome_socio, documento_socio FROM partners WHERE cnpj NOT NULL",
    )
    for key, partner_type, name, document in rows:
        if partner_type in (2, 3) and name is not None:
            individual_owners[key].add((name, document))
        elif (
            partner_type == 1
            and re.fullmatch("[0-9]{14}", document or "")
            and document[:8] != key
        ):
            corporate_owners[key].add(document[:8])
    keys = list(
        {*individual_owners, *corporate_owners}.union(*corporate_owners.values())
    )
    index_by_key = {key: i for i, key in enumerate(keys)}
    direct_stakes = np.zeros((len(keys), len(keys)))
    n_owners = {
        key: len(corporate_owners[key]) + len(individual_owners[key]) for key in keys
    }
    for key in keys:
        for owner in corporate_owners[key]:
            direct_stakes[index_by_key[key], index_by_key[owner]] = 1 / n_owners[key]
    transitive_stakes = np.linalg.inv(np.eye(len(keys)) - (1 - 1e-12) * direct_stakes)
    shares = defaultdict(float)
    for row, column in zip(*np.nonzero(transitive_stakes > 1e-12), strict=True):
        for person in individual_owners[keys[column]]:
            shares[keys[row], *person] += (
                transitive_stakes[row, column] / n_owners[keys[column]]
            )
    return {
        pair: share
        for pair, share in shares.items()
        if share >= 0.25 * (1 - SHARE_TOLERANCE)
    }


def assert_equals_direct_solve(spark, data_dir, **options) -> dict[tuple, float]:
    rows = row_multiset(
        find_beneficial_owners(Extracts(spark, data_dir).partners(), **options)
    )
    actual_shares = {row[:3]: row[3] for row in rows}
    assert rows.total() == len(actual_shares)
    assert actual_shares == pytest.approx(
        solve_shares_directly(data_dir), rel=SHARE_TOLERANCE
    )
    return actual_shares


def test_matches_direct_solve_on_sample_registry(spark, sample_dir):
    assert assert_equals_direct_solve(spark, sample_dir)


@pytest.mark.usefixtures("as_if_large")
def test_matches_direct_solve_on_edge_cases_with_hot_keys(spark, odd_dir):
    assert assert_equals_direct_solve(spark, odd_dir)


def test_empty_input_returns_no_owners(spark, empty_dir):
    assert not assert_equals_direct_solve(spark, empty_dir)


def test_shares_accumulate_through_cycles_and_closed_cycles_contribute_nothing(
    spark, tmp_path
):
    open_cycle = [
        *(corporate_partner_row(n, (n + 1) % 5) for n in range(5)),
        individual_partner_row("ANA", 0),
    ]
    closed_cycle = [
        corporate_partner_row(10, 11),
        corporate_partner_row(11, 12),
        corporate_partner_row(12, 10),
        corporate_partner_row(12, 13),
        individual_partner_row("BIA", 13),
        corporate_partner_row(99, 13),
        corporate_partner_row(13, 13),
    ]
    hub = [
        *(
            edge
            for n in range(21, 61)
            for edge in (corporate_partner_row(20, n), corporate_partner_row(n, 20))
        ),
        individual_partner_row("CAIO", 20),
    ]
    shares = assert_equals_direct_solve(
        spark, write_extracts(tmp_path, raw_partners=open_cycle + closed_cycle + hub)
    )
    assert (
        shares["00000003", "ANA", None]
        == pytest.approx(1)
        == shares["00000060", "CAIO", None]
    )
    assert shares["00000013", "BIA", None] == pytest.approx(1 / 3)


@pytest.mark.parametrize("crowd", [2, 9])
def test_deferred_small_stakes_count_toward_total_share(spark, tmp_path, crowd):
    rng = random.Random(0)
    names = [f"PERSON {n}" for n in range(12)]
    rows = [
        individual_partner_row(name, company)
        for company in range(4)
        for name in rng.sample(names, 10)
    ]
    rows += [individual_partner_row(name, 4) for name in names[:3]]
    for company in range(10, 40):
        rows += [
            individual_partner_row(rng.choice(names), company),
            *(
                corporate_partner_row(owner, company)
                for owner in rng.sample(range(5), 4)
            ),
        ]
    assert assert_equals_direct_solve(
        spark,
        write_extracts(tmp_path, raw_partners=[*rows, corporate_partner_row(4, 50)]),
        crowd=crowd,
    )


def test_company_with_many_owners_and_holdings_does_not_cause_row_explosion(
    spark, tmp_path, monkeypatch
):
    rows = [
        row
        for n in range(1, 501)
        for row in (
            individual_partner_row(f"ABOVE {n}", n),
            corporate_partner_row(n, 0),
        )
    ]
    rows += [
        row
        for n in range(1001, 1501)
        for row in (
            individual_partner_row(f"BELOW {n}", n),
            corporate_partner_row(0, n),
        )
    ]
    checkpoints = []

    def save_spy(df, **metrics):
        checkpoints.append(save(df, **metrics))
        return checkpoints[-1]

    monkeypatch.setattr(beneficiaries, "save", save_spy)
    assert (
        len(
            assert_equals_direct_solve(
                spark, write_extracts(tmp_path, raw_partners=rows)
            )
        )
        == 1000
    )
    assert max(checkpoint.n_rows for checkpoint in checkpoints) <= 2 * len(rows)
