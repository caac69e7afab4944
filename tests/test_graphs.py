"""Tests comparing the graph jobs with single-machine reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from firmlake.graphs import components, reachability, scores
from firmlake.network import jobs
from firmlake.operators.skew import HOT_KEY_SETTING
from tests.support import row_multiset, select, settings, write_extracts


def key(number):
    return f"{number:08d}"


def write_ownership(data_dir, edges, foreign_owned=()):
    partners = [
        (key(owned), "1", None, f"{key(owner)}000100") for owner, owned in edges
    ]
    partners += [(key(company), "3") for company in foreign_owned]
    return write_extracts(
        data_dir,
        raw_partners=partners,
        raw_companies=[(key(n),) for edge in edges for n in edge],
    )


@pytest.fixture(scope="module")
def tangled_dir(tmp_path_factory):
    """Write a graph with a long chain into odd and even cycles, a ladder, linked cycles, a hub and random edges."""
    rng = random.Random(5)
    edges = [
        *pairwise(rng.sample(range(100, 170), 70) + [1]),
        *pairwise([*range(1, 8), 1]),
    ]
    edges += [(7, 8), (8, 9), (9, 8), (9, 9)]
    edges += [
        (200 + step, 200 + step + offset) for step in range(12) for offset in (1, 2)
    ]
    edges += [
        edge
        for n in range(300, 318, 3)
        for edge in pairwise([n, n + 1, n + 2, n, n + 3])
    ]
    edges += [(n, 400) for n in range(401, 415)] + [(400, n) for n in range(414, 430)]
    edges += [(rng.randrange(500, 550), rng.randrange(500, 550)) for _ in range(65)]
    foreign_owned = [edges[3][0], 200, 201, 301, 402, 405, 520]
    return write_ownership(tmp_path_factory.mktemp("tangled"), edges, foreign_owned)


@pytest.fixture(params=["sample_dir", "tangled_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    if request.param == "odd_dir":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


def build_adjacency(edges):
    adjacency = defaultdict(list)
    for src, dst in edges:
        adjacency[src].append(dst)
    return adjacency


def shortest_distances(graph, source):
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbor in graph.get(node, ()):
            if neighbor not in distances:
                distances[neighbor] = distances[node] + 1
                queue.append(neighbor)
    return distances


def registered_keys(data_dir):
    return {cnpj for (cnpj,) in select(data_dir, "SELECT cnpj FROM gold_by_key")}


def seat_edges(data_dir):
    return [
        (row[0], row[1:])
        for row in select(data_dir, "FROM seats SEMI JOIN companies USING (cnpj)")
    ]


def build_undirected_adjacency(edges):
    return build_adjacency([*edges, *((dst, src) for src, dst in edges)])


def reference_influence_scores(data_dir):
    edges = select(data_dir, "FROM ownership")
    owned = build_adjacency(edges)
    n_owners = Counter(dst for _, dst in edges)
    influence = {node: 0.15 for edge in edges for node in edge}
    for _ in range(300):
        influence = {
            node: 0.15
            + 0.85 * sum(influence[dst] / n_owners[dst] for dst in owned[node])
            for node in influence
        }
    return {
        (node, len(owned[node]), n_owners[node]): score
        for node, score in influence.items()
    }


def reference_connected_components(data_dir):
    """Map each registered key to the minimum key and size of its connected component."""
    keys = registered_keys(data_dir)
    ownership_edges = [
        edge for edge in select(data_dir, "FROM ownership") if keys >= set(edge)
    ]
    graph = build_undirected_adjacency(seat_edges(data_dir) + ownership_edges)
    groups = {}
    for source in sorted(keys):
        if source not in groups:
            members = shortest_distances(graph, source).keys() & keys
            groups |= dict.fromkeys(members, (source, len(members)))
    return groups


def test_economic_groups(spark, data_dir):
    expected = [
        (cnpj, *group)
        for cnpj, group in reference_connected_components(data_dir).items()
    ]
    assert row_multiset(jobs.economic_groups(spark, data_dir)) == Counter(expected)


def test_group_indicators(spark, data_dir):
    groups = reference_connected_components(data_dir)
    expected = Counter()
    gold_rows = select(
        data_dir,
        "SELECT cnpj, doc_alvo, flag_socio_estrangeiro, capital_social FROM gold_by_key",
    )
    for (group_id, size), members in build_adjacency(
        (groups[row[0]], row[1:]) for row in gold_rows
    ).items():
        target_flags, foreign_flags, capitals = zip(*members, strict=True)
        amounts = [capital for capital in capitals if capital is not None]
        if size > 1:
            expected[
                group_id,
                size,
                sum(target_flags),
                sum(foreign_flags),
                sum(amounts) if amounts else None,
            ] += 1
    assert row_multiset(jobs.group_indicators(spark, data_dir)) == expected


def test_connected_components_when_graph_exceeds_task_edge_limit(spark, monkeypatch):
    rng = random.Random(6)
    chain = list(pairwise(rng.sample(range(2000), 2000)))
    star = [(2000, leaf) for leaf in range(2001, 3500)]
    edges = (
        chain
        + star
        + [(rng.randrange(4000, 5000), rng.randrange(4000, 5000)) for _ in range(600)]
    )
    original_contract = components._contract
    edge_counts = []

    def spy_contract(graph, seed):
        edge_counts.append(graph.n_rows)
        return original_contract(graph, seed)

    monkeypatch.setattr(components, "MAX_TASK_EDGES", 200)
    monkeypatch.setattr(components, "_contract", spy_contract)
    labels = row_multiset(
        components.connected_components(spark.createDataFrame(edges, "a int, b int"))
    )

    graph = build_undirected_adjacency([(a, b) for a, b in edges if a != b])
    assert sorted(node for node, _ in labels.elements()) == sorted(graph)
    for members in build_adjacency((label, node) for node, label in labels).values():
        assert set(members) == shortest_distances(graph, members[0]).keys()
    assert edge_counts == sorted(edge_counts, reverse=True) and len(edge_counts) <= 8


def test_influence_matches_reference(spark, data_dir):
    result = {
        row[:3]: row[3]
        for row in row_multiset(jobs.ownership_influence(spark, data_dir))
    }
    assert result == pytest.approx(reference_influence_scores(data_dir), rel=1e-9)


def test_influence_when_matrix_squaring_exceeds_growth_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scores, "MAX_GROWTH", 0)
    data_dir = write_ownership(
        tmp_path, [(n, 0) for n in range(1, 60)] + [(0, n) for n in range(59, 90)]
    )
    result = {
        row[:3]: row[3]
        for row in row_multiset(jobs.ownership_influence(spark, data_dir))
    }
    assert result == pytest.approx(reference_influence_scores(data_dir), rel=1e-9)


def test_influence_resumes_matrix_squaring_after_hub_converges(
    spark, tmp_path, monkeypatch
):
    cycle = list(pairwise([1, 200, 201, 202, 200]))
    data_dir = write_ownership(
        tmp_path,
        [(n, 0) for n in range(1, 60)] + [(0, n) for n in range(59, 120)] + cycle,
    )
    propagate_flow, calls = scores._pass_flow_on, []
    monkeypatch.setattr(
        scores, "_pass_flow_on", lambda *args: calls.append(1) or propagate_flow(*args)
    )
    result = {
        row[:3]: row[3]
        for row in row_multiset(jobs.ownership_influence(spark, data_dir))
    }
    assert result == pytest.approx(reference_influence_scores(data_dir), rel=1e-9)
    assert len(calls) <= 12


def test_influence_of_bidirectional_star_matches_linear_solve_in_few_iterations(
    spark, tmp_path, monkeypatch
):
    edges = [edge for n in range(1, 21) for edge in ((0, n), (n, 0))]
    weights = np.zeros((21, 21))
    weights[tuple(zip(*edges, strict=True))] = 1
    expected = np.linalg.solve(
        np.eye(21) - 0.85 * weights / weights.sum(axis=0), np.full(21, 0.15)
    )
    propagate_flow, calls = scores._pass_flow_on, []
    monkeypatch.setattr(
        scores, "_pass_flow_on", lambda *args: calls.append(1) or propagate_flow(*args)
    )
    result = sorted(
        row_multiset(jobs.ownership_influence(spark, write_ownership(tmp_path, edges)))
    )
    assert [row[3] for row in result] == pytest.approx(expected, rel=1e-9)
    assert len(calls) <= 8


def test_ladder_graph_propagates_labels_once_and_prunes_finished_levels(
    spark, tmp_path, monkeypatch, as_if_large
):
    depth = 12
    edges = [
        (2 * level + a, 2 * level + 2 + b)
        for level in range(depth)
        for a in (0, 1)
        for b in (0, 1)
    ]
    original_follow_links = reachability._follow_links
    message_counts = []
    state_sizes = []

    def spy_follow_links(state):
        propagated_df = original_follow_links(state)
        message_counts.append(propagated_df.where("is_label").count())
        state_sizes.append(state.n_rows - state.metrics["n_links"])
        return propagated_df

    monkeypatch.setattr(reachability, "_follow_links", spy_follow_links)
    owners = row_multiset(jobs.ultimate_owners(spark, write_ownership(tmp_path, edges)))
    assert owners == Counter(
        (key(n), key(root), n // 2) for n in range(2, 2 * depth + 2) for root in (0, 1)
    )
    assert sum(message_counts) <= 2 * len(edges)
    assert state_sizes[-1] < len(owners) / 4


def test_labels_are_not_resent_along_edges_kept_active_by_cycle(
    spark, tmp_path, monkeypatch
):
    ladder_edges = [
        (2 * level + a, (2 * level + 2 + b) % 16)
        for level in range(8)
        for a in (0, 1)
        for b in (0, 1)
    ]
    original_follow_links = reachability._follow_links
    message_counts = []

    def spy_follow_links(state):
        message_counts.append(original_follow_links(state).where("is_label").count())
        return original_follow_links(state)

    monkeypatch.setattr(reachability, "_follow_links", spy_follow_links)
    assert (
        jobs.ultimate_owners(
            spark, write_ownership(tmp_path, [*ladder_edges, (99, 0)])
        ).count()
        == 16
    )
    assert sum(message_counts) <= len(ladder_edges) + 1


def test_ultimate_owners(spark, tangled_dir):
    edges = select(tangled_dir, "FROM ownership")
    graph = build_adjacency(edges)
    roots = graph.keys() - {owned for _, owned in edges}
    expected = [
        (node, root, depth)
        for root in roots
        for node, depth in shortest_distances(graph, root).items()
        if depth
    ]
    assert row_multiset(jobs.ultimate_owners(spark, tangled_dir)) == Counter(expected)


def test_indirect_foreign_partners(spark, tangled_dir):
    graph = build_adjacency(select(tangled_dir, "FROM ownership"))
    sources = select(tangled_dir, "SELECT cnpj FROM partners WHERE tipo_socio = 3")
    reachable = {source: shortest_distances(graph, source) for (source,) in sources}
    expected = [
        (
            node,
            *min(
                (
                    (hops[node], source)
                    for source, hops in reachable.items()
                    if node in hops
                ),
                default=(None, None),
            ),
        )
        for node in registered_keys(tangled_dir)
    ]
    assert row_multiset(jobs.indirect_foreign_partners(spark, tangled_dir)) == Counter(
        expected
    )


def test_ownership_rings_match_strongly_connected_components(
    spark, tangled_dir, any_scale
):
    graph = build_adjacency(select(tangled_dir, "FROM ownership"))
    reachable = {
        node: shortest_distances(graph, node) for node in registered_keys(tangled_dir)
    }
    scc_by_node = {
        node: [other for other in hops if node in reachable[other]]
        for node, hops in reachable.items()
    }
    expected = [
        (node, min(scc), len(scc)) for node, scc in scc_by_node.items() if len(scc) > 1
    ]
    assert row_multiset(jobs.ownership_rings(spark, tangled_dir)) == Counter(expected)


def test_long_chain_converges_in_logarithmic_iterations(spark, tmp_path, monkeypatch):
    original_advance = reachability._advance
    calls = []
    monkeypatch.setattr(
        reachability,
        "_advance",
        lambda *args: calls.append(1) or original_advance(*args),
    )
    owners_df = jobs.ultimate_owners(
        spark, write_ownership(tmp_path, list(pairwise(range(1001))))
    )
    assert row_multiset(owners_df) == Counter(
        (key(n), key(0), n) for n in range(1, 1001)
    )
    assert len(calls) <= 11


def test_communities_split_clusters_linked_by_single_nominee(spark, tmp_path):
    companies = [
        (key(10 * cluster + member),) for cluster in range(12) for member in range(4)
    ]
    partners = [
        (cnpj, "2", f"OWNER {owner} OF {cnpj[:-1]}", "***111111**")
        for (cnpj,) in companies
        for owner in "AB"
    ]
    partners += [(cnpj, "2", "NOMINEE", "***222222**") for (cnpj,) in companies]
    data_dir = write_extracts(
        tmp_path, raw_companies=[*companies, ("alone",), (None,)], raw_partners=partners
    )
    expected = [(cnpj, f"{cnpj[:-1]}0", 4) for (cnpj,) in companies] + [
        ("alone", "alone", 1)
    ]
    assert row_multiset(jobs.business_communities(spark, data_dir)) == Counter(expected)


def test_communities_are_connected_and_cover_every_company(spark, data_dir):
    result = list(row_multiset(jobs.business_communities(spark, data_dir)).elements())
    communities = {cnpj: community_id for cnpj, community_id, _ in result}
    assert sorted(row[0] for row in result) == sorted(registered_keys(data_dir))
    intra_graph = build_undirected_adjacency(
        [(cnpj, (communities[cnpj], partner)) for cnpj, partner in seat_edges(data_dir)]
    )
    for cnpj, community_id, size in result:
        members = shortest_distances(intra_graph, cnpj).keys() & communities.keys()
        assert (min(members), len(members)) == (community_id, size)


def test_communities_have_high_edge_coverage_and_bounded_size(spark, sample_dir):
    communities = {
        row[0]: row[1]
        for row in row_multiset(jobs.business_communities(spark, sample_dir))
    }
    labels_by_partner = build_adjacency(
        (partner, communities[cnpj]) for cnpj, partner in seat_edges(sample_dir)
    )
    shared_partner_labels = [
        labels for labels in labels_by_partner.values() if len(labels) > 1
    ]
    n_intra_edges = sum(
        Counter(labels).most_common(1)[0][1] for labels in shared_partner_labels
    )
    assert n_intra_edges / sum(map(len, shared_partner_labels)) > 0.85
    assert max(Counter(communities.values()).values()) < 0.02 * len(communities)


def test_communities_split_largest_component_with_high_modularity(
    spark, large_sample_dir
):
    communities = {
        row[0]: row[1]
        for row in row_multiset(jobs.business_communities(spark, large_sample_dir))
    }
    groups = reference_connected_components(large_sample_dir)
    largest = max(groups.values(), key=lambda group: group[1])
    edges = [
        (partner, communities[cnpj])
        for cnpj, partner in seat_edges(large_sample_dir)
        if groups[cnpj] == largest
    ]
    shared_partner_labels = [
        labels for labels in build_adjacency(edges).values() if len(labels) > 1
    ]
    volumes = Counter(label for labels in shared_partner_labels for label in labels)
    intra_weight = sum(
        n * (n - 1) / (len(labels) - 1)
        for labels in shared_partner_labels
        for n in Counter(labels).values()
    )
    expected_fraction = sum(
        (volume / volumes.total()) ** 2 for volume in volumes.values()
    )
    assert intra_weight / volumes.total() - expected_fraction > 0.75


def test_communities_do_not_depend_on_partitioning(spark, sample_dir):
    expected = row_multiset(jobs.business_communities(spark, sample_dir))
    with settings(spark, {HOT_KEY_SETTING: "500", "spark.sql.shuffle.partitions": "3"}):
        assert row_multiset(jobs.business_communities(spark, sample_dir)) == expected
