"""Check PageRank, click depth and community detection against reference implementations on small graphs."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from tests.builders import Record, make_df, get_page_paths, read_records, visit
from tests.compare import collect_sorted_rows
from visitmill.operators import communities, depth, importance
from visitmill.plans import pages as queries


def build_page_graph(records: list[Record]) -> tuple[list[str], Counter]:
    sequences = [get_page_paths(record) for record in records]
    edges = Counter(
        (a, b)
        for paths in sequences
        for a, b in pairwise(paths)
        if None not in (a, b) and a != b
    )
    return sorted({path for paths in sequences for path in paths} - {None}), edges


def reference_pagerank(records: list[Record]) -> dict[str, float]:
    pages, edges = build_page_graph(records)
    page_index = {page: index for index, page in enumerate(pages)}
    transition_matrix = np.zeros((len(pages), len(pages)))
    for (source, target), weight in edges.items():
        transition_matrix[page_index[source], page_index[target]] = weight
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(pages)) - 0.85 * transition_matrix.T,
        np.full(len(pages), 0.15 / len(pages)),
    )
    return dict(zip(pages, scores))


def reference_shortest_paths(records: list[Record]) -> list[tuple]:
    pages, edges = build_page_graph(records)
    visited, frontier = {"/start": (0, None)}, {"/start"}
    while frontier:
        level = {
            b: (visited[a][0] + 1, a)
            for a, b in sorted(edges, reverse=True)
            if a in frontier and b not in visited
        }
        visited, frontier = visited | level, set(level)
    return [(page, *visited.get(page, (None, None))) for page in pages]


def modularity(edges: Counter, membership: dict[str, str]) -> float:
    internal_weight = sum(
        weight for (a, b), weight in edges.items() if membership[a] == membership[b]
    )
    degrees = Counter()
    for edge, weight in edges.items():
        for page in edge:
            degrees[membership[page]] += weight
    return internal_weight / edges.total() - sum(
        (degree / degrees.total()) ** 2 for degree in degrees.values()
    )


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_pagerank_is_within_one_percent_of_reference(spark, request, data):
    data_dir = request.getfixturevalue(data)
    scores = dict(collect_sorted_rows(queries.page_importance(spark, data_dir)))
    assert scores == pytest.approx(reference_pagerank(read_records(data_dir)), rel=0.01)
    assert sum(scores.values()) == pytest.approx(1)


def test_pagerank_handles_hub_split_across_tasks_long_chain_and_spider_trap(spark):
    records = [
        visit(None, pages=["/hub", f"/leaf/{i}", "/chain/0"]) for i in range(300)
    ]
    records += [
        visit(
            None,
            pages=[f"/chain/{i}" for i in range(20)]
            + ["/trap/a", "/trap/b", "/trap/a"],
        )
    ]
    records += [visit(None, pages=["/alone"])]
    scores = dict(
        collect_sorted_rows(
            importance.page_importance(make_df(spark, records), links_per_task=100)
        )
    )
    assert scores == pytest.approx(reference_pagerank(records), rel=0.01)


def test_click_depth_handles_long_chains_with_shortcuts_and_ties(spark):
    rng = random.Random(5)
    chain = [f"/list/{i}" for i in range(150)]
    sequences = [
        ["/start", *chain],
        ["/island/a", "/island/b", "/island/a", chain[70]],
        [chain[9], None, "/cut"],
    ]
    sequences += [
        [chain[n], rng.choice([f"/a/{n}", f"/z/{n}"]), chain[n + 2]]
        for n in rng.sample(range(148), 15)
    ]
    sequences += [
        [chain[20], chain[26]],
        [chain[120], chain[3]],
        [chain[149], "/start"],
    ]
    records = [visit(None, pages=sequence) for sequence in sequences]
    assert collect_sorted_rows(
        depth.click_depth(make_df(spark, records))
    ) == reference_shortest_paths(records)


def test_click_depth_is_exact_when_remaining_graph_is_dense(spark):
    layers = [["/start"], *[[f"/{layer}/{i}" for i in range(4)] for layer in range(7)]]
    records = [
        visit(None, pages=[a, b, a])
        for upper, lower in pairwise(layers)
        for a in upper
        for b in lower
    ]
    assert collect_sorted_rows(
        depth.click_depth(make_df(spark, records))
    ) == reference_shortest_paths(records)


def test_communities_recover_densely_connected_page_clusters(spark):
    rng = random.Random(2)
    clusters = [
        [f"/shop/{name}/{i}" for i in range(6)] for name in ("tea", "hats", "maps")
    ]
    clusters[0].append("/shop/hats/cosy")
    records = [
        visit(None, pages=rng.choices(cluster, k=8))
        for cluster in clusters
        for _ in range(60)
    ]
    records += [visit(None, pages=[a[0], b[0]]) for a, b in pairwise(clusters)] + [
        visit(None, pages=["/alone", None])
    ]
    rows = collect_sorted_rows(communities.page_communities(make_df(spark, records)))
    members = defaultdict(set)
    for page, community, *_ in rows:
        members[community].add(page)
    assert sorted(map(sorted, members.values())) == sorted(
        map(sorted, [*clusters, ["/alone"]])
    )
    assert [row[2:] for row in rows if row[3] != row[4]] == [
        (7, "/shop/hats", "/shop/tea")
    ]


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_communities_have_higher_modularity_than_site_sections(spark, request, data):
    data_dir = request.getfixturevalue(data)
    (pages, edges), rows = build_page_graph(
        read_records(data_dir)
    ), collect_sorted_rows(queries.page_communities(spark, data_dir))
    membership = {row[0]: row[1] for row in rows}
    sizes = Counter(row[1] for row in rows)
    assert [row[0] for row in rows] == pages
    assert all(
        membership[label] == label and size == sizes[label]
        for _, label, size, *_ in rows
    )
    assert modularity(edges, membership) > modularity(
        edges, {row[0]: row[3] for row in rows}
    )
    community_edges, degrees = Counter(), Counter()
    for edge, weight in edges.items():
        community_edges[frozenset(map(membership.get, edge))] += weight
        degrees.update(membership[page] for page in edge * weight)
    merge_candidates = [
        (weight, *map(degrees.get, edge))
        for edge, weight in community_edges.items()
        if len(edge) == 2
    ]
    assert all(
        weight * degrees.total() <= degree_a * degree_b
        for weight, degree_a, degree_b in merge_candidates
    )


@pytest.mark.parametrize("query", [queries.page_importance, queries.page_communities])
def test_empty_input_returns_no_pages(spark, empty_dir, query):
    assert collect_sorted_rows(query(spark, empty_dir)) == []
