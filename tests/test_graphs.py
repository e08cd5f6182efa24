"""Test graph algorithms and fuzzy name matching against brute-force implementations."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from stafflake.frames import create_small_df
from stafflake.operators import flows, graphs
from stafflake.operators.similarity import find_one_edit_edges
from stafflake.queries import careers
from stafflake.queries.portable_sql import get_sql
from stafflake.schemas import DOUBLE, LONG, TEXT, record
from tests.support import run_sql

EDGES = record(source=LONG, target=LONG)
TEXTS = record(id=LONG, text=TEXT, block=LONG)


def random_edges(seed, num_nodes, num_edges):
    rng = random.Random(seed)
    return [
        (rng.randrange(num_nodes), rng.randrange(num_nodes)) for _ in range(num_edges)
    ]


def shuffled_chain(length):
    nodes = random.Random(length).sample(range(length), length)
    return list(zip(nodes, nodes[1:], strict=False))


GRAPH_CASES = {
    "empty": [],
    "loop": [(1, 1)],
    "chain": shuffled_chain(150),
    "hub": [(99, leaf) for leaf in range(60)],
    "tangle": random_edges(1, 70, 90),
}


def reference_distances(edges):
    successors = defaultdict(set)
    for source, target in edges:
        successors[source].add(target)
    distances = {}
    for start in list(successors):
        visited, frontier, depth = {start}, {start}, 0
        while frontier:
            frontier = {
                target for node in frontier for target in successors[node]
            } - visited
            visited, depth = visited | frontier, depth + 1
            distances.update({(start, node): depth for node in frontier})
    return distances


def reference_components(edges):
    component_ids = {}
    for node, reachable_node in reference_distances(
        [*edges, *(edge[::-1] for edge in edges)]
    ):
        component_ids[node] = min(component_ids.get(node, node), reachable_node)
    return component_ids


def exact_page_rank(edges):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    transitions = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        transitions[nodes.index(source), nodes.index(target)] = weight
    transitions[transitions.sum(axis=1) == 0] = 1 / len(nodes)
    teleport = np.full(len(nodes), 0.15 / len(nodes))
    scores = np.linalg.solve(np.eye(len(nodes)) - 0.85 * transitions.T, teleport)
    return dict(zip(nodes, scores, strict=True))


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


@pytest.mark.parametrize("shape", GRAPH_CASES)
def test_shortest_paths(spark, shape):
    paths = graphs.shortest_paths(
        create_small_df(spark, GRAPH_CASES[shape], EDGES)
    ).collect()
    assert sorted(paths) == sorted(
        (*pair, n) for pair, n in reference_distances(GRAPH_CASES[shape]).items()
    )


@pytest.mark.parametrize("shape", GRAPH_CASES)
def test_connected_components(spark, shape):
    components = graphs.connected_components(
        create_small_df(spark, GRAPH_CASES[shape], EDGES)
    ).collect()
    assert sorted(components) == sorted(
        reference_components(GRAPH_CASES[shape]).items()
    )


@pytest.mark.parametrize(
    "edges",
    [
        [(1, 2, 1.0)],
        [(1, 2, 1.0), (2, 1, 1.0), (3, 1, 0.25), (3, 4, 0.75), (5, 5, 1.0)],
        [(node, node + 1, 1.0) for node in range(20)],
        [(0, 1, 1.0), *((leaf, 0, 1.0) for leaf in range(1, 500))],
    ],
    ids=["pair", "traps", "chain", "hub"],
)
def test_page_rank_matches_exact_solution(spark, edges):
    scores_df = flows.page_rank(
        create_small_df(spark, edges, record(*EDGES, weight=DOUBLE))
    )
    assert dict(scores_df.collect()) == pytest.approx(exact_page_rank(edges), rel=1e-8)


def test_page_rank_handles_empty_graph(spark):
    assert (
        flows.page_rank(
            create_small_df(spark, [], record(*EDGES, weight=DOUBLE))
        ).count()
        == 0
    )


def test_department_attraction(spark, medium_dir):
    _, transfers = run_sql(get_sql("transfer_flows"), medium_dir)
    expected = exact_page_rank([(flow[0], flow[1], flow[4]) for flow in transfers])
    scores_df = careers.department_attraction(spark, medium_dir)
    assert dict(scores_df.collect()) == pytest.approx(expected, rel=1e-8)


def test_finds_all_pairs_within_edit_distance_one(spark):
    rng = random.Random(2)
    alphabet = "ab\N{GRINNING FACE}"
    rows = []
    for length in (0, 1, 2, 11, 12, 13, 23, 24, 25, 36):
        base = "".join(rng.choices(alphabet, k=length))
        for position in range(length + 1):
            for inserted, num_deleted in (
                ("x", 0),
                ("x", 1),
                ("", 1),
                ("xy", 1),
                ("xy", 2),
            ):
                block = len(rows)
                edited = base[:position] + inserted + base[position + num_deleted :]
                rows += [(block, base, block), (block + 1, edited, block)]
    expected = {
        (right[0], left[0])
        for left, right in zip(rows[::2], rows[1::2], strict=True)
        if edit_distance(left[1], right[1]) <= 1
    }
    assert (
        set(
            find_one_edit_edges(
                create_small_df(spark, rows, TEXTS), ["block"]
            ).collect()
        )
        == expected
    )


def test_similarity_components_match_all_pairs_comparison(spark):
    rng = random.Random(4)
    suffixes = (rng.choices("abcd", k=rng.randrange(3, 8)) for _ in range(150))
    texts = ["m" * 9 + "".join(suffix) for suffix in suffixes]
    pairs = [
        (i, j)
        for i, j in combinations(range(len(texts)), 2)
        if edit_distance(texts[i], texts[j]) <= 1
    ]
    df = create_small_df(spark, [(i, text, 0) for i, text in enumerate(texts)], TEXTS)
    assert reference_components(
        find_one_edit_edges(df, ["block"]).collect()
    ) == reference_components(pairs)


def test_near_duplicates_link_only_to_lowest_id(spark):
    texts = ["ana lima"] * 2000 + [f"ana lim{chr(0x4E00 + i)}" for i in range(2000)]
    df = create_small_df(spark, [(i, text, 0) for i, text in enumerate(texts)], TEXTS)
    edges = find_one_edit_edges(df, ["block"]).collect()
    assert sorted(edges) == [(i, 0) for i in range(1, len(texts))]


def test_long_strings_are_compared_without_truncation(spark):
    base = "ab" * 20_000
    texts = [
        base,
        base[:-1] + "x",
        base[:30_001] + "y" + base[30_001:],
        base[:-2] + "zz",
    ]
    df = create_small_df(spark, [(i, text, 0) for i, text in enumerate(texts)], TEXTS)
    assert reference_components(find_one_edit_edges(df, ["block"]).collect()) == {
        0: 0,
        1: 0,
        2: 0,
    }
