"""Tests for graph operators, compared with a sequential traversal in Python."""

from random import Random

import pytest
from pyspark.sql.functions import col

from taxaledger.operators.graphs import (
    connected_components,
    descendant_sums,
    follow_links,
    sum_over_descendants,
)
from tests.compare import assert_rows
from tests.tables import make_df

EDGES = {
    **{n: n + 1 for n in range(70)},
    70: None,
    **{n: 100 + (n - 99) % 13 for n in range(100, 113)},
    **{n: n - 1 for n in range(113, 120)},
    200: 200,
    201: 202,
    202: 201,
    203: 204,
    204: 999,
    **dict.fromkeys(range(300, 340), 65),
}
TARGET_NODES = {66, 70, 105}


def traverse_from(start):
    path = [start]
    while EDGES[path[-1]] in EDGES and EDGES[path[-1]] not in path:
        path.append(EDGES[path[-1]])
    return path, EDGES[path[-1]]


@pytest.fixture(params=["broadcast", "shuffled"])
def links(spark, request):
    if request.param == "shuffled":
        request.getfixturevalue("as_if_large")
    return make_df(spark, "node bigint, link bigint", EDGES.items())


def test_follow_links(links):
    def build_expected_row(start):
        path, next_node = traverse_from(start)
        for hops, node in enumerate(path):
            if node in TARGET_NODES:
                return start, "reached", node, hops
        return start, "loop" if next_node in path else "broken", None, None

    actual = follow_links(links, "node", "link", col("node").isin(*TARGET_NODES))
    assert_rows(actual, map(build_expected_row, EDGES))


def test_traversal_returns_path_outcome_and_first_target(links):
    def build_expected_row(start):
        path, next_node = traverse_from(start)
        outcome = (
            "reached"
            if next_node is None
            else "loop" if next_node in path else "broken"
        )
        return (
            start,
            tuple(path[1:]),
            outcome,
            next((n for n in path if n in TARGET_NODES), None),
        )

    actual = sum_over_descendants(
        links, "node", "link", {"goal": col("node").isin(*TARGET_NODES)}
    )
    assert_rows(actual, map(build_expected_row, EDGES))


def test_connected_components(spark):
    rng = Random(5)
    random_path = rng.sample(range(1000, 1060), 60)
    edges = [(a, b) for a, b in EDGES.items() if b is not None] + list(
        zip(random_path, random_path[1:])
    )
    edges += [(rng.randrange(-90, 0), rng.randrange(-90, 0)) for _ in range(70)]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))

    actual = connected_components(
        make_df(spark, "a bigint, b bigint", [*edges, *edges, (1, None)])
    )
    assert_rows(
        actual,
        [
            (node, min(members))
            for node, members in components.items()
            if node > min(members)
        ],
    )


def test_descendant_sums(links):
    expected = [
        (node, sum(other for other in EDGES if node in traverse_from(other)[0][1:]))
        for node in EDGES
    ]
    weighted_df = links.withColumn("n", col("node"))
    assert_rows(descendant_sums(weighted_df, "node", "link", ["n"]), expected)


def test_descendant_sums_scale_to_long_chains_and_cycles(spark):
    size = 20_000
    link_expr = f"if(id < {size}, id - 1, {size} + (id + 1) % {size}) AS link"
    df = spark.range(2 * size).selectExpr("id", link_expr, "1 AS n")
    sums = descendant_sums(df, "id", "link", ["n"])
    assert_rows(sums, [(n, size - 1 - n * (n < size)) for n in range(2 * size)])
