"""Tests for distributed joins, graph traversals and searches against brute-force references."""

from itertools import pairwise
from random import Random
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql.functions import collect_list

from specloom.functions.text import normalize_query_terms
from specloom.operators.frames import create_small_dataframe
from specloom.operators.graph import connected_components, follow_pointers
from specloom.operators.neighbours import nearest_neighbours
from specloom.operators.ordering import top_n_per_key
from specloom.operators.skyline import skyline
from specloom.operators.substring_join import match_all_terms
from tests import brute_force
from tests.support import assert_same_rows, collect_sorted_tuples


def test_substring_join_finds_each_match_once(spark, any_size):
    rng = Random(0)
    texts = {
        "",
        "a" * 30,
        *["".join(rng.choices("aAbÉ🦉-", k=rng.randrange(1, 25))) for _ in range(150)],
    }

    def sample_term() -> str:
        text = rng.choice(sorted(texts))
        start = rng.randrange(8)
        return text[start : start + rng.randrange(1, 12)]

    queries = [
        "",
        " ",
        "aaaaaaaaa",
        "absent",
        *[
            " ".join(sample_term() for _ in range(rng.randrange(1, 4)))
            for _ in range(200)
        ],
    ]
    queries_df = create_small_dataframe(
        spark, [(query,) for query in [*queries, None]], "query string"
    )
    docs_df = create_small_dataframe(spark, [(text,) for text in texts], "text string")
    expected = {
        (" ".join(sorted(set(terms))), text)
        for terms in (query.lower().split() for query in queries)
        for text in texts
        if terms and all(term in text.lower() for term in terms)
    }
    assert_same_rows(
        collect_sorted_tuples(
            match_all_terms(
                queries_df.select(normalize_query_terms("query").alias("terms")),
                docs_df,
                "text",
            )
        ),
        expected,
    )


def test_connected_components_of_chains_stars_and_cycles(spark, any_size):
    rng = Random(0)
    edges = [
        *pairwise(range(300)),
        *[(1000, leaf) for leaf in range(1001, 1200)],
        (2000, 2000),
        (2001, 2002),
        (2002, 2001),
    ]
    edges += [
        (rng.randrange(3000, 3200), rng.randrange(3000, 3200)) for _ in range(120)
    ]
    labels_df = connected_components(
        create_small_dataframe(spark, edges, "source int, target int")
    )
    actual = collect_sorted_tuples(
        labels_df.groupBy("component").agg(collect_list("node"))
    )
    assert sorted(sorted(nodes) for _, nodes in actual) == sorted(
        map(sorted, brute_force.components(edges))
    )


def test_follow_pointers_resolves_chains_and_detects_cycles(spark, any_size):
    chain_edges = list(pairwise(range(71)))
    fan_in_edges = [(node, 0) for node in range(100, 120)]
    cyclic_edges = [*pairwise(range(200, 230)), (229, 222), (300, 300)]
    paths = collect_sorted_tuples(
        follow_pointers(
            create_small_dataframe(
                spark, chain_edges + fan_in_edges + cyclic_edges, "node int, target int"
            )
        )
    )
    assert {node for node, _, _, is_loop in paths if is_loop} == {
        node for node, _ in cyclic_edges
    }
    expected = [(node, 70, 70 - node, False) for node, _ in chain_edges] + [
        (node, 70, 71, False) for node, _ in fan_in_edges
    ]
    assert [path for path in paths if not path[3]] == expected


def test_skyline_with_anticorrelated_objectives(spark, any_size):
    rng = Random(0)
    points = []
    for _ in range(400):
        score = rng.randrange(12)
        size = rng.randrange(1, 20)
        points.append((float(score + size + rng.randrange(3)), float(score), size))
    points += [(50.0, 0.0, 2**62), (50.0, 0.0, 2**62 - 1)]
    expected = {
        a
        for a in points
        if not any(
            b != a and b[0] <= a[0] and b[1] >= a[1] and b[2] >= a[2] for b in points
        )
    }
    df = create_small_dataframe(spark, points, "cost double, score double, size bigint")
    assert_same_rows(
        collect_sorted_tuples(skyline(df, "cost", "score", "size")), expected
    )


def assert_exact_neighbours(spark, points: np.ndarray, k: int) -> None:
    df = create_small_dataframe(
        spark,
        [(n, *point) for n, point in enumerate(points.tolist())],
        "n int, a double, b double, c double",
    )
    actual = collect_sorted_tuples(nearest_neighbours(df, "n", ["a", "b", "c"], k))
    distances = np.sqrt(brute_force.sq_distances(points, points))
    nearest_distances = np.sort(distances)[:, 1 : k + 1].tolist()
    expected = [
        (n, rank, distance)
        for n, row in enumerate(nearest_distances)
        for rank, distance in enumerate(row, start=1)
    ]
    assert_same_rows([(n, rank, distance) for n, rank, _, distance in actual], expected)
    assert all(
        n != neighbour and distance == pytest.approx(distances[n, neighbour])
        for n, _, neighbour, distance in actual
    )
    assert len({(n, neighbour) for n, _, neighbour, _ in actual}) == len(actual)


def test_neighbours_are_exact_with_clusters_duplicates_and_outliers(spark, any_size):
    rng = np.random.default_rng(0)
    groups = [
        rng.normal(size=(500, 3)),
        rng.normal(4, 1e-9, (100, 3)),
        np.ones((150, 3)),
        [[-900, 5, 5], [0, 700, 0]],
    ]
    assert_exact_neighbours(spark, np.vstack(groups), k=5)


def test_neighbour_candidate_count_is_bounded(spark, any_size):
    # The last block along the space-filling curve has only two points, too few to bound their search radius.
    points = np.random.default_rng(0).lognormal(size=(2050, 3))
    with patch(
        "specloom.operators.neighbours.top_n_per_key", wraps=top_n_per_key
    ) as top_n_spy:
        assert_exact_neighbours(spark, points, k=5)
    assert (
        5 * len(points)
        <= sum(call.args[0].count() for call in top_n_spy.call_args_list)
        <= 10 * len(points)
    )


def test_neighbours_with_fewer_than_k_points(spark):
    assert_exact_neighbours(spark, np.zeros((3, 3)), k=5)
