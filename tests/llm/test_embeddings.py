"""Tests for near-duplicate embedding detection, checked against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from specloom.llm import embeddings
from specloom.llm.embeddings import cluster_embeddings
from specloom.llm.jobs import embedding_duplicates
from specloom.llm.stable_hash import StableHash
from specloom.operators.frames import create_small_dataframe
from tests.brute_force import components
from tests.llm.corpora import read_table_rows, with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_tuples


def collect_embedding_groups(spark, rows, **options) -> list[tuple]:
    df = create_small_dataframe(
        spark, rows, "vec_id bigint, embedding array<double>"
    ).repartition(3)
    return collect_sorted_tuples(
        cluster_embeddings(with_conflicting_columns(df), **options)
    )


def brute_force_groups(vectors: np.ndarray) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    is_similar = unit_vectors @ unit_vectors.T >= 0.95
    groups = components(map(tuple, np.argwhere(is_similar).tolist()))
    return sorted(
        (n, int(is_similar[n].sum()) - 1, min(group), n == min(group))
        for group in groups
        for n in group
    )


def make_vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """For each input vector, return a unit vector with exactly the given cosine similarity to it."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal -= (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    return cosine * unit_vectors + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


@pytest.mark.parametrize("tile_size", [512, 16])
def test_counts_each_pair_once_among_exact_and_near_duplicates(spark, tile_size):
    rng = np.random.default_rng(0)
    base_vectors = rng.standard_normal((150, 32))
    near_duplicates = base_vectors[[0, 149] * 150] + rng.uniform(
        0, 0.3, (300, 1)
    ) * rng.standard_normal((300, 32))
    borderline = [
        make_vectors_at_cosine(base_vectors[1:30], 0.9501, rng),
        make_vectors_at_cosine(base_vectors[30:60], 0.9499, rng),
    ]
    vectors = rng.permutation(
        np.vstack(
            [
                base_vectors,
                near_duplicates,
                near_duplicates[:1].repeat(40, 0),
                7 * near_duplicates[:5],
                *borderline,
            ]
        )
    )
    actual = collect_embedding_groups(
        spark, enumerate(vectors.tolist()), miss_rate=1e-6, tile_size=tile_size
    )
    assert actual == brute_force_groups(vectors)


def test_dense_cluster_is_linked_without_pairwise_comparisons(spark, monkeypatch):
    captured_jobs = []
    original_jobs = embeddings._jobs
    monkeypatch.setattr(
        embeddings,
        "_jobs",
        lambda *args: captured_jobs.append(original_jobs(*args)) or captured_jobs[0],
    )
    cluster = 1 + 0.05 * np.random.default_rng(0).standard_normal((6000, 32))
    assert collect_embedding_groups(spark, enumerate(cluster.tolist())) == [
        (n, 5999, 0, n == 0) for n in range(6000)
    ]
    assert captured_jobs[0].isEmpty()


@pytest.mark.parametrize("n_vectors", [100, 10**6])
def test_lsh_tables_have_high_recall_at_threshold_and_few_false_positives(n_vectors):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((2000, 64))
    hasher = StableHash.design(n_vectors, 0.95, 0.001)
    buckets = hasher.buckets(vectors)
    assert (buckets == hasher.buckets(make_vectors_at_cosine(vectors, 0.95, rng))).any(
        axis=1
    ).mean() >= 0.995
    assert (
        buckets == hasher.buckets(make_vectors_at_cosine(vectors, 0.0, rng))
    ).mean() <= 0.2 / n_vectors


def test_edge_case_rows(spark, as_if_large):
    invalid_vectors = [
        None,
        None,
        [],
        [0.0, 0.0],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (10, [1.0, 2.0]),
        (11, [1e300, 2e300]),
        (12, [1e-300, 2e-300]),
    ]
    rows += [
        (13, [1.0, 2.0, 0.0]),
        (14, [-3.0, 1.0]),
        (14, [-3.0, 1.0]),
        (None, [-3.0, 1.0]),
        (None, [5.0]),
    ]
    expected = [(n, 0, n, True) for n in (*range(8), 13)] + [
        (10, 2, 10, True),
        (11, 2, 10, False),
        (12, 2, 10, False),
    ]
    expected += [(14, 2, 14, True)] * 2 + [(None, 2, 14, False), (None, 0, None, False)]
    assert_same_rows(collect_embedding_groups(spark, rows), expected)


def test_empty_table(spark):
    assert collect_embedding_groups(spark, []) == []


def test_job_matches_brute_force(spark, sample_dir):
    vectors = np.array(
        [
            vector
            for _, vector in sorted(
                read_table_rows(sample_dir, "embeddings", "vec_id", "embedding")
            )
        ]
    )
    assert collect_sorted_tuples(
        embedding_duplicates(spark, sample_dir)
    ) == brute_force_groups(vectors)
