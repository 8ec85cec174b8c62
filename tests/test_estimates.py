"""Tests for fits, sketches and trained models, using brute-force references or accuracy on held-out rows."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from specloom.jobs import analysis, linking, search
from specloom.jobs.analysis_sql import NORMALIZED_REPOS
from specloom.operators.kmeans import kmeans
from specloom.schema import MEDIAN_MEASURES
from tests.support import records, run_sql, collect_sorted_tuples, write_tables


@pytest.fixture(params=["larger_sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_as_pandas(data_dir: str, query: str) -> pd.DataFrame:
    """Return the query result as a pandas DataFrame, replacing non-finite values with NaN."""
    pdf = run_sql(data_dir, query).to_pandas()
    return pdf.assign(
        **{name: pdf[name].where(np.isfinite) for name in pdf.select_dtypes(float)}
    )


def model_rows(data_dir: str) -> pd.DataFrame:
    rows = query_as_pandas(data_dir, "FROM model_rows").set_index(
        "kaggle_row_id", drop=False
    )
    return rows.assign(
        **{
            name: rows[name].fillna("").str.strip().str.lower()
            for name in ("model_name", "provider")
        }
    )


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def hit_ids(hits) -> list[str]:
    return [
        repo
        for hit in ([] if hits is None else hits)
        if (repo := (hit["id"] or "").strip())
    ]


def test_kmeans_initialization_finds_rare_outliers(spark):
    points_df = spark.range(30_000).selectExpr(
        "id", "if(id < 2, 1e5 * (id + 1), sin(id)) AS x"
    )
    cluster_sizes_df = (
        kmeans(points_df, "id", ["x"], 3).groupBy("cluster").count().select("count")
    )
    assert collect_sorted_tuples(cluster_sizes_df) == [(1,), (1,), (29_998,)]


def test_samples_are_representative_per_provider(spark, data_dir):
    points = model_rows(data_dir).dropna(subset=["context_window", "latency_sec"])
    samples = dict(
        iter(
            to_pandas(analysis.sample_scatter_points(spark, data_dir)).groupby(
                "provider"
            )
        )
    )
    assert set(samples) == set(points.provider)
    for provider, population in points.groupby("provider"):
        sample = samples[provider]
        assert (
            len(sample) == sample.kaggle_row_id.nunique() == min(len(population), 200)
        )
        assert sample.weight.sum() == pytest.approx(len(population))
        assert list(sample.latency_sec) == list(
            population.latency_sec[sample.kaggle_row_id]
        )
        for name in ("latency_sec", "kaggle_row_id"):
            ecdfs = [
                np.searchsorted(np.sort(pdf[name]), population[name]) / len(pdf)
                for pdf in (sample, population)
            ]
            assert np.abs(ecdfs[0] - ecdfs[1]).max() < 0.15


def test_approximate_medians(spark, data_dir):
    rows = query_as_pandas(data_dir, "FROM archive_rows")
    groups = {
        repo: group for repo, group in rows.groupby(rows.hf_repo_id.str.strip()) if repo
    }
    actual = records(linking.approx_repo_medians(spark, data_dir))
    assert {repo["hf_repo_id"]: repo["n_kaggle_rows"] for repo in actual} == {
        repo: len(group) for repo, group in groups.items()
    }
    for repo in actual:
        for name in MEDIAN_MEASURES:
            values = groups[repo["hf_repo_id"]][name].dropna().to_numpy()
            assert (repo[name] is None) == (len(values) == 0)
            assert (
                len(values) == 0
                or max((values < repo[name]).mean(), (values > repo[name]).mean())
                <= 0.505
            )


def test_provider_reach(spark, data_dir):
    rows = model_rows(data_dir)
    hits = dict(
        query_as_pandas(
            data_dir, "SELECT kaggle_row_id, hits FROM search_hits"
        ).itertuples(False)
    )
    actual = collect_sorted_tuples(search.approx_provider_reach(spark, data_dir))
    assert [provider for provider, *_ in actual] == sorted(set(rows.provider))
    for provider, n_rows, *estimates in actual:
        provider_rows = rows[rows.provider == provider]
        repos = {
            repo for row_id in provider_rows.index for repo in hit_ids(hits.get(row_id))
        }
        assert n_rows == len(provider_rows)
        assert estimates == pytest.approx(
            [len(set(provider_rows.model_name) - {""}), len(repos)], rel=0.06
        )


def assert_frequent_hits(spark, data_dir: str, support: float) -> None:
    counts = Counter(
        repo
        for hits in query_as_pandas(data_dir, "FROM search_hits").hits
        for repo in hit_ids(hits)
    )
    threshold = support * counts.total()
    actual = collect_sorted_tuples(
        search.approx_frequent_hits(spark, data_dir, support)
    )
    assert (
        {repo for repo, *_ in actual}
        >= {repo for repo, count in counts.items() if count >= threshold}
        != set()
    )
    for repo, estimate, total in actual:
        assert (
            counts[repo] >= threshold / 2
            and abs(estimate - counts[repo]) <= threshold / 4
            and total == counts.total()
        )


def test_frequent_hits(spark, data_dir):
    assert_frequent_hits(spark, data_dir, 0.002)


def test_frequent_hits_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path, as_if_large
):
    for seed in range(3):
        ids = np.random.default_rng(seed).zipf(1.1, (500, 20))
        write_tables(
            tmp_path,
            search_hits=[{"hits": [{"id": f"a/{n}"} for n in row]} for row in ids],
        )
    assert_frequent_hits(spark, str(tmp_path), 0.03)
