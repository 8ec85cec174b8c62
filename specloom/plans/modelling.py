"""Statistical models of how the context window relates to performance and popularity."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, exp, first, least, ln, percentile

from specloom.functions.aggregates import pearson
from specloom.functions.text import normalize_text
from specloom.operators.frames import (
    complete_cases,
    drop_blank_keys,
    create_small_dataframe,
    ensure_min_partitions,
)
from specloom.operators.kmeans import kmeans
from specloom.operators.neighbours import nearest_neighbours
from specloom.operators.regression import huber_lines, least_squares, two_way_fit
from specloom.operators.statistics import (
    bootstrap_resamples,
    corr_matrix,
    mean_ranks,
    zscore,
)
from specloom.plans.performance import BAND, with_context_scales
from specloom.plans.repos import ROW_COUNT
from specloom.schema import (
    PERFORMANCE_MEASURES,
    REPO_ID,
    ROW_ID,
    STUDY_COLUMNS,
    SUMMARY_MEASURES,
)
from specloom.workspace import materialize

RANKED_COLUMNS = ("context_window", "hf_downloads", "hf_likes", ROW_COUNT)
PROFILE_MEASURES = (
    "context_window",
    "latency_sec",
    "speed_tokens_per_sec",
    "price_per_million_tokens",
)


def performance_fits(rows: DataFrame) -> DataFrame:
    """Fit a linear regression of each performance measure on ``log_context``, ``compute_power`` and ``open_source``."""
    feature_cols = ["log_context", "compute_power", "open_source"]
    return least_squares(with_context_scales(rows), PERFORMANCE_MEASURES, feature_cols)


def robust_latency_lines(rows: DataFrame, min_rows: int) -> DataFrame:
    """Fit a Huber regression of latency on ``log_context`` for each provider."""
    points = with_context_scales(complete_cases(rows, ["latency_sec"]))
    points = points.withColumn("provider", normalize_text("provider"))
    return huber_lines(points, "provider", "log_context", "latency_sec", min_rows)


def context_slowdowns(rows: DataFrame) -> DataFrame:
    """Estimate latency per model and context band, and the slowdown relative to the model's smallest band."""
    named_rows = with_context_scales(drop_blank_keys(rows, "model_name", lower=True))
    log_latencies = complete_cases(
        named_rows.withColumn("log_latency", ln("latency_sec")), ["log_latency"]
    )
    # Window partitions stay small: a model has at most 63 bands.
    baseline = first("fitted").over(Window.partitionBy("model_name").orderBy(BAND))
    return two_way_fit(log_latencies, "model_name", BAND, "log_latency").select(
        "model_name",
        BAND,
        "n_rows",
        exp("fitted").alias("fitted_latency_sec"),
        exp(col("fitted") - baseline).alias("slowdown"),
    )


def profile_clusters(rows: DataFrame, k: int) -> DataFrame:
    """Cluster rows with k-means on the log-transformed, standardized ``PROFILE_MEASURES``."""
    valid_rows = complete_cases(rows, PROFILE_MEASURES).filter(
        least(*PROFILE_MEASURES) > 0
    )
    log_features = materialize(
        valid_rows.select(ROW_ID, *[ln(name).alias(name) for name in PROFILE_MEASURES])
    )
    points = zscore(log_features, PROFILE_MEASURES, suffix="")
    return kmeans(points, ROW_ID, PROFILE_MEASURES, k).select(
        ROW_ID, "cluster", "sq_distance"
    )


def rank_correlations(repos: DataFrame) -> DataFrame:
    """Compute Spearman correlations between ``RANKED_COLUMNS``, excluding repositories missing any of them."""
    ranks = mean_ranks(
        materialize(complete_cases(repos, RANKED_COLUMNS)), REPO_ID, RANKED_COLUMNS
    )
    return corr_matrix(ranks, RANKED_COLUMNS).withColumnsRenamed(
        {"corr": "rho", "n": "n_repos"}
    )


def correlation_intervals(repos: DataFrame, n_resamples: int) -> DataFrame:
    """The context window's correlation with each other study column, and its 95% bootstrap interval."""
    complete_repos = complete_cases(
        materialize(repos.select(REPO_ID, *STUDY_COLUMNS)), STUDY_COLUMNS
    )
    context_col, *measures = STUDY_COLUMNS
    correlations = [pearson(context_col, name).alias(name) for name in measures]
    observed = complete_repos.agg(count("*").alias("n_repos"), *correlations)

    resampled = (
        bootstrap_resamples(ensure_min_partitions(complete_repos), REPO_ID, n_resamples)
        .groupBy("resample")
        .agg(*correlations)
    )
    intervals = (
        resampled.unpivot([], measures, "measure", "corr")
        .groupBy("measure")
        .agg(
            percentile("corr", 0.025).alias("ci_low"),
            percentile("corr", 0.975).alias("ci_high"),
        )
    )
    return observed.unpivot("n_repos", measures, "measure", "corr").join(
        intervals, "measure", "left"
    )


def principal_components(repos: DataFrame) -> DataFrame:
    """Run PCA on the study columns' correlation matrix. The result is empty if any correlation is undefined."""
    correlations = {
        (row.col_a, row.col_b): row.corr
        for row in corr_matrix(repos, STUDY_COLUMNS).collect()
    }
    components = []
    if correlations and None not in correlations.values():
        eigenvalues, eigenvectors = np.linalg.eigh(
            [[correlations[a, b] for b in STUDY_COLUMNS] for a in STUDY_COLUMNS]
        )
        for component_id, (eigenvalue, vector) in enumerate(
            zip(eigenvalues[::-1].tolist(), eigenvectors.T[::-1], strict=True), start=1
        ):
            max_abs_index = np.flatnonzero(
                np.abs(vector) >= np.abs(vector).max() - 1e-12
            )[0]
            components.append(
                (
                    component_id,
                    eigenvalue,
                    eigenvalue / len(eigenvalues),
                    (vector * np.sign(vector[max_abs_index])).tolist(),
                )
            )
    schema = "component int, eigenvalue double, explained_share double, loadings array<double>"
    return create_small_dataframe(repos.sparkSession, components, schema)


def similar_repos(repos: DataFrame, k: int) -> DataFrame:
    """Each repository's ``k`` nearest others by the z-scores of context window and performance."""
    zscores = zscore(
        materialize(repos.select(REPO_ID, *SUMMARY_MEASURES)),
        SUMMARY_MEASURES,
        suffix="",
    )
    return nearest_neighbours(
        complete_cases(zscores, SUMMARY_MEASURES), REPO_ID, SUMMARY_MEASURES, k
    )
