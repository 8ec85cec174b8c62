"""The tables behind the study's charts: does the context window go with performance and popularity?"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, log10

from specloom.functions.text import strip
from specloom.operators.frames import complete_cases
from specloom.operators.grouping import keep_top_groups
from specloom.operators.statistics import corr_matrix, histogram, zscore
from specloom.schema import REPO_ID, ROW_ID, STUDY_COLUMNS

ROW_CHARTS = {
    "context_vs_latency": "latency_sec",
    "context_vs_speed": "speed_tokens_per_sec",
}
DOWNLOADS_CHART = "context_vs_downloads"
HISTOGRAM_CHART = "context_histogram"
CORRELATION_CHART = "correlations"
CHARTS = (*ROW_CHARTS, DOWNLOADS_CHART, HISTOGRAM_CHART, CORRELATION_CHART)
NORMALIZED_TABLE = "normalized_repos"


def normalize(repos: DataFrame) -> DataFrame:
    """Add a z-score for each study column present in ``repos``."""
    return zscore(repos, [name for name in STUDY_COLUMNS if name in repos.columns])


def study_correlations(repos: DataFrame) -> DataFrame:
    """Return the z-score correlation matrix. Uses the raw columns, since standardizing does not affect correlation."""
    matrix = corr_matrix(
        repos, [name for name in STUDY_COLUMNS if name in repos.columns]
    )
    return matrix.selectExpr(
        "col_a || '_z' AS col_a", "col_b || '_z' AS col_b", "corr", "n AS n_repos"
    )


def scatter_points(
    df: DataFrame, key: str, x: str, y: str, log_x: bool = False, log_y: bool = False
) -> DataFrame:
    """Return the key, ``x``, ``y`` and plot coordinates for each row that has both values.

    On a log axis, the plot coordinate of a non-positive value is null.
    """
    points = complete_cases(df, [x, y]).select(
        key, col(x).cast("double"), col(y).cast("double")
    )
    points = points.toDF(key, "x", "y")
    return points.withColumns(
        {
            "x_plot": log10("x") if log_x else col("x"),
            "y_plot": log10("y") if log_y else col("y"),
        }
    )


def scatter_charts(rows: DataFrame, repos: DataFrame) -> dict[str, DataFrame]:
    """Build a table of points for each scatter chart whose required columns exist. All tables share one schema."""
    charts = {}
    for chart, y in ROW_CHARTS.items():
        if _has_columns(rows, "context_window", y):
            points = scatter_points(rows, ROW_ID, "context_window", y, log_x=True)
            charts[chart] = points.withColumn(REPO_ID, lit(None).cast("string"))
    if _has_columns(repos, "context_window", "hf_downloads"):
        points = scatter_points(
            repos, REPO_ID, "context_window", "hf_downloads", log_x=True, log_y=True
        )
        charts[DOWNLOADS_CHART] = points.withColumn(ROW_ID, lit(None).cast("bigint"))
    return {
        chart: points.select(
            lit(chart).alias("chart"), ROW_ID, REPO_ID, "x", "y", "x_plot", "y_plot"
        )
        for chart, points in charts.items()
    }


def all_scatter_points(rows: DataFrame, repos: DataFrame) -> DataFrame:
    """Union the points of all scatter charts into one DataFrame."""
    return reduce(DataFrame.unionByName, scatter_charts(rows, repos).values())


def provider_histogram(
    rows: DataFrame, n_providers: int = 8, bins: int = 25
) -> DataFrame:
    """The distribution of context windows for the providers that have the most of them."""
    values = complete_cases(rows, ["context_window"]).select(
        strip("provider").alias("provider"), "context_window"
    )
    return histogram(
        keep_top_groups(values, "provider", n_providers),
        "context_window",
        "provider",
        bins,
    )


def chart_tables(rows: DataFrame, repos: DataFrame) -> dict[str, DataFrame]:
    """Build the table for each chart in ``CHARTS`` whose required columns exist."""
    charts = scatter_charts(rows, repos)
    if _has_columns(rows, "provider", "context_window"):
        charts[HISTOGRAM_CHART] = provider_histogram(rows)
    if len(set(STUDY_COLUMNS) & set(repos.columns)) >= 2:
        charts[CORRELATION_CHART] = study_correlations(repos)
    return charts


def _has_columns(df: DataFrame, *columns: str) -> bool:
    return set(columns) <= set(df.columns)
