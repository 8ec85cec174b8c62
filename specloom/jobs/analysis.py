"""Jobs that describe how context window, performance and popularity go together."""

from pyspark.sql import DataFrame, SparkSession

from specloom.jobs import outputs
from specloom.jobs.outputs import resolve_output_dir
from specloom.operators.frames import coerce_numeric
from specloom.plans import charts, performance
from specloom.plans.report import write_report
from specloom.plans.repos import roll_up
from specloom.rules import DEFAULT_RULES, MatchRules
from specloom.schema import ROW_LEVEL_SCHEMA, STUDY_COLUMNS
from specloom.sources.formats import write_csv
from specloom.sources.tables import read_table, read_table_with_inferred_schema
from specloom.workspace import materialize


def normalize_repos(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add z-scores to the repository-level table, so that tokens, seconds and downloads become comparable.

    Overwrites ``report/normalized_repos`` (CSV).
    """
    normalized_df = charts.normalize(
        materialize(roll_up(read_table(spark, data_dir, "archive_rows")))
    )
    write_csv(
        normalized_df,
        f"{resolve_output_dir(spark, out_dir)}/{outputs.REPORT}/{charts.NORMALIZED_TABLE}",
    )
    return normalized_df


def repo_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate context window, performance and popularity across repositories: the study's main question."""
    return charts.study_correlations(
        roll_up(read_table(spark, data_dir, "archive_rows"), STUDY_COLUMNS)
    )


def context_scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give the points for context window against latency and speed per row, and against downloads per repository."""
    archive_df = read_table(spark, data_dir, "archive_rows")
    return charts.all_scatter_points(
        archive_df, roll_up(archive_df, ["context_window", "hf_downloads"])
    )


def provider_context_histogram(
    spark: SparkSession, data_dir: str, n_providers: int = 8, bins: int = 25
) -> DataFrame:
    """Show how the context windows of each of the largest providers are distributed."""
    return charts.provider_histogram(
        read_table(spark, data_dir, "archive_rows"), n_providers, bins
    )


def analysis_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the five chart tables and the normalized table to ``report``, and return their row counts."""
    archive_df = coerce_numeric(
        read_table_with_inferred_schema(spark, data_dir, "archive_rows"),
        ROW_LEVEL_SCHEMA,
    )
    return write_report(
        archive_df,
        materialize(roll_up(archive_df)),
        f"{resolve_output_dir(spark, out_dir)}/{outputs.REPORT}",
    )


def performance_by_context_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare latency, speed and benchmark score across power-of-two bands of context window."""
    return performance.by_context_band(read_table(spark, data_dir, "model_rows"))


def context_trends_by_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure for each provider how latency, speed and benchmark score move with a tenfold context window."""
    return performance.context_trends(read_table(spark, data_dir, "model_rows"))


def scatter_density_grid(
    spark: SparkSession, data_dir: str, latency_step: float = 0.5
) -> DataFrame:
    """Reduce the chart of context window against latency to a grid of counts, which can be drawn at any data size."""
    return performance.latency_density(
        read_table(spark, data_dir, "model_rows"), latency_step
    )


def sample_scatter_points(
    spark: SparkSession, data_dir: str, size: int = 200, seed: int = 0
) -> DataFrame:
    """Draw a deterministic, weighted sample stratified by provider, so that small providers stay visible in a chart."""
    return performance.sample_points(
        read_table(spark, data_dir, "model_rows"), size, seed
    )


def top_models_per_provider(
    spark: SparkSession, data_dir: str, n: int = 3
) -> DataFrame:
    """List each provider's best-scoring models with their largest context window."""
    return performance.best_models(read_table(spark, data_dir, "model_rows"), n)


def price_quality_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offers on the Pareto frontier of low price, high benchmark score and large context window."""
    return performance.pareto_frontier(read_table(spark, data_dir, "model_rows"))


def provider_openness_subtotals(
    spark: SparkSession, data_dir: str, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Compare the open-source flag with the closed-provider list to show the effect of excluding providers by name."""
    return performance.openness_subtotals(
        read_table(spark, data_dir, "model_rows"), rules
    )
