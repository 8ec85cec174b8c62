"""Jobs that incrementally update stored tables and track popularity and renames over time."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from specloom.jobs.outputs import open_metrics_cache, resolve_output_dir
from specloom.operators.frames import drop_blank_keys
from specloom.operators.ordering import add_row_id
from specloom.plans import catalog, metrics
from specloom.plans.incremental import CleanTable, StoredRollup
from specloom.plans.repos import roll_up
from specloom.schema import METRICS_SCHEMA, REPO_ID
from specloom.sources.tables import read_table, read_table_or_empty
from specloom.workspace import materialize


def append_new_sheets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append newly uploaded sheets to the stored ``clean_table``, preserving existing ids and links.

    The table is initialized from ``model_rows``. Each file is loaded only once. Returns the full load log.
    """
    lines = read_table(spark, data_dir, "sheet_lines")
    table = CleanTable(spark, f"{resolve_output_dir(spark, out_dir)}/clean_table")
    table.start_from(read_table(spark, data_dir, "model_rows"))
    return table.append_sheets(lines)


def incremental_repo_rollup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    new_since: str = "2025-06-24",
) -> DataFrame:
    """Update ``stored_rollup`` with rows observed at or after ``new_since`` (ISO date or timestamp, UTC by default).

    The first run initializes the table from the older rows. Only repositories with new rows are
    reaggregated. The update is idempotent: previously applied rows are not counted twice.
    """
    rows = read_table(spark, data_dir, "archive_rows")
    cutoff = datetime.fromisoformat(new_since)
    is_new = (
        col("observed_at")
        >= lit(cutoff if cutoff.tzinfo else cutoff.replace(tzinfo=UTC))
    ).eqNullSafe(True)
    rollup = StoredRollup(spark, f"{resolve_output_dir(spark, out_dir)}/stored_rollup")
    rollup.start_from(rows.filter(~is_new))
    return rollup.apply(rows.filter(is_new))


def upsert_latest_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each repository's latest usable response into the stored cache, which otherwise never expires.

    Updates stale entries, replaces cached failures and inserts new repositories. Failed responses are ignored.
    """
    responses = read_table(spark, data_dir, "repo_responses", spread=True)
    return open_metrics_cache(
        spark, data_dir, resolve_output_dir(spark, out_dir)
    ).upsert_latest(responses)


def parse_repo_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw repository response into a status and counts, flagging malformed bodies."""
    parsed = metrics.parse_metrics(
        read_table(spark, data_dir, "repo_responses", spread=True)
    )
    return parsed.select(
        "response_id", "fetched_at", *METRICS_SCHEMA, "is_malformed"
    ).distinct()


def uncached_repo_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List linked repositories whose metrics still need to be fetched, numbered in repository id order."""
    linked_rows = drop_blank_keys(read_table(spark, data_dir, "archive_rows"), REPO_ID)
    repo_counts = linked_rows.groupBy(REPO_ID).agg(count("*").alias("n_rows"))
    uncached_repos = metrics.missing_keys(
        repo_counts, read_table_or_empty(spark, data_dir, "metrics_cache")
    )
    return add_row_id(uncached_repos, "fetch_order", [REPO_ID], start=1).select(
        REPO_ID, "n_rows", "fetch_order"
    )


def cache_catalog_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the cache with the current catalog to identify stale entries and measure their drift."""
    return metrics.cache_drift(
        read_table(spark, data_dir, "metrics_cache"),
        read_table(spark, data_dir, "hub_catalog"),
    )


def repo_metrics_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each repository's likes and downloads, with a validity interval per version."""
    return metrics.popularity_history(
        read_table(spark, data_dir, "repo_responses", spread=True)
    )


def metrics_as_of_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each linked row to the download count as of its observation time to avoid leaking future data."""
    responses = read_table(spark, data_dir, "repo_responses", spread=True)
    return metrics.downloads_as_of(
        read_table(spark, data_dir, "archive_rows"), responses
    )


def resolve_moved_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each catalog id's rename chain to the current repository, flagging dangling references and cycles."""
    return catalog.resolve_renames(read_table(spark, data_dir, "hub_catalog"))


def roll_up_across_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate linked rows by current repository id so that a renamed repository is not split across groups."""
    rows = read_table(spark, data_dir, "archive_rows")
    hub_catalog = read_table(spark, data_dir, "hub_catalog")
    return roll_up(
        materialize(
            catalog.with_current_ids(
                rows.drop("model_name", "observed_at"), hub_catalog
            )
        )
    )
