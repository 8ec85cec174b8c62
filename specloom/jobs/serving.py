"""Jobs that serve listing and lookup requests. Request parameters are raw strings; omitted ones apply no filter.

Jobs read from the store's tables when ``store_dir`` is set, and from ``archive_rows`` otherwise.
"""

from pyspark.sql import DataFrame, SparkSession

from specloom.jobs import outputs
from specloom.jobs.outputs import resolve_output_dir
from specloom.jobs.stages import run_all_stages
from specloom.plans import request_log, serving
from specloom.plans.repos import roll_up
from specloom.sources.store import open_store
from specloom.sources.tables import read_table
from specloom.workspace import materialize


def list_models(
    spark: SparkSession,
    data_dir: str,
    provider: str | None = None,
    min_context_window: str | None = None,
    max_context_window: str | None = None,
    limit: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """List the linked rows with the largest context windows, for one provider or, if that is blank, for all.

    Bounds are inclusive, and ignored unless they are integers. The limit is 200 by default and 2000 at most.
    """
    rows = _load_rows(spark, data_dir, store_dir)
    return serving.model_listing(
        rows, provider, min_context_window, max_context_window, limit
    )


def list_repos(
    spark: SparkSession,
    data_dir: str,
    provider: str | None = None,
    limit: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """List the most downloaded repositories with their aggregates, filtered by ``provider`` unless it is blank.

    The limit defaults to 200 if it is not a positive integer, and is capped at 2000.
    """
    if store_dir:
        return serving.repo_listing(open_store(spark, store_dir)[1], provider, limit)
    return serving.repo_listing_from_rows(
        read_table(spark, data_dir, "archive_rows"), provider, limit
    )


def repo_detail(
    spark: SparkSession,
    data_dir: str,
    repo_id: str | None = None,
    page: int | None = None,
    page_size: int = 2000,
    store_dir: str | None = None,
) -> DataFrame:
    """Look up one repository: its roll-up, and its rows by falling context window. An unknown id gives no row.

    All its rows are nested, or only those of one ``page``, counted from 1.
    """
    if store_dir:
        rows, repos = open_store(spark, store_dir)
    else:
        rows = materialize(
            serving.rows_of_repo(read_table(spark, data_dir, "archive_rows"), repo_id)
        )
        repos = roll_up(rows)
    return serving.repo_document(repos, rows, repo_id, page, page_size)


def repo_detail_pages(
    spark: SparkSession,
    data_dir: str,
    page_size: int = 2000,
    store_dir: str | None = None,
) -> DataFrame:
    """Nest each repository's rows in serving order, paginating them to bound the document size."""
    return serving.detail_pages(_load_rows(spark, data_dir, store_dir), page_size)


def provider_summary(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rank the providers by their linked rows, with their mean context window, latency, speed and score."""
    return serving.summarize_providers(_load_rows(spark, data_dir, store_dir))


def rows_as_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each linked row to JSON in the model listing format, including null fields."""
    return serving.listing_records(read_table(spark, data_dir, "archive_rows"))


def answer_model_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all logged model listing requests in one batch, each with its own provider, bounds and limit."""
    requests = read_table(spark, data_dir, "api_requests")
    return request_log.answer_model_listings(
        requests, read_table(spark, data_dir, "archive_rows")
    )


def answer_repo_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all logged repository listing and lookup requests in one batch. Unknown repositories return status 404."""
    repos = materialize(
        roll_up(
            read_table(spark, data_dir, "archive_rows"), ["provider", "hf_downloads"]
        )
    )
    return request_log.answer_repo_calls(
        read_table(spark, data_dir, "api_requests"), repos
    )


def serve_from_store(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Replay logged requests for all four endpoints using only the stored tables, returning one row per listed record.

    Identical requests are deduplicated, keeping the smallest id. ``store_dir`` must contain a complete store and is
    treated as read-only. If it is omitted, a store is first built from the uploaded sheets.
    """
    if not store_dir:
        output_dir = resolve_output_dir(spark, None)
        run_all_stages(spark, data_dir, output_dir)
        store_dir = f"{output_dir}/{outputs.STORE}"
    return request_log.answer_all(
        read_table(spark, data_dir, "api_requests"), *open_store(spark, store_dir)
    )


def _load_rows(spark: SparkSession, data_dir: str, store_dir: str | None) -> DataFrame:
    return (
        open_store(spark, store_dir)[0]
        if store_dir
        else read_table(spark, data_dir, "archive_rows")
    )
