"""Jobs that publish tables: the SQL store, and CSV and JSON exports."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from specloom.functions.text import WHITE_SPACE
from specloom.jobs import outputs
from specloom.jobs.outputs import resolve_output_dir
from specloom.plans.repos import roll_up
from specloom.schema import SEARCH_HITS_TYPE, ROW_ID, ROW_LEVEL_SCHEMA
from specloom.sources.formats import read_csv, read_json, write_csv, write_json
from specloom.sources.store import open_store, replace_store, normalize_row_table
from specloom.sources.tables import read_table, read_table_with_inferred_schema

STORE_CONTENTS = """
    SELECT table_name, provider, count(*) AS n_rows, count(DISTINCT hf_repo_id) AS n_repos,
           max(context_window) AS max_context_window, try_sum(hf_downloads) AS sum_downloads
    FROM (SELECT 'llm_row' AS table_name, provider, hf_repo_id, context_window, hf_downloads FROM llm_row
          UNION ALL
          SELECT 'llm_repo', provider, hf_repo_id, context_window, hf_downloads FROM llm_repo)
    GROUP BY table_name, provider
"""

CONSISTENCY_CHECKS = """
    SELECT coalesce(sum(n_copies), 0) AS n_rows,
           (SELECT count(*) FROM llm_repo) AS n_repos,
           count_if(n_copies > 1) AS n_repeated_ids,
           coalesce(sum(n_blank), 0) AS null_repo
    FROM (SELECT count(*) AS n_copies, count_if(coalesce(trim(hf_repo_id), '') = '') AS n_blank
          FROM llm_row
          GROUP BY kaggle_row_id)
"""

# For each provider, compare the long-context latency of its popular repositories with their median latency.
EXAMPLE_STATEMENT = """
    WITH long_context AS (
        SELECT btrim(hf_repo_id, :white_space) AS hf_repo_id, count(*) AS n_rows, avg(latency_sec) AS latency_sec
        FROM llm_row
        WHERE context_window >= :min_context_window
        GROUP BY 1
    )
    SELECT provider, count(*) AS n_repos, sum(n_rows) AS n_rows,
           avg(long_context.latency_sec - llm_repo.latency_sec) AS avg_extra_latency_sec
    FROM long_context JOIN llm_repo USING (hf_repo_id)
    WHERE hf_downloads >= :min_downloads
    GROUP BY provider
"""
EXAMPLE_PARAMETERS = {
    "min_context_window": 200_000,
    "min_downloads": 1_000,
    "white_space": WHITE_SPACE,
}


def store_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate and write ``llm_row`` and ``llm_repo`` to ``store``, register them for SQL and summarize by provider.

    A missing key column, a non-integer row id or a duplicate key fails the job before anything is overwritten.
    """
    open_store(spark, _build_store(spark, data_dir, out_dir))
    return spark.sql(STORE_CONTENTS)


def store_consistency_checks(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run a store's consistency checks: row counts of both tables, duplicate row ids, and rows without a repository.

    If given, ``store_dir`` must contain a complete store. Otherwise, a new store is built from the data first.
    """
    open_store(spark, store_dir or _build_store(spark, data_dir))
    return spark.sql(CONSISTENCY_CHECKS)


def adhoc_sql_over_store(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    statement: str | None = None,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a Spark SQL statement over ``llm_row`` and ``llm_repo``. ``:name`` parameters are bound, never interpolated.

    ``statement`` defaults to an example query. Without a ``store_dir``, a new store is built from the data first.
    """
    open_store(spark, store_dir or _build_store(spark, data_dir))
    if statement is None:
        return spark.sql(
            EXAMPLE_STATEMENT, args={**EXAMPLE_PARAMETERS, **(parameters or {})}
        )
    return spark.sql(statement, args=dict(parameters or {}))


def _build_store(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> str:
    store_dir = f"{resolve_output_dir(spark, out_dir)}/{outputs.STORE}"
    rows_df = normalize_row_table(
        read_table_with_inferred_schema(spark, data_dir, "archive_rows")
    ).drop("observed_at")
    replace_store(rows_df, roll_up(rows_df), store_dir)
    return store_dir


def export_rows_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the row-level table to ``rows_csv`` for other tools, and return the data read back from those files."""
    path = f"{resolve_output_dir(spark, out_dir)}/rows_csv"
    write_csv(
        read_table(spark, data_dir, "archive_rows", spread=True).select(
            *ROW_LEVEL_SCHEMA
        ),
        path,
    )
    return read_csv(spark, path, ROW_LEVEL_SCHEMA)


def export_hits_json(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the nested hit lists to ``hits_json`` for other tools, and return the data read back from those files."""
    path = f"{resolve_output_dir(spark, out_dir)}/hits_json"
    schema = {ROW_ID: "bigint", "hits": SEARCH_HITS_TYPE}
    write_json(
        read_table(spark, data_dir, "search_hits", spread=True).select(*schema), path
    )
    return read_json(spark, path, schema)
