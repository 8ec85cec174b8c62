"""DuckDB reference queries for the storage jobs."""

from specloom.jobs import shared_sql as sql
from specloom.schema import ROW_LEVEL_SCHEMA

STORE_CONTENTS = f"""
    SELECT table_name, provider, count(*) AS n_rows, count(DISTINCT hf_repo_id) AS n_repos,
           max(context_window) AS max_context_window, try_cast(sum(hf_downloads) AS BIGINT) AS sum_downloads
    FROM (SELECT 'llm_row' AS table_name, * FROM archive_rows
          UNION ALL BY NAME
          SELECT 'llm_repo' AS table_name, * FROM ({sql.repo_rollup()}))
    GROUP BY table_name, provider
"""

STORE_CONSISTENCY = f"""
    SELECT count(*) AS n_rows, (SELECT count(DISTINCT hf_repo_id) FROM {sql.ARCHIVE_LINKS}) AS n_repos,
           (SELECT count(*) FROM (SELECT 1 FROM archive_rows GROUP BY kaggle_row_id HAVING count(*) > 1))
               AS n_repeated_ids,
           count(*) FILTER (hf_repo_id IS NULL OR trim(hf_repo_id, ' ') = '') AS null_repo
    FROM archive_rows
"""

LONG_CONTEXT_LATENCY_OVERHEAD = f"""
    SELECT provider, count(*) AS n_repos, sum(n_rows)::BIGINT AS n_rows,
           avg(long_latency - latency_sec) AS avg_extra_latency_sec
    FROM ({sql.repo_rollup()}) JOIN (
        SELECT hf_repo_id, count(*) AS n_rows, avg(latency_sec) FILTER (NOT isnan(latency_sec)) AS long_latency
        FROM {sql.ARCHIVE_LINKS} WHERE context_window >= 200000 GROUP BY hf_repo_id
    ) USING (hf_repo_id)
    WHERE hf_downloads >= 1000 GROUP BY provider
"""

_NULL_NORMALIZED_TEXT_COLUMNS = ", ".join(
    f"CASE WHEN {name} NOT IN {sql.NULL_MARKERS} THEN {name} END AS {name}"
    for name, dtype in ROW_LEVEL_SCHEMA.items()
    if dtype == "string"
)
CSV_ROUND_TRIP_ROWS = f"""
    SELECT * REPLACE ({_NULL_NORMALIZED_TEXT_COLUMNS}) FROM (SELECT {sql.nan_to_null(ROW_LEVEL_SCHEMA)} FROM archive_rows)
"""

JSON_ROUND_TRIP_HITS = "SELECT kaggle_row_id, hits FROM search_hits"
