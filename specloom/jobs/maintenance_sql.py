"""DuckDB reference queries for the maintenance jobs."""

from specloom.jobs import shared_sql as sql

LOAD_LOG = f"""
    WITH files AS (
        SELECT file_name, count(*) FILTER (is_record) AS n_rows FROM ({sql.SHEET_LINES}) GROUP BY file_name
    ), placed AS (
        SELECT *, (SELECT coalesce(max(kaggle_row_id), -1) FROM model_rows)
                  + sum(n_rows) OVER (ORDER BY file_name)::BIGINT AS last_id
        FROM files
    )
    SELECT file_name, n_rows, CASE WHEN n_rows > 0 THEN last_id - n_rows + 1 END AS first_row_id,
           CASE WHEN n_rows > 0 THEN last_id END AS last_row_id
    FROM placed
"""

UPDATED_ROLLUP = f"""
    SELECT * FROM ({sql.repo_rollup()}) JOIN (
        SELECT hf_repo_id, CASE count(*) FILTER (observed_at >= TIMESTAMPTZ '2025-06-24 00:00:00+00')
                           WHEN 0 THEN 'unchanged' WHEN count(*) THEN 'inserted' ELSE 'updated' END AS change
        FROM {sql.ARCHIVE_LINKS} GROUP BY hf_repo_id
    ) USING (hf_repo_id)
"""

_USABLE_RESPONSES = f"SELECT * FROM ({sql.REPO_RESPONSES}) WHERE {sql.IS_USABLE}"

UPSERTED_CACHE = f"""
    WITH latest AS (
        SELECT {sql.METRIC_COLUMNS} FROM ({_USABLE_RESPONSES})
        QUALIFY row_number() OVER (PARTITION BY hf_repo_id ORDER BY fetched_at DESC, response_id DESC) = 1
    ), changed AS (
        SELECT * FROM latest EXCEPT SELECT {sql.METRIC_COLUMNS} FROM metrics_cache
    )
    SELECT *, if(hf_repo_id IN (SELECT hf_repo_id FROM metrics_cache), 'updated', 'inserted') AS change
    FROM changed
    UNION ALL
    SELECT {sql.METRIC_COLUMNS}, 'unchanged' FROM metrics_cache ANTI JOIN changed USING (hf_repo_id)
"""

PARSED_RESPONSES = sql.REPO_RESPONSES

UNCACHED_REPOS = f"""
    SELECT hf_repo_id, count(*) AS n_rows, row_number() OVER (ORDER BY hf_repo_id) AS fetch_order
    FROM {sql.ARCHIVE_LINKS} ANTI JOIN metrics_cache USING (hf_repo_id) GROUP BY hf_repo_id
"""

CACHE_DRIFT = """
    SELECT hf_repo_id,
           CASE WHEN id IS NULL THEN 'gone' WHEN moved_to IS NOT NULL THEN 'moved' WHEN hf_status != 'ok' THEN 'retry'
                WHEN hf_likes IS DISTINCT FROM likes OR hf_downloads IS DISTINCT FROM downloads THEN 'changed'
                ELSE 'current' END AS state,
           hf_downloads AS cached_downloads, downloads AS current_downloads,
           (downloads::HUGEINT - hf_downloads) / nullif(hf_downloads, 0) AS relative_change
    FROM metrics_cache LEFT JOIN hub_catalog ON id = hf_repo_id
"""

_METRIC_SNAPSHOTS = f"""
    SELECT * FROM ({_USABLE_RESPONSES})
    QUALIFY row_number() OVER (PARTITION BY hf_repo_id, fetched_at ORDER BY response_id DESC) = 1
"""

POPULARITY_HISTORY = f"""
    WITH changes AS (
        SELECT * FROM ({_METRIC_SNAPSHOTS})
        WINDOW timeline AS (PARTITION BY hf_repo_id ORDER BY fetched_at)
        QUALIFY hf_likes IS DISTINCT FROM lag(hf_likes) OVER timeline
             OR hf_downloads IS DISTINCT FROM lag(hf_downloads) OVER timeline
    )
    SELECT hf_repo_id, fetched_at AS valid_from, lead(fetched_at) OVER versions AS valid_to, hf_likes, hf_downloads,
           hf_downloads - lag(hf_downloads) OVER versions AS download_change
    FROM changes
    WINDOW versions AS (PARTITION BY hf_repo_id ORDER BY fetched_at)
"""

DOWNLOADS_AS_OF = f"""
    SELECT kaggle_row_id, observed.hf_repo_id, max(fetched_at) AS fetched_at,
           arg_max(reading.hf_downloads, fetched_at) AS downloads_as_of
    FROM (SELECT * REPLACE (nullif({sql.strip("hf_repo_id")}, '') AS hf_repo_id) FROM archive_rows) AS observed
    LEFT JOIN ({_METRIC_SNAPSHOTS}) AS reading ON reading.hf_repo_id = observed.hf_repo_id AND fetched_at <= observed_at
    GROUP BY kaggle_row_id, observed.hf_repo_id
"""

RESOLVED_RENAMES = """
    WITH RECURSIVE endings AS (
        SELECT id, 'resolved' AS state, id AS final_id, 0 AS hops, downloads AS final_downloads
        FROM hub_catalog WHERE moved_to IS NULL
        UNION ALL
        SELECT id, 'dangling', NULL, NULL, NULL FROM hub_catalog WHERE moved_to NOT IN (SELECT id FROM hub_catalog)
    ), reached AS (
        SELECT * FROM endings
        UNION ALL
        SELECT hub_catalog.id, state, final_id, hops + 1, final_downloads
        FROM hub_catalog JOIN reached ON moved_to = reached.id
    )
    SELECT id, coalesce(state, 'loop') AS state, final_id, hops, final_downloads
    FROM hub_catalog LEFT JOIN reached USING (id)
"""

ROLLUP_ACROSS_RENAMES = sql.repo_rollup(f"""(
    SELECT * REPLACE (coalesce(final_id, hf_repo_id) AS hf_repo_id)
    FROM {sql.ARCHIVE_LINKS} LEFT JOIN ({RESOLVED_RENAMES}) ON id = hf_repo_id
)""")
