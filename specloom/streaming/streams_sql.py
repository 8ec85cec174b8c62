"""DuckDB reference queries for each stream's expected output after all input is processed."""

from specloom.jobs import shared_sql as sql
from specloom.schema import SHEET_RECORD

SHEET_RECORDS = f"SELECT file_name, line_no, {sql.cast_cells(SHEET_RECORD)} FROM ({sql.SHEET_CELLS})"

ENRICHED_LINKS = f"""
    SELECT kaggle_row_id, hf_repo_id, hf_status, hf_likes, hf_downloads,
           CASE WHEN hf_status IS NULL THEN 'pending' WHEN {sql.IS_USABLE} THEN 'ready' ELSE 'unusable' END AS state
    FROM ({sql.linked_rows()}) LEFT JOIN metrics_cache USING (hf_repo_id) WHERE hf_repo_id IS NOT NULL
"""

DAILY_PROVIDER_SUMMARY = f"""
    SELECT make_timestamp(epoch_us(observed_at))::DATE AS day, provider, count(*) AS n_rows, {sql.MEANS}
    FROM model_rows WHERE observed_at IS NOT NULL GROUP BY 1, 2
"""

SEARCH_TIMELINESS = f"""
    SELECT model_rows.kaggle_row_id, observed_at, fetched_at,
           CASE WHEN fetched_at IS NOT NULL THEN coalesce(len(hits), 0)::INT END AS n_hits,
           fetched_at IS NOT NULL AS on_time
    FROM model_rows LEFT JOIN search_hits
        ON search_hits.kaggle_row_id = model_rows.kaggle_row_id
       AND epoch_us(fetched_at) - epoch_us(observed_at) BETWEEN 0 AND 3600e6
    WHERE observed_at IS NOT NULL AND {sql.normal("provider")} NOT IN {sql.CLOSED_PROVIDERS}
"""

LATEST_RESPONSES = f"""
    SELECT {sql.METRIC_COLUMNS}, response_id, fetched_at FROM ({sql.REPO_RESPONSES})
    QUALIFY row_number() OVER (PARTITION BY hf_repo_id ORDER BY fetched_at DESC, response_id DESC) = 1
"""

HOURLY_FETCH_HEALTH = """
    SELECT to_timestamp(floor(epoch_us(fetched_at) / 3600e6) * 3600) AS hour_start, count(*) AS n_responses,
           count(*) FILTER (status_code != 200) AS n_errors, count(*) FILTER (status_code = 429) AS n_rate_limited,
           count(*) FILTER (epoch_us(landed_at) - epoch_us(fetched_at) > 24 * 3600e6) AS n_late,
           n_errors / n_responses AS error_rate
    FROM (SELECT DISTINCT * FROM repo_responses) GROUP BY hour_start
"""

RATE_LIMIT_EPISODES = """
    WITH refusals AS (
        SELECT DISTINCT response_id, hf_repo_id, fetched_at, split_part(hf_repo_id, '/', 1) AS namespace
        FROM repo_responses WHERE status_code = 429
    ), pauses AS (
        SELECT *, lag(fetched_at) OVER (PARTITION BY namespace ORDER BY fetched_at) AS previous,
               epoch_us(fetched_at) - epoch_us(previous) AS pause
        FROM refusals
    ), numbered AS (
        SELECT *, count(*) FILTER (pause > 1800e6) OVER (PARTITION BY namespace ORDER BY fetched_at) AS episode
        FROM pauses
    )
    SELECT namespace, min(fetched_at) AS started_at, max(fetched_at) AS ended_at,
           count(*) AS n_responses, count(DISTINCT hf_repo_id) AS n_repos
    FROM numbered GROUP BY namespace, episode
"""
