"""DuckDB reference queries for the linking jobs."""

from specloom.jobs import shared_sql as sql
from specloom.schema import ROW_LEVEL_SCHEMA

MAPPING = (
    f"SELECT kaggle_row_id, model_name, provider, hf_repo_id FROM ({sql.linked_rows()})"
)

REFRESHED_CACHE = f"""
    SELECT * FROM ({sql.AVAILABLE_METRICS}) WHERE NOT is_new OR hf_repo_id IN (SELECT hf_repo_id FROM ({MAPPING}))
"""

INTEGRATED_ROWS = (
    f"SELECT {sql.nan_to_null(ROW_LEVEL_SCHEMA)} FROM ({sql.integrated_rows()})"
)

REPO_ROLLUP = sql.repo_rollup()

FIRST_USABLE_LINKS = f"""
    SELECT kaggle_row_id, hf_repo_id, choice::INT AS choice, hf_likes, hf_downloads
    FROM ({sql.eligible_hits()}) JOIN metrics_cache USING (hf_repo_id)
    WHERE {sql.IS_USABLE}
    QUALIFY row_number() OVER (PARTITION BY kaggle_row_id ORDER BY choice) = 1
"""

LINKED_PROVIDERS = f"""
    SELECT provider, count(DISTINCT hf_repo_id) AS n_repos, count(*) AS n_rows, {sql.MEANS}
    FROM ({sql.integrated_rows(hits=sql.catalog_hits("model_rows"))}) GROUP BY provider
"""
