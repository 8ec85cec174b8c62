"""DuckDB reference queries for the search jobs."""

from specloom.jobs import shared_sql as sql

PLANNED_SEARCHES = f"""
    SELECT query, count(*) AS n_rows, min(kaggle_row_id) AS first_row_id,
           query IN (SELECT search_text FROM search_responses WHERE status_code = 200) AS is_answered
    FROM ({sql.with_rule_columns("model_rows")}) WHERE NOT is_closed GROUP BY query
"""

CATALOG_CANDIDATES = sql.catalog_candidates("model_rows")

RESPONSE_CANDIDATES = sql.response_candidates("model_rows")

RESPONSE_HITS = f"""
    SELECT response_id, pos, search_text, hit.id, hit.likes, hit.downloads, hit.downloadsAllTime AS downloads_all_time
    FROM (SELECT *, unnest(hits) AS hit, generate_subscripts(hits, 1)::INT AS pos FROM ({sql.VALID_SEARCH_RESPONSES}))
"""

TOP_CATALOG_HITS = f"""
    SELECT query AS search_text, pos::INT AS pos, id, likes, downloads
    FROM ({sql.catalog_matches("(SELECT search_text AS query FROM search_responses)")}) WHERE pos <= 50
"""

OFFICIAL_HITS_LOST = f"""
    WITH searches AS (
        SELECT lower(query) AS query, {sql.normal("provider")} AS provider, prefixes, count(*) AS n_rows
        FROM ({sql.with_rule_columns("model_rows")}) WHERE NOT is_closed AND prefixes != [] GROUP BY ALL
    ), hits AS (
        SELECT *, {sql.has_allowed_prefix("id")} AS is_official
        FROM searches JOIN ({sql.catalog_matches("searches")}) USING (query)
    )
    SELECT query, provider, n_rows, count(*) AS n_hits,
           count(*) FILTER (is_official AND pos <= 50) AS n_official_kept,
           count(*) FILTER (is_official AND pos > 50) AS n_official_lost,
           arg_min(id, pos) FILTER (is_official AND pos > 50) AS best_lost_id
    FROM hits GROUP BY query, provider, n_rows HAVING n_official_lost > 0
"""

POPULARITY_RANKS = """
    SELECT id, split_part(id, '/', 1) AS namespace, overall_rank,
           row_number() OVER (PARTITION BY split_part(id, '/', 1) ORDER BY overall_rank) AS namespace_rank
    FROM (SELECT id, row_number() OVER (ORDER BY coalesce(downloads, 0) DESC, coalesce(likes, 0) DESC,
                                                 coalesce(downloads_all_time, 0) DESC, id) AS overall_rank
          FROM hub_catalog)
"""
