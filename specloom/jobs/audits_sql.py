"""DuckDB reference queries for the audit jobs."""

from specloom.jobs import shared_sql as sql
from specloom.schema import INPUT_TABLE_SCHEMAS, MEASURES, PERFORMANCE_MEASURES

DUPLICATE_KEYS = """
    SELECT table_name, key_value, count(*) AS c
    FROM (SELECT 'repo_responses' AS table_name, response_id AS key_value FROM repo_responses
          UNION ALL SELECT 'search_responses', response_id FROM search_responses
          UNION ALL SELECT 'archive_rows', kaggle_row_id FROM archive_rows)
    GROUP BY table_name, key_value HAVING c > 1
"""

MEASURE_PROFILES = f"""
    WITH cells AS (
        SELECT *, count(value) OVER (PARTITION BY kaggle_row_id) AS n_present
        FROM (SELECT kaggle_row_id, {sql.unpivot_measures(MEASURES)}, {sql.exact_values(MEASURES)} FROM model_rows)
    )
    SELECT measure, count(kaggle_row_id) AS n_rows, count(kaggle_row_id) - count(value) AS n_missing,
           count(*) FILTER (value IS NULL AND n_present = 12) AS n_only_missing,
           count(DISTINCT (value, exact)) FILTER (value IS NOT NULL) AS n_distinct,
           min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value, stddev_pop(value) AS deviation
    FROM (SELECT unnest({list(MEASURES)}) AS measure) LEFT JOIN cells USING (measure) GROUP BY measure
"""

DISTINCT_OBSERVATIONS = f"""
    SELECT min(kaggle_row_id) AS kaggle_row_id, count(*) AS n_copies,
           min(observed_at) AS first_observed_at, max(observed_at) AS last_observed_at
    FROM (SELECT {sql.nan_to_null(INPUT_TABLE_SCHEMAS["model_rows"])} FROM model_rows)
    GROUP BY {sql.normal("model_name")}, {sql.normal("provider")}, {", ".join(MEASURES)}
"""

OUTLIERS = f"""
    SELECT kaggle_row_id, measure, model_name, value AS measured, avg(value) OVER model AS group_mean,
           (value - avg(value) OVER model) / nullif(stddev_pop(value) OVER model, 0) AS z
    FROM (SELECT kaggle_row_id, {sql.normal("model_name")} AS model_name,
                 {sql.unpivot_measures([*PERFORMANCE_MEASURES, "price_per_million_tokens"])}
          FROM model_rows)
    WHERE model_name != ''
    WINDOW model AS (PARTITION BY model_name, measure)
    QUALIFY abs(z) > 3.5 AND min(value) OVER model < max(value) OVER model
"""

PROVIDER_SPELLINGS = f"""
    SELECT *, first(provider) OVER (PARTITION BY normalized ORDER BY n_rows DESC, provider) AS usual_spelling,
           normalized IN {sql.CLOSED_PROVIDERS} AS is_closed, {sql.get_namespace_prefixes("normalized")} AS prefixes
    FROM (SELECT provider, count(*) AS n_rows, {sql.normal("provider")} AS normalized
          FROM model_rows WHERE provider IS NOT NULL GROUP BY provider)
"""

LINK_FUNNEL = f"""
    SELECT provider, outcome, count(*) AS n_rows, count(*) / sum(count(*)) OVER (PARTITION BY provider) AS share
    FROM (SELECT {sql.normal("provider")} AS provider,
                 CASE WHEN {sql.normal("provider")} IN {sql.CLOSED_PROVIDERS} THEN 'closed_provider'
                      WHEN coalesce(len(hits), 0) = 0 THEN 'no_hits' WHEN hf_repo_id IS NULL THEN 'none_eligible'
                      WHEN hf_status IS NULL THEN 'no_metrics' WHEN hf_status != 'ok' THEN 'bad_status'
                      WHEN hf_downloads IS NULL THEN 'no_downloads' ELSE 'integrated' END AS outcome
          FROM ({sql.linked_rows()})
          LEFT JOIN search_hits USING (kaggle_row_id)
          LEFT JOIN ({sql.AVAILABLE_METRICS}) USING (hf_repo_id))
    GROUP BY provider, outcome
"""

LINK_MARGINS = f"""
    WITH ranked AS (
        SELECT *, row_number() OVER (PARTITION BY kaggle_row_id ORDER BY choice) AS standing,
               count(*) OVER (PARTITION BY kaggle_row_id)::INT AS n_eligible
        FROM (SELECT * FROM ({sql.eligible_hits()})
              QUALIFY choice = min(choice) OVER (PARTITION BY kaggle_row_id, hf_repo_id))
    )
    SELECT kaggle_row_id, a.n_eligible, a.hf_repo_id, b.hf_repo_id AS runner_up_id,
           a.downloads - b.downloads AS download_margin,
           CASE WHEN a.downloads != b.downloads THEN 'downloads' WHEN a.likes != b.likes THEN 'likes'
                WHEN a.all_time != b.all_time THEN 'downloads_all_time' ELSE 'position' END AS decided_by
    FROM ranked AS a JOIN ranked AS b USING (kaggle_row_id) WHERE a.standing = 1 AND b.standing = 2
"""

LINK_PRECISION = f"""
    SELECT provider, count(*) AS n_linked, count(*) FILTER (n_true > n_false) AS n_confirmed,
           count(*) FILTER (n_true < n_false) AS n_rejected,
           n_confirmed / nullif(n_confirmed + n_rejected, 0) AS link_precision
    FROM (SELECT kaggle_row_id, {sql.normal("provider")} AS provider,
                 count(*) FILTER (is_match) AS n_true, count(*) FILTER (NOT is_match) AS n_false
          FROM ({sql.linked_rows()}) LEFT JOIN link_reviews USING (kaggle_row_id, hf_repo_id)
          WHERE hf_repo_id IS NOT NULL GROUP BY 1, 2)
    GROUP BY provider
"""

SUSPECT_TOKEN_MATCHES = f"""
    SELECT token, hf_repo_id, if(contains(lower(hf_repo_id), token), 'longer_number', 'token_absent') AS reason,
           count(*) AS n_rows, min(kaggle_row_id) AS first_row_id
    FROM ({sql.with_rule_columns(sql.ARCHIVE_LINKS)})
    WHERE token != '' AND NOT list_contains(regexp_extract_all(lower(hf_repo_id), 'llama-[0-9]+'), token)
    GROUP BY token, hf_repo_id
"""

_NAMED_LINKS = f"""
    SELECT * FROM (SELECT {sql.normal("model_name")} AS model_name, {sql.normal("provider")} AS provider, hf_repo_id
                   FROM {sql.ARCHIVE_LINKS})
    WHERE model_name != ''
"""

UNSTABLE_LINKS = f"""
    SELECT model_name, provider, sum(n)::BIGINT AS n_rows, count(*) AS n_repos,
           first(hf_repo_id ORDER BY n DESC, hf_repo_id) AS top_repo_id, max(n) / sum(n) AS top_share
    FROM (SELECT *, count(*) AS n FROM ({_NAMED_LINKS}) GROUP BY ALL)
    GROUP BY model_name, provider HAVING n_repos > 1
"""

TABLE_SHAPES = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS n_rows, len(names)::INT AS n_columns,
           names AS column_names, [name FOR name IN {list(schema)} IF name NOT IN names] AS missing_columns
    FROM (SELECT list(column_name) AS names FROM (DESCRIBE {table}))
    """ for table, schema in INPUT_TABLE_SCHEMAS.items())

PARAMETER_OUTCOMES = f"""
    WITH sent AS (
        SELECT endpoint, 'row_limit' AS parameter, row_limit AS text
        FROM api_requests WHERE endpoint IN ('models', 'repos')
        UNION ALL SELECT endpoint, 'min_context_window', min_context_window FROM api_requests WHERE endpoint = 'models'
        UNION ALL SELECT endpoint, 'max_context_window', max_context_window FROM api_requests WHERE endpoint = 'models'
    )
    SELECT endpoint, parameter,
           CASE WHEN text IS NULL THEN 'absent' WHEN value IS NULL THEN 'ignored'
                WHEN parameter != 'row_limit' OR value BETWEEN 1 AND 2000 THEN 'applied'
                WHEN value > 2000 THEN 'capped' ELSE 'ignored' END AS outcome,
           sum(n)::BIGINT AS n_requests, first(text ORDER BY n DESC, text) AS usual_value
    FROM (SELECT *, {sql.parse_integer_parameter("text")} AS value, count(*) AS n FROM sent GROUP BY ALL)
    GROUP BY ALL
"""

LINK_AGREEMENT = f"""
    WITH links AS (
        SELECT {sql.normal("hub.provider")} AS provider, hub.hf_repo_id AS a, listed.hf_repo_id AS b
        FROM ({sql.linked_rows()}) AS hub
        JOIN ({sql.linked_rows(hits=sql.catalog_hits("model_rows"))}) AS listed USING (kaggle_row_id)
        SEMI JOIN search_hits USING (kaggle_row_id)
    )
    SELECT provider, count(*) FILTER (a = b) AS n_same, count(*) FILTER (a != b) AS n_different,
           count(a) FILTER (b IS NULL) AS n_hub_only, count(b) FILTER (a IS NULL) AS n_catalog_only,
           count(*) FILTER (a IS NULL AND b IS NULL) AS n_neither
    FROM links WHERE provider NOT IN {sql.CLOSED_PROVIDERS} GROUP BY provider
"""

ROWS_LOST_TO_FAILURES = f"""
    SELECT hf_repo_id, hf_status, count(*) AS n_rows_lost, usable_since
    FROM ({sql.linked_rows()}) JOIN metrics_cache USING (hf_repo_id)
    LEFT JOIN (SELECT hf_repo_id, min(fetched_at) AS usable_since FROM ({sql.REPO_RESPONSES})
               WHERE {sql.IS_USABLE} GROUP BY hf_repo_id) USING (hf_repo_id)
    WHERE NOT ({sql.IS_USABLE}) GROUP BY ALL
"""

SELECTION_BIAS = f"""
    WITH cells AS (
        SELECT kaggle_row_id IN (SELECT kaggle_row_id FROM ({sql.integrated_rows()})) AS is_kept,
               {sql.unpivot_measures(MEASURES)}, {sql.exact_values(MEASURES)}
        FROM model_rows
    ), gaps AS (
        SELECT *, count(*) FILTER (is_kept) OVER below / nullif(count(*) FILTER (is_kept) OVER whole, 0)
                - count(*) FILTER (NOT is_kept) OVER below / nullif(count(*) FILTER (NOT is_kept) OVER whole, 0) AS gap
        FROM cells WHERE value IS NOT NULL
        WINDOW whole AS (PARTITION BY measure), below AS (PARTITION BY measure ORDER BY value, exact)
    )
    SELECT measure, count(value) FILTER (is_kept) AS n_kept, count(value) FILTER (NOT is_kept) AS n_dropped,
           avg(value) FILTER (is_kept) AS mean_kept, avg(value) FILTER (NOT is_kept) AS mean_dropped,
           max(abs(gap)) AS ks_distance
    FROM (SELECT unnest({list(MEASURES)}) AS measure) LEFT JOIN gaps USING (measure) GROUP BY measure
"""
