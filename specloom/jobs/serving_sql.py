"""DuckDB reference queries for the serving jobs. The first three each cover one example request."""

from specloom.jobs import shared_sql as sql
from specloom.jobs.ingest_sql import ROWS_FROM_SHEETS
from specloom.schema import ROW_LEVEL_SCHEMA

_DETAIL_COLUMNS = """kaggle_row_id, model_name, provider, context_window,
             latency_sec, speed_tokens_per_sec, benchmark_mmlu, benchmark_chatbot_arena"""
_ROW_ORDER = "context_window DESC NULLS LAST, kaggle_row_id"
_REPO_ORDER = "hf_downloads DESC NULLS LAST, hf_repo_id"

MODEL_LISTING = f"""
    SELECT row_number() OVER (ORDER BY {_ROW_ORDER})::INT AS pos, {_DETAIL_COLUMNS}, {sql.METRIC_COLUMNS}
    FROM (SELECT {sql.nan_to_null(ROW_LEVEL_SCHEMA)} FROM archive_rows)
    WHERE provider = 'Tessaquine Labs' AND context_window >= 200000
    QUALIFY pos <= 200
"""

REPO_LISTING = f"""
    SELECT row_number() OVER (ORDER BY {_REPO_ORDER})::INT AS pos, * FROM ({sql.repo_rollup()}) QUALIFY pos <= 2000
"""

REPO_DOCUMENT = f"""
    SELECT * FROM ({sql.repo_rollup()}) JOIN (
        SELECT hf_repo_id, list(struct_pack({_DETAIL_COLUMNS}) ORDER BY {_ROW_ORDER}) AS kaggle_rows
        FROM (SELECT {sql.nan_to_null(ROW_LEVEL_SCHEMA)} FROM {sql.ARCHIVE_LINKS}) GROUP BY hf_repo_id
    ) USING (hf_repo_id)
    WHERE hf_repo_id = 'brindlewock-ai/Marrowen-2-base'
"""

DETAIL_PAGES = f"""
    SELECT hf_repo_id, page, n_kaggle_rows, list(struct_pack({_DETAIL_COLUMNS}) ORDER BY {_ROW_ORDER}) AS kaggle_rows
    FROM (SELECT {sql.nan_to_null(ROW_LEVEL_SCHEMA)}, count(*) OVER (PARTITION BY hf_repo_id) AS n_kaggle_rows,
                 ceil(row_number() OVER (PARTITION BY hf_repo_id ORDER BY {_ROW_ORDER}) / 2000)::INT AS page
          FROM {sql.ARCHIVE_LINKS})
    GROUP BY hf_repo_id, page, n_kaggle_rows
"""

PROVIDER_SUMMARY = f"""
    SELECT row_number() OVER (ORDER BY count(*) DESC, provider NULLS FIRST)::INT AS pos,
           provider, count(*) AS n_rows, {sql.MEANS}
    FROM archive_rows GROUP BY provider
"""

_REQUESTS = f"""
    SELECT request_id, endpoint,
           coalesce({sql.strip("provider")}, '') AS wanted, {sql.strip("hf_repo_id")} AS wanted_id,
           {sql.parse_integer_parameter("min_context_window")} AS low, {sql.parse_integer_parameter("max_context_window")} AS high,
           {sql.parse_integer_parameter("row_limit")} AS asked, if(asked > 0, least(asked, 2000), 200)::INT AS applied_limit
    FROM api_requests
"""

MODEL_REQUEST_RESPONSES = f"""
    SELECT request_id, applied_limit,
           coalesce((SELECT list(kaggle_row_id ORDER BY {_ROW_ORDER}) FROM archive_rows
                     WHERE wanted IN ('', provider) AND (low IS NULL OR context_window >= low)
                       AND (high IS NULL OR context_window <= high)), [])[:applied_limit] AS kaggle_row_ids
    FROM ({_REQUESTS}) WHERE endpoint = 'models'
"""

REPO_REQUEST_RESPONSES = f"""
    WITH repos AS ({sql.repo_rollup()}), requests AS ({_REQUESTS})
    SELECT request_id, 200 AS status, applied_limit,
           coalesce((SELECT list(hf_repo_id ORDER BY {_REPO_ORDER}) FROM repos WHERE wanted IN ('', provider)),
                    [])[:applied_limit] AS hf_repo_ids
    FROM requests WHERE endpoint = 'repos'
    UNION ALL
    SELECT request_id, if(hf_repo_id IS NULL, 404, 200), NULL, if(hf_repo_id IS NULL, [], [hf_repo_id])
    FROM requests LEFT JOIN repos ON hf_repo_id = wanted_id WHERE endpoint = 'repo'
"""

_REQUEST_PARAMETERS = (
    "provider",
    "min_context_window",
    "max_context_window",
    "row_limit",
    "hf_repo_id",
)
_POSITION_TEMPLATE = "row_number() OVER (PARTITION BY request_id ORDER BY {}) AS pos"

RESPONSES_FROM_STORE = f"""
    WITH llm_row AS MATERIALIZED ({ROWS_FROM_SHEETS}), llm_repo AS ({sql.repo_rollup("llm_row")}), requests AS (
        SELECT * FROM ({_REQUESTS}) JOIN (
            SELECT min(request_id) AS request_id, count(*) AS n_requests FROM api_requests
            GROUP BY endpoint, {", ".join(f"coalesce({sql.strip(name)}, '')" for name in _REQUEST_PARAMETERS)}
        ) USING (request_id)
        WHERE endpoint IN ('models', 'repos', 'repo', 'providers/summary')
    ), records AS (
        SELECT request_id, {_POSITION_TEMPLATE.format(_ROW_ORDER)}, kaggle_row_id, hf_repo_id, provider, context_window,
               NULL::BIGINT AS n_rows
        FROM requests, llm_row
        WHERE endpoint = 'models' AND wanted IN ('', provider)
          AND (low IS NULL OR context_window >= low) AND (high IS NULL OR context_window <= high)
        QUALIFY pos <= applied_limit
        UNION ALL
        SELECT request_id, {_POSITION_TEMPLATE.format(_REPO_ORDER)}, NULL, hf_repo_id, provider, context_window, n_kaggle_rows
        FROM requests, llm_repo WHERE endpoint = 'repos' AND wanted IN ('', provider) QUALIFY pos <= applied_limit
        UNION ALL
        SELECT request_id, {_POSITION_TEMPLATE.format(_ROW_ORDER)}, kaggle_row_id, hf_repo_id, provider, context_window,
               count(*) OVER (PARTITION BY request_id)
        FROM requests, llm_row WHERE endpoint = 'repo' AND hf_repo_id = wanted_id
        UNION ALL
        SELECT request_id, {_POSITION_TEMPLATE.format("count(*) DESC, provider NULLS FIRST")}, NULL, NULL, provider,
               avg(context_window), count(*)
        FROM requests, llm_row WHERE endpoint = 'providers/summary' GROUP BY request_id, provider
    )
    SELECT request_id, coalesce(records.pos, 0) AS pos, n_requests,
           if(endpoint = 'repo' AND records.pos IS NULL, 404, 200) AS status,
           kaggle_row_id, hf_repo_id, provider, context_window, n_rows
    FROM requests LEFT JOIN records USING (request_id)
"""
