"""DuckDB SQL fragments shared by the reference queries of several jobs.

The SQL favors simplicity over scalability and shares no logic with the Spark jobs.
"""

from specloom.schema import (
    MEDIAN_MEASURES,
    REPO_LEVEL_SCHEMA,
    SHEET_HEADERS,
    STUDY_COLUMNS,
    SUMMARY_MEASURES,
)

WHITESPACE_PATTERN = r"[\t\n\v\f\r\x{85}\p{Z}]"
CLOSED_PROVIDERS = "('openai', 'google', 'anthropic', 'aws')"
NULL_MARKERS = (
    "('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None', '#N/A', '<NA>')"
)


def strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def normal(expr: str) -> str:
    return f"lower(coalesce({strip(expr)}, ''))"


def parse_integer_parameter(expr: str) -> str:
    return f"try_cast(regexp_extract({strip(expr)}, '^[+-]?[0-9]+$') AS HUGEINT)"


def finite_or_null(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def nan_to_null(schema: dict[str, str]) -> str:
    return ", ".join(
        (
            f"CASE WHEN NOT isnan({name}) THEN {name} END AS {name}"
            if dtype == "double"
            else name
        )
        for name, dtype in schema.items()
    )


def get_namespace_prefixes(provider: str) -> str:
    return f"""CASE WHEN contains({provider}, 'meta') THEN ['meta-llama/']
        WHEN contains({provider}, 'deepseek') THEN ['deepseek-ai/']
        WHEN contains({provider}, 'mistral') THEN ['mistralai/']
        WHEN contains({provider}, 'cohere') THEN ['CohereLabs/', 'CohereForAI/', 'Cohere/']
        ELSE []::VARCHAR[] END"""


def has_allowed_prefix(repo_id: str) -> str:
    return f"(prefixes = [] OR list_bool_or([starts_with({repo_id}, prefix) FOR prefix IN prefixes]))"


def parse_json_of_type(expr: str, expected_type: str) -> str:
    return f"CASE WHEN json_valid({expr}) THEN CASE WHEN json_type({expr}) = '{expected_type}' THEN {expr}::JSON END END"


def json_integer(document: str, key: str) -> str:
    return f"""CASE WHEN json_type({document}, '$.{key}') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(json_extract_string({document}, '$.{key}') AS BIGINT) END"""


def json_text(document: str, key: str) -> str:
    return f"""CASE WHEN json_type({document}, '$.{key}') = 'VARCHAR'
        THEN json_extract_string({document}, '$.{key}') END"""


def json_hits(json_array: str) -> str:
    count_fields = ", ".join(
        f"{name} := {json_integer('item', name)}"
        for name in ("likes", "downloads", "downloadsAllTime")
    )
    return f"[struct_pack(id := {json_text('item', 'id')}, {count_fields}) FOR item IN json_extract({json_array}, '$[*]')]"


def correlation(x: str, y: str) -> str:
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )


def unpivot_measures(columns) -> str:
    """Build SELECT expressions that unpivot columns into ``measure`` and ``value`` (null if not finite)."""
    values = ", ".join(f"({finite_or_null(name)})::DOUBLE" for name in columns)
    return f"unnest({list(columns)}) AS measure, unnest([{values}]) AS value"


def exact_values(schema: dict[str, str]) -> str:
    """Build the ``exact`` column for use with ``unpivot_measures``: bigints at full precision, 0 for other types."""
    return f"unnest([{', '.join(name if dtype == 'bigint' else '0' for name, dtype in schema.items())}]) AS exact"


CONTEXT_BAND = "1::BIGINT << (length(bin(context_window)) - 1)"
MEANS = ", ".join(
    f"avg({finite_or_null(name)}) AS avg_{name}" for name in SUMMARY_MEASURES
)

_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",]*)'
_PADDING_PATTERN = r"[ \t\n\v\f\r]*"
_DECIMAL_PATTERN = r"([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
NUMBER_PATTERN = f"{_PADDING_PATTERN}[+-]?{_DECIMAL_PATTERN}{_PADDING_PATTERN}"
_NUMBER_OR_INFINITY_PATTERN = (
    f"{_PADDING_PATTERN}[+-]?({_DECIMAL_PATTERN}|(?i:inf|infinity)){_PADDING_PATTERN}"
)

SHEET_LINES = f"""
    WITH numbered AS (
        SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
               CASE WHEN is_header THEN regexp_replace(line_text, '^\\x{{FEFF}}', '') ELSE line_text END AS text
        FROM sheet_lines
    ), fields AS (
        SELECT *, CASE WHEN text != '' AND regexp_full_match(text, '{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*') THEN
                   [CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
                    FOR field IN regexp_extract_all(',' || text, ',({_FIELD_PATTERN})', 1)] END AS cells
        FROM numbered
    ), headers AS (
        SELECT file_name, coalesce([{strip("cell")} FOR cell IN cells], []) AS names FROM fields WHERE is_header
    )
    SELECT file_name, line_no, cells, names,
           NOT is_header AND coalesce(len(cells) <= len(names), false) AS is_record,
           NOT is_header AND NOT is_record AND text != '' AS is_bad
    FROM fields JOIN headers USING (file_name)
"""


def _get_cell(header: str) -> str:
    cell = f"cells[list_position(names, '{header}')]"
    return f"CASE WHEN {cell} NOT IN {NULL_MARKERS} THEN {cell} END"


SHEET_CELLS = f"""
    SELECT row_number() OVER (ORDER BY file_name, line_no) - 1 AS kaggle_row_id, file_name, line_no,
           {", ".join(f"{_get_cell(header)} AS {name}" for header, name in SHEET_HEADERS.items())}
    FROM ({SHEET_LINES}) WHERE is_record
"""


def cast_cells(schema: dict[str, str]) -> str:
    """Build SELECT expressions that cast ``SHEET_CELLS`` columns to the types in ``schema``."""
    cast_templates = {
        "string": "{cell}",
        "double": f"""CASE WHEN regexp_full_match({{cell}}, '{_NUMBER_OR_INFINITY_PATTERN}')
            THEN try_cast({{cell}} AS DOUBLE) END""",
        "bigint": f"""CASE WHEN regexp_full_match({{cell}}, '{NUMBER_PATTERN}') AND try_cast({{cell}} AS DOUBLE) % 1 = 0
            THEN try_cast(trim({{cell}}) AS BIGINT) END""",
    }
    return ", ".join(
        f"{cast_templates[dtype].format(cell=name)} AS {name}"
        for name, dtype in schema.items()
    )


def with_rule_columns(rows: str) -> str:
    """Build a query that adds ``is_closed``, ``prefixes``, ``token`` and ``query`` to ``rows``."""
    name_and_provider = strip(
        f"coalesce({strip('model_name')}, '') || ' ' || coalesce({strip('provider')}, '')"
    )
    return f"""
        SELECT *, {normal("provider")} IN {CLOSED_PROVIDERS} AS is_closed, {get_namespace_prefixes(normal("provider"))} AS prefixes,
               regexp_extract({normal("model_name")}, '^llama-[0-9]+$') AS token,
               CASE WHEN is_closed THEN NULL WHEN token != '' THEN token ELSE {name_and_provider} END AS query
        FROM {rows}
    """


def catalog_matches(queries: str) -> str:
    """Build a query for all catalog matches of each distinct ``query``, with their rank in ``pos``."""
    return f"""
        WITH terms AS (
            SELECT *, count(*) OVER (PARTITION BY query) AS n_terms
            FROM (SELECT DISTINCT query, unnest(regexp_split_to_array(lower(query), '{WHITESPACE_PATTERN}+')) AS term FROM {queries})
            WHERE term != ''
        ), found AS (
            SELECT term, hub_catalog.*
            FROM (SELECT DISTINCT term FROM terms) JOIN (SELECT *, lower(id) AS text FROM hub_catalog) AS hub_catalog
                ON contains(text, term)
        )
        SELECT query, id, likes, downloads, downloads_all_time,
               row_number() OVER (PARTITION BY query ORDER BY downloads DESC NULLS LAST, id) AS pos
        FROM terms JOIN found USING (term)
        GROUP BY query, n_terms, id, likes, downloads, downloads_all_time
        HAVING count(*) = n_terms
    """


def catalog_candidates(rows: str) -> str:
    return f"""
        WITH searched AS ({with_rule_columns(rows)}), pages AS (
            SELECT query,
                   list(struct_pack(id, likes, downloads, downloadsAllTime := downloads_all_time) ORDER BY pos) AS hits
            FROM ({catalog_matches("searched")}) WHERE pos <= 50 GROUP BY query
        )
        SELECT kaggle_row_id, model_name, provider, query,
               coalesce([hit FOR hit IN hits IF {has_allowed_prefix("hit.id")}], []) AS candidates,
               CASE WHEN is_closed THEN 'closed_source_provider_skipped' END AS note
        FROM searched LEFT JOIN pages USING (query)
    """


def catalog_hits(rows: str) -> str:
    return (
        f"(SELECT kaggle_row_id, candidates AS hits FROM ({catalog_candidates(rows)}))"
    )


VALID_SEARCH_RESPONSES = f"""
    SELECT response_id, search_text, fetched_at, {json_hits("document")} AS hits
    FROM (SELECT DISTINCT *, {parse_json_of_type("body", "ARRAY")} AS document FROM search_responses)
    WHERE status_code = 200 AND document IS NOT NULL
"""


def response_candidates(rows: str) -> str:
    return f"""
        WITH latest AS (
            SELECT search_text AS query, hits FROM ({VALID_SEARCH_RESPONSES})
            QUALIFY row_number() OVER (PARTITION BY search_text ORDER BY fetched_at DESC, response_id DESC) = 1
        )
        SELECT kaggle_row_id, model_name, provider, query,
               coalesce([hit FOR hit IN hits IF {has_allowed_prefix("hit.id")}], [])[:50] AS candidates,
               CASE WHEN is_closed THEN 'closed_source_provider_skipped' WHEN hits IS NULL THEN 'no_response' END note
        FROM ({with_rule_columns(rows)}) LEFT JOIN latest USING (query)
    """


def eligible_hits(rows: str = "model_rows", hits: str = "search_hits") -> str:
    """Build a query that returns one row per eligible hit, with its rank in ``choice``."""
    return f"""
        SELECT *, row_number() OVER (PARTITION BY kaggle_row_id
                                     ORDER BY downloads DESC, likes DESC, all_time DESC, place) AS choice
        FROM (SELECT kaggle_row_id, place, prefixes, token, {strip("hit.id")} AS hf_repo_id,
                     coalesce(hit.downloads, 0) AS downloads, coalesce(hit.likes, 0) AS likes,
                     coalesce(hit.downloadsAllTime, 0) AS all_time
              FROM (SELECT kaggle_row_id, unnest(hits) AS hit, generate_subscripts(hits, 1) AS place FROM {hits})
              JOIN ({with_rule_columns(rows)}) USING (kaggle_row_id)
              WHERE NOT is_closed)
        WHERE hf_repo_id != '' AND {has_allowed_prefix("hf_repo_id")} AND contains(lower(hf_repo_id), token)
    """


def linked_rows(rows: str = "model_rows", hits: str = "search_hits") -> str:
    return f"""
        SELECT * FROM {rows}
        LEFT JOIN (SELECT kaggle_row_id, hf_repo_id FROM ({eligible_hits(rows, hits)}) WHERE choice = 1)
        USING (kaggle_row_id)
    """


REPO_RESPONSES = f"""
    SELECT DISTINCT response_id, fetched_at, hf_repo_id,
           CASE WHEN status_code = 200 THEN 'ok' ELSE 'http_' || status_code END AS hf_status,
           {json_integer("document", "likes")} AS hf_likes, {json_integer("document", "downloads")} AS hf_downloads,
           {json_integer("document", "downloadsAllTime")} AS hf_downloads_all_time,
           status_code = 200 AND document IS NULL AS is_malformed
    FROM (SELECT *, CASE WHEN status_code = 200 THEN {parse_json_of_type("body", "OBJECT")} END AS document
          FROM repo_responses)
"""

METRIC_COLUMNS = "hf_repo_id, hf_status, hf_likes, hf_downloads, hf_downloads_all_time"
IS_USABLE = "hf_status = 'ok' AND hf_downloads IS NOT NULL"


def available_metrics(cache: str = "metrics_cache") -> str:
    """Build a query for the metrics each repository gets when linked: cached values, or else its earliest response."""
    return f"""
        SELECT {METRIC_COLUMNS}, false AS is_new FROM {cache}
        UNION ALL
        SELECT {METRIC_COLUMNS}, true FROM ({REPO_RESPONSES})
        WHERE hf_repo_id NOT IN (SELECT hf_repo_id FROM {cache})
        QUALIFY row_number() OVER (PARTITION BY hf_repo_id ORDER BY fetched_at, response_id) = 1
    """


AVAILABLE_METRICS = available_metrics()


def integrated_rows(
    rows: str = "model_rows", hits: str = "search_hits", cache: str = "metrics_cache"
) -> str:
    return f"""
        SELECT * FROM ({linked_rows(rows, hits)}) JOIN ({available_metrics(cache)}) USING (hf_repo_id) WHERE {IS_USABLE}
    """


ARCHIVE_LINKS = f"""(
    SELECT * FROM (SELECT * REPLACE ({strip("hf_repo_id")} AS hf_repo_id) FROM archive_rows) WHERE hf_repo_id != ''
)"""


def repo_rollup(rows: str = ARCHIVE_LINKS) -> str:
    aggregates = {
        "hf_repo_id": "hf_repo_id",
        "provider": "first(provider ORDER BY n_same DESC, provider) FILTER (provider IS NOT NULL)",
        "n_kaggle_rows": "count(*)",
        "hf_status": "first(hf_status ORDER BY kaggle_row_id) FILTER (hf_status IS NOT NULL)",
        **{
            name: f"median(({finite_or_null(name)})::DOUBLE)"
            for name in MEDIAN_MEASURES
        },
    }
    return f"""
        SELECT {", ".join(f"{aggregates.get(name, f'max({name})')} AS {name}" for name in REPO_LEVEL_SCHEMA)}
        FROM (SELECT *, count(*) OVER (PARTITION BY hf_repo_id, provider) AS n_same FROM {rows})
        GROUP BY hf_repo_id
    """


def complete_repos(columns=STUDY_COLUMNS) -> str:
    return f"SELECT * FROM ({repo_rollup()}) WHERE {' AND '.join(f'{name} IS NOT NULL' for name in columns)}"
