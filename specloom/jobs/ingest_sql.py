"""DuckDB reference queries for the ingest jobs and the staged pipeline."""

from specloom.jobs import shared_sql as sql
from specloom.schema import (
    MEASURES,
    MODEL,
    POPULARITY_SCHEMA,
    SHEET_HEADERS,
    SHEET_RECORD,
)

SHEET_SHAPES = f"""
    SELECT file_name, count(*) FILTER (is_record) AS n_rows, count(*) FILTER (is_bad) AS n_bad_lines,
           len(names)::INT AS n_columns, names AS column_names,
           [header FOR header IN {list(SHEET_HEADERS)} IF NOT list_contains(names, header)] AS missing_columns,
           missing_columns = [] AND n_bad_lines = 0 AS is_ok
    FROM ({sql.SHEET_LINES}) GROUP BY file_name, names
"""

FIRST_RECORDS = f"""
    SELECT row_number() OVER (ORDER BY file_name, line_no)::INT AS pos, file_name, line_no, cells
    FROM ({sql.SHEET_LINES}) WHERE is_record QUALIFY pos <= 50
"""

CELL_TYPES = f"""
    WITH cells AS (
        SELECT file_name, unnest({list(MEASURES)}) AS measure, unnest([{", ".join(MEASURES)}]) AS cell
        FROM ({sql.SHEET_CELLS})
    ), judged AS (
        SELECT *, regexp_full_match(cell, '{sql.NUMBER_PATTERN}') AS is_number, try_cast(cell AS DOUBLE) AS value FROM cells
    )
    SELECT file_name, measure, count(*) FILTER (cell IS NULL) AS n_missing,
           count(*) FILTER (is_number AND value = floor(value)) AS n_whole,
           count(*) FILTER (is_number AND value != floor(value)) AS n_fraction,
           count(*) FILTER (NOT is_number) AS n_other, n_fraction = 0 AS integer_cast_ok
    FROM judged GROUP BY file_name, measure
"""

CLEAN_ROWS = (
    f"SELECT kaggle_row_id, {sql.cast_cells(SHEET_RECORD)} FROM ({sql.SHEET_CELLS})"
)

_TYPED_ROWS = f"SELECT kaggle_row_id, {sql.cast_cells(MODEL)} FROM ({sql.SHEET_CELLS})"

ROWS_FROM_SHEETS = f"""
    WITH clean AS MATERIALIZED ({_TYPED_ROWS}) {sql.integrated_rows("clean", sql.catalog_hits("clean"))}
"""

REPOS_FROM_SHEETS = sql.repo_rollup(f"({ROWS_FROM_SHEETS})")


def _select_json_entries(file_kind: str) -> str:
    return f"""
        SELECT file_name, entry.key AS entry_key, entry.value
        FROM (SELECT file_name, {sql.parse_json_of_type("file_text", "OBJECT")} AS document
              FROM keyed_files WHERE file_kind = '{file_kind}'),
             LATERAL json_each(document) AS entry
        QUALIFY row_number() OVER (PARTITION BY file_name, entry.key ORDER BY entry.id DESC) = 1
    """


IMPORTED_CANDIDATES = f"""
    SELECT file_name, entry_key, {sql.json_integer("value", "kaggle_row_id")} AS kaggle_row_id,
           {", ".join(f"{sql.json_text('value', name)} AS {name}" for name in ("model_name", "provider", "query"))},
           CASE WHEN json_type(value, '$.candidates') = 'ARRAY'
                THEN {sql.json_hits("json_extract(value, '$.candidates')")} END AS candidates,
           {sql.json_text("value", "note")} AS note
    FROM ({_select_json_entries("candidates")})
"""

IMPORTED_METRICS = f"""
    SELECT entry_key AS hf_repo_id, {sql.json_text("value", "hf_status")} AS hf_status,
           {", ".join(f"{sql.json_integer('value', name)} AS {name}" for name in POPULARITY_SCHEMA)},
           file_name, count(*) OVER (PARTITION BY entry_key) AS n_files
    FROM ({_select_json_entries("metrics")})
    QUALIFY row_number() OVER (PARTITION BY entry_key ORDER BY file_name) = 1
"""

REPOS_FROM_LANDED_RESPONSES = f"""
    WITH clean AS MATERIALIZED ({_TYPED_ROWS}),
         found AS (SELECT kaggle_row_id, candidates AS hits FROM ({sql.response_candidates("clean")})),
         seeded AS (
            SELECT {sql.METRIC_COLUMNS} FROM metrics_cache
            UNION ALL
            SELECT {sql.METRIC_COLUMNS} FROM ({IMPORTED_METRICS}) ANTI JOIN metrics_cache USING (hf_repo_id)
         ),
         integrated AS ({sql.integrated_rows("clean", "found", "seeded")})
    {sql.repo_rollup("integrated")}
"""

ENRICHED_SAVED_RECORDS = f"""
    WITH saved AS MATERIALIZED (
        SELECT row_number() OVER () AS kaggle_row_id, file_name, entry_key, model_name, provider,
               records.kaggle_row_id AS own_id, candidates AS hits
        FROM ({IMPORTED_CANDIDATES}) AS records
    ), seeded AS ({IMPORTED_METRICS})
    SELECT file_name, entry_key, own_id AS kaggle_row_id, model_name, provider, {sql.METRIC_COLUMNS},
           coalesce({sql.IS_USABLE}, false) AS is_integrated
    FROM ({sql.linked_rows("saved", "saved")}) LEFT JOIN ({sql.available_metrics("seeded")}) USING (hf_repo_id)
"""
