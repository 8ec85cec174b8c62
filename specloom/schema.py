"""Column names and types of the tables that the jobs read and write."""

from collections.abc import Mapping

ROW_ID = "kaggle_row_id"
REPO_ID = "hf_repo_id"
# The whitespace-trimmed repository id, stored on each row as a lookup key.
REPO_KEY = "repo_key"

# Maps the headers of an uploaded sheet, in their expected order, to column names.
SHEET_HEADERS = {
    "Model": "model_name",
    "Provider": "provider",
    "Context Window": "context_window",
    "Speed (tokens/sec)": "speed_tokens_per_sec",
    "Latency (sec)": "latency_sec",
    "Benchmark (MMLU)": "benchmark_mmlu",
    "Benchmark (Chatbot Arena)": "benchmark_chatbot_arena",
    "Open-Source": "open_source",
    "Price / Million Tokens": "price_per_million_tokens",
    "Training Dataset Size": "training_dataset_size",
    "Compute Power": "compute_power",
    "Energy Efficiency": "energy_efficiency",
    "Quality Rating": "quality_rating",
    "Speed Rating": "speed_rating",
    "Price Rating": "price_rating",
}

MEASURES = {
    "context_window": "bigint",
    "speed_tokens_per_sec": "double",
    "latency_sec": "double",
    "benchmark_mmlu": "double",
    "benchmark_chatbot_arena": "double",
    "open_source": "bigint",
    "price_per_million_tokens": "double",
    "training_dataset_size": "bigint",
    "compute_power": "double",
    "energy_efficiency": "double",
    "quality_rating": "bigint",
    "speed_rating": "bigint",
    "price_rating": "bigint",
}
PERFORMANCE_MEASURES = ("latency_sec", "speed_tokens_per_sec", "benchmark_mmlu")
SUMMARY_MEASURES = ("context_window", *PERFORMANCE_MEASURES)
# The columns that are normalized and correlated across repositories.
STUDY_COLUMNS = (*SUMMARY_MEASURES, "hf_downloads", "hf_likes")

MODEL = {"model_name": "string", "provider": "string", **MEASURES}
# The open-source flag stays a raw string during cleaning and is converted to a number before the rollup.
SHEET_RECORD = {**MODEL, "open_source": "string"}
CLEAN_ROW = {ROW_ID: "bigint", **SHEET_RECORD}

POPULARITY_SCHEMA = {
    "hf_likes": "bigint",
    "hf_downloads": "bigint",
    "hf_downloads_all_time": "bigint",
}
METRICS_SCHEMA = {REPO_ID: "string", "hf_status": "string", **POPULARITY_SCHEMA}

SEARCH_HITS_TYPE = (
    "array<struct<id:string,likes:bigint,downloads:bigint,downloadsAllTime:bigint>>"
)
ROW_IDENTITY_SCHEMA = {ROW_ID: "bigint", "model_name": "string", "provider": "string"}
CANDIDATE_RECORD_SCHEMA = {
    **ROW_IDENTITY_SCHEMA,
    "query": "string",
    "candidates": SEARCH_HITS_TYPE,
    "note": "string",
}
MAPPING_SCHEMA = {**ROW_IDENTITY_SCHEMA, REPO_ID: "string"}

ROW_LEVEL_SCHEMA = {ROW_ID: "bigint", **MODEL, **METRICS_SCHEMA}

# The repository rollup aggregates these two measures by maximum and all others by median.
MAX_MEASURES = ("context_window", "open_source")
MEDIAN_MEASURES = tuple(name for name in MEASURES if name not in MAX_MEASURES)
REPO_LEVEL_SCHEMA = {
    REPO_ID: "string",
    "provider": "string",
    "n_kaggle_rows": "bigint",
    **MEASURES,
    **dict.fromkeys(MEDIAN_MEASURES, "double"),
    "hf_status": "string",
    **POPULARITY_SCHEMA,
}

INPUT_TABLE_SCHEMAS = {
    "model_rows": {ROW_ID: "bigint", **MODEL, "observed_at": "timestamp"},
    "sheet_lines": {"file_name": "string", "line_no": "bigint", "line_text": "string"},
    "search_hits": {
        ROW_ID: "bigint",
        "fetched_at": "timestamp",
        "hits": SEARCH_HITS_TYPE,
    },
    "search_responses": {
        "response_id": "bigint",
        "search_text": "string",
        "fetched_at": "timestamp",
        "status_code": "int",
        "body": "string",
    },
    "hub_catalog": {
        "id": "string",
        "likes": "bigint",
        "downloads": "bigint",
        "downloads_all_time": "bigint",
        "moved_to": "string",
    },
    "repo_responses": {
        "response_id": "bigint",
        REPO_ID: "string",
        "fetched_at": "timestamp",
        "landed_at": "timestamp",
        "status_code": "int",
        "body": "string",
    },
    "metrics_cache": METRICS_SCHEMA,
    "keyed_files": {
        "file_name": "string",
        "file_kind": "string",
        "file_text": "string",
    },
    "archive_rows": {**ROW_LEVEL_SCHEMA, "observed_at": "timestamp"},
    "link_reviews": {
        "review_id": "bigint",
        ROW_ID: "bigint",
        REPO_ID: "string",
        "is_match": "boolean",
    },
    "api_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp",
        "endpoint": "string",
        "provider": "string",
        "min_context_window": "string",
        "max_context_window": "string",
        "row_limit": "string",
        REPO_ID: "string",
    },
}


def quote_identifier(name: str) -> str:
    """Quote a column name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert column names and types to a DDL schema string."""
    return ", ".join(
        f"{quote_identifier(name)} {dtype}" for name, dtype in columns.items()
    )
