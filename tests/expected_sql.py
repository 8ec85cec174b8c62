"""Reference DuckDB queries that define the expected output of each job."""

from specloom.jobs import (
    analysis_sql,
    audits_sql,
    ingest_sql,
    linking_sql,
    maintenance_sql,
    search_sql,
    serving_sql,
    storage_sql,
)
from specloom.streaming import streams_sql

# Request parameters assumed by the reference queries for the serving jobs.
EXAMPLE_REQUESTS = {
    "list_models": {"provider": " Tessaquine Labs ", "min_context_window": "200000"},
    "list_repos": {"provider": " ", "limit": "5000"},
    "repo_detail": {"repo_id": " brindlewock-ai/Marrowen-2-base "},
}

EXPECTED_SQL = {
    "run_from_landed_answers": ingest_sql.REPOS_FROM_LANDED_RESPONSES,
    "serve_from_store": serving_sql.RESPONSES_FROM_STORE,
    "integrate_saved_files": ingest_sql.ENRICHED_SAVED_RECORDS,
    "integration_selection_bias": audits_sql.SELECTION_BIAS,
    "run_all_stages": ingest_sql.REPOS_FROM_SHEETS,
    "check_sheet_files": ingest_sql.SHEET_SHAPES,
    "preview_sheet_rows": ingest_sql.FIRST_RECORDS,
    "audit_numeric_cells": ingest_sql.CELL_TYPES,
    "clean_model_sheets": ingest_sql.CLEAN_ROWS,
    "import_candidate_files": ingest_sql.IMPORTED_CANDIDATES,
    "import_metrics_files": ingest_sql.IMPORTED_METRICS,
    "plan_search_queries": search_sql.PLANNED_SEARCHES,
    "candidates_from_catalog": search_sql.CATALOG_CANDIDATES,
    "candidates_from_responses": search_sql.RESPONSE_CANDIDATES,
    "parse_search_responses": search_sql.RESPONSE_HITS,
    "search_catalog_top_hits": search_sql.TOP_CATALOG_HITS,
    "official_hits_lost_to_cut": search_sql.OFFICIAL_HITS_LOST,
    "rank_catalog_by_popularity": search_sql.POPULARITY_RANKS,
    "link_rows_to_repos": linking_sql.MAPPING,
    "refresh_metrics_cache": linking_sql.REFRESHED_CACHE,
    "integrate_rows": linking_sql.INTEGRATED_ROWS,
    "roll_up_repos": linking_sql.REPO_ROLLUP,
    "link_with_fallback": linking_sql.FIRST_USABLE_LINKS,
    "linked_provider_summary": linking_sql.LINKED_PROVIDERS,
    "append_new_sheets": maintenance_sql.LOAD_LOG,
    "incremental_repo_rollup": maintenance_sql.UPDATED_ROLLUP,
    "upsert_latest_metrics": maintenance_sql.UPSERTED_CACHE,
    "parse_repo_responses": maintenance_sql.PARSED_RESPONSES,
    "uncached_repo_worklist": maintenance_sql.UNCACHED_REPOS,
    "cache_catalog_drift": maintenance_sql.CACHE_DRIFT,
    "repo_metrics_history": maintenance_sql.POPULARITY_HISTORY,
    "metrics_as_of_observation": maintenance_sql.DOWNLOADS_AS_OF,
    "resolve_moved_repos": maintenance_sql.RESOLVED_RENAMES,
    "roll_up_across_renames": maintenance_sql.ROLLUP_ACROSS_RENAMES,
    "store_tables": storage_sql.STORE_CONTENTS,
    "store_consistency_checks": storage_sql.STORE_CONSISTENCY,
    "adhoc_sql_over_store": storage_sql.LONG_CONTEXT_LATENCY_OVERHEAD,
    "export_rows_csv": storage_sql.CSV_ROUND_TRIP_ROWS,
    "export_hits_json": storage_sql.JSON_ROUND_TRIP_HITS,
    "list_models": serving_sql.MODEL_LISTING,
    "list_repos": serving_sql.REPO_LISTING,
    "repo_detail": serving_sql.REPO_DOCUMENT,
    "repo_detail_pages": serving_sql.DETAIL_PAGES,
    "provider_summary": serving_sql.PROVIDER_SUMMARY,
    "answer_model_requests": serving_sql.MODEL_REQUEST_RESPONSES,
    "answer_repo_requests": serving_sql.REPO_REQUEST_RESPONSES,
    "normalize_repos": analysis_sql.NORMALIZED_REPOS,
    "repo_correlations": analysis_sql.REPO_CORRELATIONS,
    "context_scatter_points": analysis_sql.SCATTER_POINTS,
    "provider_context_histogram": analysis_sql.CONTEXT_HISTOGRAM,
    "analysis_report": analysis_sql.REPORT_SIZES,
    "performance_by_context_window": analysis_sql.PERFORMANCE_BY_BAND,
    "context_trends_by_provider": analysis_sql.CONTEXT_TRENDS,
    "scatter_density_grid": analysis_sql.LATENCY_DENSITY,
    "top_models_per_provider": analysis_sql.BEST_MODELS,
    "price_quality_frontier": analysis_sql.PARETO_OPTIMAL_OFFERS,
    "provider_openness_subtotals": analysis_sql.OPENNESS_SUBTOTALS,
    "profile_input_tables": audits_sql.TABLE_SHAPES,
    "audit_request_parameters": audits_sql.PARAMETER_OUTCOMES,
    "link_agreement_by_provider": audits_sql.LINK_AGREEMENT,
    "rows_lost_to_cached_failures": audits_sql.ROWS_LOST_TO_FAILURES,
    "duplicate_keys": audits_sql.DUPLICATE_KEYS,
    "profile_measures": audits_sql.MEASURE_PROFILES,
    "collapse_repeated_observations": audits_sql.DISTINCT_OBSERVATIONS,
    "outlying_observations": audits_sql.OUTLIERS,
    "provider_spellings": audits_sql.PROVIDER_SPELLINGS,
    "link_funnel_by_provider": audits_sql.LINK_FUNNEL,
    "link_margins": audits_sql.LINK_MARGINS,
    "link_precision_from_reviews": audits_sql.LINK_PRECISION,
    "token_boundary_suspects": audits_sql.SUSPECT_TOKEN_MATCHES,
    "unstable_model_links": audits_sql.UNSTABLE_LINKS,
    "stream_clean_sheets": streams_sql.SHEET_RECORDS,
    "stream_link_and_enrich": streams_sql.ENRICHED_LINKS,
    "stream_provider_summary": streams_sql.DAILY_PROVIDER_SUMMARY,
    "stream_rows_awaiting_search": streams_sql.SEARCH_TIMELINESS,
    "stream_metrics_cache": streams_sql.LATEST_RESPONSES,
    "stream_fetch_health": streams_sql.HOURLY_FETCH_HEALTH,
    "stream_rate_limit_episodes": streams_sql.RATE_LIMIT_EPISODES,
}
