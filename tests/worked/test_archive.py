"""Test rollup, analysis and serving jobs on seven linked rows against hand-calculated results."""

import math

import pytest

from specloom.jobs import analysis, audits, linking, maintenance, serving, storage
from specloom.schema import INPUT_TABLE_SCHEMAS
from specloom.sources.files import commit
from tests.support import write_tables
from tests.worked.tables import day, assert_result_rows, make_hit, table

A, B, C = "a/llama-12", "b/new", "c/old"


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    tables = {
        "archive_rows": table(
            "kaggle_row_id model_name provider hf_repo_id context_window latency_sec "
            "hf_status hf_downloads observed_at",
            (1, "Llama-1", "Zed", A, 10, 1.0, None, 1, day(1)),
            (2, "llama-1 ", "Acme", f" {A}\t", 10, 2.0, "OK", None, day(4)),
            (3, "Llama-1", "Zed", A, 1, math.nan, "ok", 0, day(9)),
            (4, "Llama-12", "Acme", A, None, None, "ok", 1, None),
            (5, "Llama-1", "Zed", B, 20, 4.5, "ok", 100, day(9)),
            (6, "NA", "Zed", C, 30, 3.0, "ok", 10, day(9)),
            (7, 'a,"b"\n', None, "  ", 0, 7.0, "ok", 5, day(9)),
        ),
        "hub_catalog": table(
            "id downloads moved_to",
            (A, 3, None),
            (B, 8, None),
            (C, 1, "c/between"),
            ("c/between", 1, B),
            ("loop", 1, "loop"),
            ("lost", 1, "nowhere"),
        ),
        "metrics_cache": table(
            "hf_repo_id hf_status hf_downloads",
            (A, "ok", 2),
            ("lost", "ok", 0),
            ("C/OLD", "ok", 1),
        ),
        "repo_responses": table(
            "response_id hf_repo_id fetched_at status_code body",
            *[(1, A, day(2), 200, '{"downloads": 5, "card": {"likes": 1}}')] * 2,
            (2, A, day(3), 200, '{"downloads": 5, "likes": "7"}'),
            (3, A, day(4), 200, '{"downloads": 9, "likes": 1}'),
            (4, A, day(5), 200, '{"downloads": 11'),
            (5, A, day(6), 404, '{"downloads": 12}'),
        ),
        "api_requests": table(
            "request_id endpoint provider row_limit hf_repo_id",
            (1, "repos", " Zed", "1", None),
            (2, "repos", None, "9999", None),
            (3, "repos", "zed", "1e3", None),
            (4, "repo", None, None, f"{A} "),
            (5, "repo", None, None, "B/NEW"),
            (6, "repo", " ", None, A),
            (7, "providers/summary", None, None, None),
            (8, "models", "Acme", None, None),
            (9, "health", None, None, None),
        ),
        "search_hits": table(
            "kaggle_row_id hits",
            (1, None),
            (2, []),
            (3, [make_hit(" é", 2**63 - 1), make_hit(None)]),
        ),
    }
    for row in tables["archive_rows"]:
        row |= {"speed_tokens_per_sec": 1.0, "benchmark_mmlu": 50.0, "hf_likes": 1}
    return spark, write_tables(
        tmp_path_factory.mktemp("archive"),
        **dict.fromkeys(INPUT_TABLE_SCHEMAS, ()) | tables,
    )


@pytest.fixture(scope="module")
def store_dir(data, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("stored")
    storage.store_tables(*data, str(output_dir))
    return f"{output_dir}/store"


def test_rolls_up_rows_by_repo(data):
    columns = [
        "hf_repo_id",
        "provider",
        "n_kaggle_rows",
        "context_window",
        "latency_sec",
        "hf_status",
        "hf_downloads",
    ]
    assert_result_rows(
        linking.roll_up_repos(*data).select(*columns),
        (A, "Acme", 4, 10, 1.5, "OK", 1),
        (B, "Zed", 1, 20, 4.5, "ok", 100),
        (C, "Zed", 1, 30, 3.0, "ok", 10),
    )


def test_resolves_and_rolls_up_renamed_repos(data):
    assert_result_rows(
        maintenance.resolve_moved_repos(*data),
        (A, "resolved", A, 0, 3),
        (B, "resolved", B, 0, 8),
        (C, "resolved", B, 2, 8),
        ("c/between", "resolved", B, 1, 8),
        ("loop", "loop", None, None, None),
        ("lost", "dangling", None, None, None),
    )
    rollup_df = maintenance.roll_up_across_renames(*data).select(
        "hf_repo_id", "n_kaggle_rows", "latency_sec"
    )
    assert_result_rows(rollup_df, (A, 4, 1.5), (B, 2, 3.75))


def test_z_scores(data):
    z = math.sqrt(1.5)
    scores_df = analysis.normalize_repos(*data).select(
        "hf_repo_id", "context_window_z", "latency_sec_z", "hf_likes_z"
    )
    assert_result_rows(scores_df, (A, -z, -z, 0.0), (B, 0.0, z, 0.0), (C, z, 0.0, 0.0))


def test_scatter_points(data):
    assert_result_rows(
        analysis.context_scatter_points(*data).filter(
            f"kaggle_row_id IN (3, 4, 7) OR hf_repo_id = '{A}'"
        ),
        ("context_vs_speed", 3, None, 1.0, 1.0, 0.0, 1.0),
        ("context_vs_speed", 7, None, 0.0, 1.0, None, 1.0),
        ("context_vs_latency", 7, None, 0.0, 7.0, None, 7.0),
        ("context_vs_downloads", None, A, 10.0, 1.0, 1.0, 0.0),
    )


def test_context_window_histogram(data):
    assert_result_rows(
        analysis.provider_context_histogram(*data).filter("n > 0"),
        (None, 12, -0.02, 0.02, 1),
        ("Acme", 12, 9.98, 10.02, 1),
        ("Zed", 0, 1.0, 2.16, 1),
        ("Zed", 7, 9.12, 10.28, 1),
        ("Zed", 16, 19.56, 20.72, 1),
        ("Zed", 24, 28.84, 30.0, 1),
    )


def test_flags_suspect_and_unstable_links(data):
    assert_result_rows(
        audits.token_boundary_suspects(*data),
        ("llama-1", A, "longer_number", 3, 1),
        ("llama-1", B, "token_absent", 1, 5),
    )
    assert_result_rows(
        audits.unstable_model_links(*data), ("llama-1", "zed", 3, 2, A, 2 / 3)
    )


def test_detects_uncached_repos_and_cache_drift(data):
    assert_result_rows(maintenance.uncached_repo_worklist(*data), (B, 1, 1), (C, 1, 2))
    drift_df = maintenance.cache_catalog_drift(*data)
    assert_result_rows(
        drift_df,
        (A, "changed", 2, 3, 0.5),
        ("lost", "moved", 0, 1, None),
        ("C/OLD", "gone", 1, None, None),
    )


def test_parses_repo_responses(data):
    assert_result_rows(
        maintenance.parse_repo_responses(*data).drop(
            "fetched_at", "hf_repo_id", "hf_downloads_all_time"
        ),
        (1, "ok", None, 5, False),
        (2, "ok", None, 5, False),
        (3, "ok", 1, 9, False),
        (4, "ok", None, None, True),
        (5, "http_404", None, None, False),
    )


def test_metrics_history_and_as_of_lookup(data):
    assert_result_rows(
        maintenance.repo_metrics_history(*data),
        (A, day(2), day(4), None, 5, None),
        (A, day(4), None, 1, 9, 4),
    )
    rows_with_history = [
        (1, A, None, None),
        (2, A, day(4), 9),
        (3, A, day(4), 9),
        (4, A, None, None),
    ]
    rows_without_history = [
        (5, B, None, None),
        (6, C, None, None),
        (7, None, None, None),
    ]
    assert_result_rows(
        maintenance.metrics_as_of_observation(*data),
        *rows_with_history,
        *rows_without_history,
    )


def test_table_profiles_and_duplicate_keys(data):
    profile_df = audits.profile_input_tables(*data).filter("table_name = 'search_hits'")
    assert_result_rows(
        profile_df, ("search_hits", 3, 3, ["kaggle_row_id", "fetched_at", "hits"], [])
    )
    assert_result_rows(audits.duplicate_keys(*data), ("repo_responses", 1, 2))


def test_csv_and_json_exports(data):
    exported_df = storage.export_rows_csv(*data).filter("kaggle_row_id IN (2, 3, 6, 7)")
    assert_result_rows(
        exported_df.select("model_name", "hf_repo_id", "latency_sec"),
        ("llama-1 ", f" {A}\t", 2.0),
        ("Llama-1", A, None),
        (None, C, 3.0),
        ('a,"b"\n', "  ", 7.0),
    )
    assert_result_rows(
        storage.export_hits_json(*data),
        (1, None),
        (2, []),
        (3, [make_hit(" é", 2**63 - 1), make_hit(None)]),
    )


def test_pagination_and_provider_summary(data):
    pages_df = serving.repo_detail_pages(*data, page_size=3).selectExpr(
        "* EXCEPT (kaggle_rows)", "kaggle_rows.kaggle_row_id"
    )
    assert_result_rows(
        pages_df, (A, 1, 4, [1, 2, 3]), (A, 2, 4, [4]), (B, 1, 1, [5]), (C, 1, 1, [6])
    )
    assert_result_rows(
        serving.provider_summary(*data),
        (1, "Zed", 4, 15.25, 8.5 / 3, 1.0, 50.0),
        (2, "Acme", 2, 10.0, 2.0, 1.0, 50.0),
        (3, None, 1, 0.0, 7.0, 1.0, 50.0),
    )


def test_serves_and_audits_logged_requests(data):
    assert_result_rows(
        serving.answer_repo_requests(*data),
        (1, 200, 1, [B]),
        (2, 200, 2000, [B, C, A]),
        (3, 200, 200, []),
        (4, 200, None, [A]),
        (5, 404, None, []),
        (6, 200, None, [A]),
    )
    assert_result_rows(serving.answer_model_requests(*data), (8, 200, [2, 4]))
    assert_result_rows(
        audits.audit_request_parameters(*data),
        *[
            ("models", name, "absent", 1, None)
            for name in ("row_limit", "min_context_window", "max_context_window")
        ],
        ("repos", "row_limit", "applied", 1, "1"),
        ("repos", "row_limit", "capped", 1, "9999"),
        ("repos", "row_limit", "ignored", 1, "1e3"),
    )


def test_serves_all_endpoints_from_store(data, store_dir):
    assert_result_rows(
        serving.serve_from_store(*data, store_dir),
        (1, 1, 1, 200, None, B, "Zed", 20.0, 1),
        (2, 1, 1, 200, None, B, "Zed", 20.0, 1),
        (2, 2, 1, 200, None, C, "Zed", 30.0, 1),
        (2, 3, 1, 200, None, A, "Acme", 10.0, 4),
        (3, 0, 1, 200, None, None, None, None, None),
        (4, 1, 2, 200, 1, A, "Zed", 10.0, 4),
        (4, 2, 2, 200, 2, f" {A}\t", "Acme", 10.0, 4),
        (4, 3, 2, 200, 3, A, "Zed", 1.0, 4),
        (4, 4, 2, 200, 4, A, "Acme", None, 4),
        (5, 0, 1, 404, None, None, None, None, None),
        (7, 1, 1, 200, None, None, "Zed", 15.25, 4),
        (7, 2, 1, 200, None, None, "Acme", 10.0, 2),
        (7, 3, 1, 200, None, None, None, 0.0, 1),
        (8, 1, 1, 200, 2, f" {A}\t", "Acme", 10.0, None),
        (8, 2, 1, 200, 4, A, "Acme", None, None),
    )


def test_example_query_counts_rows_with_padded_ids(data, store_dir):
    result_df = storage.adhoc_sql_over_store(
        *data, store_dir, parameters={"min_context_window": 10, "min_downloads": 1}
    )
    assert_result_rows(result_df, ("Acme", 1, 2, 0.0), ("Zed", 2, 2, 0.0))


def test_consistency_checks_detect_duplicate_id(data, store_dir, tmp_path):
    assert_result_rows(storage.store_consistency_checks(*data, store_dir), (7, 3, 0, 1))
    spark, rows_df = data[0], data[0].table("llm_row")
    rows_df.union(rows_df.filter("kaggle_row_id = 5")).write.parquet(
        f"{tmp_path}/version=0/llm_row"
    )
    spark.table("llm_repo").write.parquet(f"{tmp_path}/version=0/llm_repo")
    commit(spark, f"{tmp_path}/version=0")
    assert_result_rows(
        storage.store_consistency_checks(*data, str(tmp_path)), (8, 3, 1, 1)
    )
