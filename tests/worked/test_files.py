"""Test the pipeline from a raw CSV and two keyed JSON files to stored tables against hand-calculated results."""

import json

import pytest
from pyspark.sql.functions import size

from specloom.jobs import ingest, linking, serving, stages
from specloom.sources.uploads import ingest_files
from tests.support import get_query_plan, saved_tables, write_tables
from tests.worked.tables import day, assert_result_rows, make_hit, table

SHEET = [
    "\ufeffProvider, Model ,Context Window,Open-Source",
    'Acme,"Fox, the\r\nquick",1e3,1.0',
    "",
    "Acme,Fox,2.5",
    'Acme,5" disk,1',
    "Acme,Owl,128k,0",
    "N/A,Elk,8,0",
]
CANDIDATES = {
    "0": {
        "kaggle_row_id": 0,
        "provider": "Acme",
        "candidates": [make_hit("x/y", 1), make_hit("n/a", 2)],
    },
    "1": {"kaggle_row_id": "1", "provider": "aws", "candidates": [make_hit("n/a")]},
    "2": {"candidates": [make_hit("x/y")]},
    "3": {"candidates": [make_hit("x/failed", 9), make_hit("x/y")]},
}
METRICS = {
    "n/a": {"hf_status": "ok", "hf_downloads": 7},
    "x/failed": {"hf_status": "http_404", "hf_likes": "1"},
}
OUTPUT_COLUMNS = [
    "hf_repo_id",
    "provider",
    "n_kaggle_rows",
    "context_window",
    "open_source",
    "hf_downloads",
]


@pytest.fixture(scope="module")
def uploads(tmp_path_factory):
    upload_dir = tmp_path_factory.mktemp("uploads")
    (upload_dir / "sheet.csv").write_bytes("\r\n".join(SHEET).encode())
    (upload_dir / "candidates.json").write_text(json.dumps(CANDIDATES, indent=2))
    (upload_dir / "metrics.json").write_text(json.dumps(METRICS, indent=2))
    return upload_dir


@pytest.fixture(scope="module")
def data(spark, uploads, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("landed"),
        repo_responses=table(
            "response_id hf_repo_id fetched_at status_code body",
            *[
                (response_id, repo_id, day(1), 200, '{"downloads": 3}')
                for response_id, repo_id in enumerate(["x/y", "n/a", "x/failed"])
            ],
        ),
        search_responses=table(
            "response_id search_text fetched_at status_code body",
            (1, "Elk", day(1), 200, '[{"id": "n/a"}]'),
        ),
    )
    for kind, file_name in {
        "sheets": "sheet.csv",
        "candidates": "candidates.json",
        "metrics": "metrics.json",
    }.items():
        ingest_files(spark, str(uploads / file_name), kind, data_dir)
    return spark, data_dir


@pytest.fixture(scope="module")
def study(data, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("study")
    with saved_tables(data[0]) as pipeline_run:
        pipeline_run.result = stages.run_all_stages(
            *data, str(output_dir), source="files", seed_cache=True
        )
    pipeline_run.store_dir = f"{output_dir}/store"
    return pipeline_run


def test_sheet_validation_preview_and_numeric_audit(data):
    checks_df = (
        ingest.check_sheet_files(*data)
        .drop("file_name")
        .withColumn("missing_columns", size("missing_columns"))
    )
    assert_result_rows(
        checks_df,
        (4, 1, 4, ["Provider", "Model", "Context Window", "Open-Source"], 11, False),
    )
    assert_result_rows(
        ingest.preview_sheet_rows(*data, n=2).drop("file_name"),
        (1, 2, ["Acme", "Fox, the\r\nquick", "1e3", "1.0"]),
        (2, 5, ["Acme", "Fox", "2.5"]),
    )
    audit_df = (
        ingest.audit_numeric_cells(*data).filter("n_missing < 4").drop("file_name")
    )
    assert_result_rows(
        audit_df,
        ("context_window", 0, 2, 1, 1, False),
        ("open_source", 1, 3, 0, 0, True),
    )


def test_cleans_sheet_rows(data):
    assert_result_rows(
        ingest.clean_model_sheets(*data).select(
            "kaggle_row_id", "model_name", "provider", "context_window", "open_source"
        ),
        (0, "Fox, the\r\nquick", "Acme", 1000, "1.0"),
        (1, "Fox", "Acme", None, None),
        (2, "Owl", "Acme", None, "0"),
        (3, "Elk", None, 8, "0"),
    )


def test_landing_preserves_record_numbers_and_quarantines_bad_records(
    spark, uploads, tmp_path
):
    landed_df = ingest.land_sheet_files(spark, f"{uploads}/*.csv", str(tmp_path))
    expected = [
        ("sheet.csv", 1, 1),
        ("sheet.csv", 2, None),
        ("sheet.csv", 4, 0),
        ("sheet.csv", 5, 0),
    ]
    assert_result_rows(
        landed_df.select("file_name", "record_no", "open_source"), *expected
    )
    assert_result_rows(
        spark.read.json(f"{tmp_path}/bad_records"),
        ("sheet.csv", 'Acme,5" disk,1', "broken_quoting", 3),
    )
    with pytest.raises(FileNotFoundError):
        ingest.land_sheet_files(spark, f"{uploads}/nowhere")


def test_imports_candidate_and_metrics_files(data):
    assert_result_rows(
        ingest.import_candidate_files(*data)
        .filter("entry_key < '2'")
        .drop("file_name"),
        ("0", 0, None, "Acme", None, [make_hit("x/y", 1), make_hit("n/a", 2)], None),
        ("1", None, None, "aws", None, [make_hit("n/a")], None),
    )
    metrics_df = ingest.import_metrics_files(*data).drop("file_name")
    assert_result_rows(
        metrics_df,
        ("n/a", "ok", None, 7, None, 1),
        ("x/failed", "http_404", None, None, None, 1),
    )


def test_saved_file_integration_uses_record_provider_and_is_idempotent(data, tmp_path):
    for _ in range(2):
        enriched_df = linking.integrate_saved_files(*data, str(tmp_path))
        assert_result_rows(
            enriched_df.select(
                "entry_key", "hf_repo_id", "hf_status", "hf_downloads", "is_integrated"
            ),
            ("0", "n/a", "ok", 7, True),
            ("1", None, None, None, False),
            ("2", "x/y", "ok", 3, True),
            ("3", "x/failed", "http_404", None, False),
        )


def test_pipeline_runs_from_files_without_catalog_and_preserves_null_like_id(study):
    assert_result_rows(
        study.result.select(*OUTPUT_COLUMNS),
        ("n/a", "Acme", 2, 1000, 1, 7),
        ("x/y", "Acme", 1, None, 0, 3),
    )


def test_stages_do_not_scan_exports_or_checkpoint_row_level_table(study):
    assert not any("Scan csv" in plan or "Scan json" in plan for plan in study.plans)
    assert not any(
        {"kaggle_row_id", "hf_downloads"} <= set(checkpoint_df.columns)
        for checkpoint_df in study.checkpoints
    )


def test_pipeline_runs_from_landed_responses(data):
    assert_result_rows(
        stages.run_from_landed_answers(*data).select(*OUTPUT_COLUMNS),
        ("n/a", None, 1, 8, 0, 7),
    )


def test_serves_all_endpoints_from_pipeline_store(spark, study):
    def call_endpoint(job, **parameters):
        return job(spark, "no tables here", store_dir=study.store_dir, **parameters)

    assert_result_rows(
        call_endpoint(serving.list_models).select("pos", "kaggle_row_id"),
        (1, 0),
        (2, 1),
        (3, 2),
    )
    assert_result_rows(
        call_endpoint(serving.list_repos, limit="1").select("pos", "hf_repo_id"),
        (1, "n/a"),
    )
    assert_result_rows(
        call_endpoint(serving.provider_summary).select("provider", "n_rows"),
        ("Acme", 3),
    )
    detail_df = call_endpoint(serving.repo_detail, repo_id=" n/a")
    assert_result_rows(
        detail_df.select("hf_repo_id", "kaggle_rows.kaggle_row_id"), ("n/a", [0, 1])
    )
    assert "EqualTo(repo_key,n/a)" in get_query_plan(
        detail_df
    ) and "EqualTo(hf_repo_id,n/a)" in get_query_plan(detail_df)
