"""Tests that stateful jobs produce the same tables after a restart without repeating completed work."""

import json
import logging

import pytest

from specloom.jobs import (
    ingest_sql,
    linking,
    linking_sql,
    maintenance,
    maintenance_sql,
    storage,
)
from specloom.jobs.stages import STAGES, StudyPipeline, run_all_stages
from specloom.plans.incremental import CleanTable, MetricsCache
from specloom.schema import MAPPING_SCHEMA, REPO_LEVEL_SCHEMA, ROW_LEVEL_SCHEMA
from specloom.sources.formats import read_csv
from specloom.sources.tables import read_table
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    records,
    stopped_before_commit,
    collect_sorted_tuples,
    write_tables,
)


def test_interrupted_run_resumes_after_completed_stages(
    spark, awkward_dir, tmp_path, monkeypatch
):
    with stopped_before_commit("metrics_cache/batch=1"):
        run_all_stages(spark, awkward_dir, str(tmp_path))
    for completed_stage in STAGES[: STAGES.index("metrics")]:
        monkeypatch.delattr(StudyPipeline, completed_stage)

    assert_matches_sql(
        run_all_stages(spark, awkward_dir, str(tmp_path)),
        awkward_dir,
        ingest_sql.REPOS_FROM_SHEETS,
    )
    expected_outputs = {
        "sheet_checks",
        "clean",
        "candidates",
        "mapping",
        "row_level",
        "repo_level",
        "report",
        "store",
    }
    assert expected_outputs <= {path.name for path in tmp_path.iterdir()}
    bad_lines = [
        json.loads(line)
        for part_file in tmp_path.glob("bad_lines/*.json")
        for line in part_file.read_bytes().splitlines()
    ]
    assert {line["reason"] for line in bad_lines} == {
        "no_header",
        "broken_quoting",
        "too_many_fields",
    }
    assert all(
        line["file_name"] and line["line_no"] and line["line_text"]
        for line in bad_lines
    )


def test_stage_selection_for_single_stage_full_and_resumed_runs(
    spark, tmp_path, monkeypatch
):
    executed_stages = []
    for stage in STAGES:
        monkeypatch.setattr(
            StudyPipeline,
            stage,
            lambda self, stage=stage: executed_stages.append(stage),
        )

    def run_pipeline(stage=None) -> tuple[str, ...]:
        executed_stages.clear()
        run_all_stages(spark, "unused", str(tmp_path), stage)
        return tuple(executed_stages)

    assert run_pipeline("report") == ("report",)
    assert run_pipeline() == STAGES
    assert run_pipeline() == STAGES
    assert run_pipeline("link") == ("link",)
    assert run_pipeline() == STAGES[STAGES.index("link") + 1 :]
    with pytest.raises(ValueError, match="roll_up"):
        run_pipeline("rollup")


@pytest.mark.parametrize(
    ("stage", "missing"),
    [
        ("check", "sheet_lines"),
        ("candidates", "clean"),
        ("link", "candidates"),
        ("metrics", "mapping"),
        ("store", "row_level"),
    ],
)
def test_stage_error_includes_missing_input_path(spark, tmp_path, stage, missing):
    with pytest.raises(FileNotFoundError, match=f"/{missing}"):
        run_all_stages(spark, str(tmp_path), str(tmp_path), stage)


def test_uncommitted_input_table_is_rejected(spark, tmp_path):
    writer_without_marker = spark.range(1).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer_without_marker.parquet(f"{tmp_path}/tables/row_level")
    with pytest.raises(FileNotFoundError, match="unfinished input: .*/row_level"):
        run_all_stages(spark, str(tmp_path), str(tmp_path), "roll_up")


def test_consistency_checks_raise_on_missing_store(spark, awkward_dir, tmp_path):
    with pytest.raises(FileNotFoundError):
        storage.store_consistency_checks(spark, awkward_dir, store_dir=str(tmp_path))


def test_refresh_initializes_missing_cache_and_is_idempotent(spark, tmp_path):
    tables = generate_edge_case_tables()
    del tables["metrics_cache"]
    data_dir = write_tables(tmp_path / "data", **tables)
    out_dir = str(tmp_path / "out")
    with stopped_before_commit("batch=1"):
        linking.refresh_metrics_cache(spark, data_dir, out_dir)
    first_run = records(linking.refresh_metrics_cache(spark, data_dir, out_dir))
    second_run = records(linking.refresh_metrics_cache(spark, data_dir, out_dir))
    assert first_run and all(entry["is_new"] for entry in first_run)
    assert_same_rows(second_run, [entry | {"is_new": False} for entry in first_run])


def test_integration_reuses_cache_and_logs_row_counts(
    spark, awkward_dir, tmp_path, caplog
):
    out_dir = str(tmp_path / "out")
    linking.integrate_rows(spark, awkward_dir, out_dir)
    no_responses_dir = write_tables(
        tmp_path / "data",
        **generate_edge_case_tables() | {"repo_responses": [], "metrics_cache": []},
    )
    with caplog.at_level(logging.INFO, "specloom"):
        rerun_df = linking.integrate_rows(spark, no_responses_dir, out_dir)
    assert_matches_sql(rerun_df, awkward_dir, linking_sql.INTEGRATED_ROWS)
    for name, schema in {
        "mapping": MAPPING_SCHEMA,
        "row_level": ROW_LEVEL_SCHEMA,
        "repo_level": REPO_LEVEL_SCHEMA,
    }.items():
        n_rows = read_csv(spark, f"{out_dir}/{name}", schema).count()
        assert (
            n_rows > 0 and f"Wrote {n_rows} rows to {out_dir}/{name}" in caplog.messages
        )


def test_interrupted_upsert_preserves_cache_and_completes_on_restart(
    spark, awkward_dir, tmp_path
):
    with stopped_before_commit("batch=1"):
        maintenance.upsert_latest_metrics(spark, awkward_dir, str(tmp_path))
    cache_table = MetricsCache(spark, f"{tmp_path}/metrics_cache").table
    assert collect_sorted_tuples(cache_table.read()) == collect_sorted_tuples(
        read_table(spark, awkward_dir, "metrics_cache")
    )

    merged_df = maintenance.upsert_latest_metrics(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(merged_df, awkward_dir, maintenance_sql.UPSERTED_CACHE)
    rerun_df = maintenance.upsert_latest_metrics(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        records(rerun_df),
        [entry | {"change": "unchanged"} for entry in records(merged_df)],
    )


def test_incremental_rollup_does_not_double_count_rows(spark, awkward_dir, tmp_path):
    with stopped_before_commit("repos/batch=1"):
        maintenance.incremental_repo_rollup(spark, awkward_dir, str(tmp_path))
    updated_df = maintenance.incremental_repo_rollup(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(updated_df, awkward_dir, maintenance_sql.UPDATED_ROLLUP)
    rerun_df = maintenance.incremental_repo_rollup(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        records(rerun_df),
        [repo | {"change": "unchanged"} for repo in records(updated_df)],
    )


def test_append_loads_each_sheet_once_and_preserves_existing_rows(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", **generate_edge_case_tables())
    out_dir = str(tmp_path / "out")
    with stopped_before_commit("load_log/batch=1"):
        maintenance.append_new_sheets(spark, data_dir, out_dir)
    table = CleanTable(spark, f"{out_dir}/clean_table")
    existing_df = read_table(spark, data_dir, "model_rows")
    assert table.read().count() == existing_df.count()

    first_log_df = maintenance.append_new_sheets(spark, data_dir, out_dir)
    assert_matches_sql(first_log_df, data_dir, maintenance_sql.LOAD_LOG)
    log_entries = collect_sorted_tuples(first_log_df)
    next_id = max(last_id or 0 for *_, last_id in log_entries) + 1

    new_sheet_lines = [
        {"file_name": "A.csv", "line_no": n, "line_text": text}
        for n, text in enumerate(["Open-Source", "1.0"])
    ]
    write_tables(tmp_path / "data", sheet_lines=new_sheet_lines)
    assert collect_sorted_tuples(
        maintenance.append_new_sheets(spark, data_dir, out_dir)
    ) == [("A.csv", 1, next_id, next_id), *log_entries]
    rows_by_id = {row["kaggle_row_id"]: row for row in records(table.read())}
    assert (
        len(rows_by_id)
        == table.read().count()
        == existing_df.count() + sum(n for _, n, *_ in log_entries) + 1
    )
    assert rows_by_id[next_id]["open_source"] == 1
    assert existing_df.exceptAll(table.read()).isEmpty()
    assert not table.bad_lines.read().isEmpty()
