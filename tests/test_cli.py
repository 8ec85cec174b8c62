"""End-to-end CLI tests, from raw files to saved output. The input sheet is synthetic."""

import json

import pytest

from specloom.cli import main
from specloom.registry import JOBS
from tests.support import write_tables


def read_saved_records(output_dir) -> list[dict]:
    return [
        json.loads(line)
        for part_file in output_dir.glob("*.json")
        for line in part_file.read_text("utf-8").splitlines()
    ]


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_sheet_is_ingested_idempotently_and_cleaned(spark, tmp_path):
    (tmp_path / "upload.csv").write_text(
        '\ufeffModel,Context Window\n"Fox, 1",4e3\n', "utf-8"
    )
    for _ in range(2):
        main(["land", f"{tmp_path}/data", "sheets", f"{tmp_path}/*.csv"])
    main(
        [
            "clean_model_sheets",
            f"{tmp_path}/data",
            "--save",
            f"{tmp_path}/result",
            "--format",
            "json",
        ]
    )
    (row,) = read_saved_records(tmp_path / "result")
    assert (row["kaggle_row_id"], row["model_name"], row["context_window"]) == (
        0,
        "Fox, 1",
        4000,
    )


def test_loads_rules_from_file(spark, tmp_path):
    (tmp_path / "rules.json").write_text(
        json.dumps({"closed_providers": ["acme"], "namespaces": {"ac": ["a/", "b/"]}})
    )
    data_dir = write_tables(tmp_path, model_rows=[{"provider": "Acme"}])
    main(
        [
            "provider_spellings",
            data_dir,
            "--rules",
            f"{tmp_path}/rules.json",
            "--save",
            f"{tmp_path}/result",
            "--format",
            "json",
        ],
    )
    (row,) = read_saved_records(tmp_path / "result")
    assert (row["is_closed"], row["prefixes"]) == (True, ["a/", "b/"])


def test_missing_table_exits_with_error_message(spark, tmp_path):
    with pytest.raises(SystemExit, match="archive_rows.parquet"):
        main(["provider_summary", str(tmp_path)])
