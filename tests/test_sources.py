"""Tests for file I/O and table storage. The edge-case strings and malformed files are synthetic."""

import csv
import json
import math
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException

from specloom.jobs.ingest import land_sheet_files
from specloom.operators.frames import create_small_dataframe
from specloom.operators.quality import DataQualityError
from specloom.plans.keyed_files import read_metrics_cache
from specloom.sources import batch_table, formats
from specloom.sources.batch_table import BatchTable
from specloom.sources.store import open_store, replace_store
from specloom.sources.uploads import read_keyed_files, read_sheet_lines
from specloom.workspace import new_scratch_path, get_checkpoint_dir
from tests.support import (
    settings,
    shuffled_rows,
    stopped_before_commit,
    collect_sorted_tuples,
)

EDGE_CASE_STRINGS = [
    " a ",
    "a,b",
    '"',
    'a""b',
    "\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "\r",
    "end\n",
    "#note",
    "研究所🦉",
    "x" * 100_000,
]


def test_csv_round_trip(spark, tmp_path):
    schema = {"text": "string", "n": "bigint", "x": "double"}
    preserved_rows = [
        (text, 2**63 - 1 - n, 0.1 * n) for n, text in enumerate(EDGE_CASE_STRINGS)
    ] + [("inf", 0, -math.inf)]
    df = create_small_dataframe(
        spark,
        [*preserved_rows, ("NA", 1, math.nan), ("", 2, None)],
        "text string, n bigint, x double",
    )
    assert formats.write_csv(df, str(tmp_path)) == len(preserved_rows) + 2
    assert collect_sorted_tuples(formats.read_csv(spark, str(tmp_path), schema)) == [
        (None, 1, None),
        (None, 2, None),
        *sorted(preserved_rows),
    ]

    parsed_strings = set()
    for part_file in tmp_path.glob("*.csv"):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            parsed_strings |= {row["text"] for row in csv.DictReader(csv_file)}
    assert parsed_strings >= set(EDGE_CASE_STRINGS)


def test_write_csv_overwrites_output_and_accepts_empty_dataframe(spark, tmp_path):
    formats.write_csv(spark.range(5), str(tmp_path))
    assert formats.write_csv(spark.range(5).filter("id < 0"), str(tmp_path)) == 0
    assert formats.read_csv(spark, str(tmp_path), {"id": "bigint"}).count() == 0


def test_read_csv_without_schema_returns_strings_and_cleans_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text('\ufeff Model ,Size\n"a, b",NA\n', "utf-8")
    df = formats.read_csv(spark, str(tmp_path))
    assert (df.columns, collect_sorted_tuples(df)) == (
        ["Model", "Size"],
        [("a, b", None)],
    )


def test_missing_directory_error_includes_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        formats.read_csv(spark, str(tmp_path / "nowhere"))


def test_write_json_keeps_null_fields_and_unescaped_unicode(spark, tmp_path):
    formats.write_json(
        create_small_dataframe(
            spark, [("Équipe 研究所 🦉", None)], "name string, n bigint"
        ),
        str(tmp_path),
    )
    assert (
        "".join(part_file.read_text("utf-8") for part_file in tmp_path.glob("*.json"))
        == '{"name":"Équipe 研究所 🦉","n":null}\n'
    )


def test_line_numbers_are_correct_across_files_and_splits(spark, tmp_path):
    sheets = {
        "a.csv": [f"line {n}" if n % 7 else "" for n in range(1, 600)],
        "b c+1%.csv": ["only"],
        "é.csv": ["x", "x"],
    }
    for name, lines in sheets.items():
        (tmp_path / name).write_text("".join(line + "\r\n" for line in lines), "utf-8")
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        actual = collect_sorted_tuples(read_sheet_lines(spark, f"{tmp_path}/*.csv"))
    expected = [
        (name, n, line)
        for name, lines in sheets.items()
        for n, line in enumerate(lines, start=1)
    ]
    assert [(path.rpartition("/")[2], n, line) for path, n, line in actual] == expected


def test_quoted_fields_can_span_lines_and_splits(spark, tmp_path, any_size):
    rng = Random(0)
    tokens = ['"', ",", "\n", "\r", "\r\n", "a"]
    rows = [
        ["".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in "ab"]
        for _ in range(80)
    ]
    with (tmp_path / "sound.csv").open("w", newline="") as csv_file:
        csv.writer(csv_file).writerows(rows)
    (tmp_path / "torn.csv").write_text(
        'h\n"open\nkept\n"a",b\n"c\nd"\n"never closed\nlast'
    )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "300",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        actual = collect_sorted_tuples(read_sheet_lines(spark, str(tmp_path)))
    assert list(csv.reader(text for _, _, text in actual[:80])) == rows
    assert [text for _, _, text in actual[80:]] == [
        "h",
        '"open',
        "kept",
        '"a",b',
        '"c\nd"',
        '"never closed',
        "last",
    ]


def test_ingest_shuffles_raw_lines_once_and_never_parsed_cells(spark, tmp_path):
    names = [f"model, {n}" if n % 100 else f"model\n\n{n}" for n in range(300)]
    (tmp_path / "sheet.csv").write_text(
        "Model\n\n" + "".join(f'"{name}"\n' for name in names)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), shuffled_rows(
        spark
    ) as shuffle_counts:
        ingested_df = land_sheet_files(spark, f"{tmp_path}/sheet.csv")
    assert collect_sorted_tuples(ingested_df.select("record_no", "model_name")) == list(
        enumerate(names, start=1)
    )
    assert (
        len(names) <= shuffle_counts["line_text"] < 1.1 * len(names)
        and not shuffle_counts["cells"]
    )


def test_reads_multiline_keyed_json_and_reports_malformed_files(spark, tmp_path):
    json_text = json.dumps({"a.b/c": {"hf_status": "ok", "hf_downloads": 3}}, indent=2)
    (tmp_path / "good.json").write_text(json_text)
    (tmp_path / "cut.json").write_text(json_text[:-2])
    entries_df, malformed_df = read_metrics_cache(
        read_keyed_files(spark, str(tmp_path), "metrics")
    )
    assert collect_sorted_tuples(entries_df.drop("file_name")) == [
        ("a.b/c", "ok", None, 3, None, 1)
    ]
    assert [
        name.rpartition("/")[2] for (name,) in collect_sorted_tuples(malformed_df)
    ] == ["cut.json"]


@pytest.fixture
def keyed_table(spark, tmp_path):
    table = BatchTable(
        spark, str(tmp_path / "table"), {"key": "string", "n": "int"}, key=["key"]
    )
    assert collect_sorted_tuples(table.read()) == []
    table.append(
        create_small_dataframe(
            spark, [("a", 1), ("b", 1), (None, 1)], "key string, n int"
        )
    )
    table.append(
        create_small_dataframe(spark, [("b", 2), (None, 2)], "key string, n int")
    )
    return table


def test_later_batches_upsert_rows_by_key(keyed_table):
    assert collect_sorted_tuples(keyed_table.read()) == [(None, 2), ("a", 1), ("b", 2)]
    assert collect_sorted_tuples(keyed_table.read(until=0)) == [
        (None, 1),
        ("a", 1),
        ("b", 1),
    ]


def test_uncommitted_batch_is_ignored_and_can_be_retried(spark, keyed_table):
    create_small_dataframe(spark, [("lost", 3)], "key string, n int").write.parquet(
        f"{keyed_table.path}/batch=2"
    )
    assert keyed_table.read().count() == 3
    assert (
        keyed_table.append(
            create_small_dataframe(spark, [("c", 3)], "key string, n int")
        )
        == 2
    )
    assert collect_sorted_tuples(keyed_table.read()) == [
        (None, 2),
        ("a", 1),
        ("b", 2),
        ("c", 3),
    ]


def test_compaction_preserves_rows_and_reads_skip_old_files(spark, keyed_table):
    keyed_table.compact()
    keyed_table.compact()
    keyed_table.append(create_small_dataframe(spark, [("a", 3)], "key string, n int"))
    assert collect_sorted_tuples(keyed_table.read_with_batch()) == [
        (None, 2, 1),
        ("a", 3, 2),
        ("b", 2, 1),
    ]
    assert not any(
        "batch=0" in path or "batch=1" in path
        for path in keyed_table.read().inputFiles()
    )


def test_unkeyed_table_compacts_each_batch_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batch_table, "COMPACT_EVERY", 2)
    table = BatchTable(spark, str(tmp_path), {"id": "bigint"})
    for batch_id in range(5):
        table.append(spark.range(batch_id, batch_id + 1))
    assert collect_sorted_tuples(table.read_with_batch()) == [(n, n) for n in range(5)]
    assert collect_sorted_tuples(table.read(until=2)) == [(0,), (1,), (2,)]
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "snapshot=1",
        "snapshot=3",
        "batch=4",
    }


@pytest.fixture
def store_dir(spark, tmp_path):
    rows_df = create_small_dataframe(
        spark,
        [(1.0, "a/b", "4096")],
        "` kaggle_row_id` double, hf_repo_id string, context_window string",
    )
    replace_store(
        rows_df,
        create_small_dataframe(spark, [("a/b",)], "hf_repo_id string"),
        str(tmp_path),
    )
    return str(tmp_path)


def test_invalid_input_leaves_store_unchanged(spark, store_dir):
    valid_rows_sql = "SELECT 2 AS kaggle_row_id, 'x' AS hf_repo_id"
    valid_repos_sql = "SELECT 'x' AS hf_repo_id"
    invalid_cases = [
        ("SELECT 'x' AS hf_repo_id", valid_repos_sql, DataQualityError),
        (valid_rows_sql, "SELECT 1 AS other", DataQualityError),
        (
            f"{valid_rows_sql} UNION ALL {valid_rows_sql}",
            valid_repos_sql,
            DataQualityError,
        ),
        (
            valid_rows_sql,
            f"{valid_repos_sql} UNION ALL {valid_repos_sql}",
            DataQualityError,
        ),
        (
            "SELECT 2.5 AS kaggle_row_id, 'x' AS hf_repo_id",
            valid_repos_sql,
            SparkRuntimeException,
        ),
    ]
    for rows_sql, repos_sql, expected_error in invalid_cases:
        with pytest.raises(expected_error):
            replace_store(spark.sql(rows_sql), spark.sql(repos_sql), store_dir)
    open_store(spark, store_dir)
    assert collect_sorted_tuples(
        spark.sql("SELECT * FROM llm_row JOIN llm_repo USING (hf_repo_id)")
    ) == [("a/b", 1, 4096)]


def test_interrupted_store_replacement_keeps_previous_version_readable(
    spark, store_dir
):
    rows_df = spark.sql("SELECT 2 AS kaggle_row_id, 'x' AS hf_repo_id")
    repos_df = spark.sql("SELECT 'x' AS hf_repo_id")
    with stopped_before_commit("version=1"):
        replace_store(rows_df, repos_df, store_dir)
    assert [
        collect_sorted_tuples(df.select("hf_repo_id"))
        for df in open_store(spark, store_dir)
    ] == [[("a/b",)]] * 2
    replace_store(rows_df, repos_df, store_dir)
    assert [
        collect_sorted_tuples(df.select("hf_repo_id"))
        for df in open_store(spark, store_dir)
    ] == [[("x",)]] * 2

    with stopped_before_commit("version=0"):
        replace_store(rows_df, repos_df, f"{store_dir}/other")
    with pytest.raises(FileNotFoundError, match="unfinished store"):
        open_store(spark, f"{store_dir}/other")


def test_scratch_path_uses_session_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or get_checkpoint_dir(
        spark
    )
    assert checkpoint_dir in new_scratch_path(spark, "test")


def test_cluster_without_checkpoint_dir_raises():
    mock_context = SimpleNamespace(
        master="spark://host:7077", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=mock_context))
