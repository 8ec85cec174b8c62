"""Helpers for building small tables and comparing results."""

import math
from collections import Counter
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from specloom.schema import SEARCH_HITS_TYPE, INPUT_TABLE_SCHEMAS
from specloom.sources import files

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    SEARCH_HITS_TYPE: pa.list_(
        pa.struct(
            {
                "id": pa.string(),
                "likes": pa.int64(),
                "downloads": pa.int64(),
                "downloadsAllTime": pa.int64(),
            }
        )
    ),
}

# These settings force small inputs through the code paths for hot keys and tables too large to broadcast.
LARGE_DATA_SETTINGS = {
    "spark.specloom.maxGroupRows": "3",
    "spark.specloom.maxBroadcastBytes": "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]):
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stopped_before_commit(folder: str):
    """Simulate a failure between writing a batch to ``folder`` and committing it, and expect the block to raise."""
    write_marker = files.write_note

    def write_marker_or_fail(spark: SparkSession, path: str) -> None:
        if f"{folder}/" in path:
            raise RuntimeError("simulated stop")
        write_marker(spark, path)

    with patch.object(files, "write_note", write_marker_or_fail), pytest.raises(
        Exception, match="simulated stop"
    ):
        yield


def append_rows(data_dir: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Append rows to an input table as a new Parquet file. Missing columns default to null."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        {
            name: ARROW_TYPES[data_type]
            for name, data_type in INPUT_TABLE_SCHEMAS[table_name].items()
        }
    )
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema),
        table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet",
    )


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    for table_name, rows in tables.items():
        append_rows(data_dir, table_name, rows)
    return str(data_dir)


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run an in-process DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_name in INPUT_TABLE_SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {table_name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return pa.table(connection.sql(query))


def get_query_plan(df: DataFrame) -> str:
    """Return the ``explain("formatted")`` output directly, since capturing stdout is not thread-safe."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@contextmanager
def saved_tables(spark: SparkSession):
    """Capture the query plan of every DataFrame checkpointed or written in the block, along with each checkpoint."""
    df_class = type(spark.range(0))
    captured = SimpleNamespace(plans=[], checkpoints=[])
    original_checkpoint = df_class.checkpoint

    def record_checkpoint(df: DataFrame) -> DataFrame:
        captured.plans.append(get_query_plan(df))
        captured.checkpoints.append(original_checkpoint(df))
        return captured.checkpoints[-1]

    def record_write(df: DataFrame) -> DataFrameWriter:
        captured.plans.append(get_query_plan(df))
        return DataFrameWriter(df)

    with patch.multiple(
        df_class, checkpoint=record_checkpoint, write=property(record_write)
    ):
        yield captured


@contextmanager
def shuffled_rows(spark: SparkSession):
    """Count shuffle records written, per column name, while computing the checkpoints in the block."""
    df_class, counts = type(spark.range(0)), Counter()
    original_checkpoint = df_class.checkpoint

    def count_shuffle_records(node) -> None:
        if node.nodeName() == "Exchange":
            counts.update(
                dict.fromkeys(
                    node.schema().names(),
                    node.metrics().apply("shuffleRecordsWritten").value(),
                )
            )
        elif node.nodeName() == "AdaptiveSparkPlan":
            count_shuffle_records(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            count_shuffle_records(node.plan())
        for index in range(node.children().size()):
            count_shuffle_records(node.children().apply(index))

    def checkpoint_and_count(df: DataFrame) -> DataFrame:
        checkpointed_df = original_checkpoint(df)
        count_shuffle_records(df._jdf.queryExecution().executedPlan())
        return checkpointed_df

    with patch.object(df_class, "checkpoint", checkpoint_and_count):
        yield counts


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return sorted((tuple(row.values()) for row in records(df)), key=_sort_key)


def assert_same_rows(actual: Iterable, expected: Iterable) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"{str(actual_row)[:1500]}\n!=\n{str(expected_row)[:1500]}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    expected = run_sql(data_dir, query)
    assert df.columns == expected.column_names
    assert_same_rows(records(df), expected.to_pylist())


def _sort_key(value):
    if value is None:
        return (0,)
    if isinstance(value, dict):
        return _sort_key(list(value.values()))
    if isinstance(value, list | tuple):
        return (1, [_sort_key(item) for item in value])
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, float(f"{value:.7g}"))
    return (1, value)


def _is_close(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(ours) and math.isnan(theirs)
        )
    if isinstance(ours, dict) and isinstance(theirs, dict):
        return list(ours) == list(theirs) and _is_close(
            list(ours.values()), list(theirs.values())
        )
    if isinstance(ours, list | tuple) and isinstance(theirs, list | tuple):
        return len(ours) == len(theirs) and all(map(_is_close, ours, theirs))
    return type(ours) is type(theirs) and ours == theirs
