"""Helpers for building and checking hand-written test tables. All data is synthetic."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame

from tests.support import assert_same_rows, collect_sorted_tuples


def table(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def day(day_of_month: int) -> datetime:
    return datetime(2025, 1, day_of_month, tzinfo=UTC)


def make_hit(
    repo_id: str | None, downloads=None, likes=None, downloads_all_time=None
) -> dict:
    return {
        "id": repo_id,
        "likes": likes,
        "downloads": downloads,
        "downloadsAllTime": downloads_all_time,
    }


def assert_result_rows(result_df: DataFrame, *expected_rows: tuple) -> None:
    assert_same_rows(collect_sorted_tuples(result_df), expected_rows)
