"""Data quality checks on a table's schema, row count and key uniqueness."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, isnotnull, lit, size


class DataQualityError(ValueError):
    """Raised when a table violates a constraint that a downstream step relies on."""


def profile(df: DataFrame) -> DataFrame:
    """Return a single row with ``n_rows``, ``n_columns`` and ``column_names``."""
    columns = lit(df.columns)
    return df.agg(
        count("*").alias("n_rows"),
        size(columns).alias("n_columns"),
        columns.alias("column_names"),
    )


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``n_rows`` for each table."""
    counts = [
        df.agg(lit(name).alias("table_name"), count("*").alias("n_rows"))
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the duplicated values of ``key``, including null, with their count ``c``."""
    return df.groupBy(key).agg(count("*").alias("c")).filter("c > 1")


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise ``DataQualityError`` if a required column is missing. Does not trigger a Spark job."""
    if missing := [name for name in columns if name not in df.columns]:
        raise DataQualityError(f"{table_name} lacks the column(s) {', '.join(missing)}")


def require_unique(df: DataFrame, key: str, table_name: str) -> None:
    """Raise ``DataQualityError`` if a non-null key is duplicated. Multiple nulls are allowed, as in a unique index."""
    if duplicate := duplicate_keys(df.filter(isnotnull(key)), key).first():
        raise DataQualityError(
            f"{table_name}.{key} is not unique: {duplicate[key]!r} occurs {duplicate.c} times"
        )
