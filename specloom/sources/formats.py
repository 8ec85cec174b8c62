"""Readers and writers that safely round-trip CSV and JSON Lines directories."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit

from specloom.operators.frames import (
    missing_markers_to_null,
    nans_to_null,
    strip_headers,
)
from specloom.schema import to_ddl
from specloom.sources.files import require_path

log = logging.getLogger(__name__)

# RFC 4180 doubles quotes and preserves whitespace, whereas Spark defaults to backslash escapes and trimming.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> int:
    """Overwrite ``path`` with UTF-8 CSV files with headers, writing NaN as an empty field. Return the row count."""
    return _overwrite(nans_to_null(df), path, "csv", _CSV_OPTIONS)


def read_csv(
    spark: SparkSession, path: str, columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Read CSV files with a common header; fail if they are missing. Markers such as ``N/A`` become null.

    If ``columns`` is given, any header or field that does not match that schema fails the read. Otherwise,
    all columns are read as strings, ready for ``coerce_numeric``.
    """
    reader = spark.read.options(**_CSV_OPTIONS, multiLine="true")
    if columns:
        reader = reader.schema(to_ddl(columns)).options(
            enforceSchema="false", mode="FAILFAST"
        )
    df = strip_headers(reader.csv(require_path(spark, path)))
    return missing_markers_to_null(
        df, [name for name, dtype in df.dtypes if dtype == "string"]
    )


def write_json(df: DataFrame, path: str, gzip: bool = False) -> int:
    """Overwrite ``path`` with UTF-8 JSON Lines, including null fields. Return the row count."""
    compression = (
        {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"} if gzip else {}
    )
    return _overwrite(df, path, "json", {"ignoreNullFields": "false", **compression})


def read_json(spark: SparkSession, path: str, columns: Mapping[str, str]) -> DataFrame:
    """Read JSON Lines files with a declared schema; fail if they are missing or malformed."""
    return spark.read.schema(to_ddl(columns)).json(
        require_path(spark, path), mode="FAILFAST"
    )


def write_parquet(
    df: DataFrame, path: str, options: Mapping[str, str] | None = None
) -> int:
    """Overwrite ``path`` with Parquet files. Return the row count."""
    return _overwrite(df, path, "parquet", options or {})


def materialize_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with Parquet files and return a DataFrame that reads them."""
    write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _overwrite(
    df: DataFrame, path: str, file_format: str, options: Mapping[str, str]
) -> int:
    observation = Observation()
    observed_df = df.observe(observation, count(lit(1)).alias("n_rows"))
    observed_df.write.mode("overwrite").format(file_format).options(**options).save(
        path
    )
    n_rows = observation.get["n_rows"]
    log.info("Wrote %d rows to %s", n_rows, path)
    return n_rows
