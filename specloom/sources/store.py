"""The query store: row-level and repository-level Parquet tables, exposed as SQL views.

Each write creates a new ``version=<n>`` directory, which becomes visible only after both tables are written.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from specloom.functions.text import strip
from specloom.operators.frames import cast_key, coerce_numeric, strip_headers
from specloom.operators.quality import require_columns, require_unique
from specloom.schema import (
    REPO_ID,
    REPO_KEY,
    REPO_LEVEL_SCHEMA,
    ROW_ID,
    ROW_LEVEL_SCHEMA,
)
from specloom.sources.files import commit, list_committed_ids, require_path
from specloom.sources.formats import write_parquet
from specloom.workspace import materialize

ROW_TABLE = "llm_row"
REPO_TABLE = "llm_repo"

_VERSION = "version"


def save_table(
    df: DataFrame, path: str, sort_by: Sequence[str], bloom_filters: Sequence[str] = ()
) -> int:
    """Overwrite a Parquet table with a layout optimized for lookups. Missing layout columns are ignored.

    Range partitioning and sorting produce evenly sized files whose statistics enable data skipping. Partitioning
    by value would not: one provider can hold a third of the rows, and nulls and empty strings would share a partition.
    """
    sort_cols = [col(name) for name in sort_by if name in df.columns]
    options = {f"parquet.bloom.filter.enabled#{name}": "true" for name in bloom_filters}
    options["parquet.bloom.filter.adaptive.enabled"] = "true"
    return write_parquet(
        df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols),
        path,
        options,
    )


def load_table(spark: SparkSession, path: str, view_name: str) -> DataFrame:
    """Read a stored table and register it as a temporary view; fail if it is missing."""
    df = spark.read.parquet(require_path(spark, path))
    df.drop(REPO_KEY).createOrReplaceTempView(view_name)
    return df


def normalize_row_table(rows: DataFrame) -> DataFrame:
    """Trim the row-level table's column names, require both key columns and cast measures to numeric types."""
    rows = strip_headers(rows)
    require_columns(rows, [ROW_ID, REPO_ID], ROW_TABLE)
    return coerce_numeric(cast_key(rows, ROW_ID), ROW_LEVEL_SCHEMA)


def normalize_repo_table(repos: DataFrame) -> DataFrame:
    """Trim the repository-level table's column names, require its key column and cast measures to numeric types."""
    repos = strip_headers(repos)
    require_columns(repos, [REPO_ID], REPO_TABLE)
    return coerce_numeric(repos, REPO_LEVEL_SCHEMA)


def replace_store(rows: DataFrame, repos: DataFrame, store_dir: str) -> None:
    """Validate both tables, then commit them as a new version. If interrupted, the previous version stays current."""
    rows = normalize_row_table(rows)
    repos = materialize(normalize_repo_table(repos))
    require_unique(rows, ROW_ID, ROW_TABLE)
    require_unique(repos, REPO_ID, REPO_TABLE)

    path = f"{store_dir}/{_VERSION}={max(list_committed_ids(rows.sparkSession, store_dir, _VERSION), default=-1) + 1}"
    keyed_rows = rows.withColumn(REPO_KEY, strip(REPO_ID))
    save_table(
        keyed_rows,
        f"{path}/{ROW_TABLE}",
        ["provider", "context_window", REPO_ID, ROW_ID],
        [REPO_ID, REPO_KEY],
    )
    save_table(
        repos,
        f"{path}/{REPO_TABLE}",
        ["provider", "context_window", REPO_ID],
        [REPO_ID],
    )
    commit(rows.sparkSession, path)


def open_store(spark: SparkSession, store_dir: str) -> tuple[DataFrame, DataFrame]:
    """Register the latest ``llm_row`` and ``llm_repo`` as views and return them; fail if no version is committed.

    The returned rows also include the trimmed repository id as ``repo_key``, which enables data skipping in lookups.
    """
    if not (versions := list_committed_ids(spark, store_dir, _VERSION)):
        raise FileNotFoundError(f"Missing or unfinished store: {store_dir}")
    path = f"{store_dir}/{_VERSION}={versions[-1]}"
    rows = load_table(spark, f"{path}/{ROW_TABLE}", ROW_TABLE)
    return rows, load_table(spark, f"{path}/{REPO_TABLE}", REPO_TABLE)
