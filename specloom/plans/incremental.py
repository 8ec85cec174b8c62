"""Incrementally updated tables. Each update is idempotent and writes only the changes.

An update that writes several tables takes its batch number from the table it writes last. Until that write
completes, readers ignore the batch in the other tables and a retry overwrites it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from specloom.operators.frames import coerce_numeric, drop_blank_keys
from specloom.operators.skew import skew_join
from specloom.plans.metrics import changed_entries, missing_keys, new_entries
from specloom.plans.repos import roll_up
from specloom.plans.sheets import BAD_LINE, classify_lines, clean_models
from specloom.schema import (
    INPUT_TABLE_SCHEMAS,
    MEASURES,
    METRICS_SCHEMA,
    REPO_ID,
    REPO_LEVEL_SCHEMA,
    ROW_ID,
    ROW_LEVEL_SCHEMA,
)
from specloom.sources.batch_table import BATCH, BatchTable

LOAD_LOG = {
    "file_name": "string",
    "n_rows": "bigint",
    "first_row_id": "bigint",
    "last_row_id": "bigint",
}


class MetricsCache:
    """Persistent cache of popularity metrics, keyed by repository id."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = BatchTable(spark, path, METRICS_SCHEMA, key=[REPO_ID])

    def start_from(self, entries: DataFrame) -> None:
        """Initialize the cache with ``entries`` if it does not exist yet."""
        if self.table.last_batch() < 0:
            self.table.append(entries)

    def seed(self, entries: DataFrame) -> None:
        """Insert entries for repositories that are not cached yet."""
        self.table.append(missing_keys(entries, self.table.read()))

    def refresh(self, links: DataFrame, responses: DataFrame) -> DataFrame:
        """Insert linked repositories that are not cached yet. Returns the cache, with inserts flagged by ``is_new``."""
        batch_id = self.table.append(new_entries(self.table.read(), links, responses))
        return (
            self.table.read_with_batch()
            .withColumn("is_new", col(BATCH) == batch_id)
            .drop(BATCH)
        )

    def upsert_latest(self, responses: DataFrame) -> DataFrame:
        """Upsert the latest valid response for each repository. Returns the cache with a ``change`` column."""
        return _with_change_type(
            self.table, self.table.append(changed_entries(self.table.read(), responses))
        )


class StoredRollup:
    """Repository-level rollup, stored with its source rows because exact medians and modes cannot be merged."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.rows = BatchTable(spark, f"{path}/rows", ROW_LEVEL_SCHEMA)
        self.repos = BatchTable(
            spark, f"{path}/repos", REPO_LEVEL_SCHEMA, key=[REPO_ID]
        )

    def start_from(self, rows: DataFrame) -> None:
        """Initialize the rollup from ``rows`` if it does not exist yet."""
        if self.repos.last_batch() < 0:
            self.rows.write(drop_blank_keys(rows, REPO_ID), 0)
            self.repos.write(roll_up(self.rows.read(until=0)), 0)

    def apply(self, rows: DataFrame) -> DataFrame:
        """Append rows with new ids and re-aggregate their repositories. Returns the rollup with a ``change`` column."""
        batch_id = self.repos.last_batch() + 1
        self.rows.write(
            drop_blank_keys(rows, REPO_ID).join(
                self.rows.read(batch_id - 1), ROW_ID, "left_anti"
            ),
            batch_id,
        )
        stored_rows = self.rows.read_with_batch(batch_id)
        affected_repos = (
            stored_rows.filter(col(BATCH) == batch_id).select(REPO_ID).distinct()
        )
        self.repos.write(
            roll_up(
                skew_join(stored_rows, affected_repos, [REPO_ID], [ROW_ID], "left_semi")
            ),
            batch_id,
        )
        return _with_change_type(self.repos, batch_id)


def _with_change_type(table: BatchTable, batch_id: int) -> DataFrame:
    """Read the table as of ``batch_id``, marking each row as inserted, updated or unchanged by that batch."""
    existing_keys = table.read(batch_id - 1).select(
        *table.key, lit(True).alias("existed")
    )
    change_type = (
        when(col(BATCH) < batch_id, "unchanged")
        .when(col("existed"), "updated")
        .otherwise("inserted")
    )
    rows = table.read_with_batch(batch_id).join(existing_keys, list(table.key), "left")
    return rows.select(*table.columns, change_type.alias("change"))


class CleanTable:
    """Persistent table of cleaned model rows, with a load log of ingested sheets and a table of rejected lines."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.rows = BatchTable(spark, f"{path}/rows", INPUT_TABLE_SCHEMAS["model_rows"])
        self.bad_lines = BatchTable(spark, f"{path}/bad_lines", BAD_LINE)
        self.load_log = BatchTable(spark, f"{path}/load_log", LOAD_LOG)

    def start_from(self, rows: DataFrame) -> None:
        """Initialize the table with ``rows`` as batch 0 if it does not exist yet."""
        if self.rows.last_batch() < 0:
            self.rows.append(rows)

    def read(self) -> DataFrame:
        """Read the initial rows and the rows from all committed loads."""
        return self.rows.read(until=self._last_load())

    def append_sheets(self, lines: DataFrame) -> DataFrame:
        """Append records from files that are not loaded yet, assigning new row ids. Returns the load log."""
        batch_id = self._last_load() + 1
        max_id = self.read().agg(F.max(ROW_ID)).first()[0]
        new_lines = skew_join(
            lines, self.load_log.read(), ["file_name"], ["line_no"], "left_anti"
        )
        records, bad_lines = clean_models(
            classify_lines(new_lines), first_id=0 if max_id is None else max_id + 1
        )

        self.bad_lines.write(bad_lines, batch_id)
        new_rows = coerce_numeric(records, MEASURES).withColumn(
            "observed_at", lit(None).cast("timestamp")
        )
        self.rows.write(new_rows, batch_id)
        file_stats = records.groupBy("file_name").agg(
            count("*").alias("n_rows"),
            F.min(ROW_ID).alias("first_row_id"),
            F.max(ROW_ID).alias("last_row_id"),
        )
        new_files = new_lines.select("file_name").distinct()
        self.load_log.write(
            new_files.join(file_stats, "file_name", "left").fillna(0, ["n_rows"]),
            batch_id,
        )
        return self.load_log.read()

    def _last_load(self) -> int:
        return max(self.load_log.last_batch(), 0)
