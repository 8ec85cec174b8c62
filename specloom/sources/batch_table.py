"""A Parquet table written in numbered batches, supporting fault-tolerant appends and upserts."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, row_number

from specloom.operators.frames import create_small_dataframe
from specloom.schema import to_ddl
from specloom.session import setting
from specloom.sources.files import commit, list_committed_ids

BATCH = "batch"
_SNAPSHOT = "snapshot"

COMPACT_EVERY = 50


@dataclass(frozen=True)
class BatchTable:
    """A single-writer table stored as ``batch=<n>`` partitions under ``path``.

    A batch is visible only once its commit marker exists, so an interrupted write is safe to retry.
    With a ``key``, a row supersedes rows with the same key in earlier batches. An upsert therefore
    writes only the changed rows, regardless of table size. Batches are periodically compacted
    into a ``snapshot=<n>`` to limit the number of directories scanned per read.
    """

    spark: SparkSession
    path: str
    columns: Mapping[str, str]
    key: Sequence[str] = ()

    def last_batch(self) -> int:
        """Return the latest committed batch id, or -1 if there is none."""
        return max([*self._committed(BATCH), *self._committed(_SNAPSHOT)], default=-1)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write the rows as the given batch, overwriting any earlier attempt."""
        # Compact only earlier batches, because this one may still be retried.
        if batch_id and batch_id % COMPACT_EVERY == 0:
            self.compact(until=batch_id - 1)
        self._commit(df.select(*self.columns), f"{self.path}/{BATCH}={batch_id}")

    def append(self, df: DataFrame) -> int:
        """Write the rows as a new batch and return its id."""
        batch_id = self.last_batch() + 1
        self.write(df, batch_id)
        return batch_id

    def read(self, until: int | None = None, where: Column | None = None) -> DataFrame:
        """Read the current table, or its state as of batch ``until``. A missing table reads as empty.

        ``where`` is pushed down to the scan, before deduplication. If it matches a keyed row, it must also
        match every later version of that row.
        """
        return self.read_with_batch(until, where).drop(BATCH)

    def read_with_batch(
        self, until: int | None = None, where: Column | None = None
    ) -> DataFrame:
        """Like ``read``, but include each row's source batch id in a ``batch`` column."""
        schema = to_ddl({**self.columns, BATCH: "bigint"})
        snapshot_ids = self._committed(_SNAPSHOT, until)[-1 if self.key else 0 :]
        batch_ids = [
            n
            for n in self._committed(BATCH, until)
            if not snapshot_ids or n > snapshot_ids[-1]
        ]
        dfs = []
        if snapshot_ids:
            dfs.append(
                self.spark.read.schema(schema).parquet(
                    *[f"{self.path}/{_SNAPSHOT}={n}" for n in snapshot_ids]
                )
            )
        if batch_ids:
            reader = self.spark.read.schema(schema).option("basePath", self.path)
            dfs.append(reader.parquet(*[f"{self.path}/{BATCH}={n}" for n in batch_ids]))
        if not dfs:
            return create_small_dataframe(self.spark, [], schema)

        df = reduce(DataFrame.unionByName, dfs)
        df = df if where is None else df.filter(where)
        if not self.key or len(snapshot_ids) + len(batch_ids) == 1:
            return df
        # Keys are unique within a batch, so no tiebreaker is needed.
        recency_rank = row_number().over(
            Window.partitionBy(*self.key).orderBy(desc(BATCH))
        )
        return df.withColumn("_age", recency_rank).filter("_age = 1").drop("_age")

    def compact(self, until: int | None = None) -> None:
        """Compact batches into a snapshot. Readers then skip the batch directories, which can be removed.

        A keyed snapshot contains the whole table, excluding superseded rows. An unkeyed table is append-only, so
        each snapshot contains only the batches since the previous one, and each row is rewritten at most once.
        """
        last_batch_id, last_snapshot_id = (
            max(self._committed(kind, until), default=-1) for kind in (BATCH, _SNAPSHOT)
        )
        if last_batch_id > last_snapshot_id:
            df = self.read_with_batch(
                last_batch_id, where=None if self.key else col(BATCH) > last_snapshot_id
            )
            self._commit(df, f"{self.path}/{_SNAPSHOT}={last_batch_id}")

    def _commit(self, df: DataFrame, partition_dir: str) -> None:
        # Spark's default timestamp encoding (INT96) has no statistics, which prevents data skipping by time.
        with setting(
            df.sparkSession, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"
        ):
            df.write.mode("overwrite").parquet(partition_dir)
        commit(self.spark, partition_dir)

    def _committed(self, kind: str, until: int | None = None) -> list[int]:
        return [
            n
            for n in list_committed_ids(self.spark, self.path, kind)
            if until is None or n <= until
        ]
