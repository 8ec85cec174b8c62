"""Helpers for writing streams to tables with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from specloom.session import setting
from specloom.sources.batch_table import BatchTable

INTERVAL_SETTING = "spark.specloom.streamInterval"

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def run_stream(
    stream: DataFrame, stream_dir: str, process_batch: Callable[[DataFrame, int], None]
) -> None:
    """Process all available input and stop, or run until terminated if a trigger interval is configured.

    The checkpoint is stored under ``stream_dir``. On restart, Spark replays the unfinished micro-batch with the
    same id, so a ``BatchTable`` overwrites the earlier attempt.
    """
    interval = stream.sparkSession.conf.get(INTERVAL_SETTING, None)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{stream_dir}/progress"
    )
    writer.foreachBatch(process_batch).trigger(**trigger).start().awaitTermination()


def upsert_stream(
    updates: DataFrame, key_cols: list[str], stream_dir: str
) -> DataFrame:
    """Upsert a streaming aggregate into a table with one row per key, and return that table."""
    table = BatchTable(
        updates.sparkSession, f"{stream_dir}/table", dict(updates.dtypes), key_cols
    )
    # Without watermark eviction, state would outgrow the heap. Use RocksDB unless a state store is already configured.
    spark = updates.sparkSession
    with setting(
        spark,
        STATE_STORE_SETTING,
        spark.conf.get(STATE_STORE_SETTING, None) or ROCKSDB_STATE_STORE,
    ):
        run_stream(updates, stream_dir, table.write)
    return table.read()
