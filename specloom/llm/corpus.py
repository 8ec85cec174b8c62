"""Shared helpers for the LLM operators: document keys, and persistence and joins of intermediate tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, make_valid_utf8, struct

from specloom.operators.graph import connected_components
from specloom.operators.skew import (
    HotKeys,
    skew_join,
    max_broadcast_bytes,
    max_group_rows,
)
from specloom.session import setting, get_shuffle_partitions
from specloom.workspace import materialize, new_scratch_path

DOC_TYPE = "struct<doc_id: bigint, text_hash: int>"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MIN_ROWS_TO_SPLIT = 1000


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def doc_key() -> Column:
    """Build the document key column ``doc``. It is a struct, so it matches in joins even if the id is null."""
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    return struct(doc_id, F.hash(text_or_empty()).alias("text_hash")).alias("doc")


def to_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``doc`` key and a non-null ``text``, with invalid UTF-8 bytes replaced by U+FFFD."""
    return docs.select(doc_key(), make_valid_utf8(text_or_empty()).alias("text"))


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select the ``doc`` key and nest all input columns in a ``row`` struct to avoid column name collisions."""
    return docs.select(doc_key(), struct("*").alias("row"))


def save(df: DataFrame, label: str) -> DataFrame:
    """Write a large intermediate result to the shared scratch directory as compressed Parquet, and read it back.

    The job's shuffle files are never reused, so shuffle file cleanup is enabled for the write.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    with setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def broadcast_or_salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    lookup_bytes: int,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str,
) -> DataFrame:
    """Use a broadcast join if ``lookup`` fits the broadcast limit, otherwise a shuffle join with hot keys salted."""
    if lookup_bytes <= max_broadcast_bytes(facts.sparkSession):
        return facts.join(broadcast(lookup), list(keys), how)
    return skew_join(facts, lookup, keys, spread_by, how)


def join_with_key_counts(
    facts: DataFrame,
    counts: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str,
) -> DataFrame:
    """Join ``facts`` to a table holding its row ``count`` per key. Both inputs should already be materialized.

    The counts identify hot keys exactly, so every key above the per-task row limit is salted without sampling.
    """
    spark = facts.sparkSession
    limit = min(
        max_group_rows(spark),
        max(facts.count() // get_shuffle_partitions(spark), _MIN_ROWS_TO_SPLIT),
    )
    return skew_join(
        facts, counts, keys, spread_by, how, HotKeys.from_counts(counts, keys, limit)
    )


def with_component_leaders(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``leader`` column holding the minimum ``first`` in each node's connected component.

    ``nodes`` is a materialized table with columns ``node, first``; ``edges`` has columns ``source, target``.
    """
    components = materialize(
        nodes.select("node", "first").join(connected_components(edges), "node")
    )
    leaders = components.groupBy("component").agg(F.min("first").alias("leader"))
    node_leaders = skew_join(
        components, leaders, ["component"], spread_by=["node"]
    ).select("node", "leader")
    return nodes.join(node_leaders, "node", "left").withColumn(
        "leader", coalesce("leader", "first")
    )
