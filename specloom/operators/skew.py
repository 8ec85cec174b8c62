"""Hot key detection and salted joins for skewed data.

Operators measure the key distribution first. Regular groups use Spark's standard join, window or aggregate,
and only groups above ``spark.specloom.maxGroupRows`` incur the overhead of being split across tasks.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    getbit,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType

from specloom.operators.frames import create_small_dataframe
from specloom.session import get_shuffle_partitions
from specloom.workspace import materialize

MAX_GROUP_ROWS_SETTING = "spark.specloom.maxGroupRows"
MAX_BROADCAST_BYTES_SETTING = "spark.specloom.maxBroadcastBytes"

# Maximum number of hot keys to broadcast, hottest first. The rest are joined from a materialized table.
MAX_BROADCAST_KEYS = 20_000

# Expected number of sampled rows for a key at the row limit, enough to estimate its size within a few percent.
SAMPLED_ROWS_AT_LIMIT = 500

# A hot key's salt buckets are hashed to tasks, so keep them small enough to balance the load when several collide.
SLICES_PER_TASK = 32

# Size of one bitmap row (a 64-bit word and its index), as measured by ``total_bytes``.
BITMAP_ROW_BYTES = 32


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task should process."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, "250000"))


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold for a table's measured size, in bytes."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES_SETTING, str(64 * 2**20)))


def total_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression for the uncompressed size of ``df``. Nested columns are not supported."""
    if not all(isinstance(field.dataType, AtomicType) for field in df.schema):
        raise TypeError(f"Cannot measure nested columns: {df.schema.simpleString()}")
    varlen_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, StringType | BinaryType)
    ]
    row_bytes = sum(
        (zeroifnull(octet_length(name)) for name in varlen_cols),
        lit(16 * len(df.columns)),
    )
    return zeroifnull(F.sum(row_bytes))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if it fits the threshold. Nested columns are not supported."""
    materialized = materialize(df)
    n_bytes = materialized.agg(total_bytes(materialized)).first()[0]
    return (
        broadcast(materialized)
        if n_bytes <= max_broadcast_bytes(df.sparkSession)
        else materialized
    )


def prefilter_by_join_key(facts: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Filter ``facts`` to the rows whose ``key`` may occur in ``lookup``, without shuffling ``facts``.

    Uses a single-hash Bloom filter sized to fit the broadcast threshold. False positives increase as the bitmap
    fills, so follow this with an exact join. ``key`` must have the same type on both sides.
    """
    n_words = max(1, max_broadcast_bytes(facts.sparkSession) // BITMAP_ROW_BYTES)
    word = pmod(shiftright(xxhash64(key), 6), lit(n_words))
    bit = pmod(xxhash64(key), lit(64)).cast("int")
    bitmask = bit_or(call_function("shiftleft", lit(1).cast("bigint"), bit))
    bitmap = materialize(
        lookup.groupBy(word.alias("_word")).agg(bitmask.alias("_bits"))
    )
    return facts.join(
        broadcast(bitmap),
        (word == col("_word")) & (getbit("_bits", bit) == 1),
        "left_semi",
    )


@dataclass(frozen=True)
class HotKeys:
    """Keys with too many rows for one task, stored as the key's ``_hash`` and its salt bucket count, ``_slices``.

    ``hottest`` is broadcast. ``every`` holds all hot keys and is set only when ``hottest`` reaches its size limit.
    A hash collision only causes a regular key to be treated as hot, which does not change the result.
    """

    hottest: DataFrame | None = None
    every: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        n_rows: int | None = None,
        expand: Callable[[DataFrame], DataFrame] = lambda sample: sample,
    ) -> "HotKeys":
        """Detect hot keys by sampling ``df``. Pass a row count upper bound as ``n_rows`` to skip scanning small tables.

        If the keys come from exploding each row, pass that transform as ``expand`` to apply it only to the sample.
        """
        limit = max_group_rows(df.sparkSession)
        if n_rows is not None and n_rows <= limit:
            return cls()
        fraction = min(1.0, SAMPLED_ROWS_AT_LIMIT / limit)
        sampled = expand(df.sample(fraction, seed=0)).groupBy(
            xxhash64(*keys).alias("_hash")
        )
        return cls._from_loads(
            sampled.agg(expr(f"count(*) / {fraction * limit}D AS load"))
        )

    @classmethod
    def from_counts(
        cls, counts: DataFrame, keys: Sequence[str], limit: int
    ) -> "HotKeys":
        """Return the keys whose precomputed ``count`` exceeds ``limit``."""
        over_limit = counts.filter(col("count") > limit)
        if over_limit.isEmpty():
            return cls()
        by_hash = over_limit.groupBy(xxhash64(*keys).alias("_hash"))
        return cls._from_loads(by_hash.agg((F.sum("count") / limit).alias("load")))

    @classmethod
    def _from_loads(cls, loads: DataFrame) -> "HotKeys":
        spark = loads.sparkSession
        n_tasks = least("load", lit(get_shuffle_partitions(spark)))
        salt_counts = loads.filter("load > 1").select(
            "_hash", ceil(SLICES_PER_TASK * n_tasks).alias("_slices")
        )
        hottest = (
            salt_counts.orderBy(desc("_slices")).limit(MAX_BROADCAST_KEYS).collect()
        )
        if not hottest:
            return cls()
        broadcast_keys = broadcast(
            create_small_dataframe(spark, hottest, "_hash bigint, _slices bigint")
        )
        return cls(
            broadcast_keys,
            materialize(salt_counts) if len(hottest) == MAX_BROADCAST_KEYS else None,
        )

    def __bool__(self) -> bool:
        return self.hottest is not None

    def with_slices(self, df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
        """Add ``_slices``, the salt bucket count for each row's key, or null if the key is not hot."""
        tagged = df.withColumn("_hash", xxhash64(*keys)).join(
            self.hottest, "_hash", "left"
        )
        if self.every is not None:
            # The hottest keys bypass this join, so each remaining key has only a small fraction of the rows.
            remaining = (
                tagged.filter("_slices IS NULL")
                .drop("_slices")
                .join(self.every, "_hash", "left")
            )
            tagged = tagged.filter("_slices IS NOT NULL").unionByName(remaining)
        return tagged.drop("_hash")

    def split(self, df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with regular keys and rows with hot keys, in that order."""
        tagged = self.with_slices(df, keys)
        return tagged.filter("_slices IS NULL").drop("_slices"), tagged.filter(
            "_slices IS NOT NULL"
        ).drop("_slices")


def skew_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``facts`` to a ``lookup`` table with few rows per key. Supports inner, left, semi and anti joins.

    Fact rows with a hot key are salted by the ``spread_by`` columns, which must vary within a key, and the
    matching lookup rows are replicated once per salt. Detecting hot keys takes an extra scan of the keys of
    ``facts``, so materialize it if it is expensive to compute, or pass ``hot``. Broadcast joins skip that scan.
    """
    unsalted_join = facts.join(lookup, list(keys), how)
    if hot is None and not _is_broadcast_join(unsalted_join):
        hot = HotKeys.of(facts, keys)
    if not hot:
        return unsalted_join

    n_salts = coalesce("_slices", lit(1))
    salted = hot.with_slices(facts, keys).withColumn(
        "_salt", pmod(xxhash64(*spread_by), n_salts)
    )
    # Cast to the fact key types, because equal values of different types (e.g. int and bigint) hash differently.
    cast_keys = [
        col(key).try_cast(facts.schema.toNullable()[key].dataType) for key in keys
    ]
    replicated = hot.with_slices(lookup, cast_keys).withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return (
        salted.drop("_slices")
        .join(replicated.drop("_slices"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def _is_broadcast_join(joined: DataFrame) -> bool:
    """Return whether the outermost join is planned as a broadcast hash join, which is unaffected by key skew."""
    plan_node = joined._jdf.queryExecution().sparkPlan()
    while plan_node.children().size() == 1:
        plan_node = plan_node.child()
    return plan_node.nodeName() == "BroadcastHashJoin"
