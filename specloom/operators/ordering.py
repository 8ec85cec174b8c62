"""Row numbering, running aggregates and top-n selection without sorting a large group in a single task."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    zeroifnull,
)

from specloom.operators.frames import create_small_dataframe
from specloom.operators.skew import HotKeys
from specloom.session import setting
from specloom.workspace import materialize

Ordering = Sequence[Column | str]

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


class Running(NamedTuple):
    """An aggregate over the preceding rows, with a function that merges two partial results."""

    column: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def sum_before(column: Column | str) -> Running:
    """Define a running sum over the preceding rows. The first row gets 0."""
    return Running(
        column, F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)
    )


def max_before(column: Column | str) -> Running:
    """Define a running maximum over the preceding rows.

    For a struct whose first field is the sort key, this is the latest preceding value.
    """
    return Running(column, F.max, greatest)


def min_before(column: Column | str) -> Running:
    """Define a running minimum over the preceding rows."""
    return Running(column, F.min, least)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Ordering,
    aggregates: Mapping[str, Running],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add running aggregates within each group. ``order_by`` must be unique within a group."""
    hot = HotKeys.of(df, keys) if hot is None else hot
    regular_df, hot_df = hot.split(df, keys) if hot else (df, None)
    window = _preceding_rows_window(keys, order_by)
    result = regular_df.withColumns(
        {
            name: spec.combine(spec.aggregate(spec.column).over(window), lit(None))
            for name, spec in aggregates.items()
        }
    )
    return (
        result.unionByName(
            _running_aggregates_by_range(hot_df, keys, order_by, aggregates)
        )
        if hot
        else result
    )


def _running_aggregates_by_range(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Ordering,
    aggregates: Mapping[str, Running],
) -> DataFrame:
    """Compute running aggregates within each range partition, then merge in the totals of preceding partitions."""
    # Range boundaries are sampled, so materialize to give both consumers below the same partitioning.
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_block", spark_partition_id()
        )
    )
    partitioned = partitioned.withColumn("_group", struct(*keys))
    carry_cols = {name: f"_carry_{name}" for name in aggregates}

    partition_totals = partitioned.groupBy("_group", "_block").agg(
        *[spec.aggregate(spec.column).alias(name) for name, spec in aggregates.items()]
    )
    carry_window = _preceding_rows_window(["_group"], ["_block"])
    carry_totals = partition_totals.select(
        "_group",
        "_block",
        count("*").over(carry_window).alias("_earlier"),
        *[
            spec.aggregate(name).over(carry_window).alias(carry_cols[name])
            for name, spec in aggregates.items()
        ],
    )
    # Only a partition's first group can start in an earlier partition, so at most one row per partition is broadcast.
    joined = partitioned.join(
        broadcast(carry_totals.filter("_earlier > 0")), ["_group", "_block"], "left"
    )

    local_window = _preceding_rows_window(["_group", "_block"], order_by)
    running_exprs = {
        name: spec.combine(
            spec.aggregate(spec.column).over(local_window), col(carry_cols[name])
        )
        for name, spec in aggregates.items()
    }
    return joined.withColumns(running_exprs).drop(
        "_group", "_block", "_earlier", *carry_cols.values()
    )


def _preceding_rows_window(keys: Sequence[str], order_by: Ordering) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def add_group_row_number(
    df: DataFrame,
    output_col: str,
    keys: Sequence[str],
    order_by: Ordering,
    start: int = 0,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add consecutive row numbers within each group."""
    numbered = with_running_aggregates(
        df, keys, order_by, {output_col: sum_before(lit(1))}, hot
    )
    return numbered.withColumn(output_col, col(output_col) + start)


def add_row_id(
    df: DataFrame, output_col: str, order_by: Ordering, start: int = 0
) -> DataFrame:
    """Prepend a column of consecutive bigint row IDs. ``order_by`` must be unique across rows.

    Rows are numbered within each range partition. Only one count per partition is collected to compute the offsets.
    """
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = materialize(
        partitioned.withColumns(
            {"_block": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    offsets = []
    for partition_id, first_id, n_rows in sorted(
        indexed.groupBy("_block").agg(F.min("_serial"), count("*")).collect()
    ):
        offsets.append((partition_id, start - first_id))
        start += n_rows
    joined = indexed.join(
        broadcast(
            create_small_dataframe(
                df.sparkSession, offsets, "_block int, _shift bigint"
            )
        ),
        "_block",
    )
    return joined.select((col("_serial") + col("_shift")).alias(output_col), "*").drop(
        "_block", "_serial", "_shift"
    )


def top_k(df: DataFrame, order_by: Ordering, k: int) -> DataFrame:
    """Return the top ``k`` rows with a leading 1-based ``pos`` column. Each task keeps only its local top ``k``."""
    top_rows = df.orderBy(*order_by).limit(k)
    return top_rows.select(
        row_number().over(Window.orderBy(*order_by)).alias("pos"), "*"
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Ordering, n: int
) -> DataFrame:
    """Return the top ``n`` rows per group with a 1-based ``pos``. ``order_by`` must be unique within a group.

    Each task limits its groups to ``n`` rows before the shuffle. Spark applies this window group limit only up to
    a threshold, so for larger ``n`` the result is materialized eagerly with the threshold temporarily raised.
    """
    ranked = df.withColumn(
        "pos", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    if n < int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        return ranked.filter(col("pos") <= n)
    with setting(df.sparkSession, _GROUP_LIMIT_SETTING, str(n + 1)):
        return materialize(ranked.filter(col("pos") <= n))


def collect_list_ordered(item: Column | str, position: Column | str) -> Column:
    """Collect items into an array ordered by ``position``. Use only on groups of bounded size."""
    item = col(item) if isinstance(item, str) else item
    return sort_array(collect_list(struct(position, item.alias("item"))))["item"]


def paginate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Ordering,
    item: Column,
    page_size: int,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Split each group into ordered pages of ``page_size`` rows. Return the keys, a 0-based ``page`` and ``items``."""
    numbered = add_group_row_number(df, "_position", keys, order_by, hot=hot)
    page = expr(f"_position div {page_size}").alias("page")
    return numbered.groupBy(*keys, page).agg(
        collect_list_ordered(item, "_position").alias("items")
    )
