"""Group-by aggregation with exact quantiles and modes.

Both need all of a group's values. Regular groups collect them in memory. Hot-key groups are reduced to a
count per distinct value, and their quantiles are computed from a distributed cumulative sum.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    desc,
    expr,
    floor,
    isnotnull,
    sort_array,
    struct,
    when,
)

from specloom.functions.aggregates import max_by_weight
from specloom.functions.numbers import finite_or_null
from specloom.operators.frames import unpivot_measures
from specloom.operators.ordering import sum_before, with_running_aggregates
from specloom.operators.skew import HotKeys, skew_join
from specloom.schema import quote_identifier
from specloom.workspace import materialize


@dataclass(frozen=True)
class Quantile:
    """The exact, linearly interpolated quantile of a column's finite values. Defaults to the median."""

    column: str
    q: float = 0.5


@dataclass(frozen=True)
class Mode:
    """A column's most frequent non-null value; ties go to the smallest."""

    column: str


Aggregates = Mapping[str, Column | Quantile | Mode]


def rollup_by_key(df: DataFrame, keys: Sequence[str], spec: Aggregates) -> DataFrame:
    """Aggregate to one row per key, including null keys, with a column for each entry in ``spec``."""
    if all(isinstance(aggregate, Column) for aggregate in spec.values()):
        return _roll_up_in_memory(df, keys, spec)
    hot = HotKeys.of(df, keys)
    regular_df, hot_df = hot.split(df, keys) if hot else (df, None)
    # Collected lists are no smaller than the input rows, so regular groups gain nothing from map-side aggregation.
    result = _roll_up_in_memory(regular_df.repartition(*keys), keys, spec)
    return (
        result.unionByName(_roll_up_from_counts(hot_df, keys, spec)) if hot else result
    )


def _filter_aggregates_by_type(spec: Aggregates, aggregate_type: type) -> dict:
    return {
        name: aggregate
        for name, aggregate in spec.items()
        if isinstance(aggregate, aggregate_type)
    }


def _roll_up_in_memory(
    df: DataFrame, keys: Sequence[str], spec: Aggregates
) -> DataFrame:
    quantiles = _filter_aggregates_by_type(spec, Quantile)
    sorted_cols = {
        quantile.column: f"_sorted_{quantile.column}" for quantile in quantiles.values()
    }
    grouped = df.groupBy(*keys).agg(
        *[
            aggregate.alias(name)
            for name, aggregate in _filter_aggregates_by_type(spec, Column).items()
        ],
        *[
            F.mode(mode.column, deterministic=True).alias(name)
            for name, mode in _filter_aggregates_by_type(spec, Mode).items()
        ],
        *[
            sort_array(collect_list(finite_or_null(column))).alias(name)
            for column, name in sorted_cols.items()
        ],
    )
    quantile_exprs = {}
    for name, quantile in quantiles.items():
        values = quote_identifier(sorted_cols[quantile.column])
        rank = f"({quantile.q}D * (size({values}) - 1))"
        quantile_exprs[name] = _interpolate(
            f"get({values}, int(floor({rank})))",
            f"get({values}, int(ceil({rank})))",
            rank,
        )
    return grouped.withColumns(quantile_exprs).select(*keys, *spec)


def _interpolate(lower: str, upper: str, rank: str) -> Column:
    return expr(f"{lower} * (1 - {rank} % 1) + {upper} * ({rank} % 1)")


def _roll_up_from_counts(
    df: DataFrame, keys: Sequence[str], spec: Aggregates
) -> DataFrame:
    # Wrap the keys in a struct to make the joins below null-safe.
    keyed_df = df.withColumn("_key", struct(*keys))
    native_aggs = [
        aggregate.alias(name)
        for name, aggregate in _filter_aggregates_by_type(spec, Column).items()
    ]
    result = keyed_df.groupBy("_key").agg(count("*"), *native_aggs)

    for name, mode in _filter_aggregates_by_type(spec, Mode).items():
        counts = (
            keyed_df.filter(isnotnull(mode.column)).groupBy("_key", mode.column).count()
        )
        result = result.join(
            counts.groupBy("_key").agg(max_by_weight(mode.column, "count").alias(name)),
            "_key",
            "left",
        )

    if quantiles := _filter_aggregates_by_type(spec, Quantile):
        values = unpivot_measures(
            keyed_df,
            ["_key"],
            dict.fromkeys(quantile.column for quantile in quantiles.values()),
        )
        counts = (
            values.filter(isnotnull("value"))
            .groupBy("_key", "measure", "value")
            .count()
        )
        result = result.join(
            quantiles_from_counts(materialize(counts), ["_key"], quantiles),
            "_key",
            "left",
        )
    return result.select("_key.*", *spec)


def with_cumulative_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``below``, the number of smaller values in the group, and the group's ``total``.

    ``counts`` must hold one ``count`` per key and ``value``, and the keys must be non-null.
    """
    hot = HotKeys.of(counts, keys)
    cumulative = with_running_aggregates(
        counts, keys, ["value"], {"below": sum_before("count")}, hot
    )
    totals = counts.groupBy(*keys).agg(F.sum("count").alias("total"))
    return skew_join(cumulative, totals, keys, spread_by=["value"], hot=hot)


def quantiles_from_counts(
    counts: DataFrame, keys: Sequence[str], quantiles: Mapping[str, Quantile]
) -> DataFrame:
    """Compute exact quantiles per non-null key from a ``count`` per key, ``measure`` and ``value``."""
    bound_aggs = []
    for name, quantile in quantiles.items():
        rank = quantile.q * (col("total") - 1)
        is_measure = col("measure") == quantile.column
        # The value at a given rank is the largest one whose first occurrence is at or before that rank.
        lower, upper = (
            F.max(when(is_measure & (col("below") <= round_fn(rank)), col("value")))
            for round_fn in (floor, ceil)
        )
        bounds = struct(
            lower.alias("below"),
            upper.alias("above"),
            F.max(when(is_measure, rank)).alias("place"),
        )
        bound_aggs.append(bounds.alias(name))
    bounds_df = (
        with_cumulative_counts(counts, [*keys, "measure"])
        .groupBy(*keys)
        .agg(*bound_aggs)
    )
    return bounds_df.withColumns(
        {
            name: _interpolate(
                *[
                    f"{quote_identifier(name)}.{field}"
                    for field in ("below", "above", "place")
                ]
            )
            for name in quantiles
        }
    )


def group_means(
    df: DataFrame, group_by: Sequence[Column | str], measures: Iterable[str]
) -> DataFrame:
    """Return ``n_rows`` and ``avg_<measure>`` for each group, averaging only finite values."""
    means = [avg(finite_or_null(name)).alias(f"avg_{name}") for name in measures]
    return df.groupBy(*group_by).agg(count("*").alias("n_rows"), *means)


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Count the rows per value, sorted by descending ``count`` and then by value with nulls first."""
    return df.groupBy(column).count().orderBy(desc("count"), column)


def keep_top_groups(df: DataFrame, column: str, k: int) -> DataFrame:
    """Keep the rows with one of a column's ``k`` most frequent values. Null counts as a value."""
    top_values = value_counts(df, column).limit(k).select(col(column).alias("_top"))
    return df.join(
        broadcast(top_values), col(column).eqNullSafe(col("_top")), "left_semi"
    )
