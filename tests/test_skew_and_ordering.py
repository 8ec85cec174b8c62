"""Tests that joins, running aggregates and quantiles return the same rows with and without skew handling."""

import math
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    spark_partition_id,
)

from specloom.functions.aggregates import first_non_null
from specloom.operators import skew
from specloom.operators.frames import create_small_dataframe
from specloom.operators.grouping import Mode, Quantile, keep_top_groups, rollup_by_key
from specloom.operators.ordering import (
    add_row_id,
    max_before,
    min_before,
    paginate,
    sum_before,
    top_n_per_key,
    with_running_aggregates,
)
from specloom.operators.skew import HotKeys, skew_join, total_bytes
from tests.support import assert_same_rows, records, settings, collect_sorted_tuples


def make_skewed_rows() -> list[tuple]:
    rng = Random(1)
    keys = ["hot"] * 120 + [None] * 40 + [f"key{index % 30}" for index in range(70)]
    rng.shuffle(keys)
    return [
        (key, position, rng.choice([None, *range(-3, 30)]))
        for position, key in enumerate(keys)
    ]


def group_by_key(rows) -> dict:
    groups = defaultdict(list)
    for key, *values in rows:
        groups[key].append(values)
    return groups


@pytest.fixture
def skewed(spark):
    return create_small_dataframe(
        spark, make_skewed_rows(), "key string, place int, value bigint"
    ).repartition(3)


def test_only_keys_above_threshold_are_hot(skewed, as_if_large):
    regular_df, hot_df = HotKeys.of(skewed, ["key"]).split(skewed, ["key"])
    assert {row["key"] for row in records(hot_df)} == {"hot", None}
    assert regular_df.count() == 70


def test_hot_keys_beyond_broadcast_limit_are_split_and_salted(
    spark, skewed, as_if_large, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 1)
    regular_df, hot_df = HotKeys.of(skewed, ["key"]).split(skewed, ["key"])
    assert (regular_df.count(), hot_df.count()) == (70, 160)

    fact_df = spark.range(5000).selectExpr("id", "id % 25 AS key")
    joined_df = skew_join(
        fact_df,
        spark.range(25).selectExpr("id AS key", "-id AS label"),
        ["key"],
        ["id"],
    )
    grouped = joined_df.withColumn("task", spark_partition_id()).groupBy("key", "label")
    assert collect_sorted_tuples(grouped.agg(count("*"), count_distinct("task"))) == [
        (key, -key, 200, 4) for key in range(25)
    ]


def test_broadcast_join_skips_hot_key_detection(spark, skewed, monkeypatch):
    monkeypatch.delattr(HotKeys, "of")
    assert (
        skew_join(
            skewed,
            create_small_dataframe(spark, [("hot",)], "key string"),
            ["key"],
            ["place"],
            "left_semi",
        ).count()
        == 120
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, as_if_large, how):
    lookup_df = create_small_dataframe(
        spark,
        [("hot", 1), ("hot", 2), ("key1", 3), (None, 4), ("unused", 5)],
        "key string, label int",
    )
    assert collect_sorted_tuples(
        skew_join(skewed, lookup_df, ["key"], ["place"], how)
    ) == collect_sorted_tuples(skewed.join(lookup_df, "key", how))


def test_salted_join_matches_int_and_bigint_keys(spark, as_if_large):
    fact_df = spark.range(100).selectExpr("id", "int(id % 2) AS key")
    assert (
        skew_join(fact_df, spark.range(2).toDF("key"), ["key"], ["id"], "inner").count()
        == 100
    )


def test_skew_join_distributes_hot_key_across_partitions(spark, as_if_large):
    fact_df = spark.range(4000).selectExpr(
        "id", "if(id < 3900, 'hot', string(id)) AS key"
    )
    joined_df = skew_join(
        fact_df,
        create_small_dataframe(spark, [("hot", 1)], "key string, label int"),
        ["key"],
        ["id"],
    )
    partition_sizes = Counter(
        partition_id
        for partition_id, _ in collect_sorted_tuples(
            joined_df.select(spark_partition_id().alias("task"), "label")
        )
    )
    assert max(partition_sizes.values()) < 2000


def test_total_bytes_measures_strings_and_rejects_unsupported_types(spark):
    df = create_small_dataframe(
        spark, [("é" * 500, 1), (None, 2)], "text string, n int"
    )
    assert 1000 < df.agg(total_bytes(df)).first()[0] < 1100
    with pytest.raises(TypeError):
        total_bytes(df.select(array("n")))


def test_running_aggregates(skewed, any_size):
    aggregates = {
        "total": sum_before("value"),
        "high": max_before("value"),
        "low": min_before("value"),
    }
    expected = []
    for key, rows in group_by_key(make_skewed_rows()).items():
        preceding = []
        for position, value in reversed(rows):
            expected.append(
                (
                    key,
                    position,
                    value,
                    sum(preceding),
                    max(preceding, default=None),
                    min(preceding, default=None),
                )
            )
            preceding += [] if value is None else [value]
    assert_same_rows(
        collect_sorted_tuples(
            with_running_aggregates(skewed, ["key"], [desc("place")], aggregates)
        ),
        expected,
    )


def test_row_ids_are_consecutive_in_sort_order(skewed, any_size):
    numbered_df = add_row_id(skewed, "id", [desc("place")], start=2**40)
    assert collect_sorted_tuples(numbered_df.select("id", "place")) == [
        (2**40 + n, 229 - n) for n in range(230)
    ]


@pytest.mark.parametrize("n", [2, 1500])
def test_top_n_per_key(skewed, any_size, n):
    groups = group_by_key(make_skewed_rows())
    expected = [
        (key, *row, rank)
        for key, rows in groups.items()
        for rank, row in enumerate(rows[:n], start=1)
    ]
    assert_same_rows(
        collect_sorted_tuples(top_n_per_key(skewed, ["key"], ["place"], n)), expected
    )


def test_paginate_returns_each_row_once_in_order(skewed, any_size):
    expected = [
        (key, offset // 7, [position for position, _ in rows[offset : offset + 7]])
        for key, rows in group_by_key(make_skewed_rows()).items()
        for offset in range(0, len(rows), 7)
    ]
    assert_same_rows(
        collect_sorted_tuples(paginate(skewed, ["key"], ["place"], col("place"), 7)),
        expected,
    )


def test_exact_quantiles_and_modes(skewed, any_size):
    probabilities = {"least": 0.0, "median": 0.5, "high": 0.95, "most": 1.0}
    aggregates = {
        "n": count("*"),
        "usual": Mode("value"),
        **{name: Quantile("value", q) for name, q in probabilities.items()},
    }
    expected = []
    for key, rows in group_by_key(make_skewed_rows()).items():
        values = [value for _, value in rows if value is not None]
        quantiles = (
            np.quantile(values, list(probabilities.values())).tolist()
            if values
            else [None] * len(probabilities)
        )
        expected.append(
            (
                key,
                len(rows),
                max(sorted(values), key=values.count, default=None),
                *quantiles,
            )
        )
    assert_same_rows(
        collect_sorted_tuples(rollup_by_key(skewed, ["key"], aggregates)), expected
    )


def test_aggregates_ignore_null_and_non_finite_values(spark, any_size):
    rows = [
        ("a", 1, None, 1.0),
        ("a", 2, "y", 2.0),
        ("a", 3, "x", math.nan),
        ("a", 4, None, math.inf),
    ]
    rows += [("void", position, None, None) for position in range(5)]
    df = create_small_dataframe(
        spark, rows, "key string, place int, label string, value double"
    )
    aggregates = {
        "usual": Mode("label"),
        "first": first_non_null("label", "place"),
        "median": Quantile("value"),
    }
    assert collect_sorted_tuples(rollup_by_key(df, ["key"], aggregates)) == [
        ("a", "x", "y", 1.5),
        ("void", None, None, None),
    ]


def test_top_groups_break_ties_by_name_with_null_first(spark):
    df = create_small_dataframe(
        spark, [("z",), ("z",), ("b",), ("a",), (None,)], "name string"
    )
    assert collect_sorted_tuples(keep_top_groups(df, "name", 3)) == [
        (None,),
        ("a",),
        ("z",),
        ("z",),
    ]


@pytest.mark.parametrize("n_bytes, most_kept", [(0, 2001), (2**10, 300), (2**26, 101)])
def test_join_key_prefilter_has_no_false_negatives_at_any_bitmap_size(
    spark, n_bytes, most_kept
):
    keys = [(None,), *[(f"key {n}",) for n in range(2000)]]
    fact_df = create_small_dataframe(spark, keys, "key string")
    lookup_df = create_small_dataframe(spark, keys[::20] * 2, "key string")
    with settings(spark, {skew.MAX_BROADCAST_BYTES_SETTING: str(n_bytes)}):
        filtered_rows = collect_sorted_tuples(
            skew.prefilter_by_join_key(fact_df, lookup_df, "key")
        )
    assert (
        set(keys[::20]) <= set(filtered_rows)
        and len(set(filtered_rows)) == len(filtered_rows) <= most_kept
    )
