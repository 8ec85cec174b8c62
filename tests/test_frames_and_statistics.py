"""Edge-case tests for DataFrame projections, data quality checks and statistics."""

import math

import pytest
from pyspark.errors import SparkRuntimeException

from specloom.operators import frames, quality
from specloom.operators.frames import create_small_dataframe
from specloom.operators.statistics import corr_matrix, histogram, mean_ranks, zscore
from tests.support import assert_same_rows, records, collect_sorted_tuples


def test_headers_are_stripped_and_missing_columns_skipped(spark):
    df = frames.strip_headers(
        create_small_dataframe(spark, [(1, 2)], "`\ufeffa ` int, ` b.c` int")
    )
    assert frames.select_existing(df, ["b.c", "absent", "a"]).columns == ["b.c", "a"]


def test_coerce_numeric_accepts_any_type_and_preserves_other_columns(spark):
    df = create_small_dataframe(
        spark,
        [("1e3", 2.0, math.nan, "7"), ("x", 2.5, 1.0, "7")],
        "a string, b double, c double, d string",
    )
    coerced_df = frames.coerce_numeric(
        df, {"a": "double", "b": "bigint", "c": "double", "absent": "double"}
    )
    assert collect_sorted_tuples(coerced_df) == [
        (None, None, 1.0, "7"),
        (1000.0, 2, None, "7"),
    ]


def test_cast_key_rejects_fractional_values(spark):
    assert collect_sorted_tuples(
        frames.cast_key(
            create_small_dataframe(spark, [(3.0,), (None,)], "key double"), "key"
        )
    ) == [(None,), (3,)]
    with pytest.raises(SparkRuntimeException, match="1.5"):
        frames.cast_key(
            create_small_dataframe(spark, [(1.5,)], "key double"), "key"
        ).collect()


def test_duplicate_null_keys_are_reported_but_allowed(spark):
    df = create_small_dataframe(spark, [(None,), (None,), (1,)], "key int")
    assert collect_sorted_tuples(quality.duplicate_keys(df, "key")) == [(None, 2)]
    quality.require_unique(df, "key", "things")
    with pytest.raises(quality.DataQualityError, match="things.key"):
        quality.require_unique(df.union(df), "key", "things")


def test_profile_and_row_counts(spark):
    assert collect_sorted_tuples(quality.profile(spark.range(3))) == [(3, 1, ["id"])]
    assert collect_sorted_tuples(
        quality.row_counts({"none": spark.range(0), "two": spark.range(2)})
    ) == [("none", 0), ("two", 2)]


def test_z_scores_of_varying_constant_and_all_null_columns(spark):
    rows = [
        (1.0, 0.1, None),
        (3.0, 0.1, None),
        (math.nan, 0.1, None),
        (None, None, None),
    ]
    scored_df = zscore(
        create_small_dataframe(spark, rows, "a double, b double, c double").repartition(
            3
        ),
        ["a", "b", "c"],
    )
    expected = [
        (-1.0, 0.0, None),
        (1.0, 0.0, None),
        (None, 0.0, None),
        (None, None, None),
    ]
    assert_same_rows(
        collect_sorted_tuples(scored_df.select("a_z", "b_z", "c_z")), expected
    )


def test_z_scores_use_population_stddev(spark):
    context_windows = [(2_000_000,)] * 9 + [(1_000_000,)] * 2 + [(300_000,)] * 2
    scores = collect_sorted_tuples(
        zscore(
            create_small_dataframe(spark, context_windows, "size bigint"), ["size"]
        ).distinct()
    )
    assert [round(score, 6) for _, score in scores] == [-1.968387, -0.895793, 0.636485]


@pytest.mark.parametrize("kind", ["bigint", "double"])
def test_histogram_bin_edges(spark, kind):
    rows = [("a", 0), ("a", 9), ("a", 10), ("a", 50), (None, 7), (None, 7), ("b", None)]
    bins = records(
        histogram(
            create_small_dataframe(spark, rows, f"name string, size {kind}"),
            "size",
            "name",
            bins=5,
        )
    )
    non_empty_bins = [tuple(row.values()) for row in bins if row["n"]]
    expected = [
        ("a", 0, 0.0, 10.0, 2),
        ("a", 1, 10.0, 20.0, 1),
        ("a", 4, 40.0, 50.0, 1),
        (None, 2, 6.9, 7.1, 2),
    ]
    assert len(bins) == 10
    assert_same_rows(non_empty_bins, expected)


def test_histogram_is_exact_across_full_bigint_range(spark):
    df = create_small_dataframe(
        spark,
        [("a", size) for size in (-(2**63) + 1, -1, 0, 2**63 - 1)],
        "name string, size bigint",
    )
    assert collect_sorted_tuples(
        histogram(df, "size", "name", bins=2).select("bin", "n")
    ) == [(0, 2), (1, 2)]


def test_corr_matrix_uses_listwise_deletion_and_returns_null_for_constant_columns(
    spark,
):
    df = create_small_dataframe(
        spark,
        [(1, 3, 0.1), (2, 2, 0.1), (3, 1, 0.1), (9, 9, None)],
        "a int, b int, c double",
    )
    matrix = {
        (a, b): (corr, n)
        for a, b, corr, n in collect_sorted_tuples(corr_matrix(df, ["a", "b", "c"]))
    }
    assert matrix["a", "b"] == matrix["b", "a"] == (pytest.approx(-1), 3)
    assert matrix["a", "a"] == (1.0, 3)
    assert matrix["a", "c"] == matrix["c", "c"] == (None, 3)


def test_tied_values_share_mean_rank(spark):
    df = create_small_dataframe(
        spark, [("w", 5), ("x", 9), ("y", 9), ("z", 10)], "key string, size int"
    )
    assert collect_sorted_tuples(mean_ranks(df, "key", ["size"])) == [
        ("w", 1.0),
        ("x", 2.5),
        ("y", 2.5),
        ("z", 4.0),
    ]
