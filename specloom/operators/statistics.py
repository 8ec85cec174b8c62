"""Z-scores, histograms, ranks and correlations."""

from collections.abc import Sequence
from itertools import accumulate
from math import exp, factorial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    broadcast,
    call_function,
    col,
    count,
    count_if,
    covar_pop,
    explode,
    expr,
    floor,
    isnotnull,
    least,
    lit,
    posexplode,
    sequence,
    stddev_pop,
    struct,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import IntegralType

from specloom.functions.aggregates import varies
from specloom.functions.numbers import finite_or_null, hash_fraction
from specloom.operators.frames import (
    complete_cases,
    unpivot_measures_exact,
    non_finite_to_null,
    create_small_dataframe,
)
from specloom.operators.ordering import sum_before, with_running_aggregates
from specloom.operators.skew import skew_join
from specloom.workspace import materialize


def zscore(df: DataFrame, names: Sequence[str], suffix: str = "_z") -> DataFrame:
    """Add population z-scores. Constant columns get 0, and missing values stay null. Scans ``df`` twice."""
    if not names:
        return df
    moments = [array(avg(name), when(varies(name), stddev_pop(name))) for name in names]
    scores = {}
    for name, (mean, stddev) in zip(
        names, non_finite_to_null(df.select(*names)).agg(*moments).first(), strict=True
    ):
        value = finite_or_null(name)
        scores[name + suffix] = (
            (value - mean) / stddev if stddev else when(value.isNotNull(), 0.0)
        )
    return df.withColumns(scores)


def histogram(df: DataFrame, value_col: str, by: str, bins: int = 25) -> DataFrame:
    """Compute an equal-width histogram over each group's own range, returning ``by, bin, lo, hi, n``.

    Empty bins are included, and the maximum falls in the last bin. A constant group's range is its value +/- 0.5.
    """
    counts = materialize(
        complete_cases(df, [value_col])
        .groupBy(struct(by).alias("_group"), value_col)
        .count()
    )
    ranges = counts.groupBy("_group").agg(
        F.min(value_col).alias("_min"), F.max(value_col).alias("_max")
    )
    counts_with_range = skew_join(counts, ranges, ["_group"], spread_by=[value_col])

    # Bin integers with decimal arithmetic so that rounding errors cannot put a boundary value in the wrong bin.
    is_integer = isinstance(df.schema[value_col].dataType, IntegralType)
    minimum = col("_min").cast("decimal(20)" if is_integer else "double")
    span = col("_max") - minimum
    scaled = (col(value_col) - minimum) * bins
    bin_index = (
        call_function("div", scaled, span) if is_integer else floor(scaled / span)
    )
    bin_index = (
        when(span == 0, bins // 2)
        .otherwise(least(bin_index, lit(bins - 1)))
        .cast("int")
    )
    bin_counts = counts_with_range.groupBy("_group", bin_index.alias("bin")).agg(
        F.sum("count").alias("n")
    )

    start = when(span == 0, minimum - 0.5).otherwise(minimum.cast("double"))
    width = when(span == 0, 1.0).otherwise(span.cast("double"))
    all_bins = ranges.withColumn("bin", explode(sequence(lit(0), lit(bins - 1))))
    return all_bins.join(bin_counts, ["_group", "bin"], "left").select(
        "_group.*",
        "bin",
        (start + width * col("bin") / bins).alias("lo"),
        (start + width * (col("bin") + 1) / bins).alias("hi"),
        zeroifnull("n").alias("n"),
    )


def corr_matrix(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute Pearson correlations over complete rows, returning ``col_a, col_b, corr, n``.

    The result has one row per ordered pair of columns, or is empty if no input row is complete.
    """
    covariances = [array(*[covar_pop(*sorted((a, b))) for b in names]) for a in names]
    stddevs = [when(varies(name), stddev_pop(name)) for name in names]
    moments = complete_cases(df, names).agg(
        count("*").alias("n"),
        lit(list(names)).alias("names"),
        array(*stddevs).alias("deviations"),
        array(*covariances).alias("covariances"),
    )
    matrix_rows = moments.filter("n > 0").select(
        "*", posexplode("covariances").alias("a", "line")
    )
    cells = matrix_rows.select("*", posexplode("line").alias("b", "covariance"))
    cells = cells.selectExpr(
        "*", "try_divide(covariance, deviations[a] * deviations[b]) AS ratio"
    )
    return cells.selectExpr(
        "names[a] AS col_a",
        "names[b] AS col_b",
        "if(a = b OR abs(ratio) > 1, sign(ratio), ratio) AS corr",
        "n",
    )


def mean_ranks(df: DataFrame, key: str, names: Sequence[str]) -> DataFrame:
    """Replace each value with its rank in its column, using the average rank for ties. Scans ``df`` three times."""
    values = df.unpivot(key, list(names), "measure", "value")
    counts = materialize(values.groupBy("measure", "value").count())
    cumulative = with_running_aggregates(
        counts, ["measure"], ["value"], {"below": sum_before("count")}
    )
    ranks = cumulative.selectExpr("measure", "value", "below + (count + 1) / 2 AS rank")
    ranked = skew_join(values, ranks, ["measure", "value"], spread_by=[key])
    return ranked.groupBy(key).agg(
        *[
            F.max(when(col("measure") == name, col("rank"))).alias(name)
            for name in names
        ]
    )


def compare_samples(
    df: DataFrame, flag_col: str, measures: Sequence[str], names: tuple[str, str]
) -> DataFrame:
    """Compare each measure between the rows where ``flag_col`` is true and those where it is false.

    Returns ``n_<name>`` and ``mean_<name>`` for each sample, and the exact Kolmogorov-Smirnov statistic as
    ``ks_distance``. Rows are aggregated to counts per value, and the running totals are distributed across tasks.
    """
    unpivoted = unpivot_measures_exact(df, [flag_col], measures).filter(
        isnotnull("value")
    )
    filters = dict(zip(names, (col(flag_col), ~col(flag_col)), strict=True))
    counts = unpivoted.groupBy("measure", "value", "tiebreak").agg(
        *[count_if(filters[n]).alias(n) for n in names]
    )
    counts = materialize(counts)
    totals = counts.groupBy("measure").agg(
        *[F.sum(name).alias(f"n_{name}") for name in names],
        *[
            try_divide(F.sum(col(name) * col("value")), F.sum(name)).alias(
                f"mean_{name}"
            )
            for name in names
        ],
    )
    cumulative = with_running_aggregates(
        counts,
        ["measure"],
        ["value", "tiebreak"],
        {f"{n}_below": sum_before(n) for n in names},
    )
    ecdf_a, ecdf_b = (
        expr(f"try_divide({name}_below + {name}, n_{name})") for name in names
    )
    # The totals have one row per measure, so they are safe to broadcast.
    by_measure = cumulative.join(broadcast(totals), "measure").groupBy(*totals.columns)
    distances = by_measure.agg(F.max(F.abs(ecdf_a - ecdf_b)).alias("ks_distance"))
    all_measures = create_small_dataframe(
        df.sparkSession, [(name,) for name in measures], "measure string"
    )
    return all_measures.join(distances, "measure", "left").fillna(
        0, [f"n_{name}" for name in names]
    )


def bootstrap_resamples(df: DataFrame, key: str, n_resamples: int) -> DataFrame:
    """Generate ``n_resamples`` deterministic Poisson bootstrap resamples, numbered by ``resample``.

    Each row is replicated a Poisson(1) number of times per resample, independently of other rows. Aggregate the
    result by ``resample`` immediately, so that the replicated rows are combined map-side and never shuffled.
    """
    # Beyond 18 copies, the tail probability is below double precision.
    poisson_cdf = list(
        accumulate(exp(-1) / factorial(n_copies) for n_copies in range(18))
    )
    when_clauses = " ".join(
        f"WHEN _draw <= {prob!r}D THEN {n_copies}"
        for n_copies, prob in enumerate(poisson_cdf)
    )
    draws = df.withColumn("resample", explode(sequence(lit(1), lit(n_resamples))))
    draws = draws.withColumn("_draw", hash_fraction(key, "resample"))
    copies = array_repeat(
        lit(0), expr(f"CASE {when_clauses} ELSE {len(poisson_cdf)} END")
    )
    return draws.withColumn("_copy", explode(copies)).drop("_draw", "_copy")
