"""Regressions not available in Spark MLlib: multi-target OLS, two-way fixed effects and per-group Huber regression."""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    count,
    covar_pop,
    element_at,
    expr,
    isnotnull,
    lit,
    map_from_arrays,
    min_by,
    percentile_approx,
    struct,
)

from specloom.functions.aggregates import varies
from specloom.operators.frames import (
    complete_cases,
    unpivot_measures,
    create_small_dataframe,
)
from specloom.operators.skew import HotKeys, skew_join, max_broadcast_bytes, total_bytes
from specloom.workspace import materialize

# Features are treated as collinear if their correlation matrix has an eigenvalue below this threshold.
COLLINEARITY_TOLERANCE = 1e-12

# Hessian weight of the points beyond the Huber threshold, one value per candidate step in an iteration.
# 1 gives the IRLS step, which always lowers the loss. Values near 0 give the Newton step, for final convergence.
DAMPINGS = (1.0, 0.2, 0.03, 0.003, 1e-4, 1e-8)
MAX_PASSES = 200


def least_squares(
    df: DataFrame, targets: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Fit an OLS regression for each target on its own complete rows, in a single pass.

    Returns ``target, n_rows, intercept, b_<feature>..., r2``. Only the moments of each target are collected
    to the driver. If the solution is not unique, the coefficients and ``r2`` are null.
    """
    points = unpivot_measures(complete_cases(df, features), features, targets).filter(
        isnotnull("value")
    )
    columns = [*features, "value"]
    moments = points.groupBy("measure").agg(
        count("*").alias("n_rows"),
        array(*map(varies, columns)).alias("varies"),
        array(*map(avg, columns)).alias("means"),
        array(
            *[covar_pop(a, b) for a, b in combinations_with_replacement(columns, 2)]
        ).alias("covariances"),
    )
    fits = dict.fromkeys(targets, (0, *[None] * (len(columns) + 1)))
    for row in moments.collect():
        fits[row.measure] = (
            row.n_rows,
            *_solve_moments(row.varies, np.array(row.means), row.covariances),
        )
    slope_fields = ", ".join(f"b_{name} double" for name in features)
    schema = (
        f"target string, n_rows bigint, intercept double, {slope_fields}, r2 double"
    )
    return create_small_dataframe(
        df.sparkSession, [(target, *fit) for target, fit in fits.items()], schema
    )


def _solve_moments(
    is_varying: list[bool], means: np.ndarray, upper_triangle: list[float]
) -> list[float | None]:
    """Compute the intercept, slopes and R squared from moments ordered as the features, then the target."""
    null_fit = [None] * (len(means) + 1)
    if not all(is_varying[:-1]):
        return null_fit
    covariance = np.zeros((len(means), len(means)))
    covariance[np.triu_indices(len(means))] = upper_triangle
    covariance += np.triu(covariance, 1).T
    stddevs = np.sqrt(np.diag(covariance)[:-1])
    correlation = covariance[:-1, :-1] / np.outer(stddevs, stddevs)
    if np.linalg.eigvalsh(correlation)[0] < COLLINEARITY_TOLERANCE:
        return null_fit
    slopes = np.linalg.solve(correlation, covariance[:-1, -1] / stddevs) / stddevs
    r2 = (
        float(slopes @ covariance[:-1, -1] / covariance[-1, -1])
        if is_varying[-1]
        else None
    )
    return [float(means[-1] - slopes @ means[:-1]), *slopes.tolist(), r2]


def two_way_fit(
    df: DataFrame, absorbed_col: str, dummy_col: str, target: str
) -> DataFrame:
    """Fit ``target`` by least squares with fixed effects for ``absorbed_col`` and ``dummy_col``.

    Returns ``n_rows`` and ``fitted`` for each observed pair of levels. ``dummy_col`` must have at most a
    few hundred levels. Demeaning within each level of ``absorbed_col`` eliminates its effects and leaves
    a small linear system that is solved directly.
    """
    cells = materialize(
        df.groupBy(absorbed_col, dummy_col).agg(
            count("*").alias("n_rows"), avg(target).alias("mean")
        )
    )
    levels = sorted(
        row[dummy_col] for row in cells.select(dummy_col).distinct().collect()
    )
    if not levels:
        return cells.withColumnRenamed("mean", "fitted")
    group_window = Window.partitionBy(absorbed_col)
    weight = F.col("n_rows")

    def group_mean(value: Column) -> Column:
        return F.sum(weight * value).over(group_window) / F.sum(weight).over(
            group_window
        )

    columns = [
        *[(F.col(dummy_col) == level).cast("double") for level in levels],
        F.col("mean"),
    ]
    demeaned = cells.select(
        dummy_col,
        array(*[weight * (col - group_mean(col)) for col in columns]).alias("terms"),
    )
    sums = demeaned.groupBy(dummy_col).agg(
        *[F.sum(F.col("terms")[index]) for index in range(len(columns))]
    )
    equations = np.array([row[1:] for row in sorted(sums.collect())])
    # Effects are identified only up to a constant per connected component; all solutions give the same fitted values.
    effects = np.linalg.lstsq(equations[:, :-1], equations[:, -1], rcond=1e-13)[0]

    effect = element_at(
        map_from_arrays(lit(levels), lit(effects.tolist())), F.col(dummy_col)
    )
    return cells.select(
        absorbed_col,
        dummy_col,
        "n_rows",
        (effect + group_mean(F.col("mean") - effect)).alias("fitted"),
    )


def huber_lines(
    df: DataFrame, key: str, x: str, y: str, min_rows: int = 2, delta: float = 1.0
) -> DataFrame:
    """Fit a Huber regression line per group, returning ``key, n_rows, intercept, slope, mean_loss``.

    Groups need at least ``min_rows`` rows and two distinct values of ``x``. All groups are fitted together,
    with one aggregation per iteration, so a group's points are never gathered in a single task. A group
    has converged when its loss stops decreasing.
    """
    points = materialize(
        df.groupBy(key, F.col(x).alias("x"), F.col(y).alias("y")).agg(
            count("*").alias("weight")
        )
    )
    hot_keys = HotKeys.of(points, [key])
    initial_line = struct(
        percentile_approx("y", 0.5, 100).alias("level"), lit(0.0).alias("slope")
    )
    groups = points.groupBy(key).agg(
        F.sum("weight").alias("n_rows"),
        varies("x").alias("varies"),
        avg("x").alias("centre"),
        initial_line.alias("line"),
    )
    candidates = materialize(groups).filter(f"varies AND n_rows >= {min_rows}")
    candidates = candidates.selectExpr(
        key, "centre", "double('inf') AS last_loss", "line.*"
    )

    converged = []
    for _ in range(MAX_PASSES):
        n_bytes = candidates.agg(total_bytes(candidates)).first()[0]
        if converged and n_bytes == 0:
            break
        if n_bytes <= max_broadcast_bytes(df.sparkSession):
            joined = points.join(broadcast(candidates), key)
        else:
            joined = skew_join(points, candidates, [key], ["x", "y"], "inner", hot_keys)
        best = materialize(_best_trials(joined, key, candidates.columns, delta))
        converged.append(best.filter("is_done"))
        candidates = best.filter("NOT is_done").selectExpr(
            key, "centre", "loss AS last_loss", "inline(next_lines)"
        )
    else:
        raise ArithmeticError(f"The robust fit did not converge in {MAX_PASSES} passes")

    fits = reduce(DataFrame.unionByName, converged)
    return fits.selectExpr(
        key,
        "n_rows",
        "level - slope * centre AS intercept",
        "slope",
        "loss / n_rows AS mean_loss",
    )


def _best_trials(
    joined: DataFrame, key: str, candidate_cols: Sequence[str], delta: float
) -> DataFrame:
    """Select each group's lowest-loss candidate line and compute the candidates for the next iteration."""
    residuals = joined.selectExpr(
        *candidate_cols,
        "weight",
        "x - centre AS x",
        "y - level - slope * (x - centre) AS e",
    )
    is_inlier = f"abs(e) <= {delta}D"
    influence = f"if({is_inlier}, e, {delta}D * sign(e))"
    terms = {
        "loss": f"{influence} * (e - {influence} / 2)",
        "pull_0": influence,
        "pull_1": f"{influence} * x",
    }
    for power, factor in enumerate(("1D", "x", "x * x")):
        terms[f"inside_{power}"] = f"if({is_inlier}, {factor}, 0)"
        terms[f"beyond_{power}"] = f"if({is_inlier}, 0, {factor} * {delta}D / abs(e))"
    sums = residuals.groupBy(*candidate_cols).agg(
        F.sum("weight").alias("n_rows"),
        *[expr(f"sum(weight * {term}) AS {name}") for name, term in terms.items()],
    )
    best = (
        sums.groupBy(key)
        .agg(min_by(struct(*sums.columns), "loss").alias("best"))
        .select("best.*")
    )

    steps = []
    for damping in DAMPINGS:
        h0, h1, h2 = (
            f"(inside_{power} + {damping}D * beyond_{power})" for power in range(3)
        )
        determinant = f"{h0} * {h2} - {h1} * {h1}"
        level_step = (
            f"zeroifnull(try_divide({h2} * pull_0 - {h1} * pull_1, {determinant}))"
        )
        slope_step = (
            f"zeroifnull(try_divide({h0} * pull_1 - {h1} * pull_0, {determinant}))"
        )
        steps.append(f"struct({level_step} AS up, {slope_step} AS tilt)")
    best_with_steps = best.selectExpr("*", f"array({', '.join(steps)}) AS steps")
    expected_decrease = (
        "array_max(transform(steps, step -> step.up * pull_0 + step.tilt * pull_1))"
    )
    return best_with_steps.selectExpr(
        *candidate_cols,
        "n_rows",
        "loss",
        f"least({expected_decrease}, last_loss - loss) <= 1e-13 * loss + 1e-20 * n_rows AS is_done",
        "array_distinct(transform(steps, step -> struct(level + step.up AS level, slope + step.tilt AS slope)))"
        " AS next_lines",
    )
