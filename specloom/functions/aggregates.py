"""Aggregates with fixed-size state, which allows partial aggregation before the shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, min_by, negative, struct, when

from specloom.schema import quote_identifier


def first_non_null(name: str, order_by: str) -> Column:
    """Return the first non-null value, ordered by ``order_by``."""
    return min_by(name, when(isnotnull(name), col(order_by)))


def max_by_weight(name: str, weight_col: str) -> Column:
    """Return the value with the highest weight, breaking ties by smallest value."""
    return min_by(name, struct(negative(weight_col), name))


def varies(name: str) -> Column:
    """Check whether the column is non-constant. Computed variance is unreliable here, as it is rarely exactly zero."""
    return F.min(name) < F.max(name)


def pearson(x_name: str, y_name: str) -> Column:
    """Compute the Pearson correlation of two columns that contain no nulls.

    Returns null if either column is constant, a case in which Spark's ``corr`` fails.
    """
    x = quote_identifier(x_name)
    y = quote_identifier(y_name)
    ratio = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    clamped = f"if(abs({ratio}) > 1, sign({ratio}), {ratio})"
    return expr(
        f"if(min({x}) < max({x}) AND min({y}) < max({y}), {'1D' if x == y else clamped}, NULL)"
    )
