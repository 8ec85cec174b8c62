"""Compute a three-dimensional Pareto frontier using running maxima instead of pairwise comparisons."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    desc,
    explode,
    expr,
    getbit,
    isnull,
    lit,
    sequence,
    when,
)

from specloom.operators.ordering import max_before, with_running_aggregates
from specloom.workspace import materialize


def skyline(df: DataFrame, cost: str, score: str, size: str) -> DataFrame:
    """Return the distinct non-dominated triples, minimizing ``cost`` and maximizing ``score`` and ``size``.

    Values must be non-null, and ``size`` must be a positive integer. The frontier can be arbitrarily large.
    """
    max_scores = materialize(df.groupBy(size, cost).agg(F.max(score).alias(score)))
    with_prior_max = with_running_aggregates(
        max_scores, [size], [cost], {"_rival": max_before(score)}
    )
    is_non_dominated = isnull("_rival") | (col("_rival") < col(score))
    candidates = materialize(with_prior_max.filter(is_non_dominated).drop("_rival"))

    # Two different sizes share a binary prefix, followed by a bit that is set only in the larger one. A running
    # maximum per bit, partitioned by that prefix, therefore compares each point against all larger sizes.
    per_bit = candidates.withColumn(
        "_bit", explode(sequence(lit(0), lit(_bit_length(candidates, size) - 1)))
    )
    per_bit = per_bit.withColumn("_above", expr(f"shiftright({size}, _bit + 1)"))
    is_bit_set = getbit(size, "_bit") == 1
    aggregates = {"_rival": max_before(when(is_bit_set, col(score)))}
    with_prior_max = with_running_aggregates(
        per_bit, ["_bit", "_above"], [cost, desc(size)], aggregates
    )
    flagged = with_prior_max.groupBy(cost, score, size).agg(
        bool_and(is_bit_set | is_non_dominated).alias("_stays")
    )
    return flagged.filter("_stays").drop("_stays")


def _bit_length(df: DataFrame, column: str) -> int:
    return (df.agg(F.max(column)).first()[0] or 1).bit_length()
