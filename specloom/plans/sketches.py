"""Approximate aggregations over search hits, using fixed-size mergeable sketches."""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    spark_partition_id,
)

from specloom.functions.text import null_if_blank, normalize_text
from specloom.schema import ROW_ID
from specloom.workspace import materialize

# 2**12 HyperLogLog registers give a standard error of 1.6%, and near-exact counts for small sets.
DISTINCT_SKETCH_BITS = 12

# Pre-merge the per-partition sketches into this many groups, so no single task has to merge them all.
MERGE_GROUPS = 256


def provider_cardinalities(rows: DataFrame, hits: DataFrame) -> DataFrame:
    """Return each provider's row count and approximate distinct counts of model names and hit ids."""
    rows = rows.withColumn("provider", normalize_text("provider"))

    def estimate_distinct(name: str) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(name, DISTINCT_SKETCH_BITS))

    names = rows.withColumn("name", null_if_blank("model_name", lower=True))
    models = names.groupBy("provider").agg(
        count("*").alias("n_rows"), estimate_distinct("name").alias("approx_models")
    )
    hit_ids = rows.join(
        hits.select(ROW_ID, col("hits.id").alias("ids")), ROW_ID
    ).withColumn("id", explode("ids"))
    repos = (
        hit_ids.withColumn("id", null_if_blank("id"))
        .groupBy("provider")
        .agg(estimate_distinct("id").alias("approx_repos"))
    )
    return models.join(repos, "provider", "left").fillna(0)


def frequent_hits(hits: DataFrame, support: float) -> DataFrame:
    """Find heavy hitters: every id with a relative frequency of at least ``support``, and none below half of that."""
    ids = (
        hits.select(explode("hits.id").alias("id"))
        .select(null_if_blank("id").alias("id"))
        .dropna()
    )
    # Each sketch's error is at most 3.5 / capacity of its hits, so the combined error is below support / 5.
    capacity = ceil(20 / support)
    groups = ids.withColumn("merge_group", spark_partition_id() % MERGE_GROUPS).groupBy(
        "merge_group"
    )
    sketches = groups.agg(
        expr(f"approx_top_k(id, {capacity}, {capacity})").alias("top"),
        count("*").alias("n_hits"),
    )
    sketches = materialize(sketches)
    total = sketches.agg(F.sum("n_hits")).first()[0] or 0

    tracked_ids = sketches.select(inline("top")).groupBy(col("item").alias("id"))
    counts = tracked_ids.agg(
        F.sum("count").alias("approx_count"),
        lit(total).cast("bigint").alias("total_hits"),
    )
    return counts.filter(col("approx_count") >= 0.75 * support * total)
