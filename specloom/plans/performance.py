"""Descriptive statistics of the model rows, by context window and by provider."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    covar_pop,
    desc,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    log10,
    struct,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from specloom.functions.aggregates import pearson, varies
from specloom.functions.matching import is_excluded
from specloom.functions.numbers import finite_or_null, floor_to_step, power_of_two_floor
from specloom.functions.text import null_if_blank, normalize_text
from specloom.operators.frames import complete_cases, drop_blank_keys, unpivot_measures
from specloom.operators.grouping import (
    Quantile,
    quantiles_from_counts,
    with_cumulative_counts,
)
from specloom.operators.ordering import top_n_per_key
from specloom.operators.skew import skew_join
from specloom.operators.skyline import skyline
from specloom.rules import DEFAULT_RULES, MatchRules
from specloom.schema import PERFORMANCE_MEASURES, ROW_ID, ROW_IDENTITY_SCHEMA
from specloom.workspace import materialize

BAND = "context_band"


def with_context_scales(rows: DataFrame) -> DataFrame:
    """The rows with a positive context window, with its power-of-two band and its base-10 ``log_context``."""
    scale_exprs = {
        BAND: power_of_two_floor("context_window"),
        "log_context": log10("context_window"),
    }
    return rows.filter("context_window > 0").withColumns(scale_exprs)


def by_context_band(rows: DataFrame) -> DataFrame:
    """Counts, exact latency and speed quantiles, and the mean score of each band of context windows."""
    banded = with_context_scales(rows)
    totals = banded.groupBy(BAND).agg(
        count("*").alias("n_rows"),
        count_distinct(null_if_blank("model_name", lower=True)).alias("n_models"),
        avg(finite_or_null("benchmark_mmlu")).alias("avg_benchmark_mmlu"),
    )
    quantiles = {
        "median_latency_sec": Quantile("latency_sec"),
        "p95_latency_sec": Quantile("latency_sec", 0.95),
        "median_speed": Quantile("speed_tokens_per_sec"),
    }
    # With at most 63 bands, every band is a hot key, so compute quantiles directly from value counts.
    values = unpivot_measures(
        banded, [BAND], ["latency_sec", "speed_tokens_per_sec"]
    ).filter(isnotnull("value"))
    value_counts = materialize(values.groupBy(BAND, "measure", "value").count())
    joined = totals.join(
        quantiles_from_counts(value_counts, [BAND], quantiles), BAND, "left"
    )
    return joined.select(BAND, "n_rows", "n_models", *quantiles, "avg_benchmark_mmlu")


def context_trends(rows: DataFrame) -> DataFrame:
    """Compute the least-squares fit and correlation against ``log_context`` per provider and measure."""
    scaled = with_context_scales(rows).withColumn(
        "provider", normalize_text("provider")
    )
    points = unpivot_measures(
        scaled, ["provider", "log_context"], PERFORMANCE_MEASURES
    ).filter(isnotnull("value"))
    slope = when(
        varies("log_context"),
        try_divide(covar_pop("log_context", "value"), var_pop("log_context")),
    )
    return points.groupBy("provider", "measure").agg(
        count("*").alias("n_rows"),
        slope.alias("slope"),
        (avg("value") - slope * avg("log_context")).alias("intercept"),
        pearson("log_context", "value").alias("corr"),
    )


def latency_density(rows: DataFrame, bin_width: float) -> DataFrame:
    """Build a latency histogram per context band, with each bin's share and cumulative share of its band."""
    points = with_context_scales(complete_cases(rows, ["latency_sec"]))
    bin_counts = materialize(
        points.groupBy(
            BAND, floor_to_step("latency_sec", bin_width).alias("value")
        ).count()
    )
    return with_cumulative_counts(bin_counts, [BAND]).selectExpr(
        BAND,
        "value AS latency_from",
        "count AS n",
        "count / total AS band_share",
        "(below + count) / total AS cumulative_share",
    )


def sample_points(rows: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Take a hash-based stratified sample of up to ``sample_size`` points per provider, with sampling weights."""
    points = complete_cases(rows, ["context_window", "latency_sec"]).select(
        ROW_ID,
        normalize_text("provider").alias("provider"),
        "context_window",
        "latency_sec",
    )
    weights = points.groupBy("provider").agg(
        greatest(count("*") / sample_size, lit(1.0)).alias("weight")
    )
    sampled = top_n_per_key(
        points, ["provider"], [xxhash64(ROW_ID, lit(seed)), ROW_ID], sample_size
    )
    return sampled.join(weights, "provider").select(*points.columns, "weight")


def best_models(rows: DataFrame, n: int) -> DataFrame:
    """Return each provider's top ``n`` models by MMLU score."""
    valid_rows = drop_blank_keys(
        drop_blank_keys(rows, "provider", lower=True), "model_name", lower=True
    )
    models = valid_rows.groupBy("provider", "model_name").agg(
        F.max(finite_or_null("benchmark_mmlu")).alias("best_mmlu"),
        F.max("context_window").alias("context_window"),
        count("*").alias("n_rows"),
    )
    order_by = [desc("best_mmlu"), desc("n_rows"), "model_name"]
    top_models = top_n_per_key(
        models.filter(isnotnull("best_mmlu")), ["provider"], order_by, n
    )
    return top_models.select(
        "provider", "pos", "model_name", "best_mmlu", "context_window", "n_rows"
    )


def pareto_frontier(rows: DataFrame) -> DataFrame:
    """The rows that no other row beats on price, score and context window together."""
    objective_cols = ["price_per_million_tokens", "benchmark_mmlu", "context_window"]
    valid_rows = (
        complete_cases(rows, objective_cols)
        .filter(least(*objective_cols) > 0)
        .select(*ROW_IDENTITY_SCHEMA, *objective_cols)
    )
    return skew_join(
        valid_rows,
        skyline(valid_rows, *objective_cols),
        objective_cols,
        [ROW_ID],
        "left_semi",
    ).select(*valid_rows.columns)


def openness_subtotals(rows: DataFrame, rules: MatchRules = DEFAULT_RULES) -> DataFrame:
    """Roll up open-source counts and the exact median context window by provider, by ``is_closed`` and overall."""
    counts = rows.groupBy("provider", "context_window").agg(
        count("*").alias("n_rows"),
        count_if(col("open_source") == 1).alias("n_open"),
        count_if(col("open_source") == 0).alias("n_not_open"),
    )
    is_closed = is_excluded("provider", rules)
    provider = normalize_text("provider")
    null_lit = lit(None)
    rollup_levels = {
        "provider": (is_closed, provider),
        "access": (is_closed, null_lit),
        "total": (null_lit, null_lit),
    }
    grouping_keys = [
        struct(
            lit(level).alias("level"),
            closed_expr.alias("is_closed"),
            provider_expr.alias("provider"),
        )
        for level, (closed_expr, provider_expr) in rollup_levels.items()
    ]
    sum_aggs = [F.sum(name).alias(name) for name in ("n_rows", "n_open", "n_not_open")]
    counts = (
        counts.withColumn("subtotal", explode(array(*grouping_keys)))
        .groupBy("subtotal", "context_window")
        .agg(*sum_aggs)
    )
    counts = materialize(counts)

    value_counts = counts.filter(isnotnull("context_window")).selectExpr(
        "subtotal",
        "'context_window' AS measure",
        "context_window AS value",
        "n_rows AS count",
    )
    medians = quantiles_from_counts(
        value_counts,
        ["subtotal"],
        {"median_context_window": Quantile("context_window")},
    )
    subtotals = (
        counts.groupBy("subtotal").agg(*sum_aggs).join(medians, "subtotal", "left")
    )
    return subtotals.select("subtotal.*", "*").drop("subtotal")
