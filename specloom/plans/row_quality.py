"""Data quality checks for model rows: missing values, duplicates, outliers and misspelled names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    stddev_pop,
    struct,
    when,
)

from specloom.functions.aggregates import max_by_weight, varies
from specloom.functions.matching import is_excluded, get_namespace_prefixes
from specloom.functions.text import extract_digits, normalize_text
from specloom.operators.edit_distance import best_matches, close_matches
from specloom.operators.frames import (
    drop_blank_keys,
    unpivot_measures_exact,
    nans_to_null,
    non_finite_to_null,
    create_small_dataframe,
    ensure_min_partitions,
)
from specloom.operators.skew import skew_join
from specloom.rules import DEFAULT_RULES, MatchRules
from specloom.schema import MEASURES, PERFORMANCE_MEASURES, ROW_ID
from specloom.workspace import materialize

SCREENED_MEASURES = (*PERFORMANCE_MEASURES, "price_per_million_tokens")


def measure_profiles(rows: DataFrame) -> DataFrame:
    """Profile each measure: missing count, rows where it is the only missing measure, and summary statistics."""
    null_count = expr(" + ".join(f"int({name} IS NULL)" for name in MEASURES))
    flagged = non_finite_to_null(rows.select(*MEASURES)).withColumn(
        "has_one_gap", null_count == 1
    )
    profiles = (
        unpivot_measures_exact(flagged, ["has_one_gap"], MEASURES)
        .groupBy("measure")
        .agg(
            count("*").alias("n_rows"),
            count_if(isnull("value")).alias("n_missing"),
            count_if(isnull("value") & col("has_one_gap")).alias("n_only_missing"),
            count_distinct("value", "tiebreak").alias("n_distinct"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            avg("value").alias("mean_value"),
            stddev_pop("value").alias("deviation"),
        )
    )
    all_measures = create_small_dataframe(
        rows.sparkSession, [(name,) for name in MEASURES], "measure string"
    )
    count_cols = ["n_rows", "n_missing", "n_only_missing", "n_distinct"]
    return all_measures.join(profiles, "measure", "left").fillna(0, count_cols)


def deduplicate_observations(rows: DataFrame) -> DataFrame:
    """Return one row per distinct observation with its lowest id, row count, and first and last observation times."""
    dedup_keys = [normalize_text("model_name"), normalize_text("provider"), *MEASURES]
    aggregations = {
        ROW_ID: F.min(ROW_ID),
        "n_copies": count("*"),
        "first_observed_at": F.min("observed_at"),
        "last_observed_at": F.max("observed_at"),
    }
    grouped = nans_to_null(rows).groupBy(*dedup_keys)
    return grouped.agg(
        *[aggregate.alias(name) for name, aggregate in aggregations.items()]
    ).select(*aggregations)


def find_outliers(rows: DataFrame, threshold: float) -> DataFrame:
    """Return measurements more than ``threshold`` standard deviations from their model's mean."""
    models = drop_blank_keys(
        rows.select(ROW_ID, "model_name", *SCREENED_MEASURES), "model_name", lower=True
    )
    models = non_finite_to_null(models)
    stats = models.groupBy("model_name").agg(
        *[avg(name).alias(f"mean_{name}") for name in SCREENED_MEASURES],
        *[
            when(varies(name), stddev_pop(name)).alias(f"deviation_{name}")
            for name in SCREENED_MEASURES
        ],
    )
    z_scores = [
        struct(
            lit(name).alias("measure"),
            col(name).alias("measured"),
            col(f"mean_{name}").alias("group_mean"),
            expr(f"try_divide({name} - mean_{name}, deviation_{name})").alias("z"),
        )
        for name in SCREENED_MEASURES
    ]
    scored = skew_join(models, stats, ["model_name"], [ROW_ID]).select(
        ROW_ID, "model_name", inline(array(*z_scores))
    )
    return scored.filter(F.abs("z") > threshold).select(
        ROW_ID, "measure", "model_name", "measured", "group_mean", "z"
    )


def name_suggestions(rows: DataFrame, min_ratio: int) -> DataFrame:
    """Suggest the closest name within edit distance 2 with the same digits and at least ``min_ratio`` times the rows."""
    models = drop_blank_keys(rows, "model_name", lower=True)
    name_counts = models.groupBy(col("model_name").alias("text")).agg(
        count("*").alias("weight")
    )
    name_counts = ensure_min_partitions(
        materialize(name_counts.withColumn("block", extract_digits("text")))
    )
    matches = close_matches(name_counts, name_counts.filter(col("weight") >= min_ratio))
    return best_matches(
        matches.filter(col("target.weight") >= min_ratio * col("probe.weight"))
    ).selectExpr(
        "probe.text AS model_name",
        "probe.weight AS n_rows",
        "target.text AS suggested_name",
        "distance",
        "target.weight AS suggested_rows",
    )


def spellings(rows: DataFrame, rules: MatchRules = DEFAULT_RULES) -> DataFrame:
    """List each provider spelling with the most frequent variant of its normalized name and the rules it matches."""
    counts = (
        rows.filter(isnotnull("provider"))
        .groupBy("provider")
        .agg(count("*").alias("n_rows"))
    )
    counts = materialize(counts.withColumn("normalized", normalize_text("provider")))
    most_frequent = counts.groupBy("normalized").agg(
        max_by_weight("provider", "n_rows").alias("usual_spelling")
    )
    return skew_join(
        counts, most_frequent, ["normalized"], spread_by=["provider"]
    ).select(
        "provider",
        "n_rows",
        "normalized",
        "usual_spelling",
        is_excluded("provider", rules).alias("is_closed"),
        get_namespace_prefixes("provider", rules).alias("prefixes"),
    )
