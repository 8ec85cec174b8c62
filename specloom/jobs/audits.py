"""Data quality audit jobs for the input tables and the model-to-repository links."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_except, col, lit

from specloom.operators import quality
from specloom.plans import link_audit, request_log, row_quality
from specloom.rules import DEFAULT_RULES, MatchRules
from specloom.schema import INPUT_TABLE_SCHEMAS, ROW_ID
from specloom.sources.tables import (
    read_rows_and_hits,
    read_table,
    read_table_with_inferred_schema,
    read_table_or_empty,
)

UNIQUE_KEYS = {
    "repo_responses": "response_id",
    "search_responses": "response_id",
    "archive_rows": ROW_ID,
}


def profile_input_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each input table's size and any missing schema columns, which other jobs would read as null."""
    profile_dfs = []
    for name, expected_schema in INPUT_TABLE_SCHEMAS.items():
        missing_columns = array_except(
            lit(list(expected_schema)), "column_names"
        ).alias("missing_columns")
        profile_df = quality.profile(
            read_table_with_inferred_schema(spark, data_dir, name)
        )
        profile_dfs.append(
            profile_df.select(lit(name).alias("table_name"), "*", missing_columns)
        )
    return reduce(DataFrame.unionByName, profile_dfs)


def audit_request_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logged bounds and limits that were silently ignored or capped, to find clients sending invalid values."""
    return request_log.parameter_outcomes(read_table(spark, data_dir, "api_requests"))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the tables that require a unique key."""
    duplicate_dfs = [
        quality.duplicate_keys(read_table(spark, data_dir, table), key).select(
            lit(table).alias("table_name"), col(key).alias("key_value"), "c"
        )
        for table, key in UNIQUE_KEYS.items()
    ]
    return reduce(DataFrame.unionByName, duplicate_dfs)


def profile_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each measure in the model rows, and count the rows where it is the only missing measure."""
    return row_quality.measure_profiles(read_table(spark, data_dir, "model_rows"))


def collapse_repeated_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate rows by name, provider and measures, so that resubmissions do not skew medians."""
    return row_quality.deduplicate_observations(
        read_table(spark, data_dir, "model_rows")
    )


def outlying_observations(
    spark: SparkSession, data_dir: str, threshold: float = 3.5
) -> DataFrame:
    """Flag outliers among each model's measurements, such as a latency entered in milliseconds."""
    return row_quality.find_outliers(
        read_table(spark, data_dir, "model_rows"), threshold
    )


def fuzzy_model_name_matches(
    spark: SparkSession, data_dir: str, min_ratio: int = 10
) -> DataFrame:
    """Suggest corrections for misspelled model names, which would not match any repository.

    A suggestion is within an edit distance of two, has the same digits, and has ``min_ratio`` times as many rows.
    """
    return row_quality.name_suggestions(
        read_table(spark, data_dir, "model_rows"), min_ratio
    )


def provider_spellings(
    spark: SparkSession, data_dir: str, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Map each provider name variant to its most common spelling, and show which matching rules it triggers."""
    return row_quality.spellings(read_table(spark, data_dir, "model_rows"), rules)


def link_funnel_by_provider(
    spark: SparkSession, data_dir: str, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Count the rows dropped at each step between the clean and integrated tables, per provider."""
    return link_audit.link_funnel(
        *read_rows_and_hits(spark, data_dir),
        read_table_or_empty(spark, data_dir, "metrics_cache"),
        read_table(spark, data_dir, "repo_responses"),
        rules,
    )


def integration_selection_bias(
    spark: SparkSession, data_dir: str, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Report selection bias per measure by comparing the integrated rows, used by every chart, with dropped rows."""
    return link_audit.selection_bias(
        *read_rows_and_hits(spark, data_dir),
        read_table_or_empty(spark, data_dir, "metrics_cache"),
        read_table(spark, data_dir, "repo_responses"),
        rules,
    )


def link_margins(
    spark: SparkSession, data_dir: str, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Report the runner-up and deciding criterion of each multi-candidate link, so narrow margins can be reviewed."""
    rows_df, hits_df = read_rows_and_hits(spark, data_dir)
    return link_audit.margins(rows_df, hits_df, rules)


def link_precision_from_reviews(
    spark: SparkSession, data_dir: str, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Measure the precision of popularity-based links against manual reviews, per provider."""
    rows_df, hits_df = read_rows_and_hits(spark, data_dir)
    return link_audit.precision_by_provider(
        rows_df, hits_df, read_table(spark, data_dir, "link_reviews"), rules
    )


def link_agreement_by_provider(
    spark: SparkSession, data_dir: str, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Compare links from hub search hits with links from the catalog, to see where the sources are interchangeable."""
    catalog_df = read_table(spark, data_dir, "hub_catalog", spread=True)
    return link_audit.source_agreement(
        *read_rows_and_hits(spark, data_dir), catalog_df, rules
    )


def rows_lost_to_cached_failures(
    spark: SparkSession, data_dir: str, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Count the rows dropped per unusable cache entry, and show whether an ingested response could repair it."""
    cache_df = read_table_or_empty(spark, data_dir, "metrics_cache")
    responses_df = read_table(spark, data_dir, "repo_responses", spread=True)
    return link_audit.audit_cache_failures(
        *read_rows_and_hits(spark, data_dir), cache_df, responses_df, rules
    )


def token_boundary_suspects(
    spark: SparkSession, data_dir: str, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Find links where the token is missing or matches only a number's prefix, such as ``llama-1`` to ``Llama-120``."""
    return link_audit.find_token_mismatches(
        read_table(spark, data_dir, "archive_rows"), rules
    )


def unstable_model_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find models linked to more than one repository, and report the most frequent repository for each."""
    return link_audit.find_inconsistent_links(
        read_table(spark, data_dir, "archive_rows")
    )


def model_repo_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster repositories connected by shared model names, to expose model families and chains of incorrect links."""
    return link_audit.repo_clusters(read_table(spark, data_dir, "archive_rows"))
