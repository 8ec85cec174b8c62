"""Jobs that find candidate repositories for model rows."""

from pyspark.sql import DataFrame, SparkSession

from specloom.jobs.outputs import resolve_output_dir, write_candidates
from specloom.plans import candidates, catalog, relevance, sketches
from specloom.rules import DEFAULT_RULES, MatchRules
from specloom.sources.tables import read_table


def plan_search_queries(
    spark: SparkSession, data_dir: str, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Return the distinct search queries for the model rows to avoid duplicate hub requests."""
    responses = read_table(spark, data_dir, "search_responses")
    return candidates.plan_searches(
        read_table(spark, data_dir, "model_rows"), responses, rules
    )


def candidates_from_catalog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: MatchRules = DEFAULT_RULES,
) -> DataFrame:
    """Search the catalog for every model row and keep the most downloaded hits in its provider's namespaces.

    A hit is an id that contains every term of the row's query. Overwrites ``candidates`` (gzipped JSON).
    """
    hub_catalog = read_table(spark, data_dir, "hub_catalog", spread=True)
    records = candidates.generate_candidates(
        read_table(spark, data_dir, "model_rows"), hub_catalog, rules
    )
    write_candidates(records, resolve_output_dir(spark, out_dir))
    return records


def candidates_from_responses(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: MatchRules = DEFAULT_RULES,
) -> DataFrame:
    """Join each model row to the latest hub response for its query, keeping hits in its provider's namespaces.

    Rows with no valid response are marked ``no_response``. Overwrites ``candidates`` (gzipped JSON).
    """
    responses = read_table(spark, data_dir, "search_responses", spread=True)
    records = candidates.candidates_from_answers(
        read_table(spark, data_dir, "model_rows"), responses, rules
    )
    write_candidates(records, resolve_output_dir(spark, out_dir))
    return records


def hub_relevance_search(
    spark: SparkSession, data_dir: str, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Search the catalog with hub-style fuzzy matching, so a row can link even if no id contains all its terms.

    Typos are corrected, and punctuation, name qualifiers and the provider need not appear in the id. The match
    tolerance is tuned on the hub's recorded hits. Returns candidate records with their ``hf_repo_id``.
    """
    rows = read_table(spark, data_dir, "model_rows")
    hits = read_table(spark, data_dir, "search_hits")
    return relevance.relevant_candidates(
        rows, read_table(spark, data_dir, "hub_catalog", spread=True), hits, rules
    )


def parse_search_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten raw hub search responses into one typed row per hit, skipping failed and truncated responses."""
    return candidates.flatten_search_answers(
        read_table(spark, data_dir, "search_responses", spread=True)
    )


def search_catalog_top_hits(
    spark: SparkSession, data_dir: str, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Return one page of the most downloaded catalog matches for each logged search query."""
    hub_catalog = read_table(spark, data_dir, "hub_catalog", spread=True)
    return candidates.top_hits_by_text(
        read_table(spark, data_dir, "search_responses"), hub_catalog, rules.hit_limit
    )


def official_hits_lost_to_cut(
    spark: SparkSession, data_dir: str, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Find searches where popular third-party copies push the provider's official repositories past the hit limit."""
    hub_catalog = read_table(spark, data_dir, "hub_catalog", spread=True)
    return candidates.hits_lost_to_cut(
        read_table(spark, data_dir, "model_rows"), hub_catalog, rules
    )


def rank_catalog_by_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the catalog overall and per namespace by downloads, likes and all-time downloads, as in linking."""
    return catalog.popularity_ranks(read_table(spark, data_dir, "hub_catalog"))


def approx_frequent_hits(
    spark: SparkSession, data_dir: str, support: float = 0.002
) -> DataFrame:
    """Find repositories that appear frequently in search results and will be hot keys during linking."""
    return sketches.frequent_hits(read_table(spark, data_dir, "search_hits"), support)


def approx_provider_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct models per provider and of distinct repositories in its search results."""
    rows = read_table(spark, data_dir, "model_rows")
    hits = read_table(spark, data_dir, "search_hits")
    return sketches.provider_cardinalities(rows, hits)
