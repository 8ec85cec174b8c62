"""Jobs that link model rows to repositories, enrich them with popularity metrics and aggregate them."""

from pyspark.sql import DataFrame, SparkSession

from specloom.jobs import outputs
from specloom.jobs.ingest import import_candidate_files, import_metrics_files
from specloom.jobs.outputs import open_metrics_cache, resolve_output_dir
from specloom.plans import linking
from specloom.plans.incremental import MetricsCache
from specloom.plans.repos import roll_up, roll_up_approximately
from specloom.rules import DEFAULT_RULES, MatchRules
from specloom.schema import MAPPING_SCHEMA
from specloom.sources.formats import write_csv
from specloom.sources.tables import read_rows_and_hits, read_table, read_table_or_empty
from specloom.workspace import materialize


def link_rows_to_repos(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: MatchRules = DEFAULT_RULES,
) -> DataFrame:
    """Link each model row to its most popular eligible hit, or to null if it has none.

    Hits are ranked by downloads, then likes, all-time downloads and hub result order. Overwrites ``mapping`` (CSV).
    """
    mapping = _build_mapping(spark, data_dir, rules)
    write_csv(mapping, f"{resolve_output_dir(spark, out_dir)}/{outputs.MAPPING}")
    return mapping


def refresh_metrics_cache(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: MatchRules = DEFAULT_RULES,
) -> DataFrame:
    """Insert each newly linked repository into the stored ``metrics_cache``, using its earliest hub response.

    Existing entries are never updated, so results stay reproducible. ``is_new`` flags entries inserted by this run.
    """
    mapping = _build_mapping(spark, data_dir, rules)
    responses = read_table(spark, data_dir, "repo_responses")
    return open_metrics_cache(
        spark, data_dir, resolve_output_dir(spark, out_dir)
    ).refresh(mapping, responses)


def integrate_rows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: MatchRules = DEFAULT_RULES,
) -> DataFrame:
    """Build the row-level table from model rows linked to a repository with a known download count.

    Refreshes the stored ``metrics_cache`` and overwrites ``mapping``, ``row_level`` and ``repo_level`` (CSV).
    """
    output_dir = resolve_output_dir(spark, out_dir)
    responses = read_table(spark, data_dir, "repo_responses")
    mapping = link_rows_to_repos(spark, data_dir, output_dir, rules)
    metrics = open_metrics_cache(spark, data_dir, output_dir).refresh(
        mapping, responses
    )
    row_level = materialize(
        linking.integrate(read_table(spark, data_dir, "model_rows"), mapping, metrics)
    )
    write_csv(row_level, f"{output_dir}/{outputs.ROW_LEVEL}")
    write_csv(roll_up(row_level), f"{output_dir}/{outputs.REPO_LEVEL}")
    return row_level


def integrate_saved_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: MatchRules = DEFAULT_RULES,
) -> DataFrame:
    """Link and enrich records from saved candidate files without rerunning the search.

    Seeds the stored ``metrics_cache`` from the saved cache files, refreshes it and overwrites ``mapping`` (CSV).
    Returns all records; ``is_integrated`` flags those whose repository has a known download count.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    records = linking.with_link(
        import_candidate_files(spark, data_dir, output_dir), rules
    )
    mapping = materialize(records.select("file_name", "entry_key", *MAPPING_SCHEMA))
    write_csv(mapping, f"{output_dir}/{outputs.MAPPING}")
    cache = MetricsCache(spark, f"{output_dir}/{outputs.METRICS_CACHE}")
    cache.seed(import_metrics_files(spark, data_dir, output_dir))
    metrics = cache.refresh(mapping, read_table(spark, data_dir, "repo_responses"))
    return linking.with_metrics(mapping, metrics, spread_by=["file_name", "entry_key"])


def roll_up_repos(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate linked rows by repository so that a model with many observations is counted only once.

    Uses the maximum for context window, openness and popularity, the exact median for the other measures,
    and the most frequent spelling for the provider. Overwrites ``repo_level`` (CSV).
    """
    repos = materialize(roll_up(read_table(spark, data_dir, "archive_rows")))
    write_csv(repos, f"{resolve_output_dir(spark, out_dir)}/{outputs.REPO_LEVEL}")
    return repos


def link_with_fallback(
    spark: SparkSession, data_dir: str, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Link each row to its best hit with usable cached metrics, falling back to lower-ranked hits as needed."""
    rows, hits = read_rows_and_hits(spark, data_dir)
    return linking.link_to_first_usable(
        rows, hits, read_table_or_empty(spark, data_dir, "metrics_cache"), rules
    )


def linked_provider_summary(
    spark: SparkSession, data_dir: str, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Link model rows to the catalog and summarize linked row counts and performance by provider."""
    return linking.summarize_linked_providers(
        read_table(spark, data_dir, "model_rows"),
        read_table(spark, data_dir, "hub_catalog", spread=True),
        read_table_or_empty(spark, data_dir, "metrics_cache"),
        read_table(spark, data_dir, "repo_responses"),
        rules,
    )


def approx_repo_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate by repository in a single pass, using approximate medians with a relative rank error of up to 0.001."""
    return roll_up_approximately(read_table(spark, data_dir, "archive_rows"))


def _build_mapping(spark: SparkSession, data_dir: str, rules: MatchRules) -> DataFrame:
    rows, hits = read_rows_and_hits(spark, data_dir)
    return materialize(linking.link_records(rows, hits, rules))
