"""Link quality audits: where rows are dropped, which matches are ambiguous, and which links look incorrect."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    lower,
    rlike,
    size,
    sort_array,
    struct,
    substr,
    try_divide,
    try_subtract,
    when,
    zeroifnull,
)

from specloom.functions.aggregates import max_by_weight
from specloom.functions.hub_answers import STATUS_OK
from specloom.functions.matching import (
    POPULARITY_CRITERIA,
    select_best_candidate,
    contains_token,
    extract_family_token,
)
from specloom.functions.text import normalize_text
from specloom.operators.frames import drop_blank_keys, with_computed
from specloom.operators.graph import connected_components
from specloom.operators.skew import skew_join
from specloom.operators.statistics import compare_samples
from specloom.plans.candidates import MODEL_KEY, candidates_per_model
from specloom.plans.linking import (
    attach_candidates,
    link_records,
    with_link,
    with_metrics,
)
from specloom.plans.metrics import (
    is_usable,
    keep_usable_metrics,
    parse_metrics,
    refresh_cache,
)
from specloom.rules import DEFAULT_RULES, MatchRules
from specloom.schema import MEASURES, REPO_ID, ROW_ID
from specloom.workspace import materialize


def link_funnel(
    rows: DataFrame,
    hits: DataFrame,
    cache: DataFrame,
    responses: DataFrame,
    rules: MatchRules = DEFAULT_RULES,
) -> DataFrame:
    """Count rows per provider and ``outcome``: the first step that dropped them, or ``integrated``."""
    has_no_hits = zeroifnull(array_size("hits")) == 0
    pre_ranking_outcome = when(col("is_closed"), "closed_provider").when(
        has_no_hits, "no_hits"
    )
    links = attach_candidates(rows, hits, rules).select(
        normalize_text("provider").alias("provider"),
        pre_ranking_outcome.alias("lost_early"),
        select_best_candidate("eligible").alias(REPO_ID),
    )
    counts = materialize(links.groupBy(*links.columns).count())
    post_ranking_outcome = (
        when(isnull(REPO_ID), "none_eligible")
        .when(isnull("hf_status"), "no_metrics")
        .when(col("hf_status") != STATUS_OK, "bad_status")
        .when(isnull("hf_downloads"), "no_downloads")
        .otherwise("integrated")
    )
    outcomes = (
        skew_join(
            counts,
            refresh_cache(cache, counts, responses),
            [REPO_ID],
            spread_by=["provider"],
        )
        .groupBy(
            "provider", coalesce("lost_early", post_ranking_outcome).alias("outcome")
        )
        .agg(F.sum("count").alias("n_rows"))
    )
    # Window partitions stay small: a provider has at most seven outcomes.
    return outcomes.withColumn(
        "share", col("n_rows") / F.sum("n_rows").over(Window.partitionBy("provider"))
    )


def selection_bias(
    rows: DataFrame,
    hits: DataFrame,
    cache: DataFrame,
    responses: DataFrame,
    rules: MatchRules = DEFAULT_RULES,
) -> DataFrame:
    """Compare integrated and dropped rows on each measure by count, mean and Kolmogorov-Smirnov distance."""
    links = materialize(link_records(rows, hits, rules).select(ROW_ID, REPO_ID))
    enriched = rows.join(
        with_metrics(links, refresh_cache(cache, links, responses), [ROW_ID]), ROW_ID
    )
    return compare_samples(
        enriched, "is_integrated", list(MEASURES), names=("kept", "dropped")
    )


def margins(
    rows: DataFrame, hits: DataFrame, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Return the best match, runner-up and deciding criterion for each row with multiple eligible repositories."""
    multi_hit_rows = attach_candidates(
        rows, hits.filter(size("hits") > 1), rules, "inner"
    )
    ranked = multi_hit_rows.select(
        ROW_ID, sort_array("eligible", asc=False).alias("ranked")
    )
    best_candidate = get("ranked", 0)
    top_two = ranked.select(
        ROW_ID,
        size(array_distinct("ranked.id")).alias("n_eligible"),
        best_candidate.alias("winner"),
        get(F.filter("ranked", lambda hit: hit["id"] != best_candidate["id"]), 0).alias(
            "second"
        ),
    ).filter("n_eligible > 1")
    differing_criteria = [
        when(col(f"winner.{name}") != col(f"second.{name}"), name)
        for name in POPULARITY_CRITERIA
    ]
    return top_two.select(
        ROW_ID,
        "n_eligible",
        col("winner.id").alias(REPO_ID),
        col("second.id").alias("runner_up_id"),
        try_subtract("winner.downloads", "second.downloads").alias("download_margin"),
        coalesce(*differing_criteria, lit("position")).alias("decided_by"),
    )


def precision_by_provider(
    rows: DataFrame,
    hits: DataFrame,
    reviews: DataFrame,
    rules: MatchRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute link precision per provider, confirming or rejecting each link by majority vote of its reviews."""
    vote = when(col("is_match"), 1).when(~col("is_match"), -1)
    net_votes = reviews.groupBy(ROW_ID, REPO_ID).agg(F.sum(vote).alias("balance"))
    counts = (
        link_records(rows, hits, rules)
        .join(net_votes, [ROW_ID, REPO_ID], "left")
        .groupBy(normalize_text("provider").alias("provider"))
        .agg(
            count(REPO_ID).alias("n_linked"),
            count_if(col("balance") > 0).alias("n_confirmed"),
            count_if(col("balance") < 0).alias("n_rejected"),
        )
    )
    precision = try_divide("n_confirmed", col("n_confirmed") + col("n_rejected"))
    return counts.filter("n_linked > 0").withColumn("link_precision", precision)


def source_agreement(
    rows: DataFrame,
    hits: DataFrame,
    catalog: DataFrame,
    rules: MatchRules = DEFAULT_RULES,
) -> DataFrame:
    """Compare links from hub search hits with links from the catalog, per provider, for the searched rows."""
    searched_rows = attach_candidates(rows, hits, rules, "inner").filter(
        "NOT is_closed"
    )
    model_key = struct(*MODEL_KEY).alias("model")
    hub_links = materialize(
        searched_rows.groupBy(
            model_key, select_best_candidate("eligible").alias("hub_link")
        ).count()
    )
    models = hub_links.select("model.*").distinct()
    catalog_links = with_link(
        candidates_per_model(models, catalog, rules), rules
    ).select(model_key, REPO_ID)
    outcome_conditions = {
        "n_same": "hub_link = hf_repo_id",
        "n_different": "hub_link != hf_repo_id",
        "n_hub_only": "hub_link IS NOT NULL AND hf_repo_id IS NULL",
        "n_catalog_only": "hub_link IS NULL AND hf_repo_id IS NOT NULL",
        "n_neither": "hub_link IS NULL AND hf_repo_id IS NULL",
    }
    return (
        skew_join(hub_links, catalog_links, ["model"], spread_by=["hub_link"])
        .groupBy(normalize_text("model.provider").alias("provider"))
        .agg(
            *[
                expr(f"sum(if({condition}, count, 0)) AS {name}")
                for name, condition in outcome_conditions.items()
            ]
        )
    )


def audit_cache_failures(
    rows: DataFrame,
    hits: DataFrame,
    cache: DataFrame,
    responses: DataFrame,
    rules: MatchRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the unusable cache entries that rows link to, each with the time of its earliest usable hub response."""
    links_by_repo = attach_candidates(rows, hits, rules, "inner").groupBy(
        select_best_candidate("eligible").alias(REPO_ID)
    )
    failures = links_by_repo.agg(count("*").alias("n_rows_lost")).join(
        cache.filter(~is_usable()), REPO_ID
    )
    usable_metrics = keep_usable_metrics(parse_metrics(responses))
    earliest_usable = usable_metrics.groupBy(REPO_ID).agg(
        F.min("fetched_at").alias("usable_since")
    )
    return failures.join(earliest_usable, REPO_ID, "left").select(
        REPO_ID, "hf_status", "n_rows_lost", "usable_since"
    )


def find_token_mismatches(
    linked: DataFrame, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Find links whose repository id lacks the family token or contains it only as the prefix of a longer number."""
    links = (
        drop_blank_keys(linked, REPO_ID)
        .withColumn("token", extract_family_token("model_name", rules))
        .filter("token != ''")
    )
    pairs = links.groupBy("token", REPO_ID).agg(
        count("*").alias("n_rows"), F.min(ROW_ID).alias("first_row_id")
    )
    has_token_match = rlike(
        lower(REPO_ID), concat(lit(r"\Q"), "token", lit(r"\E(?![0-9])"))
    )
    reason = when(
        contains_token(col(REPO_ID), col("token")), "longer_number"
    ).otherwise("token_absent")
    mismatches = with_computed(pairs, is_sound=has_token_match).filter("NOT is_sound")
    return mismatches.select(
        "token", REPO_ID, reason.alias("reason"), "n_rows", "first_row_id"
    )


def find_inconsistent_links(linked: DataFrame) -> DataFrame:
    """Find models whose rows link to multiple repositories, and report the most frequent repository for each."""
    links = _normalize_link_keys(linked).withColumn(
        "provider", normalize_text("provider")
    )
    per_repo = links.groupBy("model_name", "provider", REPO_ID).count()
    per_model = per_repo.groupBy("model_name", "provider").agg(
        F.sum("count").alias("n_rows"),
        count("*").alias("n_repos"),
        max_by_weight(REPO_ID, "count").alias("top_repo_id"),
        (F.max("count") / F.sum("count")).alias("top_share"),
    )
    return per_model.filter("n_repos > 1")


def repo_clusters(linked: DataFrame) -> DataFrame:
    """Group repositories into connected components by shared model names, labeling each with its smallest repo id."""
    edges = _normalize_link_keys(linked).select(
        concat(lit("r"), REPO_ID).alias("source"),
        concat(lit("n"), "model_name").alias("target"),
    )
    repo_id = when(col("node").startswith("r"), substr("node", lit(2)))
    nodes = connected_components(edges).select("component", repo_id.alias(REPO_ID))
    clusters = nodes.groupBy("component").agg(
        F.min(REPO_ID).alias("cluster_id"),
        count(REPO_ID).alias("n_repos"),
        count_if(isnull(REPO_ID)).alias("n_names"),
    )
    return skew_join(
        nodes.filter(isnotnull(REPO_ID)), clusters, ["component"], spread_by=[REPO_ID]
    ).drop("component")


def _normalize_link_keys(linked: DataFrame) -> DataFrame:
    return drop_blank_keys(drop_blank_keys(linked, REPO_ID), "model_name", lower=True)
