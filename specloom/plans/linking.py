"""Link each model row to a repository from its search hits, and enrich it with popularity metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
)

from specloom.functions.matching import (
    select_best_candidate,
    filter_eligible_hits,
    is_excluded,
    extract_family_token,
    get_namespace_prefixes,
)
from specloom.functions.numbers import finite_or_null
from specloom.operators.frames import drop_blank_keys, nans_to_null, with_computed
from specloom.operators.skew import skew_join
from specloom.plans.candidates import MODEL_KEY, candidates_per_model
from specloom.plans.metrics import (
    ENTRY_FIELDS,
    is_usable,
    keep_usable_metrics,
    refresh_cache,
)
from specloom.rules import DEFAULT_RULES, MatchRules
from specloom.schema import (
    REPO_ID,
    ROW_ID,
    ROW_IDENTITY_SCHEMA,
    ROW_LEVEL_SCHEMA,
    SUMMARY_MEASURES,
)
from specloom.workspace import materialize


def attach_candidates(
    rows: DataFrame, hits: DataFrame, rules: MatchRules, how: str = "left"
) -> DataFrame:
    """Join rows to their ``hits`` and add the ``eligible`` subset, which is null without hits or if ``is_closed``."""
    return _with_eligible(
        rows.select(*ROW_IDENTITY_SCHEMA).join(
            hits.select(ROW_ID, "hits"), ROW_ID, how
        ),
        "hits",
        rules,
    )


def _with_eligible(models: DataFrame, hits_col: str, rules: MatchRules) -> DataFrame:
    models_with_criteria = with_computed(
        models,
        is_closed=is_excluded("provider", rules),
        prefixes=get_namespace_prefixes("provider", rules),
        token=extract_family_token("model_name", rules),
    )
    eligible = when(
        ~col("is_closed"),
        filter_eligible_hits(col(hits_col), col("prefixes"), col("token")),
    )
    return with_computed(models_with_criteria, eligible=eligible).drop(
        "prefixes", "token"
    )


def link_records(
    rows: DataFrame, hits: DataFrame, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Build the mapping table from each row to its most popular eligible hit, or null if there is none."""
    return attach_candidates(rows, hits, rules).select(
        *ROW_IDENTITY_SCHEMA, select_best_candidate("eligible").alias(REPO_ID)
    )


def with_link(records: DataFrame, rules: MatchRules = DEFAULT_RULES) -> DataFrame:
    """Add the linked repository id, without a join, to records that already have a name, provider and ``candidates``."""
    records_with_eligible = _with_eligible(records, "candidates", rules)
    return records_with_eligible.select(
        *records.columns, select_best_candidate("eligible").alias(REPO_ID)
    )


def integrate(rows: DataFrame, mapping: DataFrame, metrics: DataFrame) -> DataFrame:
    """Build the row-level table by inner joining rows to their linked repository's usable metrics.

    Metrics are joined to the narrow mapping first, so the wide rows are shuffled only once, on their unique id.
    """
    links = drop_blank_keys(mapping.select(ROW_ID, REPO_ID), REPO_ID)
    enriched = skew_join(
        links, keep_usable_metrics(metrics), [REPO_ID], [ROW_ID], "inner"
    )
    return nans_to_null(rows.join(enriched, ROW_ID).select(*ROW_LEVEL_SCHEMA))


def with_metrics(
    links: DataFrame, metrics: DataFrame, spread_by: Sequence[str]
) -> DataFrame:
    """Join each link to its repository's cache entry, usable or not, and add an ``is_integrated`` flag."""
    enriched = skew_join(links, metrics, [REPO_ID], spread_by)
    return enriched.select(
        *links.columns,
        *ENTRY_FIELDS,
        is_usable().eqNullSafe(True).alias("is_integrated"),
    )


def link_to_first_usable(
    rows: DataFrame,
    hits: DataFrame,
    metrics: DataFrame,
    rules: MatchRules = DEFAULT_RULES,
) -> DataFrame:
    """Link each row to its best eligible hit with usable metrics, reporting the hit's 1-based rank as ``choice``."""
    ranked_ids = posexplode(sort_array("eligible", asc=False)["id"]).alias(
        "place", REPO_ID
    )
    candidates = materialize(
        attach_candidates(rows, hits, rules, "inner").select(ROW_ID, ranked_ids)
    )
    usable_candidates = skew_join(
        candidates, keep_usable_metrics(metrics), [REPO_ID], [ROW_ID], "inner"
    )
    best_candidates = usable_candidates.groupBy(ROW_ID).agg(
        F.min(struct("place", REPO_ID, "hf_likes", "hf_downloads")).alias("best")
    )
    return best_candidates.selectExpr(
        ROW_ID,
        f"best.{REPO_ID}",
        "best.place + 1 AS choice",
        "best.hf_likes",
        "best.hf_downloads",
    )


def summarize_linked_providers(
    rows: DataFrame,
    catalog: DataFrame,
    cache: DataFrame,
    responses: DataFrame,
    rules: MatchRules = DEFAULT_RULES,
) -> DataFrame:
    """Search, link, enrich and summarize per provider.

    A catalog link depends only on name and provider, so the raw rows are scanned once, pre-aggregated
    on that key, and never joined.
    """
    partial_aggs = {"n_rows": count("*")}
    for name in SUMMARY_MEASURES:
        value = finite_or_null(name).cast("double")
        partial_aggs |= {f"sum_{name}": F.sum(value), f"count_{name}": count(value)}
    models = rows.groupBy(*MODEL_KEY).agg(
        *[aggregate.alias(name) for name, aggregate in partial_aggs.items()]
    )

    links = materialize(
        with_link(candidates_per_model(models, catalog, rules), rules).drop(
            "query", "candidates"
        )
    )
    usable_metrics = keep_usable_metrics(refresh_cache(cache, links, responses))
    usable_links = skew_join(links, usable_metrics, [REPO_ID], MODEL_KEY, "left_semi")
    mean_aggs = [
        try_divide(F.sum(f"sum_{name}"), F.sum(f"count_{name}")).alias(f"avg_{name}")
        for name in SUMMARY_MEASURES
    ]
    count_aggs = [
        count_distinct(REPO_ID).alias("n_repos"),
        F.sum("n_rows").alias("n_rows"),
    ]
    return usable_links.groupBy("provider").agg(*count_aggs, *mean_aggs)
