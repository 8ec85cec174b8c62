"""Repository popularity metrics: parse hub responses and build the cache and history from them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    equal_null,
    isnotnull,
    isnull,
    max_by,
    struct,
    try_divide,
    try_subtract,
    when,
)

from specloom.functions.hub_answers import (
    HTTP_OK,
    STATUS_OK,
    parse_counts,
    parse_status,
)
from specloom.functions.text import null_if_blank
from specloom.operators.frames import with_computed
from specloom.operators.ordering import max_before, min_before, with_running_aggregates
from specloom.operators.skew import HotKeys, broadcast_if_small
from specloom.schema import METRICS_SCHEMA, POPULARITY_SCHEMA, REPO_ID, ROW_ID
from specloom.workspace import materialize

ENTRY_FIELDS = ("hf_status", *POPULARITY_SCHEMA)


def answer_order() -> Column:
    """Return a sort key that orders responses by fetch time, breaking ties by ``response_id``."""
    return struct("fetched_at", "response_id")


def parse_metrics(responses: DataFrame) -> DataFrame:
    """Replace ``status_code`` and ``body`` with the parsed status, like and download counts, and ``is_malformed``."""
    status_code = col("status_code")
    parsed = with_computed(responses, _counts=parse_counts(status_code, col("body")))
    return parsed.withColumns(
        {
            "hf_status": parse_status(status_code),
            "hf_likes": col("_counts.likes"),
            "hf_downloads": col("_counts.downloads"),
            "hf_downloads_all_time": col("_counts.downloadsAllTime"),
            "is_malformed": (status_code == HTTP_OK) & isnull("_counts"),
        }
    ).drop("status_code", "body", "_counts")


def is_usable() -> Column:
    """Return whether an entry has a successful status and a non-null download count. Zero is a valid count."""
    return (col("hf_status") == STATUS_OK) & isnotnull("hf_downloads")


def keep_usable_metrics(df: DataFrame) -> DataFrame:
    """Filter to rows with usable metrics."""
    return df.filter(is_usable())


def missing_keys(keys: DataFrame, cache: DataFrame) -> DataFrame:
    """Return the cache misses in ``keys``, which must have one row per repository."""
    return keys.join(cache, REPO_ID, "left_anti")


def fetch_responses(responses: DataFrame, selected_ids: DataFrame) -> DataFrame:
    """Return deduplicated responses for ``selected_ids``. Small id sets are broadcast to avoid shuffling other bodies."""
    response_ids = broadcast_if_small(selected_ids.select("response_id"))
    return responses.join(response_ids, "response_id", "left_semi").dropDuplicates(
        ["response_id"]
    )


def lookup_metrics(keys: DataFrame, responses: DataFrame) -> DataFrame:
    """Build a cache entry for each key from its earliest response, which is identified without reading ``body``."""
    earliest = responses.groupBy(REPO_ID).agg(
        F.min(answer_order())["response_id"].alias("response_id")
    )
    return parse_metrics(
        fetch_responses(responses, earliest.join(keys, REPO_ID, "left_semi"))
    ).select(*METRICS_SCHEMA)


def new_entries(cache: DataFrame, links: DataFrame, responses: DataFrame) -> DataFrame:
    """Build cache entries for linked repositories that have a response but are not cached yet."""
    repo_ids = links.select(REPO_ID).dropna().distinct()
    return lookup_metrics(missing_keys(repo_ids, cache), responses)


def refresh_cache(
    cache: DataFrame, links: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return the cache with ``new_entries`` appended. Existing entries, including failures, are never updated."""
    return cache.unionByName(new_entries(cache, links, responses))


def changed_entries(cache: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each repository's latest usable metrics if they are not cached or differ from the cached entry."""
    usable_metrics = keep_usable_metrics(parse_metrics(responses))
    latest = usable_metrics.groupBy(REPO_ID).agg(
        max_by(struct(*ENTRY_FIELDS), answer_order()).alias("entry")
    )
    cached = cache.select(REPO_ID, struct(*ENTRY_FIELDS).alias("cached"))
    return (
        latest.join(cached, REPO_ID, "left")
        .filter("entry IS DISTINCT FROM cached")
        .select(REPO_ID, "entry.*")
    )


def _popularity_snapshots(responses: DataFrame) -> DataFrame:
    """Return likes and downloads per repository and fetch time, from the usable response with the highest id."""
    grouped_metrics = keep_usable_metrics(parse_metrics(responses)).groupBy(
        REPO_ID, "fetched_at"
    )
    return materialize(
        grouped_metrics.agg(
            *[
                max_by(name, "response_id").alias(name)
                for name in ("hf_likes", "hf_downloads")
            ]
        )
    )


def popularity_history(responses: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per period in which a repository's likes and downloads were unchanged."""
    snapshots = _popularity_snapshots(responses)
    hot_keys = HotKeys.of(snapshots, [REPO_ID])
    counts = struct("hf_likes", "hf_downloads")
    lag_aggs = {"previous": max_before(struct("fetched_at", counts.alias("counts")))}
    changes = with_running_aggregates(
        snapshots, [REPO_ID], ["fetched_at"], lag_aggs, hot_keys
    ).filter(~counts.eqNullSafe(col("previous.counts")))
    changes = materialize(changes) if hot_keys else changes
    periods = with_running_aggregates(
        changes,
        [REPO_ID],
        [desc("fetched_at")],
        {"valid_to": min_before("fetched_at")},
        hot_keys,
    )
    return periods.select(
        REPO_ID,
        col("fetched_at").alias("valid_from"),
        "valid_to",
        "hf_likes",
        "hf_downloads",
        try_subtract("hf_downloads", "previous.counts.hf_downloads").alias(
            "download_change"
        ),
    )


def downloads_as_of(rows: DataFrame, responses: DataFrame) -> DataFrame:
    """As-of join each row to its repository's latest snapshot at or before ``observed_at``.

    Rows and snapshots are unioned into one timeline per repository, and the latest snapshot is
    forward-filled. A range join would pair every row with every earlier snapshot.
    """
    snapshots = _popularity_snapshots(responses).select(
        REPO_ID,
        col("fetched_at").alias("at"),
        struct("fetched_at", "hf_downloads").alias("reading"),
    )
    observations = rows.select(
        ROW_ID, null_if_blank(REPO_ID).alias(REPO_ID), col("observed_at").alias("at")
    )
    timeline = observations.unionByName(snapshots, allowMissingColumns=True)
    # Nulls sort first: a snapshot precedes rows with the same timestamp, and rows with no timestamp precede all snapshots.
    forward_filled = with_running_aggregates(
        timeline, [REPO_ID], ["at", ROW_ID], {"latest": max_before("reading")}
    )
    return forward_filled.filter(isnotnull(ROW_ID)).selectExpr(
        ROW_ID, REPO_ID, "latest.fetched_at", "latest.hf_downloads AS downloads_as_of"
    )


def cache_drift(cache: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compare each cache entry with the catalog and classify its ``state`` as gone, moved, retry, changed or current."""
    is_unchanged = equal_null("hf_likes", "likes") & equal_null(
        "hf_downloads", "downloads"
    )
    state = (
        when(isnull("id"), "gone")
        .when(isnotnull("moved_to"), "moved")
        .when(col("hf_status") != STATUS_OK, "retry")
        .when(~is_unchanged, "changed")
        .otherwise("current")
    )
    download_delta = (col("downloads").cast("decimal(20)") - col("hf_downloads")).cast(
        "double"
    )
    return cache.join(catalog, col(REPO_ID) == col("id"), "left").select(
        REPO_ID,
        state.alias("state"),
        col("hf_downloads").alias("cached_downloads"),
        col("downloads").alias("current_downloads"),
        try_divide(download_delta, "hf_downloads").alias("relative_change"),
    )
