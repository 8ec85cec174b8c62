"""Streaming jobs for the hub's repository responses, which may arrive late or be duplicated."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    struct,
)

from specloom.functions.hub_answers import HTTP_OK, HTTP_RATE_LIMITED
from specloom.functions.text import extract_namespace
from specloom.functions.times import is_later_by, utc_hour
from specloom.jobs.outputs import resolve_output_dir
from specloom.operators.frames import value_range, within_range_of
from specloom.operators.sessions import with_session_start
from specloom.operators.skew import skew_join
from specloom.plans.metrics import ENTRY_FIELDS, parse_metrics
from specloom.schema import REPO_ID
from specloom.sources.batch_table import BATCH, BatchTable
from specloom.sources.tables import stream_table
from specloom.streaming.runner import run_stream, upsert_stream
from specloom.workspace import materialize

LATE_ARRIVAL_THRESHOLD = timedelta(hours=24)
EPISODE_GAP = timedelta(minutes=30)

RATE_LIMITED_RESPONSE_SCHEMA = {
    "response_id": "bigint",
    "namespace": "string",
    REPO_ID: "string",
    "fetched_at": "timestamp",
}
EPISODE_KEY = ["namespace", "started_at"]
EPISODE_SCHEMA = {
    "namespace": "string",
    "started_at": "timestamp",
    "ended_at": "timestamp",
    "n_responses": "bigint",
    "n_repos": "bigint",
}


def stream_metrics_cache(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the latest response for each repository. A late-arriving older response never overwrites it."""
    metrics = parse_metrics(
        stream_table(spark, data_dir, "repo_responses", files_per_batch)
    )
    latest = metrics.groupBy(REPO_ID).agg(
        F.max(struct("fetched_at", "response_id", *ENTRY_FIELDS)).alias("latest")
    )
    entries = latest.select(
        REPO_ID,
        *[f"latest.{name}" for name in (*ENTRY_FIELDS, "response_id", "fetched_at")],
    )
    return upsert_stream(
        entries, [REPO_ID], f"{resolve_output_dir(spark, out_dir)}/stream_metrics_cache"
    )


def stream_fetch_health(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count errors, rate-limited responses and responses arriving over a day late, per UTC hour of fetch time."""
    responses = stream_table(spark, data_dir, "repo_responses", files_per_batch)
    deduped = responses.select(
        "response_id", "fetched_at", "landed_at", "status_code"
    ).dropDuplicates(["response_id"])
    hourly_counts = deduped.groupBy(utc_hour("fetched_at").alias("hour_start")).agg(
        count("*").alias("n_responses"),
        count_if(col("status_code") != HTTP_OK).alias("n_errors"),
        count_if(col("status_code") == HTTP_RATE_LIMITED).alias("n_rate_limited"),
        count_if(is_later_by("landed_at", "fetched_at", LATE_ARRIVAL_THRESHOLD)).alias(
            "n_late"
        ),
    )
    health = hourly_counts.withColumn(
        "error_rate", col("n_errors") / col("n_responses")
    )
    return upsert_stream(
        health,
        ["hour_start"],
        f"{resolve_output_dir(spark, out_dir)}/stream_fetch_health",
    )


def stream_rate_limit_episodes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Detect rate-limit episodes per namespace, whose failures would otherwise stay cached indefinitely.

    An episode is a session of HTTP 429 responses with gaps of at most 30 minutes. Responses are stored in a table
    rather than in streaming state, so a late response can merge two episodes and a skewed namespace can span tasks.
    """
    stream_dir = f"{resolve_output_dir(spark, out_dir)}/stream_rate_limit_episodes"
    history = BatchTable(spark, f"{stream_dir}/refusals", RATE_LIMITED_RESPONSE_SCHEMA)
    episodes = BatchTable(spark, f"{stream_dir}/table", EPISODE_SCHEMA, EPISODE_KEY)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Duplicates share the original's fetch time, so deduplication only needs to scan that time range.
        existing_responses = history.read(
            batch_id - 1, where=within_range_of(batch_df, "fetched_at")
        )
        history.write(
            batch_df.distinct().join(existing_responses, "response_id", "left_anti"),
            batch_id,
        )
        new_responses = history.read(batch_id, where=col(BATCH) == batch_id)
        changes = (
            _compute_episode_changes(
                new_responses, history.read(batch_id), episodes, batch_id
            )
            if batch_id
            else _build_episodes(new_responses)
        )
        episodes.write(changes, batch_id)

    responses = stream_table(spark, data_dir, "repo_responses", files_per_batch)
    rate_limited = responses.filter(col("status_code") == HTTP_RATE_LIMITED).withColumn(
        "namespace", extract_namespace(REPO_ID)
    )
    run_stream(
        rate_limited.select(*RATE_LIMITED_RESPONSE_SCHEMA), stream_dir, process_batch
    )
    return _drop_tombstones(episodes.read())


def _build_episodes(responses: DataFrame) -> DataFrame:
    sessions = with_session_start(
        responses, "namespace", "fetched_at", "response_id", EPISODE_GAP
    )
    return sessions.groupBy(*EPISODE_KEY).agg(
        F.max("fetched_at").alias("ended_at"),
        count("*").alias("n_responses"),
        count_distinct(REPO_ID).alias("n_repos"),
    )


def _compute_episode_changes(
    new_responses: DataFrame,
    all_responses: DataFrame,
    episodes: BatchTable,
    batch_id: int,
) -> DataFrame:
    """Recompute the episodes within ``EPISODE_GAP`` of the new responses' time range.

    An episode that was merged into another becomes a tombstone containing only its key.
    """
    new_ranges = materialize(
        _get_namespace_time_ranges(new_responses, "fetched_at", "fetched_at")
    )
    # Pushing this filter down is safe: an episode's end time only increases, or becomes null when it is merged.
    min_fetched_at, _ = value_range(new_ranges, "first")
    is_recent = col("ended_at") >= (min_fetched_at and min_fetched_at - EPISODE_GAP)
    recent_episodes = _drop_tombstones(
        episodes.read(batch_id - 1, where=is_recent | isnull("ended_at"))
    )
    is_within_gap = ~(
        is_later_by("first", "ended_at", EPISODE_GAP)
        | is_later_by("started_at", "last", EPISODE_GAP)
    )
    affected_episodes = materialize(
        skew_join(
            recent_episodes, new_ranges, ["namespace"], ["started_at"], "inner"
        ).filter(is_within_gap)
    )
    merged_ranges = materialize(
        _get_namespace_time_ranges(
            new_ranges.unionByName(
                _get_namespace_time_ranges(affected_episodes, "started_at", "ended_at")
            ),
            "first",
            "last",
        )
    )
    time_filter = within_range_of(
        merged_ranges.selectExpr("explode(array(first, last)) AS fetched_at"),
        "fetched_at",
    )
    candidate_responses = skew_join(
        all_responses.filter(time_filter),
        merged_ranges,
        ["namespace"],
        ["response_id"],
        "inner",
    )
    affected_responses = materialize(
        candidate_responses.filter("fetched_at BETWEEN first AND last")
    )
    return _build_episodes(affected_responses).join(
        affected_episodes.select(*EPISODE_KEY), EPISODE_KEY, "full"
    )


def _get_namespace_time_ranges(df: DataFrame, first: str, last: str) -> DataFrame:
    return df.groupBy("namespace").agg(
        F.min(first).alias("first"), F.max(last).alias("last")
    )


def _drop_tombstones(episodes: DataFrame) -> DataFrame:
    return episodes.filter(isnotnull("ended_at"))
