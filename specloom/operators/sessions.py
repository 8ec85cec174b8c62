"""Sessionize events by key without sorting the individual events."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, when

from specloom.functions.times import is_later_by, period_number
from specloom.operators.skew import skew_join


def with_session_start(
    events: DataFrame, key: str, time_col: str, event_id_col: str, gap: timedelta
) -> DataFrame:
    """Add ``started_at``, the start time of each event's session. Inactivity longer than ``gap`` ends a session.

    Events in the same time bucket of length ``gap`` always share a session, so only the buckets are sorted.
    The number of buckets per key is bounded by the time span, regardless of the number of events.
    """
    bucketed = events.withColumn("_period", period_number(time_col, gap))
    buckets = bucketed.groupBy(key, "_period").agg(
        F.min(time_col).alias("first"), F.max(time_col).alias("last")
    )
    window = Window.partitionBy(key).orderBy("_period")
    is_same_session = is_later_by("first", lag("last").over(window), gap).eqNullSafe(
        False
    )
    session_starts = buckets.withColumn("opens", when(~is_same_session, col("first")))
    sessions = session_starts.select(
        key, "_period", F.max("opens").over(window).alias("started_at")
    )
    return skew_join(
        bucketed, sessions, [key, "_period"], spread_by=[event_id_col]
    ).drop("_period")
