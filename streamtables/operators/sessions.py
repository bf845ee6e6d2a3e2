"""Merge each key's activity intervals into sessions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from streamtables.functions.instants import (
    MICROS_PER_SECOND,
    micros_between,
    period_start,
)


def merge_spans(
    spans: DataFrame, key: str, count_column: str, gap_seconds: int
) -> DataFrame:
    """Merge `(first_ts, last_ts)` spans at most `gap_seconds` apart, summing `count_column`.

    A single event is a zero-length span, and existing sessions can be merged with new events.
    Spans that start in the same `gap_seconds` time bucket always share a session. They are
    pre-aggregated before the shuffle, so a key's window grows with time range, not row count.
    """
    session_aggs = [
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum(count_column).alias(count_column),
    ]
    bucket = period_start("first_ts", gap_seconds).alias("_period")
    buckets = spans.groupBy(key, bucket).agg(*session_aggs)

    window = Window.partitionBy(key).orderBy("first_ts")
    previous_end = F.max("last_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = (
        micros_between(previous_end, "first_ts") > gap_seconds * MICROS_PER_SECOND
    )
    sessionized = buckets.withColumn("_opens", is_new_session).withColumn(
        "_session", count_if("_opens").over(window)
    )
    return sessionized.groupBy(key, "_session").agg(*session_aggs).drop("_session")
