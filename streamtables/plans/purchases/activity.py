"""Buyer activity: sessionization and rolling distinct buyer counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, explode, lit, sequence, when

from streamtables.functions.instants import MINUTE_SECONDS, to_utc_date
from streamtables.functions.sketches import (
    distinct_estimate,
    distinct_sketch,
    merge_sketches,
)
from streamtables.operators.records import filter_complete_records, deduplicate_records
from streamtables.operators.sessions import merge_spans
from streamtables.sources.outputs import Snapshot
from streamtables.sources.readers import read_log
from streamtables.streaming.runs import AVAILABLE_NOW, TriggerConfig, StreamRun
from streamtables.streaming.tables import UpsertTable


def session_table(spark: SparkSession, location: str) -> UpsertTable:
    """Return the output table of `stream_sessions`. A count of 0 marks a superseded session."""
    schema = (
        "rec_key string, first_ts timestamp, last_ts timestamp, purchase_count bigint"
    )
    is_superseded = col("purchase_count") == 0
    return UpsertTable(
        spark, location, schema, ["rec_key", "first_ts"], removed=is_superseded
    )


def stream_sessions(
    spark: SparkSession,
    source: str,
    output: str,
    state: str,
    *,
    gap_seconds: int = 30 * MINUTE_SECONDS,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a table of buyer sessions, split on inactivity gaps longer than `gap_seconds`.

    Spark's streaming session windows need a watermark and would drop late purchases. Instead, each
    batch is merged with its buyers' existing sessions, so a late purchase can extend or merge them.
    """
    sessions = session_table(spark, output)

    def merge_batch(purchases: DataFrame, batch_id: int) -> None:
        existing = sessions.read(batch_id - 1, among=purchases.select("rec_key"))
        combined = existing.unionByName(purchases)
        merged = merge_spans(combined, "rec_key", "purchase_count", gap_seconds)
        previous_counts = existing.select(
            *sessions.keys, col("purchase_count").alias("stored_count")
        )
        joined = merged.join(previous_counts, sessions.keys, "full").fillna(0)
        sessions.upsert(
            batch_id, joined.filter(col("purchase_count") != col("stored_count"))
        )

    with StreamRun(spark, state, pace) as run:
        intervals = _purchase_times(run.read(source)).select(
            "rec_key",
            col("ts").alias("first_ts"),
            col("ts").alias("last_ts"),
            lit(1).alias("purchase_count"),
        )
        run.each_batch("sessions", intervals, merge_batch, [sessions.changes])
    return sessions.read()


def daily_summaries(log: DataFrame) -> DataFrame:
    """Compute `purchase_count` and a distinct `buyers` sketch (at most 128 KiB) per UTC day."""
    by_day = _purchase_times(log).groupBy(to_utc_date("ts").alias("utc_day"))
    buyer_sketch = distinct_sketch("rec_key").alias("buyers")
    return by_day.agg(count("*").alias("purchase_count"), buyer_sketch)


def rolling_buyers(
    summaries: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct buyers over trailing windows using only the `daily_summaries` output."""
    age = col("age")

    def estimate_buyers(days: int) -> Column:
        merged_sketch = merge_sketches(when(age < days, col("buyers")))
        return distinct_estimate(merged_sketch).alias(f"buyers_{days}d")

    daily_count = F.sum(when(age == 0, col("purchase_count"))).alias("purchase_count")
    return (
        summaries.withColumn(
            "age", explode(sequence(lit(0), lit(max(window_days) - 1)))
        )
        .groupBy(date_add("utc_day", age).alias("utc_day"))
        .agg(daily_count, *map(estimate_buyers, window_days))
        .dropna(subset="purchase_count")
    )


def summarize_buyers(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write a small buyer summary per day and use these to estimate rolling distinct buyers."""
    return rolling_buyers(
        Snapshot(spark, output).publish(daily_summaries(read_log(spark, source)))
    )


def _purchase_times(log: DataFrame) -> DataFrame:
    return deduplicate_records(filter_complete_records(log).drop("rec_value"))
