"""Data quality reports for checking record logs before running jobs on them."""

import functools
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    min_by,
    octet_length,
    struct,
    when,
)

from streamtables.functions.instants import (
    DAY_SECONDS,
    HOUR_SECONDS,
    MICROS_PER_SECOND,
    MINUTE_SECONDS,
    micros_between,
)
from streamtables.operators.running import running_max, with_running
from streamtables.operators.slices import plan_slices

# Inclusive upper bound of each lateness band, in seconds. Anything later is "longer".
_LATENESS_BANDS = {
    "on_time": 0,
    "minute": MINUTE_SECONDS,
    "hour": HOUR_SECONDS,
    "day": DAY_SECONDS,
}


def health_report(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Report duplicates, nulls, maximum value size, key cardinality and hottest key per log."""
    key = col("rec_key")
    value_size = col("value_bytes")
    record_count = col("records")
    key_stats = (
        _union_logs(logs)
        .groupBy(
            "log_name", "seq", "rec_key", octet_length("rec_value").alias("value_bytes")
        )
        .agg(count("*").alias("rows"))
        .groupBy("log_name", "rec_key")
        .agg(
            F.sum("rows").alias("rows"),
            count("*").alias("records"),
            count_if(value_size.isNull()).alias("null_values"),
            F.max(value_size).alias("value_bytes"),
        )
    )
    # Add a placeholder row per log so that empty logs still appear in the report.
    log_names = key_stats.sparkSession.range(1).select(
        explode(lit(list(logs))).alias("log_name")
    )
    top_key_order = when(key.isNotNull(), struct(-record_count, key))
    return (
        key_stats.unionByName(log_names, allowMissingColumns=True)
        .groupBy("log_name")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(record_count).alias("record_count"),
            F.sum(when(key.isNull(), record_count)).alias("null_keys"),
            F.sum("null_values").alias("null_values"),
            count(key).alias("distinct_keys"),
            min_by(key, top_key_order).alias("top_key"),
            min_by(record_count, top_key_order).alias("top_key_records"),
            F.max(value_size).cast("bigint").alias("max_value_bytes"),
        )
        .fillna(
            0,
            [
                "row_count",
                "record_count",
                "null_keys",
                "null_values",
                "top_key_records",
            ],
        )
    )


def lateness_report(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Count records per log and lateness band, relative to the running maximum event time."""
    event_times = _union_logs(logs).select("log_name", "seq", "ts")
    slices = plan_slices(event_times, ["log_name"], ["seq"])
    records = with_running(
        event_times, slices, {"newest": running_max(col("ts"))}, resent=True
    )

    lateness_micros = micros_between("ts", "newest")
    bands = [
        when(lateness_micros <= max_seconds * MICROS_PER_SECOND, band)
        for band, max_seconds in _LATENESS_BANDS.items()
    ]
    return records.groupBy(
        "log_name", coalesce(*bands, lit("longer")).alias("band")
    ).agg(
        count("*").alias("record_count"),
        call_function("div", F.max(lateness_micros), lit(1000)).alias(
            "max_lateness_ms"
        ),
    )


def _union_logs(logs: Mapping[str, DataFrame]) -> DataFrame:
    named_logs = (log.withColumn("log_name", lit(name)) for name, log in logs.items())
    return functools.reduce(lambda acc, df: acc.unionByName(df), named_logs)
