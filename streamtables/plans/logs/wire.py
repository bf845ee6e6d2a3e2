"""Decode, compact, sequence, validate and archive raw topic dumps."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    length,
    struct,
    when,
    zeroifnull,
)

from streamtables.functions.binding import with_struct_fields
from streamtables.functions.instants import to_utc_date
from streamtables.functions.json_objects import parse_strict_object
from streamtables.functions.wire_bytes import decode_long, decode_text
from streamtables.operators.joins import small_table_join
from streamtables.operators.records import deduplicate_records, latest_per_key
from streamtables.operators.running import (
    RunningAggregate,
    previous_value,
    running_count,
    running_max,
    with_running,
)
from streamtables.operators.slices import plan_slices
from streamtables.session import materialize
from streamtables.sources.outputs import Snapshot
from streamtables.sources.readers import read_log
from streamtables.sources.schemas import TOPIC_SETTINGS_SCHEMA, WIRE_RECORD_SCHEMA
from streamtables.streaming.runs import AVAILABLE_NOW, TriggerConfig, StreamRun

SHARD_COLUMNS = ["topic", "shard"]
RECORD_ID_COLUMNS = [*SHARD_COLUMNS, "log_offset"]


def decode(records: DataFrame, settings: DataFrame) -> DataFrame:
    """Add `rec_key`, `text_value`, `long_value` and a `status` to each record.

    Statuses are checked in this order: unknown_format, bad_key, tombstone, bad_value, ok.
    Only records with status ok have a decoded value.
    """
    value_format = col("value_format")
    value = col("value_bytes")
    text = decode_text(value)
    is_text = (value_format == "string") | (
        (value_format == "json") & parse_strict_object(text).isNotNull()
    )
    decoded_fields = struct(
        decode_text(col("key_bytes")).alias("rec_key"),
        when(is_text, text).alias("text_value"),
        when(value_format == "long", decode_long(value)).alias("long_value"),
    )
    decoded = with_struct_fields(_with_settings(records, settings), decoded_fields)
    is_bad_key = col("key_bytes").isNotNull() & col("rec_key").isNull()
    is_known_format = value_format.isin("string", "long", "json").eqNullSafe(True)
    status = (
        when(~is_known_format, "unknown_format")
        .when(is_bad_key, "bad_key")
        .when(value.isNull(), "tombstone")
        .when(col("text_value").isNull() & col("long_value").isNull(), "bad_value")
        .otherwise("ok")
    )
    value_columns = {
        name: when(~is_bad_key, col(name)) for name in ("text_value", "long_value")
    }
    return decoded.withColumns({"status": status, **value_columns}).drop(
        "value_format", "cleanup_policy"
    )


def decode_dump(
    spark: SparkSession, source: str, settings: str, output: str, quarantine: str
) -> DataFrame:
    """Decode a dump to a typed log, quarantine invalid records and return each record's status."""
    raw_columns = {
        name: when(~_is_readable(), col(name)) for name in ("key_bytes", "value_bytes")
    }
    decoded = materialize(
        decode(*_read_dump(spark, source, settings)).withColumns(raw_columns), "decoded"
    )
    valid = decoded.filter(_is_readable()).drop("key_bytes", "value_bytes")
    invalid = decoded.filter(~_is_readable()).drop("text_value", "long_value")
    quarantined = Snapshot(spark, quarantine).publish(
        deduplicate_records(invalid, RECORD_ID_COLUMNS)
    )
    published = Snapshot(spark, output).publish(
        deduplicate_records(valid, RECORD_ID_COLUMNS)
    )
    report = published.unionByName(quarantined, allowMissingColumns=True)
    return report.select(
        *RECORD_ID_COLUMNS, "status", "rec_key", "text_value", "long_value"
    )


def clean(records: DataFrame, settings: DataFrame) -> DataFrame:
    """Deduplicate records and reduce compacted topics to the latest record per shard and key.

    One aggregation does both: it groups by key in compacted topics and by offset, which only
    duplicates share, in other topics. Compacted topics also drop null and tombstoned keys.
    """
    is_compacted = col("compacted")
    flagged = _with_settings(records, settings).select(*records.columns, _compacted())
    candidates = flagged.filter(
        ~is_compacted | col("key_bytes").isNotNull()
    ).withColumn("own_offset", when(~is_compacted, col("log_offset")))
    latest = latest_per_key(
        candidates, [*SHARD_COLUMNS, "own_offset", "key_bytes"], "log_offset"
    )
    return latest.filter(~is_compacted | col("value_bytes").isNotNull()).select(
        *records.columns
    )


def compact_dump(
    spark: SparkSession, source: str, settings: str, output: str
) -> DataFrame:
    """Apply each topic's cleanup policy to a dump and write a snapshot partitioned by topic."""
    retained = clean(*_read_dump(spark, source, settings))
    published = Snapshot(spark, output).publish_sorted(
        retained, ["topic"], ["shard", "log_offset"]
    )
    return _restore_empty_topic(published)


def assign_global_seq(records: DataFrame) -> DataFrame:
    """Assign a global, 1-based `seq` in time order, preserving offset order within each shard.

    Records are sorted by `stream_time`, the running maximum event time in their shard, so a late
    record still follows the records with lower offsets in that shard.
    """
    aggregates = {"stream_time": running_max(col("ts"))}
    with_stream_time = materialize(
        _with_running_per_shard(records, aggregates), "timed-records"
    )
    slices = plan_slices(with_stream_time, [], ["stream_time", *RECORD_ID_COLUMNS])
    return with_running(with_stream_time, slices, {"seq": running_count()})


def sequence_dump(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write the records of all topics and shards with a global, gapless `seq`."""
    return Snapshot(spark, output).publish(
        assign_global_seq(read_log(spark, source, WIRE_RECORD_SCHEMA))
    )


def as_record_logs(records: DataFrame, settings: DataFrame) -> DataFrame:
    """Convert a dump's decodable records to record logs with a `seq` comparable across topics.

    Long values are cast to decimal strings.
    """
    decoded = decode(assign_global_seq(records), settings).filter(_is_readable())
    value = coalesce("text_value", col("long_value").cast("string"))
    return decoded.select("topic", "seq", "ts", "rec_key", value.alias("rec_value"))


def unpack_dump(
    spark: SparkSession, source: str, settings: str, output: str
) -> DataFrame:
    """Write a dump as record logs that other jobs can read from `<output>/topic=<name>`."""
    logs = as_record_logs(*_read_dump(spark, source, settings))
    return _restore_empty_topic(Snapshot(spark, output).publish(logs, ["topic"]))


def find_multi_shard_keys(records: DataFrame, settings: DataFrame) -> DataFrame:
    """Find keys that span multiple shards of a topic, which makes ordering and deletes unsafe."""
    keyed_records = records.filter(col("key_bytes").isNotNull())
    shard_keys = keyed_records.groupBy(*SHARD_COLUMNS, "key_bytes").agg(
        F.max("ts").alias("last_ts")
    )
    key_stats = shard_keys.groupBy("topic", F.hex("key_bytes").alias("key_hex")).agg(
        count("*").alias("shard_count"),
        F.max(struct("last_ts", "shard")).alias("newest"),
    )
    multi_shard_keys = key_stats.filter(col("shard_count") > 1)
    return small_table_join(multi_shard_keys, settings, "topic", ["key_hex"]).select(
        "topic",
        "key_hex",
        "shard_count",
        col("newest.shard").alias("newest_shard"),
        _compacted(),
    )


def find_offset_gaps(records: DataFrame, settings: DataFrame) -> DataFrame:
    """Find missing offset ranges per shard, flagging compacted topics, where gaps are expected."""
    offset = col("log_offset")
    prev_offset = col("offset_before")
    offsets = _with_running_per_shard(
        records.select(*RECORD_ID_COLUMNS), {"offset_before": previous_value(offset)}
    )
    return _with_settings(offsets.filter(offset - prev_offset > 1), settings).select(
        *SHARD_COLUMNS,
        (prev_offset + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - prev_offset - 1).alias("missing_count"),
        _compacted(),
    )


def stream_archive(
    spark: SparkSession,
    source: str,
    output: str,
    state: str,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append a stream of raw records, unchanged, to an archive partitioned by topic and day.

    Range partitioning spreads a high-volume topic across many tasks, while a low-volume day
    still produces a single file per batch.
    """
    partition_columns = ["topic", "utc_day"]
    num_partitions = spark.sparkContext.defaultParallelism
    with StreamRun(spark, state, pace) as run:
        records = run.read(source, WIRE_RECORD_SCHEMA).withColumn(
            "utc_day", to_utc_date("ts")
        )
        repartitioned = records.repartitionByRange(
            num_partitions, *partition_columns, "shard", "log_offset"
        )
        run.append("archive", repartitioned, output, partition_columns)
    return _restore_empty_topic(
        read_log(spark, output, f"{WIRE_RECORD_SCHEMA}, utc_day date")
    )


def summarize_archive(archive: DataFrame) -> DataFrame:
    """Count the rows, null keys, null values and bytes in each archive partition."""
    key = col("key_bytes")
    value = col("value_bytes")
    return archive.groupBy("topic", "utc_day").agg(
        count("*").alias("row_count"),
        count_if(key.isNull()).alias("null_keys"),
        count_if(value.isNull()).alias("null_values"),
        F.sum(zeroifnull(length(key)) + zeroifnull(length(value))).alias("total_bytes"),
    )


def _is_readable() -> Column:
    return col("status").isin("ok", "tombstone")


def _read_dump(
    spark: SparkSession, source: str, settings: str
) -> tuple[DataFrame, DataFrame]:
    return read_log(spark, source, WIRE_RECORD_SCHEMA), read_log(
        spark, settings, TOPIC_SETTINGS_SCHEMA
    )


def _with_settings(records: DataFrame, settings: DataFrame) -> DataFrame:
    return small_table_join(records, settings, "topic", ["shard", "log_offset"])


def _compacted() -> Column:
    return col("cleanup_policy").eqNullSafe("compact").alias("compacted")


def _with_running_per_shard(
    records: DataFrame, aggregates: Mapping[str, RunningAggregate]
) -> DataFrame:
    return with_running(
        records,
        plan_slices(records, SHARD_COLUMNS, ["log_offset"]),
        aggregates,
        resent=True,
    )


def _restore_empty_topic(df: DataFrame) -> DataFrame:
    """Restore empty `topic` partition values, which Spark reads as null. No real topic is null."""
    return df.fillna({"topic": ""})
