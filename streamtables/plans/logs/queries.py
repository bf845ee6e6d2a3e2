"""Queries that run the log jobs on the record logs and `wire_records` in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.plans.logs import delivery, reports, wire
from streamtables.session import work_folder
from streamtables.sources.readers import read_table, table_path
from streamtables.sources.schemas import TOPIC_SETTINGS_SCHEMA, WIRE_RECORD_SCHEMA

DUMP = "wire_records"
SETTINGS = "topic_settings"
RECORD_LOGS = (
    "text_lines",
    "colour_lines",
    "transaction_log",
    "profile_log",
    "purchase_log",
)


def decode_wire_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each record in the dump into typed columns, or report why decoding failed."""
    work_dir = work_folder(spark, "decoded-records")
    sources = table_path(data_dir, DUMP), table_path(data_dir, SETTINGS)
    return wire.decode_dump(
        spark, *sources, f"{work_dir}/typed", f"{work_dir}/quarantine"
    )


def compact_wire_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each topic's cleanup policy and return the retained records, hex-encoded."""
    sources = table_path(data_dir, DUMP), table_path(data_dir, SETTINGS)
    retained = wire.compact_dump(
        spark, *sources, work_folder(spark, "compacted-topics")
    )
    hex_columns = (
        F.hex(f"{part}_bytes").alias(f"{part}_hex") for part in ("key", "value")
    )
    return retained.select(*wire.RECORD_ID_COLUMNS, "ts", *hex_columns)


def sequence_wire_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each record a global sequence number across all topics and shards."""
    output = work_folder(spark, "sequenced-records")
    sequenced = wire.sequence_dump(spark, table_path(data_dir, DUMP), output)
    return sequenced.select(*wire.RECORD_ID_COLUMNS, "stream_time", "seq")


def unpack_wire_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the dump into one record log per topic, with global sequence numbers."""
    sources = table_path(data_dir, DUMP), table_path(data_dir, SETTINGS)
    return wire.unpack_dump(spark, *sources, work_folder(spark, "topic-logs"))


def wire_split_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that occur in more than one shard of their topic."""
    records = read_table(spark, data_dir, DUMP, WIRE_RECORD_SCHEMA)
    return wire.find_multi_shard_keys(
        records, read_table(spark, data_dir, SETTINGS, TOPIC_SETTINGS_SCHEMA)
    )


def wire_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing offset ranges in each shard."""
    records = read_table(spark, data_dir, DUMP, WIRE_RECORD_SCHEMA)
    return wire.find_offset_gaps(
        records, read_table(spark, data_dir, SETTINGS, TOPIC_SETTINGS_SCHEMA)
    )


def stream_archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole dump into an archive and summarize it by topic and day."""
    work_dir = work_folder(spark, "archive")
    source = table_path(data_dir, DUMP)
    archive = wire.stream_archive(
        spark, source, f"{work_dir}/archive", f"{work_dir}/state"
    )
    return wire.summarize_archive(archive)


def stream_dedup_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the transaction log into a new log, dropping duplicates caused by retries."""
    work_dir = work_folder(spark, "first-copies")
    source = table_path(data_dir, "transaction_log")
    return delivery.stream_first_copies(
        spark, source, f"{work_dir}/log", f"{work_dir}/state"
    )


def write_keyed_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the purchase log to three shards and read it back."""
    source = table_path(data_dir, "purchase_log")
    output = work_folder(spark, "shards")
    return delivery.write_shards(spark, source, output, shards=3).drop("ts")


def stream_relay_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay the published balances to a three-shard topic and return its records."""
    work_dir = work_folder(spark, "relay")
    source = table_path(data_dir, "published_balance_log")
    relayed = delivery.relay_to_topic(
        spark, source, f"{work_dir}/topic", f"{work_dir}/state", shards=3
    )
    hex_columns = (
        F.hex(f"{part}_bytes").alias(f"{part}_hex") for part in ("key", "value")
    )
    return relayed.select("seq", *hex_columns, "shard", "log_offset")


def log_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicates, nulls, maximum value size and key skew for each record log."""
    return reports.health_report(
        {name: read_table(spark, data_dir, name) for name in RECORD_LOGS}
    )


def log_lateness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of event-time lateness for each record log."""
    return reports.lateness_report(
        {name: read_table(spark, data_dir, name) for name in RECORD_LOGS}
    )
