"""Ingest text files into logs, deduplicate and shard logs, and relay them to a broker."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from streamtables.functions.wire_bytes import encode_long, encode_text
from streamtables.operators.records import deduplicate_records
from streamtables.operators.running import running_count, with_running
from streamtables.operators.slices import plan_slices
from streamtables.session import materialize
from streamtables.sources.broker import Topic, is_topic
from streamtables.sources.outputs import BATCH_ID, BatchLog, Snapshot
from streamtables.sources.readers import read_log
from streamtables.sources.schemas import RECORD_SCHEMA
from streamtables.streaming.ordered import RecordOrder, foreach_range
from streamtables.streaming.runs import AVAILABLE_NOW, TriggerConfig, StreamRun


def stream_text_files(
    spark: SparkSession,
    source: str,
    output: str,
    state: str,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest text files arriving in a directory, appending each line as a record with a null key.

    `ts` is the file's modification time, and `seq` is assigned in order of `ts`, file path and
    `line_no`. A leading byte order mark is excluded from a file's first line.
    """
    log = BatchLog(spark, output, f"{RECORD_SCHEMA}, file string, line_no bigint")

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        # A task reads each file split sequentially, so IDs are consecutive and in line order.
        lines = materialize(
            batch.withColumn("id", monotonically_increasing_id()), "lines"
        )
        base_seq = log.notes(batch_id - 1)["lines"] if batch_id else 0
        numbered = _number_lines(lines).withColumn("seq", col("seq") + base_seq)
        log.append(batch_id, numbered, lines=base_seq + lines.count())

    with StreamRun(spark, state, pace) as run:
        lines = run.read(source, "rec_value string", file_format="text").select(
            col("_metadata.file_modification_time").alias("ts"),
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("piece"),
            lit(None).cast("string").alias("rec_key"),
            "rec_value",
        )
        run.each_batch("lines", lines, append_batch, [log])
    return log.read().drop(BATCH_ID)


def stream_first_copies(
    spark: SparkSession,
    source: str,
    output: str,
    state: str,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Write a deduplicated copy of a log, dropping duplicates no matter how late they arrive."""
    with StreamRun(spark, state, pace) as run:
        run.append("first_copies", deduplicate_records(run.read(source)), output)
    return read_log(spark, output)


def assign_shards(log: DataFrame, shards: int) -> DataFrame:
    """Deduplicate records and assign a `shard` by key hash and a gapless `log_offset` within it.

    Records with a null key are distributed by the hash of their `seq`.
    """
    if shards < 1:
        raise ValueError(f"A log needs at least one shard, not {shards}.")
    sharded = log.withColumn("shard", pmod(_routing_hash(), shards).cast("int"))
    slices = plan_slices(sharded, ["shard"], ["seq", "rec_key"])
    numbered = with_running(sharded, slices, {"place": running_count()}, resent=True)
    return numbered.withColumn("log_offset", col("place") - 1).drop("place")


def write_shards(
    spark: SparkSession, source: str, output: str, *, shards: int = 3
) -> DataFrame:
    """Write a log as one directory per shard, with a key's records in one shard in offset order."""
    records = assign_shards(read_log(spark, source), shards)
    return Snapshot(spark, output).publish_sorted(records, ["shard"], ["log_offset"])


def topic_log(spark: SparkSession, location: str) -> BatchLog:
    """Return a file-backed topic of binary records with their `shard`, `log_offset` and `seq`."""
    schema = (
        "shard int, log_offset bigint, seq bigint, key_bytes binary, value_bytes binary"
    )
    return BatchLog(spark, location, schema)


def relay_to_topic(
    spark: SparkSession,
    source: str,
    topic: str,
    state: str,
    *,
    key_column: str = "rec_key",
    value_column: str = "rec_value",
    order_column: str = "seq",
    long_values: bool = False,
    shards: int = 3,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Deliver a record log, or a stream's published updates, to a topic, preserving per-key order.

    The topic is a broker topic, or a directory with `shards` shards whose records are returned. A
    key's updates are ordered by `order_column`, such as batch_id or a monotonically increasing
    count. Keys are encoded as UTF-8, as are values unless `long_values` is set. After a crash the
    last range is redelivered to the broker in order, so a key's latest update still arrives last.
    """
    run = StreamRun(spark, state, pace)
    shards = run.remember("shards", shards)
    file_topic = topic_log(spark, f"{state}/topic" if is_topic(topic) else topic)
    value_type, encode_value = (
        ("bigint", encode_long) if long_values else ("string", encode_text)
    )
    schema = f"{order_column} bigint, {key_column} string, {value_column} {value_type}"
    encoded_columns = {
        "key_bytes": encode_text(col("rec_key")),
        "value_bytes": encode_value(col("rec_value")),
    }

    def read_source(ingest_run: StreamRun) -> DataFrame:
        records = ingest_run.read(source, schema).select(
            order_column, key_column, value_column
        )
        return deduplicate_records(
            records.toDF("seq", "rec_key", "rec_value"), ["seq", "rec_key"]
        )

    def send_to_broker(records: DataFrame, batch_id: int) -> None:
        # A broker only preserves order per producer, so send a key's records from one partition.
        partitioned = records.repartition(_routing_hash()).sortWithinPartitions("seq")
        Topic.at(topic).send(partitioned.withColumns(encoded_columns))

    def write_to_files(records: DataFrame, batch_id: int) -> None:
        base_offset = file_topic.notes(batch_id - 1)["records"] if batch_id else 0
        columns = {**encoded_columns, "log_offset": col("log_offset") + base_offset}
        sharded = assign_shards(records, shards).withColumns(columns)
        file_topic.append(batch_id, sharded, records=base_offset + records.count())

    with run:
        deliver, sinks = (
            (send_to_broker, []) if is_topic(topic) else (write_to_files, [file_topic])
        )
        foreach_range(run, read_source, RecordOrder("rec_key"), deliver, sinks)
    return file_topic.read().drop(BATCH_ID)


def _routing_hash() -> Column:
    key = col("rec_key")
    return when(key.isNull(), xxhash64("seq")).otherwise(xxhash64(key))


def _number_lines(lines: DataFrame) -> DataFrame:
    """Add 1-based `line_no` and `seq` columns. The windows process only one row per file split."""
    by_split = lines.groupBy("ts", "file", "piece")
    split_stats = by_split.agg(count("*").alias("size"), F.max("id").alias("last"))
    end_positions = {
        "line_no": F.sum("size").over(Window.partitionBy("file").orderBy("piece")),
        "seq": F.sum("size").over(Window.orderBy("ts", "file", "piece")),
    }
    joined = lines.join(
        split_stats.withColumns(end_positions).drop("ts"), ["file", "piece"]
    )
    return joined.withColumns(
        {name: col(name) - col("last") + col("id") for name in end_positions}
    )
