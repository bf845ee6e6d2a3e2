"""Streaming, batch and incremental word counts over a text log.

Lines are split with `tokens`, so a line that is empty or starts with punctuation yields an empty
token, which is counted unless `drop_empty` is set.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, posexplode

from streamtables.functions.text import tokens, words
from streamtables.functions.wire_bytes import (
    decode_long,
    decode_text,
    encode_long,
    encode_text,
)
from streamtables.operators.quarantine import reject_null_rows
from streamtables.operators.running import running_count, with_running
from streamtables.operators.slices import plan_slices
from streamtables.session import materialize, meanwhile
from streamtables.sources.outputs import Snapshot
from streamtables.sources.readers import read_log, spread
from streamtables.sources.schemas import RECORD_SCHEMA
from streamtables.streaming.runs import AVAILABLE_NOW, TriggerConfig, StreamRun
from streamtables.streaming.tables import UpsertTable


def tokenize(lines: DataFrame) -> DataFrame:
    """Return one row per token: the line's `seq`, the zero-based position `pos`, and `word`."""
    return lines.select("seq", posexplode(tokens("rec_value")).alias("pos", "word"))


def count_words(
    lines: DataFrame, text_column: str = "rec_value", drop_empty: bool = False
) -> DataFrame:
    """Count `occurrences` per `word` in a batch or stream. Common words are aggregated map-side."""
    tokenizer = words if drop_empty else tokens
    tokens_df = spread(lines.select(text_column)).select(
        explode(tokenizer(text_column)).alias("word")
    )
    return tokens_df.groupBy("word").agg(count("*").alias("occurrences"))


def count_changelog(lines: DataFrame) -> DataFrame:
    """Return each token with the `running_count` of its word, including the current occurrence."""
    tokens_df = materialize(tokenize(spread(lines)), "tokens")
    slices = plan_slices(tokens_df, ["word"], ["seq", "pos"])
    return with_running(tokens_df, slices, {"running_count": running_count()})


def count_table(spark: SparkSession, location: str) -> UpsertTable:
    """Return the output table of `stream_counts`; reads give the latest count per word."""
    return UpsertTable(spark, location, "word string, occurrences bigint", ["word"])


def stream_counts(
    spark: SparkSession,
    source: str,
    output: str,
    quarantine: str,
    state: str,
    *,
    drop_empty: bool = False,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Keep a running count of every word in a stream of lines, and publish the changed counts."""
    counts = count_table(spark, output)
    with StreamRun(spark, state, pace) as run:
        lines = run.read(source)
        run.upsert("counts", count_words(lines, drop_empty=drop_empty), counts)
        run.append(
            "quarantine", reject_null_rows(lines, "rec_value", "null_line"), quarantine
        )
    return counts.read()


def backfill_counts(
    spark: SparkSession,
    source: str,
    output: str,
    quarantine: str,
    *,
    schema: str = RECORD_SCHEMA,
    text_column: str = "rec_value",
    drop_empty: bool = False,
) -> DataFrame:
    """Count every word in one column of a stored table, and overwrite the count table."""
    source_df = read_log(spark, source, schema)
    rejected_df = reject_null_rows(source_df, text_column, "null_text")
    with meanwhile(spark, lambda: Snapshot(spark, quarantine).publish(rejected_df)):
        return Snapshot(spark, output).publish(
            count_words(source_df, text_column, drop_empty)
        )


def add_load(table: Snapshot, lines: DataFrame, load_id: str) -> DataFrame:
    """Merge the word counts of `lines` into a stored table, unless `load_id` was already applied.

    The new counts and the list of load IDs are committed atomically, so resubmitting a load is
    idempotent, even after other loads. Alongside `occurrences`, the table stores the count before
    the latest load (`previous_count`) and the count added by that load (`added_count`).
    """
    applied_load_ids = table.notes().get("loads", []) if table.exists() else []
    if load_id in applied_load_ids:
        return table.read()
    partial_counts = count_words(lines).withColumn("added", col("occurrences"))
    if table.exists():
        existing_counts = table.read().select(
            "word", "occurrences", lit(0).alias("added")
        )
        partial_counts = partial_counts.unionByName(existing_counts)
    merged = partial_counts.groupBy("word").agg(
        F.sum(col("occurrences") - col("added")).alias("previous_count"),
        F.sum("added").alias("added_count"),
        F.sum("occurrences").alias("occurrences"),
    )
    return table.publish(merged, loads=[*applied_load_ids, load_id])


def merge_load(
    spark: SparkSession, source: str, output: str, load_id: str
) -> DataFrame:
    """Merge an incremental load into a stored word count table, applying each `load_id` only once."""
    return add_load(Snapshot(spark, output), read_log(spark, source), load_id)


def write_encoded_counts(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write word counts as binary records with UTF-8 keys and 8-byte big-endian values."""
    records = count_words(read_log(spark, source)).select(
        encode_text(col("word")).alias("key_bytes"),
        encode_long(col("occurrences")).alias("value_bytes"),
    )
    return Snapshot(spark, output).publish(records)


def decode_counts(records: DataFrame) -> DataFrame:
    """Decode binary records into `word` and `occurrences`, alongside their raw bytes in hex."""
    return records.select(
        decode_text(col("key_bytes")).alias("word"),
        decode_long(col("value_bytes")).alias("occurrences"),
        F.hex("key_bytes").alias("key_hex"),
        F.hex("value_bytes").alias("value_hex"),
    )
