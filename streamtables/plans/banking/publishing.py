"""Publish typed entries to a transaction log as JSON records, or generate synthetic entries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    lit,
    pmod,
    timestamp_millis,
    unix_millis,
    xxhash64,
)

from streamtables.functions.instants import format_timestamp
from streamtables.functions.json_objects import to_json_object
from streamtables.operators.records import deduplicate_records
from streamtables.sources.files import Location
from streamtables.sources.outputs import Snapshot
from streamtables.sources.readers import read_log
from streamtables.sources.schemas import TELLER_ENTRY_SCHEMA

# Fictitious account names for synthetic transactions.
SAMPLE_ACCOUNTS = ("ALDER", "BIRCH", "CEDAR", "HAZEL", "MAPLE", "ROWAN")

_MAX_AMOUNT = 1000
_START_TIMESTAMP = "2024-01-01T00:00:00Z"
_INTERVAL_MILLIS = 100


def as_records(entries: DataFrame) -> DataFrame:
    """Convert typed entries to log records keyed by account, with the transaction as JSON."""
    payload = to_json_object(
        name=col("account_name"), amount=col("amount"), time=format_timestamp("made_at")
    )
    return entries.select(
        col("entry_id").alias("seq"),
        col("made_at").alias("ts"),
        col("account_name").alias("rec_key"),
        payload.alias("rec_value"),
    )


def append_entries(entries: DataFrame, log: str) -> DataFrame:
    """Append entries not already in the log at `log`, and return the full log.

    The log is a plain Parquet directory that the balance jobs can read or stream. Entries are
    anti-joined against it, so a retry also completes a partial write. The join reads only the
    part of the log that overlaps the entries' ID range.
    """
    spark = entries.sparkSession
    new_entries = deduplicate_records(entries, ["entry_id"])
    if Location(spark, log).exists():
        min_id, max_id = entries.agg(F.min("entry_id"), F.max("entry_id")).first()
        existing_ids = spark.read.schema("seq bigint").parquet(log)
        ids_in_range = existing_ids.filter(col("seq").between(min_id, max_id))
        new_entries = new_entries.join(
            ids_in_range, col("entry_id") == col("seq"), "left_anti"
        )
    as_records(new_entries).write.mode("append").parquet(log)
    return read_log(spark, log)


def publish_entries(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Idempotently append typed entries to a transaction log as keyed JSON records."""
    return append_entries(read_log(spark, source, TELLER_ENTRY_SCHEMA), output)


def random_transactions(
    spark: SparkSession, rows: int, seed: int, accounts: Sequence[str] = SAMPLE_ACCOUNTS
) -> DataFrame:
    """Generate transactions numbered 1 to `rows`, spaced 100 ms apart.

    Accounts and amounts (1 to 1000) are sampled uniformly by hashing the seed and `seq`, so the
    result is deterministic regardless of partitioning or task retries.
    """

    def sample_int(salt: str, upper_bound: int) -> Column:
        return pmod(xxhash64(lit(f"{salt}:{seed}"), "id"), upper_bound).cast("int")

    start_millis = unix_millis(lit(_START_TIMESTAMP).cast("timestamp"))
    return spark.range(1, rows + 1).select(
        col("id").alias("seq"),
        get(lit(list(accounts)), sample_int("account", len(accounts))).alias("account"),
        (sample_int("amount", _MAX_AMOUNT) + 1).alias("amount"),
        timestamp_millis(start_millis + (col("id") - 1) * _INTERVAL_MILLIS).alias(
            "made_at"
        ),
    )


def generate_table(
    spark: SparkSession,
    rows: int,
    output: str,
    *,
    seed: int = 42,
    log: str | None = None,
) -> DataFrame:
    """Write a reproducible table of random transactions, and publish it to `log` if given."""
    transactions = Snapshot(spark, output).publish(
        random_transactions(spark, rows, seed)
    )
    if log:
        append_entries(
            transactions.toDF("entry_id", "account_name", "amount", "made_at"), log
        )
    return transactions
