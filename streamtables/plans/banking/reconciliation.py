"""Reconcile externally published balances against totals recomputed from the transaction log."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from streamtables.functions.binding import bind_once, with_struct_fields
from streamtables.functions.instants import parse_timestamp
from streamtables.functions.json_objects import as_integer, as_text, parse_strict_object
from streamtables.operators.quarantine import (
    REASON,
    accepted_rows,
    materialize_checked,
    rejected_rows,
)
from streamtables.operators.records import deduplicate_records, latest_per_key
from streamtables.plans.banking.balances import backfill_balances
from streamtables.session import work_folder
from streamtables.sources.outputs import Snapshot
from streamtables.sources.readers import read_log, spread

_PUBLISHED_COLUMNS = ["published_count", "published_balance", "published_time"]


def validate_updates(log: DataFrame) -> DataFrame:
    """Parse each balance update's fields (all null for tombstones) and add a `reason` if invalid."""
    value = col("rec_value")

    def extract_fields(parsed: Column) -> Column:
        return struct(
            parsed.isNotNull().alias("is_object"),
            as_integer(value, parsed, "count").alias("published_count"),
            as_integer(value, parsed, "balance").alias("published_balance"),
            parse_timestamp(as_text(parsed["time"])).alias("published_time"),
        )

    reason = (
        when(col("rec_key").isNull(), "null_key")
        .when(value.isNull(), None)
        .when(~col("is_object"), "not_json_object")
        .when(col("published_count").isNull(), "bad_count")
        .when(col("published_balance").isNull(), "bad_balance")
        .when(col("published_time").isNull(), "bad_time")
    )
    fields = bind_once(
        parse_strict_object(value, ["count", "balance", "time"]), extract_fields
    )
    return with_struct_fields(log, fields).withColumn(REASON, reason).drop("is_object")


def find_balance_mismatches(recomputed: DataFrame, updates: DataFrame) -> DataFrame:
    """Return accounts whose latest valid update differs from `recomputed`, labelled by `status`."""
    latest = latest_per_key(
        updates.select("rec_key", "seq", *_PUBLISHED_COLUMNS), ["rec_key"]
    )
    published = latest.dropna().select(
        col("rec_key").alias("account"), *_PUBLISHED_COLUMNS
    )
    recomputed_count = col("txn_count")
    published_count = col("published_count")
    status = (
        when(published_count.isNull(), "unpublished")
        .when(recomputed_count.isNull(), "unexpected")
        .when(published_count < recomputed_count, "behind")
        .when(published_count > recomputed_count, "ahead")
        .when(col("published_balance") != col("balance"), "balance_differs")
        .when(col("published_time") != col("last_time"), "time_differs")
    )
    compared = recomputed.join(published, "account", "full").select(
        "account",
        status.alias("status"),
        "txn_count",
        "balance",
        "last_time",
        *_PUBLISHED_COLUMNS,
    )
    return compared.dropna(subset="status")


def reconcile_balances(
    spark: SparkSession, transactions: str, published: str, output: str, quarantine: str
) -> DataFrame:
    """Report accounts whose published balances do not match the transaction log.

    Invalid records are written to the `transactions` and `published` tables under `quarantine`.
    """
    recomputed = backfill_balances(
        spark, transactions, work_folder(spark, "recount"), f"{quarantine}/transactions"
    )
    updates = materialize_checked(validate_updates(spread(read_log(spark, published))))
    Snapshot(spark, f"{quarantine}/published").publish(
        deduplicate_records(rejected_rows(updates))
    )
    return Snapshot(spark, output).publish(
        find_balance_mismatches(recomputed, accepted_rows(updates))
    )
