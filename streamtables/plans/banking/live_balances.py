"""Maintain account balances from a transaction stream with exactly-once semantics.

The guarantee relies on three mechanisms. Re-sent records are deduplicated by record identity.
Totals are held in Spark's state store, which is checkpointed with the source offsets. Output is
committed by micro-batch ID, so a batch replayed after a crash is not published twice.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, max_by, struct, zeroifnull

from streamtables.functions.instants import HOUR_SECONDS, format_timestamp, period_start
from streamtables.functions.json_objects import to_json_object
from streamtables.operators.quarantine import REASON
from streamtables.operators.records import sent_before, get_lookback_start
from streamtables.operators.running import running_max, with_running
from streamtables.operators.slices import plan_slices
from streamtables.plans.banking.balances import (
    account_totals,
    running_totals,
    split_rejects,
    totals_and_rejects,
)
from streamtables.plans.banking.transactions import valid_transactions
from streamtables.session import meanwhile
from streamtables.sources.outputs import BatchLog, Snapshot
from streamtables.sources.readers import read_log
from streamtables.sources.schemas import RECORD_SCHEMA
from streamtables.streaming.ordered import RecordOrder, foreach_range
from streamtables.streaming.runs import AVAILABLE_NOW, TriggerConfig, StreamRun
from streamtables.streaming.tables import SEED_BATCH, UpsertTable


def balance_table(spark: SparkSession, location: str) -> UpsertTable:
    """Return the `stream_balances` output table, which reads as the latest update per account."""
    schema = "account string, txn_count bigint, balance bigint, last_time string, balance_json string"
    return UpsertTable(spark, location, schema, ["account"])


def stream_balances(
    spark: SparkSession,
    source: str,
    output: str,
    quarantine: str,
    state: str,
    *,
    strict: bool = False,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each account's count, balance and latest timestamp, and publish updates as JSON."""
    balances = balance_table(spark, output)
    quarantine_log = BatchLog(spark, quarantine, f"{RECORD_SCHEMA}, {REASON} string")
    balance_json = to_json_object(
        count=col("txn_count"), balance=col("balance"), time=col("last_time")
    )

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals, rejects = split_rejects(batch_df)
        updates = totals.withColumn("last_time", format_timestamp("last_time"))
        with meanwhile(spark, lambda: quarantine_log.append(batch_id, rejects)):
            balances.upsert(batch_id, updates.withColumn("balance_json", balance_json))

    with StreamRun(spark, state, pace) as run:
        aggregates = totals_and_rejects(run.read(source), strict)
        run.each_batch(
            "balances", aggregates, publish_batch, [balances.changes, quarantine_log]
        )
    return balances.read()


def hourly_table(spark: SparkSession, location: str) -> UpsertTable:
    """Return the `stream_hourly_totals` output table."""
    schema = "account string, hour_start timestamp, txn_count bigint, net_amount bigint"
    return UpsertTable(spark, location, schema, ["account", "hour_start"])


def stream_hourly_totals(
    spark: SparkSession,
    source: str,
    output: str,
    state: str,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each account's transaction count and net amount per event-time hour.

    There is no watermark, so a late record always updates the totals for its hour.
    """
    output_table = hourly_table(spark, output)
    with StreamRun(spark, state, pace) as run:
        totals = (
            valid_transactions(run.read(source), "made_at")
            .groupBy(
                "account", period_start("made_at", HOUR_SECONDS).alias("hour_start")
            )
            .agg(count("*").alias("txn_count"), F.sum("amount").alias("net_amount"))
        )
        run.upsert("hours", totals, output_table)
    return output_table.read()


def write_snapshot(
    spark: SparkSession, source: str, output: str, *, open_days: int = 7
) -> DataFrame:
    """Write a snapshot of totals, excluding the log's last `open_days` days, to seed a stream.

    The cutoff is committed with the totals. It is based on send time, so `open_days` must cover
    the maximum record lateness.
    """
    log = read_log(spark, source)
    cutoff = get_lookback_start(log, open_days)
    totals = (
        valid_transactions(log.filter(sent_before(cutoff)))
        .groupBy("account")
        .agg(
            count("*").alias("snapshot_count"),
            F.sum("amount").alias("snapshot_balance"),
        )
    )
    return Snapshot(spark, output).publish(totals, cut=cutoff)


def resumed_table(spark: SparkSession, location: str) -> UpsertTable:
    """Return the `resume_from_snapshot` output table, with snapshot and overall totals."""
    schema = (
        "account string, snapshot_count bigint, snapshot_balance bigint, "
        "txn_count bigint, balance bigint"
    )
    return UpsertTable(spark, location, schema, ["account"])


def resume_from_snapshot(
    spark: SparkSession,
    source: str,
    snapshot: str,
    output: str,
    state: str,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Stream balance updates on top of a snapshot without reprocessing history.

    The first run seeds the output table with the snapshot and its cutoff, so a newer snapshot
    cannot affect the running job. Records before the cutoff are filtered out in the scan.
    """
    balances = resumed_table(spark, output)
    snapshot_table = Snapshot(spark, snapshot)
    version = snapshot_table.version()
    opening_totals = {
        "txn_count": col("snapshot_count"),
        "balance": col("snapshot_balance"),
    }
    metadata = balances.seed(
        snapshot_table.read(version).withColumns(opening_totals),
        **snapshot_table.notes(version),
    )

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        snapshot_totals = balances.read(
            SEED_BATCH, among=batch_df.select("account")
        ).drop(*opening_totals)
        joined = batch_df.join(snapshot_totals, "account", "left").fillna(0)
        totals = {name: col(name) + opening for name, opening in opening_totals.items()}
        balances.upsert(batch_id, joined.withColumns(totals))

    with StreamRun(spark, state, pace) as run:
        recent_records = run.read(source).filter(~sent_before(metadata["cut"]))
        totals = account_totals(valid_transactions(recent_records, "made_at")).drop(
            "last_time"
        )
        run.each_batch("balances", totals, publish_batch, [balances.changes])
    return balances.read()


def coalesced_table(spark: SparkSession, location: str) -> UpsertTable:
    """Return the `stream_coalesced_updates` output table; its `changes` hold the changelog."""
    schema = (
        "account string, seq bigint, period_start timestamp, merged_count bigint, "
        "txn_count bigint, balance bigint, last_time timestamp"
    )
    return UpsertTable(spark, location, schema, ["account"], version_by="txn_count")


def stream_coalesced_updates(
    spark: SparkSession,
    source: str,
    output: str,
    state: str,
    *,
    period_seconds: int = 600,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Publish a balance changelog that coalesces each account's updates within a period.

    Periods are based on the latest send time seen for the account, so replaying a backlog gives
    as detailed a changelog as a live run. Each update holds the exact totals after transaction
    `seq`, and `merged_count` is the number of transactions it covers. Updates are not buffered:
    a period that spans two micro-batches gets an update from each.
    """
    output_table = coalesced_table(spark, output)
    running_aggs = {
        **running_totals(),
        "period_start": running_max(period_start("ts", period_seconds)),
    }
    cumulative_cols = {
        **{
            name: col(name) + zeroifnull(f"stored.{name}")
            for name in ("txn_count", "balance")
        },
        **{
            name: greatest(name, f"stored.{name}")
            for name in ("last_time", "period_start")
        },
    }

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        running_balances = with_running(
            batch_df, plan_slices(batch_df, ["account"], ["seq"]), running_aggs
        )
        coalesced = running_balances.groupBy("account", "period_start").agg(
            count("*").alias("merged_count"),
            max_by("balance", "seq").alias("balance"),
            *(F.max(name).alias(name) for name in ("seq", "txn_count", "last_time")),
        )
        stored = output_table.read(batch_id - 1, among=batch_df.select("account"))
        previous_state = stored.select(
            "account", struct(*cumulative_cols).alias("stored")
        )
        output_table.upsert(
            batch_id,
            coalesced.join(previous_state, "account", "left").withColumns(
                cumulative_cols
            ),
        )

    def read_transactions(ingest_run: StreamRun) -> DataFrame:
        return valid_transactions(ingest_run.read(source), "ts", "made_at")

    with StreamRun(spark, state, pace) as run:
        foreach_range(
            run,
            read_transactions,
            RecordOrder("account"),
            publish_batch,
            [output_table.changes],
        )
    return output_table.changes.read()
