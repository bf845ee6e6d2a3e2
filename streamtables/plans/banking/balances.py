"""Batch jobs on the transaction log: account totals, balance history and daily statements.

A balance is the 64-bit sum of an account's amounts. No transactions are declined here, so it can be
negative. In ANSI mode, an overflow fails the job instead of wrapping around.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    timestamp_seconds,
    when,
)

from streamtables.functions.instants import to_utc_date
from streamtables.operators.quarantine import QUARANTINE_COLUMNS, REASON
from streamtables.operators.records import deduplicate_records
from streamtables.operators.running import (
    RunningAggregate,
    running_count,
    running_max,
    running_sum,
    with_running,
)
from streamtables.plans.banking.transactions import (
    plan_account_slices,
    validate_transactions,
    parse_valid_records,
    valid_transactions,
)
from streamtables.session import cached, meanwhile
from streamtables.sources.outputs import Snapshot
from streamtables.sources.readers import read_log, spread

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def account_totals(transactions: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate `txn_count`, `balance` and `last_time` per account, for a batch or a stream."""
    return transactions.groupBy("account", *extra_keys).agg(
        count("*").alias("txn_count"),
        F.sum("amount").alias("balance"),
        F.max(_account_time()).alias("last_time"),
    )


def running_totals() -> dict[str, RunningAggregate]:
    """Return the columns of `account_totals` as running aggregates."""
    return {
        "txn_count": running_count(),
        "balance": running_sum(col("amount")),
        "last_time": running_max(_account_time()),
    }


def changelog(log: DataFrame) -> DataFrame:
    """Return each transaction with its account's running totals, computed in arrival order."""
    records = parse_valid_records(log, "made_at")
    return with_running(
        records, plan_account_slices(log), running_totals(), resent=True
    ).drop("made_at")


def totals_and_rejects(log: DataFrame, strict: bool = False) -> DataFrame:
    """Compute `account_totals` for a batch or a stream, with one extra group per rejected record.

    This parses the log only once for both outputs, and the result is small enough to cache.
    """
    validated = validate_transactions(spread(log), strict)
    reject = when(col(REASON).isNotNull(), struct(*QUARANTINE_COLUMNS)).alias("reject")
    records = validated.select(
        "seq", col("rec_key").alias("account"), "amount", "made_at", reject
    )
    return account_totals(deduplicate_records(records), "reject")


def split_rejects(combined: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of `totals_and_rejects` into account totals and rejected records."""
    is_reject = col("reject").isNotNull()
    return combined.filter(~is_reject).drop("reject"), combined.filter(
        is_reject
    ).select("reject.*")


def backfill_balances(
    spark: SparkSession,
    source: str,
    output: str,
    quarantine: str,
    *,
    strict: bool = False
) -> DataFrame:
    """Rebuild each account's transaction count, balance and latest timestamp from the full log."""
    with cached(totals_and_rejects(read_log(spark, source), strict)) as combined:
        totals, rejects = split_rejects(combined)
        with meanwhile(spark, lambda: Snapshot(spark, quarantine).publish(rejects)):
            return Snapshot(spark, output).publish(totals)


def daily_statements(log: DataFrame) -> DataFrame:
    """Compute opening balance, deposits, withdrawals and closing balance per account and day.

    Transactions are assigned to UTC days by event time, however late they arrive. Daily totals are
    computed first, so an account's window has one row per day regardless of transaction volume.
    """
    amount = col("amount")
    daily_totals = (
        valid_transactions(log, "made_at")
        .groupBy("account", to_utc_date("made_at").alias("utc_day"))
        .agg(
            count("*").alias("txn_count"),
            F.sum(greatest(amount, lit(0))).alias("deposits"),
            F.sum(greatest(-amount, lit(0))).alias("withdrawals"),
        )
    )
    net_change = col("deposits") - col("withdrawals")
    closing_balance = F.sum(net_change).over(
        Window.partitionBy("account").orderBy("utc_day")
    )
    return daily_totals.withColumn("closing_balance", closing_balance).select(
        "account",
        "utc_day",
        "txn_count",
        (col("closing_balance") - net_change).alias("opening_balance"),
        "deposits",
        "withdrawals",
        "closing_balance",
    )


def write_statements(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Overwrite the daily account statements, partitioned by day."""
    statements = daily_statements(read_log(spark, source))
    return Snapshot(spark, output).publish_sorted(statements, ["utc_day"], ["account"])


def amount_quantiles(
    log: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Estimate percentiles of the amounts sent on each UTC day, using mergeable sketches."""
    fractions = [percentile / 100 for percentile in percentiles]
    daily_stats = (
        valid_transactions(log, "ts")
        .groupBy(to_utc_date("ts").alias("utc_day"))
        .agg(
            count("*").alias("txn_count"),
            percentile_approx("amount", fractions, _QUANTILE_ACCURACY).alias("amounts"),
        )
    )
    by_percentile = explode(map_from_arrays(lit(list(percentiles)), "amounts"))
    exploded = daily_stats.select(
        "utc_day", "txn_count", by_percentile.alias("pct", "amount")
    )
    return exploded.select("utc_day", "pct", "txn_count", "amount")


def _account_time() -> Column:
    """Clamp `made_at` to the Unix epoch or later, since an account's `last_time` starts there."""
    return greatest("made_at", timestamp_seconds(lit(0)))
