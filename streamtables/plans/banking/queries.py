"""Run the banking jobs on `transaction_log` and related tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from streamtables.plans.banking import (
    anomalies,
    audits,
    balance_groups,
    balances,
    drawdowns,
    live_balances,
    overdrafts,
    payers,
    publishing,
    reconciliation,
    repairs,
    segments,
    transactions,
)
from streamtables.session import work_folder
from streamtables.sources.readers import read_table, table_path

LOG = "transaction_log"


def parse_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid transactions into a typed table."""
    work_dir = work_folder(spark, "typed-transactions")
    source = table_path(data_dir, LOG)
    return transactions.write_typed_table(
        spark, source, f"{work_dir}/typed", f"{work_dir}/quarantine"
    )


def quarantine_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid transaction records with their rejection reasons."""
    output = work_folder(spark, "rejected-transactions")
    return transactions.write_quarantine(spark, table_path(data_dir, LOG), output).drop(
        "ts"
    )


def publish_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all teller entries and return the resulting transaction log."""
    source = table_path(data_dir, "teller_entries")
    output = work_folder(spark, "transaction-log")
    return publishing.publish_entries(spark, source, output).drop("ts")


def generate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a reproducible table of random transactions with the same row count as `orders`."""
    row_count = read_table(spark, data_dir, "orders", "o_orderkey bigint").count()
    return publishing.generate_table(
        spark, row_count, work_folder(spark, "random-transactions")
    )


def bank_balance_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each account's transaction count, balance and latest timestamp in one batch."""
    work_dir = work_folder(spark, "balance-backfill")
    source = table_path(data_dir, LOG)
    return balances.backfill_balances(
        spark, source, f"{work_dir}/balances", f"{work_dir}/quarantine"
    )


def balance_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account's running count, balance and latest timestamp after each transaction."""
    return balances.changelog(read_table(spark, data_dir, LOG))


def daily_account_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a statement for each account and day with at least one transaction."""
    output = work_folder(spark, "statements")
    return balances.write_statements(spark, table_path(data_dir, LOG), output)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, quartiles and tail quantiles of each day's amounts."""
    return balances.amount_quantiles(read_table(spark, data_dir, LOG))


def bank_balance_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full log and return each account's latest published balance."""
    work_dir = work_folder(spark, "balance-stream")
    return live_balances.stream_balances(
        spark,
        table_path(data_dir, LOG),
        f"{work_dir}/balances",
        f"{work_dir}/quarantine",
        f"{work_dir}/state",
    )


def stream_hourly_account_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full log and return each account's hourly transaction count and net amount."""
    work_dir = work_folder(spark, "hourly-totals")
    source = table_path(data_dir, LOG)
    return live_balances.stream_hourly_totals(
        spark, source, f"{work_dir}/hours", f"{work_dir}/state"
    )


def balance_resume_from_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balances from a batch snapshot of the history plus a stream of the last week."""
    work_dir = work_folder(spark, "resumed-balances")
    source = table_path(data_dir, LOG)
    snapshot = f"{work_dir}/snapshot"
    live_balances.write_snapshot(spark, source, snapshot)
    return live_balances.resume_from_snapshot(
        spark, source, snapshot, f"{work_dir}/balances", f"{work_dir}/state"
    )


def stream_coalesced_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the balance changelog, coalesced per account and ten-minute period."""
    work_dir = work_folder(spark, "coalesced-updates")
    source = table_path(data_dir, LOG)
    return live_balances.stream_coalesced_updates(
        spark, source, f"{work_dir}/updates", f"{work_dir}/state"
    )


def stream_balance_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full log and return the account count and total per balance band of 1000."""
    work_dir = work_folder(spark, "balance-bands")
    source = table_path(data_dir, LOG)
    return balance_groups.stream_bands(
        spark, source, f"{work_dir}/bands", f"{work_dir}/state"
    )


def stream_balance_by_colour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the transaction and colour logs and return the total balance per favourite colour."""
    work_dir = work_folder(spark, "balance-by-colour")
    sources = table_path(data_dir, LOG), table_path(data_dir, "colour_lines")
    return balance_groups.stream_by_colour(
        spark, *sources, f"{work_dir}/totals", f"{work_dir}/state"
    )


def overdraft_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each period during which an account's balance was negative."""
    return overdrafts.find_overdraft_episodes(read_table(spark, data_dir, LOG))


def ordered_balance_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's balance, declining withdrawals that would overdraw it."""
    return overdrafts.guarded_balances(read_table(spark, data_dir, LOG))


def stream_declined_withdrawals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log and return each withdrawal that would have overdrawn its account."""
    work_dir = work_folder(spark, "declined-withdrawals")
    source = table_path(data_dir, LOG)
    return overdrafts.stream_declines(
        spark, source, f"{work_dir}/declined", f"{work_dir}/state"
    )


def balance_drawdown_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's totals, peak balance and maximum drawdown."""
    states = drawdowns.compute_drawdowns(read_table(spark, data_dir, LOG))
    return states.drop("lowest_balance", "lowest_seq")


def stream_overdrawn_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overdrawn accounts with a second stream that consumes the balance changelog."""
    work_dir = work_folder(spark, "overdrawn-accounts")
    balances_path = f"{work_dir}/balances"
    source = table_path(data_dir, LOG)
    live_balances.stream_balances(
        spark, source, balances_path, f"{work_dir}/quarantine", f"{work_dir}/state"
    )
    return overdrafts.stream_overdrawn(
        spark, balances_path, f"{work_dir}/overdrawn", f"{work_dir}/second-state"
    )


def stream_payer_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each transaction record with its payer's profile as of the send time."""
    work_dir = work_folder(spark, "payer-profiles")
    sources = table_path(data_dir, LOG), table_path(data_dir, "profile_log")
    return payers.stream_with_payers(
        spark, *sources, f"{work_dir}/log", f"{work_dir}/state"
    ).drop("ts")


def reconcile_published_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose published balance differs from the recomputed totals."""
    work_dir = work_folder(spark, "reconciliation")
    sources = table_path(data_dir, LOG), table_path(data_dir, "published_balance_log")
    outputs = f"{work_dir}/differences", f"{work_dir}/quarantine"
    return reconciliation.reconcile_balances(spark, *sources, *outputs)


def repair_quarantined_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair quarantined transactions where possible and return them from the replay log."""
    work_dir = work_folder(spark, "repairs")
    source = table_path(data_dir, LOG)
    replayed = repairs.replay_mended(
        spark, source, f"{work_dir}/replays", f"{work_dir}/quarantine"
    )
    return transactions.validate_transactions(replayed).select(
        col("original_seq").alias("seq"),
        col("seq").alias("replay_seq"),
        col("rec_key").alias("account"),
        "repairs",
        "amount",
        "made_at",
    )


def balance_resend_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error in each balance if re-sent transactions were not deduplicated."""
    return audits.audit_duplicate_impact(read_table(spark, data_dir, LOG))


def balance_wraparounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts whose balance has overflowed a 32-bit integer, with the wrapped value."""
    return audits.find_balance_overflows(read_table(spark, data_dir, LOG))


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's features and assign it to one of five segments."""
    work_dir = work_folder(spark, "account-segments")
    source = table_path(data_dir, LOG)
    return segments.segment_accounts(
        spark, source, f"{work_dir}/segments", f"{work_dir}/model"
    )


def unusual_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the last week's transactions for anomalies against baselines from earlier weeks."""
    work_dir = work_folder(spark, "unusual-transactions")
    source = table_path(data_dir, LOG)
    model_path = f"{work_dir}/habits"
    anomalies.learn_habits(spark, source, model_path)
    return anomalies.stream_scores(
        spark, source, model_path, f"{work_dir}/scores", f"{work_dir}/state"
    )
