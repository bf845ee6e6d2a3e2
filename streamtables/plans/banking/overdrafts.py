"""Detect overdrafts and compute balances when overdrawing withdrawals are declined."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    max_by,
    struct,
    when,
)

from streamtables.functions.binding import make_struct
from streamtables.functions.instants import parse_timestamp
from streamtables.operators.folds import (
    MIN_FOLD_SLICE_ROWS,
    STATE_AFTER,
    STATE_BEFORE,
    Fold,
    fold_by_key,
)
from streamtables.operators.regroup import DELTA
from streamtables.operators.running import running_max, running_sum, with_running
from streamtables.operators.slices import plan_slices
from streamtables.plans.banking.live_balances import balance_table
from streamtables.plans.banking.transactions import (
    plan_account_slices,
    parse_valid_records,
    valid_transactions,
)
from streamtables.session import materialize
from streamtables.sources.outputs import BATCH_ID, BatchLog
from streamtables.streaming.folds import fold_stream
from streamtables.streaming.runs import AVAILABLE_NOW, TriggerConfig, StreamRun
from streamtables.streaming.tables import UpsertTable

_TOTALS_SCHEMA = "account string, txn_count bigint, balance bigint, last_time timestamp"


def find_overdraft_episodes(log: DataFrame) -> DataFrame:
    """Find each run of consecutive transactions during which an account's balance was negative.

    Returns `start_seq`, `txn_count`, `lowest_balance` and `recovered_seq` (null if ongoing).
    """
    running_aggs = {"balance": running_sum(col("amount"))}
    running_balances = with_running(
        parse_valid_records(log), plan_account_slices(log), running_aggs, resent=True
    )

    is_overdrawn = col("balance") < 0
    was_overdrawn = col("balance") - col("amount") < 0
    episode_rows = materialize(
        running_balances.filter(is_overdrawn | was_overdrawn), "overdrawn-transactions"
    )
    episode_start = {"start_seq": running_max(when(~was_overdrawn, col("seq")))}
    return (
        with_running(
            episode_rows, plan_slices(episode_rows, ["account"], ["seq"]), episode_start
        )
        .groupBy("account", "start_seq")
        .agg(
            count_if(is_overdrawn).alias("txn_count"),
            F.min("balance").alias("lowest_balance"),
            F.max(when(~is_overdrawn, col("seq"))).alias("recovered_seq"),
        )
    )


def decline_below(floor: int = 0, opening_balance: int = 0) -> Fold:
    """Build a fold that declines any withdrawal that would leave the balance below `floor`."""
    zero = lit(0).cast("bigint")
    initial_state = make_struct(
        balance=zero + opening_balance,
        accepted_count=zero,
        declined_count=zero,
        first_declined_seq=lit(None).cast("bigint"),
    )

    def apply_transaction(state: Column, row: Column) -> Column:
        new_balance = state["balance"] + row["amount"]
        is_declined = (row["amount"] < 0) & (new_balance < floor)
        declined_seq = when(is_declined, row["seq"])
        return make_struct(
            balance=when(is_declined, state["balance"]).otherwise(new_balance),
            accepted_count=state["accepted_count"] + (~is_declined).cast("int"),
            declined_count=state["declined_count"] + is_declined.cast("int"),
            first_declined_seq=coalesce(state["first_declined_seq"], declined_seq),
        )

    def predict_end_state(
        start_state: Column, trial_start: Column, trial_end: Column
    ) -> Column:
        """Predict a slice's end state from a trial run.

        If the trial declined nothing, apply its net change to `start_state`. Otherwise, assume
        the end balance is independent of the start balance.
        """

        def apply_delta(field: str) -> Column:
            return start_state[field] + trial_end[field] - trial_start[field]

        has_declines = trial_end["declined_count"] > trial_start["declined_count"]
        clamped_balance = greatest(
            apply_delta("balance"), lit(min(floor, opening_balance))
        )
        first_declined_seq = when(has_declines, trial_end["first_declined_seq"])
        return make_struct(
            balance=when(has_declines, trial_end["balance"]).otherwise(clamped_balance),
            accepted_count=apply_delta("accepted_count"),
            declined_count=apply_delta("declined_count"),
            first_declined_seq=coalesce(
                start_state["first_declined_seq"], first_declined_seq
            ),
        )

    return Fold(initial_state, apply_transaction, predict_end_state)


def guarded_balances(log: DataFrame, rule: Fold | None = None) -> DataFrame:
    """Return each account's final state after applying `rule` (default: no overdrafts) in order."""
    slices = plan_account_slices(log, MIN_FOLD_SLICE_ROWS)
    folded = fold_by_key(parse_valid_records(log), slices, rule or decline_below(0))
    return folded.final_states().select("account", f"{STATE_AFTER}.*")


def declined_log(spark: SparkSession, location: str) -> BatchLog:
    """Return the `stream_declines` output log of declined withdrawals and their prior balances."""
    return BatchLog(
        spark, location, "seq bigint, account string, amount bigint, balance bigint"
    )


def stream_declines(
    spark: SparkSession,
    source: str,
    output: str,
    state: str,
    *,
    floor: int = 0,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Apply a stream of transactions in order, and log every withdrawal that would overdraw."""
    output_log = declined_log(spark, output)

    def publish_batch(transitions: DataFrame, batch_id: int) -> None:
        before = col(STATE_BEFORE)
        after = col(STATE_AFTER)
        declined = transitions.filter(
            after["declined_count"] > before["declined_count"]
        )
        output_log.append(batch_id, declined.withColumn("balance", before["balance"]))

    def read_transactions(ingest_run: StreamRun) -> DataFrame:
        return valid_transactions(ingest_run.read(source))

    with StreamRun(spark, state, pace) as run:
        fold_stream(
            run,
            read_transactions,
            "account",
            decline_below(floor),
            publish_batch,
            [output_log],
        )
    return output_log.read().drop(BATCH_ID)


def overdrawn_table(spark: SparkSession, location: str) -> UpsertTable:
    """Return the `stream_overdrawn` output table. A non-negative balance acts as a tombstone."""
    return UpsertTable(
        spark, location, _TOTALS_SCHEMA, ["account"], removed=col("balance") >= 0
    )


def stream_overdrawn(
    spark: SparkSession,
    balances: str,
    output: str,
    state: str,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a table of overdrawn accounts from the balance stream's changelog.

    Updates are versioned by `txn_count`, which always increases, so arrival order does not matter.
    """
    run = StreamRun(spark, state, pace)
    output_table = overdrawn_table(spark, output)
    balance_state = run.table(
        "balances", _TOTALS_SCHEMA, ["account"], version_by="txn_count"
    )

    def publish_batch(batch_id: int) -> None:
        changes_by_account = balance_state.before_and_after(batch_id).groupBy("account")
        current_totals = max_by(
            struct("txn_count", "balance", "last_time"), DELTA
        ).alias("now")
        affected_accounts = changes_by_account.agg(
            current_totals, F.min("balance").alias("lower")
        ).filter(col("lower") < 0)
        output_table.upsert(batch_id, affected_accounts.select("account", "now.*"))

    with run:
        changelog = run.read(balances, balance_table(spark, balances).changes.schema)
        updates = changelog.withColumn("last_time", parse_timestamp(col("last_time")))
        run.upsert(
            "balances",
            updates,
            balance_state,
            then=publish_batch,
            writes=[output_table.changes],
        )
    return output_table.read()
