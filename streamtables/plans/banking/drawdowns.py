"""Maximum drawdown per account: the largest decline from a previous peak balance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import greatest, least, lit, timestamp_seconds, when

from streamtables.functions.binding import make_struct
from streamtables.operators.folds import (
    MIN_FOLD_SLICE_ROWS,
    STATE_AFTER,
    Fold,
    fold_by_key,
)
from streamtables.plans.banking.transactions import (
    plan_account_slices,
    parse_valid_records,
)


def drawdown_fold() -> Fold:
    """Build a fold that tracks an account's totals, peak balance and maximum drawdown.

    The state also tracks the minimum balance, which makes it mergeable: any segment of
    transactions can be folded from the initial state and then merged into the preceding state.
    """
    zero = lit(0).cast("bigint")
    null_seq = lit(None).cast("bigint")
    initial = make_struct(
        txn_count=zero,
        balance=zero,
        last_time=timestamp_seconds(zero),
        peak_balance=zero,
        max_drawdown=zero,
        drawdown_seq=null_seq,
        lowest_balance=zero,
        lowest_seq=null_seq,
    )

    def apply_transaction(state: Column, row: Column) -> Column:
        amount = row["amount"]
        row_state = {
            "txn_count": lit(1),
            "balance": amount,
            "last_time": row["made_at"],
            "peak_balance": amount,
            "max_drawdown": -amount,
            "drawdown_seq": row["seq"],
            "lowest_balance": amount,
            "lowest_seq": row["seq"],
        }
        return _merge_states(state, row_state)

    return Fold(
        initial,
        apply_transaction,
        lambda state, _, segment: _merge_states(state, segment),
    )


def compute_drawdowns(log: DataFrame, fold: Fold | None = None) -> DataFrame:
    """Fold each account's `seq`, `amount` and `made_at` in order and return its final state."""
    slices = plan_account_slices(log, MIN_FOLD_SLICE_ROWS)
    folded = fold_by_key(
        parse_valid_records(log, "made_at"), slices, fold or drawdown_fold()
    )
    return folded.final_states().select("account", f"{STATE_AFTER}.*")


def _merge_states(state: Column, segment: Column | dict[str, Column]) -> Column:
    segment_min = state["balance"] + segment["lowest_balance"]
    # Break ties between equal drawdowns by the earliest `seq`.
    worst_drawdown = least(
        make_struct(change=-state["max_drawdown"], seq=state["drawdown_seq"]),
        make_struct(
            change=segment_min - state["peak_balance"], seq=segment["lowest_seq"]
        ),
        make_struct(change=-segment["max_drawdown"], seq=segment["drawdown_seq"]),
    )
    is_new_max_drawdown = -worst_drawdown["change"] > state["max_drawdown"]
    is_new_low = segment_min < state["lowest_balance"]
    return make_struct(
        txn_count=state["txn_count"] + segment["txn_count"],
        balance=state["balance"] + segment["balance"],
        last_time=greatest(state["last_time"], segment["last_time"]),
        peak_balance=greatest(
            state["peak_balance"], state["balance"] + segment["peak_balance"]
        ),
        max_drawdown=-worst_drawdown["change"],
        drawdown_seq=when(is_new_max_drawdown, worst_drawdown["seq"]).otherwise(
            state["drawdown_seq"]
        ),
        lowest_balance=least(state["lowest_balance"], segment_min),
        lowest_seq=when(is_new_low, segment["lowest_seq"]).otherwise(
            state["lowest_seq"]
        ),
    )
