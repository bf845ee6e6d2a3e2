"""Tests that folds over sliced keys match a sequential loop exactly and converge in few passes."""

from collections import defaultdict
from unittest import mock

import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds

from streamtables.operators import folds
from streamtables.operators.slices import plan_slices
from streamtables.plans.banking.drawdowns import drawdown_fold
from streamtables.plans.banking.overdrafts import decline_below
from tests.support import make_dataframe, collect_sorted_rows
from tests.test_ordered_operators import (
    ROW_SCHEMA,
    shuffle_with_duplicates,
    make_skewed_rows,
)


@pytest.fixture
def passes(monkeypatch):
    """Return a callable that counts the speculative passes materialized so far."""
    materialize_spy = mock.Mock(wraps=folds.materialize)
    monkeypatch.setattr(folds, "materialize", materialize_spy)
    return lambda: sum(
        call.args[1] == "guesses" for call in materialize_spy.call_args_list
    )


def fold_with_spark(spark, rows, fold, resume_df=None):
    source_df = make_dataframe(
        spark, shuffle_with_duplicates(rows), ROW_SCHEMA
    ).withColumnRenamed("value", "amount")
    timestamped_df = source_df.withColumn("made_at", timestamp_seconds("amount"))
    return folds.fold_by_key(
        timestamped_df, plan_slices(source_df, ["key"], ["seq"]), fold, resume_df
    )


def scan_with_loop(rows, initial_state, step_fn, states=()):
    states, steps = dict(states), []
    for key, seq, value in rows:
        state_before = states.get(key, initial_state)
        states[key] = step_fn(state_before, value)
        steps.append((seq, state_before, states[key]))
    return steps


@pytest.mark.parametrize(
    ("amounts", "most_passes"),
    [(range(-5, 12), 6), (range(-12, 5), 6), (range(-6, 6), 12)],
    ids=["rising", "draining", "hovering"],
)
def test_hot_key_balance_converges_in_fewer_passes_than_chunks(
    spark, passes, amounts, most_passes
):
    rows = make_skewed_rows(20_000, amounts, keys=["hot"] * 5)
    folded = fold_with_spark(spark, rows, decline_below(0))
    steps = folded.steps().select(
        "seq", "state_before.balance", col("state_after")["balance"]
    )

    assert collect_sorted_rows(steps) == scan_with_loop(
        rows, 0, lambda acc, x: acc + x * (acc + x >= 0)
    )
    assert folded.chunks.filter("key.key = 'hot'").count() > 20
    assert passes() <= most_passes


def test_fold_is_exact_when_state_cannot_be_predicted(spark, monkeypatch):
    monkeypatch.setattr(folds, "MAX_CHUNK_ROWS", 5)
    hash_fold = folds.Fold(
        lit("1"),
        lambda state, row: ((state.cast("int") * 31 + row["amount"]) % 9973).cast(
            "string"
        ),
    )
    rows = make_skewed_rows(120, range(10), keys=["hot", None, *"abcdef"])
    saved_states = [("hot", "77"), ("a", "5"), ("absent", "9")]
    resume_df = make_dataframe(
        spark, saved_states, f"key string, {folds.STATE_AFTER} string"
    )
    steps = fold_with_spark(spark, rows, hash_fold, resume_df).steps()

    expected = scan_with_loop(
        rows, "1", lambda acc, x: str((int(acc) * 31 + x) % 9973), saved_states
    )
    assert (
        collect_sorted_rows(steps.select("seq", folds.STATE_BEFORE, folds.STATE_AFTER))
        == expected
    )


def test_struct_state_with_exact_prediction_converges_in_two_passes(spark, passes):
    rows = make_skewed_rows(3000, range(-3, 4))
    expected_states = defaultdict(lambda: (0, 0, 0, None))
    for key, seq, amount in rows:
        balance, peak, max_drawdown, drawdown_seq = expected_states[key]
        balance += amount
        peak = max(peak, balance)
        if peak - balance > max_drawdown:
            max_drawdown, drawdown_seq = peak - balance, seq
        expected_states[key] = balance, peak, max_drawdown, drawdown_seq

    folded = fold_with_spark(spark, rows, drawdown_fold())
    final_states = folded.final_states().select("key", "state_after.*")
    actual = final_states.select(
        "key", "balance", "peak_balance", "max_drawdown", "drawdown_seq"
    )
    assert {
        key: tuple(state) for key, *state in collect_sorted_rows(actual)
    } == expected_states
    assert passes() == 2
