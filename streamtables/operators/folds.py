"""Apply an ordered, stateful fold to the rows of each key.

Each key's rows are collected into sorted chunks of bounded size, which Spark folds as arrays. Most
keys fit in one chunk. A hot key's chunks are folded speculatively in parallel from predicted entry
states, then recomputed with refined predictions until each entry state equals the previous chunk's
exit state. The result then matches a sequential fold. Good predictions converge in a few passes
regardless of the chunk count; in the worst case, each pass resolves one more chunk.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    flatten,
    floor,
    inline,
    lit,
    max_by,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from streamtables.functions.binding import bind_once
from streamtables.operators.slices import SLICE, KeySlices
from streamtables.session import materialize

STATE_BEFORE = "state_before"
STATE_AFTER = "state_after"

# Smaller slices save less time than an extra pass costs, and leave few rows for the state to
# become independent of the entry state.
MIN_FOLD_SLICE_ROWS = 250_000
MAX_CHUNK_ROWS = 500_000

Step = Callable[[Column, Column], Column]

_SCAN_BLOCK = 64
_CHUNK_KEYS = ["key", "chunk"]


@dataclass(frozen=True)
class Fold:
    """An `initial` state and a deterministic `step(state, row) -> state`, as Column expressions.

    The row is a struct of the input columns; the state is any non-null value, such as a struct.
    `predict(entry, trial_entry, trial_exit)` estimates a chunk's exit state from a trial with a
    different entry state. It only affects performance; the default prediction is `trial_exit`.
    """

    initial: Column
    step: Step
    predict: Callable[[Column, Column, Column], Column] | None = None


@dataclass(frozen=True)
class FoldResult:
    """Materialized chunks of `rows` with their converged `entry` states."""

    chunks: DataFrame
    fold: Fold

    def final_states(self) -> DataFrame:
        """Return each key with its final state in `STATE_AFTER`."""
        exit_states = self.chunks.select(*_CHUNK_KEYS, _exit_state(self.fold))
        last_states = exit_states.groupBy("key").agg(
            max_by("exit", "chunk").alias(STATE_AFTER)
        )
        return last_states.select("key.*", STATE_AFTER)

    def steps(self) -> DataFrame:
        """Return each row with its key's state before (`STATE_BEFORE`) and after (`STATE_AFTER`)."""
        states = _states_before(col("rows"), col("entry"), self.fold.step)
        scanned = self.chunks.select("key", "rows", states.alias(STATE_BEFORE))
        exploded = scanned.select("key", inline(arrays_zip("rows", STATE_BEFORE)))
        state_after = self.fold.step(col(STATE_BEFORE), col("rows"))
        return exploded.select(
            "key.*", "rows.*", STATE_BEFORE, state_after.alias(STATE_AFTER)
        )


def fold_by_key(
    rows: DataFrame,
    slices: KeySlices,
    fold: Fold,
    initial_states: DataFrame | None = None,
) -> FoldResult:
    """Fold rows by the key and order columns of `slices`, deduplicating on those columns.

    Keys found in `initial_states` (key columns plus `STATE_AFTER`) resume from that state.
    """
    value_cols = [
        name for name in rows.columns if name not in (*slices.keys, *slices.order)
    ]
    sliced = slices.assign_distinct(rows)
    chunk_index = floor((row_number().over(slices.window(sliced)) - 1) / MAX_CHUNK_ROWS)
    grouped = (
        sliced.withColumn("_part", chunk_index)
        .groupBy(*slices.group(sliced), "_part")
        .agg(
            sort_array(collect_list(struct(*slices.order, *value_cols))).alias("_rows")
        )
    )
    entry_state = fold.initial
    if initial_states is not None:
        grouped = slices.join(grouped, initial_states, "left")
        entry_state = coalesce(STATE_AFTER, entry_state)
    projected = grouped.select(
        struct(*slices.keys), struct(SLICE, "_part"), "_rows", entry_state
    )
    chunks = materialize(projected.toDF(*_CHUNK_KEYS, "rows", "entry"), "chunks")

    hot_keys = chunks.groupBy("key").count().filter(col("count") > 1).select("key")
    if hot_keys.isEmpty():
        return FoldResult(chunks, fold)
    entry_states = _converge_entry_states(
        chunks.join(hot_keys.hint("rebalance"), "key", "left_semi"), fold
    )
    joined = chunks.join(entry_states, _CHUNK_KEYS, "left")
    return FoldResult(
        joined.withColumn("entry", coalesce("guess", "entry")).drop("guess"), fold
    )


def _converge_entry_states(chunks: DataFrame, fold: Fold) -> DataFrame:
    """Iterate until all chunk entry states converge, and return them in the `guess` column."""

    def propagate_state(state: Column, trial: Column) -> Column:
        if fold.predict is None:
            return trial["exit"]
        predicted = fold.predict(state, trial["entry"], trial["exit"])
        return when(state == trial["entry"], trial["exit"]).otherwise(predicted)

    trials = chunks.select(*_CHUNK_KEYS, "entry", _exit_state(fold))
    sorted_trials = sort_array(collect_list(struct("chunk", "entry", "exit"))).alias(
        "trials"
    )
    entry_states = _states_before(
        col("trials"), col("trials")[0]["entry"], propagate_state
    )
    is_unchanged = col("guess") == col("entry")
    while True:
        propagated = (
            trials.groupBy("key").agg(sorted_trials).withColumn("guess", entry_states)
        )
        exploded = propagated.select("key", inline(arrays_zip("trials", "guess")))
        predictions = materialize(
            exploded.select("key", "trials.*", "guess"), "guesses"
        )
        stale = predictions.filter(~is_unchanged).select(
            *_CHUNK_KEYS, col("guess").alias("entry")
        )
        if stale.isEmpty():
            return predictions.select(*_CHUNK_KEYS, "guess")
        recomputed = (
            chunks.drop("entry")
            .join(stale, _CHUNK_KEYS)
            .select(*_CHUNK_KEYS, "entry", _exit_state(fold))
        )
        trials = predictions.filter(is_unchanged).drop("guess").unionByName(recomputed)


def _exit_state(fold: Fold) -> Column:
    return aggregate("rows", "entry", fold.step).alias("exit")


def _states_before(items: Column, entry_state: Column, step: Step) -> Column:
    """Return the state before each item. Scans in blocks, since appending copies the array."""

    def scan(block: Column, start: Column, step_fn: Step) -> Column:
        def append_state(states: Column, item: Column) -> Column:
            next_state = bind_once(
                element_at(states, -1), lambda state: step_fn(state, item)
            )
            return concat(states, array(next_state))

        return aggregate(F.slice(block, 1, size(block) - 1), array(start), append_state)

    def scan_blocks(blocks: Column) -> Column:
        starts = scan(
            blocks, entry_state, lambda state, block: aggregate(block, state, step)
        )
        return flatten(
            zip_with(blocks, starts, lambda block, start: scan(block, start, step))
        )

    block_starts = sequence(lit(1), size(items), lit(_SCAN_BLOCK))
    return bind_once(
        transform(block_starts, lambda pos: F.slice(items, pos, _SCAN_BLOCK)),
        scan_blocks,
    )
