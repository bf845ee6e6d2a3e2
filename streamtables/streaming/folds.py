"""Run an order-dependent fold on a stream, persisting per-key state between steps."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from streamtables.operators.folds import (
    MIN_FOLD_SLICE_ROWS,
    STATE_AFTER,
    Fold,
    fold_by_key,
)
from streamtables.operators.slices import plan_slices
from streamtables.sources.outputs import BatchLog
from streamtables.streaming.ordered import RecordOrder, foreach_range
from streamtables.streaming.runs import BatchHandler, StreamRun


def fold_stream(
    run: StreamRun,
    read_stream: Callable[[StreamRun], DataFrame],
    key: str,
    fold: Fold,
    publish: BatchHandler,
    output_logs: Sequence[BatchLog],
) -> None:
    """Fold a stream in `seq` order per string `key`, and `publish` each range's fold steps."""
    state_schema = (
        run.spark.range(0).select(fold.initial.alias(STATE_AFTER)).schema.toNullable()
    )
    state_table = run.table(
        "fold_states", f"{key} string, {state_schema.toDDL()}", [key]
    )

    def process_range(df: DataFrame, step: int) -> None:
        slices = plan_slices(df, [key], ["seq"], min_rows=MIN_FOLD_SLICE_ROWS)
        result = fold_by_key(
            df, slices, fold, state_table.read(step - 1, among=df.select(key))
        )
        publish(result.steps(), step)
        state_table.upsert(step, result.final_states())

    foreach_range(
        run,
        read_stream,
        RecordOrder(key),
        process_range,
        [state_table.changes, *output_logs],
    )
