"""Ordered running aggregates per key, computed in parallel within hot keys."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    explode,
    expr,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    nth_value,
    sequence,
    struct,
    when,
)

from streamtables.operators.slices import (
    FIRST_SLICE,
    IS_COPY,
    LAST_SLICE,
    SLICE,
    TASK,
    KeySlices,
)

_CARRIED = "_carried"


@dataclass(frozen=True)
class RunningAggregate:
    """An associative aggregate of `value`.

    `accumulate(value)` is its window function, and `summarize(value, position)` aggregates an
    unsorted slice. `last_row` is the end offset of the window frame, where 0 is the current row.
    The aggregate is `idempotent` if duplicate rows do not affect its result.
    """

    value: Column
    accumulate: Callable[[Column], Column]
    summarize: Callable[[Column, Column], Column]
    last_row: int = 0
    idempotent: bool = True

    def over(self, name: str, window: WindowSpec, frame_end: int) -> Column:
        """Aggregate column `name` over `window`, from the first row to offset `frame_end`."""
        frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return self.accumulate(F.col(name)).over(frame)


def running_sum(value: Column) -> RunningAggregate:
    """Build a cumulative sum that includes the current row."""
    return RunningAggregate(value, F.sum, lambda col, _: F.sum(col), idempotent=False)


def running_count() -> RunningAggregate:
    """Build a 1-based row number within each key, as a bigint."""
    return running_sum(lit(1).cast("bigint"))


def running_max(value: Column) -> RunningAggregate:
    """Build a cumulative maximum that includes the current row."""
    return RunningAggregate(value, F.max, lambda col, _: F.max(col))


def last_non_null(value: Column) -> RunningAggregate:
    """Build a forward fill: the last non-null value up to and including the current row."""
    return RunningAggregate(
        value,
        lambda col: last(col, ignorenulls=True),
        lambda col, position: max_by(col, when(col.isNotNull(), position)),
    )


def previous_value(value: Column) -> RunningAggregate:
    """Build a one-row lag, which is null for each key's first row."""
    return RunningAggregate(value, last, max_by, last_row=-1)


def with_running(
    rows: DataFrame,
    slices: KeySlices,
    aggregates: Mapping[str, RunningAggregate],
    *,
    resent: bool = False,
    has_values: Column | None = None,
    following: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running aggregates, equivalent to a window over the keys and order of `slices`.

    The window is partitioned by slice rather than by key. Each slice of a hot key starts with a
    temporary carry row holding the aggregates of all preceding slices.

    Within a key, the order columns must uniquely identify a row and not all be null. If `resent`
    is set, rows with equal order values are treated as duplicates and counted once.

    If all aggregates ignore nulls, `has_values` can select the rows that may have non-null values.
    Only those rows are then read to summarize the slices.

    `following` maps additional output columns to entries of `aggregates`. Each gets that entry's
    next non-null value after the current row, reusing the same shuffle and sort.
    """
    following = following or {}
    sliced = slices.assign(slices.thin_copies(rows) if resent else rows).withColumns(
        {_CARRIED: lit(False), **{name: agg.value for name, agg in aggregates.items()}}
    )
    needs_dedup = resent and not all(agg.idempotent for agg in aggregates.values())
    if slices.cuts:
        hot_rows = sliced.filter(slices.is_split())
        if needs_dedup:
            hot_rows = hot_rows.dropDuplicates([*slices.order, *slices.keys])
        if has_values is None:
            carry_rows = _build_carry_rows(hot_rows, slices, aggregates, following)
        else:
            carry_rows = _build_gap_filled_carry_rows(
                hot_rows.filter(has_values), slices, aggregates, following
            )
        sliced = slices.deal(sliced.unionByName(carry_rows, allowMissingColumns=True))

    sliced = (
        slices.mark_copies(sliced) if resent else sliced.withColumn(IS_COPY, lit(False))
    )
    if needs_dedup:
        sliced = sliced.filter(~F.col(IS_COPY))
    window = slices.window(sliced)
    results = {
        name: agg.over(name, window, agg.last_row) for name, agg in aggregates.items()
    }
    for name, source in following.items():
        results[name] = _next_non_null(source, window)
        if slices.cuts:
            # `name` is set only on the carry row, where it holds the first value of later slices.
            fallback = nth_value(name, 1).over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            )
            results[name] = coalesce(results[name], fallback)
    is_original = ~F.col(_CARRIED) & ~F.col(IS_COPY)
    return (
        sliced.withColumns(results)
        .filter(is_original)
        .drop(_CARRIED, IS_COPY, SLICE, TASK)
    )


def _build_carry_rows(
    hot_rows: DataFrame,
    slices: KeySlices,
    aggregates: Mapping[str, RunningAggregate],
    following: Mapping[str, str],
) -> DataFrame:
    """Build one carry row per slice, without order values, aggregating the key's earlier slices.

    The `following` columns hold the first non-null value from the key's later slices.
    """
    by_slice = Window.partitionBy(*slices.keys).orderBy(SLICE)
    carry_cols = {
        name: agg.over(name, by_slice, -1) for name, agg in aggregates.items()
    }
    carry_cols |= {name: _next_non_null(name, by_slice) for name in following}
    summaries = _summarize_slices(hot_rows, slices, aggregates, following)
    return summaries.withColumns({**carry_cols, _CARRIED: lit(True)})


def _build_gap_filled_carry_rows(
    hot_rows: DataFrame,
    slices: KeySlices,
    aggregates: Mapping[str, RunningAggregate],
    following: Mapping[str, str],
) -> DataFrame:
    """Like `_build_carry_rows`, but also cover a key's slices that have no rows in `hot_rows`.

    These slices are filled from the key's next summary, or from its last if none follows.
    """
    by_slice = Window.partitionBy(*slices.keys).orderBy(SLICE)
    current, target = F.col(SLICE), F.col("_served")
    start = coalesce(lag(current).over(by_slice) + 1, FIRST_SLICE)
    end = when(lead(current).over(by_slice).isNull(), F.col(LAST_SLICE)).otherwise(
        current
    )
    window_cols = {"_served": sequence(start, end)}
    carry_cols = []
    for name, agg in aggregates.items():
        window_cols[name] = agg.over(name, by_slice, -1)
        window_cols[f"_{name}_with_own"] = agg.over(name, by_slice, 0)
        inclusive_value = when(target > current, F.col(f"_{name}_with_own"))
        carry_cols.append(inclusive_value.otherwise(F.col(name)).alias(name))
    for name in following:
        window_cols[f"_{name}_later"] = _next_non_null(name, by_slice)
        carry_cols.append(
            coalesce(when(target < current, F.col(name)), f"_{name}_later").alias(name)
        )
    return (
        slices.with_span(_summarize_slices(hot_rows, slices, aggregates, following))
        .withColumns(window_cols)
        .withColumn("_served", explode(target))
        .select(
            *slices.keys, target.alias(SLICE), *carry_cols, lit(True).alias(_CARRIED)
        )
    )


def _summarize_slices(
    hot_rows: DataFrame,
    slices: KeySlices,
    aggregates: Mapping[str, RunningAggregate],
    following: Mapping[str, str],
) -> DataFrame:
    position = struct(*slices.order)
    first_values = (
        min_by(source, when(F.col(source).isNotNull(), position)).alias(name)
        for name, source in following.items()
    )
    return hot_rows.groupBy(*slices.keys, SLICE).agg(
        *(
            agg.summarize(F.col(name), position).alias(name)
            for name, agg in aggregates.items()
        ),
        *first_values,
    )


def _next_non_null(name: str, window: WindowSpec) -> Column:
    """Return the next non-null value. `lead` scans a slice once; `first` would rescan per row."""
    return expr(f"lead(`{name}`) IGNORE NULLS").over(window)
