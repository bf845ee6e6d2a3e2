"""Mitigate data skew by splitting hot keys into slices that spread evenly across tasks.

A slice is a contiguous range of one key's rows in a given sort order. Cut points are sampled and
then embedded in the plan as literals, so task retries use the same boundaries. Results are exact
for any cut points; the sample only affects how balanced the slices are. A key with few rows forms
a single slice.
"""

import bisect
import contextlib
import json
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    col,
    explode,
    from_json,
    get,
    lag,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from streamtables.session import cached, get_shuffle_partitions

SLICE = "_slice"
FIRST_SLICE, LAST_SLICE = "_first", "_last"
TASK = "_task"
IS_COPY = "_is_copy"
MIN_SLICE_ROWS = 1000
MIN_ROWS_SETTING = "spark.streamtables.minSliceRows"
MAX_CUT_POINTS = 32_767

_MAX_PLANNED_SLICES = 30_000
_SLICES_PER_TASK = 16
_SAMPLES_PER_SLICE = 32
_FULL_PRECISION_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class KeySlices:
    """A slicing plan with at most `MAX_CUT_POINTS` cut points in ascending order.

    Each cut point is a JSON record of the key hash and order values. `max_tasks` is the maximum
    useful parallelism for the row count.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: Sequence[str]
    cut_type: StructType
    max_tasks: int

    def group(self, sliced: DataFrame) -> list[str]:
        """Return the columns identifying a slice. Grouping by them after `deal` adds no shuffle."""
        return [*self.keys, SLICE, *([TASK] if TASK in sliced.columns else [])]

    def window(self, sliced: DataFrame) -> WindowSpec:
        """Return the ordered window per slice. Steps that use it share one shuffle and sort."""
        return Window.partitionBy(*self.group(sliced)).orderBy(*self.order)

    def deal(self, sliced: DataFrame) -> DataFrame:
        """Repartition for `window` by a new `TASK` column, assigning a key's slices round-robin.

        With only a few slices per task, hash partitioning would leave the tasks heavily skewed.
        """
        num_tasks = min(get_shuffle_partitions(sliced.sparkSession), self.max_tasks)
        slot = pmod(_key_hash(self.keys), num_tasks) + col(SLICE)
        return sliced.withColumn(TASK, (slot % num_tasks).cast("int")).repartitionById(
            num_tasks, TASK
        )

    def is_split(self) -> Column:
        """Build a predicate for keys with multiple slices. It is applied directly at the scan."""
        return _key_hash(self.keys).isin(sorted(set(self._cut_hashes())))

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the `SLICE` column, which is non-decreasing in each key's sort order."""
        positioned = df.withColumn(
            "_place", _sort_position(self.keys, self.order).cast(self.cut_type)
        )
        return self._count_cuts(
            positioned, SLICE, lambda cut: cut <= col("_place")
        ).drop("_place")

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row to every slice of its key, adding one row per cut point."""
        if not self.cuts:
            return df.withColumn(SLICE, lit(0))
        slice_ids = explode(sequence(FIRST_SLICE, LAST_SLICE))
        return self.with_span(df).select(*df.columns, slice_ids.alias(SLICE))

    def with_span(self, df: DataFrame) -> DataFrame:
        """Add the `FIRST_SLICE` and the `LAST_SLICE` of each row's key."""
        spans = df.withColumn("_hash", _key_hash(self.keys))
        key_hash = col("_hash")
        spans = self._count_cuts(
            spans, FIRST_SLICE, lambda cut: cut["key_hash"] < key_hash
        )
        hashes = self._cut_hashes()
        first = col(FIRST_SLICE)
        key_ends = [
            [cut_hash, bisect.bisect_right(hashes, cut_hash)] for cut_hash in hashes
        ]
        next_cut = get(
            from_json(lit(json.dumps(key_ends)), "array<array<bigint>>"), first
        )
        last = when(next_cut[0] == key_hash, next_cut[1].cast("int")).otherwise(first)
        return spans.withColumn(LAST_SLICE, last).drop("_hash")

    def join(self, sliced: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
        """Join each slice to its key's rows in `lookup`, co-partitioning on `TASK` if present."""
        replicated = self.replicate(lookup)
        if TASK in sliced.columns:
            replicated = self.deal(replicated)
        return sliced.join(replicated, self.group(sliced), how)

    def assign_distinct(self, df: DataFrame) -> DataFrame:
        """Like `assign`, but also deduplicate on the key and order columns.

        This requires a shuffle, so if any key is split, the same shuffle distributes the slices.
        """
        sliced = self.assign(self.thin_copies(df))
        flagged = self.mark_copies(self.deal(sliced) if self.cuts else sliced)
        return flagged.filter(~col(IS_COPY)).drop(IS_COPY)

    def mark_copies(self, sliced: DataFrame) -> DataFrame:
        """Flag duplicates in `IS_COPY`. They are adjacent once sorted, so this adds no shuffle."""
        # Lagging a struct widens the sorted rows. `SLICE` is non-null, so a first row never matches.
        columns = [SLICE, *self.order]
        window = self.window(sliced)
        previous = struct(*(lag(name).over(window).alias(name) for name in columns))
        return sliced.withColumn(IS_COPY, previous.eqNullSafe(struct(*columns)))

    def thin_copies(self, df: DataFrame) -> DataFrame:
        """Deduplicate map-side first if one record has enough duplicates to fill whole slices."""
        if len(set(self.cuts)) == len(self.cuts):
            return df
        return df.dropDuplicates([*self.order, *self.keys])

    def _cut_hashes(self) -> list[int]:
        return [json.loads(cut)["key_hash"] for cut in self.cuts]

    def _count_cuts(
        self, df: DataFrame, name: str, predicate: Callable[[Column], Column]
    ) -> DataFrame:
        """Count leading cut points matching `predicate` by binary search, one projection per bit."""
        df = df.withColumn(name, lit(0))
        for bit in reversed(range(len(self.cuts).bit_length())):
            midpoints = ",".join(self.cuts[2**bit - 1 :: 2 ** (bit + 1)])
            level = from_json(
                lit(f"[{midpoints}]"),
                ArrayType(self.cut_type),
                _FULL_PRECISION_JSON_OPTIONS,
            )
            upper_half = when(predicate(get(level, name)), 1).otherwise(0)
            df = df.withColumn(name, col(name) * 2 + upper_half)
        return df


def plan_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    min_rows: int = MIN_SLICE_ROWS,
    derive: Callable[[DataFrame], DataFrame] | None = None,
    size: int | None = None,
) -> KeySlices:
    """Choose cut points so that each slice is a small fraction of an average shuffle partition.

    Counts the rows and samples their key and order columns. If `keys` is empty, all rows form one
    sequence. To slice the output of an expensive transformation such as parsing, pass its input as
    `df` and the transformation as `derive`, which then runs only on the sample. `min_rows` is the
    minimum slice size and is overridden by the `MIN_ROWS_SETTING` config.

    Pass an approximate row count as `size` to skip the count.
    """
    spark = df.sparkSession
    target_slices = min(
        _SLICES_PER_TASK * get_shuffle_partitions(spark), _MAX_PLANNED_SLICES
    )
    min_rows = int(spark.conf.get(MIN_ROWS_SETTING, str(min_rows)))

    row_count = df.count() if size is None else size
    fraction = min(1.0, target_slices * _SAMPLES_PER_SLICE / max(row_count, 1))
    sample = df.sample(fraction, seed=0)
    positions = (derive(sample) if derive else sample).select(
        _sort_position(keys, order_by).alias("at")
    )
    with cached(positions) if derive else contextlib.nullcontext():
        sample_size = positions.count() if derive else row_count * fraction
        stride = math.ceil(max(sample_size / target_slices, min_rows * fraction))
        cuts = _select_cut_points(positions, stride) if sample_size > stride else ()
    max_tasks = 1 + int(sample_size / fraction) // (
        _SLICES_PER_TASK * min(min_rows, MIN_SLICE_ROWS)
    )
    return KeySlices(
        keys, order_by, cuts, positions.schema["at"].dataType.toNullable(), max_tasks
    )


def _select_cut_points(positions: DataFrame, stride: int) -> tuple[str, ...]:
    key_window = Window.partitionBy("at.key_hash").orderBy("at")
    cuts = (
        positions.withColumn("place", row_number().over(key_window))
        .filter(col("place") % stride == 0)
        .orderBy("at")
        .limit(MAX_CUT_POINTS)
        .select(to_json("at", _FULL_PRECISION_JSON_OPTIONS))
    )
    return tuple(cut for (cut,) in cuts.collect())


def _key_hash(keys: Sequence[str]) -> Column:
    return xxhash64(lit(0), *keys)


def _sort_position(keys: Sequence[str], order_by: Sequence[str]) -> Column:
    sort_fields = (
        col(name).alias(f"order_{index}") for index, name in enumerate(order_by)
    )
    return struct(_key_hash(keys).alias("key_hash"), *sort_fields)
