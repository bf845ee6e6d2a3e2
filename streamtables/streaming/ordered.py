"""Process a job's records in order, in bounded steps, regardless of the input file layout.

File order need not match record order, so a stream first ingests all available data in
micro-batches, in any order. That backlog is then range-partitioned on the ordering column and
processed one range at a time. Both phases commit incrementally, so a crash replays at most one step.
"""

import math
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx, size, unix_micros

from streamtables.sources.outputs import BATCH_ID, BatchLog
from streamtables.streaming.runs import BatchHandler, StreamRun

_RANGE_ROWS_PER_CORE = 2_000_000
_POSITION, _RANGE = "_position", "range_number"


@dataclass(frozen=True)
class RecordOrder:
    """A job's ordering requirement: records with the same `key` are ordered by the column `by`.

    A record is late if a later record with the same key has already been processed. If `is_fact`
    is set, only table records that an already processed fact should have seen count as late.
    """

    key: str
    by: str = "seq"
    is_fact: Column | None = None


def foreach_range(
    run: StreamRun,
    read_stream: Callable[[StreamRun], DataFrame],
    order: RecordOrder,
    handler: BatchHandler,
    writes: Sequence[BatchLog],
) -> None:
    """Call `handler(rows, step)` on ascending ranges of the stream returned by `read_stream`.

    Steps are numbered from 0 across restarts. A step is replayed after a crash, so `handler` may
    write only to the logs in `writes`. The stream should contain no duplicates. A late record
    fails the job before any output depends on it, unless `run.pace.accept_late` is set.
    """
    for ingest_run in run.rounds():
        rows = read_stream(ingest_run)
        is_timestamp = dict(rows.dtypes)[order.by] == "timestamp"
        rows = rows.withColumn(
            _POSITION, unix_micros(order.by) if is_timestamp else col(order.by)
        )
        tracker = _BacklogTracker(run, rows.schema.toNullable().toDDL(), order)
        for log in writes:
            run.require_output_at(log.root, len(log.batch_ids()), *tracker.progress())
        ingest_run.store("intake", rows, tracker.arrived)
        ingest_run.finish_stage()
        tracker.work_off(handler)
        # After a stop, files with records earlier than those ingested may still be pending.
        if not run.pace.is_stopped() and tracker.cut_next():
            tracker.work_off(handler)


def estimate_step_rows(run: StreamRun, step: int) -> int | None:
    """Return the estimated row count of the current `foreach_range` step, or None if unrecorded."""
    ranges = run.log("ranges", f"{_POSITION} bigint")
    plan = ranges.notes(ranges.batch_ids()[-1])
    return plan["sizes"][step - plan["steps"][0]] if "sizes" in plan else None


class _IngestedBatches(BatchLog):
    """A log of ingested batches. Statistics are collected on write to avoid an extra scan."""

    def __init__(self, run: StreamRun, schema: str):
        super().__init__(run.spark, run.log("arrived", schema).root, schema)
        self._extents = run.log("extents", schema)
        self._measures = [
            F.count("*").alias("count"),
            F.min(_POSITION).alias("lowest"),
            F.max(_POSITION).alias("highest"),
        ]

    def append(self, batch_id: int, rows: DataFrame, **notes: Any) -> None:
        if not self.has(batch_id):
            observation = Observation()
            super().append(
                batch_id, rows.observe(observation, *self._measures), **notes
            )
            self._extents.note(batch_id, **observation.get)

    def extent(self, batch_ids: range) -> tuple[int, int | None, int | None]:
        """Return the row count and the minimum and maximum position across these batches."""
        # A crash can occur between writing a batch and recording its statistics.
        if not all(map(self._extents.has, batch_ids)):
            return tuple(self.read(batch_ids).agg(*self._measures).first())
        non_empty = [
            stats for stats in map(self._extents.notes, batch_ids) if stats["count"]
        ]
        return (
            sum(stats["count"] for stats in non_empty),
            min((stats["lowest"] for stats in non_empty), default=None),
            max((stats["highest"] for stats in non_empty), default=None),
        )


class _BacklogTracker:
    """Track ingested batches, the range plan of each backlog, and completed steps."""

    def __init__(self, run: StreamRun, schema: str, order: RecordOrder):
        self.arrived = _IngestedBatches(run, schema)
        self._ranges = run.log("ranges", schema)
        self._steps = run.log("steps", schema)
        self._pace, self._order = run.pace, order

    def progress(self) -> tuple[int, int]:
        """Return the number of completed steps and the number that may have started."""
        completed = len(self._steps.batch_ids())
        _, planned = self._plan(len(self._ranges.batch_ids()) - 1)["steps"]
        return completed, min(completed + 1, planned)

    def cut_next(self) -> bool:
        """Plan the next backlog from newly ingested batches. Return False if there are none."""
        backlog_id = len(self._ranges.batch_ids())
        prev_plan = self._plan(backlog_id - 1)
        batches = [prev_plan["batches"][1], len(self.arrived.batch_ids())]
        if not range(*batches):
            return False
        rows = self.arrived.read(range(*batches)).drop(BATCH_ID)
        count, min_position, max_position = self.arrived.extent(range(*batches))
        if (
            count
            and min_position <= prev_plan["reached"]
            and not self._pace.accept_late
        ):
            self._refuse_late(rows, min_position, backlog_id)

        cores = rows.sparkSession.sparkContext.defaultParallelism
        num_ranges = math.ceil(
            count / (self._pace.rows_per_range or cores * _RANGE_ROWS_PER_CORE)
        )
        weights = Counter(_range_boundaries(rows, num_ranges))
        bounds = list(weights)
        first_step = prev_plan["steps"][1]
        plan = {
            "batches": batches,
            "steps": [first_step, first_step + len(bounds) + 1],
            "sizes": [
                count * weight // max(num_ranges, 1)
                for weight in (*weights.values(), 1)
            ],
            "reached": (
                max(prev_plan["reached"], max_position)
                if count
                else prev_plan["reached"]
            ),
        }
        if bounds:
            range_id = size(F.filter(lit(bounds), lambda bound: bound < col(_POSITION)))
            self._ranges.append_partitioned(
                backlog_id, rows, _RANGE, range_id, [_POSITION], **plan
            )
        else:
            self._ranges.note(backlog_id, **plan)
        return True

    def work_off(self, handler: BatchHandler) -> None:
        """Process the remaining steps of the latest backlog."""
        backlog_id = len(self._ranges.batch_ids()) - 1
        plan = self._plan(backlog_id)
        steps = range(*plan["steps"])
        for step in range(len(self._steps.batch_ids()), steps.stop):
            if self._pace.is_stopped():
                return
            if len(steps) == 1:
                rows = self.arrived.read(range(*plan["batches"]))
            else:
                rows = self._ranges.partitions(backlog_id, _RANGE, [step - steps.start])
            handler(rows.drop(BATCH_ID, _POSITION), step)
            self._steps.note(step)

    def _plan(self, backlog_id: int) -> dict:
        if backlog_id < 0:
            return {"batches": [0, 0], "steps": [0, 0], "reached": -(2**63)}
        return self._ranges.notes(backlog_id)

    def _refuse_late(self, rows: DataFrame, min_position: int, backlog_id: int) -> None:
        """Raise if any new row is late, scanning processed backlogs back to `min_position` only."""
        key = self._order.key
        is_fact = self._order.is_fact
        position = col(_POSITION)
        prev_plan = self._plan(backlog_id - 1)
        first_overlap = backlog_id
        while (
            first_overlap > 0
            and self._plan(first_overlap - 1)["reached"] >= min_position
        ):
            first_overlap -= 1
        batches = range(
            self._plan(first_overlap - 1)["batches"][1], prev_plan["batches"][1]
        )
        processed = self.arrived.read(batches).filter(position >= min_position)
        candidates = rows.filter(position <= prev_plan["reached"])
        is_late = position < col("_reached")
        if is_fact is not None:
            processed = processed.filter(is_fact)
            candidates = candidates.filter(~is_fact)
            is_late = position <= col("_reached")
        max_per_key = (
            processed.groupBy(key)
            .agg(F.max(position).alias("_reached"))
            .hint("rebalance")
        )
        if (
            late := candidates.join(max_per_key, key)
            .filter(is_late)
            .select(key, self._order.by)
            .first()
        ):
            raise ValueError(
                f"The record of {late[0]!r} at {self._order.by} {late[1]} came after later ones "
                "were handled. Start afresh, or accept late records to apply it out of order."
            )


def _range_boundaries(rows: DataFrame, num_ranges: int) -> list[int]:
    """Return upper bounds for all equal-sized ranges but the last. Skewed positions may repeat."""
    if num_ranges <= 1:
        return []
    quantiles = [i / num_ranges for i in range(1, num_ranges)]
    return sorted(
        rows.agg(percentile_approx(_POSITION, quantiles, 20 * num_ranges)).first()[0]
    )
