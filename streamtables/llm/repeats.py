"""Remove substrings that also occur in an earlier document, using suffix arrays.

The suffix array of a whole corpus does not fit in one task, so identical windows (substrings of the
minimum length) are co-located first:

1. Documents are partitioned into blocks. A window's key is its minimizer, the minimum hash of its
   half-length substrings. Identical windows have the same key, as do runs of adjacent windows.
2. Each block reports its distinct keys. A key shared by several documents is assigned a logical
   partition (`home`): the cell of text where it first occurs. Windows with a hot key are re-keyed
   by the hash of the full window, which bounds the amount of distinct text per partition.
3. Adjacent windows in the same partition are merged and shuffled as one passage. Identical passages
   are deduplicated, keeping the earliest document.
4. Each partition's suffix array makes identical windows adjacent, revealing the first occurrence.

Hashes are used only for partitioning. Equality is checked on the actual bytes.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    floor,
    inline,
    lit,
    min_by,
    octet_length,
    pmod,
    rand,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from streamtables.llm.arrays import (
    SpanHasher,
    to_binary_array,
    flatten_bytes,
    merge_spans,
    mix64,
    lengths_to_offsets,
    segment_ids,
    slice_by_weight,
    concat_ranges,
    find_runs,
    runs_from_start_mask,
)
from streamtables.llm.frames import broadcast_if_small, select_id_and_text
from streamtables.llm.suffix_sorting import build_suffix_arrays
from streamtables.session import materialize

BLOCK_BYTES = 4 * 2**20

_CELL_BYTES = 256
_HOT_KEY_THRESHOLD = 128
_MAX_PASSAGE_WINDOWS = 2 * _CELL_BYTES
_HASH_BATCH_SIZE = 2**16
_SORT_BATCH_SIZE = 2**20
_BLOCKS_PER_BUCKET = 3
_BYTES_PER_ROW = 16
_UNSHARED, _CROWDED = -1, -2

_KEY_REPORT_DTYPE = np.dtype(
    [("key", "<u4"), ("cell", "<u4"), ("weight", "u1"), ("shared", "?")]
)
_ASSIGNMENT_DTYPE = np.dtype([("key", "<i8"), ("home", "<i8")])
_PACKED_RECORDS_SCHEMA = "block bigint, bucket bigint, records binary"
_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_PASSAGES_SCHEMA = (
    "block bigint, serial int, rank bigint, at bigint, home bigint, passage binary"
)
_PASSAGE_SPANS_SCHEMA = f"block bigint, serial int, rank bigint, spans {_SPANS_TYPE}"
_RESULT_SCHEMA = f"doc_id bigint, n_bytes bigint, removed {_SPANS_TYPE}, kept binary"


def remove_duplicate_substrings(
    documents: DataFrame, min_bytes: int = 50, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every substring of at least `min_bytes` that also occurs under a smaller `doc_id`.

    Returns one row per input row with `doc_id`, `n_bytes`, the maximal `removed` UTF-8 byte spans,
    and the `kept` bytes, which may split a multi-byte character. Substrings are matched against the
    original input and never cross document boundaries. Each task holds about `block_bytes` of text,
    or a single larger document, regardless of how many rows have a duplicate or null id.

    Null text is treated as empty. Rows with the same `doc_id` each produce a result and are not
    deduplicated against each other, and repeats within one text are kept. A null `doc_id` sorts
    last. Other columns are ignored, and empty input produces an empty result.
    """
    if min_bytes < 2:
        raise ValueError("min_bytes must be at least 2.")
    texts = select_id_and_text(documents)
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    total_bytes, skewed_ids = _measure_size_and_skew(texts, block_bytes)
    num_buckets = max(
        parallelism, math.ceil(total_bytes / block_bytes / _BLOCKS_PER_BUCKET)
    )
    num_blocks = num_buckets * _BLOCKS_PER_BUCKET
    search = _Search(min_bytes, num_buckets)
    # All uses of `blocks` below reuse the same exchange, so the texts are shuffled only once.
    blocks = _assign_blocks(texts, skewed_ids, num_blocks)

    def cogroup_with_blocks(
        rows: DataFrame, func: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        grouped_blocks = blocks.toDF(*blocks.columns).groupBy("block")
        return grouped_blocks.cogroup(rows.groupBy("block")).applyInArrow(
            lambda a, b: func(a, b), schema
        )

    def assign_partitions(reports: DataFrame, hot_keys_only: bool = False) -> DataFrame:
        by_bucket = reports.groupBy("bucket")
        return by_bucket.applyInArrow(
            lambda rows: _assign_key_partitions(rows, hot_keys_only),
            _PACKED_RECORDS_SCHEMA,
        )

    reports = blocks.groupBy("block").applyInArrow(
        lambda rows: search.report(rows), _PACKED_RECORDS_SCHEMA
    )
    rekeyed_reports = cogroup_with_blocks(
        assign_partitions(reports, hot_keys_only=True),
        search.report_crowded,
        _PACKED_RECORDS_SCHEMA,
    )
    assignments = assign_partitions(reports).unionByName(
        assign_partitions(rekeyed_reports)
    )
    passages = cogroup_with_blocks(assignments, search.cut_passages, _PASSAGES_SCHEMA)
    return cogroup_with_blocks(
        _find_duplicate_spans(passages, search, num_blocks),
        _remove_spans,
        _RESULT_SCHEMA,
    )


def _measure_size_and_skew(texts: DataFrame, block_bytes: int) -> tuple[int, DataFrame]:
    """Return the total size in bytes and the skewed ids, as a struct column `heavy`.

    An id is skewed if it has multiple rows whose combined size exceeds `block_bytes`.
    """
    size = F.sum(zeroifnull(octet_length("text")) + _BYTES_PER_ROW)
    skewed_id = when((count("*") > 1) & (size > block_bytes), struct("doc_id"))
    size_by_id = texts.groupBy("doc_id").agg(
        size.alias("size"), skewed_id.alias("heavy")
    )
    sizes = materialize(
        size_by_id.groupBy("heavy").agg(F.sum("size").alias("size")), "sizes"
    )
    return sizes.agg(F.sum("size")).first()[0] or 0, sizes.select("heavy").dropna()


def _assign_blocks(
    texts: DataFrame, skewed_ids: DataFrame, num_blocks: int
) -> DataFrame:
    """Add a `block` column that hash-partitions rows by id into the first `num_blocks` blocks.

    Rows with skewed ids are salted across another `num_blocks` blocks. They may be identical in
    every column, so the salt is random, and is materialized to stay stable across passes and retries.
    """
    hashed_block = pmod(xxhash64("doc_id"), num_blocks)
    if skewed_ids.isEmpty():
        return texts.withColumn("block", hashed_block)
    skewed_ids = broadcast_if_small(skewed_ids)
    is_skewed = struct("doc_id") == col("heavy")
    salted_block = num_blocks + floor(rand(0) * num_blocks)
    salted = texts.join(skewed_ids, is_skewed, "left_semi").withColumn(
        "block", salted_block
    )
    unsalted = texts.join(skewed_ids, is_skewed, "left_anti").withColumn(
        "block", hashed_block
    )
    return unsalted.union(materialize(salted, "scattered"))


def _find_duplicate_spans(
    passages: DataFrame, search: "_Search", num_blocks: int
) -> DataFrame:
    """Return the spans to remove, with columns `block`, `start` and `end`."""
    # A salted id can be the earliest in several blocks, so each salted block needs its own result.
    salted_block = when(col("block") >= num_blocks, col("block")).alias("scattered_in")
    earliest = passages.groupBy("home", "passage", salted_block).agg(
        F.min("rank").alias("rank"),
        min_by("block", "rank").alias("block"),
        min_by("serial", "rank").alias("serial"),
    )
    shard = pmod(xxhash64("home"), num_blocks)
    sharded = earliest.drop("scattered_in").withColumn("shard", shard).groupBy("shard")
    passage_spans = sharded.applyInArrow(
        lambda rows: search.judge(rows), _PASSAGE_SPANS_SCHEMA
    )

    # A passage with no match in the left join duplicates an earlier one, so it is removed in full.
    size = octet_length("passage").cast("bigint")
    full_span = array(struct(lit(0).cast("bigint").alias("start"), size.alias("end")))
    occurrences = passages.select(
        "block", "serial", "rank", "at", full_span.alias("whole")
    )
    joined = occurrences.join(passage_spans, ["block", "serial", "rank"], "left")
    spans = joined.select("block", "at", inline(coalesce("spans", "whole")))
    block_offset_cols = (
        (col("at") + col(name)).alias(name) for name in ("start", "end")
    )
    return spans.select("block", *block_offset_cols)


class _Block:
    """A block's concatenated texts, in an order that is deterministic across passes and retries."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["block"][0].as_py()
        self.ids = rows["doc_id"]
        self.data, self.offsets = flatten_bytes(rows["text"])

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1


class _WindowRuns(NamedTuple):
    """Runs of consecutive windows that share a key."""

    starts: np.ndarray
    windows: np.ndarray
    keys: np.ndarray


@dataclass(frozen=True)
class _Search:
    """Executor-side steps of the duplicate search. Keys are packed as `bucket << 32 | hash`."""

    width: int
    buckets: int

    def report(self, rows: pa.Table) -> pa.Table:
        """Report a block's keys and their frequencies, grouped by bucket."""
        block = _Block(rows)
        runs = self._stretches(block)
        # Only periodic text has runs longer than a window. These count as multiple occurrences.
        return _build_key_reports(block, runs, 1 + runs.windows // self.width)

    def report_crowded(self, rows: pa.Table, assignments: pa.Table) -> pa.Table:
        """Report hot-key windows individually, with zero weight so the new keys are never hot."""
        block = _Block(rows)
        runs = self._stretches(block)
        hot_windows = self._singles(
            block, runs, _lookup_partitions(assignments, runs.keys) == _CROWDED
        )
        return _build_key_reports(
            block, hot_windows, np.zeros_like(hot_windows.windows)
        )

    def cut_passages(self, rows: pa.Table, assignments: pa.Table) -> pa.Table:
        """Extract the text covered by shared windows. Identical passages get the same `serial`."""
        block = _Block(rows)
        runs = self._stretches(block)
        partitions = _lookup_partitions(assignments, runs.keys)
        hot_windows = self._singles(block, runs, partitions == _CROWDED)
        starts, window_counts, partitions = _merge_adjacent_runs(
            np.concatenate([runs.starts, hot_windows.starts]),
            np.concatenate([runs.windows, hot_windows.windows]),
            np.concatenate(
                [partitions, _lookup_partitions(assignments, hot_windows.keys)]
            ),
        )
        text = block.data.tobytes()
        ends = starts + window_counts + self.width - 1
        passages = pa.array(
            map(text.__getitem__, map(slice, starts, ends)), pa.binary()
        )
        ranks = block.ids.fill_null(np.iinfo(np.int64).max).to_numpy()
        return pa.table(
            {
                "block": np.full(len(starts), block.number),
                "serial": passages.dictionary_encode().indices,
                "rank": ranks[block.row_at(starts)],
                "at": starts,
                "home": partitions,
                "passage": passages,
            }
        )

    def judge(self, passages: pa.Table) -> pa.Table:
        """Find the spans of each distinct passage whose windows occur in an earlier document."""
        passages = passages.sort_by("home")
        _, offsets = flatten_bytes(passages["passage"])
        bounds = lengths_to_offsets(find_runs(passages["home"].to_numpy())[1])
        spans = [
            self._late_spans(passages[bounds[batch.start] : bounds[batch.stop]])
            for batch in slice_by_weight(np.diff(offsets[bounds]), _SORT_BATCH_SIZE)
        ]
        return passages.select(["block", "serial", "rank"]).append_column(
            "spans", spans
        )

    def _late_spans(self, passages: pa.Table) -> pa.Array:
        data, offsets = flatten_bytes(passages["passage"])
        # A separator byte stops spans, and most Lyndon prefixes, from crossing passage boundaries.
        data = np.insert(data, offsets[1:], 0)
        offsets = offsets + np.arange(len(offsets))
        suffixes = build_suffix_arrays(
            data, offsets[lengths_to_offsets(find_runs(passages["home"].to_numpy())[1])]
        )

        passage_ids = segment_ids(np.diff(offsets))[suffixes]
        is_full_window = suffixes + self.width < offsets[passage_ids + 1]
        starts = suffixes[is_full_window]
        ranks = passages["rank"].to_numpy()[passage_ids[is_full_window]]
        windows = np.ndarray(
            len(data) - self.width + 1, f"S{self.width}", data, strides=(1,)
        )
        group_starts, group_sizes = find_runs(windows[starts])
        duplicate_starts = starts[
            ranks > np.repeat(np.minimum.reduceat(ranks, group_starts), group_sizes)
        ]
        return _group_spans_by_segment(
            *merge_spans(duplicate_starts, duplicate_starts + self.width), offsets
        )

    def _stretches(self, block: _Block) -> _WindowRuns:
        """Group windows into runs by minimizer, skipping windows that cross a document boundary."""
        num_windows = max(0, len(block.data) - self.width + 1)
        minimizers = np.empty(num_windows, np.uint64)
        for start in range(0, num_windows, _HASH_BATCH_SIZE):
            data = block.data[start : start + _HASH_BATCH_SIZE + self.width - 1]
            minimizers[start : start + _HASH_BATCH_SIZE] = _compute_minimizers(
                data, self.width
            )
        is_run_start = np.ones(num_windows, bool)
        is_run_start[1:] = minimizers[1:] != minimizers[:-1]
        is_run_start[block.offsets[block.offsets < num_windows]] = True
        starts, window_counts = runs_from_start_mask(is_run_start)
        max_windows = block.offsets[block.row_at(starts) + 1] - self.width + 1 - starts
        starts = starts[max_windows > 0]
        window_counts = np.minimum(window_counts, max_windows)[max_windows > 0]
        return _WindowRuns(starts, window_counts, self._keys(minimizers[starts]))

    def _singles(
        self, block: _Block, runs: _WindowRuns, mask: np.ndarray
    ) -> _WindowRuns:
        """Expand the selected runs into individual windows, keyed by the full-window hash."""
        starts = runs.starts[mask]
        window_counts = runs.windows[mask]
        sizes = window_counts + self.width - 1
        hashes = [np.empty(0, np.uint64)]
        for batch in slice_by_weight(sizes, _HASH_BATCH_SIZE):
            window_starts = concat_ranges(
                lengths_to_offsets(sizes[batch])[:-1], window_counts[batch]
            )
            hasher = SpanHasher(block.data[concat_ranges(starts[batch], sizes[batch])])
            hashes.append(hasher(window_starts, window_starts + self.width))
        keys = self._keys(np.concatenate(hashes))
        # Use a separate bucket range so these keys cannot collide with minimizer keys.
        return _WindowRuns(
            concat_ranges(starts, window_counts),
            np.ones_like(keys),
            keys + (self.buckets << 32),
        )

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        return (mix64(hashes) % (self.buckets << 32)).astype(np.int64)


def _compute_minimizers(data: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum hash of each window's half-width substrings."""
    covered = (width + 1) // 2
    minimizers = SpanHasher(data)(slice(None, -covered), slice(covered, None))
    step = 1
    while covered < width:
        shift = min(step, width - covered)
        minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])
        covered, step = covered + shift, 2 * step
    return minimizers


def _build_key_reports(
    block: _Block, runs: _WindowRuns, weights: np.ndarray
) -> pa.Table:
    order = np.argsort(runs.keys)
    starts = runs.starts[order]
    keys = runs.keys[order]
    key_starts, _ = find_runs(keys)
    rows = block.row_at(runs.starts)[order]
    records = np.empty(len(key_starts), _KEY_REPORT_DTYPE)
    records["key"] = keys[key_starts] & 0xFFFFFFFF
    records["cell"] = np.minimum.reduceat(starts, key_starts) // _CELL_BYTES
    records["weight"] = np.minimum(
        np.add.reduceat(weights[order], key_starts), _HOT_KEY_THRESHOLD
    )
    records["shared"] = np.minimum.reduceat(rows, key_starts) < np.maximum.reduceat(
        rows, key_starts
    )
    buckets, payloads = _pack_records(records, keys[key_starts] >> 32)
    blocks = np.full(len(buckets), block.number)
    return pa.table({"block": blocks, "bucket": buckets, "records": payloads})


def _assign_key_partitions(reports: pa.Table, hot_keys_only: bool) -> pa.Table:
    """Assign partitions to a bucket's shared keys and return the assignments for each block."""
    bucket = reports["bucket"][0].as_py()
    records, counts = _unpack_records(reports["records"], _KEY_REPORT_DTYPE)
    order = np.argsort(records["key"])
    records = records.take(order)
    blocks = np.repeat(reports["block"].to_numpy(), counts)[order]
    key_starts, blocks_per_key = find_runs(records["key"])
    partitions = np.minimum.reduceat(blocks << 32 | records["cell"], key_starts)
    partitions[
        np.add.reduceat(records["weight"], key_starts, dtype=np.int64)
        >= _HOT_KEY_THRESHOLD
    ] = _CROWDED
    partitions[(blocks_per_key == 1) & ~records["shared"][key_starts]] = _UNSHARED
    partitions = np.repeat(partitions, blocks_per_key)

    selected = np.flatnonzero(
        partitions == _CROWDED if hot_keys_only else partitions != _UNSHARED
    )
    selected = selected[np.argsort(blocks[selected], kind="stable")]
    assignments = np.empty(len(selected), _ASSIGNMENT_DTYPE)
    assignments["key"] = records["key"][selected].astype(np.int64) | bucket << 32
    assignments["home"] = partitions[selected]
    blocks, payloads = _pack_records(assignments, blocks[selected])
    return pa.table(
        {"block": blocks, "bucket": np.full(len(blocks), bucket), "records": payloads}
    )


def _lookup_partitions(assignments: pa.Table, keys: np.ndarray) -> np.ndarray:
    records, _ = _unpack_records(assignments["records"], _ASSIGNMENT_DTYPE)
    indices = pc.index_in(keys, pa.array(records["key"]))
    return pa.array(records["home"]).take(indices).fill_null(_UNSHARED).to_numpy()


def _merge_adjacent_runs(
    starts: np.ndarray, window_counts: np.ndarray, partitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge adjacent runs in a partition, up to `_MAX_PASSAGE_WINDOWS`. Drop unassigned runs."""
    order = np.flatnonzero(partitions >= 0)
    order = order[np.argsort(starts[order])]
    starts, ends, partitions = (
        starts[order],
        starts[order] + window_counts[order],
        partitions[order],
    )
    is_group_start = np.ones(len(starts), bool)
    is_group_start[1:] = (starts[1:] != ends[:-1]) | (partitions[1:] != partitions[:-1])
    group_starts, group_sizes = runs_from_start_mask(is_group_start)
    starts = starts[group_starts]
    ends = ends[group_starts + group_sizes - 1]
    partitions = partitions[group_starts]

    chunk_counts = -((starts - ends) // _MAX_PASSAGE_WINDOWS)
    group_ids = segment_ids(chunk_counts)
    starts = starts[group_ids] + concat_ranges(0, chunk_counts) * _MAX_PASSAGE_WINDOWS
    return (
        starts,
        np.minimum(ends[group_ids] - starts, _MAX_PASSAGE_WINDOWS),
        partitions[group_ids],
    )


def _remove_spans(rows: pa.Table, spans: pa.Table) -> pa.Table:
    block = _Block(rows)
    starts = spans["start"].to_numpy()
    ends = spans["end"].to_numpy()
    # Shift each document by its row index so spans from adjacent documents do not merge.
    shifted_offsets = block.offsets + np.arange(len(block.offsets))
    row_indices = block.row_at(starts)
    starts, ends = merge_spans(starts + row_indices, ends + row_indices)
    row_indices = np.searchsorted(shifted_offsets, starts, "right") - 1
    cumulative_removed = lengths_to_offsets(ends - starts)[
        np.searchsorted(starts, shifted_offsets)
    ]
    kept_bytes = np.delete(
        block.data, concat_ranges(starts - row_indices, ends - starts)
    )
    return pa.table(
        {
            "doc_id": block.ids,
            "n_bytes": np.diff(block.offsets),
            "removed": _group_spans_by_segment(starts, ends, shifted_offsets),
            "kept": to_binary_array(kept_bytes, block.offsets - cumulative_removed),
        }
    )


def _group_spans_by_segment(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Group sorted spans into one list per segment, with offsets relative to the segment start."""
    bounds = np.searchsorted(starts, offsets)
    segment_starts = np.repeat(offsets[:-1], np.diff(bounds))
    spans = pa.StructArray.from_arrays(
        [starts - segment_starts, ends - segment_starts], ["start", "end"]
    )
    return pa.ListArray.from_arrays(bounds, spans)


def _pack_records(
    records: np.ndarray, destinations: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Serialize one payload per run of `destinations`, transposing bytes for better compression."""
    starts, counts = find_runs(destinations)
    record_bytes = records.view(np.uint8).reshape(len(records), records.itemsize)
    payloads = (
        record_bytes[start:stop].T.tobytes()
        for start, stop in zip(starts, starts + counts)
    )
    return destinations[starts], pa.array(payloads, pa.binary())


def _unpack_records(
    payloads: pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize payloads and return all records along with the record count per payload."""
    data, offsets = flatten_bytes(payloads)
    bounds = offsets // dtype.itemsize
    record_bytes = np.empty((bounds[-1], dtype.itemsize), np.uint8)
    for start, stop, payload in zip(bounds, bounds[1:], np.split(data, offsets[1:-1])):
        record_bytes[start:stop] = payload.reshape(dtype.itemsize, -1).T
    return record_bytes.ravel().view(dtype), np.diff(bounds)
