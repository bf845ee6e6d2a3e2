"""A positional inverted index with phrase and proximity search.

The index is partitioned by document. Each segment covers a few megabytes of text and is stored as
one row holding its documents, its terms, and each term's sorted word positions. Building the index
needs no shuffle, and frequent terms cause no skew because postings are distributed like the text.
Tasks read and write one segment at a time, so memory use does not depend on partition size.
"""

import functools
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, inline, octet_length, pmod, xxhash64

from streamtables.llm.arrays import (
    merge_spans,
    lengths_to_offsets,
    segment_ids,
    slice_by_weight,
    concat_ranges,
    split_batches_by_size,
)
from streamtables.llm.frames import arrow_schema, select_id_and_text, map_texts, row_key
from streamtables.llm.words import ALPHANUMERIC, split_words
from streamtables.sources.outputs import Snapshot

SEGMENT_BYTES = 4 * 2**20
QUERY_BLOCK_BYTES = 8 * 2**20

_CANDIDATE_BATCH_SIZE = 2**20
_DOCUMENT_TYPE = "struct<doc_id: bigint, text_hash: bigint>"
_SEGMENTS_SCHEMA = (
    f"documents array<{_DOCUMENT_TYPE}>, n_words array<bigint>, "
    "terms array<binary>, frequencies array<int>, gaps binary"
)
_SEGMENT_WRITE_OPTIONS = {
    # Parquet buffers 100 rows before checking their size, and Spark decodes up to 4,096 at once.
    # Only a row group boundary stops either sooner.
    "parquet.block.row.count.limit": "1",
    # Min/max statistics for `gaps` in every row group would stay in memory until the file closes.
    "parquet.column.statistics.enabled": "false",
    # These values are unique within a segment, so dictionary encoding would not help.
    "parquet.enable.dictionary#terms.list.element": "false",
    "parquet.enable.dictionary#gaps": "false",
}


def build_index(
    documents: DataFrame, location: str, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Index every word in `text`, publish the index as a snapshot, and return its segments.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A null
    text has no words. Each row is indexed in full and keyed by `doc_id` and a hash of its text, to
    distinguish rows with null or duplicate ids. Other columns are ignored.
    """
    schema = arrow_schema(_SEGMENTS_SCHEMA)

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text", segment_bytes):
            yield _build_segment(batch).cast(schema)

    texts = select_id_and_text(documents).select(row_key().alias("document"), "text")
    snapshot = Snapshot(documents.sparkSession, location, _SEGMENT_WRITE_OPTIONS)
    return snapshot.publish(map_texts(texts, index_batches, _SEGMENTS_SCHEMA))


def indexed_documents(index: DataFrame) -> DataFrame:
    """Return the `document` key and `n_words` of each indexed row."""
    return index.select(inline(arrays_zip("documents", "n_words"))).toDF(
        "document", "n_words"
    )


def find_matches(
    index: DataFrame,
    items: DataFrame,
    window: int = 10,
    slop: int = 0,
    block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Find where any `window` consecutive words of an item (`item_id`, `text`) occur in the corpus.

    A shorter item is treated as one window, and an item without words matches nothing. Words must
    appear in order with at most `slop` intervening words in total. Returns `document`, `item_id`
    and word spans `[start, end)`; an item's overlapping or adjacent spans are merged.

    Items are broadcast in blocks of about `block_bytes`, and the index is scanned once per block.
    """
    if window < 1 or slop < 0:
        raise ValueError("window must be positive, and slop must not be negative.")
    items = items.select("item_id", col("text").cast("string")).distinct()
    total_bytes = items.agg(F.sum(octet_length("text") + 16)).first()[0] or 1
    block_count = math.ceil(total_bytes / block_bytes)
    item_block = pmod(xxhash64("item_id", "text"), block_count)
    schema = f"document {_DOCUMENT_TYPE}, item_id {items.dtypes[0][1]}, start bigint, end bigint"

    def search_block(block_id: int) -> DataFrame:
        block_items = items.filter(
            col("text").isNotNull() & (item_block == block_id)
        ).toArrow()
        windows_bc = index.sparkSession.sparkContext.broadcast(
            tuple(_build_windows(block_items, window))
        )

        def match_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(len(batch)):
                    yield _Segment(batch, row).match(_Windows(*windows_bc.value), slop)

        return map_texts(index, match_batches, schema)

    return functools.reduce(
        lambda a, b: a.union(b), map(search_block, range(block_count))
    )


def _build_segment(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(batch["text"], ALPHANUMERIC, lower=True)
    term_ids, terms = words.numbered()
    positions = np.sort(term_ids << 32 | np.arange(len(term_ids))) & 0xFFFFFFFF
    frequencies = np.bincount(term_ids)
    gaps = np.diff(positions, prepend=0)
    term_starts = lengths_to_offsets(frequencies)[:-1]
    gaps[term_starts] = positions[term_starts]
    lists = {
        "documents": batch["document"],
        "n_words": pa.array(np.diff(words.offsets)),
        "terms": terms,
        "frequencies": pa.array(frequencies),
    }
    columns = {
        name: pa.ListArray.from_arrays([0, len(v)], v) for name, v in lists.items()
    }
    # Most gaps are small, so byte-stream splitting creates runs of zeros that compress well.
    byte_streams = gaps.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()
    return pa.record_batch({**columns, "gaps": [byte_streams]})


class _Windows(NamedTuple):
    """Window `i` belongs to item `item[i]` and is `words[starts[i]:starts[i] + lengths[i]]`."""

    item_ids: pa.Array
    vocabulary: pa.Array
    words: np.ndarray
    item: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


def _build_windows(items: pa.Table, window: int) -> _Windows:
    words = split_words(items["text"], ALPHANUMERIC, lower=True)
    term_ids, vocabulary = words.numbered()
    return _Windows(
        items["item_id"].combine_chunks(), vocabulary, term_ids, *words.windows(window)
    )


class _Segment:
    """A decoded index segment, with postings in one sorted array of `term_id << 32 | position`."""

    def __init__(self, batch: pa.RecordBatch, row: int):
        self._documents = batch["documents"][row].values
        self._offsets = lengths_to_offsets(batch["n_words"][row].values.to_numpy())
        self._terms = batch["terms"][row].values
        self._frequencies = batch["frequencies"][row].values.to_numpy().astype(np.int64)
        self._first = lengths_to_offsets(self._frequencies)[:-1]
        byte_streams = np.frombuffer(batch["gaps"][row].as_py(), np.uint8).reshape(
            4, -1
        )
        prefix_sums = lengths_to_offsets(byte_streams.T.ravel().view("<u4"))
        bases = (np.arange(len(self._terms)) << 32) - prefix_sums[self._first]
        postings = prefix_sums[1:] + np.repeat(bases, self._frequencies)
        self._postings = np.append(postings, np.iinfo(np.int64).max)

    def match(self, windows: _Windows, slop: int) -> pa.RecordBatch:
        term_ids = pc.index_in(windows.vocabulary, self._terms).fill_null(-1).to_numpy()
        missing_counts = lengths_to_offsets(term_ids[windows.words] < 0)
        has_all_terms = (
            missing_counts[windows.starts + windows.lengths]
            == missing_counts[windows.starts]
        )

        # Map spans onto one axis, padded so that they never merge across items or documents.
        padded_offsets = self._offsets + np.arange(len(self._offsets))
        starts = ends = np.empty(0, np.int64)
        for length in np.unique(windows.lengths[has_all_terms]):
            window_ids = np.flatnonzero(has_all_terms & (windows.lengths == length))
            phrases = term_ids[
                windows.words[windows.starts[window_ids, None] + np.arange(length)]
            ]
            candidate_counts = self._frequencies[phrases].min(axis=1) * (slop + 1)
            for chunk in slice_by_weight(candidate_counts, _CANDIDATE_BATCH_SIZE):
                phrase, first, last = self._occurrences(
                    phrases[chunk].astype(np.int64), slop
                )
                shift = windows.item[window_ids[chunk][phrase]] * padded_offsets[
                    -1
                ] + self._row_at(first)
                starts, ends = merge_spans(
                    np.append(starts, first + shift), np.append(ends, last + 1 + shift)
                )
        item, position = np.divmod(starts, padded_offsets[-1])
        row = np.searchsorted(padded_offsets, position, "right") - 1
        return pa.record_batch(
            {
                "document": self._documents.take(row),
                "item_id": windows.item_ids.take(item),
                "start": position - padded_offsets[row],
                "end": position - padded_offsets[row] + ends - starts,
            }
        )

    def _occurrences(self, phrases: np.ndarray, slop: int) -> tuple[np.ndarray, ...]:
        """Return (phrase index, first position, last position) for equal-length phrase matches."""
        by_frequency = np.argsort(self._frequencies[phrases], axis=1)
        rarest = phrases[np.arange(len(phrases)), by_frequency[:, 0]]
        phrase = segment_ids(self._frequencies[rarest])
        positions = (
            self._postings[
                concat_ranges(self._first[rarest], self._frequencies[rarest])
            ]
            & 0xFFFFFFFF
        )
        first = (positions - by_frequency[phrase, 0])[:, None] - np.arange(slop + 1)
        phrase = np.repeat(phrase, slop + 1)[first.ravel() >= 0]
        first = first[first >= 0]

        for offsets in by_frequency.T[1:]:
            expected = first + offsets[phrase]
            within_slop = (
                self._distance(phrases[phrase, offsets[phrase]], expected) <= slop
            )
            phrase = phrase[within_slop]
            first = first[within_slop]

        # Every term is within `slop` of its expected position. Match greedily to verify the order.
        skipped = np.zeros_like(first)
        for offset in range(phrases.shape[1] if slop else 0):
            skipped += self._distance(phrases[phrase, offset], first + offset + skipped)
            is_match = skipped <= (slop if offset else 0)
            phrase = phrase[is_match]
            first = first[is_match]
            skipped = skipped[is_match]
        last = first + phrases.shape[1] - 1 + skipped
        same_document = self._row_at(first) == self._row_at(last)
        return phrase[same_document], first[same_document], last[same_document]

    def _distance(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the distance to each term's first posting at or after the given position.

        The distance is very large if there is no such posting.
        """
        keys = term_ids << 32 | positions
        return np.minimum(
            self._postings[np.searchsorted(self._postings, keys)] - keys, 2**32
        )

    def _row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._offsets, positions, "right") - 1
