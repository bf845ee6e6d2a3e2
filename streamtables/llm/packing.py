"""Pack documents into training sequences that each match the target source mixture.

Each source is a token queue, scheduled with deficit round-robin: every round credits a queue with
its share of one sequence (its quantum), the queue emits as many whole tokens as its credit allows,
and the remainder (its deficit) carries over. The output stream is split into full sequences.

Because documents can be split at any token, a queue's credit and deficit have a closed form for any
round. Each task can therefore locate its documents in the global schedule independently, and the
result matches a single sequential pass regardless of partitioning.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from streamtables.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    segment_ids,
    concat_ranges,
    runs_from_start_mask,
    split_batches_by_size,
)
from streamtables.llm.frames import select_id_and_text
from streamtables.llm.tokens import ID_TYPE, Vocabulary
from streamtables.session import materialize, get_shuffle_partitions

SEQUENCE_TOKENS = 1024
MAX_QUEUES = 64

# Quanta are multiples of this unit, so credits accumulate without floating-point error.
_CREDIT_UNIT = 2.0**-20
_PIECES_SCHEMA = (
    "doc_id bigint, source string, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    mixture: Mapping[str, float] | None = None,
    sequence_tokens: int = SEQUENCE_TOKENS,
    max_queues: int = MAX_QUEUES,
) -> DataFrame:
    """Tokenize `text` and assign each token to exactly one fixed-length sequence.

    Returns one row per piece: `length` tokens from position `start` of a document with `doc_tokens`
    tokens, placed at `offset` in `sequence_id`. `ids` holds the token ids as little-endian unsigned
    32-bit integers. Only the last sequence can be short.

    `mixture` maps each source to its share of a sequence. Unlisted and null sources form one queue
    with the remaining share. When a queue is exhausted, the other shares grow proportionally. By
    default, the `max_queues` largest sources and the rest are weighted by their token counts.

    Documents within a queue are shuffled by a hash of their id and text. Rows with null or
    duplicate ids are all packed, and a null text encodes to just the end token. Other columns are
    ignored, and empty input produces no pieces.
    """
    if mixture and (min(mixture.values()) < 0 or sum(mixture.values()) > 1 + 1e-9):
        raise ValueError("Shares must not be negative, and may add up to at most 1.")
    shuffle_key = xxhash64("doc_id", "text").alias("draw")
    texts = select_id_and_text(documents, col("source").cast("string"), shuffle_key)
    tokens = materialize(vocabulary.encode(texts), "tokens")

    sources = sorted(
        _largest_sources(tokens, max_queues) if mixture is None else mixture
    )
    queued = tokens.withColumn("queue", _queue_index(sources))
    tokens_by_queue = dict(queued.groupBy("queue").sum("n_tokens").collect())
    totals = [tokens_by_queue.get(queue, 0) for queue in range(len(sources) + 1)]
    shares = totals
    if mixture is not None:
        shares = [
            max(0.0, round(1 - sum(mixture.values()), 9)),
            *map(mixture.get, sources),
        ]
    schedule = RoundRobin(totals, shares, sequence_tokens)
    id_type = vocabulary.compact_type

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "ids"):
            yield _split_into_pieces(batch, schedule, sequence_tokens, id_type)

    return _with_queue_end(queued).mapInArrow(pack_batches, _PIECES_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Concatenate pieces into rows of `sequence_id`, `n_tokens`, `piece_offsets` and `ids`.

    A short sequence is padded with `pad_id` unless its length is a power of two.
    """
    parts = sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    n_tokens, empty = col("n_tokens"), lit(b"")
    ids = aggregate("parts.ids", empty, lambda acc, part: concat(acc, part))
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    padded = rpad(ids, sequence_tokens * ID_TYPE.itemsize, padding)
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), parts)
        .select(
            "sequence_id",
            "n_tokens",
            col("parts.offset").alias("piece_offsets"),
            when(bit_count(n_tokens) == 1, ids).otherwise(padded).alias("ids"),
        )
    )


class RoundRobin:
    """A deficit round-robin schedule, stored as phases with fixed quanta.

    A phase ends when a queue is exhausted.
    """

    def __init__(
        self, totals: Sequence[int], shares: Sequence[float], tokens_per_round: int
    ):
        self._totals = np.array(totals, float)
        first_rounds = [0]
        credits = [np.zeros(len(totals))]
        quanta = []
        while (remaining := self._totals - credits[-1]).any():
            weights = np.where(remaining > 0, shares, 0.0)
            weights = weights if weights.any() else remaining
            quantum = (
                np.ceil(weights / weights.sum() * tokens_per_round / _CREDIT_UNIT)
                * _CREDIT_UNIT
            )
            n_rounds = int(np.ceil(remaining[quantum > 0] / quantum[quantum > 0]).min())
            quanta.append(quantum)
            credits.append(np.minimum(credits[-1] + n_rounds * quantum, self._totals))
            first_rounds.append(first_rounds[-1] + n_rounds)
        self._first_rounds = np.array(first_rounds)
        self._credits = np.array(credits).T
        self._quanta = np.array([*quanta, np.zeros(len(totals))]).T

    def sent_before(self, queues: np.ndarray | int, rounds: np.ndarray) -> np.ndarray:
        """Return how many tokens each queue emits before a round: the floor of its credit."""
        phase = np.searchsorted(self._first_rounds, rounds, "right") - 1
        phase_credit = (rounds - self._first_rounds[phase]) * self._quanta[
            queues, phase
        ]
        credit = np.minimum(
            self._credits[queues, phase] + phase_credit, self._totals[queues]
        )
        return credit.astype(np.int64)

    def round_of(self, queues: np.ndarray, token_indices: np.ndarray) -> np.ndarray:
        """Return the round in which each queue emits the token at the given index."""
        rounds = np.zeros(len(token_indices), np.int64)
        for bit in reversed(range(int(self._first_rounds[-1]).bit_length())):
            candidate = rounds + 2**bit
            rounds = np.where(
                self.sent_before(queues, candidate) <= token_indices, candidate, rounds
            )
        return rounds

    def place_of(
        self, queues: np.ndarray, token_indices: np.ndarray, rounds: np.ndarray
    ) -> np.ndarray:
        """Return each token's position in the output stream, given the round that emits it."""
        positions = token_indices - self.sent_before(queues, rounds)
        for other_queue in range(len(self._totals)):
            positions += self.sent_before(other_queue, rounds + (other_queue < queues))
        return positions


def _largest_sources(tokens: DataFrame, limit: int) -> list[str]:
    sizes = (
        tokens.filter(col("source").isNotNull())
        .groupBy("source")
        .agg(F.sum("n_tokens"))
    )
    largest = sizes.orderBy(F.sum("n_tokens").desc(), "source").limit(limit)
    return [row.source for row in largest.collect()]


def _queue_index(sources: Sequence[str]) -> Column:
    """Return the 1-based index of `source` in `sources`. Unlisted sources share queue 0."""
    source_array = array(*map(lit, sources)).cast("array<string>")
    return zeroifnull(array_position(source_array, col("source")))


def _with_queue_end(queued: DataFrame) -> DataFrame:
    """Add `queue_end`, the queue's cumulative token count up to and including each document.

    The leading bits of the `draw` hash split each queue, however large, into evenly sized buckets.
    Only the bucket totals go through a queue-wide window.
    """
    bucket_bits = get_shuffle_partitions(queued.sparkSession).bit_length() + 1
    bucketed = queued.withColumn("lot", shiftright("draw", 64 - bucket_bits))
    token_sum = F.sum("n_tokens")
    bucket_offset = (
        F.sum(token_sum).over(Window.partitionBy("queue").orderBy("lot")) - token_sum
    )
    offsets = bucketed.groupBy("queue", "lot").agg(bucket_offset.alias("before"))
    bucket_window = Window.partitionBy("queue", "lot").orderBy("draw", "doc_id")
    running_total = token_sum.over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return bucketed.join(offsets, ["queue", "lot"]).withColumn(
        "queue_end", col("before") + running_total
    )


def _split_into_pieces(
    batch: pa.RecordBatch, schedule: RoundRobin, sequence_tokens: int, id_type: np.dtype
) -> pa.RecordBatch:
    queues, sizes, ends = (
        batch[name].to_numpy() for name in ("queue", "n_tokens", "queue_end")
    )
    row, starts, lengths, positions = _split_into_runs(
        schedule, queues, ends - sizes, ends
    )

    first_sequence = positions // sequence_tokens
    n_sequences = (positions + lengths - 1) // sequence_tokens - first_sequence + 1
    run = segment_ids(n_sequences)
    sequence_id = concat_ranges(first_sequence, n_sequences)
    piece_start = np.maximum(positions[run], sequence_id * sequence_tokens)
    length = (
        np.minimum((positions + lengths)[run], (sequence_id + 1) * sequence_tokens)
        - piece_start
    )
    row = row[run]
    ids = flatten_bytes(batch["ids"])[0].view(id_type).astype(ID_TYPE)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(row),
            "source": batch["source"].take(row),
            "start": starts[run] + piece_start - positions[run],
            "length": length,
            "doc_tokens": sizes[row],
            "sequence_id": sequence_id,
            "offset": piece_start % sequence_tokens,
            "ids": to_binary_array(ids, np.append(0, np.cumsum(length))),
        }
    )


def _split_into_runs(
    schedule: RoundRobin,
    queues: np.ndarray,
    doc_starts: np.ndarray,
    doc_ends: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Split documents into runs of tokens that are contiguous in the output stream.

    Returns each run's row index, offset in its document, length and output position.
    """
    first_round = schedule.round_of(queues, doc_starts)
    sizes = doc_ends - doc_starts
    n_rounds = schedule.round_of(queues, doc_ends - 1) - first_round + 1
    counts = np.minimum(n_rounds, sizes)
    row = segment_ids(counts)
    step = concat_ranges(0, counts)
    queue = queues[row]
    rounds = first_round[row] + step
    starts = np.maximum(schedule.sent_before(queue, rounds), doc_starts[row])
    stops = np.minimum(schedule.sent_before(queue, rounds + 1), doc_ends[row])
    # If a queue's quantum is less than one token, step by token instead of by round.
    sparse = (n_rounds > sizes)[row]
    starts[sparse] = (doc_starts[row] + step)[sparse]
    stops[sparse], rounds[sparse] = starts[sparse] + 1, schedule.round_of(
        queue[sparse], starts[sparse]
    )

    non_empty = stops > starts
    row = row[non_empty]
    starts = starts[non_empty]
    stops = stops[non_empty]
    positions = schedule.place_of(queue[non_empty], starts, rounds[non_empty])
    is_contiguous = (np.diff(row) == 0) & (np.diff(positions) == np.diff(starts))
    first, n_merged = runs_from_start_mask(np.append(True, ~is_contiguous))
    lengths = stops[first + n_merged - 1] - starts[first]
    return row[first], starts[first] - doc_starts[row[first]], lengths, positions[first]
