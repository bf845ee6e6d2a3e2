"""Shingle sets and their fast similarity sketches (Dahlgaard, Knudsen and Thorup, FOCS 2017)."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from streamtables.llm.arrays import SpanHasher, mix64, lengths_to_offsets, concat_ranges
from streamtables.llm.words import NOT_WHITE_SPACE, split_words

EMPTY = np.iinfo(np.uint64).max


class ShingleSets(NamedTuple):
    """Distinct 64-bit shingle hashes, stored at `values[offsets[t]:offsets[t + 1]]` for text `t`."""

    values: np.ndarray
    offsets: np.ndarray


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> ShingleSets:
    """Return the distinct hashed word n-grams of each text, after ASCII lowercasing.

    A text with fewer than `shingle_size` words forms a single shingle.
    """
    words = split_words(texts, NOT_WHITE_SPACE, lower=True)
    hashed_words = SpanHasher(words.data)(words.bounds[:-1], words.bounds[1:])
    text_ids, starts, lengths = words.windows(shingle_size)
    shingles = SpanHasher(hashed_words)(starts, starts + lengths)
    for text_shingles in np.split(shingles, np.flatnonzero(np.diff(text_ids)) + 1):
        text_shingles.sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = (shingles[1:] != shingles[:-1]) | (text_ids[1:] != text_ids[:-1])
    sizes = np.bincount(text_ids[is_first], minlength=len(texts))
    return ShingleSets(shingles[is_first], lengths_to_offsets(sizes))


def compute_similarity_sketches(sets: ShingleSets, num_bins: int) -> np.ndarray:
    """Return one sketch per set. Two sketches match in a bin at a rate equal to Jaccard similarity.

    Each round hashes every shingle to a bin and a value, and a bin keeps the minimum value from the
    first round that hits it. A set is finished once all its bins are filled, after about
    `num_bins * log(num_bins)` placements or one round. Round `num_bins + i` assigns all shingles to
    bin `i`, which guarantees that every bin is filled. Only empty sets keep `EMPTY`.
    """
    sizes = np.diff(sets.offsets)
    sketches = np.full((len(sizes), num_bins), EMPTY)
    round_bits = (2 * num_bins).bit_length()
    seeds = mix64(np.arange(1, 2 * num_bins + 1, dtype=np.uint64))
    unfilled, rounds_done = np.flatnonzero(sizes), 0
    while len(unfilled):
        shingles = sets.values[concat_ranges(sets.offsets[unfilled], sizes[unfilled])]
        row_offsets = np.repeat(unfilled * num_bins, sizes[unfilled])
        # Later rounds never change a filled bin, so completion is checked at growing intervals.
        for round_index in range(
            rounds_done,
            rounds_done := min(rounds_done + 1 + rounds_done // 4, 2 * num_bins),
        ):
            hashes = mix64(shingles ^ seeds[round_index])
            bin_index = round_index - num_bins
            if round_index < num_bins:
                bin_index = ((hashes & 0xFFFFFFFF) * num_bins >> 32).view(np.int64)
            values = hashes >> round_bits | round_index << (64 - round_bits)
            np.minimum.at(sketches.ravel(), row_offsets + bin_index, values)
        unfilled = unfilled[sketches[unfilled].max(axis=1) == EMPTY]
    return sketches
