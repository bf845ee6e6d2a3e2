"""Split a batch of texts into words without allocating a Python object per word."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from streamtables.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    segment_ids,
    concat_ranges,
)


def byte_class(members: Iterable[int]) -> bytes:
    """Build a lookup table of the given byte values for use with `in_class`."""
    member_set = set(members)
    return bytes(value in member_set for value in range(256))


NOT_WHITE_SPACE = byte_class(
    value for value in range(256) if not bytes([value]).isspace()
)
# ASCII letters and digits, plus all non-ASCII characters.
ALPHANUMERIC = byte_class(
    value for value in range(256) if value > 127 or bytes([value]).isalnum()
)


def in_class(data: np.ndarray, table: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that belong to a `byte_class`."""
    return np.frombuffer(data.tobytes().translate(table), bool)


class Words(NamedTuple):
    """The words in a batch, in order. Word `i` is `data[bounds[i]:bounds[i + 1]]`.

    Text `t` contains the words from `offsets[t]` to `offsets[t + 1]` (exclusive).
    """

    data: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return the indices and the dictionary."""
        encoded = to_binary_array(self.data, self.bounds).dictionary_encode()
        return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, first word index and length of each `size`-word sliding window.

        A text with fewer than `size` words yields one window, or none if it has no words.
        """
        counts = np.diff(self.offsets)
        num_windows = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
        text_ids = segment_ids(num_windows)
        return (
            text_ids,
            concat_ranges(self.offsets[:-1], num_windows),
            np.minimum(counts, size)[text_ids],
        )


def split_words(texts: pa.Array, word_bytes: bytes, *, lower: bool = False) -> Words:
    """Split texts into maximal runs of `word_bytes`. `lower` lowercases A-Z. Nulls have no words."""
    data, offsets = flatten_bytes(texts)
    if lower:
        data = np.frombuffer(data.tobytes().lower(), np.uint8)
    in_word = in_class(data, word_bytes)
    is_word_start = in_word.copy()
    is_word_start[1:] &= ~in_word[:-1]
    text_starts = offsets[offsets < len(data)]
    is_word_start[text_starts] = in_word[text_starts]
    bounds = np.flatnonzero(np.append(is_word_start[in_word], True))
    return Words(
        data[in_word], bounds, np.searchsorted(np.flatnonzero(is_word_start), offsets)
    )
