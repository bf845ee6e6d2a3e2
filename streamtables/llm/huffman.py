"""Length-limited canonical Huffman coding, with table-based decoding of independent blocks."""

import functools

import numpy as np

from streamtables.llm.arrays import lengths_to_offsets, find_runs

# A code must fit in a 32-bit window read from the byte containing its first bit.
MAX_CODE_LENGTH = 25


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Return each symbol's optimal code length, limited to `max_bits`. Unused symbols get 0.

    Uses the package-merge algorithm of Larmore and Hirschberg (JACM, 1990).
    """
    used = np.flatnonzero(counts)
    if not max(len(used) - 1, 1).bit_length() <= max_bits <= MAX_CODE_LENGTH:
        raise ValueError(
            f"{len(used)} symbols cannot be given codes of up to {max_bits} bits."
        )
    used = used[np.argsort(counts[used], kind="stable")]
    levels, packages = [], counts[:0]
    for _ in range(max_bits):
        weights = np.concatenate([counts[used], packages])
        order = np.argsort(weights, kind="stable")
        levels.append(order < len(used))
        packages = weights[order[: len(order) // 2 * 2]].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.uint8)
    num_selected = max(2 * len(used) - 2, 1)
    for is_symbol in reversed(levels):
        num_symbols = int(is_symbol[:num_selected].sum())
        lengths[used[:num_symbols]] += 1
        num_selected = 2 * (num_selected - num_symbols)
    return lengths


class HuffmanCode:
    """A canonical Huffman code built from code lengths, ordered by length and then by symbol."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        self._bits = int(lengths.max(initial=1))
        used = np.flatnonzero(lengths)
        self._symbols = used[np.argsort(lengths[used], kind="stable")]
        self._table_rows = 1 << (self._bits - lengths[self._symbols].astype(np.int64))
        self._left_aligned = np.zeros(len(lengths), np.uint64)
        table_offsets = lengths_to_offsets(self._table_rows)[:-1].astype(np.uint64)
        self._left_aligned[self._symbols] = table_offsets << (64 - self._bits)

    def encode(self, symbols: np.ndarray, block_size: int) -> tuple[bytes, np.ndarray]:
        """Return the encoded bytes (MSB first) and the starting bit offset of each block."""
        lengths = self.lengths[symbols]
        if not lengths.all():
            raise ValueError("A symbol that was never counted has no code.")
        offsets = lengths_to_offsets(lengths)
        starts = offsets[:-1]
        shifted_codes = self._left_aligned[symbols] >> (starts & 31).view(np.uint64)
        # Pack codes that start in the same 32-bit word; any overflow carries into the next word.
        packed = np.add.reduceat(shifted_codes, find_runs(starts >> 5)[0])
        words = np.zeros(len(packed) + 1, np.uint32)
        words[:-1] = packed >> 32
        words[1:] |= packed.astype(np.uint32)
        return (
            words.astype(">u4").tobytes()[: (offsets[-1] + 7) // 8],
            starts[::block_size].copy(),
        )

    def decode(
        self, data: bytes, block_offsets: np.ndarray, block_size: int
    ) -> np.ndarray:
        """Decode `block_size` symbols from each bit offset and concatenate the blocks.

        Decoding is vectorized across blocks. Symbols past the end of a short block are undefined.
        """
        symbol_table, length_table = self._tables
        padded = data + bytes(4 * block_size + 4)
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=(1,)).astype(
            np.uint32
        )
        positions = block_offsets.astype(np.int64)
        mask = (1 << self._bits) - 1
        symbols = np.empty((block_size, len(positions)), np.uint32)
        for step in range(block_size):
            table_index = (
                windows[positions >> 3] >> (32 - self._bits - (positions & 7)) & mask
            )
            symbols[step] = symbol_table[table_index]
            positions += length_table[table_index]
        return symbols.T.ravel()

    @functools.cached_property
    def _tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Lookup tables mapping each possible bit pattern to its symbol and code length."""
        symbols = np.resize(np.repeat(self._symbols, self._table_rows), 1 << self._bits)
        return symbols.astype(np.uint32), self.lengths[symbols]
