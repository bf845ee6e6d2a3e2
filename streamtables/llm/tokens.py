"""Encode text as token IDs using a tokenizer saved by the `tokenizers` library."""

import bisect
import itertools
import os
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from streamtables.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    split_batches_by_size,
)
from streamtables.llm.frames import map_texts
from streamtables.llm.words import byte_class, in_class

# Public format of token IDs: a binary column of little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_BATCH_BYTES = 6 * 2**20
_MAX_CACHE_BYTES = 16 * 2**20
_ENCODE_BATCH_SIZE = 48
_ASCII_LETTERS = byte_class(value for value in range(128) if bytes([value]).isalpha())
_PROBE_TEXT = "It's a  test,of the\ncuts. 12 345 , e.g. naïve  ΟΔΟΣ 漢字 \t New York...\n\n end.\n "


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return a tokenizer's path in `directory`, which defaults to the `TOKENIZER_DIR` env var."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


class Vocabulary:
    """A tokenizer definition, loaded once and broadcast to tasks, and its end-of-document ID."""

    def __init__(self, path: str, end_id: int):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._end_id = end_id
        self.size = (
            max(end_id, *Tokenizer.from_str(self._definition).get_vocab().values()) + 1
        )
        self.compact_type = np.dtype("<u2" if self.size <= 2**16 else "<u4")

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace `text` with `n_tokens` and `ids`, packed as `compact_type` and ending in `end_id`.

        No other special tokens are added, but any that appear literally in the text are encoded
        as such. Null text is treated as empty and yields only `end_id`.
        """
        # Workers reuse their copy of a broadcast value across the tasks of a job. Storing the
        # encoder in that copy lets later tasks reuse the word cache built by earlier ones.
        broadcast_state = df.sparkSession.sparkContext.broadcast(
            {"definition": self._definition}
        )
        end_id, id_type = self._end_id, self.compact_type
        passthrough = df.drop("text", "n_tokens", "ids").schema.fields
        schema = StructType(
            passthrough + StructType.fromDDL("n_tokens bigint, ids binary").fields
        )
        names = schema.names

        def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            state = broadcast_state.value
            if "encoder" not in state:
                state["encoder"] = WordwiseEncoder(
                    Tokenizer.from_str(state["definition"]), id_type
                )
            for batch in split_batches_by_size(batches, "text", _BATCH_BYTES):
                ids, offsets = state["encoder"].encode(batch["text"])
                ids = np.insert(ids, offsets[1:], end_id)
                offsets = offsets + np.arange(len(offsets))
                token_columns = [
                    pa.array(np.diff(offsets)),
                    to_binary_array(ids, offsets),
                ]
                yield pa.record_batch(
                    batch.select(names[:-2]).columns + token_columns, names
                )

        return map_texts(
            df.withColumn("text", col("text").cast("string")), tokenize, schema
        )


class WordwiseEncoder:
    """Tokenizes each distinct word once, which is several times faster than encoding whole texts.

    Common tokenizers never merge a word with the following space, comma or period, so splitting
    there preserves the IDs. Falls back to whole texts if a probe string shows otherwise.
    """

    def __init__(self, tokenizer: Tokenizer, id_type: np.dtype):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._id_type = id_type
        self._forget()
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        probe = " a ".join([_PROBE_TEXT, *added_tokens, ""])
        self._cuts_words = True
        wordwise_ids, _ = self.encode(pa.array([probe]))
        expected = tokenizer.encode(probe, add_special_tokens=False)
        self._cuts_words = wordwise_ids.tolist() == expected.ids
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and each text's offset into them."""
        data, offsets = flatten_bytes(texts)
        is_boundary = (
            _word_end_mask(data) if self._cuts_words else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        words = to_binary_array(data, bounds).dictionary_encode()
        ids, id_offsets = flatten_bytes(
            self._look_up(words.dictionary).take(words.indices)
        )
        text_offsets = id_offsets[np.searchsorted(bounds, offsets)]
        return ids.view(self._id_type), text_offsets // self._id_type.itemsize

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return packed token IDs for distinct words, caching new words up to the size limit."""
        indices = pc.index_in(self._known_words, words)
        cache_hits = indices.drop_null().to_numpy()
        cache_misses = np.delete(np.arange(len(words)), cache_hits)
        new_words = words.take(cache_misses)
        new_ids = pa.array(self._encode_each(new_words), pa.large_binary())
        ids = pa.concat_arrays([self._known_ids.filter(indices.is_valid()), new_ids])
        if self._known_words.nbytes + new_words.nbytes <= _MAX_CACHE_BYTES:
            self._known_words = pa.concat_arrays([self._known_words, new_words])
            self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        return ids.take(np.argsort(np.append(cache_hits, cache_misses)))

    def _forget(self) -> None:
        self._known_words = pa.array([], pa.binary())
        self._known_ids = pa.array([], pa.large_binary())

    def _encode_each(self, words: pa.Array) -> list[bytes]:
        encoded = [b""] * len(words)
        batchable_indices = []
        texts = [
            raw.decode(errors="replace") for raw in words.to_numpy(zero_copy_only=False)
        ]
        for index, word in enumerate(texts):
            if self._cuts_words and word[0] == " " and not word[-1].isspace():
                batchable_indices.append(index)
            else:
                (encoded[index],) = self._encode_together([word])
        # Call overhead exceeds the cost of one word, so batch words that are safe to concatenate.
        for start in range(0, len(batchable_indices), _ENCODE_BATCH_SIZE):
            indices = batchable_indices[start : start + _ENCODE_BATCH_SIZE]
            for index, ids in zip(
                indices, self._encode_together([texts[i] for i in indices])
            ):
                encoded[index] = ids
        return encoded

    def _encode_together(self, words: Sequence[str]) -> list[bytes]:
        encoding = self._tokenizer.encode("".join(words), add_special_tokens=False)
        ids = np.array(encoding.ids, self._id_type).tobytes()
        spans = encoding.offsets
        starts = itertools.accumulate(map(len, words[:-1]), initial=0)
        bounds = [
            bisect.bisect_left(spans, (start,)) * self._id_type.itemsize
            for start in starts
        ]
        return [
            ids[start:end] for start, end in itertools.pairwise([*bounds, len(ids)])
        ]


def _word_end_mask(data: np.ndarray) -> np.ndarray:
    """Mark spaces that follow non-whitespace, and commas or periods that follow an ASCII letter."""
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three with E1, E2 or E3.
    is_non_space = data > 0x20
    is_non_space[1:] &= data[:-1] != 0xC2
    is_non_space[2:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    next_bytes = data[1:]
    is_letter = in_class(data[:-1], _ASCII_LETTERS)
    mask = np.zeros(len(data) + 1, bool)
    mask[1:-1] = is_non_space[:-1] & (next_bytes == ord(" "))
    mask[1:-1] |= is_letter & ((next_bytes == ord(",")) | (next_bytes == ord(".")))
    return mask
