"""Read and write a corpus as Huffman-coded token ids.

All files share one code, built from corpus-wide token counts. The file layout (little-endian) is:

    codes        independently decodable blocks of `block_tokens` ids
    lengths      uint8 code length per vocabulary id, which defines the canonical code
    checkpoints  int64 bit offset per block, plus one for the end of the codes
    documents    per document: int64 doc_id, uint8 flag (1 for a null id), int64 token count
    footer       uint64 vocabulary size, checkpoint count, document count, `block_tokens`; "TOKHUFF1"

A Parquet manifest lists the files in order. Publishing the manifest commits the files.
"""

import itertools
import math
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from streamtables.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    slice_by_weight,
    split_batches_by_size,
)
from streamtables.llm.frames import arrow_schema, select_id_and_text
from streamtables.llm.huffman import HuffmanCode, compute_code_lengths
from streamtables.llm.storage import create_file, open_file
from streamtables.llm.tokens import ID_TYPE, Vocabulary
from streamtables.session import materialize, get_shuffle_partitions
from streamtables.sources.files import Location
from streamtables.sources.outputs import Snapshot

FILE_TOKENS = 2**25
BLOCK_TOKENS = 1024
MAX_CODE_BITS = 20

_DECODE_BATCH_TOKENS = 2**22
_MAGIC = b"TOKHUFF1"
_FOOTER_FORMAT = "<4Q8s"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("n_tokens", "<i8")])
_MANIFEST_SCHEMA = (
    "part int, file string, first_doc_id bigint, last_doc_id bigint, "
    "n_tokens bigint, n_bytes bigint"
)
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


class TokenStore:
    """A folder of token files and their manifest."""

    def __init__(self, spark: SparkSession, root: str):
        self._manifest = Snapshot(spark, f"{root}/manifest")
        self._folder = Location(spark, f"{root}/files").uri()

    def write(
        self,
        documents: DataFrame,
        vocabulary: Vocabulary,
        *,
        max_code_bits: int = MAX_CODE_BITS,
        block_tokens: int = BLOCK_TOKENS,
        file_tokens: int = FILE_TOKENS,
    ) -> DataFrame:
        """Tokenize and write each full `text` in ascending `doc_id` order, and return the manifest.

        A null or empty text is encoded as just the end token. Rows with the same `doc_id` are all
        written, ordered by content hash, and null ids sort first. Each file holds about
        `file_tokens` tokens, and documents are never split across files. Other columns are ignored,
        and empty input produces no files.
        """
        tokens = materialize(vocabulary.encode(select_id_and_text(documents)), "tokens")
        counts = _count_ids(tokens, vocabulary.size, vocabulary.compact_type)
        code_lengths = compute_code_lengths(counts, max_code_bits)
        folder = self._folder
        id_type = vocabulary.compact_type
        schema = arrow_schema(_MANIFEST_SCHEMA)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks = split_batches_by_size(batches, "ids")
            if (first_chunk := next(chunks, None)) is not None:
                chunks = itertools.chain([first_chunk], chunks)
                code = HuffmanCode(code_lengths)
                name, stream = create_file(folder, ".tokens")
                with stream:
                    entry = _write_file(stream, chunks, id_type, code, block_tokens)
                entry |= {"part": first_chunk["part"][0].as_py(), "file": name}
                yield pa.RecordBatch.from_pylist([entry], schema)

        parallelism = tokens.sparkSession.sparkContext.defaultParallelism
        sort_keys = col("doc_id"), xxhash64("ids")
        files = (
            tokens.repartitionByRange(
                max(parallelism, math.ceil(counts.sum() / file_tokens)), *sort_keys
            )
            .sortWithinPartitions(*sort_keys)
            .withColumn("part", spark_partition_id())
            .mapInArrow(write_partition, _MANIFEST_SCHEMA)
        )
        # An unpartitioned window is safe here because there is only one small row per file.
        start = F.sum("n_tokens").over(Window.orderBy("part")) - col("n_tokens")
        return self._manifest.publish(files.withColumn("start", start))

    def manifest(self) -> DataFrame:
        """Return one row per file, with its `doc_id` range and global token offset (`start`)."""
        return self._manifest.read()

    def read(self, files: DataFrame | None = None) -> DataFrame:
        """Decode all files, or only those in the given manifest rows, to one row per document.

        `start` is the document's global token offset. `ids` is a binary column of little-endian
        unsigned 32-bit integers.
        """
        folder = self._folder
        files = self.manifest() if files is None else files

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for entry in batch.to_pylist():
                    with open_file(folder, entry["file"]) as file:
                        yield from _read_file(file, entry["start"])

        repartitioned = files.select("file", "start").repartition(
            get_shuffle_partitions(files.sparkSession)
        )
        return repartitioned.mapInArrow(read_partition, _DOCUMENTS_SCHEMA)


def _count_ids(tokens: DataFrame, vocab_size: int, id_type: np.dtype) -> np.ndarray:
    """Count each token id. Each task emits, and the driver collects, at most one row per id."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_counts = np.zeros(vocab_size, np.int64)
        for batch in split_batches_by_size(batches, "ids"):
            local_counts += np.bincount(
                flatten_bytes(batch["ids"])[0].view(id_type), minlength=vocab_size
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(local_counts), "seen": local_counts[local_counts > 0]}
        )

    partial_counts = tokens.select("ids").mapInArrow(
        count_partition, "id bigint, seen bigint"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("seen").alias("seen")).toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["seen"].to_numpy()
    return counts


def _write_file(
    stream: pa.NativeFile,
    batches: Iterable[pa.RecordBatch],
    id_type: np.dtype,
    code: HuffmanCode,
    block_tokens: int,
) -> dict[str, int | None]:
    checkpoints, document_tables = [], []

    def write_blocks(ids: np.ndarray) -> None:
        data, bit_offsets = code.encode(ids, block_tokens)
        checkpoints.append(bit_offsets + 8 * stream.tell())
        stream.write(data)

    buffered_ids = np.empty(0, id_type)
    for batch in batches:
        ids = np.concatenate(
            [buffered_ids, flatten_bytes(batch["ids"])[0].view(id_type)]
        )
        full_blocks, buffered_ids = np.split(ids, [len(ids) - len(ids) % block_tokens])
        write_blocks(full_blocks)
        columns = (
            batch["doc_id"].fill_null(0),
            batch["doc_id"].is_null(),
            batch["n_tokens"],
        )
        document_tables.append(
            np.rec.fromarrays(list(map(np.array, columns)), _DOCUMENT_DTYPE)
        )
    write_blocks(buffered_ids)

    offsets = np.concatenate([*checkpoints, [8 * stream.tell()]]).astype("<i8")
    documents = np.concatenate(document_tables)
    for section in (code.lengths, offsets, documents):
        stream.write(section.tobytes())
    sizes = len(code.lengths), len(offsets), len(documents)
    stream.write(struct.pack(_FOOTER_FORMAT, *sizes, block_tokens, _MAGIC))
    first_doc_id, last_doc_id = (
        None if row["is_null"] else int(row["doc_id"]) for row in documents[[0, -1]]
    )
    return {
        "first_doc_id": first_doc_id,
        "last_doc_id": last_doc_id,
        "n_tokens": int(documents["n_tokens"].sum()),
        "n_bytes": stream.tell(),
    }


def _read_file(file: pa.NativeFile, file_start: int) -> Iterator[pa.RecordBatch]:
    footer_offset = file.size() - struct.calcsize(_FOOTER_FORMAT)
    *sizes, block_tokens, magic = struct.unpack(
        _FOOTER_FORMAT, file.read_at(file.size() - footer_offset, footer_offset)
    )
    if magic != _MAGIC:
        raise ValueError("This is not a complete token file.")
    layout = np.dtype(
        [
            ("", dtype, (size,))
            for dtype, size in zip(("u1", "<i8", _DOCUMENT_DTYPE), sizes)
        ]
    )
    sections = np.frombuffer(
        file.read_at(layout.itemsize, footer_offset - layout.itemsize), layout
    )
    code_lengths, checkpoints, documents = (sections[name][0] for name in layout.names)

    code = HuffmanCode(code_lengths)
    offsets = lengths_to_offsets(documents["n_tokens"])
    for batch in slice_by_weight(documents["n_tokens"], _DECODE_BATCH_TOKENS):
        bounds = offsets[batch.start : batch.stop + 1]
        first_block = bounds[0] // block_tokens
        end_block = -(-bounds[-1] // block_tokens)
        first_byte = checkpoints[first_block] // 8
        end_byte = -(-checkpoints[end_block] // 8)
        data = file.read_at(end_byte - first_byte, first_byte)
        ids = code.decode(
            data, checkpoints[first_block:end_block] - 8 * first_byte, block_tokens
        )
        rows = documents[batch]
        yield pa.record_batch(
            {
                "doc_id": pa.array(rows["doc_id"].copy(), mask=rows["is_null"].copy()),
                "start": file_start + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "ids": to_binary_array(
                    ids[bounds[0] % block_tokens :].astype(ID_TYPE, copy=False),
                    bounds - bounds[0],
                ),
            }
        )
