"""Write web pages to indexed WARC archives and read selected records by byte range.

Each record is a separate gzip member, which allows random access. Readers first query the index,
a Parquet table with each record's URL, digest, offset and length. Publishing the index also
commits the archive files it references.
"""

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator, Mapping
from contextlib import ExitStack
from datetime import UTC, datetime
from typing import Any
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
)

from streamtables.llm.arrays import runs_from_start_mask, split_batches_by_size
from streamtables.llm.frames import arrow_schema, broadcast_if_small
from streamtables.llm.storage import create_file, open_file
from streamtables.session import materialize, get_shuffle_partitions
from streamtables.sources.files import Location
from streamtables.sources.outputs import Snapshot

FILE_BYTES = 2**30
MAX_GAP_BYTES = 64 * 2**10

_STRIPE_BYTES = 4 * 2**20
_INDEX_SCHEMA = (
    "page_id bigint, url string, record_type string, payload_digest string, "
    "file string, offset bigint, length bigint"
)
_RECORDS_SCHEMA = (
    "page_id bigint, url string, record_type string, payload_digest string, "
    "payload_bytes bigint, refers_to bigint, payload binary"
)
# The WARC 1.1 revisit profile, and the characters that need no escaping in a URI.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_URI_CHARACTERS = "!#$%&'()*+,/:;=?@[]"
_BLANK_LINE = b"\r\n\r\n"


class WarcArchive:
    """A directory of `.warc.gz` files and their index."""

    def __init__(self, spark: SparkSession, root: str):
        self._index = Snapshot(spark, f"{root}/index")
        self._folder = Location(spark, f"{root}/files").uri()

    def write(
        self,
        pages: DataFrame,
        *,
        min_revisit_bytes: int = 0,
        captured_at: datetime | None = None,
        file_bytes: int = FILE_BYTES,
    ) -> DataFrame:
        """Write one record per (`page_id`, `url`, `html`) row and return the new index.

        Identical payloads of at least `min_revisit_bytes` are deduplicated: the highest `page_id`
        is stored as a response and the rest as revisits that refer to it. Rows tied on that ID are
        all responses, and null IDs rank lowest. Null `html` becomes an empty payload. Headers use
        the percent-encoded URL, or a URN if it is null or empty; the index keeps the original URL.
        Other columns are ignored, and empty input produces an empty index.
        """
        directory = self._folder
        schema = arrow_schema(_INDEX_SCHEMA)
        date = (
            f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        )

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with ExitStack() as open_files:
                offset = file_bytes
                for batch in split_batches_by_size(batches, "payload"):
                    entries = []
                    for page in batch.to_pylist():
                        if offset >= file_bytes:
                            open_files.close()
                            name, stream = create_file(directory, ".warc.gz")
                            offset = open_files.enter_context(stream).write(
                                _build_warcinfo_record(name, date)
                            )
                        entry, record = _build_page_record(page, date)
                        entries.append(
                            dict(entry, file=name, offset=offset, length=len(record))
                        )
                        offset += stream.write(record)
                    yield pa.RecordBatch.from_pylist(entries, schema)

        pages_with_targets = _with_revisit_targets(pages, min_revisit_bytes)
        return self._index.publish(
            pages_with_targets.mapInArrow(write_partition, _INDEX_SCHEMA)
        )

    def index(self) -> DataFrame:
        """Return the index, one row per record. Filter it and pass it to `read` or `read_pages`."""
        return self._index.read()

    def read(self, entries: DataFrame, max_gap_bytes: int = MAX_GAP_BYTES) -> DataFrame:
        """Read the records for index entries. Revisits have `refers_to` instead of a `payload`.

        Records at most `max_gap_bytes` apart are fetched in one request. A corrupt record or a
        digest mismatch fails the read.
        """
        directory = self._folder
        schema = arrow_schema(_RECORDS_SCHEMA)

        def read_stripe(stripe: pa.Table) -> pa.Table:
            stripe = stripe.sort_by("offset")
            stripe_entries, records = stripe.to_pylist(), []
            starts = stripe["offset"].to_numpy()
            ends = starts + stripe["length"].to_numpy()
            with open_file(directory, stripe_entries[0]["file"]) as file:
                for group in coalesce_ranges(starts, ends, max_gap_bytes):
                    start = int(starts[group.start])
                    data = file.read_at(int(ends[group.stop - 1]) - start, start)
                    for entry in stripe_entries[group]:
                        pos = entry["offset"] - start
                        records.append(
                            _parse_record(data[pos : pos + entry["length"]], entry)
                        )
            return pa.Table.from_pylist(records, schema)

        stripe = floor(col("offset") / _STRIPE_BYTES).alias("stripe")
        return (
            entries.select("file", "offset", "length", "url", "payload_digest", stripe)
            # Set the partition count explicitly: index entries are far smaller than their records.
            .repartition(get_shuffle_partitions(entries.sparkSession), "file", "stripe")
            .groupBy("file", "stripe")
            .applyInArrow(read_stripe, _RECORDS_SCHEMA)
        )

    def read_pages(self, entries: DataFrame) -> DataFrame:
        """Read `page_id`, `url` and `html` for the given index entries, resolving revisits."""
        digests = entries.select("payload_digest").distinct()
        responses = self.index().filter(col("record_type") == "response")
        sources = responses.dropDuplicates(["payload_digest"]).join(
            digests, "payload_digest"
        )
        payloads = self.read(sources).select("payload_digest", "payload")
        return entries.join(payloads, "payload_digest").select(
            "page_id", "url", col("payload").cast("string").alias("html")
        )


def coalesce_ranges(starts: np.ndarray, ends: np.ndarray, max_gap: int) -> list[slice]:
    """Group ascending byte ranges so that the gaps within a group are at most `max_gap`."""
    run_starts, sizes = runs_from_start_mask(
        np.append(True, starts[1:] - ends[:-1] > max_gap)
    )
    return list(map(slice, run_starts.tolist(), (run_starts + sizes).tolist()))


def _with_revisit_targets(pages: DataFrame, min_bytes: int) -> DataFrame:
    """For pages with duplicate payloads, add the ID and URL of the page that stores the payload."""
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    hashed = pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("content"),
    )
    originals = materialize(
        hashed.filter(octet_length("payload") >= min_bytes)
        .groupBy("content")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            count("*").alias("copies"),
        )
        .filter(col("copies") > 1),
        "originals",
    )
    originals = broadcast_if_small(originals, octet_length("original.url") + 64)
    return hashed.join(originals, "content", "left").drop("content", "copies")


def _build_page_record(
    page: Mapping[str, Any], date: str
) -> tuple[dict[str, Any], bytes]:
    """Return a page's index entry and compressed WARC record."""
    page_id = page["page_id"]
    payload = page["payload"]
    original = page["original"]
    digest = _digest(payload)
    kind = "revisit" if original and original["page_id"] != page_id else "response"
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": _record_id(page_id, page["url"], digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialize_header("HTTP/1.1 200 OK", http_headers)
    if kind == "response":
        block += payload
    else:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(
                original["page_id"], original["url"], digest, date
            ),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    entry = {
        "page_id": page_id,
        "url": page["url"],
        "record_type": kind,
        "payload_digest": digest,
    }
    return entry, _serialize_record(fields, block)


def _build_warcinfo_record(filename: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(filename),
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        fields, b"software: streamtables\r\nformat: WARC File Format 1.1\r\n"
    )


def _serialize_record(fields: Mapping[str, Any], block: bytes) -> bytes:
    header = _serialize_header("WARC/1.1", {**fields, "Content-Length": len(block)})
    return gzip.compress(header + block + _BLANK_LINE, compresslevel=3, mtime=0)


def _parse_record(gzip_member: bytes, entry: Mapping[str, Any]) -> dict[str, Any]:
    fields, body = _parse_header(
        zlib.decompress(gzip_member, wbits=16 + zlib.MAX_WBITS)
    )
    http_headers, payload = _parse_header(body[: int(fields["Content-Length"])])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = fields["WARC-Type"] == "response"
    if digest != entry["payload_digest"] or (
        is_response and digest != _digest(payload)
    ):
        raise ValueError(
            f"The record at {entry['offset']} of {entry['file']} has another digest."
        )
    return {
        "page_id": int(fields["WARC-Page-ID"]) if "WARC-Page-ID" in fields else None,
        "url": entry["url"],
        "record_type": fields["WARC-Type"],
        "payload_digest": digest,
        "payload_bytes": int(http_headers["Content-Length"]),
        "refers_to": None if is_response else int(fields["WARC-Refers-To-Page-ID"]),
        "payload": payload if is_response else None,
    }


def _serialize_header(first_line: str, fields: Mapping[str, Any]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _parse_header(data: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = data.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def _digest(payload: bytes) -> str:
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _target_uri(page: Mapping[str, Any]) -> str:
    return quote(page["url"] or f"urn:x-page:{page['page_id']}", safe=_URI_CHARACTERS)
