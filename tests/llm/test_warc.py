"""Tests for WARC round trips and byte-range coalescing on read."""

import base64
import gzip
import hashlib
import re
from collections import Counter

import numpy as np
import pytest

from streamtables.llm import queries, tables
from streamtables.llm.warc import WarcArchive, coalesce_ranges
from tests.llm.corpora import generate_prose
from tests.support import make_dataframe, collect_sorted_rows

# One URL and one payload embed fake WARC headers to check that neither can inject a record.
PAGES = [
    (1, "https://a.example/é x\r\nWARC-Type: forged", "same"),
    (7, "https://b.example/", "same"),
    (7, "https://b.example/", "same"),
    (None, "", "same"),
    (2, None, None),
    (3, "https://c.example/", ""),
    (4, "https://d.example/", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n漢"),
    (5, "https://e.example/", generate_prose(1, 400_000)),
]


@pytest.fixture
def pages(spark):
    return make_dataframe(spark, PAGES, tables.PAGES_SCHEMA).selectExpr(
        "*", "1 AS payload", "2 AS offset"
    )


def test_pages_round_trip_and_duplicates_refer_to_max_page_id(spark, pages, tmp_path):
    archive = WarcArchive(spark, str(tmp_path / "with space"))
    index = archive.write(pages, file_bytes=700)

    restored = Counter(collect_sorted_rows(archive.read_pages(index)))
    assert restored == Counter(
        (page_id, url, html or "") for page_id, url, html in PAGES
    )
    revisits = archive.read(index.filter("record_type = 'revisit'"))
    actual = revisits.select("page_id", "refers_to", "payload_bytes", "payload")
    assert collect_sorted_rows(actual) == [
        (None, 7, 4, None),
        (1, 7, 4, None),
        (2, 3, 0, None),
    ]
    assert (
        collect_sorted_rows(archive.read_pages(index.filter("page_id = 1")))
        == PAGES[:1]
    )


def test_writes_valid_warc_and_respects_min_revisit_bytes(spark, pages, tmp_path):
    WarcArchive(spark, str(tmp_path)).write(pages.coalesce(1), min_revisit_bytes=1)
    type_counts = Counter()
    for file in tmp_path.glob("files/*.warc.gz"):
        remaining = gzip.decompress(file.read_bytes())
        while remaining:
            header, _, remaining = remaining.partition(b"\r\n\r\n")
            size = int(re.search(rb"\r\nContent-Length: (\d+)", header)[1])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and remaining[size : size + 4] == b"\r\n\r\n"
            )
            type_counts.update(
                re.findall(r"\r\nWARC-Type: (\w+)", header.decode("ascii"))
            )
            remaining = remaining[size + 4 :]
    assert type_counts == {"warcinfo": 1, "response": 6, "revisit": 2}


def test_read_decodes_only_selected_records_and_detects_corruption(
    spark, pages, tmp_path
):
    archive = WarcArchive(spark, str(tmp_path))
    index = archive.write(pages.coalesce(1))
    corrupt_record = index.filter("page_id = 3").first()
    with open(tmp_path / "files" / corrupt_record.file, "r+b") as file:
        file.seek(corrupt_record.offset + 40)
        file.write(bytes(20))

    assert archive.read(index.filter("page_id in (2, 4)")).count() == 2
    with pytest.raises(Exception, match="decompressing"):
        archive.read(index).count()


def test_coalesces_nearby_byte_ranges():
    starts = np.array([0, 10, 10, 25, 100])
    ends = np.array([10, 20, 20, 30, 110])
    assert coalesce_ranges(starts, ends, 5) == [slice(0, 4), slice(4, 5)]
    assert len(coalesce_ranges(starts, ends, 4)) == 3


def test_empty_input_produces_empty_archive(spark, pages, tmp_path):
    archive = WarcArchive(spark, str(tmp_path))
    assert archive.read(archive.write(pages.limit(0))).count() == 0


def test_round_trip_query_returns_metadata_for_every_page(spark, corpus_dir):
    pages = collect_sorted_rows(tables.read_pages(spark, corpus_dir))
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    canonical_ids = {payload: page_id for page_id, payload in payloads}
    assert collect_sorted_rows(queries.warc_round_trip(spark, corpus_dir)) == [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *(
                ("response", None)
                if canonical_ids[payload] == page_id
                else ("revisit", canonical_ids[payload])
            ),
        )
        for page_id, payload in payloads
    ]
