"""Test phrase and proximity search on the inverted index against a brute-force scan."""

import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from streamtables.llm import expected_sql, queries
from streamtables.llm.contamination import contamination_report, drop_contaminated
from streamtables.llm.postings import build_index, find_matches
from tests.llm.corpora import make_documents, generate_prose, with_edge_case_rows
from tests.support import assert_matches_sql, make_dataframe, collect_sorted_rows

ITEM_SCHEMA = "item_id bigint, text string"


def extract_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def scan_for_contamination(text, items, window, slop):
    words = extract_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item_words = extract_words(item)
        size = min(window, len(item_words))
        phrases = {
            tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)
        }
        for phrase in phrases - {()}:
            for start in (i for i, word in enumerate(words) if word == phrase[0]):
                num_matched = 0
                for end, word in enumerate(
                    words[start : start + size + slop], start + 1
                ):
                    num_matched += word == phrase[num_matched]
                    if num_matched == size:
                        matched_positions.update(range(start, end))
                        matched_ids.add(item_id)
                        break
    return (
        len(words),
        len(matched_positions),
        tuple(sorted(map(str, matched_ids - {None}))),
    )


@pytest.mark.parametrize(("window", "slop"), [(10, 0), (4, 0), (5, 2)])
def test_report_matches_brute_force_scan(spark, tmp_path, window, slop):
    rng = random.Random(window)

    def generate_text(num_words):
        return " ".join(rng.choices(["a", "B,", "b", "c-d", "É", "é"], k=num_words))

    long_text = generate_prose(1, 40_000)
    items = [(n, generate_text(rng.randint(4, 12))) for n in range(5, 25)]
    items += [
        (1, None),
        (2, "?!"),
        (3, "X"),
        (None, "bytes"),
        (4, long_text[-400:]),
        items[0],
    ]
    texts = [
        generate_text(rng.randint(0, 60)) + f" {rng.choice(items[:9])[1]}"[:n]
        for n in range(60)
    ]
    rows = with_edge_case_rows([*texts, long_text, "a " * 3000])

    index = build_index(
        make_documents(spark, rows, ("document", "terms")), str(tmp_path), 900
    )
    report = contamination_report(
        index, make_dataframe(spark, items, ITEM_SCHEMA), window, slop
    ).collect()
    expected = Counter(
        (doc_id, *scan_for_contamination(text, items, window, slop))
        for doc_id, text in rows
    )
    assert Counter((*row[:3], tuple(row.items)) for row in report) == expected


def test_spans_do_not_cross_documents_with_multiple_item_blocks(spark, tmp_path):
    documents = make_documents(
        spark, [(1, "one two"), (2, "three; ONE, two three"), (3, "one two three")]
    )
    index = build_index(documents.coalesce(1), str(tmp_path))
    items = make_dataframe(
        spark, [("p", "one two three"), ("q", "two")], "item_id string, text string"
    )
    matches = find_matches(index, items, block_bytes=16)
    assert collect_sorted_rows(
        matches.select("item_id", "document.doc_id", "start", "end")
    ) == [
        ("p", 2, 1, 4),
        ("p", 3, 0, 3),
        ("q", 1, 1, 2),
        ("q", 2, 2, 3),
        ("q", 3, 1, 2),
    ]


def test_segments_from_one_task_use_separate_row_groups(spark, tmp_path):
    rows = [(n, generate_prose(n, 100)) for n in range(30)]
    index = build_index(
        make_documents(spark, rows).coalesce(1), str(tmp_path), segment_bytes=900
    )

    (metadata,) = map(pq.read_metadata, tmp_path.rglob("*.parquet"))
    row_groups = [metadata.row_group(n) for n in range(metadata.num_row_groups)]
    assert [group.num_rows for group in row_groups] == [1] * len(rows)
    columns = [
        group.column(n) for group in row_groups for n in range(group.num_columns)
    ]
    assert not any(column.is_stats_set for column in columns)

    report = contamination_report(
        index, make_dataframe(spark, rows, ITEM_SCHEMA)
    ).collect()
    assert sorted(map(tuple, report)) == [(n, 100, 100, [str(n)]) for n, _ in rows]


def test_drops_only_contaminated_rows(spark):
    item = generate_prose(1, 20)
    clean_rows = with_edge_case_rows(
        [generate_prose(2, 60), " ".join(generate_prose(1, 20).split()[:9])]
    )
    documents = make_documents(
        spark, [*clean_rows, (0, item.replace(" ", "\n")), (None, item)], ("document",)
    )
    items = make_dataframe(spark, [(1, item)], ITEM_SCHEMA)

    result = drop_contaminated(documents, items)
    assert Counter(collect_sorted_rows(result)) == Counter(
        (*row, "extra") for row in clean_rows
    )
    assert drop_contaminated(documents, items.limit(0)).count() == documents.count()
    assert drop_contaminated(documents.limit(0), items).count() == 0


def test_query_matches_reference_sql(spark, corpus_dir):
    result = queries.benchmark_decontamination(spark, corpus_dir)
    assert_matches_sql(result, corpus_dir, expected_sql.BENCHMARK_OVERLAP_SQL)
