"""Tests for suffix array construction and substring deduplication against brute force."""

import math
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from streamtables.llm.arrays import lengths_to_offsets
from streamtables.llm.repeats import remove_duplicate_substrings
from streamtables.llm.suffix_sorting import build_suffix_arrays
from streamtables.session import SHUFFLE_PARTITIONS, materialize, session_settings
from tests.llm.corpora import make_documents, generate_prose, with_edge_case_rows

_REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"a", b"b", b"ab", b"aab", b"\0", b"\xff"])
).map(b"".join)


@settings(deadline=None, database=None)
@given(st.lists(_REPETITIVE_BYTES | st.binary(), max_size=5))
def test_suffix_arrays_match_naive_sort(texts):
    offsets = lengths_to_offsets(np.array([len(text) for text in texts], int))
    expected = [
        offset + start
        for text, offset in zip(texts, offsets)
        for _, start in sorted((text[start:], start) for start in range(len(text)))
    ]
    assert (
        build_suffix_arrays(np.frombuffer(b"".join(texts), np.uint8), offsets).tolist()
        == expected
    )


def brute_force_remove_repeats(rows, width):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for start in range(len(text) - width + 1):
            first_doc_ids.setdefault(text[start : start + width], doc_id)
    for doc_id, text in texts:
        rank, removed_mask = math.inf if doc_id is None else doc_id, [False] * len(text)
        for start in range(len(text) - width + 1):
            if first_doc_ids.get(text[start : start + width], math.inf) < rank:
                removed_mask[start : start + width] = [True] * width
        retained_bytes = bytes(
            byte for byte, removed in zip(text, removed_mask) if not removed
        )
        yield doc_id, len(text), sum(
            removed for removed, _ in groupby(removed_mask)
        ), retained_bytes


def collect_results(result_df):
    return Counter(
        (row.doc_id, row.n_bytes, len(row.removed), bytes(row.kept))
        for row in result_df.collect()
    )


@pytest.mark.parametrize("width", [2, 7, 50])
def test_removal_matches_brute_force(spark, width):
    rng = random.Random(1)
    base = generate_prose(0, 200)
    passage = generate_prose(1, 30)
    edited_texts = [
        base[:i] + "#" + base[i + 1 :] for i in rng.sample(range(len(base)), 90)
    ]
    shared_passage_texts = [
        f"{generate_prose(seed, 15)} {passage} {generate_prose(-seed - 500, 9)}"
        for seed in range(2, 120)
    ]
    edge_cases = [
        base[:49],
        base[:50],
        base[100:130],
        base[130:160],
        "ab" * 900,
        "ba" * 2000,
    ]
    long_text = generate_prose(777, 30_000)
    texts = [
        base,
        generate_prose(3, 40) * 2,
        *edited_texts,
        *shared_passage_texts,
        *edge_cases,
        *[base] * 60,
        long_text,
    ]
    rows = [
        *with_edge_case_rows(texts),
        (None, base),
        (-5, long_text[90_000:170_000]),
        (2**40, "z" * 60),
    ]
    docs_df = make_documents(spark, rows, clashing=("block", "kept", "rank"))
    assert collect_results(
        remove_duplicate_substrings(docs_df, width, 20_000)
    ) == Counter(brute_force_remove_repeats(rows, width))


def test_rows_with_skewed_id_span_partitions_and_do_not_deduplicate_each_other(spark):
    earliest_text = generate_prose(1, 40)
    duplicated_text = generate_prose(2, 40)
    shared_passage = generate_prose(3, 15)
    rows = [
        (1, earliest_text),
        (9, duplicated_text),
        *[(5, duplicated_text + earliest_text[:80])] * 300,
    ]
    rows += [
        (None, f"{generate_prose(seed, 25)} {shared_passage} {duplicated_text[:60]}")
        for seed in range(10, 310)
    ]
    shuffle_conf = {
        SHUFFLE_PARTITIONS: "8",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, shuffle_conf):
        result_df = remove_duplicate_substrings(
            make_documents(spark, rows, clashing=("heavy",)), 50, 5000
        )
        result_df = materialize(
            result_df.withColumn("task", spark_partition_id()), "result"
        )

    assert collect_results(result_df) == Counter(brute_force_remove_repeats(rows, 50))
    assert (
        result_df.groupBy("task", "doc_id").count().agg(F.max("count")).first()[0] < 150
    )


def test_removed_spans_use_byte_offsets(spark):
    docs_df = make_documents(
        spark, [(2, "é shared words! shared words"), (1, "(shared words)")]
    )
    removed_spans = {
        row.doc_id: row.removed
        for row in remove_duplicate_substrings(docs_df, 8).collect()
    }
    assert removed_spans == {1: [], 2: [(3, 15), (17, 29)]}


def test_texts_are_shuffled_once(spark, tmp_path):
    make_documents(spark, list(enumerate([generate_prose(1, 50)] * 3))).write.parquet(
        str(tmp_path / "texts")
    )
    result_df = remove_duplicate_substrings(spark.read.parquet(str(tmp_path / "texts")))
    result_df.collect()
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert final_plan.count("FileScan") == 1


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_tables_without_text(spark, rows):
    assert collect_results(
        remove_duplicate_substrings(make_documents(spark, rows))
    ) == Counter(brute_force_remove_repeats(rows, 50))
