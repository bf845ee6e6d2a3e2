"""Tests for MinHash sketch accuracy and near-duplicate clustering against an all-pairs baseline."""

import itertools
import random
from collections import Counter

import pyarrow as pa
import pytest

from streamtables.llm import expected_sql, queries
from streamtables.llm.near_duplicates import (
    Similarity,
    drop_near_duplicates,
    group_near_duplicates,
)
from streamtables.llm.sketches import (
    EMPTY,
    build_shingle_sets,
    compute_similarity_sketches,
)
from tests.llm.corpora import make_documents, generate_prose, with_edge_case_rows
from tests.support import assert_matches_sql, collect_sorted_rows


def test_sketches_are_dense_and_independent_of_batch():
    texts = pa.array(["one", generate_prose(1, 30), generate_prose(2, 9000), " "])
    batch_sketches = compute_similarity_sketches(build_shingle_sets(texts, 2), 288)
    assert (batch_sketches[:3] != EMPTY).all() and (batch_sketches[3] == EMPTY).all()
    assert (
        compute_similarity_sketches(build_shingle_sets(texts[1:2], 2), 288)
        == batch_sketches[1]
    ).all()


@pytest.mark.parametrize("union", [10, 100, 2000])
def test_sketch_agreement_estimates_jaccard_similarity(union):
    word_lists = [[f"{pair}-{n}" for n in range(union)] for pair in range(200)]
    spans = slice(union // 10, None), slice(-union // 10)
    sides = ([" ".join(words[span]) for words in word_lists] for span in spans)
    left, right = (
        compute_similarity_sketches(build_shingle_sets(pa.array(side), 1), 288)
        for side in sides
    )
    estimates = (left == right).mean(axis=1)

    assert estimates.mean() == pytest.approx(0.8, abs=0.006)
    assert estimates.std() < 1.15 * (0.8 * 0.2 / 288) ** 0.5
    assert (left == right).reshape(200, 48, 6).all(axis=2).any(axis=1).all()


def brute_force_clusters(rows, shingle_size):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size, 0) + 1)
        } - {()}

    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    components = {doc_id: doc_id for doc_id, _ in rows}
    for (left_id, left), (right_id, right) in itertools.combinations(shingle_sets, 2):
        if (
            None not in (left_id, right_id)
            and left
            and 100 * len(left & right) >= 80 * len(left | right)
        ):
            low, high = sorted([components[left_id], components[right_id]])
            components = {
                doc_id: low if label == high else label
                for doc_id, label in components.items()
            }
    return Counter(
        (doc_id, len(shingles), components[doc_id], components[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    )


@pytest.mark.parametrize("size", [2, 5])
def test_clusters_match_brute_force(spark, size):
    rng = random.Random(size)
    words = generate_prose(1, 400).split()
    passage = generate_prose(2, 100)
    chain = [
        " ".join(words[start : start + 100])
        for start in rng.sample(range(0, 160, 8), 20)
    ]
    shared_passage_texts = [
        f"{passage} {generate_prose(seed, rng.randint(8, 40))}"
        for seed in range(10, 130)
    ]
    threshold_texts = [
        " ".join(f"w{n}" for n in range(count + size - 1)) for count in (50, 40, 31)
    ]
    long_text = generate_prose(3, 30_000)
    texts = [
        generate_prose(4, 60),
        generate_prose(5, 60),
        *chain,
        *shared_passage_texts,
        *threshold_texts,
        long_text,
        long_text[99:],
    ]
    rows = [
        *with_edge_case_rows([*texts, *["Two  words", "two WORDS"] * 20, None]),
        (None, texts[0]),
    ]

    docs_df = make_documents(spark, rows, clashing=("component", "kept", "bucket"))
    clusters_df = group_near_duplicates(docs_df, Similarity(size))
    assert Counter(collect_sorted_rows(clusters_df)) == brute_force_clusters(rows, size)


def test_finds_duplicate_pair_when_non_match_is_first_in_every_shared_bucket(spark):
    passage = " ".join(f"w{n}" for n in range(100))
    non_matches = [
        f"{passage} " + " ".join(f"{seed}-{n}" for n in range(30)) for seed in range(80)
    ]
    rows = list(enumerate([*non_matches, f"{passage} x", f"{passage} y"]))
    clusters_df = group_near_duplicates(make_documents(spark, rows), Similarity(1))
    assert collect_sorted_rows(
        clusters_df.filter("not kept").select("doc_id", "component_id")
    ) == [(81, 80)]


def test_keeps_one_row_per_cluster(spark):
    text = generate_prose(1, 200)
    expected = [
        (None, text),
        (1, f"{text} more"),
        (3, None),
        (4, None),
        (5, generate_prose(2, 200)),
    ]
    docs_df = make_documents(
        spark, [*expected, expected[1], (2, text), (2, text)], ("kept", "count", "row")
    )
    assert collect_sorted_rows(drop_near_duplicates(docs_df)) == [
        (*row, *["extra"] * 3) for row in expected
    ]
    assert drop_near_duplicates(docs_df.limit(0)).count() == 0


def test_query_matches_reference_sql(spark, corpus_dir):
    result_df = queries.minhash_near_dedup(spark, corpus_dir)
    assert_matches_sql(result_df, corpus_dir, expected_sql.BIGRAM_GROUPS_SQL)
