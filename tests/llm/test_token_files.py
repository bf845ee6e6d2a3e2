"""Tests for parity with `tokenizers`, Huffman code optimality and token file round trips."""

import heapq
import itertools
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from streamtables.llm import queries, tables
from streamtables.llm.huffman import HuffmanCode, compute_code_lengths
from streamtables.llm.token_files import TokenStore
from streamtables.llm.tokens import (
    ID_TYPE,
    Vocabulary,
    WordwiseEncoder,
    get_tokenizer_path,
)
from tests.llm.corpora import make_documents, generate_prose, with_edge_case_rows
from tests.support import collect_sorted_rows

EDGE_CASE_FRAGMENTS = [
    *" \n\t.,'\x1c\x85\xa0́ 　aZ1éΣ",
    "  ",
    "'s",
    "word",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2)).map("".join),
    max_size=4,
)


@pytest.mark.parametrize(
    ("name", "prefix_space"),
    [
        ("byte_bpe_50k.json", False),
        ("word_bpe_49k.json", False),
        ("byte_bpe_50k.json", True),
    ],
)
def test_wordwise_encoder_matches_tokenizer(name, prefix_space):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    if prefix_space:
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    encoder = WordwiseEncoder(tokenizer, ID_TYPE)

    @settings(deadline=None, database=None, max_examples=400)
    @given(TEXTS)
    def assert_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids[start:end].tolist() for start, end in itertools.pairwise(offsets)
        ] == expected

    assert_ids_match()


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 2**40), min_size=2, max_size=7), st.integers(3, 5))
def test_length_limited_code_is_optimal(counts, max_length):
    counts = np.array(sorted(counts, reverse=True))
    candidates = itertools.combinations_with_replacement(
        range(1, max_length + 1), len(counts)
    )
    min_cost = min(
        counts @ candidate
        for candidate in candidates
        if sum(0.5**n for n in candidate) <= 1
    )
    lengths = compute_code_lengths(counts, max_length)
    assert counts @ lengths == min_cost
    assert lengths.max() <= max_length and (0.5**lengths).sum() == 1


def test_loose_length_limit_matches_unconstrained_huffman_cost():
    counts = np.random.default_rng(0).zipf(1.5, 3000).clip(max=9999)
    heap, cost = sorted(counts.tolist()), 0
    while len(heap) > 1:
        cost += (merged := heapq.heappop(heap) + heapq.heappop(heap))
        heapq.heappush(heap, merged)
    assert counts @ compute_code_lengths(counts, 25) == cost
    with pytest.raises(ValueError, match="3000 symbols"):
        compute_code_lengths(counts, 11)


def test_codes_are_canonical():
    code = HuffmanCode(np.array([2, 0, 3, 1, 3], np.uint8))
    data, checkpoints = code.encode(np.array([3, 0, 2, 4]), 2)
    assert data == bytes([0b0_10_110_11, 0b1_0000000]) and checkpoints.tolist() == [
        0,
        3,
    ]


def test_blocks_decode_independently():
    code = HuffmanCode(compute_code_lengths(2 ** np.arange(40), 25))
    symbols = np.random.default_rng(0).integers(0, 40, 700)
    data, checkpoints = code.encode(symbols, 7)
    assert code.lengths.max() == 25
    assert (
        code.decode(data, checkpoints[::-3], 7) == symbols.reshape(-1, 7)[::-3].ravel()
    ).all()


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(5, None)],
        with_edge_case_rows(
            [generate_prose(n, 3 * n) for n in range(60)] + [generate_prose(1, 40_000)]
        ),
    ],
    ids=["empty", "one_symbol", "odd"],
)
def test_round_trip_restores_all_documents_in_order(spark, tmp_path, rows):
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json")
    store = TokenStore(spark, str(tmp_path))
    docs_df = make_documents(spark, rows[::-1], clashing=("ids", "n_tokens", "part"))
    store.write(
        docs_df,
        Vocabulary(tokenizer_path, end_id=70_000),
        block_tokens=64,
        file_tokens=20_000,
    )

    tokenizer = Tokenizer.from_file(tokenizer_path)
    start = 0
    restored = []
    for row in store.read().orderBy("start").collect():
        *ids, eos_id = np.frombuffer(row.ids, ID_TYPE).tolist()
        assert (row.start, row.n_tokens, eos_id) == (start, len(ids) + 1, 70_000)
        start += row.n_tokens
        restored.append((row.doc_id, tokenizer.decode(ids)))
    assert sorted(restored, key=repr) == sorted(
        ((doc_id, text or "") for doc_id, text in rows), key=repr
    )
    assert [(doc_id,) for doc_id, _ in restored] == collect_sorted_rows(
        docs_df.select("doc_id")
    )


def test_query_matches_tokenizer(spark, corpus_dir):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    start = 0
    expected = []
    for doc_id, text, *_ in collect_sorted_rows(
        tables.read_documents(spark, corpus_dir)
    ):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert (
        collect_sorted_rows(queries.huffman_token_files(spark, corpus_dir)) == expected
    )
