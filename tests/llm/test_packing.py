"""Tests for sequence packing against a reference deficit round-robin implementation."""

import itertools
import zlib
from collections import Counter, defaultdict, deque

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64
from tokenizers import Tokenizer

from streamtables.llm import queries, tables
from streamtables.llm.packing import assemble_sequences, pack_documents
from streamtables.llm.tokens import ID_TYPE, Vocabulary, get_tokenizer_path
from tests.llm.corpora import generate_prose, with_edge_case_rows
from tests.support import make_dataframe, collect_sorted_rows

DOC_WITH_SOURCE_SCHEMA = "doc_id bigint, text string, source string"


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(get_tokenizer_path("byte_bpe_50k.json"), end_id=0)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def round_robin(queues, shares, sequence_length):
    deficits = Counter()
    while active_sources := [source for source in shares if queues[source]]:
        weights = {
            source: shares[source] or (len(active_sources) == 1)
            for source in active_sources
        }
        for source, weight in weights.items():
            deficits[source] += (
                np.ceil(weight / sum(weights.values()) * sequence_length * 2**20)
                / 2**20
            )
            while deficits[source] >= 1 and queues[source]:
                deficits[source] -= 1
                yield queues[source].popleft()


@pytest.mark.parametrize(
    "shares",
    [{None: 0.2, "a": 0.5, "b": 0.3}, {None: 0, "a": 0.99, "absent": 0, "b": 0.01}],
)
def test_sequences_match_sequential_round_robin(spark, vocabulary, ids_of, shares):
    rows = [
        (n, generate_prose(n, n % 40), ["a", "a", "a", "b", "c", None][n % 6])
        for n in range(150)
    ]
    docs_df = make_dataframe(spark, rows, DOC_WITH_SOURCE_SCHEMA).repartition(5)
    queues = defaultdict(deque)
    for _, text, source in docs_df.orderBy(xxhash64("doc_id", "text")).collect():
        queues[source if source in shares else None] += ids_of(text)

    mixture = {name: share for name, share in shares.items() if name}
    segments_df = pack_documents(docs_df, vocabulary, mixture, 48)
    *full_sequences, last_sequence = (
        assemble_sequences(segments_df, 7, 48).orderBy("sequence_id").collect()
    )
    padding = (
        [7] * (48 - last_sequence.n_tokens) * (last_sequence.n_tokens.bit_count() > 1)
    )

    assert {row.n_tokens for row in full_sequences} == {48}
    packed_ids = np.frombuffer(
        b"".join(row.ids for row in [*full_sequences, last_sequence]), ID_TYPE
    )
    assert packed_ids.tolist() == [*round_robin(queues, shares, 48), *padding]


def test_packs_edge_case_rows_and_sources_beyond_max_queues(spark, vocabulary, ids_of):
    rows = [
        (*row, f"s{n}")
        for n, row in enumerate(with_edge_case_rows([generate_prose(1, 20_000), "b"]))
    ]
    docs_df = make_dataframe(
        spark, rows + rows[1:2] * 30, DOC_WITH_SOURCE_SCHEMA
    ).selectExpr("*", "1 AS queue", "2 AS ids")
    segments = pack_documents(docs_df, vocabulary, max_queues=2).collect()

    token_counts = Counter(
        (s.doc_id, token_id)
        for s in segments
        for token_id in np.frombuffer(s.ids, ID_TYPE).tolist()
    )
    assert token_counts == Counter(
        (row[0], token_id)
        for row in collect_sorted_rows(docs_df)
        for token_id in ids_of(row[1])
    )
    positions = sorted(
        s.sequence_id * 1024 + s.offset + i for s in segments for i in range(s.length)
    )
    assert positions == list(range(token_counts.total()))
    assert pack_documents(docs_df.limit(0), vocabulary).count() == 0


def test_pads_short_sequence_unless_length_is_power_of_two(spark):
    rows = [(n, 0, n, bytes(4 * n)) for n in (3, 4)]
    segments_df = make_dataframe(
        spark, rows, "sequence_id bigint, offset bigint, length bigint, ids binary"
    )
    assert collect_sorted_rows(
        assemble_sequences(segments_df, 9, 8).selectExpr("n_tokens", "len(ids) / 4")
    ) == [
        (3, 8),
        (4, 4),
    ]


def test_query_covers_all_documents_and_preserves_source_proportions(
    spark, corpus_dir, ids_of
):
    segments = (
        queries.mixture_packing(spark, corpus_dir).orderBy("doc_id", "start").collect()
    )
    corpus = collect_sorted_rows(tables.read_documents(spark, corpus_dir))
    source_totals = Counter()
    segments_by_doc = itertools.groupby(segments, lambda segment: segment.doc_id)
    for (doc_id, text, _, source, _), (packed_doc_id, doc_segments) in zip(
        corpus, segments_by_doc, strict=True
    ):
        ids, start = np.array(ids_of(text), "<u4"), 0
        for segment in doc_segments:
            assert (packed_doc_id, segment.start, segment.doc_tokens) == (
                doc_id,
                start,
                len(ids),
            )
            assert segment.ids_crc32 == zlib.crc32(
                ids[start : (start := start + segment.length)]
            )
        assert start == len(ids)
        source_totals[source] += start

    tokens_by_sequence = defaultdict(Counter)
    for segment in segments:
        tokens_by_sequence[segment.sequence_id][segment.source] += segment.length
    for sequence_id in range(source_totals.total() // 1024):
        assert tokens_by_sequence[sequence_id].total() == 1024
        for source, num_tokens in source_totals.items():
            assert (
                abs(
                    tokens_by_sequence[sequence_id][source]
                    - 1024 * num_tokens / source_totals.total()
                )
                <= 0.02 * 1024
            )
