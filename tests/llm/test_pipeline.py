"""End-to-end tests for the five-stage corpus pipeline."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from streamtables.llm import frames, tables
from streamtables.llm.tokens import ID_TYPE, get_tokenizer_path
from streamtables.session import session_settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    with_edge_case_rows,
)
from tests.support import make_dataframe

BENCHMARK_ITEM = generate_prose(99, 25)


def run_pipeline(spark, data_dir, rows):
    corpus_df = make_dataframe(
        spark, [(*row, None, None, None) for row in rows], tables.DOCUMENTS_SCHEMA
    )
    corpus_df.write.parquet(str(data_dir / "documents.parquet"))
    make_dataframe(spark, [(1, BENCHMARK_ITEM)], tables.BENCHMARK_SCHEMA).write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    return (
        corpus_pipeline.run(spark, str(data_dir)).orderBy("doc_id", "start").collect()
    )


@pytest.mark.parametrize("broadcast_bytes", [frames.MAX_BROADCAST_BYTES, -1])
def test_pipeline_applies_every_stage(spark, tmp_path, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", broadcast_bytes)
    clean_texts = {
        None: generate_prose(1, 80),
        1: generate_prose(2, 200),
        2: generate_prose(3, 20_000),
    }
    # The email address is synthetic test data.
    pii_row = (3, f"{generate_prose(4, 70)} nobody@example.com")
    dropped_rows = [
        (4, f"{clean_texts[1]} More."),
        (5, f"{generate_prose(5, 70)} {BENCHMARK_ITEM}"),
        (6, "SPAM!! " * 99),
    ]
    rows = [
        *clean_texts.items(),
        (1, clean_texts[1]),
        pii_row,
        *dropped_rows,
        *enumerate(EDGE_CASE_TEXTS, 7),
    ]

    ids_by_doc = {}
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for segment in run_pipeline(spark, tmp_path, rows):
            ids_by_doc.setdefault(segment.doc_id, []).extend(
                np.frombuffer(segment.ids, ID_TYPE).tolist()
            )
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    texts = {doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in ids_by_doc.items()}

    body, email = texts.pop(3).rsplit(" ", 1)
    assert body == generate_prose(4, 70) and "@" in email and "nobody" not in email
    assert texts == clean_texts


@pytest.mark.parametrize(
    ("name", "rows_left"),
    [("quality_rules", 5), ("near_dedup", 10), ("decontamination", 11), ("pii", 12)],
)
def test_stage_handles_edge_case_rows_and_preserves_schema(
    spark, corpus_dir, name, rows_left
):
    conflicting_columns = (
        "kept",
        "count",
        "document",
        "edits",
        "n_words",
        "component_id",
    )
    docs_df = make_documents(
        spark,
        with_edge_case_rows([generate_prose(1, 60), generate_prose(2, 60)]),
        conflicting_columns,
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, corpus_dir)
    assert (result_df.dtypes, result_df.count()) == (docs_df.dtypes, rows_left)


def test_empty_corpus_produces_no_segments(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, []) == []
