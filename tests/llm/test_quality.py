"""Tests for quality signals against a Python reference and the label model against ground truth."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from streamtables.llm import quality, queries, tables
from tests.llm.corpora import make_documents, generate_prose, with_edge_case_rows
from tests.support import collect_sorted_rows

BASE_COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_base_counts(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for i in range(3)
    }
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_signals_match_python_reference(spark):
    texts = [
        "a b c a b c d",
        "a a a a",
        "a b",
        "c",
        "x\n\n \n \nx\nx\r\n#|é",
        generate_prose(1, 450_000),
    ]
    rows = with_edge_case_rows(texts)
    signals_df = quality.with_signals(
        make_documents(spark, rows, clashing=("N_WORDS", "kept"))
    )
    expected = Counter(
        (doc_id, *compute_base_counts(text or "")) for doc_id, text in rows
    )
    assert (
        Counter(collect_sorted_rows(signals_df.select("doc_id", *BASE_COUNT_COLUMNS)))
        == expected
    )


def test_estimates_rule_accuracies_from_agreement_alone():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.9])
    true_labels = np.where(rng.random((50_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((50_000, 5)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < [0.9, 0.5, 0.8, 1.0, 0.3]

    class_prior, estimated = quality.estimate_accuracies(
        *np.unique(votes, axis=0, return_counts=True)
    )
    assert class_prior == pytest.approx(0.7, abs=0.02)
    assert estimated == pytest.approx(accuracies, abs=0.02)


def test_random_rule_gets_low_estimated_accuracy(spark, medium_dir):
    signals_df = quality.with_signals(tables.read_documents(spark, medium_dir))
    random_rule = quality.vote(good=True, bad=col("n_words") % 2 == 0)
    model = quality.fit_quality_model(
        signals_df, quality.default_rules() | {"coin": random_rule}
    )
    assert model.accuracies["coin"] < 0.56 and model.accuracies["plain_words"] > 0.9


def test_predictions_match_held_out_labels(spark, medium_dir):
    predictions_df = queries.quality_rules(spark, medium_dir)
    labelled_rows = predictions_df.join(
        tables.read_labels(spark, medium_dir), "doc_id"
    ).collect()
    assert not any(row.kept for row in labelled_rows if row.base_failed)
    assert (
        np.mean(
            [row.kept == row.quality for row in labelled_rows if not row.base_failed]
        )
        > 0.98
    )


def test_filter_keeps_prose_failing_one_rule_and_preserves_columns(spark):
    no_stop_words = re.sub(
        r"\b(the|of|and|to|in|is|that|with)\b", "ko", generate_prose(2, 90)
    )
    good_texts = [generate_prose(1, 50), no_stop_words]
    bad_texts = [
        generate_prose(3, 49),
        generate_prose(4, 90).upper().replace(" ", "!! "),
        generate_prose(5, 30) * 3,
    ]
    rows = with_edge_case_rows(
        [*good_texts, *bad_texts, generate_prose(6, 90).replace(" ", " | ")]
    )
    docs_df = make_documents(spark, rows, clashing=("kept", "n_words", "others", "a.b"))

    filtered_df = quality.filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert Counter(collect_sorted_rows(filtered_df)) == Counter(
        (*row, *["extra"] * 4) for row in rows[:2] + rows[-3:]
    )
    assert quality.filter_by_quality(docs_df.limit(0)).count() == 0
