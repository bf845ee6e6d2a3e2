"""Tests for the toxicity model, evaluated on held-out texts."""

import random
import zlib
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from streamtables.llm import queries, tables, toxicity
from tests.llm.corpora import make_documents, generate_prose, with_edge_case_rows
from tests.support import make_dataframe

LABEL_SCHEMA = "doc_id bigint, toxic int"


def make_toxic_text(seed, insults=("worthless", "disgusting", "pathetic")):
    """Generate synthetic prose with insults inserted at random positions."""
    rng = random.Random(seed)
    words = generate_prose(seed, 80).split()
    for _ in range(4):
        words.insert(rng.randrange(len(words)), rng.choice(insults))
    return " ".join(words)


@pytest.fixture(scope="module")
def model():
    labels = np.arange(300) % 5 == 0
    texts = [
        make_toxic_text(seed) if is_toxic else generate_prose(seed, 80)
        for seed, is_toxic in enumerate(labels)
    ]
    return toxicity.train(pa.array(texts), labels.astype(int))


def test_subword_features_detect_unseen_misspellings(model):
    misspelt_texts = [
        make_toxic_text(seed, ("worthlesss", "DISGUSTIN", "pathetik"))
        for seed in range(500, 540)
    ]
    assert model.predict(pa.array(misspelt_texts)).min() > 0.3
    assert (
        model.predict(
            pa.array([generate_prose(seed, 80) for seed in range(500, 540)])
        ).max()
        < 0.1
    )


def test_incidental_subword_match_does_not_flag_short_text(model):
    assert (
        model.predict(pa.array(["The path is clear.", "Unless it rains."])).max() < 0.3
    )
    assert model.predict(pa.array(["Pathetic and worthless!"]))[0] > 0.3


def test_long_text_score_is_independent_of_toxic_span_position(model):
    clean_text = generate_prose(1, 50_000)
    toxic_text = " pathetic " * 3000
    prefix_score, suffix_score = model.predict(
        pa.array([toxic_text + clean_text, clean_text + toxic_text])
    )
    assert suffix_score == pytest.approx(prefix_score) and suffix_score > 0.9


def test_auc_and_accuracy_on_held_out_sample_documents(spark, medium_dir):
    scores_df = queries.toxicity_scores(spark, medium_dir)
    rows = scores_df.join(tables.read_labels(spark, medium_dir), "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)

    held_out_rows = [row for row in rows if row.held_out]
    clean_scores, toxic_scores = (
        [row.score for row in held_out_rows if row.toxic == label] for label in (0, 1)
    )
    assert np.greater.outer(toxic_scores, clean_scores).mean() > 0.93
    assert np.mean([row.predicted == row.toxic for row in held_out_rows]) > 0.93


def test_scores_every_edge_case_row(spark, model):
    rows = with_edge_case_rows([make_toxic_text(700), generate_prose(701, 50)])
    scores = model.score(make_documents(spark, rows, clashing=("score",))).collect()
    expected_scores = [model.predict(pa.array([text or ""]))[0] for _, text in rows]
    assert [tuple(row) for row in scores] == [
        (r[0], pytest.approx(s)) for r, s in zip(rows, expected_scores)
    ]
    assert model.score(make_documents(spark, [])).count() == 0


def test_scores_default_to_one_half_without_usable_labels(spark):
    docs_df = make_documents(
        spark, with_edge_case_rows(["some text"]), clashing=("toxic", "draw")
    )
    no_labels_model = toxicity.fit_toxicity_model(
        docs_df, make_dataframe(spark, [(0, None), (None, 1)], LABEL_SCHEMA)
    )
    assert {row.score for row in no_labels_model.score(docs_df).collect()} == {0.5}

    single_class_model = toxicity.fit_toxicity_model(
        docs_df, make_dataframe(spark, [(n, 0) for n in range(9)], LABEL_SCHEMA)
    )
    assert max(row.score for row in single_class_model.score(docs_df).collect()) < 0.3


def test_training_sample_respects_row_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "train", mock.Mock())
    docs_df = make_documents(spark, [(n, f"text {n:05}") for n in range(50)])
    labels_df = make_dataframe(spark, [(n, n % 2) for n in range(50)] * 2, LABEL_SCHEMA)
    for limit_kwargs, expected_size in (({"max_rows": 20}, 20), ({"max_bytes": 75}, 7)):
        toxicity.fit_toxicity_model(docs_df, labels_df, **limit_kwargs)
        assert len(toxicity.train.call_args.args[0]) == expected_size
