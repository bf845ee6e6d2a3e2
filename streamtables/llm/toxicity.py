"""Bag-of-subwords toxicity classifier, based on Joulin et al., "Bag of tricks" (EACL 2017).

Each text is represented by the mean embedding of its words and their character n-grams, then
classified by a linear softmax layer. The embeddings and classifier are trained jointly. A
misspelling not seen in training still shares most of its n-grams with the intended word.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from streamtables.llm.arrays import (
    BATCH_BYTES,
    SpanHasher,
    flatten_bytes,
    segment_ids,
    slice_by_weight,
    find_runs,
)
from streamtables.llm.frames import select_id_and_text, with_computed_columns
from streamtables.llm.words import ALPHANUMERIC, split_words
from streamtables.session import materialize

MAX_TRAINING_ROWS = 8000
MAX_TRAINING_BYTES = 24 * 2**20

_NUM_BUCKETS = 2**20
_EMBEDDING_DIM = 16
_NGRAM_LENGTHS = range(3, 7)
# Smooth each mean with this many zero vectors, equivalent to about 100 words. Otherwise a single
# spurious n-gram would dominate the score of a very short text.
_NEUTRAL_SUBWORDS = 2000
_TRAINING_STEPS = 150
_LEARNING_RATE = 0.2
_WEIGHT_DECAY = 1e-8


@dataclass(frozen=True)
class ToxicityModel:
    """Embeddings for the trained subword `buckets`, plus the softmax layer.

    All other buckets map to the zero vector. There are at most 2 ** 20 buckets in total.
    """

    buckets: np.ndarray
    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def score(self, documents: DataFrame) -> DataFrame:
        """Replace `text` with `score`, the probability that the text as a whole is toxic.

        Null and empty texts get the score of the zero vector. Rows are scored independently on
        text alone, so duplicates are preserved and empty input gives empty output. Other columns
        pass through, but an existing `score` is overwritten.
        """
        return with_computed_columns(
            documents.withColumn("text", _valid_text()),
            "text",
            lambda texts: {"score": self.predict(texts)},
            "score double",
            keep_input=False,
        )

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        bags = _Bags.of(texts).among(self.buckets)
        return _softmax(bags.mean(self.vectors @ self.weights) + self.bias)[:, 1]


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> ToxicityModel:
    """Train on the documents labeled 0 or 1 in `labels` (`doc_id`, `toxic`).

    Documents are sampled by ID hash. At most `max_rows` untruncated texts, up to `max_bytes` in
    total, are collected to the driver. Null IDs and labels are ignored, and null text is treated
    as empty. Duplicate IDs and texts are deduplicated and count as toxic if any of their labels
    is 1. With no labels, the model scores every text 0.5.
    """
    toxic = col("toxic").cast("int")
    doc_labels = (
        labels.filter(toxic.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(toxic).alias("toxic"))
    )
    sampled_labels = (
        doc_labels.withColumn("draw", xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_rows)
    )
    sample = materialize(
        select_id_and_text(documents)
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy(_valid_text().alias("text"))
        .agg(F.max("toxic").alias("toxic"))
        .withColumn("draw", xxhash64("text")),
        "sample",
    )
    sizes = sample.select("draw", octet_length("text").alias("bytes")).orderBy("draw")
    sizes = sizes.limit(max_rows).toArrow()
    selected_hashes = sizes["draw"].to_numpy()[
        np.cumsum(sizes["bytes"].to_numpy()) <= max_bytes
    ]
    in_budget = (
        col("draw") <= int(selected_hashes[-1]) if len(selected_hashes) else lit(False)
    )
    table = sample.filter(in_budget).toArrow().sort_by("draw")
    return train(table["text"].combine_chunks(), table["toxic"].to_numpy())


def train(texts: pa.Array, labels: np.ndarray) -> ToxicityModel:
    """Jointly fit the embeddings and softmax layer with full-batch Adam on cross-entropy loss.

    A few abusive words can determine a long text's label, so each embedding's update is scaled by
    its subword's association with a class. Otherwise the model would overfit a small sample
    through spurious subwords.
    """
    batches = list(slice_by_weight(pc.binary_length(texts).to_numpy(), BATCH_BYTES))
    targets = np.eye(2)[labels]
    bucket_counts = np.zeros((_NUM_BUCKETS, 2))
    for batch in batches:
        bucket_counts += _Bags.of(texts[batch]).occurrences(targets[batch])
    relevance = _bucket_relevance(bucket_counts)
    buckets = np.flatnonzero(relevance)
    bags = [_Bags.of(texts[batch]).among(buckets) for batch in batches]

    rng = np.random.default_rng(0)
    scale = relevance[buckets, None]
    vectors = rng.normal(0, 0.1, (len(buckets), _EMBEDDING_DIM))
    weights = rng.normal(0, 0.1, (_EMBEDDING_DIM, 2))
    bias = np.log(targets.sum(axis=0) + 1)
    optimizers = [_Adam(params) for params in (vectors, weights, bias)]
    for _ in range(_TRAINING_STEPS if batches else 0):
        # The mean is linear, so embeddings can be projected to the two classes before averaging.
        projected = scale * vectors @ weights
        bucket_grad = np.zeros_like(projected)
        bias_grad = np.zeros(2)
        for bag, batch in zip(bags, batches):
            errors = (_softmax(bag.mean(projected) + bias) - targets[batch]) / len(
                texts
            )
            bucket_grad += scale * bag.spread(errors)
            bias_grad += errors.sum(axis=0)
        gradients = bucket_grad @ weights.T, vectors.T @ bucket_grad, bias_grad
        for optimizer, gradient in zip(optimizers, gradients):
            optimizer.step(gradient)
    return ToxicityModel(buckets, (scale * vectors).astype(np.float32), weights, bias)


@dataclass(frozen=True)
class _Bags:
    """Subword counts for a batch of texts, as sparse text-by-word and word-by-bucket matrices."""

    text: np.ndarray
    word: np.ndarray
    uses: np.ndarray
    subword_of: np.ndarray
    bucket: np.ndarray
    sizes: np.ndarray
    word_count: int
    bucket_count: int

    @classmethod
    def of(cls, texts: pa.Array) -> "_Bags":
        words = split_words(pc.utf8_lower(texts), ALPHANUMERIC)
        word_ids, vocabulary = words.numbered()
        pairs = np.sort(segment_ids(np.diff(words.offsets)) << 32 | word_ids)
        run_starts, counts = find_runs(pairs)
        text = pairs[run_starts] >> 32
        word = pairs[run_starts] & 0xFFFFFFFF
        subword_of, bucket = _hash_subwords(vocabulary)
        subword_counts = counts * np.bincount(subword_of)[word]
        sizes = np.bincount(text, subword_counts, len(texts)) + _NEUTRAL_SUBWORDS
        return cls(
            text, word, counts, subword_of, bucket, sizes, len(vocabulary), _NUM_BUCKETS
        )

    def among(self, buckets: np.ndarray) -> "_Bags":
        """Filter to `buckets`, reindexed by position. Means still use the full subword count."""
        index_map = np.full(self.bucket_count, -1, np.int32)
        index_map[buckets] = np.arange(len(buckets))
        bucket = index_map[self.bucket]
        subword_of = self.subword_of[bucket >= 0]
        bucket = bucket[bucket >= 0]
        has_subwords = np.bincount(subword_of, minlength=self.word_count)[self.word] > 0
        entries = (
            self.text[has_subwords],
            self.word[has_subwords],
            self.uses[has_subwords],
        )
        return _Bags(
            *entries, subword_of, bucket, self.sizes, self.word_count, len(buckets)
        )

    def mean(self, bucket_values: np.ndarray) -> np.ndarray:
        """Average the rows of `bucket_values` over each text's subwords."""

        def sum_by_text(values: np.ndarray) -> np.ndarray:
            word_sums = np.bincount(
                self.subword_of, values[self.bucket], self.word_count
            )
            return np.bincount(
                self.text, word_sums[self.word] * self.uses, len(self.sizes)
            )

        return np.stack(
            [sum_by_text(column) / self.sizes for column in bucket_values.T], axis=1
        )

    def spread(self, text_gradients: np.ndarray) -> np.ndarray:
        """Backpropagate per-text gradients to the buckets (the transpose of `mean`)."""
        return self._per_bucket(text_gradients / self.sizes[:, None], self.uses)

    def occurrences(self, targets: np.ndarray) -> np.ndarray:
        """Count each bucket's occurrences per class, using log-scaled term frequencies."""
        return self._per_bucket(targets, np.log2(1 + self.uses))

    def _per_bucket(self, text_values: np.ndarray, weights: np.ndarray) -> np.ndarray:
        def sum_by_bucket(values: np.ndarray) -> np.ndarray:
            word_sums = np.bincount(
                self.word, values[self.text] * weights, self.word_count
            )
            return np.bincount(
                self.bucket, word_sums[self.subword_of], self.bucket_count
            )

        return np.stack([sum_by_bucket(column) for column in text_values.T], axis=1)


def _hash_subwords(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash bucket of each subword: `<word>` and its character n-grams."""
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(b"<", vocabulary, b">", b"")
    )
    hasher = SpanHasher(data)
    char_offsets = np.flatnonzero(np.append(data >> 6 != 0b10, True))
    char_word_ids = segment_ids(np.diff(np.searchsorted(char_offsets, offsets)))
    word_ids = [np.arange(len(vocabulary))]
    hashes = [hasher(offsets[:-1], offsets[1:])]
    for length in _NGRAM_LENGTHS:
        starts = np.flatnonzero(
            char_word_ids[: 1 - length] == char_word_ids[length - 1 :]
        )
        word_ids.append(char_word_ids[starts])
        hashes.append(hasher(char_offsets[starts], char_offsets[starts + length]))
    return np.concatenate(word_ids), (np.concatenate(hashes) & (_NUM_BUCKETS - 1)).view(
        np.int64
    )


def _bucket_relevance(seen: np.ndarray) -> np.ndarray:
    """Score each bucket from 0 to 1 by the strength and significance of its class association."""
    totals = seen.sum(axis=0)
    if not totals.all():
        return np.zeros(len(seen))
    priors = totals / totals.sum()
    expected = seen.sum(axis=1, keepdims=True) * priors
    g_statistic = 2 * (seen * np.log((seen + 1e-9) / (expected + 1e-9))).sum(axis=1)
    noise_threshold = min(2 * np.log(seen.any(axis=1).sum()), g_statistic.max() / 2)
    confidence = np.clip(1 - noise_threshold / np.maximum(g_statistic, 1e-9), 0, 1)
    rates = (seen + priors) / priors
    return confidence * np.tanh(np.log(rates[:, 1] / rates[:, 0]) / 3) ** 2


class _Adam:
    """Adam optimizer that updates a single parameter array in place."""

    def __init__(self, values: np.ndarray):
        self._values, self._steps = values, 0
        self._mean = np.zeros_like(values)
        self._square = np.zeros_like(values)

    def step(self, gradient: np.ndarray) -> None:
        gradient = gradient + _WEIGHT_DECAY * self._values
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient**2 - self._square)
        rms = np.sqrt(self._square / (1 - 0.99**self._steps)) + 1e-12
        self._values -= _LEARNING_RATE * self._mean / (1 - 0.9**self._steps) / rms


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _valid_text() -> Column:
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))
