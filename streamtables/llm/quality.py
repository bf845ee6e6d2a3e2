"""Score and filter documents by text quality using weak supervision.

Each rule is a labeling function that votes good, votes bad, or abstains. Expectation-maximisation
estimates each rule's accuracy from their agreement across the corpus, without labels. A document is
kept if its posterior probability of being good meets a threshold, so no rule is a hard filter.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, lit, struct, try_divide, when

from streamtables.llm.arrays import segment_ids, segment_sums
from streamtables.llm.frames import with_computed_columns
from streamtables.llm.words import NOT_WHITE_SPACE, byte_class, in_class, split_words

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Fitting collects one row per vote combination to the driver, up to 3 ** MAX_RULES rows.
MAX_RULES = 12

# Frequent function words of English, German, French and Spanish.
_STOP_WORDS = """
    a and are as at be by for from have in is it of on that the this to was with
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du en est et la le les par pas pour que qui sur un une
    al con del el es las lo los no para por se su una y
""".split()
_WORD_SHAPES = {
    "n_plain_words": r"^\pP?\pL[\p{Ll}\p{Lo}\pM'’-]*\pP?$",
    "n_shouted_words": r"^\PL*\p{Lu}{2}\P{Ll}*$",
    "n_cluttered_words": r"[!?#*$%&|<>=~^@]{2}",
    "n_letterless_words": r"^\PL*$",
    "n_sentences": r"[\p{Ll}\p{Lo}\pM][.!?।。]$",
}
_COUNT_SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)
SIGNALS = (*_COUNT_SIGNALS, "n_stop_words", *_WORD_SHAPES)

_SYMBOLS = byte_class(b"#*$%&|<>")
_UTF8_START_BYTES = byte_class(value for value in range(256) if value >> 6 != 0b10)


def with_signals(documents: DataFrame) -> DataFrame:
    """Add the `SIGNALS` counts, computed over the full `text`; all are 0 for null or empty text.

    Words are split on ASCII whitespace. `n_dup_lines` counts non-blank lines that duplicate an
    earlier line, and `n_repeat_words` counts words covered by a repeated trigram. Rows are
    processed independently, so duplicates are preserved and ids are ignored. Existing columns with
    the same name as a signal are replaced.
    """
    return with_computed_columns(
        documents, "text", _compute_signals, ", ".join(f"{n} bigint" for n in SIGNALS)
    )


def vote(good: Column | bool = False, bad: Column | bool = False) -> Column:
    """Return a rule's vote: -1 if `bad` is true, else 1 if `good` is true, else 0 (abstain)."""
    return when(lit(bad), -1).when(lit(good), 1).otherwise(0)


def default_rules() -> dict[str, Column]:
    """Return the default rules over `SIGNALS`.

    The absence of a defect is weak evidence of quality, so defect rules only vote bad or abstain.
    """

    def per_word(signal: str) -> Column:
        return try_divide(signal, "n_words")

    plain_rate, stop_rate, sentence_rate = map(
        per_word, ("n_plain_words", "n_stop_words", "n_sentences")
    )
    return {
        "plain_words": vote(good=plain_rate >= 0.8, bad=plain_rate < 0.65),
        "function_words": vote(good=stop_rate >= 0.15, bad=stop_rate < 0.03),
        "sentence_length": vote(
            good=sentence_rate.between(0.02, 0.3), bad=sentence_rate < 0.005
        ),
        "symbols": vote(bad=per_word("n_symbols") > 0.1),
        "shouting": vote(bad=per_word("n_shouted_words") > 0.3),
        "clutter": vote(bad=per_word("n_cluttered_words") > 0.1),
        "letterless_words": vote(bad=per_word("n_letterless_words") > 0.2),
        "word_length": vote(bad=~per_word("word_chars").between(3, 12)),
        "repeated_lines": vote(bad=try_divide("n_dup_lines", "n_lines") > 0.3),
        "repeated_phrases": vote(bad=per_word("n_repeat_words") > 0.3),
    }


@dataclass(frozen=True)
class QualityModel:
    """A fitted label model: rules, good-class prior, and each rule's accuracy when it votes."""

    rules: Mapping[str, Column]
    good_share: float
    accuracies: Mapping[str, float]

    def judge(self, signals: DataFrame, min_probability: float = 0.5) -> DataFrame:
        """Score each row, adding or replacing `base_failed`, `quality_probability` and `kept`.

        Texts that are too short (including null and empty ones) or mostly repetitive fail
        regardless of the rule votes. The `min_probability` threshold is inclusive.
        """
        weights = {
            name: float(_logit(accuracy)) for name, accuracy in self.accuracies.items()
        }
        weighted_votes = (rule * weights[name] for name, rule in self.rules.items())
        probability = 1 / (
            1 + exp(-sum(weighted_votes, lit(float(_logit(self.good_share)))))
        )
        n_words = col("n_words")
        n_repeated = col("n_repeat_words")
        base_failed = (n_words < MIN_WORDS) | (
            100 * n_repeated > MAX_REPEATED_PERCENT * n_words
        )
        return signals.withColumns(
            {
                "base_failed": base_failed,
                "quality_probability": probability,
                "kept": ~base_failed & (probability >= min_probability),
            }
        )


def fit_quality_model(
    signals: DataFrame, rules: Mapping[str, Column] | None = None
) -> QualityModel:
    """Estimate rule accuracies from all rows. Empty input yields the priors."""
    rules = default_rules() if rules is None else rules
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"A quality model takes 1 to {MAX_RULES} rules.")
    vote_counts = sorted(signals.groupBy(*rules.values()).count().collect())
    table = np.array(vote_counts, float).reshape(-1, len(rules) + 1)
    good_share, accuracies = estimate_accuracies(table[:, :-1], table[:, -1])
    return QualityModel(rules, good_share, dict(zip(rules, accuracies.tolist())))


def filter_by_quality(documents: DataFrame) -> DataFrame:
    """Fit a quality model on `documents` and return the rows that pass, unchanged.

    Scans the input twice and does not shuffle any text.
    """
    model = fit_quality_model(with_signals(documents.select("text")))
    # Nest the other columns in a struct to avoid name collisions with the signals.
    passthrough = struct("*").withField("text", lit(""))
    scored = model.judge(
        with_signals(documents.select("text", passthrough.alias("others")))
    )
    return scored.filter("kept").select(
        *(
            (col(n) if n == "text" else col("others")[n]).alias(n)
            for n in documents.columns
        )
    )


def estimate_accuracies(
    votes: np.ndarray,
    counts: np.ndarray,
    prior_accuracy: float = 0.8,
    prior_votes: float = 10.0,
) -> tuple[float, np.ndarray]:
    """Estimate the share of good documents and each rule's accuracy by expectation-maximisation.

    `votes` has one row per vote combination, and `counts` gives the number of documents for each.
    Estimates are smoothed with `prior_votes` pseudo-counts. Rules are assumed to be no worse than
    chance, which breaks the symmetry between the good and bad classes.
    """
    good_share = 0.5
    accuracies = np.full(votes.shape[1], prior_accuracy)
    n_votes = counts @ (votes != 0) + prior_votes
    for _ in range(1000):
        n_good = counts / (1 + np.exp(-_logit(good_share) - votes @ _logit(accuracies)))
        n_correct = (
            n_good @ (votes > 0)
            + (counts - n_good) @ (votes < 0)
            + prior_votes * prior_accuracy
        )
        previous = accuracies
        accuracies = np.clip(n_correct / n_votes, 0.5, 0.99)
        good_share = (n_good.sum() + prior_votes / 2) / (counts.sum() + prior_votes)
        if np.abs(accuracies - previous).max() < 1e-9:
            break
    return float(good_share), accuracies


def _logit(probability: np.ndarray | float) -> np.ndarray | float:
    return np.log(probability / (1 - probability))


def _compute_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts, NOT_WHITE_SPACE)
    word_ids, vocabulary = words.numbered()
    vocabulary = vocabulary.view(pa.string())
    masks = {
        name: pc.match_substring_regex(vocabulary, p)
        for name, p in _WORD_SHAPES.items()
    }
    masks["n_stop_words"] = pc.is_in(vocabulary, pa.array(_STOP_WORDS))
    n_lines, n_distinct_lines = np.array(
        list(map(_count_lines, texts.cast(pa.binary()).to_pylist()))
    ).T
    text_bounds = words.bounds[words.offsets]
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": segment_sums(
            in_class(words.data, _UTF8_START_BYTES), text_bounds
        ),
        "n_symbols": segment_sums(in_class(words.data, _SYMBOLS), text_bounds),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": segment_sums(
            _repeated_trigram_mask(word_ids, words.offsets), words.offsets
        ),
        "n_lines": n_lines,
        **{
            name: segment_sums(np.array(mask)[word_ids], words.offsets)
            for name, mask in masks.items()
        },
    }


def _count_lines(text: bytes | None) -> tuple[int, int]:
    lines = [line for line in (text or b"").split(b"\n") if line.strip()]
    return len(lines), len(set(lines))


def _repeated_trigram_mask(word_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a trigram that repeats within the same text."""
    text_ids = segment_ids(np.diff(offsets))
    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    base = len(word_ids)
    bigrams = (text_ids[starts] * base + word_ids[starts]) * base + word_ids[starts + 1]
    trigrams = np.unique(bigrams, return_inverse=True)[1] * base + word_ids[starts + 2]
    _, trigram_ids, counts = np.unique(
        trigrams, return_inverse=True, return_counts=True
    )
    covered = np.zeros(len(word_ids), bool)
    covered[starts[counts[trigram_ids] > 1, None] + np.arange(3)] = True
    return covered
