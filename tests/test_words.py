"""Tests for the word count jobs on small logs, and for the accuracy of their approximate counts."""

import random
import re
from collections import Counter, defaultdict

from streamtables.plans.words import counts, queries, trends
from streamtables.plans.words.expected_sql import LINE_WORD_COUNTS
from streamtables.sources.outputs import Snapshot
from tests.support import (
    crash_on_commit,
    append_log_file,
    folder_paths,
    log,
    collect_sorted_rows,
    run_sql,
)


def test_changelog_emits_running_count_per_occurrence(spark, tiny_slices):
    lines = [
        (1, None, "reading Long logs"),
        (2, "unused", "reading again"),
        (3, None, "LONG Long"),
    ]
    assert [
        row[2:]
        for row in collect_sorted_rows(counts.count_changelog(log(spark, lines)))
    ] == [
        ("reading", 1),
        ("long", 1),
        ("logs", 1),
        ("reading", 2),
        ("again", 1),
        ("long", 2),
        ("long", 3),
    ]


def test_stream_publishes_only_changed_counts_and_quarantines_null_lines(
    spark, tmp_path
):
    output, quarantine, state = folder_paths(tmp_path, "counts", "quarantine", "state")
    for lines in ([(1, None, "a b"), (2, None, None)], [(3, None, "B b")]):
        counts.stream_counts(
            spark, append_log_file(tmp_path / "lines", lines), output, quarantine, state
        )

    changelog_df = counts.count_table(spark, output).changes.read()
    assert collect_sorted_rows(changelog_df) == [("a", 1, 0), ("b", 1, 0), ("b", 3, 1)]
    assert collect_sorted_rows(
        spark.read.parquet(quarantine).select("seq", "reason")
    ) == [(2, "null_line")]


def test_backfill_rerun_overwrites_output_tables(spark, tmp_path):
    source = append_log_file(tmp_path / "lines", [(1, None, "'a a'"), (2, None, None)])
    output, quarantine = folder_paths(tmp_path, "counts", "quarantine")
    assert collect_sorted_rows(
        counts.backfill_counts(spark, source, output, quarantine)
    ) == [("", 1), ("a", 2)]
    counts.backfill_counts(spark, source, output, quarantine, drop_empty=True)

    assert collect_sorted_rows(Snapshot(spark, output).read()) == [("a", 2)]
    assert collect_sorted_rows(
        Snapshot(spark, quarantine).read().select("seq", "reason")
    ) == [(2, "null_text")]


def test_incremental_load_is_idempotent(spark, tmp_path):
    table = Snapshot(spark, str(tmp_path))
    monday_df = log(spark, [(1, None, "a b")])
    tuesday_df = log(spark, [(2, None, "b c")])
    counts.add_load(table, monday_df, "monday")
    with crash_on_commit(after=False):
        counts.add_load(table, tuesday_df, "tuesday")
    for lines_df, load_id in (
        (tuesday_df, "tuesday"),
        (tuesday_df, "tuesday"),
        (monday_df, "monday"),
    ):
        counts.add_load(table, lines_df, load_id)

    assert collect_sorted_rows(table.read()) == [
        ("a", 1, 0, 1),
        ("b", 1, 1, 2),
        ("c", 0, 1, 1),
    ]


def test_vocabulary_estimates_are_close_to_exact_counts(spark, sample_dir):
    tokens_by_day = defaultdict(list)
    for ts, line in collect_sorted_rows(
        run_sql(sample_dir, "SELECT ts, rec_value FROM text_lines")
    ):
        tokens_by_day[ts.date()] += re.findall("[a-z0-9_]+", (line or "").lower())
    rows = collect_sorted_rows(queries.approx_daily_vocabulary(spark, sample_dir))

    assert [row[:2] for row in rows] == [
        (day, len(tokens)) for day, tokens in tokens_by_day.items() if tokens
    ]
    vocabulary = set()
    for day, _, daily_estimate, cumulative_estimate in rows:
        vocabulary |= set(tokens_by_day[day])
        for estimate, exact in (
            (daily_estimate, len(set(tokens_by_day[day]))),
            (cumulative_estimate, len(vocabulary)),
        ):
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_frequent_words_meet_error_bounds_with_bounded_state(spark, tmp_path):
    rng = random.Random(7)
    exact_counts = Counter()
    min_share = 0.01
    output, state = folder_paths(tmp_path, "lists", "state")

    def append_batch_and_run(frequent_word):
        tokens = [f"w{int(rng.paretovariate(0.3))}" for _ in range(4000)] + [
            frequent_word
        ] * 260
        exact_counts.update(tokens)
        source = append_log_file(
            tmp_path / "lines", [(1, None, " ".join(tokens).upper()), (2, None, None)]
        )
        return trends.stream_frequent_words(
            spark, source, output, state, min_share=min_share
        )

    append_batch_and_run("early")
    with crash_on_commit("summaries", after=True):
        append_batch_and_run("middle")
    reported_rows = collect_sorted_rows(append_batch_and_run("late"))
    total_tokens = exact_counts.total()

    required_words = {
        word
        for word, count in exact_counts.items()
        if count >= 2 * min_share * total_tokens
    }
    assert (
        {"early", "middle", "late"}
        <= required_words
        <= {word for word, _, _ in reported_rows}
    )
    for word, estimate, token_count in reported_rows:
        assert token_count == total_tokens
        assert exact_counts[word] >= min_share * total_tokens
        assert 0 <= exact_counts[word] - estimate < min_share * total_tokens / 2
    (summary_path,) = (tmp_path / "state/summaries/batch_id=2").iterdir()
    assert (
        spark.read.parquet(str(summary_path)).count()
        <= 2 / min_share
        < len(exact_counts)
    )


def test_frequent_words_meet_error_bounds_on_sample_data(spark, sample_dir):
    exact_counts = dict(collect_sorted_rows(run_sql(sample_dir, LINE_WORD_COUNTS)))
    del exact_counts[""]
    tolerance = sum(exact_counts.values()) / 1000
    result_df = queries.stream_approx_frequent_words(spark, sample_dir)
    estimates = dict(collect_sorted_rows(result_df.drop("token_count")))

    assert {
        word for word, count in exact_counts.items() if count >= 2 * tolerance
    } <= set(estimates)
    assert all(
        exact_counts[word] >= tolerance >= exact_counts[word] - estimate >= 0
        for word, estimate in estimates.items()
    )
