"""Tests for the colour jobs on small logs."""

import pytest

from streamtables.plans.colours import choices, movements, tallies
from streamtables.sources.outputs import Snapshot
from tests.support import append_log_file, folder_paths, log, collect_sorted_rows

LINES = [
    (1, None, "ada,red"),
    (2, None, "bo,green"),
    (3, None, "ADA,Blue"),
    (4, None, "cy,green"),
]


def test_changelog_retracts_old_choice_before_adding_new_choice(spark, tiny_slices):
    lines = log(spark, [*LINES, (5, None, "ada,yellow"), (6, None, "ada,blue")])
    assert [row[2:] for row in collect_sorted_rows(tallies.count_changelog(lines))] == [
        ("red", 1),
        ("green", 1),
        ("red", 0),
        ("blue", 1),
        ("green", 2),
        ("blue", 0),
        ("blue", 1),
    ]


def test_stream_publishes_decremented_counts_from_intermediate_log(spark, tmp_path):
    output, choices_path, quarantine, state = folder_paths(
        tmp_path, "out", "choices", "quarantine", "state"
    )
    for lines in (
        LINES[:2],
        [*LINES[2:], (5, None, "ada,"), (6, None, None), (7, None, "ada")],
    ):
        source = append_log_file(tmp_path / "lines", lines)
        tallies.stream_counts(spark, source, output, choices_path, quarantine, state)

    changelog = tallies.count_table(spark, output).changes
    assert collect_sorted_rows(changelog.batch(0)) == [("green", 1), ("red", 1)]
    assert collect_sorted_rows(changelog.batch(1)) == [
        ("blue", 1),
        ("green", 2),
        ("red", 0),
    ]
    assert [
        row[2] for row in collect_sorted_rows(spark.read.parquet(choices_path))
    ] == ["ada", "bo", "ada", "cy"]
    assert collect_sorted_rows(
        spark.read.parquet(quarantine).select("rec_value", "reason")
    ) == [
        (None, "null_line"),
        ("ada,", "missing_field"),
    ]


def test_backfill_accepts_custom_colours_and_retains_zero_counts(spark, tmp_path):
    source = append_log_file(
        tmp_path / "lines", [*LINES, (5, None, "ada,teal"), (6, None, ",")]
    )
    output, users_path, quarantine = folder_paths(
        tmp_path, "counts", "users", "quarantine"
    )
    allowed_colours = ["Teal", "red", "tan"]
    result = tallies.backfill_counts(
        spark, source, output, users_path, quarantine, colours=allowed_colours
    )

    assert collect_sorted_rows(result) == [("red", 0), ("teal", 1)]
    assert collect_sorted_rows(Snapshot(spark, users_path).read()) == [
        ("ada", "teal", 5)
    ]
    assert collect_sorted_rows(Snapshot(spark, quarantine).read().select("seq")) == [
        (6,)
    ]


def test_strict_mode_fails_on_malformed_lines_but_not_filtered_lines(spark):
    filtered = log(spark, [*LINES, (5, None, "no comma"), (6, None, "ada,yellow")])
    assert (
        choices.choice_log(choices.validate_lines(filtered, strict=True)).count() == 4
    )

    malformed = log(spark, [*LINES, (9, None, "ada,,")])
    with pytest.raises(Exception, match="seq 9: missing_field"):
        choices.choice_log(choices.validate_lines(malformed, strict=True)).count()


def test_forecast_treats_colour_without_outgoing_transitions_as_absorbing(spark):
    lines = log(spark, [*LINES, (5, None, "di,red")])
    assert collect_sorted_rows(movements.forecast_shares(lines, horizon=1)) == [
        (0, "blue", 0.25),
        (0, "green", 0.5),
        (0, "red", 0.25),
        (1, "blue", 0.5),
        (1, "green", 0.5),
        (1, "red", 0.0),
    ]
