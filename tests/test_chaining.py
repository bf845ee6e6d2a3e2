"""Tests for chaining jobs, where one job's output is the next job's input."""

import pytest

from streamtables.plans.banking import live_balances, overdrafts
from streamtables.plans.colours import tallies
from streamtables.plans.logs.delivery import stream_text_files
from streamtables.plans.words import counts
from streamtables.sources.outputs import BatchLog, Snapshot
from streamtables.sources.readers import read_log
from streamtables.streaming.runs import StreamRun
from tests.support import (
    crash_on_commit,
    append_log_file,
    folder_paths,
    log,
    collect_sorted_rows,
    make_transaction,
)


def test_stream_rejects_republished_snapshot_without_corrupting_state(spark, tmp_path):
    source, *job_paths = folder_paths(
        tmp_path, "lines", "counts", "quarantine", "state"
    )
    snapshot = Snapshot(spark, source)
    snapshot.publish(log(spark, [(1, None, "tick")]))
    counts.stream_counts(spark, source, *job_paths)

    snapshot.publish(log(spark, [(1, None, "tick"), (2, None, "tock")]))
    with pytest.raises(ValueError, match="published anew"):
        counts.stream_counts(spark, source, *job_paths)
    assert collect_sorted_rows(
        counts.stream_counts(spark, snapshot.folder(0), *job_paths)
    ) == [("tick", 1)]


def test_downstream_readers_see_each_update_exactly_once_after_crash(spark, tmp_path):
    updates, *upstream_paths = folder_paths(tmp_path, "balances", "quarantine", "state")
    schema = "account string, balance bigint"
    downstream_paths = folder_paths(tmp_path, "overdrawn", "second")

    def run_upstream(seq, amount):
        source = append_log_file(
            tmp_path / "log", [(seq, "ADA", make_transaction(amount))]
        )
        live_balances.stream_balances(spark, source, updates, *upstream_paths)

    with crash_on_commit(after=False):
        run_upstream(1, -5)
    assert collect_sorted_rows(read_log(spark, updates, schema)) == []
    assert (
        collect_sorted_rows(
            overdrafts.stream_overdrawn(spark, updates, *downstream_paths)
        )
        == []
    )
    run_upstream(1, -5)
    assert [
        row[2]
        for row in collect_sorted_rows(
            overdrafts.stream_overdrawn(spark, updates, *downstream_paths)
        )
    ] == [-5]
    run_upstream(2, 5)
    with crash_on_commit("second", after=False):
        overdrafts.stream_overdrawn(spark, updates, *downstream_paths)
    assert (
        collect_sorted_rows(
            overdrafts.stream_overdrawn(spark, updates, *downstream_paths)
        )
        == []
    )

    log_copy = BatchLog(spark, str(tmp_path / "copy"), schema)
    with StreamRun(spark, str(tmp_path / "third")) as run:
        run.store("copy", run.read(updates, schema), log_copy)
    for location in (updates, f"{updates}/changes", log_copy.root):
        assert collect_sorted_rows(read_log(spark, location, schema)) == [
            ("ADA", -5),
            ("ADA", 0),
        ]


def test_text_files_feed_colour_and_word_jobs_in_line_order(spark, tmp_path):
    input_dir, (output, state) = tmp_path / "inbox", folder_paths(
        tmp_path, "out", "state"
    )
    input_dir.mkdir()
    for name, content in (
        ("z.txt", "ann,blue\nbo,green\n"),
        ("a.txt", "ann,red\ncy,red\n"),
    ):
        (input_dir / name).write_text(content)
        user_colours = tallies.stream_from_text_files(
            spark, str(input_dir), output, state
        )

    actual = user_colours.select("user_name", "colour", "line_no", "user_count")
    assert collect_sorted_rows(actual) == [
        ("ann", "red", 1, 2),
        ("bo", "green", 2, 1),
        ("cy", "red", 2, 2),
    ]
    expected_counts = [("blue", 0), ("green", 1), ("red", 2)]
    assert (
        collect_sorted_rows(tallies.count_table(spark, f"{output}/counts").read())
        == expected_counts
    )
    backfilled = tallies.backfill_counts(
        spark, f"{output}/lines", *folder_paths(tmp_path, "c", "u", "q")
    )
    assert collect_sorted_rows(backfilled) == expected_counts

    lines = stream_text_files(
        spark, str(input_dir), *folder_paths(tmp_path, "lines", "lines-state")
    )
    updates = counts.count_changelog(lines).filter("word = 'ann'")
    assert collect_sorted_rows(updates.select("seq", "running_count")) == [
        (1, 1),
        (3, 2),
    ]


def test_order_dependent_jobs_fail_on_null_seq(spark, tmp_path):
    source = append_log_file(tmp_path / "lines", [(None, None, "ann,blue")])
    with pytest.raises(Exception, match="has no seq"):
        tallies.backfill_counts(
            spark, source, *folder_paths(tmp_path, "counts", "users", "rejects")
        )
    with pytest.raises(Exception, match="has no seq"):
        tallies.stream_counts(
            spark, source, *folder_paths(tmp_path, "live", "choices", "bad", "state")
        )
