"""Tests for committed outputs and stored tables after retries, crashes and compaction."""

import re
import threading
import time
from concurrent.futures import ThreadPoolExecutor
from unittest import mock

import pytest
from pyspark.sql.functions import col

from streamtables.plans.words import counts
from streamtables.session import work_folder
from streamtables.sources.files import Location
from streamtables.sources.outputs import BatchLog, Snapshot
from streamtables.sources.readers import read_log
from streamtables.streaming.runs import TriggerConfig
from streamtables.streaming.tables import UpsertTable
from tests.support import (
    crash_on_commit,
    append_log_file,
    folder_paths,
    make_dataframe,
    collect_sorted_rows,
)

KEY_VALUE_SCHEMA = "key string, value bigint"


def test_snapshot_changes_only_on_commit(spark, tmp_path):
    table = Snapshot(spark, str(tmp_path))
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("not ours")
    with pytest.raises(FileNotFoundError):
        table.read()

    table.publish(make_dataframe(spark, [("old", 1)], KEY_VALUE_SCHEMA), load="first")
    with crash_on_commit(after=False):
        table.publish(
            make_dataframe(spark, [("lost", 2)], KEY_VALUE_SCHEMA), load="second"
        )
    assert (collect_sorted_rows(table.read()), table.notes()) == (
        [("old", 1)],
        {"load": "first"},
    )

    table.publish(
        make_dataframe(spark, [("007", 3)], KEY_VALUE_SCHEMA), partition_by=["key"]
    )
    assert collect_sorted_rows(table.read()) == [("007", 3)]
    assert collect_sorted_rows(
        read_log(spark, str(tmp_path), "value bigint, key string")
    ) == [(3, "007")]
    assert collect_sorted_rows(table.read(version=0)) == [("old", 1)]
    assert unrelated_file.exists()


def test_second_writer_cannot_overwrite_commit_marker(spark, tmp_path):
    location = Location(spark, str(tmp_path))
    location.add_file("0.json", "first")
    with pytest.raises(FileExistsError):
        location.add_file("0.json", "second")
    assert (location / "0.json").read_text() == "first"


@pytest.mark.parametrize("long_log", [False, True])
def test_batch_log_append_is_idempotent(spark, tmp_path, monkeypatch, long_log):
    if long_log:
        monkeypatch.setattr("streamtables.sources.outputs._MARKERS_READ_SINGLY", 1)
    batch_log = BatchLog(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    with crash_on_commit(after=False):
        batch_log.append(
            0, make_dataframe(spark, [("half-written", 0)], KEY_VALUE_SCHEMA)
        )
    assert collect_sorted_rows(batch_log.read()) == []

    for batch_id, key in ((0, "first"), (0, "replayed"), (1, "second")):
        batch_log.append(batch_id, make_dataframe(spark, [(key, 5)], KEY_VALUE_SCHEMA))
    assert collect_sorted_rows(batch_log.read()) == [("first", 5, 0), ("second", 5, 1)]


def test_totals_can_be_read_as_of_any_batch_across_compactions(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], removed=col("value") == 0
    )
    table.seed(make_dataframe(spark, [("a", 10), ("idle", 1)], KEY_VALUE_SCHEMA))
    batches = [[("a", 1), ("a", 2), ("b", 4)], [("b", -4)], [("b", 7)], []]
    for batch_id, deltas in [*enumerate(batches), (2, batches[2])]:
        table.add(batch_id, make_dataframe(spark, deltas, KEY_VALUE_SCHEMA))

    assert collect_sorted_rows(table.read(0)) == [("a", 13), ("b", 4), ("idle", 1)]
    assert collect_sorted_rows(table.read(1)) == [("a", 13), ("idle", 1)]
    assert collect_sorted_rows(table.read()) == [("a", 13), ("b", 7), ("idle", 1)]
    assert collect_sorted_rows(table.before_and_after(0)) == [
        ("a", -1, 10),
        ("a", 1, 13),
        ("b", 1, 4),
    ]
    assert collect_sorted_rows(table.before_and_after(1)) == [("b", -1, 4)]
    assert all("compacted" in path for path in table.read().inputFiles())


def test_compaction_limits_scanned_directories_without_rewriting_unchanged_rows(
    spark, tmp_path
):
    table = UpsertTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], removed=col("value") == 0
    )
    table.upsert(0, make_dataframe(spark, [("idle", 1), ("gone", 1)], KEY_VALUE_SCHEMA))
    for batch_id in range(1, 7):
        tombstones = [("gone", 0)] if batch_id == 4 else []
        table.upsert(
            batch_id,
            make_dataframe(spark, [("busy", batch_id), *tombstones], KEY_VALUE_SCHEMA),
        )

    assert collect_sorted_rows(table.read()) == [("busy", 6), ("idle", 1)]
    scanned_dirs = {
        re.search(r"\w+/batch_id=\d+", path)[0] for path in table.read().inputFiles()
    }
    assert scanned_dirs == {
        "compacted/batch_id=3",
        "compacted/batch_id=5",
        "changes/batch_id=6",
    }
    compacted_df = BatchLog(spark, f"{tmp_path}/compacted", KEY_VALUE_SCHEMA).batch(5)
    assert collect_sorted_rows(compacted_df) == [("busy", 5), ("gone", 0)]


def test_versioned_table_ignores_stale_rows_and_retains_superseded_versions(
    spark, tmp_path
):
    table = UpsertTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], version_by="value"
    )
    for batch_id, versions in enumerate([[1, 3], [5], [2], [7, 9]]):
        table.upsert(
            batch_id,
            make_dataframe(
                spark, [("a", version) for version in versions], KEY_VALUE_SCHEMA
            ),
        )
    keys_df = make_dataframe(spark, [("a",)], "key string")

    assert collect_sorted_rows(table.read(2)) == [("a", 5)]
    assert collect_sorted_rows(table.before_and_after(2)) == [("a", -1, 5), ("a", 1, 5)]
    assert [v for _, v in collect_sorted_rows(table.versions_since(4, 3, keys_df))] == [
        3,
        5,
        7,
        9,
    ]
    assert [v for _, v in collect_sorted_rows(table.versions_since(8, 3, keys_df))] == [
        7,
        9,
    ]


def test_streaming_job_processes_new_files_until_stopped(spark, tmp_path):
    source = append_log_file(tmp_path / "lines", [(1, None, "tick")])
    output, quarantine, state = folder_paths(tmp_path, "counts", "quarantine", "state")
    trigger = TriggerConfig("100 milliseconds", stop=threading.Event())
    original_conf = spark.conf.getAll
    changelog = counts.count_table(spark, output).changes

    with ThreadPoolExecutor() as pool:
        job = pool.submit(
            counts.stream_counts, spark, source, output, quarantine, state, pace=trigger
        )
        try:
            for batch_id in (0, 1):
                deadline = time.monotonic() + 120
                while not changelog.has(batch_id) and time.monotonic() < deadline:
                    time.sleep(0.1)
                if batch_id == 0:
                    append_log_file(tmp_path / "lines", [(2, None, "tick tock")])
        finally:
            trigger.stop.set()

    assert collect_sorted_rows(job.result()) == [("tick", 2), ("tock", 1)]
    assert spark.streams.active == []
    assert spark.conf.getAll == original_conf


def test_rejects_output_and_state_from_different_runs(spark, tmp_path):
    source = append_log_file(tmp_path / "lines", [(1, None, "tick")])
    output, quarantine, state, new_dir = folder_paths(
        tmp_path, "counts", "quarantine", "state", "new"
    )
    counts.stream_counts(spark, source, output, quarantine, state)

    for mismatched_paths in (
        (new_dir, quarantine, state),
        (output, new_dir, state),
        (output, quarantine, new_dir),
    ):
        with pytest.raises(ValueError, match="not from the same run"):
            counts.stream_counts(spark, source, *mismatched_paths)


def test_work_dir_is_under_shared_checkpoint_dir(spark):
    assert work_folder(spark, "job").startswith(spark.conf.get("spark.checkpoint.dir"))

    cluster_spark = mock.Mock()
    cluster_spark.conf.get.return_value = (
        cluster_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        work_folder(cluster_spark, "job")
