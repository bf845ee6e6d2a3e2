"""Tests for compaction, merges and streaming upserts of the profile table."""

from streamtables.plans.profiles import current
from streamtables.sources.outputs import Snapshot
from tests.support import append_log_file, folder_paths, log, collect_sorted_rows

RECORDS = [
    (1, "ada", "a1"),
    (2, "ada", "a2"),
    (3, "bo", "b1"),
    (6, "bo", None),
    (7, None, "lost"),
]


def test_compaction_is_idempotent_and_preserves_current_profiles(spark, tmp_path):
    first_output, second_output, purged_output = folder_paths(
        tmp_path, "once", "twice", "purged"
    )
    compacted_df = current.compact_log(
        spark, append_log_file(tmp_path / "log", RECORDS), first_output
    )

    assert collect_sorted_rows(compacted_df.drop("ts")) == [
        ("ada", 2, "a2"),
        ("bo", 6, None),
    ]
    assert collect_sorted_rows(
        current.compact_log(spark, first_output, second_output)
    ) == collect_sorted_rows(compacted_df)
    assert collect_sorted_rows(current.live_profiles(compacted_df)) == [
        ("ada", 2, "a2")
    ]
    assert (
        current.compact_log(
            spark, first_output, purged_output, purge_deletes=True
        ).count()
        == 1
    )


def test_merge_ignores_stale_records_and_is_idempotent(spark, tmp_path):
    table = Snapshot(spark, str(tmp_path))
    current.merge_records(
        table, log(spark, [*RECORDS, (8, "cy", "c1"), (9, "di", None)])
    )
    updates = [
        (4, "bo", "stale"),
        (10, "ada", "a2"),
        (11, "cy", None),
        (12, "di", ""),
        (13, "ed", None),
    ]

    assert collect_sorted_rows(current.merge_records(table, log(spark, updates))) == [
        ("ada", 10, "a2", "updated"),
        ("bo", 6, None, "kept"),
        ("cy", 11, None, "deleted"),
        ("di", 12, "", "inserted"),
        ("ed", 13, None, "absent"),
    ]
    merged_rows = collect_sorted_rows(table.read())
    rerun_df = current.merge_records(table, log(spark, updates))
    assert collect_sorted_rows(rerun_df.select("outcome").distinct()) == [("kept",)]
    assert collect_sorted_rows(table.read()) == merged_rows


def test_stale_stream_records_do_not_overwrite_or_restore_profiles(spark, tmp_path):
    output, state = folder_paths(tmp_path, "table", "state")
    for records in (
        RECORDS,
        [(0, "ada", "stale"), (5, "bo", "stale")],
        [(4, "bo", "stale")],
    ):
        profiles_df = current.stream_table(
            spark, append_log_file(tmp_path / "log", records), output, state
        )
        assert collect_sorted_rows(profiles_df) == [("ada", 2, "a2")]
