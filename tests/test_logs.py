"""Tests for the output layout of the log jobs."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq

from streamtables.plans.banking.balances import backfill_balances
from streamtables.plans.logs import delivery, wire
from streamtables.session import session_settings
from streamtables.sources.outputs import Snapshot
from streamtables.sources.readers import table_path
from tests.support import crash_on_commit, folder_paths, collect_sorted_rows, run_sql


def test_text_files_are_ingested_once_with_any_line_ending(spark, tmp_path):
    input_dir, (output, state) = tmp_path / "inbox", folder_paths(
        tmp_path, "log", "state"
    )
    input_dir.mkdir()
    for name, content in (("first.txt", "a\r\n\n É \rb\n"), ("second.txt", "a")):
        (input_dir / name).write_bytes(content.encode())
        records_df = delivery.stream_text_files(spark, str(input_dir), output, state)
    expected = [
        (seq, None, line) for seq, line in enumerate(["a", "", " É ", "b", "a"], 1)
    ]
    assert (
        collect_sorted_rows(records_df.select("seq", "rec_key", "rec_value"))
        == expected
    )


def test_split_file_preserves_line_order_after_retry(spark, tmp_path):
    input_dir, (output, state) = tmp_path / "inbox", folder_paths(
        tmp_path, "log", "state"
    )
    input_dir.mkdir()
    (input_dir / "long.txt").write_text("".join(f"{n}\n" for n in range(1, 5001)))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "3k"}):
        with crash_on_commit(after=False):
            delivery.stream_text_files(spark, str(input_dir), output, state)
        records_df = delivery.stream_text_files(spark, str(input_dir), output, state)
    numbered_df = records_df.select("seq", "line_no", "rec_value")
    assert collect_sorted_rows(numbered_df) == [(n, n, str(n)) for n in range(1, 5001)]


def test_shards_are_partitioned_by_key_and_sorted_by_offset(
    spark, sample_dir, tmp_path
):
    source = table_path(sample_dir, "purchase_log")
    sharded_df = delivery.write_shards(spark, source, str(tmp_path), shards=3)
    expected = collect_sorted_rows(
        run_sql(sample_dir, "SELECT DISTINCT * FROM purchase_log")
    )
    assert collect_sorted_rows(sharded_df.drop("shard", "log_offset")) == expected

    shard_assignments = collect_sorted_rows(
        sharded_df.select("rec_key", "shard").dropna().distinct()
    )
    assert len(shard_assignments) == len(dict(shard_assignments))
    assert (
        min(Counter(shard for _, shard in shard_assignments).values())
        >= len(shard_assignments) / 5
    )
    for shard in range(3):
        shard_dir = Path(Snapshot(spark, str(tmp_path)).folder(0), f"shard={shard}")
        shard_data = pq.read_table(sorted(shard_dir.glob("*.parquet"))).to_pydict()
        assert shard_data["log_offset"] == list(range(len(shard_data["seq"])))
        assert shard_data["seq"] == sorted(shard_data["seq"])


def test_decoded_and_quarantined_records_reconstruct_dump(spark, sample_dir, tmp_path):
    sources = table_path(sample_dir, "wire_records"), table_path(
        sample_dir, "topic_settings"
    )
    output, quarantine = folder_paths(tmp_path, "typed", "quarantine")
    wire.decode_dump(spark, *sources, output, quarantine)

    raw_columns = [*wire.RECORD_ID_COLUMNS, "key_bytes", "value_bytes"]
    restored = collect_sorted_rows(
        Snapshot(spark, quarantine).read().select(raw_columns)
    )
    for record in Snapshot(spark, output).read().collect():
        key, text = (
            None if t is None else t.encode()
            for t in (record.rec_key, record.text_value)
        )
        value = (
            text
            if record.long_value is None
            else record.long_value.to_bytes(8, signed=True)
        )
        restored.append((record.topic, record.shard, record.log_offset, key, value))
    dump = run_sql(
        sample_dir, f"SELECT DISTINCT {', '.join(raw_columns)} FROM wire_records"
    )
    assert sorted(restored) == collect_sorted_rows(dump)


def test_compact_dump_is_idempotent(spark, sample_dir, tmp_path):
    settings, (first_output, second_output) = table_path(
        sample_dir, "topic_settings"
    ), folder_paths(tmp_path, "1", "2")
    compacted_df = wire.compact_dump(
        spark, table_path(sample_dir, "wire_records"), settings, first_output
    )

    assert Path(
        Snapshot(spark, first_output).folder(0), "topic=meter-readings"
    ).is_dir()
    assert collect_sorted_rows(
        wire.compact_dump(spark, first_output, settings, second_output)
    ) == collect_sorted_rows(compacted_df)


def test_unpacked_topic_is_readable_by_downstream_job(spark, sample_dir, tmp_path):
    sources = table_path(sample_dir, "wire_records"), table_path(
        sample_dir, "topic_settings"
    )
    logs_dir, output, quarantine = folder_paths(
        tmp_path, "logs", "balances", "quarantine"
    )
    unpacked_df = wire.unpack_dump(spark, *sources, logs_dir).filter(
        "topic = 'ledger-moves'"
    )
    balances_df = backfill_balances(
        spark, f"{logs_dir}/topic=ledger-moves", output, quarantine
    )

    (txn_count,) = balances_df.groupBy().sum("txn_count").first()
    assert (
        0
        < txn_count
        == unpacked_df.count() - Snapshot(spark, quarantine).read().count()
    )
