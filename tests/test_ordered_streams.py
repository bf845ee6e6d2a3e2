"""Tests that order-dependent streams sort records from unordered files and detect late arrivals."""

import random
import threading
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import get, split

from streamtables.plans.banking.overdrafts import declined_log, stream_declines
from streamtables.plans.logs.delivery import relay_to_topic, topic_log
from streamtables.plans.purchases import live_enrichment
from streamtables.streaming.runs import TriggerConfig
from tests.support import (
    crash_on_commit,
    append_log_file,
    folder_paths,
    collect_sorted_rows,
    make_transaction,
)
from tests.test_enrichment import (
    EXPECTED_AS_OF_ARRIVAL,
    PROFILES,
    PURCHASES,
    run_enrichment_job,
)


def write_shuffled_records(log_dir, records):
    """Write records to three files in random order, duplicating every third record."""
    shuffled = random.Random(0).sample(
        records + records[::3], len(records + records[::3])
    )
    return [
        append_log_file(log_dir, shuffled[file_index::3]) for file_index in range(3)
    ][0]


@pytest.mark.parametrize("ranges", [1, 3, 6])
def test_fold_is_independent_of_range_count_and_processes_each_range_once(
    spark, tmp_path, ranges
):
    rng = random.Random(1)
    balances = {"A": 0, "B": 0}
    records = []
    expected = []
    for seq in range(60):
        account = rng.choice("AB")
        amount = rng.randint(-9, 7)
        records.append((seq, account, make_transaction(amount)))
        if balances[account] + amount < 0:
            expected.append((seq, account, amount, balances[account]))
        else:
            balances[account] += amount
    paths = write_shuffled_records(tmp_path / "log", records), *folder_paths(
        tmp_path, "declined", "state"
    )
    trigger_config = TriggerConfig(files_per_batch=1, rows_per_range=60 // ranges)

    with crash_on_commit("steps", after=True):
        stream_declines(spark, *paths, pace=trigger_config)
    assert len(declined_log(spark, paths[1]).batch_ids()) == 1
    assert (
        collect_sorted_rows(stream_declines(spark, *paths, pace=trigger_config))
        == expected
    )
    assert len(list(tmp_path.glob("declined/batch_id=*/attempt=*"))) == ranges


def test_late_record_fails_job_unless_accept_late_is_set(spark, tmp_path):
    def append_and_run(seq, account, amount, **options):
        source = append_log_file(
            tmp_path / "log", [(seq, account, make_transaction(amount))]
        )
        return stream_declines(
            spark,
            source,
            *folder_paths(tmp_path, "out", "state"),
            pace=TriggerConfig(**options),
        )

    append_and_run(5, "A", 10)
    append_and_run(4, "B", 10)
    with pytest.raises(ValueError, match="'A' at seq 3 came after"):
        append_and_run(3, "A", -20)
    assert collect_sorted_rows(append_and_run(5, "A", 10, accept_late=True)) == [
        (3, "A", -20, 10)
    ]


def test_rejects_output_and_state_from_different_runs(spark, tmp_path):
    source = append_log_file(tmp_path / "log", [(1, "A", make_transaction(-1))])
    output, state, new_dir = folder_paths(tmp_path, "declined", "state", "new")
    stream_declines(spark, source, output, state)
    for mismatched_paths in ((output, new_dir), (new_dir, state)):
        with pytest.raises(ValueError, match="not from the same run"):
            stream_declines(spark, source, *mismatched_paths)


def test_enrichment_processes_both_logs_by_range_and_detects_late_profile(
    spark, tmp_path
):
    write_shuffled_records(tmp_path / "purchases", PURCHASES)
    write_shuffled_records(tmp_path / "profiles", PROFILES)
    job = live_enrichment.stream_in_step
    enriched_df = run_enrichment_job(
        job,
        spark,
        tmp_path,
        [],
        [],
        pace=TriggerConfig(files_per_batch=2, rows_per_range=4),
    )
    assert (
        collect_sorted_rows(enriched_df.select("log_name", "seq", "enriched"))
        == EXPECTED_AS_OF_ARRIVAL
    )

    with pytest.raises(ValueError, match="'bo' at seq 3 came after"):
        run_enrichment_job(
            job, spark, tmp_path, [], [PROFILES[0], (3, "bo", "First=Bo")]
        )


@pytest.mark.parametrize("way", ["in_step", "after_catch_up", "unsynchronised"])
def test_enrichment_joins_on_derived_key_and_preserves_record_key(spark, tmp_path, way):
    job = getattr(live_enrichment, f"stream_{way}")
    join_key = get(split("rec_value", ":"), 1)
    purchases = [(2, "bo", "for:ada"), (3, "ada", "plain")]
    enriched_df = run_enrichment_job(
        job, spark, tmp_path, purchases, PROFILES[:1], lookup_key=join_key
    )
    assert collect_sorted_rows(enriched_df.drop("enriched")) == [
        ("inner", 2, "bo", 1),
        ("left", 2, "bo", 1),
        ("left", 3, "ada", None),
    ]


def test_relay_runs_continuously_and_keeps_each_key_ordered_in_one_shard(
    spark, tmp_path
):
    records = [
        (seq, ["a", "", None][seq % 3], [None, "", "é", "v"][seq % 4])
        for seq in range(24)
    ]
    source, (topic, state) = write_shuffled_records(
        tmp_path / "log", records[:16]
    ), folder_paths(tmp_path, "t", "s")
    trigger_config = TriggerConfig(
        "100 milliseconds", stop=threading.Event(), rows_per_range=8
    )

    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 120
        while not (
            topic_log(spark, topic).has(batch_id)
            or future.done()
            or time.monotonic() > deadline
        ):
            time.sleep(0.1)

    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            relay_to_topic, spark, source, topic, state, pace=trigger_config
        )
        try:
            wait_for_batch(1)
            append_log_file(tmp_path / "log", records[10:])
            wait_for_batch(2)
        finally:
            trigger_config.stop.set()

    published = collect_sorted_rows(
        future.result().select("seq", "key_bytes", "value_bytes", "shard", "log_offset")
    )
    expected = [
        (n, *(None if t is None else t.encode() for t in texts))
        for n, *texts in records
    ]
    assert [row[:3] for row in published] == expected
    for key in (b"a", b""):
        shards, offsets = zip(*(row[3:] for row in published if row[1] == key))
        assert len(set(shards)) == 1 and list(offsets) == sorted(set(offsets))
