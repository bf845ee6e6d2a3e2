"""Tests that temporal joins give exact results with few input scans. All records are synthetic."""

import json
import random
from collections import defaultdict

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from streamtables.operators.joins import asof_join
from streamtables.operators.running import last_non_null, with_running
from streamtables.operators.slices import MIN_ROWS_SETTING, plan_slices
from streamtables.plans.banking import payers
from streamtables.plans.purchases import live_enrichment, payments
from streamtables.session import session_settings
from streamtables.streaming.joins import stream_with_versions
from streamtables.streaming.runs import TriggerConfig, StreamRun
from tests.support import (
    at,
    crash_on_commit,
    append_log_file,
    folder_paths,
    make_dataframe,
    log,
    collect_sorted_rows,
    make_transaction,
)

pytestmark = pytest.mark.usefixtures("tiny_slices")


@pytest.fixture
def plans(monkeypatch, tmp_path):
    """Capture the optimised plans of Parquet writes, keyed by log path relative to `tmp_path`."""
    plans_by_log = defaultdict(list)
    original_write = DataFrameWriter.parquet

    def capture_plan(writer, path, **options):
        log_name = path.removeprefix(f"{tmp_path}/").partition("/batch_id=")[0]
        plans_by_log[log_name].append(
            writer._df._jdf.queryExecution().optimizedPlan().toString()
        )
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan)
    return plans_by_log


@pytest.fixture
def timelines(monkeypatch):
    """Capture each timeline DataFrame that an as-of join samples, shuffles and sorts."""
    captured = []

    def capture_timeline(timeline_df, *args, **kwargs):
        captured.append(timeline_df)
        return with_running(timeline_df, *args, **kwargs)

    monkeypatch.setattr("streamtables.operators.joins.with_running", capture_timeline)
    return captured


def run_join_job(job, spark, base_dir, left_records, right_records, **options):
    sources = append_log_file(base_dir / "facts", left_records), append_log_file(
        base_dir / "others", right_records
    )
    return job(spark, *sources, *folder_paths(base_dir, "out", "state"), **options)


def test_asof_join_forward_fills_version_across_fact_only_slices(spark):
    facts = [
        (seq, key, "item") for seq in range(200) for key in ("hot", "unknown", None)
    ]
    versions = [
        (50, "hot", "x"),
        (51, "hot", ""),
        (120, "hot", None),
        (10, None, "keyless"),
    ]
    joined_df = asof_join(
        log(spark, facts + facts[::7]), {"version": log(spark, versions * 2)}
    )

    def find_version_as_of(seq, key):
        return max(
            (
                n
                for n, version_key, _ in versions
                if key and version_key == key and n <= seq
            ),
            default=None,
        )

    assert collect_sorted_rows(joined_df.select("seq", "rec_key", "version.seq")) == [
        (seq, key, find_version_as_of(seq, key))
        for seq in range(200)
        for key in (None, "hot", "unknown")
    ]


def test_payer_join_scans_pending_transactions_once(spark, tmp_path, plans):
    txns = [(seq, "A", make_transaction(1), at(minutes=seq)) for seq in range(60)]
    edge_cases = [
        (60, None, make_transaction(1)),
        (61, "A", None),
        (62, "A", ""),
        (63, "", '{"name":7}'),
    ]
    profiles = [(1, "tester", "", at(minutes=10)), (2, "tester", None, at(minutes=40))]
    profiles += [profiles[0], (3, None, "keyless")]
    enriched_df = run_join_job(
        payers.stream_with_payers,
        spark,
        tmp_path,
        txns + edge_cases + txns[::5],
        profiles,
    )

    assert collect_sorted_rows(enriched_df.select("seq", "profile_seq")) == [
        (seq, 1 if 10 <= seq < 40 else None) for seq in [*range(60), 62, 63]
    ]
    (plan,) = plans["out"]
    assert (
        sum("Relation" in line and "own_key" in line for line in plan.splitlines()) == 1
    )


def test_backlog_size_does_not_require_a_scan(spark, tmp_path, monkeypatch):
    for method_name in ("count", "agg"):
        monkeypatch.setattr(
            type(spark.range(0)), method_name, lambda *_: pytest.fail("It was scanned.")
        )
    txns = [(seq, "A", make_transaction(1)) for seq in range(20)]
    enriched_df = run_join_job(
        payers.stream_with_payers, spark, tmp_path, txns * 2, [(7, "tester", "x")]
    )
    assert collect_sorted_rows(enriched_df.select("seq", "profile_seq")) == [
        (seq, 7) for seq in range(20)
    ]


def test_step_size_is_exact_when_one_timestamp_spans_multiple_ranges(spark, tmp_path):
    records = [
        (seq, "a", "item", at(minutes=min(seq, 10) + max(seq - 38, 0)))
        for seq in range(49)
    ]
    sources = append_log_file(tmp_path / "facts", records), append_log_file(
        tmp_path / "table", [(1, "a", "x")]
    )
    sizes = []

    def capture_size(facts_df, versions_df, step, size):
        sizes.append((size, facts_df.count() + versions_df.count()))

    with StreamRun(
        spark, str(tmp_path / "state"), TriggerConfig(rows_per_range=10)
    ) as stream:
        stream_with_versions(stream, *sources, capture_size, [], at="ts")
    assert sizes == [(10, 10), (31, 31), (11, 11)]


def test_stream_resumes_from_state_without_size_metadata(spark, tmp_path):
    job = payers.stream_with_payers
    txns = [(1, "A", make_transaction(1), at(minutes=5))]
    with crash_on_commit("arrived", after=True):
        run_join_job(job, spark, tmp_path, txns, [(7, "tester", "x")])
    with crash_on_commit("ranges", after=True):
        run_join_job(job, spark, tmp_path, [], [])
    (commit_marker,) = tmp_path.glob("state/ranges/_committed*/0.json")
    metadata = json.loads(commit_marker.read_text())
    assert metadata["notes"].pop("sizes") == [2]
    commit_marker.write_text(json.dumps(metadata))
    commit_marker.with_name(".0.json.crc").unlink(missing_ok=True)

    assert collect_sorted_rows(
        run_join_job(job, spark, tmp_path, txns, []).select("seq", "profile_seq")
    ) == [(1, 7)]
    with pytest.raises(ValueError, match="'tester' at ts .* came after"):
        run_join_job(job, spark, tmp_path, [], [(8, "tester", "y", at(minutes=5))])


@pytest.mark.parametrize(
    ("slice_rows", "forward"), [(2, False), (2, True), (1000, False)]
)
def test_asof_join_finds_previous_and_next_versions_in_one_sort(
    spark, slice_rows, forward
):
    rng = random.Random(2)
    keys = ["hot"] * 5 + ["warm", "", None]
    facts = [(seq, rng.choice([*keys, "unknown"]), "item") for seq in range(400)]
    version_seqs = sorted(rng.sample(range(60, 340), 30))
    versions = [
        (seq, rng.choice(keys), rng.choice(["v", "", None])) for seq in version_seqs
    ]

    def find_adjacent_versions(seq, key):
        candidates = [
            n
            for n, version_key, _ in versions
            if key is not None and version_key == key
        ]
        prev_seq = max(
            (n for n in candidates if n < seq or (n == seq and not forward)),
            default=None,
        )
        next_seq = min(
            (n for n in candidates if n > seq or (n == seq and forward)), default=None
        )
        return (seq, next_seq, prev_seq) if forward else (seq, prev_seq, next_seq)

    spill_settings = {
        "spark.sql.windowExec.buffer.in.memory.threshold": "5",
        "spark.sql.windowExec.buffer.spill.threshold": "100",
    }
    with session_settings(spark, {MIN_ROWS_SETTING: str(slice_rows), **spill_settings}):
        inputs = log(spark, facts + facts[::9]), {"version": log(spark, versions * 2)}
        joined_df = asof_join(*inputs, forward=forward, following={"other": "version"})
        actual = collect_sorted_rows(
            joined_df.select("seq", "version.seq", "other.seq")
        )
        plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert actual == [find_adjacent_versions(seq, key) for seq, key, _ in facts]
    assert sum("Window [" in line and "_at#" in line for line in plan.splitlines()) == 1


def test_next_non_null_value_is_found_across_slices(spark):
    values = {30: 1, 31: 2, 70: 3}
    df = make_dataframe(
        spark,
        [(None, seq, values.get(seq)) for seq in range(90)],
        "k int, n int, v int",
    )
    slices = plan_slices(df, ["k"], ["n"])
    aggregates = {"known": last_non_null(col("v"))}
    result_df = with_running(df, slices, aggregates, following={"next": "known"})
    expected = [1] * 30 + [2] + [3] * 39 + [None] * 20
    assert collect_sorted_rows(result_df.select("n", "next")) == list(
        enumerate(expected)
    )


def test_earlier_and_later_payments_are_matched_on_one_timeline(
    spark, tmp_path, timelines
):
    purchases = [(seq, "ann", "item", at(minutes=10 * seq)) for seq in range(40)]
    edge_cases = [
        (40, None, "item"),
        (41, "ann", None),
        (42, "", ""),
        (43, "ANN", "item", at(hours=2)),
    ]
    minute_by_seq = {9: 100, 5: 100, 3: 200, 4: 200}
    txns = [
        (seq, "ANN", make_transaction(-seq), at(minutes=minute))
        for seq, minute in minute_by_seq.items()
    ]
    txns += [
        (1, None, make_transaction(-1)),
        (2, "ANN", None),
        (6, "", make_transaction(-6)),
        txns[1],
    ]
    matches_df = run_join_job(
        payments.stream_matches,
        spark,
        tmp_path,
        purchases + edge_cases + purchases[::3],
        txns,
    )

    expected_payment_seqs = [None] * 4 + [5] * 11 + [3] * 12 + [None] * 13
    expected = [*enumerate(expected_payment_seqs), (42, 6), (43, None)]
    assert collect_sorted_rows(matches_df.select("seq", "payment_seq")) == expected
    assert len(timelines) == 1


def test_missing_and_next_profiles_are_found_on_one_timeline(
    spark, tmp_path, timelines
):
    purchases = [(seq, "a", "item") for seq in range(50)]
    edge_cases = [
        (50, None, "item"),
        (51, "", None),
        (52, "", ""),
        (53, "unknown", "item"),
    ]
    profiles = [
        (5, "a", None),
        (10, "a", "x"),
        (20, "a", None),
        (25, "a", None),
        (30, "a", ""),
    ]
    profiles += [(40, "a", None), (60, None, "keyless"), (61, "", "y"), profiles[1]]
    job = live_enrichment.stream_repairs
    repaired_df = run_join_job(
        job, spark, tmp_path, purchases + edge_cases + purchases[::4], profiles
    )

    expected = [
        *((seq, 10) for seq in range(10)),
        *((seq, 30) for seq in range(20, 30)),
        (52, 61),
    ]
    assert collect_sorted_rows(repaired_df.select("seq", "profile_seq")) == expected
    assert len(timelines) == 1


def test_late_profile_repairs_pending_purchases_up_to_its_seq(spark, tmp_path):
    job = live_enrichment.stream_repairs
    purchases = [(seq, "a", "item") for seq in (1, 2, 3)]
    assert collect_sorted_rows(run_join_job(job, spark, tmp_path, purchases, [])) == []
    repaired_df = run_join_job(
        job,
        spark,
        tmp_path,
        purchases,
        [(2, "a", "x")],
        pace=TriggerConfig(accept_late=True),
    )
    assert collect_sorted_rows(repaired_df.select("seq", "profile_seq")) == [
        (1, 2),
        (2, 2),
    ]


def test_deduplicates_rows_with_null_key_and_order_columns(spark):
    df = make_dataframe(spark, [(None, None), (None, 1)] * 2, "k int, n int")
    with session_settings(spark, {MIN_ROWS_SETTING: "1000"}):
        distinct_df = plan_slices(df, ["k"], ["n"]).assign_distinct(df)
    assert collect_sorted_rows(distinct_df.select("k", "n")) == [
        (None, None),
        (None, 1),
    ]
