"""Tests for the banking jobs on small logs. All accounts and corrupt records are synthetic."""

import json
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from streamtables.plans.banking import (
    balance_groups,
    balances,
    expected_sql,
    live_balances,
    overdrafts,
    publishing,
    queries,
    transactions,
)
from streamtables.sources.outputs import Snapshot
from streamtables.sources.readers import read_log, table_path
from streamtables.sources.schemas import TELLER_ENTRY_SCHEMA
from tests.support import (
    assert_matches_sql,
    at,
    crash_on_commit,
    append_log_file,
    folder_paths,
    make_dataframe,
    log,
    collect_sorted_rows,
    run_sql,
    make_transaction,
)

TIME_FIELD = '"time":"1970-01-01T00:00:01Z"'


def test_validation_reports_first_matching_rejection_reason(spark):
    cases = [
        (None, None, "null_key"),
        ("A", None, "null_value"),
        ("A", "", "not_json_object"),
        ("A", make_transaction(1).replace('"', "'"), "not_json_object"),
        ("A", make_transaction(1)[:-1], "not_json_object"),
        ("A", make_transaction("01"), "not_json_object"),
        ("A", make_transaction(1).replace("TESTER", "raw\ttab"), "not_json_object"),
        ("A", f"[{make_transaction(1)}]", "not_json_object"),
        ("A", "{}", "no_amount"),
        ("A", f'{{"Amount":1,{TIME_FIELD}}}', "no_amount"),
        ("A", '{"amount":null}', "no_time"),
        ("A", '{"amount":1,"time":null}', "bad_time"),
        ("A", make_transaction(1, "2020-01-01"), "bad_time"),
        ("", f'{{"amount":{{"x":1,"x":2}},{TIME_FIELD}}}', None),
    ]
    records = log(
        spark, [(seq, key, value) for seq, (key, value, _) in enumerate(cases)]
    )
    validated = transactions.validate_transactions(records).drop(
        "ts", "payer", "amount", "made_at"
    )
    assert [row[1:] for row in collect_sorted_rows(validated)] == cases


def test_parsed_fields_are_independent_of_json_layout(spark):
    names = ["A", "", "a,", "x:1", "é🌱", 'q"\\', "time"]
    objects = [
        {"name": n, "amount": -(10**17), "time": "2024-03-04T00:00:00Z"} for n in names
    ]
    payloads = [
        json.dumps(fields, separators=",:", ensure_ascii=False) for fields in objects
    ]
    payloads += [
        json.dumps(dict(reversed(fields.items())), indent=1) for fields in objects
    ]
    payloads += [
        '{"amount":5,"name":5,' + payload[1:] for payload in payloads[: len(names)]
    ]
    records = log(spark, [(seq, "A", payload) for seq, payload in enumerate(payloads)])

    parsed = collect_sorted_rows(
        transactions.valid_transactions(records, "payer", "made_at")
    )
    assert [row[2:] for row in parsed] == [
        (-(10**17), name, at()) for name in names
    ] * 3


def test_strict_mode_fails_on_malformed_value_without_publishing(spark, tmp_path):
    output, quarantine = folder_paths(tmp_path, "balances", "quarantine")
    source = append_log_file(
        tmp_path / "log",
        [(1, "A", make_transaction(1)), (2, None, make_transaction(1))],
    )
    assert (
        transactions.write_quarantine(spark, source, quarantine, strict=True).count()
        == 1
    )

    append_log_file(tmp_path / "log", [(3, "A", "{")])
    with pytest.raises(Exception, match="seq 3: not_json_object"):
        balances.backfill_balances(spark, source, output, quarantine, strict=True)
    assert not Snapshot(spark, output).exists()


@pytest.mark.parametrize(
    "job", [balances.backfill_balances, transactions.write_typed_table]
)
def test_batch_jobs_quarantine_every_rejected_record_once(
    spark, sample_dir, tmp_path, job
):
    output, quarantine = folder_paths(tmp_path, "output", "quarantine")
    job(spark, table_path(sample_dir, "transaction_log"), output, quarantine)
    quarantined = Snapshot(spark, quarantine).read().drop("ts")
    assert_matches_sql(quarantined, sample_dir, expected_sql.REJECTED_TRANSACTIONS)


def test_late_transaction_updates_balance_and_keeps_max_event_time(spark, tiny_slices):
    records = [
        (1, "ADA", make_transaction(100, "2024-03-04T00:00:02Z")),
        (2, "ADA", make_transaction(50, "2024-03-04T00:00:01Z")),
        (2, "ADA", make_transaction(50, "2024-03-04T00:00:01Z")),
        (3, "ADA", make_transaction(-200, "2024-03-04T00:00:03.123999Z")),
        (4, "BO", make_transaction(2**31, "1969-12-31T00:00:00Z")),
        (5, None, make_transaction(9)),
    ]
    assert collect_sorted_rows(balances.changelog(log(spark, records))) == [
        (1, "ADA", 100, 1, 100, at(seconds=2)),
        (2, "ADA", 50, 2, 150, at(seconds=2)),
        (3, "ADA", -200, 3, -50, at(seconds=3.123)),
        (4, "BO", 2**31, 1, 2**31, datetime(1970, 1, 1)),
    ]


def test_updates_are_published_exactly_once_despite_crash_before_or_after_commit(
    spark, tmp_path
):
    output, quarantine, state = folder_paths(
        tmp_path, "balances", "quarantine", "state"
    )
    changelog = live_balances.balance_table(spark, output).changes

    def run_stream(records):
        source = (
            append_log_file(tmp_path / "log", records)
            if records
            else str(tmp_path / "log")
        )
        live_balances.stream_balances(spark, source, output, quarantine, state)

    first_batch = [(1, "ADA", make_transaction(5)), (2, "ADA", "cut {")]
    with crash_on_commit(after=False):
        run_stream(first_batch)
    assert collect_sorted_rows(changelog.read()) == []
    run_stream([])
    with crash_on_commit(after=True):
        run_stream([*first_batch, (3, "ADA", make_transaction(5))])
    run_stream([])

    assert collect_sorted_rows(changelog.read().select("batch_id", "balance_json")) == [
        (0, '{"count":1,"balance":5,"time":"2024-03-04T10:00:00Z"}'),
        (1, '{"count":2,"balance":10,"time":"2024-03-04T10:00:00Z"}'),
    ]
    assert collect_sorted_rows(read_log(spark, quarantine).select("seq")) == [(2,)]


def test_emptied_band_is_published_with_zero_totals(spark, tmp_path):
    output, state = folder_paths(tmp_path, "bands", "state")
    for record in (
        (1, "ADA", make_transaction(999)),
        (2, "ADA", make_transaction(-1000)),
    ):
        source = append_log_file(tmp_path / "log", [record])
        bands = balance_groups.stream_bands(spark, source, output, state)

    assert collect_sorted_rows(bands) == [(-1000, 1, -1)]
    changelog = balance_groups.band_table(spark, output).changes
    assert collect_sorted_rows(changelog.batch(1)) == [(-1000, 1, -1), (0, 0, 0)]


def test_stream_resumes_from_snapshot_without_replaying_history(spark, tmp_path):
    history = [(1, "ADA", make_transaction(5)), (2, "IDLE", make_transaction(7))]
    recent = [(3, "ADA", make_transaction(1), at(days=10))]
    snapshot, output, state = folder_paths(tmp_path, "snapshot", "balances", "state")
    live_balances.write_snapshot(
        spark, append_log_file(tmp_path / "all", history + recent), snapshot
    )

    def resume_stream(records):
        source = append_log_file(tmp_path / "recent", records)
        return live_balances.resume_from_snapshot(
            spark, source, snapshot, output, state
        )

    with crash_on_commit("changes", after=True):
        resume_stream(recent)
    new_records = [
        (4, "ADA", make_transaction(2), at(days=11)),
        (5, "NEW", make_transaction(3), at(days=30)),
    ]
    live_balances.write_snapshot(
        spark, append_log_file(tmp_path / "all", new_records), snapshot
    )
    assert collect_sorted_rows(resume_stream([history[0], *recent, *new_records])) == [
        ("ADA", 1, 5, 3, 8),
        ("IDLE", 1, 7, 1, 7),
        ("NEW", 0, 0, 1, 3),
    ]


def test_rapid_updates_are_coalesced_with_correct_running_totals(spark, tmp_path):
    output, state = folder_paths(tmp_path, "updates", "state")
    for minutes_by_seq in ({1: 0, 2: 9, 3: 10, 4: 3}, {4: 3, 5: 12, 6: 25, 7: 26}):
        records = [
            (seq, "ADA", make_transaction(seq), at(minutes=m))
            for seq, m in minutes_by_seq.items()
        ]
        source = append_log_file(tmp_path / "log", records)
        updates = live_balances.stream_coalesced_updates(spark, source, output, state)

    assert collect_sorted_rows(
        updates.select("seq", "merged_count", "txn_count", "balance")
    ) == [
        (2, 2, 2, 3),
        (4, 2, 4, 10),
        (5, 1, 5, 15),
        (7, 2, 7, 28),
    ]


def test_coalesced_updates_are_subset_of_changelog_and_count_every_row(
    spark, sample_dir
):
    columns = ["seq", "account", "txn_count", "balance", "last_time"]
    changelog = collect_sorted_rows(
        run_sql(sample_dir, expected_sql.RUNNING_BALANCES).select(columns)
    )
    updates = queries.stream_coalesced_changelog(spark, sample_dir)

    assert set(collect_sorted_rows(updates.select(columns))) < set(changelog)
    assert collect_sorted_rows(updates.groupBy().sum("merged_count")) == [
        (len(changelog),)
    ]


def test_overdraft_rule_is_configurable(spark):
    records = log(
        spark,
        [(n, "ADA", make_transaction(x)) for n, x in enumerate([100, -150, 0, -100])],
    )
    assert collect_sorted_rows(overdrafts.guarded_balances(records)) == [
        ("ADA", 0, 3, 1, 1)
    ]
    lenient_rule = overdrafts.decline_below(-40, opening_balance=10)
    assert collect_sorted_rows(overdrafts.guarded_balances(records, lenient_rule)) == [
        ("ADA", -40, 3, 1, 3)
    ]


def test_append_entries_is_idempotent(spark, tmp_path):
    entries = [
        (1, "ADA", 5, at()),
        (1, "ADA", 5, at()),
        (2, "ADA", 5, at()),
        (3, None, 1, at()),
    ]
    for batch in (entries[:2], entries, entries, []):
        written = publishing.append_entries(
            make_dataframe(spark, batch, TELLER_ENTRY_SCHEMA), str(tmp_path)
        )

    assert collect_sorted_rows(written.select("seq")) == [(1,), (2,), (3,)]
    assert collect_sorted_rows(transactions.valid_transactions(written)) == [
        (1, "ADA", 5),
        (2, "ADA", 5),
    ]


def test_random_transactions_are_uniform_and_depend_only_on_seed_and_seq(
    spark, medium_dir
):
    rows = collect_sorted_rows(queries.generate_transactions(spark, medium_dir))
    seqs, accounts, amounts, times = zip(*rows)

    assert seqs == tuple(range(1, 15_001))
    assert (
        times[0]
        == datetime(2024, 1, 1)
        == times[-1] - timedelta(milliseconds=100 * 14_999)
    )
    assert (min(amounts), max(amounts)) == (1, 1000)
    bucket_counts = Counter(zip(accounts, ((amount - 1) // 100 for amount in amounts)))
    assert len(bucket_counts) == 60
    assert all(abs(count - 250) < 5 * 250**0.5 for count in bucket_counts.values())
    assert (
        collect_sorted_rows(publishing.random_transactions(spark, 50, seed=42))
        == rows[:50]
    )
    assert (
        collect_sorted_rows(publishing.random_transactions(spark, 50, seed=43))
        != rows[:50]
    )


@pytest.mark.parametrize("tables", ["sample_dir", "medium_dir"])
def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    amounts_by_day = defaultdict(list)
    sql = f"SELECT ts, amount FROM ({expected_sql.VALID_TRANSACTIONS})"
    for sent_at, amount in collect_sorted_rows(run_sql(data_dir, sql)):
        amounts_by_day[sent_at.date()].append(amount)
    result = collect_sorted_rows(queries.approx_amount_quantiles(spark, data_dir))

    assert [row[:2] for row in result] == [
        (day, p) for day in amounts_by_day for p in (1, 25, 50, 75, 99)
    ]
    for day, percentile, count, estimate in result:
        assert count == len(amounts_by_day[day])
        assert estimate in amounts_by_day[day]
        assert (
            sum(a < estimate for a in amounts_by_day[day])
            <= (percentile / 100 + 0.005) * count + 1
        )
        assert (
            sum(a <= estimate for a in amounts_by_day[day])
            >= (percentile / 100 - 0.005) * count - 1
        )
