"""Small test cases with hand-calculated expected results. All accounts and records are synthetic."""

import json
from datetime import date

import pytest

from streamtables.plans.banking import (
    audits,
    balances,
    overdrafts,
    reconciliation,
    repairs,
)
from streamtables.plans.colours import movements
from streamtables.plans.logs import reports, wire
from streamtables.plans.profiles import history
from streamtables.plans.purchases import audits as purchase_audits
from streamtables.plans.purchases import live_enrichment, payments
from streamtables.plans.words import trends
from streamtables.sources.outputs import Snapshot
from streamtables.sources.schemas import TOPIC_SETTINGS_SCHEMA, WIRE_RECORD_SCHEMA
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

PROFILES = [
    (1, "b", None),
    (2, "a", "x"),
    (3, "a", "x"),
    (5, "a", "y"),
    (7, "a", None),
    (9, "a", "x"),
]
PURCHASES = [(1, "a", "p"), (2, "a", "q"), (6, "a", "r"), (8, "a", "s"), (10, "b", "t")]
DUMP = [
    (4, "t", 0, at(seconds=5), b"k", b""),
    (5, "t", 0, at(seconds=1), b"j", b""),
    (9, "t", 0, at(seconds=7), None, None),
    (0, "t", 1, at(seconds=3), b"k", b""),
    (0, "s", 0, at(seconds=5), b"k", b""),
    (2, "s", 0, at(seconds=6), b"k", b""),
]


def make_transaction_records(*amounts):
    return [
        (seq, "A", make_transaction(amount)) for seq, amount in enumerate(amounts, 1)
    ]


@pytest.fixture
def dump(spark):
    settings_df = make_dataframe(
        spark, [("t", "string", "compact")], TOPIC_SETTINGS_SCHEMA
    )
    return make_dataframe(spark, DUMP * 2, WIRE_RECORD_SCHEMA), settings_df


def test_finds_overdraft_episodes(spark):
    episodes_df = overdrafts.find_overdraft_episodes(
        log(spark, make_transaction_records(5, -8, -1, 4, -2, 1))
    )
    assert collect_sorted_rows(episodes_df) == [
        ("A", 2, 2, -4, 4),
        ("A", 5, 2, -2, None),
    ]


def test_daily_statements_group_by_transaction_date(spark):
    records = [
        *make_transaction_records(10, -3),
        (3, "A", make_transaction(-4, "2024-03-01T23:59:59Z")),
    ]
    assert collect_sorted_rows(balances.daily_statements(log(spark, records))) == [
        ("A", date(2024, 3, 1), 1, 0, 0, 4, -4),
        ("A", date(2024, 3, 4), 2, -4, 10, 3, 3),
    ]


def test_audits_detect_double_counting_and_overflow(spark):
    records = make_transaction_records(2**31 - 1, 3, -1)
    assert collect_sorted_rows(audits.find_balance_overflows(log(spark, records))) == [
        ("A", 2, 2**31 + 1, 1 - 2**31)
    ]
    with_duplicates_df = log(spark, [*records, records[1], records[1], records[2]])
    assert collect_sorted_rows(audits.audit_duplicate_impact(with_duplicates_df)) == [
        ("A", 3, 2**31 + 1, 5)
    ]


def test_standings_forward_fill_missing_days_and_use_highest_seq(spark):
    lines = [
        (1, None, "a,red"),
        (2, None, "b,blue", at(days=2)),
        (3, None, "b,green", at(days=1)),
    ]
    standings_df = movements.daily_standings(
        log(spark, [*lines, (4, None, "a,green", at(days=4))])
    )
    daily_counts = [count for _, _, count in collect_sorted_rows(standings_df)]
    assert daily_counts == [0, 0, 1, *[0, 1, 1] * 3, 0, 2, 0]


def test_builds_profile_version_history(spark):
    assert collect_sorted_rows(history.versions(log(spark, PROFILES))) == [
        ("a", 1, "x", 2, 5, "update"),
        ("a", 2, "y", 5, 7, "delete"),
        ("a", 3, "x", 9, None, None),
    ]


def test_finds_profile_drift_and_unmatched_purchases(spark):
    logs = log(spark, PURCHASES), log(spark, PROFILES)
    assert collect_sorted_rows(purchase_audits.find_profile_drift(*logs)) == [
        (1, "a", None, "x", "created"),
        (6, "a", "y", "x", "changed"),
        (8, "a", None, "x", "created"),
    ]
    assert collect_sorted_rows(purchase_audits.find_unmatched_purchases(*logs)) == [
        (1, "a", "p", "not_yet_created"),
        (8, "a", "s", "deleted"),
        (10, "b", "t", "unknown"),
    ]


def test_late_profile_enriches_purchases_from_preceding_hour(spark, tmp_path):
    purchases = [
        (1, "a", "old", at(microseconds=-1)),
        (2, "a", "new"),
        (3, "b", "never"),
    ]
    profiles = [(4, "a", None), (5, "a", "x", at(hours=1)), (6, "a", "y")]
    sources = append_log_file(tmp_path / "purchases", purchases), append_log_file(
        tmp_path / "profiles", profiles
    )
    repaired_df = live_enrichment.stream_repairs(
        spark, *sources, *folder_paths(tmp_path, "out", "state")
    )
    assert collect_sorted_rows(repaired_df) == [
        (2, "a", 5, "Purchase=new,UserInfo=[x]")
    ]


def test_global_seq_orders_by_timestamp_and_preserves_shard_order(dump):
    sequenced_df = wire.assign_global_seq(dump[0]).select(
        "seq", "topic", "shard", "log_offset"
    )
    expected_order = [
        ("t", 1, 0),
        ("s", 0, 0),
        ("t", 0, 4),
        ("t", 0, 5),
        ("s", 0, 2),
        ("t", 0, 9),
    ]
    assert collect_sorted_rows(sequenced_df) == [
        (seq, *record) for seq, record in enumerate(expected_order, 1)
    ]


def test_finds_offset_gaps_and_multi_shard_keys(dump):
    assert collect_sorted_rows(wire.find_offset_gaps(*dump)) == [
        ("s", 0, 1, 1, 1, False),
        ("t", 0, 6, 8, 3, True),
    ]
    assert collect_sorted_rows(
        wire.find_multi_shard_keys(*dump).select("topic", "key_hex")
    ) == [("t", "6B")]


def test_reports_log_health_and_lateness(spark):
    records = [
        (1, "b", "é", at(days=2)),
        (2, "a", None, at(days=2, seconds=-60)),
        (3, None, ""),
    ]
    logs = {"log": log(spark, [*records, records[0]])}
    assert collect_sorted_rows(reports.health_report(logs)) == [
        ("log", 4, 3, 1, 1, 2, "a", 1, 2)
    ]
    assert collect_sorted_rows(reports.lateness_report(logs)) == [
        ("log", "longer", 1, 172_800_000),
        ("log", "minute", 1, 60_000),
        ("log", "on_time", 1, 0),
    ]


def test_late_record_adds_new_trend_and_retracts_existing_trend(spark, tmp_path):
    output, state = folder_paths(tmp_path, "windows", "state")
    for seq, day in enumerate((1, 0)):
        source = append_log_file(
            tmp_path / "lines", [(seq, None, "hot " * 5, at(days=day))]
        )
        trends.stream_trends(spark, source, output, state)
        trending_df = trends.trending_words(
            trends.window_count_table(spark, output).read()
        )
        assert collect_sorted_rows(trending_df) == [
            (at(days=day, hours=h), "hot", 5, 0) for h in (-18, -12, -6, 0)
        ]


def test_withdrawal_closer_in_time_updates_payment_match(spark, tmp_path):
    def append_batch_and_run(purchases, withdrawals):
        transactions = [
            (seq, "ANN", make_transaction(-seq), at(minutes=m))
            for seq, m in withdrawals.items()
        ]
        sources = append_log_file(tmp_path / "purchases", purchases), append_log_file(
            tmp_path / "paid", transactions
        )
        matches_df = payments.stream_matches(
            spark, *sources, *folder_paths(tmp_path, "out", "state")
        )
        return collect_sorted_rows(matches_df.select("seq", "payment_seq", "amount"))

    assert append_batch_and_run([(1, "ann", "p"), (2, "bo", "q")], {9: -60}) == [
        (1, 9, -9),
        (2, None, None),
    ]
    updated_matches = append_batch_and_run(
        [(3, "ann", "r", at(minutes=-61))], {8: 5, 7: -5, 6: 61}
    )
    assert updated_matches == [(1, 7, -7), (2, None, None), (3, 9, -9)]


def test_reconciliation_reports_each_mismatch_type(spark, tmp_path):
    def make_update(count, balance, time="2024-03-04T10:00:00Z"):
        return json.dumps({"count": count, "balance": balance, "time": time})

    updates = {
        "ahead": make_update(2, 5),
        "balance_differs": make_update(1, 6),
        "behind": make_update(0, 5),
        "time_differs": make_update(1, 5, "2024-03-04T10:00:00.001Z"),
        "unexpected": make_update(1, 5),
        "unpublished": None,
    }
    ok_account_updates = [
        ("ok", make_update(1, 5)),
        ("ok", make_update(1, 6.0)),
        ("ok", make_update("2", 5)),
    ]
    records = [
        (seq, *row) for seq, row in enumerate([*updates.items(), *ok_account_updates])
    ]
    published_path = append_log_file(tmp_path / "p", records)
    accounts = {*updates, "ok"} - {"unexpected"}
    source = append_log_file(
        tmp_path / "t",
        [(seq, account, make_transaction(5)) for seq, account in enumerate(accounts)],
    )
    output, quarantine = folder_paths(tmp_path, "differences", "quarantine")

    mismatches_df = reconciliation.reconcile_balances(
        spark, source, published_path, output, quarantine
    )
    assert collect_sorted_rows(mismatches_df.select("account", "status")) == list(
        zip(updates, updates)
    )
    quarantined_df = Snapshot(spark, f"{quarantine}/published").read()
    assert collect_sorted_rows(quarantined_df.select("reason")) == [
        ("bad_balance",),
        ("bad_count",),
    ]


def test_repaired_transactions_are_replayed_once_and_preserve_extra_fields(
    spark, tmp_path
):
    payloads = [
        "{'amount':1,'time':'2024-03-04T00:30:00.1239+01:00','tags':[{'time':7}]}",
        '{"amount":2,"time":1709510400000}',
        '{"amount":3,"time":1709510400000.0}',
        make_transaction(4, "2024-03-04T00:00:00+18:01"),
        make_transaction(5),
    ]
    source = append_log_file(
        tmp_path / "log", [(seq, "A", payload) for seq, payload in enumerate(payloads)]
    )
    output, quarantine = folder_paths(tmp_path, "replays", "quarantine")
    with crash_on_commit("replays", after=True):
        repairs.replay_mended(spark, source, output, quarantine)
    replayed_df = repairs.replay_mended(spark, source, output, quarantine)

    first, second = collect_sorted_rows(
        replayed_df.select("seq", "repairs", "rec_value")
    )
    assert (first[:2], second[:2]) == ((5, "quotes,offset"), (6, "epoch"))
    expected_payload = {
        "amount": 1,
        "time": "2024-03-03T23:30:00.123Z",
        "tags": [{"time": 7}],
    }
    assert json.loads(first[2]) == expected_payload
    assert json.loads(second[2]) == {"amount": 2, "time": "2024-03-04T00:00:00Z"}
    quarantined_df = (
        Snapshot(spark, quarantine).read().select("seq", "rec_value", "reason")
    )
    assert collect_sorted_rows(quarantined_df) == [
        (2, payloads[2], "bad_time"),
        (3, payloads[3], "bad_time"),
    ]
