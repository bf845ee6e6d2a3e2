"""Tests for sessionization and rolling distinct buyer counts."""

import random

from streamtables.plans.purchases import activity, queries
from tests.support import at, append_log_file, folder_paths, collect_sorted_rows


def test_late_purchase_merges_and_rewrites_only_affected_sessions(spark, tmp_path):
    output, state = folder_paths(tmp_path, "sessions", "state")
    for minutes in ([0, 60, 500], [30, 0]):
        purchases = [(minute, "ada", "item", at(minutes=minute)) for minute in minutes]
        source = append_log_file(tmp_path / "log", purchases)
        sessions = activity.stream_sessions(spark, source, output, state)

    merged_session = ("ada", at(minutes=0), at(minutes=60), 3)
    assert collect_sorted_rows(sessions) == [
        merged_session,
        ("ada", at(minutes=500), at(minutes=500), 1),
    ]
    changes = activity.session_table(spark, output).changes.batch(1)
    assert collect_sorted_rows(changes) == [
        merged_session,
        ("ada", at(minutes=60), None, 0),
    ]


def test_approx_rolling_buyers_are_within_tolerance(spark, tmp_path):
    rng = random.Random(8)
    days = [0, 1, 6, 7, 27, 28, 90]
    purchases = [
        (
            seq,
            f"buyer{rng.randrange(60_000)}",
            "item",
            at(days=rng.choice(days), hours=seq % 24),
        )
        for seq in range(80_000)
    ]
    purchases += [(-1, "", "", at(days=200)), (-2, " ", "item", at(days=200))]
    skipped = [
        *purchases[:50],
        (-3, None, "item", at(days=3)),
        (-4, "ada", None, at(days=3)),
    ]
    append_log_file(tmp_path / "purchase_log.parquet", purchases + skipped)
    result = collect_sorted_rows(queries.approx_rolling_buyers(spark, str(tmp_path)))

    assert [row[0] for row in result] == [at(days=day).date() for day in [*days, 200]]
    for day, count, *estimates in result:
        purchase_ages = [
            (buyer, (day - sent_at.date()).days) for _, buyer, _, sent_at in purchases
        ]
        assert count == sum(age == 0 for _, age in purchase_ages)
        for window_days, estimate in zip((1, 7, 28), estimates):
            exact = len(
                {buyer for buyer, age in purchase_ages if 0 <= age < window_days}
            )
            assert abs(estimate - exact) <= 0.03 * exact
