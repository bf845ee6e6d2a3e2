"""Tests that evaluate the trained models on held-out data and against simple baselines."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from streamtables.plans.banking import anomalies, expected_sql, segments
from streamtables.plans.banking.queries import unusual_transactions
from streamtables.plans.purchases import queries, recommendations, repeat_model
from streamtables.plans.purchases.expected_sql import PURCHASES
from streamtables.sources.outputs import Snapshot
from streamtables.sources.readers import table_path
from tests.support import (
    at,
    append_log_file,
    folder_paths,
    log,
    collect_sorted_rows,
    run_sql,
    make_transaction,
)


@pytest.fixture(scope="module")
def purchases(medium_dir):
    """Split purchase log records into a training set and a holdout of the last two weeks."""
    rows = collect_sorted_rows(
        run_sql(medium_dir, f"SELECT seq, rec_key, purchase, ts FROM ({PURCHASES})")
    )
    cutoff = max(row[3] for row in rows).date() - timedelta(days=13)
    return [r for r in rows if r[3].date() < cutoff], [
        r for r in rows if r[3].date() >= cutoff
    ]


def area_under_curve(scores, labels):
    margins = np.subtract.outer(scores[labels], scores[~labels])
    return (np.sign(margins).mean() + 1) / 2


def test_segment_inertia_does_not_exceed_single_feature_binning(
    spark, medium_dir, tmp_path
):
    output, model_path = folder_paths(tmp_path, "segments", "model")
    source = table_path(medium_dir, "transaction_log")
    result_df = segments.segment_accounts(spark, source, output, model_path)
    features_sql = f"""
        SELECT account, ln(1 + count(*)), avg(ln(1 + abs(amount))), avg((amount < 0)::INTEGER)
        FROM ({expected_sql.VALID_TRANSACTIONS}) GROUP BY account
    """
    rows = collect_sorted_rows(result_df)
    features = np.array([row[1:4] for row in rows])
    labels = np.array([row[4] for row in rows])
    assert np.allclose(
        features,
        [row[1:] for row in collect_sorted_rows(run_sql(medium_dir, features_sql))],
    )

    scaled_features = features / features.std(axis=0)
    centroids = np.array(
        [scaled_features[labels == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.9
    for feature in scaled_features.T:
        groups = np.array_split(scaled_features[feature.argsort()], 5)
        baseline_inertia = sum(
            ((group - group.mean(axis=0)) ** 2).sum() for group in groups
        )
        assert ((scaled_features - centroids[labels]) ** 2).sum() <= baseline_inertia

    subset_df = result_df.orderBy("account").limit(5).drop("segment")
    assert (
        collect_sorted_rows(
            segments.assign_segments(subset_df, Snapshot(spark, model_path))
        )
        == rows[:5]
    )


def test_accounts_with_identical_features_share_one_segment(spark, tmp_path):
    records = [
        (seq, account, make_transaction(7))
        for seq, account in enumerate(["A", "a", ""])
    ]
    ignored_records = [records[0], (8, None, make_transaction(1)), (9, "A", None)]
    source = append_log_file(tmp_path / "log", records + ignored_records)
    result_df = segments.segment_accounts(
        spark, source, *folder_paths(tmp_path, "segments", "model")
    )
    assert collect_sorted_rows(result_df.select("segment")) == [(0,)] * 3


def test_repeat_model_meets_count_baseline_without_holdout_leakage(
    spark, medium_dir, purchases, tmp_path
):
    train, held_out = purchases
    rows = collect_sorted_rows(queries.repeat_purchase_model(spark, medium_dir))
    held_out_buyers = {buyer for _, buyer, _, _ in held_out}
    counts = Counter(buyer for _, buyer, _, _ in train)
    assert [row[:3] for row in rows] == sorted(
        (b, n, b in held_out_buyers) for b, n in counts.items()
    )

    _, prior_counts, labels, probabilities = map(np.array, zip(*rows))
    assert area_under_curve(probabilities, labels) >= area_under_curve(
        prior_counts, labels
    )
    assert abs(probabilities.mean() - labels.mean()) <= 0.25

    reduced_holdout_source = append_log_file(
        tmp_path / "log", [*train, max(held_out, key=lambda record: record[3])]
    )
    rescored_df = repeat_model.score_buyers(
        spark,
        reduced_holdout_source,
        *folder_paths(tmp_path, "scores", "model"),
        held_out_days=14,
    )
    assert np.allclose(
        [row[3] for row in collect_sorted_rows(rescored_df)], probabilities, atol=1e-6
    )


@pytest.mark.parametrize(("days", "learned"), [(26, True), (15, False)])
def test_repeat_model_meets_count_baseline_with_short_history(
    spark, purchases, tmp_path, days, learned
):
    train, held_out = purchases
    start = min(record[3] for record in held_out).date() - timedelta(days=days - 14)
    source = append_log_file(
        tmp_path / "log", [r for r in train if r[3].date() >= start] + held_out
    )
    output, model_path = folder_paths(tmp_path, "scores", "model")
    scores_df = repeat_model.score_buyers(
        spark, source, output, model_path, held_out_days=14
    )

    _, prior_counts, labels, probabilities = map(
        np.array, zip(*collect_sorted_rows(scores_df))
    )
    assert Snapshot(spark, model_path).notes()["learned"] == learned
    assert area_under_curve(probabilities, labels) >= area_under_curve(
        prior_counts, labels
    )
    assert abs(probabilities.mean() - labels.mean()) <= 0.25


def test_regular_buyers_score_higher_than_churned_high_volume_buyers(spark, tmp_path):
    visits = [(f"steady{n}", day) for n in range(20) for day in range(n % 5, 56, 5)]
    visits += [(f"gone{n}", n % 4) for n in range(20) for _ in range(30)] + [
        ("", 0),
        ("new", 55),
    ]
    records = [
        (seq, buyer, "", at(days=day)) for seq, (buyer, day) in enumerate(visits)
    ]
    ignored_records = [
        records[-2],
        (-1, None, "item"),
        (-2, "gone0", None, at(days=50)),
    ]
    source = append_log_file(tmp_path / "log", records + ignored_records)
    outputs = folder_paths(tmp_path, "scores", "model")
    rows = collect_sorted_rows(
        repeat_model.score_buyers(spark, source, *outputs, held_out_days=14)
    )

    assert len(rows) == 41
    assert rows[0][:3] == ("", 1, False)
    assert all(
        label == (probability > 0.5) == ("steady" in buyer)
        for buyer, _, label, probability in rows
    )


def test_recommendations_exclude_purchased_products_and_beat_popularity_baseline(
    spark, medium_dir, purchases
):
    train_products = defaultdict(set)
    held_out_products = defaultdict(set)
    recommended = defaultdict(list)
    for products, records in zip((train_products, held_out_products), purchases):
        for _, buyer, product, _ in records:
            products[buyer].add(product)
    buyer_counts = Counter(
        product for products in train_products.values() for product in products
    )
    for buyer, rank, product in collect_sorted_rows(
        queries.product_recommendations(spark, medium_dir)
    ):
        assert product in buyer_counts and product not in {
            *train_products[buyer],
            *recommended[buyer],
        }
        recommended[buyer].append(product)
        assert rank == len(recommended[buyer])
    assert {buyer: len(items) for buyer, items in recommended.items()} == dict.fromkeys(
        train_products, 5
    )

    def count_hits(items_by_buyer):
        return sum(
            not held_out_products[buyer].isdisjoint(items)
            for buyer, items in items_by_buyer.items()
        )

    ranking = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        buyer: [p for p in ranking if p not in purchased][:5]
        for buyer, purchased in train_products.items()
    }
    assert count_hits(recommended) >= 1.5 * count_hits(baseline)


def test_buyer_gets_fewer_recommendations_only_when_candidates_are_exhausted(spark):
    products_by_buyer = {"all": "abcdefgh", "most": "abcdef", "loner": "z"}
    pairs = [
        (buyer, product)
        for buyer, products in products_by_buyer.items()
        for product in products
    ]
    pairs += [("most", "a"), (None, "y"), ("nobody", None)]
    result_df = recommendations.recommend_products(
        log(spark, [(n, *pair) for n, pair in enumerate(pairs)] * 2)
    )

    recommended = defaultdict(str)
    for buyer, _, product in collect_sorted_rows(result_df):
        recommended[buyer] += product
    assert recommended == {"all": "z", "most": "ghz", "loner": "abcde"}


def test_outlier_amounts_and_bursts_are_flagged_relative_to_account_history(
    spark, tmp_path
):
    def make_records(first_seq, account, amounts, day, minutes_apart):
        return [
            (
                first_seq + n,
                account,
                make_transaction(amount),
                at(days=day, minutes=n * minutes_apart),
            )
            for n, amount in enumerate(amounts)
        ]

    history = make_records(0, "SMALL", [18, 20, 23] * 20, 0, 480)
    history += make_records(100, "BUSY", [7000, 9000, 11000] * 900, 0, 10)
    normal = make_records(5000, "SMALL", [21], 28, 1) + make_records(
        5100, "BUSY", [9000] * 8, 28, 1
    )
    outlier = make_records(5200, "SMALL", [900_000], 29, 1)
    burst = make_records(5300, "SMALL", [20] * 8, 30, 1)
    new_account = make_records(5400, "NEW", [500], 30, 1)

    source = append_log_file(tmp_path / "log", history + normal + outlier + burst[:2])
    model_path, output, state = folder_paths(tmp_path, "model", "scores", "state")
    anomalies.learn_habits(spark, source, model_path)
    anomalies.stream_scores(spark, source, model_path, output, state)
    append_log_file(tmp_path / "log", burst + new_account)
    retraining_source = append_log_file(
        tmp_path / "later", history + make_records(9000, "SMALL", [20], 60, 1)
    )
    anomalies.learn_habits(spark, retraining_source, model_path)
    scores_df = anomalies.stream_scores(spark, source, model_path, output, state)

    rows = collect_sorted_rows(scores_df.select("seq", "place_in_hour", "unusual"))
    assert [row[0] for row in rows] == [
        r[0] for r in normal + outlier + burst + new_account
    ]
    assert [position for seq, position, _ in rows if 5300 <= seq < 5400] == list(
        range(1, 9)
    )
    anomalous_seqs = {seq for seq, _, is_anomalous in rows if is_anomalous}
    assert {5200, 5305, 5306, 5307} <= anomalous_seqs <= {5200, *range(5302, 5308)}


def test_every_valid_transaction_in_last_week_gets_finite_score(spark, sample_dir):
    valid_txns = collect_sorted_rows(
        run_sql(sample_dir, f"SELECT seq, ts FROM ({expected_sql.VALID_TRANSACTIONS})")
    )
    cutoff = max(ts for _, ts in valid_txns).date() - timedelta(days=6)
    seqs, scores = zip(
        *collect_sorted_rows(
            unusual_transactions(spark, sample_dir).select("seq", "score")
        )
    )

    assert list(seqs) == [seq for seq, ts in valid_txns if ts.date() >= cutoff]
    assert np.isfinite(scores).all()
    assert np.mean(np.array(scores) >= 4) < 0.05
