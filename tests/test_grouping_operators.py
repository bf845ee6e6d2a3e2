"""Tests for connected components, sessionization and frequent items against plain Python."""

import itertools
import random
from collections import Counter, defaultdict

from streamtables.operators.components import connected_components
from streamtables.operators.frequent import shrink_counts
from streamtables.operators.sessions import merge_spans
from tests.support import at, make_dataframe, collect_sorted_rows


def test_connected_components_of_chains_stars_and_cycles(spark):
    chain = random.Random(5).sample([f"chain{n}" for n in range(120)], 120)
    edges = [
        *itertools.pairwise(chain),
        *(("star", f"star{n}") for n in range(60)),
        *[
            ("cycle0", "cycle1"),
            ("cycle1", "cycle2"),
            ("cycle2", "cycle0"),
            ("cycle1", "cycle0"),
        ],
        ("loop", "loop"),
    ]
    components_df = connected_components(
        make_dataframe(spark, edges, "a string, b string")
    )

    members = defaultdict(list)
    for node, component in collect_sorted_rows(components_df):
        members[component].append(node.rstrip("0123456789"))
    expected = [["chain"] * 120, ["cycle"] * 3, ["loop"], ["star"] * 61]
    assert members == dict(zip(["chain0", "cycle0", "loop", "star"], expected))


def test_spans_merge_when_nested_or_exactly_max_gap_apart(spark):
    spans = [
        ("a", at(minutes=0), at(minutes=200), 9),
        ("a", at(minutes=100), at(minutes=100), 1),
        ("a", at(minutes=230), at(minutes=230), 1),
        ("a", at(minutes=260, microseconds=1), at(minutes=261), 2),
        ("b", at(minutes=100), at(minutes=100), 1),
    ]
    spans_df = make_dataframe(
        spark, spans, "key string, first_ts timestamp, last_ts timestamp, events bigint"
    )
    assert collect_sorted_rows(merge_spans(spans_df, "key", "events", 1800)) == [
        ("a", at(minutes=0), at(minutes=230), 11),
        *spans[3:],
    ]


def test_merged_counters_stay_within_size_and_error_bounds(spark):
    rng, max_counters = random.Random(6), 9
    exact_counts, summary = Counter(), []
    for batch in range(4):
        batch_counts = Counter(
            int(rng.paretovariate(0.7)) + batch % 2 for _ in range(500)
        )
        exact_counts += batch_counts
        counts_df = make_dataframe(
            spark, [*batch_counts.items(), *summary], "item bigint, seen bigint"
        )
        summary = collect_sorted_rows(
            shrink_counts(counts_df, "item", "seen", max_counters)
        )

        estimates, max_error = dict(summary), exact_counts.total() / (max_counters + 1)
        assert len(estimates) <= max_counters
        assert all(
            0 <= count - estimates.get(item, 0) <= max_error
            for item, count in exact_counts.items()
        )
