"""Tests that sliced operators match a sequential per-key loop and spread hot keys across tasks."""

import operator
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from streamtables.operators.folds import STATE_AFTER, Fold, fold_by_key
from streamtables.operators.joins import asof_join, lookup_join, small_table_join
from streamtables.operators.running import (
    last_non_null,
    previous_value,
    running_count,
    running_max,
    running_sum,
    with_running,
)
from streamtables.operators.slices import (
    MAX_CUT_POINTS,
    MIN_ROWS_SETTING,
    SLICE,
    plan_slices,
)
from streamtables.session import session_settings
from tests.support import at, make_dataframe, log, collect_sorted_rows

ROW_SCHEMA = "key string, seq bigint, value bigint"


def make_skewed_rows(count, values, keys=("hot", "hot", "hot", "warm", "", None)):
    rng = random.Random(count)
    return [
        (rng.choice([*keys, f"cold{seq % 40}"]), seq * 7 - 50, rng.choice(values))
        for seq in range(count)
    ]


def shuffle_with_duplicates(rows):
    return random.Random(0).sample(rows + rows[::9], len(rows + rows[::9]))


def get_max_slice_size(df):
    return df.groupBy("key", SLICE).count().agg(F.max("count")).first()[0]


def test_hot_key_is_split_into_small_slices(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 5000)
    df = spark.range(300_000).select(
        key.alias("key"), (col("id") * col("id")).alias("seq")
    )
    slices = plan_slices(df, ["key"], ["seq"])

    assert get_max_slice_size(slices.assign(df)) < 300_000 / 16
    assert collect_sorted_rows(
        df.filter(slices.is_split()).select("key").distinct()
    ) == [(-1,)]


def test_cut_points_stay_bounded_and_exact_with_many_shuffle_partitions(spark):
    df = spark.range(300_000).select(lit("hot").alias("key"), col("id").alias("seq"))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "4000"}):
        slices = plan_slices(df, ["key"], ["seq"])
    numbered_df = with_running(df, slices, {"place": running_count()})

    assert 20_000 < len(slices.cuts) <= MAX_CUT_POINTS
    assert numbered_df.filter(col("place") == col("seq") + 1).count() == 300_000


def test_partitions_are_balanced_with_few_slices_per_task(spark, monkeypatch):
    monkeypatch.setattr("streamtables.operators.slices._MAX_PLANNED_SLICES", 80)
    df = spark.range(200_000).select(lit("hot").alias("key"), col("id").alias("seq"))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "40"}):
        slices = plan_slices(df, ["key"], ["seq"])
        numbered_df = with_running(df, slices, {"place": running_count()}, resent=True)
    by_task = numbered_df.withColumn("task", spark_partition_id()).groupBy("task")
    partition_sizes = [
        size for _, size in collect_sorted_rows(by_task.agg(F.count("place")))
    ]

    assert len(partition_sizes) == 40
    assert max(partition_sizes) < 1.6 * 200_000 / 40


@pytest.fixture
def few_slices_per_task(spark, monkeypatch):
    """Yield a DataFrame with one hot key, using 40 tasks of two slices each and no auto-broadcast."""
    monkeypatch.setattr("streamtables.operators.slices._MAX_PLANNED_SLICES", 80)
    settings = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield spark.range(200_000).selectExpr(
            "if(id > 0, 'hot', 'cold') AS key", "id AS seq"
        )


def test_lookup_join_keeps_fact_partitions_balanced(spark, few_slices_per_task):
    facts_df = few_slices_per_task
    lookup_df = make_dataframe(spark, [("hot", 1)], "key string, label int")
    joined_df = lookup_join(
        facts_df,
        lookup_df,
        plan_slices(facts_df, ["key"], ["seq"]),
        "left",
        resent=True,
    )
    by_task = joined_df.withColumn("task", spark_partition_id()).groupBy("task")
    partition_sizes = [size for _, size in collect_sorted_rows(by_task.sum("label"))]

    assert (len(partition_sizes), sum(partition_sizes)) == (40, 199_999)
    assert max(partition_sizes) < 1.6 * 200_000 / 40


def test_resumed_fold_balances_chunks_across_tasks(spark, few_slices_per_task):
    df = few_slices_per_task
    count_fold = Fold(lit(0), lambda acc, _: acc + 1)
    initial_state_df = make_dataframe(
        spark, [("hot", 5)], f"key string, {STATE_AFTER} int"
    )
    folded = fold_by_key(
        df, plan_slices(df, ["key"], ["seq"]), count_fold, initial_state_df
    )
    chunk_files = [path for path in folded.chunks.inputFiles() if "/chunks-" in path]
    by_task = (
        spark.read.parquet(*chunk_files)
        .groupBy("_metadata.file_name")
        .agg(F.sum(F.size("rows")))
    )

    assert collect_sorted_rows(folded.final_states()) == [("cold", 1), ("hot", 200_004)]
    assert max(size for _, size in collect_sorted_rows(by_task)) < 1.6 * 200_000 / 40


def test_large_slices_are_not_all_assigned_to_one_task(spark, few_slices_per_task):
    with session_settings(spark, {MIN_ROWS_SETTING: "50000"}):
        slices = plan_slices(few_slices_per_task, ["key"], ["seq"])
    assert slices.max_tasks > len(slices.cuts) >= 3


def test_heavily_duplicated_record_is_deduplicated_before_slice_assignment(spark):
    seq = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    df = spark.range(30_000).select(lit("hot").alias("key"), seq.alias("seq"))
    slices = plan_slices(df, ["key"], ["seq"])
    assert get_max_slice_size(slices.assign(slices.thin_copies(df))) < 30_000 / 16


@pytest.mark.parametrize("additive", [False, True])
def test_running_aggregates_match_python_loop(spark, additive):
    rows = make_skewed_rows(600, [None] * 30 + [-5, 0, 3, 9])
    values_by_key, expected = defaultdict(list), []
    for key, seq, value in rows:
        previous = values_by_key[key][-1] if values_by_key[key] else None
        values_by_key[key].append(value)
        non_null = [item for item in values_by_key[key] if item is not None]
        totals = (
            (len(values_by_key[key]), sum(non_null) if non_null else None)
            if additive
            else ()
        )
        last = non_null[-1] if non_null else None
        expected.append((seq, max(non_null, default=None), last, previous, *totals))

    value = col("value")
    aggregates = {
        "most": running_max(value),
        "known": last_non_null(value),
        "before": previous_value(value),
    }
    if additive:
        aggregates |= {"place": running_count(), "total": running_sum(value)}
    input_df = make_dataframe(spark, shuffle_with_duplicates(rows), ROW_SCHEMA)
    slices = plan_slices(input_df, ["key"], ["seq"])
    result_df = with_running(input_df, slices, aggregates, resent=True)

    assert len(slices.cuts) > 20
    assert collect_sorted_rows(result_df.select("seq", *aggregates)) == expected


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_native_join(spark, how):
    facts_df = make_dataframe(
        spark, shuffle_with_duplicates(make_skewed_rows(400, [1])), ROW_SCHEMA
    )
    lookup_df = make_dataframe(
        spark, [("hot", 1), ("cold3", 2), ("", 3), (None, 4)], "key string, label int"
    )
    joined_df = lookup_join(
        facts_df, lookup_df, plan_slices(facts_df, ["key"], ["seq"]), how, resent=True
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            facts_df.distinct().join(lookup_df, "key", how)
        )


def test_lookup_join_rejects_full_join_to_avoid_duplicate_lookup_rows(spark):
    facts_df = make_dataframe(spark, [], ROW_SCHEMA)
    with pytest.raises(ValueError, match="lookup join"):
        lookup_join(facts_df, facts_df, plan_slices(facts_df, ["key"], ["seq"]), "full")


def test_small_table_join_broadcasts_only_within_row_limit(spark, capsys):
    facts_df = make_dataframe(spark, make_skewed_rows(100, [1]), ROW_SCHEMA)
    lookup_df = make_dataframe(
        spark, [("hot", 1), ("warm", 2)], "key string, label int"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for max_rows, expect_broadcast in ((2, True), (1, False)):
            joined_df = small_table_join(facts_df, lookup_df, "key", ["seq"], max_rows)
            joined_df.explain()
            assert ("BroadcastHashJoin" in capsys.readouterr().out) == expect_broadcast
            assert collect_sorted_rows(joined_df) == collect_sorted_rows(
                facts_df.join(lookup_df, "key", "left")
            )


@pytest.mark.parametrize(
    ("by", "forward"), [("seq", False), ("ts", False), ("seq", True)]
)
def test_asof_join_matches_brute_force_search(spark, by, forward):
    rng = random.Random(4)

    def make_records(count, values):
        keys = ["hot", "hot", "hot", "a", "b", None]
        return [
            (seq, rng.choice(keys), rng.choice(values), at(minutes=rng.randrange(12)))
            for seq in sorted(rng.sample(range(400), count))
        ]

    facts = make_records(300, ["item"])
    versions = make_records(60, ["v", "", None])
    order_index = 0 if by == "seq" else 3
    direction = -1 if forward else 1

    def find_version_seq(fact):
        candidates = [
            version
            for version in versions
            if fact[1] is not None and version[1] == fact[1]
        ]
        ordered = sorted(
            candidates, key=lambda version: (version[order_index], version[0])
        )[::direction]
        compare = operator.ge if forward else operator.le
        eligible = [
            version
            for version in ordered
            if compare(version[order_index], fact[order_index])
        ]
        return eligible[-1][0] if eligible else None

    tables = {"version": log(spark, shuffle_with_duplicates(versions))}
    joined_df = asof_join(
        log(spark, shuffle_with_duplicates(facts)), tables, at=by, forward=forward
    )
    assert collect_sorted_rows(joined_df.select("seq", "version.seq")) == [
        (f[0], find_version_seq(f)) for f in facts
    ]
