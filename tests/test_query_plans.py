"""Tests for physical plan properties that affect scalability."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import least, lit

from streamtables.operators.records import sent_before
from streamtables.plans.banking.transactions import valid_transactions
from streamtables.plans.catalogue import QUERIES
from streamtables.session import materialize, session_settings
from streamtables.sources.readers import read_table
from streamtables.streaming.tables import (
    BUCKET_BYTES_SETTING,
    COMPACT_EVERY_SETTING,
    UpsertTable,
)
from tests.support import make_dataframe, collect_sorted_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "word_count_changelog",
        "balance_changelog",
        "asof_join_event_time",
        "lookup_join_inner",
    ],
)
def test_ordered_queries_shuffle_by_slice_without_python_udfs(
    spark, sample_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, sample_dir))
    last_shuffle = re.search("Exchange .*", plan).group()
    assert re.search("hashpartitioning.*_slice|passthrough.*_task", last_shuffle)
    assert not re.search("hashpartitioning.*_task", plan)
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python|Arrow", plan)


@pytest.mark.parametrize(
    ("name", "costly_step"),
    [
        ("parse_transactions", "from_json(StructField(items"),
        ("decode_wire_records", "from_json(StructField(items"),
        ("validate_colour_lines", "substring_index"),
        ("word_count_changelog", "regexp_extract_all"),
        ("ordered_balance_fold", "from_json(StructField(items"),
    ],
)
def test_job_parses_input_once_without_python_udfs(
    spark, sample_dir, monkeypatch, name, costly_step
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    materialize(QUERIES[name](spark, sample_dir), "result")
    assert sum(costly_step in plan for plan in plans) == 1
    assert not any(re.search("Python|Arrow", plan) for plan in plans)


def test_daily_top_words_applies_group_limit_before_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(QUERIES["daily_top_words"](spark, sample_dir))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_timestamp_filter_is_pushed_down_and_json_is_parsed_once(
    spark, sample_dir, plan_of
):
    recent_df = read_table(spark, sample_dir, "transaction_log").filter(
        ~sent_before(1_700_000_000)
    )
    plan = plan_of(valid_transactions(recent_df), "formatted")
    assert re.search(r"PushedFilters:.*GreaterThanOrEqual\(ts", plan)
    assert sum("from_json" in line for line in plan.splitlines()) == 1


@pytest.fixture
def skewed_table(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), "owner bigint, id bigint, n int", ["owner", "id"]
    )
    skewed_df = spark.range(30_000).withColumn("owner", least("id", lit(100)))
    table.seed(skewed_df.withColumn("n", lit(0)))
    table.upsert(0, skewed_df.withColumn("n", lit(1)))
    return table


def test_small_batch_filters_table_with_broadcast_join_before_shuffle(
    spark, skewed_table, plan_of
):
    plan = plan_of(
        skewed_table.read(among=make_dataframe(spark, [(1,)], "owner bigint"))
    )
    assert plan.index("partial_max_by") < plan.index("BroadcastHashJoin")


def test_large_batch_uses_skew_join_for_hot_partial_key(spark, skewed_table, plan_of):
    large_batch_conf = {
        "spark.sql.shuffle.partitions": "5",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, large_batch_conf):
        matched_df = skewed_table.read(among=spark.range(200).toDF("owner"))
        assert len(matched_df.collect()) == 30_000
        assert "skew=true" in plan_of(matched_df)


def test_small_batch_prunes_buckets_of_large_table(spark, tmp_path):
    with session_settings(
        spark, {BUCKET_BYTES_SETTING: "4000", COMPACT_EVERY_SETTING: "16"}
    ):
        table = UpsertTable(spark, str(tmp_path), "id bigint, n bigint", ["id"])
    table.upsert(0, spark.range(50_000).withColumn("n", lit(1)))

    # Corrupt every file that should be skipped, so reading any of them fails the test.
    bucket_files = list(tmp_path.glob("compacted/**/*.parquet"))
    unmatched_files = [
        file
        for file in bucket_files
        if {7, 99}.isdisjoint(pq.read_table(file)["id"].to_pylist())
    ]
    for file in [*unmatched_files, *tmp_path.glob("changes/**/*.parquet")]:
        file.write_bytes(b"spoilt")
    table.add(1, make_dataframe(spark, [(7, 5), (99, -1)], "id int, n bigint"))

    assert len(unmatched_files) > 0.95 * len(bucket_files)
    assert collect_sorted_rows(table.before_and_after(1)) == [
        (7, -1, 1),
        (7, 1, 6),
        (99, -1, 1),
        (99, 1, 0),
    ]
