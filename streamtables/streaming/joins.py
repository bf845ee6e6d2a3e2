"""Stream-table joins between a fact stream and a table updated by a changelog stream.

The join key is the fact's own key or a `lookup_key` derived from it. Handlers receive the join key
in `rec_key` and the fact's original key in `ORIGINAL_KEY`.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from streamtables.operators.joins import lookup_join
from streamtables.operators.records import (
    filter_complete_records,
    deduplicate_records,
    filter_keyed_records,
)
from streamtables.operators.slices import plan_slices
from streamtables.session import cached
from streamtables.sources.broker import is_topic
from streamtables.sources.outputs import BatchLog
from streamtables.sources.schemas import RECORD_SCHEMA
from streamtables.streaming.ordered import (
    RecordOrder,
    foreach_range,
    estimate_step_rows,
)
from streamtables.streaming.runs import StreamRun
from streamtables.streaming.tables import UpsertTable

VERSION = "version"
ORIGINAL_KEY = "own_key"

_IS_FACT = "_is_fact"


def version_table(run: StreamRun, at: str = "seq") -> UpsertTable:
    """Return the job's state table that materializes a changelog, versioned by `at`."""
    return run.table(
        "versions", RECORD_SCHEMA, ["rec_key"], version_by=at, ties_by="seq"
    )


def as_facts(records: DataFrame, lookup_key: Column | None = None) -> DataFrame:
    """Filter to records with a key and a value, and rekey them by the join key."""
    key = col("rec_key")
    key_columns = {
        ORIGINAL_KEY: key,
        "rec_key": key if lookup_key is None else lookup_key,
    }
    return filter_complete_records(records).withColumns(key_columns)


def stream_with_table(
    run: StreamRun,
    fact_log: str,
    table_log: str,
    handler: Callable[[DataFrame, UpsertTable, int], None],
    output_logs: Sequence[BatchLog],
    *,
    lookup_key: Column | None = None,
) -> None:
    """Read two record logs in one query and call `handler(facts, table, batch_id)` on each batch.

    The batch's upserts and deletes are applied to the table before the handler runs. Facts are
    deduplicated across batches.
    """
    table = version_table(run)
    is_fact = col(_IS_FACT)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch_id, batch.filter(~is_fact))
        handler(batch.filter(is_fact).drop(is_fact), table, batch_id)

    facts = deduplicate_records(as_facts(run.read(fact_log), lookup_key))
    combined_stream = _union_facts_and_records(
        facts, filter_keyed_records(run.read(table_log))
    )
    run.each_batch(
        "join", combined_stream, process_batch, [table.changes, *output_logs]
    )


def stream_with_versions(
    run: StreamRun,
    fact_log: str,
    table_log: str,
    handler: Callable[[DataFrame, DataFrame, int, int | None], None],
    output_logs: Sequence[BatchLog],
    *,
    at: str = "seq",
    lookup_key: Column | None = None,
    table_value: Column | None = None,
) -> None:
    """Process two logs in `at` order, joining them in `handler(facts, versions, step, row_estimate)`.

    `versions` holds the current step's table records plus earlier versions not yet superseded at
    its first fact. The table may therefore run arbitrarily far ahead of the facts, but a table
    record must not arrive after a fact that should have joined to it. `table_value` optionally
    projects table values to shrink them before storage. `row_estimate` is a hint for `asof_join`:
    the approximate combined number of facts and versions, or None if unknown.
    """
    if at == "seq" and (is_topic(fact_log) or is_topic(table_log)):
        raise ValueError(
            "Reading in step needs one order over both logs, which topics lack."
        )
    table = version_table(run, at)
    is_fact = col(_IS_FACT)

    def read_stream(ingest_run: StreamRun) -> DataFrame:
        facts = as_facts(ingest_run.read(fact_log), lookup_key)
        records = filter_keyed_records(ingest_run.read(table_log))
        if table_value is not None:
            records = records.withColumn("rec_value", table_value)
        return deduplicate_records(
            _union_facts_and_records(facts, records), [_IS_FACT, "seq"]
        )

    def process_range(df: DataFrame, step: int) -> None:
        table.upsert(step, df.filter(~is_fact))
        # Read new versions from the table's changelog; reading `df` would scan the facts too.
        facts = df.filter(is_fact).drop(is_fact)
        new_versions = table.changes.batch(step)
        row_estimate = estimate_step_rows(run, step)
        first_fact_at = (
            facts.agg(F.min(at)).toArrow()[0][0].as_py() if step > 0 else None
        )
        if first_fact_at is None:
            handler(facts, new_versions, step, row_estimate)
            return
        with cached(
            table.versions_since(first_fact_at, step - 1, facts.select("rec_key"))
        ) as prior_versions:
            row_estimate = (
                None if row_estimate is None else row_estimate + prior_versions.count()
            )
            handler(facts, new_versions.unionByName(prior_versions), step, row_estimate)

    foreach_range(
        run,
        read_stream,
        RecordOrder("rec_key", at, is_fact),
        process_range,
        [table.changes, *output_logs],
    )


def join_current(
    facts: DataFrame, table: UpsertTable, batch_id: int | None = None
) -> DataFrame:
    """Left join each fact to its key's latest record as `VERSION`, optionally as of `batch_id`."""
    latest_records = table.read(batch_id, among=facts.select("rec_key"))
    lookup_df = latest_records.select(
        "rec_key", struct("seq", "ts", "rec_value").alias(VERSION)
    )
    return lookup_join(
        facts, lookup_df, plan_slices(facts, ["rec_key"], ["seq"]), "left"
    )


def _union_facts_and_records(facts: DataFrame, records: DataFrame) -> DataFrame:
    return facts.withColumn(_IS_FACT, lit(True)).unionByName(
        records.withColumn(_IS_FACT, lit(False)), allowMissingColumns=True
    )
