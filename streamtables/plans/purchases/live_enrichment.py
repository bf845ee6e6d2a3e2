"""Enrich a stream of purchases with profiles that change over time.

The matched profile depends on how the two logs are consumed: synchronised, profiles first, or
independently. Output is append-only in all three modes. The join key is the purchase's own key,
or a `lookup_key` derived from its key and value.
"""

import dataclasses

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from streamtables.functions.instants import (
    HOUR_SECONDS,
    MICROS_PER_SECOND,
    micros_between,
    to_utc_date,
)
from streamtables.functions.profile_fields import NO_DOMAIN, extract_email_domain
from streamtables.operators.joins import asof_join
from streamtables.operators.records import (
    compacted,
    filter_complete_records,
    deduplicate_records,
)
from streamtables.plans.purchases.enrichment import (
    union_output_logs,
    enriched_records,
    filter_matched,
    unpack_profile,
)
from streamtables.session import cached
from streamtables.sources.outputs import BATCH_ID, BatchLog
from streamtables.sources.schemas import RECORD_SCHEMA
from streamtables.streaming.joins import (
    ORIGINAL_KEY,
    VERSION,
    as_facts,
    stream_with_table,
    stream_with_versions,
    join_current,
    version_table,
)
from streamtables.streaming.runs import AVAILABLE_NOW, TriggerConfig, StreamRun
from streamtables.streaming.tables import UpsertTable

_ENRICHED_SCHEMA = "seq bigint, rec_key string, profile_seq bigint, enriched string"


class EnrichedLogs:
    """The inner and left output logs, both written from a single join."""

    def __init__(self, spark: SparkSession, inner_output: str, left_output: str):
        self.inner = BatchLog(spark, inner_output, _ENRICHED_SCHEMA)
        self.left = BatchLog(spark, left_output, _ENRICHED_SCHEMA)
        self.both = [self.inner, self.left]

    def append(self, batch_id: int, joined: DataFrame) -> None:
        """Append to both logs, deriving inner from the committed left batch for crash consistency."""
        purchases = unpack_profile(
            joined.withColumn("rec_key", col(ORIGINAL_KEY)), VERSION
        )
        self.left.append(batch_id, enriched_records(purchases))
        self.inner.append(batch_id, filter_matched(self.left.batch(batch_id)))

    def read(self) -> DataFrame:
        """Return the union of both logs, with each row tagged by `log_name`."""
        return union_output_logs(self.inner.read(), self.left.read()).drop(BATCH_ID)


def stream_in_step(
    spark: SparkSession,
    purchases: str,
    profiles: str,
    inner_output: str,
    left_output: str,
    state: str,
    *,
    lookup_key: Column | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Enrich each purchase with its buyer's profile as of the purchase's arrival.

    The result matches the backfill. The profile log may be arbitrarily far ahead, but the job fails
    if a profile record arrives after a purchase that depends on it has already been enriched.
    """
    logs = EnrichedLogs(spark, inner_output, left_output)

    def enrich_batch(
        facts: DataFrame, versions: DataFrame, batch_id: int, size: int | None
    ) -> None:
        logs.append(batch_id, asof_join(facts, {VERSION: versions}, size=size))

    with StreamRun(spark, state, pace) as run:
        stream_with_versions(
            run, purchases, profiles, enrich_batch, logs.both, lookup_key=lookup_key
        )
    return logs.read()


def stream_after_catch_up(
    spark: SparkSession,
    purchases: str,
    profiles: str,
    inner_output: str,
    left_output: str,
    state: str,
    *,
    lookup_key: Column | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Load the full profile table first, then enrich pending purchases with current profiles.

    A restart loads only the new profile records, again before processing any purchases.
    """
    run = StreamRun(spark, state, pace)
    logs = EnrichedLogs(spark, inner_output, left_output)
    profile_table = version_table(run)

    def upsert_profiles(stream_run: StreamRun) -> None:
        stream_run.upsert(
            "profiles", stream_run.read(profiles), profile_table, reduce=compacted
        )

    def enrich_batch(facts: DataFrame, batch_id: int) -> None:
        logs.append(batch_id, join_current(facts, profile_table))

    with StreamRun(
        spark, state, dataclasses.replace(pace, trigger_every=None)
    ) as catch_up_run:
        upsert_profiles(catch_up_run)
    with run:
        if pace.trigger_every:
            upsert_profiles(run)
        facts = deduplicate_records(as_facts(run.read(purchases), lookup_key))
        run.each_batch("purchases", facts, enrich_batch, logs.both)
    return logs.read()


def stream_unsynchronised(
    spark: SparkSession,
    purchases: str,
    profiles: str,
    inner_output: str,
    left_output: str,
    state: str,
    *,
    lookup_key: Column | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Enrich each purchase immediately with the latest profile read so far.

    The logs are consumed independently, and their `seq` values need not be comparable. The result
    therefore depends on timing; `profile_seq` records which profile version was joined.
    """
    logs = EnrichedLogs(spark, inner_output, left_output)

    def enrich_batch(
        facts: DataFrame, profile_table: UpsertTable, batch_id: int
    ) -> None:
        logs.append(batch_id, join_current(facts, profile_table, batch_id))

    with StreamRun(spark, state, pace) as run:
        stream_with_table(
            run, purchases, profiles, enrich_batch, logs.both, lookup_key=lookup_key
        )
    return logs.read()


def stream_repairs(
    spark: SparkSession,
    purchases: str,
    profiles: str,
    output: str,
    state: str,
    *,
    grace_seconds: int = HOUR_SECONDS,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Buffer unmatched purchases and emit corrections if a profile follows within the grace period.

    The buyer's next profile removes a purchase from the buffer, and enriches it if the profile's
    event time is at most `grace_seconds` after the purchase's. Buffered purchases never time out,
    because a profile with an event time within the grace period can still arrive weeks later.
    """
    run = StreamRun(spark, state, pace)
    corrections = BatchLog(spark, output, _ENRICHED_SCHEMA)
    pending_table = run.table(
        "waiting",
        f"{RECORD_SCHEMA}, settled boolean",
        ["rec_key", "seq"],
        removed=col("settled"),
    )
    has_next_profile = col("next").isNotNull()
    within_grace_period = (
        micros_between("ts", "next.ts") <= grace_seconds * MICROS_PER_SECOND
    )

    def repair_batch(
        facts: DataFrame, versions: DataFrame, batch_id: int, size: int | None
    ) -> None:
        retry_candidates = pending_table.read(
            batch_id - 1, among=filter_complete_records(versions).select("rec_key")
        )
        with cached(
            retry_candidates.drop("settled").withColumn("is_new", lit(False))
        ) as pending_purchases:
            if batch_id > 0 and size is not None:
                size += pending_purchases.count()
            new_purchases = facts.withColumn("is_new", lit(True))
            unresolved = new_purchases.unionByName(
                pending_purchases, allowMissingColumns=True
            )
            with cached(
                _unmatched_with_next_profile(unresolved, versions, size)
            ) as joined:
                repaired = unpack_profile(joined.filter(within_grace_period), "next")
                corrections.append(batch_id, enriched_records(repaired))
                state_updates = joined.filter(has_next_profile != col("is_new"))
                pending_table.upsert(
                    batch_id, state_updates.withColumn("settled", has_next_profile)
                )

    with run:
        stream_with_versions(
            run, purchases, profiles, repair_batch, [corrections, pending_table.changes]
        )
    return corrections.read().drop(BATCH_ID)


def _unmatched_with_next_profile(
    purchases: DataFrame, versions: DataFrame, size: int | None
) -> DataFrame:
    """Return pending purchases and new unmatched ones, joined to their buyer's `next` profile."""
    tombstones = versions.filter(col("rec_value").isNull()).select("rec_key", "seq")
    tables = {"before": filter_complete_records(versions), "delete": tombstones}
    joined = asof_join(purchases, tables, following={"after": "before"}, size=size)
    is_unmatched = col("before").isNull() | (col("delete.seq") > col("before.seq"))
    # A profile that was accepted late can have the same seq as a pending purchase.
    same_seq_profile = when(col("before.seq") == col("seq"), col("before"))
    unmatched = joined.filter(is_unmatched | ~col("is_new"))
    return unmatched.withColumn("next", coalesce(same_seq_profile, "after")).drop(
        *tables, "after", ORIGINAL_KEY
    )


def domain_count_table(spark: SparkSession, location: str) -> UpsertTable:
    """Return the output table of `stream_domain_counts`; reads give the latest count per key."""
    schema = "mail_domain string, utc_day date, purchase_count bigint"
    return UpsertTable(spark, location, schema, ["mail_domain", "utc_day"])


def stream_domain_counts(
    spark: SparkSession,
    purchases: str,
    profiles: str,
    output: str,
    state: str,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Count purchases by day and by the buyer's email domain as of the purchase's arrival.

    Profiles are projected to their email domain before they are stored or joined.
    """
    counts = domain_count_table(spark, output)

    def update_counts(
        facts: DataFrame, domains: DataFrame, batch_id: int, size: int | None
    ) -> None:
        joined = asof_join(
            facts.drop("rec_value", ORIGINAL_KEY), {VERSION: domains}, size=size
        )
        increments = joined.select(
            coalesce(col(VERSION)["rec_value"], lit(NO_DOMAIN)).alias("mail_domain"),
            to_utc_date("ts").alias("utc_day"),
            lit(1).alias("purchase_count"),
        )
        counts.add(batch_id, increments)

    with StreamRun(spark, state, pace) as run:
        domain = extract_email_domain(col("rec_value"))
        stream_with_versions(
            run,
            purchases,
            profiles,
            update_counts,
            [counts.changes],
            table_value=domain,
        )
    return counts.read()
