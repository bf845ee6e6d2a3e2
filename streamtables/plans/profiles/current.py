"""Materialize the profile log as a table: keep the highest `seq` per key; a null value is a delete.

Persisted tables retain tombstones so that a stale record can never restore a deleted user.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from streamtables.functions.profile_fields import (
    extract_email_domain,
    get_profile_field,
)
from streamtables.operators.records import (
    compacted,
    filter_keyed_records,
    latest_live_records,
)
from streamtables.sources.outputs import Snapshot
from streamtables.sources.readers import read_log
from streamtables.streaming.regroup import count_by_current_group
from streamtables.streaming.runs import AVAILABLE_NOW, TriggerConfig, StreamRun
from streamtables.streaming.tables import UpsertTable

_FIELD_COLUMNS = {
    "first_name": "First",
    "last_name": "Last",
    "email": "Email",
    "handle": "Handle",
}


def live_profiles(log: DataFrame) -> DataFrame:
    """Return the `rec_key` and latest `seq` and `profile` of each non-deleted user."""
    return latest_live_records(log.drop("ts")).withColumnRenamed("rec_value", "profile")


def with_standard_fields(profiles: DataFrame) -> DataFrame:
    """Add the columns `first_name`, `last_name`, `email` and `handle`."""
    profile = col("profile")
    return profiles.withColumns(
        {
            column: get_profile_field(profile, name)
            for column, name in _FIELD_COLUMNS.items()
        }
    )


def compact_log(
    spark: SparkSession, source: str, output: str, *, purge_deletes: bool = False
) -> DataFrame:
    """Write the latest record per key, retaining tombstones unless `purge_deletes` is set."""
    log = read_log(spark, source)
    latest = latest_live_records(log) if purge_deletes else compacted(log)
    return Snapshot(spark, output).publish(latest)


def merge_records(table: Snapshot, updates: DataFrame) -> DataFrame:
    """Merge log records into a compacted snapshot, and report the `outcome` for every key.

    A record replaces the existing one only if its `seq` is higher, so the merge is idempotent.
    The outcome is "kept" if the existing record is retained. Otherwise it is "inserted", "updated",
    "deleted" or "absent", depending on whether the user is live before and after the merge.
    """
    existing = table.read() if table.exists() else updates.limit(0)
    merged = table.publish(compacted(existing.unionByName(updates)))

    is_live = col("rec_value").isNotNull()
    was_live = col("was_live")
    previous = existing.select(
        "rec_key", col("seq").alias("stored_seq"), is_live.alias("was_live")
    )
    outcome = (
        when(col("seq") == col("stored_seq"), "kept")
        .when(was_live & is_live, "updated")
        .when(was_live, "deleted")
        .when(is_live, "inserted")
        .otherwise("absent")
    )
    return merged.join(previous, "rec_key", "left").select(
        "rec_key", "seq", col("rec_value").alias("profile"), outcome.alias("outcome")
    )


def merge_load(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Merge a batch of profile records into a snapshot, ignoring stale records."""
    return merge_records(Snapshot(spark, output), read_log(spark, source))


def profile_table(spark: SparkSession, location: str) -> UpsertTable:
    """Return the output table of `stream_table`, in which a null profile is a tombstone."""
    schema = "rec_key string, seq bigint, profile string"
    return UpsertTable(spark, location, schema, ["rec_key"], version_by="seq")


def stream_table(
    spark: SparkSession,
    source: str,
    output: str,
    state: str,
    *,
    pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Maintain a queryable table of current profiles from upserts and deletes in any order.

    The table resolves conflicts by highest `seq`, so the stream needs neither state nor lookups.
    """
    table = profile_table(spark, output)
    with StreamRun(spark, state, pace) as run:
        log = run.read(source).select(
            "rec_key", "seq", col("rec_value").alias("profile")
        )
        run.upsert("profiles", log, table, reduce=compacted)
    return table.read().filter(col("profile").isNotNull())


def domain_table(spark: SparkSession, location: str) -> UpsertTable:
    """Return the `stream_domain_counts` changelog table; reads give each domain's latest count."""
    return UpsertTable(
        spark, location, "mail_domain string, user_count bigint", ["mail_domain"]
    )


def stream_domain_counts(
    spark: SparkSession,
    source: str,
    output: str,
    state: str,
    *,
    pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Maintain the count of live users per email domain as profiles are updated and deleted."""
    counts = domain_table(spark, output)
    profile = col("rec_value")
    domain_if_live = when(profile.isNotNull(), extract_email_domain(profile))
    with StreamRun(spark, state, pace) as run:
        domains = filter_keyed_records(run.read(source)).withColumn(
            "rec_value", domain_if_live
        )
        count_by_current_group(run, domains, counts)
    return counts.read()
