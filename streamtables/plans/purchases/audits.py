"""Audit and clean up the purchase log against the profile log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, octet_length, when

from streamtables.operators.joins import lookup_join
from streamtables.operators.records import compacted, filter_keyed_records
from streamtables.operators.slices import plan_slices
from streamtables.plans.purchases.enrichment import purchases_as_of
from streamtables.sources.outputs import Snapshot
from streamtables.sources.readers import read_log


def find_profile_drift(purchase_log: DataFrame, profile_log: DataFrame) -> DataFrame:
    """Return purchases whose buyer's profile was created, deleted or changed after the purchase."""
    versions = profile_log.drop("ts")
    purchases_without_text = purchase_log.drop("ts").withColumn(
        "rec_value", octet_length("rec_value")
    )
    tables = {"then": versions, "now": _as_static_versions(compacted(versions))}
    joined = purchases_as_of(purchases_without_text, tables)
    asof_profile = col("then.rec_value")
    current_profile = col("now.rec_value")
    drift_type = (
        when(asof_profile.isNull(), "created")
        .when(current_profile.isNull(), "deleted")
        .otherwise("changed")
    )
    return joined.filter(~asof_profile.eqNullSafe(current_profile)).select(
        "seq",
        "rec_key",
        asof_profile.alias("profile_then"),
        current_profile.alias("profile_now"),
        drift_type.alias("drift"),
    )


def find_unmatched_purchases(
    purchase_log: DataFrame, profile_log: DataFrame
) -> DataFrame:
    """Return purchases with no matching profile and the reason: deleted, not_yet_created or unknown."""
    versions = _profile_live_flags(profile_log)
    creations = (
        versions.filter("live").groupBy("rec_key").agg(F.min("seq").alias("first_seq"))
    )
    tables = {"then": versions, "creation": _as_static_versions(creations)}
    joined = purchases_as_of(purchase_log.drop("ts"), tables)
    first_seq = col("creation.first_seq")
    reason = (
        when(first_seq.isNull(), "unknown")
        .when(first_seq < col("seq"), "deleted")
        .otherwise("not_yet_created")
    )
    return joined.filter(~col("then.live").eqNullSafe(True)).select(
        "seq", "rec_key", col("rec_value").alias("purchase"), reason.alias("reason")
    )


def without_deleted_users(log: DataFrame, profile_log: DataFrame) -> DataFrame:
    """Deduplicate `log` and drop keys whose latest profile record is a tombstone."""
    users = (
        _profile_live_flags(profile_log)
        .groupBy("rec_key")
        .agg(max_by("live", "seq").alias("live"))
    )
    deleted_keys = users.filter(~col("live")).select("rec_key")
    slices = plan_slices(log, ["rec_key"], ["seq"])
    return lookup_join(log, deleted_keys, slices, "left_anti", resent=True).select(
        *log.columns
    )


def purge_log(
    spark: SparkSession, purchases: str, profiles: str, output: str
) -> DataFrame:
    """Write a new snapshot of the purchase log, excluding the records of deleted users."""
    purged = without_deleted_users(
        read_log(spark, purchases), read_log(spark, profiles)
    )
    return Snapshot(spark, output).publish(purged)


def _profile_live_flags(profile_log: DataFrame) -> DataFrame:
    return filter_keyed_records(profile_log).select(
        "rec_key", "seq", col("rec_value").isNotNull().alias("live")
    )


def _as_static_versions(table: DataFrame) -> DataFrame:
    """Mark rows as always valid (null `seq`), so the lookup can share an as-of join's shuffle."""
    return table.withColumn("seq", lit(None).cast("bigint"))
