"""Derive version history (SCD Type 2) and field-level changes from the profile log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, map_zip_with, struct, when

from streamtables.functions.profile_fields import parse_profile_fields
from streamtables.operators.records import filter_keyed_records
from streamtables.operators.running import previous_value, running_sum, with_running
from streamtables.operators.slices import plan_slices
from streamtables.session import materialize
from streamtables.sources.outputs import Snapshot
from streamtables.sources.readers import read_log


def changes(log: DataFrame) -> DataFrame:
    """Return the records that change their key's value, with `old_value` (initially null)."""
    records = filter_keyed_records(log).select("rec_key", "seq", "rec_value")
    slices = plan_slices(log, ["rec_key"], ["seq"])
    aggregates = {"old_value": previous_value(col("rec_value"))}
    with_old_value = with_running(records, slices, aggregates, resent=True)
    return with_old_value.filter(~col("rec_value").eqNullSafe(col("old_value")))


def versions(log: DataFrame) -> DataFrame:
    """Return each profile version with its `seq` validity range and the operation that ended it.

    A version is emitted at the change that ends it. A sentinel `closing` row is appended after
    each key's last change to emit the version that is still open.
    """
    profile_changes = materialize(changes(log).drop("old_value"), "profile-changes")
    change_rows = profile_changes.withColumn("closing", lit(False))
    sentinel_rows = profile_changes.groupBy("rec_key").agg(
        F.max("seq").alias("seq"), lit(True).alias("closing")
    )
    timeline = change_rows.unionByName(sentinel_rows, allowMissingColumns=True)
    is_change = ~col("closing")
    is_version = col("rec_value").isNotNull()
    aggregates = {
        "versions": running_sum(is_version.cast("bigint")),
        "profile": previous_value(col("rec_value")),
        "from_seq": previous_value(col("seq")),
    }
    version_ends = with_running(
        timeline, plan_slices(change_rows, ["rec_key"], ["seq", "closing"]), aggregates
    )
    return version_ends.filter(col("profile").isNotNull()).select(
        "rec_key",
        (col("versions") - is_version.cast("bigint")).alias("version_no"),
        "profile",
        "from_seq",
        when(is_change, col("seq")).alias("to_seq"),
        when(is_version, "update").when(is_change, "delete").alias("ended_by"),
    )


def write_history(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write the profile log as a history table with one row per version."""
    return Snapshot(spark, output).publish(versions(read_log(spark, source)))


def field_changes(log: DataFrame) -> DataFrame:
    """Return one row per field that a record added, changed or removed. Missing fields are null."""
    value_pairs = map_zip_with(
        parse_profile_fields(col("old_value")),
        parse_profile_fields(col("rec_value")),
        lambda _, old, new: struct(old.alias("old_content"), new.alias("new_content")),
    )
    exploded = changes(log).select(
        "seq", "rec_key", explode(value_pairs).alias("field_name", "both")
    )
    flattened = exploded.select("seq", "field_name", "rec_key", "both.*")
    return flattened.filter(~col("old_content").eqNullSafe(col("new_content")))
