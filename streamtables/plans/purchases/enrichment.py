"""Enrich stored purchases with point-in-time or current profiles.

Records with a null key or value are not valid purchases and are dropped, even by left joins.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, when

from streamtables.operators.joins import asof_join, lookup_join
from streamtables.operators.records import filter_complete_records
from streamtables.operators.slices import plan_slices
from streamtables.plans.profiles.current import live_profiles
from streamtables.sources.outputs import Snapshot
from streamtables.sources.readers import read_log


def enriched_text(purchase: Column, profile: Column) -> Column:
    """Format as `Purchase=<purchase>,UserInfo=[<profile>]`, or `...,UserInfo=null` if no profile."""
    user_info = coalesce(concat(lit("["), profile, lit("]")), lit("null"))
    return concat(lit("Purchase="), purchase, lit(",UserInfo="), user_info)


def unpack_profile(joined: DataFrame, version_col: str) -> DataFrame:
    """Flatten joined purchase and profile records into `purchase`, `profile` and `profile_seq`.

    A matched tombstone counts as no profile, so `profile` and `profile_seq` are both null.
    """
    profile = col(version_col)["rec_value"]
    unpacked = joined.withColumns(
        {
            "profile": profile,
            "profile_seq": when(profile.isNotNull(), col(version_col)["seq"]),
        }
    )
    return unpacked.withColumnRenamed("rec_value", "purchase").drop(version_col)


def enriched_records(purchases: DataFrame) -> DataFrame:
    """Convert purchases with unpacked profiles to left join output records."""
    text = enriched_text(col("purchase"), col("profile"))
    return purchases.select("seq", "rec_key", "profile_seq", text.alias("enriched"))


def filter_matched(records: DataFrame) -> DataFrame:
    """Derive the inner join output by keeping left join records that matched a profile."""
    return records.filter(col("profile_seq").isNotNull())


def union_output_logs(inner_df: DataFrame, left_df: DataFrame) -> DataFrame:
    """Union the inner and left output logs, tagging each row with its `log_name`."""
    return inner_df.select(lit("inner").alias("log_name"), "*").unionByName(
        left_df.select(lit("left").alias("log_name"), "*")
    )


def purchases_as_of(
    purchase_log: DataFrame, tables: Mapping[str, DataFrame], at: str = "seq"
) -> DataFrame:
    """Join purchases to `tables` using `asof_join`.

    Incomplete records are rare and are dropped after the join, so the hot key detection passes
    do not have to read the purchase text.
    """
    return filter_complete_records(asof_join(purchase_log, tables, at=at))


def with_profile_as_of(
    purchase_log: DataFrame, profile_log: DataFrame, at: str = "seq"
) -> DataFrame:
    """Join each purchase to its profile as of arrival, or as of event time if `at` is "ts"."""
    required_cols = list(dict.fromkeys(["seq", "rec_key", at, "rec_value"]))
    versions = {"version": profile_log.select(required_cols)}
    joined = purchases_as_of(purchase_log.select(required_cols), versions, at)
    return unpack_profile(joined.select(*required_cols, "version"), "version")


def with_current_profile(
    log: DataFrame, profile_log: DataFrame, how: str, lookup_key: Column | None = None
) -> DataFrame:
    """Join each record of `log` to the current `profile` and `profile_seq` on `lookup_key`.

    `lookup_key` is an expression over the record and defaults to `rec_key`. `how` is "inner" or
    "left"; a left join keeps the records of unknown and deleted users.
    """
    join_key = col("rec_key") if lookup_key is None else lookup_key
    records = log.drop("ts").withColumn("lookup_key", join_key)
    current_profiles = live_profiles(profile_log).select(
        col("rec_key").alias("lookup_key"), "profile", col("seq").alias("profile_seq")
    )
    slices = plan_slices(records, ["lookup_key"], ["seq"])
    joined = lookup_join(
        filter_complete_records(records), current_profiles, slices, how, resent=True
    )
    return joined.select(*records.columns, "profile", "profile_seq")


def backfill_logs(
    spark: SparkSession,
    purchases: str,
    profiles: str,
    inner_output: str,
    left_output: str,
) -> DataFrame:
    """Replay both stored logs in one batch and overwrite the inner and left output logs.

    The join runs only once: the inner log is filtered from the persisted left log.
    """
    joined = with_profile_as_of(read_log(spark, purchases), read_log(spark, profiles))
    left_df = Snapshot(spark, left_output).publish(enriched_records(joined))
    return union_output_logs(
        Snapshot(spark, inner_output).publish(filter_matched(left_df)), left_df
    )
