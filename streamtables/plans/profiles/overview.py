"""Combine the profile, colour and purchase logs into one row per user."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from streamtables.operators.records import filter_complete_records, deduplicate_records
from streamtables.plans.colours.choices import (
    validate_lines,
    choice_log,
    current_colours,
)
from streamtables.plans.profiles.current import live_profiles
from streamtables.sources.outputs import Snapshot
from streamtables.sources.readers import read_log


def build_user_overview(
    profile_log: DataFrame, colour_lines: DataFrame, purchase_log: DataFrame
) -> DataFrame:
    """Return each user's current profile, current colour and purchase totals, where available.

    Each log is pre-aggregated by user, so the final aggregation sees at most three rows per key.
    """
    user_key = col("rec_key").alias("user_key")
    profiles = live_profiles(profile_log).select(user_key, "profile")
    colours = current_colours(choice_log(validate_lines(colour_lines))).select(
        col("user_name").alias("user_key"), "colour"
    )
    purchases = (
        deduplicate_records(filter_complete_records(purchase_log).drop("rec_value"))
        .groupBy(user_key)
        .agg(count("*").alias("purchase_count"), F.max("ts").alias("last_purchase_ts"))
    )
    user_attributes = profiles.unionByName(colours, allowMissingColumns=True)
    return (
        user_attributes.unionByName(purchases, allowMissingColumns=True)
        .groupBy("user_key")
        .agg(
            F.max("profile").alias("profile"),
            F.max("colour").alias("colour"),
            zeroifnull(F.max("purchase_count")).alias("purchase_count"),
            F.max("last_purchase_ts").alias("last_purchase_ts"),
        )
    )


def write_overview(
    spark: SparkSession, profiles: str, colour_lines: str, purchases: str, output: str
) -> DataFrame:
    """Write the user table: current profile, current colour and purchase totals."""
    logs = (read_log(spark, source) for source in (profiles, colour_lines, purchases))
    return Snapshot(spark, output).publish(build_user_overview(*logs))
