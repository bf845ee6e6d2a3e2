"""Run the purchase jobs on the `purchase_log` and `profile_log` tables in a data directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lower

from streamtables.plans.purchases import (
    activity,
    audits,
    enrichment,
    live_enrichment,
    payments,
    recommendations,
    repeat_model,
)
from streamtables.session import work_folder
from streamtables.sources.readers import read_table, table_path

PURCHASES = "purchase_log"
PROFILES = "profile_log"

_HELD_OUT_DAYS = 14


def purchase_enrichment_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return both output logs, joining each purchase to its profile as of arrival."""
    work_dir = work_folder(spark, "enrichment-backfill")
    return enrichment.backfill_logs(
        spark, *_source_paths(data_dir), f"{work_dir}/inner", f"{work_dir}/left"
    )


def purchase_enrichment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream purchases and profiles in sync and return both output logs."""
    return _run_enrichment_job(spark, data_dir, live_enrichment.stream_in_step).drop(
        "profile_seq"
    )


def purchase_enrichment_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all profiles, then stream the purchases and return both output logs."""
    return _run_enrichment_job(
        spark, data_dir, live_enrichment.stream_after_catch_up
    ).drop("profile_seq")


def purchase_enrichment_unsynchronised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each purchase with the latest profile read so far and return both output logs."""
    return _run_enrichment_job(spark, data_dir, live_enrichment.stream_unsynchronised)


def lookup_join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join purchases to their buyer's current profile."""
    joined = enrichment.with_current_profile(*_read_logs(spark, data_dir), "inner")
    return joined.withColumnRenamed("rec_value", "purchase").drop("lookup_key")


def lookup_join_derived_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join transaction records to current profiles on the lower-cased account key."""
    logs = (read_table(spark, data_dir, name) for name in ("transaction_log", PROFILES))
    return enrichment.with_current_profile(*logs, "left", lower("rec_key")).drop(
        "profile_seq"
    )


def asof_join_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each purchase to its buyer's profile as of the purchase's event time."""
    return enrichment.with_profile_as_of(*_read_logs(spark, data_dir), at="ts")


def enrichment_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases that a replay against current profiles would enrich differently."""
    return audits.find_profile_drift(*_read_logs(spark, data_dir))


def unmatched_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases dropped by the inner join, with the reason for each."""
    return audits.find_unmatched_purchases(*_read_logs(spark, data_dir))


def purge_deleted_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the purchase log without the records of deleted users."""
    return audits.purge_log(
        spark, *_source_paths(data_dir), work_folder(spark, "purged-purchases")
    )


def stream_late_profile_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return initially unmatched purchases enriched by a profile that followed within an hour."""
    work_dir = work_folder(spark, "late-profiles")
    sources = _source_paths(data_dir)
    return live_enrichment.stream_repairs(
        spark, *sources, f"{work_dir}/corrections", f"{work_dir}/state"
    )


def stream_enriched_purchase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases by day and by the buyer's email domain as of the purchase's arrival."""
    work_dir = work_folder(spark, "purchases-by-domain")
    sources = _source_paths(data_dir)
    return live_enrichment.stream_domain_counts(
        spark, *sources, f"{work_dir}/counts", f"{work_dir}/state"
    )


def stream_purchase_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each buyer's purchases into sessions, split on more than 30 minutes of inactivity."""
    work_dir = work_folder(spark, "purchase-sessions")
    source = table_path(data_dir, PURCHASES)
    return activity.stream_sessions(
        spark, source, f"{work_dir}/sessions", f"{work_dir}/state"
    )


def stream_match_purchase_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each purchase to its buyer's nearest withdrawal within an hour, if there is one."""
    work_dir = work_folder(spark, "purchase-payments")
    sources = table_path(data_dir, PURCHASES), table_path(data_dir, "transaction_log")
    matches = payments.stream_matches(
        spark, *sources, f"{work_dir}/matches", f"{work_dir}/state"
    )
    return matches.select("seq", "rec_key", "payment_seq", "amount")


def approx_rolling_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per day and over trailing 7-day and 28-day windows."""
    output = work_folder(spark, "daily-buyers")
    return activity.summarize_buyers(spark, table_path(data_dir, PURCHASES), output)


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each buyer's purchase probability for the last two weeks, held out from training."""
    work_dir = work_folder(spark, "repeat-purchases")
    source = table_path(data_dir, PURCHASES)
    return repeat_model.score_buyers(
        spark,
        source,
        f"{work_dir}/scores",
        f"{work_dir}/model",
        held_out_days=_HELD_OUT_DAYS,
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new products per buyer, holding out the last two weeks from training."""
    source = table_path(data_dir, PURCHASES)
    output = work_folder(spark, "suggestions")
    return recommendations.write_suggestions(
        spark, source, output, held_out_days=_HELD_OUT_DAYS
    )


def _source_paths(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, PURCHASES), table_path(data_dir, PROFILES)


def _read_logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, PURCHASES), read_table(spark, data_dir, PROFILES)


def _run_enrichment_job(
    spark: SparkSession, data_dir: str, job: Callable[..., DataFrame]
) -> DataFrame:
    work_dir = work_folder(spark, "enrichment-stream")
    return job(
        spark,
        *_source_paths(data_dir),
        f"{work_dir}/inner",
        f"{work_dir}/left",
        f"{work_dir}/state",
    )
