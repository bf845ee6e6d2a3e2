"""Queries that run the profile jobs on the `profile_log` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from streamtables.operators.records import sent_before, get_lookback_start
from streamtables.plans.profiles import current, history, links, overview
from streamtables.session import work_folder
from streamtables.sources.outputs import Snapshot
from streamtables.sources.readers import read_table, table_path

LOG = "profile_log"


def current_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each non-deleted user's current profile, with the standard fields as columns."""
    return current.with_standard_fields(
        current.live_profiles(read_table(spark, data_dir, LOG))
    )


def compact_profile_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the log to the latest record per key, including tombstones."""
    output = work_folder(spark, "compacted-profiles")
    return current.compact_log(spark, table_path(data_dir, LOG), output)


def merge_profile_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the last week's records into a snapshot of earlier ones and return the outcomes."""
    log = read_table(spark, data_dir, LOG)
    is_before_cutoff = sent_before(get_lookback_start(log, 7))
    table = Snapshot(spark, work_folder(spark, "merged-profiles"))
    current.merge_records(table, log.filter(is_before_cutoff))
    return current.merge_records(table, log.filter(~is_before_cutoff))


def stream_profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole log into a table and return the current profiles."""
    work_dir = work_folder(spark, "profile-table")
    return current.stream_table(
        spark, table_path(data_dir, LOG), f"{work_dir}/table", f"{work_dir}/state"
    )


def stream_mail_domain_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log and return the latest published count of live users per email domain."""
    work_dir = work_folder(spark, "mail-domains")
    source = table_path(data_dir, LOG)
    return current.stream_domain_counts(
        spark, source, f"{work_dir}/counts", f"{work_dir}/state"
    )


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every profile version with its validity range."""
    output = work_folder(spark, "profile-history")
    return history.write_history(spark, table_path(data_dir, LOG), output)


def profile_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields that each update added, changed or removed."""
    return history.field_changes(read_table(spark, data_dir, LOG))


def linked_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users who are connected by having ever shared an email address or handle."""
    return links.user_groups(read_table(spark, data_dir, LOG))


def user_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's current profile, favourite colour and purchase totals."""
    sources = (
        table_path(data_dir, name) for name in (LOG, "colour_lines", "purchase_log")
    )
    return overview.write_overview(spark, *sources, work_folder(spark, "user-overview"))
