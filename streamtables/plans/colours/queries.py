"""Queries that run the colour jobs on the `colour_lines` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from streamtables.plans.colours import choices, movements, tallies
from streamtables.session import work_folder
from streamtables.sources.outputs import Snapshot
from streamtables.sources.readers import read_table, table_path

LINES = "colour_lines"


def favourite_colour_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all lines and return the latest published user count per colour."""
    work_dir = work_folder(spark, "favourite-colour-stream")
    return tallies.stream_counts(
        spark,
        table_path(data_dir, LINES),
        output=f"{work_dir}/counts",
        choices=f"{work_dir}/choices",
        quarantine=f"{work_dir}/quarantine",
        state=f"{work_dir}/state",
    )


def favourite_colour_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the user count per colour from all lines in one batch."""
    work_dir = work_folder(spark, "favourite-colour-backfill")
    return tallies.backfill_counts(
        spark,
        table_path(data_dir, LINES),
        f"{work_dir}/counts",
        f"{work_dir}/users",
        f"{work_dir}/quarantine",
    )


def validate_colour_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each line as accepted, filtered out or malformed."""
    work_dir = work_folder(spark, "colour-lines")
    return choices.write_choice_log(
        spark,
        table_path(data_dir, LINES),
        f"{work_dir}/choices",
        f"{work_dir}/quarantine",
    )


def current_user_colours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a choice log keyed by user and read back each user's current colour."""
    log = choices.choice_log(choices.validate_lines(read_table(spark, data_dir, LINES)))
    return choices.current_colours(
        Snapshot(spark, work_folder(spark, "choices")).publish(log)
    )


def colour_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each choice as a retraction from the old colour and an addition to the new one."""
    return tallies.choice_deltas(read_table(spark, data_dir, LINES))


def colour_count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running user count per colour after each addition and retraction."""
    return tallies.count_changelog(read_table(spark, data_dir, LINES))


def colour_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions and distinct users for each (from, to) colour pair."""
    return movements.transitions(read_table(spark, data_dir, LINES))


def daily_colour_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user count per colour at the end of each day."""
    return movements.daily_standings(read_table(spark, data_dir, LINES))


def colour_share_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each colour's user share over the next ten choices per user."""
    return movements.forecast_shares(read_table(spark, data_dir, LINES))
