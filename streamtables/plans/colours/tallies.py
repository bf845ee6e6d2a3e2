"""Count users by their current colour. A new choice retracts the user's earlier one."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from streamtables.operators.joins import small_table_join
from streamtables.operators.quarantine import rejected_rows
from streamtables.operators.records import latest_per_key
from streamtables.operators.regroup import DELTA, retract_and_add
from streamtables.operators.running import previous_value, running_sum, with_running
from streamtables.operators.slices import plan_slices
from streamtables.plans.colours.choices import (
    COLOURS,
    as_choices,
    validate_lines,
    choice_log,
    read_choices,
)
from streamtables.plans.logs.delivery import stream_text_files
from streamtables.session import cached, materialize, meanwhile
from streamtables.sources.outputs import Snapshot
from streamtables.sources.readers import read_log
from streamtables.streaming.regroup import count_by_current_group
from streamtables.streaming.runs import AVAILABLE_NOW, TriggerConfig, StreamRun
from streamtables.streaming.tables import UpsertTable


def choices_with_previous(
    lines: DataFrame, colours: Sequence[str] = COLOURS
) -> DataFrame:
    """Return each choice in `lines` with `previous_colour`, which is null for a user's first."""

    def parse_choices(df: DataFrame) -> DataFrame:
        return read_choices(df, colours).drop("ts")

    slices = plan_slices(lines, ["user_name"], ["seq"], derive=parse_choices)
    return with_running(
        parse_choices(lines), slices, {"previous_colour": previous_value(col("colour"))}
    )


def choice_deltas(lines: DataFrame, colours: Sequence[str] = COLOURS) -> DataFrame:
    """Emit -1 for each choice's previous colour and +1 for its new one, even if they are equal."""
    deltas = retract_and_add(
        choices_with_previous(lines, colours), "previous_colour", "colour"
    )
    return deltas.select("seq", DELTA, "user_name", "colour")


def count_changelog(lines: DataFrame, colours: Sequence[str] = COLOURS) -> DataFrame:
    """Return the running `user_count` per colour, ordering each retraction before its addition."""
    deltas = materialize(
        choice_deltas(lines, colours).drop("user_name"), "colour-deltas"
    )
    aggregates = {"user_count": running_sum(col(DELTA).cast("bigint"))}
    return with_running(
        deltas, plan_slices(deltas, ["colour"], ["seq", DELTA]), aggregates
    )


def count_table(spark: SparkSession, location: str) -> UpsertTable:
    """Return the upsert table of `stream_counts`; reading it gives the latest count per colour."""
    return UpsertTable(spark, location, "colour string, user_count bigint", ["colour"])


def stream_counts(
    spark: SparkSession,
    source: str,
    output: str,
    choices: str,
    quarantine: str,
    state: str,
    *,
    colours: Sequence[str] = COLOURS,
    strict: bool = False,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain and publish the user count per favourite colour from a stream of lines.

    The first stage re-keys the lines by user into the `choices` log. The second reads that log as
    a table of latest choices and updates the counts. Each stage resumes independently.
    """
    counts = count_table(spark, output)
    with StreamRun(spark, state, pace) as run:
        validated = validate_lines(run.read(source), colours, strict)
        run.append("choices", choice_log(validated), choices)
        run.append("quarantine", rejected_rows(validated), quarantine)
        run.finish_stage()
        count_by_current_group(run, run.read(choices), counts)
    return counts.read()


def stream_from_text_files(
    spark: SparkSession,
    source: str,
    output: str,
    state: str,
    *,
    colours: Sequence[str] = COLOURS,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Count users by colour from text files, ordering choices by file arrival and line number.

    Writes the `lines`, `choices`, `quarantine` and `counts` logs under `output`. Returns each user's
    latest choice with its `file`, its `line_no` and the published `user_count` of its colour.
    """
    lines_path, *output_paths = (
        f"{output}/{name}" for name in ("lines", "counts", "choices", "quarantine")
    )
    for run in StreamRun(spark, state, pace).rounds():
        records = stream_text_files(
            spark, source, lines_path, f"{state}/lines", pace=run.pace
        )
        if not records.isEmpty():
            stream_counts(
                spark,
                lines_path,
                *output_paths,
                f"{state}/counts",
                colours=colours,
                pace=run.pace,
            )

    accepted = validate_lines(records, colours).filter(col("status") == "accepted")
    choices = accepted.select("user_name", "colour", "seq", "file", "line_no")
    counts = count_table(spark, f"{output}/counts").read()
    return small_table_join(
        latest_per_key(choices, ["user_name"]), counts, "colour", ["seq"]
    )


def backfill_counts(
    spark: SparkSession,
    source: str,
    output: str,
    users: str,
    quarantine: str,
    *,
    colours: Sequence[str] = COLOURS,
    strict: bool = False,
) -> DataFrame:
    """Rebuild each user's colour and the user count per colour from the full log of lines.

    A previously chosen colour with no remaining users is listed with a count of 0.
    """
    validated = validate_lines(read_log(spark, source), colours, strict)
    by_user_colour = as_choices(choice_log(validated)).groupBy("user_name", "colour")
    with (
        cached(by_user_colour.agg(F.max("seq").alias("seq"))) as choices,
        meanwhile(
            spark, lambda: Snapshot(spark, quarantine).publish(rejected_rows(validated))
        ),
    ):
        latest = Snapshot(spark, users).publish(latest_per_key(choices, ["user_name"]))
        with_all_colours = latest.unionByName(
            choices.select("colour"), allowMissingColumns=True
        )
        counts = with_all_colours.groupBy("colour").agg(
            count("user_name").alias("user_count")
        )
        return Snapshot(spark, output).publish(counts)
