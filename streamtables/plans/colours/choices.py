"""Parse `user,colour` lines into choices keyed by user.

Lines are lower-cased and split on commas without trimming. A line whose colour is not allowed is
filtered out, so the user's previous choice remains in effect.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lower, substring_index, when

from streamtables.operators.quarantine import (
    REASON,
    materialize_checked,
    fail_on,
    rejected_rows,
)
from streamtables.operators.records import latest_live_records
from streamtables.sources.outputs import Snapshot
from streamtables.sources.readers import read_log

# Default allowed colours; jobs can override them.
COLOURS = ("red", "green", "blue")

_TRAILING_COMMAS_ONLY_PATTERN = r"\A[^,]*+,++\z"
_MALFORMED_STATUSES = ("null_line", "missing_field")
_PARSED_STATUSES = ("accepted", "other_colour")


def validate_lines(
    lines: DataFrame, colours: Sequence[str] = COLOURS, strict: bool = False
) -> DataFrame:
    """Add `status`, the parsed `user_name` and `colour`, and a `reason` for malformed lines.

    A line is accepted, filtered out (no_comma, other_colour) or malformed (null_line, or
    missing_field when only commas follow the first field). With `strict`, a malformed line
    fails the job. The parsed fields are only meaningful for accepted and other_colour.
    """
    line = col("rec_value")
    colour = lower(substring_index(substring_index(line, ",", 2), ",", -1))
    status = (
        when(
            line.contains(",") & colour.isin([name.lower() for name in colours]),
            "accepted",
        )
        .when(line.isNull(), "null_line")
        .when(~line.contains(","), "no_comma")
        .when(line.rlike(_TRAILING_COMMAS_ONLY_PATTERN), "missing_field")
        .otherwise("other_colour")
    )
    validated = lines.withColumns(
        {
            "status": status,
            "user_name": lower(substring_index(line, ",", 1)),
            "colour": colour,
            REASON: when(status.isin(*_MALFORMED_STATUSES), status),
        }
    )
    return fail_on(validated, col(REASON).isNotNull()) if strict else validated


def choice_log(validated: DataFrame) -> DataFrame:
    """Return accepted lines as a record log with the user as key and the colour as value."""
    return validated.filter(col("status") == "accepted").select(
        "seq", "ts", col("user_name").alias("rec_key"), col("colour").alias("rec_value")
    )


def as_choices(log: DataFrame) -> DataFrame:
    """Rename the key and value columns of a `choice_log` to `user_name` and `colour`."""
    return log.withColumnsRenamed({"rec_key": "user_name", "rec_value": "colour"})


def read_choices(lines: DataFrame, colours: Sequence[str] = COLOURS) -> DataFrame:
    """Return `seq`, `ts`, `user_name` and `colour` for each accepted line."""
    return as_choices(choice_log(validate_lines(lines, colours)))


def current_colours(log: DataFrame) -> DataFrame:
    """Return each user's latest colour and its `seq` from a `choice_log`."""
    return as_choices(latest_live_records(log.drop("ts"))).select(
        "user_name", "colour", "seq"
    )


def write_choice_log(
    spark: SparkSession,
    source: str,
    output: str,
    quarantine: str,
    *,
    colours: Sequence[str] = COLOURS,
    strict: bool = False,
) -> DataFrame:
    """Re-key accepted lines by user, quarantine malformed ones and return each line's status."""
    validated = materialize_checked(
        validate_lines(read_log(spark, source), colours, strict)
    )
    Snapshot(spark, quarantine).publish(rejected_rows(validated))
    Snapshot(spark, output).publish(choice_log(validated))
    has_fields = col("status").isin(*_PARSED_STATUSES)
    fields = (
        when(has_fields, col(name)).alias(name) for name in ("user_name", "colour")
    )
    return validated.select("seq", "status", *fields)
