"""Split valid and rejected rows using a `reason` column, which is null for valid rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, format_string, lit, raise_error, when

from streamtables.session import materialize

REASON = "reason"
QUARANTINE_COLUMNS = ("seq", "ts", "rec_key", "rec_value", REASON)


def materialize_checked(df: DataFrame) -> DataFrame:
    """Materialize expensive validation results for reuse. Only rejected rows keep `rec_value`."""
    raw_value = when(col(REASON).isNotNull(), col("rec_value"))
    return materialize(df.withColumn("rec_value", raw_value), "checked")


def accepted_rows(df: DataFrame) -> DataFrame:
    """Return the rows with no rejection reason."""
    return df.filter(col(REASON).isNull()).drop(REASON)


def rejected_rows(df: DataFrame) -> DataFrame:
    """Return rejected records in full, with the reason, so they can be fixed and replayed."""
    return df.filter(col(REASON).isNotNull()).select(*QUARANTINE_COLUMNS)


def reject_null_rows(df: DataFrame, column: str, reason: str) -> DataFrame:
    """Return the rows where `column` is null, tagged with `reason`."""
    return df.filter(col(column).isNull()).withColumn(REASON, lit(reason))


def fail_on(df: DataFrame, is_fatal: Column) -> DataFrame:
    """Pass rows through, but fail the job if one matches `is_fatal`, reporting its seq and reason."""
    message = format_string("Unreadable record at seq %d: %s", "seq", REASON)
    return df.filter(when(is_fatal, raise_error(message)).otherwise(True))
