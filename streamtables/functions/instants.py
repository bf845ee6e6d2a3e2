"""Parse, format and truncate timestamps in UTC."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    pmod,
    timestamp_millis,
    timestamp_seconds,
    unix_micros,
    unix_millis,
    unix_seconds,
    when,
)

MINUTE_SECONDS = 60
HOUR_SECONDS = 60 * MINUTE_SECONDS
DAY_SECONDS = 24 * HOUR_SECONDS
MICROS_PER_SECOND = 1_000_000

_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?Z\z"
)


def parse_timestamp(text: Column) -> Column:
    """Parse `yyyy-MM-ddTHH:mm:ss[.fraction]Z`, truncated to milliseconds; return null if invalid.

    The format is validated first because a cast alone would accept bare dates and zone offsets.
    """
    timestamp = when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))
    return timestamp_millis(unix_millis(timestamp))


def format_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as `yyyy-MM-ddTHH:mm:ss.SSSZ` in UTC, omitting a zero fraction."""
    seconds = pmod(unix_seconds(timestamp), DAY_SECONDS)
    millis = pmod(unix_millis(timestamp), 1000)
    return concat(
        to_utc_date(timestamp).cast("string"),
        _zero_pad_with_separator("T", floor(seconds / HOUR_SECONDS), 2),
        _zero_pad_with_separator(":", floor(seconds / MINUTE_SECONDS) % 60, 2),
        _zero_pad_with_separator(":", seconds % 60, 2),
        when(millis == 0, "").otherwise(_zero_pad_with_separator(".", millis, 3)),
        lit("Z"),
    )


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / DAY_SECONDS).cast("int"))


def period_start(timestamp: Column | str, period_seconds: int) -> Column:
    """Round a timestamp down to the start of its period, with periods aligned to the Unix epoch."""
    seconds = unix_seconds(timestamp)
    return timestamp_seconds(seconds - pmod(seconds, period_seconds))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of microseconds from `start` to `end`."""
    return unix_micros(end) - unix_micros(start)


def _zero_pad_with_separator(separator: str, number: Column, width: int) -> Column:
    return concat(lit(separator), lpad(number.cast("string"), width, "0"))
