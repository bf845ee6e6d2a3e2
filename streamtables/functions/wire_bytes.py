"""Serialize and deserialize typed values in the binary wire format used by topics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import conv, length, lpad, try_validate_utf8, unhex, when

_LONG_BYTES = 8


def encode_text(text: Column) -> Column:
    """Encode a string as UTF-8 bytes."""
    return text.cast("binary")


def decode_text(data: Column) -> Column:
    """Decode bytes to a string; return null if they are not valid UTF-8."""
    return try_validate_utf8(data.cast("string"))


def encode_long(number: Column) -> Column:
    """Encode a signed 64-bit integer as 8 big-endian bytes."""
    return unhex(lpad(F.hex(number.cast("bigint")), 2 * _LONG_BYTES, "0"))


def decode_long(data: Column) -> Column:
    """Decode 8 big-endian bytes to a signed integer; return null for any other length."""
    return when(length(data) == _LONG_BYTES, conv(F.hex(data), 16, -10).cast("bigint"))
