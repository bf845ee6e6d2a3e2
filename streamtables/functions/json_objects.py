"""Strict parsing and serialization of JSON objects, with lenient field coercion."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    lit,
    regexp_extract,
    schema_of_variant,
    to_json,
    transform_values,
    when,
    xxhash64,
)

from streamtables.functions.binding import bind_once, make_struct

_CORRUPT_RECORD_COLUMN = "_error"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_QUOTED_DECIMAL = r'\A"([+-]?\d+)(\.\d*)?"\z'


def parse_strict_object(text: Column, fields: Sequence[str] = ()) -> Column:
    """Parse top-level `fields` into a struct of variants; null unless `text` is one JSON object.

    A missing field is SQL null and a JSON null is a variant null. Duplicate keys keep their last
    value. Spark's parser ignores trailing content after the first value, so the text is parsed as
    the first element of an array whose second element must be a checksum of that text.
    """
    checksum = xxhash64(text).cast("string")
    wrapped = concat(lit('{"items":['), text, lit(',{"_end":"'), checksum, lit('"}]}'))
    fields_ddl = ", ".join([*(f"`{name}`: variant" for name in fields), "_end: string"])

    def extract_valid_object(parsed: Column) -> Column:
        checksum_matches = get(parsed["items"], 1)["_end"] == checksum
        is_valid = parsed[_CORRUPT_RECORD_COLUMN].isNull()
        if fields:
            # A nested object with duplicate keys is valid JSON but fails to parse as a variant.
            is_valid = is_valid | parse_strict_object(text).isNotNull()
        return when(checksum_matches & is_valid, get(parsed["items"], 0))

    schema = f"items array<struct<{fields_ddl}>>, {_CORRUPT_RECORD_COLUMN} string"
    return bind_once(
        from_json(wrapped, schema, _STRICT_JSON_OPTIONS), extract_valid_object
    )


def as_text(field: Column) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return when(_is_string(field), field.cast("string"))


def as_integer(text: Column, parsed: Column, name: str) -> Column:
    """Return a field of `parse_strict_object(text)` if it is a 64-bit JSON integer, otherwise null.

    A variant does not distinguish 5.0 from 5, so the value is read from the raw text.
    """
    raw_value = from_json(text, f"`{name}` string")[name]
    return when(~_is_string(parsed[name]), raw_value.try_cast("bigint"))


def coerce_to_long(field: Column) -> Column:
    """Coerce a variant to a 64-bit integer.

    Numbers and decimal strings are truncated toward zero and true becomes 1. Everything else
    becomes 0, including numbers that overflow 64 bits.
    """
    from_string = regexp_extract(to_json(field), _QUOTED_DECIMAL, 1).try_cast("bigint")
    number = when(_is_string(field), from_string).otherwise(field.try_cast("bigint"))
    return coalesce(number, lit(0))


def to_json_object(**fields: Column) -> Column:
    """Serialize the fields to a compact JSON object in the given order, including nulls."""
    return to_json(make_struct(**fields), {"ignoreNullFields": "false"})


def with_text_field(text: Column, name: str, value: Column) -> Column:
    """Replace a JSON object's top-level field `name` with a string, preserving other fields."""
    fields = from_json(text, "map<string, variant>")
    new = value.cast("variant")
    updated = transform_values(
        fields, lambda key, old: when(key == name, new).otherwise(old)
    )
    return to_json(updated)


def _is_string(field: Column) -> Column:
    return schema_of_variant(field) == "STRING"
