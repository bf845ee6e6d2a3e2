"""Parse profile strings of the form `Name=value,Name=value`.

Whitespace is not trimmed and names are case-sensitive. Entries without `=` are ignored, the value
starts after the first `=`, and duplicate names keep their last value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    get,
    instr,
    lit,
    lower,
    map_from_entries,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from streamtables.functions.binding import bind_once

NO_DOMAIN = "(none)"


def get_profile_field(profile: Column, name: str) -> Column:
    """Return a field's value: null if the field is missing, an empty string if it is empty."""
    delimited = concat(lit(","), profile)
    prefix = f",{name}="
    value = substring_index(substring_index(delimited, prefix, -1), ",", 1)
    return when(delimited.contains(prefix), value)


def parse_profile_fields(profile: Column) -> Column:
    """Parse a profile into a map of field names to values. A null profile yields an empty map."""
    pairs = F.filter(
        split(coalesce(profile, lit("")), ","), lambda text: text.contains("=")
    )
    return bind_once(
        sort_array(transform(pairs, _parse_field_with_position)), _deduplicate_fields
    )


def extract_email_domain(profile: Column) -> Column:
    """Return the lowercased text after the last `@` in the Email field, or `NO_DOMAIN`."""
    email = get_profile_field(profile, "Email")
    domain = lower(substring_index(email, "@", -1))
    return when(email.contains("@"), domain).otherwise(NO_DOMAIN)


def _parse_field_with_position(piece: Column, place: Column) -> Column:
    return struct(
        substring_index(piece, "=", 1).alias("name"),
        place.alias("place"),
        substr(piece, instr(piece, "=") + 1).alias("content"),
    )


def _deduplicate_fields(ordered: Column) -> Column:
    deduped = F.filter(
        ordered,
        lambda field, index: ~field["name"].eqNullSafe(get(ordered, index + 1)["name"]),
    )
    return map_from_entries(transform(deduped, lambda field: field.dropFields("place")))
