"""Lookup joins against current tables and as-of (point-in-time) joins against versioned tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, broadcast, lit, struct, unix_micros

from streamtables.operators.running import last_non_null, with_running
from streamtables.operators.slices import SLICE, TASK, KeySlices, plan_slices

MAX_BROADCAST_ROWS = 100_000

_LEFT_OR_INNER_JOINS = ("inner", "left", "left_semi", "left_anti")


def lookup_join(
    facts: DataFrame,
    table: DataFrame,
    slices: KeySlices,
    how: str,
    *,
    resent: bool = False,
) -> DataFrame:
    """Join facts to a lookup table of any size with one or a few rows per key.

    `slices` is planned on the facts and defines the join keys. A hot key's facts are split across
    slices and its lookup row is replicated to each. Spark's built-in skew handling is not enough,
    because it skips joins whose lookup side comes directly from an aggregation. No join hint is
    applied, so Spark broadcasts the table only if it estimates it to be small.

    If `resent` is true, facts are deduplicated on the key and order columns of `slices`, reusing
    the join's shuffle.
    """
    if how not in _LEFT_OR_INNER_JOINS:
        raise ValueError(
            f"A lookup join is one of {_LEFT_OR_INNER_JOINS}, not {how!r}."
        )
    sliced = slices.assign_distinct(facts) if resent else slices.assign(facts)
    return slices.join(sliced, table, how).drop(SLICE, TASK)


def small_table_join(
    facts: DataFrame,
    table: DataFrame,
    key: str,
    id_cols: Sequence[str],
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Left-join facts to a narrow lookup table, broadcasting it if it has at most `max_rows` rows.

    Larger tables fall back to a `lookup_join` that distributes the facts by `id_cols`.
    """
    if table.limit(max_rows + 1).count() <= max_rows:
        return facts.join(broadcast(table), key, "left")
    return lookup_join(facts, table, plan_slices(facts, [key], id_cols), "left")


def asof_join(
    facts: DataFrame,
    tables: Mapping[str, DataFrame],
    key: str = "rec_key",
    at: str = "seq",
    *,
    forward: bool = False,
    following: Mapping[str, str] | None = None,
    size: int | None = None,
) -> DataFrame:
    """Join each fact to its key's version in each table, as of the fact's `at` value.

    Each entry in `tables` is a changelog and adds a struct column of the same name containing the
    matching row, or null. Matching on `at` is inclusive, ties are broken by the highest `seq`, and
    a version with a null `at` is valid from the beginning. Deletes are ordinary versions, so they
    supersede earlier ones. If `forward` is true, the direction is reversed: each fact matches the
    first version at or after it.

    `following` maps additional output columns to names in `tables`. Each holds the nearest version
    in the opposite direction, so a single pass finds both the previous and the next version.

    Facts and versions are unioned into one timeline per key, so the cost is linear in the total
    row count, even for hot keys. Each input is deduplicated on key and `seq`. If the approximate
    total is known, pass it as `size` to skip the scan that counts the inputs.
    """
    timeline = _pack_timeline_rows(facts, key, at, "_fact", len(tables), forward)
    for side, (name, versions) in enumerate(tables.items()):
        valid_versions = versions.filter(F.col(key).isNotNull())
        packed = _pack_timeline_rows(valid_versions, key, at, name, side, forward)
        timeline = timeline.unionByName(packed, allowMissingColumns=True)

    order_cols = [name for name in ("_at", "_side", "_tie") if name in timeline.columns]
    slices = plan_slices(timeline, [key], order_cols, size=size)
    matches = {name: last_non_null(F.col(name)) for name in tables}
    is_fact = F.col("_side") == len(tables)
    joined = with_running(
        timeline, slices, matches, resent=True, has_values=~is_fact, following=following
    )
    return joined.filter(is_fact).select(key, "_fact.*", *tables, *(following or ()))


def _pack_timeline_rows(
    df: DataFrame, key: str, at: str, struct_name: str, side: int, reverse: bool
) -> DataFrame:
    """Pack non-key columns into `struct_name` and add the timeline's integer sort keys."""
    is_timestamp = df.schema[at].dataType.typeName() == "timestamp"
    sort_keys = {"_at": unix_micros(at) if is_timestamp else F.col(at)}
    if at != "seq":
        sort_keys["_tie"] = F.col("seq")
    return df.select(
        key,
        lit(side).alias("_side"),
        *(
            (bitwise_not(col) if reverse else col).alias(name)
            for name, col in sort_keys.items()
        ),
        struct(*(column for column in df.columns if column != key)).alias(struct_name),
    )
