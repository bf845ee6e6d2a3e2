"""Bind expressions to names so that expensive ones are evaluated only once when reused."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct, transform


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row, even in conditionals and lambdas."""
    return transform(array(value), func)[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of `struct_col` as top-level columns, evaluated once per row.

    During predicate pushdown, Catalyst inlines a projected expression into every filter it pushes
    past the projection. It cannot push down a filter on a generator's output, while filters on
    other columns still reach the scan.
    """
    nested_df = df.withColumn("_record", struct_col)
    return nested_df.select(*df.columns, inline(array("_record")))


def make_struct(**fields: Column) -> Column:
    """Build a struct with the fields in the given order."""
    return struct(*(value.alias(name) for name, value in fields.items()))
