"""Mergeable theta sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

# A sketch keeps the 2**14 smallest hashes: at most 128 KiB, exact up to that many values, and a
# standard error of 0.8% beyond. Input order and duplicates do not affect which hashes are kept.
_LG_NOM_ENTRIES = 14


def distinct_sketch(value: Column | str) -> Column:
    """Aggregate values into a theta sketch, hashing them first so empty strings are not skipped."""
    return theta_sketch_agg(xxhash64(value), _LG_NOM_ENTRIES)


def merge_sketches(sketch: Column | str) -> Column:
    """Aggregate sketches into a single union sketch."""
    return theta_union_agg(sketch, _LG_NOM_ENTRIES)


def distinct_estimate(sketch: Column | str) -> Column:
    """Return a sketch's estimated distinct count."""
    return theta_sketch_estimate(sketch)
