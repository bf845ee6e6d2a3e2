"""Convert changes to a keyed table into retractions and additions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

DELTA = "delta"


def retract_and_add(changes: DataFrame, old_column: str, new_column: str) -> DataFrame:
    """Split each change into a retraction (old value, `DELTA` -1) and an addition (new value, +1).

    Both values are returned in `new_column`. Null values, such as before a key's first record or
    after its deletion, produce no row. Summing the deltas by value gives the key count per value.
    """
    deltas = array(
        struct(lit(-1).alias(DELTA), col(old_column).alias(new_column)),
        struct(lit(1).alias(DELTA), col(new_column).alias(new_column)),
    )
    other_columns = [
        name for name in changes.columns if name not in (old_column, new_column)
    ]
    return changes.select(*other_columns, inline(deltas)).filter(
        col(new_column).isNotNull()
    )
