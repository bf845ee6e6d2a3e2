"""A mergeable frequent-items (heavy hitters) summary with a fixed number of counters.

Implements the Misra-Gries summary, merged as in Agarwal et al., "Mergeable Summaries" (PODS 2012).
After N items, a counter never exceeds the true count and underestimates it by at most
N / (counters + 1), regardless of input order or batching.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, desc, inline, struct, when


def shrink_counts(
    counts: DataFrame, item_col: str, count_col: str, num_counters: int
) -> DataFrame:
    """Sum counts by item, then decrement them equally until at most `num_counters` are positive.

    `counts` may mix exact counts of new items with rows from earlier summaries.
    """
    sums = counts.groupBy(item_col).agg(F.sum(count_col).alias(count_col))
    top_items = sums.orderBy(desc(count_col), item_col).limit(num_counters + 1)
    packed = top_items.agg(
        collect_list(struct(item_col, count_col)).alias("leaders"),
        when(count("*") > num_counters, F.min(count_col)).otherwise(0).alias("excess"),
    )
    decremented = packed.select(inline("leaders"), "excess").select(
        item_col, (col(count_col) - col("excess")).alias(count_col)
    )
    return decremented.filter(col(count_col) > 0)
