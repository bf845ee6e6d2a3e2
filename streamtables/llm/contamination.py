"""Detect training documents that are contaminated with benchmark passages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    sort_array,
    struct,
    zeroifnull,
)

from streamtables.llm.frames import join_on_row_key
from streamtables.llm.postings import build_index, find_matches, indexed_documents
from streamtables.session import materialize, work_folder


def contamination_report(
    index_df: DataFrame, benchmark_df: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Return `doc_id`, `n_words`, matched word count (`n_hit`) and matched `items` per indexed row.

    Item ids are deduplicated and sorted as strings. Items with a null id count toward `n_hit` but
    are not listed. Duplicate rows get the same result, and rows with no words or matches get 0 and
    no items. An empty benchmark produces no hits, and an empty index produces no rows.
    """
    hits_df = (
        find_matches(index_df, benchmark_df, window, slop)
        .groupBy("document")
        .agg(
            _span_union_length(collect_set(struct("start", "end"))).alias("n_hit"),
            sort_array(collect_set(col("item_id").cast("string"))).alias("items"),
        )
    )
    return (
        indexed_documents(index_df)
        .join(hits_df.hint("rebalance"), "document", "left")
        .select(
            "document.doc_id",
            "n_words",
            zeroifnull("n_hit").alias("n_hit"),
            coalesce("items", array()).alias("items"),
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark_df: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Return the rows that match no benchmark n-gram, unchanged. Rows without text are kept."""
    index_df = build_index(documents, work_folder(documents.sparkSession, "postings"))
    matched_df = (
        find_matches(index_df, benchmark_df, window, slop).select("document").distinct()
    )
    return join_on_row_key(
        documents, materialize(matched_df, "contaminated"), "left_anti"
    )


def _span_union_length(spans: Column) -> Column:
    """Return the total length covered by the spans, counting overlaps once."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        total = acc["total"] + max_end - greatest(acc["reach"], span["start"])
        return struct(total.alias("total"), max_end.alias("reach"))

    zero = lit(0).cast("bigint")
    initial_value = struct(zero.alias("total"), zero.alias("reach"))
    return aggregate(sort_array(spans), initial_value, merge_span)["total"]
