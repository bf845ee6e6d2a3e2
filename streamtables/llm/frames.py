"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, struct, xxhash64, zeroifnull
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from streamtables.llm.arrays import split_batches_by_size

MAX_BROADCAST_BYTES = 32 * 2**20

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

_BYTES_PER_HASHED_ROW = 64
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Batches overshoot this limit, so leave headroom below 4 MiB, where Arrow doubles its buffer.
_DEFAULT_ARROW_BATCH_BYTES = 4_000_000


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def select_id_and_text(documents: DataFrame, *cols: Column | str) -> DataFrame:
    """Select only `doc_id` and `text` in their standard types, plus `cols`, to avoid collisions."""
    return documents.select(
        col("doc_id").cast("bigint"), col("text").cast("string"), *cols
    )


def row_key() -> Column:
    """Build a document join key that works even if `doc_id` is null or shared by several texts."""
    return struct(
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64(col("text").cast("string")).alias("text_hash"),
    )


def map_texts(
    rows: DataFrame, function: BatchFunction, schema: StructType | str
) -> DataFrame:
    """Apply `mapInArrow` to rows that contain full document texts.

    The JVM and Python each hold several off-heap copies of a batch, so this sets a small batch size
    unless the session already configures one. The setting is not restored, as evaluation is lazy.
    """
    conf = rows.sparkSession.conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, _DEFAULT_ARROW_BATCH_BYTES)
    return rows.mapInArrow(function, schema)


def with_computed_columns(
    rows: DataFrame,
    column: str,
    compute: Callable[[pa.Array], Mapping[str, Any]],
    ddl: str,
    *,
    keep_input: bool = True,
) -> DataFrame:
    """Add the columns declared in `ddl` by applying `compute` to batches of a text column.

    Like `withColumns`, this replaces existing columns with the same names. If `keep_input` is
    false, the text column is dropped to avoid serializing it back from Python.
    """
    schema = arrow_schema(ddl)
    rows = rows.withColumn(column, col(column).cast("string"))
    retained = rows.drop(*schema.names, *([] if keep_input else [column])).schema
    cols = retained.names

    def add_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, column):
            result = pa.RecordBatch.from_pydict(compute(batch[column]), schema)
            yield pa.record_batch(
                batch.select(cols).columns + result.columns, cols + schema.names
            )

    return map_texts(
        rows, add_columns, StructType(retained.fields + StructType.fromDDL(ddl).fields)
    )


def broadcast_if_small(df: DataFrame, payload_bytes: Column | None = None) -> DataFrame:
    """Add a broadcast hint if a materialized table is estimated to fit in `MAX_BROADCAST_BYTES`.

    Broadcasting avoids shuffling full texts for the join. Larger tables use a shuffle join, where
    Spark splits skewed keys. `payload_bytes` is the size of a row's variable-width columns.
    """
    row_bytes = lit(0) if payload_bytes is None else zeroifnull(payload_bytes)
    estimated_bytes = df.agg(F.sum(row_bytes + _BYTES_PER_HASHED_ROW)).first()[0] or 0
    return broadcast(df) if estimated_bytes <= MAX_BROADCAST_BYTES else df


def join_on_row_key(
    documents: DataFrame,
    lookup_df: DataFrame,
    how: str,
    payload_bytes: Column | None = None,
) -> DataFrame:
    """Join documents to a materialized table whose `document` column holds their `row_key`."""
    return documents.join(
        broadcast_if_small(lookup_df, payload_bytes),
        row_key() == lookup_df["document"],
        how,
    )
