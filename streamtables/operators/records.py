"""Basic record log operations: deduplication, compaction, tombstones and load cutoffs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    max_by,
    struct,
    timestamp_seconds,
    unix_seconds,
)

from streamtables.functions.instants import DAY_SECONDS
from streamtables.functions.wire_bytes import encode_long


def deduplicate_records(
    log: DataFrame, id_columns: Sequence[str] = ("seq",)
) -> DataFrame:
    """Deduplicate on `id_columns`. Records with equal content but different IDs are kept.

    Streams keep every ID in state, so duplicates are detected however late they arrive. Bigint
    IDs are encoded as big-endian bytes: the state store sorts keys bytewise, so increasing IDs
    append to its files instead of scattering writes across them.
    """
    if not log.isStreaming:
        return log.dropDuplicates(list(id_columns))
    dtypes = dict(log.dtypes)
    state_keys = {
        f"_{name}": encode_long(col(name)) if dtypes[name] == "bigint" else col(name)
        for name in id_columns
    }
    return (
        log.withColumns(state_keys).dropDuplicates(list(state_keys)).drop(*state_keys)
    )


def filter_keyed_records(log: DataFrame) -> DataFrame:
    """Keep records with a non-null key, as required for storage in a table."""
    return log.filter(col("rec_key").isNotNull())


def filter_complete_records(log: DataFrame) -> DataFrame:
    """Keep records with a non-null key and value, as required by joins and aggregations."""
    return filter_keyed_records(log).filter(col("rec_value").isNotNull())


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str = "seq"
) -> DataFrame:
    """Return the row with the highest `order_by` per key. Hot keys are reduced map-side."""
    value_columns = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        max_by(struct(*value_columns), order_by).alias("_winner")
    )
    return latest.select(*keys, "_winner.*")


def compacted(log: DataFrame) -> DataFrame:
    """Return the latest record per key, including tombstones. Null keys are dropped."""
    return latest_per_key(filter_keyed_records(log), ["rec_key"])


def latest_live_records(log: DataFrame) -> DataFrame:
    """Return the latest record per key, excluding keys deleted by a tombstone (null value)."""
    return compacted(log).filter(col("rec_value").isNotNull())


def get_lookback_start(log: DataFrame, days: int) -> int:
    """Return the start of the log's last `days` UTC days in epoch seconds, or 0 if it is empty."""
    (max_ts,) = log.agg(unix_seconds(F.max("ts"))).first()
    return 0 if max_ts is None else (max_ts // DAY_SECONDS - days + 1) * DAY_SECONDS


def sent_before(cutoff: int) -> Column:
    """Build a `ts < cutoff` (epoch seconds) filter that supports Parquet predicate pushdown."""
    return col("ts") < timestamp_seconds(lit(cutoff))
