"""A merge-on-read table that a stream maintains by appending changed rows."""

from collections.abc import Callable, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    max_by,
    pmod,
    struct,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType, TimestampType

from streamtables.operators.records import latest_per_key
from streamtables.operators.regroup import retract_and_add
from streamtables.session import cached
from streamtables.sources.files import Location
from streamtables.sources.outputs import BATCH_ID, BatchLog

SEED_BATCH = -1
COMPACT_EVERY_SETTING = "spark.streamtables.compactEvery"
BUCKET_BYTES_SETTING = "spark.streamtables.bucketBytes"
MAX_BUCKETS = 2**14

_BUCKET = "bucket"
_MAX_LOOSE_BUCKETS = 4


class UpsertTable:
    """A changelog that is read as the latest row per key.

    A micro-batch writes only changed rows. Every 16th batch (`COMPACT_EVERY_SETTING`) also
    compacts the last 16, every 32nd the last 32, and so on. Reads therefore open few directories,
    and a row is rewritten only a logarithmic number of times. The table can be read as of any
    batch, which lets a replayed batch start from the same rows as its first attempt.

    Compacted data is hash-partitioned on the first key column into buckets of about a megabyte
    (`BUCKET_BYTES_SETTING`), and a batch that would fill several is compacted immediately. Lookups
    read only the buckets for their keys, so their cost scales with the batch, not the table.

    By default the latest batch takes precedence, and a batch holds one row per key. With
    `version_by`, the highest value of that column, then of `ties_by`, takes precedence regardless
    of arrival order, and a batch may hold several versions of a key. If a key's latest row matches
    `removed`, it acts as a tombstone and deletes the key.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        keys: Sequence[str],
        *,
        version_by: str = BATCH_ID,
        ties_by: str | None = None,
        removed: Column | None = None,
    ):
        self.keys = list(keys)
        self.changes = BatchLog(spark, f"{root}/changes", schema)
        self._compacted = BatchLog(spark, f"{root}/compacted", schema)
        self._version_by = version_by
        has_tiebreaker = ties_by not in (None, version_by)
        self._version = (
            struct(version_by, ties_by) if has_tiebreaker else col(version_by)
        )
        self._first_key_is_time = (
            StructType.fromDDL(schema)[keys[0]].dataType == TimestampType()
        )
        self._removed = lit(False) if removed is None else removed
        self._compact_every = int(spark.conf.get(COMPACT_EVERY_SETTING, "16"))
        self._bucket_bytes = int(spark.conf.get(BUCKET_BYTES_SETTING, str(2**20)))

    def seed(self, rows: DataFrame, **notes: Any) -> dict[str, Any]:
        """Initialize the table at `SEED_BATCH`. Only the first call applies; return its `notes`."""
        self.changes.append(SEED_BATCH, rows, **notes)
        self._compact(
            SEED_BATCH, self.changes.batch(SEED_BATCH), self._bytes([SEED_BATCH], [])
        )
        return self.changes.notes(SEED_BATCH)

    def upsert(self, batch_id: int, rows: DataFrame) -> None:
        """Upsert a micro-batch's changed rows. Replaying a batch is idempotent."""
        self.changes.append(batch_id, rows)
        span = _compaction_span(batch_id)
        is_large = self._bytes([batch_id], []) > _MAX_LOOSE_BUCKETS * self._bucket_bytes
        if span >= self._compact_every or is_large:
            batches = self._folders(batch_id, first=batch_id - span + 1)
            self._compact(
                batch_id, self._latest(self._rows(*batches)), self._bytes(*batches)
            )

    def add(self, batch_id: int, deltas: DataFrame) -> None:
        """Add `deltas` to the stored totals and upsert them. All non-key columns must be sums."""
        measures = self._value_columns()
        batch_sums = deltas.groupBy(*self.keys).agg(
            *(F.sum(name).alias(name) for name in measures)
        )
        if not any(self._folders(batch_id - 1)):
            self.upsert(batch_id, batch_sums)
            return
        totals = {name: col(name) + zeroifnull(f"_stored.{name}") for name in measures}
        with cached(batch_sums):
            stored = self.read(batch_id - 1, among=batch_sums.select(*self.keys))
            prev_sums = stored.select(*self.keys, struct(*measures).alias("_stored"))
            self.upsert(
                batch_id,
                batch_sums.join(prev_sums, self.keys, "left").withColumns(totals),
            )

    def read(
        self, as_of: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of batch `as_of` (default: latest), optionally filtered by key.

        `among` holds the keys to read. It must have the first key column and may have the others.
        """
        if as_of is None:
            as_of = len(self.changes.batch_ids()) - 1
        uncompacted, compacted = self._folders(as_of)
        rows = self._rows(uncompacted, compacted, among)
        if len(uncompacted + compacted) > 1 or self._version_by != BATCH_ID:
            rows = self._latest(rows)
        return (
            self._among(rows, among)
            .filter(~self._removed)
            .select(*self.changes.columns)
        )

    def before_and_after(
        self, batch_id: int, among: DataFrame | None = None
    ) -> DataFrame:
        """Return a batch's before images with delta -1 and its after images with delta +1.

        Covers the keys that the batch changed, or the keys in `among` if given.
        """
        value = when(~self._removed, struct(*self._value_columns()))
        changed = self.changes.read([batch_id])
        if among is None:
            among = changed.select(*self.keys)
        else:
            changed = self._among(changed, among)
        previous = self._among(self._rows(*self._folders(batch_id - 1), among), among)
        by_key = previous.unionByName(changed).groupBy(*self.keys)
        states = by_key.agg(
            max_by(value, when(col(BATCH_ID) < batch_id, self._version)).alias(
                "_before"
            ),
            max_by(value, self._version).alias("_after"),
        )
        return (
            retract_and_add(states, "_before", "_after")
            .select("*", "_after.*")
            .drop("_after")
        )

    def versions_since(
        self, start: int | datetime, as_of: int, among: DataFrame
    ) -> DataFrame:
        """Return the version in effect at `start` and all later versions for each key in `among`.

        A compacted batch with versions after `start` may have dropped some of these, so its source
        batches are read instead.
        """
        is_later = col(self._version_by) > start
        batches = self._folders(
            as_of, usable=lambda rows: rows.filter(is_later).isEmpty()
        )
        stored = self._rows(*batches, among)
        baseline = self._among(self._latest(stored.filter(~is_later)), among)
        return baseline.unionByName(stored.filter(is_later)).drop(BATCH_ID)

    def _folders(
        self,
        last: int,
        first: int = SEED_BATCH,
        usable: Callable[[DataFrame], bool] | None = None,
    ) -> tuple[list[int], list[int]]:
        """Return the uncompacted and `usable` compacted batch IDs that cover `first` to `last`."""
        uncompacted, compacted = [], []
        while last >= max(first, 0):
            if self._compacted.has(last) and (
                not usable or usable(self._rows([], [last]))
            ):
                compacted.append(last)
                last -= _compaction_span(last)
            else:
                uncompacted.append(last)
                last -= 1
        if first == SEED_BATCH and self._compacted.has(SEED_BATCH):
            compacted.append(SEED_BATCH)
        return uncompacted, compacted

    def _rows(
        self,
        uncompacted: list[int],
        compacted: list[int],
        among: DataFrame | None = None,
    ) -> DataFrame:
        """Read the given batches, pruning buckets that no key in `among` hashes to."""
        counts = {
            batch_id: self._compacted.notes(batch_id)["buckets"]
            for batch_id in compacted
        }
        max_count, needed = max(counts.values(), default=1), None
        if among is not None and max_count > 1:
            needed = [
                row[0]
                for row in among.select(self._bucket(max_count)).distinct().collect()
            ]
        rows = self.changes.read(uncompacted)
        for batch_id, count in counts.items():
            buckets = (
                None
                if needed is None
                else sorted({bucket % count for bucket in needed})
            )
            rows = rows.unionByName(
                self._compacted.partitions(batch_id, _BUCKET, buckets)
            )
        return rows

    def _compact(self, batch_id: int, rows: DataFrame, size_bytes: int) -> None:
        num_buckets = min(
            2 ** (size_bytes // self._bucket_bytes).bit_length(), MAX_BUCKETS
        )
        self._compacted.append_partitioned(
            batch_id,
            rows,
            _BUCKET,
            self._bucket(num_buckets),
            self.keys,
            buckets=num_buckets,
        )

    def _bucket(self, num_buckets: int) -> Column:
        """Return the bucket ID, hashing the key as a string so lookups can use any integer width."""
        name = self.keys[0]
        key = unix_micros(name) if self._first_key_is_time else col(name)
        return pmod(xxhash64(key.cast("string")), num_buckets).cast("int")

    def _bytes(self, uncompacted: list[int], compacted: list[int]) -> int:
        paths = [
            *map(self.changes.folder, uncompacted),
            *map(self._compacted.folder, compacted),
        ]
        return sum(Location(self.changes.spark, path).size() for path in paths)

    def _latest(self, rows: DataFrame) -> DataFrame:
        return latest_per_key(rows, self.keys, self._version)

    def _value_columns(self) -> list[str]:
        return [name for name in self.changes.columns if name not in self.keys]

    def _among(self, rows: DataFrame, lookup_keys: DataFrame | None) -> DataFrame:
        """Semi-join `rows` with `lookup_keys` on the full or partial key.

        If `lookup_keys` is small enough to broadcast, Spark pushes this filter below the
        aggregation by key, so the rest of the table is never shuffled.
        """
        if lookup_keys is None:
            return rows
        distinct_keys = lookup_keys.distinct()
        if set(lookup_keys.columns) != set(self.keys):
            # A partial key can be hot. Spark splits a skewed join only if both inputs are shuffles.
            distinct_keys = distinct_keys.hint("rebalance")
        return rows.join(distinct_keys, lookup_keys.columns, "left_semi")


def _compaction_span(batch_id: int) -> int:
    """Return the largest power of two that divides the batch count, including this batch."""
    num_batches = batch_id + 1
    return num_batches & -num_batches
