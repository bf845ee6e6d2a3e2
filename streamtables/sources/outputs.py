"""Parquet outputs with atomic commits.

Each write goes to its own directory and becomes visible only when a small commit marker references
that directory. Failed attempts therefore stay invisible, and retries never overwrite data. Each
output supports one writer at a time.
"""

import bisect
import json
import logging
import uuid
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring_index
from pyspark.sql.types import StructType

from streamtables.session import get_shuffle_partitions
from streamtables.sources.files import Location

BATCH_ID = "batch_id"
# By default, the file source ignores files more than a week older than the latest one it has seen.
UNLIMITED_FILE_AGE = "36500d"

_MARKERS_READ_SINGLY = 100
_LOG = logging.getLogger(__name__)


class _VersionedDirectories:
    """Data directories `<root>/<label>=<commit_id>/attempt=<token>` and their commit markers."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        label: str,
        write_options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self._label = label
        self._write_options = write_options or {}
        self._markers = Location(spark, f"{self.root}/_committed_{label}")

    def has(self, commit_id: int) -> bool:
        return (self._markers / f"{commit_id}.json").exists()

    def folder(self, commit_id: int) -> str:
        """Return a commit's data directory, for readers that do not use this library."""
        return f"{self.root}/{self._marker(commit_id)['folder']}"

    def _marker(self, commit_id: int) -> dict[str, Any]:
        return json.loads((self._markers / f"{commit_id}.json").read_text())

    def _commit(
        self,
        commit_id: int,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        **notes: Any,
    ) -> None:
        attempt_dir = f"{self._label}={commit_id}/attempt={uuid.uuid4().hex}"
        writer = rows.write.options(**self._write_options)
        writer.partitionBy(*partition_by).parquet(f"{self.root}/{attempt_dir}")
        marker = {
            "folder": attempt_dir,
            "schema": rows.schema.jsonValue(),
            "notes": notes,
        }
        self._markers.add_file(f"{commit_id}.json", json.dumps(marker))
        _LOG.info("Committed %s/%s", self.root, attempt_dir)


class Snapshot(_VersionedDirectories):
    """A table that is fully replaced on each write. Readers see the latest committed version.

    `write_options` are passed to the Parquet writer and apply only to this table.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        write_options: Mapping[str, str] | None = None,
    ):
        super().__init__(spark, root, "version", write_options)

    def versions(self) -> list[int]:
        """Return all committed version numbers in ascending order."""
        marker_names = (
            name for name in self._markers.names() if name.endswith(".json")
        )
        return sorted(int(name.removesuffix(".json")) for name in marker_names)

    def exists(self) -> bool:
        return bool(self.versions())

    def version(self) -> int:
        """Return the current version number."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"No table has been published at {self.root}.")
        return versions[-1]

    def publish(
        self, rows: DataFrame, partition_by: Sequence[str] = (), **notes: Any
    ) -> DataFrame:
        """Commit `rows` as a new version with `notes` as metadata, and read it back."""
        version = max(self.versions(), default=-1) + 1
        self._commit(version, rows, partition_by, **notes)
        return self.read(version)

    def publish_sorted(
        self, rows: DataFrame, partition_by: Sequence[str], sort_by: Sequence[str]
    ) -> DataFrame:
        """Publish one directory per partition, sorted by `sort_by` when read in file name order.

        Range partitioning balances rows across tasks, so large partitions are written in parallel
        and small partitions are not split into many files.
        """
        sort_columns = [*partition_by, *sort_by]
        num_partitions = get_shuffle_partitions(self.spark)
        sorted_df = rows.repartitionByRange(
            num_partitions, *sort_columns
        ).sortWithinPartitions(*sort_columns)
        return self.publish(sorted_df, partition_by)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given version, defaulting to the current one."""
        marker = self._marker(self.version() if version is None else version)
        schema = StructType.fromJson(marker["schema"])
        df = self.spark.read.schema(schema).parquet(f"{self.root}/{marker['folder']}")
        return df.select(*schema.names)

    def notes(self, version: int | None = None) -> dict[str, Any]:
        """Return the commit metadata for the given version, defaulting to the current one."""
        return self._marker(self.version() if version is None else version)["notes"]


class BatchLog(_VersionedDirectories):
    """An append-only log that commits each micro-batch exactly once, even if it is replayed."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        super().__init__(spark, root, BATCH_ID)
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names

    @classmethod
    def found_at(
        cls, spark: SparkSession, location: str, schema: str
    ) -> "BatchLog | None":
        """Return the log or table changelog at `location`, if any. `BATCH_ID` is implicit."""
        for root in (location, f"{location}/changes"):
            if Location(spark, f"{root}/{BATCH_ID}=0").exists():
                data_fields = [
                    field
                    for field in StructType.fromDDL(schema)
                    if field.name != BATCH_ID
                ]
                return cls(spark, root, StructType(data_fields).toDDL())
        return None

    def commits(self) -> DataFrame:
        """Return a stream that emits the `BATCH_ID` of each batch as it is committed."""
        reader = self.spark.readStream.options(
            maxFileAge=UNLIMITED_FILE_AGE, maxFilesPerTrigger=100
        )
        file_name = col("_metadata.file_name")
        batch_id = substring_index(file_name, ".", 1).cast("bigint")
        return reader.text(f"{self._markers.path}/*.json").select(
            batch_id.alias(BATCH_ID)
        )

    def append(self, batch_id: int, rows: DataFrame, **notes: Any) -> None:
        """Commit `rows` with `notes` as metadata, unless the batch is already committed."""
        if not self.has(batch_id):
            self._commit(batch_id, rows.to(StructType.fromDDL(self.schema)), **notes)

    def append_partitioned(
        self,
        batch_id: int,
        rows: DataFrame,
        name: str,
        partition_id: Column,
        sort_by: Sequence[str],
        **notes: Any,
    ) -> None:
        """Like `append`, but write sorted `<name>=<partition_id>` partitions. See `partitions`."""
        if not self.has(batch_id):
            df = rows.to(StructType.fromDDL(self.schema)).withColumn(name, partition_id)
            sorted_df = df.hint("rebalance", name).sortWithinPartitions(name, *sort_by)
            self._commit(batch_id, sorted_df, [name], **notes)

    def partitions(
        self, batch_id: int, name: str, partition_ids: Sequence[int] | None
    ) -> DataFrame:
        """Read a batch written by `append_partitioned`, pruning to `partition_ids` if given."""
        df = self.spark.read.schema(f"{self.schema}, {name} int").parquet(
            self.folder(batch_id)
        )
        pruned_df = (
            df if partition_ids is None else df.filter(col(name).isin(*partition_ids))
        )
        return pruned_df.drop(name).withColumn(BATCH_ID, lit(batch_id).cast("bigint"))

    def note(self, batch_id: int, **notes: Any) -> None:
        """Commit a metadata-only batch containing `notes`."""
        self._markers.add_file(f"{batch_id}.json", json.dumps({"notes": notes}))

    def notes(self, batch_id: int) -> dict[str, Any]:
        """Return the commit metadata for a batch."""
        return self._marker(batch_id)["notes"]

    def batch(self, batch_id: int) -> DataFrame:
        """Read a single batch."""
        return self.read([batch_id]).drop(BATCH_ID)

    def last_batch(self) -> DataFrame:
        """Read the latest batch, or return an empty DataFrame if the log is empty."""
        return self.read(self.batch_ids()[-1:]).drop(BATCH_ID)

    def batch_ids(self) -> range:
        """Return committed batch IDs. They are contiguous from 0, so binary search avoids a listing."""
        upper_bound = 1
        while self.has(upper_bound):
            upper_bound *= 2
        return range(
            bisect.bisect_left(range(upper_bound), True, key=lambda n: not self.has(n))
        )

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches (all by default), including the `BATCH_ID` column."""
        paths = (
            self._all_folders()
            if batch_ids is None
            else list(map(self.folder, batch_ids))
        )
        schema = f"{self.schema}, {BATCH_ID} bigint"
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(f"{schema}, attempt string").option(
            "basePath", self.root
        )
        return reader.parquet(*paths).select(*self.columns, BATCH_ID)

    def _all_folders(self) -> list[str]:
        """List all batch directories. For long logs, a Spark job collects one small row per marker."""
        if not self.has(_MARKERS_READ_SINGLY):
            return list(map(self.folder, self.batch_ids()))
        markers = self.spark.read.schema("folder string").json(
            f"{self._markers.path}/*.json"
        )
        return [f"{self.root}/{marker.folder}" for marker in markers.collect()]
