"""Start, await and stop a job's streaming queries as a group."""

import dataclasses
import itertools
import json
import threading
from collections.abc import Callable, Iterator, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, timestamp_seconds
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from streamtables.session import (
    SHUFFLE_PARTITIONS,
    cached,
    session_settings,
    get_shuffle_partitions,
)
from streamtables.sources.broker import Topic, as_record_log, is_topic
from streamtables.sources.files import Location
from streamtables.sources.outputs import UNLIMITED_FILE_AGE, BatchLog
from streamtables.sources.readers import resolve_data_path, require_seq
from streamtables.sources.schemas import RECORD_SCHEMA, WIRE_RECORD_SCHEMA
from streamtables.streaming.tables import UpsertTable

BatchTransform = Callable[[DataFrame], DataFrame]
BatchHandler = Callable[[DataFrame, int], None]

# State never expires in these jobs, so store it on disk. Session settings take precedence.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Spark disables AQE for stateful queries, but the downstream batch jobs are stateless.
_AQE_SETTINGS = {"spark.sql.adaptive.enabled": "true"}
_BATCH_BYTES_PER_CORE = 256 * 2**20
_POLL_SECONDS = 0.2


@dataclasses.dataclass(frozen=True)
class TriggerConfig:
    """Settings that control how a job consumes its input.

    Without `trigger_every`, the job processes all available data and exits; with an interval such
    as "30 seconds", it keeps running. `files_per_batch` limits the micro-batch size. Setting the
    `stop` event ends the job early, and a later run resumes it.

    A job that requires ordered input processes about `rows_per_range` records at a time. It fails
    on a late record unless `accept_late` is set, in which case the record is applied on arrival.
    """

    trigger_every: str | None = None
    files_per_batch: int | None = None
    stop: threading.Event | None = None
    rows_per_range: int | None = None
    accept_late: bool = False

    def is_stopped(self) -> bool:
        return self.stop is not None and self.stop.is_set()


AVAILABLE_NOW = TriggerConfig()


class StreamRun:
    """Manage a job's streaming queries, each with its own checkpoint under the `state` directory.

    Exiting the `with` block waits for all queries. If one fails or the process is interrupted,
    the others are stopped, and a later run with the same `state` resumes from the checkpoints.
    """

    def __init__(
        self, spark: SparkSession, state: str, pace: TriggerConfig = AVAILABLE_NOW
    ):
        self.spark = spark
        self.pace = pace
        self._state = Location(spark, state)
        self._checkpoints = self._state / "checkpoints"
        self._queries: list[StreamingQuery] = []
        self._source_numbers = itertools.count()

    def __enter__(self) -> "StreamRun":
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        try:
            if exc_value is None:
                self._await_all()
        finally:
            for query in self._queries:
                query.stop()

    def read(
        self,
        location: str,
        schema: str = RECORD_SCHEMA,
        *,
        file_format: str = "parquet",
    ) -> DataFrame:
        """Stream files, a broker topic or another stream's output, starting at the earliest record.

        A backlog is processed in batches sized to the cluster. A snapshot is pinned to the version
        found by the first run; a newer version is rejected because it would double-count records.
        """
        if is_topic(location):
            records = Topic.at(location).read_stream(self.spark)
            return records if schema == WIRE_RECORD_SCHEMA else as_record_log(records)
        reader = self.spark.readStream.format(file_format).schema(schema)
        if self.pace.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.pace.files_per_batch)
        else:
            cores = self.spark.sparkContext.defaultParallelism
            reader = reader.option("maxBytesPerTrigger", cores * _BATCH_BYTES_PER_CORE)

        name = f"source-{next(self._source_numbers)}"
        if log := BatchLog.found_at(self.spark, location, schema):
            path = self._copy_commits(name, log)
        else:
            path = self._as_source_path(self._pinned_files(name, location))
        return require_seq(
            reader.option("maxFileAge", UNLIMITED_FILE_AGE).load(path), location
        )

    def rounds(self) -> Iterator["StreamRun"]:
        """Yield a single available-now run, or one per trigger interval until stopped."""
        interval = self.pace.trigger_every
        stop_event = self.pace.stop or threading.Event()
        available_now = dataclasses.replace(self.pace, trigger_every=None)
        while True:
            with StreamRun(self.spark, self._state.path, available_now) as run:
                yield run
            if interval is None or stop_event.wait(self._seconds(interval)):
                return

    def log(self, name: str, schema: str) -> BatchLog:
        """Return a `BatchLog` stored in the job's restart state rather than its output."""
        return BatchLog(self.spark, (self._state / name).path, schema)

    def table(
        self, name: str, schema: str, keys: Sequence[str], **options: Any
    ) -> UpsertTable:
        """Return an `UpsertTable` stored in the job's restart state rather than its output."""
        return UpsertTable(
            self.spark, (self._state / name).path, schema, keys, **options
        )

    def remember(self, name: str, value: Any) -> Any:
        """Persist `value` on the job's first run, and return that stored value on every run."""
        if not (self._state / name).exists():
            self._state.add_file(name, json.dumps(value))
        return json.loads((self._state / name).read_text())

    def append(
        self,
        name: str,
        rows: DataFrame,
        location: str,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Append a stream exactly once to a Parquet directory that another stream can read."""
        manifest = Location(self.spark, location) / "_spark_metadata"
        self._require_own_output(name, location, _last_batch_id(manifest))
        writer = rows.writeStream.format("parquet").option("path", location)
        self._start(name, writer.partitionBy(*partition_by))

    def store(self, name: str, rows: DataFrame, log: BatchLog) -> None:
        """Append each micro-batch to `log` exactly once."""

        def append_batch(batch: DataFrame, batch_id: int) -> None:
            if log.has(batch_id):
                _force_evaluation(batch)
            log.append(batch_id, batch)

        self._start_batches(name, rows, append_batch, [log])

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        table: UpsertTable,
        *,
        reduce: BatchTransform | None = None,
        then: Callable[[int], None] | None = None,
        writes: Sequence[BatchLog] = (),
    ) -> None:
        """Upsert each micro-batch into `table`, applying `reduce` first if given.

        After each batch, `then(batch_id)` may write derived output to the logs in `writes`.
        """

        def upsert_batch(batch: DataFrame, batch_id: int) -> None:
            if table.changes.has(batch_id):
                _force_evaluation(batch)
            table.upsert(batch_id, reduce(batch) if reduce else batch)
            if then:
                then(batch_id)

        self._start_batches(name, rows, upsert_batch, [table.changes, *writes])

    def each_batch(
        self,
        name: str,
        rows: DataFrame,
        handler: BatchHandler,
        writes: Sequence[BatchLog],
        *,
        reduce: BatchTransform | None = None,
    ) -> None:
        """Call `handler(batch, batch_id)` on each micro-batch, applying `reduce` first if given.

        The batch is cached, so it is computed only once. It is replayed after a crash, so
        `handler` may write only to the logs in `writes`.
        """

        def handle_cached(batch: DataFrame, batch_id: int) -> None:
            with cached(reduce(batch) if reduce else batch) as cached_batch:
                _force_evaluation(cached_batch)
                handler(cached_batch, batch_id)

        self._start_batches(name, rows, handle_cached, writes)

    def finish_stage(self) -> None:
        """Wait for the queries started so far to finish before later ones read their output.

        With a trigger interval, this is a no-op and the stages run concurrently.
        """
        if self.pace.trigger_every is None:
            self._await_all()

    def require_output_at(
        self, location: str, written: int, committed: int, started: int
    ) -> None:
        """Raise unless the output's progress is between the last committed and last started batch.

        An output that is ahead would skip new batches as replays, and one that is behind would be
        missing data the job has already written.
        """
        if not committed <= written <= started:
            raise ValueError(
                f"{location} and the restart state in {self._state.path} are not from the same "
                "run. Use the pair that belongs together, or new locations for both."
            )

    def _start_batches(
        self,
        name: str,
        rows: DataFrame,
        handler: BatchHandler,
        writes: Sequence[BatchLog],
    ) -> None:
        def handle_with_aqe(batch: DataFrame, batch_id: int) -> None:
            with session_settings(batch.sparkSession, _AQE_SETTINGS):
                handler(batch, batch_id)

        for log in writes:
            self._require_own_output(name, log.root, len(log.batch_ids()) - 1)
        self._start(
            name, rows.writeStream.outputMode("update").foreachBatch(handle_with_aqe)
        )

    def _start(self, name: str, writer: DataStreamWriter) -> None:
        if self.pace.is_stopped():
            return
        if self.pace.trigger_every is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=self.pace.trigger_every)
        checkpoint = (self._checkpoints / name).path
        writer = writer.queryName(checkpoint).option("checkpointLocation", checkpoint)
        conf = {
            key: self.spark.conf.get(key, default)
            for key, default in _STATE_STORE_DEFAULTS.items()
        }
        conf[SHUFFLE_PARTITIONS] = str(get_shuffle_partitions(self.spark))
        with session_settings(self.spark, conf):
            self._queries.append(writer.start())

    def _await_all(self) -> None:
        while self._queries and not self.pace.is_stopped():
            self._queries = [
                query
                for query in self._queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]

    def _require_own_output(self, name: str, location: str, last_written: int) -> None:
        checkpoint = self._checkpoints / name
        committed = _last_batch_id(checkpoint / "commits")
        started = _last_batch_id(checkpoint / "offsets")
        self.require_output_at(location, last_written, committed, started)

    def _pinned_files(self, name: str, location: str) -> str:
        data_path = resolve_data_path(self.spark, location)
        if (
            data_path != location
            and (pinned := self.remember(name, data_path)) != data_path
        ):
            raise ValueError(
                f"{location} has been published anew since this stream began. Name {pinned} as the "
                "source to go on with that version, or take new locations for state and output."
            )
        return data_path

    def _copy_commits(self, name: str, log: BatchLog) -> str:
        """Copy a log's batches, as they are committed, to staging directories for a file source.

        The log's own directories cannot be read directly because they include failed attempts.
        """
        staging_dir = self._state / name

        def copy_batches(commits: DataFrame, copy_id: int) -> None:
            temp_dir = staging_dir.draft()
            target = staging_dir / f"copy-{copy_id}"
            if not target.exists():
                log.read(batch_id for (batch_id,) in commits.collect()).write.parquet(
                    temp_dir.path
                )
                temp_dir.publish_as(target)

        self._start_batches(name, log.commits(), copy_batches, [])
        self.finish_stage()
        return f"{staging_dir.path}/copy-*"

    def _seconds(self, interval: str) -> float:
        end = timestamp_seconds(lit(0)) + lit(interval).cast("interval")
        return self.spark.range(1).select(end.cast("double")).first()[0]

    def _as_source_path(self, path: str) -> str:
        """Convert a single file's path to a glob, as the file source needs a directory or glob."""
        if not Location(self.spark, path).is_file():
            return path
        parent, separator, name = path.rpartition("/")
        return f"{parent}{separator}{{{name}}}"


def _last_batch_id(log_dir: Location) -> int:
    """Return the highest batch ID in a Spark metadata log directory, or -1 if there is none."""
    stems = (name.partition(".")[0] for name in log_dir.names())
    return max((int(stem) for stem in stems if stem.isdigit()), default=-1)


def _force_evaluation(batch: DataFrame) -> None:
    """Evaluate every partition of a batch; Spark saves operator state only for those that ran."""
    batch.write.format("noop").mode("append").save()
