"""Read stored logs and tables with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, raise_error
from pyspark.sql.types import StructType

from streamtables.sources.files import Location
from streamtables.sources.outputs import BatchLog, Snapshot
from streamtables.sources.schemas import RECORD_SCHEMA


def resolve_data_path(spark: SparkSession, location: str) -> str:
    """Resolve a location to its Parquet data path, so one job's snapshot can be another's input.

    Use `<snapshot>/<column>=<value>` to address a single partition of a snapshot.
    """
    snapshot = Snapshot(spark, location)
    if snapshot.exists():
        return snapshot.folder(snapshot.version())
    parent, _, name = location.rstrip("/").rpartition("/")
    if parent and "=" in name and not Location(spark, location).exists():
        return f"{resolve_data_path(spark, parent)}/{name}"
    return location


def read_log(
    spark: SparkSession, location: str, schema: str = RECORD_SCHEMA
) -> DataFrame:
    """Read a Parquet file or directory, a snapshot, or all committed batches of a stream."""
    parsed_schema = StructType.fromDDL(schema)
    if log := BatchLog.found_at(spark, location, schema):
        return require_seq(log.read().select(*parsed_schema.names), location)
    df = spark.read.schema(parsed_schema).parquet(resolve_data_path(spark, location))
    return require_seq(df.select(*parsed_schema.names), location)


def require_seq(df: DataFrame, location: str) -> DataFrame:
    """Fail any job that evaluates a null `seq`, since the record order would be undefined."""
    if "seq" not in df.columns:
        return df
    null_seq_error = raise_error(lit(f"A record in {location} has no seq."))
    return df.withColumn("seq", coalesce("seq", null_seq_error))


def table_path(data_dir: str, table_name: str) -> str:
    """Return the table's path, `<data_dir>/<table_name>.parquet`."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, table_name: str, schema: str = RECORD_SCHEMA
) -> DataFrame:
    """Read a table by name from a data directory."""
    return read_log(spark, table_path(data_dir, table_name), schema)


def spread(df: DataFrame) -> DataFrame:
    """Repartition before expensive per-row work if the scan would use at most half the cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or not df.inputFiles() or 2 * df.rdd.getNumPartitions() > cores:
        return df
    return df.repartition(cores)
