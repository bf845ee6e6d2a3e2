"""Read and write Kafka topics, addressed as `kafka://host:port[,host:port]/topic`.

Requires Spark's `spark-sql-kafka-0-10` package on the classpath. The tests cover option and
column mapping against a fake source, not a live broker.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8

CONNECTOR = "kafka"

_SCHEME = "kafka://"
_MAX_SHARDS = 2**16
_BATCH_RECORDS_PER_CORE = 2_000_000


def is_topic(location: str) -> bool:
    return location.startswith(_SCHEME)


@dataclass(frozen=True)
class Topic:
    """A Kafka topic and its bootstrap servers."""

    servers: str
    name: str

    @classmethod
    def at(cls, location: str) -> "Topic":
        servers, _, name = location.removeprefix(_SCHEME).partition("/")
        if not (is_topic(location) and servers and name):
            raise ValueError(f"Expected {_SCHEME}host:port/topic, not {location!r}.")
        return cls(servers, name)

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Stream committed records from the earliest offset, using `WIRE_RECORD_SCHEMA`."""
        max_offsets_per_trigger = (
            spark.sparkContext.defaultParallelism * _BATCH_RECORDS_PER_CORE
        )
        options = {
            "kafka.bootstrap.servers": self.servers,
            "kafka.isolation.level": "read_committed",
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": str(max_offsets_per_trigger),
        }
        records = spark.readStream.format(CONNECTOR).options(**options).load()
        return records.select(
            col("offset").alias("log_offset"),
            "topic",
            col("partition").alias("shard"),
            col("timestamp").alias("ts"),
            col("key").alias("key_bytes"),
            col("value").alias("value_bytes"),
        )

    def send(self, records: DataFrame) -> None:
        """Write `key_bytes` and `value_bytes` to the topic. Task retries can produce duplicates."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "kafka.acks": "all",
            "topic": self.name,
        }
        messages = records.select(
            col("key_bytes").alias("key"), col("value_bytes").alias("value")
        )
        messages.write.format(CONNECTOR).options(**options).mode("append").save()


def as_record_log(records: DataFrame) -> DataFrame:
    """Convert a single topic's text records to `RECORD_SCHEMA`.

    `seq` is derived from the offset and Kafka partition (`shard`). It is unique within the topic
    and orders a key's records if the key stays in one partition. It is not comparable across topics.
    """
    return records.select(
        (col("log_offset") * _MAX_SHARDS + col("shard")).alias("seq"),
        "ts",
        make_valid_utf8(col("key_bytes").cast("string")).alias("rec_key"),
        make_valid_utf8(col("value_bytes").cast("string")).alias("rec_value"),
    )
