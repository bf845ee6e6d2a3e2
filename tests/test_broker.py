"""Topic-to-topic tests using a fake data source with the Kafka connector's options and schema."""

import json
import uuid

import pytest
from pyspark.sql import datasource

from streamtables.plans.logs.delivery import relay_to_topic
from streamtables.plans.purchases.live_enrichment import stream_in_step
from streamtables.plans.words.counts import stream_counts
from streamtables.sources import broker
from tests.support import BASE_TIME, append_log_file, folder_paths


@pytest.fixture
def sent_records(spark, monkeypatch, tmp_path):
    """Serve three records from a fake topic and return a callable that lists produced records."""
    records = [
        (None, text, "lines", 0, offset, BASE_TIME)
        for offset, text in enumerate([b"a B", b"b\xff", None])
    ]

    class FakeStreamReader(datasource.SimpleDataSourceStreamReader):
        def initialOffset(self):
            return {"next": 0}

        def read(self, start):
            return iter(records[start["next"] :]), {"next": len(records)}

        def readBetweenOffsets(self, start, end):
            return iter(records[start["next"] : end["next"]])

    class FakeWriter(datasource.DataSourceWriter):
        def write(self, iterator):
            pairs = [(row.key.hex(), row.value.hex()) for row in iterator]
            (tmp_path / f"sent-{uuid.uuid4().hex}").write_text(json.dumps(pairs))
            return datasource.WriterCommitMessage()

    class StandIn(datasource.DataSource):
        def schema(self):
            return (
                "key binary, value binary, topic string, partition int, offset bigint, "
                "timestamp timestamp"
            )

        def simpleStreamReader(self, schema):
            assert self.options["kafka.bootstrap.servers"] == "one:1,two:2"
            assert self.options["subscribe"] == "lines"
            assert self.options["startingOffsets"] == "earliest"
            return FakeStreamReader()

        def writer(self, schema, overwrite):
            assert self.options["topic"] == "counts"
            return FakeWriter()

    spark.dataSource.register(StandIn)
    monkeypatch.setattr(broker, "CONNECTOR", "StandIn")
    return lambda: [
        pair
        for path in tmp_path.glob("sent-*")
        for pair in json.loads(path.read_text())
    ]


def test_word_counts_are_relayed_to_output_topic_once(spark, sent_records, tmp_path):
    output, quarantine, state, relay_state = folder_paths(
        tmp_path, "counts", "quarantine", "state", "relay"
    )
    stream_counts(spark, "kafka://one:1,two:2/lines", output, quarantine, state)
    columns = {
        "key_column": "word",
        "value_column": "occurrences",
        "order_column": "batch_id",
    }
    for _ in range(2):
        relay_to_topic(
            spark,
            output,
            "kafka://one:1/counts",
            relay_state,
            long_values=True,
            **columns,
        )

    assert sorted(sent_records()) == [
        ["61", "0000000000000001"],
        ["62", "0000000000000002"],
    ]


def test_relay_sends_updates_in_order_per_key(spark, sent_records, tmp_path):
    for seqs in ((5, 1, 3), (4, 2, 1)):
        source = append_log_file(
            tmp_path / "updates", [(seq, "a", str(seq)) for seq in seqs]
        )
    relay_to_topic(spark, source, "kafka://one:1/counts", str(tmp_path / "state"))
    assert sent_records() == [["61", f"3{seq}"] for seq in range(1, 6)]


@pytest.mark.parametrize(
    "location", ["/data/counts", "kafka://host:1", "kafka:///counts"]
)
def test_topic_uri_requires_servers_and_topic_name(location):
    with pytest.raises(ValueError, match="host:port/topic"):
        broker.Topic.at(location)


def test_stream_in_step_rejects_two_kafka_topics(spark, tmp_path):
    outputs = folder_paths(tmp_path, "inner", "left", "state")
    with pytest.raises(ValueError, match="one order over both logs"):
        stream_in_step(
            spark, "kafka://one:1/purchases", "kafka://one:1/profiles", *outputs
        )
