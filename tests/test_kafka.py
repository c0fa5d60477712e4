"""Test KafkaTopic against a file-backed fake of Spark's Kafka connector."""

import json
import pickle
import uuid
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)
from tarmac.jobs.publish import publish_files
from tarmac.sinks.messages import KafkaTopic
from tests.support.builders import csv_bytes, files, record
from tests.support.compare import rows


@pytest.fixture
def topic(spark, tmp_path):
    storage_dir = str(tmp_path)

    def load_messages():
        """Load all messages, preserving order within each producer. Producer order is random."""
        producer_files = sorted(Path(storage_dir).glob("sender-*"))
        messages = [
            msg for path in producer_files for msg in pickle.loads(path.read_bytes())
        ]
        return [
            (key, value, "updates", partition, offset, datetime(2024, 3, 1))
            for offset, (key, value, partition) in enumerate(messages)
        ]

    class Writer(DataSourceWriter):
        def write(self, records):
            if messages := [(row.key, row.value, row.partition) for row in records]:
                Path(storage_dir, f"sender-{uuid.uuid4()}").write_bytes(
                    pickle.dumps(messages)
                )
            return WriterCommitMessage()

    class Reader(DataSourceReader):
        def read(self, partition):
            return iter(load_messages())

    class StreamReader(SimpleDataSourceStreamReader):
        def initialOffset(self):
            return {"read": 0}

        def read(self, start):
            return iter(load_messages()[start["read"] :]), {
                "read": len(load_messages())
            }

        def readBetweenOffsets(self, start, end):
            return iter(load_messages()[start["read"] : end["read"]])

    class Connector(DataSource):
        @classmethod
        def name(cls):
            return "kafka_stand_in"

        def schema(self):
            expected_options = dict(
                subscribe="updates", startingOffsets="earliest", failOnDataLoss="false"
            )
            assert all(
                self.options[name] == value for name, value in expected_options.items()
            )
            return (
                "key binary, value binary, topic string, partition int, offset long, "
                "timestamp timestamp"
            )

        def writer(self, schema, overwrite):
            assert self.options["kafka.bootstrap.servers"] == "a:1"
            assert self.options["topic"] == "updates"
            return Writer()

        def reader(self, schema):
            return Reader()

        def simpleStreamReader(self, schema):
            return StreamReader()

    spark.dataSource.register(Connector)
    return KafkaTopic(spark, "a:1", "updates", partitions=3, connector=Connector.name())


def test_publish_preserves_per_airport_order_with_more_tasks_than_partitions(
    spark, topic, tmp_path, as_if_large
):
    records = [record(id=f"{n % 50:0{n % 3 + 2}}", name=n) for n in range(4000)]
    contents = csv_bytes(records[:3000]), csv_bytes(records[3000:])
    publish_files(files(spark, *contents), ["file_id"], topic)
    assert len(list(tmp_path.glob("sender-*"))) > topic.partitions

    received_by_key = {}
    for message in topic.read().orderBy("msg_offset").collect():
        seq_num = int(json.loads(message.msg_value)["Name"])
        received_by_key.setdefault((seq_num % 50, message.msg_partition), []).append(
            seq_num
        )
    assert sorted(received_by_key.values()) == [
        list(range(key, 4000, 50)) for key in range(50)
    ]
