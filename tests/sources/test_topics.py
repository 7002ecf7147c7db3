"""Tests for topics. Kafka coverage is limited to the options and columns exchanged with Spark's connector."""

from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.functions import col, lit, spark_partition_id
from pyspark.sql.streaming import DataStreamReader

from tests.comparison import assert_same_rows, collect_rows
from tests.made_up import deliver, make_df, make_topic_record
from tripweave.schemas import TOPIC_RECORD_DDL
from tripweave.sources.topics import (
    FolderTopic,
    KafkaTopic,
    header,
    build_headers,
    open_topic,
)

MESSAGE_SCHEMA = "pos bigint, msg_key string, msg_value string"


@pytest.fixture
def connector(spark, monkeypatch):
    """Mock the Kafka connector: capture options and written rows, and return one record for every read."""
    captured = SimpleNamespace(options=None, sent=None, senders=None)
    stub_df = spark.sql(
        """SELECT X'6B' AS key, X'76' AS value, 'trip' AS topic, 3 AS partition, 9L AS offset,
                  current_timestamp() AS timestamp, 0 AS timestampType,
                  array(struct('n' AS key, X'31' AS value), struct('n' AS key, X'32' AS value)) AS headers"""
    )

    def mock_options(self, **kwargs):
        captured.options = kwargs
        return self

    def mock_save(self):
        rows = collect_rows(self._df.withColumn("sender", spark_partition_id()))
        captured.sent, captured.senders = [row[:-1] for row in rows], [
            row[-1] for row in rows
        ]

    for io_class in (DataFrameReader, DataStreamReader, DataFrameWriter):
        monkeypatch.setattr(io_class, "options", mock_options)
    for reader_class in (DataFrameReader, DataStreamReader):
        monkeypatch.setattr(reader_class, "load", lambda self: stub_df)
    monkeypatch.setattr(DataFrameWriter, "save", mock_save)
    return captured


def test_ordered_append_continues_from_last_offset(spark, tmp_path):
    topic = FolderTopic(str(tmp_path), "trip")
    topic.append_in_order(make_df(spark, MESSAGE_SCHEMA, [(1, "k", "é"), (0, "", "a")]))
    topic.append_in_order(make_df(spark, MESSAGE_SCHEMA, []))
    topic.append_in_order(make_df(spark, MESSAGE_SCHEMA, [(0, None, "c")]))
    assert_same_rows(
        topic.read(spark).select(
            "topic", "msg_partition", "msg_offset", "msg_key", "msg_value"
        ),
        [
            ("trip", 0, 0, b"", b"a"),
            ("trip", 0, 1, b"k", "é".encode()),
            ("trip", 0, 2, None, b"c"),
        ],
    )


def test_unordered_append_assigns_unique_partition_offsets_and_preserves_headers(
    spark, tmp_path
):
    topic = FolderTopic(str(tmp_path), "trip")
    headers = build_headers({"n": col("id")}).alias("headers")
    for label in ("first", "second", "second"):
        topic.append(
            spark.range(50).select(lit("same").alias("msg_value"), headers), label
        )
    records_df = topic.read(spark)
    assert records_df.select("msg_partition", "msg_offset").distinct().count() == 100
    assert_same_rows(
        records_df.select(header("n", "int"), header("absent")),
        [(n, None) for n in range(50)] * 2,
    )


def test_open_topic_resolves_uri_to_kafka_or_folder_topic():
    assert open_topic("kafka://a:9092,b:9092/rides", "trip", 10) == KafkaTopic(
        "a:9092,b:9092", "rides", 10
    )
    assert open_topic("kafka://a:9092", "trip") == KafkaTopic("a:9092", "trip")
    assert open_topic("hdfs://name/topics/trip", "trip") == FolderTopic(
        "hdfs://name/topics/trip", "trip"
    )


def test_kafka_reads_from_earliest_offset(spark, connector):
    records_df = KafkaTopic(
        "a:9092", "trip", 10, options={"kafka.group.id": "g"}
    ).read_stream(spark)
    assert connector.options == {
        "kafka.bootstrap.servers": "a:9092",
        "kafka.group.id": "g",
        "subscribe": "trip",
        "startingOffsets": "earliest",
        "includeHeaders": "true",
        "maxOffsetsPerTrigger": 10,
        "maxRecordsPerPartition": 1_000_000,
    }
    assert records_df.dtypes == spark.createDataFrame([], TOPIC_RECORD_DDL).dtypes
    assert collect_rows(
        records_df.select("msg_partition", "msg_offset", "msg_value", header("n"))
    ) == [(3, 9, b"v", "1")]


def test_kafka_append_sends_bytes_without_key_or_partition(spark, connector):
    KafkaTopic("a:9092", "enriched_trip").append(
        make_df(spark, "msg_value string", [("é",)])
    )
    assert connector.options == {
        "kafka.bootstrap.servers": "a:9092",
        "topic": "enriched_trip",
    }
    assert connector.sent == [(None, "é".encode(), None, None)]


def test_parallel_kafka_append_sends_each_key_in_order_from_one_task(
    spark, connector, as_if_large
):
    messages_df = make_df(
        spark,
        MESSAGE_SCHEMA,
        [(pos, str(pos % 20), f"{pos:02d}") for pos in reversed(range(80))],
    )
    KafkaTopic("a:9092", "trip").append_in_order(messages_df)
    keys, values, _, partitions = zip(*connector.sent, strict=True)
    assert set(partitions) == {None}
    assert len(set(connector.senders)) > 1
    assert len(set(zip(keys, connector.senders, strict=True))) == 20
    pairs = list(zip(keys, values, strict=True))
    assert sorted(pairs, key=lambda pair: pair[0]) == sorted(pairs)


def test_kafka_total_order_uses_single_task(spark, connector):
    messages_df = make_df(
        spark,
        MESSAGE_SCHEMA,
        [(pos, str(pos), f"{pos:02d}") for pos in reversed(range(40))],
    )
    KafkaTopic("a:9092", "trip").append_in_order(messages_df, total_order=True)
    assert [(value, partition) for _, value, _, partition in connector.sent] == [
        (b"%02d" % n, None) for n in range(40)
    ]
    assert set(connector.senders) == {0}


def test_append_does_not_reuse_offsets_from_another_writer(spark, tmp_path):
    topic = deliver(
        tmp_path,
        [
            make_topic_record(offset, b"old", partition=offset // 3)
            for offset in (0, 1, 2, 9)
        ],
    )
    topic.append_in_order(
        make_df(spark, MESSAGE_SCHEMA, [(pos, "k", "new") for pos in range(3)])
    )
    FolderTopic(topic.path, "trip", partitions=4).append_in_order(
        make_df(spark, MESSAGE_SCHEMA, [(0, "a", "keyed")])
    )
    topic.append(spark.range(40).select(lit("unordered").alias("msg_value")))
    assert (
        topic.read(spark).select("msg_partition", "msg_offset").distinct().count() == 48
    )
