"""Topics backed by Kafka or by a Parquet directory that emulates it.

Both backends are read with the `TOPIC_RECORD_DDL` schema. Messages to write need a `msg_value` column and may
have `msg_key` and `headers`; strings are encoded as UTF-8.

The topic's `max_per_trigger` caps the size of each micro-batch. If it is unset, a `throttled` stream derives
a cap from the cluster's core count, so that a large backlog is processed in separately committed micro-batches.
"""

from dataclasses import dataclass, field
from typing import Self
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    create_map,
    current_timestamp,
    greatest,
    lit,
    map_entries,
    map_from_arrays,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    transform,
)

from tripweave.functions.text import decode_utf8
from tripweave.operators.ordering import with_position
from tripweave.operators.rows import collect_aggregates
from tripweave.schemas import RECORD_ID, TOPIC_RECORD_DDL
from tripweave.sources import filesystem
from tripweave.sources.tables import BatchTable, generate_batch_label, stream_table

TRIP_TOPIC = "trip"
ENRICHED_TOPIC = "enriched_trip"

_PACED_BYTES_PER_CORE = 256 * 2**20
_THROTTLED_RECORDS_PER_CORE = 5_000_000
# Without this limit, a single task would read an entire Kafka partition.
_RECORDS_PER_TASK = 1_000_000
_TIMESTAMP_TYPE_CREATE_TIME = 0
# `monotonically_increasing_id` stores the row index within a Spark partition in the low 33 bits.
_ROW_INDEX_MASK = 2**33 - 1
# Marks batches whose offsets advance independently per partition, so they may not contain the topic's max offset.
_KEYED_PREFIX = "keyed-"


def paced_records(spark: SparkSession) -> int:
    """Return the record limit per batch, scaled to the cluster's core count."""
    return _THROTTLED_RECORDS_PER_CORE * spark.sparkContext.defaultParallelism


def build_headers(values: dict[str, Column]) -> Column:
    """Build a message's `headers` map from named columns."""
    pairs = ((lit(name), value.cast("string")) for name, value in values.items())
    return create_map(*(column for pair in pairs for column in pair))


def header(name: str, data_type: str = "string") -> Column:
    """Extract a header as a column of the same name, or null if it is missing."""
    return col("headers")[name].cast(data_type).alias(name)


def build_source_headers(*columns: str) -> Column:
    """Build the `headers` of a republished record from its source record ID and the given columns."""
    return build_headers({name: col(name) for name in (*RECORD_ID, *columns)}).alias(
        "headers"
    )


def extract_source_id() -> list[Column]:
    """Extract the source partition and offset from headers written by `build_source_headers`."""
    return [header("msg_partition", "int"), header("msg_offset", "bigint")]


def decode_records(records: DataFrame) -> DataFrame:
    """Decode the key and value of each topic record as UTF-8."""
    return records.withColumns(
        {name: decode_utf8(name) for name in ("msg_key", "msg_value")}
    )


def requested_partition() -> Column:
    """Return a null target partition, so that Kafka partitions by message key."""
    return lit(None).cast("int")


def _column_or_null(messages: DataFrame, name: str, data_type: str) -> Column:
    return (col(name) if name in messages.columns else lit(None)).cast(data_type)


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic. `max_per_trigger` counts files, and keyed messages are hashed across `partitions`."""

    path: str
    name: str
    max_per_trigger: int | None = None
    partitions: int = 1

    @classmethod
    def create(cls, spark: SparkSession, path: str, name: str) -> Self:
        """Create the topic directory if it is missing, so that it can be read before the first write."""
        filesystem.make_folder(spark, path)
        return cls(path, name)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records as a batch DataFrame."""
        return (
            spark.read.schema(TOPIC_RECORD_DDL)
            .option("recursiveFileLookup", "true")
            .parquet(self.path)
        )

    def read_stream(self, spark: SparkSession, throttled: bool = False) -> DataFrame:
        """Read the topic as a stream, starting from the earliest record."""
        options = {}
        if self.max_per_trigger:
            options["maxFilesPerTrigger"] = self.max_per_trigger
        elif throttled:
            options["maxBytesPerTrigger"] = (
                _PACED_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
            )
        return stream_table(spark, self.path, TOPIC_RECORD_DDL, **options)

    def append(self, messages: DataFrame, label: str | None = None) -> None:
        """Append messages in no particular order, idempotently per label. Each task writes one topic partition."""
        row_index = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
        self._append(
            messages,
            spark_partition_id(),
            row_index + self._next_offset(messages.sparkSession),
            label,
        )

    def append_in_order(
        self, messages: DataFrame, total_order: bool = False
    ) -> DataFrame:
        """Partition messages by key, append them after each partition's last offset, and return the stored records.

        Each partition is ordered by the gap-free `pos` column, regardless of `total_order`.
        """
        spark = messages.sparkSession
        if self.partitions == 1:
            label = generate_batch_label()
            self._append(messages, lit(0), col("pos") + self._next_offset(spark), label)
        else:
            label = _KEYED_PREFIX + generate_batch_label()
            filesystem.make_folder(spark, self.path)
            end_offsets = dict(
                self.read(spark)
                .groupBy("msg_partition")
                .agg(F.max("msg_offset") + 1)
                .collect()
            )
            start_offsets = array(
                *(
                    lit(end_offsets.get(partition, 0)).cast("long")
                    for partition in range(self.partitions)
                )
            )
            keyed_df = messages.withColumn(
                "_partition",
                pmod(F.hash(col("msg_key").cast("binary")), self.partitions),
            )
            indexed_df = with_position(
                keyed_df, ["pos"], "_place", within=["_partition"]
            )
            self._append(
                indexed_df,
                col("_partition"),
                col("_place") + start_offsets[col("_partition")],
                label,
            )
        return self._table(spark).read_batch(label)

    def withdraw(self, spark: SparkSession, label: str) -> bool:
        """Roll back the batch appended under `label`. Return True, since this backend supports rollback."""
        self._table(spark).withdraw(label)
        return True

    def _table(self, spark: SparkSession) -> BatchTable:
        return BatchTable(spark, self.path, TOPIC_RECORD_DDL)

    def _append(
        self, messages: DataFrame, partition: Column, offset: Column, label: str | None
    ) -> None:
        records = messages.select(
            lit(self.name).alias("topic"),
            partition.alias("msg_partition"),
            offset.cast("long").alias("msg_offset"),
            _column_or_null(messages, "msg_key", "binary").alias("msg_key"),
            col("msg_value").cast("binary"),
            current_timestamp().alias("msg_time"),
            lit(_TIMESTAMP_TYPE_CREATE_TIME).alias("time_type"),
            _column_or_null(messages, "headers", "map<string, string>").alias(
                "headers"
            ),
        )
        self._table(messages.sparkSession).append(records, label)

    def _next_offset(self, spark: SparkSession) -> int:
        """Return the max offset plus one. Only the latest batches and externally written files can contain the max."""
        names = filesystem.list_names(spark, self.path)
        external_paths = [
            f"{self.path}/{name}"
            for name in names
            if not name.startswith(("batch=", "_", "."))
        ]
        max_offset = _get_max_offset(spark, external_paths) if external_paths else -1
        for batch in reversed(self._table(spark).batches()):
            batch_max_offset = _get_max_offset(spark, [batch.path])
            max_offset = max(max_offset, batch_max_offset)
            if batch_max_offset >= 0 and not batch.label.startswith(_KEYED_PREFIX):
                break
        return max_offset + 1


def _get_max_offset(spark: SparkSession, paths: list[str]) -> int:
    records = (
        spark.read.schema(TOPIC_RECORD_DDL)
        .option("recursiveFileLookup", "true")
        .parquet(*paths)
    )
    return collect_aggregates(records, greatest(F.max("msg_offset"), lit(-1)))[0]


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector; retried writes may produce duplicate messages.

    `max_per_trigger` counts records. `options`, such as `kafka.group.id` or security settings, are passed
    to the connector unchanged.
    """

    servers: str
    name: str
    max_per_trigger: int | None = None
    options: dict[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records as a batch DataFrame."""
        return _normalize_kafka_records(
            spark.read.format("kafka").options(**self._subscription()).load()
        )

    def read_stream(self, spark: SparkSession, throttled: bool = False) -> DataFrame:
        """Read the topic as a stream, starting from the earliest record."""
        options = self._subscription()
        if self.max_per_trigger:
            options["maxOffsetsPerTrigger"] = self.max_per_trigger
        elif throttled:
            options["maxOffsetsPerTrigger"] = paced_records(spark)
        return _normalize_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )

    def append(self, messages: DataFrame, label: str | None = None) -> None:
        """Append messages in no particular order. Kafka cannot deduplicate writes by label."""
        self._send(messages)

    def append_in_order(
        self, messages: DataFrame, total_order: bool = False
    ) -> DataFrame:
        """Append messages in parallel, ordered by `pos` within each key, and return them.

        Kafka only guarantees ordering per producer. `total_order` also preserves order across keys within a
        partition, so it writes from a single task and is best suited to small loads.
        """
        repartitioned_df = (
            messages.repartition(1) if total_order else messages.repartition("msg_key")
        )
        self._send(repartitioned_df.sortWithinPartitions("pos"))
        return messages

    def withdraw(self, spark: SparkSession, label: str) -> bool:
        """Return False, since messages published to Kafka cannot be rolled back."""
        return False

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def _subscription(self) -> dict[str, str | int]:
        return {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            "maxRecordsPerPartition": _RECORDS_PER_TASK,
            **self._connection(),
        }

    def _send(self, messages: DataFrame) -> None:
        records = messages.select(
            _column_or_null(messages, "msg_key", "binary").alias("key"),
            col("msg_value").cast("binary").alias("value"),
            map_entries(
                _column_or_null(messages, "headers", "map<string, binary>")
            ).alias("headers"),
            requested_partition().alias("partition"),
        )
        records.write.format("kafka").options(
            **self._connection(), topic=self.name
        ).mode("append").save()


def _normalize_kafka_records(records: DataFrame) -> DataFrame:
    # Kafka allows duplicate header keys but a map does not, so keep the first value for each key.
    names = array_distinct("headers.key")
    values = transform(
        names,
        lambda name: F.filter("headers", lambda entry: entry.key == name)[0].value,
    )
    return records.select(
        "topic",
        col("partition").alias("msg_partition"),
        col("offset").alias("msg_offset"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        col("timestamp").alias("msg_time"),
        col("timestampType").alias("time_type"),
        map_from_arrays(names, values.cast("array<string>")).alias("headers"),
    )


Topic = FolderTopic | KafkaTopic


def open_topic(
    address: str,
    default_name: str,
    max_per_trigger: int | None = None,
    partitions: int = 1,
    options: dict[str, str] | None = None,
) -> Topic:
    """Return a `KafkaTopic` for `kafka://host:port[,host:port][/name]`, or a `FolderTopic` for any other address."""
    url = urlsplit(address)
    if url.scheme != "kafka":
        return FolderTopic(address, default_name, max_per_trigger, partitions)
    name = url.path.strip("/") or default_name
    return KafkaTopic(url.netloc, name, max_per_trigger, options or {})
