"""Streaming jobs for archiving, dead-letter routing and deduplication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, first
from pyspark.sql.streaming import DataStreamWriter

from tripweave import sql_parts as sql
from tripweave.functions.dates import utc_day
from tripweave.functions.text import lower_hex, decode_utf8
from tripweave.operators.lines import (
    DEAD_LETTER_DDL,
    select_dead_letters,
    parse_trip_records,
    parse_valid_trips,
    select_valid_trips,
)
from tripweave.schemas import RECORD_ID, RECORD_ID_DDL, TRIP_SCHEMA, ddl
from tripweave.sources.dataset import trip_topic
from tripweave.sources.tables import BatchTable
from tripweave.streaming.jobs import AggregateJob, MicroBatchJob, StreamJob
from tripweave.workspace import cached, generate_scratch_path

_TEXT_RECORD_DDL = f"{RECORD_ID_DDL}, topic string, msg_time timestamp, msg_day date, key_text string, value_text string"


class TextArchiveJob(StreamJob):
    """Archives a topic's records as text, partitioned by `msg_day`, to keep them beyond the retention period."""

    def transform(self, records: DataFrame) -> DataFrame:
        return records.select(
            *RECORD_ID,
            "topic",
            "msg_time",
            utc_day("msg_time").alias("msg_day"),
            decode_utf8("msg_key").alias("key_text"),
            decode_utf8("msg_value").alias("value_text"),
        )

    def read(self) -> DataFrame:
        """Return all archived records, each exactly once."""
        archived = self.spark.read.schema(_TEXT_RECORD_DDL).parquet(
            f"{self.folder}/records"
        )
        return archived.select(
            *RECORD_ID, "topic", "msg_time", "msg_day", "key_text", "value_text"
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            stream_df.writeStream.format("parquet")
            .partitionBy("msg_day")
            .option("path", f"{self.folder}/records")
        )


class DeadLetterRoutingJob(MicroBatchJob):
    """Routes a trip topic's valid records to `trips`, and malformed ones to `dead_letters` with their raw payload."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.trips = BatchTable(
            spark,
            f"{folder}/trips",
            f"{RECORD_ID_DDL}, msg_time timestamp, {ddl(TRIP_SCHEMA)}",
        )
        self.dead_letters = BatchTable(spark, f"{folder}/dead_letters", DEAD_LETTER_DDL)

    def read(self) -> DataFrame:
        """Return the dead letters with their payloads hex-encoded."""
        value_hex = lower_hex("msg_value").alias("value_hex")
        return self.dead_letters.read().select(
            *RECORD_ID, "msg_time", value_hex, "bad_field", "reason"
        )

    def transform(self, records: DataFrame) -> DataFrame:
        return parse_trip_records(records)

    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        with cached(batch_df):
            self.trips.append(select_valid_trips(batch_df), label)
            self.dead_letters.append(select_dead_letters(batch_df), label)


class DeduplicationJob(AggregateJob):
    """Deduplicates a topic's trips and appends each to `trips` with the ID of one of its source records.

    No watermark is set because duplicates can arrive arbitrarily late, so the state retains every trip ever seen.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.trips = BatchTable(
            spark, f"{folder}/trips", f"{ddl(TRIP_SCHEMA)}, {RECORD_ID_DDL}"
        )

    def read(self) -> DataFrame:
        """Return the distinct trips seen so far."""
        return self.trips.read()

    def transform(self, records: DataFrame) -> DataFrame:
        # Unlike `dropDuplicates`, an aggregation combines duplicates before the shuffle, so a hot key
        # cannot overload a task. A trip is new if all its occurrences arrived in the same micro-batch.
        return (
            parse_valid_trips(records)
            .withColumn("batch_time", current_timestamp())
            .groupBy(*TRIP_SCHEMA.names)
            .agg(
                *(first(name).alias(name) for name in RECORD_ID),
                (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
            )
            .where("is_new")
            .drop("is_new")
        )

    def _is_stored(self, label: str) -> bool:
        return self.trips.has(label)

    def _store(self, updates_df: DataFrame, label: str) -> None:
        self.trips.append(updates_df, label)


def archive_topic_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive a dataset's input topic to a table of text records, partitioned by day."""
    job = TextArchiveJob(spark, generate_scratch_path(spark, "topic-archive"))
    job.drain(trip_topic(data_dir))
    return job.read()


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split a dataset's input topic into trips and dead letters, and return the dead letters."""
    job = DeadLetterRoutingJob(spark, generate_scratch_path(spark, "dead-letters"))
    job.drain(trip_topic(data_dir))
    return job.read()


def stream_dedupe_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the trips in a dataset's input topic."""
    job = DeduplicationJob(spark, generate_scratch_path(spark, "distinct-trips"))
    job.drain(trip_topic(data_dir))
    return job.read()


TEXT_ARCHIVE_SQL = f"""
SELECT msg_partition, msg_offset, topic, make_timestamp(epoch_us(msg_time)) AS msg_time,
       make_timestamp(epoch_us(msg_time))::DATE AS msg_day,
       {sql.text_of("msg_key")} AS key_text, {sql.text_of("msg_value")} AS value_text
FROM trip_topic
"""

DEAD_LETTERS_SQL = f"""
WITH {sql.TRIP_RECORDS}
SELECT msg_partition, msg_offset, msg_time, lower(hex(msg_value)) AS value_hex,
       CASE WHEN msg_value IS NULL THEN NULL WHEN start_station_code IS NULL THEN 2
            WHEN end_station_code IS NULL THEN 4 WHEN duration_sec IS NULL THEN 5 ELSE 6 END AS bad_field,
       coalesce({TRIP_SCHEMA.names}[bad_field] || ' is missing or no int', 'the record has no value') AS reason
FROM trip_records WHERE NOT {sql.IS_WELL_FORMED}
"""
