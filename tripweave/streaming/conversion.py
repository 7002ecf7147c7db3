"""Republish an output topic with mixed formats and schemas, so that consumers only need to support one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull, lit, when

from tripweave import sql_parts as sql
from tripweave.avro_schemas import AvroSchema
from tripweave.functions.text import lower_hex, decode_utf8
from tripweave.operators.conform import conform_by_name
from tripweave.operators.formats import AvroFrame
from tripweave.operators.frames import is_framed, with_decoded_frame
from tripweave.operators.lines import is_well_formed, parse_lines, rejection_reason
from tripweave.schemas import ENRICHED_SCHEMA, RECORD_ID, RECORD_ID_DDL, STATION_SCHEMA
from tripweave.sources.dataset import enriched_topic, read_registry
from tripweave.sources.registry import ENRICHED_SUBJECT
from tripweave.sources.tables import BatchTable
from tripweave.sources.topics import (
    FolderTopic,
    Topic,
    header,
    build_source_headers,
    extract_source_id,
)
from tripweave.streaming.jobs import MicroBatchJob
from tripweave.workspace import cached, generate_scratch_path

AVRO_TOPIC = "enriched_trip_avro"

_RECORD_COLUMNS = (*RECORD_ID, "msg_value")


class _RepublishJob(MicroBatchJob):
    """Routes each record to `target` with source ID headers, or to the `set_aside` dead-letter table as raw bytes."""

    def __init__(
        self, spark: SparkSession, folder: str, target: Topic, schema: AvroSchema
    ) -> None:
        super().__init__(spark, folder)
        self.set_aside = BatchTable(
            spark,
            f"{folder}/set_aside",
            f"{RECORD_ID_DDL}, msg_value binary, reason string",
        )
        self._target = target
        self._schema = schema

    def _republished(self, header_name: str, data_type: str) -> DataFrame:
        value_hex = lower_hex("msg_value").alias("value_hex")
        return self._target.read(self.spark).select(
            *extract_source_id(), header(header_name, data_type), value_hex
        )

    def _encode_or_set_aside(
        self,
        parsed_df: DataFrame,
        metadata_col: str,
        dead_letters: DataFrame,
        label: str,
    ) -> DataFrame:
        """Encode records that conform to the schema as Avro frames, keeping `metadata_col`; dead-letter the rest."""
        valid_df, rejected_df = conform_by_name(
            parsed_df, self._schema, [*_RECORD_COLUMNS, metadata_col]
        )
        self.set_aside.append_any(
            rejected_df.select(*_RECORD_COLUMNS, "reason").union(dead_letters), label
        )
        return AvroFrame(self._schema).write(valid_df.drop("msg_value"), "msg_value")


class AvroConversionJob(_RepublishJob):
    """Republishes a topic of mixed CSV lines and Avro frames as Avro only.

    Existing frames pass through without validation. In CSV station fields, the string 'null' is parsed as null.
    """

    def read(self) -> DataFrame:
        """Return each republished message as a hex string, with its source record ID and `converted` flag."""
        return self._republished("converted", "boolean")

    def transform(self, records: DataFrame) -> DataFrame:
        line = when(~is_framed(), decode_utf8("msg_value"))
        source_df = records.select(*_RECORD_COLUMNS, (~is_framed()).alias("converted"))
        return parse_lines(
            source_df,
            line,
            ENRICHED_SCHEMA,
            nullable=STATION_SCHEMA.names,
            extra_fields=False,
        )

    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        with cached(batch_df):
            valid_df = batch_df.where(is_well_formed()).select(
                *_RECORD_COLUMNS, "converted", *ENRICHED_SCHEMA.names
            )
            malformed_df = batch_df.where(
                ~is_well_formed() & ~is_framed().eqNullSafe(True)
            )
            dead_letters = malformed_df.select(
                *_RECORD_COLUMNS, rejection_reason("msg_value", ENRICHED_SCHEMA)
            )
            frames = self._encode_or_set_aside(
                valid_df, "converted", dead_letters, label
            )
            messages = frames.unionByName(
                batch_df.where(is_framed()).select(*_RECORD_COLUMNS, "converted")
            )
            self._target.append(
                messages.select("msg_value", build_source_headers("converted")), label
            )


class SchemaUpgradeJob(_RepublishJob):
    """Republishes Avro frames written with any of `writer_schemas` under a single target schema.

    Fields are matched by name, and missing fields take their defaults. CSV lines are dead-lettered.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        target: Topic,
        schema: AvroSchema,
        writer_schemas: list[AvroSchema],
    ) -> None:
        super().__init__(spark, folder, target, schema)
        self._writers = writer_schemas

    def read(self) -> DataFrame:
        """Return each republished message as a hex string, with its source record ID and original `schema_id`."""
        return self._republished("schema_id", "bigint")

    def transform(self, records: DataFrame) -> DataFrame:
        return with_decoded_frame(
            records.select(*_RECORD_COLUMNS), self._writers, self._schema.fields
        )

    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        with cached(batch_df):
            decoded_df = batch_df.where(isnotnull("frame")).select(
                *_RECORD_COLUMNS, "frame.*"
            )
            dead_letters = batch_df.where(isnull("frame")).select(
                *_RECORD_COLUMNS, lit("the value is no decodable frame")
            )
            frames = self._encode_or_set_aside(
                decoded_df, "schema_id", dead_letters, label
            )
            self._target.append(
                frames.select("msg_value", build_source_headers("schema_id")), label
            )


def convert_csv_topic_to_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish a dataset's output topic as Avro only, and read the new topic back."""
    folder = generate_scratch_path(spark, "avro-conversion")
    schema = read_registry(spark, data_dir).get(ENRICHED_SUBJECT, 1)
    job = AvroConversionJob(
        spark, folder, FolderTopic.create(spark, f"{folder}/topic", AVRO_TOPIC), schema
    )
    job.drain(enriched_topic(data_dir))
    return job.read()


def upgrade_avro_topic(
    spark: SparkSession, data_dir: str, version_no: int = 2
) -> DataFrame:
    """Republish the Avro frames of a dataset's output topic under one schema version, and read them back."""
    folder = generate_scratch_path(spark, "schema-upgrade")
    registry = read_registry(spark, data_dir)
    target = FolderTopic.create(spark, f"{folder}/topic", AVRO_TOPIC)
    job = SchemaUpgradeJob(
        spark,
        folder,
        target,
        registry.get(ENRICHED_SUBJECT, version_no),
        registry.family(),
    )
    job.drain(enriched_topic(data_dir))
    return job.read()


CONVERTED_TOPIC_SQL = f"""
SELECT msg_partition, msg_offset, false AS converted, lower(hex(msg_value)) AS value_hex
FROM enriched_topic WHERE hex(msg_value) LIKE '00%'
UNION ALL
SELECT msg_partition, msg_offset, true, {sql.ENRICHED_FRAME_HEX}
FROM (SELECT *, {sql.cast_cells(ENRICHED_SCHEMA.fields)}
      FROM (SELECT *, list_transform(string_split(line, ','),
                                     lambda cell, i: if(i > 6 AND cell = 'null', NULL, cell)) AS cells
            FROM (SELECT *, {sql.text_of("msg_value")} AS line
                  FROM enriched_topic WHERE hex(msg_value) NOT LIKE '00%')))
WHERE len(cells) = 14 AND {sql.IS_WELL_FORMED}
  AND (cells[9] IS NULL) = (station_id IS NULL) AND (cells[12] IS NULL) = (lat IS NULL)
  AND (cells[13] IS NULL) = (lon IS NULL) AND (cells[14] IS NULL) = (capacity IS NULL)
"""
