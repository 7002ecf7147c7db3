"""Decode, count and repair records of an output topic that mixes plain-text lines and Avro frames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    octet_length,
    size,
    split,
    when,
    zeroifnull,
)

from tripweave.avro_schemas import AvroField, AvroSchema
from tripweave.functions.dates import utc_day
from tripweave.functions.text import decode_utf8
from tripweave.operators.frames import is_framed, with_decoded_frame
from tripweave.operators.lines import is_well_formed, parse_lines
from tripweave.operators.rows import ValidationSplit
from tripweave.operators.stations import with_start_station
from tripweave.schemas import ENRICHED_SCHEMA, RECORD_ID, STATION_SCHEMA, TRIP_SCHEMA
from tripweave.sources.dataset import enriched_topic, read_registry, read_table
from tripweave.sources.registry import ENRICHED_SUBJECT
from tripweave.sources.tables import write_split, write_table
from tripweave.workspace import cached, generate_scratch_path


def _fields(names: Sequence[str]) -> list[AvroField]:
    return [
        AvroField(name, ENRICHED_SCHEMA[name].dataType.simpleString(), null_branch=0)
        for name in names
    ]


def decode_messages(
    records: DataFrame,
    writer_schemas: Sequence[AvroSchema],
    reader_schema: AvroSchema,
    folder: str,
) -> ValidationSplit:
    """Decode a topic's Avro frames, resolving any of the `writer_schemas` to `reader_schema`.

    Writes both outputs to `folder`: the decoded messages, and the undecodable frames with their raw bytes.
    """
    frames = with_decoded_frame(
        records.where(is_framed()), writer_schemas, reader_schema.fields
    )
    results = frames.select(
        *RECORD_ID,
        "frame.*",
        when(isnull("frame"), col("msg_value")).alias("msg_value"),
    )
    decoded, undecodable = write_split(
        results, isnull("msg_value"), folder, ("decoded", "undecodable")
    )
    return ValidationSplit(
        decoded.drop("msg_value"), undecodable.select(*RECORD_ID, "msg_value")
    )


def _parse_frames_and_lines(
    records: DataFrame, writer_schemas: Sequence[AvroSchema], field_names: Sequence[str]
) -> DataFrame:
    """Add a `frame` struct of `field_names` for Avro frames, and `line` plus its parsed trip for other values."""
    decoded = with_decoded_frame(records, writer_schemas, _fields(field_names))
    return parse_lines(
        decoded.withColumn("line", when(~is_framed(), decode_utf8("msg_value"))), "line"
    )


def extract_trips(
    records: DataFrame, writer_schemas: Sequence[AvroSchema]
) -> DataFrame:
    """Extract the trip fields from each frame or line, keeping the raw value where `has_trip` is false."""
    has_trip = isnotnull("frame") | is_well_formed()
    return _parse_frames_and_lines(records, writer_schemas, TRIP_SCHEMA.names).select(
        *RECORD_ID,
        "msg_time",
        has_trip.alias("has_trip"),
        *(coalesce(f"frame.{name}", name).alias(name) for name in TRIP_SCHEMA.names),
        when(~has_trip, col("msg_value")).alias("msg_value"),
    )


def repair_stations(
    records: DataFrame,
    writer_schemas: Sequence[AvroSchema],
    stations: DataFrame,
    folder: str,
) -> ValidationSplit:
    """Deduplicate the trips in an output topic and join each to its correct start station.

    Writes both outputs to `folder`: the repaired trips, and the rejected records that contain no trip.
    """
    with cached(extract_trips(records, writer_schemas)) as extracted:
        trips = (
            extracted.where("has_trip")
            .groupBy(*TRIP_SCHEMA.names)
            .agg(count("*").alias("n_messages"))
        )
        repaired = with_start_station(trips, stations, *STATION_SCHEMA.names).select(
            *ENRICHED_SCHEMA.names, "n_messages"
        )
        rejected = extracted.where(~col("has_trip")).select(*RECORD_ID, "msg_value")
        return ValidationSplit(
            write_table(repaired, f"{folder}/trips"),
            write_table(rejected, f"{folder}/set_aside"),
        )


def count_messages(
    records: DataFrame, writer_schemas: Sequence[AvroSchema]
) -> DataFrame:
    """Count messages, bytes and start station mismatches by day, message kind and schema ID."""
    cells = split("line", ",", len(ENRICHED_SCHEMA) + 1)
    kind = (
        when(isnull("msg_value"), "missing")
        .when(isnotnull("frame"), "frame")
        .when(is_framed(), "bad_frame")
        .when(is_well_formed() & (size("cells") == len(ENRICHED_SCHEMA)), "line")
        .otherwise("bad_line")
    )
    start_code = coalesce("frame.start_station_code", "start_station_code").cast(
        "string"
    )
    short_name = coalesce(
        "frame.short_name", get("cells", ENRICHED_SCHEMA.names.index("short_name"))
    )
    n_mismatched = when(
        col("kind").isin("frame", "line"),
        count_if(isnull(short_name) | (short_name != start_code)),
    )
    return (
        _parse_frames_and_lines(
            records, writer_schemas, ["start_station_code", "short_name"]
        )
        .withColumn("cells", cells)
        .withColumns(
            {
                "msg_day": utc_day("msg_time"),
                "kind": kind,
                "schema_id": col("frame.schema_id"),
            }
        )
        .groupBy("msg_day", "kind", "schema_id")
        .agg(
            count("*").alias("n_messages"),
            zeroifnull(F.sum(octet_length("msg_value"))).alias("n_bytes"),
            n_mismatched.alias("n_wrong_station"),
        )
    )


def decode_avro_messages(
    spark: SparkSession, data_dir: str, version_no: int = 2, folder: str | None = None
) -> DataFrame:
    """Decode the Avro frames in a dataset's output topic using the given version of the enriched schema.

    The 14 enriched fields come first in `ENRICHED_SCHEMA` order, followed by any fields the version adds.
    """
    registry = read_registry(spark, data_dir)
    reader_schema = registry.get(ENRICHED_SUBJECT, version_no)
    folder = folder or generate_scratch_path(spark, "decoded-messages")
    decoded = decode_messages(
        enriched_topic(data_dir).read(spark), registry.family(), reader_schema, folder
    ).kept
    base_cols = [name for name in ENRICHED_SCHEMA.names if name in reader_schema.names]
    return decoded.select(
        *RECORD_ID,
        "schema_id",
        *base_cols,
        *(name for name in reader_schema.names if name not in base_cols),
    )


def repair_enriched_stations(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Correct the start stations that the positional join assigned in a dataset's output topic."""
    records = enriched_topic(data_dir).read(spark)
    stations = read_table(spark, data_dir, "stations")
    writer_schemas = read_registry(spark, data_dir).family()
    return repair_stations(
        records,
        writer_schemas,
        stations,
        folder or generate_scratch_path(spark, "repaired-trips"),
    ).kept


def enriched_topic_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages in a dataset's output topic by day, message kind and schema ID."""
    return count_messages(
        enriched_topic(data_dir).read(spark), read_registry(spark, data_dir).family()
    )
