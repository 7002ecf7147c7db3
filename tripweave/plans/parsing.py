"""Parse raw lines into typed columns and flag each line as accepted or rejected."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import IntegerType, StructField, StructType

from tripweave import sql_parts as sql
from tripweave.functions.text import decode_utf8
from tripweave.operators.frames import is_framed
from tripweave.operators.lines import (
    require_well_formed,
    is_well_formed,
    parse_lines,
    rejection_reason,
)
from tripweave.schemas import ENRICHED_SCHEMA, RECORD_ID, TRIP_SCHEMA
from tripweave.sources.dataset import enriched_topic, read_table

ENRICHED_INT_CODE_SCHEMA = StructType(
    [
        StructField(field.name, IntegerType()) if field.name == "short_name" else field
        for field in ENRICHED_SCHEMA
    ]
)


def _accepted_flag_and_fields(schema: StructType) -> list[Column]:
    is_accepted = is_well_formed()
    return [
        is_accepted.alias("accepted"),
        *(when(is_accepted, col(name)).alias(name) for name in schema.names),
    ]


def validate_trip_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Return each line's six trip fields, or its text and rejection reason. If `strict`, fail on a malformed line."""
    parsed = parse_lines(lines, "line_text")
    if strict:
        parsed = require_well_formed(parsed, "line_text")
    return parsed.select(
        "file_name",
        "line_no",
        *_accepted_flag_and_fields(TRIP_SCHEMA),
        when(~is_well_formed(), col("line_text")).alias("rejected_text"),
        rejection_reason("line_text").alias("reason"),
    )


def validate_enriched_lines(records: DataFrame) -> DataFrame:
    """Parse an output topic's text records into 14 typed fields (`short_name` as an int), all null if malformed."""
    parsed = parse_lines(
        records.where(~is_framed()), decode_utf8("msg_value"), ENRICHED_INT_CODE_SCHEMA
    )
    return parsed.select(
        *RECORD_ID, *_accepted_flag_and_fields(ENRICHED_INT_CODE_SCHEMA)
    )


def parse_trip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every line of a dataset's trip files, keeping rejected lines in the output."""
    return validate_trip_lines(read_table(spark, data_dir, "trip_lines"))


def parse_enriched_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the plain-text lines of a dataset's output topic back into columns."""
    return validate_enriched_lines(enriched_topic(data_dir).read(spark))


PARSED_TRIP_LINES_SQL = f"""
SELECT file_name, line_no, {sql.IS_WELL_FORMED} AS accepted,
       {", ".join(f"if(accepted, {name}, NULL) AS {name}" for name in TRIP_SCHEMA.names)},
       if(accepted, NULL, line_text) AS rejected_text,
       CASE WHEN parsed.start_station_code IS NULL THEN 'start_station_code'
            WHEN parsed.end_station_code IS NULL THEN 'end_station_code'
            WHEN parsed.duration_sec IS NULL THEN 'duration_sec'
            WHEN parsed.is_member IS NULL THEN 'is_member' END || ' is missing or no int' AS reason
FROM (SELECT *, string_split(line_text, ',') AS cells, {sql.cast_cells(TRIP_SCHEMA.fields)} FROM trip_lines) parsed
"""

PARSED_ENRICHED_LINES_SQL = f"""
SELECT msg_partition, msg_offset,
       {sql.IS_WELL_FORMED} AND lat + lon + station_id + short_name + capacity IS NOT NULL AS accepted,
       {", ".join(f"if(accepted, {name}, NULL) AS {name}" for name in ENRICHED_SCHEMA.names)}
FROM (SELECT *, {sql.cast_cells(ENRICHED_INT_CODE_SCHEMA.fields)}
      FROM (SELECT *, string_split({sql.text_of("msg_value")}, ',') AS cells
            FROM enriched_topic WHERE hex(msg_value) NOT LIKE '00%'))
"""
