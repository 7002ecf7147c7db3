"""Schemas shared by all jobs. They are declared here and never inferred from data."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)


def ddl(schema: StructType) -> str:
    """Format a schema as a DDL column list that can be embedded in a longer DDL string."""
    return ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in schema
    )


# Dates are kept as the producer's raw strings, which are in local time and may be malformed.
TRIP_SCHEMA = StructType(
    [
        StructField("start_date", StringType()),
        StructField("start_station_code", IntegerType()),
        StructField("end_date", StringType()),
        StructField("end_station_code", IntegerType()),
        StructField("duration_sec", IntegerType()),
        StructField("is_member", IntegerType()),
    ]
)

# `short_name` is the station code that trips reference, as a string; `station_id` is scoped to one system.
STATION_SCHEMA = StructType(
    [
        StructField("system_id", StringType()),
        StructField("timezone", StringType()),
        StructField("station_id", IntegerType()),
        StructField("name", StringType()),
        StructField("short_name", StringType()),
        StructField("lat", DoubleType()),
        StructField("lon", DoubleType()),
        StructField("capacity", IntegerType()),
    ]
)

ENRICHED_SCHEMA = StructType(TRIP_SCHEMA.fields + STATION_SCHEMA.fields)

START_CODE_COL = "start_station_code"
END_CODE_COL = "end_station_code"
ROUTE_KEY = (START_CODE_COL, END_CODE_COL)
# A station's `short_name` as an int, used as the join key to trips.
STATION_CODE_COL = "station_code"

# The columns that identify a topic record, in the sort order used to number records.
RECORD_ID = ("msg_partition", "msg_offset")
RECORD_ID_DDL = "msg_partition int, msg_offset bigint"

# Table schemas. `trip_id`, `row_id` and `line_no` reflect load order and may have gaps.
TRIP_ROW_DDL = f"trip_id bigint, {ddl(TRIP_SCHEMA)}"
STATION_ROW_DDL = f"row_id bigint, {ddl(STATION_SCHEMA)}"
STATION_UPDATE_DDL = (
    f"update_id bigint, changed_at timestamp, change_type string, {ddl(STATION_SCHEMA)}"
)
FILE_LINE_DDL = "file_name string, line_no bigint, line_text string"
SCHEMA_VERSION_DDL = (
    "schema_id bigint, subject string, version_no int, schema_json string"
)
TOPIC_RECORD_DDL = (
    f"topic string, {RECORD_ID_DDL}, msg_key binary, msg_value binary, "
    "msg_time timestamp, time_type int, headers map<string, string>"
)
