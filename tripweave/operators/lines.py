"""Parse comma-separated lines into typed columns. The parsers support batch and streaming DataFrames."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    get,
    isnotnull,
    isnull,
    lit,
    size,
    split,
    when,
)
from pyspark.sql.types import StringType, StructType

from tripweave.functions.text import NULL_LITERAL, parse_value, decode_utf8
from tripweave.operators.lookup import Lookup
from tripweave.operators.rows import assert_rows, with_computed
from tripweave.schemas import RECORD_ID, RECORD_ID_DDL, TRIP_SCHEMA
from tripweave.workspace import checkpointed

BAD_FIELD = "bad_field"
DEAD_LETTER_DDL = f"{RECORD_ID_DDL}, msg_time timestamp, msg_value binary, bad_field int, reason string"


def parse_lines(
    df: DataFrame,
    text: Column | str,
    schema: StructType = TRIP_SCHEMA,
    nullable: Collection[str] = (),
    extra_fields: bool = True,
) -> DataFrame:
    """Split `text` on commas and add the schema's columns and `bad_field`.

    Quotes are treated as literal characters and whitespace is not trimmed. `bad_field` is null for a well-formed
    line. Otherwise it is the 1-based position of the first missing or unparseable numeric field, or else of a
    missing last field or a disallowed extra field. In `nullable` fields, the literal 'null' is parsed as null.
    """
    num_fields = len(schema)
    values, error_positions = {}, []
    for position, field in enumerate(schema, start=1):
        raw_value = get("_cells", position - 1)
        value = parse_value(raw_value, field.dataType)
        is_invalid = isnull(field.name)
        if field.name in nullable:
            value = when(raw_value != NULL_LITERAL, value)
            is_invalid &= ~raw_value.eqNullSafe(NULL_LITERAL)
        values[field.name] = value
        if field.dataType != StringType() or position == num_fields:
            error_positions.append(when(is_invalid, position))
    if not extra_fields:
        error_positions.append(when(size("_cells") > num_fields, num_fields + 1))
    typed_df = with_computed(
        df.withColumn("_cells", split(text, ",", num_fields + 1)), values
    )
    return typed_df.withColumn(BAD_FIELD, coalesce(*error_positions)).drop("_cells")


def is_well_formed() -> Column:
    """Return whether `parse_lines` accepted a line."""
    return isnull(BAD_FIELD)


def rejection_reason(text: Column | str, schema: StructType = TRIP_SCHEMA) -> Column:
    """Return the reason `parse_lines` rejected a line, or null if the line is well-formed."""
    reasons = [
        f"{field.name} is missing or no {field.dataType.simpleString()}"
        for field in schema
    ]
    field_reason = get(lit([*reasons, "too many fields"]), col(BAD_FIELD) - 1)
    return when(isnull(text), "the record has no value").otherwise(field_reason)


def filter_well_formed(parsed: DataFrame) -> DataFrame:
    """Keep only the rows accepted by `parse_lines`."""
    return parsed.where(is_well_formed()).drop(BAD_FIELD)


def require_well_formed(
    parsed: DataFrame, text: Column | str, schema: StructType = TRIP_SCHEMA
) -> DataFrame:
    """Return the output of `parse_lines`, failing the job on any malformed line."""
    message = concat_ws(
        ": ", lit("malformed line"), rejection_reason(text, schema), text
    )
    return assert_rows(parsed, is_well_formed(), message)


def parse_trip_records(records: DataFrame) -> DataFrame:
    """Parse topic records into id, timestamp, trip fields and `bad_field`. Only malformed records keep `msg_value`."""
    parsed = parse_lines(records, decode_utf8("msg_value"))
    bad_value = when(~is_well_formed(), col("msg_value")).alias("msg_value")
    return parsed.select(
        *RECORD_ID, "msg_time", *TRIP_SCHEMA.names, BAD_FIELD, bad_value
    )


def select_valid_trips(parsed: DataFrame) -> DataFrame:
    """Return the well-formed rows from `parse_trip_records`."""
    # The fill values are never used. They mark the fields as non-nullable so Spark skips null checks.
    fill_values = {
        field.name: "" if field.dataType == StringType() else 0 for field in TRIP_SCHEMA
    }
    return filter_well_formed(parsed).drop("msg_value").fillna(fill_values)


def select_dead_letters(parsed: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the malformed rows from `parse_trip_records`, with their raw payload and rejection reason."""
    return parsed.where(~is_well_formed()).select(
        *RECORD_ID,
        "msg_time",
        "msg_value",
        when(isnotnull("msg_value"), col(BAD_FIELD)).alias(BAD_FIELD),
        rejection_reason("msg_value").alias("reason"),
        *extra_cols,
    )


def parse_valid_trips(records: DataFrame) -> DataFrame:
    """Parse topic records into id, timestamp and trip fields, dropping malformed records."""
    return select_valid_trips(parse_trip_records(records))


def drop_headers(lines: DataFrame) -> DataFrame:
    """Drop the line with the lowest `line_no` in each `file_name`, regardless of its content."""
    headers = checkpointed(
        lines.groupBy("file_name").agg(F.min("line_no").alias("line_no"))
    )
    return Lookup(headers, ["file_name", "line_no"]).join(lines, "anti")
