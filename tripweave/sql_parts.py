"""Shared SQL fragments for the DuckDB reference queries.

Each `*_SQL` constant in this package reimplements a job in plain single-node SQL over the tables of a
dataset. The jobs never run these queries; the tests compare their results with the job output.
"""

from collections.abc import Sequence

from pyspark.sql.types import StructField

from tripweave.schemas import ENRICHED_SCHEMA, STATION_SCHEMA, TRIP_SCHEMA

TRIP_COLUMNS = ", ".join(TRIP_SCHEMA.names)
STATION_COLUMNS = ", ".join(STATION_SCHEMA.names)
ENRICHED_COLUMNS = ", ".join(ENRICHED_SCHEMA.names)
ON_START_CODE = "ON short_name = start_station_code::VARCHAR"

# Hex patterns for well-formed UTF-8 sequences, as defined by the Unicode standard, and their proper prefixes.
_UTF8_CONTINUATION_BYTE = "[89AB][0-9A-F]"
_UTF8_THREE_BYTE_PREFIX = (
    f"(?:E0[AB][0-9A-F]|ED[89][0-9A-F]|E[1-9ABCEF]{_UTF8_CONTINUATION_BYTE})"
)
_UTF8_FOUR_BYTE_PREFIX = (
    f"(?:F0[9AB][0-9A-F]|F48[0-9A-F]|F[123]{_UTF8_CONTINUATION_BYTE})"
)
_UTF8_SEQUENCE_PATTERN = f"(?:[0-7].)+|(?:C[2-9A-F]|D.){_UTF8_CONTINUATION_BYTE}|{_UTF8_THREE_BYTE_PREFIX}(?:{_UTF8_CONTINUATION_BYTE})?|{_UTF8_FOUR_BYTE_PREFIX}(?:{_UTF8_CONTINUATION_BYTE}){{0,2}}|.."


def text_of(blob: str) -> str:
    """Return SQL that decodes bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    sequences = f"regexp_extract_all(hex({blob}), '{_UTF8_SEQUENCE_PATTERN}')"
    decoded = f"list_transform({sequences}, lambda piece: coalesce(try(decode(unhex(piece))), chr(65533)))"
    return f"coalesce(try(decode({blob})), array_to_string({decoded}, ''))"


def try_cast(expr: str, data_type: str) -> str:
    """Return SQL that casts text to string, int or double, yielding null for invalid input."""
    if data_type == "string":
        return expr
    pattern = "[+-]?[0-9]+" + (
        r"(\.[0-9]+)?([eE][+-]?[0-9]+)?" if data_type == "double" else ""
    )
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN TRY_CAST({expr} AS {data_type}) END"


def cast_cells(fields: Sequence[StructField], start_index: int = 1) -> str:
    """Return a SELECT list that casts the elements of the `cells` list to the given fields."""
    casts = (
        try_cast(f"cells[{i}]", field.dataType.simpleString())
        for i, field in enumerate(fields, start_index)
    )
    return ", ".join(
        f"{expr} AS {field.name}" for expr, field in zip(casts, fields, strict=True)
    )


def try_parse_timestamp(expr: str) -> str:
    """Return SQL that parses text as a timestamp, yielding null for invalid input."""
    format_check = rf"regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d') AND {expr} NOT LIKE '0000%'"
    return (
        f"CASE WHEN {format_check} THEN try_strptime({expr}, '%Y-%m-%d %H:%M:%S') END"
    )


def located(alias: str) -> str:
    """Return a SQL predicate that checks whether the station `alias` has valid coordinates."""
    lat, lon = f"{alias}.lat", f"{alias}.lon"
    return f"({lat} BETWEEN -90 AND 90 AND {lon} BETWEEN -180 AND 180 AND NOT ({lat} = 0 AND {lon} = 0))"


def distance_metres(a: str, b: str) -> str:
    """Return SQL for the haversine distance between the stations aliased `a` and `b`."""
    return f"""2 * 6371000 * asin(sqrt(least(1, pow(sin(radians({b}.lat - {a}.lat) / 2), 2)
        + cos(radians({a}.lat)) * cos(radians({b}.lat)) * pow(sin(radians({b}.lon - {a}.lon) / 2), 2))))"""


def format_value(field: StructField) -> str:
    """Return SQL that formats a column as a CSV field, preserving nulls."""
    col = field.name
    if field.dataType.simpleString() != "double":
        return f"{col}::VARCHAR"
    candidates = f"list_transform(range(1, 17), lambda decimals: printf('%.' || decimals || 'e', {col}))"
    shortest = f"list_filter({candidates}, lambda digits: TRY_CAST(digits AS DOUBLE) = {col})[1]"
    return rf"""CASE WHEN isnan({col}) THEN 'NaN' WHEN isinf({col}) THEN replace({col}::VARCHAR, 'inf', 'Infinity')
        WHEN {col} = 0 OR (abs({col}) >= 0.001 AND abs({col}) < 1e7) THEN {col}::VARCHAR
        ELSE regexp_replace({shortest}, 'e\+?(-?)0*', 'E\1') END"""


def avro_hex(value: str, data_type: str, nullable: bool = False) -> str:
    """Return SQL for a value's Avro binary encoding in hex, using a null-first union if `nullable`."""

    def encode_varint(number: str) -> str:
        zigzag = f"CASE WHEN {number} >= 0 THEN 2 * {number}::BIGINT ELSE -2 * {number}::BIGINT - 1 END"
        shifted = f"list_transform(range(5), lambda i: ({zigzag}) >> (7 * i))"
        significant = f"list_filter({shifted}, lambda rest, i: rest > 0 OR i = 1)"
        byte_hex = "printf('%02X', rest % 128 + if(rest >= 128, 128, 0))"
        return f"array_to_string(list_transform({significant}, lambda rest: {byte_hex}), '')"

    if data_type == "int":
        encoded = encode_varint(f"({value})")
    elif data_type == "string":
        encoded = f"{encode_varint(f'strlen({value})')} || hex(encode({value}))"
    else:
        encoded = f"array_to_string(list_reverse(regexp_extract_all(hex({value}::BIT::BLOB), '..')), '')"
    return (
        f"CASE WHEN {value} IS NULL THEN '00' ELSE '02' || {encoded} END"
        if nullable
        else encoded
    )


def avro_fields_hex(fields: Sequence[StructField], nullable: bool = False) -> str:
    """Return SQL for the concatenated Avro binary encodings of the given fields, in hex."""
    return " || ".join(
        avro_hex(field.name, field.dataType.simpleString(), nullable)
        for field in fields
    )


def frame_header_hex(subject: str, version_no: int) -> str:
    """Return SQL for the five-byte frame header (magic byte and schema ID), in hex."""
    predicate = f"subject = '{subject}' AND version_no = {version_no}"
    return (
        f"(SELECT printf('00%08X', schema_id) FROM schema_versions WHERE {predicate})"
    )


PLAIN_LINE = " || ',' || ".join(
    f"coalesce({format_value(field)}, 'null')" for field in ENRICHED_SCHEMA
)

ENRICHED_FRAME_HEX = f"""lower({frame_header_hex("enriched_trip-value", 1)}
    || {avro_fields_hex(TRIP_SCHEMA.fields)} || {avro_fields_hex(STATION_SCHEMA.fields, nullable=True)})"""

IS_WELL_FORMED = """(start_station_code IS NOT NULL AND end_station_code IS NOT NULL
    AND duration_sec IS NOT NULL AND is_member IS NOT NULL)"""

# The constants below are common table expressions (CTEs) for use in a WITH clause.

STATION_BY_CODE = """station_of_code AS (
    SELECT * FROM stations WHERE short_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY short_name ORDER BY row_id) = 1)"""

STATION_CHANGES = """station_changes AS (
    SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(changed_at)) AS changed_at) FROM station_updates
    WHERE short_name IS NOT NULL AND change_type IN ('upsert', 'delete'))"""

EXPORTED_STATIONS = rf"""exported_stations AS (
    SELECT row_number() OVER (ORDER BY file_name, line_no) - 1 AS row_id, {cast_cells(STATION_SCHEMA.fields)}
    FROM (SELECT *, list_transform(
              regexp_extract_all(line_text || ',', '("(?:\\"|[^"])*"|[^,]*),', 1),
              lambda cell: nullif(if(cell LIKE '"%"', replace(cell[2:-2], '\"', '"'), cell), '')) AS cells
          FROM station_lines WHERE NOT regexp_full_match(line_text, ' *')))"""

DATA_LINES = f"""data_lines AS (
    SELECT file_name, line_no, line_text, {cast_cells(TRIP_SCHEMA.fields)}
    FROM (SELECT *, string_split(line_text, ',') AS cells FROM trip_lines
          QUALIFY line_no > min(line_no) OVER (PARTITION BY file_name)))"""

TRIP_RECORDS = f"""trip_records AS (
    SELECT msg_partition, msg_offset, msg_value, sent AS msg_time,
           time_bucket(INTERVAL 10 SECOND, sent) AS batch_start, {cast_cells(TRIP_SCHEMA.fields)}
    FROM (SELECT *, make_timestamp(epoch_us(msg_time)) AS sent,
                 string_split({text_of("msg_value")}, ',') AS cells FROM trip_topic))"""

STREAMED_TRIPS = f"""{TRIP_RECORDS},
streamed_trips AS (SELECT * EXCLUDE (msg_value) FROM trip_records WHERE {IS_WELL_FORMED})"""
