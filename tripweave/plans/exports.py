"""Exports of enriched trips for downstream consumers: CSV, Avro or rows conformed to a registered schema."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StringType

from tripweave import sql_parts as sql
from tripweave.avro_schemas import AvroSchema
from tripweave.functions.text import lower_hex
from tripweave.operators.conform import (
    conform_by_name,
    conform_by_position,
    position_mismatch,
    required_nulls,
)
from tripweave.operators.formats import AvroRecord, PlainLine, QuotedLine, RecordFormat
from tripweave.operators.joins import KeyJoin
from tripweave.operators.rows import ValidationSplit, any_of, other_columns
from tripweave.plans.enrichment import INNER_KEY_JOIN_SQL, LEFT_KEY_JOIN_SQL
from tripweave.schemas import (
    ENRICHED_SCHEMA,
    START_CODE_COL,
    STATION_SCHEMA,
    TRIP_SCHEMA,
)
from tripweave.sources.dataset import read_registry, read_tables
from tripweave.sources.registry import ENRICHED_SUBJECT, SchemaRegistry
from tripweave.workspace import generate_scratch_path, spilled

_PAIR_KEY = ("trip_id", "row_id")


def enriched_lines(
    trips: DataFrame, stations: DataFrame, line_format: RecordFormat
) -> DataFrame:
    """Left join trips to their start stations, returning `trip_id`, `row_id` and the serialized `csv_line`."""
    joined = KeyJoin(line_format.prewrite(stations), "left").pair(trips)
    return line_format.write(joined, "csv_line").select(*_PAIR_KEY, "csv_line")


def enriched_records(
    trips: DataFrame, stations: DataFrame, schema: AvroSchema
) -> ValidationSplit:
    """Split enriched trips into Avro records (`trip_id`, `row_id`, `body`) and rows that fail schema validation."""
    avro_format = AvroRecord(schema)
    joined = KeyJoin(avro_format.prewrite(stations), "left").pair_for_reuse(trips)
    valid, rejected = conform_by_name(
        joined, schema, other_columns(joined, ENRICHED_SCHEMA)
    )
    return ValidationSplit(
        avro_format.write(valid, "body").select(*_PAIR_KEY, "body"), rejected
    )


def schema_compatibility(
    trips: DataFrame, stations: DataFrame, registry: SchemaRegistry
) -> DataFrame:
    """Report each registered schema's positional compatibility and how many enriched trips it would reject.

    Only a trip's start code and null pattern matter, so trips are pre-aggregated on those before the station join.
    """
    masked_cols = {
        f.name: when(isnotnull(f.name), lit(0).cast(f.dataType))
        for f in TRIP_SCHEMA
        if f.name != START_CODE_COL
    }
    joined = KeyJoin(stations, "left").pair(
        trips.withColumns(masked_cols).groupBy(*TRIP_SCHEMA.names).count()
    )

    def count_rows(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("count"))))

    results = []
    for schema in registry.schemas:
        is_compatible = position_mismatch(ENRICHED_SCHEMA, schema) is None
        n_rejected = (
            count_rows(any_of(required_nulls(ENRICHED_SCHEMA, schema).values()))
            if is_compatible
            else lit(None)
        )
        results.append(
            struct(
                lit(schema.subject).alias("subject"),
                lit(schema.version_no).alias("version_no"),
                lit(schema.schema_id).cast("long").alias("schema_id"),
                lit(len(schema.fields)).alias("n_fields"),
                lit(is_compatible).alias("fits"),
                count_rows(lit(True)).alias("n_rows"),
                n_rejected.cast("long").alias("n_refused"),
            )
        )
    return joined.agg(array(*results).alias("verdicts")).select(inline("verdicts"))


def format_csv_plain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render a dataset's enriched trips as the unquoted lines that the CSV stream publishes."""
    return enriched_lines(
        *read_tables(spark, data_dir, "trips", "stations"), PlainLine()
    )


def export_quoted_csv(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export a dataset's enriched trips to a new `folder` as headerless CSV, quoted for a lossless round trip."""
    lines = spilled(
        enriched_lines(*read_tables(spark, data_dir, "trips", "stations"), QuotedLine())
    )
    lines.select("csv_line").write.text(
        folder or generate_scratch_path(spark, "quoted-csv")
    )
    return lines


def conform_to_schema(
    spark: SparkSession,
    data_dir: str,
    subject: str = "curated_trip-value",
    version_no: int = 1,
    strict: bool = False,
    folder: str | None = None,
) -> DataFrame:
    """Conform a dataset's enriched trips to a schema by position, writing rejected rows to `folder`."""
    schema = read_registry(spark, data_dir).get(subject, version_no)
    trips, stations = read_tables(spark, data_dir, "trips", "stations")
    joined = (
        KeyJoin(stations)
        .pair_for_reuse(trips)
        .select(*_PAIR_KEY, *ENRICHED_SCHEMA.names)
    )
    valid, rejected = conform_by_position(joined, schema, _PAIR_KEY, strict)
    rejected.write.parquet(folder or generate_scratch_path(spark, "refused-trips"))
    return valid.drop(*_PAIR_KEY)


def avro_encode_by_name(
    spark: SparkSession,
    data_dir: str,
    subject: str = ENRICHED_SUBJECT,
    version_no: int = 2,
    folder: str | None = None,
) -> DataFrame:
    """Encode a dataset's enriched trips as Avro records by field name, writing rejected rows to `folder`."""
    schema = read_registry(spark, data_dir).get(subject, version_no)
    records, rejected = enriched_records(
        *read_tables(spark, data_dir, "trips", "stations"), schema
    )
    rejected.write.parquet(folder or generate_scratch_path(spark, "refused-trips"))
    return records.select(*_PAIR_KEY, lower_hex("body").alias("body_hex"))


def schema_fit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which registered schemas are compatible with a dataset's enriched trips."""
    return schema_compatibility(
        *read_tables(spark, data_dir, "trips", "stations"),
        read_registry(spark, data_dir),
    )


PLAIN_LINES_SQL = (
    f"SELECT trip_id, row_id, {sql.PLAIN_LINE} AS csv_line FROM ({LEFT_KEY_JOIN_SQL})"
)

_QUOTED_CELLS = (
    (
        f"""if(regexp_matches({field.name}, '^$|[,"\\r\\n]'), '"' || replace({field.name}, '"', '""') || '"',
           {field.name})"""
        if field.dataType == StringType()
        else sql.format_value(field)
    )
    for field in ENRICHED_SCHEMA
)

QUOTED_LINES_SQL = f"""
SELECT trip_id, row_id, concat({", ',', ".join(_QUOTED_CELLS)}) AS csv_line FROM ({LEFT_KEY_JOIN_SQL})
"""

CURATED_TRIPS_SQL = f"""
SELECT * EXCLUDE (trip_id, row_id)
FROM ({INNER_KEY_JOIN_SQL}) curated(
    trip_id, row_id, started_at, from_code, ended_at, to_code, ride_seconds, member_flag,
    network, zone_name, station_no, station_name, station_code, latitude, longitude, docks)
WHERE COLUMNS(* EXCLUDE (network, zone_name, station_no, docks)) IS NOT NULL
"""

AVRO_BODIES_SQL = f"""
SELECT trip_id, row_id,
       lower({sql.avro_fields_hex(STATION_SCHEMA.fields, nullable=True)} || {sql.avro_fields_hex(TRIP_SCHEMA.fields)}
             || {sql.avro_hex("'classic'", "string")} || '00') AS body_hex
FROM ({LEFT_KEY_JOIN_SQL}) WHERE {sql.IS_WELL_FORMED} AND start_date IS NOT NULL AND end_date IS NOT NULL
"""

SCHEMA_COMPATIBILITY_SQL = f"""
WITH nulls AS (SELECT [{", ".join(f"{name} IS NULL" for name in ENRICHED_SCHEMA.names)}] AS is_null, count(*) AS n
               FROM ({LEFT_KEY_JOIN_SQL}) GROUP BY ALL),
declared AS (SELECT *, json_extract_string(schema_json, '$.fields[*].type') AS types FROM schema_versions)
SELECT subject, version_no, schema_id, len(types)::INT AS n_fields,
       list_transform(types, lambda t: regexp_extract(t, 'string|int|double'))
           = {[field.dataType.simpleString() for field in ENRICHED_SCHEMA]} AS fits,
       coalesce(sum(n), 0)::BIGINT AS n_rows,
       CASE WHEN fits THEN coalesce(sum(n) FILTER (
           list_bool_or(list_transform(types, lambda t, i: is_null[i] AND t NOT LIKE '%null%'))), 0)::BIGINT
       END AS n_refused
FROM declared LEFT JOIN nulls ON true GROUP BY subject, version_no, schema_id, types
"""
