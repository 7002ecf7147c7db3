"""Validate, quarantine and deduplicate historical trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit

from tripweave import sql_parts as sql
from tripweave.functions.dates import to_epoch_seconds
from tripweave.functions.text import concat_flag_names
from tripweave.operators.lookup import Lookup
from tripweave.operators.rows import ValidationSplit, any_null, any_of
from tripweave.operators.stations import BOTH_ENDS, known_codes
from tripweave.schemas import STATION_CODE_COL, TRIP_SCHEMA
from tripweave.sources.dataset import read_table, read_tables
from tripweave.sources.tables import write_split
from tripweave.workspace import generate_scratch_path

CLOCK_TOLERANCE_SEC = 60


def with_problems(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Add `problems`, a comma-separated list of the validation rules a trip fails (empty for a valid trip)."""
    code_lookup = Lookup(
        known_codes(stations).withColumn("known", lit(True)), [STATION_CODE_COL]
    )
    prefixes = ("start", "end")
    epoch_cols = {
        f"{prefix}_sec": to_epoch_seconds(f"{prefix}_date") for prefix in prefixes
    }
    joined = code_lookup.join_each(trips, BOTH_ENDS).withColumns(epoch_cols)
    duration_diff_sec = F.abs(col("end_sec") - col("start_sec") - col("duration_sec"))
    rules = {
        "null_field": any_null(TRIP_SCHEMA.names),
        "bad_date": any_of(
            isnotnull(f"{prefix}_date") & isnull(f"{prefix}_sec") for prefix in prefixes
        ),
        "bad_duration": col("duration_sec") <= 0,
        "clock_mismatch": duration_diff_sec > CLOCK_TOLERANCE_SEC,
        "bad_member": ~col("is_member").isin(0, 1),
        "unknown_station": any_of(
            isnotnull(f"{prefix}_station_code") & isnull(f"{prefix}_known")
            for prefix in prefixes
        ),
    }
    return joined.select(*trips.columns, concat_flag_names(rules).alias("problems"))


def quarantine(trips: DataFrame, stations: DataFrame, folder: str) -> ValidationSplit:
    """Write valid trips to a new clean table, and invalid trips with their `problems` to a new quarantine table."""
    valid, invalid = write_split(
        with_problems(trips, stations),
        col("problems") == "",
        folder,
        ("clean", "quarantine"),
    )
    return ValidationSplit(valid.drop("problems"), invalid)


def deduplicate_trips(trips: DataFrame) -> DataFrame:
    """Return one row per distinct trip, with its lowest `trip_id` and its occurrence count as `n_copies`."""
    deduplicated = trips.groupBy(*TRIP_SCHEMA.names).agg(
        F.min("trip_id").alias("trip_id"), count("*").alias("n_copies")
    )
    return deduplicated.select("trip_id", *TRIP_SCHEMA.names, "n_copies")


def quarantine_bad_trips(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Split a dataset's trips into clean and quarantine tables, and return the quarantined trips."""
    trips, stations = read_tables(spark, data_dir, "trips", "stations")
    return quarantine(
        trips, stations, folder or generate_scratch_path(spark, "checked-trips")
    ).set_aside


def dedupe_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates introduced by reloads and replays from a dataset's trips."""
    return deduplicate_trips(read_table(spark, data_dir, "trips"))


QUARANTINE_SQL = f"""
WITH {sql.STATION_BY_CODE},
dated AS (SELECT *, {sql.try_parse_timestamp("start_date")} AS started, {sql.try_parse_timestamp("end_date")} AS ended FROM trips)
SELECT trip_id, {sql.TRIP_COLUMNS}, concat_ws(',',
    if({" OR ".join(f"{name} IS NULL" for name in TRIP_SCHEMA.names)}, 'null_field', NULL),
    if((start_date IS NOT NULL AND started IS NULL) OR (end_date IS NOT NULL AND ended IS NULL),
       'bad_date', NULL),
    if(duration_sec <= 0, 'bad_duration', NULL),
    if(abs(date_diff('second', started, ended) - duration_sec) > 60, 'clock_mismatch', NULL),
    if(is_member NOT IN (0, 1), 'bad_member', NULL),
    if((start_station_code IS NOT NULL AND a.row_id IS NULL)
       OR (end_station_code IS NOT NULL AND b.row_id IS NULL), 'unknown_station', NULL)) AS problems
FROM dated
LEFT JOIN station_of_code a ON a.short_name = start_station_code::VARCHAR
LEFT JOIN station_of_code b ON b.short_name = end_station_code::VARCHAR
WHERE problems <> ''
"""

DISTINCT_TRIPS_SQL = f"""
SELECT min(trip_id) AS trip_id, {sql.TRIP_COLUMNS}, count(*) AS n_copies FROM trips GROUP BY ALL
"""
