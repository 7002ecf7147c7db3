"""Batch enrichment of trips with station data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_seconds, when

from tripweave import sql_parts as sql
from tripweave.functions.dates import to_epoch_seconds
from tripweave.operators.joins import KeyJoin, PositionJoin
from tripweave.operators.lookup import Lookup
from tripweave.operators.ordering import first_rows, with_position
from tripweave.operators.stations import (
    station_places,
    station_timezones,
    with_endpoint_stations,
)
from tripweave.plans.publish import BATCH_SIZE, with_batch_no
from tripweave.schemas import ENRICHED_SCHEMA, RECORD_ID, ROUTE_KEY, START_CODE_COL
from tripweave.sources.dataset import read_tables, trip_topic
from tripweave.workspace import checkpointed


def enrich_by_key(
    trips: DataFrame,
    stations: DataFrame,
    how: str = "inner",
    trip_key: str = START_CODE_COL,
    station_key: str = "short_name",
) -> DataFrame:
    """Join trips to stations by key, returning `trip_id`, `row_id` and the 14 enriched fields."""
    return (
        KeyJoin(stations, how, trip_key, station_key)
        .pair(trips)
        .select("trip_id", "row_id", *ENRICHED_SCHEMA.names)
    )


def enrich_by_position(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Join the i-th trip by `trip_id` to the i-th station by `row_id`, returning `pos` and the 14 enriched fields."""
    return (
        PositionJoin(stations, ["trip_id"])
        .pair(trips)
        .select("pos", *ENRICHED_SCHEMA.names)
    )


def enrich_by_position_in_batches(
    trips: DataFrame, stations: DataFrame, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Join each consecutive batch of trips to the stations by position, simulating a slow producer."""
    batched = with_batch_no(with_position(trips, ["trip_id"]), batch_size)
    first_stations = Lookup(first_rows(stations, ["row_id"], batch_size), ["pos"])
    joined = first_stations.join(batched.withColumn("pos", col("pos") % batch_size))
    return joined.select("trip_id", "batch_no", "pos", *ENRICHED_SCHEMA.names)


def record_positions(records: DataFrame) -> DataFrame:
    """Assign each record a gap-free index within the topic (`pos`) and within its partition (`partition_pos`)."""
    counts = records.groupBy("msg_partition").count()
    # This unpartitioned window only processes one row per topic partition.
    records_before = F.sum("count").over(Window.orderBy("msg_partition")) - col("count")
    starts = Lookup(
        checkpointed(counts.select("msg_partition", records_before.alias("start"))),
        ["msg_partition"],
    )
    numbered = with_position(
        records.select(*RECORD_ID), ["msg_offset"], "partition_pos", ["msg_partition"]
    )
    position = (col("start") + col("partition_pos")).alias("pos")
    return starts.join(numbered).select(*RECORD_ID, position, "partition_pos")


def trip_distances(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Return each trip's start and end station names, the distance between them and the implied speed."""
    speed = when(col("duration_sec") > 0, 3.6 * col("distance_m") / col("duration_sec"))
    return with_endpoint_stations(trips, station_places(stations, "name")).select(
        "trip_id",
        *ROUTE_KEY,
        "start_name",
        "end_name",
        "distance_m",
        speed.alias("speed_kmh"),
    )


def utc_times(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Convert each trip's local start and end times to UTC using its start station's time zone."""
    trips_with_tz = station_timezones(stations).join(trips, "left", [START_CODE_COL])
    epoch_cols = {
        f"{side}_sec": to_epoch_seconds(f"{side}_date", col("usable_zone"))
        for side in ("start", "end")
    }
    return trips_with_tz.withColumns(epoch_cols).select(
        "trip_id",
        "timezone",
        timestamp_seconds("start_sec").alias("start_utc"),
        timestamp_seconds("end_sec").alias("end_utc"),
        (col("end_sec") - col("start_sec")).alias("elapsed_sec"),
    )


def key_join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich a dataset's trips with their start stations, dropping unmatched trips."""
    return enrich_by_key(*read_tables(spark, data_dir, "trips", "stations"))


def key_join_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich a dataset's trips with their start stations, keeping unmatched trips."""
    return enrich_by_key(*read_tables(spark, data_dir, "trips", "stations"), how="left")


def positional_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join a dataset's trips to its stations by position."""
    return enrich_by_position(*read_tables(spark, data_dir, "trips", "stations"))


def positional_join_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join a dataset's trips to its stations by position, in batches of ten."""
    return enrich_by_position_in_batches(
        *read_tables(spark, data_dir, "trips", "stations")
    )


def row_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the records of a dataset's input topic without gaps."""
    return record_positions(trip_topic(data_dir).read(spark))


def enrich_both_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich a dataset's trips with start and end stations, distance and speed."""
    return trip_distances(*read_tables(spark, data_dir, "trips", "stations"))


def enrich_utc_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert a dataset's local trip times to UTC timestamps."""
    return utc_times(*read_tables(spark, data_dir, "trips", "stations"))


INNER_KEY_JOIN_SQL = f"""
SELECT trip_id, row_id, {sql.ENRICHED_COLUMNS} FROM trips JOIN stations {sql.ON_START_CODE}
"""

LEFT_KEY_JOIN_SQL = f"""
SELECT trip_id, row_id, {sql.ENRICHED_COLUMNS} FROM trips LEFT JOIN stations {sql.ON_START_CODE}
"""

POSITIONAL_JOIN_SQL = f"""
SELECT pos, {sql.ENRICHED_COLUMNS}
FROM (SELECT *, row_number() OVER (ORDER BY trip_id) - 1 AS pos FROM trips)
JOIN (SELECT *, row_number() OVER (ORDER BY row_id) - 1 AS pos FROM stations) USING (pos)
"""

BATCHED_POSITIONAL_JOIN_SQL = f"""
SELECT trip_id, number // 10 AS batch_no, pos, {sql.ENRICHED_COLUMNS}
FROM (SELECT *, row_number() OVER (ORDER BY trip_id) - 1 AS number FROM trips)
JOIN (SELECT *, row_number() OVER (ORDER BY row_id) - 1 AS pos FROM stations) ON pos = number % 10
"""

RECORD_POSITIONS_SQL = """
SELECT msg_partition, msg_offset, row_number() OVER (ORDER BY msg_partition, msg_offset) - 1 AS pos,
       row_number() OVER (PARTITION BY msg_partition ORDER BY msg_offset) - 1 AS partition_pos
FROM trip_topic
"""

TRIP_DISTANCES_SQL = f"""
WITH {sql.STATION_BY_CODE}
SELECT trip_id, start_station_code, end_station_code, a.name AS start_name, b.name AS end_name,
       CASE WHEN {sql.located("a")} AND {sql.located("b")}
            THEN {sql.distance_metres("a", "b")} END AS distance_m,
       CASE WHEN duration_sec > 0 THEN 3.6 * distance_m / duration_sec END AS speed_kmh
FROM trips
LEFT JOIN station_of_code a ON a.short_name = start_station_code::VARCHAR
LEFT JOIN station_of_code b ON b.short_name = end_station_code::VARCHAR
"""

# Around DST transitions, use the previous day's UTC offset unless only the next day's round-trips to the local time.
UTC_TIMES_SQL = f"""
WITH {sql.STATION_BY_CODE},
zones AS (SELECT DISTINCT name AS zone FROM pg_timezone_names()
          WHERE name = 'UTC' OR (name LIKE '%/%' AND name NOT LIKE 'SystemV/%')),
clocks AS (
    SELECT trip_id, timezone, zone, unnest(['start', 'end']) AS side,
           unnest([{sql.try_parse_timestamp("start_date")}, {sql.try_parse_timestamp("end_date")}]) AS clock
    FROM trips LEFT JOIN station_of_code {sql.ON_START_CODE} LEFT JOIN zones ON zone = timezone),
instants AS (
    SELECT *, make_timestamptz(epoch_us(timezone(zone, clock - INTERVAL 1 DAY)) + 86400000000) AS by_earlier,
           make_timestamptz(epoch_us(timezone(zone, clock + INTERVAL 1 DAY)) - 86400000000) AS by_later,
           make_timestamp(epoch_us(if(timezone(zone, by_earlier) <> clock AND timezone(zone, by_later) = clock,
                                      by_later, by_earlier))) AS instant
    FROM clocks)
SELECT trip_id, timezone, max(instant) FILTER (side = 'start') AS start_utc,
       max(instant) FILTER (side = 'end') AS end_utc, date_diff('second', start_utc, end_utc) AS elapsed_sec
FROM instants GROUP BY trip_id, timezone
"""
