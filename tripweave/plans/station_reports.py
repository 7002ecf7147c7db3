"""Station reports: export diffs, data quality, trip join coverage and nearest neighbours."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    equal_null,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StringType

from tripweave import sql_parts as sql
from tripweave.functions.geo import has_valid_coordinates
from tripweave.functions.text import parse_canonical_int, concat_flag_names
from tripweave.operators.joins import PositionJoin
from tripweave.operators.lookup import Lookup
from tripweave.operators.neighbours import nearest_neighbours
from tripweave.operators.rows import any_null
from tripweave.operators.stations import (
    known_codes,
    station_per_short_name,
    with_station_code,
)
from tripweave.schemas import (
    STATION_CODE_COL,
    ROUTE_KEY,
    START_CODE_COL,
    STATION_SCHEMA,
)
from tripweave.sources.dataset import read_table, read_tables
from tripweave.sources.stations import parse_station_lines

_JOIN_RULES = ["short_name", "station_id", "position"]
_COVERAGE_COUNTS = ["n_trips", "n_matched", "n_multiplied", "n_pairs", "n_own_station"]


def export_differences(old_stations: DataFrame, new_stations: DataFrame) -> DataFrame:
    """Return the stations added, removed or changed between two snapshots, with the fields that differ."""

    def prepare_snapshot(stations: DataFrame, alias: str) -> DataFrame:
        deduplicated = station_per_short_name(
            stations.where(col("short_name") != "short_name")
        )
        return deduplicated.select(
            "short_name", struct(*STATION_SCHEMA.names).alias(alias)
        )

    changed_fields = concat_flag_names(
        {
            name: ~equal_null(f"old.{name}", f"new.{name}")
            for name in STATION_SCHEMA.names
        }
    )
    kind = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("changed")
    )
    return (
        prepare_snapshot(old_stations, "old")
        .join(prepare_snapshot(new_stations, "new"), "short_name", "full")
        .where(~equal_null("old", "new"))
        .select(
            "short_name",
            kind.alias("change_kind"),
            when(kind == "changed", changed_fields).alias("changed_fields"),
        )
    )


def station_problems(stations: DataFrame) -> DataFrame:
    """Return one row per station row and `problem` that would drop, duplicate or corrupt enriched trips."""
    code_counts = (
        stations.where(isnotnull("short_name"))
        .groupBy("short_name")
        .agg(count("*").alias("n_rows"))
    )
    duplicate_codes = Lookup(code_counts.where(col("n_rows") > 1), ["short_name"])
    combined_text = concat_ws(
        "", *(field.name for field in STATION_SCHEMA if field.dataType == StringType())
    )
    rules = {
        "null_field": any_null(STATION_SCHEMA.names),
        "code_unmatchable": isnotnull("short_name")
        & isnull(parse_canonical_int(col("short_name"))),
        "code_repeated": isnotnull("n_rows"),
        "bad_location": ~any_null(["lat", "lon"])
        & ~has_valid_coordinates(col("lat"), col("lon")),
        "bad_capacity": col("capacity") <= 0,
        "breaks_plain_line": combined_text.rlike("[,\r\n]"),
    }
    problem_col = explode(
        array(*(when(condition, name) for name, condition in rules.items()))
    )
    results = duplicate_codes.join(stations, "left").select(
        "row_id", problem_col.alias("problem"), "short_name"
    )
    return results.where(isnotnull("problem"))


def unknown_codes(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the codes in `trips` that match no station, with the number of trips starting and ending at each."""
    start, end = map(col, ROUTE_KEY)
    endpoints = array(
        struct(
            start.alias(STATION_CODE_COL),
            lit(True).alias("is_start"),
            lit(True).alias("counts"),
        ),
        struct(
            end.alias(STATION_CODE_COL),
            lit(False).alias("is_start"),
            (~start.eqNullSafe(end)).alias("counts"),
        ),
    )
    return (
        trips.select("trip_id", inline(endpoints))
        .where(isnotnull(STATION_CODE_COL))
        .groupBy(STATION_CODE_COL)
        .agg(
            count_if("is_start").alias("n_starts"),
            count_if(~col("is_start")).alias("n_ends"),
            count_if("counts").alias("n_trips"),
            F.min("trip_id").alias("first_trip_id"),
        )
        .join(known_codes(stations), STATION_CODE_COL, "anti")
    )


def join_coverage(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Count the trips that each `join_rule` matches, duplicates, and joins to the correct start station."""
    all_rules = trips.sparkSession.range(1).select(
        explode(lit(_JOIN_RULES)).alias("join_rule")
    )
    return (
        _coverage_by_key(trips, stations)
        .unionByName(_coverage_by_position(trips, stations), allowMissingColumns=True)
        .unionByName(all_rules, allowMissingColumns=True)
        .groupBy("join_rule")
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in _COVERAGE_COUNTS))
    )


def _coverage_by_key(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute coverage per rule and code without a row-level join. Includes `n_trips` for every rule."""

    def count_stations_per_code(join_key: str) -> DataFrame:
        is_correct_station = parse_canonical_int(col("short_name")) == col(
            STATION_CODE_COL
        )
        per_code = with_station_code(stations, join_key).groupBy(
            lit(join_key).alias("join_rule"), STATION_CODE_COL
        )
        return per_code.agg(
            count("*").alias("n_rows"), count_if(is_correct_station).alias("n_own_rows")
        )

    n_trips = col("n_trips")
    n_rows = col("n_rows")
    return (
        trips.groupBy(col(START_CODE_COL).alias(STATION_CODE_COL))
        .agg(count("*").alias("n_trips"))
        .withColumn("join_rule", explode(lit(_JOIN_RULES)))
        .join(
            count_stations_per_code("short_name").union(
                count_stations_per_code("station_id")
            ),
            ["join_rule", STATION_CODE_COL],
            "left",
        )
        .select(
            "join_rule",
            n_trips,
            when(n_rows > 0, n_trips).alias("n_matched"),
            when(n_rows > 1, n_trips).alias("n_multiplied"),
            (n_trips * n_rows).alias("n_pairs"),
            (n_trips * col("n_own_rows")).alias("n_own_station"),
        )
    )


def _coverage_by_position(trips: DataFrame, stations: DataFrame) -> DataFrame:
    pairs = PositionJoin(stations.select("row_id", "short_name"), ["trip_id"]).pair(
        trips.select("trip_id", START_CODE_COL)
    )
    return pairs.select(
        lit("position").alias("join_rule"),
        lit(1).alias("n_matched"),
        lit(1).alias("n_pairs"),
        (parse_canonical_int(col("short_name")) == col(START_CODE_COL))
        .cast("int")
        .alias("n_own_station"),
    )


def station_neighbours(
    stations: DataFrame, max_neighbours: int = 3, radius_m: int = 1000
) -> DataFrame:
    """Find the nearest neighbours of each station with valid coordinates, as alternatives when it is full or empty."""
    geolocated = station_per_short_name(stations).where(
        has_valid_coordinates(col("lat"), col("lon"))
    )
    return nearest_neighbours(
        geolocated.select("row_id", "short_name", "lat", "lon"),
        "short_name",
        max_neighbours,
        radius_m,
    )


def station_export_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a dataset's station export with its loaded stations."""
    stations, lines = read_tables(spark, data_dir, "stations", "station_lines")
    exported = parse_station_lines(lines).withColumn(
        "row_id", struct("file_name", "line_no")
    )
    return export_differences(stations, exported)


def station_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the data quality problems in a dataset's stations."""
    return station_problems(read_table(spark, data_dir, "stations"))


def unknown_station_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the station codes referenced by a dataset's trips but missing from its stations table."""
    return unknown_codes(*read_tables(spark, data_dir, "trips", "stations"))


def join_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the coverage of the three rules for joining a dataset's trips to its stations."""
    return join_coverage(*read_tables(spark, data_dir, "trips", "stations"))


def nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three nearest stations within one kilometre of each station in a dataset."""
    return station_neighbours(read_table(spark, data_dir, "stations"))


_DIFFERING = ", ".join(
    f"if(a.{name} IS DISTINCT FROM b.{name}, '{name}', NULL)"
    for name in STATION_SCHEMA.names
)

EXPORT_DIFFERENCES_SQL = f"""
WITH {sql.STATION_BY_CODE}, {sql.EXPORTED_STATIONS}
SELECT short_name,
       CASE WHEN a.row_id IS NULL THEN 'added' WHEN b.row_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
       if(change_kind = 'changed', concat_ws(',', {_DIFFERING}), NULL) AS changed_fields
FROM station_of_code a
FULL JOIN (FROM exported_stations QUALIFY row_id = min(row_id) OVER (PARTITION BY short_name)) b
    USING (short_name)
WHERE short_name <> 'short_name' AND changed_fields IS DISTINCT FROM ''
"""

STATION_PROBLEMS_SQL = f"""
SELECT * FROM (
    SELECT row_id, unnest([
        if({" OR ".join(f"{name} IS NULL" for name in STATION_SCHEMA.names)}, 'null_field', NULL),
        if(TRY_CAST(short_name AS INT)::VARCHAR IS DISTINCT FROM short_name, 'code_unmatchable', NULL),
        if(n_rows > 1, 'code_repeated', NULL),
        if(lat IS NOT NULL AND lon IS NOT NULL AND NOT {sql.located("s")}, 'bad_location', NULL),
        if(capacity <= 0, 'bad_capacity', NULL),
        if(regexp_matches(concat(system_id, timezone, name, short_name), '[,\\r\\n]'),
           'breaks_plain_line', NULL)]) AS problem, short_name
    FROM (SELECT *, count(short_name) OVER (PARTITION BY short_name) AS n_rows FROM stations) s)
WHERE problem IS NOT NULL
"""

UNKNOWN_CODES_SQL = """
SELECT station_code, count(*) FILTER (station_code = start_station_code) AS n_starts,
       count(*) FILTER (station_code = end_station_code) AS n_ends,
       count(*) AS n_trips, min(trip_id) AS first_trip_id
FROM (SELECT *, unnest(list_distinct([start_station_code, end_station_code])) AS station_code FROM trips)
ANTI JOIN stations ON short_name = station_code::VARCHAR
GROUP BY station_code
"""

JOIN_COVERAGE_SQL = f"""
WITH pairs AS (
    SELECT 'short_name' AS join_rule, * FROM trips JOIN stations {sql.ON_START_CODE}
    UNION ALL SELECT 'station_id', * FROM trips JOIN stations ON station_id = start_station_code
    UNION ALL SELECT 'position', * EXCLUDE (pos)
    FROM (SELECT *, row_number() OVER (ORDER BY trip_id) AS pos FROM trips)
    JOIN (SELECT *, row_number() OVER (ORDER BY row_id) AS pos FROM stations) USING (pos)),
per_trip AS (
    SELECT join_rule, count(*) AS n, count(*) FILTER (short_name = start_station_code::VARCHAR) AS own
    FROM pairs GROUP BY join_rule, trip_id)
SELECT join_rule, (SELECT count(*) FROM trips) AS n_trips, count(n) AS n_matched,
       count(*) FILTER (n > 1) AS n_multiplied, coalesce(sum(n), 0)::BIGINT AS n_pairs,
       coalesce(sum(own), 0)::BIGINT AS n_own_station
FROM (SELECT unnest(['short_name', 'station_id', 'position']) AS join_rule)
LEFT JOIN per_trip USING (join_rule) GROUP BY join_rule
"""

STATION_NEIGHBOURS_SQL = f"""
WITH {sql.STATION_BY_CODE},
places AS (FROM station_of_code s WHERE {sql.located("s")}),
pairs AS (SELECT a.short_name, b.row_id, b.short_name AS neighbour_short_name,
                 floor({sql.distance_metres("a", "b")} + 0.5)::INT AS distance_m
          FROM places a JOIN places b ON a.row_id <> b.row_id AND b.lat BETWEEN a.lat - 0.01 AND a.lat + 0.01)
SELECT short_name, (row_number() OVER (PARTITION BY short_name ORDER BY distance_m, row_id))::INT AS neighbour_no,
       neighbour_short_name, distance_m
FROM pairs WHERE distance_m <= 1000 QUALIFY neighbour_no <= 3
"""
