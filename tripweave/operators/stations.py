"""Station lookups keyed by the station codes used in trips.

A station list may contain duplicate codes. These are deduplicated by keeping the row with the lowest `row_id`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit, try_make_timestamp, when
from pyspark.sql.types import StringType

from tripweave.functions.geo import distance_m, has_valid_coordinates
from tripweave.functions.text import parse_canonical_int
from tripweave.operators.lookup import Lookup
from tripweave.operators.rows import first_per_key
from tripweave.schemas import STATION_CODE_COL, END_CODE_COL, START_CODE_COL
from tripweave.workspace import checkpointed

BOTH_ENDS = {"start_": [START_CODE_COL], "end_": [END_CODE_COL]}


def with_station_code(stations: DataFrame, key_col: str = "short_name") -> DataFrame:
    """Add the integer join key `station_code`, dropping stations whose key cannot match a trip.

    A string key matches only if it is the canonical decimal form of an integer. Converting the stations
    rather than the trips keeps the join on integers and minimizes the work per trip.
    """
    is_string = stations.schema[key_col].dataType == StringType()
    code = (
        parse_canonical_int(col(key_col)) if is_string else col(key_col).try_cast("int")
    )
    return stations.withColumn(STATION_CODE_COL, code).where(
        isnotnull(STATION_CODE_COL)
    )


def known_codes(stations: DataFrame, output_col: str = STATION_CODE_COL) -> DataFrame:
    """Return the distinct station codes in `output_col`."""
    return (
        with_station_code(stations)
        .select(col(STATION_CODE_COL).alias(output_col))
        .distinct()
    )


def station_per_code(stations: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate stations by `station_code` and return the code with the given columns."""
    return first_per_key(
        with_station_code(stations), [STATION_CODE_COL], ["row_id"]
    ).select(STATION_CODE_COL, *columns)


def station_per_short_name(stations: DataFrame) -> DataFrame:
    """Return one station per non-null `short_name`, including stations that no trip can match."""
    return first_per_key(
        stations.where(isnotnull("short_name")), ["short_name"], ["row_id"]
    )


def with_start_station(
    trips: DataFrame, stations: DataFrame, *columns: str
) -> DataFrame:
    """Add columns from each trip's start station, or nulls if unmatched. No trips are dropped or duplicated."""
    return Lookup(station_per_code(stations, *columns), [STATION_CODE_COL]).join(
        trips, "left", [START_CODE_COL]
    )


def station_lookup(stations: DataFrame, *columns: str) -> Lookup:
    """Build a checkpointed lookup of the given columns by station code, for reuse across joins."""
    return Lookup(
        checkpointed(station_per_code(stations, *columns)), [STATION_CODE_COL]
    )


def station_places(stations: DataFrame, *columns: str) -> Lookup:
    """Build a `station_lookup` that includes `lat` and `lon`, both null unless the coordinates are valid."""
    is_valid = has_valid_coordinates(col("lat"), col("lon"))
    cleaned_stations = stations.withColumns(
        {axis: when(is_valid, col(axis)) for axis in ("lat", "lon")}
    )
    return station_lookup(cleaned_stations, "lat", "lon", *columns)


def with_endpoint_stations(trips: DataFrame, location_lookup: Lookup) -> DataFrame:
    """Join a `station_places` lookup as `start_*` and `end_*` columns and add the `distance_m` between them."""
    coordinate_cols = ["start_lat", "start_lon", "end_lat", "end_lon"]
    enriched_trips = location_lookup.join_each(trips, BOTH_ENDS)
    return enriched_trips.withColumn(
        "distance_m", distance_m(*map(col, coordinate_cols))
    ).drop(*coordinate_cols)


def station_timezones(stations: DataFrame) -> Lookup:
    """Build a lookup of `timezone` by code, copied to `usable_zone` if it is 'UTC' or an IANA name with a slash."""
    return station_lookup(
        stations.withColumn("usable_zone", _valid_timezone(col("timezone"))),
        "timezone",
        "usable_zone",
    )


def _valid_timezone(zone: Column) -> Column:
    # Java also accepts offsets, abbreviations and SystemV zones, none of which is an IANA region.
    is_region = zone.rlike(r"\A(?:UTC\z|(?!SystemV/)[A-Za-z]+/)")
    is_known = try_make_timestamp(*map(lit, (2000, 1, 1, 0, 0, 0)), zone).isNotNull()
    return when(is_region & is_known, zone)
