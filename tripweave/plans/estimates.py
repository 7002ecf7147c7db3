"""Approximate aggregations and sampling, using summaries whose size is independent of the trip count."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    shiftleft,
    struct,
    weekday,
    xxhash64,
)

from tripweave.functions.dates import epoch_to_date
from tripweave.operators.rows import top_per_key
from tripweave.operators.stations import station_lookup, with_start_station
from tripweave.operators.trips import filter_dated_trips
from tripweave.schemas import (
    STATION_CODE_COL,
    END_CODE_COL,
    ROUTE_KEY,
    START_CODE_COL,
    TRIP_SCHEMA,
)
from tripweave.sources.dataset import read_table, read_tables
from tripweave.sources.tables import write_table
from tripweave.workspace import generate_scratch_path

# 2^14 registers give a standard error of 0.8 percent.
_SKETCH_BITS = 14
# The reciprocal of the maximum relative rank error.
_QUANTILE_ACCURACY = 1_000
_QUANTILES = {"p50_sec": 0.5, "p90_sec": 0.9, "p99_sec": 0.99}


def weekly_route_sketches(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute `n_trips` and a HyperLogLog `sketch` of routes per system and week."""
    rides = with_start_station(
        filter_dated_trips(trips.dropna(subset=list(ROUTE_KEY))), stations, "system_id"
    )
    day = epoch_to_date(col("start_sec"))
    route_id = shiftleft(col(START_CODE_COL).cast("long"), 32).bitwiseXOR(
        col(END_CODE_COL).bitwiseAND(2**32 - 1)
    )
    return rides.groupBy(
        "system_id", date_sub(day, weekday(day)).alias("week_start")
    ).agg(
        count("*").alias("n_trips"),
        hll_sketch_agg(route_id, _SKETCH_BITS).alias("sketch"),
    )


def route_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate distinct routes per system and week, plus a rollup across all weeks with a null `week_start`."""
    grouped = sketches.groupingSets(
        [["system_id", "week_start"], ["system_id"]], "system_id", "week_start"
    )
    return grouped.agg(
        F.sum("n_trips").alias("n_trips"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_routes"),
    )


def duration_quantiles(trips: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 trip duration per start station code and membership status."""
    is_valid = (
        isnotnull(START_CODE_COL)
        & (col("duration_sec") > 0)
        & col("is_member").isin(0, 1)
    )
    quantiles = percentile_approx(
        "duration_sec", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        trips.where(is_valid)
        .groupBy(START_CODE_COL, "is_member")
        .agg(
            count("*").alias("n_trips"),
            *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )


def system_sample(
    trips: DataFrame, stations: DataFrame, size: int = 100, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to `size` trips per system and attach the system's total trip count.

    Selects the trips with the lowest hash of `seed` and `trip_id`, so the sample is deterministic for a given seed.
    """
    # Wrap the join key in a struct to make the join null-safe.
    group_key = struct("system_id").alias("group")
    station_counts = trips.groupBy(col(START_CODE_COL).alias(STATION_CODE_COL)).count()
    systems = station_lookup(stations, "system_id")
    totals = (
        station_counts.join(systems.table, STATION_CODE_COL, "left")
        .groupBy(group_key)
        .agg(F.sum("count").alias("group_trips"))
    )
    sample_hash = xxhash64(lit(seed), "trip_id")
    sampled = top_per_key(
        systems.join(trips, "left", [START_CODE_COL]),
        ["system_id"],
        [sample_hash, "trip_id"],
        size,
    )
    return (
        sampled.select("*", group_key)
        .join(totals, "group")
        .select("trip_id", *TRIP_SCHEMA.names, "system_id", "group_trips")
    )


def approx_distinct_routes(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write a dataset's weekly route sketches to `folder` and estimate distinct routes from them."""
    sketches = weekly_route_sketches(*read_tables(spark, data_dir, "trips", "stations"))
    return route_estimates(
        write_table(sketches, folder or generate_scratch_path(spark, "route-sketches"))
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of trip duration for each start station of a dataset."""
    return duration_quantiles(read_table(spark, data_dir, "trips"))


def sample_trips_per_system(
    spark: SparkSession, data_dir: str, size: int = 100, seed: int = 0
) -> DataFrame:
    """Draw a uniform, reproducible sample of trips from each system in a dataset."""
    return system_sample(*read_tables(spark, data_dir, "trips", "stations"), size, seed)
