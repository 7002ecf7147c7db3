"""Shared trip features and the time-based train/test split."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, log, when

from tripweave.functions.dates import epoch_to_date
from tripweave.operators.lookup import Lookup
from tripweave.operators.stations import with_endpoint_stations
from tripweave.operators.trips import filter_dated_trips
from tripweave.schemas import END_CODE_COL, START_CODE_COL

# Default split date: models train on trips before this day and are evaluated on the rest.
HOLDOUT_START = datetime.date(2024, 11, 4)

# Undocking and docking take about as long as riding this far.
_DISTANCE_OFFSET_M = 250
# Distances above this threshold indicate bad station coordinates rather than a real ride.
_MAX_RIDE_DISTANCE_M = 50_000


def split_train_test(
    trips: DataFrame, first_test_day: datetime.date
) -> tuple[DataFrame, DataFrame]:
    """Add `day` to trips with a valid start date and split them into (train, test) at `first_test_day`."""
    dated_trips = filter_dated_trips(trips).withColumn(
        "day", epoch_to_date(col("start_sec"))
    )
    # Valid dates sort lexicographically, and a string predicate is pushed down to the Parquet scan.
    is_train = col("start_date") < first_test_day.isoformat()
    return dated_trips.where(is_train), dated_trips.where(~is_train)


def encode_rider_type() -> Column:
    """Encode the rider type as 1 for a member, 0 for a casual rider and -1 otherwise."""
    return when(col("is_member").isin(0, 1), col("is_member")).otherwise(-1)


def with_route_features(trips: DataFrame, locations: Lookup) -> DataFrame:
    """Add `is_loop` (round trip) and `log_distance` (null for round trips and unknown distances)."""
    is_round_trip = (col(START_CODE_COL) == col(END_CODE_COL)).eqNullSafe(True)
    distance_m = when(
        ~is_round_trip & (col("distance_m") <= _MAX_RIDE_DISTANCE_M), col("distance_m")
    )
    features = {
        "is_loop": is_round_trip,
        "log_distance": log(distance_m + _DISTANCE_OFFSET_M),
    }
    return (
        with_endpoint_stations(trips, locations)
        .withColumns(features)
        .drop("distance_m")
    )
