"""Predict trip duration between two stations."""

import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    when,
    zeroifnull,
)

from tripweave.models.features import (
    HOLDOUT_START,
    encode_rider_type,
    split_train_test,
    with_route_features,
)
from tripweave.models.weights import Weights, load_weights, save_weights
from tripweave.operators.lookup import Lookup
from tripweave.operators.stations import station_places
from tripweave.schemas import END_CODE_COL, ROUTE_KEY, START_CODE_COL
from tripweave.sources.dataset import read_tables
from tripweave.workspace import checkpointed, generate_scratch_path

_STATION_PAIR_KEY = ("low_code", "high_code")
# Training durations are clipped to this range so that outliers, such as a bike kept for weeks, do not skew a route.
_SHORTEST_SEC, _LONGEST_SEC = 30, 3 * 3600
_TYPICAL_SEC = 600
# Prior strength: the trip count at which a station pair's history has the same weight as the regression.
# The regression is accurate when the distance is known and weak when it is missing.
_PRIOR_WITH_DISTANCE = 10.0
_PRIOR_WITHOUT_DISTANCE = 0.5


def _with_route(trips: DataFrame, station_locations: Lookup) -> DataFrame:
    """Add route features and a direction-independent station pair key."""
    has_both_codes = isnotnull(START_CODE_COL) & isnotnull(END_CODE_COL)
    pair_columns = {
        "low_code": when(has_both_codes, least(*ROUTE_KEY)),
        "high_code": greatest(*ROUTE_KEY),
    }
    return with_route_features(trips, station_locations).withColumns(pair_columns)


def _feature_columns() -> list[Column]:
    features = [
        isnotnull("log_distance"),
        zeroifnull("log_distance"),
        col("is_loop"),
        col("rider") == 1,
        col("rider") == 0,
    ]
    return [feature.cast("double") for feature in features]


def _predict_log_duration(weights: Weights) -> Column:
    terms = (
        feature * weight
        for feature, weight in zip(
            _feature_columns(), weights.coefficients, strict=True
        )
    )
    return sum(terms, lit(weights.intercept))


def train_duration_model(
    trips: DataFrame, station_locations: Lookup, folder: str
) -> None:
    """Fit a `DurationModel` on trips with a positive duration, and save it to a new directory.

    The trips are scanned once to compute averages per route and rider type. Regressing on those averages,
    weighted by trip count, is equivalent to regressing on the individual trips.
    """
    clipped = least(greatest("duration_sec", lit(_SHORTEST_SEC)), lit(_LONGEST_SEC))
    averages = (
        trips.where(col("duration_sec") > 0)
        .groupBy(*ROUTE_KEY, encode_rider_type().alias("rider"))
        .agg(count("*").alias("weight"), avg(log(clipped)).alias("label"))
    )
    # Add one synthetic trip of typical duration so that the model can be fitted even with no history.
    synthetic_trip = trips.sparkSession.range(1).selectExpr(
        "-1 AS rider", "1 AS weight", f"ln({_TYPICAL_SEC}) AS label"
    )
    examples = checkpointed(
        _with_route(
            averages.unionByName(synthetic_trip, allowMissingColumns=True),
            station_locations,
        )
    )
    features = examples.withColumn(
        "features", array_to_vector(array(*_feature_columns()))
    )
    regression = LinearRegression(
        weightCol="weight", solver="normal", regParam=1e-4
    ).fit(features)
    save_weights(trips.sparkSession, regression, f"{folder}/regression")

    residual = col("label") - _predict_log_duration(
        Weights(regression.intercept, regression.coefficients.toArray().tolist())
    )
    prior = when(count("log_distance") > 0, _PRIOR_WITH_DISTANCE).otherwise(
        _PRIOR_WITHOUT_DISTANCE
    )
    offset = F.sum(col("weight") * residual) / (F.sum("weight") + prior)
    offsets = (
        examples.where(isnotnull("low_code"))
        .groupBy(*_STATION_PAIR_KEY)
        .agg(offset.alias("offset"))
    )
    offsets.write.parquet(f"{folder}/pair_offsets")


class DurationModel:
    """A saved regression of log duration on distance and rider type, with an offset per station pair."""

    def __init__(
        self, spark: SparkSession, folder: str, station_locations: Lookup
    ) -> None:
        self._places = station_locations
        self._weights = load_weights(spark, f"{folder}/regression")
        self._offsets = Lookup(
            spark.read.parquet(f"{folder}/pair_offsets"), _STATION_PAIR_KEY
        )

    def with_prediction(self, trips: DataFrame) -> DataFrame:
        """Add `predicted_sec`, using only the start and end station codes and `is_member`."""
        enriched = self._offsets.join(
            _with_route(trips.withColumn("rider", encode_rider_type()), self._places),
            "left",
        )
        predicted = exp(_predict_log_duration(self._weights) + zeroifnull("offset"))
        return enriched.select(*trips.columns, predicted.alias("predicted_sec"))


def predict_trip_duration(
    spark: SparkSession,
    data_dir: str,
    first_test_day: datetime.date = HOLDOUT_START,
    folder: str | None = None,
) -> DataFrame:
    """Fit a duration model on a dataset's training split, save it, and predict durations for the test split."""
    trips, stations = read_tables(spark, data_dir, "trips", "stations")
    training, test = split_train_test(
        trips.where(col("duration_sec") > 0), first_test_day
    )
    folder = folder or generate_scratch_path(spark, "duration-model")
    station_locations = station_places(stations)
    train_duration_model(training, station_locations, folder)
    return (
        DurationModel(spark, folder, station_locations)
        .with_prediction(test)
        .select("trip_id", "duration_sec", "predicted_sec")
    )
