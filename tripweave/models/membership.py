"""Predict the probability that a trip was taken by a member."""

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    isnull,
    lit,
    log,
    rint,
    when,
    zeroifnull,
)

from tripweave.functions.dates import (
    to_epoch_seconds,
    epoch_to_date,
    epoch_to_hour,
    is_weekend,
)
from tripweave.models.features import with_route_features
from tripweave.models.weights import load_weights, save_weights
from tripweave.operators.lookup import Lookup
from tripweave.operators.rows import collect_aggregates
from tripweave.operators.stations import station_places
from tripweave.schemas import STATION_CODE_COL, RECORD_ID, START_CODE_COL
from tripweave.sources.dataset import read_tables, trip_topic
from tripweave.sources.tables import write_table
from tripweave.streaming.scoring import ScoringJob
from tripweave.workspace import checkpointed, generate_scratch_path

_FEATURE_COLUMNS = ["station_odds", "hour_of_week", "pace"]
# Pseudo-count for smoothing each station's member rate towards the global rate.
_PRIOR_TRIPS = 20
# One category per weekday hour and per weekend hour, plus one for an unparseable date.
_HOUR_CLASSES = 2 * 24 + 1
# Number of bins on each side of the central pace bin. Each bin is a category, plus one for a missing duration.
_PACE_STEPS = 18
_PACE_CLASSES = 2 * _PACE_STEPS + 2
# Round trips, trips of unknown distance and all other trips each have their own pace categories.
_NUM_RIDE_TYPES = 3


def _quantize(value: Column, steps_per_unit: int, last_step: int) -> Column:
    steps = value * steps_per_unit
    return rint(
        when(steps > last_step, last_step)
        .when(steps < -last_step, -last_step)
        .otherwise(steps)
    )


def _build_odds_lookup(locations: Lookup, station_odds: DataFrame) -> Lookup:
    """Combine station locations and `log_odds` into one lookup to avoid an extra join on trips."""
    return Lookup(
        checkpointed(locations.table.join(station_odds, STATION_CODE_COL, "full")),
        [STATION_CODE_COL],
    )


def _with_features(trips: DataFrame, stations: Lookup) -> DataFrame:
    """Add the model features: quantized `station_odds` and zero-based `hour_of_week` and `pace` categories."""
    # Pace is seconds per metre if the distance is known, otherwise the duration in units of ten minutes.
    log_pace = log("duration_sec") - coalesce("log_distance", log(lit(600)))
    enriched = with_route_features(trips, stations)
    enriched = enriched.withColumns(
        {"second": to_epoch_seconds("start_date"), "log_pace": log_pace}
    )

    hour = epoch_to_hour(col("second")) + 24 * is_weekend(
        epoch_to_date(col("second"))
    ).cast("int")
    ride_type = when(col("is_loop"), 0).when(isnull("log_distance"), 1).otherwise(2)
    pace = coalesce(
        _quantize(col("log_pace"), 6, _PACE_STEPS).cast("int") + _PACE_STEPS,
        lit(_PACE_CLASSES - 1),
    )
    return enriched.withColumns(
        {
            "station_odds": _quantize(zeroifnull("start_log_odds"), 4, last_step=16)
            / 4,
            "hour_of_week": coalesce(hour, lit(_HOUR_CLASSES - 1)),
            "pace": ride_type * _PACE_CLASSES + pace,
        }
    )


def train_membership_model(trips: DataFrame, locations: Lookup, folder: str) -> None:
    """Fit a `MembershipModel` on trips whose `is_member` is 0 or 1, and save it to a new folder.

    Trips are aggregated into counts per feature combination, so the regression iterates over a table of
    bounded size regardless of the amount of history.
    """
    labeled_trips = trips.where(col("is_member").isin(0, 1))
    station_counts = checkpointed(
        labeled_trips.groupBy(START_CODE_COL).agg(
            F.sum("is_member").alias("n_members"), count("*").alias("n_trips")
        )
    )
    n_members, n_trips = collect_aggregates(
        station_counts, zeroifnull(F.sum("n_members")), zeroifnull(F.sum("n_trips"))
    )
    global_rate = (n_members + 1) / (n_trips + 2)
    smoothed_rate = (col("n_members") + _PRIOR_TRIPS * global_rate) / (
        col("n_trips") + _PRIOR_TRIPS
    )
    log_odds = log(
        smoothed_rate / (1 - smoothed_rate) * ((1 - global_rate) / global_rate)
    ).alias("log_odds")
    station_odds = write_table(
        station_counts.select(col(START_CODE_COL).alias(STATION_CODE_COL), log_odds),
        f"{folder}/station_odds",
    )

    feature_counts = (
        _with_features(labeled_trips, _build_odds_lookup(locations, station_odds))
        .groupBy(*_FEATURE_COLUMNS, col("is_member").alias("label"))
        .count()
    )
    # Two synthetic rows supply both labels and the highest category indices, which the training data may lack.
    synthetic_rows = trips.sparkSession.range(2).select(
        lit(0.0),
        lit(_HOUR_CLASSES - 1),
        lit(_NUM_RIDE_TYPES * _PACE_CLASSES - 1),
        "id",
        lit(1),
    )
    stages = [
        OneHotEncoder(
            inputCols=["hour_of_week", "pace"],
            outputCols=["hours", "paces"],
            dropLast=False,
        ),
        VectorAssembler(
            inputCols=["station_odds", "hours", "paces"], outputCol="features"
        ),
        LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-4),
    ]
    pipeline_model = Pipeline(stages=stages).fit(
        checkpointed(feature_counts.union(synthetic_rows).hint("rebalance"))
    )
    save_weights(trips.sparkSession, pipeline_model.stages[-1], f"{folder}/classifier")


class MembershipModel:
    """A saved logistic regression on hour of week, pace and the start station's membership log-odds."""

    score_columns = "is_member int, member_score double"

    def __init__(self, spark: SparkSession, folder: str, locations: Lookup) -> None:
        self._weights = load_weights(spark, f"{folder}/classifier")
        self._stations = _build_odds_lookup(
            locations, spark.read.parquet(f"{folder}/station_odds")
        )

    def score(self, trips: DataFrame) -> DataFrame:
        """Return each record's `is_member` label and `member_score`, the probability predicted without the label."""
        odds_weight, *category_weights = self._weights.coefficients
        category_weights_col = lit(np.array(category_weights))
        log_odds = (
            self._weights.intercept
            + odds_weight * col("station_odds")
            + category_weights_col[col("hour_of_week")]
            + category_weights_col[col("pace") + _HOUR_CLASSES]
        )
        probability = (1 / (1 + exp(-log_odds))).alias("member_score")
        return _with_features(trips, self._stations).select(
            *RECORD_ID, "is_member", probability
        )


def stream_score_membership(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Train and save a membership model on a dataset's historical trips, then score its input topic."""
    trips, stations = read_tables(spark, data_dir, "trips", "stations")
    folder = folder or generate_scratch_path(spark, "membership")
    locations = station_places(stations)
    train_membership_model(trips, locations, f"{folder}/model")
    job = ScoringJob(
        spark, folder, MembershipModel(spark, f"{folder}/model", locations)
    )
    job.drain(trip_topic(data_dir))
    return job.read()
