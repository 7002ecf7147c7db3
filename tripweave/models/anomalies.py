"""Detect anomalous trips that suggest a stolen bike, a faulty dock or a clock error."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    log,
    log2,
    percentile_approx,
    unix_seconds,
    when,
)

from tripweave.functions.dates import to_local_seconds, to_epoch_seconds
from tripweave.models.duration import DurationModel, train_duration_model
from tripweave.models.features import encode_rider_type
from tripweave.operators.lookup import Lookup
from tripweave.operators.stations import station_places, station_timezones
from tripweave.plans.trip_quality import CLOCK_TOLERANCE_SEC
from tripweave.schemas import RECORD_ID, START_CODE_COL
from tripweave.sources.dataset import read_tables, trip_topic
from tripweave.streaming.scoring import ScoringJob
from tripweave.workspace import generate_scratch_path

ALERT_SCORE = 4.0

# 90% of a normal distribution lies within this many standard deviations of the mean.
_NORMAL_90 = 1.645
_MIN_STDDEV = 0.05


def _log_ratio() -> Column:
    return log(greatest("duration_sec", lit(1)) / col("predicted_sec"))


def train_anomaly_model(
    trips: DataFrame, station_locations: Lookup, folder: str
) -> None:
    """Train a duration model, estimate its residual standard deviation per rider type, and save both."""
    train_duration_model(trips, station_locations, f"{folder}/duration")
    duration_model = DurationModel(
        trips.sparkSession, f"{folder}/duration", station_locations
    )
    stddev = percentile_approx(F.abs(_log_ratio()), 0.9, 1000) / _NORMAL_90
    predictions = duration_model.with_prediction(trips.where(col("duration_sec") > 0))
    predictions.groupBy(encode_rider_type().alias("rider")).agg(
        stddev.alias("spread")
    ).write.parquet(f"{folder}/spreads")


class AnomalyModel:
    """Scores trips against a saved baseline of normal trips.

    `duration_score` is the log-scale z-score of the duration relative to `expected_sec`, negative for shorter trips.
    `clock_score` grows by about 1 each time the timestamp error doubles. That error is the larger of the mismatch
    between the timestamps and the duration, and how long after the message time the trip ended. Once either score
    reaches `ALERT_SCORE` in magnitude, `suspicion` gives the likely cause.
    """

    score_columns = "expected_sec double, duration_score double, clock_score double, anomaly_score double, suspicion string"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        station_locations: Lookup,
        timezones: Lookup,
    ) -> None:
        self._expected = DurationModel(spark, f"{folder}/duration", station_locations)
        self._spreads = Lookup(spark.read.parquet(f"{folder}/spreads"), ["rider"])
        self._zones = timezones

    def score(self, trips: DataFrame) -> DataFrame:
        """Compute the anomaly scores for each trip record."""
        enriched = self._zones.join(
            self._expected.with_prediction(trips), "left", [START_CODE_COL]
        )
        enriched = self._spreads.join(
            enriched.withColumn("rider", encode_rider_type()), "left"
        )
        timezone = col("usable_zone")
        local_times = {
            endpoint: to_epoch_seconds(f"{endpoint}_date")
            for endpoint in ("start", "end")
        }
        enriched = enriched.withColumns(
            {
                **local_times,
                "ended_at": to_epoch_seconds("start_date", timezone)
                + col("duration_sec"),
            }
        )

        # Trips that span a DST transition match the timezone-aware end time; all others match the naive one.
        naive_end = col("start") + col("duration_sec")
        tz_aware_end = to_local_seconds(col("ended_at"), timezone)
        mismatch = least(
            F.abs(col("end") - naive_end), F.abs(col("end") - tz_aware_end)
        )
        seconds_after_message = col("ended_at") - unix_seconds("msg_time")
        clock_score = log2(
            1 + greatest(mismatch, seconds_after_message) / CLOCK_TOLERANCE_SEC
        )
        stddev = greatest(coalesce("spread", lit(1.0)), lit(_MIN_STDDEV))
        scores = enriched.select(
            *RECORD_ID,
            col("predicted_sec").alias("expected_sec"),
            (_log_ratio() / stddev).alias("duration_score"),
            when(mismatch.isNull(), ALERT_SCORE)
            .otherwise(clock_score)
            .alias("clock_score"),
        )
        anomaly_score = greatest(F.abs("duration_score"), "clock_score")
        likely_cause = (
            when(anomaly_score < ALERT_SCORE, None)
            .when(anomaly_score == col("clock_score"), "wrong_clock")
            .when(col("duration_score") > 0, "theft")
            .otherwise("faulty_dock")
        )
        return scores.withColumns(
            {"anomaly_score": anomaly_score, "suspicion": likely_cause}
        )


def score_trip_anomalies(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Train an anomaly model on a dataset's historical trips, save it, and score the dataset's input topic."""
    trips, stations = read_tables(spark, data_dir, "trips", "stations")
    folder = folder or generate_scratch_path(spark, "anomalies")
    station_locations = station_places(stations)
    train_anomaly_model(trips, station_locations, f"{folder}/model")
    job = ScoringJob(
        spark,
        folder,
        AnomalyModel(
            spark, f"{folder}/model", station_locations, station_timezones(stations)
        ),
    )
    job.drain(trip_topic(data_dir))
    return job.read()
