"""Forecast daily departures per station."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, explode, lit, when, zeroifnull

from tripweave.functions.dates import is_weekend
from tripweave.models.features import HOLDOUT_START, split_train_test
from tripweave.operators.rows import collect_aggregates
from tripweave.operators.stations import known_codes
from tripweave.schemas import STATION_CODE_COL, START_CODE_COL
from tripweave.sources.dataset import read_tables
from tripweave.workspace import checkpointed

HALF_LIFE_DAYS = 21

# Prior strength, in trips, for smoothing each station's weekend share towards the global share.
_PRIOR_TRIPS = 10
_MIN_SHARE_OF_DAYS = 0.01


def daily_departures(trips: DataFrame) -> DataFrame:
    """Count trips per `station_code` and `day` as `n_trips`. The input must have a `day` column."""
    return trips.groupBy(col(START_CODE_COL).alias(STATION_CODE_COL), "day").agg(
        count("*").alias("n_trips")
    )


def forecast_daily_demand(
    daily_counts: DataFrame,
    first_day: datetime.date,
    days: int = 7,
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Forecast `days` days of departures per station from the output of `daily_departures`.

    The forecast is an exponentially weighted mean of the station's full history, with a half-life of
    `half_life_days`, split between weekdays and weekends. The split is smoothed towards the global one, because
    low-volume stations have too few trips for a reliable estimate.
    """
    weight = F.pow(0.5, datediff(lit(first_day), "day") / half_life_days)

    def build_weighted_sums(
        value: Column, total_alias: str, weekend_alias: str
    ) -> list[Column]:
        terms = {
            total_alias: weight * value,
            weekend_alias: when(is_weekend("day"), weight * value),
        }
        return [zeroifnull(F.sum(term)).alias(alias) for alias, term in terms.items()]

    trip_sums = build_weighted_sums(col("n_trips"), "n_recent", "n_weekend")
    # Days with no trips at any station are treated as missing data and excluded from the means.
    daily_totals = daily_counts.groupBy("day").agg(F.sum("n_trips").alias("n_trips"))
    totals = collect_aggregates(
        daily_totals,
        *trip_sums,
        *build_weighted_sums(lit(1), "open_days", "weekend_days")
    )
    global_weekend_share = totals.n_weekend / (totals.n_recent or 1)
    weekend_share = (col("n_weekend") + _PRIOR_TRIPS * global_weekend_share) / (
        col("n_recent") + _PRIOR_TRIPS
    )

    def compute_daily_mean(share: Column, n_days: float) -> Column:
        """Return mean daily trips for a day type, falling back to the all-days mean if it has too little history."""
        has_enough_history = n_days > _MIN_SHARE_OF_DAYS * totals.open_days
        return (
            col("n_recent") * share / n_days
            if has_enough_history
            else col("n_recent") / (totals.open_days or 1)
        )

    weekend_mean = compute_daily_mean(weekend_share, totals.weekend_days)
    weekday_mean = compute_daily_mean(
        1 - weekend_share, totals.open_days - totals.weekend_days
    )
    forecast = when(is_weekend("forecast_day"), weekend_mean).otherwise(weekday_mean)
    forecast_dates = [
        first_day + datetime.timedelta(days=offset) for offset in range(days)
    ]
    return (
        daily_counts.groupBy(STATION_CODE_COL)
        .agg(*trip_sums)
        .withColumn("forecast_day", explode(lit(forecast_dates)))
        .select(STATION_CODE_COL, "forecast_day", forecast.alias("forecast_trips"))
    )


def forecast_station_demand(
    spark: SparkSession,
    data_dir: str,
    first_test_day: datetime.date = HOLDOUT_START,
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Forecast a week of departures from a dataset's training split, and return it alongside the actual counts."""
    trips, stations = read_tables(spark, data_dir, "trips", "stations")
    training, test = split_train_test(trips, first_test_day)
    history = checkpointed(
        daily_departures(training).join(known_codes(stations), STATION_CODE_COL, "semi")
    )
    actual = daily_departures(test).withColumnRenamed("day", "forecast_day")
    return (
        forecast_daily_demand(history, first_test_day, half_life_days=half_life_days)
        .join(actual, [STATION_CODE_COL, "forecast_day"], "left")
        .select(
            STATION_CODE_COL,
            "forecast_day",
            zeroifnull("n_trips").alias("actual_trips"),
            "forecast_trips",
        )
    )
