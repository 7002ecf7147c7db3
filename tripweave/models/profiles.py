"""Cluster stations by their hourly departure profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, expr, lit

from tripweave.functions.dates import epoch_to_hour
from tripweave.operators.stations import known_codes
from tripweave.operators.trips import filter_dated_trips
from tripweave.schemas import STATION_CODE_COL, START_CODE_COL
from tripweave.sources.dataset import read_tables
from tripweave.workspace import checkpointed

_ATTEMPTS = 10
# Spark requires an iteration limit. k-means always converges, so this one is never reached.
_UNLIMITED = 2**31 - 1


def hourly_profiles(trips: DataFrame, stations: DataFrame, min_trips: int) -> DataFrame:
    """Return `n_trips` and `profile` (24 hourly shares) for each station with at least `min_trips` departures."""
    hourly_shares = (expr(f"count_if(hour = {hour}) / count(*)") for hour in range(24))
    return (
        filter_dated_trips(trips)
        .withColumn("hour", epoch_to_hour(col("start_sec")))
        .groupBy(col(START_CODE_COL).alias(STATION_CODE_COL))
        .agg(
            count("*").alias("n_trips"),
            array_to_vector(array(*hourly_shares)).alias("profile"),
        )
        .where(col("n_trips") >= min_trips)
        .join(known_codes(stations), STATION_CODE_COL, "semi")
    )


def cluster_stations(
    trips: DataFrame, stations: DataFrame, num_clusters: int = 4, min_trips: int = 50
) -> DataFrame:
    """Run k-means to convergence on the `hourly_profiles` and assign a zero-based `cluster_no`."""
    profiles = checkpointed(hourly_profiles(trips, stations, min_trips))
    effective_k = profiles.select("profile").distinct().limit(num_clusters).count()
    if effective_k < 2:
        return profiles.select(STATION_CODE_COL, "n_trips", lit(0).alias("cluster_no"))
    k_means = KMeans(
        k=effective_k,
        maxIter=_UNLIMITED,
        tol=1e-5,
        featuresCol="profile",
        predictionCol="cluster_no",
    )
    # A poor initialization can leave a cluster empty, so retry with a different seed.
    for seed in range(_ATTEMPTS):
        model = k_means.setSeed(seed).fit(profiles)
        if all(model.summary.clusterSizes):
            return model.transform(profiles).drop("profile")
    raise RuntimeError(
        f"k-means left one of {effective_k} clusters empty from each of {_ATTEMPTS} starts"
    )


def cluster_station_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group a dataset's stations into up to four clusters by hourly departure profile."""
    return cluster_stations(*read_tables(spark, data_dir, "trips", "stations"))
