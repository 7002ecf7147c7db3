"""Predict trip destinations to anticipate dock demand."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    collect_list,
    count,
    desc,
    flatten,
    get,
    lit,
    sort_array,
    struct,
)

from tripweave.models.features import HOLDOUT_START, split_train_test
from tripweave.operators.lookup import Lookup
from tripweave.operators.rows import top_per_key
from tripweave.operators.stations import station_per_code
from tripweave.schemas import STATION_CODE_COL, END_CODE_COL, ROUTE_KEY, START_CODE_COL
from tripweave.sources.dataset import read_tables
from tripweave.workspace import checkpointed, spilled

NUM_PREDICTIONS = 3


def predict_destinations(
    trips: DataFrame, stations: DataFrame, top_k: int = NUM_PREDICTIONS
) -> DataFrame:
    """Return the `top_k` most likely end codes for each known `start_station_code`, as the ranked array `guesses`.

    Destinations are ranked by trip count from that station. If there are too few, fall back to the most frequent
    destinations in the station's system, and then across all systems.
    """
    start_stations = checkpointed(
        station_per_code(stations, "system_id").withColumnRenamed(
            STATION_CODE_COL, START_CODE_COL
        )
    )
    station_lookup = Lookup(start_stations, [START_CODE_COL])
    route_counts = spilled(trips.groupBy(*ROUTE_KEY).agg(count("*").alias("weight")))
    routes = checkpointed(
        station_lookup.join(station_lookup.join(route_counts, "semi", [END_CODE_COL]))
    )
    top_by_station = _top_destinations(routes, START_CODE_COL, top_k, "of_station")
    top_by_system = Lookup(
        checkpointed(_top_destinations(routes, "system_id", top_k, "of_system")),
        ["system_id"],
    )
    arrivals = routes.groupBy(END_CODE_COL).agg(F.sum("weight").alias("weight"))
    top_overall = lit(
        [
            row[END_CODE_COL]
            for row in arrivals.orderBy(desc("weight"), END_CODE_COL).take(top_k)
        ]
    ).cast("array<int>")

    ranked_candidates = array_distinct(
        flatten(array_compact(array("of_station", "of_system", top_overall)))
    )
    return (
        top_by_system.join(start_stations, "left")
        .join(top_by_station, START_CODE_COL, "left")
        .select(START_CODE_COL, F.slice(ranked_candidates, 1, top_k).alias("guesses"))
    )


def _top_destinations(
    routes: DataFrame, key: str, top_k: int, output_col: str
) -> DataFrame:
    """Return an array of the `top_k` end codes for each `key`, in descending order of total weight."""
    weights = routes.groupBy(key, END_CODE_COL).agg(F.sum("weight").alias("weight"))
    ranked = top_per_key(weights, [key], [desc("weight"), END_CODE_COL], top_k)
    return ranked.groupBy(key).agg(
        sort_array(collect_list(struct("rank", END_CODE_COL)))[END_CODE_COL].alias(
            output_col
        )
    )


def predict_destination(
    spark: SparkSession, data_dir: str, first_test_day: datetime.date = HOLDOUT_START
) -> DataFrame:
    """Rank destinations on a dataset's training split, and predict the top three for each trip in its test split."""
    trips, stations = read_tables(spark, data_dir, "trips", "stations")
    training, test = split_train_test(trips, first_test_day)
    model = Lookup(
        checkpointed(predict_destinations(training, stations)), [START_CODE_COL]
    )
    # Every known station has predictions, so a trip between known stations matches on both its start and end codes.
    predictions = model.join_each(
        test.select("trip_id", *ROUTE_KEY),
        {"": [START_CODE_COL], "onward_": [END_CODE_COL]},
    ).dropna()
    return predictions.select(
        "trip_id",
        END_CODE_COL,
        *(get("guesses", i).alias(f"guess_{i + 1}") for i in range(NUM_PREDICTIONS)),
    )
