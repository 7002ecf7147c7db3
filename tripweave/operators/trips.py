"""Trip filters and aggregations shared by multiple jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull

from tripweave.functions.dates import to_epoch_seconds
from tripweave.operators.rows import with_computed
from tripweave.schemas import END_CODE_COL, START_CODE_COL


def filter_dated_trips(trips: DataFrame) -> DataFrame:
    """Keep trips with a parseable start date, interpreted as UTC and added as epoch seconds in `start_sec`."""
    return with_computed(trips, {"start_sec": to_epoch_seconds("start_date")}).where(
        isnotnull("start_sec")
    )


def filter_timed_rides(trips: DataFrame) -> DataFrame:
    """Keep trips with different start and end station codes and a positive duration."""
    return trips.where(
        (col(START_CODE_COL) != col(END_CODE_COL)) & (col("duration_sec") > 0)
    )


def route_edges(trips: DataFrame) -> DataFrame:
    """Aggregate trips into one edge from `src` to `dst` per route, with the trip count as `weight`."""
    return trips.groupBy(
        col(START_CODE_COL).alias("src"), col(END_CODE_COL).alias("dst")
    ).agg(count("*").alias("weight"))
