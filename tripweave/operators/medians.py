"""Exact medians computed without collecting the rows of a group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count


def lower_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return `n_rows` and the lower `median` (the value at rank ceil(n / 2)) of a non-null column per key.

    Rows are pre-aggregated into a histogram, so the cost per key depends on its number of distinct values.
    For durations in whole seconds, that stays in the thousands regardless of the number of trips.
    """
    histogram = df.groupBy(*keys, value_col).agg(count("*").alias("_count"))
    window = Window.partitionBy(*keys).orderBy(value_col)
    total = F.sum("_count").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    running_count = F.sum("_count").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    is_median = (2 * running_count >= total) & (
        2 * (running_count - col("_count")) < total
    )
    flagged = histogram.withColumns({"n_rows": total, "_holds_middle": is_median})
    return flagged.where("_holds_middle").select(
        *keys, "n_rows", col(value_col).alias("median")
    )
