"""General-purpose DataFrame helpers for selecting and deriving rows."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    isnull,
    least,
    lit,
    raise_error,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import StructType

_COPIES_PER_ROW = 10_000


class ValidationSplit(NamedTuple):
    """The valid and rejected rows from a validation check."""

    kept: DataFrame
    set_aside: DataFrame


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return spark.createDataFrame([], schema).limit(0)


def collect_aggregates(df: DataFrame, *aggregates: Column) -> Row:
    """Compute aggregates over the whole DataFrame and collect the single result row."""
    return df.agg(*aggregates).collect()[0]


def distinct_values(df: DataFrame, column: Column | str) -> list:
    """Collect the sorted, distinct non-null values of a low-cardinality column, such as the days in a batch."""
    return sorted(value for (value,) in df.select(column).dropna().distinct().collect())


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(operator.or_, conditions, lit(False))


def any_null(columns: Sequence[str]) -> Column:
    """Return a condition that is true if any of the columns is null."""
    return any_of(map(isnull, columns))


def other_columns(df: DataFrame, schema: StructType) -> list[str]:
    """Return the columns of `df` that are not in `schema`."""
    return [column for column in df.columns if column not in schema.names]


def drop_helper_columns(df: DataFrame) -> DataFrame:
    """Drop the temporary columns added by operators, whose names begin with an underscore."""
    return df.drop(*(column for column in df.columns if column.startswith("_")))


def with_computed(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    After `withColumns`, predicate pushdown inlines an expression into every later filter that references it.
    Spark does not push those filters through a generator, so the columns are emitted by a single-row generator.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(values)))


def assert_rows(df: DataFrame, condition: Column, message: Column) -> DataFrame:
    """Fail the job on a row where `condition` is false or null. Uses a filter so the check is never pruned."""
    return df.where(when(condition, True).otherwise(raise_error(message)))


def replicate_rows(df: DataFrame, count: Column) -> DataFrame:
    """Repeat each row `count` times, splitting large counts into chunks that are expanded in parallel."""
    remaining = sequence(count, lit(1), lit(-_COPIES_PER_ROW))
    chunks = df.where(count > 0).withColumn("_remaining", explode(remaining))
    # Set the partition count explicitly, because AQE sees only the small size of the chunks before the explode.
    repartitioned = chunks.repartition(
        df.sparkSession.sparkContext.defaultParallelism, *chunks.columns
    )
    copies = sequence(lit(1), least("_remaining", lit(_COPIES_PER_ROW)))
    return repartitioned.withColumn("_copy", explode(copies)).select(*df.columns)


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first `limit` rows per key, numbered from 1 in `rank_col`.

    Spark applies the limit in every input partition before the shuffle, so hot keys do not cause skew. This
    applies to limits up to `spark.sql.optimizer.windowGroupLimitThreshold`, 1,000 by default.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the first row according to `order_by`."""
    return top_per_key(df, keys, order_by, 1, "_rank").drop("_rank")
