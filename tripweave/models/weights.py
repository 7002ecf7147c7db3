"""Save and load the weights of a fitted linear model as a single-row table.

Models are trained with MLlib. Scoring with a column expression built from the weights stays within Spark
codegen, at about half the per-trip cost of the model's `transform`.
"""

from typing import NamedTuple

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

_WEIGHTS_DDL = "intercept double, coefficients array<double>"


class Weights(NamedTuple):
    """The intercept and feature coefficients of a linear model."""

    intercept: float
    coefficients: list[float]


def save_weights(
    spark: SparkSession,
    model: LinearRegressionModel | LogisticRegressionModel,
    folder: str,
) -> None:
    """Write the model's weights to a new folder."""
    intercept = lit(model.intercept)
    coefficients = lit(model.coefficients.toArray())
    df = spark.range(0, 1, numPartitions=1).select(
        intercept.alias("intercept"), coefficients.alias("coefficients")
    )
    df.write.parquet(folder)


def load_weights(spark: SparkSession, folder: str) -> Weights:
    """Load the weights written by `save_weights`."""
    return Weights(*spark.read.schema(_WEIGHTS_DDL).parquet(folder).first())
