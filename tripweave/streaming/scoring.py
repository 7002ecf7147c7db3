"""Scoring the trip stream with a saved model."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tripweave.operators.lines import parse_valid_trips
from tripweave.schemas import RECORD_ID_DDL
from tripweave.sources.tables import BatchTable
from tripweave.streaming.jobs import MicroBatchJob


class Scorer(Protocol):
    """A model that scores each trip, returning its record ID and the columns declared in `score_columns`."""

    score_columns: str

    def score(self, trips: DataFrame) -> DataFrame: ...


class ScoringJob(MicroBatchJob):
    """Appends one row to `scores` for each well-formed trip in a topic."""

    def __init__(self, spark: SparkSession, folder: str, model: Scorer) -> None:
        super().__init__(spark, folder)
        self.scores = BatchTable(
            spark, f"{folder}/scores", f"{RECORD_ID_DDL}, {model.score_columns}"
        )
        self._model = model

    def read(self) -> DataFrame:
        """Return the scores written so far."""
        return self.scores.read()

    def transform(self, records: DataFrame) -> DataFrame:
        return parse_valid_trips(records)

    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        self.scores.append(self._model.score(batch_df), label)
