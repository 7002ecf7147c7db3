"""Sinks for the joined trip-station rows of an enrichment stream."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession

from tripweave.avro_schemas import AvroSchema
from tripweave.operators.conform import conform_by_name, conform_by_position
from tripweave.operators.formats import AvroFrame, PlainLine, RecordFormat
from tripweave.operators.rows import ValidationSplit, other_columns
from tripweave.schemas import ENRICHED_SCHEMA
from tripweave.sources.tables import BatchTable
from tripweave.sources.topics import Topic, build_headers


class Sink(ABC):
    """A sink that validates joined rows with `admit`, then writes the valid ones with `write`."""

    def prepare_stations(self, stations: DataFrame) -> DataFrame:
        """Add any columns that can be precomputed once per station list instead of once per trip."""
        return stations

    def admit(self, joined_df: DataFrame) -> ValidationSplit:
        """Split the joined rows into valid and rejected rows."""
        return ValidationSplit(joined_df, joined_df.limit(0))

    def as_written(self, valid_df: DataFrame, *columns: str) -> DataFrame:
        """Return the valid rows in the sink's output format, with `columns` prepended."""
        return valid_df.select(*columns, *ENRICHED_SCHEMA.names)

    @abstractmethod
    def write(self, valid_df: DataFrame, label: str) -> None:
        """Append the valid rows of the micro-batch `label`."""

    def withdraw(self, spark: SparkSession, label: str) -> bool:
        """Roll back any output written under `label`. Return False if the sink does not support rollback."""
        return False


class _TopicSink(Sink):
    def __init__(
        self,
        topic: Topic,
        value_format: RecordFormat,
        headers: dict[str, Column] | None,
    ) -> None:
        self._topic = topic
        self._format = value_format
        self._headers = [build_headers(headers).alias("headers")] if headers else []

    def prepare_stations(self, stations: DataFrame) -> DataFrame:
        return self._format.prewrite(stations)

    def as_written(self, valid_df: DataFrame, *columns: str) -> DataFrame:
        return self._format.write(valid_df, "msg_value").select(
            *columns, "msg_value", *self._headers
        )

    def write(self, valid_df: DataFrame, label: str) -> None:
        self._topic.append(self.as_written(valid_df), label)

    def withdraw(self, spark: SparkSession, label: str) -> bool:
        return self._topic.withdraw(spark, label)


class CsvSink(_TopicSink):
    """Writes unkeyed CSV messages. If `schema` is given, only rows that conform to it by position are written."""

    def __init__(
        self,
        topic: Topic,
        schema: AvroSchema | None = None,
        headers: dict[str, Column] | None = None,
    ) -> None:
        super().__init__(topic, PlainLine(), headers)
        self._schema = schema

    def admit(self, joined_df: DataFrame) -> ValidationSplit:
        if self._schema is None:
            return super().admit(joined_df)
        passthrough_columns = other_columns(joined_df, ENRICHED_SCHEMA)
        columns = [*passthrough_columns, *ENRICHED_SCHEMA.names]
        valid_df, rejected_df = conform_by_position(
            joined_df.select(*columns), self._schema, passthrough_columns
        )
        # CSV lines have no field names, so the schema's names can be replaced with the original ones.
        return ValidationSplit(valid_df.toDF(*columns), rejected_df)


class AvroSink(_TopicSink):
    """Writes unkeyed, framed Avro messages, matching columns to the fields of `schema` by name."""

    def __init__(
        self, topic: Topic, schema: AvroSchema, headers: dict[str, Column] | None = None
    ) -> None:
        super().__init__(topic, AvroFrame(schema), headers)
        self._schema = schema

    def admit(self, joined_df: DataFrame) -> ValidationSplit:
        return conform_by_name(
            joined_df, self._schema, other_columns(joined_df, ENRICHED_SCHEMA)
        )


class TableSink(Sink):
    """Writes typed rows to a table, including the record ID, station row ID and any `extra_columns`."""

    def __init__(
        self, table: BatchTable, extra_columns: dict[str, Column] | None = None
    ) -> None:
        self._table = table
        self._extra = extra_columns or {}

    def write(self, valid_df: DataFrame, label: str) -> None:
        self._table.append(valid_df.withColumns(self._extra), label)

    def withdraw(self, spark: SparkSession, label: str) -> bool:
        self._table.withdraw(label)
        return True
