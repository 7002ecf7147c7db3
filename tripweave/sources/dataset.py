"""Dataset readers. A dataset is a folder that stores each table and topic as a `<name>.parquet` file or folder."""

from pyspark.sql import DataFrame, SparkSession

from tripweave.schemas import (
    FILE_LINE_DDL,
    STATION_ROW_DDL,
    STATION_UPDATE_DDL,
    TRIP_ROW_DDL,
)
from tripweave.sources.registry import SchemaRegistry
from tripweave.sources.topics import ENRICHED_TOPIC, TRIP_TOPIC, FolderTopic

TABLES = {
    "trips": TRIP_ROW_DDL,
    "trip_lines": FILE_LINE_DDL,
    "stations": STATION_ROW_DDL,
    "station_lines": FILE_LINE_DDL,
    "station_updates": STATION_UPDATE_DDL,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a dataset."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a dataset using its schema in `TABLES`."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from a dataset."""
    return [read_table(spark, data_dir, name) for name in names]


def read_registry(spark: SparkSession, data_dir: str) -> SchemaRegistry:
    """Load a dataset's schema registry."""
    return SchemaRegistry.read(spark, table_path(data_dir, "schema_versions"))


def trip_topic(data_dir: str) -> FolderTopic:
    """Return a dataset's input topic."""
    return FolderTopic(table_path(data_dir, "trip_topic"), TRIP_TOPIC)


def enriched_topic(data_dir: str) -> FolderTopic:
    """Return a dataset's output topic."""
    return FolderTopic(table_path(data_dir, "enriched_topic"), ENRICHED_TOPIC)
