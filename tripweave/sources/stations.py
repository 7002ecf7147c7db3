"""Station sources: CSV exports, and snapshots that can be replaced while a stream is running."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, from_csv, lit, trim

from tripweave.functions.text import parse_value
from tripweave.operators.rows import with_computed
from tripweave.schemas import STATION_SCHEMA, STATION_ROW_DDL
from tripweave.sources.tables import BatchTable
from tripweave.sources.text_files import get_folder_version, read_lines

_CSV_OPTIONS = {
    "quote": '"',
    "escape": "\\",
    # A backslash escapes only quotes. Lines never contain a line feed, so this effectively disables the option.
    "charToEscapeQuoteEscaping": "\n",
    "maxColumns": "1000000",
}


def parse_station_lines(lines: DataFrame) -> DataFrame:
    """Replace `line_text` with the eight parsed station fields, dropping blank lines.

    A field that is empty, missing or invalid for its numeric type becomes null without affecting the rest
    of the row, so a header line parses to a row with null numeric fields. Extra fields are ignored.
    """
    # Prepend a dummy field so the CSV parser does not strip a byte order mark that is part of the data.
    csv_ddl = ", ".join(f"{name} string" for name in ["padding", *STATION_SCHEMA.names])
    cells = from_csv(concat(lit(","), "line_text"), csv_ddl, _CSV_OPTIONS)
    fields = [
        parse_value(col("_cells")[field.name], field.dataType).alias(field.name)
        for field in STATION_SCHEMA
    ]
    other_cols = [column for column in lines.columns if column != "line_text"]
    return with_computed(
        lines.where(trim("line_text") != ""), {"_cells": cells}
    ).select(*other_cols, *fields)


def read_station_csv(
    spark: SparkSession, folder: str, header: bool = False
) -> DataFrame:
    """Read a folder of station CSV files. `row_id` is a 0-based index ordered by file name and line."""
    lines = read_lines(spark, folder, skip_header=header, skip_blank=True)
    return parse_station_lines(lines.select(col("pos").alias("row_id"), "line_text"))


class StationSource(Protocol):
    """A source of station snapshots that a stream polls before every micro-batch."""

    def current(self) -> DataFrame:
        """Return the current snapshot. The same object is returned until the snapshot is replaced."""


class StaticStationSource:
    """A station source with a fixed snapshot."""

    def __init__(self, stations: DataFrame) -> None:
        self._stations = stations

    def current(self) -> DataFrame:
        return self._stations


class FolderStationSource:
    """A station source that reloads a CSV folder whenever a file in it or in a subfolder changes."""

    def __init__(self, spark: SparkSession, folder: str, header: bool = False) -> None:
        self._spark = spark
        self._folder = folder
        self._header = header
        self._read_at = None
        self._stations = None

    def current(self) -> DataFrame:
        version = get_folder_version(self._spark, self._folder)
        if version != self._read_at:
            self._stations = read_station_csv(self._spark, self._folder, self._header)
            self._read_at = version
        return self._stations


class VersionedStationSource:
    """A station source that serves the latest published snapshot, versioned by a 1-based `list_no`.

    Unlike copying files into a folder, publishing is atomic, so a running stream never sees a
    partial snapshot.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._lists = BatchTable(spark, folder, STATION_ROW_DDL)
        self._read_at = None
        self._stations = None

    def publish(self, stations: DataFrame) -> None:
        """Publish `stations` as the current snapshot."""
        self._lists.append(stations.select("row_id", *STATION_SCHEMA.names))

    def current(self) -> DataFrame:
        snapshots = self._lists.batches()
        if not snapshots:
            raise LookupError(
                f"no station list has been published to {self._lists.path}"
            )
        if snapshots[-1] != self._read_at:
            self._stations = self._lists.read(snapshots[-1:]).withColumn(
                "list_no", lit(snapshots[-1].number)
            )
            self._read_at = snapshots[-1]
        return self._stations
