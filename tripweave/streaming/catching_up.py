"""Backfill a deduplicated table of enriched trips from files, then update it incrementally from the topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.streaming import StreamingQuery

from tripweave.functions.dates import parse_timestamp_ntz
from tripweave.operators.lines import (
    DEAD_LETTER_DDL,
    select_dead_letters,
    is_well_formed,
    parse_lines,
    parse_trip_records,
    rejection_reason,
    filter_well_formed,
)
from tripweave.operators.rows import distinct_values
from tripweave.operators.stations import station_lookup
from tripweave.schemas import (
    ENRICHED_SCHEMA,
    FILE_LINE_DDL,
    START_CODE_COL,
    STATION_SCHEMA,
    TRIP_SCHEMA,
    ddl,
)
from tripweave.sources.tables import BatchTable, PartitionedTable
from tripweave.sources.text_files import read_lines
from tripweave.sources.topics import Topic
from tripweave.streaming.jobs import MicroBatchJob
from tripweave.workspace import cached

_FILES, _TOPIC = "files", "topic"
# Sentinel partition for trips with an unparseable start date.
_UNKNOWN_DATE = "9999-12-31"


class IncrementalTripLoader(MicroBatchJob):
    """Backfills trips from a directory of files once, then appends new trips from the topic.

    The files and the topic overlap by weeks, so trips are deduplicated on all six fields. The table is partitioned
    by start day, and each micro-batch checks for duplicates only in the partitions it affects.
    """

    def __init__(
        self, spark: SparkSession, folder: str, trip_folder: str, stations: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self.malformed_lines = BatchTable(
            spark, f"{folder}/malformed_lines", f"{FILE_LINE_DDL}, reason string"
        )
        self.malformed_records = BatchTable(
            spark, f"{folder}/malformed_records", DEAD_LETTER_DDL
        )
        self._trips = PartitionedTable(
            spark,
            f"{folder}/trips",
            f"day date, {ddl(ENRICHED_SCHEMA)}, origin string",
            "day",
        )
        self._trip_folder = trip_folder
        self._stations = station_lookup(stations, *STATION_SCHEMA.names)

    def read(self) -> DataFrame:
        """Return one row per distinct trip, with its station and the `origin` it was first loaded from."""
        return self._trips.read().drop("day")

    def start(self, source: Topic, every_sec: float | None = None) -> StreamingQuery:
        if not self._trips.has(_FILES):
            self._load_files()
        return super().start(source, every_sec)

    def transform(self, records: DataFrame) -> DataFrame:
        return parse_trip_records(records)

    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        with cached(batch_df):
            self.malformed_records.append_any(select_dead_letters(batch_df), label)
            trips = _deduplicate_trips(batch_df)
            existing_df = self._trips.read(distinct_values(trips, "day"))
            self._store(
                trips.join(existing_df, TRIP_SCHEMA.names, "anti"), _TOPIC, label
            )

    def _load_files(self) -> None:
        parsed_df = parse_lines(
            read_lines(self.spark, self._trip_folder, skip_header=True), "line_text"
        )
        rejected_df = parsed_df.where(~is_well_formed()).withColumn(
            "reason", rejection_reason("line_text")
        )
        self.malformed_lines.append(
            rejected_df.select("file_name", "line_no", "line_text", "reason"), _FILES
        )
        self._store(_deduplicate_trips(parsed_df), _FILES, label=_FILES)

    def _store(self, trips: DataFrame, origin: str, label: str) -> None:
        enriched_df = self._stations.join(trips, "left", [START_CODE_COL])
        self._trips.append(
            enriched_df.select(
                "day", *ENRICHED_SCHEMA.names, lit(origin).alias("origin")
            ),
            label,
        )


def _deduplicate_trips(parsed_df: DataFrame) -> DataFrame:
    day = coalesce(
        parse_timestamp_ntz("start_date").cast("date"), lit(_UNKNOWN_DATE).cast("date")
    )
    return (
        filter_well_formed(parsed_df)
        .select(day.alias("day"), *TRIP_SCHEMA.names)
        .distinct()
    )
