"""Backfills, incremental loads and refreshes of persisted trip tables."""

import datetime
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnull,
    least,
    lit,
    struct,
    substring,
    when,
    zeroifnull,
)

from tripweave.functions.dates import parse_timestamp_ntz
from tripweave.operators.joins import KeyJoin
from tripweave.operators.lines import (
    is_well_formed,
    parse_lines,
    rejection_reason,
    filter_well_formed,
)
from tripweave.operators.lookup import Lookup
from tripweave.operators.stations import station_per_code, with_start_station
from tripweave.schemas import (
    STATION_CODE_COL,
    ENRICHED_SCHEMA,
    FILE_LINE_DDL,
    START_CODE_COL,
    STATION_SCHEMA,
    TRIP_SCHEMA,
    ddl,
)
from tripweave.sources.tables import (
    BatchTable,
    KeyedTable,
    PartitionedTable,
    generate_batch_label,
)
from tripweave.sources.text_files import get_file_versions, list_files, read_lines
from tripweave.workspace import checkpointed, spilled

_REJECTED_LINE_DDL = f"{FILE_LINE_DDL}, reason string"
_FILE_DAY_DDL = "file_name string, version bigint, trip_day date"
# Maximum number of file names passed to a single scan.
_NAMES_PER_SCAN = 10_000


class Backfill:
    """Enriched trips loaded from trip files, partitioned by start day. Unparseable dates get a null `trip_day`.

    Rejected lines are stored in a subpartition of each day, so one pass and one commit write both outputs.
    An index tracks which days each file contains, so a partial backfill reads only the relevant files.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        schema = f"trip_day date, outcome string, {ddl(ENRICHED_SCHEMA)}, file_name string, line struct<{_REJECTED_LINE_DDL}>"
        self._table = PartitionedTable(
            spark, folder, schema, "trip_day", also_by=["outcome"]
        )
        self._file_days = BatchTable(spark, f"{folder}/_files", _FILE_DAY_DDL)

    def read(self) -> DataFrame:
        """Return one row per trip and matching station row."""
        return (
            self._table.read()
            .where(col("outcome") == "enriched")
            .select("trip_day", *ENRICHED_SCHEMA.names)
        )

    def set_aside(self) -> DataFrame:
        """The malformed lines and the trips without a station, with a reason."""
        return (
            self._table.read()
            .where(col("outcome") == "set_aside")
            .select("trip_day", "line.*")
        )

    def run(
        self,
        folder: str,
        stations: DataFrame,
        days: Collection[datetime.date] | None = None,
    ) -> None:
        """Enrich the trip files in `folder` by station code and overwrite the table, or only `days` if given."""
        versions = spilled(get_file_versions(self._spark, folder))
        names = None if days is None else self._files_holding(days, folder, versions)
        lines = read_lines(self._spark, folder, skip_header=True, names=names)
        if days is not None:
            lines = lines.where(
                substring("line_text", 1, 10).isin([day.isoformat() for day in days])
            )
        join_key = when(is_well_formed(), col(START_CODE_COL))
        parsed = parse_lines(lines, "line_text").withColumn("code", join_key)
        joined = KeyJoin(stations, "left", trip_key="code").pair(parsed)

        reason = coalesce(
            rejection_reason("line_text"), lit("no station has the start code")
        )
        rejected = struct("file_name", "line_no", "line_text", reason.alias("reason"))
        day = parse_timestamp_ntz("start_date").cast("date").alias("trip_day")
        outcome = (
            when(isnull("row_id"), "set_aside").otherwise("enriched").alias("outcome")
        )
        line = when(isnull("row_id"), rejected).alias("line")
        self._table.replace(
            joined.select(day, outcome, *ENRICHED_SCHEMA.names, "file_name", line), days
        )
        if days is None:
            self._file_days.append(_with_days(versions, self._table.read()))

    def _files_holding(
        self, days: Collection[datetime.date], folder: str, versions: DataFrame
    ) -> list[str] | None:
        """Index new or modified files, then return the names of files containing `days`, or None if too many."""
        version_key = ["file_name", "version"]
        indexed = self._file_days.read(self._file_days.batches()[-1:]).join(
            versions, version_key, "semi"
        )
        unindexed = versions.join(indexed, version_key, "anti")
        if (names := _collect_file_names_within_limit(unindexed)) != []:
            lines = parse_lines(
                read_lines(self._spark, folder, skip_header=True, names=names),
                "line_text",
            )
            dated = lines.withColumn(
                "trip_day", parse_timestamp_ntz("start_date").cast("date")
            )
            self._file_days.append(indexed.unionByName(_with_days(unindexed, dated)))
            indexed = self._file_days.read(self._file_days.batches()[-1:])
        return _collect_file_names_within_limit(
            indexed.where(col("trip_day").isin(list(days)))
        )


def _with_days(versions: DataFrame, lines: DataFrame) -> DataFrame:
    return versions.join(
        lines.select("file_name", "trip_day").distinct(), "file_name", "left"
    )


def _collect_file_names_within_limit(files: DataFrame) -> list[str] | None:
    """Collect distinct file names, or return None to request a full scan if there are more than `_NAMES_PER_SCAN`."""
    names = [
        name
        for (name,) in files.select("file_name").distinct().take(_NAMES_PER_SCAN + 1)
    ]
    return names if len(names) <= _NAMES_PER_SCAN else None


class DistinctTrips:
    """Deduplicated trips from all loaded files, with `first_file`, `n_files` and `n_lines`.

    Each file name is loaded only once. A load is committed when its trips are written, so a load that
    fails before then has no visible effect and is safe to retry.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        schema = (
            f"{ddl(TRIP_SCHEMA)}, first_file string, n_files bigint, n_lines bigint"
        )
        self._trips = KeyedTable(spark, f"{folder}/trips", schema, TRIP_SCHEMA.names)
        self._files = BatchTable(
            spark, f"{folder}/files", "file_name string, header_line bigint"
        )
        self._malformed = BatchTable(spark, f"{folder}/malformed", _REJECTED_LINE_DDL)

    def read(self) -> DataFrame:
        """Return one row per distinct trip."""
        return self._trips.read()

    def loaded_files(self) -> DataFrame:
        """Return the `file_name` of each loaded file."""
        return self._of_finished_loads(self._files).select("file_name")

    def malformed_lines(self) -> DataFrame:
        """Return the malformed lines, each with its rejection reason."""
        return self._of_finished_loads(self._malformed)

    def merge_folder(self, folder: str) -> None:
        """Load the new text files in `folder` in separately committed batches. Other files are not opened."""
        new_files = spilled(
            list_files(self._spark, folder).join(
                self.loaded_files(), "file_name", "anti"
            )
        )
        remaining = new_files
        while names := [
            name for (name,) in remaining.orderBy("file_name").take(_NAMES_PER_SCAN)
        ]:
            self.merge(read_lines(self._spark, folder, names=names))
            remaining = new_files.where(col("file_name") > names[-1])

    def merge(self, lines: DataFrame) -> None:
        """Upsert trips from the files in `lines` that are not yet loaded, skipping each file's first line."""
        label = generate_batch_label()
        files = lines.groupBy("file_name").agg(F.min("line_no").alias("header_line"))
        self._files.append(files.join(self.loaded_files(), "file_name", "anti"), label)
        new_lines = Lookup(self._files.read_batch(label), ["file_name"]).join(lines)
        parsed = parse_lines(
            new_lines.where(col("line_no") > col("header_line")), "line_text"
        )

        rejected = parsed.where(~is_well_formed()).withColumn(
            "reason", rejection_reason("line_text")
        )
        self._malformed.append(
            rejected.select("file_name", "line_no", "line_text", "reason"), label
        )

        incoming = (
            filter_well_formed(parsed)
            .groupBy(*TRIP_SCHEMA.names)
            .agg(
                F.min("file_name").alias("new_first"),
                count_distinct("file_name").alias("new_files"),
                count("*").alias("new_lines"),
            )
        )
        merged = incoming.join(self.read(), TRIP_SCHEMA.names, "left").select(
            *TRIP_SCHEMA.names,
            least("first_file", "new_first").alias("first_file"),
            (zeroifnull("n_files") + col("new_files")).alias("n_files"),
            (zeroifnull("n_lines") + col("new_lines")).alias("n_lines"),
        )
        self._trips.upsert(merged, label)

    def _of_finished_loads(self, table: BatchTable) -> DataFrame:
        committed_labels = {batch.label for batch in self._trips.log.batches()}
        return table.read(
            [batch for batch in table.batches() if batch.label in committed_labels]
        )


class EnrichedTrips:
    """Trips with their start station, keyed by `trip_id`. `refreshed` flags trips whose station data was updated."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = f"trip_id bigint, {ddl(ENRICHED_SCHEMA)}, refreshed boolean"
        self._table = KeyedTable(spark, folder, schema, ["trip_id"])

    def read(self) -> DataFrame:
        """Return one row per trip."""
        return self._table.read()

    def load(self, trips: DataFrame, stations: DataFrame) -> None:
        """Enrich trips with their start station and upsert them."""
        self._store(
            with_start_station(trips, stations, *STATION_SCHEMA.names), refreshed=False
        )

    def refresh(self, stations: DataFrame) -> None:
        """Update only the trips whose stored station data differs from `stations`."""
        stored = self.read()
        stored_stations = stored.select(
            col(START_CODE_COL).alias(STATION_CODE_COL), *STATION_SCHEMA.names
        ).distinct()
        changed_stations = checkpointed(
            stored_stations.select(
                STATION_CODE_COL, struct(*STATION_SCHEMA.names).alias("old")
            )
            .join(
                station_per_code(stations, *STATION_SCHEMA.names),
                STATION_CODE_COL,
                "left",
            )
            .where(col("old") != struct(*STATION_SCHEMA.names))
            .drop("old")
            .distinct()
        )
        if not changed_stations.isEmpty():
            trips = stored.select(
                "trip_id",
                *TRIP_SCHEMA.names,
                struct(*STATION_SCHEMA.names).alias("old"),
            )
            updated = Lookup(changed_stations, [STATION_CODE_COL]).join(
                trips, on=[START_CODE_COL]
            )
            self._store(
                updated.where(col("old") != struct(*STATION_SCHEMA.names)),
                refreshed=True,
            )

    def _store(self, trips: DataFrame, refreshed: bool) -> None:
        self._table.upsert(
            trips.select(
                "trip_id", *ENRICHED_SCHEMA.names, lit(refreshed).alias("refreshed")
            )
        )
