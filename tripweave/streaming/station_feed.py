"""Trip stream enrichment using the station change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, unix_micros

from tripweave import sql_parts as sql
from tripweave.functions.dates import HOUR_SEC, MICROS
from tripweave.operators.lines import parse_valid_trips
from tripweave.operators.lookup import Lookup
from tripweave.operators.rows import first_per_key
from tripweave.operators.stations import station_lookup, with_station_code
from tripweave.operators.temporal import as_of_join
from tripweave.plans.station_changes import station_timeline
from tripweave.schemas import (
    STATION_CODE_COL,
    ENRICHED_SCHEMA,
    RECORD_ID,
    RECORD_ID_DDL,
    START_CODE_COL,
    STATION_SCHEMA,
    STATION_UPDATE_DDL,
    TRIP_SCHEMA,
    ddl,
)
from tripweave.sources.dataset import read_table, read_tables, table_path, trip_topic
from tripweave.sources.tables import BatchTable, stream_table
from tripweave.streaming.jobs import MicroBatchJob
from tripweave.workspace import cached, checkpointed, generate_scratch_path

_ENRICHED_RECORD_DDL = f"{RECORD_ID_DDL}, {ddl(ENRICHED_SCHEMA)}, update_id bigint"


class AsOfEnrichmentJob(MicroBatchJob):
    """Enriches each streamed trip with its start station as of the message time and appends it to `trips`.

    Uses a snapshot of the station updates taken when the job is created. `update_id` identifies the matched update.
    """

    def __init__(
        self, spark: SparkSession, folder: str, stations: DataFrame, updates: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self.trips = BatchTable(spark, f"{folder}/trips", _ENRICHED_RECORD_DDL)
        timeline = with_station_code(station_timeline(stations, updates))
        versions = timeline.select(
            col(STATION_CODE_COL).alias(START_CODE_COL),
            "time_us",
            "station",
            "update_id",
        )
        self._versions = Lookup(checkpointed(versions), [START_CODE_COL])

    def read(self) -> DataFrame:
        """Return all trips enriched so far."""
        return self.trips.read()

    def transform(self, records: DataFrame) -> DataFrame:
        return (
            parse_valid_trips(records)
            .withColumn("time_us", unix_micros("msg_time"))
            .drop("msg_time")
        )

    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        with cached(batch_df):
            versions = self._versions.narrowed_to(batch_df).table
            enriched = as_of_join(
                batch_df,
                versions,
                [START_CODE_COL],
                "time_us",
                period=HOUR_SEC * MICROS,
            )
            self.trips.append(
                enriched.select(
                    *RECORD_ID, *TRIP_SCHEMA.names, "station.*", "update_id"
                ),
                label,
            )


class UnmatchedTripBufferJob(MicroBatchJob):
    """Buffers trips whose start station is missing from `stations` until that station's first upsert arrives.

    Each unmatched trip is joined to that upsert and appended to `released` once, regardless of which arrived first.
    `updates` is the streaming change feed, and must deliver its micro-batches in `update_id` order.
    """

    def __init__(
        self, spark: SparkSession, folder: str, stations: DataFrame, updates: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self.released = BatchTable(spark, f"{folder}/released", _ENRICHED_RECORD_DDL)
        self._parked = BatchTable(
            spark, f"{folder}/parked", f"{RECORD_ID_DDL}, {ddl(TRIP_SCHEMA)}"
        )
        self._arrived = BatchTable(
            spark,
            f"{folder}/arrived",
            f"{START_CODE_COL} int, {ddl(STATION_SCHEMA)}, update_id bigint",
        )
        self._listed = station_lookup(stations)
        self._updates = updates

    def waiting(self) -> DataFrame:
        """Return the buffered trips whose station has no upsert yet."""
        return Lookup(
            self._arrived.read().select(START_CODE_COL), [START_CODE_COL]
        ).join(self._parked.read(), "anti")

    def read(self) -> DataFrame:
        """Return all released and pending trips. Pending trips have null station fields."""
        return self.released.read().unionByName(
            self.waiting(), allowMissingColumns=True
        )

    def transform(self, records: DataFrame) -> DataFrame:
        """Union trips and station upserts into one stream. Only upserts have a non-null `update_id`."""
        upserts = with_station_code(self._updates.where(col("change_type") == "upsert"))
        return parse_valid_trips(records).unionByName(
            upserts.select(
                col(STATION_CODE_COL).alias(START_CODE_COL),
                *STATION_SCHEMA.names,
                "update_id",
            ),
            allowMissingColumns=True,
        )

    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        with cached(
            self._listed.join(batch_df, "anti", [START_CODE_COL])
        ) as unmatched_df:
            self._note_arrivals(unmatched_df.where(isnotnull("update_id")), label)
            trips = unmatched_df.where(isnull("update_id")).select(
                *RECORD_ID, *TRIP_SCHEMA.names
            )
            upserted_stations = Lookup(self._arrived.read(), [START_CODE_COL])
            self._parked.append(upserted_stations.join(trips, "anti"), label)
            self.released.append(
                upserted_stations.join(trips).unionByName(self._freed_by(label)), label
            )

    def _note_arrivals(self, upserts: DataFrame, label: str) -> None:
        first_upserts = first_per_key(
            upserts.select(START_CODE_COL, *STATION_SCHEMA.names, "update_id"),
            [START_CODE_COL],
            ["update_id"],
        )
        known_stations = self._arrived.read(self._arrived.batches_before(label))
        self._arrived.append(
            first_upserts.join(known_stations, START_CODE_COL, "anti"), label
        )

    def _freed_by(self, label: str) -> DataFrame:
        """Return previously buffered trips whose station's first upsert arrived in this micro-batch."""
        previous_batches = self._parked.batches_before(label)
        new_stations = self._arrived.read_batch(label)
        if not previous_batches or new_stations.isEmpty():
            return self.released.read([])
        return Lookup(new_stations, [START_CODE_COL]).join(
            self._parked.read(previous_batches)
        )


def stream_enrich_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each trip in a dataset's input topic with its start station as of the message time."""
    stations, updates = read_tables(spark, data_dir, "stations", "station_updates")
    job = AsOfEnrichmentJob(
        spark, generate_scratch_path(spark, "as-of-enrichment"), stations, updates
    )
    job.drain(trip_topic(data_dir))
    return job.read()


def stream_park_unknown_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buffer a dataset's streamed trips from unknown stations, and release those that match a station upsert."""
    stations = read_table(spark, data_dir, "stations")
    updates = stream_table(
        spark, table_path(data_dir, "station_updates"), STATION_UPDATE_DDL
    )
    job = UnmatchedTripBufferJob(
        spark, generate_scratch_path(spark, "parked-trips"), stations, updates
    )
    job.drain(trip_topic(data_dir))
    return job.read()


TRIPS_AS_OF_SQL = f"""
WITH {sql.STREAMED_TRIPS}, {sql.STATION_BY_CODE}, {sql.STATION_CHANGES},
versions AS (
    SELECT short_name AS code, coalesce(changed_at, '-infinity') AS since, update_id,
           {", ".join(f"if(change_type = 'delete', NULL, {name}) AS {name}" for name in STATION_SCHEMA.names)}
    FROM (FROM station_changes UNION ALL BY NAME FROM station_of_code)
    QUALIFY row_number() OVER (PARTITION BY code, since ORDER BY update_id DESC) = 1)
SELECT msg_partition, msg_offset, {sql.ENRICHED_COLUMNS}, update_id
FROM streamed_trips LEFT JOIN versions ON code = start_station_code::VARCHAR AND since <= msg_time
QUALIFY row_number() OVER (PARTITION BY msg_partition, msg_offset ORDER BY since DESC) = 1
"""

BUFFERED_TRIPS_SQL = f"""
WITH {sql.STREAMED_TRIPS},
parked AS (FROM streamed_trips ANTI JOIN stations {sql.ON_START_CODE}),
arrivals AS (FROM station_updates WHERE change_type = 'upsert'
             QUALIFY row_number() OVER (PARTITION BY short_name ORDER BY update_id) = 1)
SELECT msg_partition, msg_offset, {sql.ENRICHED_COLUMNS}, update_id
FROM parked LEFT JOIN arrivals {sql.ON_START_CODE}
"""
