"""Build the current station table and its SCD Type 2 history from the station change feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bitwise_not,
    col,
    desc,
    isnotnull,
    isnull,
    lit,
    nullif,
    percentile_approx,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tripweave import sql_parts as sql
from tripweave.operators.ordering import (
    MICROSECOND_BLOCKS,
    with_max_before,
    with_sum_before,
)
from tripweave.operators.rows import first_per_key, collect_aggregates
from tripweave.operators.stations import station_per_short_name
from tripweave.schemas import STATION_SCHEMA, STATION_UPDATE_DDL
from tripweave.sources.dataset import read_tables
from tripweave.sources.tables import BatchTable, KeyedTable, write_table
from tripweave.workspace import checkpointed, generate_scratch_path

# Sentinel timestamp, in microseconds, for stations from the initial load. Sorts before every change.
_MIN_TIME_US = -(2**63)


def is_valid_change() -> Column:
    """Return whether a change record has a `short_name` and a supported `change_type`."""
    return isnotnull("short_name") & col("change_type").isin(
        "upsert", "delete"
    ).eqNullSafe(True)


class StationTable:
    """Table of current stations, keyed by `short_name`.

    Each row stores the latest change applied to it, and deleted stations are kept as tombstones. This makes
    merges idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = KeyedTable(
            spark, f"{folder}/stations", STATION_UPDATE_DDL, ["short_name"]
        )
        self._set_aside = BatchTable(spark, f"{folder}/set_aside", STATION_UPDATE_DDL)

    def read(self) -> DataFrame:
        """Return each active station's eight fields and `last_update_id`, which is null if it was never updated."""
        active = self._table.read().where(col("change_type") == "upsert")
        return active.select(
            *STATION_SCHEMA.names, col("update_id").alias("last_update_id")
        )

    def set_aside(self) -> DataFrame:
        """Return the distinct change records rejected for a null `short_name` or an unknown `change_type`."""
        return self._set_aside.read().distinct()

    def load(self, stations: DataFrame) -> None:
        """Insert the stations that have no existing row or tombstone in the table."""
        new_stations = station_per_short_name(stations).join(
            self._table.read(), "short_name", "anti"
        )
        self._table.upsert(
            new_stations.select(
                lit("upsert").alias("change_type"), *STATION_SCHEMA.names
            )
        )

    def merge(self, updates: DataFrame) -> None:
        """Merge one batch of changes, keeping the latest per station by `changed_at`, then `update_id`."""
        self._set_aside.append_any(updates.where(~is_valid_change()))
        latest = first_per_key(
            updates.where(is_valid_change()),
            ["short_name"],
            [desc("changed_at"), desc("update_id")],
        )
        sequence_key = struct("changed_at", "update_id")
        stored = self._table.read().select("short_name", sequence_key.alias("stored"))
        newer_changes = latest.join(stored, "short_name", "left").where(
            isnull("stored") | (sequence_key > col("stored"))
        )
        self._table.upsert(newer_changes.drop("stored"))

    def catch_up(self, updates: DataFrame, loads: int) -> None:
        """Merge a backlog of changes in `update_id` order, split into `loads` batches of roughly equal size."""
        percentiles = [batch_no / loads for batch_no in range(1, loads + 1)]
        (upper_bounds,) = collect_aggregates(
            updates, percentile_approx("update_id", percentiles)
        )
        # The percentiles are computed as doubles and may round down, so the last batch has no upper bound.
        batch_no_col = sum(
            (
                (col("update_id") > bound).cast("int")
                for bound in (upper_bounds or [])[:-1]
            ),
            lit(0),
        )
        for batch_no in range(loads):
            self.merge(updates.where(batch_no_col == batch_no))


def station_timeline(stations: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the `station` state (null for a delete) and `update_id` for each `short_name` and `time_us`."""
    station = struct(*STATION_SCHEMA.names)
    initial_states = station_per_short_name(stations).select(
        "short_name", lit(_MIN_TIME_US).alias("time_us"), station.alias("station")
    )
    deduplicated = first_per_key(
        updates.where(is_valid_change()),
        ["short_name", "changed_at"],
        [desc("update_id")],
    )
    changes = deduplicated.select(
        "short_name",
        unix_micros("changed_at").alias("time_us"),
        when(col("change_type") == "upsert", station).alias("station"),
        "update_id",
    )
    return changes.unionByName(initial_states, allowMissingColumns=True)


def station_versions(stations: DataFrame, updates: DataFrame) -> DataFrame:
    """Build each station's SCD Type 2 history, with `version_no`, `valid_from` and `valid_to`.

    No-op updates do not create a version, and a null bound is open-ended. Each station's changes are processed
    in time blocks, so even a skewed key is spread across many tasks.
    """
    keys, blocks = ["short_name"], MICROSECOND_BLOCKS
    timeline = checkpointed(station_timeline(stations, updates).drop("update_id"))
    with_previous = with_max_before(
        timeline, keys, ["time_us"], struct("time_us", "station"), "previous", blocks
    )
    transitions = checkpointed(
        with_previous.where(~col("station").eqNullSafe(col("previous.station"))).drop(
            "previous"
        )
    )

    # Emulate lead(): bitwise NOT reverses the time order, so the maximum over preceding rows is the next transition.
    inverted = transitions.withColumn("inverted", bitwise_not("time_us"))
    with_next = checkpointed(
        with_max_before(
            inverted, keys, ["inverted"], col("inverted"), "next_inverted", blocks
        )
    )
    is_new_version = isnotnull("station")
    return (
        with_sum_before(
            with_next, keys, ["time_us"], is_new_version.cast("int"), "n_before", blocks
        )
        .where(is_new_version)
        .select(
            "station.*",
            (col("n_before") + 1).cast("int").alias("version_no"),
            timestamp_micros(nullif("time_us", lit(_MIN_TIME_US))).alias("valid_from"),
            timestamp_micros(bitwise_not("next_inverted")).alias("valid_to"),
        )
    )


def station_upsert(
    spark: SparkSession, data_dir: str, loads: int = 3, folder: str | None = None
) -> DataFrame:
    """Load a dataset's stations, then merge its change feed in `loads` batches of roughly equal size."""
    stations, updates = read_tables(spark, data_dir, "stations", "station_updates")
    table = StationTable(spark, folder or generate_scratch_path(spark, "station-table"))
    table.load(stations)
    table.catch_up(updates, loads)
    return table.read()


def station_history(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the version history of a dataset's stations to a new table."""
    versions = station_versions(
        *read_tables(spark, data_dir, "stations", "station_updates")
    )
    return write_table(
        versions, folder or generate_scratch_path(spark, "station-history")
    )


CURRENT_STATIONS_SQL = f"""
WITH {sql.STATION_BY_CODE}, {sql.STATION_CHANGES}
SELECT {sql.STATION_COLUMNS}, update_id AS last_update_id
FROM (FROM station_changes UNION ALL BY NAME SELECT *, 'upsert' AS change_type FROM station_of_code)
QUALIFY row_number() OVER (PARTITION BY short_name ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
    AND change_type = 'upsert'
"""

STATION_VERSIONS_SQL = f"""
WITH {sql.STATION_BY_CODE}, {sql.STATION_CHANGES},
events AS (
    SELECT *, if(change_type = 'upsert', struct_pack({sql.STATION_COLUMNS}), NULL) AS state
    FROM (FROM station_changes UNION ALL BY NAME SELECT *, 'upsert' AS change_type FROM station_of_code)
    QUALIFY row_number() OVER (PARTITION BY short_name, changed_at ORDER BY update_id DESC) = 1),
turns AS (
    FROM events
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY short_name ORDER BY changed_at NULLS FIRST))
SELECT {sql.STATION_COLUMNS}, (count(state) OVER in_time)::INT AS version_no,
       changed_at AS valid_from, lead(changed_at) OVER in_time AS valid_to
FROM turns WINDOW in_time AS (PARTITION BY short_name ORDER BY changed_at NULLS FIRST)
QUALIFY change_type = 'upsert'
"""
