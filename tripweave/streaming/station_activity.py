"""Streaming aggregations of station activity.

None of these streams uses a watermark. Trips can arrive days late and timestamps can be off by decades, so a
single far-future timestamp would advance the watermark and cause valid late trips to be dropped.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    lit,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from tripweave import sql_parts as sql
from tripweave.functions.dates import HOUR_SEC, epoch_to_date, dates_within, floor_to
from tripweave.operators.lines import parse_valid_trips
from tripweave.operators.lookup import Lookup
from tripweave.operators.rows import distinct_values
from tripweave.operators.stations import station_lookup
from tripweave.operators.trips import filter_dated_trips
from tripweave.schemas import STATION_CODE_COL, END_CODE_COL, START_CODE_COL
from tripweave.sources.dataset import read_table, trip_topic
from tripweave.sources.tables import KeyedTable, PartitionedTable
from tripweave.streaming.jobs import AggregateJob, MicroBatchJob
from tripweave.workspace import cached, checkpointed, generate_scratch_path

_TRIP_COUNTS_DDL = "n_trips bigint, n_member_trips bigint"
_HOURLY_DEPARTURES_DDL = f"{START_CODE_COL} int, hour_start timestamp, name string, {_TRIP_COUNTS_DDL}, total_duration_sec bigint"
_BALANCE_DDL = f"{STATION_CODE_COL} int, n_departures bigint, n_arrivals bigint, net_bikes bigint, last_msg_time timestamp, capacity int"
_STEP_COUNT_DDL = (
    f"day date, system_id string, {START_CODE_COL} int, step bigint, n_trips bigint"
)
_LOAD_WINDOW_DDL = (
    "system_id string, window_start timestamp, n_trips bigint, n_stations bigint"
)
_BURST_DDL = f"day date, {START_CODE_COL} int, first_sec bigint, last_sec bigint, {_TRIP_COUNTS_DDL}"


class _StationAggregateJob(AggregateJob):
    """Base class for aggregations that upsert their updated rows into a table after each micro-batch.

    The first column in `keys` is a station code, used as the join key to enrich the rows from `stations`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: list[str],
        stations: Lookup,
    ) -> None:
        super().__init__(spark, folder)
        self._table = KeyedTable(spark, f"{folder}/table", schema, keys)
        self._stations = stations
        self._code = keys[:1]

    def read(self) -> DataFrame:
        """Return the table as of the latest micro-batch."""
        return self._table.read()

    def _is_stored(self, label: str) -> bool:
        return self._table.log.has(label)

    def _store(self, updated_df: DataFrame, label: str) -> None:
        # Cache because the join may scan its input twice, and the streaming state must be updated only once.
        with cached(updated_df):
            self._table.upsert(
                self._stations.join(updated_df, "left", self._code), label
            )


class HourlyDeparturesJob(_StationAggregateJob):
    """Counts departures per start station and trip start hour, updating the counts as late trips arrive."""

    def __init__(self, spark: SparkSession, folder: str, stations: DataFrame) -> None:
        super().__init__(
            spark,
            folder,
            _HOURLY_DEPARTURES_DDL,
            [START_CODE_COL, "hour_start"],
            station_lookup(stations, "name"),
        )

    def transform(self, records: DataFrame) -> DataFrame:
        hour_start = timestamp_seconds(floor_to(col("start_sec"), HOUR_SEC)).alias(
            "hour_start"
        )
        return (
            filter_dated_trips(parse_valid_trips(records))
            .groupBy(START_CODE_COL, hour_start)
            .agg(
                count("*").alias("n_trips"),
                count_if(col("is_member") == 1).alias("n_member_trips"),
                F.sum(greatest("duration_sec", lit(0))).alias("total_duration_sec"),
            )
        )


class StationBalanceJob(_StationAggregateJob):
    """Tracks departures, arrivals and net bike inflow per station code, including unknown codes."""

    def __init__(self, spark: SparkSession, folder: str, stations: DataFrame) -> None:
        super().__init__(
            spark,
            folder,
            _BALANCE_DDL,
            [STATION_CODE_COL],
            station_lookup(stations, "capacity"),
        )

    def transform(self, records: DataFrame) -> DataFrame:
        balance_deltas = array(
            struct(
                col(START_CODE_COL).alias(STATION_CODE_COL), lit(-1).alias("change")
            ),
            struct(col(END_CODE_COL).alias(STATION_CODE_COL), lit(1).alias("change")),
        )
        return (
            parse_valid_trips(records)
            .select("msg_time", inline(balance_deltas))
            .groupBy(STATION_CODE_COL)
            .agg(
                count_if(col("change") < 0).alias("n_departures"),
                count_if(col("change") > 0).alias("n_arrivals"),
                F.sum("change").alias("net_bikes"),
                F.max("msg_time").alias("last_msg_time"),
            )
        )


class SystemLoadJob(MicroBatchJob):
    """Counts trips and distinct start stations per system over sliding windows of message time.

    Windows slide by `step_sec` and span `num_steps` steps. Each micro-batch appends its counts per station and step
    to a table partitioned by day, then recomputes the affected windows from the relevant partitions. This gives
    exact distinct counts without keeping a set of stations per system in state.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stations: DataFrame,
        step_sec: int = 900,
        num_steps: int = 4,
    ) -> None:
        super().__init__(spark, folder)
        self._systems = station_lookup(stations, "system_id")
        self._step_sec = step_sec
        self._steps = num_steps
        self._counts = PartitionedTable(
            spark, f"{folder}/counts", _STEP_COUNT_DDL, "day"
        )
        self._windows = KeyedTable(
            spark, f"{folder}/windows", _LOAD_WINDOW_DDL, ["system_id", "window_start"]
        )

    def read(self) -> DataFrame:
        """Return one row per system and non-empty window."""
        return self._windows.read()

    def transform(self, records: DataFrame) -> DataFrame:
        step_start = floor_to(unix_seconds("msg_time"), self._step_sec)
        return parse_valid_trips(records).select(
            START_CODE_COL, step_start.alias("step")
        )

    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        counts = batch_df.groupBy(
            epoch_to_date(col("step")).alias("day"), START_CODE_COL, "step"
        ).agg(count("*").alias("n_trips"))
        new_counts = checkpointed(self._systems.join(counts, "left", [START_CODE_COL]))
        self._counts.append(new_counts, label)
        affected_days = distinct_values(
            new_counts,
            explode(dates_within(col("step"), self._step_sec * (self._steps - 1))),
        )
        affected_windows = Lookup(
            self._in_windows(new_counts).select("window_start").distinct(),
            ["window_start"],
        )
        previous_counts = affected_windows.join(
            self._in_windows(self._counts.read(affected_days, before=label)), "semi"
        )
        window_totals = (
            previous_counts.unionByName(self._in_windows(new_counts))
            .groupBy("system_id", "window_start")
            .agg(
                F.sum("n_trips").alias("n_trips"),
                count_distinct(START_CODE_COL).alias("n_stations"),
            )
        )
        self._windows.upsert(window_totals, label)

    def _in_windows(self, counts: DataFrame) -> DataFrame:
        window_starts = (
            timestamp_seconds(col("step") - offset * self._step_sec)
            for offset in range(self._steps)
        )
        return counts.withColumn("window_start", explode(array(*window_starts)))


class StationBurstsJob(MicroBatchJob):
    """Sessionizes each station's departures into bursts separated by inactivity gaps longer than `gap_sec`.

    Stored bursts are split at midnight and partitioned by day. Each micro-batch is merged with the stored bursts
    for the same days, so a late trip can merge two bursts. Spark's session windows would either require a
    watermark for this or rewrite all bursts on every micro-batch.
    """

    def __init__(self, spark: SparkSession, folder: str, gap_sec: int = 600) -> None:
        super().__init__(spark, folder)
        self._gap_sec = gap_sec
        self._bursts = PartitionedTable(spark, f"{folder}/bursts", _BURST_DDL, "day")

    def read(self) -> DataFrame:
        """Return one row per burst, merging bursts that were split at midnight."""
        return self._as_bursts(self._bursts.read(), [START_CODE_COL]).select(
            START_CODE_COL,
            timestamp_seconds("first_sec").alias("burst_start"),
            timestamp_seconds("last_sec").alias("burst_end"),
            "n_trips",
            "n_member_trips",
        )

    def transform(self, records: DataFrame) -> DataFrame:
        return filter_dated_trips(parse_valid_trips(records)).select(
            START_CODE_COL, "start_sec", "is_member"
        )

    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        # Trips in the same time bucket always share a burst, so even a hot station pre-aggregates to one row per bucket.
        time_bucket = floor(col("start_sec") / self._gap_sec).alias("slot")
        intervals = checkpointed(
            batch_df.groupBy(
                epoch_to_date(col("start_sec")).alias("day"),
                START_CODE_COL,
                time_bucket,
            )
            .agg(
                F.min("start_sec").alias("first_sec"),
                F.max("start_sec").alias("last_sec"),
                count("*").alias("n_trips"),
                count_if(col("is_member") == 1).alias("n_member_trips"),
            )
            .drop("slot")
        )
        affected_days = distinct_values(intervals, "day")
        self._bursts.replace(
            self._as_bursts(
                intervals.unionByName(self._bursts.read(affected_days)),
                ["day", START_CODE_COL],
            ),
            affected_days,
            label,
        )

    def _as_bursts(self, intervals: DataFrame, keys: list[str]) -> DataFrame:
        window_spec = Window.partitionBy(*keys).orderBy("first_sec", "last_sec")
        previous_max_end = F.max("last_sec").over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_burst_start = previous_max_end.isNull() | (
            col("first_sec") > previous_max_end + self._gap_sec
        )
        return (
            intervals.withColumn("opening", when(is_burst_start, col("first_sec")))
            .withColumn("first_sec", F.max("opening").over(window_spec))
            .groupBy(*keys, "first_sec")
            .agg(
                F.max("last_sec").alias("last_sec"),
                F.sum("n_trips").alias("n_trips"),
                F.sum("n_member_trips").alias("n_member_trips"),
            )
        )


def stream_hourly_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the departures in a dataset's input topic per station and hour."""
    job = HourlyDeparturesJob(
        spark,
        generate_scratch_path(spark, "hourly-departures"),
        read_table(spark, data_dir, "stations"),
    )
    job.drain(trip_topic(data_dir))
    return job.read()


def stream_station_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each station's departures and arrivals in a dataset's input topic."""
    job = StationBalanceJob(
        spark,
        generate_scratch_path(spark, "station-balance"),
        read_table(spark, data_dir, "stations"),
    )
    job.drain(trip_topic(data_dir))
    return job.read()


def stream_sliding_system_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each system's trips and stations in a dataset's input topic, in one-hour windows sliding by 15 minutes."""
    job = SystemLoadJob(
        spark,
        generate_scratch_path(spark, "system-load"),
        read_table(spark, data_dir, "stations"),
    )
    job.drain(trip_topic(data_dir))
    return job.read()


def stream_station_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the departures in a dataset's input topic into bursts separated by gaps of over ten minutes."""
    job = StationBurstsJob(spark, generate_scratch_path(spark, "station-bursts"))
    job.drain(trip_topic(data_dir))
    return job.read()


_DATED_TRIPS = f"""{sql.STREAMED_TRIPS},
dated_trips AS (SELECT *, {sql.try_parse_timestamp("start_date")} AS started FROM streamed_trips WHERE started IS NOT NULL)"""

HOURLY_DEPARTURES_SQL = f"""
WITH {_DATED_TRIPS}, {sql.STATION_BY_CODE}
SELECT start_station_code, date_trunc('hour', started) AS hour_start, name, count(*) AS n_trips,
       count(*) FILTER (is_member = 1) AS n_member_trips,
       sum(greatest(duration_sec, 0))::BIGINT AS total_duration_sec
FROM dated_trips LEFT JOIN station_of_code {sql.ON_START_CODE} GROUP BY ALL
"""

STATION_BALANCE_SQL = f"""
WITH {sql.STREAMED_TRIPS}, {sql.STATION_BY_CODE}
SELECT station_code, count(*) FILTER (change < 0) AS n_departures, count(*) FILTER (change > 0) AS n_arrivals,
       sum(change)::BIGINT AS net_bikes, max(msg_time) AS last_msg_time, capacity
FROM (SELECT msg_time, unnest([start_station_code, end_station_code]) AS station_code,
             unnest([-1, 1]) AS change FROM streamed_trips)
LEFT JOIN station_of_code ON short_name = station_code::VARCHAR GROUP BY ALL
"""

SYSTEM_LOAD_SQL = f"""
WITH {sql.STREAMED_TRIPS}, {sql.STATION_BY_CODE}
SELECT system_id, time_bucket(INTERVAL 15 MINUTE, msg_time) - to_minutes(15 * back) AS window_start,
       count(*) AS n_trips, count(DISTINCT start_station_code) AS n_stations
FROM (SELECT *, unnest(range(4)) AS back FROM streamed_trips) LEFT JOIN station_of_code {sql.ON_START_CODE}
GROUP BY ALL
"""

STATION_BURSTS_SQL = f"""
WITH {_DATED_TRIPS},
gaps AS (SELECT *, started - lag(started) OVER (PARTITION BY start_station_code ORDER BY started) AS gap
         FROM dated_trips),
bursts AS (SELECT *, count(*) FILTER (gap > INTERVAL 600 SECOND)
                         OVER (PARTITION BY start_station_code ORDER BY started) AS burst_no FROM gaps)
SELECT start_station_code, min(started) AS burst_start, max(started) AS burst_end, count(*) AS n_trips,
       count(*) FILTER (is_member = 1) AS n_member_trips
FROM bursts GROUP BY start_station_code, burst_no
"""
