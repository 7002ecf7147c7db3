"""Usage reports for stations, routes and fleets.

Where possible, a report pre-aggregates trips by station code or route before joining to the stations, which
keeps the join small and avoids key skew.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    floor,
    greatest,
    grouping,
    inline,
    isnotnull,
    lag,
    lit,
    struct,
    timestamp_seconds,
    try_divide,
    when,
    zeroifnull,
)

from tripweave import sql_parts as sql
from tripweave.functions.dates import DAY_SEC, to_epoch_seconds, epoch_to_date
from tripweave.operators.lookup import Lookup
from tripweave.operators.medians import lower_median
from tripweave.operators.ordering import SECOND_BLOCKS, with_sum_before
from tripweave.operators.rows import top_per_key
from tripweave.operators.stations import station_per_code, with_start_station
from tripweave.operators.trips import filter_dated_trips, filter_timed_rides
from tripweave.schemas import STATION_CODE_COL, END_CODE_COL, ROUTE_KEY, START_CODE_COL
from tripweave.sources.dataset import read_table, read_tables
from tripweave.workspace import checkpointed


def usage_totals(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Aggregate trip counts, rider types and durations at each `grain`: start station, system and overall."""
    duration = when(col("duration_sec") > 0, col("duration_sec"))
    metrics = {
        "n_trips": count("*"),
        "n_member_trips": count_if(col("is_member") == 1),
        "n_casual_trips": count_if(col("is_member") == 0),
        "total_duration_sec": F.sum(duration),
        "n_timed": count(duration),
    }
    station_totals = trips.groupBy(START_CODE_COL).agg(
        *(expr.alias(name) for name, expr in metrics.items())
    )
    systems = station_per_code(stations, "system_id").withColumnRenamed(
        STATION_CODE_COL, START_CODE_COL
    )
    # A rollup over empty input has no grand total row, so add a placeholder row with a zero count.
    placeholder = trips.sparkSession.range(1).select(lit(0).alias("n_trips"))
    grain = (
        when(grouping("system_id") == 1, "all")
        .when(grouping(START_CODE_COL) == 1, "system")
        .otherwise("station")
    )
    return (
        station_totals.join(systems, START_CODE_COL, "left")
        .unionByName(placeholder, allowMissingColumns=True)
        .rollup("system_id", START_CODE_COL)
        .agg(
            grain.alias("grain"),
            *(zeroifnull(F.sum(name)).alias(name) for name in metrics),
        )
        .where((col("n_trips") > 0) | (col("grain") == "all"))
        .select("grain", "system_id", START_CODE_COL, *metrics)
        .withColumn("mean_duration_sec", try_divide("total_duration_sec", "n_timed"))
        .drop("n_timed")
    )


def busiest_routes(trips: DataFrame, stations: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each system's `top_n` routes by trip count, with start and end station names."""
    station_names = station_per_code(stations, "system_id", "name")
    starts = station_names.where(isnotnull("system_id")).withColumnsRenamed(
        {STATION_CODE_COL: START_CODE_COL, "name": "start_name"}
    )
    ends = station_names.drop("system_id").withColumnsRenamed(
        {STATION_CODE_COL: END_CODE_COL, "name": "end_name"}
    )
    routes = (
        trips.dropna(subset=list(ROUTE_KEY))
        .groupBy(*ROUTE_KEY)
        .agg(count("*").alias("n_trips"))
    )
    order = [desc("n_trips"), *ROUTE_KEY]
    # Only a station's top routes can be among its system's top routes, so pre-filter to avoid join skew.
    candidates = top_per_key(routes, [START_CODE_COL], order, top_n).join(
        starts, START_CODE_COL
    )
    return (
        top_per_key(candidates, ["system_id"], order, top_n, "route_rank")
        .join(ends, END_CODE_COL, "left")
        .select(
            "system_id", "route_rank", *ROUTE_KEY, "start_name", "end_name", "n_trips"
        )
    )


def station_events(trips: DataFrame) -> DataFrame:
    """Explode trips into valid departures and arrivals: `station_code`, `second` and the `change` in bike count."""
    events = (
        struct(
            col(f"{prefix}_station_code").alias(STATION_CODE_COL),
            to_epoch_seconds(f"{prefix}_date").alias("second"),
            lit(change).alias("change"),
        )
        for prefix, change in (("start", -1), ("end", 1))
    )
    return trips.select(inline(array(*events))).dropna()


def daily_flow(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute departures, arrivals, and the required bikes and free docks per station and day."""
    # Pre-aggregating by second caps each window partition at 86,400 rows, however busy the station is.
    counts_per_second = (
        station_events(trips)
        .groupBy(STATION_CODE_COL, "second")
        .agg(
            count_if(col("change") < 0).alias("departed"),
            count_if(col("change") > 0).alias("arrived"),
        )
        .withColumn("flow_day", epoch_to_date(col("second")))
    )
    running_window = (
        Window.partitionBy(STATION_CODE_COL, "flow_day")
        .orderBy("second")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    daily_totals = (
        counts_per_second.withColumn(
            "balance", F.sum(col("arrived") - col("departed")).over(running_window)
        )
        .groupBy(STATION_CODE_COL, "flow_day")
        .agg(
            F.sum("departed").alias("n_departures"),
            F.sum("arrived").alias("n_arrivals"),
            greatest(-F.min("balance"), lit(0)).alias("bikes_needed"),
            greatest(F.max("balance"), lit(0)).alias("docks_needed"),
        )
    )
    over_capacity = col("bikes_needed") + col("docks_needed") > col("capacity")
    return daily_totals.join(
        station_per_code(stations, "capacity"), STATION_CODE_COL
    ).withColumn("needs_rebalancing", over_capacity)


def fleet_peaks(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute trips started, peak concurrent bikes in use and the time of the peak per system and day."""
    rides = with_start_station(
        filter_dated_trips(trips.where(col("duration_sec") > 0)), stations, "system_id"
    )
    events = array(
        struct(col("start_sec").alias("second"), lit(True).alias("starts")),
        struct(
            (col("start_sec") + col("duration_sec")).alias("second"),
            lit(False).alias("starts"),
        ),
    )
    counts_per_second = (
        rides.where(isnotnull("system_id"))
        .select("system_id", inline(events))
        .groupBy("system_id", "second")
        .agg(
            count_if("starts").alias("started"), count_if(~col("starts")).alias("ended")
        )
    )
    net_change = col("started") - col("ended")
    return (
        with_sum_before(
            counts_per_second,
            ["system_id"],
            ["second"],
            net_change,
            "before",
            SECOND_BLOCKS,
        )
        .where(col("started") > 0)
        .groupBy("system_id", epoch_to_date(col("second")).alias("trip_day"))
        .agg(
            F.sum("started").alias("n_started"),
            F.min(
                struct((-col("before") - net_change).alias("minus_bikes"), "second")
            ).alias("peak"),
        )
        .select(
            "system_id",
            "trip_day",
            "n_started",
            (-col("peak.minus_bikes")).alias("peak_bikes"),
            timestamp_seconds("peak.second").alias("peak_at"),
        )
    )


def idle_gaps(
    trips: DataFrame, stations: DataFrame, threshold_sec: int = DAY_SEC
) -> DataFrame:
    """Find possible station outages: periods longer than `threshold_sec` with no departure or arrival."""
    # A qualifying gap cannot fit in a bucket of `threshold_sec`, so only each bucket's first and last event matter.
    buckets = (
        station_events(trips)
        .groupBy(STATION_CODE_COL, floor(col("second") / threshold_sec))
        .agg(F.min("second").alias("first"), F.max("second").alias("last"))
    )
    return (
        buckets.withColumn(
            "previous",
            lag("last").over(Window.partitionBy(STATION_CODE_COL).orderBy("first")),
        )
        .withColumn("idle_sec", col("first") - col("previous"))
        .where(col("idle_sec") > threshold_sec)
        .join(station_per_code(stations, "name"), STATION_CODE_COL)
        .select(
            STATION_CODE_COL,
            "name",
            timestamp_seconds("previous").alias("idle_from"),
            timestamp_seconds("first").alias("idle_to"),
            "idle_sec",
        )
    )


def slow_trips(trips: DataFrame, min_trips: int = 20, factor: int = 3) -> DataFrame:
    """Return trips exceeding `factor` times the median duration of a route with at least `min_trips` trips."""
    rides = filter_timed_rides(trips).select("trip_id", *ROUTE_KEY, "duration_sec")
    medians = lower_median(rides, ROUTE_KEY, "duration_sec")
    route_stats = medians.withColumnsRenamed(
        {"n_rows": "route_trips", "median": "median_sec"}
    )
    median_lookup = Lookup(
        checkpointed(route_stats.where(col("route_trips") >= min_trips)), ROUTE_KEY
    )
    outliers = median_lookup.join(rides).where(
        col("duration_sec") > col("median_sec").cast("long") * factor
    )
    return outliers.select(*rides.columns, "route_trips", "median_sec")


def usage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate a dataset's trips by station, by system and overall."""
    return usage_totals(*read_tables(spark, data_dir, "trips", "stations"))


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten routes by trip count for each system in a dataset."""
    return busiest_routes(*read_tables(spark, data_dir, "trips", "stations"))


def station_daily_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily bike and dock requirements of each station in a dataset."""
    return daily_flow(*read_tables(spark, data_dir, "trips", "stations"))


def peak_bikes_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent bikes in use per system and day in a dataset."""
    return fleet_peaks(*read_tables(spark, data_dir, "trips", "stations"))


def station_idle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find idle periods longer than a day for each station in a dataset."""
    return idle_gaps(*read_tables(spark, data_dir, "trips", "stations"))


def route_duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the trips in a dataset that took far longer than their route's median duration."""
    return slow_trips(read_table(spark, data_dir, "trips"))


USAGE_TOTALS_SQL = f"""
WITH {sql.STATION_BY_CODE}
SELECT CASE grouping(system_id, start_station_code) WHEN 0 THEN 'station' WHEN 1 THEN 'system'
            ELSE 'all' END AS grain,
       system_id, start_station_code, count(*) AS n_trips,
       count(*) FILTER (is_member = 1) AS n_member_trips, count(*) FILTER (is_member = 0) AS n_casual_trips,
       coalesce(sum(duration_sec) FILTER (duration_sec > 0), 0)::BIGINT AS total_duration_sec,
       total_duration_sec / nullif(count(*) FILTER (duration_sec > 0), 0) AS mean_duration_sec
FROM trips LEFT JOIN station_of_code {sql.ON_START_CODE}
GROUP BY ROLLUP (system_id, start_station_code)
"""

BUSIEST_ROUTES_SQL = f"""
WITH {sql.STATION_BY_CODE}
SELECT a.system_id,
       (row_number() OVER (PARTITION BY a.system_id
                           ORDER BY n_trips DESC, start_station_code, end_station_code))::INT AS route_rank,
       start_station_code, end_station_code, a.name AS start_name, b.name AS end_name, n_trips
FROM (SELECT start_station_code, end_station_code, count(*) AS n_trips FROM trips GROUP BY ALL)
JOIN station_of_code a ON a.short_name = start_station_code::VARCHAR
LEFT JOIN station_of_code b ON b.short_name = end_station_code::VARCHAR
WHERE a.system_id IS NOT NULL AND end_station_code IS NOT NULL
QUALIFY route_rank <= 10
"""

_EVENTS_CTE = f"""{sql.STATION_BY_CODE},
events AS (
    SELECT station_code, moment, change, name, capacity
    FROM (SELECT start_station_code AS station_code, {sql.try_parse_timestamp("start_date")} AS moment, -1 AS change
          FROM trips UNION ALL SELECT end_station_code, {sql.try_parse_timestamp("end_date")}, 1 FROM trips)
    JOIN station_of_code ON short_name = station_code::VARCHAR WHERE moment IS NOT NULL)"""

DAILY_FLOW_SQL = f"""
WITH {_EVENTS_CTE}
SELECT station_code, moment::DATE AS flow_day,
       count(*) FILTER (change < 0) AS n_departures, count(*) FILTER (change > 0) AS n_arrivals,
       greatest(-min(balance), 0)::BIGINT AS bikes_needed, greatest(max(balance), 0)::BIGINT AS docks_needed,
       capacity, bikes_needed + docks_needed > capacity AS needs_rebalancing
FROM (SELECT *, sum(change) OVER (PARTITION BY station_code, moment::DATE ORDER BY moment) AS balance
      FROM events)
GROUP BY station_code, flow_day, capacity
"""

FLEET_PEAKS_SQL = f"""
WITH {sql.STATION_BY_CODE},
rides AS (
    SELECT system_id, {sql.try_parse_timestamp("start_date")} AS started, duration_sec
    FROM trips JOIN station_of_code {sql.ON_START_CODE}
    WHERE started IS NOT NULL AND duration_sec > 0 AND system_id IS NOT NULL),
under_way AS (
    SELECT *, sum(change) OVER (PARTITION BY system_id ORDER BY moment) AS bikes
    FROM (SELECT system_id, started AS moment, 1 AS change FROM rides
          UNION ALL SELECT system_id, started + to_seconds(duration_sec), -1 FROM rides))
SELECT system_id, moment::DATE AS trip_day, count(*) AS n_started, max(bikes)::BIGINT AS peak_bikes,
       first(moment ORDER BY bikes DESC, moment) AS peak_at
FROM under_way WHERE change = 1 GROUP BY ALL
"""

IDLE_GAPS_SQL = f"""
WITH {_EVENTS_CTE}
SELECT *, date_diff('second', idle_from, idle_to) AS idle_sec
FROM (SELECT station_code, name, lag(moment) OVER (PARTITION BY station_code ORDER BY moment) AS idle_from,
             moment AS idle_to FROM events)
WHERE idle_sec > 86400
"""

SLOW_TRIPS_SQL = """
WITH rides AS (FROM trips WHERE start_station_code <> end_station_code AND duration_sec > 0),
routes AS (SELECT start_station_code, end_station_code, count(*) AS route_trips,
                  list_sort(list(duration_sec))[(count(*) + 1) // 2] AS median_sec
           FROM rides GROUP BY start_station_code, end_station_code)
SELECT trip_id, start_station_code, end_station_code, duration_sec, route_trips, median_sec
FROM rides JOIN routes USING (start_station_code, end_station_code)
WHERE route_trips >= 20 AND duration_sec > 3 * median_sec::BIGINT
"""
