"""Drift detection for feeds that are well-formed but incorrect, such as one that reports minutes as seconds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, struct, zeroifnull

from tripweave import sql_parts as sql
from tripweave.functions.dates import utc_day
from tripweave.operators.lines import parse_valid_trips
from tripweave.operators.lookup import Lookup
from tripweave.operators.ordering import SECOND_BLOCKS, with_sum_before
from tripweave.operators.rows import distinct_values
from tripweave.operators.stations import station_lookup
from tripweave.schemas import START_CODE_COL
from tripweave.sources.dataset import read_tables, trip_topic
from tripweave.sources.tables import KeyedTable, PartitionedTable
from tripweave.streaming.jobs import MicroBatchJob
from tripweave.workspace import checkpointed, generate_scratch_path, spilled

# Wrapping the system ID in a struct makes it a null-safe join key.
_HISTOGRAM_DDL = (
    "msg_day date, system struct<system_id: string>, duration_sec int, n bigint"
)
_DRIFT_DDL = "system_id string, msg_day date, n_trips bigint, n_history bigint, duration_gap double"


class DurationDriftJob(MicroBatchJob):
    """Measures how far each system's daily trip duration distribution drifts from its `history` baseline.

    `duration_gap` is the Kolmogorov-Smirnov statistic, from 0 (identical distributions) to 1. It is exact because
    both sides are stored as counts per duration. Each micro-batch reads and rewrites only the days it affects.
    """

    def __init__(
        self, spark: SparkSession, folder: str, history: DataFrame, stations: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self._systems = station_lookup(stations, "system_id")
        self._history = spilled(self._counted(history))
        self._history_sizes = Lookup(
            self._history.groupBy("system").agg(F.sum("n").alias("n_history")),
            ["system"],
        )
        self._counts = PartitionedTable(
            spark, f"{folder}/counts", _HISTOGRAM_DDL, "msg_day"
        )
        self._drift = KeyedTable(
            spark, f"{folder}/drift", _DRIFT_DDL, ["system_id", "msg_day"]
        )

    def read(self) -> DataFrame:
        """Return one row per system and message date. `duration_gap` is null for systems with no history."""
        return self._drift.read()

    def transform(self, records: DataFrame) -> DataFrame:
        return parse_valid_trips(records).select(
            utc_day("msg_time").alias("msg_day"), START_CODE_COL, "duration_sec"
        )

    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        batch_counts = checkpointed(self._counted(batch_df, "msg_day"))
        days = distinct_values(batch_counts, "msg_day")
        counts = batch_counts.unionByName(self._counts.read(days)).groupBy(
            "msg_day", "system", "duration_sec"
        )
        self._counts.replace(counts.agg(F.sum("n").alias("n")), days, label)
        self._drift.upsert(self._gaps(checkpointed(self._counts.read(days))), label)

    def _counted(self, trips: DataFrame, *keys: str) -> DataFrame:
        joined_df = self._systems.join(
            trips.where("duration_sec > 0"), "left", [START_CODE_COL]
        )
        return joined_df.groupBy(
            *keys, struct("system_id").alias("system"), "duration_sec"
        ).agg(count("*").alias("n"))

    def _gaps(self, counts: DataFrame) -> DataFrame:
        """Compute the Kolmogorov-Smirnov statistic per system and day.

        The CDF difference peaks at or just before a duration observed that day, so only those points are evaluated.
        """
        bin_keys = ["system", "duration_sec"]
        day_keys = ["system", "msg_day"]
        bins = self._history.unionByName(
            counts.select(*bin_keys), allowMissingColumns=True
        )
        bins = bins.groupBy(*bin_keys).agg(zeroifnull(F.sum("n")).alias("usual"))
        baseline_df = with_sum_before(
            bins,
            ["system"],
            ["duration_sec"],
            col("usual"),
            "usual_below",
            SECOND_BLOCKS,
        )
        observed_df = with_sum_before(
            counts, day_keys, ["duration_sec"], col("n"), "below", SECOND_BLOCKS
        )
        daily_totals = Lookup(
            counts.groupBy(*day_keys).agg(F.sum("n").alias("n_trips")), day_keys
        )
        joined_df = self._history_sizes.join(
            daily_totals.join(observed_df.join(baseline_df, bin_keys)), "left"
        )
        cdf_diff_before = expr("abs(below / n_trips - usual_below / n_history)")
        cdf_diff_at = expr(
            "abs((below + n) / n_trips - (usual_below + usual) / n_history)"
        )
        grouped = joined_df.groupBy(
            "system.system_id",
            "msg_day",
            "n_trips",
            zeroifnull("n_history").alias("n_history"),
        )
        return grouped.agg(
            F.max(greatest(cdf_diff_before, cdf_diff_at)).alias("duration_gap")
        )


def stream_duration_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each system's daily trip durations in a dataset's input topic with those of its trip history."""
    folder = generate_scratch_path(spark, "duration-drift")
    job = DurationDriftJob(
        spark, folder, *read_tables(spark, data_dir, "trips", "stations")
    )
    job.drain(trip_topic(data_dir))
    return job.read()


DURATION_DRIFT_SQL = f"""
WITH {sql.STREAMED_TRIPS}, {sql.STATION_BY_CODE},
feed AS (SELECT system_id, msg_time::DATE AS msg_day, duration_sec
         FROM streamed_trips LEFT JOIN station_of_code {sql.ON_START_CODE} WHERE duration_sec > 0),
history AS (SELECT system_id, duration_sec FROM trips LEFT JOIN station_of_code {sql.ON_START_CODE}
            WHERE duration_sec > 0),
sides AS (SELECT *, 1 AS fed FROM feed UNION ALL
          SELECT d.system_id, msg_day, duration_sec, 0 FROM (SELECT DISTINCT system_id, msg_day FROM feed) d
          JOIN history h ON d.system_id IS NOT DISTINCT FROM h.system_id),
shares AS (SELECT *, sum(fed) OVER so_far / sum(fed) OVER whole
                     - sum(1 - fed) OVER so_far / nullif(sum(1 - fed) OVER whole, 0) AS gap
           FROM sides WINDOW whole AS (PARTITION BY system_id, msg_day),
                             so_far AS (PARTITION BY system_id, msg_day ORDER BY duration_sec))
SELECT system_id, msg_day, sum(fed)::BIGINT AS n_trips, sum(1 - fed)::BIGINT AS n_history,
       max(abs(gap)) AS duration_gap
FROM shares GROUP BY ALL
"""
