"""Stream monitoring jobs: batch previews, late data, heavy hitters and delivery reconciliation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    explode,
    expr,
    forall,
    isnotnull,
    isnull,
    lit,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from tripweave import sql_parts as sql
from tripweave.avro_schemas import AvroSchema
from tripweave.functions.dates import (
    DAY_SEC,
    HOUR_SEC,
    MICROS,
    dates_within,
    floor_timestamp,
    utc_day,
)
from tripweave.operators.formats import PlainLine
from tripweave.operators.joins import KeyJoin
from tripweave.operators.lines import parse_valid_trips
from tripweave.operators.lookup import Lookup
from tripweave.operators.ordering import with_max_before
from tripweave.operators.rows import distinct_values, top_per_key, collect_aggregates
from tripweave.operators.temporal import with_events_after
from tripweave.operators.trips import filter_dated_trips
from tripweave.plans.output_topic import extract_trips
from tripweave.schemas import RECORD_ID, RECORD_ID_DDL, START_CODE_COL, TRIP_SCHEMA, ddl
from tripweave.sources.dataset import (
    enriched_topic,
    read_registry,
    read_table,
    trip_topic,
)
from tripweave.sources.tables import BatchTable, KeyedTable, PartitionedTable
from tripweave.sources.topics import Topic
from tripweave.streaming.enrichment import PREVIEW_ROWS
from tripweave.streaming.jobs import BATCH_SECONDS, MicroBatchJob
from tripweave.workspace import cached, checkpointed, generate_scratch_path

_PAIR_SORT_COLUMNS = (*RECORD_ID, "row_id")
_PREVIEW_DDL = f"batch_start timestamp, {RECORD_ID_DDL}, row_id bigint, n_lines bigint, msg_value string"
_LATE_TRIP_DDL = f"{RECORD_ID_DDL}, {START_CODE_COL} int, started_at timestamp, high_mark timestamp, behind_sec bigint"
_DELIVERY_DDL = f"{RECORD_ID_DDL}, n_outputs bigint, delay_ms bigint"
_SEEN_TRIP_DDL = (
    f"block bigint, {RECORD_ID_DDL}, {START_CODE_COL} int, start_sec bigint"
)
_HIGH_WATERMARK_DDL = f"block bigint, {RECORD_ID_DDL}, start_sec bigint"
_EVENT_DDL = f"day date, {ddl(TRIP_SCHEMA)}, time_us bigint, {RECORD_ID_DDL}"


class PreviewLogJob(MicroBatchJob):
    """Logs the row count and first few output lines of the trip-station join for each message-time interval.

    Each micro-batch logs a partial count and preview per interval. These are merged on read, so an interval
    can span any number of micro-batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stations: DataFrame,
        batch_seconds: int = BATCH_SECONDS,
        preview_rows: int = PREVIEW_ROWS,
    ) -> None:
        super().__init__(spark, folder)
        self._join = KeyJoin(stations)
        self._batch_seconds = batch_seconds
        self._lines = preview_rows
        self._log = BatchTable(spark, f"{folder}/previews", _PREVIEW_DDL)

    def read(self) -> DataFrame:
        """Return the first lines of each interval, numbered by `preview_no`, with the interval's total `n_lines`."""
        entries = self._log.read().withColumn(
            "n_lines", F.sum("n_lines").over(Window.partitionBy("batch_start"))
        )
        preview = top_per_key(
            entries, ["batch_start"], _PAIR_SORT_COLUMNS, self._lines, "preview_no"
        )
        return preview.select("batch_start", "preview_no", "n_lines", "msg_value")

    def transform(self, records: DataFrame) -> DataFrame:
        return parse_valid_trips(records).withColumn(
            "batch_start", floor_timestamp("msg_time", self._batch_seconds)
        )

    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        with cached(batch_df):
            joined_df = self._join.pair(batch_df)
            preview = PlainLine().write(
                top_per_key(
                    joined_df, ["batch_start"], _PAIR_SORT_COLUMNS, self._lines
                ),
                "msg_value",
            )
            # Store the count only on each interval's first entry, so it can be summed across micro-batches.
            n_lines = when(col("rank") == 1, col("count")).alias("n_lines")
            entries = preview.join(
                joined_df.groupBy("batch_start").count(), "batch_start"
            )
            self._log.append(
                entries.select(
                    "batch_start", *_PAIR_SORT_COLUMNS, n_lines, "msg_value"
                ),
                label,
            )


class LateTripsJob(MicroBatchJob):
    """Upserts into `late` the trips that start over `threshold_sec` before a lower-offset trip in their partition.

    Trips that start over `threshold_sec` after their message time are ignored as clock errors. Trips are stored
    in blocks of `block_size` offsets, summarized by a high watermark (max offset and start time) per partition
    and block. Blocks are reloaded only when offsets arrive out of order, to re-evaluate trips from that point.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        threshold_sec: int = DAY_SEC,
        block_size: int = 2**22,
    ) -> None:
        super().__init__(spark, folder)
        self.late = KeyedTable(spark, f"{folder}/late", _LATE_TRIP_DDL, RECORD_ID)
        self._trips = PartitionedTable(
            spark, f"{folder}/trips", _SEEN_TRIP_DDL, "block"
        )
        self._marks = BatchTable(spark, f"{folder}/marks", _HIGH_WATERMARK_DDL)
        self._limit_sec = threshold_sec
        self._block_size = block_size

    def read(self) -> DataFrame:
        """Return the late trips detected so far."""
        return self.late.read()

    def transform(self, records: DataFrame) -> DataFrame:
        has_plausible_start = (
            col("start_sec") <= unix_seconds("msg_time") + self._limit_sec
        )
        block = expr(f"msg_offset div {self._block_size:d}").alias("block")
        return (
            filter_dated_trips(parse_valid_trips(records))
            .where(has_plausible_start)
            .select(block, *RECORD_ID, START_CODE_COL, "start_sec")
        )

    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        with cached(batch_df):
            combined_df = batch_df.unionByName(
                self._history_for(batch_df, label), allowMissingColumns=True
            )
            max_exprs = (
                F.max(name).alias(name) for name in ("msg_offset", "start_sec")
            )
            self._trips.append(batch_df, label)
            self._marks.append(
                combined_df.groupBy("block", "msg_partition").agg(*max_exprs), label
            )
            running_max_df = with_max_before(
                combined_df, ["msg_partition"], ["msg_offset"], col("start_sec"), "mark"
            )
            lateness_df = running_max_df.where(isnotnull(START_CODE_COL)).select(
                *RECORD_ID,
                START_CODE_COL,
                timestamp_seconds("start_sec").alias("started_at"),
                timestamp_seconds("mark").alias("high_mark"),
                (col("mark") - col("start_sec")).alias("behind_sec"),
            )
            # New records can only advance a high watermark, so a late trip stays late.
            self.late.upsert(
                lateness_df.where(col("behind_sec") > self._limit_sec), label
            )

    def _history_for(self, batch_df: DataFrame, label: str) -> DataFrame:
        """Return watermarks for blocks that precede all new offsets in their partition, and trips for the rest."""
        watermarks = self._marks.read(self._marks.batches_before(label)[-1:])
        min_offsets = batch_df.groupBy("msg_partition").agg(
            F.min("msg_offset").alias("lowest")
        )
        join_keys = ["block", "msg_partition"]
        affected_blocks = (
            watermarks.join(min_offsets, "msg_partition")
            .where("msg_offset >= lowest")
            .select(*join_keys)
        )
        if not (block_ids := distinct_values(affected_blocks, "block")):
            return watermarks
        trips = Lookup(affected_blocks, join_keys).join(
            self._trips.read(block_ids, before=label), "semi"
        )
        return trips.unionByName(
            watermarks.join(affected_blocks, join_keys, "anti"),
            allowMissingColumns=True,
        )


class StationHeavyHittersJob(MicroBatchJob):
    """Finds the most frequent start stations in a stream using a Misra-Gries summary of at most `counters` rows.

    For N trips in any arrival order, counts never overestimate, and underestimate by at most N / (counters + 1)
    (Agarwal et al., "Mergeable summaries", 2012). An extra row with a null station code stores N.
    """

    def __init__(self, spark: SparkSession, folder: str, counters: int = 2000) -> None:
        super().__init__(spark, folder)
        self._counters = counters
        self._summaries = BatchTable(
            spark, f"{folder}/summaries", f"{START_CODE_COL} int, approx_trips bigint"
        )

    def summary(self) -> DataFrame:
        """Return the latest approximate counts."""
        return self._summaries.read(self._summaries.batches()[-1:])

    def read(self, support_denominator: int = 1000) -> DataFrame:
        """Return the codes guaranteed to have at least 1 / `support_denominator` of all trips, with `total_trips`."""
        summary = self.summary()
        (total,) = collect_aggregates(
            summary.where(isnull(START_CODE_COL)), F.sum("approx_trips")
        )
        heavy_hitters = summary.where(
            isnotnull(START_CODE_COL)
            & (col("approx_trips") * support_denominator >= total)
        )
        return heavy_hitters.withColumn("total_trips", lit(total).cast("long"))

    def transform(self, records: DataFrame) -> DataFrame:
        return parse_valid_trips(records).select(START_CODE_COL)

    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        count = col("approx_trips")
        previous = self._summaries.read(self._summaries.batches_before(label)[-1:])
        increments = batch_df.select(
            explode(array(START_CODE_COL, lit(None))).alias(START_CODE_COL),
            lit(1).alias("approx_trips"),
        )
        merged = (
            previous.unionByName(increments)
            .groupBy(START_CODE_COL)
            .agg(F.sum(count).alias("approx_trips"))
        )

        # Select the total, the retained counters and the next largest count, which is subtracted from each counter.
        row_limit = self._counters + 2
        top_counts = checkpointed(
            merged.orderBy(count.desc(), asc_nulls_first(START_CODE_COL)).limit(
                row_limit
            )
        )
        n_rows, min_count = collect_aggregates(top_counts, F.count("*"), F.min(count))
        decrement = when(
            isnotnull(START_CODE_COL), min_count if n_rows == row_limit else 0
        ).otherwise(0)
        self._summaries.append(
            top_counts.withColumn("approx_trips", count - decrement).where(count > 0),
            label,
        )


class DeliveryReconciliationJob(MicroBatchJob):
    """Reconciles each input trip record against the `output` topic, recording its match count and latency.

    An output matches if it has the same trip and was sent 0 to `within_sec` seconds after the input. Both topics
    are stored by day and each micro-batch rematches the inputs it can affect, so late records are never dropped.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        output: Topic,
        writer_schemas: Sequence[AvroSchema],
        within_sec: int = HOUR_SEC,
    ) -> None:
        super().__init__(spark, folder)
        self._output = output
        self._writers = writer_schemas
        self._within_sec = within_sec
        self._events = PartitionedTable(spark, f"{folder}/events", _EVENT_DDL, "day")
        self._matches = KeyedTable(spark, f"{folder}/matches", _DELIVERY_DDL, RECORD_ID)

    def read(self) -> DataFrame:
        """Return one row per input record, with `n_outputs` and the `delay_ms` to its first output."""
        return self._matches.read()

    def transform(self, records: DataFrame) -> DataFrame:
        """Union both topics into one event stream, in which only input events have a record ID."""
        event_columns = [
            utc_day("msg_time").alias("day"),
            *TRIP_SCHEMA.names,
            unix_micros("msg_time").alias("time_us"),
        ]
        inputs = parse_valid_trips(records).select(*event_columns, *RECORD_ID)
        outputs = extract_trips(
            self._output.read_stream(self.spark, self.paced), self._writers
        ).where("has_trip")
        return inputs.unionByName(
            outputs.select(*event_columns), allowMissingColumns=True
        )

    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        with cached(batch_df):
            self._events.append(batch_df, label)
            events = batch_df.unionByName(self._earlier_in_play(batch_df, label))
            is_input = isnotnull("msg_offset")
            inputs = events.where(is_input)
            outputs = events.where(~is_input)
            matched = with_events_after(
                inputs, outputs, TRIP_SCHEMA.names, "time_us", self._within_sec * MICROS
            )
            delay = expr("(first_event - time_us) div 1000").alias("delay_ms")
            self._matches.upsert(
                matched.select(*RECORD_ID, col("n_events").alias("n_outputs"), delay),
                label,
            )

    def _earlier_in_play(self, batch_df: DataFrame, label: str) -> DataFrame:
        """Load the earlier inputs a micro-batch can affect, and all their outputs, from nearby day partitions."""
        if self._events.labels() == [label]:
            return batch_df.limit(0)
        event_sec = unix_seconds(timestamp_micros("time_us"))
        days = distinct_values(
            batch_df, explode(dates_within(event_sec, self._within_sec))
        )
        # An input whose match window extends beyond these days is too far from any new event to be affected.
        window_days = F.filter(
            dates_within(event_sec, self._within_sec), lambda day: day >= col("day")
        )
        is_complete = isnull("msg_offset") | forall(
            window_days, lambda day: day.isin(list(map(str, days)))
        )
        candidate_events = self._events.read(days, before=label).where(is_complete)
        return Lookup(
            batch_df.select(*TRIP_SCHEMA.names).distinct(), TRIP_SCHEMA.names
        ).join(candidate_events, "semi")


def stream_batch_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the row count and first five output lines for each 10-second batch of a dataset's input topic."""
    job = PreviewLogJob(
        spark,
        generate_scratch_path(spark, "batch-previews"),
        read_table(spark, data_dir, "stations"),
    )
    job.drain(trip_topic(data_dir))
    return job.read()


def stream_late_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the trips in a dataset's input topic that a one-day lateness threshold would drop."""
    job = LateTripsJob(spark, generate_scratch_path(spark, "late-trips"))
    job.drain(trip_topic(data_dir))
    return job.read()


def stream_heavy_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent start stations in a dataset's input topic."""
    job = StationHeavyHittersJob(spark, generate_scratch_path(spark, "heavy-stations"))
    job.drain(trip_topic(data_dir))
    return job.read()


def stream_delivery_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find which trips of a dataset's input topic reached its output topic within an hour."""
    writer_schemas = read_registry(spark, data_dir).family()
    job = DeliveryReconciliationJob(
        spark,
        generate_scratch_path(spark, "delivery-match"),
        enriched_topic(data_dir),
        writer_schemas,
    )
    job.drain(trip_topic(data_dir))
    return job.read()


BATCH_PREVIEWS_SQL = f"""
WITH {sql.STREAMED_TRIPS}
SELECT batch_start, preview_no::INT AS preview_no, n_lines, {sql.PLAIN_LINE} AS msg_value
FROM (SELECT *, count(*) OVER (PARTITION BY batch_start) AS n_lines,
             row_number() OVER (PARTITION BY batch_start ORDER BY msg_partition, msg_offset, row_id) AS preview_no
      FROM streamed_trips JOIN stations {sql.ON_START_CODE})
WHERE preview_no <= 5
"""

LATE_TRIPS_SQL = f"""
WITH {sql.STREAMED_TRIPS}
SELECT *, date_diff('second', started_at, high_mark) AS behind_sec
FROM (SELECT msg_partition, msg_offset, start_station_code, {sql.try_parse_timestamp("start_date")} AS started_at,
             max(started_at) OVER (PARTITION BY msg_partition ORDER BY msg_offset
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_mark
      FROM streamed_trips WHERE started_at <= msg_time + INTERVAL 86400 SECOND)
WHERE behind_sec > 86400
"""
