"""Streaming enrichment: read trips from a topic, join them to stations and publish the result."""

import logging
from contextlib import nullcontext
from dataclasses import dataclass, replace
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, current_timestamp, struct
from pyspark.sql.streaming import StreamingQuery

from tripweave.functions.dates import floor_timestamp
from tripweave.operators.joins import KeyJoin, PositionJoin
from tripweave.operators.lines import (
    DEAD_LETTER_DDL,
    select_dead_letters,
    is_well_formed,
    parse_trip_records,
    select_valid_trips,
)
from tripweave.operators.lookup import Lookup
from tripweave.operators.rows import first_per_key, top_per_key
from tripweave.schemas import RECORD_ID
from tripweave.sources import filesystem
from tripweave.sources.stations import StationSource
from tripweave.sources.tables import BatchTable
from tripweave.sources.topics import Topic
from tripweave.streaming.intervals import IntervalBuffer
from tripweave.streaming.jobs import MicroBatchJob
from tripweave.streaming.outputs import Sink
from tripweave.workspace import cached, checkpointed

PREVIEW_ROWS = 5

_BATCH_REPORT_DDL = f"batch_start timestamp, n_records bigint, n_malformed bigint, offender struct<{DEAD_LETTER_DDL}>"

logger = logging.getLogger(__name__)


class Join(StrEnum):
    """How trips are joined to stations."""

    KEY = "key"  # inner join on the start station code
    KEY_LEFT = (
        "key-left"  # left join on the start station code, keeping unmatched trips
    )
    POSITION = "position"  # join the i-th trip of a batch to the i-th station


class OnMalformed(StrEnum):
    """How to handle a record that cannot be parsed as a trip."""

    SET_ASIDE = "set-aside"  # dead-letter the record and process the rest of its batch
    FAIL_BATCH = (
        "fail-batch"  # publish nothing from its batch and continue with later batches
    )
    STOP = "stop"  # stop the stream before publishing its micro-batch


@dataclass(frozen=True, kw_only=True)
class EnrichmentConfig:
    """Configuration for trip enrichment.

    By default, a batch contains all records pending at a trigger, up to the topic's `max_per_trigger`. With
    `batch_seconds`, it is a tumbling window of that length over message time, and may span micro-batches or runs.
    """

    join: Join = Join.KEY
    on_malformed: OnMalformed = OnMalformed.SET_ASIDE
    batch_seconds: int | None = None
    preview_rows: int = 0
    show_previews: bool = False


class MalformedRecordError(ValueError):
    """Raised when a malformed record is encountered under the `STOP` policy."""


class EnrichmentJob(MicroBatchJob):
    """Parses trips from a topic, joins them to the current stations, and writes the result to `output`.

    Its side tables are `malformed`, `misfits` (rows rejected by the sink), `previews` (the first rows
    of each batch) and, under the `FAIL_BATCH` policy, `batch_reports`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stations: StationSource,
        output: Sink,
        config: EnrichmentConfig = EnrichmentConfig(),
    ) -> None:
        super().__init__(spark, folder)
        # Cluster size must never affect the join results or which records fail together.
        is_batch_sensitive = (
            config.join == Join.POSITION
            or config.on_malformed == OnMalformed.FAIL_BATCH
        )
        self.paced = bool(config.batch_seconds) or not is_batch_sensitive
        self.malformed = BatchTable(spark, f"{folder}/malformed", DEAD_LETTER_DDL)
        self.misfits = BatchTable(spark, f"{folder}/misfits")
        self.previews = BatchTable(spark, f"{folder}/previews")
        self.batch_reports = BatchTable(
            spark, f"{folder}/batch_reports", _BATCH_REPORT_DDL
        )
        self._stations = stations
        self._output = output
        self._rules = replace(
            config,
            join=Join(config.join),
            on_malformed=OnMalformed(config.on_malformed),
        )
        self._list_in_force: DataFrame | None = None
        self._join: KeyJoin | PositionJoin | None = None

    def start(self, source: Topic, every_sec: float | None = None) -> StreamingQuery:
        if self._rules.batch_seconds and every_sec is not None:
            raise ValueError(
                "batches by send time need a run that finishes the pending work and stops"
            )
        return super().start(source, every_sec)

    def finish(self) -> None:
        """Publish the time-windowed batches, which the streaming query only buffers."""
        if self._rules.batch_seconds:
            self._intervals().release(self._publish_intervals, self._withdraw)

    def rewind(self) -> None:
        """Make the next run replay from the earliest record, which appends all output again."""
        filesystem.make_folder(
            self.spark, f"{self.folder}/progress/{self._pass_no() + 1}"
        )

    def transform(self, records: DataFrame) -> DataFrame:
        if self._rules.batch_seconds:
            return records
        return parse_trip_records(records).withColumn(
            "batch_start", current_timestamp()
        )

    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        if self._rules.batch_seconds:
            self._intervals().take_in(batch_df, label)
        else:
            self._publish(batch_df, label)

    def _publish_intervals(self, records: DataFrame, label: str) -> None:
        batch_start = floor_timestamp("msg_time", self._rules.batch_seconds)
        self._publish(
            parse_trip_records(records).withColumn("batch_start", batch_start), label
        )

    def _publish(self, batch_df: DataFrame, label: str) -> None:
        join = self._current_join()
        with cached(batch_df):
            joined_df = join.pair(self._admitted_trips(batch_df, label))
            # Recomputing a broadcast join is cheaper than caching its result; recomputing a shuffle join is not.
            with nullcontext() if join.is_cheap_to_repeat else cached(joined_df):
                valid_df, rejected_df = self._output.admit(joined_df)
                self._output.write(valid_df, label)
                self.misfits.append_any(rejected_df, label)
                if self._rules.preview_rows:
                    self._preview(valid_df, label)
            self._after_publishing(batch_df, label)
        logger.info("published %s", label)

    def _after_publishing(self, parsed_df: DataFrame, label: str) -> None:
        """Hook for subclasses to inspect a published batch while its records are still cached."""

    def _withdraw(self, label: str) -> bool:
        if not self._output.withdraw(self.spark, label):
            return False
        for table in (self.malformed, self.misfits, self.previews, self.batch_reports):
            table.withdraw(label)
        return True

    def _intervals(self) -> IntervalBuffer:
        return IntervalBuffer(
            self.spark,
            f"{self.folder}/intervals/{self._pass_no()}",
            self._rules.batch_seconds,
        )

    def _pass_no(self) -> int:
        pass_dirs = filesystem.list_names(self.spark, f"{self.folder}/progress")
        return max((int(name) for name in pass_dirs if name.isdigit()), default=1)

    def _progress_folder(self) -> str:
        return f"{self.folder}/progress/{self._pass_no()}"

    def _current_join(self) -> KeyJoin | PositionJoin:
        """Return a join over a snapshot of the current stations, so a batch is unaffected by concurrent updates."""
        stations = self._stations.current()
        if stations is not self._list_in_force:
            logger.info("taking up a new station list")
            snapshot_df = checkpointed(self._output.prepare_stations(stations))
            if self._rules.join == Join.POSITION:
                self._join = PositionJoin(
                    snapshot_df,
                    RECORD_ID,
                    ["batch_start"] if self._rules.batch_seconds else [],
                )
            else:
                self._join = KeyJoin(
                    snapshot_df,
                    "left" if self._rules.join == Join.KEY_LEFT else "inner",
                )
            self._list_in_force = stations
        return self._join

    def _admitted_trips(self, parsed_df: DataFrame, label: str) -> DataFrame:
        trips = select_valid_trips(parsed_df)
        dead_letters = select_dead_letters(parsed_df)
        if self._rules.on_malformed == OnMalformed.STOP:
            if record := dead_letters.first():
                location = (
                    f"partition {record.msg_partition}, offset {record.msg_offset}"
                )
                raise MalformedRecordError(f"{location}: {record.reason}")
            return trips
        self.malformed.append_any(dead_letters, label)
        if self._rules.on_malformed == OnMalformed.SET_ASIDE:
            return trips
        self.batch_reports.append(_build_batch_report(parsed_df), label)
        failed_batches = (
            self.batch_reports.read_batch(label)
            .where(col("n_malformed") > 0)
            .select("batch_start")
        )
        return Lookup(failed_batches, ["batch_start"]).join(trips, "anti")

    def _preview(self, valid_df: DataFrame, label: str) -> None:
        num_rows = self._rules.preview_rows
        if self._rules.batch_seconds:
            preview_df = top_per_key(valid_df, ["batch_start"], RECORD_ID, num_rows)
        else:
            preview_df = valid_df.limit(num_rows)
        self.previews.append(self._output.as_written(preview_df, "batch_start"), label)
        if self._rules.show_previews:
            self.previews.read_batch(label).show(num_rows, truncate=False)


def _build_batch_report(parsed_df: DataFrame) -> DataFrame:
    """Return total and malformed record counts per batch, with the first malformed record as `offender`."""
    counts = parsed_df.groupBy("batch_start").agg(
        count("*").alias("n_records"), count_if(~is_well_formed()).alias("n_malformed")
    )
    first_errors = first_per_key(
        select_dead_letters(parsed_df, "batch_start"), ["batch_start"], RECORD_ID
    )
    error_details = first_errors.select(
        "batch_start",
        struct(*first_errors.drop("batch_start").columns).alias("offender"),
    )
    return counts.join(error_details, "batch_start", "left")
