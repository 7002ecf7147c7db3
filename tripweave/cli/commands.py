"""CLI command handlers. Each handler's docstring is used as its help text."""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tripweave.avro_schemas import AvroSchema
from tripweave.cli.reports import REPORTS
from tripweave.models.anomalies import AnomalyModel, train_anomaly_model
from tripweave.models.duration import train_duration_model
from tripweave.models.membership import MembershipModel, train_membership_model
from tripweave.operators.stations import station_places, station_timezones
from tripweave.plans.compaction import CompactedTrips
from tripweave.plans.loads import Backfill, DistinctTrips, EnrichedTrips
from tripweave.plans.publish import publish_files, publish_missing_lines, publish_sample
from tripweave.plans.station_changes import StationTable
from tripweave.schemas import STATION_UPDATE_DDL, TRIP_ROW_DDL
from tripweave.sources.registry import SchemaRegistry
from tripweave.sources.stations import FolderStationSource
from tripweave.sources.tables import BatchTable, stream_table
from tripweave.sources.text_files import read_lines
from tripweave.sources.topics import (
    ENRICHED_TOPIC,
    TRIP_TOPIC,
    FolderTopic,
    Topic,
    open_topic,
)
from tripweave.streaming import (
    conversion,
    drift,
    mending,
    monitoring,
    routing,
    station_activity,
    station_feed,
)
from tripweave.streaming.catching_up import IncrementalTripLoader
from tripweave.streaming.chain import run_pipeline
from tripweave.streaming.enrichment import PREVIEW_ROWS, EnrichmentJob, EnrichmentConfig
from tripweave.streaming.feeding import LoggedEnrichmentJob
from tripweave.streaming.jobs import StreamJob, stop_gracefully
from tripweave.streaming.outputs import AvroSink, CsvSink, Sink, TableSink
from tripweave.streaming.scoring import ScoringJob
from tripweave.workspace import checkpointed


class Inputs:
    """A command's parsed arguments, with accessors for the data sources they reference."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace) -> None:
        self.spark = spark
        self.args = args

    def required(self, arg_name: str) -> str:
        """Return an argument that only some of a command's jobs require, exiting if it is missing."""
        if (value := getattr(self.args, arg_name)) is None:
            raise SystemExit(f"this job needs --{arg_name}")
        return value

    def input_topic(self) -> Topic:
        return self._topic("topic", TRIP_TOPIC)

    def output_topic(self) -> Topic:
        return self._topic("enriched", ENRICHED_TOPIC)

    def station_folder(self) -> FolderStationSource:
        return FolderStationSource(
            self.spark, self.required("stations"), self.args.station_header
        )

    def stations(self) -> DataFrame:
        return checkpointed(self.station_folder().current())

    def table(self, arg_name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.required(arg_name))

    def update_stream(self) -> DataFrame:
        return stream_table(self.spark, self.required("updates"), STATION_UPDATE_DDL)

    def registry(self) -> SchemaRegistry:
        return SchemaRegistry.read(self.spark, self.required("registry"))

    def schema(self) -> AvroSchema:
        return self.registry().get(self.args.subject, self.args.version)

    def writers(self) -> list[AvroSchema]:
        return self.registry().family()

    def membership_model(self) -> MembershipModel:
        return MembershipModel(
            self.spark, self.required("model"), station_places(self.stations())
        )

    def anomaly_model(self) -> AnomalyModel:
        stations_df = self.stations()
        return AnomalyModel(
            self.spark,
            self.required("model"),
            station_places(stations_df),
            station_timezones(stations_df),
        )

    def run(self, job: StreamJob) -> None:
        """Run a streaming job until the input topic is drained, the query fails, or `--stop-after` elapses."""
        query = job.start(self.input_topic(), self.args.every)
        if self.args.stop_after is None:
            query.awaitTermination()
        elif not query.awaitTermination(self.args.stop_after):
            stop_gracefully(query)
            return
        job.finish()

    def deliver(self, result_df: DataFrame) -> None:
        """Write the result as Parquet to `--out` if set; otherwise show its first rows."""
        if self.args.out:
            result_df.write.parquet(self.args.out)
        else:
            result_df.show(truncate=False)

    def _topic(self, arg_name: str, default_name: str) -> Topic:
        address = self.required(arg_name)
        options = dict(self.args.kafka)
        return open_topic(
            address,
            default_name,
            self.args.max_per_trigger,
            self.args.partitions,
            options,
        )


OUTPUTS: dict[str, Callable[[Inputs], Sink]] = {
    "csv": lambda inputs: CsvSink(inputs.output_topic(), inputs.schema()),
    "avro": lambda inputs: AvroSink(inputs.output_topic(), inputs.schema()),
    "table": lambda inputs: TableSink(BatchTable(inputs.spark, inputs.args.enriched)),
}

TRAINERS = {
    "duration": train_duration_model,
    "membership": train_membership_model,
    "anomalies": train_anomaly_model,
}

STORED_TABLES = {
    "backfill": Backfill,
    "compact": CompactedTrips,
    "merge-files": DistinctTrips,
    "merge-stations": StationTable,
    "refresh": EnrichedTrips,
}

# Maps each streaming job name to its class and a factory for the constructor arguments after the session and folder.
STREAMS: dict[str, tuple[type[StreamJob], Callable[[Inputs], list]]] = {
    "archive": (routing.TextArchiveJob, lambda inputs: []),
    "dead-letters": (routing.DeadLetterRoutingJob, lambda inputs: []),
    "dedupe": (routing.DeduplicationJob, lambda inputs: []),
    "mend": (mending.DeadLetterRepairJob, lambda inputs: [inputs.input_topic()]),
    "to-avro": (
        conversion.AvroConversionJob,
        lambda inputs: [inputs.output_topic(), inputs.schema()],
    ),
    "upgrade": (
        conversion.SchemaUpgradeJob,
        lambda inputs: [inputs.output_topic(), inputs.schema(), inputs.writers()],
    ),
    "as-of": (
        station_feed.AsOfEnrichmentJob,
        lambda inputs: [inputs.stations(), inputs.table("updates", STATION_UPDATE_DDL)],
    ),
    "park": (
        station_feed.UnmatchedTripBufferJob,
        lambda inputs: [inputs.stations(), inputs.update_stream()],
    ),
    "catch-up": (
        IncrementalTripLoader,
        lambda inputs: [inputs.required("files"), inputs.stations()],
    ),
    "hourly": (
        station_activity.HourlyDeparturesJob,
        lambda inputs: [inputs.stations()],
    ),
    "balance": (station_activity.StationBalanceJob, lambda inputs: [inputs.stations()]),
    "load": (station_activity.SystemLoadJob, lambda inputs: [inputs.stations()]),
    "bursts": (station_activity.StationBurstsJob, lambda inputs: []),
    "preview": (monitoring.PreviewLogJob, lambda inputs: [inputs.stations()]),
    "late": (monitoring.LateTripsJob, lambda inputs: []),
    "heavy": (monitoring.StationHeavyHittersJob, lambda inputs: []),
    "delivery": (
        monitoring.DeliveryReconciliationJob,
        lambda inputs: [inputs.output_topic(), inputs.writers()],
    ),
    "drift": (
        drift.DurationDriftJob,
        lambda inputs: [inputs.table("trips", TRIP_ROW_DDL), inputs.stations()],
    ),
    "membership": (ScoringJob, lambda inputs: [inputs.membership_model()]),
    "anomalies": (ScoringJob, lambda inputs: [inputs.anomaly_model()]),
}


def publish(inputs: Inputs) -> None:
    """Publish the lines of trip files to the input topic."""
    args = inputs.args
    audit_table = BatchTable(inputs.spark, args.audit) if args.audit else None
    options = {"skip_header": not args.no_header, "total_order": args.total_order}
    publish_files(
        inputs.spark,
        args.files,
        inputs.input_topic(),
        audit_table,
        args.batch_size,
        **options,
    )


def republish(inputs: Inputs) -> None:
    """Publish only the trip file lines missing from the input topic, for example after a failed publish."""
    topic = inputs.input_topic()
    publish_missing_lines(
        read_lines(inputs.spark, inputs.args.files), topic.read(inputs.spark), topic
    )


def sample(inputs: Inputs) -> None:
    """Write the first lines of the latest month's files to a folder and publish them."""
    args = inputs.args
    lines_df = read_lines(inputs.spark, args.files)
    publish_sample(
        lines_df, args.out, inputs.input_topic(), args.size, args.batch_size, args.pause
    )


def feed(inputs: Inputs) -> None:
    """Publish trip files in batches to a running enrichment job via folder-backed topics, and show its batch log."""
    spark = inputs.spark
    job_folder = inputs.args.job_folder
    trip_topic, enriched_topic = (
        FolderTopic.create(spark, f"{job_folder}/{name}", name)
        for name in (TRIP_TOPIC, ENRICHED_TOPIC)
    )
    lines_df = read_lines(spark, inputs.args.files, skip_header=True)
    batch_log_df = LoggedEnrichmentJob(
        spark, job_folder, inputs.stations(), enriched_topic
    ).feed(lines_df, trip_topic, inputs.args.batch_size)
    inputs.deliver(batch_log_df.orderBy("batch_no"))


def enrich(inputs: Inputs) -> None:
    """Enrich the trip stream with station data and publish CSV lines or Avro messages."""
    args = inputs.args
    config = EnrichmentConfig(
        join=args.join,
        on_malformed=args.on_malformed,
        batch_seconds=args.batch_seconds,
        preview_rows=args.preview,
        show_previews=True,
    )
    job = EnrichmentJob(
        inputs.spark,
        args.job_folder,
        inputs.station_folder(),
        OUTPUTS[args.format](inputs),
        config,
    )
    if args.replay:
        job.rewind()
    inputs.run(job)


def chain(inputs: Inputs) -> None:
    """Run the pipeline once: publish trip files, enrich them to Avro, and show the decoded records."""
    decoded_df = run_pipeline(
        inputs.spark,
        inputs.args.job_folder,
        trip_folder=inputs.args.files,
        stations=inputs.station_folder(),
        trips=inputs.input_topic(),
        enriched=inputs.output_topic(),
        registry=inputs.registry(),
        subject=inputs.args.subject,
        version_no=inputs.args.version,
    )
    decoded_df.show(PREVIEW_ROWS)


def follow(inputs: Inputs) -> None:
    """Run the selected streaming job on a topic, and show or save its result when it stops."""
    job_cls, build_args = STREAMS[inputs.args.job]
    job = job_cls(inputs.spark, inputs.args.job_folder, *build_args(inputs))
    inputs.run(job)
    inputs.deliver(job.read())


def backfill(inputs: Inputs) -> None:
    """Enrich trip files into a table partitioned by start date, overwriting all or selected partitions."""
    Backfill(inputs.spark, inputs.args.table).run(
        inputs.args.files, inputs.stations(), inputs.args.days
    )


def compact(inputs: Inputs) -> None:
    """Compact the rows added by `enrich --format table` since the last run into large files partitioned by day."""
    args = inputs.args
    CompactedTrips(inputs.spark, args.table).compact(
        BatchTable(inputs.spark, args.enriched), args.rows_per_file
    )


def merge_files(inputs: Inputs) -> None:
    """Merge new files from a folder into a table of deduplicated trips."""
    DistinctTrips(inputs.spark, inputs.args.table).merge_folder(inputs.args.files)


def refresh(inputs: Inputs) -> None:
    """Refresh an enriched trips table from a station export, and optionally load more trips."""
    table = EnrichedTrips(inputs.spark, inputs.args.table)
    stations_df = inputs.stations()
    table.refresh(stations_df)
    if inputs.args.trips:
        table.load(inputs.table("trips", TRIP_ROW_DDL), stations_df)


def merge_stations(inputs: Inputs) -> None:
    """Merge a change feed into the current stations table, optionally loading a station export first."""
    table = StationTable(inputs.spark, inputs.args.table)
    if inputs.args.stations:
        table.load(inputs.stations())
    table.merge(inputs.table("updates", STATION_UPDATE_DDL))


def export(inputs: Inputs) -> None:
    """Show or save the current rows of a table maintained by a backfill, compaction, merge or refresh."""
    inputs.deliver(
        STORED_TABLES[inputs.args.kept_by](inputs.spark, inputs.args.table).read()
    )


def train(inputs: Inputs) -> None:
    """Train a model on a table of trips, and save it."""
    TRAINERS[inputs.args.kind](
        inputs.table("trips", TRIP_ROW_DDL),
        station_places(inputs.stations()),
        inputs.args.model,
    )


def report(inputs: Inputs) -> None:
    """Run a report on a dataset, and show or save its result."""
    inputs.deliver(REPORTS[inputs.args.name](inputs.spark, inputs.args.data))
