"""Streaming results must not depend on micro-batch boundaries or retries."""

import pytest

from tests.comparison import assert_matches_sql
from tests.made_up import (
    REGISTRY,
    deliver,
    split_into_three_batches,
    generate_fuzz_tables,
)
from tripweave.schemas import STATION_UPDATE_DDL
from tripweave.sources.dataset import read_table
from tripweave.sources.tables import stream_table
from tripweave.sources.topics import FolderTopic
from tripweave.streaming import (
    conversion,
    drift,
    monitoring,
    routing,
    station_activity,
    station_feed,
)

TABLES = generate_fuzz_tables()


@pytest.fixture
def topic(inbox):
    return deliver(inbox, *split_into_three_batches(TABLES["trip_topic"]))


@pytest.mark.parametrize(
    ("kind", "tables", "statement"),
    [
        (drift.DurationDriftJob, ["trips", "stations"], drift.DURATION_DRIFT_SQL),
        (monitoring.LateTripsJob, [], monitoring.LATE_TRIPS_SQL),
        (monitoring.PreviewLogJob, ["stations"], monitoring.BATCH_PREVIEWS_SQL),
        (routing.DeadLetterRoutingJob, [], routing.DEAD_LETTERS_SQL),
        (
            station_activity.HourlyDeparturesJob,
            ["stations"],
            station_activity.HOURLY_DEPARTURES_SQL,
        ),
        (station_activity.StationBurstsJob, [], station_activity.STATION_BURSTS_SQL),
        (
            station_activity.SystemLoadJob,
            ["stations"],
            station_activity.SYSTEM_LOAD_SQL,
        ),
        (
            station_feed.AsOfEnrichmentJob,
            ["stations", "station_updates"],
            station_feed.TRIPS_AS_OF_SQL,
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_three_micro_batches_match_batch_query(
    spark, odd_dir, folder, topic, drain_with_retry, kind, tables, statement
):
    job = kind(spark, folder, *(read_table(spark, odd_dir, name) for name in tables))
    drain_with_retry(job, topic)
    assert_matches_sql(job.read(), odd_dir, statement)


@pytest.mark.parametrize("order", [(2, 1, 0), (0, 2, 1)])
def test_late_trips_are_independent_of_file_order(
    spark, odd_dir, folder, inbox, drain_with_retry, order
):
    job = monitoring.LateTripsJob(spark, folder, block_size=64)
    batches = split_into_three_batches(TABLES["trip_topic"])
    drain_with_retry(job, deliver(inbox, *(batches[i] for i in order)), failing_batch=3)
    assert_matches_sql(job.read(), odd_dir, monitoring.LATE_TRIPS_SQL)


def test_archive_job_appends_only_new_records_after_restart(
    spark, odd_dir, folder, inbox
):
    for batch in split_into_three_batches(TABLES["trip_topic"]):
        routing.TextArchiveJob(spark, folder).drain(deliver(inbox, batch))
    assert_matches_sql(
        routing.TextArchiveJob(spark, folder).read(), odd_dir, routing.TEXT_ARCHIVE_SQL
    )


def test_each_record_is_converted_or_quarantined_exactly_once(
    spark, odd_dir, folder, inbox, drain_with_retry
):
    target = FolderTopic(f"{folder}/topic", "enriched_trip")
    job = conversion.AvroConversionJob(
        spark, folder, target, REGISTRY.get("enriched_trip-value", 1)
    )
    drain_with_retry(
        job, deliver(inbox, *split_into_three_batches(TABLES["enriched_topic"]))
    )
    assert_matches_sql(job.read(), odd_dir, conversion.CONVERTED_TOPIC_SQL)
    assert job.read().count() + job.set_aside.read().count() == len(
        TABLES["enriched_topic"]
    )


def test_buffered_trips_survive_restart_and_are_released_exactly_once(
    spark, odd_dir, folder, tmp_path, drain_with_retry
):
    topic_dir = tmp_path / "topic"
    updates_dir = tmp_path / "feed"
    updates_dir.mkdir()

    def make_buffer_job():
        updates_df = stream_table(
            spark, str(updates_dir), STATION_UPDATE_DDL, maxFilesPerTrigger=1
        )
        return station_feed.UnmatchedTripBufferJob(
            spark, folder, read_table(spark, odd_dir, "stations"), updates_df
        )

    first_batch, *later_batches = split_into_three_batches(TABLES["trip_topic"])
    make_buffer_job().drain(deliver(topic_dir, first_batch))
    job = make_buffer_job()
    assert job.waiting().count() > 0
    assert job.released.read().isEmpty()

    deliver(
        updates_dir,
        *split_into_three_batches(TABLES["station_updates"], by_column=0),
        layout="station_updates",
    )
    drain_with_retry(job, deliver(topic_dir, *later_batches), failing_batch=1)
    assert_matches_sql(job.read(), odd_dir, station_feed.BUFFERED_TRIPS_SQL)
