"""Tests for streaming enrichment, using synthetic records, some deliberately malformed."""

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from tests.brute_force import encode_avro_frame
from tests.comparison import assert_same_rows, collect_rows
from tests.made_up import (
    REGISTRY,
    deliver,
    make_df,
    line,
    timestamp_at,
    with_row_ids,
    make_topic_record,
    station,
    trip,
    write_files,
)
from tripweave.operators.lookup import BROADCAST_LIMIT
from tripweave.schemas import ENRICHED_SCHEMA
from tripweave.sources import topics
from tripweave.sources.stations import StaticStationSource, FolderStationSource
from tripweave.sources.tables import BatchTable
from tripweave.sources.topics import FolderTopic, KafkaTopic
from tripweave.streaming.enrichment import (
    EnrichmentJob,
    Join,
    OnMalformed,
    EnrichmentConfig,
)
from tripweave.streaming.jobs import stop_gracefully
from tripweave.streaming.outputs import AvroSink, CsvSink, TableSink

ALPHA = station(1, "Alpha")
BETA = (*station(2, "Beta")[:-1], None)
GAMMA = station(3, "Gamma, North")
NO_STATION = (None,) * 8
TRIPS = [trip(code, at=60 * i) for i, code in enumerate([1, 3, 99, 1])]
RECORDS = [make_topic_record(offset, fields) for offset, fields in enumerate(TRIPS)]


@pytest.fixture
def stations(spark):
    return StaticStationSource(
        make_df(spark, "stations", with_row_ids([ALPHA, BETA, GAMMA]))
    )


@pytest.fixture
def target(tmp_path):
    return FolderTopic(str(tmp_path / "enriched"), "enriched_trip")


@pytest.fixture
def csv_job(spark, folder, stations, target):
    sink = CsvSink(target, REGISTRY.get("enriched_trip-value", 1))
    return lambda **config: EnrichmentJob(
        spark, folder, stations, sink, EnrichmentConfig(**config)
    )


def assert_published(spark, target, pairs):
    expected = [
        (None, line(TRIPS[trip_index], station_fields).encode())
        for trip_index, station_fields in pairs
    ]
    assert_same_rows(target.read(spark).select("msg_key", "msg_value"), expected)


@pytest.mark.parametrize(
    ("join", "deliveries", "pairs"),
    [
        (Join.KEY, [RECORDS], [(0, ALPHA), (1, GAMMA), (3, ALPHA)]),
        (
            Join.KEY_LEFT,
            [RECORDS],
            [(0, ALPHA), (1, GAMMA), (2, NO_STATION), (3, ALPHA)],
        ),
        (Join.POSITION, [RECORDS[::-1]], [(0, ALPHA), (1, BETA), (2, GAMMA)]),
        (
            Join.POSITION,
            [RECORDS[:2], RECORDS[2:]],
            [(0, ALPHA), (1, BETA), (2, ALPHA), (3, BETA)],
        ),
    ],
)
def test_each_join_mode_publishes_joined_rows_as_unkeyed_csv(
    spark, csv_job, inbox, target, join, deliveries, pairs
):
    csv_job(join=join).drain(deliver(inbox, *deliveries))
    assert_published(spark, target, pairs)


@pytest.mark.parametrize(("join", "second"), [(Join.KEY, GAMMA), (Join.POSITION, BETA)])
def test_join_result_is_unchanged_above_broadcast_limit(
    spark, configure, csv_job, inbox, target, join, second
):
    configure({BROADCAST_LIMIT: "500"})
    csv_job(join=join).drain(deliver(inbox, RECORDS[:2]))
    assert_published(spark, target, [(0, ALPHA), (1, second)])


def test_send_time_batches_are_independent_of_micro_batch_boundaries(
    spark, csv_job, inbox, target
):
    first_batch = [
        make_topic_record(0, TRIPS[0], sent=9.9, partition=1),
        make_topic_record(1, TRIPS[1], sent=10, partition=1),
    ]
    job = csv_job(join=Join.POSITION, batch_seconds=10, preview_rows=1)
    job.drain(
        deliver(
            inbox,
            first_batch,
            [make_topic_record(5, b"takes no number"), make_topic_record(6, TRIPS[2])],
        )
    )

    assert_published(spark, target, [(2, ALPHA), (0, BETA), (1, ALPHA)])
    assert_same_rows(
        job.previews.read(),
        [
            (timestamp_at(0), line(TRIPS[2], ALPHA)),
            (timestamp_at(10), line(TRIPS[1], ALPHA)),
        ],
    )
    assert_same_rows(
        job.malformed.read().select("msg_offset", "msg_value"),
        [(5, b"takes no number")],
    )


def test_interval_split_across_runs_and_retry_matches_single_batch(
    spark, csv_job, inbox, target, drain_with_retry
):
    job = csv_job(join=Join.POSITION, batch_seconds=10)
    drain_with_retry(
        job,
        deliver(
            inbox,
            [make_topic_record(0, TRIPS[0], sent=1)],
            [make_topic_record(1, TRIPS[1], sent=11)],
        ),
    )
    job.drain(deliver(inbox, [make_topic_record(2, TRIPS[2], sent=2)]))
    assert_published(spark, target, [(0, ALPHA), (2, BETA), (1, ALPHA)])

    existing_rows = collect_rows(target.read(spark))
    job.drain(deliver(inbox, [make_topic_record(3, TRIPS[3], sent=21)]))
    assert_published(spark, target, [(0, ALPHA), (2, BETA), (1, ALPHA), (3, ALPHA)])
    assert set(existing_rows) < set(collect_rows(target.read(spark)))


def test_publishes_backlog_in_checkpointed_steps_of_whole_intervals(
    spark, csv_job, inbox, target, monkeypatch
):
    original_append, labels = FolderTopic.append, []

    def append_and_fail_once(topic, messages, label):
        original_append(topic, messages, label)
        labels.append(label[-5:])
        if len(labels) == 2:
            raise ConnectionError

    monkeypatch.setattr("tripweave.streaming.intervals.paced_records", lambda _: 1)
    monkeypatch.setattr(FolderTopic, "append", append_and_fail_once)
    job = csv_job(join=Join.POSITION, batch_seconds=10)
    with pytest.raises(ConnectionError):
        job.drain(
            deliver(
                inbox,
                [
                    make_topic_record(offset, TRIPS[offset], sent_sec)
                    for offset, sent_sec in enumerate([1, 2, 11])
                ],
            )
        )
    job.drain(deliver(inbox, [make_topic_record(3, TRIPS[3], sent=12)]))
    assert labels == ["step1", "step2", "step2"]
    assert_published(spark, target, [(0, ALPHA), (1, BETA), (2, ALPHA), (3, BETA)])


def test_interval_fails_atomically_and_is_reported_once_across_runs(
    spark, csv_job, inbox, target
):
    job = csv_job(on_malformed=OnMalformed.FAIL_BATCH, batch_seconds=10)
    job.drain(
        deliver(
            inbox,
            [
                make_topic_record(0, b"cut", sent=1),
                make_topic_record(1, TRIPS[1], sent=11),
                make_topic_record(2, TRIPS[3], sent=21),
            ],
        )
    )
    job.drain(
        deliver(
            inbox,
            [make_topic_record(3, TRIPS[0], sent=2)],
            [make_topic_record(4, b"cut", sent=12)],
        )
    )
    assert_published(spark, target, [(3, ALPHA)])
    reports_df = job.batch_reports.read().select(
        "batch_start", "n_records", "n_malformed"
    )
    assert_same_rows(
        reports_df,
        [(timestamp_at(0), 2, 1), (timestamp_at(10), 2, 1), (timestamp_at(20), 1, 0)],
    )


def test_kafka_sink_raises_on_late_records_for_published_interval(
    spark, folder, stations, inbox, monkeypatch
):
    monkeypatch.setattr(KafkaTopic, "append", lambda *_: None)
    job = EnrichmentJob(
        spark,
        folder,
        stations,
        CsvSink(KafkaTopic("a:9092", "out")),
        EnrichmentConfig(batch_seconds=10),
    )
    job.drain(deliver(inbox, RECORDS[:1]))
    with pytest.raises(RuntimeError, match="cannot take back"):
        job.drain(deliver(inbox, RECORDS[1:]))


@pytest.mark.parametrize("bytes_per_core", [1, 2**28])
def test_rate_limit_does_not_affect_which_trips_fail(
    spark, csv_job, inbox, target, monkeypatch, bytes_per_core
):
    monkeypatch.setattr(topics, "_PACED_BYTES_PER_CORE", bytes_per_core)
    job = csv_job(on_malformed=OnMalformed.FAIL_BATCH)
    job.drain(
        replace(
            deliver(inbox, RECORDS[:1], [make_topic_record(1, b"cut")]),
            max_per_trigger=None,
        )
    )
    assert_published(spark, target, [])
    assert_same_rows(
        job.batch_reports.read().select("n_records", "n_malformed"), [(2, 1)]
    )


def test_join_positions_reset_on_each_live_trigger(spark, csv_job, inbox, target):
    deliveries = (
        deliver(inbox, records) for records in (RECORDS[:1], RECORDS[1:3], RECORDS[3:])
    )
    csv_job(join=Join.POSITION).keep_up_with(
        deliveries, replace(deliver(inbox), max_per_trigger=None), every_sec=0.1
    )
    assert_published(spark, target, [(0, ALPHA), (1, ALPHA), (2, BETA), (3, ALPHA)])


def test_live_stream_rejects_send_time_batching(csv_job, inbox):
    with pytest.raises(ValueError, match="pending work"):
        csv_job(batch_seconds=10).start(deliver(inbox), every_sec=10)


def test_quarantines_rows_that_violate_strict_schema(
    spark, folder, stations, inbox, target
):
    schema = REGISTRY.get("enriched_trip_strict-value", 1)
    job = EnrichmentJob(
        spark,
        folder,
        stations,
        AvroSink(target, schema),
        EnrichmentConfig(join=Join.POSITION),
    )
    job.drain(deliver(inbox, RECORDS))

    valid_records = [
        dict(zip(ENRICHED_SCHEMA.names, row, strict=True))
        for row in (TRIPS[0] + ALPHA, TRIPS[2] + GAMMA)
    ]
    typed_records = [
        {**fields, "short_name": int(fields["short_name"])} for fields in valid_records
    ]
    expected_frames = [
        (encode_avro_frame(schema.schema_id, schema.schema_json, fields),)
        for fields in typed_records
    ]
    assert_same_rows(target.read(spark).select("msg_value"), expected_frames)
    rejected_df = job.misfits.read().select("name", "reason")
    assert collect_rows(rejected_df) == [
        ("Beta", f"{schema} needs a valid value in capacity")
    ]


def test_restart_adds_no_duplicates_and_rewind_republishes_all_records(
    spark, csv_job, inbox, target, drain_with_retry
):
    topic = deliver(inbox, RECORDS[:1], RECORDS[1:])
    pairs = [(0, ALPHA), (1, GAMMA), (3, ALPHA)]
    drain_with_retry(csv_job(), topic)
    job = csv_job()
    job.drain(topic)
    assert_published(spark, target, pairs)

    job.rewind()
    job.drain(topic)
    assert_published(spark, target, pairs * 2)


def test_failed_batch_publishes_nothing_and_reports_malformed_record(
    spark, csv_job, inbox, target
):
    job = csv_job(on_malformed=OnMalformed.FAIL_BATCH)
    job.drain(
        deliver(
            inbox,
            [RECORDS[0], make_topic_record(1, None), make_topic_record(2, b"cut,1")],
            RECORDS[3:],
        )
    )
    assert_published(spark, target, [(3, ALPHA)])
    reports_df = job.batch_reports.read().select(
        "n_records", "n_malformed", "offender.msg_offset"
    )
    assert_same_rows(reports_df, [(3, 2, 1), (1, 0, None)])


def test_stop_policy_fails_stream_on_first_malformed_record(
    spark, csv_job, inbox, target
):
    with pytest.raises(StreamingQueryException, match="partition 0, offset 2"):
        csv_job(on_malformed=OnMalformed.STOP).drain(
            deliver(inbox, RECORDS[:1], [RECORDS[1], make_topic_record(2, b"cut,1")])
        )
    assert_published(spark, target, [(0, ALPHA)])


@pytest.mark.parametrize("name", ["a.csv", "town/a.csv"])
def test_live_stream_reloads_station_export_without_restart(
    spark, folder, inbox, tmp_path, name
):
    export_dir = tmp_path / "stations"
    table = BatchTable(spark, str(tmp_path / "trips"))
    (export_dir / "town").mkdir(parents=True)
    stations = FolderStationSource(
        spark, write_files(export_dir, {name: [line(station(1, "before"))]})
    )
    query = EnrichmentJob(spark, folder, stations, TableSink(table)).start(
        deliver(inbox, RECORDS[:1]), every_sec=0.1
    )
    try:
        query.processAllAvailable()
        write_files(export_dir, {name: [line(station(1, "afterwards"))]})
        deliver(inbox, RECORDS[3:])
        while len(table.batches()) < 2:
            query.processAllAvailable()
    finally:
        stop_gracefully(query)
    assert_same_rows(
        table.read().select("msg_offset", "name"), [(0, "before"), (3, "afterwards")]
    )
