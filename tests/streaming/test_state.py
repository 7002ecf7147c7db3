"""Tests for stateful streaming jobs, checked against plain Python reference implementations."""

import datetime
import random
from collections import Counter, defaultdict

import pytest

from tests import brute_force
from tests.comparison import assert_same_rows, collect_rows
from tests.made_up import (
    REGISTRY,
    deliver,
    make_df,
    split_into_three_batches,
    timestamp_at,
    with_row_ids,
    generate_fuzz_tables,
    make_topic_record,
    station,
    trip,
)
from tripweave.functions.dates import DAY_SEC
from tripweave.streaming.monitoring import (
    DeliveryReconciliationJob,
    StationHeavyHittersJob,
    LateTripsJob,
    stream_delivery_match,
    stream_heavy_stations,
)
from tripweave.streaming.routing import DeduplicationJob, stream_dedupe_trips
from tripweave.streaming.station_activity import (
    StationBalanceJob,
    StationBurstsJob,
    SystemLoadJob,
)


def assert_each_trip_once(result_df, data_dir):
    trips_by_offset = {
        (record.msg_partition, record.msg_offset): fields
        for record, fields in brute_force.streamed_trips(data_dir)
    }
    rows = collect_rows(result_df)
    assert_same_rows([row[:6] for row in rows], set(trips_by_offset.values()))
    assert all(trips_by_offset[row[6:]] == row[:6] for row in rows)


def test_deduplication_emits_each_trip_once(spark, data_dir):
    assert_each_trip_once(stream_dedupe_trips(spark, data_dir), data_dir)


def test_deduplication_state_survives_restart(
    spark, odd_dir, folder, inbox, drain_with_retry
):
    job = DeduplicationJob(spark, folder)
    drain_with_retry(
        job,
        deliver(inbox, *split_into_three_batches(generate_fuzz_tables()["trip_topic"])),
    )
    assert_each_trip_once(job.read(), odd_dir)


def test_station_balance_is_idempotent_on_batch_retry(
    spark, folder, inbox, drain_with_retry
):
    job = StationBalanceJob(
        spark,
        folder,
        make_df(spark, "stations", with_row_ids([station(1), station(1)])),
    )
    records = [
        make_topic_record(0, trip(1, 2), sent=30),
        make_topic_record(1, trip(1, 2), sent=10),
        make_topic_record(2, trip(1, 1), sent=40),
    ]
    drain_with_retry(job, deliver(inbox, *([record] for record in records)))
    assert_same_rows(
        job.read(),
        [(1, 3, 1, -2, timestamp_at(40), 20), (2, 0, 2, 2, timestamp_at(30), None)],
    )


def test_late_trip_merges_two_bursts(spark, folder, inbox):
    job = StationBurstsJob(spark, folder)
    job.drain(
        deliver(
            inbox,
            [
                make_topic_record(start_sec, trip(at=start_sec))
                for start_sec in (0, 1200, 1801)
            ],
            [make_topic_record(2000, trip(at=600))],
        )
    )
    assert_same_rows(
        job.read(),
        [
            (1, timestamp_at(0), timestamp_at(1200), 3, 3),
            (1, timestamp_at(1801), timestamp_at(1801), 1, 1),
        ],
    )


def test_finds_all_heavy_hitters_within_error_bound(spark, data_dir):
    counts = Counter(fields[1] for _, fields in brute_force.streamed_trips(data_dir))
    total = counts.total()
    heavy_hitters = collect_rows(stream_heavy_stations(spark, data_dir))
    assert {code for code in counts if counts[code] >= total / 500} <= {
        code for code, _, _ in heavy_hitters
    }
    for code, estimate, reported_total in heavy_hitters:
        assert counts[code] >= total / 1000
        assert abs(estimate - counts[code]) <= total / 2000
        assert reported_total == total


def test_heavy_hitters_summary_size_is_bounded(spark, folder, inbox, drain_with_retry):
    codes = random.Random(0).sample([1] * 200 + [2] * 120 + list(range(10, 290)), 600)
    job = StationHeavyHittersJob(spark, folder, counters=9)
    drain_with_retry(
        job,
        deliver(
            inbox,
            *split_into_three_batches(
                [
                    make_topic_record(offset, trip(code))
                    for offset, code in enumerate(codes)
                ]
            )
        ),
    )

    summary = dict(collect_rows(job.summary()))
    assert summary.pop(None) == 600
    assert len(summary) <= 9
    assert all(
        0 <= count - summary.get(code, 0) <= 60
        for code, count in Counter(codes).items()
    )


def expected_matches(data_dir):
    publish_times = defaultdict(list)
    for output_record, fields in brute_force.published_trips(data_dir):
        publish_times[fields].append(output_record.msg_time)
    for input_record, fields in brute_force.streamed_trips(data_dir):
        delays = [
            publish_time - input_record.msg_time
            for publish_time in publish_times[fields]
        ]
        delays_in_window = [
            delay for delay in delays if 0 <= delay.total_seconds() <= 3600
        ]
        min_delay_ms = (
            min(delays_in_window) // datetime.timedelta(milliseconds=1)
            if delays_in_window
            else None
        )
        yield input_record.msg_partition, input_record.msg_offset, len(
            delays_in_window
        ), min_delay_ms


def test_reconciliation_matches_outputs_within_one_hour_after_input(spark, data_dir):
    assert_same_rows(stream_delivery_match(spark, data_dir), expected_matches(data_dir))


def test_reconciliation_is_independent_of_arrival_order(
    spark, odd_dir, folder, tmp_path, drain_with_retry
):
    tables = generate_fuzz_tables()
    output_topic = deliver(
        tmp_path / "outputs",
        *reversed(split_into_three_batches(tables["enriched_topic"]))
    )
    job = DeliveryReconciliationJob(spark, folder, output_topic, REGISTRY.family())
    drain_with_retry(
        job,
        deliver(tmp_path / "inputs", *split_into_three_batches(tables["trip_topic"])),
    )
    assert_same_rows(job.read(), expected_matches(odd_dir))


@pytest.mark.parametrize(
    "kind", [StationBurstsJob, SystemLoadJob, DeliveryReconciliationJob, LateTripsJob]
)
def test_micro_batch_prunes_unaffected_state_partitions(spark, tmp_path, inbox, kind):
    extra_args = {
        SystemLoadJob: [make_df(spark, "stations", with_row_ids([station(1)]))],
        DeliveryReconciliationJob: [deliver(tmp_path / "outputs"), REGISTRY.family()],
    }
    job = kind(spark, str(tmp_path / "job"), *extra_args.get(kind, []))
    job.drain(deliver(inbox, [make_topic_record(0, trip())]))
    state_files = [
        *tmp_path.glob("job/*/day=*/*/*.parquet"),
        *tmp_path.glob("job/*/block=*/*/*.parquet"),
    ]
    for path in state_files:
        path.write_bytes(b"corrupted on purpose, so that opening it fails the stream")
    job.drain(
        deliver(inbox, [make_topic_record(1, trip(at=3 * DAY_SEC), sent=3 * DAY_SEC)])
    )
    assert state_files
    assert job.paced
