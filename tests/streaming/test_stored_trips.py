"""Tests for enriched trip tables written by streaming jobs, using synthetic trips and deliberately malformed lines."""

from collections import Counter

import pytest

from tests.comparison import assert_same_rows, collect_rows
from tests.made_up import (
    deliver,
    make_df,
    line,
    with_row_ids,
    make_topic_record,
    station,
    trip,
    write_files,
)
from tripweave.functions.dates import DAY_SEC
from tripweave.plans.compaction import CompactedTrips
from tripweave.sources.stations import StaticStationSource
from tripweave.sources.tables import BatchTable
from tripweave.streaming.catching_up import IncrementalTripLoader
from tripweave.streaming.enrichment import EnrichmentJob
from tripweave.streaming.outputs import TableSink

INVALID_DATE_TRIP = ("junk", 1, "", 2, 300, 1)


@pytest.fixture
def stations(spark):
    return make_df(
        spark, "stations", with_row_ids([station(1, "first"), station(1, "second")])
    )


def test_deduplicates_trips_across_files_and_topic(
    spark, folder, inbox, tmp_path, stations, drain_with_retry
):
    files_dir = write_files(
        tmp_path / "files",
        {
            "a.csv": [
                "header",
                line(trip(1)),
                line(trip(1)),
                line(INVALID_DATE_TRIP),
                "cut",
            ]
        },
    )
    values = [trip(1), INVALID_DATE_TRIP, trip(9), b"cut", trip(9), trip(1, at=DAY_SEC)]
    records = [make_topic_record(offset, value) for offset, value in enumerate(values)]
    drain_with_retry(
        IncrementalTripLoader(spark, folder, files_dir, stations),
        deliver(inbox, records[:2], records[2:4]),
    )
    write_files(tmp_path / "files", {"b.csv": ["header", line(trip(7))]})
    job = IncrementalTripLoader(spark, folder, files_dir, stations)
    job.drain(deliver(inbox, records[4:]))

    matched_station = station(1, "first")
    null_station = (None,) * 8
    file_rows = [
        (*trip(1), *matched_station, "files"),
        (*INVALID_DATE_TRIP, *matched_station, "files"),
    ]
    assert_same_rows(
        job.read(),
        [
            *file_rows,
            (*trip(9), *null_station, "topic"),
            (*values[5], *matched_station, "topic"),
        ],
    )
    assert (
        job.malformed_lines.read().count(),
        job.malformed_records.read().count(),
    ) == (1, 1)


def test_compaction_fills_files_and_rewrites_only_changed_partitions(
    spark, folder, inbox, tmp_path, stations
):
    output_table = BatchTable(spark, str(tmp_path / "output"))
    compacted_table = CompactedTrips(spark, str(tmp_path / "table"))
    job = EnrichmentJob(
        spark, folder, StaticStationSource(stations), TableSink(output_table)
    )

    def ingest_and_compact(*batches):
        job.drain(deliver(inbox, *batches))
        compacted_table.compact(output_table, rows_per_file=4)
        return Counter(
            collect_rows(compacted_table.read().selectExpr("day(msg_day)", "data_file"))
        )

    counts_before = ingest_and_compact(
        [make_topic_record(0, trip()), make_topic_record(1, trip(), sent=DAY_SEC)],
        [make_topic_record(2, trip())],
    )
    counts_after = ingest_and_compact(
        [make_topic_record(offset, trip()) for offset in (3, 4, 5)]
    )
    assert sorted((day, row_count) for (day, _), row_count in counts_after.items()) == [
        (15, 2),
        (15, 4),
        (15, 4),
        (16, 2),
    ]
    assert [day for day, _ in counts_before.keys() & counts_after.keys()] == [16]
    assert ingest_and_compact() == counts_after
    expected_keys = [(offset, row_id) for offset in range(6) for row_id in range(2)]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "table")).select("msg_offset", "row_id"),
        expected_keys,
    )
