"""Tests for table loads. The trip files are synthetic, and some lines are intentionally malformed."""

import datetime

import pytest

from tests.comparison import assert_same_rows
from tests.made_up import make_df, line, with_row_ids, station, trip, write_files
from tripweave.functions.dates import DAY_SEC
from tripweave.plans import loads
from tripweave.plans.loads import Backfill, DistinctTrips, EnrichedTrips
from tripweave.sources.tables import KeyedTable
from tripweave.sources.text_files import read_lines

FIRST_DAY = datetime.date(2024, 10, 15)
SECOND_DAY = datetime.date(2024, 10, 16)
INVALID_DATE_TRIP = ("junk", 1, "", 2, 300, 1)
NO_STATION = (None,) * 8


@pytest.fixture
def scans(monkeypatch):
    """Record the file names requested by each scan; None means all files."""
    requested_files = []

    def read_lines_spy(*args, names=None, **kwargs):
        requested_files.append(names and sorted(names))
        return read_lines(*args, names=names, **kwargs)

    monkeypatch.setattr(loads, "read_lines", read_lines_spy)
    return requested_files


def test_backfill_overwrites_only_requested_days(spark, tmp_path):
    lines = [
        "header",
        line(trip(1)),
        line(trip(9)),
        line(trip(1, at=DAY_SEC)),
        line(INVALID_DATE_TRIP),
        "cut,1",
    ]
    input_dir = write_files(tmp_path / "files", {"2024-10.csv": lines})
    backfill = Backfill(spark, str(tmp_path / "table"))

    backfill.run(
        input_dir, make_df(spark, "stations", with_row_ids([station(1, "old")]))
    )
    assert_same_rows(
        backfill.set_aside().select("line_no", "reason"),
        [
            (3, "no station has the start code"),
            (6, "end_station_code is missing or no int"),
        ],
    )

    backfill.run(
        input_dir,
        make_df(
            spark, "stations", with_row_ids([station(1, "new"), station(9, "added")])
        ),
        [FIRST_DAY],
    )
    assert_same_rows(
        backfill.read().select("trip_day", "name"),
        [(FIRST_DAY, "new"), (FIRST_DAY, "added"), (SECOND_DAY, "old"), (None, "old")],
    )
    assert_same_rows(backfill.set_aside().select("line_text"), [("cut,1",)])


def test_backfill_rerun_prunes_files_by_day(spark, tmp_path, scans):
    first_day_lines = ["header", line(trip(1))]
    second_day_lines = ["header", line(trip(1, at=DAY_SEC))]
    input_dir = write_files(
        tmp_path / "files",
        {
            "a.csv": first_day_lines,
            "b.csv": second_day_lines,
            "c.csv": second_day_lines,
        },
    )
    backfill = Backfill(spark, str(tmp_path / "table"))
    stations_df = make_df(spark, "stations", with_row_ids([station(1)]))
    backfill.run(input_dir, stations_df)
    backfill.run(input_dir, stations_df, [FIRST_DAY])
    write_files(
        tmp_path / "files", {"c.csv": first_day_lines * 2, "d.csv": second_day_lines}
    )
    backfill.run(input_dir, stations_df, [FIRST_DAY])

    assert scans == [None, ["a.csv"], ["c.csv", "d.csv"], ["a.csv", "c.csv"]]
    assert_same_rows(
        backfill.read().select("trip_day"), [(FIRST_DAY,)] * 3 + [(SECOND_DAY,)] * 2
    )


def test_new_files_are_merged_in_batches(spark, tmp_path, monkeypatch, scans):
    monkeypatch.setattr(loads, "_NAMES_PER_SCAN", 2)
    table = DistinctTrips(spark, str(tmp_path / "table"))
    table.merge_folder(
        write_files(
            tmp_path / "files", {name: ["header", line(trip())] for name in "abc"}
        )
    )
    assert scans == [["a", "b"], ["c"]]
    assert_same_rows(table.read(), [(*trip(), "a", 3, 3)])


def test_files_are_deduplicated_by_name_not_content(spark, tmp_path):
    table = DistinctTrips(spark, str(tmp_path / "table"))
    lines = ["header", line(trip(1)), line(trip(1)) + ",extra", "broken"]
    input_dir = write_files(tmp_path / "files", {"b.csv": lines})
    table.merge_folder(input_dir)
    table.merge_folder(input_dir)
    table.merge_folder(
        write_files(tmp_path / "files", {"a.csv": [*lines, line(trip(2))]})
    )

    assert_same_rows(
        table.read(), [(*trip(1), "a.csv", 2, 4), (*trip(2), "a.csv", 1, 1)]
    )
    assert_same_rows(table.loaded_files(), [("a.csv",), ("b.csv",)])
    assert_same_rows(
        table.malformed_lines().select("file_name", "line_no"),
        [("a.csv", 4), ("b.csv", 4)],
    )


def test_failed_load_can_be_retried_without_duplicates(spark, tmp_path, monkeypatch):
    def raise_connection_error(*_):
        raise ConnectionError

    table = DistinctTrips(spark, str(tmp_path))
    lines_df = make_df(
        spark,
        "trip_lines",
        [("a.csv", 1, "header"), ("a.csv", 2, line(trip())), ("a.csv", 3, "broken")],
    )
    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(KeyedTable, "upsert", raise_connection_error)
        table.merge(lines_df)
    table.merge(lines_df)
    assert_same_rows(table.read(), [(*trip(), "a.csv", 1, 1)])
    assert table.malformed_lines().count() == 1


def test_refresh_rewrites_only_trips_with_changed_stations(spark, tmp_path):
    table = EnrichedTrips(spark, str(tmp_path))
    trips = with_row_ids([trip(code) for code in (1, 2, 3, 4, None)])
    table.load(
        make_df(spark, "trips", trips),
        make_df(spark, "stations", with_row_ids([station(1), station(2), station(3)])),
    )
    snapshot_df = make_df(
        spark, "stations", with_row_ids([station(1), station(2, "renamed"), station(4)])
    )
    table.refresh(snapshot_df)
    written_paths = set(tmp_path.iterdir())
    table.refresh(snapshot_df)

    assert set(tmp_path.iterdir()) == written_paths
    expected_stations = [
        station(1),
        station(2, "renamed"),
        NO_STATION,
        station(4),
        NO_STATION,
    ]
    assert_same_rows(
        table.read(),
        [(*row, *expected_stations[row[0]], row[0] in (1, 2, 3)) for row in trips],
    )
