"""Tests for station sources, using synthetic CSV lines, some deliberately malformed."""

import pytest

from tests.comparison import assert_same_rows, collect_rows
from tests.made_up import make_df, line, with_row_ids, station, write_files
from tripweave.schemas import STATION_SCHEMA
from tripweave.sources.stations import (
    FolderStationSource,
    VersionedStationSource,
    read_station_csv,
)

HEADER = ",".join(STATION_SCHEMA.names)


def test_malformed_field_leaves_rest_of_row_intact(spark, tmp_path):
    expected_by_line = {
        HEADER: ("system_id", "timezone", None, "name", "short_name", None, None, None),
        r's,UTC,+1,"The \"Old\", Dock",06,4.5e1,-73,2': (
            "s",
            "UTC",
            1,
            'The "Old", Dock',
            "06",
            45.0,
            -73.0,
            2,
        ),
        r" s ,null,x,a\b,,north,1,12.0,extra": (
            " s ",
            "null",
            None,
            r"a\b",
            None,
            None,
            1.0,
            None,
        ),
        "#s,UTC,2147483648": ("#s", "UTC", None, None, None, None, None, None),
        ",,,": (None,) * 8,
    }
    input_dir = write_files(tmp_path, {"a.csv": ["", "  ", *expected_by_line]})
    assert_same_rows(
        read_station_csv(spark, input_dir),
        with_row_ids(list(expected_by_line.values())),
    )


def test_unclosed_quote_affects_only_its_own_line(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"a.csv": ['s,UTC,1,"open,1,2,3,4', line(station(2))]}
    )
    assert collect_rows(read_station_csv(spark, input_dir).where("row_id > 0")) == [
        (1, *station(2))
    ]


def test_skips_headers_when_requested(spark, tmp_path):
    input_dir = write_files(
        tmp_path,
        {"b.csv": [HEADER, line(station(2))], "a.csv": [HEADER, line(station(1))]},
    )
    assert_same_rows(
        read_station_csv(spark, input_dir, header=True),
        with_row_ids([station(1), station(2)]),
    )


def test_folder_source_reloads_only_when_files_change(spark, tmp_path):
    source = FolderStationSource(
        spark, write_files(tmp_path, {"a.csv": [line(station(1))]})
    )
    initial_df = source.current()
    assert source.current() is initial_df
    write_files(tmp_path, {"b.csv": [line(station(2))]})
    assert source.current().count() == 2


def test_versioned_source_returns_latest_version(spark, tmp_path):
    source = VersionedStationSource(spark, str(tmp_path))
    with pytest.raises(LookupError):
        source.current()
    for code in (1, 2):
        source.publish(make_df(spark, "stations", with_row_ids([station(code)])))
    assert collect_rows(source.current()) == [(0, *station(2), 2)]
    assert source.current() is source.current()
