import datetime
import math

import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds

from tests.comparison import collect_rows
from tests.made_up import NAN, make_df
from tripweave.functions.dates import to_epoch_seconds, floor_timestamp, utc_day
from tripweave.functions.geo import EARTH_RADIUS_M, distance_m, has_valid_coordinates


def parse_timestamps(spark, texts, time_zone=None):
    df = make_df(spark, "x string", [(text,) for text in texts])
    rows = collect_rows(df.select(timestamp_seconds(to_epoch_seconds("x", time_zone))))
    return [timestamp and str(timestamp) for (timestamp,) in rows]


def test_parses_timestamps_as_utc_regardless_of_session_time_zone(spark):
    texts = [
        "2024-03-10 02:30:00",
        "2024-02-29 00:00:00",
        "1582-10-10 10:00:00",
        "0001-01-01 00:00:00",
    ]
    assert parse_timestamps(spark, texts) == texts


def test_malformed_and_out_of_range_timestamps_parse_to_null(spark):
    malformed = [
        "",
        "2024-10-15",
        "2024-10-15T12:00:00",
        " 2024-10-15 12:00:00",
        "2024-1-5 12:00:00",
        None,
    ]
    out_of_range = [
        "2023-02-29 12:00:00",
        "2024-10-15 24:00:00",
        "2024-10-15 23:59:60",
        "0000-01-01 00:00:00",
    ]
    assert set(parse_timestamps(spark, malformed + out_of_range)) == {None}


def test_dst_overlap_and_gap_use_pre_transition_offset(spark):
    ambiguous = "2024-11-03 01:30:00"
    nonexistent = "2024-03-10 02:30:00"
    actual = parse_timestamps(spark, [ambiguous, nonexistent], lit("America/Toronto"))
    assert actual == ["2024-11-03 05:30:00", "2024-03-10 07:30:00"]


def test_floors_pre_epoch_timestamps_to_interval_and_day(spark):
    df = make_df(
        spark, "x timestamp", [(datetime.datetime(1969, 12, 31, 23, 59, 59, 500_000),)]
    )
    assert collect_rows(df.select(floor_timestamp("x", 10), utc_day("x"))) == [
        (datetime.datetime(1969, 12, 31, 23, 59, 50), datetime.date(1969, 12, 31))
    ]


def test_computes_great_circle_distance(spark):
    metres_per_degree = math.radians(EARTH_RADIUS_M)
    expected = {
        (45.5, -73.5, 45.5, -73.5): 0.0,
        (10.0, 20.0, 11.0, 20.0): pytest.approx(metres_per_degree),
        (0.0, 179.5, 0.0, -179.5): pytest.approx(metres_per_degree),
        (30.0, 10.0, -30.0, -170.0): pytest.approx(180 * metres_per_degree),
        (None, 10.0, 1.0, 1.0): None,
    }
    df = make_df(spark, "a double, b double, c double, d double", list(expected))
    assert [
        metres for (metres,) in collect_rows(df.select(distance_m(*map(col, "abcd"))))
    ] == list(expected.values())


def test_coordinates_are_valid_when_in_range_and_not_both_zero(spark):
    valid_rows = [(0.0, 1.0), (-90.0, 180.0)]
    df = make_df(
        spark,
        "lat double, lon double",
        [*valid_rows, (0.0, -0.0), (91.0, 1.0), (NAN, 1.0), (None, 1.0)],
    )
    assert (
        collect_rows(df.where(has_valid_coordinates(col("lat"), col("lon"))))
        == valid_rows
    )
