import pytest

from tests.comparison import assert_same_rows
from tests.made_up import (
    make_station_change,
    make_df,
    timestamp_at,
    with_row_ids,
    station,
)
from tripweave.plans.station_changes import StationTable, station_versions

LOADS = [
    [
        make_station_change(1, station(1, "newer"), at=20),
        make_station_change(2, station(2), at=20, kind="delete"),
    ],
    [
        make_station_change(3, station(1, "late"), at=10),
        make_station_change(4, station(2), at=10),
        make_station_change(5, station(3), kind="inspect"),
    ],
]


@pytest.mark.parametrize("order", [(0, 1, 0), (1, 1, 0)])
def test_merge_keeps_latest_change_when_loads_are_reordered_or_replayed(
    spark, tmp_path, order
):
    table = StationTable(spark, str(tmp_path))
    table.load(
        make_df(
            spark,
            "stations",
            with_row_ids([station(1), station(2), station(3), station(3, "twin")]),
        )
    )
    for load_index in order:
        table.merge(make_df(spark, "station_updates", LOADS[load_index]))
    assert_same_rows(table.read(), [(*station(1, "newer"), 1), (*station(3), None)])
    assert_same_rows(table.set_aside().select("update_id"), [(5,)])


def test_versions_ignore_no_op_superseded_and_duplicate_updates(spark):
    updates = [
        make_station_change(1, station(1), at=10),
        make_station_change(2, station(1, "overruled"), at=20),
        make_station_change(3, station(1, "renamed"), at=20),
        make_station_change(4, station(1), at=100_000, kind="delete"),
        make_station_change(5, station(1, "renamed"), at=200_000),
    ]
    stations_df = make_df(spark, "stations", with_row_ids([station(1)]))
    versions_df = station_versions(
        stations_df, make_df(spark, "station_updates", updates * 2)
    )
    assert_same_rows(
        versions_df.select("version_no", "name", "valid_from", "valid_to"),
        [
            (1, "Dock 1", None, timestamp_at(20)),
            (2, "renamed", timestamp_at(20), timestamp_at(100_000)),
            (3, "renamed", timestamp_at(200_000), None),
        ],
    )


def test_catch_up_keeps_updates_with_ids_beyond_double_precision(spark, tmp_path):
    table = StationTable(spark, str(tmp_path))
    last_id = 2**60 + 1
    table.catch_up(
        make_df(
            spark,
            "station_updates",
            [
                make_station_change(1, station(1)),
                make_station_change(last_id, station(2)),
            ],
        ),
        loads=2,
    )
    assert_same_rows(table.read(), [(*station(1), 1), (*station(2), last_id)])
