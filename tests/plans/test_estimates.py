import datetime
import statistics
from collections import defaultdict

import pytest

from tests import brute_force
from tests.comparison import assert_same_rows, collect_rows
from tripweave.plans import estimates
from tripweave.sources.dataset import read_tables


def group_trips_by_system(data_dir):
    system_by_code = {
        code: station.system_id
        for code, station in brute_force.load_stations_by_code(data_dir).items()
    }
    trips_by_system = defaultdict(list)
    for trip in sorted(brute_force.table(data_dir, "trips")):
        trips_by_system[system_by_code.get(trip.start_station_code)].append(trip)
    return trips_by_system


def test_weekly_and_overall_distinct_route_estimates_are_within_tolerance(
    spark, data_dir
):
    routes = defaultdict(list)
    for system, trips in group_trips_by_system(data_dir).items():
        for trip in trips:
            route = (trip.start_station_code, trip.end_station_code)
            if None not in route and (
                start := brute_force.parse_datetime(trip.start_date)
            ):
                for week in (
                    start.date() - datetime.timedelta(days=start.weekday()),
                    None,
                ):
                    routes[system, week].append(route)

    results = collect_rows(estimates.approx_distinct_routes(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in results],
        [(*key, len(group_routes)) for key, group_routes in routes.items()],
    )
    for system, week, _, estimate in results:
        assert estimate == pytest.approx(
            len(set(routes[system, week])), rel=0.05, abs=2
        )


def test_approx_quantiles_are_observed_durations_within_rank_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for trip in brute_force.table(data_dir, "trips"):
        if (
            trip.start_station_code is not None
            and (trip.duration_sec or 0) > 0
            and trip.is_member in (0, 1)
        ):
            groups[trip.start_station_code, trip.is_member].append(trip.duration_sec)

    results = collect_rows(estimates.approx_duration_quantiles(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in results],
        [(*key, len(durations)) for key, durations in groups.items()],
    )
    for code, is_member, count, *quantiles in results:
        durations = groups[code, is_member]
        assert quantiles == sorted(quantiles)
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert quantile in durations
            assert (
                sum(duration < quantile for duration in durations)
                <= (probability + 0.005) * count
            )
            assert (
                sum(duration <= quantile for duration in durations)
                >= (probability - 0.005) * count
            )


def test_stratified_sample_is_uniform_within_systems(spark, data_dir):
    trips_by_system = group_trips_by_system(data_dir)
    ranks_by_system = defaultdict(list)
    for *trip, system, population_size in collect_rows(
        estimates.sample_trips_per_system(spark, data_dir)
    ):
        assert population_size == len(trips_by_system[system])
        ranks_by_system[system].append(
            (trips_by_system[system].index(tuple(trip)) + 0.5) / population_size
        )

    for system, trips in trips_by_system.items():
        assert (
            len(ranks_by_system[system])
            == len(set(ranks_by_system[system]))
            == min(100, len(trips))
        )
    percentile_ranks = [
        rank for system_ranks in ranks_by_system.values() for rank in system_ranks
    ]
    assert statistics.mean(percentile_ranks) == pytest.approx(
        0.5, abs=1.5 / len(percentile_ranks) ** 0.5
    )


def test_sample_depends_on_seed_not_partitioning(spark, odd_dir, request):
    trips_df, stations_df = read_tables(spark, odd_dir, "trips", "stations")
    sample = collect_rows(estimates.system_sample(trips_df, stations_df, size=5))
    request.getfixturevalue("as_if_large")
    assert_same_rows(
        estimates.system_sample(trips_df.repartition(7), stations_df, size=5), sample
    )
    assert set(
        collect_rows(estimates.system_sample(trips_df, stations_df, size=5, seed=1))
    ) != set(sample)
