import statistics
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from tests import brute_force
from tests.comparison import assert_same_rows, collect_rows
from tests.made_up import with_row_ids, station, trip, write_dataset
from tripweave.plans import network
from tripweave.sources.dataset import read_tables


@pytest.fixture
def stations(data_dir):
    return brute_force.load_stations_by_code(data_dir)


@pytest.fixture
def routes(data_dir):
    """Return trip durations grouped by route."""
    durations = defaultdict(list)
    for row in brute_force.table(data_dir, "trips"):
        durations[row.start_station_code, row.end_station_code].append(row.duration_sec)
    return durations


@pytest.fixture
def links(routes, stations):
    """Return the routes between two distinct known station codes."""
    return {
        route: durations
        for route, durations in routes.items()
        if len(set(route) & stations.keys()) == 2
    }


def test_station_pagerank_matches_brute_force(spark, data_dir, links):
    expected = brute_force.pagerank(
        {edge: len(durations) for edge, durations in links.items()}
    )
    assert_same_rows(
        network.station_pagerank(spark, data_dir), expected.items(), tolerance=1e-8
    )


def test_connected_components_of_used_stations_match_brute_force(
    spark, data_dir, stations, routes, links
):
    used_codes = {code for route in routes for code in route if code in stations}
    assert_same_rows(
        network.station_components(spark, data_dir),
        brute_force.components(used_codes, set(links)),
    )


def test_ride_times_are_shortest_paths_from_hubs_by_median_duration(
    spark, data_dir, stations, links
):
    costs, departures = {}, Counter()
    for (start, end), durations in links.items():
        if valid_durations := [
            duration for duration in durations if (duration or 0) > 0
        ]:
            costs[start, end] = statistics.median_low(valid_durations)
            departures.update({start: len(valid_durations), end: 0})
    sorted_codes = sorted(departures, key=lambda code: (departures[code], -code))
    hub_by_system = {stations[code].system_id: code for code in sorted_codes}
    hubs = {code for system, code in hub_by_system.items() if system is not None}

    ride_times = brute_force.shortest_path_costs(costs, hubs)
    expected = [(code, code in hubs, ride_times.get(code)) for code in departures]
    assert_same_rows(network.ride_time_from_hub(spark, data_dir), expected)


@pytest.mark.parametrize("data_dir", ["sample_dir"], indirect=True)
def test_zones_meet_min_containment_and_modularity_is_comparable_to_louvain(
    spark, data_dir, stations, links
):
    graphs = defaultdict(dict)
    for (start, end), durations in links.items():
        if (system := stations[start].system_id) is not None and system == stations[
            end
        ].system_id:
            graphs[system][start, end] = len(durations)
    merged_df = network.station_communities(spark, data_dir)
    unmerged_df = network.service_zones(
        *read_tables(spark, data_dir, "trips", "stations"), min_share=0
    )
    zones, communities = (
        dict(collect_rows(df.select("station_code", "zone")))
        for df in (merged_df, unmerged_df)
    )
    traffic_df = merged_df.where("n_trips > 0").selectExpr(
        "zone", "n_trips", "rint(n_trips * zone_share) AS inside"
    )
    assert all(
        2 * intra_zone >= total
        for _, total, intra_zone in collect_rows(
            traffic_df.groupBy("zone").sum("n_trips", "inside")
        )
    )

    def compute_weighted_modularity(community_fn):
        return sum(
            sum(graph.values()) * brute_force.modularity(graph, community_fn(graph))
            for graph in graphs.values()
        )

    assert compute_weighted_modularity(
        lambda _: communities
    ) >= 0.9 * compute_weighted_modularity(brute_force.louvain)
    for graph in graphs.values():
        assert (
            brute_force.merge_low_containment_zones(graph, communities).items()
            <= zones.items()
        )


def test_zones_group_stations_by_traffic_without_crossing_systems(spark, tmp_path):
    stations = [station(code) for code in range(1, 8)] + [
        station(code, system="other") for code in (8, 9)
    ]
    intra_zone_routes = [
        route
        for zone in ((1, 2, 3), (4, 5, 6), (8, 9))
        for route in permutations(zone, 2)
    ]
    other_routes = [(3, 4), (1, 1), (1, None), (1, 99), *[(6, 8)] * 20]
    trips = [trip(*route) for route in intra_zone_routes + other_routes]
    data_dir = write_dataset(
        tmp_path, trips=with_row_ids(trips), stations=with_row_ids(stations)
    )
    assert_same_rows(
        network.station_communities(spark, data_dir),
        [
            *(
                ("demo", code, zone, 3, 4, 1.0)
                for code, zone in ((1, 1), (2, 1), (5, 4), (6, 4))
            ),
            *(("demo", code, zone, 3, 5, 0.8) for code, zone in ((3, 1), (4, 4))),
            ("demo", 7, 7, 1, 0, None),
            *(("other", code, 8, 2, 2, 1.0) for code in (8, 9)),
        ],
    )
