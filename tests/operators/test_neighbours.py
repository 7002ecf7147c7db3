import math
import random

import pytest

from tests.comparison import assert_same_rows
from tests.made_up import make_df
from tripweave.operators.neighbours import nearest_neighbours


def haversine_m(a, b):
    lat1, lon1, lat2, lon2 = map(math.radians, (*a, *b))
    haversine = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    )
    return math.floor(2 * 6_371_000 * math.asin(math.sqrt(haversine)) + 0.5)


def random_points_near(rng, lat, lon, spread, count):
    points = (
        (lat + spread * rng.uniform(-1, 1), lon + spread * rng.uniform(-1, 1))
        for _ in range(count)
    )
    return [
        (point_lat, (point_lon + 180) % 360 - 180) for point_lat, point_lon in points
    ]


def all_over_the_globe(rng):
    dense_points = random_points_near(
        rng, 45.5, -73.5, 0.0001, 200
    ) + random_points_near(rng, 45.5, -73.5, 0.02, 100)
    colocated_points = [(45.5, -73.5)] * 30 + random_points_near(
        rng, 45.6, -73.5, 1e-7, 30
    )
    sparse_points = random_points_near(rng, -33.9, 151.2, 0.05, 60)
    antimeridian_points = random_points_near(rng, 10, 180, 0.01, 30)
    polar_points = [
        (90 - rng.uniform(0, 0.01), rng.uniform(-180, 180)) for _ in range(20)
    ]
    points = (
        dense_points
        + colocated_points
        + sparse_points
        + antimeridian_points
        + polar_points
    )
    rng.shuffle(points)
    return points


def in_crowds(rng):
    """Generate two clusters about two metres wide, with IDs unordered in one and increasing northward in the other."""
    nearby_points = random_points_near(rng, 45.5, -73.5, 5e-5, 20)
    return (
        nearby_points
        + random_points_near(rng, 45.5, -73.5, 1e-5, 300)
        + sorted(random_points_near(rng, -33.9, 151.2, 1e-5, 300))
    )


@pytest.mark.parametrize("scatter", [all_over_the_globe, in_crowds])
def test_nearest_neighbours_match_brute_force(spark, scatter):
    points = scatter(random.Random(0))
    expected = []
    for point_id, point in enumerate(points):
        candidates = sorted(
            (haversine_m(point, other), row_id)
            for row_id, other in enumerate(points)
            if row_id != point_id
        )
        expected += [
            (point_id, rank, row_id, distance_m)
            for rank, (distance_m, row_id) in enumerate(candidates[:3], 1)
            if distance_m <= 1000
        ]

    points_df = make_df(
        spark,
        "row_id bigint, dock int, lat double, lon double",
        [(i, i, *point) for i, point in enumerate(points)],
    )
    assert_same_rows(
        nearest_neighbours(points_df, "dock", count=3, radius_m=1000), expected
    )
