from collections import defaultdict

import numpy as np
import pytest

from tests import brute_force
from tests.comparison import assert_same_rows, collect_rows
from tests.made_up import make_df, with_row_ids, station, trip
from tripweave.models.profiles import cluster_station_profiles, cluster_stations


def test_stations_are_assigned_to_nearest_centroid(spark, sample_dir):
    stations = brute_force.load_stations_by_code(sample_dir)
    start_hours = defaultdict(list)
    for row in brute_force.table(sample_dir, "trips"):
        if row.start_station_code in stations and (
            start := brute_force.parse_datetime(row.start_date)
        ):
            start_hours[row.start_station_code].append(start.hour)
    results = collect_rows(cluster_station_profiles(spark, sample_dir))
    assert_same_rows(
        [row[:2] for row in results],
        [(code, len(hours)) for code, hours in start_hours.items() if len(hours) >= 50],
    )

    profiles = np.array(
        [
            np.bincount(start_hours[code], minlength=24) / count
            for code, count, _ in results
        ]
    )
    labels = np.array([label for _, _, label in results])
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(4)])
    assert (
        np.mean(
            np.linalg.norm(profiles[:, None] - centroids, axis=2).argmin(axis=1)
            == labels
        )
        >= 0.98
    )
    assert np.sum((profiles - centroids[labels]) ** 2) <= 0.65 * np.sum(
        (profiles - profiles.mean(axis=0)) ** 2
    )


def test_identical_profiles_form_one_cluster(spark):
    trips = [
        trip(1),
        trip(2),
        trip(2),
        trip(99),
        trip(None),
        ("junk", 1, None, None, None, None),
    ]
    stations_df = make_df(
        spark, "stations", with_row_ids([station(1), station(2), station(2)])
    )
    clusters_df = cluster_stations(
        make_df(spark, "trips", with_row_ids(trips)), stations_df, min_trips=1
    )
    assert_same_rows(clusters_df, [(1, 1, 0), (2, 2, 0)])


def test_empty_cluster_raises_after_max_attempts(spark, sample_dir, monkeypatch):
    monkeypatch.setattr("tripweave.models.profiles._ATTEMPTS", 1)
    monkeypatch.setattr(
        "pyspark.ml.clustering.KMeansSummary.clusterSizes", [9, 0, 9, 9]
    )
    with pytest.raises(RuntimeError, match="empty"):
        cluster_station_profiles(spark, sample_dir)
