"""Evaluate each model against a simple baseline on holdout trips."""

import datetime
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests import brute_force
from tests.comparison import assert_same_rows, collect_rows
from tests.made_up import make_df
from tripweave.models.demand import forecast_daily_demand, forecast_station_demand
from tripweave.models.destinations import predict_destination
from tripweave.models.duration import predict_trip_duration
from tripweave.models.features import HOLDOUT_START
from tripweave.models.membership import stream_score_membership


@pytest.fixture
def has_patterns(data_dir, sample_dir):
    """Return whether to check accuracy. The edge-case trips are random, so each only needs a valid prediction."""
    return data_dir == sample_dir


def train_test_split(data_dir, predicate):
    dated_trips = [
        trip
        for trip in brute_force.table(data_dir, "trips")
        if brute_force.parse_datetime(trip.start_date)
    ]
    trips = list(filter(predicate, dated_trips))
    cutoff = str(HOLDOUT_START)
    return [trip for trip in trips if trip.start_date < cutoff], [
        trip for trip in trips if trip.start_date >= cutoff
    ]


def test_duration_model_beats_median_baseline(spark, data_dir, has_patterns):
    train, test = train_test_split(data_dir, lambda trip: (trip.duration_sec or 0) > 0)
    results = collect_rows(predict_trip_duration(spark, data_dir))
    assert_same_rows(
        [row[:2] for row in results],
        [(trip.trip_id, trip.duration_sec) for trip in test],
    )

    _, actual, predicted = np.array(results, float).T
    assert np.all(np.isfinite(predicted) & (predicted > 0))
    if has_patterns:
        median = statistics.median(trip.duration_sec for trip in train)
        assert (
            np.abs(np.log(predicted / actual)).mean()
            <= 0.7 * np.abs(np.log(median / actual)).mean()
        )


def test_destination_model_is_comparable_to_most_frequent_baseline(
    spark, data_dir, has_patterns
):
    known_codes = set(brute_force.load_stations_by_code(data_dir))
    train, test = train_test_split(
        data_dir,
        lambda trip: {trip.start_station_code, trip.end_station_code} <= known_codes,
    )
    results = collect_rows(predict_destination(spark, data_dir))
    assert_same_rows(
        [row[:2] for row in results],
        [(trip.trip_id, trip.end_station_code) for trip in test],
    )
    assert all(
        len(set(predictions) & known_codes) == 3 for _, _, *predictions in results
    )

    if has_patterns:
        end_counts = defaultdict(Counter)
        for trip in sorted(train, key=lambda trip: trip.end_station_code):
            end_counts[trip.start_station_code][trip.end_station_code] += 1
        baseline_hits = sum(
            trip.end_station_code
            in dict(end_counts[trip.start_station_code].most_common(3))
            for trip in test
        )
        assert (
            sum(end_code in predictions for _, end_code, *predictions in results)
            >= 0.95 * baseline_hits
        )


def test_demand_forecast_beats_seasonal_naive_baseline(spark, data_dir, has_patterns):
    stations = brute_force.load_stations_by_code(data_dir)
    train, test = train_test_split(
        data_dir, lambda trip: trip.start_station_code in stations
    )
    counts = Counter(
        (row.start_station_code, brute_force.parse_datetime(row.start_date).date())
        for row in train + test
    )
    week = [HOLDOUT_START + datetime.timedelta(days=offset) for offset in range(7)]
    codes = {trip.start_station_code for trip in train}
    results = collect_rows(forecast_station_demand(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in results],
        [(code, day, counts[code, day]) for code in codes for day in week],
    )

    actual, forecast = np.array([row[2:] for row in results], float).T
    assert np.all(np.isfinite(forecast) & (forecast >= 0))
    if has_patterns:
        last_week = np.array(
            [
                counts[code, day - datetime.timedelta(weeks=1)]
                for code, day, _, _ in results
            ]
        )
        assert (
            np.abs(forecast - actual).mean() <= 0.95 * np.abs(last_week - actual).mean()
        )
        assert forecast.sum() == pytest.approx(actual.sum(), rel=0.2)


def test_members_score_higher_than_casual_riders(spark, data_dir, has_patterns):
    trips = {
        (record.msg_partition, record.msg_offset): trip
        for record, trip in brute_force.streamed_trips(data_dir)
    }
    results = collect_rows(stream_score_membership(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in results],
        [(*partition_offset, trip[5]) for partition_offset, trip in trips.items()],
    )
    assert all(0 <= score <= 1 for *_, score in results)
    assert len({(trips[row[:2]][:5], row[3]) for row in results}) == len(
        {trip[:5] for trip in trips.values()}
    )

    if has_patterns:
        casual_scores, member_scores = (
            np.sort([score for *_, is_member, score in results if is_member == label])
            for label in (0, 1)
        )
        auc = np.searchsorted(casual_scores, member_scores).mean() / len(casual_scores)
        assert auc >= 0.75
        member_rate = len(member_scores) / (len(member_scores) + len(casual_scores))
        assert np.concatenate([casual_scores, member_scores]).mean() == pytest.approx(
            member_rate, abs=0.05
        )


def test_forecast_downweights_older_trips(spark):
    first_day = datetime.date(2024, 11, 4)
    daily_counts = [
        (code, first_day - datetime.timedelta(weeks=weeks_ago), 100)
        for code, weeks_ago in ((1, 1), (2, 7))
    ]
    forecast_df = forecast_daily_demand(
        make_df(spark, "station_code int, day date, n_trips bigint", daily_counts),
        first_day,
        days=1,
    )
    assert dict(collect_rows(forecast_df.drop("forecast_day"))) == pytest.approx(
        {1: 80, 2: 20}
    )
