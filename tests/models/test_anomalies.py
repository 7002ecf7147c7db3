import math

from tests import brute_force
from tests.comparison import assert_same_rows, collect_rows
from tests.made_up import with_row_ids, make_topic_record, station, trip, write_dataset
from tripweave.functions.dates import DAY_SEC
from tripweave.models.anomalies import score_trip_anomalies


def test_classifies_injected_anomalies(spark, tmp_path):
    historical_trips = [trip(duration=duration) for duration in range(500, 700, 2)]
    dst_transition_trip = ("2024-11-03 01:55:00", 1, "2024-11-03 01:05:00", 2, 600, 1)
    expected_labels = {
        trip(duration=640): None,
        dst_transition_trip: None,
        trip(duration=DAY_SEC): "theft",
        trip(duration=5): "faulty_dock",
        (*trip(duration=7200)[:4], 600, 1): "wrong_clock",
        trip(at=400 * DAY_SEC, duration=600): "wrong_clock",
        ("junk", 1, "", 2, 600, 1): "wrong_clock",
    }
    data_dir = write_dataset(
        tmp_path,
        trips=with_row_ids(historical_trips),
        stations=with_row_ids([station(1), station(2, lat=45.52)]),
        trip_topic=[
            make_topic_record(offset, fields, sent=30 * DAY_SEC)
            for offset, fields in enumerate(expected_labels)
        ],
    )
    scores = score_trip_anomalies(spark, data_dir)
    assert_same_rows(
        scores.select("msg_offset", "suspicion"), enumerate(expected_labels.values())
    )


def test_scores_all_trips_with_low_anomaly_rate(spark, sample_dir):
    scores = collect_rows(
        score_trip_anomalies(spark, sample_dir).select("anomaly_score", "suspicion")
    )
    assert len(scores) == len(brute_force.streamed_trips(sample_dir))
    assert all(math.isfinite(score) for score, _ in scores)
    assert 0 < sum(label is not None for _, label in scores) < 0.05 * len(scores)
