import bisect
import random

import pytest

from tests.comparison import assert_same_rows, largest_task_share
from tests.made_up import make_df
from tripweave.operators.temporal import as_of_join, with_events_after

KEYS = range(40)


@pytest.fixture(scope="module")
def facts():
    """Return skewed fact rows: two thirds have key 0, and half of those share one timestamp."""
    rng = random.Random(0)
    key_time_pairs = [(0, 500), (0, None), (None, None)] * 8000
    return [
        (
            row_id,
            rng.choice(KEYS) if key is None else key,
            rng.randrange(-2000, 2000) if time is None else time,
        )
        for row_id, (key, time) in enumerate(key_time_pairs)
    ]


@pytest.fixture(scope="module")
def times():
    """Return sorted version or event timestamps per key, with long gaps. The last key has none."""
    rng = random.Random(1)
    return {
        key: sorted({500, *rng.sample(range(-1500, 1500, 10), 12)}) for key in KEYS[:-1]
    } | {KEYS[-1]: []}


@pytest.fixture
def fact_table(spark, facts):
    return make_df(spark, "id int, key int, time bigint", facts).repartition(16, "id")


def test_as_of_join_returns_effective_version_and_handles_skew(
    spark, as_if_large, fact_table, facts, times
):
    versions = [(key, time, f"{key}@{time}") for key in KEYS for time in times[key]]
    joined_df = as_of_join(
        fact_table,
        make_df(spark, "key int, time bigint, name string", versions),
        ["key"],
        "time",
        100,
    )

    def get_version_as_of(key, time):
        n_earlier = bisect.bisect_right(times[key], time)
        return f"{key}@{times[key][n_earlier - 1]}" if n_earlier else None

    assert_same_rows(
        joined_df,
        [
            (row_id, key, time, get_version_as_of(key, time))
            for row_id, key, time in facts
        ],
    )
    assert largest_task_share(joined_df) < 0.3


def test_with_events_after_uses_inclusive_bounds_and_counts_duplicates(
    spark, as_if_large, fact_table, facts, times
):
    events_df = make_df(
        spark,
        "key int, time bigint",
        [(key, time) for key in KEYS for time in times[key]] * 2,
    )
    matched_df = with_events_after(fact_table, events_df, ["key"], "time", span=100)

    def summarize_window(key, time):
        window_times = [
            event_time for event_time in times[key] if time <= event_time <= time + 100
        ]
        return 2 * len(window_times), min(window_times, default=None)

    assert_same_rows(
        matched_df,
        [
            (row_id, key, time, *summarize_window(key, time))
            for row_id, key, time in facts
        ],
    )
    assert largest_task_share(matched_df) < 0.3
