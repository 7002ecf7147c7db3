import random

import pytest
from pyspark.sql.functions import col

from tests.comparison import assert_same_rows, largest_task_share
from tests.made_up import make_df
from tripweave.operators.medians import lower_median
from tripweave.operators.ordering import (
    first_rows,
    with_max_before,
    with_position,
    with_sum_before,
)

# Consecutive IDs that cross block boundaries, plus the minimum and maximum 64-bit values.
IDS = sorted(
    {
        *(
            start + offset
            for start in (-40, 2**16 - 40, 2**40 - 40)
            for offset in range(80)
        ),
        -(2**63),
        2**63 - 1,
    }
)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    return [
        (rng.choice(["a", "b", None]), row_id, rng.choice([None, *range(-9, 9)]))
        for row_id in IDS
    ]


@pytest.fixture(params=[1, 7], ids=lambda num_tasks: f"{num_tasks} tasks")
def table(spark, rows, request):
    shuffled = random.Random(1).sample(rows, len(rows))
    return make_df(spark, "key string, id bigint, value int", shuffled).repartition(
        request.param
    )


def earlier_values(rows, key, row_id):
    return [
        value
        for other_key, other_id, value in rows
        if other_key == key and other_id < row_id and value is not None
    ]


def test_positions_are_contiguous_regardless_of_partitioning(table):
    assert_same_rows(with_position(table, ["id"]).select("pos", "id"), enumerate(IDS))


def test_running_sums_restart_in_each_group(table, rows):
    result_df = with_sum_before(table, ["key"], ["id"], col("value"), "before")
    assert_same_rows(
        result_df, [(*row, sum(earlier_values(rows, *row[:2]))) for row in rows]
    )


def test_running_max_is_null_without_preceding_values(table, rows):
    result_df = with_max_before(table, ["key"], ["id"], col("value"), "before")
    assert_same_rows(
        result_df,
        [(*row, max(earlier_values(rows, *row[:2]), default=None)) for row in rows],
    )


@pytest.mark.parametrize("count", [0, 3, 130, 1000])
def test_first_rows_orders_by_multiple_columns(spark, count):
    sort_keys = sorted(
        (partition, row_id) for partition in (0, 5) for row_id in IDS[::2]
    )
    result_df = first_rows(
        make_df(spark, "part int, id bigint", sort_keys[::-1]), ["part", "id"], count
    )
    assert_same_rows(
        result_df, [(*sort_key, pos) for pos, sort_key in enumerate(sort_keys[:count])]
    )


def test_global_ordering_is_distributed_across_tasks(spark, as_if_large):
    assert largest_task_share(with_position(spark.range(0, 10**7, 100), ["id"])) < 0.25


def test_lower_median_does_not_interpolate(spark):
    groups = {
        "odd": [5, 1, 9],
        "even": [4, 1, 3, 2],
        "tied": [7, 7, 7, 1],
        "single": [8],
    }
    df = make_df(
        spark,
        "key string, value int",
        [(key, value) for key in groups for value in groups[key]],
    )
    expected = [("odd", 3, 5), ("even", 4, 2), ("tied", 4, 7), ("single", 1, 8)]
    assert_same_rows(lower_median(df, ["key"], "value"), expected)
