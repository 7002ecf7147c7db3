import pytest

from tests.comparison import (
    assert_same_rows,
    largest_task_share,
    get_physical_plan,
    collect_rows,
)
from tests.made_up import make_df
from tripweave.operators.lookup import BROADCAST_LIMIT, Lookup, broadcast_limit
from tripweave.operators.skew import HotKeys


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where half of the rows have code 7 and a sixth have a null code."""
    code_expr = (
        "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 3 > 0 THEN int(id % 997) END AS code"
    )
    return spark.range(0, 30_000, numPartitions=32).selectExpr(code_expr, "id")


@pytest.fixture
def names(spark):
    return make_df(
        spark,
        "code int, name string",
        [(7, "a"), (7, "b"), (None, "c"), (11, "d"), (5000, "e")],
    )


def test_small_lookup_is_broadcast_without_shuffling_facts(facts, names):
    plan = get_physical_plan(Lookup(names, ["code"]).join(facts))
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def test_broadcast_limit_applies_to_memory_size_not_disk_size(
    spark, configure, tmp_path, facts
):
    spark.range(2000).selectExpr(
        "int(id) AS code", "repeat('x', 1000) AS name"
    ).write.parquet(str(tmp_path / "t"))
    assert sum(path.stat().st_size for path in tmp_path.rglob("*.parquet")) < 100_000
    configure({BROADCAST_LIMIT: "1m"})
    lookup = Lookup(spark.read.parquet(str(tmp_path / "t")), ["code"])
    assert lookup.size.rows == 2000
    assert not lookup.is_broadcast
    assert "SortMergeJoin" in get_physical_plan(lookup.join(facts))


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(facts, names, as_if_large, how):
    assert_same_rows(
        Lookup(names, ["code"]).join(facts, how),
        collect_rows(facts.join(names, "code", how)),
    )


def test_salted_join_matches_long_keys_to_int_keys(facts, names, as_if_large):
    long_key_df = facts.withColumn("code", facts.code.cast("long"))
    assert_same_rows(
        Lookup(names, ["code"]).join(long_key_df),
        collect_rows(facts.join(names, "code")),
    )


def test_hot_key_is_distributed_across_tasks(facts, names, as_if_large):
    assert largest_task_share(facts.join(names, "code", "left")) > 0.6
    assert largest_task_share(Lookup(names, ["code"]).join(facts, "left")) < 0.3


def test_hot_key_in_single_input_partition_is_distributed_across_tasks(
    facts, names, as_if_large
):
    assert (
        largest_task_share(Lookup(names, ["code"]).join(facts.coalesce(1), "left"))
        < 0.3
    )


def test_large_lookup_is_pruned_to_keys_of_small_fact_table(spark, configure):
    configure({BROADCAST_LIMIT: "1k"})
    large_lookup = Lookup(
        spark.range(1000).selectExpr("int(id) AS code", "id * id AS square"), ["code"]
    )
    small_facts_df = make_df(spark, "wanted int", [(3,), (3,), (None,), (5000,)])
    joined_df = large_lookup.join(small_facts_df, "left", ["wanted"])
    assert not large_lookup.is_broadcast
    assert "hashpartitioning" not in get_physical_plan(joined_df)
    assert_same_rows(joined_df, [(3, 9), (3, 9), (None, None), (5000, None)])
    assert large_lookup.narrowed_to(large_lookup.table) is large_lookup


def test_only_skewed_keys_are_flagged_as_hot(facts):
    assert_same_rows(
        facts.where(HotKeys(facts, ["code"]).is_hot()).select("code").distinct(),
        [(7,), (None,)],
    )


def test_join_each_joins_lookup_once_per_foreign_key(spark, names):
    trips_df = make_df(spark, "a int, b int", [(11, 5000), (1, 11)])
    joined_df = Lookup(names, ["code"]).join_each(
        trips_df, {"from_": ["a"], "to_": ["b"]}
    )
    assert_same_rows(
        joined_df.select("a", "from_name", "to_name"), [(11, "d", "e"), (1, None, "d")]
    )


def test_rejects_joins_that_would_duplicate_unmatched_lookup_rows(facts, names):
    with pytest.raises(ValueError, match="full"):
        Lookup(names, ["code"]).join(facts, "full")


def test_broadcast_limit_is_parsed_as_byte_size(spark, configure):
    configure({BROADCAST_LIMIT: "2KB"})
    assert broadcast_limit(spark) == 2048
    configure({BROADCAST_LIMIT: "plenty"})
    with pytest.raises(ValueError, match="plenty"):
        broadcast_limit(spark)


def test_default_broadcast_limit_depends_on_smallest_heap(spark, monkeypatch):
    settings = {"spark.driver.memory": "64g", "spark.executor.memory": "640"}
    monkeypatch.setattr(
        type(spark.conf),
        "get",
        lambda _, name, default="10m": settings.get(name, default),
    )
    assert broadcast_limit(spark) == 128 * 2**20
    monkeypatch.setattr("tripweave.operators.lookup.is_local", lambda _: False)
    assert broadcast_limit(spark) == 20 * 2**20
