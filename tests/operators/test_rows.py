from pyspark.sql.functions import col, sha1

from tests.comparison import assert_same_rows, largest_task_share, get_physical_plan
from tests.made_up import make_df
from tripweave.operators.rows import replicate_rows, top_per_key, with_computed


def test_row_replication_is_distributed_across_tasks(spark):
    counts_df = make_df(
        spark, "n bigint", [(None,), (-1,), (0,), (1,), (10_000,), (400_001,)]
    )
    replicated_df = replicate_rows(counts_df, col("n"))
    assert_same_rows(
        replicated_df.groupBy("n").count(), [(n, n) for n in (1, 10_000, 400_001)]
    )
    assert largest_task_share(replicated_df) < max(
        0.25, 3 / spark.sparkContext.defaultParallelism
    )


def test_filter_does_not_reevaluate_computed_column(spark):
    computed_df = with_computed(
        spark.range(3), {"digest": sha1(col("id").cast("string"))}
    )
    assert get_physical_plan(computed_df.where(col("digest") > "8")).count("sha1") == 1


def test_top_per_key_applies_partial_limit_before_shuffle(spark):
    keyed_df = spark.range(100).withColumn("key", col("id") % 2)
    assert "Partial" in get_physical_plan(top_per_key(keyed_df, ["key"], ["id"], 3))
