"""Temporal joins that avoid a per-key cross product, so the cost of a hot key scales with its row count.

Both operators union the two inputs, sort the rows per key and compute the result with a running window.
Timestamps must be integral, such as microseconds since the epoch.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    last,
    lit,
    max_by,
    pmod,
    struct,
    when,
)

from tripweave.operators.skew import HotKeys


def as_of_join(
    facts: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    time_col: str,
    period: int,
) -> DataFrame:
    """Left-join each fact to the latest version of its key at or before the fact's timestamp.

    `versions` must have one row per key and timestamp. Hot keys are split into time buckets of length
    `period`, each seeded with the version in effect at its start. Both inputs are read several times.
    """
    payload_cols = [
        column for column in versions.columns if column not in (*keys, time_col)
    ]
    is_hot = HotKeys(
        facts.select(*keys).unionByName(versions.select(*keys)), keys
    ).is_hot()
    time_bucket = (
        when(is_hot, floor(col(time_col) / period)).otherwise(0).alias("_stretch")
    )
    bucket_keys = [*keys, "_stretch"]
    bucketed_facts = facts.select("*", time_bucket)
    changes = versions.select(
        *keys, time_col, time_bucket, struct(*payload_cols).alias("_version")
    )

    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_versions = (
        changes.unionByName(
            bucketed_facts.select(*bucket_keys).distinct(), allowMissingColumns=True
        )
        .where(is_hot)
        .groupBy(*bucket_keys)
        .agg(max_by("_version", time_col).alias("_closing"))
        .select(
            *bucket_keys,
            last("_closing", ignorenulls=True).over(preceding_window).alias("_version")
        )
    )

    hot_buckets = HotKeys(bucketed_facts, bucket_keys)
    changes = hot_buckets.repeat(
        changes.unionByName(seed_versions, allowMissingColumns=True)
    )
    # Nulls sort first: seed rows (null timestamp) lead, and changes (null `_is_fact`) precede facts on ties.
    running_window = (
        Window.partitionBy(*hot_buckets.shuffle_keys)
        .orderBy(time_col, "_is_fact")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        hot_buckets.spread(bucketed_facts)
        .withColumn("_is_fact", lit(True))
        .unionByName(changes, allowMissingColumns=True)
        .withColumn(
            "_in_force", last("_version", ignorenulls=True).over(running_window)
        )
        .where("_is_fact")
        .select(*facts.columns, "_in_force.*")
    )


def with_events_after(
    probes: DataFrame, events: DataFrame, keys: Sequence[str], time_col: str, span: int
) -> DataFrame:
    """Add the count (`n_events`) and earliest time (`first_event`) of same-key events 0 to `span` after each probe.

    Time is split into buckets of length `span`. A probe matches the events in its own bucket at or after its
    offset within the bucket, and the events in the next bucket at or before that offset.
    """
    same_bucket_role, probe_role, next_bucket_role = range(3)
    offset = pmod(col(time_col), lit(span))
    bucket_start = col(time_col) - offset
    role = col("_role")
    bucket_keys = [*keys, "_slot"]

    event_counts = (
        events.groupBy(*keys, time_col)
        .agg(count("*").alias("_events"))
        .withColumn("_role", explode(lit([same_bucket_role, next_bucket_role])))
        .withColumn(
            "_slot",
            when(role == same_bucket_role, bucket_start).otherwise(bucket_start - span),
        )
    )
    bucketed_probes = probes.withColumns(
        {"_role": lit(probe_role), "_slot": bucket_start}
    )
    hot_buckets = HotKeys(bucketed_probes, bucket_keys)

    descending_window = Window.partitionBy(*hot_buckets.shuffle_keys).orderBy(
        offset.desc(), role
    )
    running_window = descending_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = descending_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    same_bucket_count = when(role == same_bucket_role, col("_events")).otherwise(0)
    next_bucket_count = when(role == next_bucket_role, col("_events")).otherwise(0)
    n_events = F.sum(same_bucket_count - next_bucket_count).over(
        running_window
    ) + F.sum(next_bucket_count).over(full_window)
    next_event_time = coalesce(
        F.min(when(role == same_bucket_role, col(time_col))).over(running_window),
        F.min(when(role == next_bucket_role, col(time_col))).over(full_window),
    )
    return (
        hot_buckets.spread(bucketed_probes)
        .unionByName(hot_buckets.repeat(event_counts), allowMissingColumns=True)
        .withColumns({"n_events": n_events, "_upcoming": next_event_time})
        .where(role == probe_role)
        .withColumn("first_event", when(col("n_events") > 0, col("_upcoming")))
        .select(*probes.columns, "n_events", "first_event")
    )
