"""Hot key detection and salting to mitigate data skew."""

import math
import re
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

SALT = "_salt"

_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 20
_TASKS_PER_SHARE = 4
_PARTS_PER_GROUP = 4096


class HotKeys:
    """Detects and salts the keys of `df` that would each fill at least half of an average shuffle partition.

    The number of hot keys is at most twice the number of partitions. Both the hot keys and `estimated_rows`,
    the total row count, are estimated from a sample. Sampling affects only performance, never results.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]) -> None:
        # Hashes depend on the input type, so cast the keys of other tables to the key types of `df`.
        typed_keys = (
            f"try_cast(`{key}` AS {df.schema[key].dataType.simpleString()})"
            for key in keys
        )
        key_hash = f"xxhash64({', '.join(typed_keys)})"
        n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        n_sampled, top_counts = _sample_key_counts(
            df.selectExpr(f"{key_hash} AS key"), 2 * n_partitions
        )
        cases = [
            f"WHEN {key_hash} IN ({', '.join(f'{value}L' for value in hashes)}) THEN {n_tasks}"
            for n_tasks, hashes in _group_hashes_by_task_count(
                top_counts, share=n_sampled / n_partitions
            ).items()
        ]
        self.estimated_rows = n_sampled / _SAMPLE_FRACTION
        self._tasks = expr(f"CASE {' '.join(cases)} ELSE 1 END") if cases else None
        self.shuffle_keys = [*keys, SALT] if cases else list(keys)

    def is_hot(self) -> Column:
        """Return a condition that is true for rows with a hot key."""
        return lit(False) if self._tasks is None else self._tasks > 1

    def spread(self, facts: DataFrame) -> DataFrame:
        """Add the salt column, if needed, so that `shuffle_keys` distributes each hot key across its tasks."""
        if self._tasks is None:
            return facts
        # Hashing the values spreads rows within an input partition; the partition id spreads identical rows
        # from different partitions. Unlike a random salt, both are stable across task retries.
        hashable_cols = (
            col(f"`{name}`")
            for name, dtype in facts.dtypes
            if not re.search(r"map<|\bvariant\b", dtype)
        )
        return facts.withColumn(
            SALT, pmod(F.hash(spark_partition_id(), *hashable_cols), self._tasks)
        )

    def repeat(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each row for every salt value that `spread` can assign to its key."""
        if self._tasks is None:
            return lookup_df
        return lookup_df.withColumn(SALT, explode(sequence(lit(0), self._tasks - 1)))

    def join(
        self, facts: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Perform a salted sort-merge join, so no single task receives all the fact rows of a hot key."""
        return self.join_spread(self.spread(facts), lookup_df, how)

    def join_spread(
        self, salted_facts: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Like `join`, but for facts already salted by `spread`."""
        # Without the hint, Spark might still broadcast `lookup_df` based on its compressed size.
        return salted_facts.join(
            self.repeat(lookup_df).hint("merge"), self.shuffle_keys, how
        ).drop(SALT)


def with_group_sum(
    df: DataFrame, key: str, value_col: str, output_col: str, row_id: str
) -> DataFrame:
    """Add the sum of `value_col` per non-null `key` to each row, without needing hot key detection.

    Every group is salted by `row_id` and summed in two stages. The total is joined back on key and salt.
    """
    salted_df = df.withColumn(
        SALT, expr(f"pmod(xxhash64(`{row_id}`), {_PARTS_PER_GROUP})")
    )
    group_sums = salted_df.groupBy(key, SALT).agg(
        F.sum(F.sum(value_col)).over(Window.partitionBy(key)).alias(output_col)
    )
    return salted_df.join(group_sums.hint("merge"), [key, SALT]).drop(SALT)


def _sample_key_counts(
    hashed_df: DataFrame, max_keys: int
) -> tuple[int, dict[int, int]]:
    """Sample the rows and return the sample size and the counts of the most frequent `key` values."""
    # Hashes are never null, so the rollup's null key holds the total sample size.
    counts = hashed_df.sample(_SAMPLE_FRACTION, seed=0).rollup("key").count()
    top_counts = dict(
        counts.orderBy(desc("count"), asc_nulls_first("key")).take(max_keys + 1)
    )
    return top_counts.pop(None, 0), top_counts


def _group_hashes_by_task_count(
    counts: dict[int, int], share: float
) -> dict[int, list[int]]:
    """Group hot key hashes by the number of tasks they need, rounded up to a power of two.

    `share` is the average number of sampled rows per partition. A hot key has at least half that many.
    """
    hashes_by_task_count = defaultdict(list)
    for key_hash, count in counts.items():
        if count >= max(share / 2, _MIN_SAMPLED_ROWS):
            hashes_by_task_count[
                2 ** math.ceil(math.log2(_TASKS_PER_SHARE * count / share))
            ].append(key_hash)
    return hashes_by_task_count
