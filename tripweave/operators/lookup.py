"""Joins between a large fact table and a smaller lookup table whose size is not known in advance."""

import re
from collections.abc import Sequence
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr, zeroifnull
from pyspark.sql.types import AtomicType, BinaryType, StringType

from tripweave.operators.rows import collect_aggregates
from tripweave.operators.skew import HotKeys
from tripweave.workspace import checkpointed, is_local

BROADCAST_LIMIT = "spark.tripweave.broadcastLimit"

_DEFAULT_LIMIT = 128 * 2**20
# Building a broadcast keeps several copies in memory, and one plan may contain several broadcasts.
_HEAP_TO_BROADCAST_RATIO = 32
_BYTES_PER_FIELD = 8
# Prefilter the lookup table when it has more than this many rows per fact row.
_ROWS_PER_FEW_FACTS = 4


class TableSize(NamedTuple):
    """A table's row count and size in bytes."""

    rows: int
    bytes: int


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum measured size to broadcast, in bytes, or a negative value if broadcasting is disabled.

    Defaults to 1/32 of the smallest heap, capped at 128 MB. This is higher than Spark's own threshold, which
    has to allow for estimates based on compressed file sizes.
    """
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    if (setting := spark.conf.get(BROADCAST_LIMIT, None)) is not None:
        return _parse_bytes(setting)
    processes = ["driver"] if is_local(spark) else ["driver", "executor"]
    heap_sizes = (
        _parse_bytes(spark.conf.get(f"spark.{process}.memory", "1g"), default_unit="m")
        for process in processes
    )
    return min(_DEFAULT_LIMIT, min(heap_sizes) // _HEAP_TO_BROADCAST_RATIO)


def _parse_bytes(setting: str, default_unit: str = "b") -> int:
    match = re.fullmatch(r"(-?[0-9]+)([bkmgt]?)b?", setting.lower())
    if match is None:
        raise ValueError(f"expected a size such as 128m, not {setting!r}")
    return int(match[1]) * 1024 ** "bkmgt".index(match[2] or default_unit)


def measure_size(df: DataFrame) -> TableSize:
    """Measure the in-memory size of `df` in one pass, without relying on compressed file sizes."""
    size_exprs = [f"{_BYTES_PER_FIELD * (len(df.columns) + 1)}L"]
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size_exprs.append(f"coalesce(octet_length(`{field.name}`), 0)")
        elif not isinstance(field.dataType, AtomicType):
            size_exprs.append(f"coalesce(octet_length(to_json(`{field.name}`)), 0)")
    return TableSize(
        *collect_aggregates(
            df, count("*"), zeroifnull(F.sum(expr(" + ".join(size_exprs))))
        )
    )


class Lookup:
    """A keyed lookup table that is measured once and can be reused across joins.

    A table within `broadcast_limit` is broadcast, so the facts are not shuffled. Otherwise both sides are
    shuffled and hot keys in the facts are salted. If the facts have far fewer rows than the table, as in a
    micro-batch, the table is prefiltered to the matching keys. Salting and prefiltering rely on sampling,
    which streams do not support, so join a stream after aggregating it or one micro-batch at a time.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]) -> None:
        self.table = table
        self._keys = list(keys)
        self.size = measure_size(table)
        self.is_broadcast = self.size.bytes <= broadcast_limit(table.sparkSession)

    def narrowed_to(self, facts: DataFrame, on: Sequence[str] | None = None) -> Self:
        """Prefilter a large lookup to the keys in `facts` with a semi join, if those keys can be broadcast."""
        if self.is_broadcast or broadcast_limit(self.table.sparkSession) < 0:
            return self
        fact_keys = Lookup(
            checkpointed(
                facts.select(*(on or self._keys)).toDF(*self._keys).distinct()
            ),
            self._keys,
        )
        return (
            type(self)(checkpointed(fact_keys.join(self.table, "semi")), self._keys)
            if fact_keys.is_broadcast
            else self
        )

    def join(
        self, facts: DataFrame, how: str = "inner", on: Sequence[str] | None = None
    ) -> DataFrame:
        """Join `facts` to the lookup table. Pass `on` if the join keys have different names in `facts`."""
        if how not in ("inner", "left", "semi", "anti"):
            raise ValueError(f"a lookup join is inner, left, semi or anti, not {how!r}")
        return self._join(facts, how, list(on or self._keys), prefix="", sampled=facts)

    def join_each(
        self, facts: DataFrame, keys_by_prefix: dict[str, Sequence[str]]
    ) -> DataFrame:
        """Left-join the lookup table once per entry, adding that entry's prefix to the joined columns."""
        joined = facts
        for prefix, on in keys_by_prefix.items():
            joined = self._join(joined, "left", list(on), prefix, sampled=facts)
        return joined

    def _join(
        self, facts: DataFrame, how: str, on: list[str], prefix: str, sampled: DataFrame
    ) -> DataFrame:
        key_mapping = dict(zip(self._keys, on, strict=True))
        column_names = [
            key_mapping.get(column, prefix + column) for column in self.table.columns
        ]
        if self.is_broadcast:
            return facts.join(broadcast(self.table.toDF(*column_names)), on, how)
        if facts.isStreaming:
            return facts.join(self.table.toDF(*column_names).hint("merge"), on, how)
        hot_keys = HotKeys(sampled, on)
        should_prefilter = (
            hot_keys.estimated_rows * _ROWS_PER_FEW_FACTS < self.size.rows
        )
        lookup = self.narrowed_to(sampled, on) if should_prefilter else self
        if lookup.is_broadcast:
            return lookup._join(facts, how, on, prefix, sampled)
        return hot_keys.join(facts, lookup.table.toDF(*column_names), how)
