"""Row numbering and running aggregates for groups that are too large for one task.

A window function processes each group in one task, and an unpartitioned window sends all rows to one task.
These functions use a distributed prefix scan instead. Rows are split into blocks by the high bits of the
last sort column, and each block is scanned independently. A seed row at the start of each block holds the
aggregate of all preceding blocks; seeds are computed by recursively scanning the block totals. Blocks
depend only on column values, so results do not depend on how the input is stored, partitioned or recomputed.

All functions require the `order_by` columns to be non-null and to uniquely identify a row within its group.
The last of them must be integral.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    row_number,
    shiftright,
    zeroifnull,
)

from tripweave.operators.lookup import Lookup
from tripweave.workspace import checkpointed

# Number of low bits dropped at each block level, from coarse to fine. With `ID_BLOCKS` no window has more
# than 2^24 rows, however dense or sparse the 64-bit ids are. Timestamps use blocks of 18 hours or 72 minutes.
ID_BLOCKS = (40, 16)
SECOND_BLOCKS = (16,)
MICROSECOND_BLOCKS = (32,)
# The top 12 bits of a 64-bit hash split a group into 4,096 evenly sized blocks.
HASH_BLOCKS = (52,)

# Limits up to this size use a top-N query, which merges the first rows of each partition.
_SMALL_ROW_COUNT = 100

_Aggregate = Callable[[str], Column]
# Sort columns per level: the coarsest blocks first, then each finer level, then individual rows.
_Levels = list[list[str]]


def blocks_for(max_group_size: int) -> tuple[int, ...]:
    """Choose block levels for a known maximum group size, or none if every group fits in one block."""
    return () if max_group_size <= 2 ** min(ID_BLOCKS) else ID_BLOCKS


def with_position(
    df: DataFrame,
    order_by: Sequence[str],
    output_col: str = "pos",
    within: Sequence[str] = (),
    blocks: Sequence[int] = ID_BLOCKS,
) -> DataFrame:
    """Add a consecutive, zero-based row number for each `within` group."""
    return with_sum_before(df, within, order_by, lit(1), output_col, blocks)


def with_sum_before(
    df: DataFrame,
    within: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
    blocks: Sequence[int] = ID_BLOCKS,
) -> DataFrame:
    """Add the sum of `value` over the preceding rows in the group, or 0 for the first row."""
    blocked_df, levels = _with_blocks(df, order_by, value, blocks)
    return _prefix_scan(blocked_df, list(within), levels, F.sum).select(
        *df.columns, zeroifnull("_before").alias(output_col)
    )


def with_max_before(
    df: DataFrame,
    within: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
    blocks: Sequence[int] = ID_BLOCKS,
) -> DataFrame:
    """Add the maximum of `value` over the preceding rows in the group, or null for the first row."""
    blocked_df, levels = _with_blocks(df, order_by, value, blocks)
    return _prefix_scan(blocked_df, list(within), levels, F.max).select(
        *df.columns, col("_before").alias(output_col)
    )


def first_rows(df: DataFrame, order_by: Sequence[str], limit: int) -> DataFrame:
    """Return the first `limit` rows with their `pos`, pruning later blocks before shuffling the rows."""
    if limit <= _SMALL_ROW_COUNT:
        position = row_number().over(Window.orderBy(*order_by)).cast("long") - 1
        return df.orderBy(*order_by).limit(limit).withColumn("pos", position)
    blocked_df, (*block_levels, sort_cols) = _with_blocks(
        df, order_by, lit(1), ID_BLOCKS
    )
    block_cols = _flatten_levels(block_levels)
    offsets = _block_prefix_aggregates(blocked_df, [], block_levels, F.sum).select(
        *block_cols, zeroifnull("_value").alias("_start")
    )
    pruned_df = Lookup(
        checkpointed(offsets.where(col("_start") < limit)), block_cols
    ).join(blocked_df)
    position = (
        col("_start")
        + row_number().over(Window.partitionBy(*block_cols).orderBy(*sort_cols))
        - 1
    )
    return pruned_df.select(*df.columns, position.alias("pos")).where(
        col("pos") < limit
    )


def _with_blocks(
    df: DataFrame, order_by: Sequence[str], value: Column, blocks: Sequence[int]
) -> tuple[DataFrame, _Levels]:
    *leading_cols, last_col = order_by
    block_exprs = {
        f"_block{bits}": shiftright(col(last_col).cast("long"), bits) for bits in blocks
    }
    coarsest_col, *finer_cols = [*block_exprs, last_col]
    levels = [[*leading_cols, coarsest_col], *([column] for column in finer_cols)]
    return df.withColumns({"_value": value, **block_exprs}), levels


def _prefix_scan(
    df: DataFrame, within: list[str], levels: _Levels, agg_func: _Aggregate
) -> DataFrame:
    """Add `_before`, the aggregate of `_value` over all preceding rows in the group."""
    *block_levels, sort_cols = levels
    if block_levels:
        # Seed rows are null in `sort_cols`, which sorts them first and marks them for removal.
        df = df.unionByName(
            _block_prefix_aggregates(df, within, block_levels, agg_func),
            allowMissingColumns=True,
        )
    block_window = Window.partitionBy(*within, *_flatten_levels(block_levels)).orderBy(
        *sort_cols
    )
    prefix_agg = agg_func("_value").over(
        block_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumn("_before", prefix_agg).where(isnotnull(sort_cols[-1]))


def _block_prefix_aggregates(
    df: DataFrame, within: list[str], levels: _Levels, agg_func: _Aggregate
) -> DataFrame:
    """Return one row per block, with the aggregate of all preceding blocks in `_value`."""
    block_cols = within + _flatten_levels(levels)
    block_totals = df.groupBy(*block_cols).agg(agg_func("_value").alias("_value"))
    return _prefix_scan(block_totals, within, levels, agg_func).select(
        *block_cols, col("_before").alias("_value")
    )


def _flatten_levels(levels: _Levels) -> list[str]:
    return [column for level in levels for column in level]
