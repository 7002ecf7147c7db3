"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of shuffled documents, repeated for as many epochs as its target requires. A document's
virtual finish time is its source's cumulative word count at the end of that document, divided by the source's
target. Sorting by finish time interleaves the queues so that every prefix of the mix preserves the source
proportions, and the mix is truncated at the budget (Demers, Keshav and Shenker, "Analysis and simulation of a fair
queueing algorithm", 1989).

A long document that crosses its source's target would cause a large overshoot if included, or a large shortfall if
excluded. To reduce the error, the longest remaining document that still fits is scheduled before it.

Planning uses only document sizes. Running totals are computed in blocks, so no single task sums an entire source.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tripweave.llm.columns import text_or_empty, split_words
from tripweave.llm.corpus import read_corpus
from tripweave.operators.lookup import Lookup
from tripweave.operators.ordering import HASH_BLOCKS, with_sum_before
from tripweave.operators.rows import first_per_key, collect_aggregates
from tripweave.workspace import spilled

STANDARD_WEIGHTS = (5, 2, 1)

# Adds a `weight` column to a DataFrame that has one row per `source`, with its `source_size`.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign weights by source name, using `default` for unlisted sources."""
    cases = (
        when(col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    )
    weight = coalesce(*cases, lit(float(default)))
    return lambda sources: sources.withColumn("weight", weight)


def cycling_weights(weights: Sequence[float] = STANDARD_WEIGHTS) -> Weighting:
    """Assign `weights` round-robin to sources in code point order, with the null source last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = _sort_with_prefix_sum(
            sources, [asc_nulls_last("source")], lit(1), "rank"
        )
        weight_index = (col("rank") % len(weights)).cast("int")
        return ranked.withColumn(
            "weight", lit([float(weight) for weight in weights])[weight_index]
        ).drop("rank")

    return assign_weights


class MixPlan(NamedTuple):
    """The sampling plan for a data mix.

    `queued` has one row per document, with its `size`, `source_size` and `target`. `schedule` has one row per
    document occurrence, with its zero-based `epoch` and its `mix_offset`, the number of preceding words in the mix.
    """

    documents: DataFrame
    seed: int
    queued: DataFrame
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return `doc_id`, `source`, `size`, `source_size`, `target`, `copies` and words `taken` per input row."""
        copy_counts = self.schedule.groupBy("row_no").agg(count("*").alias("copies"))
        copies = zeroifnull("copies")
        sampled_words = (copies * col("size")).alias("taken")
        joined = self.queued.join(copy_counts.hint("merge"), "row_no", "left")
        return joined.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            "source",
            copies.alias("copies"),
        )

    def mixed_documents(self) -> DataFrame:
        """Return one row per document occurrence in mix order, adding or overwriting `epoch` and `mix_offset`."""
        join_keys = ["shuffle_key", "identity"]
        identity = struct("doc_id", "source").alias("identity")
        keyed_documents = self.documents.select(
            _shuffle_key(self.seed), identity, struct("*").alias("document")
        )
        occurrences = self.schedule.select(
            "shuffle_key", identity, "epoch", "mix_offset"
        )
        document = (
            col("document")
            .withField("epoch", col("epoch"))
            .withField("mix_offset", col("mix_offset"))
        )
        joined = keyed_documents.dropDuplicates(join_keys).join(
            occurrences.hint("merge"), join_keys
        )
        return (
            joined.select(document.alias("document"))
            .select("document.*")
            .orderBy("mix_offset")
        )


def plan_mix(
    documents: DataFrame,
    weighting: Weighting,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `budget` words (default: the total word count) from `doc_id`, `text` and `source`.

    The budget is allocated by weight. Each source is capped at `max_epochs` times its size, and any excess is
    redistributed to the others. Documents are never split, so each source ends within one document of its target,
    and much closer if document sizes vary. The mix never exceeds the budget. The result is deterministic for the
    same rows and `seed`, regardless of partitioning.

    A null source is treated as a regular source. Text that is null or has no words has size 0 and is never sampled.
    Duplicate rows and rows with a null ID count as separate documents. Ties in finish time are broken by source.
    Empty input gives an empty mix, and other columns are ignored.
    """
    size = F.size(split_words(text_or_empty())).cast("long").alias("size")
    doc_sizes = spilled(documents.select("doc_id", "source", size, _shuffle_key(seed)))
    sources = spilled(
        weighting(doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    )
    # Wrap the source in a struct to make the join null-safe.
    queue_key = struct("source").alias("queue")
    targets = Lookup(
        sources.select(queue_key, "source_size", _target(sources, budget, max_epochs)),
        ["queue"],
    )
    offsets = with_sum_before(
        doc_sizes, ["source"], ["shuffle_key"], col("size"), "served", HASH_BLOCKS
    )
    queued = spilled(
        targets.join(offsets.select("*", queue_key)).withColumn(
            "row_no", monotonically_increasing_id()
        )
    )

    finish_time = ((col("start") + col("size")) / col("target")).alias("finish")
    samples = _explode_epochs(queued).select(
        "row_no", "doc_id", "source", "shuffle_key", "size", "epoch", finish_time
    )
    ordered = _sort_with_prefix_sum(
        samples, ["finish", "source", "epoch", "shuffle_key"], col("size"), "mix_offset"
    )
    word_limit = (
        collect_aggregates(sources, zeroifnull(F.sum("source_size")))[0]
        if budget is None
        else budget
    )
    return MixPlan(
        documents,
        seed,
        queued,
        ordered.where(col("mix_offset") + col("size") <= word_limit),
    )


def _explode_epochs(queued: DataFrame) -> DataFrame:
    """Return each document occurrence that starts within its source's target, with `epoch` and word offset `start`."""
    size = col("size")
    start = col("start")
    target = col("target")
    last_epoch = floor(target / col("source_size")).cast("int")
    samples = queued.where(size > 0).withColumn(
        "epoch", explode(sequence(lit(0), last_epoch))
    )
    samples = samples.withColumn(
        "start", col("epoch") * col("source_size") + col("served")
    )

    boundary_docs = spilled(
        samples.where((start < target) & (start + size > target)).withColumn(
            "reached", start
        )
    )
    remaining = Lookup(boundary_docs.select("queue", "reached"), ["queue"]).join(
        samples.where(start > target)
    )
    best_fit = first_per_key(
        remaining.where(col("reached") + size <= target),
        ["queue"],
        [size.desc(), start],
    )
    # Each queue has at most two rows here. The best-fit document is the shorter, so it sorts first.
    preceding_size = F.sum(size).over(Window.partitionBy("queue").orderBy(size)) - size
    tail = (
        boundary_docs.unionByName(best_fit)
        .withColumn("start", col("reached") + preceding_size)
        .drop("reached")
    )
    return samples.where(start + size <= target).unionByName(tail.where(start < target))


def _shuffle_key(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id", "source", "text").alias("shuffle_key")


def _target(sources: DataFrame, budget: int | None, max_epochs: int) -> Column:
    """Compute target word counts by water-filling: raise words per unit weight until no more sources hit their cap."""
    cap = (max_epochs * col("source_size")).cast("double")
    weight = col("weight")
    total_budget = F.sum("source_size") if budget is None else lit(budget)
    level = 0.0
    while True:
        is_capped = (weight > 0) & (cap <= weight * level)
        remaining_budget = total_budget - F.sum(when(is_capped, cap).otherwise(0))
        (next_level,) = collect_aggregates(
            sources, try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        )
        if next_level is None or next_level <= level:
            return least(weight * level, cap).alias("target")
        level = next_level


def _sort_with_prefix_sum(
    df: DataFrame, order: Sequence[Column | str], value: Column, output_col: str
) -> DataFrame:
    """Range-sort the rows and add the exclusive prefix sum of `value` as `output_col`.

    Range boundaries are sampled, so the partitions are materialised before use to keep them stable. Only one
    total per partition passes through a single task.
    """
    partitioned = spilled(
        df.repartitionByRange(*order).withColumn("range_no", spark_partition_id())
    )
    range_totals = partitioned.groupBy("range_no").agg(F.sum(value).alias("total"))
    range_offset = F.sum("total").over(Window.orderBy("range_no")) - col("total")
    joined = Lookup(
        range_totals.select("range_no", range_offset.alias("earlier")), ["range_no"]
    ).join(partitioned)
    window = (
        Window.partitionBy("range_no")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return joined.select(
        *df.columns,
        (col("earlier") + F.sum(value).over(window) - value).alias(output_col)
    )


def mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled from each document, with source weights 5, 2 and 1 assigned round-robin."""
    return plan_mix(
        read_corpus(spark, data_dir, "documents"), cycling_weights()
    ).usage()
