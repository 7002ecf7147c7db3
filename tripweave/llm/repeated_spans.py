"""Exact substring deduplication using a sharded suffix array built by bucket-pointer refinement.

A window is the first `min_bytes` bytes of a suffix. Its anchor (minimizer) is the substring of about half that length
with the smallest hash. Equal windows have equal anchors, so partitioning suffixes by anchor puts each bucket of equal
windows in one shard, where `suffix_sorting` finds it. Adjacent windows usually share an anchor and are shuffled
together as a segment. Segments whose anchor occurs in only one document are not shuffled at all.

    document blocks -- anchors ---> shards: find anchors shared across documents
    document blocks -- segments --> shards: sort suffixes and find windows that occur in an earlier document
    document blocks: merge duplicate windows into spans and remove them

Hashes only determine where bytes are compared, so the result is exact. The text is shuffled once, into blocks. A
block emits each anchor and segment only for its earliest document, and hot anchors are repartitioned by window,
so neither duplicate documents nor common phrases cause task skew.
"""

import math

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    pmod,
    sha2,
    size,
    xxhash64,
    zeroifnull,
)

from tripweave.llm.corpus import read_corpus
from tripweave.llm.packets import PACKET_SCHEMA
from tripweave.llm.segments import DuplicateWindowSearch
from tripweave.operators.rows import collect_aggregates

_DEDUPLICATED_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
_BYTES_PER_ROW = 32


def remove_repeated_spans(
    documents: DataFrame, min_bytes: int = 50, block_bytes: int = 4 << 20
) -> DataFrame:
    """Remove every `text` substring of `min_bytes` UTF-8 bytes that also occurs in a document with a smaller `doc_id`.

    Returns one row per input row with `doc_id`, `n_bytes`, the maximal removed `spans` (`start`, exclusive `end`)
    and the remaining bytes in `kept`, which may begin or end mid-character. Substrings are matched against the
    original input and never cross document boundaries. `block_bytes` is the approximate amount of text a task
    holds at a time; it does not affect the result.

    Null text is treated as empty. Rows with the same id, including duplicate rows, are not deduplicated against
    each other, and rows with a null id are excluded from matching. A long text is never split across blocks.
    Empty input gives empty output, and other columns are ignored.
    """
    if not 8 <= min_bytes <= 256:
        raise ValueError(f"min_bytes must lie between 8 and 256, not {min_bytes}")
    content = coalesce("text", lit("")).cast("binary").alias("content")
    texts = documents.select(col("doc_id").cast("long"), content)
    (total_bytes,) = collect_aggregates(
        texts, zeroifnull(F.sum(length("content") + _BYTES_PER_ROW))
    )
    n_blocks = max(
        math.ceil(total_bytes / block_bytes),
        2 * documents.sparkSession.sparkContext.defaultParallelism,
    )
    search = DuplicateWindowSearch(min_bytes, n_shards=n_blocks)

    def group_by_block() -> GroupedData:
        return texts.withColumn(
            "block", pmod(xxhash64("doc_id", "content"), lit(n_blocks))
        ).groupBy("block")

    anchors = group_by_block().applyInArrow(
        lambda key, rows: search.list_anchors(key, rows), PACKET_SCHEMA
    )
    shared_anchors = anchors.groupBy("receiver").applyInArrow(
        lambda key, rows: search.find_shared_anchors(key, rows), PACKET_SCHEMA
    )
    segments = group_by_block().cogroup(shared_anchors.groupBy("receiver"))
    segments = segments.applyInArrow(
        lambda key, rows, packets: search.send_segments(key, rows, packets),
        PACKET_SCHEMA,
    )
    duplicates = segments.groupBy("receiver").applyInArrow(
        lambda key, rows: search.find_repeats(key, rows), PACKET_SCHEMA
    )
    cogrouped = group_by_block().cogroup(duplicates.groupBy("receiver"))
    return cogrouped.applyInArrow(
        lambda rows, packets: search.cut_repeats(rows, packets), _DEDUPLICATED_SCHEMA
    )


def repeated_span_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of duplicate bytes and spans removed from each document, and a SHA-256 of the remainder."""
    return remove_repeated_spans(read_corpus(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
