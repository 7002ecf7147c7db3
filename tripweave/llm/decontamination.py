"""Detect benchmark items in documents, including copies with different numbers, names or units.

Items and documents are normalised to templates, and their token windows (n-grams) are joined by hash. Aligned windows
form a match, which counts if its slots are consistent: names and numbers in the item map one-to-one to those in the
document. Windows are also joined on their literal tokens, which catches copies that differ in letter case.

A size-bounded Bloom filter drops windows absent from the benchmark before they are materialised as rows. To avoid a
many-to-many join explosion on common phrases, only one representative per group of equivalent texts is matched:

1. Texts with the same set of item windows are prefiltered as a group, on whether that set could cover enough of an item.
2. The remaining candidates are grouped by relative window offsets and slot values, and each group is verified once.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    exists,
    explode,
    expr,
    flatten,
    get,
    isnotnull,
    least,
    lit,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from tripweave.llm.arrays import split_batches
from tripweave.llm.columns import text_or_empty
from tripweave.llm.corpus import read_corpus
from tripweave.llm.templates import canonicalise
from tripweave.operators.lookup import Lookup
from tripweave.operators.rows import collect_aggregates
from tripweave.workspace import spilled

_WINDOW_SCHEMA = "text_key long, n_tokens long, width long, position long, window long, slots array<long>"
_ITEM_COLUMNS = ["item_text_key", "item_id", "n_tokens", "width"]
_MATCH_COLUMNS = ["item_id", "matched_tokens", "coverage", "reparameterised"]
_BATCH_BYTES = 8 << 20
_BITS_PER_WINDOW, _MOST_FILTER_BITS = 256, 1 << 28


@dataclass(frozen=True)
class ContaminationThresholds:
    """Thresholds for flagging a document as contaminated.

    A window spans `window` tokens (the whole item if shorter) and needs at least `min_fixed` non-slot tokens. Matches
    with a slot consistency of at least `min_consistency` must cover `min_tokens` of an item (all of it if shorter).
    """

    window: int = 8
    min_fixed: int = 4
    min_tokens: int = 13
    min_consistency: float = 0.8


def detect_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    thresholds: ContaminationThresholds = ContaminationThresholds(),
) -> DataFrame:
    """Check each document's `text` against every benchmark item (`item_id`, `text`).

    Return one row per input row, with its `doc_id`, a `contaminated` flag and the number of matched items (`n_items`).
    For contaminated rows, `item_id` is the item with the most `matched_tokens` (ties go to the smallest id),
    `coverage` is the fraction of that item matched, and `reparameterised` indicates whether any slot value differs.
    Benchmark items are deduplicated by text, keeping the smallest id.

    Null or empty texts on either side never match, nor do items with fewer than `min_fixed` tokens. Results depend only
    on the text, regardless of its length, so duplicate rows and null ids get no special handling. An empty benchmark
    flags nothing, empty input returns no rows, and other columns are ignored.
    """
    keyed = documents.select("doc_id", _text_key())
    return (
        _build_contamination_lookup(documents, benchmark, thresholds)
        .join(keyed, "left")
        .select(
            "doc_id",
            isnotnull("n_items").alias("contaminated"),
            zeroifnull("n_items").alias("n_items"),
            "item_id",
            zeroifnull("matched_tokens").alias("matched_tokens"),
            zeroifnull("coverage").alias("coverage"),
            coalesce("reparameterised", lit(False)).alias("reparameterised"),
        )
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    thresholds: ContaminationThresholds = ContaminationThresholds(),
) -> DataFrame:
    """Drop the rows that `detect_contamination` would flag and return the rest unchanged."""
    keyed = documents.select(_text_key(), struct("*").alias("document"))
    return (
        _build_contamination_lookup(documents, benchmark, thresholds)
        .join(keyed, "anti")
        .select("document.*")
    )


def _text_key() -> Column:
    return xxhash64("text").alias("text_key")


def _build_contamination_lookup(
    documents: DataFrame, benchmark: DataFrame, thresholds: ContaminationThresholds
) -> Lookup:
    """Build a lookup of match results for contaminated texts, keyed by `text_key`."""
    item_index = Lookup(_item_windows(benchmark, thresholds), ["window"])
    shared_windows = _shared_windows(documents, item_index.table, thresholds)

    def match_representatives(signature_col: str, texts: DataFrame) -> DataFrame:
        representatives = spilled(
            texts.groupBy(signature_col).agg(F.min("text_key").alias("text_key"))
        )
        return item_index.join(
            Lookup(representatives, ["text_key"]).join(shared_windows)
        )

    signatures = spilled(_window_signatures(shared_windows))
    overlaps = (
        match_representatives("window_set", signatures)
        .groupBy("window_set", *_ITEM_COLUMNS)
        .agg(_item_window_starts())
    )
    candidate_sets = spilled(
        _filter_by_coverage(overlaps, thresholds).select("window_set").distinct()
    )
    candidates = Lookup(candidate_sets, ["window_set"]).join(signatures, "semi")

    best = F.min(struct(-col("matched_tokens"), *_MATCH_COLUMNS))
    matches = _find_item_matches(
        match_representatives("layout", candidates), thresholds
    ).groupBy("layout")
    results = spilled(
        matches.agg(
            count("*").alias("n_items"),
            *(best[name].alias(name) for name in _MATCH_COLUMNS),
        )
    )
    results_by_text = (
        Lookup(results, ["layout"])
        .join(signatures)
        .select("text_key", "n_items", *_MATCH_COLUMNS)
    )
    return Lookup(results_by_text, ["text_key"])


def _item_windows(
    benchmark: DataFrame, thresholds: ContaminationThresholds
) -> DataFrame:
    """Return one row per `window` of each distinct item, with `_ITEM_COLUMNS`, `item_position` and `item_slots`."""
    items = benchmark.groupBy("text").agg(F.min("item_id").alias("item_id"))
    all_widths = range(thresholds.min_fixed, thresholds.window + 1)
    windows = _windows(
        items, all_widths, thresholds.min_fixed, lambda hashes: np.arange(len(hashes))
    )
    windows = windows.where(col("width") == least("n_tokens", lit(thresholds.window)))
    windows = windows.join(
        items.select(_text_key(), "item_id").hint("merge"), "text_key"
    )
    return spilled(
        windows.withColumnsRenamed(
            {name: f"item_{name}" for name in ("text_key", "position", "slots")}
        )
    )


def _shared_windows(
    documents: DataFrame, item_windows: DataFrame, thresholds: ContaminationThresholds
) -> DataFrame:
    """Return the windows of each distinct document text that also occur in a benchmark item."""
    n_windows, widths = collect_aggregates(
        item_windows, count("*"), collect_set("width")
    )
    bloom = documents.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_windows, n_windows)
    )
    candidates = _windows(
        documents,
        widths,
        thresholds.min_fixed,
        lambda hashes: _probe_bloom_filter(bloom.value, hashes),
    )
    candidates = spilled(
        candidates.select("text_key", "position", "window", "slots").distinct()
    )
    return spilled(
        Lookup(item_windows.select("window").distinct(), ["window"]).join(
            candidates, "semi"
        )
    )


def _window_signatures(windows: DataFrame) -> DataFrame:
    """Hash each text's distinct windows (`window_set`) and its windows with relative offsets and slots (`layout`)."""
    offset = col("position") - F.min("position").over(Window.partitionBy("text_key"))
    layout_hashes = windows.select(
        "text_key", "window", xxhash64(offset, "window", "slots").alias("layout")
    )
    per_window = layout_hashes.groupBy("text_key", "window").agg(
        bit_xor("layout").alias("layout")
    )
    return per_window.groupBy("text_key").agg(
        bit_xor(xxhash64("window")).alias("window_set"),
        bit_xor("layout").alias("layout"),
    )


def _windows(
    texts: DataFrame,
    widths: Sequence[int],
    min_fixed: int,
    hash_filter: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Return `_WINDOW_SCHEMA` rows selected by `hash_filter`. Windows with slots are also emitted in literal form."""

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES):
            templates = canonicalise(batch["text"])
            for width in widths:
                for with_slots in (True, False):
                    hashes = templates.window_hashes(width, with_slots)
                    starts = hash_filter(hashes)
                    row_indices, positions = templates.locate(starts)
                    n_tokens = templates.words.sizes[row_indices]
                    slots = templates.slot_values(starts, width if with_slots else 0)
                    columns = {
                        "text_key": batch["text_key"].take(row_indices),
                        "n_tokens": n_tokens,
                        "width": np.full(len(row_indices), width),
                        "position": positions,
                        "window": hashes[starts].view(np.int64),
                        "slots": slots.to_list_array(),
                    }
                    is_eligible = (slots.sizes >= int(with_slots)) & (
                        width - slots.sizes >= min_fixed
                    )
                    yield pa.record_batch(columns).filter(
                        pa.array(is_eligible & (positions + width <= n_tokens))
                    )

    return texts.select(_text_key(), text_or_empty().alias("text")).mapInArrow(
        extract_windows, _WINDOW_SCHEMA
    )


def _build_bloom_filter(windows: DataFrame, n_windows: int) -> np.ndarray:
    """Build a Bloom filter with one bit per half of each `window` hash. Its 32 MB cap only adds false positives."""
    n_bits = min(_MOST_FILTER_BITS, _BITS_PER_WINDOW << n_windows.bit_length())
    hash_halves = windows.select(
        explode(array("window", shiftright("window", 32))).alias("half")
    )
    words = hash_halves.groupBy(expr(f"shiftright(half & {n_bits - 1}, 6)"))
    indices, values = (
        words.agg(expr("bit_or(shiftleft(1L, int(half & 63)))")).toArrow().columns
    )
    bloom = np.zeros(n_bits // 64, "<i8")
    bloom[indices.to_numpy()] = values.to_numpy()
    return bloom.view(np.uint8)


def _probe_bloom_filter(bloom: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that the Bloom filter might contain."""

    def is_bit_set(hash_halves: np.ndarray) -> np.ndarray:
        bit_indices = hash_halves.view(np.int64) & (8 * len(bloom) - 1)
        return (bloom[bit_indices >> 3] >> (bit_indices & 7).astype(np.uint8) & 1).view(
            bool
        )

    indices = np.flatnonzero(is_bit_set(hashes >> 32))
    return indices[is_bit_set(hashes[indices])]


def _find_item_matches(
    window_pairs: DataFrame, thresholds: ContaminationThresholds
) -> DataFrame:
    """Aggregate matching windows into (`layout`, item) pairs whose consistent matches meet the coverage threshold."""
    offset = col("position") - col("item_position")
    matches = window_pairs.groupBy(
        "layout", *_ITEM_COLUMNS, offset, size("slots") > 0
    ).agg(
        _item_window_starts(),
        array_distinct(flatten(collect_set(arrays_zip("item_slots", "slots")))).alias(
            "bindings"
        ),
    )
    # If the bindings are one-to-one, their count equals the number of distinct values on each side.
    n_distinct = least(
        *(size(array_distinct(f"bindings.{side}")) for side in ("item_slots", "slots"))
    )
    consistent = matches.where(
        n_distinct >= thresholds.min_consistency * size("bindings")
    )
    merged = consistent.groupBy("layout", *_ITEM_COLUMNS).agg(
        sort_array(array_distinct(flatten(collect_set("starts")))).alias("starts"),
        bool_or(
            exists("bindings", lambda binding: binding.item_slots != binding.slots)
        ).alias("reparameterised"),
    )
    return _filter_by_coverage(merged, thresholds)


def _item_window_starts() -> Column:
    """Collect a group's distinct `item_position` values, sorted. The array is bounded by the item's token count."""
    return sort_array(collect_set("item_position")).alias("starts")


def _filter_by_coverage(
    matches: DataFrame, thresholds: ContaminationThresholds
) -> DataFrame:
    """Add `matched_tokens` and `coverage` from the window `starts`, keeping rows that meet the coverage threshold."""
    increments = transform(
        "starts", lambda start, i: least(start - get("starts", i - 1), "width")
    )
    matched_tokens = aggregate(increments, lit(0).cast("long"), lambda acc, x: acc + x)
    scored = matches.withColumns(
        {"matched_tokens": matched_tokens, "coverage": matched_tokens / col("n_tokens")}
    )
    return scored.where(
        col("matched_tokens") >= least("n_tokens", lit(thresholds.min_tokens))
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, verbatim or with different numbers, names or units."""
    return detect_contamination(
        read_corpus(spark, data_dir, "documents"),
        read_corpus(spark, data_dir, "benchmark"),
    )
