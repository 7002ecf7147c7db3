"""Toxicity scoring with a weighted lexicon, using Aho-Corasick matching on normalised text and scaling by length.

The lexicon is seeded with a few English insults and extended with words, in any language, that occur mostly in
documents labelled toxic. Near-duplicates count as one training example; otherwise every harmless word in a heavily
duplicated toxic text would become a term. Scoring requires no shuffle.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    avg,
    col,
    count_if,
    crc32,
    desc,
    explode,
    floor,
    log2,
    sqrt,
    transform,
    xxhash64,
)

from tripweave.llm.arrays import Ragged, split_batches
from tripweave.llm.columns import text_or_empty, expand_struct
from tripweave.llm.corpus import read_corpus
from tripweave.llm.lexicon import TextNormaliser, LexiconMatcher
from tripweave.llm.set_sketch import SetSketcher, compute_shingle_sets
from tripweave.operators.lookup import Lookup
from tripweave.operators.rows import collect_aggregates
from tripweave.workspace import spilled

# Common English insults grouped by weight, and benign phrases that would otherwise be false positives.
_INSULTS = {
    1.0: "asshole, bitch, dumbass, fuck you, idiot, idiots, imbecile, kill yourself, moron, morons, scumbag",
    0.7: "bastard, go to hell, hate you, jerk, loser, losers, scum, shut up, stupid",
    0.4: "clown, disgusting, dumb, fool, garbage, pathetic, trash, ugly, worthless",
}
SEED_TERMS = {
    term: weight for weight, terms in _INSULTS.items() for term in terms.split(", ")
}
EXCEPTIONS = (
    "circus clown",
    "clown fish",
    "dumb luck",
    "dumb waiter",
    "garbage bag",
    "garbage can",
    "garbage collection",
    "garbage collector",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash bin",
    "trash can",
    "ugly duckling",
    "winners and losers",
)

_MATCHES_DDL = "n_words long, term_weight double, terms array<string>"
_BATCH_BYTES = 8 << 20
_SKETCH_BATCH_BYTES = 1 << 20
# Texts with 80% shingle similarity share at least one LSH band with 99% probability.
_SHINGLE_WORDS = 5
_COPY_SKETCHER = SetSketcher(bands=12, band_size=5)
# Added to every word count to limit the effect of a single term in a very short text.
_SMOOTHING_WORDS = 20
_MIN_TOXIC_DOCUMENTS = 2
_MIN_PRECISION = 0.75
_STANDARD_ERRORS = 2.5
_BINS_PER_DOUBLING = 8
_FOLDS = 5


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon model with term weights, exception phrases, and the density (term weight per word) that scores 0.5."""

    weights: Mapping[str, float] = field(default_factory=SEED_TERMS.copy)
    exceptions: tuple[str, ...] = EXCEPTIONS
    half_density: float = 0.005

    def score(self, documents: DataFrame) -> DataFrame:
        """Score the `text` column, adding `n_words`, `terms`, `term_weight`, `density` and a `score` from 0 to 1.

        The score depends only on the text, which may be any length, and is 0 for null or empty text. Duplicate rows
        are preserved, and empty input gives empty output. Other columns pass through unless they share a name with
        an output column, in which case they are overwritten.
        """
        weights = dict(self.weights)
        exceptions = self.exceptions

        def match_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            matcher = LexiconMatcher(weights, exceptions, accent_blind=SEED_TERMS)
            result_type = pa.struct(
                {
                    "n_words": pa.int64(),
                    "term_weight": pa.float64(),
                    "terms": pa.list_(pa.string()),
                }
            )
            for texts in batches:
                yield pa.array(
                    [matcher.match(text.as_py()) for text in texts], result_type
                )

        matched = expand_struct(
            documents, arrow_udf(match_terms, _MATCHES_DDL)(text_or_empty())
        )
        density = col("term_weight") / (col("n_words") + _SMOOTHING_WORDS)
        return matched.withColumns(
            {"density": density, "score": density / (density + self.half_density)}
        )


def train_toxicity_model(
    documents: DataFrame, labels: DataFrame, max_terms: int = 20_000
) -> ToxicityModel:
    """Extend the seed lexicon from all documents whose `toxic` label is 0 or 1, and fit the decision threshold.

    `max_terms` limits the size of the model, which is sent to every task. Duplicate labels count once, and rows
    with a null id are ignored. Among exact or near-duplicates with the same label, only the rows with the smallest
    id are kept. Returns the seed model unless both classes are present.
    """
    valid_labels = (
        labels.where(col("toxic").isin(0, 1))
        .select("doc_id", (col("toxic") == 1).alias("is_toxic"))
        .distinct()
    )
    texts = documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    labelled = _join_for_reuse(Lookup(valid_labels, ["doc_id"]), texts, "inner")
    duplicates = Lookup(_find_near_duplicates(labelled), ["doc_id", "is_toxic"])
    examples = _join_for_reuse(duplicates, labelled, "anti").select("text", "is_toxic")
    (base_rate,) = collect_aggregates(examples, avg(col("is_toxic").cast("int")))
    if base_rate in (None, 0, 1):
        return ToxicityModel()
    model = ToxicityModel(
        {**SEED_TERMS, **_learn_term_weights(examples, base_rate, max_terms)}
    )
    return replace(
        model,
        half_density=_find_best_threshold(model.score(examples)) or model.half_density,
    )


def _join_for_reuse(lookup: Lookup, texts: DataFrame, how: str) -> DataFrame:
    """Join `texts` to `lookup`, materialising a non-broadcast join so that reusing it does not repeat the shuffle."""
    joined = lookup.join(texts, how)
    return joined if lookup.is_broadcast else spilled(joined)


def _find_near_duplicates(labelled: DataFrame) -> DataFrame:
    """Return `doc_id` and `is_toxic` for examples that share an LSH band with a lower-id example of the same label.

    Candidates are not verified against the text, which avoids shuffling it. A false positive only drops one example.
    """
    sketches = spilled(
        labelled.mapInArrow(
            _sketch_bands, "doc_id long, is_toxic boolean, bands array<long>"
        )
    )
    buckets = transform("bands", lambda key, band: xxhash64("is_toxic", band, key))
    doc_buckets = sketches.select(
        "doc_id", "is_toxic", explode(buckets).alias("bucket")
    )
    id_ranges = doc_buckets.groupBy("bucket").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    shared_buckets = Lookup(
        spilled(id_ranges.where("first_id < last_id").drop("last_id")), ["bucket"]
    )
    return spilled(
        shared_buckets.join(doc_buckets)
        .where("doc_id > first_id")
        .select("doc_id", "is_toxic")
        .distinct()
    )


def _sketch_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _SKETCH_BATCH_BYTES):
        keys = _COPY_SKETCHER.band_keys(
            _COPY_SKETCHER.sketch(compute_shingle_sets(batch["text"], _SHINGLE_WORDS))
        )
        bands = Ragged(keys.T.ravel(), _COPY_SKETCHER.bands * np.arange(len(batch) + 1))
        yield batch.select(["doc_id", "is_toxic"]).append_column(
            "bands", bands.to_list_array()
        )


def _learn_term_weights(
    examples: DataFrame, base_rate: float, max_terms: int
) -> dict[str, float]:
    """Weight each word by how far the Wilson lower bound of its toxicity rate exceeds the base rate."""
    partial_counts = examples.mapInArrow(
        _count_words, "word string, n_toxic long, n_documents long"
    )
    counts = partial_counts.groupBy("word").agg(
        F.sum("n_toxic").alias("k"), F.sum("n_documents").alias("n")
    )
    k, n, z = col("k"), col("n"), _STANDARD_ERRORS
    wilson_bound = (k + z**2 / 2 - z * sqrt(k * (1 - k / n) + z**2 / 4)) / (n + z**2)
    weight = ((wilson_bound - base_rate) / (1 - base_rate)).alias("weight")
    candidate_terms = counts.where(
        (k >= _MIN_TOXIC_DOCUMENTS) & (k >= _MIN_PRECISION * n)
    ).select("word", weight)
    return dict(
        candidate_terms.where("weight > 0")
        .orderBy(desc("weight"), "word")
        .take(max_terms)
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    normaliser = TextNormaliser()
    schema = pa.schema(
        [("word", pa.string()), ("n_toxic", pa.int64()), ("n_documents", pa.int64())]
    )
    for batch in split_batches(batches, _BATCH_BYTES):
        doc_freq, toxic_doc_freq = Counter(), Counter()
        for text, is_toxic in zip(
            batch["text"].to_pylist(), batch["is_toxic"].to_pylist(), strict=True
        ):
            distinct_words = set(normaliser.words(text))
            doc_freq.update(distinct_words)
            toxic_doc_freq.update(distinct_words if is_toxic else ())
        words = [word for word in doc_freq if not word.isnumeric()]
        counts = [
            [toxic_doc_freq.get(word, 0) for word in words],
            [doc_freq[word] for word in words],
        ]
        yield pa.record_batch([words, *counts], schema=schema)


def _find_best_threshold(scored: DataFrame) -> float | None:
    """Find the density threshold that minimises classification errors, using a log-scale histogram of all examples."""
    net_toxic_count = count_if("is_toxic") - count_if(~col("is_toxic"))
    histogram = scored.groupBy(floor(log2("density") * _BINS_PER_DOUBLING))
    histogram = histogram.agg(
        F.min("density").alias("low"),
        F.max("density").alias("high"),
        net_toxic_count.alias("surplus"),
    )
    bins = sorted(histogram.collect(), key=lambda row: row.low)
    # Raising the threshold past a bin makes its toxic examples false negatives and its clean ones true negatives.
    errors = list(accumulate(row.surplus for row in bins[:-1]))
    best_bin = min(
        range(len(errors)), key=lambda index: (errors[index], -index), default=None
    )
    return (
        None if best_bin is None else (bins[best_bin].high + bins[best_bin + 1].low) / 2
    )


def is_held_out() -> Column:
    """Return whether `doc_id` falls in the 20% holdout set. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % _FOLDS).eqNullSafe(0)


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and predicted label, from a model trained without the holdout labels."""
    documents = read_corpus(spark, data_dir, "documents")
    model = train_toxicity_model(
        documents, read_corpus(spark, data_dir, "labels").where(~is_held_out())
    )
    return model.score(documents).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        array_join("terms", ",").alias("terms"),
    )
