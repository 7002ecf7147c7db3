"""Build a training mix from raw documents: quality filtering, deduplication, decontamination, PII masking and mixing.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

The corpus directory contains `documents`, `labels` and `benchmark`, each as `<name>.parquet`. Each stage reads the
previous stage's materialized output, so losing an executor recomputes at most part of one stage. All stages handle
nulls, very long texts and empty tables, and pass through any additional document columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tripweave.llm.corpus import read_corpus
from tripweave.llm.decontamination import drop_contaminated
from tripweave.llm.mixing import cycling_weights, plan_mix
from tripweave.llm.near_duplicates import drop_near_duplicates
from tripweave.llm.pii import mask_pii_text
from tripweave.llm.quality import drop_low_quality
from tripweave.session import build_session
from tripweave.workspace import spilled


def filter_quality(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Drop short, empty, null and repetitive texts, and texts rejected by rules learned from the labels."""
    return drop_low_quality(docs, read_corpus(spark, corpus_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Deduplicate texts that share 80% of their 5-word shingles, keeping a single row with the smallest ID per group.

    Rows with no words or a null ID are never grouped and are always kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark item, even with different numbers or names. Null texts are kept."""
    return drop_contaminated(docs, read_corpus(spark, corpus_dir, "benchmark"))


def mask(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars` (null for null text). No rows are dropped."""
    return mask_pii_text(docs).withColumn("n_chars", length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Interleave sources with weights cycling through 5, 2 and 1, returning one row per document use in training order.

    Adds `epoch` and `mix_offset` columns. Null is treated as its own source, and texts with no words are excluded.
    """
    return plan_mix(docs, cycling_weights()).mixed_documents()


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", mask),
    ("mixing", mix),
]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Apply all stages to the documents of a corpus, each through a Parquet table in `spark.checkpoint.dir`."""
    docs = read_corpus(spark, corpus_dir, "documents")
    for _, stage in STAGES:
        docs = spilled(stage(spark, docs, corpus_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description="Prepare a corpus for training.")
    parser.add_argument(
        "corpus", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the mix, as Parquet")
    args = parser.parse_args()
    run(build_session(), args.corpus).orderBy("mix_offset").write.parquet(args.output)


if __name__ == "__main__":
    main()
