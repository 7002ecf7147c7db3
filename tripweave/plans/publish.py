"""Publish trip files to the input topic."""

import math
import time
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, substring

from tripweave import sql_parts as sql
from tripweave.functions.text import first_field
from tripweave.operators.ordering import with_position
from tripweave.operators.rows import replicate_rows, top_per_key, collect_aggregates
from tripweave.plans.delivery import line_differences
from tripweave.sources.dataset import read_table, trip_topic
from tripweave.sources.tables import BatchTable
from tripweave.sources.text_files import read_lines, write_lines
from tripweave.sources.topics import (
    TRIP_TOPIC,
    FolderTopic,
    Topic,
    decode_records,
    header,
    build_headers,
    requested_partition,
)
from tripweave.workspace import checkpointed, generate_scratch_path, spilled

SAMPLE_SIZE = 100
BATCH_SIZE = 10


def with_batch_no(df: DataFrame, batch_size: int) -> DataFrame:
    """Add a zero-based `batch_no` that groups rows into consecutive batches by `pos`."""
    if batch_size < 1:
        raise ValueError("a batch holds at least one row")
    return df.withColumn("batch_no", expr(f"pos div {batch_size:d}"))


def publish_files(
    spark: SparkSession,
    folder: str,
    topic: Topic,
    audit: BatchTable | None = None,
    batch_size: int = BATCH_SIZE,
    skip_header: bool = True,
    total_order: bool = False,
    first_pos: int = 0,
) -> None:
    """Append the lines of the text files in `folder` to a topic unchanged, ordered by file name and line number.

    Each record is keyed by the line's first field. Records with the same key share a partition and keep their
    order; `total_order` also preserves order across keys. The record headers are `batch_no` and `pos`, with `pos`
    starting at `first_pos`. If `audit` is given, one row is appended to it per published record.
    """
    lines = with_batch_no(
        read_lines(spark, folder, skip_header=skip_header), batch_size
    )
    headers = build_headers(
        {"batch_no": col("batch_no"), "pos": col("pos") + first_pos}
    )
    published = topic.append_in_order(
        lines.select("pos", *_key_and_value(), headers.alias("headers")), total_order
    )
    if audit is not None:
        partition_col = requested_partition().alias("requested_partition")
        audit.append(
            decode_records(published).select(
                "msg_key", "msg_value", lit(topic.name).alias("topic"), partition_col
            )
        )


def publish_batches(
    lines: DataFrame, topic: Topic, batch_size: int = BATCH_SIZE
) -> Iterator[int]:
    """Publish lines with one append per batch, yielding each batch number once sent. `pos` must have no gaps."""
    optional_cols = ["headers"] if "headers" in lines.columns else []
    messages = spilled(
        with_batch_no(
            lines.select("pos", *_key_and_value(), *optional_cols), batch_size
        )
    )
    for batch_no in range(math.ceil(messages.count() / batch_size)):
        batch = messages.where(col("batch_no") == batch_no)
        topic.append_in_order(
            batch.withColumn("pos", col("pos") - batch_no * batch_size),
            total_order=True,
        )
        yield batch_no


def head_sample(lines: DataFrame, size: int = SAMPLE_SIZE) -> DataFrame:
    """Return the first `size` lines after the header of each file from the latest month, numbered per file as `pos`.

    File names must start with their month, formatted as yyyy-MM.
    """
    month = substring("file_name", 1, 7)
    (latest_month,) = collect_aggregates(lines, coalesce(F.max(month), lit("")))
    # Only the startswith predicate is pushed down to the Parquet scan.
    latest_lines = lines.where(
        col("file_name").startswith(latest_month) & (month == latest_month)
    )
    sample = top_per_key(latest_lines, ["file_name"], ["line_no"], size + 1).where(
        col("rank") > 1
    )
    return sample.select(
        "file_name", "line_no", (col("rank") - 2).cast("long").alias("pos"), "line_text"
    )


def publish_sample(
    lines: DataFrame,
    folder: str,
    topic: Topic,
    size: int = SAMPLE_SIZE,
    batch_size: int = BATCH_SIZE,
    pause_sec: float | None = None,
) -> None:
    """Write the `head_sample` to a new folder of headerless files and publish it for a test run.

    If `pause_sec` is set, publish `batch_size` lines at a time with pauses, so a running stream can be observed.
    """
    sample = checkpointed(with_batch_no(head_sample(lines, size), batch_size))
    write_lines(sample, folder)
    headers = build_headers(
        {name: col(name) for name in ("file_name", "pos", "batch_no")}
    )
    numbered = with_position(
        sample.withColumn("headers", headers).drop("pos"), ["file_name", "line_no"]
    )
    if pause_sec is None:
        topic.append_in_order(
            numbered.select("pos", *_key_and_value(), "headers"), total_order=True
        )
    else:
        for _ in publish_batches(numbered, topic, batch_size):
            time.sleep(pause_sec)


def publish_missing_lines(lines: DataFrame, records: DataFrame, topic: Topic) -> None:
    """Publish each data line once for every occurrence that is missing from a topic's `records`.

    This backfills an interrupted publish without preserving order. It is idempotent when `records` is read
    from the target topic.
    """
    missing_lines = replicate_rows(
        line_differences(lines, records), col("n_in_files") - col("n_in_topic")
    )
    topic.append(missing_lines.select(*_key_and_value()))


def _key_and_value() -> tuple[Column, Column]:
    return first_field("line_text").alias("msg_key"), col("line_text").alias(
        "msg_value"
    )


def publish_trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a sample of a dataset's trip files to a new topic and read the topic back."""
    folder = generate_scratch_path(spark, "trip-sample")
    topic = FolderTopic(f"{folder}/topic", TRIP_TOPIC)
    publish_sample(read_table(spark, data_dir, "trip_lines"), f"{folder}/files", topic)
    return decode_records(topic.read(spark)).select(
        header("file_name"),
        header("pos", "bigint"),
        header("batch_no", "bigint"),
        "msg_key",
        "msg_value",
    )


def republish_lost_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the trip lines missing from a dataset's input topic to a new topic and read them back."""
    topic = FolderTopic(generate_scratch_path(spark, "lost-lines"), TRIP_TOPIC)
    publish_missing_lines(
        read_table(spark, data_dir, "trip_lines"),
        trip_topic(data_dir).read(spark),
        topic,
    )
    return decode_records(topic.read(spark)).select("topic", "msg_key", "msg_value")


MISSING_LINES_SQL = f"""
WITH {sql.DATA_LINES}
SELECT 'trip' AS topic, split_part(line_text, ',', 1) AS msg_key, line_text AS msg_value
FROM (SELECT line_text FROM data_lines EXCEPT ALL SELECT {sql.text_of("msg_value")} FROM trip_topic)
"""

TRIP_SAMPLE_SQL = """
SELECT file_name, pos, pos // 10 AS batch_no, split_part(line_text, ',', 1) AS msg_key, line_text AS msg_value
FROM (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 2 AS pos
      FROM trip_lines WHERE file_name[:7] = (SELECT max(file_name[:7]) FROM trip_lines))
WHERE pos BETWEEN 0 AND 99
"""
