"""Read and write folders of text files as DataFrames of ordered lines."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat,
    concat_ws,
    count,
    dense_rank,
    lit,
    lpad,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    row_number,
    shiftrightunsigned,
    trim,
    url_decode,
    when,
    xxhash64,
)

from tripweave.functions.text import BYTE_ORDER_MARK
from tripweave.operators.lookup import Lookup
from tripweave.operators.rows import assert_rows, collect_aggregates
from tripweave.sources import filesystem
from tripweave.workspace import checkpointed

_PART_BITS = 20


def read_lines(
    spark: SparkSession,
    folder: str,
    skip_header: bool = False,
    skip_blank: bool = False,
    names: Collection[str] | None = None,
) -> DataFrame:
    """Read text files as `file_name`, `line_no`, `pos` and `line_text`.

    `line_no` is the 1-based line number within a file, and `pos` is a 0-based index over all returned lines,
    ordered by file name and line. `skip_blank` drops empty and space-only lines before numbering,
    `skip_header` drops each file's first line, and `names` limits which files are opened.

    Files are read in parallel splits. A first pass counts the lines in each split, so that lines can be
    numbered without sorting or shuffling them. If the splits have changed by the time the result is
    evaluated, the job fails rather than return incorrect numbers. When the executor count varies,
    `spark.sql.files.minPartitionNum` keeps the splits stable; `build_session` sets it.
    """
    depth = filesystem.get_folder_depth(spark, folder)
    raw_df = spark.read.option("recursiveFileLookup", "true").text(folder)
    if names is not None:
        raw_df = raw_df.where(
            _extract_file_name(col("_metadata.file_path"), depth).isin(list(names))
        )
    if skip_blank:
        raw_df = raw_df.where(trim("value") != "")
    lines = raw_df.select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("read_no"),
        col("value").alias("line_text"),
    )
    split_offsets = Lookup(
        checkpointed(_compute_split_offsets(lines, depth, skip_header)),
        ["path", "split_start"],
    )
    in_split_range = col("read_no").between(col("first_read_no"), col("last_read_no"))
    error_message = concat(
        lit("the splits of a file changed while it was read: "), "path"
    )
    numbered_lines = assert_rows(
        split_offsets.join(lines, "left"), in_split_range, error_message
    ).select(
        "file_name",
        (col("read_no") + col("to_line_no")).alias("line_no"),
        (col("read_no") + col("to_pos")).alias("pos"),
        "line_text",
    )
    return numbered_lines.where(col("line_no") > 1) if skip_header else numbered_lines


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `file_name` of each file that `read_lines` would read, without opening the files."""
    return get_file_versions(spark, folder).select("file_name")


def get_file_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each `file_name` under a folder with a `version` hash of its path, size and modification time."""
    name = _extract_file_name(
        col("_metadata.file_path"), filesystem.get_folder_depth(spark, folder)
    )
    return _listing(spark, folder).groupBy(name.alias("file_name")).agg(_version_hash())


def get_folder_version(spark: SparkSession, folder: str) -> Row:
    """Return a fingerprint that changes when a file at any depth under a folder is added, removed or modified."""
    return collect_aggregates(_listing(spark, folder).coalesce(1), _version_hash())


def _listing(spark: SparkSession, folder: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
    )


def _version_hash() -> Column:
    return bit_xor(xxhash64("path", "length", "modificationTime")).alias("version")


def write_lines(lines: DataFrame, folder: str) -> None:
    """Write `file_name`, `line_no` and `line_text` to a new folder that `read_lines` can read back.

    Each file becomes a `file_name=<name>` partition of consecutive parts, so it can be written in parallel.
    """
    unsigned_line_no = col("line_no").cast("long").bitwiseXOR(-(2**63))
    part = lpad(F.hex(shiftrightunsigned(unsigned_line_no, _PART_BITS)), 11, "0")
    is_first_in_part = (
        row_number().over(Window.partitionBy("file_name", "part").orderBy("line_no"))
        == 1
    )
    # Readers strip one byte order mark from the start of a file, so add a second if a part starts with one.
    extra_bom = when(
        is_first_in_part & col("line_text").startswith(BYTE_ORDER_MARK), BYTE_ORDER_MARK
    )
    (
        lines.withColumn("part", part)
        .withColumn("line_text", concat_ws("", extra_bom, "line_text"))
        .sortWithinPartitions("file_name", "part", "line_no")
        .select("file_name", "part", "line_text")
        .write.partitionBy("file_name", "part")
        .text(folder)
    )


def _compute_split_offsets(
    lines: DataFrame, depth: int, skip_header: bool
) -> DataFrame:
    """Return one row per split with the offsets that convert `read_no` to `line_no` and `pos`.

    The running totals use a single task; the input is no larger than the split list Spark builds to plan the scan.
    """
    splits = (
        lines.groupBy("path", "split_start")
        .agg(count("*").alias("n_lines"), F.max("read_no").alias("last_read_no"))
        .withColumn("first_read_no", col("last_read_no") - col("n_lines") + 1)
        .withColumn("file_name", _extract_file_name(col("path"), depth))
        .coalesce(1)
    )
    file_window = Window.partitionBy("file_name").orderBy("path", "split_start")
    global_window = Window.orderBy("file_name", "path", "split_start")
    header_count = (
        dense_rank().over(Window.orderBy("file_name")) if skip_header else lit(0)
    )
    return splits.select(
        "path",
        "split_start",
        "file_name",
        "first_read_no",
        "last_read_no",
        (
            F.sum("n_lines").over(global_window)
            - header_count
            - 1
            - col("last_read_no")
        ).alias("to_pos"),
        (F.sum("n_lines").over(file_window) - col("last_read_no")).alias("to_line_no"),
    )


def _extract_file_name(url: Column, depth: int) -> Column:
    """Return a file's path relative to the input folder, or its `file_name` partition value from `write_lines`."""

    def percent_decode(text: Column) -> Column:
        return url_decode(replace(text, lit("+"), lit("%2B")))

    relative_path = percent_decode(
        regexp_replace(url, rf"\A[^:]+:(?://[^/]*)?/(?:[^/]+/){{{depth}}}", "")
    )
    partition_value = regexp_extract(relative_path, r"\Afile_name=([^/]+)/", 1)
    return when(partition_value != "", percent_decode(partition_value)).otherwise(
        relative_path
    )
