"""Data quality checks for trip files and their delivery to the input topic."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    bool_or,
    col,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lag,
    lit,
    max_by,
    min_by,
    octet_length,
    shiftright,
    when,
    xxhash64,
    zeroifnull,
)

from tripweave import sql_parts as sql
from tripweave.functions.text import BYTE_ORDER_MARK, first_field, decode_utf8
from tripweave.operators.lines import is_well_formed, parse_lines, drop_headers
from tripweave.operators.ordering import ID_BLOCKS, with_position
from tripweave.schemas import TRIP_SCHEMA
from tripweave.sources.dataset import read_table, trip_topic
from tripweave.workspace import checkpointed

_HEADER = ",".join(TRIP_SCHEMA.names)


def file_checks(lines: DataFrame) -> DataFrame:
    """Report each file's header status, malformed and duplicate line counts, and the file it duplicates, if any.

    Files are compared by line count and a 192-bit digest of their numbered data lines. The digest is an
    order-independent aggregate of per-line hashes, so no single task has to process a whole file.
    """
    numbered = parse_lines(
        with_position(lines, ["line_no"], "place", ["file_name"]), "line_text"
    )
    is_data = col("place") > 0
    digest = (
        bit_xor(when(is_data, xxhash64(lit(seed), "place", "line_text")))
        for seed in range(3)
    )
    file_stats = checkpointed(
        numbered.groupBy("file_name").agg(
            bool_or(
                ~is_data & col("line_text").isin(_HEADER, BYTE_ORDER_MARK + _HEADER)
            ).alias("has_header"),
            count_if(is_data).alias("n_lines"),
            count_if(is_data & ~is_well_formed()).alias("n_malformed"),
            count_distinct(when(is_data, col("line_text"))).alias("n_distinct"),
            array(*digest).alias("digest"),
        )
    )
    originals = file_stats.groupBy("n_lines", "digest").agg(
        F.min("file_name").alias("original")
    )
    is_duplicate = (col("n_lines") > 0) & (col("original") != col("file_name"))
    return file_stats.join(originals, ["n_lines", "digest"]).select(
        "file_name",
        "has_header",
        "n_lines",
        "n_malformed",
        (col("n_lines") - col("n_distinct")).alias("n_repeated"),
        when(is_duplicate, col("original")).alias("copy_of"),
    )


def line_differences(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Return the data lines whose occurrence counts differ between the files and the topic."""
    file_lines = drop_headers(lines).select("line_text", lit(True).alias("in_files"))
    topic_lines = records.where(isnotnull("msg_value")).select(
        decode_utf8("msg_value"), lit(False)
    )
    n_in_files = col("n_in_files")
    n_in_topic = col("n_in_topic")
    finding = (
        when(n_in_topic == 0, "only_in_files")
        .when(n_in_files == 0, "only_in_topic")
        .otherwise("count_differs")
    )
    return (
        file_lines.union(topic_lines)
        .groupBy("line_text")
        .agg(
            count_if("in_files").alias("n_in_files"),
            count_if(~col("in_files")).alias("n_in_topic"),
        )
        .where(n_in_files != n_in_topic)
        .withColumn("finding", finding)
    )


def partition_health(records: DataFrame) -> DataFrame:
    """Report size, offset gaps, timestamp regressions, null values and mismatched keys per topic partition.

    Each record starts as a single-offset range. Adjacent ranges are merged in progressively larger offset
    blocks, so no single task has to sort a whole partition.
    """
    expected_key = first_field(col("msg_value").cast("string")).cast("binary")
    ranges = records.select(
        "msg_partition",
        lit(1).alias("n_records"),
        col("msg_offset").alias("first_offset"),
        col("msg_offset").alias("last_offset"),
        lit(0).alias("n_gaps"),
        lit(0).alias("n_clock_regressions"),
        isnull("msg_value").cast("int").alias("n_null_values"),
        (isnotnull("msg_value") & ~expected_key.eqNullSafe(col("msg_key")))
        .cast("int")
        .alias("n_wrong_keys"),
        zeroifnull(octet_length("msg_value")).alias("n_bytes"),
        col("msg_time").alias("first_time"),
        col("msg_time").alias("last_time"),
    )
    for bits in sorted(ID_BLOCKS):
        ranges = _merge_runs(
            ranges.withColumn("block", shiftright("first_offset", bits)),
            ["msg_partition", "block"],
        )
    return _merge_runs(ranges, ["msg_partition"]).drop("first_time", "last_time")


def _merge_runs(ranges: DataFrame, group_cols: list[str]) -> DataFrame:
    offset_window = Window.partitionBy(*group_cols).orderBy("first_offset")
    boundary_checks = {
        "gap": col("first_offset") > lag("last_offset").over(offset_window) + 1,
        "regression": col("first_time") < lag("last_time").over(offset_window),
    }
    return (
        ranges.withColumns(boundary_checks)
        .groupBy(*group_cols)
        .agg(
            F.sum("n_records").alias("n_records"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            (F.sum("n_gaps") + count_if("gap")).alias("n_gaps"),
            (F.sum("n_clock_regressions") + count_if("regression")).alias(
                "n_clock_regressions"
            ),
            *(
                F.sum(name).alias(name)
                for name in ("n_null_values", "n_wrong_keys", "n_bytes")
            ),
            min_by("first_time", "first_offset").alias("first_time"),
            max_by("last_time", "last_offset").alias("last_time"),
        )
    )


def trip_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check a dataset's trip files before they are published."""
    return file_checks(read_table(spark, data_dir, "trip_lines"))


def reconcile_files_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile a dataset's files with its input topic to find missing, duplicated or extra lines."""
    return line_differences(
        read_table(spark, data_dir, "trip_lines"), trip_topic(data_dir).read(spark)
    )


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the health of each partition of a dataset's input topic."""
    return partition_health(trip_topic(data_dir).read(spark))


FILE_CHECKS_SQL = f"""
WITH {sql.DATA_LINES},
files AS (
    SELECT file_name, arg_min(line_text, line_no) IN ('{_HEADER}', chr(65279) || '{_HEADER}') AS has_header
    FROM trip_lines GROUP BY file_name),
contents AS (
    SELECT file_name, has_header, count(line_no) AS n_lines,
           count(line_no) FILTER (NOT {sql.IS_WELL_FORMED}) AS n_malformed,
           n_lines - count(DISTINCT line_text) AS n_repeated, list(line_text ORDER BY line_no) AS texts
    FROM files LEFT JOIN data_lines USING (file_name) GROUP BY file_name, has_header)
SELECT * EXCLUDE (texts),
       if(n_lines > 0, nullif(min(file_name) OVER (PARTITION BY texts), file_name), NULL) AS copy_of
FROM contents
"""

LINE_DIFFERENCES_SQL = f"""
WITH {sql.DATA_LINES}
SELECT line_text, coalesce(f.n, 0) AS n_in_files, coalesce(t.n, 0) AS n_in_topic,
       CASE WHEN t.n IS NULL THEN 'only_in_files' WHEN f.n IS NULL THEN 'only_in_topic'
            ELSE 'count_differs' END AS finding
FROM (SELECT line_text, count(*) AS n FROM data_lines GROUP BY ALL) f
FULL JOIN (SELECT {sql.text_of("msg_value")} AS line_text, count(*) AS n
           FROM trip_topic WHERE msg_value IS NOT NULL GROUP BY ALL) t USING (line_text)
WHERE f.n IS DISTINCT FROM t.n
"""

PARTITION_HEALTH_SQL = """
SELECT msg_partition, count(*) AS n_records, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) FILTER (msg_offset > offset_before + 1) AS n_gaps,
       count(*) FILTER (msg_time < time_before) AS n_clock_regressions,
       count(*) FILTER (msg_value IS NULL) AS n_null_values,
       count(msg_value) FILTER (hex(msg_key) IS DISTINCT FROM
                                regexp_extract(hex(msg_value), '^((?:..)*?)(?:2C|$)', 1)) AS n_wrong_keys,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS n_bytes
FROM (SELECT *, lag(msg_offset) OVER in_order AS offset_before, lag(msg_time) OVER in_order AS time_before
      FROM trip_topic WINDOW in_order AS (PARTITION BY msg_partition ORDER BY msg_offset))
GROUP BY msg_partition
"""
