"""A Spark session tuned for these jobs. Results do not depend on these settings."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has column statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streams truncate lineage in every micro-batch; let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of each column expression costs more than planning it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A micro-batch overflows the default codegen cache of 100 classes, and isolation would cache them per stream.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Case conversion is only applied to hex digits here, and initializing the ICU tables takes seconds.
    "spark.sql.icu.caseMappings.enabled": "false",
}

_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, it is taken from spark-submit."""
    builder = SparkSession.builder.appName("tripweave").config(
        map={**SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    # Line numbering needs identical file splits in both passes, but default splits vary with the active executors.
    if spark.conf.get(_MIN_PARTITIONS_CONF, None) is None:
        spark.conf.set(_MIN_PARTITIONS_CONF, spark.sparkContext.defaultParallelism)
    return spark
