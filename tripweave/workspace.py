"""Utilities for materializing intermediate results so that they survive executor loss."""

import math
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

_MIN_ROWS_PER_TASK = 50_000
_MOST_ROWS_PER_TASK = 2_000_000
_LOOP_SETTINGS = {
    # Adaptive query execution would replan after each shuffle and lose a checkpoint's partitioning.
    "spark.sql.adaptive.enabled": False,
    # Constraint propagation is slow on long join chains and infers no filters for these plans.
    "spark.sql.constraintPropagation.enabled": False,
    # Let identical stages reuse generated code, both within a plan and across sessions.
    "spark.sql.codegen.useIdInClassName": False,
    "spark.sql.artifact.isolation.enabled": False,
}


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave that setting out."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tripweave-"))
    return sc.getCheckpointDir()


def generate_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a reliable checkpoint, for results that are read multiple times."""
    sc = rows.sparkSession.sparkContext
    checkpoint_dir = get_checkpoint_dir(rows.sparkSession)
    if urlsplit(checkpoint_dir).path not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()


def spilled(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a scratch Parquet table and read it back.

    A checkpoint inherits its plan's size estimate, which multiplies with every join. A Parquet table has
    accurate size statistics, so use this for iterative algorithms that join their own results.
    """
    spark = rows.sparkSession
    spill_path = generate_scratch_path(spark, "spill")
    rows.write.parquet(spill_path)
    return spark.read.schema(rows.schema).parquet(spill_path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for reuse across multiple writes, and unpersist on exit. Lost blocks are recomputed."""
    # Compressing such a short-lived cache would cost more than parsing the rows again.
    with session_settings(
        rows.sparkSession, {"spark.sql.inMemoryColumnarStorage.compressed": False}
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def bind_to_session(rows: DataFrame, spark: SparkSession) -> DataFrame:
    """Bind `rows` to another session in the same application, so that further planning uses its configuration."""
    # A union inherits the session of its left side, which the optimizer then prunes as an empty relation.
    return spark.createDataFrame([], rows.schema).limit(0).union(rows)


def prepare_for_iteration(rows: DataFrame) -> DataFrame:
    """Bind an iterative algorithm's largest DataFrame to a dedicated session tuned for iteration.

    The session plans each iteration once and sets its shuffle partitions from the row count. Derived
    DataFrames stay in that session until they are rebound with `bind_to_session`.
    """
    spark, row_count = rows.sparkSession, rows.count()
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / _MIN_ROWS_PER_TASK)
    )
    num_partitions = max(1, parallelism, math.ceil(row_count / _MOST_ROWS_PER_TASK))
    session = spark.newSession()
    runtime_overrides = dict(spark.conf.getAll.items() - session.conf.getAll.items())
    for name, value in {
        **runtime_overrides,
        **_LOOP_SETTINGS,
        "spark.sql.shuffle.partitions": num_partitions,
    }.items():
        session.conf.set(name, value)
    return bind_to_session(rows, session)


@contextmanager
def session_settings(
    spark: SparkSession, settings: dict[str, str | int | bool]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
