"""Buffering of records into complete message-time intervals, regardless of arrival order or batching."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    floor,
    lit,
    unix_seconds,
    zeroifnull,
)

from tripweave.functions.dates import epoch_to_date, floor_to
from tripweave.operators.lookup import Lookup
from tripweave.operators.ordering import SECOND_BLOCKS, with_sum_before
from tripweave.operators.rows import distinct_values, collect_aggregates
from tripweave.schemas import RECORD_ID, RECORD_ID_DDL
from tripweave.sources.tables import BatchTable, PartitionedTable
from tripweave.sources.topics import paced_records

_BUFFERED_RECORD_DDL = f"day date, interval_sec bigint, {RECORD_ID_DDL}, msg_time timestamp, msg_value binary"
_INTERVAL_COUNT_DDL = "interval_sec bigint, n_records bigint"


class IntervalBuffer:
    """Buffers a stream's records, partitioned by day, and emits them in batches of complete intervals.

    Producer timestamps can decrease as offsets increase, so any record may belong to any interval. Records are
    therefore buffered first, at any rate, and emitted once the backlog is consumed. If a later run adds records
    to an interval that was already emitted, its batch is rolled back and emitted again.
    """

    def __init__(self, spark: SparkSession, folder: str, seconds: int) -> None:
        self._seconds = seconds
        self._records = PartitionedTable(
            spark, f"{folder}/records", _BUFFERED_RECORD_DDL, "day"
        )
        self._received = BatchTable(spark, f"{folder}/received", _INTERVAL_COUNT_DDL)
        self._released = BatchTable(
            spark, f"{folder}/released", f"{_INTERVAL_COUNT_DDL}, label string"
        )

    def take_in(self, records: DataFrame, label: str) -> None:
        """Buffer the records of one micro-batch."""
        interval = floor_to(unix_seconds("msg_time"), self._seconds).alias(
            "interval_sec"
        )
        buffered = records.select(
            epoch_to_date(interval).alias("day"),
            interval,
            *RECORD_ID,
            "msg_time",
            "msg_value",
        )
        self._records.append(buffered, label)
        self._received.append(
            buffered.groupBy("interval_sec").agg(count("*").alias("n_records")), label
        )

    def release(
        self, publish: Callable[[DataFrame, str], None], rollback: Callable[[str], bool]
    ) -> None:
        """Call `publish` with the records and label of each pending batch.

        Each batch is sized to roughly the cluster's capacity and is committed after publishing. `rollback`
        removes the output published under a label and returns whether it succeeded.
        """
        received_batches = self._received.batches()
        received_counts = (
            self._received.read(received_batches)
            .groupBy("interval_sec")
            .agg(F.sum("n_records").alias("n_records"))
        )
        for label in distinct_values(
            self._released.read().join(
                received_counts, received_counts.columns, "anti"
            ),
            "label",
        ):
            if not rollback(label):
                raise RuntimeError(
                    f"records arrived for an interval of {label}, which the output cannot take back"
                )
            self._released.withdraw(label)

        is_first_run = not self._released.batches()
        pending = received_counts.join(self._released.read(), "interval_sec", "anti")
        for first_interval, last_interval, days in self._steps(pending):
            in_batch = col("interval_sec").between(first_interval, last_interval)
            records = self._records.read(days).where(in_batch)
            if not is_first_run:
                records = Lookup(pending.where(in_batch), ["interval_sec"]).join(
                    records, "semi"
                )
            label = f"{received_batches[0].label}-step{self._released.next_number()}"
            # An interrupted run may have published this batch with fewer records than it has now.
            rollback(label)
            publish(records, label)
            self._released.append(
                pending.where(in_batch).withColumn("label", lit(label)), label
            )

    @staticmethod
    def _steps(pending: DataFrame) -> list:
        """Split pending intervals into batches and return each batch's first interval, last interval and days."""
        bounds = (
            F.min("interval_sec"),
            F.max("interval_sec"),
            collect_set(epoch_to_date(col("interval_sec"))),
        )
        batch_size = paced_records(pending.sparkSession)
        n_pending, *overall_bounds = collect_aggregates(
            pending, zeroifnull(F.sum("n_records")), *bounds
        )
        if n_pending <= batch_size:
            return [overall_bounds] if n_pending else []
        cumulative_counts = with_sum_before(
            pending, [], ["interval_sec"], col("n_records"), "n_before", SECOND_BLOCKS
        )
        batches = cumulative_counts.groupBy(
            floor(col("n_before") / batch_size).alias("step")
        ).agg(*bounds)
        return sorted(batches.drop("step").collect())
