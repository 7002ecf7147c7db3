"""Compaction of small streaming output files into large files partitioned by day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, input_file_name, xxhash64

from tripweave.functions.dates import utc_day
from tripweave.operators.ordering import HASH_BLOCKS, with_position
from tripweave.operators.rows import distinct_values
from tripweave.schemas import ENRICHED_SCHEMA, RECORD_ID, RECORD_ID_DDL, ddl
from tripweave.sources.tables import BatchTable, PartitionedTable

ROWS_PER_FILE = 1_000_000

_PAIR_DDL = f"{RECORD_ID_DDL}, row_id bigint, msg_day date, {ddl(ENRICHED_SCHEMA)}"


class CompactedTrips:
    """The trip-station pairs that an enrichment stream wrote to a `TableSink`, partitioned by message date.

    Each compaction commits atomically and is labelled with the last stream batch it includes, so an
    interrupted run can safely be retried.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = PartitionedTable(spark, folder, _PAIR_DDL, "msg_day")

    def read(self) -> DataFrame:
        """Return one row per trip-station pair, with its file path in `data_file`."""
        return self._table.read().withColumn("data_file", input_file_name())

    def compact(
        self, source_table: BatchTable, rows_per_file: int = ROWS_PER_FILE
    ) -> None:
        """Compact new batches from `source_table`, rewriting only the daily partitions that receive new rows."""
        last_compacted_batch = max(map(int, self._table.labels()), default=0)
        if not (
            new_batches := [
                batch
                for batch in source_table.batches()
                if batch.number > last_compacted_batch
            ]
        ):
            return
        new_pairs = source_table.read(new_batches).select(
            *RECORD_ID,
            "row_id",
            utc_day("msg_time").alias("msg_day"),
            *ENRICHED_SCHEMA.names,
        )
        affected_days = distinct_values(new_pairs, "msg_day")
        pairs = new_pairs.unionByName(self._table.read(affected_days)).withColumn(
            "lot", xxhash64(*RECORD_ID, "row_id")
        )
        numbered = with_position(pairs, ["lot"], within=["msg_day"], blocks=HASH_BLOCKS)
        repartitioned = numbered.repartition(
            "msg_day", expr(f"pos div {rows_per_file:d}")
        ).drop("lot", "pos")
        self._table.replace(
            repartitioned,
            affected_days,
            label=str(new_batches[-1].number),
            rows_per_file=rows_per_file,
        )
