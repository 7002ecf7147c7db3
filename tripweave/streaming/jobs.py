"""Base classes for streaming jobs: query lifecycle, checkpoint recovery and exactly-once micro-batch writes."""

import json
from abc import ABC, abstractmethod
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tripweave.sources.topics import Topic
from tripweave.workspace import is_local, session_settings

BATCH_SECONDS = 10

_POLL_SEC = 0.05
_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class StreamJob(ABC):
    """Consumes a topic. The checkpoint and tables are stored in `folder`, so a restart resumes where it left off."""

    # Whether to rate-limit the source, splitting a large backlog into several micro-batches. Disable only
    # for jobs whose result depends on micro-batch boundaries.
    paced = True

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def transform(self, records: DataFrame) -> DataFrame:
        """Build the streaming plan that transforms topic records into output rows."""

    def start(self, source: Topic, every_sec: float | None = None) -> StreamingQuery:
        """Start the query, triggering every `every_sec` seconds. By default, process available records and stop."""
        stream_df = self.transform(source.read_stream(self.spark, self.paced))
        writer = self._writer(stream_df).option(
            "checkpointLocation", self._progress_folder()
        )
        if every_sec is None:
            return writer.trigger(availableNow=True).start()
        return writer.trigger(
            processingTime=f"{round(every_sec * 1000)} milliseconds"
        ).start()

    def drain(self, source: Topic) -> None:
        """Process the pending records of `source`, blocking until they are written."""
        self.start(source).awaitTermination()
        self.finish()

    def finish(self) -> None:
        """Run any work deferred until all pending records are consumed. No-op by default."""

    def keep_up_with(
        self, producer: Iterable[object], source: Topic, every_sec: float
    ) -> None:
        """Run a new query while `producer` populates an empty `source`, and stop it once everything is processed.

        Each iteration of `producer` must publish some records. It advances only after the query has processed them.
        """
        query = self.start(source, every_sec)
        try:
            last_offsets = _get_end_offsets(query)
            for _ in producer:
                while query.isActive and _get_end_offsets(query) == last_offsets:
                    query.awaitTermination(_POLL_SEC)
                if not query.isActive:
                    raise query.exception() or RuntimeError(
                        "the stream was stopped before the last delivery"
                    )
                last_offsets = _get_end_offsets(query)
        finally:
            query.stop()

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter: ...

    def _progress_folder(self) -> str:
        return f"{self.folder}/progress"


class MicroBatchJob(StreamJob):
    """A job that processes each micro-batch as a static DataFrame via `foreachBatch`."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        """Write one micro-batch. Must be idempotent, as a retry passes the same rows and `label`."""

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._on_batch)

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint: a restart keeps it, and a replay gets a new one.
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        if query_id is None:
            raise RuntimeError(
                "cannot identify the stream; PYSPARK_PIN_THREAD must not be switched off"
            )
        self.write_batch(batch_df, f"{query_id}-{batch_id}")


class AggregateJob(MicroBatchJob):
    """A stateful aggregation job that stores the rows updated by each micro-batch.

    Unless the session configures a state store provider, RocksDB is used so that state can exceed the heap size.
    """

    @abstractmethod
    def _is_stored(self, label: str) -> bool: ...

    @abstractmethod
    def _store(self, updates_df: DataFrame, label: str) -> None: ...

    def start(self, source: Topic, every_sec: float | None = None) -> StreamingQuery:
        with session_settings(self.spark, self._state_settings()):
            return super().start(source, every_sec)

    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        if self._is_stored(label):
            # State is updated only when the micro-batch is evaluated, so a retry must still consume it.
            batch_df.write.format("noop").mode("append").save()
        else:
            self._store(batch_df, label)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return super()._writer(stream_df).outputMode("update")

    def _state_settings(self) -> dict[str, str | int | bool]:
        """Return the state store settings, which cannot change after the first run.

        Each shuffle partition has its own state store, which every micro-batch commits.
        """
        num_partitions = self.spark.sparkContext.defaultParallelism
        if not is_local(self.spark):
            num_partitions = max(
                num_partitions, int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            )
        settings = {"spark.sql.shuffle.partitions": num_partitions}
        if (
            self.spark.conf.get(f"{_STATE_STORE_CONF_PREFIX}.providerClass", None)
            is None
        ):
            settings[f"{_STATE_STORE_CONF_PREFIX}.providerClass"] = _ROCKSDB_PROVIDER
            settings[f"{_STATE_STORE_CONF_PREFIX}.rocksdb.trackTotalNumberOfRows"] = (
                False
            )
        return settings


def _get_end_offsets(query: StreamingQuery) -> list:
    """Return the end offsets of the last completed micro-batch for each source that has produced records."""
    progress = query.lastProgress
    sources = json.loads(progress.json)["sources"] if progress else []
    return [
        source["endOffset"] for source in sources if source["endOffset"] is not None
    ]


def stop_gracefully(query: StreamingQuery) -> None:
    """Stop a query after its current trigger completes, or after its first if none has run yet."""
    initial_progress = query.lastProgress
    while not query.awaitTermination(_POLL_SEC):
        latest_progress = query.lastProgress
        if latest_progress is None:
            continue
        # A lagging query is never idle. Any micro-batch it has started since is reprocessed by the next run.
        has_completed_trigger = (
            initial_progress is None
            or latest_progress.timestamp != initial_progress.timestamp
        )
        if has_completed_trigger or not query.status["isTriggerActive"]:
            query.stop()
