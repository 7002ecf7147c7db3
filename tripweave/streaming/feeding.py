"""Enrichment test harness: publishes trip files in batches to a running stream and logs per-batch metrics."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from tripweave.operators.joins import KeyJoin
from tripweave.operators.lines import is_well_formed, select_valid_trips
from tripweave.plans.publish import BATCH_SIZE, publish_batches
from tripweave.schemas import TOPIC_RECORD_DDL
from tripweave.sources.stations import StaticStationSource
from tripweave.sources.tables import BatchTable
from tripweave.sources.topics import FolderTopic
from tripweave.streaming.enrichment import PREVIEW_ROWS, EnrichmentJob, EnrichmentConfig
from tripweave.streaming.outputs import CsvSink

_COUNT_COLUMNS = ("n_records", "n_malformed", "n_unmatched", "n_published")
_LOG_DDL = ", ".join(
    f"{name} bigint"
    for name in ("batch_no", "first_offset", "last_offset", *_COUNT_COLUMNS)
)
_TRIGGER_SEC = 0.2

logger = logging.getLogger(__name__)


class LoggedEnrichmentJob(EnrichmentJob):
    """Enriches trips by station code and writes CSV, with a preview and a metrics row in `log` per micro-batch."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stations: DataFrame,
        enriched: FolderTopic,
    ) -> None:
        super().__init__(
            spark,
            folder,
            StaticStationSource(stations),
            CsvSink(enriched),
            EnrichmentConfig(preview_rows=PREVIEW_ROWS),
        )
        # Disable rate limiting: the producer sets the batch size, and the log must reflect each batch as sent.
        self.paced = False
        self.log = BatchTable(spark, f"{folder}/log", _LOG_DDL)
        self._published = BatchTable(spark, enriched.path, TOPIC_RECORD_DDL)
        self._unmatched = KeyJoin(stations, "anti")

    def feed(
        self, lines: DataFrame, topic: FolderTopic, batch_size: int = BATCH_SIZE
    ) -> DataFrame:
        """Publish numbered lines to an empty topic, waiting for each batch to be processed, and return the log."""
        self.keep_up_with(
            publish_batches(lines, topic, batch_size), topic, _TRIGGER_SEC
        )
        return self.log.read()

    def _after_publishing(self, parsed: DataFrame, label: str) -> None:
        batch_no = len(self.log.batches_before(label))
        published = self._published.read_batch(label)
        indicators = parsed.select(
            "msg_offset",
            lit(1).alias("n_records"),
            (~is_well_formed()).alias("n_malformed"),
        )
        for name, df in {
            "n_unmatched": self._unmatched.pair(select_valid_trips(parsed)),
            "n_published": published,
        }.items():
            indicators = indicators.unionByName(
                df.select(lit(1).alias(name)), allowMissingColumns=True
            )
        batch_metrics = indicators.agg(
            lit(batch_no).cast("long").alias("batch_no"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            *(
                zeroifnull(F.sum(col(name).cast("long"))).alias(name)
                for name in _COUNT_COLUMNS
            ),
        )
        self.log.append(batch_metrics, label)
        logger.info("finished batch %d", batch_no)
