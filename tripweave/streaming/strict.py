"""Strict enrichment, in which one malformed line keeps its whole batch from being published."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_seconds, unix_seconds, zeroifnull

from tripweave import sql_parts as sql
from tripweave.sources.dataset import read_table, trip_topic
from tripweave.sources.stations import StaticStationSource
from tripweave.sources.topics import ENRICHED_TOPIC, FolderTopic, header
from tripweave.streaming.enrichment import EnrichmentJob, OnMalformed, EnrichmentConfig
from tripweave.streaming.jobs import BATCH_SECONDS
from tripweave.streaming.outputs import CsvSink
from tripweave.workspace import generate_scratch_path


def enrich_fail_bad_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich a dataset's input topic in strict mode and return each batch's status and record counts."""
    job_dir = generate_scratch_path(spark, "strict-enrichment")
    output_topic = FolderTopic.create(spark, f"{job_dir}/topic", ENRICHED_TOPIC)
    job = EnrichmentJob(
        spark,
        job_dir,
        StaticStationSource(read_table(spark, data_dir, "stations")),
        CsvSink(output_topic, headers={"batch_start": unix_seconds("batch_start")}),
        EnrichmentConfig(
            on_malformed=OnMalformed.FAIL_BATCH, batch_seconds=BATCH_SECONDS
        ),
    )
    job.drain(trip_topic(data_dir))

    batch_start = timestamp_seconds(header("batch_start", "bigint")).alias(
        "batch_start"
    )
    published_counts = output_topic.read(spark).groupBy(batch_start).count()
    return (
        job.batch_reports.read()
        .join(published_counts, "batch_start", "left")
        .select(
            "batch_start",
            "n_records",
            "n_malformed",
            (col("n_malformed") > 0).alias("failed"),
            zeroifnull("count").alias("n_published"),
        )
    )


BATCH_OUTCOMES_SQL = f"""
WITH {sql.TRIP_RECORDS}
SELECT batch_start, count(*) AS n_records, count(*) FILTER (NOT {sql.IS_WELL_FORMED}) AS n_malformed,
       n_malformed > 0 AS failed, if(failed, 0, coalesce(sum(n_stations), 0))::BIGINT AS n_published
FROM trip_records
LEFT JOIN (SELECT short_name, count(*) AS n_stations FROM stations GROUP BY ALL) {sql.ON_START_CODE}
GROUP BY batch_start
"""
