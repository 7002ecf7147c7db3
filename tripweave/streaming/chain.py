"""End-to-end pipeline from the trip files to a consumer of the enriched topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from tripweave.operators.frames import with_decoded_frame
from tripweave.plans.publish import publish_files
from tripweave.sources.registry import ENRICHED_SUBJECT, SchemaRegistry
from tripweave.sources.stations import StationSource
from tripweave.sources.topics import Topic
from tripweave.streaming.enrichment import EnrichmentJob
from tripweave.streaming.outputs import AvroSink


def run_pipeline(
    spark: SparkSession,
    folder: str,
    *,
    trip_folder: str,
    stations: StationSource,
    trips: Topic,
    enriched: Topic,
    registry: SchemaRegistry,
    subject: str = ENRICHED_SUBJECT,
    version_no: int = 1,
) -> DataFrame:
    """Publish the files to `trips`, enrich that stream by station code, and publish Avro to `enriched`.

    The enrichment job stores its checkpoints and side tables in `folder`. Returns the records consumed from
    `enriched`, decoded using the schema ID in each frame.
    """
    schema = registry.get(subject, version_no)
    publish_files(spark, trip_folder, trips)
    EnrichmentJob(spark, folder, stations, AvroSink(enriched, schema)).drain(trips)
    decoded_df = with_decoded_frame(
        enriched.read(spark), registry.family(subject), schema.fields
    )
    return decoded_df.where(isnotnull("frame")).select("frame.*").drop("schema_id")
