"""Repair of dead letters with formatting errors, so that their trips can still be enriched."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, regexp_replace

from tripweave.functions.text import first_field, concat_flag_names, decode_utf8
from tripweave.operators.lines import (
    select_dead_letters,
    parse_lines,
    parse_trip_records,
    filter_well_formed,
)
from tripweave.schemas import RECORD_ID
from tripweave.sources.dataset import trip_topic
from tripweave.sources.topics import (
    TRIP_TOPIC,
    FolderTopic,
    Topic,
    decode_records,
    header,
    build_source_headers,
    extract_source_id,
)
from tripweave.streaming.jobs import MicroBatchJob
from tripweave.workspace import cached, generate_scratch_path

# Regex pattern and replacement for each rule, applied in order. No rule guesses or drops a value.
REPAIR_RULES = {
    "line_end": (r"(?<![\r\n])[\r\n]+\z", ""),
    "semicolons": (
        r"\A([^,;]*);([^,;]*);([^,;]*);([^,;]*);([^,;]*);([^,;]*)\z",
        "$1,$2,$3,$4,$5,$6",
    ),
    "quotes": (r'(?<![^,])"([^",]*)"(?![^,])', "$1"),
    "padding": (r"(?<![^,])[ \t]+|(?<![ \t])[ \t]+(?![^,])", ""),
    "zero_fraction": (r"(?<=,)([+-]?[0-9]+)\.0+(?![^,])", "$1"),
    "member_word": (r"\A((?:[^,]*,){4}[^,]*),(?i:true)(?![^,])", "$1,1"),
    "casual_word": (r"\A((?:[^,]*,){4}[^,]*),(?i:false)(?![^,])", "$1,0"),
}


def repair_dead_letters(dead_letters: DataFrame) -> DataFrame:
    """Apply `REPAIR_RULES` and return the well-formed results: record ID, new `line` and applied rules (`mends`)."""
    df = dead_letters.withColumn("sent", decode_utf8("msg_value"))
    previous_col = "sent"
    rule_flags = {}
    for rule_name, (pattern, replacement) in REPAIR_RULES.items():
        df = df.withColumn(
            rule_name, regexp_replace(previous_col, pattern, replacement)
        )
        rule_flags[rule_name], previous_col = (
            col(rule_name) != col(previous_col),
            rule_name,
        )
    lines = df.select(
        *RECORD_ID,
        col(previous_col).alias("line"),
        concat_flag_names(rule_flags).alias("mends"),
    )
    return filter_well_formed(parse_lines(lines, "line")).select(*lines.columns)


class DeadLetterRepairJob(MicroBatchJob):
    """Repairs a trip topic's malformed records where possible and republishes them with the standard message key.

    `target` may be the source topic: a repaired record is well-formed, so it is not republished again.
    """

    def __init__(self, spark: SparkSession, folder: str, target: Topic) -> None:
        super().__init__(spark, folder)
        self._target = target

    def read(self) -> DataFrame:
        """Return each repaired message with the original dead letter's ID and the applied rules (`mends`)."""
        messages = decode_records(self._target.read(self.spark)).select(
            *extract_source_id(), header("mends"), "msg_key", "msg_value"
        )
        return messages.where(isnotnull("mends"))

    def transform(self, records: DataFrame) -> DataFrame:
        return repair_dead_letters(
            select_dead_letters(parse_trip_records(records))
        ).select(
            first_field("line").alias("msg_key"),
            col("line").alias("msg_value"),
            build_source_headers("mends"),
        )

    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        with cached(batch_df):
            # An empty write to the source topic would trigger another micro-batch, causing an infinite loop.
            if not batch_df.isEmpty():
                self._target.append(batch_df, label)


def mend_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and republish the malformed records of a dataset's input topic where it is safe to do so."""
    folder = generate_scratch_path(spark, "mending")
    job = DeadLetterRepairJob(
        spark, folder, FolderTopic.create(spark, f"{folder}/topic", TRIP_TOPIC)
    )
    job.drain(trip_topic(data_dir))
    return job.read()
