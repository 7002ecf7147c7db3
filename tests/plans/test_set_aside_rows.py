"""Jobs that reject rows must account for every input row."""

import csv

import pytest
from pyspark.errors import SparkRuntimeException

from tests import brute_force
from tests.comparison import assert_same_rows, collect_rows
from tripweave.plans import exports
from tripweave.plans.enrichment import key_join_inner, key_join_left
from tripweave.plans.parsing import validate_trip_lines
from tripweave.plans.trip_quality import quarantine
from tripweave.schemas import ENRICHED_SCHEMA
from tripweave.sources.dataset import read_table, read_tables


def test_every_trip_is_clean_or_quarantined(spark, odd_dir, tmp_path):
    clean_df, quarantined_df = quarantine(
        *read_tables(spark, odd_dir, "trips", "stations"), f"{tmp_path}/out"
    )
    assert_same_rows(
        clean_df.union(quarantined_df.drop("problems")),
        brute_force.table(odd_dir, "trips"),
    )


def test_every_joined_row_is_encoded_or_rejected(spark, odd_dir, tmp_path):
    encoded_df = exports.avro_encode_by_name(
        spark, odd_dir, folder=f"{tmp_path}/refused"
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/refused")
    id_cols = ["trip_id", "row_id"]
    assert_same_rows(
        encoded_df.select(id_cols).union(rejected_df.select(id_cols)),
        collect_rows(key_join_left(spark, odd_dir).select(id_cols)),
    )


def test_every_joined_row_conforms_to_schema_or_is_rejected(spark, odd_dir, tmp_path):
    valid_df = exports.conform_to_schema(spark, odd_dir, folder=f"{tmp_path}/refused")
    assert (
        valid_df.count() + spark.read.parquet(f"{tmp_path}/refused").count()
        == key_join_inner(spark, odd_dir).count()
    )


def test_strict_mode_raises_on_invalid_rows(spark, odd_dir):
    with pytest.raises(SparkRuntimeException, match="needs a valid value"):
        exports.conform_to_schema(spark, odd_dir, strict=True).count()
    with pytest.raises(SparkRuntimeException, match="malformed line"):
        validate_trip_lines(
            read_table(spark, odd_dir, "trip_lines"), strict=True
        ).count()


def test_quoted_csv_export_round_trips_every_name_through_standard_reader(
    spark, odd_dir, tmp_path
):
    exports.export_quoted_csv(spark, odd_dir, folder=f"{tmp_path}/csv")
    names = []
    for path in tmp_path.glob("csv/part-*"):
        with path.open(newline="", encoding="utf-8") as csv_file:
            names += [
                (row["name"],)
                for row in csv.DictReader(csv_file, ENRICHED_SCHEMA.names, strict=True)
            ]
    assert_same_rows(key_join_left(spark, odd_dir).select("name").fillna(""), names)
