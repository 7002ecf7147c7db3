"""Check physical plans for performance problems that are negligible on test data but expensive on a cluster."""

import re

import pytest

from tests.comparison import get_physical_plan
from tripweave.models.duration import predict_trip_duration
from tripweave.operators.formats import QuotedLine
from tripweave.plans import (
    enrichment,
    exports,
    output_topic,
    parsing,
    station_reports,
    usage,
)
from tripweave.sources.dataset import read_tables

JIT_LIMIT_BYTES = 8000


def quoted_lines(spark, data_dir):
    """Build the query that `export_quoted_csv` executes eagerly before returning."""
    return exports.enriched_lines(
        *read_tables(spark, data_dir, "trips", "stations"), QuotedLine()
    )


@pytest.mark.parametrize(
    "job",
    [
        enrichment.enrich_both_ends,
        enrichment.enrich_utc_times,
        exports.avro_encode_by_name,
        exports.format_csv_plain,
        output_topic.enriched_topic_census,
        parsing.parse_enriched_lines,
        parsing.parse_trip_lines,
        predict_trip_duration,
        quoted_lines,
        usage.peak_bikes_in_use,
    ],
)
def test_codegen_methods_stay_below_jit_limit(spark, odd_dir, configure, job):
    configure({"spark.sql.adaptive.enabled": False})
    method_sizes = re.findall(
        r"maxMethodCodeSize:([0-9]+)", get_physical_plan(job(spark, odd_dir), "codegen")
    )
    assert max(map(int, method_sizes)) < JIT_LIMIT_BYTES


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (enrichment.row_position, "msg_partition:int,msg_offset:bigint"),
        (
            station_reports.unknown_station_codes,
            "trip_id:bigint,start_station_code:int,end_station_code:int",
        ),
        (usage.top_routes, "start_station_code:int,end_station_code:int"),
        (usage.usage_rollup, "start_station_code:int,duration_sec:int,is_member:int"),
    ],
)
def test_scan_prunes_unused_columns(spark, odd_dir, job, columns):
    assert f"ReadSchema: struct<{columns}>" in get_physical_plan(job(spark, odd_dir))


def test_enrichment_pushes_down_filter_and_avoids_shuffle(spark, odd_dir):
    plan = get_physical_plan(
        enrichment.key_join_left(spark, odd_dir).where("duration_sec > 600")
    )
    assert "GreaterThan(duration_sec,600)" in plan
    assert "hashpartitioning" not in plan
