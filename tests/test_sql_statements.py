"""Compare each job that has a SQL equivalent against its reference query in DuckDB."""

import pytest

from tests.comparison import assert_matches_sql, get_physical_plan
from tripweave.plans import (
    code_suggestions,
    delivery,
    enrichment,
    exports,
    parsing,
    publish,
    station_changes,
    station_reports,
    trip_quality,
    usage,
)
from tripweave.streaming import (
    conversion,
    drift,
    monitoring,
    routing,
    station_activity,
    station_feed,
    strict,
)

STATEMENTS = {
    code_suggestions.suggest_station_codes: code_suggestions.CODE_SUGGESTIONS_SQL,
    conversion.convert_csv_topic_to_avro: conversion.CONVERTED_TOPIC_SQL,
    delivery.reconcile_files_topic: delivery.LINE_DIFFERENCES_SQL,
    delivery.topic_offset_audit: delivery.PARTITION_HEALTH_SQL,
    delivery.trip_file_report: delivery.FILE_CHECKS_SQL,
    drift.stream_duration_drift: drift.DURATION_DRIFT_SQL,
    enrichment.enrich_both_ends: enrichment.TRIP_DISTANCES_SQL,
    enrichment.enrich_utc_times: enrichment.UTC_TIMES_SQL,
    enrichment.key_join_inner: enrichment.INNER_KEY_JOIN_SQL,
    enrichment.key_join_left: enrichment.LEFT_KEY_JOIN_SQL,
    enrichment.positional_join: enrichment.POSITIONAL_JOIN_SQL,
    enrichment.positional_join_per_batch: enrichment.BATCHED_POSITIONAL_JOIN_SQL,
    enrichment.row_position: enrichment.RECORD_POSITIONS_SQL,
    exports.avro_encode_by_name: exports.AVRO_BODIES_SQL,
    exports.conform_to_schema: exports.CURATED_TRIPS_SQL,
    exports.export_quoted_csv: exports.QUOTED_LINES_SQL,
    exports.format_csv_plain: exports.PLAIN_LINES_SQL,
    exports.schema_fit_report: exports.SCHEMA_COMPATIBILITY_SQL,
    monitoring.stream_batch_preview: monitoring.BATCH_PREVIEWS_SQL,
    monitoring.stream_late_trips: monitoring.LATE_TRIPS_SQL,
    parsing.parse_enriched_lines: parsing.PARSED_ENRICHED_LINES_SQL,
    parsing.parse_trip_lines: parsing.PARSED_TRIP_LINES_SQL,
    publish.publish_trip_sample: publish.TRIP_SAMPLE_SQL,
    publish.republish_lost_lines: publish.MISSING_LINES_SQL,
    routing.archive_topic_text: routing.TEXT_ARCHIVE_SQL,
    routing.stream_dead_letters: routing.DEAD_LETTERS_SQL,
    station_activity.stream_hourly_departures: station_activity.HOURLY_DEPARTURES_SQL,
    station_activity.stream_sliding_system_load: station_activity.SYSTEM_LOAD_SQL,
    station_activity.stream_station_balance: station_activity.STATION_BALANCE_SQL,
    station_activity.stream_station_bursts: station_activity.STATION_BURSTS_SQL,
    station_changes.station_history: station_changes.STATION_VERSIONS_SQL,
    station_changes.station_upsert: station_changes.CURRENT_STATIONS_SQL,
    station_feed.stream_enrich_as_of: station_feed.TRIPS_AS_OF_SQL,
    station_feed.stream_park_unknown_stations: station_feed.BUFFERED_TRIPS_SQL,
    station_reports.join_key_coverage: station_reports.JOIN_COVERAGE_SQL,
    station_reports.nearest_stations: station_reports.STATION_NEIGHBOURS_SQL,
    station_reports.station_export_diff: station_reports.EXPORT_DIFFERENCES_SQL,
    station_reports.station_quality_report: station_reports.STATION_PROBLEMS_SQL,
    station_reports.unknown_station_codes: station_reports.UNKNOWN_CODES_SQL,
    strict.enrich_fail_bad_batch: strict.BATCH_OUTCOMES_SQL,
    trip_quality.dedupe_trips: trip_quality.DISTINCT_TRIPS_SQL,
    trip_quality.quarantine_bad_trips: trip_quality.QUARANTINE_SQL,
    usage.peak_bikes_in_use: usage.FLEET_PEAKS_SQL,
    usage.route_duration_outliers: usage.SLOW_TRIPS_SQL,
    usage.station_daily_flow: usage.DAILY_FLOW_SQL,
    usage.station_idle_gaps: usage.IDLE_GAPS_SQL,
    usage.top_routes: usage.BUSIEST_ROUTES_SQL,
    usage.usage_rollup: usage.USAGE_TOTALS_SQL,
}

JOBS_WITH_LOOKUPS = [
    enrichment.enrich_both_ends,
    enrichment.positional_join_per_batch,
    exports.avro_encode_by_name,
    station_activity.stream_hourly_departures,
    station_feed.stream_park_unknown_stations,
    strict.enrich_fail_bad_batch,
]


@pytest.mark.parametrize("job", STATEMENTS)
def test_job_matches_reference_sql(spark, data_dir, job):
    result_df = job(spark, data_dir)
    assert_matches_sql(result_df, data_dir, STATEMENTS[job])
    plan = get_physical_plan(result_df)
    assert not any(
        operator in plan
        for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
    )


@pytest.mark.parametrize("job", JOBS_WITH_LOOKUPS)
def test_job_matches_reference_sql_when_stations_exceed_broadcast_limit(
    spark, odd_dir, as_if_large, job
):
    assert_matches_sql(job(spark, odd_dir), odd_dir, STATEMENTS[job])
