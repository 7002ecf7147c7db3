"""Registry of dataset-level jobs, keyed by name. Each job takes a SparkSession and a dataset directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tripweave.models import (
    anomalies,
    demand,
    destinations,
    duration,
    membership,
    profiles,
)
from tripweave.plans import (
    code_suggestions,
    delivery,
    enrichment,
    estimates,
    exports,
    network,
    output_topic,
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
    mending,
    monitoring,
    routing,
    station_activity,
    station_feed,
    strict,
)

REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    report.__name__: report
    for report in (
        anomalies.score_trip_anomalies,
        code_suggestions.suggest_station_codes,
        conversion.convert_csv_topic_to_avro,
        conversion.upgrade_avro_topic,
        delivery.reconcile_files_topic,
        delivery.topic_offset_audit,
        delivery.trip_file_report,
        demand.forecast_station_demand,
        destinations.predict_destination,
        drift.stream_duration_drift,
        duration.predict_trip_duration,
        enrichment.enrich_both_ends,
        enrichment.enrich_utc_times,
        enrichment.key_join_inner,
        enrichment.key_join_left,
        enrichment.positional_join,
        enrichment.positional_join_per_batch,
        enrichment.row_position,
        estimates.approx_distinct_routes,
        estimates.approx_duration_quantiles,
        estimates.sample_trips_per_system,
        exports.avro_encode_by_name,
        exports.conform_to_schema,
        exports.export_quoted_csv,
        exports.format_csv_plain,
        exports.schema_fit_report,
        membership.stream_score_membership,
        mending.mend_dead_letters,
        monitoring.stream_batch_preview,
        monitoring.stream_delivery_match,
        monitoring.stream_heavy_stations,
        monitoring.stream_late_trips,
        network.ride_time_from_hub,
        network.station_communities,
        network.station_components,
        network.station_pagerank,
        output_topic.decode_avro_messages,
        output_topic.enriched_topic_census,
        output_topic.repair_enriched_stations,
        parsing.parse_enriched_lines,
        parsing.parse_trip_lines,
        profiles.cluster_station_profiles,
        publish.publish_trip_sample,
        publish.republish_lost_lines,
        routing.archive_topic_text,
        routing.stream_dead_letters,
        routing.stream_dedupe_trips,
        station_activity.stream_hourly_departures,
        station_activity.stream_sliding_system_load,
        station_activity.stream_station_balance,
        station_activity.stream_station_bursts,
        station_changes.station_history,
        station_changes.station_upsert,
        station_feed.stream_enrich_as_of,
        station_feed.stream_park_unknown_stations,
        station_reports.join_key_coverage,
        station_reports.nearest_stations,
        station_reports.station_export_diff,
        station_reports.station_quality_report,
        station_reports.unknown_station_codes,
        strict.enrich_fail_bad_batch,
        trip_quality.dedupe_trips,
        trip_quality.quarantine_bad_trips,
        usage.peak_bikes_in_use,
        usage.route_duration_outliers,
        usage.station_daily_flow,
        usage.station_idle_gaps,
        usage.top_routes,
        usage.usage_rollup,
    )
}
