from collections import Counter, defaultdict

from tests import brute_force
from tests.comparison import assert_same_rows
from tripweave.plans.output_topic import (
    decode_avro_messages,
    enriched_topic_census,
    repair_enriched_stations,
)
from tripweave.schemas import ENRICHED_SCHEMA, RECORD_ID


def test_decodes_all_schema_versions_by_name_and_quarantines_undecodable_frames(
    spark, data_dir, tmp_path
):
    schemas = brute_force.load_enriched_schemas(data_dir)
    decoded = []
    undecodable = []
    for record in brute_force.table(data_dir, "enriched_topic"):
        record_id = (record.msg_partition, record.msg_offset)
        if frame := brute_force.decode_enriched_fields(record.msg_value, schemas):
            fields = {"bike_type": "classic", **frame}
            decoded.append(
                (
                    *record_id,
                    *map(
                        fields.get,
                        ["schema_id", *ENRICHED_SCHEMA.names, "bike_type", "district"],
                    ),
                )
            )
        elif (record.msg_value or b"").startswith(b"\0"):
            undecodable.append((*record_id, record.msg_value))

    assert_same_rows(
        decode_avro_messages(spark, data_dir, folder=f"{tmp_path}/out"), decoded
    )
    quarantined_df = spark.read.parquet(f"{tmp_path}/out/outcome=undecodable")
    assert_same_rows(quarantined_df.select(*RECORD_ID, "msg_value"), undecodable)


def test_repair_deduplicates_trips_and_joins_correct_station(spark, data_dir, tmp_path):
    stations = brute_force.load_stations_by_code(data_dir)
    trip_counts = Counter(trip for _, trip in brute_force.published_trips(data_dir))
    expected = [
        (*trip, *stations.get(trip[1], [None] * 9)[1:], count)
        for trip, count in trip_counts.items()
    ]

    assert_same_rows(
        repair_enriched_stations(spark, data_dir, folder=str(tmp_path)), expected
    )
    n_records = len(brute_force.table(data_dir, "enriched_topic"))
    assert (
        spark.read.parquet(f"{tmp_path}/set_aside").count()
        == n_records - trip_counts.total()
    )


def classify_message(value, schemas):
    """Return a message's kind, its schema ID, and whether its station differs from the trip's start station."""
    if value is None:
        return "missing", None, None
    if frame := brute_force.decode_enriched_fields(value, schemas):
        return (
            "frame",
            frame["schema_id"],
            frame["short_name"] != str(frame["start_station_code"]),
        )
    if value.startswith(b"\0"):
        return "bad_frame", None, None
    fields = value.split(b",")
    if (trip := brute_force.parse_trip_line(value)) and len(fields) == 14:
        return "line", None, fields[10] != b"%d" % trip[1]
    return "bad_line", None, None


def test_topic_census_counts_each_message_once(spark, data_dir):
    schemas = brute_force.load_enriched_schemas(data_dir)
    groups = defaultdict(list)
    for record in brute_force.table(data_dir, "enriched_topic"):
        kind, schema_id, has_wrong_station = classify_message(record.msg_value, schemas)
        groups[record.msg_time.date(), kind, schema_id].append(
            (len(record.msg_value or b""), has_wrong_station)
        )

    expected = []
    for group_key, messages in groups.items():
        sizes, mismatch_flags = zip(*messages, strict=True)
        expected.append(
            (
                *group_key,
                len(sizes),
                sum(sizes),
                None if None in mismatch_flags else sum(mismatch_flags),
            )
        )
    assert_same_rows(enriched_topic_census(spark, data_dir), expected)
