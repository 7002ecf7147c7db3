"""Tests for dead-letter repair and Avro schema upgrades. The CSV lines are synthetic and deliberately malformed."""

from tests import brute_force
from tests.comparison import assert_same_rows, collect_rows
from tests.made_up import make_df, line, trip
from tripweave.operators.lines import parse_valid_trips
from tripweave.schemas import TRIP_SCHEMA
from tripweave.sources.dataset import read_registry
from tripweave.sources.topics import FolderTopic
from tripweave.streaming.conversion import upgrade_avro_topic
from tripweave.streaming.mending import (
    DeadLetterRepairJob,
    mend_dead_letters,
    repair_dead_letters,
)

MEMBER = "a b,1,c,2,30,1"
CASUAL = "a b,1,c,2,30,0"


def test_repairs_only_unambiguous_formatting_errors(spark):
    repairable = {
        "a b,1,c,2,30,1\r\n": (MEMBER, "line_end"),
        "a b;1;c;2;30;1": (MEMBER, "semicolons"),
        '"a b","1",c,2,30,"1"': (MEMBER, "quotes"),
        "a b , 1,c,\t2  ,30,1 ": (MEMBER, "padding"),
        "a b,1.0,c,2,30.00,1.0": (MEMBER, "zero_fraction"),
        "a b,1,c,2,30,True": (MEMBER, "member_word"),
        'a b;" 1";c;2;30;false\n': (
            CASUAL,
            "line_end,semicolons,quotes,padding,casual_word",
        ),
    }
    unrepairable = [
        None,
        "",
        ",,,",
        "a,1,c,2,30.5,1",
        "a,1,c,2-B,30,1",
        "a,1 1,c,2,30,1",
        '"a, b",1,c,2,30,1',
    ]
    unrepairable += [
        "a,true,c,2,30,1",
        "a,1,c,2,30,truest",
        "a,1,c,2,30," + " " * 100_000 + "x",
    ]
    values = [
        None if text is None else text.encode() for text in [*repairable, *unrepairable]
    ]
    dead_letters_df = make_df(
        spark,
        "msg_partition int, msg_offset bigint, msg_value binary",
        [(0, *row) for row in enumerate(values)],
    )
    assert_same_rows(
        repair_dead_letters(dead_letters_df),
        [(0, offset, *repaired) for offset, repaired in enumerate(repairable.values())],
    )


def test_republishes_only_dead_letters_as_valid_keyed_lines(spark, data_dir):
    values_by_id = {
        (row.msg_partition, row.msg_offset): row.msg_value
        for row in brute_force.table(data_dir, "trip_topic")
    }
    messages = collect_rows(mend_dead_letters(spark, data_dir))
    assert messages
    for partition, offset, repairs, key, text in messages:
        assert (
            brute_force.parse_trip_line(values_by_id.pop((partition, offset))) is None
        )
        assert brute_force.parse_trip_line(text.encode())[0] == key
        assert repairs
    unrepaired = (
        value
        for value in values_by_id.values()
        if value and not brute_force.parse_trip_line(value)
    )
    assert not any(
        brute_force.parse_trip_line(value.rstrip(b"\r\n").replace(b", ", b","))
        for value in unrepaired
    )


def test_repairs_topic_in_place(spark, folder, inbox):
    topic = FolderTopic(str(inbox), "trip")
    topic.append(
        make_df(
            spark,
            "msg_value string",
            [(line(trip(1)),), (line(trip(2)) + "\r",), ("cut,1",)],
        )
    )
    for _ in range(2):
        DeadLetterRepairJob(spark, folder, topic).drain(topic)
    assert_same_rows(
        parse_valid_trips(topic.read(spark)).select(TRIP_SCHEMA.names),
        [trip(1), trip(2)],
    )


def test_upgrade_reencodes_every_decodable_frame_with_newer_schema(spark, data_dir):
    target_schema = read_registry(spark, data_dir).get("enriched_trip-value", 2)
    writer_schemas = brute_force.load_enriched_schemas(data_dir)
    expected = []
    for record in brute_force.table(data_dir, "enriched_topic"):
        if fields := brute_force.decode_enriched_fields(
            record.msg_value, writer_schemas
        ):
            upgraded_frame = brute_force.encode_avro_frame(
                target_schema.schema_id, target_schema.schema_json, fields
            )
            expected.append(
                (
                    record.msg_partition,
                    record.msg_offset,
                    fields["schema_id"],
                    upgraded_frame.hex(),
                )
            )
    assert_same_rows(upgrade_avro_topic(spark, data_dir), expected)
