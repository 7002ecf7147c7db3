"""Tests for line parsing. The lines and records are synthetic, and most are intentionally malformed."""

import pytest

from tests.comparison import assert_same_rows, collect_rows
from tests.made_up import make_df, make_topic_record, trip
from tripweave.operators.lines import (
    select_dead_letters,
    parse_lines,
    parse_trip_records,
    select_valid_trips,
    drop_headers,
)
from tripweave.plans.parsing import validate_trip_lines
from tripweave.schemas import TRIP_SCHEMA

VALID_LINES = {
    "a,1,b,2,3,1": ("a", 1, "b", 2, 3, 1),
    "a,1,b,2,3,1,extra,more": ("a", 1, "b", 2, 3, 1),
    ",1,,2,3,1": ("", 1, "", 2, 3, 1),
    '" a",+1,null,007,-3,5': ('" a"', 1, "null", 7, -3, 5),
}
FIRST_BAD_FIELD = {
    "": 2,
    ",,,": 2,
    "a, 1,b,2,3,1": 2,
    '"a,x",1,b,2,3,1': 2,
    "a,1,b": 4,
    "a,1,b,2147483648,3,1": 4,
    "a,1,b,2,1.5,x": 5,
    "a,1,b,2,3": 6,
    "a,1,b,2,3,": 6,
    "a,1,b,2,3,1\r": 6,
}


def make_lines_df(spark, lines):
    return make_df(
        spark,
        "trip_lines",
        [("a.csv", line_no, text) for line_no, text in enumerate(lines)],
    )


def test_dates_are_not_validated_and_extra_fields_are_ignored(spark):
    parsed_df = parse_lines(make_lines_df(spark, VALID_LINES), "line_text")
    assert collect_rows(parsed_df.select(*TRIP_SCHEMA.names, "bad_field")) == [
        (*fields, None) for fields in VALID_LINES.values()
    ]


def test_malformed_line_reports_first_invalid_field(spark):
    parsed_df = parse_lines(make_lines_df(spark, FIRST_BAD_FIELD), "line_text")
    assert (
        dict(collect_rows(parsed_df.select("line_text", "bad_field")))
        == FIRST_BAD_FIELD
    )


def test_extra_fields_can_be_forbidden_and_nulls_allowed(spark):
    lines_df = make_lines_df(
        spark, ["a,1,null,2,null,1", "a,null,b,2,3,1", "a,1,b,2,3,1,"]
    )
    parsed_df = parse_lines(
        lines_df, "line_text", nullable=["end_date", "duration_sec"], extra_fields=False
    )
    results = collect_rows(parsed_df.select("end_date", "duration_sec", "bad_field"))
    assert results == [(None, None, None), ("b", 3, 2), ("b", 3, 7)]


def test_strict_parsing_raises_even_when_all_columns_are_pruned(spark):
    assert validate_trip_lines(
        make_lines_df(spark, VALID_LINES), strict=True
    ).count() == len(VALID_LINES)
    with pytest.raises(
        Exception, match="malformed line: is_member is missing or no int: a,1,b,2,3"
    ):
        validate_trip_lines(
            make_lines_df(spark, [*VALID_LINES, "a,1,b,2,3"]), strict=True
        ).count()


def test_records_split_into_valid_trips_and_dead_letters_with_raw_payload(spark):
    parsed_df = parse_trip_records(
        make_df(
            spark,
            "trip_topic",
            [
                make_topic_record(0, trip()),
                make_topic_record(1, b"\xff,1"),
                make_topic_record(2, None),
            ],
        )
    )
    assert collect_rows(
        select_valid_trips(parsed_df).select("msg_offset", *TRIP_SCHEMA.names)
    ) == [(0, *trip())]
    assert collect_rows(
        select_dead_letters(parsed_df).select(
            "msg_offset", "msg_value", "bad_field", "reason"
        )
    ) == [
        (1, b"\xff,1", 4, "end_station_code is missing or no int"),
        (2, None, None, "the record has no value"),
    ]


def test_drop_headers_removes_lowest_numbered_line_per_file(spark):
    lines_df = make_df(
        spark, "trip_lines", [("a", 9, "second"), ("a", -4, "first"), ("b", 9, "only")]
    )
    assert_same_rows(drop_headers(lines_df), [("a", 9, "second")])
