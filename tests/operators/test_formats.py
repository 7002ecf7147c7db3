import csv
import io
import random
import struct

import pytest
from pyspark.sql.functions import lit

from tests.brute_force import encode_avro_record
from tests.comparison import assert_same_rows, collect_rows
from tests.made_up import (
    INFINITY,
    NAN,
    REGISTRY,
    avro_schema,
    make_df,
    with_row_ids,
    station,
    trip,
)
from tripweave.avro_schemas import AvroField, AvroSchema, SchemaError
from tripweave.operators.conform import conform_by_name
from tripweave.operators.formats import AvroFrame, AvroRecord, PlainLine, QuotedLine
from tripweave.operators.frames import with_decoded_frame
from tripweave.operators.joins import KeyJoin
from tripweave.schemas import ENRICHED_SCHEMA, ddl

NULLABLE_SCHEMA = REGISTRY.get("enriched_trip-value", 1)
STRICT_SCHEMA = REGISTRY.get("enriched_trip_strict-value", 1)
MIXED_SCHEMA = AvroSchema(
    2**31 + 1,
    "mixed",
    1,
    avro_schema({"n": "int", "s": ["string", "null"], "x": ["null", "double"]}),
)

RIDE = ("2024-01-01 08:00:00", 6001, "2024-01-01 08:05:00", 6002, 300, 1)
ALPHA = ("demo", "America/Montreal", 1, "Alpha", "6001", 45.5, -73.5, 20)
NO_STATION = (None,) * 8

# Reference bytes from the Apache Avro library for the trip, and for its station under each schema.
RIDE_HEX = "26323032342d30312d30312030383a30303a3030e25d26323032342d30312d30312030383a30353a3030e45dd80402"
STRICT_ALPHA_HEX = "0864656d6f20416d65726963612f4d6f6e747265616c020a416c706861e25d0000000000c0464000000000006052c028"
NULLABLE_ALPHA_HEX = (
    "020864656d6f0220416d65726963612f4d6f6e747265616c0202020a416c706861020836303031"
    "020000000000c046400200000000006052c00228"
)


def serialize_rows(value_format, df):
    return [
        value
        for (value,) in collect_rows(value_format.write(df, "value").select("value"))
    ]


def extreme_values():
    """Return rows with ints and string lengths around varint size boundaries, plus special and random doubles."""
    rng = random.Random(0)
    ints = [
        sign * 2**bits + offset
        for bits in (0, 6, 13, 20, 27)
        for sign in (1, -1)
        for offset in (-1, 0, 1)
    ]
    strings = [
        None,
        "",
        "é駅🚲\0",
        *("x" * size for size in (63, 64, 8191, 8192, 2**20)),
    ]
    doubles = [
        None,
        0.0,
        -0.0,
        NAN,
        INFINITY,
        -INFINITY,
        5e-324,
        1.7976931348623157e308,
    ]
    doubles += [struct.unpack("<d", rng.randbytes(8))[0] for _ in range(24)]
    return [
        (n, strings[i % len(strings)], doubles[i])
        for i, n in enumerate([*ints, 2**31 - 1, -(2**31)])
    ]


@pytest.mark.parametrize(
    ("schema", "place", "station_hex"),
    [
        (STRICT_SCHEMA, ALPHA, STRICT_ALPHA_HEX),
        (NULLABLE_SCHEMA, ALPHA, NULLABLE_ALPHA_HEX),
        (NULLABLE_SCHEMA, NO_STATION, "00" * 8),
    ],
    ids=["strict", "nullable", "no station"],
)
def test_frames_match_reference_bytes(spark, schema, place, station_hex):
    valid_df = conform_by_name(
        make_df(spark, ddl(ENRICHED_SCHEMA), [RIDE + place]), schema
    ).kept
    assert (
        serialize_rows(AvroFrame(schema), valid_df)[0].hex()
        == f"00{schema.schema_id:08x}{RIDE_HEX}{station_hex}"
    )


def test_extreme_values_match_reference_encoding(spark):
    values = extreme_values()
    expected = [
        encode_avro_record(
            MIXED_SCHEMA.schema_json, dict(zip(MIXED_SCHEMA.names, row, strict=True))
        )
        for row in values
    ]
    assert (
        serialize_rows(
            AvroRecord(MIXED_SCHEMA),
            make_df(spark, "n int, s string, x double", values),
        )
        == expected
    )


def test_apache_avro_decodes_serialized_record(spark):
    (payload,) = serialize_rows(
        AvroRecord(MIXED_SCHEMA),
        make_df(spark, "n int, s string, x double", [(-(2**31), "駅, 🚲", -73.5)]),
    )
    avro = spark._jvm.org.apache.avro
    reader = avro.generic.GenericDatumReader(
        avro.Schema.Parser().parse(MIXED_SCHEMA.schema_json)
    )
    decoder = avro.io.DecoderFactory.get().binaryDecoder(payload, None)
    record = reader.read(None, decoder)
    assert (record.get("n"), record.get("s").toString(), record.get("x")) == (
        -(2**31),
        "駅, 🚲",
        -73.5,
    )
    assert decoder.isEnd()


def test_frame_round_trip_is_lossless(spark):
    values = extreme_values()
    messages_df = AvroFrame(MIXED_SCHEMA).write(
        make_df(spark, "n int, s string, x double", values), "msg_value"
    )
    decoded_df = with_decoded_frame(
        messages_df, [MIXED_SCHEMA], MIXED_SCHEMA.fields
    ).select("frame.*")
    assert_same_rows(decoded_df, [(MIXED_SCHEMA.schema_id, *row) for row in values])


def test_encoding_raises_on_null_in_required_field(spark):
    with pytest.raises(Exception, match="a required field of mixed version 1 is null"):
        serialize_rows(
            AvroRecord(MIXED_SCHEMA),
            make_df(spark, "n int, s string, x double", [(None, "a", 1.0)]),
        )


@pytest.mark.parametrize(
    "wanted",
    [AvroField("other", "int"), AvroField("s", "int")],
    ids=["no default", "narrower"],
)
def test_incompatible_reader_schema_raises(spark, wanted):
    with pytest.raises(SchemaError, match=wanted.name):
        with_decoded_frame(
            spark.range(1).withColumn("msg_value", lit(b"")), [MIXED_SCHEMA], [wanted]
        )


def test_plain_line_is_unquoted_and_writes_null_literals(spark):
    df = make_df(
        spark,
        ddl(ENRICHED_SCHEMA),
        [RIDE + ("demo", "", 3, "Gamma, North", "6003", 45.0, 1e-4, None)],
    )
    expected = "2024-01-01 08:00:00,6001,2024-01-01 08:05:00,6002,300,1,demo,,3,Gamma, North,6003,45.0,1.0E-4,null"
    assert serialize_rows(PlainLine(), df) == [expected]


def test_quoted_line_round_trips_through_csv_parser(spark):
    values = ["a,b", 'The "Old" Dock', "two\r\nlines", " a\\b ", "null"]
    columns = [f"c{index}" for index in range(len(values))]
    (csv_line,) = serialize_rows(
        QuotedLine(columns),
        make_df(spark, ", ".join(f"{name} string" for name in columns), [values]),
    )
    assert list(csv.reader(io.StringIO(csv_line, newline=""))) == [values]


def test_quoted_line_distinguishes_null_from_empty_string(spark):
    assert serialize_rows(
        QuotedLine("abc"),
        make_df(spark, "a string, b string, c int", [(None, "", None)]),
    ) == [',"",']


@pytest.mark.parametrize(
    "value_format", [PlainLine(), QuotedLine(), AvroFrame(NULLABLE_SCHEMA)], ids=type
)
def test_serializing_stations_before_join_gives_same_output(spark, value_format):
    trips_df = make_df(spark, "trips", with_row_ids([trip(1), trip(2), trip(3)]))
    stations_df = make_df(
        spark,
        "stations",
        with_row_ids([station(1, "a,b"), (None, "", None, None, "2", None, NAN, None)]),
    )
    expected = serialize_rows(value_format, KeyJoin(stations_df, "left").pair(trips_df))
    assert (
        serialize_rows(
            value_format,
            KeyJoin(value_format.prewrite(stations_df), "left").pair(trips_df),
        )
        == expected
    )
