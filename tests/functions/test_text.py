import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType, IntegerType, LongType

from tests.comparison import collect_rows
from tests.made_up import BOM, INFINITY, NAN, make_df
from tripweave.functions.text import (
    parse_canonical_int,
    quote_csv_field,
    format_double,
    first_field,
    parse_value,
    decode_utf8,
)


def assert_maps(spark, dtype, expression, expected):
    df = make_df(spark, f"x {dtype}", [(value,) for value in expected])
    assert [result for (result,) in collect_rows(df.select(expression))] == list(
        expected.values()
    )


def test_parses_signed_ascii_integers_within_32_bits(spark):
    accepted = {
        "7": 7,
        "+1": 1,
        "007": 7,
        "-0": 0,
        "2147483647": 2**31 - 1,
        "-2147483648": -(2**31),
        "0" * 30: 0,
    }
    rejected = dict.fromkeys(
        [
            "",
            " 1",
            "1 ",
            "1\n",
            "1\r",
            "1.0",
            "1e3",
            "+",
            "--1",
            "2147483648",
            "१२",
            None,
        ]
    )
    assert_maps(
        spark, "string", parse_value(col("x"), IntegerType()), accepted | rejected
    )


def test_parses_doubles_with_optional_fraction_and_exponent(spark):
    accepted = {"45": 45.0, "-73.5": -73.5, "+1.5E7": 1.5e7, "1e-4": 1e-4}
    rejected = dict.fromkeys(["", "45,5", "null", "inf", "1.5d", "0x10", "1e", None])
    assert_maps(
        spark, "string", parse_value(col("x"), DoubleType()), accepted | rejected
    )


def test_parse_value_rejects_unsupported_types(spark):
    with pytest.raises(TypeError, match="bigint"):
        parse_value(col("x"), LongType())


def test_parse_canonical_int_accepts_only_canonical_decimal_strings(spark):
    rejected = dict.fromkeys(["06100", "+6100", "6100 ", "6100-B", "-0", "2147483648"])
    assert_maps(
        spark,
        "string",
        parse_canonical_int(col("x")),
        {"6100": 6100, "0": 0, "-1": -1} | rejected,
    )


def test_first_field_returns_text_before_first_comma(spark):
    assert_maps(
        spark,
        "string",
        first_field("x"),
        {"a,b": "a", '"a,x",1': '"a', ",,,": "", " a ": " a ", "": ""},
    )


def test_decode_utf8_replaces_invalid_bytes_without_trimming(spark):
    # The invalid UTF-8 sequences are intentional.
    cases = {
        b"a\xffb": "a�b",
        b"\xe2\x82,": "�,",
        f"{BOM}é\r\n".encode(): f"{BOM}é\r\n",
        b"": "",
        None: None,
    }
    assert_maps(spark, "binary", decode_utf8("x"), cases)


def test_format_double_uses_shortest_round_trip_digits(spark):
    plain = {
        45.0: "45.0",
        -0.0: "-0.0",
        0.001: "0.001",
        9999999.0: "9999999.0",
        0.1 + 0.2: "0.30000000000000004",
    }
    scientific = {
        1e-4: "1.0E-4",
        1e7: "1.0E7",
        -1.5e7: "-1.5E7",
        2e23: "2.0E23",
        1.2345e100: "1.2345E100",
    }
    special_values = {
        NAN: "NaN",
        INFINITY: "Infinity",
        -INFINITY: "-Infinity",
        None: None,
    }
    assert_maps(
        spark, "double", format_double(col("x")), plain | scientific | special_values
    )


def test_quotes_csv_fields_only_when_required(spark):
    cases = {
        "": '""',
        "a,b": '"a,b"',
        'a"b': '"a""b"',
        "a\nb": '"a\nb"',
        " a\\b ": " a\\b ",
        None: None,
    }
    assert_maps(spark, "string", quote_csv_field(col("x")), cases)
