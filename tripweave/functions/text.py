"""Column expressions for parsing and formatting text records."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    lower,
    make_valid_utf8,
    regexp_replace,
    replace,
    substring_index,
    when,
)
from pyspark.sql.types import DataType, DoubleType, IntegerType, StringType, StructField

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
NULL_LITERAL = "null"

# Spark's casts also accept padded numbers and literals such as "inf", so validate strings before casting.
_INTEGER = r"\A[+-]?[0-9]+\z"
_CANONICAL_INTEGER = r"\A(?:0|-?[1-9][0-9]*)\z"
_DECIMAL_NUMBER = r"\A[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z"


def decode_utf8(column: str) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return make_valid_utf8(col(column).cast("string"))


def first_field(line: Column | str) -> Column:
    """Return the text before the first comma, or the whole line if there is none. Used as the message key."""
    return substring_index(line, ",", 1)


def parse_value(text: Column, data_type: DataType) -> Column:
    """Strictly parse text as a string, 32-bit int or double. Return null if it is invalid for that type."""
    if data_type == StringType():
        return text
    if data_type == IntegerType():
        return when(text.rlike(_INTEGER), text.try_cast("int"))
    if data_type == DoubleType():
        return when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double"))
    raise TypeError(
        f"lines hold string, int and double fields, not {data_type.simpleString()}"
    )


def parse_canonical_int(text: Column) -> Column:
    """Parse an int in canonical decimal form. Return null for other input, such as '06100', '+6100' or '6100 '."""
    return when(text.rlike(_CANONICAL_INTEGER), text.try_cast("int"))


def lower_hex(data: Column | str) -> Column:
    """Encode bytes as a lowercase hex string."""
    return lower(F.hex(data))


def format_double(value: Column) -> Column:
    """Format a double as its shortest round-trip representation, such as 45.0 or 1.5E7."""
    text = value.cast("string")
    # Before Java 19, the cast emits extra digits for some values in scientific notation, such as 2.0E23.
    rounded = [format_string(f"%.{decimals}E", value) for decimals in (14, 15, 16)]
    shortest = coalesce(
        *(
            when(candidate.try_cast("double") == value, candidate)
            for candidate in rounded
        ),
        text,
    )
    trimmed = regexp_replace(shortest, r"(\.[0-9]+?)0*E\+?(-?)0*", "$1E$2")
    return when(text.contains("E"), trimmed).otherwise(text)


def format_value(field: StructField) -> Column:
    """Format a string, int or double column for text output, preserving nulls."""
    value = col(field.name)
    return (
        format_double(value) if field.dataType == DoubleType() else value.cast("string")
    )


def quote_csv_field(text: Column) -> Column:
    """Quote a CSV field if it is empty or contains a comma, quote or line break. Embedded quotes are doubled."""
    quote = lit('"')
    quoted = concat(quote, replace(text, quote, lit('""')), quote)
    return when((text == "") | text.rlike('[,"\r\n]'), quoted).otherwise(text)


def concat_flag_names(flags: dict[str, Column]) -> Column:
    """Return the comma-separated names of the true flags in input order, or an empty string if there are none."""
    return concat_ws(",", *(when(condition, name) for name, condition in flags.items()))
