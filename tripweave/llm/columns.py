"""Column expressions that the text operators share."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    transform,
    translate,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str = "text") -> Column:
    """A text column as valid UTF-8, with a null read as the empty text."""
    return make_valid_utf8(coalesce(col(name), lit("")))


def split_words(text: Column) -> Column:
    """The runs of anything but ASCII white space."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and leave every other character as it is."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once. Written into the body of an array function, it would be evaluated per element."""
    return transform(array(value), lambda bound: use(bound))[0]


def expand_struct(rows: DataFrame, record: Column) -> DataFrame:
    """Add the fields of a costly struct as columns, in place of any columns of the same names.

    The struct comes out of a generator, so later filters and projections cannot repeat its computation.
    """
    holder = "_" * (1 + max(map(len, rows.columns)))
    held = rows.select("*", explode(array(record)).alias(holder))
    fields = held.schema[holder].dataType.names
    return held.withColumns({field: col(holder)[field] for field in fields}).drop(
        holder
    )
