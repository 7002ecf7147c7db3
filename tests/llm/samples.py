"""Helpers for building small test corpora. All texts here are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = "ba ko mi ru te zo fe la ni su vo da ñe ür".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "no\u00a0break\u2003here",
    "\x00 \x00",
    "😀 é É ß İ",
    "a\n\na\n \n \na",
]


def random_text(seed, n_words):
    """Generate a random word sequence that other seeds are unlikely to reproduce."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def table(spark, rows, schema="doc_id long, text string"):
    """Create a small DataFrame via Arrow so that reading it does not start a Python worker."""
    arrow_schema = spark.createDataFrame([], schema).limit(0).toArrow().schema
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def make_documents_df(spark, texts):
    return table(spark, enumerate(texts))


def with_conflicting_columns(df, *names):
    """Add columns whose names collide with those an operator uses."""
    return df.selectExpr("*", *(f"'clash' AS `{name}`" for name in names))


def read_sample_rows(data_dir, name, *columns):
    """Read the rows of a sample table as tuples without using Spark."""
    values = (
        pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
        .to_pydict()
        .values()
    )
    return list(zip(*values, strict=True))


def assert_same_rows(df, expected):
    assert sorted(map(tuple, df.collect()), key=repr) == sorted(
        map(tuple, expected), key=repr
    )
