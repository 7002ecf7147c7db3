"""Helpers for comparing a job's output with expected rows or the result of an equivalent SQL query."""

import contextlib
import datetime
import io
import math
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, with timestamps as naive UTC datetimes."""
    table = _plain(result.toArrow() if isinstance(result, DataFrame) else result)
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def get_physical_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def largest_task_share(df: DataFrame) -> float:
    """Measure skew as the fraction of rows in the largest output partition."""
    partition_sizes = Counter(
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables of a dataset."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "**/*.parquet" if path.is_dir() else path
            conn.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}', hive_partitioning = false)"
            )
        return conn.sql(query).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple], tolerance: float = 0
) -> None:
    """Assert that the rows match in any order, including duplicates. Doubles use the relative `tolerance`."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else map(tuple, actual),
        key=_order,
    )
    expected = sorted(map(tuple, expected), key=_order)
    for row, expected_row in zip(actual, expected, strict=False):
        is_equal = row == expected_row or all(
            _equal(a, b, tolerance) for a, b in zip(row, expected_row, strict=True)
        )
        assert is_equal, f"found {row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that a DataFrame's column names, types and rows match the result of a DuckDB query."""
    actual = _plain(df.toArrow())
    expected = _plain(run_sql(data_dir, query))
    assert (
        actual.schema == expected.schema
    ), f"found\n{actual.schema}\nexpected\n{expected.schema}"
    assert_same_rows(collect_rows(actual), collect_rows(expected), tolerance=1e-9)


def _plain(table: pa.Table) -> pa.Table:
    def normalize_type(data_type: pa.DataType) -> pa.DataType:
        return pa.timestamp("us") if pa.types.is_timestamp(data_type) else data_type

    return table.cast(
        pa.schema([(field.name, normalize_type(field.type)) for field in table.schema])
    )


def _order(row: tuple) -> tuple[str, str]:
    """Build a sort key with doubles last, so rounding errors cannot reorder rows that differ in other columns."""
    exact_values = [
        str(v) if isinstance(v, datetime.date) else v
        for v in row
        if not isinstance(v, float)
    ]
    return repr(exact_values), repr(
        [value + 0.0 if isinstance(value, float) else None for value in row]
    )


def _equal(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
