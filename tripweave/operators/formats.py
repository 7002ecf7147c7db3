"""Serialize a row's fields into one value: a plain line, a quoted CSV line, an Avro record or an Avro frame.

A join repeats a station for each of its trips. `prewrite` serializes the station's fields before the join,
so they are encoded once per station instead of once per trip. This optimization never changes the result.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit, raise_error
from pyspark.sql.types import StringType

from tripweave.avro_schemas import AvroSchema
from tripweave.functions.avro_writing import encode_field, encode_null
from tripweave.functions.text import NULL_LITERAL, quote_csv_field, format_value
from tripweave.operators.conform import field_value
from tripweave.schemas import ENRICHED_SCHEMA


def _cell_column_name(name: str) -> str:
    return f"_cell_{name}"


class RecordFormat(ABC):
    """Base serializer that encodes each column in `names` as a cell and concatenates the cells in order."""

    def __init__(self, names: Sequence[str] = tuple(ENRICHED_SCHEMA.names)) -> None:
        self.names = names

    def prewrite(self, df: DataFrame) -> DataFrame:
        """Add serialized cell columns for the fields present in `df`, for `write` to reuse."""
        pending = [
            name
            for name in self.names
            if name in df.columns and _cell_column_name(name) not in df.columns
        ]
        return self._with_cells(df, pending)

    def write(self, df: DataFrame, output_col: str) -> DataFrame:
        """Replace the fields with a single serialized `output_col`. All fields must be present in `df`."""
        cell_cols = [_cell_column_name(name) for name in self.names]
        passthrough_cols = [
            name
            for name in df.columns
            if name not in self.names and name not in cell_cols
        ]
        # Pre-serialized cells are also null in the unmatched rows of an outer join.
        value = self._join(
            [
                coalesce(_cell_column_name(name), self._null_cell(name))
                for name in self.names
            ]
        )
        return self.prewrite(df).select(*passthrough_cols, value.alias(output_col))

    @abstractmethod
    def _with_cells(self, df: DataFrame, names: list[str]) -> DataFrame: ...

    @abstractmethod
    def _null_cell(self, name: str) -> Column: ...

    def _join(self, cells: list[Column]) -> Column:
        return concat_ws(",", *cells)


class PlainLine(RecordFormat):
    """Unquoted comma-separated fields, with nulls written as 'null'."""

    def _with_cells(self, df: DataFrame, names: list[str]) -> DataFrame:
        return df.withColumns(
            {_cell_column_name(name): format_value(df.schema[name]) for name in names}
        )

    def _null_cell(self, name: str) -> Column:
        return lit(NULL_LITERAL)


class QuotedLine(RecordFormat):
    """An RFC 4180 line that distinguishes null (empty field) from an empty string ("") and round-trips losslessly."""

    def _with_cells(self, df: DataFrame, names: list[str]) -> DataFrame:
        cells = {}
        for name in names:
            field = df.schema[name]
            cells[_cell_column_name(name)] = (
                quote_csv_field(col(name))
                if field.dataType == StringType()
                else format_value(field)
            )
        return df.withColumns(cells)

    def _null_cell(self, name: str) -> Column:
        return lit("")


class AvroRecord(RecordFormat):
    """Avro binary encoding for rows already conformed to the schema by name."""

    def __init__(self, schema: AvroSchema) -> None:
        super().__init__(schema.names)
        self._schema = schema
        self._fields = {field.name: field for field in schema.fields}

    def _with_cells(self, df: DataFrame, names: list[str]) -> DataFrame:
        fields = {_cell_column_name(name): self._fields[name] for name in names}
        typed_df = df.withColumns(
            {cell: field_value(field, df.schema) for cell, field in fields.items()}
        )
        return typed_df.withColumns(
            {cell: encode_field(cell, field) for cell, field in fields.items()}
        )

    def _null_cell(self, name: str) -> Column:
        return encode_null(self._fields[name])

    def _join(self, cells: list[Column]) -> Column:
        return coalesce(
            concat(*cells), raise_error(f"a required field of {self._schema} is null")
        )


class AvroFrame(AvroRecord):
    """The schema registry wire format: a zero magic byte, a four-byte schema id and the Avro record."""

    def _join(self, cells: list[Column]) -> Column:
        return super()._join(
            [lit(b"\0" + self._schema.schema_id.to_bytes(4, "big")), *cells]
        )
