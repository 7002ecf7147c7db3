"""Conform rows to a registered schema, by column position or by name.

A column mismatch raises `SchemaError` while the plan is built. Invalid rows are rejected with a `reason`,
or fail the job in `strict` mode. The `passthrough_cols`, such as ids, are not validated.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, isnotnull, isnull, lit
from pyspark.sql.types import IntegerType, StringType, StructType

from tripweave.avro_schemas import AvroField, AvroSchema, SchemaError
from tripweave.functions.text import concat_flag_names, parse_value
from tripweave.operators.rows import (
    ValidationSplit,
    any_of,
    assert_rows,
    drop_helper_columns,
)


def position_mismatch(source_schema: StructType, schema: AvroSchema) -> str | None:
    """Return an error message if the columns do not match `schema` by position, otherwise None."""
    if len(source_schema) != len(schema.fields):
        return f"{schema} has {len(schema.fields)} fields, but the rows have {len(source_schema)} columns"
    for column, field in zip(source_schema, schema.fields, strict=True):
        if column.dataType != field.data_type:
            source_type = column.dataType.simpleString()
            return f"{field.name} of {schema} is {field.kind}, but column {column.name} is {source_type}"
    return None


def required_nulls(source_schema: StructType, schema: AvroSchema) -> dict[str, Column]:
    """Map each required field to a null check on the source column at the same position."""
    pairs = zip(source_schema.names, schema.fields, strict=True)
    return {field.name: isnull(name) for name, field in pairs if not field.nullable}


def conform_by_position(
    rows: DataFrame,
    schema: AvroSchema,
    passthrough_cols: Sequence[str] = (),
    strict: bool = False,
) -> ValidationSplit:
    """Rename columns to the schema's field names by position, without casting or changing values."""
    source_schema = rows.drop(*passthrough_cols).schema
    if mismatch := position_mismatch(source_schema, schema):
        raise SchemaError(mismatch)
    renamed = [
        col(old).alias(new)
        for old, new in zip(source_schema.names, schema.names, strict=True)
    ]
    return _split_valid_invalid(
        rows,
        [*passthrough_cols, *renamed],
        required_nulls(source_schema, schema),
        schema,
        strict,
    )


def conform_by_name(
    rows: DataFrame,
    schema: AvroSchema,
    passthrough_cols: Sequence[str] = (),
    strict: bool = False,
) -> ValidationSplit:
    """Select the schema's fields in order, resolving each by name with `field_value`."""
    source_schema = rows.drop(*passthrough_cols).schema
    if unknown_cols := [
        name for name in source_schema.names if name not in schema.names
    ]:
        raise SchemaError(f"{schema} has no field for {', '.join(unknown_cols)}")
    values, violations = [], {}
    for field in schema.fields:
        value = field_value(field, source_schema)
        values.append(value.alias(field.name))
        if not field.nullable:
            violations[field.name] = isnull(value)
        elif (
            field.name in source_schema.names
            and source_schema[field.name].dataType != field.data_type
        ):
            violations[field.name] = isnull(value) & isnotnull(field.name)
    return _split_valid_invalid(
        rows, [*passthrough_cols, *values], violations, schema, strict
    )


def field_value(field: AvroField, source_schema: StructType) -> Column:
    """Return the matching column cast to the field's type, or the field's default if the column is missing.

    Strings are parsed for numeric fields and become null if parsing fails. Integers are widened.
    """
    if field.name not in source_schema.names:
        if not field.has_default:
            raise SchemaError(f"field {field.name} has neither a column nor a default")
        return lit(field.default).cast(field.data_type)
    column = col(field.name)
    source_type = source_schema[field.name].dataType
    if source_type == field.data_type:
        return column
    if source_type == StringType():
        return parse_value(column, field.data_type)
    if source_type == IntegerType():
        return column.cast(field.data_type)
    raise SchemaError(
        f"field {field.name} is {field.kind}, but its column is {source_type.simpleString()}"
    )


def _split_valid_invalid(
    rows: DataFrame,
    output_cols: list[Column | str],
    violations: dict[str, Column],
    schema: AvroSchema,
    strict: bool,
) -> ValidationSplit:
    is_invalid = any_of(violations.values())
    reason = concat(
        lit(f"{schema} needs a valid value in "), concat_flag_names(violations)
    )
    valid_rows = (
        assert_rows(rows, ~is_invalid, reason) if strict else rows.where(~is_invalid)
    )
    return ValidationSplit(
        valid_rows.select(*output_cols),
        drop_helper_columns(rows).where(is_invalid).withColumn("reason", reason),
    )
