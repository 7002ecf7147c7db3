"""Avro schemas for flat records with required or nullable string, int and double fields."""

import json
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql.types import DataType, DoubleType, IntegerType, StringType

_SPARK_TYPES = {"string": StringType(), "int": IntegerType(), "double": DoubleType()}


class SchemaError(ValueError):
    """Raised when a schema is unknown, unsupported, or incompatible with the data."""


@dataclass(frozen=True)
class AvroField:
    """A field of a flat record. `null_branch` is the index of "null" in its union, or None if it is not nullable."""

    name: str
    kind: str
    null_branch: int | None = None
    has_default: bool = False
    default: str | int | float | None = None

    @classmethod
    def parse(cls, field_def: dict) -> Self:
        """Parse one entry of a record schema's `fields` array."""
        name = field_def["name"]
        avro_type = field_def["type"]
        null_branch = None
        if isinstance(avro_type, list) and len(avro_type) == 2 and "null" in avro_type:
            null_branch = avro_type.index("null")
            avro_type = avro_type[1 - null_branch]
        if isinstance(avro_type, dict) and "logicalType" not in avro_type:
            avro_type = avro_type.get("type")
        if not isinstance(avro_type, str) or avro_type not in _SPARK_TYPES:
            raise SchemaError(
                f"field {name} must be a string, int or double, or a union of one with null"
            )
        return cls(
            name,
            avro_type,
            null_branch,
            "default" in field_def,
            field_def.get("default"),
        )

    @property
    def nullable(self) -> bool:
        return self.null_branch is not None

    @property
    def data_type(self) -> DataType:
        return _SPARK_TYPES[self.kind]


@dataclass(frozen=True)
class AvroSchema:
    """A schema version registered under a schema registry subject."""

    schema_id: int
    subject: str
    version_no: int
    schema_json: str

    def __str__(self) -> str:
        return f"{self.subject} version {self.version_no}"

    @cached_property
    def fields(self) -> list[AvroField]:
        record_schema = json.loads(self.schema_json)
        if not isinstance(record_schema, dict) or record_schema.get("type") != "record":
            raise SchemaError(f"{self} is not a record")
        return [AvroField.parse(field_def) for field_def in record_schema["fields"]]

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]
