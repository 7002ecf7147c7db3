import json

import pytest

from tests.made_up import REGISTRY, avro_schema
from tripweave.avro_schemas import AvroField, AvroSchema, SchemaError
from tripweave.sources.dataset import read_registry
from tripweave.sources.registry import SchemaRegistry


def test_reads_schemas_from_table(spark, odd_dir):
    assert read_registry(spark, odd_dir).schemas == REGISTRY.schemas


def test_reads_schemas_from_registry_export(spark, tmp_path):
    schema_json = avro_schema({"a": "int"})
    (tmp_path / "export.json").write_text(
        json.dumps([{"subject": "s", "version": 2, "id": 5, "schema": schema_json}])
    )
    assert SchemaRegistry.read(spark, str(tmp_path / "export.json")).get(
        "s", 2
    ) == AvroSchema(5, "s", 2, schema_json)


def test_rejects_unregistered_version():
    with pytest.raises(SchemaError, match="version 9 is not registered"):
        REGISTRY.get("enriched_trip-value", 9)


def test_schema_family_includes_all_related_subjects():
    assert {schema.subject for schema in REGISTRY.family()} == {
        "enriched_trip-value",
        "enriched_trip_strict-value",
    }


def test_union_fields_preserve_null_branch_index():
    schema_json = avro_schema(
        {"a": ["null", "int"], "b": [{"type": "string"}, "null"], "c": "double"},
        {"b": "x"},
    )
    assert AvroSchema(1, "s", 1, schema_json).fields == [
        AvroField("a", "int", null_branch=0),
        AvroField("b", "string", null_branch=1, has_default=True, default="x"),
        AvroField("c", "double"),
    ]


@pytest.mark.parametrize(
    "kind",
    [
        "long",
        ["int", "string"],
        {"type": "array", "items": "int"},
        {"type": "int", "logicalType": "date"},
    ],
)
def test_rejects_unsupported_types(kind):
    with pytest.raises(SchemaError, match="field a must be"):
        AvroField.parse({"name": "a", "type": kind})
