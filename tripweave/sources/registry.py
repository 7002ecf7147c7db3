"""Versioned Avro schemas, looked up by subject and version."""

from collections.abc import Iterable
from typing import Self

from pyspark.sql import SparkSession

from tripweave.avro_schemas import AvroSchema, SchemaError
from tripweave.schemas import SCHEMA_VERSION_DDL

ENRICHED_SUBJECT = "enriched_trip-value"
ENRICHED_SUBJECT_PREFIX = "enriched_trip"


class SchemaRegistry:
    """An in-memory schema registry. It is small and does not grow with the data, so jobs load it at startup."""

    def __init__(self, schemas: Iterable[AvroSchema]) -> None:
        self.schemas = sorted(schemas, key=lambda schema: schema.schema_id)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Self:
        """Read a Parquet table of `SCHEMA_VERSION_DDL` rows, or a .json file exported from a schema registry.

        The file contains one object, or a list of them, with `id`, `subject`, `version` and `schema`, which is
        either a JSON-encoded string or an inline schema.
        """
        if path.endswith(".json"):
            export_ddl = "id bigint, subject string, version int, schema string"
            versions = spark.read.json(
                path, export_ddl, multiLine=True, mode="FAILFAST"
            )
        else:
            versions = spark.read.schema(SCHEMA_VERSION_DDL).parquet(path)
        return cls(AvroSchema(*version) for version in versions.collect())

    def get(self, subject: str, version_no: int) -> AvroSchema:
        """Return the schema for a subject and version, or raise `SchemaError` if it is not registered."""
        for schema in self.schemas:
            if (schema.subject, schema.version_no) == (subject, version_no):
                return schema
        raise SchemaError(f"{subject} version {version_no} is not registered")

    def family(self, prefix: str = ENRICHED_SUBJECT_PREFIX) -> list[AvroSchema]:
        """Return all schema versions whose subject starts with `prefix`."""
        return [schema for schema in self.schemas if schema.subject.startswith(prefix)]
