"""Decode Avro frames: a zero magic byte, a four-byte big-endian schema id and one binary record.

The decoder must read variable-length fields, select each message's schema by id and detect trailing bytes.
No built-in function supports this, so decoding runs in an Arrow UDF.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, substring, when
from pyspark.sql.types import LongType, StructField, StructType

from tripweave.avro_schemas import AvroField, AvroSchema, SchemaError
from tripweave.functions import avro_reading

# Serialize the batch reader with the UDF so executors do not need this package installed.
cloudpickle.register_pickle_by_value(avro_reading)


def is_framed(column: str = "msg_value") -> Column:
    """Return whether the value starts with the zero magic byte, or null for a null value."""
    return substring(column, 1, 1) == lit(b"\0")


def with_decoded_frame(
    records: DataFrame,
    writer_schemas: Sequence[AvroSchema],
    reader_fields: Sequence[AvroField],
) -> DataFrame:
    """Decode `msg_value` with its writer schema into `frame`, a struct of `schema_id` and the `reader_fields`.

    Fields are matched by name, and those missing from the writer schema take their defaults. The struct is null
    unless the value is a frame that uses one of the `writer_schemas` and contains exactly one valid record.
    """
    for writer_schema in writer_schemas:
        _check_schema_compatibility(writer_schema, reader_fields)
    writer_layouts = {
        writer_schema.schema_id: [
            (field.name, field.kind, field.null_branch)
            for field in writer_schema.fields
        ]
        for writer_schema in writer_schemas
    }
    reader_columns = [
        (field.name, field.kind, field.default) for field in reader_fields
    ]
    struct_fields = [
        StructField(field.name, field.data_type) for field in reader_fields
    ]

    @arrow_udf(StructType([StructField("schema_id", LongType()), *struct_fields]))
    def decode_frames(values: pa.Array) -> pa.Array:
        return avro_reading.read_frames(values, writer_layouts, reader_columns)

    # Marked nondeterministic only to stop a filter on the result from evaluating the UDF twice.
    decode_udf = decode_frames.asNondeterministic()
    return records.withColumn("frame", decode_udf(when(is_framed(), col("msg_value"))))


def _check_schema_compatibility(
    writer_schema: AvroSchema, reader_fields: Sequence[AvroField]
) -> None:
    writer_types = {field.name: field.kind for field in writer_schema.fields}
    for field in reader_fields:
        if field.name not in writer_types and not (field.has_default or field.nullable):
            raise SchemaError(
                f"{writer_schema} lacks {field.name}, which has no default"
            )
        if writer_types.get(field.name, field.kind) not in (field.kind, "int"):
            raise SchemaError(
                f"{field.name} of {writer_schema} cannot be read as {field.kind}"
            )
