"""Column expressions for Avro binary encoding.

Only built-in functions are used, so the cluster needs no Avro package and no rows are serialised to Python.
The expressions rely on null propagation instead of conditionals where possible: Spark does not eliminate common
subexpressions inside a branch, and the JVM does not JIT-compile generated methods larger than 8,000 bytes.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tripweave.avro_schemas import AvroField

_VARINT_BYTES = 5
_CONTINUATION_BITS = 0x8080808080


def encode_field(column: str, field: AvroField) -> Column:
    """Encode a column of the field's type as Avro binary. Return null if a required field is null."""
    encoded = {"int": _encode_int, "string": _encode_string, "double": _encode_double}[
        field.kind
    ](f"`{column}`")
    if field.nullable:
        encoded = f"coalesce(concat({_encode_union_index(1 - field.null_branch)}, {encoded}), {_encode_union_index(field.null_branch)})"
    return expr(encoded)


def encode_null(field: AvroField) -> Column:
    """Return the result of `encode_field` for a null value."""
    return expr(_encode_union_index(field.null_branch) if field.nullable else "NULL")


def _encode_union_index(index: int) -> str:
    return f"X'{2 * index:02X}'"


def _encode_int(value: str) -> str:
    """Encode an int as a zigzag varint, mapping 0, -1, 1, -2 to 0, 1, 2, 3 so small magnitudes take few bytes."""
    return _encode_varint(f"(shiftleft(bigint({value}), 1) ^ shiftright({value}, 31))")


def _encode_string(value: str) -> str:
    length = _encode_varint(f"(2L * octet_length({value}))")
    return f"concat({length}, binary({value}))"


def _encode_double(value: str) -> str:
    bits = f"bigint(java_method('java.lang.Double', 'doubleToRawLongBits', {value}))"
    little_endian = f"bigint(java_method('java.lang.Long', 'reverseBytes', {bits}))"
    return f"if({value} IS NULL, NULL, unhex(lpad(hex({little_endian}), 16, '0')))"


def _encode_varint(value: str) -> str:
    """Encode a varint: 7-bit groups, least significant first, with the continuation bit set on all but the last.

    All five groups are packed into one integer, then the unused bytes are shifted out.
    """
    groups = " | ".join(
        f"shiftleft(shiftright({value}, {7 * byte_index}) & 127, {8 * (_VARINT_BYTES - 1 - byte_index)})"
        for byte_index in range(_VARINT_BYTES)
    )
    unused_bits = " ".join(
        f"WHEN {value} < {128**size} THEN {8 * (_VARINT_BYTES - size)}"
        for size in range(1, _VARINT_BYTES)
    )
    return f"unhex(hex(shiftright({groups} | {_CONTINUATION_BITS}, CASE {unused_bits} ELSE 0 END) ^ 128))"
