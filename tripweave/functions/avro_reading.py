"""Vectorised decoder for framed Avro messages. Decodes one field at a time across the whole batch.

This module runs on executors and is pickled by value, so it imports nothing from the package.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_HEADER_BYTES = 5
_ARROW_TYPES = {"string": pa.string(), "int": pa.int32(), "double": pa.float64()}


class _BatchDecoder:
    """Tracks a read offset for each message in a batch. `valid` is set to False for malformed messages."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        self.data, self.at, self.ends = data, starts, ends
        self.valid = np.ones(len(starts), bool)

    def field(self, kind: str, null_branch: int | None) -> pa.Array:
        present = self.valid.copy()
        if null_branch is not None:
            union_index = self._integers(present)
            self.valid &= (union_index == 0) | (union_index == 1)
            present = self.valid & (union_index != null_branch)
        if kind == "int":
            return pa.array(self._integers(present).astype(np.int32), mask=~present)
        if kind == "double":
            return pa.array(
                _read_fixed_width(self.data, self._advance(8 * present), "<f8"),
                mask=~present,
            )
        return self._strings(present)

    def _advance(self, sizes: np.ndarray) -> np.ndarray:
        start = self.at
        self.valid &= (sizes >= 0) & (start + sizes <= self.ends)
        self.at = np.where(self.valid, start + sizes, start)
        return start

    def _integers(self, present: np.ndarray) -> np.ndarray:
        zigzag = np.zeros(len(present), np.int64)
        has_more = present
        for shift in range(0, 35, 7):
            byte = (
                self.data.take(self._advance(has_more), mode="clip").astype(np.int64)
                * has_more
            )
            zigzag |= (byte & 127) << shift
            has_more = self.valid & (byte > 127)
            if not has_more.any():
                break
        self.valid &= ~has_more & (zigzag < 2**32)
        return (zigzag >> 1) ^ -(zigzag & 1)

    def _strings(self, present: np.ndarray) -> pa.Array:
        offsets = np.column_stack(
            [self._advance(self._integers(present)), self.at]
        ).ravel()
        # The offsets delimit alternating spans of the message buffer: a string, then the bytes up to the next one.
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        spans = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)
        strings = spans.take(pa.array(np.arange(0, len(offsets), 2), mask=~present))
        non_ascii_indices = pc.indices_nonzero(pc.invert(pc.string_is_ascii(strings)))
        raw = (
            strings.take(non_ascii_indices)
            .view(pa.large_binary())
            .to_numpy(zero_copy_only=False)
        )
        self.valid[non_ascii_indices.to_numpy()] &= np.fromiter(
            map(_is_utf8, raw), bool, len(raw)
        )
        return strings


def _is_utf8(raw: bytes) -> bool:
    try:
        raw.decode()
    except UnicodeDecodeError:
        return False
    return True


def _read_fixed_width(data: np.ndarray, starts: np.ndarray, dtype: str) -> np.ndarray:
    return (
        data.take(starts[:, None] + np.arange(np.dtype(dtype).itemsize), mode="clip")
        .view(dtype)
        .ravel()
    )


def read_frames(
    values: pa.Array, writer_schemas: dict[int, list[tuple]], columns: list[tuple]
) -> pa.Array:
    """Decode each framed Avro message into a struct, or null if it cannot be decoded.

    `writer_schemas` maps each schema id to its fields as (name, kind, null branch). `columns` lists the
    output fields that follow `schema_id` as (name, kind, default).
    """
    output_type = pa.struct(
        [
            ("schema_id", pa.int64()),
            *((name, _ARROW_TYPES[kind]) for name, kind, _ in columns),
        ]
    )
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    data = np.frombuffer(data_buffer or b"\0", np.uint8)
    starts, ends = offsets[:-1], offsets[1:]
    has_header = (ends - starts >= _HEADER_BYTES) & (
        data.take(starts, mode="clip") == 0
    )
    schema_ids = _read_fixed_width(data, starts + 1, ">u4").astype(np.int64)

    chunks = [pa.nulls(1, output_type)]
    take_indices = np.zeros(len(values), np.int64)
    for schema_id, writer_schema in writer_schemas.items():
        row_indices = np.flatnonzero(has_header & (schema_ids == schema_id))
        if not len(row_indices):
            continue
        decoder = _BatchDecoder(
            data, starts[row_indices] + _HEADER_BYTES, ends[row_indices]
        )
        fields = {
            name: decoder.field(kind, null_branch)
            for name, kind, null_branch in writer_schema
        }
        fully_decoded = decoder.valid & (decoder.at == decoder.ends)
        n_decoded = int(fully_decoded.sum())
        arrays = [pa.repeat(schema_id, n_decoded)]
        for name, kind, default in columns:
            field_values = (
                fields[name].filter(fully_decoded)
                if name in fields
                else pa.repeat(default, n_decoded)
            )
            arrays.append(field_values.cast(_ARROW_TYPES[kind]))
        take_indices[row_indices[fully_decoded]] = sum(map(len, chunks)) + np.arange(
            n_decoded
        )
        chunks.append(pa.StructArray.from_arrays(arrays, fields=list(output_type)))
    return pa.concat_arrays(chunks).take(take_indices)
