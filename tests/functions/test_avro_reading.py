"""Compare the batch Avro reader with a per-frame reference decoder on synthetic and deliberately corrupted frames."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.brute_force import encode_avro_frame, decode_avro_frame
from tests.made_up import avro_schema
from tripweave.functions.avro_reading import read_frames

SCHEMAS = {
    1: avro_schema({"name": "string", "count": "int", "lat": ["null", "double"]}),
    2**31
    + 2: avro_schema(
        {"lat": "double", "count": ["int", "null"], "name": ["null", "string"]}
    ),
}
LAYOUTS = {
    1: [("name", "string", None), ("count", "int", None), ("lat", "double", 0)],
    2**31 + 2: [("lat", "double", None), ("count", "int", 1), ("name", "string", 0)],
}
COLUMNS = [("name", "string", None), ("count", "int", None), ("lat", "double", None)]
VALUES = {
    "string": st.text(max_size=80),
    "int": st.integers(-(2**31), 2**31 - 1),
    "double": st.floats(),
}


@st.composite
def frames(draw):
    schema_id = draw(st.sampled_from(list(SCHEMAS)))
    fields = {
        name: draw(VALUES[dtype] if null_branch is None else st.none() | VALUES[dtype])
        for name, dtype, null_branch in LAYOUTS[schema_id]
    }
    return encode_avro_frame(schema_id, SCHEMAS[schema_id], fields)


@st.composite
def damaged_frames(draw):
    frame = draw(frames())
    offset = draw(st.integers(0, len(frame)))
    return (
        frame[:offset]
        + draw(st.binary(max_size=6))
        + frame[offset + draw(st.sampled_from([0, 1, 2, 999])) :]
    )


def comparable(fields):
    return fields and {name: repr(value) for name, value in fields.items()}


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        frames() | damaged_frames() | st.binary(max_size=8) | st.none(), max_size=12
    ),
    st.integers(0, 2),
)
def test_batch_reader_matches_reference_decoder(values, offset):
    batch = pa.array([b"\0skipped"] * offset + values, pa.binary())[offset:]
    actual = read_frames(batch, LAYOUTS, COLUMNS).to_pylist()
    assert list(map(comparable, actual)) == [
        comparable(decode_avro_frame(value, SCHEMAS)) for value in values
    ]


def test_defaults_missing_field_and_casts_int_to_string():
    frame = encode_avro_frame(1, SCHEMAS[1], {"name": "a", "count": -12})
    actual = read_frames(
        pa.array([frame]),
        LAYOUTS,
        [("count", "string", None), ("kind", "string", "classic")],
    )
    assert actual.to_pylist() == [{"schema_id": 1, "count": "-12", "kind": "classic"}]
