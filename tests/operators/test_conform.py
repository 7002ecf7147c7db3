import pytest

from tests.comparison import collect_rows
from tests.made_up import avro_schema, make_df
from tripweave.avro_schemas import AvroSchema, SchemaError
from tripweave.operators.conform import conform_by_name, conform_by_position


def make_schema(fields, defaults=None):
    return AvroSchema(1, "docks", 1, avro_schema(fields, defaults))


@pytest.fixture
def rows(spark):
    return make_df(
        spark,
        "id int, code string, size int",
        [(1, "06100", 20), (2, "", None), (3, None, 5)],
    )


def test_by_position_renames_columns_and_rejects_nulls_in_required_fields(rows):
    valid_df, rejected_df = conform_by_position(
        rows, make_schema({"size": "string", "code": ["null", "int"]}), ["id"]
    )
    assert valid_df.columns == ["id", "size", "code"]
    assert collect_rows(valid_df) == [(1, "06100", 20), (2, "", None)]
    assert collect_rows(rejected_df) == [
        (3, None, 5, "docks version 1 needs a valid value in size")
    ]


@pytest.mark.parametrize("conform", [conform_by_position, conform_by_name])
def test_strict_mode_raises_on_invalid_row(rows, conform):
    valid_df, _ = conform(
        rows,
        make_schema({"code": "string", "size": ["null", "int"]}),
        ["id"],
        strict=True,
    )
    with pytest.raises(Exception, match="needs a valid value in code"):
        valid_df.count()


@pytest.mark.parametrize(
    ("fields", "complaint"),
    [
        ({"a": "string"}, "has 1 fields"),
        ({"a": "string", "b": "double"}, "column size is int"),
    ],
)
def test_by_position_raises_on_field_count_or_type_mismatch(rows, fields, complaint):
    with pytest.raises(SchemaError, match=complaint):
        conform_by_position(rows, make_schema(fields), ["id"])


def test_by_name_reorders_casts_and_fills_defaults(rows):
    schema = make_schema(
        {"kind": "string", "size": ["null", "double"], "code": ["null", "int"]},
        {"kind": "classic"},
    )
    valid_df, rejected_df = conform_by_name(rows, schema, ["id"])
    assert collect_rows(valid_df) == [
        (1, "classic", 20.0, 6100),
        (3, "classic", 5.0, None),
    ]
    assert collect_rows(rejected_df.select("id")) == [(2,)]


@pytest.mark.parametrize(
    ("fields", "complaint"),
    [
        ({"code": "string"}, "no field for size"),
        ({"code": "string", "size": "int", "x": "int"}, "nor a default"),
    ],
)
def test_by_name_raises_on_extra_or_missing_column(rows, fields, complaint):
    with pytest.raises(SchemaError, match=complaint):
        conform_by_name(rows, make_schema(fields), ["id"])
