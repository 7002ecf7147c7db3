"""Test data builders. All rows are synthetic, and many are intentionally malformed."""

import datetime
import json
import os
import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.brute_force import encode_avro_frame
from tripweave.avro_schemas import AvroSchema
from tripweave.schemas import (
    ENRICHED_SCHEMA,
    SCHEMA_VERSION_DDL,
    STATION_SCHEMA,
    TRIP_SCHEMA,
)
from tripweave.sources.dataset import TABLES
from tripweave.sources.registry import SchemaRegistry
from tripweave.sources.topics import FolderTopic

BOM = "\N{BYTE ORDER MARK}"
NOON = datetime.datetime(2024, 10, 15, 12)
NAN, INFINITY = float("nan"), float("inf")

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_TOPIC_SCHEMA = (
    "msg_partition int, msg_offset bigint, msg_value binary, msg_time timestamp, "
    "msg_key binary, topic string, time_type int"
)
TABLE_SCHEMAS = {
    **TABLES,
    "trip_topic": _TOPIC_SCHEMA,
    "enriched_topic": _TOPIC_SCHEMA,
    "schema_versions": SCHEMA_VERSION_DDL,
}


def make_arrow_table(layout: str, rows: Sequence[tuple]) -> pa.Table:
    """Build an Arrow table from rows. `layout` is a dataset table name or a DDL schema string."""
    columns = [
        column.split() for column in TABLE_SCHEMAS.get(layout, layout).split(", ")
    ]
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(spark: SparkSession, layout: str, rows: Sequence[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(layout, rows))


def write_dataset(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write a Parquet dataset. Omitted tables are empty, except `schema_versions`, which defaults to `SCHEMA_VERSIONS`."""
    folder.mkdir(exist_ok=True)
    tables = {"schema_versions": SCHEMA_VERSIONS, **tables}
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def timestamp_at(seconds: float) -> datetime.datetime:
    """Return `NOON` plus the given number of seconds."""
    return NOON + datetime.timedelta(seconds=seconds)


def trip(
    start_code: int | None = 1,
    end_code: int | None = 2,
    at: int = 0,
    duration: int = 300,
    member: int = 1,
) -> tuple:
    """Return the six fields of a trip that starts `at` seconds after `NOON`."""
    return (
        str(timestamp_at(at)),
        start_code,
        str(timestamp_at(at + duration)),
        end_code,
        duration,
        member,
    )


def station(
    code: object,
    name: str | None = None,
    lat: float = 45.5,
    lon: float = -73.5,
    system: str = "demo",
):
    """Return the eight fields of a station."""
    return system, "America/Toronto", 1, name or f"Dock {code}", str(code), lat, lon, 20


def make_station_change(
    update_id: int, fields: tuple, at: int = 0, kind: str = "upsert"
) -> tuple:
    """Build a station change feed row that takes effect `at` seconds after `NOON`."""
    return update_id, timestamp_at(at), kind, *fields


def with_row_ids(rows: Sequence[tuple]) -> list[tuple]:
    """Prepend a sequential ID to each row."""
    return [(row_id, *row) for row_id, row in enumerate(rows)]


def line(*parts: tuple) -> str:
    return ",".join(
        "null" if value is None else str(value) for part in parts for value in part
    )


def make_topic_record(
    offset: int, value: tuple | bytes | None, sent: float = 0, partition: int = 0
) -> tuple:
    """Build an input topic record timestamped `sent` seconds after `NOON`."""
    value = line(value).encode() if isinstance(value, tuple) else value
    key = None if value is None else value.split(b",")[0]
    return partition, offset, value, timestamp_at(sent), key, "trip", 0


def deliver(
    folder: Path, *batches: Sequence[tuple], layout: str = "trip_topic"
) -> FolderTopic:
    """Append one file per batch to `folder` and return a topic that streams them in order, one per micro-batch."""
    folder.mkdir(parents=True, exist_ok=True)
    for batch_index, rows in enumerate(batches, start=len(list(folder.iterdir()))):
        path = folder / f"delivery-{batch_index}.parquet"
        # Spark ignores hidden files, so write to one and rename it to keep a running stream from reading a partial file.
        temp_path = path.with_name(f".{path.name}")
        pq.write_table(make_arrow_table(layout, rows), temp_path)
        os.utime(temp_path, (1_700_000_000 + batch_index,) * 2)
        temp_path.rename(path)
    return FolderTopic(str(folder), "trip", max_per_trigger=1)


def split_into_three_batches(
    rows: Sequence[tuple], by_column: int = 1
) -> list[list[tuple]]:
    """Sort rows by `by_column` (the offset by default) and split them into three consecutive batches."""
    sorted_rows = sorted(rows, key=lambda row: row[by_column])
    return [
        sorted_rows[len(rows) * i // 3 : len(rows) * (i + 1) // 3] for i in range(3)
    ]


def write_files(folder: Path, files: dict[str, Sequence[str]]) -> str:
    """Write text files with the given lines to `folder`."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (folder / name).write_text(
            "".join(f"{text}\n" for text in lines), encoding="utf-8"
        )
    return str(folder)


def avro_schema(
    fields: dict[str, object], defaults: dict[str, object] | None = None
) -> str:
    avro_fields = [{"name": name, "type": dtype} for name, dtype in fields.items()]
    for field in avro_fields:
        if field["name"] in (defaults or {}):
            field["default"] = defaults[field["name"]]
    return json.dumps({"type": "record", "name": "Record", "fields": avro_fields})


def _schema_versions() -> list[tuple]:
    trip_fields, station_fields = (
        {f.name: f.dataType.simpleString() for f in schema}
        for schema in (TRIP_SCHEMA, STATION_SCHEMA)
    )
    null_first = {name: ["null", dtype] for name, dtype in station_fields.items()}
    null_last = {
        name: [dtype, "null"]
        for name, dtype in station_fields.items()
        if name != "capacity"
    }
    defaults = {**dict.fromkeys([*station_fields, "district"]), "bike_type": "classic"}
    curated_names = (
        "started_at from_code ended_at to_code ride_seconds member_flag "
        "network zone_name station_no station_name station_code latitude longitude docks"
    )
    curated_fields = {
        name: (
            ["null", dtype]
            if name in ("network", "zone_name", "station_no", "docks")
            else dtype
        )
        for name, dtype in zip(
            curated_names.split(),
            {**trip_fields, **station_fields}.values(),
            strict=True,
        )
    }
    v2_fields = {
        **null_first,
        **trip_fields,
        "bike_type": "string",
        "district": ["null", "string"],
    }
    v3_fields = {**trip_fields, **null_last, "bike_type": "string"}
    return [
        (3, "trip-value", 1, avro_schema(trip_fields)),
        (
            7,
            "enriched_trip-value",
            1,
            avro_schema({**trip_fields, **null_first}, defaults),
        ),
        (
            9,
            "enriched_trip_strict-value",
            1,
            avro_schema({**trip_fields, **station_fields, "short_name": "int"}),
        ),
        (12, "enriched_trip-value", 2, avro_schema(v2_fields, defaults)),
        (21, "curated_trip-value", 1, avro_schema(curated_fields)),
        (
            2**31 + 5,
            "enriched_trip-value",
            3,
            avro_schema(v3_fields, {"bike_type": "classic"}),
        ),
    ]


SCHEMA_VERSIONS = _schema_versions()
REGISTRY = SchemaRegistry(AvroSchema(*version) for version in SCHEMA_VERSIONS)

_CODES = [6100] * 12 + list(range(6101, 6125)) + [0, -1, 2**31 - 1, -(2**31)]
_UNLISTED_CODES = [7001, 7002, 7003]
_EDGE_CASE_DATES = [
    *(
        "",
        "junk",
        "2024-10-15",
        "2024-10-15T12:00:00",
        "2024-10-15 12:00:00 ",
        "2024-11-31 12:00:00",
    ),
    *(
        "2024-10-15 24:00:00",
        "2024-10-15 23:59:60",
        "0000-01-01 00:00:00",
        "0001-01-08 00:00:00",
    ),
    *(
        "1582-10-10 10:00:00",
        "1969-12-31 23:59:59",
        "2042-10-15 12:00:00",
        "9999-12-01 23:59:59",
    ),
    *(
        "2024-03-10 02:30:00",
        "2024-11-03 01:30:00",
        "2024-10-27 02:30:00",
        "2024-03-31 02:30:00",
    ),
]
_EDGE_CASE_INTS = [0, -1, 2, 63, 64, -65, 8192, 2**20, 2**27, 2**31 - 1, -(2**31)]
_EDGE_CASE_DOUBLES = [
    0.0,
    -0.0,
    NAN,
    INFINITY,
    -INFINITY,
    1e-4,
    1.5e7,
    2e23,
    1e-3,
    91.0,
    -181.0,
    1e-310,
]
_EDGE_CASE_NAMES = [
    "",
    "null",
    "Gate, North",
    'The "Old" Dock',
    " padded ",
    "a\\b",
    "c\\\\d, e",
    "駅 🚲",
    "x" * 9000,
]
_EDGE_CASE_TIMEZONES = [
    "UTC",
    "utc",
    "EST",
    "+01:00",
    "Harbour/Central",
    "america/toronto",
    "Etc/GMT+5",
    "SystemV/EST5",
]
_EDGE_CASE_CSV_FIELDS = [
    "",
    " 1",
    "1 ",
    "1.5",
    "+6100",
    "007",
    "2147483648",
    "१२",
    "null",
    "1e3",
    "-0",
]


class _FuzzRowGenerator:
    """Generate random rows in which about 10% of the values are edge cases."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def either(
        self, default: object, edge_cases: Sequence, nulls: bool = True
    ) -> object:
        draw = self.random.random()
        return (
            None
            if nulls and draw < 0.03
            else self.random.choice(edge_cases) if draw > 0.9 else default
        )

    def ids(self, count: int) -> list[int]:
        """Return sorted IDs: contiguous ranges that cross block boundaries, plus some sparse values."""
        dense = {
            start + step
            for start in (-9, 2**16 - 9, 2**40 - 9)
            for step in range(count // 4)
        }
        sparse = {
            self.random.randrange(-(2**62), 2**62) for _ in range(count - len(dense))
        }
        return sorted(dense | sparse)

    def trip(self, nulls: bool = True) -> tuple:
        choice = self.random.choice
        randrange = self.random.randrange
        start_code = choice(_CODES + _UNLISTED_CODES)
        end_code = choice(
            [6101, start_code, choice(_CODES + _UNLISTED_CODES), choice(_CODES)]
        )
        start_sec = (
            choice([0, 1, 3, 4, 12, 20, 22, 25]) * 86400
            + 300 * randrange(40)
            + choice([0, 0, 1])
        )
        base_trip = trip(
            start_code,
            end_code,
            start_sec,
            choice([300, 600, randrange(60, 2000)]),
            randrange(2),
        )
        edge_cases = [
            _EDGE_CASE_DATES,
            _CODES,
            _EDGE_CASE_DATES,
            _CODES,
            _EDGE_CASE_INTS,
            _EDGE_CASE_INTS,
        ]
        return tuple(
            self.either(value, candidates, nulls)
            for value, candidates in zip(base_trip, edge_cases, strict=True)
        )

    def station(self, code: int) -> tuple:
        choice = self.random.choice
        lat, lon = [
            (45.5, -73.5),
            (10.0, 179.999),
            (10.0, -180.0),
            (89.996, 60.0 * (code % 3)),
        ][code % 4]
        return (
            self.either(f"town {code % 3}", ["", "Town 0"]),
            self.either(
                choice(
                    ["America/Toronto", "Europe/Paris", choice(_EDGE_CASE_TIMEZONES)]
                ),
                _EDGE_CASE_TIMEZONES,
            ),
            self.either(choice([code, 6100, 1]), _EDGE_CASE_INTS),
            self.either(
                choice([f"Dock {code}", choice(_EDGE_CASE_NAMES)]),
                ["two\nlines", "cut\r"],
            ),
            self.either(
                str(code),
                [f"0{code}", f"{code} ", f"+{code}", f"{code}-B", "", "short_name"],
            ),
            self.either(round(lat + choice([0, 0.001, 0.004]), 6), _EDGE_CASE_DOUBLES),
            self.either(lon, _EDGE_CASE_DOUBLES),
            self.either(choice([2, 20]), _EDGE_CASE_INTS),
        )

    def damaged(self, text: str) -> str:
        fields = text.split(",")
        fields[self.random.randrange(len(fields))] = self.random.choice(
            _EDGE_CASE_CSV_FIELDS
        )
        truncated = text[: self.random.randrange(min(len(text), 60))]
        edge_cases = [
            *[",".join(fields)] * 6,
            truncated,
            text + ",extra",
            text + ",",
            BOM + text,
            "",
            "  ",
            "\t",
            ",,,,,",
        ]
        return self.either(self.either(text, edge_cases, False), edge_cases, False)

    def garbled(self, value: bytes) -> bytes | None:
        position = self.random.randrange(len(value) + 1)
        mutated = (
            value[:position]
            + bytes([self.random.randrange(256)])
            + value[position + 1 :]
        )
        edge_cases = [
            mutated,
            mutated,
            value[:position],
            value + b"\r",
            b"\xe2\x82" + value,
            b"\xed\xa0\x80" + value,
            b"",
        ]
        return self.either(
            self.either(value, edge_cases, False), [*edge_cases, b"\0" + value]
        )

    def station_line(self, code: int) -> str:
        def format_csv_field(value: object) -> str:
            text = "" if value is None else " ".join(str(value).splitlines())
            return (
                '"' + text.replace('"', '\\"') + '"'
                if "," in text or '"' in text
                else text
            )

        text = ",".join(map(format_csv_field, self.station(code)))
        return text if '"' in text else self.damaged(text)

    def files(self, contents: dict[str, list[str]]) -> list[tuple]:
        line_numbers = {name: self.ids(len(lines)) for name, lines in contents.items()}
        return [
            (name, *numbered_line)
            for name in contents
            for numbered_line in zip(line_numbers[name], contents[name], strict=True)
        ]

    def records(self, messages: list[tuple], topic: str) -> list[tuple]:
        rows = []
        for offset, (value, sent_at) in zip(
            self.ids(len(messages)), messages, strict=True
        ):
            key = self.either(value and value.split(b",")[0], [b"", b"\xff"])
            rows.append(
                (
                    self.random.choice([0, 0, 1, 7]),
                    offset,
                    value,
                    sent_at,
                    key,
                    topic,
                    0,
                )
            )
        return rows

    def published(self, trip_fields: tuple) -> bytes:
        station_fields = self.station(self.random.choice([trip_fields[1], 6101]))
        schema_id, _, _, schema_json = self.random.choice(
            [v for v in SCHEMA_VERSIONS if v[0] != 21]
        )
        if self.random.random() < 0.5:
            return self.damaged(line(trip_fields, station_fields)).encode()
        if schema_id == 9:
            station_fields = (*station(6100)[:4], 6100, *station(6100)[5:])
        return encode_avro_frame(
            schema_id,
            schema_json,
            dict(zip(ENRICHED_SCHEMA.names, trip_fields + station_fields, strict=True)),
        )


def generate_fuzz_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for a small dataset with nulls, duplicates, extreme values and one skewed station key."""
    fuzzer = _FuzzRowGenerator(seed)
    choice = fuzzer.random.choice
    second = datetime.timedelta(seconds=1)
    historical_trips = [fuzzer.trip() for _ in range(1500)]
    historical_trips += fuzzer.random.choices(historical_trips, k=100)
    stations = [
        fuzzer.station(code) for code in [*sorted(set(_CODES)), 6100, 6101, 6101, 6102]
    ]

    changes = [
        choice([fuzzer.station(choice(_CODES + _UNLISTED_CODES[:2])), choice(stations)])
        for _ in range(200)
    ]
    change_types = ["upsert"] * 6 + ["delete", "delete", "UPSERT", "inspect", None]
    updates = [
        (
            update_id,
            NOON + fuzzer.random.randrange(-2, 26) * 86400 * second,
            choice(change_types),
            *fields,
        )
        for update_id, fields in zip(fuzzer.ids(len(changes)), changes, strict=True)
    ]

    streamed_trips = [fuzzer.trip(nulls=False) for _ in range(400)]
    streamed_trips += fuzzer.random.choices(streamed_trips[:40], k=200)
    trip_lines = [fuzzer.damaged(line(fields)) for fields in streamed_trips]
    offsets_sec = [0, 0, 9.999, 10, *range(20, 400, 20)]
    send_times = [
        NOON + (choice([0, 4, 22, 25]) * 86400 + choice(offsets_sec)) * second
        for _ in streamed_trips
    ]
    delays = [-0.001, 0, 0.0015, 1800, 3600, 3600.001]
    enriched_messages = [
        (fuzzer.garbled(fuzzer.published(fields)), sent_at + choice(delays) * second)
        for fields, sent_at in zip(streamed_trips, send_times, strict=True)
    ]

    header = ",".join(TRIP_SCHEMA.names)
    trip_files = {
        "2024-10 a+b=%41.csv": [header, *trip_lines[:200]],
        "2024-10_é.csv": [BOM + header, *trip_lines[200:300], header],
        "2024-11_again.csv": [header, *trip_lines[:200]],
        "2024-11_backwards.csv": [header, *trip_lines[199::-1]],
        "2024-11_bare.csv": trip_lines[300:450],
        "2024-11_empty.csv": [header],
        "2024-11_empty_too.csv": [BOM + BOM + header],
    }
    station_lines = [
        fuzzer.station_line(code)
        for code in [*sorted(set(_CODES))[3:], 7001, 6100, 6100]
    ]
    station_files = {
        "a.csv": [BOM + ",".join(STATION_SCHEMA.names), *station_lines[:12], "", "  "],
        "b.csv": [",".join(STATION_SCHEMA.names), *station_lines[12:], "\t"],
    }
    tables = {
        "trips": [
            (trip_id, *fields)
            for trip_id, fields in zip(
                fuzzer.ids(len(historical_trips)), historical_trips, strict=True
            )
        ],
        "stations": [
            (row_id, *fields)
            for row_id, fields in zip(fuzzer.ids(len(stations)), stations, strict=True)
        ],
        "station_updates": updates + updates[::7],
        "trip_lines": fuzzer.files(trip_files),
        "station_lines": fuzzer.files(station_files),
        "trip_topic": fuzzer.records(
            [
                (fuzzer.garbled(text.encode()), sent_at)
                for text, sent_at in zip(trip_lines, send_times, strict=True)
            ],
            "trip",
        ),
        "enriched_topic": fuzzer.records(enriched_messages, "enriched_trip"),
    }
    return {
        name: fuzzer.random.sample(rows, len(rows)) for name, rows in tables.items()
    }


def write_fuzz_dataset(folder: Path, seed: int = 0) -> str:
    return write_dataset(folder, **generate_fuzz_tables(seed))
