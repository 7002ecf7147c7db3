"""Plain Python reference implementations of the formats and lookups, used to verify the Spark jobs."""

import datetime
import io
import json
import math
import re
import struct
from collections import Counter, defaultdict, namedtuple

import numpy as np
import pyarrow.parquet as pq

from tests.comparison import collect_rows
from tripweave.schemas import TRIP_SCHEMA


def table(data_dir: str, name: str) -> list:
    """Read a dataset table as a list of named tuples."""
    arrow_table = pq.read_table(f"{data_dir}/{name}.parquet")
    return list(
        map(namedtuple(name, arrow_table.column_names)._make, collect_rows(arrow_table))
    )


def load_stations_by_code(data_dir: str) -> dict:
    """Return a mapping from station code to station."""
    stations = sorted(
        table(data_dir, "stations"), key=lambda station: station.row_id, reverse=True
    )
    keyed_stations = (
        (parse_int(station.short_name or ""), station) for station in stations
    )
    return {
        code: station
        for code, station in keyed_stations
        if code is not None and str(code) == station.short_name
    }


def parse_int(text: str) -> int | None:
    return (
        int(text)
        if re.fullmatch(r"[+-]?[0-9]+", text) and -(2**31) <= int(text) < 2**31
        else None
    )


def parse_datetime(text: str | None) -> datetime.datetime | None:
    if not re.fullmatch(
        r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", text or ""
    ):
        return None
    try:
        return datetime.datetime(*map(int, re.split("[- :]", text)))
    except ValueError:
        return None


def parse_trip_line(value: bytes | None) -> tuple | None:
    """Parse the six fields of a trip line, or return None if it is malformed."""
    fields = (value or b"").decode(errors="replace").split(",")
    if len(fields) < 6:
        return None
    trip = tuple(
        field if index in (0, 2) else parse_int(field)
        for index, field in enumerate(fields[:6])
    )
    return None if None in trip else trip


def streamed_trips(data_dir: str) -> list[tuple]:
    """Return a (record, trip) pair for each well-formed record in the input topic."""
    parsed = (
        (record, parse_trip_line(record.msg_value))
        for record in table(data_dir, "trip_topic")
    )
    return [(record, trip) for record, trip in parsed if trip]


def encode_avro_record(schema_json: str, values: dict) -> bytes:
    def encode_varint(number: int) -> bytes:
        remaining = 2 * number if number >= 0 else -2 * number - 1
        encoded = b""
        while remaining >= 128:
            remaining, encoded = remaining // 128, encoded + bytes(
                [remaining % 128 + 128]
            )
        return encoded + bytes([remaining])

    def encode(dtype, value) -> bytes:
        if isinstance(dtype, list):
            branch = dtype.index("null") if value is None else 1 - dtype.index("null")
            return encode_varint(branch) + encode(dtype[branch], value)
        if dtype == "string":
            return encode_varint(len(value.encode())) + value.encode()
        return (
            b""
            if dtype == "null"
            else encode_varint(value) if dtype == "int" else struct.pack("<d", value)
        )

    fields = json.loads(schema_json)["fields"]
    return b"".join(
        encode(field["type"], values.get(field["name"], field.get("default")))
        for field in fields
    )


def encode_avro_frame(schema_id: int, schema_json: str, values: dict) -> bytes:
    return (
        b"\0" + schema_id.to_bytes(4, "big") + encode_avro_record(schema_json, values)
    )


def decode_avro_frame(value: bytes | None, schemas: dict[int, str]) -> dict | None:
    """Decode an Avro frame into its `schema_id` and fields, or return None if decoding fails."""
    stream = io.BytesIO(value or b"")

    def read_bytes(size: int) -> bytes:
        if size < 0 or len(chunk := stream.read(size)) < size:
            raise ValueError("the record is cut short")
        return chunk

    def read_varint() -> int:
        zigzag = 0
        for byte_index in range(5):
            byte = read_bytes(1)[0]
            zigzag += byte % 128 * 128**byte_index
            if byte < 128 and zigzag < 2**32:
                return -(zigzag + 1) // 2 if zigzag % 2 else zigzag // 2
            if byte < 128:
                break
        raise ValueError("not a 32-bit integer")

    def decode(dtype):
        if isinstance(dtype, list):
            return decode(dict(enumerate(dtype))[read_varint()])
        if dtype == "string":
            return read_bytes(read_varint()).decode()
        return (
            None
            if dtype == "null"
            else (
                read_varint()
                if dtype == "int"
                else struct.unpack("<d", read_bytes(8))[0]
            )
        )

    try:
        magic, schema_id = struct.unpack(">BI", read_bytes(5))
        fields = {
            field["name"]: decode(field["type"])
            for field in json.loads(schemas[schema_id])["fields"]
        }
    except (ValueError, KeyError):
        return None
    return None if magic or stream.read() else {"schema_id": schema_id, **fields}


def decode_enriched_fields(value: bytes | None, schemas: dict[int, str]) -> dict | None:
    """Decode a frame with `decode_avro_frame`, normalizing `short_name` to a string across schema versions."""
    fields = decode_avro_frame(value, schemas)
    if fields and isinstance(fields["short_name"], int):
        fields["short_name"] = str(fields["short_name"])
    return fields


def load_enriched_schemas(data_dir: str) -> dict[int, str]:
    versions = table(data_dir, "schema_versions")
    return {
        row.schema_id: row.schema_json
        for row in versions
        if row.subject.startswith("enriched_trip")
    }


def published_trips(data_dir: str) -> list[tuple]:
    """Return a (record, trip) pair for each output topic record that contains a trip."""
    schemas = load_enriched_schemas(data_dir)
    trip_records = []
    for record in table(data_dir, "enriched_topic"):
        if frame := decode_avro_frame(record.msg_value, schemas):
            trip_records.append(
                (record, tuple(frame[name] for name in TRIP_SCHEMA.names))
            )
        elif (trip := parse_trip_line(record.msg_value)) and record.msg_value[0] != 0:
            trip_records.append((record, trip))
    return trip_records


def pagerank(weights: dict[tuple, int], damping: float = 0.85) -> dict:
    """Compute exact PageRank scores by solving the graph's linear system."""
    nodes = sorted({node for edge in weights for node in edge})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for (source, target), weight in weights.items():
        adjacency[nodes.index(target), nodes.index(source)] = weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - damping * adjacency / adjacency.sum(axis=0)
    scores = np.linalg.solve(
        coefficients, np.full(len(nodes), (1 - damping) / len(nodes))
    )
    return dict(zip(nodes, scores.tolist(), strict=True))


def shortest_path_costs(costs: dict[tuple, int], origins: set) -> dict:
    """Return the minimum path cost from any origin to each reachable node."""
    distances = dict.fromkeys(origins, 0)
    changed = True
    while changed:
        changed = False
        for (source, target), cost in costs.items():
            if source in distances and distances[source] + cost < distances.get(
                target, math.inf
            ):
                distances[target], changed = distances[source] + cost, True
    return distances


def components(nodes: set, edges: set[tuple]) -> list[tuple]:
    """Return (node, smallest node in its connected component, component size) for each node."""
    undirected_edges = dict.fromkeys(edges | {(b, a) for a, b in edges}, 0)
    rows, unvisited = [], set(nodes)
    while unvisited:
        component = set(shortest_path_costs(undirected_edges, {min(unvisited)}))
        rows += [(node, min(component), len(component)) for node in component]
        unvisited -= component
    return rows


def modularity(weights: dict[tuple, int], community: dict) -> float:
    """Return the fraction of edge weight within communities minus the fraction expected with random edges."""
    total, volumes = sum(weights.values()), Counter()
    for edge, weight in weights.items():
        for node in edge:
            volumes[community[node]] += weight / (2 * total)
    internal_weight = sum(
        weight for (a, b), weight in weights.items() if community[a] == community[b]
    )
    return internal_weight / total - sum(volume**2 for volume in volumes.values())


def louvain(weights: dict[tuple, int]) -> dict:
    """Assign each node to a community with the Louvain method, moving one node at a time."""
    total = 2 * sum(weights.values())
    adjacency = defaultdict(Counter)
    for (a, b), weight in weights.items():
        adjacency[a][b] += weight
        adjacency[b][a] += weight
    community = {node: node for node in adjacency}
    volumes = {node: adjacency[node].total() for node in adjacency}
    for node in list(adjacency) * 10:
        degree, weight_by_community = adjacency[node].total(), Counter(
            {community[node]: 0}
        )
        for neighbour in adjacency[node].keys() - {node}:
            weight_by_community[community[neighbour]] += adjacency[node][neighbour]
        volumes[community[node]] -= degree
        community[node] = max(
            weight_by_community,
            key=lambda c: weight_by_community[c] * total - volumes[c] * degree,
        )
        volumes[community[node]] += degree
    if len(set(community.values())) == len(adjacency):
        return community

    contracted_weights = Counter()
    for (a, b), weight in weights.items():
        contracted_weights[community[a], community[b]] += weight
    parent_community = louvain(contracted_weights)
    return {node: parent_community[community[node]] for node in adjacency}


def merge_low_containment_zones(weights, zones):
    """Merge zones below 50% self-containment: pairwise if mutually preferred, or into a self-contained zone."""
    zones, total = {node: zones[node] for edge in weights for node in edge}, 2 * sum(
        weights.values()
    )
    while True:
        flows = defaultdict(Counter)
        for (a, b), weight in weights.items():
            flows[zones[a]][zones[b]] += weight
            flows[zones[b]][zones[a]] += weight
        to_merge = {
            zone for zone in flows if 2 * flows[zone][zone] < flows[zone].total()
        }
        if not to_merge:
            return zones
        gains = {
            (a, b): total * flows[a][b] - flows[a].total() * flows[b].total()
            for a in to_merge
            for b in flows[a]
        }
        preferred = {
            a: max((b in to_merge, gains[a, b], b) for b in flows[a] if b != a)[2]
            for a in to_merge
        }
        merge_targets = {
            a: min(a, b) if b in to_merge else b
            for a, b in preferred.items()
            if preferred.get(b, a) == a
        }
        merged = {node: merge_targets.get(zone, zone) for node, zone in zones.items()}
        zones = {
            node: min(other for other in merged if merged[other] == zone)
            for node, zone in merged.items()
        }
