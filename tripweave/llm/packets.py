"""Batch large numbers of small records into binary packets to avoid per-row shuffle overhead.

Each task concatenates its records for a `receiver` into one binary value. Large packets are compressed. Small ones
have no per-packet overhead, so even at one record per packet, as on the largest inputs, this is no slower than
shuffling plain rows.
"""

import numpy as np
import pyarrow as pa
import zstandard

from tripweave.llm.arrays import Ragged, binary_to_ragged, run_start_mask

PACKET_SCHEMA = "receiver long, sender long, is_compressed boolean, records binary"

_COMPRESSION_THRESHOLD = 1024


def pack(records: np.ndarray, receivers: np.ndarray, sender: int) -> pa.Table:
    """Serialise fixed-width records into one `PACKET_SCHEMA` row per distinct receiver."""
    order = np.argsort(receivers, kind="stable")
    receivers = receivers[order].astype(np.int64)
    starts = np.flatnonzero(run_start_mask(receivers))
    payloads = Ragged(
        records.take(order).view(np.uint8),
        np.append(starts, len(order)) * records.itemsize,
    )
    values = payloads.to_binary_array()
    is_compressed = records.nbytes > _COMPRESSION_THRESHOLD * len(starts)
    if is_compressed:
        values = pa.array(
            map(zstandard.ZstdCompressor(level=1).compress, values.to_pylist()),
            pa.binary(),
        )
    columns = {
        "sender": np.full(len(starts), sender),
        "is_compressed": np.full(len(starts), is_compressed),
    }
    return pa.table({"receiver": receivers[starts], **columns, "records": values})


def unpack(packets: pa.Table, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Deserialise packets, returning their records and the sender of each record."""
    if not packets.num_rows:
        return np.empty(0, dtype), np.empty(0, np.int64)
    is_compressed = packets["is_compressed"].to_numpy()
    compressed = packets.filter(is_compressed)
    raw_bytes = pa.array(
        map(zstandard.ZstdDecompressor().decompress, compressed["records"].to_pylist()),
        pa.binary(),
    )
    compressed = compressed.drop_columns("records").append_column(
        packets.field("records"), raw_bytes
    )
    uncompressed = pa.concat_tables([packets.filter(~is_compressed), compressed])
    payloads = binary_to_ragged(uncompressed["records"])
    return payloads.values.view(dtype), np.repeat(
        uncompressed["sender"].to_numpy(), payloads.sizes // dtype.itemsize
    )
