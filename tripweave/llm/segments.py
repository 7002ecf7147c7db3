"""Executor-side steps of `repeated_spans`. Each processes one block of documents or one shard of keys."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from tripweave.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    binary_to_ragged,
    run_start_mask,
    sizes_to_offsets,
    concat_ranges,
    mix64,
    run_aligned_slices,
)
from tripweave.llm.packets import pack, unpack
from tripweave.llm.suffix_sorting import (
    eight_byte_words,
    group_equal_windows,
    word_offsets,
)

_ANCHOR_DTYPE = np.dtype([("fingerprint", "u4"), ("count", "u1"), ("in_several", "?")])
_SHARED_ANCHOR_DTYPE = np.dtype([("fingerprint", "u4"), ("is_crowded", "?")])
_REPEAT_DTYPE = np.dtype([("start", "u4"), ("n_windows", "u1")])

_MAX_COUNT = 255
# An anchor with at least this many segments is a hot key. Smaller groups always fit in one suffix sort.
_HOT_KEY_THRESHOLD = 1 << 12
_WINDOWS_PER_STEP = 1 << 15
_BYTES_PER_SORT = 1 << 18


class _Segments(NamedTuple):
    """Runs of consecutive windows in a block. `key` packs the shard id (high 32 bits) and fingerprint (low 32 bits)."""

    start: np.ndarray
    n_windows: np.ndarray
    key: np.ndarray
    doc_id: np.ndarray

    def take(self, indexer: np.ndarray) -> "_Segments":
        return _Segments(*(column[indexer] for column in self))


@dataclass(frozen=True)
class DuplicateWindowSearch:
    """Finds duplicate windows of `length` bytes, with keys hash-partitioned into `n_shards` shards."""

    length: int
    n_shards: int

    def list_anchors(
        self, block_key: tuple[pa.Scalar], documents: pa.Table
    ) -> pa.Table:
        """Emit one record per distinct anchor in a block, addressed to the anchor's shard."""
        _, segments = self._segments(documents)
        segments = segments.take(np.argsort(segments.key))
        group_starts = np.flatnonzero(run_start_mask(segments.key))
        anchors = np.empty(len(group_starts), _ANCHOR_DTYPE)
        anchors["fingerprint"] = segments.key[group_starts]
        anchors["count"] = np.minimum(
            np.diff(group_starts, append=len(segments.key)), _MAX_COUNT
        )
        min_doc_ids, max_doc_ids = (
            ufunc.reduceat(segments.doc_id, group_starts)
            for ufunc in (np.minimum, np.maximum)
        )
        anchors["in_several"] = min_doc_ids < max_doc_ids
        return pack(anchors, segments.key[group_starts] >> 32, block_key[0].as_py())

    def find_shared_anchors(
        self, shard_key: tuple[pa.Scalar], packets: pa.Table
    ) -> pa.Table:
        """Send each block its anchors that occur in multiple documents, flagging hot keys."""
        anchors, block_ids = unpack(packets, _ANCHOR_DTYPE)
        order = np.argsort(anchors["fingerprint"])
        anchors = anchors.take(order)
        block_ids = block_ids[order]
        group_ids = np.cumsum(run_start_mask(anchors["fingerprint"]))
        is_shared = anchors["in_several"] | (np.bincount(group_ids)[group_ids] > 1)
        load = np.bincount(
            group_ids,
            np.where(
                anchors["count"] == _MAX_COUNT,
                _HOT_KEY_THRESHOLD,
                anchors["count"].astype(int),
            ),
        )
        shared_anchors = np.empty(is_shared.sum(), _SHARED_ANCHOR_DTYPE)
        shared_anchors["fingerprint"] = anchors["fingerprint"][is_shared]
        shared_anchors["is_crowded"] = load[group_ids[is_shared]] >= _HOT_KEY_THRESHOLD
        return pack(shared_anchors, block_ids[is_shared], shard_key[0].as_py())

    def send_segments(
        self, block_key: tuple[pa.Scalar], documents: pa.Table, packets: pa.Table
    ) -> pa.Table:
        """Send segments with shared anchors to their shards.

        Identical segments are sent only for the earliest document. The rest are known duplicates, routed back to
        their block through a pass-through receiver (`n_shards` + block id). Hot-key segments are partitioned by window.
        """
        data, segments = self._segments(documents)
        shared_anchors, shard_ids = unpack(packets, _SHARED_ANCHOR_DTYPE)
        keys = shard_ids << 32 | shared_anchors["fingerprint"]
        earliest, duplicates = self._earliest(
            data, segments.take(_is_in(segments.key, keys))
        )
        is_hot_key = _is_in(earliest.key, keys[shared_anchors["is_crowded"]])
        hot_windows, hot_duplicates = self._earliest(
            data, self._single_windows(data, earliest.take(is_hot_key))
        )

        block_id, outgoing = block_key[0].as_py(), []
        for batch in (earliest.take(~is_hot_key), hot_windows):
            records = np.empty(len(batch.key), self._segment_record)
            records["fingerprint"], records["doc_id"], records["start"] = (
                batch.key,
                batch.doc_id,
                batch.start,
            )
            records["content"] = self._contents(data, batch)
            outgoing.append(pack(records, batch.key >> 32, block_id))
        local_duplicates = np.concatenate((duplicates, hot_duplicates))
        return pa.concat_tables(
            [
                *outgoing,
                pack(
                    local_duplicates,
                    np.full(len(local_duplicates), self.n_shards + block_id),
                    block_id,
                ),
            ]
        )

    def find_repeats(self, shard_key: tuple[pa.Scalar], packets: pa.Table) -> pa.Table:
        """Suffix-sort a shard's segments and send each block its windows that occur in an earlier document."""
        if shard_key[0].as_py() >= self.n_shards:
            return packets.set_column(0, "receiver", packets["sender"])
        segments, block_ids = unpack(packets, self._segment_record)
        order = np.argsort(segments["fingerprint"])
        duplicates, receivers = [], []
        for batch_slice in run_aligned_slices(
            segments["fingerprint"][order], _BYTES_PER_SORT // self._width
        ):
            batch = segments.take(order[batch_slice])
            is_duplicate = self._earliest_holders(batch) < batch["doc_id"][:, None]
            rows, bounds = np.nonzero(
                np.diff(is_duplicate, axis=1, prepend=False, append=False)
            )
            duplicates.append(
                _find_repeats(
                    batch["start"][rows[::2]] + bounds[::2], bounds[1::2] - bounds[::2]
                )
            )
            receivers.append(block_ids[order[batch_slice]][rows[::2]])
        return pack(
            np.concatenate(duplicates), np.concatenate(receivers), shard_key[0].as_py()
        )

    def cut_repeats(self, documents: pa.Table, packets: pa.Table) -> pa.Table:
        """Merge a block's duplicate windows into spans and remove them from its documents."""
        documents = _sort_documents(documents)
        texts = binary_to_ragged(documents["content"])
        duplicates, _ = unpack(packets, _REPEAT_DTYPE)
        duplicates = duplicates.take(np.argsort(duplicates["start"]))
        starts = duplicates["start"].astype(np.int64)
        ends = starts + duplicates["n_windows"] + (self.length - 1)
        rows = np.searchsorted(texts.offsets, starts, "right") - 1
        is_span_start = run_start_mask(rows) | (starts > np.roll(ends, 1))
        rows = rows[is_span_start]
        starts = starts[is_span_start]
        ends = ends[np.roll(is_span_start, -1)]

        keep_mask = np.repeat(
            np.arange(2 * len(rows) + 1) % 2 == 0,
            _span_run_lengths(starts, ends, len(texts.values)),
        )
        span_offsets = np.searchsorted(rows, np.arange(len(texts.offsets)))
        deduplicated = Ragged(
            texts.values[keep_mask],
            texts.offsets - sizes_to_offsets(ends - starts)[span_offsets],
        )
        doc_starts = texts.offsets[rows]
        bounds = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        spans = pa.ListArray.from_arrays(span_offsets.astype(np.int32), bounds)
        columns = {
            "n_bytes": texts.sizes,
            "spans": spans,
            "kept": deduplicated.to_binary_array(),
        }
        return pa.table({"doc_id": documents["doc_id"], **columns})

    @property
    def _most_windows(self) -> int:
        """Maximum number of windows per segment, equal to the number of anchor positions in a window."""
        return min(self.length // 2 + 2, self.length - 7)

    @property
    def _width(self) -> int:
        """Size of an encoded segment: its bytes, zero-padded to the maximum segment length, plus a window count byte."""
        return self.length + self._most_windows

    @property
    def _segment_record(self) -> np.dtype:
        return np.dtype(
            [
                ("fingerprint", "u4"),
                ("start", "u4"),
                ("doc_id", "i8"),
                ("content", "u1", self._width),
            ]
        )

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        return (mix64(hashes) % np.uint64(self.n_shards << 32)).view(np.int64)

    def _segments(self, documents: pa.Table) -> tuple[np.ndarray, _Segments]:
        """Return a block's bytes and its segments: runs of windows with the same document and anchor."""
        documents = _sort_documents(documents).drop_null()
        data, offsets = binary_to_ragged(documents["content"])
        last_starts = offsets[1:] - self.length
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[
            np.maximum(last_starts + 1, offsets[:-1])
        ] = True
        n_windows = max(0, len(data) - self.length + 1)

        starts = [np.empty(0, np.int64)]
        anchors = [np.empty(0, np.uint64)]
        for chunk_start in range(0, n_windows, _WINDOWS_PER_STEP):
            min_hashes = self._anchors(
                data[chunk_start : chunk_start + _WINDOWS_PER_STEP + self.length - 1]
            )
            run_starts = np.flatnonzero(
                run_start_mask(min_hashes)
                | is_boundary[chunk_start : chunk_start + len(min_hashes)]
            )
            starts.append(chunk_start + run_starts)
            anchors.append(min_hashes[run_starts])
        starts = np.concatenate(starts)
        anchors = np.concatenate(anchors)
        ends = np.append(starts, n_windows)[1:]
        rows = np.searchsorted(offsets, starts, "right") - 1

        # Drop runs that cross a document boundary. Split long runs, which occur in periodic text, into multiple segments.
        n_segments = np.where(
            starts <= last_starts[rows], -((starts - ends) // self._most_windows), 0
        )
        run_ids = np.repeat(np.arange(len(starts)), n_segments)
        segment_starts = (
            starts[run_ids] + concat_ranges(0, n_segments) * self._most_windows
        )
        sizes = np.minimum(ends[run_ids] - segment_starts, self._most_windows)
        return data, _Segments(
            segment_starts,
            sizes,
            self._keys(anchors[run_ids]),
            documents["doc_id"].to_numpy()[rows[run_ids]],
        )

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        """Return each window's anchor hash: the minimum hash over its substrings of about half the window length."""
        anchor_length = self.length - self._most_windows + 1
        words = eight_byte_words(data)
        count = len(data) - anchor_length + 1
        min_hashes = _combine_hashes(
            [words[offset : offset + count] for offset in word_offsets(anchor_length)]
        )
        n_covered = 1
        while n_covered < self._most_windows:
            step = min(n_covered, self._most_windows - n_covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            n_covered = n_covered + step
        return min_hashes

    def _single_windows(self, data: np.ndarray, segments: _Segments) -> _Segments:
        """Explode segments into single-window segments, each keyed by a hash of the full window."""
        starts = concat_ranges(segments.start, segments.n_windows)
        words = eight_byte_words(data)
        keys = self._keys(
            _combine_hashes(
                [words[starts + offset] for offset in word_offsets(self.length)]
            )
        )
        return _Segments(
            starts,
            np.ones_like(starts),
            keys,
            np.repeat(segments.doc_id, segments.n_windows),
        )

    def _contents(self, data: np.ndarray, segments: _Segments) -> np.ndarray:
        contents = sliding_window_view(np.pad(data, (0, self._width)), self._width)[
            segments.start
        ]
        contents[:, self.length :] *= (
            np.arange(1, self._most_windows + 1) < segments.n_windows[:, None]
        )
        contents[:, -1] = segments.n_windows
        return contents

    def _earliest(
        self, data: np.ndarray, segments: _Segments
    ) -> tuple[_Segments, np.ndarray]:
        """Return the segments not found in an earlier document of the block, and the rest as duplicate records."""
        _, inverse, min_doc_ids = _unique_rows(
            self._contents(data, segments), segments.doc_id
        )
        is_duplicate = segments.doc_id > min_doc_ids[inverse]
        return segments.take(~is_duplicate), _find_repeats(
            segments.start[is_duplicate], segments.n_windows[is_duplicate]
        )

    def _earliest_holders(self, segments: np.ndarray) -> np.ndarray:
        """For each window of each segment, return the smallest `doc_id` among the documents that contain it."""
        contents, inverse, min_doc_ids = _unique_rows(
            segments["content"], segments["doc_id"]
        )
        is_window_start = np.arange(self._width) < contents[:, -1:]
        window_starts, is_group_start = group_equal_windows(
            contents.ravel(), is_window_start.ravel(), self.length
        )
        group_min_ids = np.minimum.reduceat(
            min_doc_ids[window_starts // self._width], np.flatnonzero(is_group_start)
        )
        window_min_ids = np.full(contents.size, np.iinfo(np.int64).max)
        window_min_ids[window_starts] = group_min_ids[np.cumsum(is_group_start) - 1]
        return window_min_ids.reshape(contents.shape)[inverse, : self._most_windows]


def _sort_documents(documents: pa.Table) -> pa.Table:
    """Sort a block deterministically so that every step sees the same row order. Null ids sort last."""
    return documents.sort_by([("doc_id", "ascending"), ("content", "ascending")])


def _combine_hashes(words: list[np.ndarray]) -> np.ndarray:
    hashes = np.zeros_like(words[0])
    for word in words:
        hashes ^= word
        hashes ^= hashes >> 32
        hashes *= GOLDEN_RATIO_64
    return hashes


def _is_in(keys: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(keys, pa.array(value_set)).to_numpy(zero_copy_only=False)


def _unique_rows(
    contents: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct rows of a byte matrix, the inverse indices, and the smallest `doc_id` per distinct row."""
    n_rows, width = contents.shape
    rows = pa.Array.from_buffers(
        pa.binary(width), n_rows, [None, pa.py_buffer(contents.tobytes())]
    )
    inverse = rows.dictionary_encode().indices.to_numpy()
    first_indices = np.flatnonzero(run_start_mask(np.maximum.accumulate(inverse)))
    min_doc_ids = doc_ids[first_indices]
    np.minimum.at(min_doc_ids, inverse, np.ascontiguousarray(doc_ids))
    return contents[first_indices], inverse, min_doc_ids


def _find_repeats(starts: np.ndarray, n_windows: np.ndarray) -> np.ndarray:
    records = np.empty(len(starts), _REPEAT_DTYPE)
    records["start"], records["n_windows"] = starts, n_windows
    return records


def _span_run_lengths(
    starts: np.ndarray, ends: np.ndarray, total_length: int
) -> np.ndarray:
    """Return alternating gap and span lengths, including the leading and trailing gaps."""
    return np.diff(
        np.column_stack((starts, ends)).ravel(), prepend=0, append=total_length
    )
