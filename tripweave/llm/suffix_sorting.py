"""Suffix sorting by bucket-pointer refinement.

Suffixes are first bucketed by their leading q bytes, and each suffix has a pointer to its bucket. A bucket whose
suffixes share a prefix up to some offset is sorted by the pointers of the suffixes starting at that offset. The
sub-buckets get new pointers immediately and are refined recursively, so later sorts reuse earlier results
(Schürmann and Stoye, "An incomplex algorithm for fast suffix array construction", 2007).
"""

import numpy as np

from tripweave.llm.arrays import run_start_mask, run_aligned_slices

# A 64-bit sort key packs either two bucket pointers and a position, or a q-gram and a position.
_BITS, _Q = 21, 5
MAX_BYTES = 2**_BITS - 1

_SUFFIXES_PER_SORT = 1 << 15


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of all suffixes of `data`, sorted by at least their first `depth` bytes."""
    if len(data) > MAX_BYTES:
        raise ValueError(
            f"at most {MAX_BYTES} bytes are sorted at a time, not {len(data)}"
        )
    suffix_array = np.empty(len(data), np.int64)
    # A pointer is the 1-based index of its bucket's first slot. Suffixes past the end keep 0 and sort first.
    pointers = np.zeros(len(data) + depth, np.int64)

    def split_buckets(
        slots: np.ndarray, keys: np.ndarray, suffixes: np.ndarray
    ) -> np.ndarray:
        """Sort suffixes into their slots, update their pointers, and return the slots of non-singleton buckets."""
        sorted_keys = np.sort(keys << _BITS | suffixes)
        suffix_array[slots] = suffixes = sorted_keys & MAX_BYTES
        is_bucket_start = run_start_mask(sorted_keys >> _BITS)
        pointers[suffixes] = np.maximum.accumulate(slots * is_bucket_start) + 1
        return slots[~(is_bucket_start & np.roll(is_bucket_start, -1))]

    def refine_buckets(slots: np.ndarray, offset: int) -> None:
        if len(slots) and offset < depth:
            suffixes = suffix_array[slots]
            refine_buckets(
                split_buckets(
                    slots,
                    pointers[suffixes] << _BITS | pointers[suffixes + offset],
                    suffixes,
                ),
                offset + _Q,
            )

    positions = np.arange(len(data))
    q_grams = (eight_byte_words(data) >> (64 - 8 * _Q)).view(np.int64)
    tied_slots = split_buckets(positions, q_grams, positions)
    for batch_slice in run_aligned_slices(
        pointers[suffix_array[tied_slots]], _SUFFIXES_PER_SORT
    ):
        refine_buckets(tied_slots[batch_slice], _Q)
    return suffix_array


def group_equal_windows(
    data: np.ndarray, is_window_start: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return window starts in suffix order, and a mask marking the first of each group of equal `length`-byte windows."""
    suffix_array = build_suffix_array(data, length)
    window_starts = suffix_array[is_window_start[suffix_array]]
    words = eight_byte_words(data)
    tied = np.arange(1, len(window_starts))
    for offset in word_offsets(length):
        tied = tied[
            words[window_starts[tied] + offset]
            == words[window_starts[tied - 1] + offset]
        ]
    is_group_start = np.ones(len(window_starts), bool)
    is_group_start[tied] = False
    return window_starts, is_group_start


def eight_byte_words(data: np.ndarray) -> np.ndarray:
    """Read a big-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)


def word_offsets(length: int) -> list[int]:
    """Return the offsets of the 8-byte words that cover a string of `length` bytes. Requires `length` >= 8."""
    return [*range(0, length - 8, 8), length - 8]
