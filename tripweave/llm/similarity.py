"""Executor-side steps of `near_duplicates`: sketching texts and building similarity edges within a tile."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tripweave.llm.arrays import (
    Ragged,
    run_start_mask,
    sizes_to_offsets,
    concat_ranges,
    split_batches,
)
from tripweave.llm.set_sketch import JointLikelihood, SetSketcher, compute_shingle_sets

SKETCH_DDL = "doc_id long, n_shingles long, set_digest binary, registers binary"
SHINGLES_DDL = "cell long, doc_id long, label long, shingles array<long>"
EDGE_DDL = "src long, dst long"

_BATCH_BYTES = 1 << 20
_ROWS_PER_CHUNK = 32
# Prune a pair only if its estimate is e^18 times as likely as the threshold, i.e. six standard errors below it.
_LOG_RATIO_THRESHOLD = 18.0


@dataclass(frozen=True)
class Similarity:
    """Matches texts whose sets of `shingle_words`-word shingles have a Jaccard similarity of at least `threshold`."""

    shingle_words: int = 5
    threshold: float = 0.8
    sketcher: SetSketcher = SetSketcher()

    def reaches(self, numerator, denominator):
        """Check `numerator / denominator >= threshold` without rounding. Accepts integers, arrays or columns."""
        threshold_numerator, threshold_denominator = Fraction(
            str(self.threshold)
        ).as_integer_ratio()
        return numerator * threshold_denominator >= denominator * threshold_numerator

    def sketch_texts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield batches with one `SKETCH_DDL` row per (`doc_id`, `text`) input row."""
        for batch in split_batches(batches, _BATCH_BYTES):
            shingle_sets = compute_shingle_sets(batch["text"], self.shingle_words)
            digests = [
                xxhash.xxh3_128_digest(shingle_sets.row(row).tobytes())
                for row in range(len(batch))
            ]
            registers = [
                sketch.tobytes() for sketch in self.sketcher.sketch(shingle_sets)
            ]
            columns = {
                "n_shingles": shingle_sets.sizes,
                "set_digest": digests,
                "registers": registers,
            }
            yield pa.record_batch({"doc_id": batch["doc_id"], **columns})

    def list_shingles(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Replace the `text` column of each batch with a `shingles` column."""
        for batch in split_batches(batches, _BATCH_BYTES):
            shingle_sets = compute_shingle_sets(batch["text"], self.shingle_words)
            yield batch.drop_columns("text").append_column(
                "shingles", shingle_sets.to_list_array()
            )

    def link_tile(self, tile: pa.Table) -> pa.Table:
        """Return `EDGE_DDL` rows connecting the `label`s of all similar texts in a tile, at most one per label.

        Pairs that share an LSH band are pruned by estimated similarity, then verified on their full shingle sets.
        Pairs already in the same component are skipped, so a dense cluster costs about one verification per member.
        """
        shingle_sets = compute_shingle_sets(
            tile["text"].combine_chunks(), self.shingle_words
        )
        sizes = shingle_sets.sizes
        registers = self.sketcher.sketch(shingle_sets)
        band_keys = self.sketcher.band_keys(registers)
        labels = tile["label"].to_numpy()
        components = labels.copy()
        for chunk_start in range(0, len(labels), _ROWS_PER_CHUNK):
            chunk = slice(chunk_start, chunk_start + _ROWS_PER_CHUNK)
            shares_band = (
                band_keys[:, chunk, None] == band_keys[:, None, chunk_start:]
            ).any(axis=0)
            pairs = chunk_start + np.argwhere(
                np.triu(
                    shares_band & (components[chunk, None] != components[chunk_start:])
                )
            )
            left_rows, right_rows = self._plausible(pairs, registers, sizes).T
            for row in left_rows[run_start_mask(left_rows)]:
                candidates = right_rows[left_rows == row]
                matches = self._verified(
                    shingle_sets,
                    row,
                    candidates[components[candidates] != components[row]],
                )
                to_merge = components[np.append(matches, row)]
                components[np.isin(components, to_merge)] = to_merge.min()
        edges = np.unique(
            np.column_stack((labels, components))[labels != components], axis=0
        )
        return pa.table({"src": edges[:, 0], "dst": edges[:, 1]})

    def _plausible(
        self, pairs: np.ndarray, registers: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return the candidate pairs that may meet the threshold, based on set sizes and sketch estimates."""
        pairs = pairs[self.reaches(sizes[pairs].min(axis=1), sizes[pairs].max(axis=1))]
        left, right = pairs.T
        likelihood = JointLikelihood(
            registers[left], registers[right], sizes[left], sizes[right]
        )
        estimates = likelihood.estimate()
        log_ratio = likelihood.log_at(estimates) - likelihood.log_at(self.threshold)
        return pairs[(estimates >= self.threshold) | (log_ratio < _LOG_RATIO_THRESHOLD)]

    def _verified(
        self, shingle_sets: Ragged, row: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the candidates whose exact Jaccard similarity with `row` meets the threshold."""
        row_shingles = shingle_sets.row(row)
        sizes = shingle_sets.sizes[candidates]
        candidate_shingles = shingle_sets.values[
            concat_ranges(shingle_sets.offsets[candidates], sizes)
        ]
        is_shared = pc.is_in(candidate_shingles, pa.array(row_shingles)).to_numpy(
            zero_copy_only=False
        )
        intersection_sizes = np.add.reduceat(
            is_shared, sizes_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return candidates[
            self.reaches(
                intersection_sizes, len(row_shingles) + sizes - intersection_sizes
            )
        ]
