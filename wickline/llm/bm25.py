"""A BM25 inverted index that finds all entries above a threshold using block-max WAND (Ding and Suel, 2011).

Posting lists are split into blocks at fixed entry ID ranges (Dimopoulos, Nepomnyachiy and Suel, 2013).
A range whose block maxima cannot reach the threshold is skipped without reading its postings. In the
remaining ranges, WAND pivots on the block maxima. Queries are batched and vectorized with NumPy.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from wickline.llm.key_index import KeyIndex
from wickline.llm.texts import distinct, expand_runs, offsets, sum_runs, weighted_slices

_SCORE_RANGE = 8
_FULL_SCORE = 1 << 20
_BLOCKS_AT_ONCE = 1 << 18


class Bm25Index:
    """BM25 index whose scores are normalised by each entry's self-score, so one threshold fits all entry lengths."""

    def __init__(self, entries: Sequence[np.ndarray], k1: float = 1.2, b: float = 0.75):
        """Index one or more entries, each a non-empty array of term hashes."""
        n_entries = len(entries)
        lengths = np.array([len(entry) for entry in entries])
        vocabulary, term_ids = np.unique(np.concatenate(entries), return_inverse=True)
        postings, term_freqs = np.unique(
            term_ids * n_entries + np.repeat(np.arange(n_entries), lengths),
            return_counts=True,
        )
        term_ids, entry_ids = np.divmod(postings, n_entries)
        doc_freqs = np.bincount(term_ids)[term_ids]
        idf = np.log1p((n_entries - doc_freqs + 0.5) / (doc_freqs + 0.5))
        weights = (
            idf
            * term_freqs
            * (k1 + 1)
            / (term_freqs + k1 * (1 - b + b * lengths[entry_ids] / lengths.mean()))
        )

        self._vocabulary = KeyIndex(vocabulary)
        self._n_ranges = (n_entries - 1) // _SCORE_RANGE + 1
        # Integer weights keep sums and their upper bounds exact. Rounding up avoids false negatives at the threshold.
        self._weights = np.ceil(
            weights / np.bincount(entry_ids, weights)[entry_ids] * _FULL_SCORE
        ).astype(np.int64)
        self._slots = entry_ids % _SCORE_RANGE
        block_keys, self._block_starts, block_sizes = np.unique(
            term_ids * self._n_ranges + entry_ids // _SCORE_RANGE,
            return_index=True,
            return_counts=True,
        )
        self._block_ranges = block_keys % self._n_ranges
        self._block_maxima = np.maximum.reduceat(self._weights, self._block_starts)
        self._block_slots = np.bitwise_or.reduceat(1 << self._slots, self._block_starts)
        self._blocks_of_postings = np.repeat(np.arange(len(block_keys)), block_sizes)
        self._blocks_of_terms = offsets(np.bincount(block_keys // self._n_ranges))

    def term_numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Return the term ID for each hash, or -1 if it is not in the vocabulary."""
        return self._vocabulary.places(hashes)

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield every (query, entry, score) that reaches the threshold, given parallel arrays of query and term IDs."""
        query_ids, term_ids = np.divmod(
            distinct(query_ids * len(self._vocabulary) + term_ids),
            len(self._vocabulary),
        )
        query_offsets = offsets(np.bincount(query_ids))
        min_score = threshold * _FULL_SCORE
        first_block_ids = self._blocks_of_terms[term_ids]
        n_blocks = self._blocks_of_terms[term_ids + 1] - first_block_ids
        for batch in weighted_slices(
            sum_runs(n_blocks, query_offsets) + self._n_ranges, _BLOCKS_AT_ONCE
        ):
            pair_slice = slice(query_offsets[batch.start], query_offsets[batch.stop])
            pair_idx, block_offsets = expand_runs(n_blocks[pair_slice])
            block_ids = first_block_ids[pair_slice][pair_idx] + block_offsets
            # Each lane is one (query, entry range) pair.
            lanes = ((query_ids[pair_slice] - batch.start) * self._n_ranges)[
                pair_idx
            ] + self._block_ranges[block_ids]
            candidates = np.flatnonzero(
                (np.bincount(lanes, self._block_maxima[block_ids]) >= min_score)[lanes]
            )
            for lane, slot, score in self._wand(
                lanes[candidates], self._block_starts[block_ids[candidates]], min_score
            ):
                query_idx, entry_range = divmod(lane, self._n_ranges)
                yield batch.start + query_idx, entry_range * _SCORE_RANGE + slot, min(
                    score / _FULL_SCORE, 1.0
                )

    def _wand(
        self, lanes: np.ndarray, cursors: np.ndarray, min_score: float
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (lane, slot, score) for each hit by repeatedly advancing each lane's cursors to the pivot.

        The pivot is the first entry at which the sum of the cursors' upper bounds reaches ``min_score``.
        """
        while len(lanes):
            sorted_keys = np.sort(
                (lanes * _SCORE_RANGE + self._slots[cursors]) << 32 | cursors
            )
            cursors, (lanes, slots) = sorted_keys & 0xFFFFFFFF, np.divmod(
                sorted_keys >> 32, _SCORE_RANGE
            )
            lane_offsets = np.append(
                np.flatnonzero(np.diff(lanes, prepend=-1)), len(lanes)
            )
            block_ids = self._blocks_of_postings[cursors]
            cumulative_bounds = offsets(self._block_maxima[block_ids])
            pivot_idx = (
                np.searchsorted(
                    cumulative_bounds,
                    cumulative_bounds[lane_offsets[:-1]] + int(np.ceil(min_score)),
                )
                - 1
            )
            pivots = np.where(
                pivot_idx < lane_offsets[1:],
                slots[np.minimum(pivot_idx, len(slots) - 1)],
                _SCORE_RANGE,
            )

            cursor_pivots = np.repeat(pivots, np.diff(lane_offsets))
            slot_masks = self._block_slots[block_ids]
            cursors = self._block_starts[block_ids] + np.bitwise_count(
                slot_masks & (2 << cursor_pivots) - 1
            )
            scores = sum_runs(
                (slot_masks >> cursor_pivots & 1) * self._weights[cursors - 1],
                lane_offsets,
            )
            hits = scores >= min_score
            yield from zip(
                lanes[lane_offsets[:-1]][hits].tolist(),
                pivots[hits].tolist(),
                scores[hits].tolist(),
            )
            has_next = slot_masks >> cursor_pivots > 1
            lanes = lanes[has_next]
            cursors = cursors[has_next]
