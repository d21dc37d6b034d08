"""Extract words, lines, shingles and byte n-grams from an Arrow batch of texts as NumPy arrays.

Words and shingles are represented by 64-bit hashes. Batches are split into chunks of about one
megabyte, so memory usage scales with the longest text rather than with the batch size.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
BOUNDARY_BYTE = 0xFF
"""Sentinel that marks the start and end of a text in byte n-grams. It never occurs in valid UTF-8."""

# The increment and multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Spans(NamedTuple):
    """Ordered byte ranges in a chunk. The spans of text ``i`` are at indices ``first[i]:first[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


class TextChunk:
    """Texts concatenated into one byte buffer, each terminated by a newline. Nulls are treated as empty."""

    def __init__(self, texts: pa.Array, lower: bool = False):
        empty, newline = (pa.scalar(value, pa.large_binary()) for value in (b"", b"\n"))
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()).fill_null(empty), empty, newline
        )
        self.bounds = np.frombuffer(terminated.buffers()[1], np.int64, len(texts) + 1)
        padded = np.concatenate(
            [
                np.frombuffer(terminated.buffers()[2], np.uint8, self.bounds[-1]),
                np.zeros(8, np.uint8),
            ]
        )
        self.data = padded[:-8]
        self._eight_bytes_from = _eight_bytes_from(padded)
        self._continuations = None
        if lower:
            self.data += self.within("A", "Z").view(np.uint8) * np.uint8(
                ord("a") - ord("A")
            )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def within(self, low: str, high: str) -> np.ndarray:
        """Return a mask of the bytes between ``low`` and ``high``, inclusive."""
        return self.data - np.uint8(ord(low)) <= ord(high) - ord(low)

    def among(self, characters: str) -> np.ndarray:
        """Return a mask of the bytes that match any of the given ASCII characters."""
        return np.logical_or.reduce(
            [self.data == ord(character) for character in characters]
        )

    def is_space(self) -> np.ndarray:
        return (self.data == ord(" ")) | self.within("\t", "\r")

    def is_alphanumeric(self) -> np.ndarray:
        """Return a mask of the bytes that are ASCII letters or digits, or part of a non-ASCII character."""
        return (
            self.within("a", "z")
            | self.within("A", "Z")
            | self.within("0", "9")
            | (self.data >= 0x80)
        )

    def begins_character(self) -> np.ndarray:
        return self.data & 0xC0 != 0x80

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.add.reduceat(mask, self.bounds[:-1], dtype=np.int32).astype(np.int64)

    def words(self) -> Spans:
        """Return the spans of tokens delimited by ASCII whitespace."""
        return self._runs(~self.is_space())

    def terms(self) -> Spans:
        """Return the spans of alphanumeric tokens, which exclude ASCII punctuation."""
        return self._runs(self.is_alphanumeric())

    def lines(self) -> Spans:
        ends = np.flatnonzero(self.data == ord("\n"))
        return self._spans(np.concatenate([[0], ends[:-1] + 1]), ends)

    def _runs(self, mask: np.ndarray) -> Spans:
        edges = np.flatnonzero(np.diff(mask, prepend=False))
        return self._spans(edges[0::2].copy(), edges[1::2].copy())

    def _spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        return Spans(starts, ends, np.searchsorted(starts, self.bounds))

    def hashes(self, spans: Spans) -> np.ndarray:
        return self.hash_ranges(spans.starts, spans.ends)

    def hash_ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash each byte range by summing position-dependent hashes of its 8-byte blocks."""
        lengths = ends - starts
        total = mix64(self._piece(starts, lengths)) + lengths.astype(np.uint64)
        long_ranges = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_ranges] - 1) >> 3
        range_idx, block_idx = expand_runs(n_tail_blocks)
        byte_offsets = 8 * block_idx + 8
        tail_blocks = self._piece(
            starts[long_ranges][range_idx] + byte_offsets,
            lengths[long_ranges][range_idx] - byte_offsets,
        )
        total[long_ranges] += sum_runs(
            mix64(tail_blocks + byte_offsets.astype(np.uint64) * _GOLDEN_GAMMA),
            offsets(n_tail_blocks),
        )
        return mix64(total)

    def _piece(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self._eight_bytes_from[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def byte_grams(self, order: int) -> np.ndarray:
        """Pack each byte and the ``order`` bytes before it into one little-endian integer.

        A text of n bytes produces n + 1 n-grams, because its end marker is included.
        """
        padded = np.concatenate(
            [np.zeros(order, np.uint8), self.data, np.zeros(8, np.uint8)]
        )
        padded[self.bounds[1:] - 1 + order] = BOUNDARY_BYTE
        grams = _eight_bytes_from(padded)[: len(self.data)] & _LOW_BYTE_MASKS[order + 1]
        for offset in range(order):
            positions = self.bounds[:-1] + offset
            grams[positions[positions < self.bounds[1:]]] |= _LOW_BYTE_MASKS[
                order - offset
            ]
        return grams

    def character_span(self, text_idx: int, start: int, end: int) -> tuple[int, int]:
        """Convert a byte range in the chunk to code point offsets relative to the start of its text."""
        positions = np.array([self.bounds[text_idx], start, end])
        origin, start, end = (
            positions - np.searchsorted(self._continuation_bytes, positions)
        ).tolist()
        return start - origin, end - origin

    @property
    def _continuation_bytes(self) -> np.ndarray:
        if self._continuations is None:
            self._continuations = np.flatnonzero(~self.begins_character())
        return self._continuations


def _eight_bytes_from(padded: np.ndarray) -> np.ndarray:
    """Return a view whose element ``i`` is the little-endian uint64 in bytes ``i`` to ``i + 7``."""
    return np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))


def chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into slices of about ``CHUNK_BYTES``, keeping each text whole."""
    return weighted_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + 16, CHUNK_BYTES
    )


def weighted_slices(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices whose weights sum to at most ``max_weight``. An oversized element gets its own slice."""
    prefix_sums, start = offsets(weights), 0
    while start < len(weights):
        stop = max(
            int(np.searchsorted(prefix_sums, prefix_sums[start] + max_weight, "right"))
            - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection that distributes 64-bit values uniformly."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_A
    values = (values ^ (values >> np.uint64(27))) * _MIX_B
    return values ^ (values >> np.uint64(31))


def tag_hashes(hashes: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """Salt the hashes with tags, so that equal hashes stay equal only if their tags match."""
    return hashes + tags.astype(np.uint64) * _GOLDEN_GAMMA


def offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_idx = np.repeat(np.arange(len(counts)), counts)
    return run_idx, np.arange(len(run_idx)) - offsets(counts)[run_idx]


def sum_runs(values: np.ndarray, run_offsets: np.ndarray) -> np.ndarray:
    """Sum the integer values in each run. Runs may be empty."""
    prefix_sums = np.cumsum(values)
    return np.diff(
        np.concatenate([np.zeros(1, prefix_sums.dtype), prefix_sums])[run_offsets]
    )


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Sorting is several times faster here than ``np.unique``."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def sliding_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window: element ``i`` of the result covers ``hashes[i : i + width]``."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:n_windows]
    for offset in range(1, width):
        combined = combined * _GOLDEN_GAMMA + hashes[offset : offset + n_windows]
    return mix64(combined)


def shingles(
    hashes: np.ndarray, word_offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``width``-word shingle hashes and per-text offsets. Shorter texts get one shingle, or none if wordless."""
    n_words = np.diff(word_offsets)
    counts = np.maximum(n_words - width + 1, n_words > 0)
    text_idx, positions = expand_runs(counts)
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    values = sliding_hashes(padded, width)[word_offsets[text_idx] + positions]
    starts = offsets(counts)
    for i in np.flatnonzero((n_words > 0) & (n_words < width)):
        values[starts[i]] = sliding_hashes(
            hashes[word_offsets[i] : word_offsets[i + 1]], n_words[i]
        )[0]
    return values, starts


def min_hashes(
    values: np.ndarray, run_offsets: np.ndarray, n_hashes: int, seed: int
) -> np.ndarray:
    """Compute a MinHash signature of length ``n_hashes`` for each run of hashes. Empty runs get all zeros."""
    multipliers = mix64(
        np.arange(1, n_hashes + 1, dtype=np.uint64) * _GOLDEN_GAMMA + np.uint64(seed)
    ) | np.uint64(1)
    non_empty = np.flatnonzero(np.diff(run_offsets))
    signatures = np.zeros((len(run_offsets) - 1, n_hashes), np.uint64)
    for block in weighted_slices(np.full(n_hashes, values.nbytes), CHUNK_BYTES):
        signatures[non_empty, block] = np.minimum.reduceat(
            multipliers[block, None] * values, run_offsets[non_empty], axis=1
        ).T
    return signatures


def list_array(values: np.ndarray | pa.Array, run_offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and run offsets."""
    return pa.ListArray.from_arrays(pa.array(run_offsets, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
