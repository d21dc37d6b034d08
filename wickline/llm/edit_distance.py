"""Pass-Join segment filter (Li, Deng, Wang and Feng, 2011) and banded bit-parallel edit distance."""

from __future__ import annotations

from typing import NamedTuple


class Probe(NamedTuple):
    """A lookup for one ``segment`` of lines ``shorter_by`` characters shorter, offset to the right by ``shift``."""

    shorter_by: int
    segment: int
    shift: int

    def locate(self, length, max_edits: int):
        """Return the candidate line's length and this line's substring bounds. ``length`` may be a scalar or array."""
        other_length = length - self.shorter_by
        start, end = (
            other_length * i // (max_edits + 1) + self.shift
            for i in (self.segment, self.segment + 1)
        )
        return other_length, start, end


def index_segments(max_edits: int) -> list[Probe]:
    """Return the ``max_edits + 1`` segments to index. By the pigeonhole principle, at least one is unedited."""
    return [Probe(0, segment, 0) for segment in range(max_edits + 1)]


def generate_probes(max_edits: int, length_differences: range) -> list[Probe]:
    """Return the minimal set of probes guaranteed to match a segment of any line within ``max_edits``.

    Some unedited segment has no more edits before it than it has preceding segments, and likewise
    after it. This bounds its shift from both ends.
    """
    return [
        Probe(shorter_by, segment, shift)
        for shorter_by in length_differences
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(shift - shorter_by) <= max_edits - segment
    ]


def within_edit_distance(a: str, b: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two strings, in code points, is at most ``max_edits``.

    The bit vectors of Myers (1999) cover only the diagonals within ``max_edits`` and slide down one row
    per column (Hyyrö, 2003). The distance never decreases along the diagonal that ends in the last
    cell, so the loop exits early once it exceeds the threshold there.
    """
    prefix_len = _common_prefix_length(a, b)
    suffix_len = _common_prefix_length(a[prefix_len:][::-1], b[prefix_len:][::-1])
    shorter, longer = sorted(
        (a[prefix_len : len(a) - suffix_len], b[prefix_len : len(b) - suffix_len]),
        key=len,
    )
    distance = len(longer) - len(shorter)
    if distance > max_edits:
        return False
    band_mask = (2 << 2 * max_edits) - 1
    last_diagonal = 1 << max_edits + distance
    vert_neg = (1 << max_edits) - 1
    vert_pos = band_mask ^ vert_neg
    # Maps each character to (bitmask of its positions in the band, row at which the mask was last updated).
    char_masks: dict[str, tuple[int, int]] = {}
    for row in range(len(shorter) + max_edits):
        if row < len(longer):
            mask, last_row = char_masks.get(longer[row], (0, row))
            char_masks[longer[row]] = (mask >> row - last_row | 1 << 2 * max_edits, row)
        if row < max_edits:
            continue
        mask, last_row = char_masks.get(shorter[row - max_edits], (0, row))
        matches = mask >> row - last_row
        diag_zero = (
            ((matches & vert_pos) + vert_pos) ^ vert_pos | matches | vert_neg
        ) & band_mask
        distance += not diag_zero & last_diagonal
        if distance > max_edits:
            return False
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        vert_neg = diag_zero >> 1 & horiz_pos
        vert_pos = (horiz_neg | ~(diag_zero >> 1 | horiz_pos)) & band_mask
    return True


def _common_prefix_length(a: str, b: str) -> int:
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (
            (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
        )
    return low
