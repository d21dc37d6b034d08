"""Remove exact and near-duplicate lines across a corpus, using edit distance.

Each line is indexed by its length and each of its ``max_edits + 1`` segments. It then probes that index
with the substrings that could match a segment of a line within the edit threshold. This step shuffles
only hashes; text is fetched and verified only for the few lines that have a candidate match.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.llm.bloom import bloom_left_join
from wickline.llm.edit_distance import (
    index_segments,
    generate_probes,
    within_edit_distance,
)
from wickline.llm.frames import (
    stash_columns,
    fingerprint,
    evaluate_once,
    restore_columns,
)
from wickline.llm.shared_keys import find_shared_keys
from wickline.llm.similarity_classes import CellSize, similarity_components
from wickline.llm.texts import CHUNK_BYTES, offsets, mix64, tag_hashes
from wickline.operators.lookup import salted_join
from wickline.workspace import materialize

_HASH_BASE = 0x2545F4914F6CDD1D


def dedup_lines(
    docs: DataFrame,
    max_edits: int = 2,
    least_chars: int = 20,
    cell_size: CellSize = CellSize(),
) -> DataFrame:
    """Deduplicate the lines of ``text`` across documents, keeping the first by ``doc_id`` and line number.

    Text is split on line feeds. Two lines match if they are identical, or if both have at least
    ``least_chars`` characters and are within ``max_edits`` code point insertions, deletions and
    substitutions. One line is kept per connected component of matches. Adds ``n_lines`` (the count
    before removal) and ``removed``, which lists each removed line's zero-based ``line_no`` with the
    ``kept_doc_id`` and ``kept_line_no`` of the line kept for its component.

    Blank lines are always kept. Null text stays null and has zero lines; text with all lines removed
    becomes empty. Rows with the same id and text count as one document and get the same result.
    Null ids sort last, and ties on id are broken by a hash of the text. Empty input gives empty output.
    """
    if max_edits < 0 or least_chars <= 2 * max_edits:
        raise ValueError(
            "max_edits must not be negative, and least_chars must be more than twice as much"
        )
    lines = docs.select(
        _document_key().alias("doc"),
        F.posexplode(F.split("text", "\n")).alias("line_no", "text"),
    )
    lines = lines.filter(F.btrim("text", F.lit(string.whitespace)) != "").withColumn(
        "node", fingerprint(F.col("text"))
    )
    occurrences = materialize(lines.drop("text"))

    long_lines = lines.select("node", "text").filter(
        F.substring("text", least_chars, 1) != ""
    )
    key_fn = SubstringKeys(max_edits)
    postings = find_shared_keys(
        long_lines, key_fn, max_edits + 1, occurrences.count() * key_fn.per_line
    )
    components = similarity_components(
        postings, long_lines, partial(SegmentJoin, max_edits), cell_size
    )

    df = stash_columns(docs, doc=_document_key(), text=F.col("text"))
    df = bloom_left_join(df, _lines_to_remove(occurrences, components), "doc")
    df = df.withColumn("removed", F.coalesce("removed", F.array()))
    df = df.select("*", evaluate_once(F.split("text", "\n")).alias("lines"))
    kept_lines_expr = "transform(array_except(sequence(0, size(lines) - 1), removed.line_no), line_no -> lines[line_no])"
    df = df.withColumns(
        {
            "text": F.expr(
                f"IF(size(removed) = 0, text, array_join({kept_lines_expr}, chr(10)))"
            ),
            "n_lines": F.expr("coalesce(array_size(lines), 0)"),
        }
    )
    return restore_columns(df, docs, "text", "n_lines", "removed")


def _document_key() -> Column:
    doc_id = F.col("doc_id")
    return F.struct(
        doc_id.isNull().alias("no_id"),
        doc_id.alias("doc_id"),
        F.xxhash64("text").alias("content"),
    )


def _lines_to_remove(occurrences: DataFrame, components: DataFrame) -> DataFrame:
    """Collect, per document, the lines that are not the first occurrence in their component."""
    lines = bloom_left_join(occurrences, components, "node")
    lines = lines.selectExpr(
        "coalesce(component, node) AS class", "struct(doc, line_no) AS place"
    )
    first_lines = (
        lines.groupBy("class")
        .agg(F.expr("min(place) AS kept"), F.expr("count(*) AS n"))
        .filter("n > 1")
    )
    duplicates = salted_join(
        lines, materialize(first_lines), ["class"], counts="n"
    ).filter("place > kept")
    removal_expr = "struct(place.line_no, kept.doc.doc_id AS kept_doc_id, kept.line_no AS kept_line_no)"
    return duplicates.groupBy(F.col("place.doc").alias("doc")).agg(
        F.expr(f"sort_array(collect_set({removal_expr})) AS removed")
    )


class SubstringKeys:
    """Compute each line's segment index keys, followed by its probe keys for lines of equal or shorter length.

    Polynomial hashes are derived from two prefix sums, so hashing a substring takes constant time.
    """

    def __init__(self, max_edits: int):
        self._max_edits = max_edits
        self._probes = list(
            dict.fromkeys(
                index_segments(max_edits)
                + generate_probes(max_edits, range(max_edits + 1))
            )
        )
        self.per_line = len(self._probes)
        self._powers = self._inverse_powers = np.zeros(0, np.uint64)

    def __call__(self, lines: pa.Array) -> np.ndarray:
        code_points, line_offsets = _code_points(lines.to_pylist())
        if len(code_points) > len(self._powers):
            size = max(len(code_points), CHUNK_BYTES)
            self._powers = np.full(size, _HASH_BASE, np.uint64).cumprod()
            self._inverse_powers = np.full(
                size, pow(_HASH_BASE, -1, 2**64), np.uint64
            ).cumprod()
        prefix_sums = np.zeros(len(code_points) + 1, np.uint64)
        np.cumsum(code_points * self._powers[: len(code_points)], out=prefix_sums[1:])
        keys = np.empty((len(lines), len(self._probes)), np.uint64)
        for col_idx, probe in enumerate(self._probes):
            length, start, end = probe.locate(np.diff(line_offsets), self._max_edits)
            start = line_offsets[:-1] + start
            end = line_offsets[:-1] + end
            substring_hashes = (
                prefix_sums[end] - prefix_sums[start]
            ) * self._inverse_powers[start]
            keys[:, col_idx] = tag_hashes(
                mix64(substring_hashes), length * (self._max_edits + 1) + probe.segment
            )
        return keys


class SegmentJoin:
    """Edit-distance similarity join within a single tile.

    Lines that share a segment are prefiltered by the Hamming distance between the parity bitmaps of
    their hashed character bigrams. A single edit flips at most four bits.
    """

    def __init__(
        self, max_edits: int, lines: Sequence[str], _keys: Sequence[Sequence[int]]
    ):
        self._max_edits, self._lines = max_edits, lines
        self._probes = generate_probes(max_edits, range(-max_edits, max_edits + 1))
        self._index = defaultdict(list)
        for segment in index_segments(max_edits):
            for line_idx, line in enumerate(lines):
                length, start, end = segment.locate(len(line), max_edits)
                self._index[length, segment.segment, line[start:end]].append(line_idx)

        code_points, line_offsets = _code_points(lines)
        bigrams = tag_hashes(code_points.astype(np.uint64), np.roll(code_points, 1))
        bigrams[line_offsets[:-1]] = 0
        self._parities = np.bitwise_xor.reduceat(
            np.uint64(1) << (mix64(bigrams) >> np.uint64(58)), line_offsets[:-1]
        )

    def candidates(self, probe_idx: int, is_eligible: np.ndarray) -> list[int]:
        line = self._lines[probe_idx]
        shares_segment = np.zeros_like(is_eligible)
        for probe in self._probes:
            length, start, end = probe.locate(len(line), self._max_edits)
            if matches := self._index.get((length, probe.segment, line[start:end])):
                shares_segment[matches] = True
        passes_prefilter = (
            np.bitwise_count(self._parities ^ self._parities[probe_idx])
            <= 4 * self._max_edits
        )
        return np.flatnonzero(shares_segment & is_eligible & passes_prefilter).tolist()

    def is_similar(self, probe_idx: int, candidate_idx: int) -> bool:
        return within_edit_distance(
            self._lines[probe_idx], self._lines[candidate_idx], self._max_edits
        )


def _code_points(lines: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all lines, and the line offsets into that array."""
    return np.frombuffer("".join(lines).encode("utf-32-le"), "<u4"), offsets(
        list(map(len, lines))
    )
