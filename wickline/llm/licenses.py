"""Detect license notices anywhere in a text using MinHash LSH over sliding windows.

Templates are grouped by size. Each group's windows are two strides long, so a notice of up to one stride
is fully contained in some window. This gives a lower bound on their Jaccard similarity, and the group uses
enough bands for such a pair to collide with high probability. Candidates are verified by exact containment.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.llm.frames import stash_columns, apply_text_kernel, restore_columns
from wickline.llm.key_index import KeyIndex
from wickline.llm.license_templates import STANDARD_TEMPLATES, LicenseTemplate
from wickline.llm.texts import (
    TextChunk,
    distinct,
    expand_runs,
    min_hashes,
    offsets,
    shingles,
    tag_hashes,
    weighted_slices,
)

_MATCHES_TYPE = (
    "array<struct<license: string, containment: double, start: long, end: long>>"
)
_MATCH = pa.struct(
    {
        "license": pa.string(),
        "containment": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_WINDOW_SLACK_FACTOR = 1.25
_MAX_VALUES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class MatchRule:
    """A window matches a template if it contains at least ``least_containment`` of the template's word shingles.

    Words are runs of letters and digits, with A-Z lowercased. The LSH false negative rate for a
    matching template is at most ``miss_probability``.
    """

    least_containment: float = 0.8
    shingle_words: int = 3
    band_rows: int = 2
    miss_probability: float = 1e-6
    seed: int = 1

    def least_shared(self, template_size: int) -> int:
        return max(math.ceil(round(self.least_containment * template_size, 9)), 1)

    def bands_needed(self, template_size: int, window_size: int) -> int:
        min_shared = self.least_shared(template_size)
        min_jaccard = min_shared / (window_size + template_size - min_shared)
        return math.ceil(
            math.log(self.miss_probability) / math.log1p(-(min_jaccard**self.band_rows))
        )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = STANDARD_TEMPLATES,
    rule: MatchRule = MatchRule(),
) -> DataFrame:
    """Scan each full ``text`` and add its ``matches``, ordered by position, and their distinct ``licenses``.

    Each match has the ``license``, its ``containment``, and its ``start`` and ``end`` as zero-based code
    point offsets. When matches overlap, the one with the highest count of matched minus missing shingles
    is kept, and ties go to the earlier template. Null or empty texts have no matches. Rows are scanned
    independently, with no shuffle, and empty input yields no rows.
    """
    matches = apply_text_kernel(
        LicenseScanner(templates, rule), _MATCHES_TYPE, F.col("text")
    )
    df = stash_columns(docs, text=F.col("text")).select("*", matches.alias("matches"))
    df = df.withColumn("licenses", F.sort_array(F.array_distinct("matches.license")))
    return restore_columns(df, docs, "licenses", "matches")


class _Match(NamedTuple):
    """A template match that sorts best first. ``first`` and ``last`` are shingle indices within the chunk."""

    shortfall: int
    template: int
    first: int
    last: int
    containment: float


class LicenseScanner:
    """Text kernel that matches license templates against chunks of texts."""

    def __init__(self, templates: Sequence[LicenseTemplate], rule: MatchRule):
        self._licenses = [template.license for template in templates]
        self._width = rule.shingle_words
        by_stride = defaultdict(dict)
        for template_id, template in enumerate(templates):
            chunk = TextChunk(pa.array([template.text]), lower=True)
            words = chunk.terms()
            if len(words.starts) < self._width:
                raise ValueError(
                    f"a template of {template.license} has fewer than {self._width} words"
                )
            hashes, _ = shingles(chunk.hashes(words), words.first, self._width)
            by_stride[2 ** math.ceil(math.log2(len(hashes) * _WINDOW_SLACK_FACTOR))][
                template_id
            ] = distinct(hashes)
        self._groups = [
            _TemplateGroup(stride, shingle_sets, rule)
            for stride, shingle_sets in by_stride.items()
        ]

    def __call__(self, texts: pa.Array) -> pa.Array:
        chunk = TextChunk(texts, lower=True)
        words = chunk.terms()
        hashes, text_offsets = shingles(chunk.hashes(words), words.first, self._width)
        is_covered = np.zeros(len(hashes), bool)
        selected = []
        for match in sorted(
            match
            for group in self._groups
            for match in group.matches(hashes, text_offsets)
        ):
            if not is_covered[match.first : match.last + 1].any():
                is_covered[match.first : match.last + 1] = True
                selected.append(match)
        matches_by_text = [[] for _ in range(len(chunk))]
        for match in sorted(selected, key=lambda match: match.first):
            text_idx = np.searchsorted(text_offsets, match.first, "right") - 1
            shift = words.first[text_idx] - text_offsets[text_idx]
            start = words.starts[shift + match.first]
            end = words.ends[shift + match.last + self._width - 1]
            span = chunk.character_span(text_idx, start, end)
            matches_by_text[text_idx].append(
                (self._licenses[match.template], match.containment, *span)
            )
        return pa.array(matches_by_text, pa.list_(_MATCH))


class _TemplateGroup:
    """LSH band index over the templates that fit within one stride."""

    def __init__(
        self, stride: int, shingle_sets: dict[int, np.ndarray], rule: MatchRule
    ):
        self._stride, self._rule = stride, rule
        self._numbers = list(shingle_sets)
        self._sets = [set(hashes.tolist()) for hashes in shingle_sets.values()]
        sizes = list(map(len, self._sets))
        hashes = np.concatenate(list(shingle_sets.values()))
        self._known = KeyIndex(distinct(hashes))
        self._least_shared = rule.least_shared(min(sizes))
        self._n_bands = max(rule.bands_needed(size, 2 * stride) for size in sizes)
        keys = self._band_keys(hashes, offsets(sizes))
        order = np.argsort(keys)
        self._keys, self._templates_of_keys = keys[order], order // self._n_bands

    def _band_keys(self, hashes: np.ndarray, set_offsets: np.ndarray) -> np.ndarray:
        signatures = min_hashes(
            hashes, set_offsets, self._n_bands * self._rule.band_rows, self._rule.seed
        )
        bands = signatures.reshape(-1, self._n_bands, self._rule.band_rows).sum(axis=2)
        return tag_hashes(bands, np.arange(self._n_bands)).ravel()

    def matches(self, hashes: np.ndarray, text_offsets: np.ndarray) -> Iterator[_Match]:
        starts, ends = self._windows(hashes, text_offsets)
        for batch in weighted_slices(
            ends - starts + self._n_bands * self._rule.band_rows, _MAX_VALUES_PER_BATCH
        ):
            for window, template in zip(
                *self._collisions(hashes, starts[batch], ends[batch])
            ):
                start, template_set = int(starts[batch][window]), self._sets[template]
                window_hashes = hashes[start : ends[batch][window]].tolist()
                n_shared = len(template_set.intersection(window_hashes))
                if n_shared >= self._rule.least_shared(len(template_set)):
                    hits = [
                        i
                        for i, shingle in enumerate(window_hashes, start)
                        if shingle in template_set
                    ]
                    shortfall = len(template_set) - 2 * n_shared
                    yield _Match(
                        shortfall,
                        self._numbers[template],
                        hits[0],
                        hits[-1],
                        n_shared / len(template_set),
                    )

    def _windows(
        self, hashes: np.ndarray, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the bounds of the windows to MinHash, pruning those with too few template shingles to match."""
        text_indices, window_numbers = expand_runs(
            np.maximum((np.diff(text_offsets) - 1) // self._stride, 1)
        )
        starts = text_offsets[text_indices] + window_numbers * self._stride
        ends = np.minimum(starts + 2 * self._stride, text_offsets[text_indices + 1])
        known_prefix_sum = offsets(self._known.places(hashes) >= 0)
        is_candidate = (
            known_prefix_sum[ends] - known_prefix_sum[starts] >= self._least_shared
        )
        return starts[is_candidate], ends[is_candidate]

    def _collisions(
        self, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (window, template) candidate pairs that collide in at least one LSH band."""
        windows, positions = expand_runs(ends - starts)
        keys = self._band_keys(
            hashes[starts[windows] + positions], offsets(ends - starts)
        )
        low, high = (
            np.searchsorted(self._keys, keys, side) for side in ("left", "right")
        )
        probes, positions = expand_runs(high - low)
        pairs = (
            probes // self._n_bands * len(self._sets)
            + self._templates_of_keys[low[probes] + positions]
        )
        return np.divmod(distinct(pairs), len(self._sets))
