"""Find near-duplicate documents with an inverted-index join on their MinHash signatures.

Each distinct text is indexed under all of its (coordinate, value) pairs. Two texts that collide in
m of k coordinates must co-occur in one of the k - m + 1 shortest posting lists of either text (its
prefix), so only the prefix lists are merged. Long posting lists, caused by boilerplate, are skipped,
and a candidate's collisions in them are counted from its signature instead. Pairs that reach the
collision threshold are verified against their full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.llm.frames import (
    positional_column_names,
    stash_columns,
    fingerprint,
    apply_text_kernel,
    restore_columns,
)
from wickline.llm.similarity_classes import CellSize, similarity_components
from wickline.llm.texts import (
    TextChunk,
    distinct,
    expand_runs,
    list_array,
    min_hashes,
    offsets,
    shingles,
    struct_array,
    tag_hashes,
)
from wickline.operators.lookup import salted_join
from wickline.workspace import materialize


@dataclass(frozen=True)
class NearDuplicateRule:
    """Match texts whose word shingle sets have a Jaccard similarity of at least ``least_percent``.

    The collision threshold is the highest value whose false negative rate is at most ``miss_probability``
    for a pair at exactly that similarity. The rate is much lower for more similar pairs.
    """

    least_percent: int = 80
    shingle_words: int = 5
    coordinates: int = 128
    miss_probability: float = 1e-6
    seed: int = 1

    def __post_init__(self):
        if (
            not 0 < self.least_percent <= 100
            or self.shingle_words < 1
            or self.least_collisions() < 1
        ):
            raise ValueError(
                "the similarity must be 1 to 100 percent, with enough coordinates to find it"
            )

    def least_collisions(self) -> int:
        k, p = self.coordinates, self.least_percent / 100
        binomial_cdf = accumulate(
            math.comb(k, n) * p**n * (1 - p) ** (k - n) for n in range(k)
        )
        return sum(probability <= self.miss_probability for probability in binomial_cdf)

    def sets_and_signatures(
        self, texts: pa.Array
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Return each text's shingle set and its MinHash signature, as one key per (coordinate, value) pair."""
        chunk = TextChunk(texts, lower=True)
        words = chunk.words()
        shingle_hashes, text_offsets = shingles(
            chunk.hashes(words), words.first, self.shingle_words
        )
        signatures = tag_hashes(
            min_hashes(shingle_hashes, text_offsets, self.coordinates, self.seed),
            np.arange(self.coordinates),
        )
        return [
            distinct(hashes) for hashes in np.split(shingle_hashes, text_offsets[1:-1])
        ], signatures.view(np.int64)


def near_duplicate_groups(
    docs: DataFrame,
    rule: NearDuplicateRule = NearDuplicateRule(),
    cell_size: CellSize = CellSize(),
) -> DataFrame:
    """Return one row per document (``doc_id``, ``text``) with ``n_shingles``, ``component_id`` and ``kept``.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle
    size yields a single shingle of all its words. ``component_id`` is the minimum id in the document's
    connected component, and the document with that id is kept.

    Null or blank text has no shingles and matches nothing. Duplicate input rows produce identical output
    rows. Rows with the same id but different text are grouped independently. ``component_id`` is null
    only if the group has no non-null id. Empty input gives empty output.
    """
    return _assign_duplicate_groups(docs, rule, cell_size).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    rule: NearDuplicateRule = NearDuplicateRule(),
    cell_size: CellSize = CellSize(),
) -> DataFrame:
    """Return the rows kept by :func:`near_duplicate_groups`, with all their columns, deduplicated on id and text."""
    kept_keys = (
        _assign_duplicate_groups(docs, rule, cell_size)
        .filter("kept")
        .select(_row_key(F.col("node")).alias("key"))
        .distinct()
    )
    df = stash_columns(docs, key=_row_key(fingerprint(F.col("text"))))
    tiebreak_cols = [
        alias
        for alias, name in zip(positional_column_names(docs), docs.columns)
        if name.lower() != "text"
    ]
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(F.struct(*tiebreak_cols).cast("string"))
    )
    return restore_columns(
        df.withColumn("turn", row_number).filter("turn = 1").join(kept_keys, "key"),
        docs,
    )


def _row_key(node: Column) -> Column:
    return F.struct(F.col("doc_id").alias("doc_id"), node.alias("node"))


def _assign_duplicate_groups(
    docs: DataFrame, rule: NearDuplicateRule, cell_size: CellSize
) -> DataFrame:
    """Assign groups, collapsing exact duplicates to one node before the first shuffle and joining them back at the end."""

    def compute_sketches(texts: pa.Array) -> pa.Array:
        shingle_sets, signatures = rule.sets_and_signatures(texts)
        sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
        keys = list_array(
            signatures[sizes > 0].ravel(), offsets((sizes > 0) * rule.coordinates)
        )
        return struct_array(n_shingles=sizes, keys=keys)

    df = docs.select("doc_id", "text", fingerprint(F.col("text")).alias("node"))
    sketch = apply_text_kernel(
        compute_sketches, "n_shingles long, keys array<long>", F.col("text")
    ).alias("sketch")
    agg_exprs = map(
        F.expr,
        ["min(doc_id) AS least_id", "count(*) AS copies", "first(sketch) AS sketch"],
    )
    sketches = df.select("doc_id", "node", sketch).groupBy("node").agg(*agg_exprs)
    sketches = materialize(
        sketches.selectExpr(
            "* EXCEPT (sketch)", "sketch.*", "monotonically_increasing_id() AS serial"
        )
    )

    min_collisions = rule.least_collisions()
    join_factory = partial(SignatureJoin, rule, min_collisions)
    components = similarity_components(
        _prefixes(sketches, min_collisions),
        df.select("node", "text"),
        join_factory,
        cell_size,
    )

    nodes = sketches.select("node", "n_shingles", "least_id", "copies").join(
        components, "node", "left"
    )
    nodes = materialize(nodes.withColumn("component", F.coalesce("component", "node")))
    groups = nodes.groupBy("component").agg(
        F.expr("min(least_id) AS component_id"), F.expr("count(*) AS n")
    )
    nodes = materialize(salted_join(nodes, groups, ["component"], counts="n"))
    assignments = salted_join(
        df.select("doc_id", "node"), nodes, ["node"], counts="copies"
    )
    assignments = assignments.withColumn(
        "component_id", F.expr("IF(n_shingles = 0, doc_id, component_id)")
    )
    return assignments.withColumn("kept", F.expr("doc_id <=> component_id"))


def _prefixes(sketches: DataFrame, min_collisions: int) -> DataFrame:
    """Return each node's prefix keys. Singleton posting lists count first toward the prefix but are omitted."""
    postings = sketches.selectExpr("serial", "explode(keys) AS key")
    key_counts = materialize(
        postings.groupBy("key").agg(F.expr("count(*) AS n")).filter("n > 1")
    )
    shared_keys = salted_join(postings, key_counts, ["key"], counts="n")
    shared_keys = shared_keys.groupBy("serial").agg(
        F.expr("sort_array(collect_list(struct(n, key))).key AS keys")
    )
    shared_keys = shared_keys.filter(F.size("keys") >= min_collisions).join(
        sketches.select("serial", "node"), "serial"
    )
    return shared_keys.selectExpr(
        "node", f"explode(slice(keys, 1, size(keys) - {min_collisions - 1})) AS key"
    )


class SignatureJoin:
    """MinHash similarity join within a single tile. Shared shingles are stored as bitsets, so intersection size is a popcount."""

    def __init__(
        self,
        rule: NearDuplicateRule,
        min_collisions: int,
        texts: Sequence[str],
        prefixes: Sequence[Sequence[int]],
    ):
        self._least_percent = rule.least_percent
        self._least_collisions = min_collisions
        self._prefixes = prefixes
        shingle_sets, self._signatures = rule.sets_and_signatures(
            pa.array(texts, pa.large_string())
        )
        self._sizes = [len(shingle_set) for shingle_set in shingle_sets]
        self._bits = _shared_element_bitsets(shingle_sets)

        keys = np.concatenate(prefixes)
        order = np.argsort(keys)
        self._keys = keys[order]
        self._posted = np.repeat(np.arange(len(texts)), list(map(len, prefixes)))[order]

    def candidates(self, probe_idx: int, is_eligible: np.ndarray) -> list[int]:
        starts, ends = (
            np.searchsorted(self._keys, self._prefixes[probe_idx], side)
            for side in ("left", "right")
        )
        list_ids, positions = expand_runs(ends - starts)
        matches = np.flatnonzero(
            is_eligible
            & (
                np.bincount(
                    self._posted[starts[list_ids] + positions],
                    minlength=len(is_eligible),
                )
                > 0
            )
        )
        collisions = (self._signatures[matches] == self._signatures[probe_idx]).sum(
            axis=1
        )
        return matches[collisions >= self._least_collisions].tolist()

    def is_similar(self, probe_idx: int, candidate_idx: int) -> bool:
        overlap = (self._bits[probe_idx] & self._bits[candidate_idx]).bit_count()
        return 100 * overlap >= self._least_percent * (
            self._sizes[probe_idx] + self._sizes[candidate_idx] - overlap
        )


def _shared_element_bitsets(sets: list[np.ndarray]) -> list[int]:
    all_elements = np.sort(np.concatenate(sets))
    shared = distinct(all_elements[1:][all_elements[1:] == all_elements[:-1]])
    bitsets = []
    for elements in sets:
        positions = np.searchsorted(shared, elements)
        mask = np.zeros(len(shared), bool)
        mask[positions[np.searchsorted(shared, elements, "right") > positions]] = True
        bitsets.append(int.from_bytes(np.packbits(mask)))
    return bitsets
