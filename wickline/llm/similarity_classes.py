"""Cluster similar texts into connected components from posting lists, without enumerating all candidate pairs.

Texts are partitioned into cells of bounded size, co-located with texts that share their posting lists. Each
cell is joined within one task, which emits only the edges that merge two components. There are two phases:

1. Each cell is self-joined, and each text probes the first cell referenced by any of its posting lists.
   That cell holds the most central texts of a group, and so probably the original. This connects even a
   very large group of near-duplicates at a cost linear in its size.
2. Each text probes the other cells where its posting lists still contain a lower component ID: the first
   few cells of a group, then progressively more, and finally all. No connection is missed, and a text
   stops probing once it is connected.

The cost is quadratic only for texts that share a posting list and remain unconnected, and even that work
is split into tiles of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.llm.bloom import split_by_bloom_filter
from wickline.llm.components import connected_components
from wickline.operators.lookup import join_lookup
from wickline.workspace import materialize

_MAX_PIVOT_TEXTS = 16
_REACH_GROWTH_FACTOR = 8
_ROWS_PER_BATCH = 256
_LINKS_PER_BATCH = 10_000


class CellJoin(Protocol):
    """A similarity join over the members of one tile, identified by their index in the tile."""

    def candidates(self, probe: int, is_eligible: np.ndarray) -> Iterable[int]:
        """Return the eligible members that may be similar to the probe."""

    def is_similar(self, probe: int, other: int) -> bool:
        """Verify a candidate pair with the exact similarity check."""


CellJoinFactory = Callable[[Sequence[str], Sequence[Sequence[int]]], CellJoin]
"""Builds the join from the members' texts and their posting list keys."""


class CellSize(NamedTuple):
    """Upper bounds on a cell's average row and byte counts. A tile adds the same amount again in probe rows."""

    rows: int = 1024
    bytes: int = 4 << 20

    def parts_needed(self) -> Column:
        return F.expr(
            f"ceil(greatest(count(*) / {self.rows}, sum(bytes) / {self.bytes}))"
        )


def similarity_components(
    postings: DataFrame, texts: DataFrame, make_join: CellJoinFactory, size: CellSize
) -> DataFrame:
    """Return ``node`` and ``component`` for every text connected to a lower node through similar pairs.

    ``postings`` has one row per (``key``, ``node``); similar texts must share a key. ``texts`` maps every
    ``node`` to its ``text`` and may contain duplicates. Nodes should be hashes: the largest component in a
    posting list then tends to have the lowest ID, so it is the members of small components that get shuffled.
    """
    members, max_parts = _assign_cells(materialize(postings), texts, size)
    visited = _initial_probe_assignments(members)
    components = connected_components(
        _join_cells(members, visited, make_join, size, with_themselves=True)
    )
    part_limit = _REACH_GROWTH_FACTOR
    while True:
        labelled = materialize(_relabel_components(members, components))
        visits = materialize(
            _pending_probe_assignments(labelled, part_limit).join(
                visited, ["node", "cell"], "anti"
            )
        )
        if not visits.isEmpty():
            merged = connected_components(
                _join_cells(labelled, visits, make_join, size, with_themselves=False)
            )
            components = _relabel_components(components, merged).unionByName(merged)
            visited = visited.unionByName(visits)
        if part_limit >= max_parts:
            return components
        part_limit *= _REACH_GROWTH_FACTOR


def _assign_cells(
    postings: DataFrame, texts: DataFrame, size: CellSize
) -> tuple[DataFrame, int]:
    """Assign each candidate text a ``cell``: the lowest node in its posting lists, salted with a part if oversized.

    Also returns the maximum number of parts that any group is split into.
    """
    key_stats = (
        postings.groupBy("key")
        .agg(F.expr("min(node) AS leader"), F.expr("count(*) AS n"))
        .filter("n > 1")
    )
    node_aggs = map(
        F.expr,
        ["min(leader) AS leader", "collect_list(key) AS keys", "sum(n) AS centrality"],
    )
    assignments = materialize(
        join_lookup(postings, key_stats, ["key"], counts="n")
        .groupBy("node")
        .agg(*node_aggs)
    )
    candidate_texts, _ = split_by_bloom_filter(texts, assignments, "node")
    members = candidate_texts.dropDuplicates(["node"]).join(assignments, "node")
    members = materialize(members.withColumn("bytes", F.octet_length("text")))

    large_groups = members.groupBy("leader").agg(
        size.parts_needed().alias("parts"), F.expr("count(*) AS n")
    )
    large_groups = materialize(large_groups.filter("parts > 1"))
    max_parts = large_groups.selectExpr("coalesce(max(parts), 1)").first()[0]
    part_sql = "0L"
    if max_parts > 1:
        rank_sql = "row_number() OVER (PARTITION BY leader ORDER BY centrality DESC, node) AS rank"
        pivots = members.selectExpr("leader", "node", rank_sql).filter(
            f"rank <= {_MAX_PIVOT_TEXTS}"
        )
        pivots = pivots.groupBy("leader").agg(F.expr("collect_list(node) AS central"))
        members = join_lookup(
            members, large_groups.join(pivots, "leader"), ["leader"], "left", counts="n"
        )
        part_sql = (
            "IF(NOT array_contains(central, node), pmod(xxhash64(node), parts), 0L)"
        )
    cell_sql = f"struct(leader, {part_sql} AS part) AS cell"
    return (
        members.selectExpr(
            "node", "node AS component", cell_sql, "keys", "text", "bytes"
        ),
        max_parts,
    )


def _explode_postings(members: DataFrame) -> DataFrame:
    return members.selectExpr(
        "node", "component", "cell", "bytes", "explode(keys) AS key"
    )


def _initial_probe_assignments(members: DataFrame) -> DataFrame:
    postings = _explode_postings(members)
    key_stats = postings.groupBy("key").agg(
        *map(F.expr, ["min(cell) AS host", "max(cell) AS last", "count(*) AS n"])
    )
    cross_cell = join_lookup(
        postings, key_stats.filter("host < last").drop("last"), ["key"], counts="n"
    ).filter("host < cell")
    return materialize(
        cross_cell.groupBy("node", "bytes").agg(F.expr("min(host) AS cell"))
    )


def _pending_probe_assignments(members: DataFrame, part_limit: int) -> DataFrame:
    """Return the probe assignments that could still merge components, within each group's first ``part_limit`` parts."""
    postings = _explode_postings(members)
    unresolved_sql = (
        "min(cell) < max(cell) AND min(component) < max(component) AS is_open"
    )
    key_stats = postings.groupBy("key").agg(
        *map(F.expr, ["min(component) AS lowest", unresolved_sql, "count(*) AS n"])
    )
    postings = join_lookup(postings, key_stats.filter("is_open"), ["key"], counts="n")
    target_cells = postings.groupBy("key", F.col("cell").alias("host")).agg(
        F.expr("min(component) AS hosted")
    )
    target_cells = target_cells.filter(f"host.part < {part_limit}")
    visits = (
        postings.filter("component > lowest")
        .join(target_cells, "key")
        .filter("component > hosted AND cell != host")
    )
    return visits.selectExpr("node", "bytes", "host AS cell").distinct()


def _relabel_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(
        components.selectExpr("node AS component", "component AS merged"),
        "component",
        "left",
    )
    return joined.withColumn("component", F.coalesce("merged", "component")).drop(
        "merged"
    )


def _join_cells(
    members: DataFrame,
    visits: DataFrame,
    make_join: CellJoinFactory,
    size: CellSize,
    with_themselves: bool,
) -> DataFrame:
    """Return edges between components. A cell with many probe rows is replicated into tiles that split those rows."""
    tile_counts = materialize(
        visits.groupBy("cell").agg(size.parts_needed().alias("tiles"))
    )
    build_side = members.join(
        tile_counts, "cell", "left" if with_themselves else "inner"
    )
    build_side = build_side.selectExpr(
        "*", "explode(sequence(0, coalesce(tiles, 1) - 1)) AS tile", "false AS visits"
    )
    probe_side = visits.join(tile_counts, "cell").selectExpr(
        "node", "cell", "pmod(xxhash64(cell, node), tiles) AS tile"
    )
    probe_side = probe_side.join(members.drop("cell"), "node").withColumn(
        "visits", F.lit(True)
    )

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[i : i + _ROWS_PER_BATCH]
            for batch in batches
            for i in range(0, len(batch), _ROWS_PER_BATCH)
        )
        rows = (row for chunk in chunks for row in chunk.to_pylist())
        edges = []
        for (_, tile_id), tile in groupby(rows, itemgetter("cell", "tile")):
            edges += _find_merging_edges(
                list(tile), make_join, residents_probe=with_themselves and tile_id == 0
            )
            if len(edges) >= _LINKS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(edges)
                edges = []
        if edges:
            yield pa.RecordBatch.from_pylist(edges)

    columns = ["cell", "tile", "visits", "component", "keys", "text"]
    tiles = (
        build_side.select(columns)
        .union(probe_side.select(columns))
        .repartition("cell", "tile")
    )
    return tiles.sortWithinPartitions("cell", "tile", "visits").mapInArrow(
        generate_edges, "a binary, b binary"
    )


def _find_merging_edges(
    tile: list[dict], make_join: CellJoinFactory, residents_probe: bool
) -> list[dict]:
    """Probe the build-side rows, which must come first, skipping those already in the probe's component."""
    join = make_join([row["text"] for row in tile], [row["keys"] for row in tile])
    components = sorted({row["component"] for row in tile})
    label_by_component = {
        component: label for label, component in enumerate(components)
    }
    initial_labels = np.array([label_by_component[row["component"]] for row in tile])
    labels = initial_labels.copy()
    n_build_rows = sum(not row["visits"] for row in tile)
    for probe in range(1 if residents_probe else n_build_rows, len(tile)):
        is_eligible = labels != labels[probe]
        is_eligible[min(probe, n_build_rows) :] = False
        for other in join.candidates(probe, is_eligible):
            if labels[other] != labels[probe] and join.is_similar(probe, other):
                low, high = sorted((labels[probe], labels[other]))
                labels[labels == high] = low
    label_pairs = set(zip(initial_labels.tolist(), labels.tolist()))
    return [
        {"a": components[old], "b": components[new]}
        for old, new in label_pairs
        if old != new
    ]
