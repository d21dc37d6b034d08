"""Find the few keys shared by different texts, among a very large number that are unique to one text.

Per-row overhead would dominate with one row per key, so keys are shuffled as packed arrays, one per
task and shard. A task sends each key to its shard once, however many of its texts have it, because
those texts are already matched locally. This prevents hot keys from skewing a shard.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wickline.llm.frames import FINGERPRINT_BYTES
from wickline.llm.texts import chunk_slices

_PROBE, _INDEXED, _MET = range(3)
_ENTRY = np.dtype(
    [("key", np.uint64), ("node", f"S{FINGERPRINT_BYTES}"), ("role", np.uint8)]
)
_ENTRIES_AT_ONCE = 1 << 19
_MATCHED_ENTRIES_PER_PACKET = 1024


def find_shared_keys(
    texts: DataFrame,
    key_fn: Callable[[pa.Array], np.ndarray],
    n_indexed: int,
    n_keys: int,
) -> DataFrame:
    """Return the distinct (``key``, ``node``) pairs where a text shares a key with another text.

    ``texts`` has a ``text`` column and its fingerprint as ``node``. ``key_fn`` returns one row of keys per text:
    ``n_indexed`` index keys followed by the probe keys. Every index key of one text that also occurs in another
    is found. ``n_keys`` is the approximate total number of keys and determines the number of shards.
    """
    packets = _pack_entries(
        texts, key_fn, n_indexed, n_shards=max(math.ceil(n_keys / _ENTRIES_AT_ONCE), 1)
    )
    return (
        packets.groupBy("shard")
        .applyInArrow(_find_key_matches, "key long, node binary")
        .distinct()
    )


def _pack_entries(
    texts: DataFrame,
    key_fn: Callable[[pa.Array], np.ndarray],
    n_indexed: int,
    n_shards: int,
) -> DataFrame:
    """Pack the keys of the texts into binary ``entries`` for each ``shard``.

    An entry's shard depends on the other texts packed with it, so each task sorts its input to be deterministic.
    If it is retried after some shards have fetched its output, the others still get exactly the remaining entries.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in batches:
            nodes = np.array(batch["node"].to_pylist(), _ENTRY["node"])
            for chunk in chunk_slices(batch["text"]):
                keys = key_fn(batch["text"][chunk])
                entries = np.zeros(keys.shape, _ENTRY)
                entries["key"], entries["node"], entries["role"][:, :n_indexed] = (
                    keys,
                    nodes[chunk, None],
                    _INDEXED,
                )
                buffered.append(entries.ravel())
                if sum(map(len, buffered)) >= _ENTRIES_AT_ONCE:
                    yield _build_packets(np.concatenate(buffered), n_shards)
                    buffered = []
        if buffered:
            yield _build_packets(np.concatenate(buffered), n_shards)

    sorted_texts = texts.select("node", "text").sortWithinPartitions("node")
    return sorted_texts.mapInArrow(pack_batches, "shard long, entries binary")


def _build_packets(entries: np.ndarray, n_shards: int) -> pa.RecordBatch:
    """Route one representative entry per key to that key's shard. Locally matched entries pass through any shard."""
    entries, key_starts, is_shared, is_indexed = _group_by_key(entries)
    representatives = entries.take(key_starts)
    matched = entries[np.repeat(is_shared, np.diff(key_starts, append=len(entries)))]
    representatives["role"], matched["role"] = (
        np.where(is_indexed, _INDEXED, _PROBE),
        _MET,
    )
    shards, shard_starts = np.unique(
        (representatives["key"] >> 32) * n_shards >> 32, return_index=True
    )
    matched_starts = np.arange(0, len(matched), _MATCHED_ENTRIES_PER_PACKET)
    matched_shards = [
        int.from_bytes(node) % n_shards for node in matched["node"][matched_starts]
    ]
    packets = np.split(
        np.concatenate([representatives, matched]),
        [*shard_starts[1:], *(len(representatives) + matched_starts)],
    )
    return pa.record_batch(
        {
            "shard": shards.tolist() + matched_shards,
            "entries": [packet.tobytes() for packet in packets],
        }
    )


def _find_key_matches(packets: pa.Table) -> pa.Table:
    entries = np.frombuffer(b"".join(packets["entries"].to_pylist()), _ENTRY)
    entries, key_starts, is_shared, is_indexed = _group_by_key(entries)
    matched = entries[
        np.repeat(is_shared & is_indexed, np.diff(key_starts, append=len(entries)))
        | (entries["role"] == _MET)
    ]
    nodes = np.ascontiguousarray(matched["node"]).view(f"V{FINGERPRINT_BYTES}").tolist()
    return pa.table(
        {"key": matched["key"].astype(np.int64), "node": pa.array(nodes, pa.binary())}
    )


def _group_by_key(
    entries: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the entries sorted by key and, per key, its start offset, whether it has multiple nodes and whether it is indexed."""
    entries = entries.take(np.argsort(entries["key"]))
    keys, nodes = entries["key"], entries["node"]
    same_key_as_prev = np.append(False, keys[1:] == keys[:-1])
    key_starts = np.flatnonzero(~same_key_as_prev)
    is_shared = np.logical_or.reduceat(
        same_key_as_prev & np.append(False, nodes[1:] != nodes[:-1]), key_starts
    )
    return (
        entries,
        key_starts,
        is_shared,
        np.logical_or.reduceat(entries["role"] == _INDEXED, key_starts),
    )
