"""Find training documents that contain the question or the answer of a benchmark item.

Items are indexed with BM25, and every passage of every document is used as a query. Passages overlap
by 50%, and long items are indexed in segments of half a passage, so a copied segment is fully contained
in some passage and gets its full score. Each candidate item is verified by its word n-gram overlap with
the text around the passage. The corpus is never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.llm.bm25 import Bm25Index
from wickline.llm.frames import stash_columns, apply_text_kernel, restore_columns
from wickline.llm.texts import TextChunk, Spans, expand_runs, offsets, sliding_hashes
from wickline.workspace import materialize

_LEAK_FIELDS = {
    "bm25": "double",
    "question_overlap": "double",
    "answer_overlap": "double",
    "start": "long",
    "end": "long",
}
_LAST_SENTENCE_PATTERN = r"(?s)^(.*[.?!\n])\s+(\S.*)$"


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for leak detection. Words are runs of letters and digits, with A-Z lowercased.

    A passage retrieves the items whose BM25 score, normalized by the item's self-score, is at least
    ``least_score``. Index terms are n-grams of ``term_words`` words. Unigrams would work, but common
    words occur in nearly every item, so query cost would grow linearly with the benchmark size.

    The overlap of a question or answer is the fraction of its words covered by ``run_words``-grams
    shared with the text; a part shorter than that must match in full. The parts with an overlap of at
    least ``least_overlap`` must together share ``least_words`` words, or all words of a shorter item.
    A short answer therefore never counts alone, and a short question counts only with its answer.
    """

    passage_words: int = 128
    term_words: int = 2
    least_score: float = 0.25
    run_words: int = 5
    least_overlap: float = 0.5
    least_words: int = 13

    def __post_init__(self):
        if (
            not 1
            <= self.term_words
            <= self.run_words
            <= min(self.least_words, self.stride // 2)
        ):
            raise ValueError(
                "a term must fit into a run, and a run into least_words and a quarter of a passage"
            )

    @property
    def stride(self) -> int:
        return self.passage_words // 2


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    index_bytes: int = 8 << 20,
) -> DataFrame:
    """Add ``leaks``, a sorted array of the items (``item_id``, ``question``, ``answer``) found in each ``text``.

    Each leak has the ``item_id``, its normalized ``bm25`` score, ``question_overlap``, ``answer_overlap``,
    and the ``start`` and ``end`` of the matched words as zero-based code point offsets. An index holds at
    most ``index_bytes`` of items, or a single item. Larger benchmarks take one pass per index, each with
    its own term statistics, and the rows are checkpointed between passes.

    Null or empty texts have no leaks. A missing question or answer has a null overlap. Items are
    deduplicated, and those with fewer than ``run_words`` words are ignored. Rows are checked independently.
    Empty ``items`` yields no leaks, and empty ``docs`` yields no rows.
    """
    fields = {"item_id": items.select("item_id").dtypes[0][1], **_LEAK_FIELDS}
    leaks_type = f"array<struct<{', '.join(f'{name}: {dtype}' for name, dtype in fields.items())}>>"
    df = stash_columns(docs, text=F.col("text"), leaks=F.array().cast(leaks_type))
    for batch_idx, item_batch in enumerate(_iter_item_batches(items, index_bytes)):
        batch_leaks = apply_text_kernel(
            LeakFinder(item_batch, rule), leaks_type, F.col("text")
        )
        df = (materialize(df) if batch_idx else df).select(
            "*", batch_leaks.alias("found")
        )
        df = df.withColumn("leaks", F.sort_array(F.concat("leaks", "found"))).drop(
            "found"
        )
    return restore_columns(df, docs, "leaks")


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return the rows for which :func:`find_leaks` reports no leaks, preserving all input columns."""
    return restore_columns(
        find_leaks(stash_columns(docs, text=F.col("text")), items, rule).filter(
            "size(leaks) = 0"
        ),
        docs,
    )


def split_question_answer(benchmark: DataFrame) -> DataFrame:
    """Split each ``text`` into a question and an answer. The answer is the last sentence, if there are several."""
    answer = F.regexp_extract("text", _LAST_SENTENCE_PATTERN, 2)
    question = F.when(answer == "", F.col("text")).otherwise(
        F.regexp_extract("text", _LAST_SENTENCE_PATTERN, 1)
    )
    return benchmark.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def _iter_item_batches(items: DataFrame, max_bytes: int) -> Iterator[pa.Table]:
    """Yield deduplicated items in hash buckets, checking bucket sizes before collecting them to the driver."""
    items = materialize(
        items.selectExpr("item_id", "string(question)", "string(answer)").distinct()
    )
    size_expr = F.expr(
        "sum(octet_length(concat_ws(' ', question, answer)) + 16) AS size"
    )
    n_buckets = 1
    while True:
        bucket = F.pmod(F.xxhash64(*items.columns), F.lit(n_buckets))
        bucket_stats = (
            items.groupBy(bucket.alias("group"))
            .agg(size_expr, F.expr("count(*) AS n"))
            .collect()
        )
        largest_size = max((row.size for row in bucket_stats if row.n > 1), default=0)
        if largest_size <= max_bytes:
            break
        n_buckets = math.ceil(n_buckets * largest_size / max_bytes)
    for row in sorted(bucket_stats):
        yield items.filter(bucket == row.group).toArrow()


class LeakFinder:
    """Text kernel that retrieves and verifies leaks for one batch of benchmark items."""

    def __init__(self, items: pa.Table, rule: LeakRule):
        self._rule = rule
        self._item_ids = items["item_id"].to_pylist()
        self._parts = list(
            zip(_term_hashes(items["question"]), _term_hashes(items["answer"]))
        )
        pa_types = {"double": pa.float64(), "long": pa.int64()}
        fields = [
            ("item_id", items["item_id"].type),
            *((name, pa_types[dtype]) for name, dtype in _LEAK_FIELDS.items()),
        ]
        self._result_type = pa.list_(pa.struct(fields))
        # Sort by length: entries of similar length have similar weights, which keeps the block-max bounds tight.
        entries = [
            (item, segment)
            for item, parts in enumerate(self._parts)
            for segment in self._pieces(parts)
        ]
        entries.sort(key=lambda entry: len(entry[1]))
        self._items_of_entries = [item for item, _ in entries]
        self._index = (
            Bm25Index(
                [sliding_hashes(segment, rule.term_words) for _, segment in entries]
            )
            if entries
            else None
        )

    def _pieces(self, parts: tuple[np.ndarray, np.ndarray]) -> list[np.ndarray]:
        """Split each part long enough to count as a leak alone into segments, falling back to the whole item."""
        all_words = np.concatenate(parts)
        if len(all_words) < self._rule.run_words:
            return []
        to_index = [part for part in parts if len(part) >= self._rule.least_words] or [
            all_words
        ]
        return [
            seg
            for part in to_index
            for seg in np.array_split(part, math.ceil(len(part) / self._rule.stride))
        ]

    def __call__(self, texts: pa.Array) -> pa.Array:
        chunk = TextChunk(texts, lower=True)
        words = chunk.terms()
        hashes, best_matches = chunk.hashes(words), {}
        for text_idx, passage_start, item_idx, score in self._retrieve(words, hashes):
            item_length = sum(map(len, self._parts[item_idx]))
            low = max(passage_start - item_length, words.first[text_idx])
            high = min(
                passage_start + self._rule.passage_words + item_length,
                words.first[text_idx + 1],
            )
            if (match := self._verify(item_idx, hashes[low:high])) is None:
                continue
            n_shared, overlaps, first, last = match
            if (n_shared, score) > best_matches.get((text_idx, item_idx), (0, 0))[:2]:
                span = chunk.character_span(
                    text_idx, words.starts[low + first], words.ends[low + last]
                )
                best_matches[text_idx, item_idx] = (n_shared, score, *overlaps, *span)
        leaks = [[] for _ in range(len(chunk))]
        for (text_idx, item_idx), (_, *leak_values) in best_matches.items():
            leaks[text_idx].append((self._item_ids[item_idx], *leak_values))
        return pa.array(leaks, self._result_type)

    def _retrieve(
        self, words: Spans, hashes: np.ndarray
    ) -> Iterator[tuple[int, int, int, float]]:
        """Yield (text index, passage start word, item index, score) for each BM25 hit."""
        if self._index is None:
            return
        stride = self._rule.stride
        n_passages = np.maximum((words.counts() - 1) // stride, 1)
        text_indices, passage_numbers = expand_runs(n_passages)
        starts = words.first[text_indices] + passage_numbers * stride
        padding = self._rule.term_words - 1
        ends = np.maximum(
            np.minimum(starts + 2 * stride, words.first[text_indices + 1]) - padding,
            starts,
        )
        term_ids = self._index.term_numbers(
            sliding_hashes(np.pad(hashes, (0, padding)), self._rule.term_words)
        )
        known_prefix_sum = offsets(term_ids >= 0)
        passage_ids, positions = expand_runs(
            known_prefix_sum[ends] - known_prefix_sum[starts]
        )
        term_ids = term_ids[term_ids >= 0][
            known_prefix_sum[starts][passage_ids] + positions
        ]
        for passage_id, entry_id, score in self._index.search(
            passage_ids, term_ids, self._rule.least_score
        ):
            yield text_indices[passage_id], starts[passage_id], self._items_of_entries[
                entry_id
            ], score

    def _verify(
        self, item_idx: int, region: np.ndarray
    ) -> tuple[int, list[float | None], int, int] | None:
        """Return (shared word count, overlaps, first and last matched position in the region), or None if no leak."""
        rule = self._rule
        n_shared = 0
        overlaps = []
        match_bounds = []
        for part in self._parts[item_idx]:
            if not len(part):
                overlaps.append(None)
                continue
            width = min(rule.run_words, len(part))
            part_ngrams, region_ngrams = (
                sliding_hashes(part, width).tolist(),
                sliding_hashes(region, width).tolist(),
            )
            shared = set(part_ngrams).intersection(region_ngrams)
            covered = {
                start + i
                for start, ngram in enumerate(part_ngrams)
                if ngram in shared
                for i in range(width)
            }
            overlaps.append(len(covered) / len(part))
            if covered and overlaps[-1] >= rule.least_overlap:
                n_shared += len(covered)
                match_starts = [
                    start
                    for start, ngram in enumerate(region_ngrams)
                    if ngram in shared
                ]
                match_bounds += [match_starts[0], match_starts[-1] + width - 1]
        if n_shared < min(rule.least_words, sum(map(len, self._parts[item_idx]))):
            return None
        return n_shared, overlaps, min(match_bounds), max(match_bounds)


def _term_hashes(texts: pa.ChunkedArray) -> list[np.ndarray]:
    chunk = TextChunk(texts.combine_chunks(), lower=True)
    words = chunk.terms()
    return np.split(chunk.hashes(words), words.first[1:-1])
