"""Filter low-quality documents using two base rules and an isolation forest over text statistics.

The forest flags statistical outliers, so each kind of junk does not need its own rule. Labels drive
feature selection and threshold calibration. Scoring is a single pass over the text, with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.llm.calibration import calibrate_threshold
from wickline.llm.frames import (
    stash_columns,
    apply_text_kernel,
    restore_columns,
    seeded_sample,
)
from wickline.llm.isolation import IsolationForest
from wickline.llm.texts import (
    TextChunk,
    Spans,
    sliding_hashes,
    struct_array,
    sum_runs,
    tag_hashes,
)
from wickline.operators.lookup import can_broadcast
from wickline.workspace import materialize

SYMBOLS = "#*$%&|<>"
STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_capitals",
    "n_punctuation",
)
_STATISTICS_TYPE = ", ".join(f"{name} long" for name in STATISTICS)
_REPEAT_WINDOW = 3
_FEATURE_SELECTION_TREES = 25


@dataclass(frozen=True)
class BaseRules:
    """Reject documents with too few words, or too high a percentage of words in repeated trigrams."""

    least_words: int = 50
    most_repeat_percent: int = 50

    def failed(self, statistics):
        """Return whether either rule fails. Works on both Spark columns and NumPy arrays."""
        n_words = statistics["n_words"]
        n_repeat_words = statistics["n_repeat_words"]
        return (n_words < self.least_words) | (
            100 * n_repeat_words > self.most_repeat_percent * n_words
        )


@dataclass(frozen=True)
class QualityModel:
    """Keeps the documents that pass the base rules and whose anomaly score is below the threshold."""

    rules: BaseRules
    forest: IsolationForest
    threshold: float


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    rules: BaseRules = BaseRules(),
    n_trees: int = 200,
    rows_per_tree: int = 256,
    sample_rows: int = 20_000,
    false_alarm_cost: float = 2.0,
    default_threshold: float = 0.7,
    seed: int = 1,
) -> QualityModel:
    """Fit a model on the documents (``doc_id``, ``text``) that have labels (``doc_id``, ``quality``: 0 is junk).

    Only documents that pass the base rules are used, since the rest are rejected regardless of score.
    The forest is trained on a seeded sample of at most ``sample_rows`` of them, excluding features
    that worsen its ranking on that sample. The threshold is calibrated on all of them, with rejecting
    a good document costing ``false_alarm_cost`` times as much as keeping junk.

    Null ids and null labels are ignored; if an id has multiple labels, the lowest is used. Unless both
    classes are present, the forest uses all features and the threshold is ``default_threshold``. With
    no labelled documents, every score is 0.5.
    """
    labelled = _labelled_statistics(docs, labels)
    labelled = materialize(labelled.filter(~rules.failed(F.col("statistics"))))
    sample = (
        seeded_sample(labelled, sample_rows, seed)
        .select("statistics.*", "is_junk")
        .toArrow()
    )
    features = _select_rate_features(
        _rate_features(sample), np.asarray(sample["is_junk"], bool), rows_per_tree, seed
    )
    forest = IsolationForest.grow(features, n_trees, rows_per_tree, seed)

    def score_batches(batches):
        for batch in batches:
            yield pa.record_batch(
                {
                    "score": forest.scores(_rate_features(batch)),
                    "is_junk": batch["is_junk"],
                }
            )

    scored = labelled.select("statistics.*", "is_junk").mapInArrow(
        score_batches, "score double, is_junk boolean"
    )
    threshold = calibrate_threshold(
        scored,
        scored.score,
        scored.is_junk,
        (0, 1),
        default_threshold,
        false_alarm_cost,
    )
    return QualityModel(rules, forest, threshold)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add statistics over the full ``text``, plus ``base_failed``, ``anomaly_score`` and ``kept``.

    Text is split into words on ASCII whitespace, and ``word_chars`` counts their code points.
    ``n_symbols`` counts characters in ``SYMBOLS``, ``n_capitals`` counts A-Z, and ``n_punctuation``
    counts ASCII characters other than letters, digits and whitespace. ``n_dup_lines`` counts
    non-blank lines that duplicate an earlier line, and ``n_repeat_words`` counts words covered by a
    trigram that occurs more than once.

    Null or empty text has all statistics 0 and fails the base rules. Rows are scored independently,
    so duplicate rows get the same result. A score equal to the threshold is rejected.
    """

    def score_chunk(texts: pa.Array) -> pa.Array:
        statistics = rule_statistics(texts)
        base_failed = model.rules.failed(statistics)
        scores = model.forest.scores(_rate_features(statistics))
        is_kept = ~base_failed & (scores < model.threshold)
        return struct_array(
            **statistics, base_failed=base_failed, anomaly_score=scores, kept=is_kept
        )

    schema = (
        f"{_STATISTICS_TYPE}, base_failed boolean, anomaly_score double, kept boolean"
    )
    scored = stash_columns(docs, text=F.col("text")).select(
        "*", apply_text_kernel(score_chunk, schema, F.col("text")).alias("verdict")
    )
    return restore_columns(
        scored.select("*", "verdict.*"),
        docs,
        *STATISTICS,
        "base_failed",
        "anomaly_score",
        "kept",
    )


def drop_low_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return the rows kept by :func:`score_quality`, with all their columns."""
    return restore_columns(
        score_quality(stash_columns(docs, text=F.col("text")), model).filter("kept"),
        docs,
    )


def rule_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute ``STATISTICS`` for each text. See :func:`score_quality` for the definitions."""
    chunk = TextChunk(texts)
    words, in_word = chunk.words(), ~chunk.is_space()
    return {
        "n_words": words.counts(),
        "word_chars": chunk.count(in_word & chunk.begins_character()),
        "n_symbols": chunk.count(chunk.among(SYMBOLS)),
        "n_dup_lines": _count_duplicate_lines(chunk, words),
        "n_repeat_words": _count_repeated_words(chunk, words),
        "n_capitals": chunk.count(chunk.within("A", "Z")),
        "n_punctuation": chunk.count(in_word & ~chunk.is_alphanumeric()),
    }


def _count_duplicate_lines(chunk: TextChunk, words: Spans) -> np.ndarray:
    lines = chunk.lines()
    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    text_indices = lines.owners()[has_word]
    _, first_occurrences = np.unique(
        tag_hashes(chunk.hashes(lines)[has_word], text_indices), return_index=True
    )
    return np.bincount(np.delete(text_indices, first_occurrences), minlength=len(chunk))


def _count_repeated_words(chunk: TextChunk, words: Spans) -> np.ndarray:
    text_indices = words.owners()
    ngram_hashes = sliding_hashes(chunk.hashes(words), _REPEAT_WINDOW)
    starts = np.flatnonzero(
        text_indices[: len(ngram_hashes)] == text_indices[_REPEAT_WINDOW - 1 :]
    )
    ngram_ids = (
        pa.array(tag_hashes(ngram_hashes[starts], text_indices[starts]))
        .dictionary_encode()
        .indices.to_numpy()
    )
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_covered = np.zeros(len(text_indices), bool)
    is_covered[repeated_starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return sum_runs(is_covered, words.first)


def _rate_features(statistics) -> np.ndarray:
    """Build the feature matrix. All features are rates, so length alone does not make a document an outlier."""
    counts = {name: np.asarray(statistics[name], np.float64) for name in STATISTICS}
    n_words = np.maximum(counts["n_words"], 1)
    n_chars = np.maximum(counts["word_chars"], 1)
    per_word = [
        counts[name] / n_words
        for name in ("word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    ]
    per_character = [counts[name] / n_chars for name in ("n_capitals", "n_punctuation")]
    return np.column_stack(per_word + per_character)


def _select_rate_features(
    features: np.ndarray, is_junk: np.ndarray, rows_per_tree: int, seed: int
) -> np.ndarray:
    """Run backward feature elimination while it improves junk ranking. Dropped features are zeroed so no tree splits on them."""
    if is_junk.all() or not is_junk.any():
        return features

    def count_misranked_pairs(candidate: np.ndarray) -> int:
        scores = IsolationForest.grow(
            candidate, _FEATURE_SELECTION_TREES, rows_per_tree, seed
        ).scores(candidate)
        return np.searchsorted(
            np.sort(scores[is_junk]), scores[~is_junk], "right"
        ).sum()

    while True:
        candidates = [
            features,
            *(
                features * (np.arange(features.shape[1]) != i)
                for i in np.flatnonzero(features.any(axis=0))
            ),
        ]
        best = min(candidates, key=count_misranked_pairs)
        if best is features:
            return features
        features = best


def _labelled_statistics(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Join labels to text statistics without shuffling text: broadcast small label sets, otherwise compute statistics first."""
    valid_labels = labels.select("doc_id", F.col("quality").cast("double")).dropna()
    valid_labels = materialize(
        valid_labels.groupBy("doc_id").agg(F.expr("min(quality) = 0 AS is_junk"))
    )
    statistics = apply_text_kernel(
        lambda texts: struct_array(**rule_statistics(texts)),
        _STATISTICS_TYPE,
        F.col("text"),
    )
    texts = docs.select("doc_id", "text")
    if can_broadcast(valid_labels):
        return texts.join(F.broadcast(valid_labels), "doc_id").select(
            "doc_id", statistics.alias("statistics"), "is_junk"
        )
    return texts.select("doc_id", statistics.alias("statistics")).join(
        valid_labels, "doc_id"
    )
