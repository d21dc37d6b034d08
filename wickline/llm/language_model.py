"""Score texts with context-tree weighting (CTW) and a unigram baseline.

Follows Willems, Shtarkov and Tjalkens (1995). Each byte is decomposed into eight binary decisions, most
significant bit first, and each of the 255 decisions has its own context tree over the preceding bytes.
A node predicts with the Krichevsky-Trofimov (KT) estimate of its counts. That prediction is mixed with
those of the deeper nodes, weighted by the likelihood each assigns to the training bits seen at the node.

Each tree level is a DataFrame, so the model scales with the corpus and never has to fit on one
machine. A node has at most 256 children, so joins between levels are not skewed.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.numeric import double
from wickline.llm.key_tables import (
    MAX_BROADCAST_KEYS,
    KeyTable,
    byte_gram_keys,
    count_keys,
    sum_over_keys,
)
from wickline.llm.texts import TextChunk
from wickline.workspace import materialize

_END_TOKEN = 0
_LOG_GAMMA_TABLE_SIZE = 64


def score_texts(
    docs: DataFrame,
    held_out: Column,
    depth: int = 4,
    broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Train on the documents (``doc_id``, ``text``) that are not held out, then score all documents.

    A-Z are lowercased. The model is not updated during scoring. Returns one row per input row, with
    ``doc_id``, ``held_out`` and:

    - ``score``: log10 probability of the text's UTF-8 bytes and end-of-text marker, using contexts of up
      to ``depth`` bytes. ``bits_per_byte`` is the mean code length of those ``n_bytes`` + 1 symbols.
    - ``base_score``: log10 probability of its ``n_tokens`` tokens (the words plus an end token) under an
      add-one smoothed unigram model fit on ``train_tokens`` tokens. ``n_known`` of them were seen in training.

    A null text is treated as empty, so only its end marker is scored. A null ``held_out`` is treated as
    false. Duplicate rows are each trained on and each scored. With no training data, a byte costs 8 bits
    and the base score is 0. Empty input yields no rows.
    """
    held_out = F.coalesce(held_out, F.lit(False))
    text = F.col("text")
    word_model, train_tokens = _word_frequencies(docs, text, ~held_out)
    extract_keys = byte_gram_keys(depth)
    ngram_counts = materialize(count_keys(docs, text, extract_keys, trained=~held_out))
    byte_model = KeyTable(
        materialize(compute_context_tree_scores(ngram_counts, depth)),
        extract_keys,
        ("score",),
    )
    sums_df = sum_over_keys(
        docs,
        text,
        [word_model, byte_model],
        ["doc_id", held_out.alias("held_out")],
        broadcast_keys,
    )
    return sums_df.selectExpr(
        "doc_id",
        "held_out",
        "n_keys_0 AS n_tokens",
        "bigint(n_known) AS n_known",
        f"{train_tokens}L AS train_tokens",
        "base_score",
        "score",
        "n_keys_1 - 1 AS n_bytes",
        "-score * log2(10) / n_keys_1 AS bits_per_byte",
    )


def compute_context_tree_scores(ngram_counts: DataFrame, depth: int) -> DataFrame:
    """Compute each byte n-gram's ``score``: the log10 probability of its last byte given the preceding bytes.

    A node ID packs the context into its low bits, oldest byte lowest, and the already decided bits of the
    current byte above them. Shifting out the oldest byte gives the parent ID. A node unseen in training
    has zero counts and predicts 0.5, as CTW requires.
    """
    context_bits = 8 * depth
    decisions = ngram_counts.selectExpr(
        "*", "explode(sequence(0, 7)) AS bit_no"
    ).selectExpr(
        "key",
        "occurrences",
        "trained",
        f"getbit(key, {context_bits} + bit_no) AS bit",
        f"((256 + (key >> {context_bits})) >> (bit_no + 1) << {context_bits}) + key % {2**context_bits}L AS node",
    )
    # Top-down pass: each node inherits its ancestors' weighted predictions and the remaining mixture weight.
    mixture = None
    for level in reversed(_build_tree_levels(decisions, depth)):
        if mixture is None:
            level = level.selectExpr(
                "*", "0D AS p_zero", "0D AS p_one", "1D AS left_over"
            )
        else:
            level = level.withColumn("parent", F.expr("node >> 8"))
            level = level.join(mixture.withColumnRenamed("node", "parent"), "parent")
        mixture = level.selectExpr(
            "node",
            "p_zero + left_over * own_weight * (zeros + 0.5D) / (zeros + ones + 1) AS p_zero",
            "p_one + left_over * own_weight * (ones + 0.5D) / (zeros + ones + 1) AS p_one",
            "left_over * (1 - own_weight) AS left_over",
        )
    score = F.expr("sum(log10(IF(bit = 1, p_one, p_zero))) AS score")
    return decisions.join(mixture, "node").groupBy("key", "occurrences").agg(score)


def _build_tree_levels(decisions: DataFrame, depth: int) -> list[DataFrame]:
    """Return the nodes of each level, leaves first, with counts, weighted log probability and KT mixture weight."""
    kt_sql = f"{_log_gamma('2 * zeros + 1')} + {_log_gamma('2 * ones + 1')} - {_log_gamma('2 * (zeros + ones) + 2')}"
    log_kt = F.expr(f"{kt_sql} - ln(pi())")
    leaves = decisions.groupBy("node").agg(
        F.expr("sum(trained * (1 - bit)) AS zeros"),
        F.expr("sum(trained * bit) AS ones"),
    )
    levels = [
        materialize(
            leaves.withColumns({"log_weighted": log_kt, "own_weight": F.lit(1.0)})
        )
    ]
    for _ in range(depth):
        agg_exprs = map(
            F.expr,
            [
                "sum(zeros) AS zeros",
                "sum(ones) AS ones",
                "sum(log_weighted) AS log_split",
            ],
        )
        parents = levels[-1].groupBy(F.expr("node >> 8 AS node")).agg(*agg_exprs)
        parents = parents.withColumn("log_own", log_kt).selectExpr(
            "node",
            "zeros",
            "ones",
            "greatest(log_own, log_split) + log1p(exp(-abs(log_own - log_split))) - ln(2) AS log_weighted",
            "1 / (1 + exp(log_split - log_own)) AS own_weight",
        )
        levels.append(materialize(parents))
    return levels


def _log_gamma(twice_x: str) -> str:
    """Build SQL for log-gamma of x, given 2x as a positive integer. Use a table for small x, else Stirling's series."""
    table = ", ".join(
        double(math.lgamma(n / 2)) for n in range(1, _LOG_GAMMA_TABLE_SIZE + 1)
    )
    x = f"(({twice_x}) / 2D)"
    series = f"(1D / 12 - (1D / 360 - 1D / 1260 / {x} / {x}) / {x} / {x}) / {x}"
    stirling = f"({x} - 0.5D) * ln({x}) - {x} + ln(2 * pi()) / 2 + {series}"
    return f"IF({twice_x} <= {_LOG_GAMMA_TABLE_SIZE}, get(array({table}), int({twice_x}) - 1), {stirling})"


def _tokenize(chunk: TextChunk) -> tuple[np.ndarray, np.ndarray]:
    words = chunk.words()
    return np.insert(
        chunk.hashes(words), words.first[1:], _END_TOKEN
    ), words.first + np.arange(len(words.first))


def _word_frequencies(
    docs: DataFrame, text: Column, is_train: Column
) -> tuple[KeyTable, int]:
    """Return a table of add-one smoothed token log probabilities, and the number of training tokens."""
    counts = materialize(count_keys(docs, text, _tokenize, trained=is_train))
    n_tokens, vocab_size = counts.selectExpr(
        "coalesce(sum(trained), 0)", "count_if(trained > 0)"
    ).first()
    log_probs = counts.selectExpr(
        "key",
        "occurrences",
        f"log10((trained + 1) / {n_tokens + vocab_size + 1}) AS base_score",
        "double(trained > 0) AS n_known",
    )
    return KeyTable(log_probs, _tokenize, ("base_score", "n_known")), n_tokens
