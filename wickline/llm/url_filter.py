"""Filter URLs with allow and block rules, and classify unmatched URLs by their similarity to blocked ones.

Two byte-level variable-order Markov models are trained, one on allowed URLs and one on blocked URLs.
Each interpolates its context lengths with Witten-Bell smoothing, so a long context is weighted
according to how often it was observed.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wickline.llm.calibration import calibrate_threshold
from wickline.llm.key_tables import (
    MAX_BROADCAST_KEYS,
    KeyTable,
    byte_gram_keys,
    count_keys,
    sum_over_keys,
)
from wickline.workspace import materialize

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_RATIO_BOUNDS = (-32.0, 32.0)


class UrlRule(NamedTuple):
    """Matches URLs on a lowercase ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    order: int = 4,
    calibration_folds: int = 5,
    false_block_cost: float = 1.0,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Return one row per page (``page_id``, ``url``), with ``host``, ``path``, ``rule``, ``log_ratio`` and ``verdict``.

    The longest matching rule takes precedence, and block rules win ties. Unmatched URLs are blocked if
    ``log_ratio >= threshold``, where ``log_ratio`` is the log-likelihood ratio of the blocked model to the
    allowed model in bits per byte, ignoring ASCII case. One in ``calibration_folds`` of the rule-matched
    URLs is held out from training to calibrate the threshold, which is 0 if the holdout set lacks either
    class. If the training set lacks either class, the models block nothing.

    A null URL, or one without ``://``, has an empty host and path and matches no rule; null is scored as an
    empty string. Duplicate rows each count in training and are each classified. Empty input produces empty output.
    """
    labelled = apply_rules(pages, rules)
    labelled = labelled.withColumn(
        "calibrates", F.pmod(F.xxhash64("url"), F.lit(calibration_folds)) == 0
    )
    train_filters = {
        verdict: (F.col("ruling") == verdict) & ~F.col("calibrates")
        for verdict in (ALLOW, BLOCK)
    }
    key_fn = byte_gram_keys(order)
    ngram_counts = materialize(
        count_keys(labelled, F.col("url"), key_fn, **train_filters)
    )
    table = KeyTable(
        materialize(likelihood_ratios(ngram_counts, order)), key_fn, ("bits",)
    )
    scored = sum_over_keys(
        labelled, F.col("url"), [table], labelled.columns, max_broadcast_keys
    )
    scored = materialize(scored.withColumn("log_ratio", F.expr("bits / n_keys_0")))

    threshold = float("inf")
    if all(ngram_counts.agg(F.sum(ALLOW), F.sum(BLOCK)).first()):
        holdout = scored.filter("calibrates")
        is_blocked = F.col("ruling") == BLOCK
        threshold = calibrate_threshold(
            holdout,
            F.col("log_ratio"),
            is_blocked,
            _RATIO_BOUNDS,
            0.0,
            false_block_cost,
        )
    verdict = F.coalesce(
        "ruling", F.when(F.col("log_ratio") >= threshold, BLOCK).otherwise(ALLOW)
    )
    classified = scored.withColumns({"verdict": verdict, "threshold": F.lit(threshold)})
    return classified.select(
        "page_id", "url", "host", "path", "rule", "verdict", "log_ratio", "threshold"
    )


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Parse each URL into ``host`` and ``path``, and add the best matching ``rule`` and its ``ruling``, or nulls."""
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict is {ALLOW} or {BLOCK}")
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    host = F.translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    parsed = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    by_precedence = sorted(
        rules, key=lambda rule: (len(rule.name), rule.verdict == BLOCK), reverse=True
    )
    no_match = F.lit(None).cast("struct<rule string, ruling string>")
    best_match = F.coalesce(*map(_match_rule, by_precedence), no_match)
    return parsed.select(
        "*", best_match["rule"].alias("rule"), best_match["ruling"].alias("ruling")
    )


def _match_rule(rule: UrlRule) -> Column:
    host, path = F.col("host"), F.col("path")
    is_match = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(
        rule.path
    )
    return F.when(
        is_match,
        F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("ruling")),
    )


def likelihood_ratios(ngram_counts: DataFrame, order: int) -> DataFrame:
    """Compute ``bits`` for each byte n-gram: the log2 likelihood ratio of its last byte in blocked versus allowed URLs.

    Given a context observed n times with t distinct next bytes, a byte observed c times has probability
    (c + t p) / (n + t), where p is its probability under the next shorter context. The empty context backs
    off to a uniform distribution over all 256 bytes. No window partition or join key has more than 256 rows.
    """
    lower_order = None
    for context_length in range(order + 1):
        counts = (F.sum(name).alias(name) for name in ("occurrences", ALLOW, BLOCK))
        level = ngram_counts.groupBy(
            F.expr(f"key >> {8 * (order - context_length)} AS key")
        ).agg(*counts)
        if lower_order is None:
            level = level.withColumns(
                {f"p_{verdict}": F.lit(1 / 256) for verdict in (ALLOW, BLOCK)}
            )
        else:
            suffixes = lower_order.selectExpr(
                "key AS suffix", f"p_{ALLOW}", f"p_{BLOCK}"
            )
            level = level.withColumn("suffix", F.expr("key >> 8")).join(
                suffixes, "suffix"
            )
        context_window = Window.partitionBy("context")
        level = level.withColumn("context", F.col("key") % 2 ** (8 * context_length))
        lower_order = level.withColumns(
            {
                f"p_{verdict}": _witten_bell(verdict, context_window)
                for verdict in (ALLOW, BLOCK)
            }
        )
    return lower_order.selectExpr(
        "key", "occurrences", f"log2(p_{BLOCK} / p_{ALLOW}) AS bits"
    )


def _witten_bell(verdict: str, context_window: WindowSpec) -> Column:
    count = F.col(verdict)
    backoff = F.col(f"p_{verdict}")
    total = F.sum(count).over(context_window)
    n_distinct = F.count_if(count > 0).over(context_window)
    return F.coalesce(
        F.try_divide(count + n_distinct * backoff, total + n_distinct), backoff
    )
