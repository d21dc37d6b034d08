"""Detect credentials in text: broad regexes extract candidates, and a random forest filters out false positives.

Everything runs in the JVM. MLlib fits the forest on labelled findings, and its trees are then evaluated
as a single SQL expression. Scanning takes one pass over the texts and requires no shuffle.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.fence import pushdown_barrier
from wickline.llm.frames import (
    stash_columns,
    evaluate_once,
    restore_columns,
    seeded_sample,
)
from wickline.models.tree_nodes import Tree, parse_trees, tree_sum_sql
from wickline.workspace import materialize

CONTEXT_CHARS = 40

# The patterns are tried at every character of the corpus, so each starts with a check that fails fast.
# Java matches an enumerated character class much faster than one built from ranges.
_TOKEN_CHAR = f"[{string.ascii_letters}{string.digits}_+/-]"
_ASSIGNMENT = r"""["']?[ \t]{0,4}[:=]"""
_SECRET_NAME_PATTERN = (
    "(?i:pass(?:word|wd|phrase)?|pwd|secret|token|key|auth|credential)s?"
)
_ASSIGNED_VALUE_PREFIX = r"""[ \t]{0,4}["']?"""
_URL_USER_PREFIX = r"//[^\s:/@]{1,64}:"
# A value assigned to a credential-like name, or the password in a URL.
_NAMED_VALUE = rf"""[:=](?:{_URL_USER_PREFIX}[^\s@/]{{4,}}+(?=@)|(?<={_SECRET_NAME_PATTERN}{_ASSIGNMENT}){_ASSIGNED_VALUE_PREFIX}[^\s"']{{6,}}+)"""
# A long token that is not a plain word, part of a word, or the left-hand side of an assignment.
_LONG_TOKEN = (
    rf"(?={_TOKEN_CHAR}{{16}})(?<![\w+/\x80-\uffff-])(?![A-Za-z][a-z]*+(?!{_TOKEN_CHAR})){_TOKEN_CHAR}++={{0,2}}+"
    rf"""(?!{_ASSIGNMENT})(?<!=(?=[\w"']))"""
)
_CANDIDATE_PATTERN = f"{_NAMED_VALUE}|{_LONG_TOKEN}"
_VALUE_PREFIX_PATTERN = f"^[:=](?:{_URL_USER_PREFIX}|{_ASSIGNED_VALUE_PREFIX})"

# Documented API key prefixes of common providers.
_PROVIDER_PREFIX = r"^(?:A[KS]IA[0-9A-Z]|gh[opsu]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|sk-|AIza|eyJ)"
_SECRET_WORDS = r"(?i)pass|pwd|secret|token|key|auth|credential|bearer|://"
_NON_SECRET_WORDS = r"(?i)commit|sha\d|md5|checksum|hash|digest|etag|uuid|(?:\b|_)id\b|order|version|public"
_EXAMPLE_WORDS = r"(?i)example|sample|dummy|placeholder|replace|your"
_SAMPLE_PATH = r"(?i)test|fixture|example|sample|mock|docs?/|readme|\.md$|\.lock$"
_CONFIG_PATH = r"(?i)\.env|config|settings|secret|credential|deploy|\.(?:ya?ml|ini|pem|properties)$"

# Words that commonly appear in placeholders and identifiers.
COMMON_WORDS = tuple("""
    access account admin client change config connection create data default dummy environ example factory false
    file handler here index insert local manager name none null password path placeholder redacted replace request
    response sample secret server service settings string test todo token true update user value your
    """.split())


@dataclass(frozen=True)
class SecretForest:
    """Decision trees that each predict 1 (secret) or 0, and the dictionary they were fitted with."""

    trees: tuple[Tree, ...]
    dictionary: tuple[str, ...]


def scan_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path_col: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Return the candidates from :func:`find_candidates` that :func:`classify_findings` classifies as secrets."""
    return (
        classify_findings(find_candidates(docs, path_col), forest, threshold)
        .filter("is_secret")
        .drop("is_secret")
    )


def find_candidates(docs: DataFrame, path_col: str = "source") -> DataFrame:
    """Return one row per candidate secret in the full ``text`` of each document.

    Each row has ``doc_id``, the document's ``path``, the ``value``, its ``start`` and ``end`` as zero-based
    code point offsets, and the context ``before`` and ``after`` it, truncated at adjacent candidates.
    Null or empty texts produce no rows. Duplicate input rows are scanned independently.
    """
    texts = docs.select("doc_id", F.col(path_col).alias("path"), "text")
    matched = texts.select(
        "*",
        evaluate_once(F.regexp_extract_all("text", F.lit(_CANDIDATE_PATTERN), 0)).alias(
            "matches"
        ),
    )
    matched = matched.filter("size(matches) > 0").select(
        "*", evaluate_once(F.split("text", _CANDIDATE_PATTERN)).alias("gaps")
    )
    # Match end offsets are a prefix sum, computed by recursive doubling in log n passes over the array.
    ends_sql = """aggregate(
        sequence(0, int(log2(size(matches)))),
        transform(matches, (match, i) -> length(gaps[i]) + length(match)),
        (sums, pass) -> transform(sums, (sum, i) -> sum + coalesce(get(sums, i - (1 << pass)), 0)))"""
    explode_sql = f"""inline(transform(matches, (match, i) -> struct(
        match,
        bigint(ends[i]) AS `end`,
        right(gaps[i], {CONTEXT_CHARS}) AS gap,
        left(gaps[i + 1], {CONTEXT_CHARS}) AS after)))"""
    candidates = matched.selectExpr(
        "*", pushdown_barrier({"ends": ends_sql})
    ).selectExpr("doc_id", "path", explode_sql)
    return candidates.withColumn(
        "lead", F.regexp_extract("match", _VALUE_PREFIX_PATTERN, 0)
    ).selectExpr(
        "doc_id",
        "path",
        "substring(match, length(lead) + 1) AS value",
        "`end` - length(match) + length(lead) AS start",
        "`end`",
        f"right(gap || lead, {CONTEXT_CHARS}) AS before",
        "after",
    )


def classify_findings(
    findings: DataFrame, forest: SecretForest, threshold: float = 0.5
) -> DataFrame:
    """Add ``votes`` (fraction of positive trees) and ``is_secret`` (``votes >= threshold``). Null strings count as empty."""
    features = _features(forest.dictionary)
    df = stash_columns(
        findings,
        features=evaluate_once(
            F.struct(*(value.alias(name) for name, value in features.items()))
        ),
    )
    votes = F.expr(
        tree_sum_sql(forest.trees, [f"features.{name}" for name in features])
    ) / len(forest.trees)
    df = df.select("*", evaluate_once(votes).alias("votes"))
    return restore_columns(
        df.withColumn("is_secret", F.col("votes") >= threshold),
        findings,
        "votes",
        "is_secret",
    )


def fit_secret_forest(
    findings: DataFrame,
    dictionary: Iterable[str] = COMMON_WORDS,
    n_trees: int = 31,
    max_depth: int = 8,
    sample_rows: int = 20_000,
    seed: int = 1,
) -> SecretForest:
    """Fit a random forest on a seeded sample of at most ``sample_rows`` findings labelled with ``is_secret``.

    Findings have the columns returned by :func:`find_candidates`. Unlabelled rows are ignored. If the
    sample does not contain both classes, the returned forest classifies every candidate as a secret.
    """
    dictionary = tuple(sorted({word.lower() for word in dictionary if word}))
    labelled = findings.select("value", "before", "after", "path", "is_secret").filter(
        "is_secret IS NOT NULL"
    )
    sample = seeded_sample(materialize(labelled), sample_rows, seed)
    features = _features(dictionary)
    feature_cols = [value.alias(name) for name, value in features.items()]
    sample = materialize(
        sample.select(*feature_cols, F.expr("double(is_secret) AS label"))
    )
    if sample.select("label").distinct().count() < 2:
        return SecretForest((1.0,), dictionary)
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        sample
    )
    model = RandomForestClassifier(numTrees=n_trees, maxDepth=max_depth, seed=seed).fit(
        vectors
    )
    return SecretForest(tuple(parse_trees(model)), dictionary)


def frequent_words(docs: DataFrame, count: int = 1000) -> list[str]:
    """Return the most frequent words of 4 to 20 ASCII letters, for use as a corpus-specific dictionary."""
    words = docs.select(
        F.explode(F.regexp_extract_all("text", F.lit("[A-Za-z]{4,}+"), 0)).alias("word")
    )
    counts = (
        words.filter("octet_length(word) <= 20")
        .groupBy(F.lower("word").alias("word"))
        .count()
    )
    return [
        row.word
        for row in counts.orderBy(F.desc("count"), "word").limit(count).collect()
    ]


def _features(dictionary: Sequence[str]) -> dict[str, Column]:
    value, before, after, path = (
        F.coalesce(name, F.lit("")) for name in ("value", "before", "after", "path")
    )
    length = F.greatest(F.length(value), F.lit(1))
    word_before = F.regexp_extract(before, r"\S*\w\W*$", 0)

    def match_rate(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    features = {
        "length": length,
        "class_changes": match_rate("[a-z]++|[A-Z]++|[0-9]++|[^a-zA-Z0-9]++")
        - 1 / length,
        "letter_digit_changes": match_rate("[a-zA-Z](?=[0-9])|[0-9](?=[a-zA-Z])"),
        "vowel_changes": match_rate(
            "(?i)[aeiouy](?=[a-z&&[^aeiouy]])|[a-z&&[^aeiouy]](?=[aeiouy])"
        ),
        "repeats": match_rate(r"(.)(?=\1)"),
        "digits": match_rate("[0-9]"),
        "separators": match_rate("[^a-zA-Z0-9]"),
        "provider_prefix": value.rlike(_PROVIDER_PREFIX),
        "dictionary_coverage": 1
        - F.length(
            F.regexp_replace(F.lower(value), _alternation_pattern(dictionary), "")
        )
        / length,
        "sample_path": path.rlike(_SAMPLE_PATH),
        "config_path": path.rlike(_CONFIG_PATH),
        "secret_word_before": word_before.rlike(_SECRET_WORDS),
        "harmless_word_before": word_before.rlike(_NON_SECRET_WORDS),
        "example_word_near": F.concat_ws(" ", before, after).rlike(_EXAMPLE_WORDS),
    }
    return {name: feature.cast("double") for name, feature in features.items()}


def _alternation_pattern(words: Sequence[str]) -> str:
    """Build a longest-match regex for ``words``. Grouping by first letter lets it skip most alternatives."""
    longest_first = sorted(words, key=lambda word: (word[0], -len(word)))
    branches = [
        f"{re.escape(letter)}(?:{'|'.join(re.escape(word[1:]) for word in group)})"
        for letter, group in groupby(longest_first, key=lambda word: word[0])
    ]
    return "|".join(branches) or "(?!)"
