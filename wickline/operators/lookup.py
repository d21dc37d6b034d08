"""Skew-aware lookup joins, using a broadcast join or key salting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.settings import BROADCAST_BYTES, ROWS_PER_SALT
from wickline.workspace import materialize

_HASH_ENTRY_BYTES = 64
# Caps the size of the hot key broadcast. Keys beyond the cap are not salted; each has under 0.001% of the rows.
_MAX_SALTED_KEYS = 100_000


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counts: str | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have one row per key, with an ``inner`` or ``left`` join.

    The lookup table is materialized first to estimate its size. A small one is broadcast to avoid
    shuffling ``df``; a large one falls back to :func:`salted_join`.
    """
    lookup_df = materialize(lookup_df)
    if can_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, how, counts)


def can_broadcast(lookup_df: DataFrame) -> bool:
    """Scan the table to estimate its size and return whether it is within the broadcast threshold."""
    row_bytes_sql = f"octet_length(string(struct(*))) + {8 * len(lookup_df.columns) + _HASH_ENTRY_BYTES}"
    estimated_bytes = lookup_df.selectExpr(
        f"coalesce(sum({row_bytes_sql}), 0)"
    ).first()[0]
    return estimated_bytes <= BROADCAST_BYTES.get(lookup_df.sparkSession)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counts: str | None = None,
) -> DataFrame:
    """Join with each hot key salted in proportion to its row count, replicating only those keys' lookup rows.

    ``counts`` optionally names a column of ``lookup_df`` that holds the row count per key. If it is
    given, ``lookup_df`` is scanned twice instead of ``df``.
    """
    keys = list(keys)
    key_counts_df = (
        lookup_df if counts else df.groupBy(*keys).agg(F.expr("count(*) AS _count"))
    )
    num_salts = F.expr(
        f"ceil({counts or '_count'} / {ROWS_PER_SALT.get(df.sparkSession)}) AS _salts"
    )
    hot_keys_df = (
        key_counts_df.select(*keys, num_salts)
        .filter("_salts > 1")
        .orderBy(F.desc("_salts"))
        .limit(_MAX_SALTED_KEYS)
    )
    hot_keys_df = F.broadcast(materialize(hot_keys_df))
    if hot_keys_df.isEmpty():
        return df.join(lookup_df.hint("merge"), keys, how)
    salt_sql = "IF(_salts IS NULL, 0, pmod(hash(string(struct(*))), _salts)) AS _salt"
    salted_df = df.join(hot_keys_df, keys, "left").selectExpr(
        "* EXCEPT (_salts)", salt_sql
    )
    replicated_df = lookup_df.join(hot_keys_df, keys, "left").selectExpr(
        "* EXCEPT (_salts)", "explode(sequence(0, coalesce(_salts, 1) - 1)) AS _salt"
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )
