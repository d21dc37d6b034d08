"""Skew-tolerant deduplication and row numbering within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.numeric import quoted
from wickline.operators.lookup import join_lookup
from wickline.workspace import materialize


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordered by ``order_by``. Tied rows must be exact duplicates.

    An aggregation is used instead of a window so that each task deduplicates its rows before
    the shuffle, and a key with millions of duplicates does not cause skew.
    """
    value_cols = [quoted(name) for name in df.columns if name not in {*keys, *order_by}]
    order_cols = [quoted(name) for name in order_by]
    if len(order_by) > 1:
        latest_struct = F.expr(
            f"max(struct({', '.join(order_cols + value_cols)})) AS _winner"
        )
        return (
            df.groupBy(*keys)
            .agg(latest_struct)
            .select(*keys, "_winner.*")
            .selectExpr(*map(quoted, df.columns))
        )
    # One buffer per column keeps this a hash aggregation; a struct buffer would force a sort.
    latest_values = [
        F.expr(f"max_by({name}, {order_cols[0]}) AS {name}") for name in value_cols
    ]
    latest_df = df.groupBy(*keys).agg(
        F.expr(f"max({order_cols[0]}) AS {order_cols[0]}"), *latest_values
    )
    return latest_df.selectExpr(*map(quoted, df.columns))


def with_group_row_index(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``row_idx``, the zero-based index of each row within its group, and ``group_size``.

    Unlike ``row_number`` over a window, this distributes a large group across tasks: rows are
    range-partitioned, numbered within each partition, and offset by the group's row count in the
    preceding partitions. Range boundaries are sampled, so the sorted rows are checkpointed to
    keep the partitioning stable. ``order_by`` should leave no ties.
    """
    sort_cols = [*keys, *order_by]
    sorted_df = materialize(
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .selectExpr(
            "*",
            f"struct({', '.join(map(quoted, keys)) or 'true'}) AS _group",
            "spark_partition_id() AS _piece",
            "monotonically_increasing_id() AS _serial",
        )
    )
    partition_stats_df = sorted_df.groupBy("_group", "_piece").agg(
        F.expr("min(_serial) AS _first"), F.expr("count(*) AS _size")
    )
    offsets_df = partition_stats_df.selectExpr(
        "_group",
        "_piece",
        "sum(_size) OVER (PARTITION BY _group ORDER BY _piece) - _size - _first AS _shift",
        "sum(_size) OVER (PARTITION BY _group) AS group_size",
    )
    joined_df = join_lookup(sorted_df, offsets_df, ["_group", "_piece"])
    return joined_df.selectExpr(
        *map(quoted, df.columns), "_serial + _shift AS row_idx", "group_size"
    )
