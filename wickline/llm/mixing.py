"""Mix sources to target weights using capped water-filling.

The sampling plan has one row per source. A document's repeat count depends only on that row and a
seeded hash of its id, so text is never shuffled and task retries select the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.llm.frames import stash_columns, restore_columns, word_count
from wickline.operators.lookup import join_lookup
from wickline.workspace import materialize

_DRAW_BITS = 52


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 1,
) -> DataFrame:
    """Compute how many times each document (``doc_id``, ``source``, ``text``) appears in the mix.

    The mix targets ``budget`` times the corpus word count, allocated across sources by ``weights``
    (``source``, ``weight``). Each source is capped at ``max_epochs`` times its word count. Any excess
    is redistributed to the other sources; if all are capped, the mix falls short of the budget. Each
    full epoch includes all of a source's documents. For the fractional epoch, documents are sampled
    in seeded random order until the target is met, to within half a document.

    Adds ``size`` (word count), ``source_size``, the source's ``target`` and ``repeats``. Null text has
    size 0, and a null source is treated like any other. Sources without a positive weight are not
    sampled, and multiple weights for a source are summed. Within a source, rows with the same id
    (including null) are counted individually but sampled together. Empty input gives empty output.
    """
    if budget < 0 or max_epochs <= 0:
        raise ValueError(
            "the budget must not be negative, and max_epochs must be positive"
        )
    sample_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit("mix"), F.lit(seed), "doc_id"), 64 - _DRAW_BITS
    )
    df = stash_columns(
        docs, key=_source_key(), size=word_count(F.col("text")), draw=sample_hash
    )
    doc_sizes = materialize(df.select("key", "size", "draw"))
    targets = water_fill(_weighted_sources(doc_sizes, weights), budget, max_epochs)
    planned = join_lookup(df, _plan_epochs(targets, doc_sizes), ["key"])
    planned = planned.withColumn("repeats", F.expr("epochs + int(draw <= last_draw)"))
    return restore_columns(planned, docs, "size", "source_size", "target", "repeats")


def sample_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 1,
) -> DataFrame:
    """Return each row, with all its columns, repeated as many times as :func:`mix_sources` specifies."""
    df = stash_columns(
        docs, **{name: F.col(name) for name in ("doc_id", "source", "text")}
    )
    mixed = mix_sources(df, weights, budget, max_epochs, seed).filter("repeats > 0")
    return restore_columns(mixed.selectExpr("*", "explode(sequence(1, repeats))"), docs)


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target`` word count, computed from its ``weight`` and ``source_size``.

    The water level is the number of words per unit of weight. Each iteration clamps the sources that
    have reached their cap and redistributes the remaining budget, until no more sources are clamped.
    """
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    level, n_uncapped = 0.0, None
    while True:
        is_uncapped = (weight > 0) & (weight * level < cap)
        totals = sources.agg(
            F.count_if(is_uncapped).alias("n_open"),
            F.sum("source_size").alias("size"),
            F.sum(F.when(is_uncapped, weight)).alias("open_weight"),
            F.sum(F.when((weight > 0) & ~is_uncapped, cap).otherwise(0.0)).alias(
                "clamped"
            ),
        ).first()
        if totals.n_open in (0, n_uncapped):
            return sources.withColumn("target", F.least(cap, weight * level))
        level = max(level, (budget * totals.size - totals.clamped) / totals.open_weight)
        n_uncapped = totals.n_open


def _source_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return F.struct(F.col("source").alias("source"))


def _weighted_sources(doc_sizes: DataFrame, weights: DataFrame) -> DataFrame:
    valid_weights = weights.select(
        _source_key().alias("key"), F.col("weight").cast("double")
    )
    valid_weights = (
        valid_weights.filter("weight > 0 AND weight < double('inf')")
        .groupBy("key")
        .agg(F.sum("weight").alias("weight"))
    )
    sources = doc_sizes.groupBy("key").agg(
        F.expr("sum(size) AS source_size"), F.expr("ceil(sqrt(count(*))) AS n_blocks")
    )
    return materialize(
        sources.join(valid_weights, "key", "left").fillna({"weight": 0.0})
    )


def _plan_epochs(targets: DataFrame, doc_sizes: DataFrame) -> DataFrame:
    """Compute each source's full ``epochs`` and ``last_draw``, the inclusive hash cutoff for one extra repeat.

    A source's n documents are bucketed by sampling hash into sqrt(n) blocks. Block totals identify the
    block where the target is met, and only that block is sorted, so no window partition holds a whole source.
    """
    sources = targets.withColumn(
        "epochs", F.expr("coalesce(floor(try_divide(target, source_size)), 0)")
    )
    remainders = sources.selectExpr(
        "key", "n_blocks", "target - epochs * source_size AS wanted"
    )
    bucketed = join_lookup(doc_sizes, remainders, ["key"]).withColumn(
        "block", F.expr(f"floor(draw / {2**_DRAW_BITS} * n_blocks)")
    )

    blocks = _with_word_offset(bucketed, "block").filter(
        "before < wanted AND wanted <= before + size"
    )
    cutoff_blocks = blocks.selectExpr("key", "block", "wanted - before AS wanted")
    hash_offsets = _with_word_offset(
        join_lookup(bucketed.drop("wanted"), cutoff_blocks, ["key", "block"]), "draw"
    )
    cutoff_expr = "coalesce(max(draw) FILTER (WHERE before + size / 2 < wanted), min(draw) - 1) AS last_draw"
    plan = sources.join(
        hash_offsets.groupBy("key").agg(F.expr(cutoff_expr)), "key", "left"
    )
    return plan.selectExpr(
        "key", "source_size", "target", "epochs", "coalesce(last_draw, -1) AS last_draw"
    )


def _with_word_offset(df: DataFrame, order_col: str) -> DataFrame:
    totals = df.groupBy("key", "wanted", order_col).agg(F.sum("size").alias("size"))
    return totals.withColumn(
        "before",
        F.sum("size").over(Window.partitionBy("key").orderBy(order_col))
        - F.col("size"),
    )
