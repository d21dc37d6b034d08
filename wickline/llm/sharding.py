"""Shuffle rows into equal-sized shards with a two-pass external shuffle, in pure Spark SQL.

The first pass assigns rows to buckets that fit in memory, using a seeded hash. The second pass applies
a Fisher-Yates shuffle within each bucket. Concatenating the buckets gives a uniformly random permutation
of all rows, which is split into shards. Rows cross the network once, and all randomness is derived from
hashes, so task retries are deterministic.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions.fence import pushdown_barrier
from wickline.llm.frames import positional_column_names, stash_columns, restore_columns

_COPIES_PER_RUN = 65_536


def shuffle_into_shards(
    docs: DataFrame,
    n_shards: int,
    seed: int = 1,
    bucket_bytes: int = 8 << 20,
    bucket_rows: int = 2048,
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, the row's contiguous zero-based index within its shard.

    Shard row counts differ by at most one. On average, a bucket holds at most ``bucket_bytes``
    of ``text`` and ``bucket_rows`` rows. The order depends on the rows, these sizes and the seed,
    but not on the input partitioning. Identical texts are shuffled independently.

    All rows are preserved, including those with null or empty values. If ``doc_id`` is not unique, as in
    an upsampled mix, rows are first disambiguated by content hash and copy index, which costs a second
    shuffle. With fewer rows than shards, some shards are empty. Empty input produces empty output.
    """
    if min(n_shards, bucket_bytes, bucket_rows) < 1:
        raise ValueError("the number of shards and the bucket sizes must be positive")
    id_stats = docs.groupBy("doc_id").agg(
        F.expr("count(*) AS n"), F.expr("sum(octet_length(text)) AS bytes")
    )
    n_rows, n_ids, n_bytes = (
        total or 0
        for total in id_stats.selectExpr("sum(n)", "count(*)", "sum(bytes)").first()
    )
    n_buckets = max(
        math.ceil(n_bytes / bucket_bytes), math.ceil(n_rows / bucket_rows), n_shards
    )

    df = (
        stash_columns(docs, identity=F.col("doc_id"))
        if n_ids == n_rows
        else _assign_row_identities(docs)
    )
    df = df.withColumn("ticket", F.xxhash64(F.lit("scatter"), F.lit(seed), "identity"))
    df = df.withColumn("bucket", F.pmod("ticket", F.lit(n_buckets)))

    index_in_bucket = (
        F.row_number().over(Window.partitionBy("bucket").orderBy("ticket", "identity"))
        - 1
    )
    permutations = fisher_yates(
        _bucket_extents(df, n_buckets).repartition("bucket"), seed
    )
    # Both sides are already partitioned by bucket, so the join needs no additional shuffle.
    shuffled = df.withColumn("arrival", index_in_bucket).join(
        permutations.hint("merge"), "bucket"
    )
    shuffled = shuffled.selectExpr(
        *positional_column_names(docs), "start + places[arrival] AS position"
    )
    shuffled = shuffled.withColumn(
        "shard", F.expr(f"int(position * {n_shards} DIV {max(n_rows, 1)})")
    )
    shuffled = shuffled.withColumn(
        "slot",
        F.expr(f"position - (shard * {n_rows}L + {n_shards - 1}) DIV {n_shards}"),
    )
    return restore_columns(shuffled, docs, "shard", "slot")


def write_shards(sharded: DataFrame, output_dir: str) -> DataFrame:
    """Write Parquet to a new directory, partitioned by shard with each file sorted by slot, and read it back."""
    writer = sharded.sortWithinPartitions("shard", "slot").write.option(
        "compression", "zstd"
    )
    writer.partitionBy("shard").parquet(output_dir)
    return (
        sharded.sparkSession.read.schema(sharded.schema)
        .parquet(output_dir)
        .to(sharded.schema.toNullable())
    )


def fisher_yates(buckets: DataFrame, seed: int) -> DataFrame:
    """Add ``places``, the final index of each of a bucket's ``n`` elements after a Fisher-Yates shuffle.

    Step i swaps the element at index i with the one at a random index up to i. SQL cannot swap in place,
    so the same permutation is derived from the list of swaps (Shun et al., "Sequential Random Permutation,
    List Contraction and Tree Contraction are Highly Parallel", 2015). Step i moves element i to its swap
    target. The next step k that writes to that index moves it to index k, the first later step m that
    targets k moves it to m, and so on. Pointer doubling resolves all these chains in log n passes.
    """
    swap_target = f"pmod(xxhash64('swap', {seed}, bucket, step), step + 1)"
    stages = {
        # Each element of `touches` packs an index and a step that writes to it, so it sorts by index, then step.
        "touches": f"""sort_array(array_union(
            transform(sequence(0L, n - 1), step -> {swap_target} * n + step),
            transform(sequence(0L, n - 1), step -> step * n + step)))""",
        "moves": """transform(touches, (touch, i) -> struct(
            int(touch % n) AS step,
            int(touch DIV n) AS place,
            IF(get(touches, i + 1) DIV n = touch DIV n, int(get(touches, i + 1) % n), NULL) AS next_step))""",
        "chain_ends": """aggregate(
            sequence(0, int(log2(n))),
            transform(filter(moves, move -> move.step = move.place), move -> coalesce(move.next_step, move.place)),
            (hops, pass) -> transform(hops, hop -> hops[hop]))""",
        "places": f"""transform(
            sort_array(filter(moves, move -> move.place = {swap_target.replace("step", "bigint(move.step)")})),
            move -> coalesce(chain_ends[move.next_step], move.place))""",
    }
    shuffled = buckets
    for name, sql in stages.items():
        shuffled = shuffled.selectExpr("*", pushdown_barrier({name: sql}))
    return shuffled.select(*buckets.columns, "places")


def _assign_row_identities(docs: DataFrame) -> DataFrame:
    """Stash the columns and add a unique ``identity``. Duplicates are pre-aggregated and shuffled as one row."""
    columns = positional_column_names(docs)
    counted = stash_columns(docs).groupBy(*columns).agg(F.expr("count(*) AS copies"))
    runs = counted.selectExpr(
        "*",
        f"xxhash64(to_json(struct({', '.join(columns)}))) AS content",
        f"explode(sequence(0L, copies - 1, {_COPIES_PER_RUN})) AS run",
    )
    copies = runs.selectExpr(
        "*",
        f"explode(sequence(run, least(run + {_COPIES_PER_RUN}, copies) - 1)) AS copy",
    )
    return copies.selectExpr(*columns, "struct(content, copy) AS identity")


def _bucket_extents(df: DataFrame, n_buckets: int) -> DataFrame:
    """Return each non-empty bucket's row count ``n`` and global ``start`` offset, using a two-level prefix sum."""
    buckets = df.groupBy("bucket").agg(F.expr("count(*) AS n"))
    buckets = buckets.withColumn("block", F.expr(f"bucket DIV {math.isqrt(n_buckets)}"))
    blocks = buckets.groupBy("block").agg(F.expr("sum(n) AS n"))
    blocks = blocks.selectExpr(
        "block", "sum(n) OVER (ORDER BY block) - n AS block_start"
    )
    start_sql = (
        "block_start + sum(n) OVER (PARTITION BY block ORDER BY bucket) - n AS start"
    )
    return buckets.join(blocks, "block").selectExpr("bucket", "n", start_sql)
