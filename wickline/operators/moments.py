"""Means and co-moments of a vector column: the sufficient statistics for correlation and least squares.

Each task pre-aggregates its rows into one small matrix per group, so only those matrices are
shuffled, regardless of group size. A two-level tree aggregation merges them, so no single task
receives every partial result. Partial results are centred and merged pairwise (Chan, Golub and
LeVeque, 1979), which is numerically stable for columns of very different scale and gives a
constant column a scatter of exactly zero.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructType

from wickline.functions.numeric import quoted

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_BUFFERED_GROUPS_PER_TASK = 10_000
_TASKS_MERGED_FIRST = 512
# Relative cutoff below which singular values of the input correlation matrix are treated as rounding noise.
_RANK_TOLERANCE = 1e-13


class Moments:
    """Row count ``n``, column means and ``scatter`` matrix (sums of centred products) of a set of rows."""

    def __init__(self, n: int, mean: np.ndarray, scatter: np.ndarray):
        self.n, self.mean, self.scatter = n, mean, scatter

    @classmethod
    def of(cls, matrix: np.ndarray) -> Moments:
        mean = matrix[0] + (matrix - matrix[0]).mean(axis=0)
        centred = matrix - mean
        return cls(len(matrix), mean, centred.T @ centred)

    @classmethod
    def from_record(cls, record: Mapping) -> Moments:
        mean = np.array(record["mean"])
        return cls(
            record["n"], mean, np.reshape(record["scatter"], (len(mean), len(mean)))
        )

    def to_record(self) -> dict:
        return {"n": self.n, "mean": self.mean, "scatter": self.scatter.ravel()}

    def merge(self, other: Moments) -> Moments:
        """Return the combined moments of both sets of rows."""
        other_weight = other.n / (self.n + other.n)
        delta = other.mean - self.mean
        between_scatter = np.outer(delta, delta) * (self.n * other_weight)
        return Moments(
            self.n + other.n,
            self.mean + delta * other_weight,
            self.scatter + other.scatter + between_scatter,
        )

    def least_squares(self) -> np.ndarray:
        """Regress the first column on the others and return the intercept followed by the weights.

        If the system is rank deficient, return the minimum-norm solution in standardised inputs.
        """
        scale = np.sqrt(np.diag(self.scatter)[1:])
        scale[scale == 0] = 1
        correlations = self.scatter[1:, 1:] / np.outer(scale, scale)
        weights = (
            np.linalg.lstsq(
                correlations, self.scatter[1:, 0] / scale, rcond=_RANK_TOLERANCE
            )[0]
            / scale
        )
        return np.concatenate([[self.mean[0] - weights @ self.mean[1:]], weights])


def moments(
    df: DataFrame, vector_sql: str, keys: Sequence[str] = (), solve: bool = False
) -> DataFrame:
    """Compute ``n``, ``mean`` and the row-major ``scatter`` of the array ``vector_sql`` per non-empty group.

    All vectors must be finite and of equal length. If ``solve`` is set, a ``coefficients`` column
    holds the result of :meth:`Moments.least_squares`.
    """
    keys = list(keys)
    vectors_df = df.selectExpr(
        *map(quoted, keys), f"CAST({vector_sql} AS ARRAY<DOUBLE>) AS _vector"
    )
    array_type = ArrayType(DoubleType())
    partial_schema = (
        StructType(vectors_df.schema.fields[:-1])
        .add("n", LongType())
        .add("mean", array_type)
        .add("scatter", array_type)
    )
    final_schema = (
        StructType(list(partial_schema)).add("coefficients", array_type)
        if solve
        else partial_schema
    )
    partial_arrow_schema = to_arrow_schema(partial_schema)
    final_arrow_schema = to_arrow_schema(final_schema)

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for groups in _reduce_batches(batches, keys):
            records = [
                dict(zip(keys, key)) | partial.to_record()
                for key, partial in groups.items()
            ]
            yield pa.RecordBatch.from_pylist(records, partial_arrow_schema)

    def merge_partials(
        partials_df: DataFrame, group_cols: list[str], is_final: bool
    ) -> DataFrame:
        def merge_group(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            total = reduce(
                Moments.merge,
                (
                    Moments.from_record(row)
                    for batch in batches
                    for row in batch.to_pylist()
                ),
            )
            record = {
                name: value.as_py() for name, value in zip(keys, key)
            } | total.to_record()
            if solve and is_final:
                record["coefficients"] = total.least_squares()
            yield pa.RecordBatch.from_pylist(
                [record], final_arrow_schema if is_final else partial_arrow_schema
            )

        return partials_df.groupBy(*map(quoted, group_cols)).applyInArrow(
            merge_group, final_schema if is_final else partial_schema
        )

    per_task_df = vectors_df.mapInArrow(aggregate_partition, partial_schema)
    per_task_df = per_task_df.selectExpr(
        "*", f"spark_partition_id() DIV {_TASKS_MERGED_FIRST} AS _salt"
    )
    return merge_partials(
        merge_partials(per_task_df, [*keys, "_salt"], is_final=False),
        keys,
        is_final=True,
    )


def arrow_to_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _reduce_batches(
    batches: Iterable[pa.RecordBatch], keys: list[str]
) -> Iterator[dict[tuple, Moments]]:
    groups: dict[tuple, Moments] = {}
    for batch in filter(len, batches):
        for key, matrix in _split_by_key(batch, keys):
            partial = Moments.of(matrix)
            groups[key] = groups[key].merge(partial) if key in groups else partial
        if len(groups) >= _MAX_BUFFERED_GROUPS_PER_TASK:
            yield groups
            groups = {}
    if groups:
        yield groups


def _split_by_key(
    batch: pa.RecordBatch, keys: list[str]
) -> Iterator[tuple[tuple, np.ndarray]]:
    matrix = arrow_to_matrix(batch["_vector"])
    if not keys:
        yield (), matrix
        return
    indexed_keys = pa.table(
        {**{name: batch[name] for name in keys}, "_row": np.arange(len(batch))}
    )
    groups = indexed_keys.group_by(keys, use_threads=False).aggregate(
        [("_row", "list")]
    )
    for key, row_indices in zip(groups.select(keys).to_pylist(), groups["_row_list"]):
        yield tuple(key.values()), matrix[row_indices.values.to_numpy()]
