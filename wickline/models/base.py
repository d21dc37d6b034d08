"""Base classes and shared training utilities for models and learners."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.functions.numeric import quoted
from wickline.operators.lookup import can_broadcast
from wickline.operators.moments import arrow_to_matrix
from wickline.sources.files import SharedPath
from wickline.workspace import materialize

METADATA_FILE = "model.json"


class Model(ABC):
    """A fitted model of type ``kind`` that takes ``width`` inputs. Scoring is deterministic."""

    kind: str
    width: int

    @abstractmethod
    def transform(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add a prediction column computed from ``inputs``. An input width mismatch fails the job."""

    @abstractmethod
    def sizes(self) -> dict:
        """Return the model dimensions to store in its metadata."""

    @abstractmethod
    def _save_parameters(self, spark: SparkSession, folder: str) -> None: ...

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the parameters, then the metadata file that marks the folder as a complete model."""
        self._save_parameters(spark, folder)
        metadata = {"kind": self.kind, "width": self.width, **self.sizes()}
        SharedPath(spark, f"{folder}/{METADATA_FILE}").write_text(json.dumps(metadata))

    def _if_width_fits(self, value_sql: str) -> str:
        error_message = f"concat('the model takes {self.width} inputs, not ', coalesce(array_size(inputs), 0))"
        return f"IF(array_size(inputs) = {self.width}, {value_sql}, raise_error({error_message}))"


class Learner(ABC):
    """A training algorithm and its hyperparameters."""

    kind: ClassVar[str]

    @abstractmethod
    def fit(self, train_df: DataFrame, folder: str | None = None) -> Model | None:
        """Fit a model to finite rows of equal width, or return ``None`` if the input is empty.

        Iterative learners checkpoint their progress in ``folder`` and resume from there.
        """


def shuffle_into_shards(df: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Shuffle the rows into evenly sized partitions.

    A row's position depends only on its content, so training is reproducible for any input partitioning and a lost
    shard is recomputed identically. Duplicates are collapsed for the shuffle and distributed round-robin to avoid skew.
    """
    columns = [quoted(name) for name in df.columns]
    hashed = df.selectExpr("*", f"xxhash64({seed}, {', '.join(columns)}) AS _hash")
    salted = _count_row_copies(hashed).selectExpr(
        "*", f"explode(sequence(0, least(_copies, {num_shards}) - 1)) AS _turn"
    )
    sharded = salted.repartitionById(
        num_shards, F.expr(f"int((pmod(_hash, {num_shards}) + _turn) % {num_shards})")
    )
    restored = sharded.selectExpr(
        "*", f"explode(sequence(0, (_copies - _turn - 1) DIV {num_shards})) AS _copy"
    )
    shuffled = restored.selectExpr(
        *columns, "xxhash64(_hash, _copy) AS _order"
    ).sortWithinPartitions("_order")
    return shuffled.drop("_order")


def _count_row_copies(hashed: DataFrame) -> DataFrame:
    """Return distinct rows with their count in ``_copies``. If few hashes repeat, only their rows are shuffled."""

    def count_copies(df: DataFrame) -> DataFrame:
        return df.groupBy(*map(quoted, df.columns)).agg(F.expr("count(*) AS _copies"))

    duplicate_hashes = materialize(
        count_copies(hashed.select("_hash")).filter("_copies > 1").select("_hash")
    )
    if duplicate_hashes.isEmpty():
        return hashed.selectExpr("*", "1L AS _copies")
    if not can_broadcast(duplicate_hashes):
        return count_copies(hashed)
    unique_df, duplicate_df = (
        hashed.join(F.broadcast(duplicate_hashes), "_hash", how)
        for how in ("anti", "semi")
    )
    return unique_df.selectExpr("*", "1L AS _copies").unionByName(
        count_copies(duplicate_df)
    )


def shards_to_matrices(shards: DataFrame, vector_sql: str) -> RDD:
    """Convert each shard's ``vector_sql`` arrays to one matrix per Arrow batch, preserving row order."""

    def serialize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield pa.record_batch(
                {
                    "n": [len(batch)],
                    "numbers": [arrow_to_matrix(batch["vector"]).tobytes()],
                }
            )

    vectors = shards.selectExpr(f"CAST({vector_sql} AS ARRAY<DOUBLE>) AS vector")
    serialized = vectors.mapInArrow(serialize_batches, "n BIGINT, numbers BINARY")
    return serialized.rdd.map(
        lambda block: np.frombuffer(block.numbers).reshape(block.n, -1)
    )


@contextmanager
def cached(blocks: RDD) -> Iterator[RDD]:
    """Persist the blocks for repeated passes, spilling to disk if needed, and unpersist them on exit."""
    try:
        yield blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    finally:
        blocks.unpersist()
