"""Base class for streaming jobs, with support for replaying a stored table as a stream."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wickline.schemas import TABLE_SCHEMAS
from wickline.sources.files import SharedPath
from wickline.workspace import create_scratch_dir


class StreamJob(ABC):
    """Reads one input table as a stream and stores its results and checkpoint under ``output``.

    After a restart, Spark may redeliver the last micro-batch with the same batch ID, so ``process``
    must be idempotent.
    """

    input_table: ClassVar[str]
    arrival_time: ClassVar[str]

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored result."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current stored result."""

    def start(
        self, landing: str, every: str | None = None, most_files: int | None = None
    ) -> StreamingQuery:
        """Start streaming the files under ``landing``, resuming from the last checkpoint.

        ``every`` sets a processing-time trigger, such as ``"1 minute"``. Without it, the query stops
        after processing the available files. ``most_files`` limits the number of files per micro-batch.
        """
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[self.input_table]).option(
            "recursiveFileLookup", True
        )
        if most_files:
            reader = reader.option("maxFilesPerTrigger", most_files)
        writer = reader.parquet(landing).writeStream.option(
            "checkpointLocation", f"{self.output}/offsets"
        )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return writer.foreachBatch(self.process).trigger(**trigger).start()

    def replay(self, df: DataFrame, n_batches: int = 3) -> DataFrame:
        """Replay a stored table through a new job in arrival order and return the result.

        The rows are delivered unchanged in batches of roughly equal size, and the query is stopped
        and restarted between batches.
        """
        scratch_dir = create_scratch_dir(self.spark, "replay")
        quantiles = ", ".join(f"{i}D / {n_batches}" for i in range(1, n_batches + 1))
        cutoffs_df = df.selectExpr(
            f"CAST(percentile_approx({self.arrival_time}, array({quantiles}), 1000) AS ARRAY<STRING>)"
        )
        after_cutoff_exprs = [
            f"int({self.arrival_time} > TIMESTAMP_NTZ '{cutoff}')"
            for cutoff in cutoffs_df.first()[0] or []
        ]
        batched_df = df.selectExpr(
            "*", f"{' + '.join(['0', *after_cutoff_exprs])} AS wave"
        )
        batched_df.write.partitionBy("wave").parquet(f"{scratch_dir}/waiting")
        for i in range(n_batches + 1):
            staging_path = SharedPath(self.spark, f"{scratch_dir}/waiting/wave={i}")
            if staging_path.exists():
                staging_path.move_to(f"{scratch_dir}/landed/wave-{i}")
                self.start(f"{scratch_dir}/landed").awaitTermination()
        return self.result()
