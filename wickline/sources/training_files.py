"""Read and write training sets as headerless CSV, with the label first and then the features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.sources.files import is_write_complete
from wickline.sources.stores import restore_empty_partition_values


def write_training_files(
    df: DataFrame,
    path: str,
    n_features: int,
    apart_by: Sequence[str] = ("split",),
    order_by: Sequence[str] = (),
    force: bool = False,
) -> bool:
    """Write ``label`` and ``inputs`` as CSV partitioned by ``apart_by``. Return ``False`` if the write was skipped.

    Complete output is kept unless ``force`` is set; partial output from an interrupted write is overwritten.
    With ``order_by``, each partition is sorted across its files in file name order. Range
    partitioning lets many tasks write a long series in parallel.
    """
    if not force and is_write_complete(df.sparkSession, path):
        return False
    if order_by:
        df = df.repartitionByRange(*apart_by, *order_by).sortWithinPartitions(
            *apart_by, *order_by
        )
    flattened_df = df.selectExpr(
        *apart_by, "label", *(f"inputs[{i}] AS input_{i}" for i in range(n_features))
    )
    flattened_df.write.partitionBy(*apart_by).mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).csv(path)
    return True


def read_training_files(
    spark: SparkSession,
    path: str,
    n_features: int,
    apart_by: Sequence[str] = ("split",),
    n_labels: int = 1,
) -> DataFrame:
    """Read training CSVs into the ``apart_by`` columns, ``label`` and ``inputs``, failing on a wrong field count.

    ``label`` is an array when ``n_labels`` is greater than 1.
    """
    label_cols = [f"label_{i}" for i in range(n_labels)]
    input_cols = [f"input_{i}" for i in range(n_features)]
    schema_fields = [f"{name} DOUBLE" for name in label_cols + input_cols] + [
        f"{name} STRING" for name in apart_by
    ]
    csv_df = spark.read.schema(", ".join(schema_fields)).csv(
        path, header=False, mode="FAILFAST"
    )
    label = F.array(*label_cols) if n_labels > 1 else F.col(label_cols[0])
    return restore_empty_partition_values(csv_df, apart_by).select(
        *apart_by, label.alias("label"), F.array(*input_cols).alias("inputs")
    )
