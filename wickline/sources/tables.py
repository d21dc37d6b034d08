"""Helpers to read and write Parquet tables, and to create or collect small DataFrames on the driver."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wickline.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet with the declared schema for ``table_name``, avoiding a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(path)


def load_table(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Read the input table ``input_dir/table_name.parquet``."""
    return read_table(spark, f"{input_dir}/{table_name}.parquet", table_name)


def repartition_for_parsing(raw_df: DataFrame) -> DataFrame:
    """Repartition raw text to the default parallelism if it has too few input files to use every core."""
    parallelism = raw_df.sparkSession.sparkContext.defaultParallelism
    return (
        raw_df.repartition(parallelism)
        if len(raw_df.inputFiles()) < parallelism
        else raw_df
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` and return a DataFrame that reads the written files."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which can be read without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(arrow_table, struct_type)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given schema that the optimizer can prune from joins and unions."""
    return (
        spark.range(1)
        .selectExpr(f"inline(CAST(NULL AS ARRAY<STRUCT<{schema}>>))")
        .limit(0)
    )


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect all rows to the driver. Raise ``ValueError`` rather than truncate if there are over ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"more than {max_rows} {description}")
    return rows
