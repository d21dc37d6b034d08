"""Intermediate data, kept in the shared folder named by ``spark.checkpoint.dir``.

Lineage is cut only at data in that folder, so whatever a lost executor held can be computed again.
"""

from __future__ import annotations

import gc
import re
import tempfile
import threading
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from wickline.sources.files import SharedPath

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"
_aqe_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``. Only local mode may leave that unset."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if not configured_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="wickline-"))
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` and truncate its lineage. Use this for results read by several downstream steps."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_preserving_partitioning(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but preserve the output partitioning for downstream steps.

    Checkpointing an adaptive plan loses that metadata, so AQE is disabled session-wide while this job runs.
    """
    conf = df.sparkSession.conf
    with _aqe_lock:
        previous_aqe_setting = conf.get(_AQE_ENABLED_KEY)
        conf.set(_AQE_ENABLED_KEY, False)
        try:
            return materialize(df)
        finally:
            conf.set(_AQE_ENABLED_KEY, previous_aqe_setting)


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty temporary directory on shared storage that lasts until the application exits."""
    return SharedPath(spark, get_checkpoint_dir(spark)).new_temporary_folder(purpose)


def trigger_cleanup(spark: SparkSession) -> None:
    """Run Python and JVM garbage collection so Spark removes unreferenced shuffle files and, if enabled, checkpoints.

    Spark only detects them after a GC, which a mostly idle application may not run for 30 minutes.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def run_concurrently(
    spark: SparkSession, func: Callable, items: Iterable, max_workers: int = 4
) -> list:
    """Call ``func`` on each item in a thread pool, so that one job's short stages do not leave executors idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
