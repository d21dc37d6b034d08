"""Helpers for small control files and directory listings on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


class SharedPath:
    """A path accessible from all nodes: HDFS, an object store, or the local disk in local mode."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = self._java_class("Path")(location)
        self._fs = self._path.getFileSystem(self._hadoop_conf)

    def _java_class(self, name: str):
        return getattr(self.spark.sparkContext._jvm, f"org.apache.hadoop.fs.{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._fs.getFileStatus(self._path).getLen()

    def child_names(self) -> list[str]:
        """Return the names of this directory's entries, or an empty list if it does not exist."""
        return (
            [entry.getPath().getName() for entry in self._fs.listStatus(self._path)]
            if self.exists()
            else []
        )

    def walk(self) -> Iterator[tuple[str, int]]:
        """Recursively yield each file's relative path and size. If this path is a file, the relative path is empty."""
        prefix_len = len(self._fs.makeQualified(self._path).toString())
        pending = [self._path]
        while pending:
            for entry in self._fs.listStatus(pending.pop()):
                if entry.isDirectory():
                    pending.append(entry.getPath())
                else:
                    yield entry.getPath().toString()[prefix_len:], entry.getLen()

    def read_text(self) -> str | None:
        """Return the contents of a small file, or ``None`` if it does not exist."""
        if not self.exists():
            return None
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write to a temporary file in the same directory and rename it, so readers never see a partial write."""
        temp_path = self._java_class("Path")(
            self._path.getParent(), f".{uuid.uuid4().hex}.draft"
        )
        stream = self._fs.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        rename_enum = self._java_class("Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = self._java_class("FileContext").getFileContext(
            self._fs.getUri(), self._hadoop_conf
        )
        context.rename(temp_path, self._path, options)

    def claim(self, definition: str) -> None:
        """Record the directory's build settings in this file, or raise ``ValueError`` if the stored ones differ."""
        if not self.exists():
            self.write_text(definition)
        elif self.read_text() != definition:
            raise ValueError(
                f"{self.location} shows that the folder was built with other settings; use a new one"
            )

    def move_to(self, location: str) -> None:
        """Move this file or directory to ``location``, which must not already exist."""
        target = SharedPath(self.spark, location)
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot move {self.location} to {location}")

    def new_temporary_folder(self, prefix: str) -> str:
        """Create a uniquely named subdirectory. Only the subdirectory is deleted when the application exits."""
        temp_dir = SharedPath(
            self.spark, f"{self.location}/{prefix}-{uuid.uuid4().hex}"
        )
        self._fs.mkdirs(temp_dir._path)
        self._fs.deleteOnExit(temp_dir._path)
        return temp_dir.location


def is_write_complete(spark: SparkSession, output_dir: str) -> bool:
    """Return whether the directory has the ``_SUCCESS`` marker of a completed Spark write."""
    return SharedPath(spark, f"{output_dir}/_SUCCESS").exists()


def write_report(spark: SparkSession, path: str, **counts: int) -> None:
    """Log a job's counts and save them as a JSON file alongside its output."""
    log.info("%s: %s", path, counts)
    SharedPath(spark, path).write_text(json.dumps(counts))
