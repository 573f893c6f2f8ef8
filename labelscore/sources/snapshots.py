"""A table that is merged into by appending batches.

Each merge writes its own batch and nothing else.  Which rows are current is
decided when the table is read, so batches may come in any order or twice.
``compact`` now and then writes what is current to a new folder, and later
batches go there.  A marker names the folder in use, so a compaction that dies
half way leaves the table as it was.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


class MergedTable:
    """The table under ``root``.  ``merged`` gives the current rows out of all
    appended ones; ``compacted`` what a compaction keeps, by default the same.

    Any number of merges may run at once, but none during a compaction."""

    def __init__(self, spark: SparkSession, root: str, merged: Callable[[DataFrame], DataFrame], compacted: Callable[[DataFrame], DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.merged = merged
        self.compacted = compacted or merged

    def _names(self, folder: str) -> list[str]:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []

    def _current(self) -> str:
        """The folder in use, named by the number of compactions."""
        return max((n for n in self._names(f"{self.root}/_commits") if n.startswith("v")), default="v00000000")

    def append(self, batch: DataFrame) -> None:
        batch.write.mode("append").parquet(f"{self.root}/{self._current()}")

    def _rows(self) -> DataFrame | None:
        folder = f"{self.root}/{self._current()}"
        return self.spark.read.parquet(folder) if any(n.endswith(".parquet") for n in self._names(folder)) else None

    def read(self) -> DataFrame | None:
        """The current rows; None before the first merge."""
        rows = self._rows()
        return None if rows is None else self.merged(rows)

    def compact(self) -> None:
        rows = self._rows()
        if rows is None:
            return
        # a compaction that died left its own folder behind, which nothing reads
        following = f"v{int(self._current()[1:9]) + 1:08d}-{uuid.uuid4().hex[:12]}"
        self.compacted(rows).write.parquet(f"{self.root}/{following}")
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/_commits/{following}")
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).create(path, False).close()
