"""A table at one fixed path that always holds the newest rows."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class LatestTable:
    """Replaces the folder at ``path`` as a whole, by writing beside it and renaming.

    While there are no rows there is no folder. What this object wrote it also
    removes. A folder that an earlier run left is moved aside to
    ``<path>-replaced-<id>`` instead, and stays for whoever runs the job.
    """

    def __init__(self, spark: SparkSession, path: str, fmt: str, options: dict):
        self.spark, self.path, self.fmt, self.options = spark, path, fmt, options
        self.is_own = False

    def _in_store(self, path: str):
        """The path and the file system it lies in, be it local or shared."""
        there = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return there, there.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _rename(self, source: str, target: str) -> None:
        there, store = self._in_store(source)
        if not store.rename(there, self._in_store(target)[0]):
            raise OSError(f"could not rename {source} to {target}")

    def exists(self) -> bool:
        there, store = self._in_store(self.path)
        return store.exists(there)

    def publish(self, rows: DataFrame) -> None:
        written = f"{self.path}-{uuid.uuid4().hex}"
        rows.write.format(self.fmt).options(**self.options).save(written)
        self.clear()
        self._rename(written, self.path)
        self.is_own = True

    def clear(self) -> None:
        if not self.exists():
            return
        if self.is_own:
            there, store = self._in_store(self.path)
            store.delete(there, True)
        else:
            self._rename(self.path, f"{self.path}-replaced-{uuid.uuid4().hex}")
