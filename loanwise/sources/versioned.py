"""Versioned tables: immutable versions plus a log naming the complete ones.

Parquet and CSV folders cannot be updated in place, and deleting files under
a path that came from a caller is not this library's business. A versioned
table therefore writes each new state to ``<root>/data/version=<n>`` and,
only after that write has committed, appends one row to ``<root>/log``.
Readers take the highest logged version, so a failed write leaves the
previous version readable, and an empty state is a logged version with no
rows. One writer at a time is assumed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LOG_SCHEMA = "version bigint, rows bigint, published_at timestamp_ntz, note string"


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet",
                 options: dict | None = None, schema: StructType | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.options = dict(options or {})
        self.schema = schema

    @property
    def log_path(self) -> str:
        return f"{self.root}/log"

    def version_path(self, version: int) -> str:
        return f"{self.root}/data/version={version}"

    def log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)
        except AnalysisException:
            return None

    def latest(self) -> tuple[int, int] | None:
        """(version, rows) of the newest complete version, or None."""
        log = self.log()
        if log is None:
            return None
        row = log.orderBy(F.col("version").desc()).select("version", "rows").first()
        return None if row is None else (int(row["version"]), int(row["rows"]))

    def publish(self, df: DataFrame, rows: int | None = None, note: str = "") -> int:
        """Write ``df`` as the next version and log it; returns the version.

        ``rows`` may be passed when the caller already knows it. An empty
        state is written too: one file without rows, but with its header."""
        current = self.latest()
        version = 1 if current is None else current[0] + 1
        cached = df.persist() if rows is None else None
        try:
            rows = df.count() if rows is None else rows
            state = df if rows else self.spark.createDataFrame([], df.schema)
            writer = state.write.format(self.fmt).options(**self.options).mode("errorifexists")
            writer.save(self.version_path(version))
        finally:
            if cached is not None:
                cached.unpersist()
        entry = self.spark.createDataFrame(
            [(version, rows, dt.datetime.now(), note)], LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(self.log_path)
        return version

    def read(self, version: int | None = None) -> DataFrame | None:
        """The given or newest complete version; None when nothing is logged."""
        if version is None:
            current = self.latest()
            if current is None:
                return None
            version, rows = current
        else:
            rows = 1
        if rows == 0:
            if self.schema is None:
                return None
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read.format(self.fmt).options(**self.options)
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.load(self.version_path(version))

    def latest_path(self) -> str | None:
        """Folder of the newest version, or None when it is empty or absent."""
        current = self.latest()
        if current is None or current[1] == 0:
            return None
        return self.version_path(current[0])
