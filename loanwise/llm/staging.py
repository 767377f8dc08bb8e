"""Intermediate tables in the shared working folder."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanwise.session import new_workspace

#: Some 30 MB in memory; larger tables are joined by a shuffle.
BROADCAST_ROWS = 1_000_000
#: Texts go to Python workers in batches of so many bytes; Spark's own limit is eight times this.
BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", "8m"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Within this context, jobs hold fewer texts at a time on both sides of the Python boundary."""
    before = spark.conf.get(BATCH_SETTING)
    spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(BATCH_SETTING, before)


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and read it back.

    Cuts the lineage: later jobs read the written files, so a lost executor
    costs a reread and not the work that led here.
    """
    spark = df.sparkSession
    path = new_workspace(spark, purpose)
    with small_batches(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(keys: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a staged table of a few narrow columns for broadcasting if it has at most so many rows."""
    return F.broadcast(keys) if keys.count() <= rows else keys


def release_memory() -> None:
    """Give freed memory of this process back to the system.

    Python workers live on after a task, and the memory pools below Python and Arrow would keep it for them.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # the GNU C library has it
    if trim:
        trim(0)
