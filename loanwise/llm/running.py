"""Running totals within groups of any size."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanwise.llm.staging import staged


def with_running(rows: DataFrame, key: str, order: list[Column], **totals: tuple[Callable[[Column], Column], Column]) -> DataFrame:
    """Add columns that total a value over the rows of the same ``key`` up to the present one, in ``order``.

    Each total is ``F.sum`` or ``F.bit_xor`` with the value. The rows are sorted
    into slices that each lie in one partition, so a group that fills many
    partitions is totalled by as many tasks. Rows that tie in ``order`` come in
    any order; the result is written to the shared folder, so it stays the same.
    """
    joined = {F.sum: lambda a, b: a + b, F.bit_xor: lambda a, b: a.bitwiseXOR(b)}
    valued = rows.select("*", *(value.alias(f"_{name}") for name, (_, value) in totals.items()))
    sliced = staged(valued.repartitionByRange(key, *order).withColumn("_slice", F.spark_partition_id()), "sorted-rows")
    slices = sliced.groupBy(key, "_slice").agg(*(total(f"_{name}").alias(f"_{name}") for name, (total, _) in totals.items()))
    before = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    # Only groups that go on from one slice to the next have anything before: at most one for each slice.
    carried = slices.select(key, "_slice", *(total(f"_{name}").over(before).alias(f"_{name}_before") for name, (total, _) in totals.items())).where(
        reduce(lambda a, b: a | b, (F.col(f"_{name}_before").isNotNull() for name in totals)))
    within = Window.partitionBy("_slice", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return sliced.select("*", *(total(f"_{name}").over(within).alias(name) for name, (total, _) in totals.items())).join(
        F.broadcast(carried), [key, "_slice"], "left").select(
        *rows.columns, *(joined[total](F.col(name), F.coalesce(f"_{name}_before", F.lit(0))).alias(name) for name, (total, _) in totals.items()))
