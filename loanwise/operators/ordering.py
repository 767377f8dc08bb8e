"""Ordered running totals and exact order statistics without a global sort.

A window ordered over a whole group runs in a single task. For scores in
[0, 1] we instead cut the value range into ``buckets`` slices: rows are
ranked inside their (group, slice) partition, each slice's total is taken
from a small per-slice aggregate, and the running offset of every slice comes
from a window over at most ``buckets`` rows per group. The result is exact for
any value; values outside [0, 1] land in the edge slices and are still
ordered correctly, only less evenly spread.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 4096
_B = "__slice"


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str],
                   how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL; keeps the left keys."""
    if not keys:
        raise ValueError("null_safe_join needs at least one key")
    renamed = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c)
                             for c in right.columns])
    cond = reduce(lambda a, b: a & b,
                  [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys])
    out = left.join(renamed, cond, how)
    return out.drop(*[f"__r_{k}" for k in keys])


BROADCAST_ROW_LIMIT = 100_000


def join_small(big: DataFrame, small: DataFrame, keys: list[str], how: str = "inner",
               row_limit: int = BROADCAST_ROW_LIMIT, cache: bool = False) -> DataFrame:
    """Join ``small`` onto ``big`` on few-valued keys (NULL matching NULL).

    Joining on a key with few values would send every row of a popular
    value to one task, so the small side is broadcast, but only after its
    row count is checked against ``row_limit``. Beyond that the keys are
    many, the rows spread over them, and a plain join (with AQE's skew
    handling) is used instead.

    ``cache`` keeps a small side that is costly to compute for the rest of the
    session, so that the count and the join read it once. Jobs that run again
    and again leave it off, or their cached frames would pile up."""
    counted = small.persist() if cache else small
    if counted.count() <= row_limit:
        return null_safe_join(big, F.broadcast(counted), keys, how)
    if cache:
        counted.unpersist()
    return null_safe_join(big, small, keys, how)


def _slice(col: Column, buckets: int, descending: bool) -> Column:
    raw = F.least(F.greatest(F.floor(col * F.lit(float(buckets))), F.lit(0)),
                  F.lit(buckets - 1)).cast("int")
    return (F.lit(buckets - 1) - raw).cast("int") if descending else raw


def running_totals(df: DataFrame, group_cols: list[str], order_col: str,
                   value_cols: list[str], descending: bool = False,
                   buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """For a frame with one row per (group, order value), add ``cum_<v>``:
    the total of ``v`` over the group's rows whose order value is at or
    before this row's (ascending, or descending when asked)."""
    staged = df.withColumn(_B, _slice(F.col(order_col), buckets, descending))
    totals = staged.groupBy(*group_cols, _B).agg(
        *[F.sum(v).alias(f"__t_{v}") for v in value_cols])
    before = Window.partitionBy(*group_cols).orderBy(_B).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(*group_cols, _B, *[
        F.coalesce(F.sum(f"__t_{v}").over(before), F.lit(0)).alias(f"__o_{v}")
        for v in value_cols])
    order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    upto = Window.partitionBy(*group_cols, _B).orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    within = staged.select("*", *[F.sum(v).over(upto).alias(f"__w_{v}") for v in value_cols])
    joined = null_safe_join(within, offsets, [*group_cols, _B])
    return joined.select(*df.columns, *[
        (F.col(f"__o_{v}") + F.col(f"__w_{v}")).alias(f"cum_{v}") for v in value_cols])


def numpy_levels(start: float, stop: float, num: int) -> list[float]:
    """Evenly spaced levels computed the way numpy.linspace does."""
    step = (stop - start) / (num - 1)
    levels = [start + i * step for i in range(num)]
    levels[-1] = stop
    return levels


def _lerp(a: Column, b: Column, t: Column) -> Column:
    """Linear interpolation in the form NumPy uses, for last-bit agreement."""
    diff = b - a
    return F.when(t >= 0.5, b - diff * (F.lit(1.0) - t)).otherwise(a + diff * t)


def exact_quantiles(df: DataFrame, group_cols: list[str], value_col: str,
                    levels: list[float], buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Interpolated quantiles per group, as numpy.quantile's default method:
    position (n - 1) q over all rows, repeats included, counting from 0.

    Returns (group..., q, v, n, distinct_values). Only the order statistics
    that some level needs are located, via the sliced running counts, so no
    task ever holds more than one slice of one group.
    """
    counts = df.filter(F.col(value_col).isNotNull()).groupBy(*group_cols, value_col).agg(
        F.count(F.lit(1)).alias("cnt"))
    staged = counts.withColumn(_B, _slice(F.col(value_col), buckets, False))
    totals = staged.groupBy(*group_cols, _B).agg(F.sum("cnt").alias("__t"),
                                                  F.count(F.lit(1)).alias("__d"))
    before = Window.partitionBy(*group_cols).orderBy(_B).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(*group_cols, _B, "__t", "__d",
                            F.coalesce(F.sum("__t").over(before), F.lit(0)).alias("__o"))
    sizes = totals.groupBy(*group_cols).agg(F.sum("__t").alias("n"),
                                            F.sum("__d").alias("distinct_values"))
    lv = F.array(*[F.lit(float(q)) for q in levels])
    wanted = (sizes.select(*group_cols, "n", "distinct_values", F.explode(lv).alias("q"))
              .withColumn("__pos", (F.col("n") - 1).cast("double") * F.col("q"))
              .withColumn("__lo", F.floor("__pos").cast("long"))
              .withColumn("__hi", F.ceil("__pos").cast("long"))
              .withColumn("__t_frac", F.col("__pos") - F.col("__lo")))
    needles = wanted.select(*group_cols, F.explode(F.array_distinct(
        F.array("__lo", "__hi"))).alias("__idx")).distinct()
    # Place each needed index in its slice: order slice starts and needles by
    # position within the group and carry the last slice seen forward.
    marks = (offsets.select(*group_cols, F.col("__o").alias("__at"), F.col(_B), F.lit(0).alias("__kind"))
             .unionByName(needles.select(*group_cols, F.col("__idx").alias("__at"),
                                         F.lit(None).cast("int").alias(_B), F.lit(1).alias("__kind"))))
    carry = Window.partitionBy(*group_cols).orderBy("__at", "__kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    placed = (marks.withColumn("__slice_of", F.last(_B, ignorenulls=True).over(carry))
              .filter(F.col("__kind") == 1)
              .select(*group_cols, F.col("__at").alias("__idx"), F.col("__slice_of").alias(_B)))
    upto = Window.partitionBy(*group_cols, _B).orderBy(value_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = staged.withColumn("__w", F.sum("cnt").over(upto))
    ranked = null_safe_join(ranked, offsets.select(*group_cols, _B, "__o"), [*group_cols, _B])
    ranked = ranked.withColumn("__end", F.col("__o") + F.col("__w"))
    hits = (null_safe_join(ranked, placed, [*group_cols, _B])
            .filter((F.col("__idx") >= F.col("__end") - F.col("cnt")) & (F.col("__idx") < F.col("__end")))
            .select(*group_cols, "__idx", F.col(value_col).alias("__v")))
    lo = hits.select(*group_cols, F.col("__idx").alias("__lo"), F.col("__v").alias("__a"))
    hi = hits.select(*group_cols, F.col("__idx").alias("__hi"), F.col("__v").alias("__b"))
    out = null_safe_join(null_safe_join(wanted, lo, [*group_cols, "__lo"]), hi, [*group_cols, "__hi"])
    return out.select(*group_cols, "q", _lerp(F.col("__a"), F.col("__b"), F.col("__t_frac")).alias("v"),
                      "n", "distinct_values")
