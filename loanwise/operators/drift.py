"""How far the features of one group of loans have moved from another's (population stability index)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanwise.operators.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES

BINS = 10
#: A bin's share counts as this at least, so that an empty bin has a finite weight.
LEAST_SHARE = 0.0001
#: Stretches of a feature's values that are counted by tasks of their own.
SLICES = 64


def _value_counts(rows: DataFrame, is_baseline: Column) -> DataFrame:
    """Rows of both groups for each distinct value of all features, in one pass."""
    values = [F.struct(F.lit(name).alias("feature"), F.col(name).cast("double").alias("number"), F.lit(None).cast("string").alias("level"))
              for name in NUMERIC_FEATURES]
    levels = [F.struct(F.lit(name).alias("feature"), F.lit(None).cast("double").alias("number"), F.col(name).alias("level"))
              for name in CATEGORICAL_FEATURES]
    return rows.select(is_baseline.alias("baseline"), F.inline(F.array(*values, *levels))).groupBy("feature", "number", "level").agg(
        F.count_if("baseline").alias("before"), F.count_if(~F.col("baseline")).alias("now"))


def _cuts(numbers: DataFrame, baseline_rows: int) -> DataFrame:
    """Per feature the distinct values at which each tenth of the baseline rows is reached.

    A feature's values are counted up in slices, each from the total of those before it.
    """
    bounds = numbers.groupBy("feature").agg(
        F.percentile_approx("number", [i / SLICES for i in range(1, SLICES)], 10 * SLICES).alias("bounds"))
    sliced = numbers.join(F.broadcast(bounds), "feature").select(
        "feature", "number", "before", F.size(F.filter("bounds", lambda bound: bound < F.col("number"))).alias("slice"))
    earlier = Window.partitionBy("feature").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = sliced.groupBy("feature", "slice").agg(F.sum("before").alias("total")).select(
        "feature", "slice", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("earlier"))
    within = Window.partitionBy("feature", "slice").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    reached = sliced.withColumn("within", F.sum("before").over(within)).join(F.broadcast(totals), ["feature", "slice"]).select(
        "feature", "number", (F.col("earlier") + F.col("within")).alias("rows"))
    tenths = [F.min(F.when(F.col("rows") * BINS >= k * baseline_rows, F.col("number"))) for k in range(1, BINS)]
    return reached.groupBy("feature").agg(F.array_distinct(F.array_compact(F.array(*tenths))).alias("cuts"))


def feature_drift(rows: DataFrame, is_baseline: Column) -> DataFrame:
    """One row per model feature: ``feature``, the rows of both groups, and ``psi``.

    The sum over the feature's bins of ``(now - before) * ln(now / before)``, where
    these are the bin's shares of each group. Each text is a bin, and so is NULL.
    Numbers fall into tenths of the baseline; equal numbers always share a bin.
    ``psi`` is NULL when a group has no rows.
    """
    spark = rows.sparkSession
    counts = _value_counts(rows, is_baseline).checkpoint()
    before, now = counts.where(F.col("feature") == NUMERIC_FEATURES[0]).agg(
        *(F.coalesce(F.sum(name), F.lit(0)) for name in ("before", "now"))).first()
    features = spark.createDataFrame([(name, before, now) for name in NUMERIC_FEATURES + CATEGORICAL_FEATURES],
                                     "feature string, baseline_rows bigint, current_rows bigint")
    if not (before and now):
        return features.withColumn("psi", F.lit(None).cast("double"))
    numbers = counts.where("number IS NOT NULL")
    bin_number = F.when(F.col("number").isNotNull(), F.size(F.filter("cuts", lambda cut: cut < F.col("number"))))
    bins = counts.join(F.broadcast(_cuts(numbers, before)), "feature", "left").groupBy("feature", "level", bin_number.alias("bin")).agg(
        F.greatest(F.sum("before") / before, F.lit(LEAST_SHARE)).alias("b"), F.greatest(F.sum("now") / now, F.lit(LEAST_SHARE)).alias("c"))
    psi = bins.groupBy("feature").agg(F.sum((F.col("c") - F.col("b")) * F.log(F.col("c") / F.col("b"))).alias("psi"))
    return features.join(psi, "feature")
