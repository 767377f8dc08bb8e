"""Backtests of stored scores against current loan outcomes, per model version.

All take the backtest rows (stored score joined to its loan; y = 1 for a
'Default' status) and group them by model_version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanwise.functions.numeric import round_half_up
from loanwise.operators import bands, metrics
from loanwise.operators.ordering import null_safe_join

GROUP = ["model_version"]


def evaluation(rows: DataFrame, groups: list[str] = GROUP) -> DataFrame:
    """Ranking, calibration and threshold metrics at each group's best threshold."""
    ranking = metrics.ranking_metrics(rows, groups).select(
        *groups, round_half_up(F.col("roc_auc"), 4).alias("roc_auc"),
        round_half_up(F.col("average_precision"), 4).alias("average_precision"))
    best = metrics.best_threshold(metrics.threshold_sweep(rows, groups), groups)
    out = null_safe_join(best, ranking, groups)
    out = null_safe_join(out, metrics.brier_score(rows, groups), groups)
    return out.select(*groups, "threshold", "roc_auc", "average_precision", "brier_score",
                      "balanced_accuracy", "f1", "precision", "recall")


def approx_roc_auc(rows: DataFrame, groups: list[str] = GROUP, bins: int = 1 << 14,
                   max_error: float = 0.002) -> DataFrame:
    """AUC from a fixed histogram of scores, within ``max_error`` of the exact.

    Scores are counted in ``bins`` equal slices of [0, 1] per class, and pairs
    inside one slice count one half. The error of that estimate is at most
    half the share of positive/negative pairs sharing a slice with different
    scores, which is bounded by the share of pairs sharing a slice at all;
    that bound is computed alongside, and groups whose bound exceeds
    ``max_error`` are recomputed exactly.
    """
    slice_of = F.least(F.greatest(F.floor(F.col("p") * bins), F.lit(0)), F.lit(bins - 1)).cast("int")
    hist = rows.groupBy(*groups, slice_of.alias("s")).agg(
        F.sum("y").cast("long").alias("pos"), F.sum(F.lit(1) - F.col("y")).cast("long").alias("neg"),
        F.min("p").alias("lo"), F.max("p").alias("hi"))
    below = Window.partitionBy(*groups).orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    est = hist.select(*groups, "pos", "neg",
                      F.coalesce(F.sum("neg").over(below), F.lit(0)).alias("neg_below"),
                      (F.col("lo") < F.col("hi")).alias("mixed"))
    per_group = est.groupBy(*groups).agg(
        F.sum(F.col("pos") + F.col("neg")).alias("rows"),
        F.sum("pos").alias("P"), F.sum("neg").alias("N"),
        F.sum(F.col("pos").cast("double") * (F.col("neg_below") + F.col("neg") * 0.5)).alias("pairs"),
        F.sum(F.when(F.col("mixed"), F.col("pos").cast("double") * F.col("neg")).otherwise(0.0))
        .alias("shared"))
    both = (F.col("P") > 0) & (F.col("N") > 0)
    approx = per_group.select(
        *groups, F.col("rows").cast("long").alias("rows"),
        F.when(both, F.col("pairs") / (F.col("P").cast("double") * F.col("N"))).alias("roc_auc"),
        F.when(both, F.col("shared") * 0.5 / (F.col("P").cast("double") * F.col("N")))
        .otherwise(0.0).alias("bound"))
    loose = approx.filter(F.col("bound") > max_error).select(*groups)
    exact = metrics.ranking_metrics(null_safe_join(rows, loose, groups, "left_semi"), groups)
    merged = null_safe_join(approx, exact.select(*groups, F.col("roc_auc").alias("_exact")), groups, "left")
    return merged.select(*groups, "rows",
                         F.when(F.col("bound") > max_error, F.col("_exact"))
                         .otherwise(F.col("roc_auc")).alias("roc_auc"))


APPROX_QUANTILE_LEVELS = (0.15, 0.25, 0.35, 0.45, 0.50, 0.55, 0.65, 0.75, 0.85)


def approx_score_quantiles(rows: DataFrame, groups: list[str] = GROUP,
                           accuracy: int = 10000) -> DataFrame:
    """Quantiles from a mergeable sketch (percentile_approx), rank error at
    most 1 / accuracy of the group; one pass with partial aggregation."""
    levels = F.array(*[F.lit(q) for q in APPROX_QUANTILE_LEVELS])
    sketch = rows.groupBy(*groups).agg(
        F.percentile_approx("p", levels, accuracy).alias("vs"))
    return sketch.select(*groups, F.posexplode("vs").alias("i", "v")).select(
        *groups, levels[F.col("i")].alias("q"), "v")


def band_summary(rows: DataFrame, cuts=bands.DEFAULT_CUTS, groups: list[str] = GROUP) -> DataFrame:
    low, medium, high = cuts
    return bands.band_summary(rows, groups, low, medium, high)


def _exact_ratio4(num_units: str, den: str) -> F.Column:
    """num / den in units of 1e-4, rounded half-up, computed on integers."""
    return F.expr(f"div(2 * {num_units} + {den}, 2 * {den})") / F.lit(10000.0)


def calibration_by_month(model_score: DataFrame, loan: DataFrame) -> DataFrame:
    """Calibration drift of stored scores: per model version and month of
    prediction, the rows, mean stored probability, observed default rate
    (current loan outcomes) and their gap, rounded half-up to 4 decimals.
    Stored probabilities have 4 decimals, so both figures are computed
    exactly on integer ten-thousandths, and the gap is the difference of the
    rounded figures. Scores without a loan or a probability are left out."""
    scores = (model_score.filter(F.col("prob_default").isNotNull())
              .select("loan_id", "model_version",
                      F.trunc(F.col("prediction_date"), "month").alias("prediction_month"),
                      (F.col("prob_default") * 10000).cast("long").alias("p_units")))
    outcomes = loan.select("loan_id", (F.col("loan_status") == F.lit("Default")).cast("int").alias("y"))
    rows = scores.join(outcomes, "loan_id", "inner").fillna(0, ["y"])
    agg = rows.groupBy("model_version", "prediction_month").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("p_units").alias("p_units"),
        (F.sum("y") * 10000).alias("y_units"))
    rounded = agg.select("model_version", "prediction_month", "rows",
                         _exact_ratio4("p_units", "rows").alias("mean_prob_default"),
                         _exact_ratio4("y_units", "rows").alias("default_rate"))
    return rounded.withColumn("calibration_gap", round_half_up(
        F.col("default_rate") - F.col("mean_prob_default"), 4))
