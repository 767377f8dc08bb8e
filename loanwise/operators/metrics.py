"""Evaluation of default probabilities against observed outcomes.

Every metric takes a frame of (group columns..., y, p) with y in {0, 1} and
returns one row per group (or per group and threshold). Ranking metrics work
on counts per distinct score, threshold metrics on a 92-bin histogram, so a
table of any size is reduced by partial aggregation before any ordering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanwise.functions.numeric import round_half_up
from loanwise.operators.ordering import null_safe_join, running_totals

THRESHOLD_STEPS = tuple(range(5, 96))  # thresholds k / 100 for k = 5..95
START_THRESHOLD = 0.5


def backtest_rows(model_score: DataFrame, loan: DataFrame) -> DataFrame:
    """Stored scores joined to current loan outcomes: model_version, loan_id,
    risk_band, y (1 when loan_status is exactly 'Default') and p."""
    scores = (model_score.filter(F.col("prob_default").isNotNull())
              .select("loan_id", "model_version", "risk_band",
                      F.col("prob_default").cast("double").alias("p")))
    outcomes = loan.select("loan_id", "loan_status")
    return (scores.join(outcomes, "loan_id", "inner")
            .select("model_version", "loan_id", "risk_band",
                    F.when(F.col("loan_status") == F.lit("Default"), 1).otherwise(0)
                    .cast("int").alias("y"), "p"))


def _safe_ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def score_counts(rows: DataFrame, groups: list[str]) -> DataFrame:
    """Positives and negatives per distinct score."""
    return rows.groupBy(*groups, "p").agg(
        F.sum("y").cast("long").alias("pos"),
        F.sum(F.lit(1) - F.col("y")).cast("long").alias("neg"))


def ranking_metrics(rows: DataFrame, groups: list[str]) -> DataFrame:
    """rows, positives, unrounded roc_auc and average_precision per group.

    With scores taken from high to low, cum_pos / cum_neg count rows at or
    above each distinct score. AUC sums, over distinct scores, negatives times
    the positives strictly above plus half the positives tied with them; AP
    sums recall steps times precision at each distinct score.
    """
    counts = score_counts(rows, groups)
    cum = running_totals(counts, groups, "p", ["pos", "neg"], descending=True)
    per_group = cum.groupBy(*groups).agg(
        F.sum(F.col("pos") + F.col("neg")).alias("rows"),
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
        F.sum(F.col("neg").cast("double") * (F.col("cum_pos") - F.col("pos") * F.lit(0.5)))
        .alias("_pairs"),
        F.sum(F.col("pos") * F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg")))
        .alias("_ap_sum"))
    return per_group.select(
        *groups, F.col("rows").cast("long").alias("rows"),
        F.col("positives").cast("long").alias("positives"),
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.col("_pairs") / (F.col("positives").cast("double") * F.col("negatives")))
        .alias("roc_auc"),
        F.when(F.col("positives") > 0, F.col("_ap_sum") / F.col("positives"))
        .alias("average_precision"))


def roc_auc(rows: DataFrame, groups: list[str]) -> DataFrame:
    m = ranking_metrics(rows, groups)
    return m.select(*groups, "rows", "positives", round_half_up(F.col("roc_auc"), 4).alias("roc_auc"))


def average_precision(rows: DataFrame, groups: list[str]) -> DataFrame:
    m = ranking_metrics(rows, groups)
    return m.select(*groups, round_half_up(F.col("average_precision"), 4).alias("average_precision"))


def brier_score(rows: DataFrame, groups: list[str]) -> DataFrame:
    return rows.groupBy(*groups).agg(
        round_half_up(F.avg(F.pow(F.col("p") - F.col("y"), 2)), 4).alias("brier_score"))


def _confusion_metrics(tp: Column, fp: Column, pos: Column, neg: Column) -> list[Column]:
    fn = pos - tp
    tn = neg - fp
    recall = _safe_ratio(tp, pos)
    specificity = _safe_ratio(tn, neg)
    balanced = (F.when((pos > 0) & (neg > 0), (recall + specificity) / 2)
                .when(pos > 0, recall).when(neg > 0, specificity).otherwise(F.lit(0.0)))
    return [
        round_half_up(balanced, 4).alias("balanced_accuracy"),
        round_half_up(_safe_ratio(2 * tp, 2 * tp + fp + fn), 4).alias("f1"),
        round_half_up(_safe_ratio(tp, tp + fp), 4).alias("precision"),
        round_half_up(recall, 4).alias("recall"),
    ]


def threshold_metrics(rows: DataFrame, groups: list[str], threshold: float = 0.5) -> DataFrame:
    """Balanced accuracy, F1, precision and recall predicting 1 when p >= t."""
    t = F.lit(float(threshold))
    counts = rows.groupBy(*groups).agg(
        F.count_if((F.col("y") == 1) & (F.col("p") >= t)).alias("tp"),
        F.count_if((F.col("y") == 0) & (F.col("p") >= t)).alias("fp"),
        F.count_if(F.col("y") == 1).alias("pos"),
        F.count_if(F.col("y") == 0).alias("neg"))
    return counts.select(*groups, t.alias("threshold"),
                         *_confusion_metrics(F.col("tp"), F.col("fp"), F.col("pos"), F.col("neg")))


def threshold_bin(p: Column) -> Column:
    """The largest k in 5..95 with p >= k / 100, or 4 when there is none.

    floor(p * 100) can be off by one against the double comparison p >= k/100,
    so the candidate is checked against its neighbours.
    """
    c = F.floor(p * 100).cast("int")
    k = (F.when(p >= (c + 1) / F.lit(100.0), c + 1)
         .when(p < c / F.lit(100.0), c - 1).otherwise(c))
    return F.when(p.isNull(), F.lit(4)).otherwise(F.least(F.greatest(k, F.lit(4)), F.lit(95)))


def threshold_sweep(rows: DataFrame, groups: list[str]) -> DataFrame:
    """Threshold metrics at k / 100 for k = 5..95, per group (91 rows each).

    Rows are reduced to a histogram of at most 92 bins per group and class;
    the metrics at every threshold come from running sums over those bins.
    """
    hist = rows.groupBy(*groups, threshold_bin(F.col("p")).alias("bin")).agg(
        F.sum("y").cast("long").alias("pos"),
        F.sum(F.lit(1) - F.col("y")).cast("long").alias("neg"))
    grid = (hist.select(*groups).distinct()
            .select(*groups, F.explode(F.sequence(F.lit(4), F.lit(95))).alias("bin")))
    dense = null_safe_join(grid, hist, [*groups, "bin"], "left").fillna(0, ["pos", "neg"])
    at_or_above = Window.partitionBy(*groups).orderBy(F.col("bin").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*groups)
    swept = dense.select(
        *groups, "bin",
        F.sum("pos").over(at_or_above).alias("tp"), F.sum("neg").over(at_or_above).alias("fp"),
        F.sum("pos").over(whole).alias("P"), F.sum("neg").over(whole).alias("N"))
    return (swept.filter(F.col("bin") >= 5)
            .select(*groups, (F.col("bin") / F.lit(100.0)).alias("threshold"),
                    *_confusion_metrics(F.col("tp"), F.col("fp"), F.col("P"), F.col("N"))))


def best_threshold(sweep: DataFrame, groups: list[str]) -> DataFrame:
    """Pick per group the sweep row with the greatest (balanced_accuracy, f1,
    recall, -|threshold - 0.5|). A scan upward from a start row of threshold
    0.5 with zero metrics, replacing only on a strictly greater key, keeps the
    lowest threshold among equals and keeps the start row when nothing beats
    it; ordering by the key, then start row first, then threshold, does too."""
    start = (sweep.select(*groups).distinct()
             .select(*groups, F.lit(START_THRESHOLD).alias("threshold"),
                     *[F.lit(0.0).alias(c) for c in ("balanced_accuracy", "f1", "precision", "recall")],
                     F.lit(1).alias("_start")))
    cands = sweep.withColumn("_start", F.lit(0)).unionByName(start)
    order = Window.partitionBy(*groups).orderBy(
        F.col("balanced_accuracy").desc(), F.col("f1").desc(), F.col("recall").desc(),
        (-F.abs(F.col("threshold") - F.lit(START_THRESHOLD))).desc(),
        F.col("_start").desc(), F.col("threshold").asc())
    return (cands.withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") == 1)
            .select(*groups, "threshold", "balanced_accuracy", "f1", "precision", "recall"))


def classification_report(rows: DataFrame, groups: list[str], threshold: Column | float = 0.5) -> DataFrame:
    """Per-class precision, recall, F1 and support, plus accuracy and macro
    and weighted averages; unrounded. ``threshold`` may be a column (per-group
    thresholds joined onto ``rows``)."""
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    pred = (F.col("p") >= t).cast("int")
    c = rows.groupBy(*groups).agg(
        F.count_if((F.col("y") == 1) & (pred == 1)).alias("tp"),
        F.count_if((F.col("y") == 0) & (pred == 1)).alias("fp"),
        F.count_if((F.col("y") == 1) & (pred == 0)).alias("fn"),
        F.count_if((F.col("y") == 0) & (pred == 0)).alias("tn"))
    tp, fp, fn, tn = (F.col(x).cast("double") for x in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn

    def cls(hit, false_pos, miss):
        return (_safe_ratio(hit, hit + false_pos), _safe_ratio(hit, hit + miss),
                _safe_ratio(2 * hit, 2 * hit + false_pos + miss), hit + miss)

    p1, r1, f1, s1 = cls(tp, fp, fn)
    p0, r0, f0, s0 = cls(tn, fn, fp)
    has1 = (tp + fn + fp) > 0   # class 1 among labels or predictions
    has0 = (tn + fp + fn) > 0
    k = has1.cast("double") + has0.cast("double")
    mac = [(F.when(has0, v0).otherwise(0.0) + F.when(has1, v1).otherwise(0.0)) / k
           for v0, v1 in ((p0, p1), (r0, r1), (f0, f1))]
    wtd = [_safe_ratio(v0 * s0 + v1 * s1, s0 + s1) for v0, v1 in ((p0, p1), (r0, r1), (f0, f1))]

    def entry(name, prec, rec, f, sup, present):
        return F.when(present, F.struct(F.lit(name).alias("entry"), prec.alias("precision"),
                                        rec.alias("recall"), f.alias("f1_score"),
                                        sup.cast("long").alias("support")))

    none = F.lit(None).cast("double")
    entries = F.array_compact(F.array(
        entry("0", p0, r0, f0, s0, has0),
        entry("1", p1, r1, f1, s1, has1),
        entry("accuracy", none, none, _safe_ratio(tp + tn, n), n, F.lit(True)),
        entry("macro avg", *mac, n, F.lit(True)),
        entry("weighted avg", *wtd, n, F.lit(True))))
    return c.select(*groups, F.explode(entries).alias("e")).select(*groups, "e.*")
