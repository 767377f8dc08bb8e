"""Risk bands: assignment, summaries, quantile cuts and calibration.

Calibration evaluates every increasing triple of at most eight candidate cuts
(56 triples) against one histogram of at most nine bins per group, so the
data is scanned once whatever the number of triples.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanwise.functions.numeric import round_half_up
from loanwise.operators.ordering import exact_quantiles, join_small, null_safe_join, numpy_levels
from loanwise.sources.tables import RISK_BANDS

DEFAULT_CUTS = (0.10, 0.25, 0.50)
TARGET_RATES = (0.05, 0.15, 0.35, 0.60)   # target default rate of Low, Medium, High, Very High
CANDIDATE_LEVELS = tuple(numpy_levels(0.15, 0.85, 8))
QUARTILE_LEVELS = (0.25, 0.50, 0.75)
CUT_FLOOR, CUT_CEILING, CUT_STEP = 0.01, 0.99, 0.01


def band_of(p: Column, low: Column | float, medium: Column | float, high: Column | float) -> Column:
    """Low below the first cut, else Medium below the second, else High below
    the third, else Very High; a NULL probability is Very High."""
    def lit(v):
        return v if isinstance(v, Column) else F.lit(float(v))

    return (F.when(p < lit(low), F.lit("Low")).when(p < lit(medium), F.lit("Medium"))
            .when(p < lit(high), F.lit("High")).otherwise(F.lit("Very High")))


def assign_risk_bands(model_score: DataFrame, cuts=DEFAULT_CUTS) -> DataFrame:
    low, medium, high = cuts
    return model_score.select("score_id", "loan_id", "prob_default",
                              band_of(F.col("prob_default"), low, medium, high).alias("risk_band"))


def stored_band_mismatches(model_score: DataFrame, cuts=DEFAULT_CUTS) -> DataFrame:
    low, medium, high = cuts
    expected = band_of(F.col("prob_default"), low, medium, high)
    return (model_score.select("score_id", "loan_id", "model_version", "prob_default",
                               F.col("risk_band").alias("stored_band"), expected.alias("expected_band"))
            .filter(~F.col("stored_band").eqNullSafe(F.col("expected_band"))))


def band_summary(rows: DataFrame, groups: list[str], low, medium, high) -> DataFrame:
    """Rows and default rate (4 decimals) per group and band, all four bands
    present; an empty band gives 0 and 0.0. Cuts may be columns of ``rows``."""
    banded = rows.groupBy(*groups, band_of(F.col("p"), low, medium, high).alias("risk_band")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("y").alias("rate"))
    grid = rows.select(*groups).distinct() if groups else rows.limit(1).select()
    grid = grid.select(*groups, F.explode(F.array(*[F.lit(b) for b in RISK_BANDS])).alias("risk_band"))
    out = null_safe_join(grid, banded, [*groups, "risk_band"], "left")
    return out.select(*groups, "risk_band",
                      F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
                      F.coalesce(round_half_up(F.col("rate"), 4), F.lit(0.0)).alias("default_rate"))


def stored_band_default_rates(rows: DataFrame) -> DataFrame:
    return rows.groupBy("model_version", "risk_band").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("y").cast("long").alias("defaults")).select(
        "model_version", "risk_band", "rows", "defaults",
        round_half_up(F.col("defaults") / F.col("rows"), 4).alias("default_rate"))


def normalize_cuts(low: Column, medium: Column, high: Column) -> tuple[Column, Column, Column]:
    """Clamp each cut to [0.01, 0.99]; a cut not above the previous one becomes
    min(previous + 0.01, 0.99)."""
    def clamp(c: Column) -> Column:
        return F.least(F.greatest(c, F.lit(CUT_FLOOR)), F.lit(CUT_CEILING))

    lo = clamp(low)
    me0 = clamp(medium)
    me = F.when(me0 <= lo, F.least(lo + F.lit(CUT_STEP), F.lit(CUT_CEILING))).otherwise(me0)
    hi0 = clamp(high)
    hi = F.when(hi0 <= me, F.least(me + F.lit(CUT_STEP), F.lit(CUT_CEILING))).otherwise(hi0)
    return lo, me, hi


def _quartiles_from(q: DataFrame, groups: list[str]) -> DataFrame:
    wide = q.filter(F.col("q").isin(*QUARTILE_LEVELS)).groupBy(*groups).agg(
        *[F.max(F.when(F.col("q") == F.lit(level), F.col("v"))).alias(name)
          for level, name in zip(QUARTILE_LEVELS, ("_q1", "_q2", "_q3"))])
    lo, me, hi = normalize_cuts(F.col("_q1"), F.col("_q2"), F.col("_q3"))
    return wide.select(*groups, lo.alias("low_max"), me.alias("medium_max"), hi.alias("high_max"))


def _candidates_from(q: DataFrame, groups: list[str]) -> DataFrame:
    return (q.filter(F.col("q").isin(*CANDIDATE_LEVELS)
                     & (F.col("n") >= 4) & (F.col("distinct_values") >= 4)
                     & (F.col("v") > CUT_FLOOR) & (F.col("v") < CUT_CEILING))
            .select(*groups, round_half_up(F.col("v"), 4).alias("cut")).distinct())


def quartile_bands(rows: DataFrame, groups: list[str]) -> DataFrame:
    """Fallback cuts: the interpolated quartiles of p, normalised."""
    return _quartiles_from(exact_quantiles(rows, groups, "p", list(QUARTILE_LEVELS)), groups)


def band_candidates(rows: DataFrame, groups: list[str]) -> DataFrame:
    """Up to eight candidate cuts per group: quantiles at 0.15..0.85 strictly
    inside (0.01, 0.99), rounded half-up to 4 decimals, deduplicated. Groups
    with fewer than 4 rows or 4 distinct scores have none."""
    return _candidates_from(exact_quantiles(rows, groups, "p", list(CANDIDATE_LEVELS)), groups)


# Index triples (a, b, c) into the sorted candidate list, in lexicographic order.
_TRIPLES = list(combinations(range(len(CANDIDATE_LEVELS)), 3))


def calibrate_bands(rows: DataFrame, groups: list[str]) -> DataFrame:
    """Choose per group the candidate triple whose band default rates best
    match the targets; fall back to the quartile cuts when fewer than three
    candidates exist or no triple is feasible.

    Rows are binned once by how many candidate cuts lie at or below p, so band
    counts of any triple are sums of adjacent bins: Low holds bins <= a,
    Medium a < bin <= b, High b < bin <= c and Very High bin > c.
    """
    # One pass locates the order statistics of all eleven levels; candidates
    # and the quartile fallback are both read from it.
    levels = sorted(set(CANDIDATE_LEVELS) | set(QUARTILE_LEVELS))
    quantiles = exact_quantiles(rows, groups, "p", levels)
    cands = _candidates_from(quantiles, groups)
    cut_lists = cands.groupBy(*groups).agg(F.array_sort(F.collect_list("cut")).alias("cuts"))
    binned = join_small(rows.select(*groups, "y", "p"), cut_lists, groups, "inner", cache=True)
    binned = binned.select(*groups, F.size(F.filter("cuts", lambda c: c <= F.col("p"))).alias("bin"),
                           "y")
    hist = binned.groupBy(*groups, "bin").agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("d"))
    per_group = hist.groupBy(*groups).agg(
        F.map_from_entries(F.collect_list(F.struct("bin", F.struct("n", "d")))).alias("hist"))
    per_group = null_safe_join(per_group, cut_lists, groups, "inner")
    triples = F.array(*[F.array(F.lit(a), F.lit(b), F.lit(c)) for a, b, c in _TRIPLES])
    tri = (per_group.select(*groups, "hist", "cuts", F.explode(triples).alias("t"))
           .filter(F.col("t")[2] < F.size("cuts")))

    def band_total(field: str, lo_bin: Column | None, hi_bin: Column | None) -> Column:
        # Sum a histogram field over bins in (lo_bin, hi_bin]; None means open.
        bins = F.map_keys("hist")
        sel = F.filter(bins, lambda b: (F.lit(True) if lo_bin is None else b > lo_bin)
                       & (F.lit(True) if hi_bin is None else b <= hi_bin))
        return F.aggregate(sel, F.lit(0).cast("long"),
                           lambda acc, b: acc + F.element_at("hist", b)[field].cast("long"))

    a, b, c = F.col("t")[0], F.col("t")[1], F.col("t")[2]
    bounds = [(None, a), (a, b), (b, c), (c, None)]
    cols = []
    for i, (lo, hi) in enumerate(bounds):
        cols += [band_total("n", lo, hi).alias(f"n{i}"), band_total("d", lo, hi).alias(f"d{i}")]
    scored = tri.select(*groups, "cuts", "t", *cols)
    rate = [F.try_divide(F.col(f"d{i}"), F.col(f"n{i}")) for i in range(4)]
    feasible = ((F.col("n0") > 0) & (F.col("n1") > 0) & (F.col("n2") > 0) & (F.col("n3") > 0)
                & (rate[0] <= rate[1]) & (rate[1] <= rate[2]) & (rate[2] <= rate[3]))
    penalty = F.lit(0.0)
    for i, target in enumerate(TARGET_RATES):
        penalty = penalty + F.pow(rate[i] - F.lit(target), 2)
        penalty = penalty + F.try_divide(F.lit(0.01), F.col(f"n{i}"))
    ok = scored.filter(feasible).withColumn("penalty", round_half_up(penalty, 8))
    best = ok.groupBy(*groups).agg(
        F.min_by(F.struct("t"), F.struct("penalty", "t")).alias("_best"),
        F.count(F.lit(1)).alias("feasible_triples"),
        F.first("cuts").alias("cuts"))
    chosen = best.select(*groups, "feasible_triples",
                         F.col("cuts")[F.col("_best.t")[0]].alias("low_max"),
                         F.col("cuts")[F.col("_best.t")[1]].alias("medium_max"),
                         F.col("cuts")[F.col("_best.t")[2]].alias("high_max"))
    fallback = _quartiles_from(quantiles, groups)
    out = null_safe_join(fallback, chosen.select(*groups, F.col("low_max").alias("_l"),
                                                  F.col("medium_max").alias("_m"),
                                                  F.col("high_max").alias("_h"),
                                                  "feasible_triples"), groups, "left")
    calibrated = F.col("_l").isNotNull()
    return out.select(
        *groups,
        F.when(calibrated, F.col("_l")).otherwise(F.col("low_max")).alias("low_max"),
        F.when(calibrated, F.col("_m")).otherwise(F.col("medium_max")).alias("medium_max"),
        F.when(calibrated, F.col("_h")).otherwise(F.col("high_max")).alias("high_max"),
        F.when(calibrated, F.lit("calibrated")).otherwise(F.lit("quartile_fallback")).alias("method"),
        F.coalesce(F.col("feasible_triples"), F.lit(0)).cast("long").alias("feasible_triples"))
