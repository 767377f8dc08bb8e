"""Evaluation and risk-band operators on small hand-made score sets.

Expected values are worked out by hand / brute force for three shapes:
tied scores, an evenly spaced ladder and a ladder with inverted labels.
"""

from __future__ import annotations

import itertools
import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from loanwise.operators import bands, metrics
from loanwise.operators.ordering import exact_quantiles
from loanwise.plans import backtest

G = ["model_version"]
LADDER_P = [(2 * i - 1) / 40 for i in range(1, 21)]


@pytest.fixture(scope="module")
def rows(spark):
    def frame(ps, ys, name):
        return [(name, int(y), float(p)) for p, y in zip(ps, ys)]
    data = (frame([0.1, 0.2, 0.3, 0.4, 0.4, 0.6, 0.7, 0.9], [0, 0, 0, 1, 0, 0, 1, 1], "ties")
            + frame(LADDER_P, [1 if i in (8, 12, 14, 17, 19, 20) else 0 for i in range(1, 21)], "ladder")
            + frame(LADDER_P, [1 if i <= 6 else 0 for i in range(1, 21)], "inverted"))
    return spark.createDataFrame(data, "model_version string, y int, p double")


def by_group(df, *cols):
    return {r["model_version"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_ranking_and_calibration(rows):
    auc = by_group(metrics.roc_auc(rows, G), "roc_auc")
    ap = by_group(metrics.average_precision(rows, G), "average_precision")
    brier = by_group(metrics.brier_score(rows, G), "brier_score")
    assert auc == {"ties": (0.9,), "ladder": (0.8214,), "inverted": (0.0,)}
    assert ap == {"ties": (0.8667,), "ladder": (0.7231,), "inverted": (0.1923,)}
    assert brier == {"ties": (0.14,), "ladder": (0.1981,), "inverted": (0.5431,)}


def test_best_threshold(rows):
    best = by_group(metrics.best_threshold(metrics.threshold_sweep(rows, G), G),
                    "threshold", "balanced_accuracy", "f1", "precision", "recall")
    assert best["ties"] == (0.61, 0.8333, 0.8, 1.0, 0.6667)
    assert best["ladder"] == (0.53, 0.7738, 0.6667, 0.5556, 0.8333)
    assert best["inverted"] == (0.93, 0.4643, 0.0, 0.0, 0.0)


def test_sweep_shape_and_monotone_recall(rows):
    sweep = metrics.threshold_sweep(rows, G).collect()
    assert len(sweep) == 3 * 91
    for name in ("ties", "ladder", "inverted"):
        rec = [r["recall"] for r in sorted((r for r in sweep if r["model_version"] == name),
                                           key=lambda r: r["threshold"])]
        assert all(a >= b for a, b in zip(rec, rec[1:]))


def test_bands(rows):
    cal = by_group(bands.calibrate_bands(rows, G), "low_max", "medium_max", "high_max",
                   "method", "feasible_triples")
    assert cal["ties"] == (0.205, 0.345, 0.51, "calibrated", 12)
    assert cal["ladder"] == (0.1675, 0.4525, 0.7375, "calibrated", 45)
    assert cal["inverted"] == (0.2625, 0.5, 0.7375, "quartile_fallback", 0)
    cands = by_group(bands.band_candidates(rows, G).groupBy(G).count(), "count")
    assert cands == {"ties": (7,), "ladder": (8,), "inverted": (8,)}
    joined = rows.join(bands.calibrate_bands(rows, G), "model_version")
    summary = bands.band_summary(joined, G, F.col("low_max"), F.col("medium_max"), F.col("high_max"))
    got = {(r["model_version"], r["risk_band"]): (r["rows"], r["default_rate"]) for r in summary.collect()}
    assert [got[("ladder", b)] for b in ("Low", "Medium", "High", "Very High")] == \
        [(3, 0.0), (6, 0.1667), (6, 0.3333), (5, 0.6)]
    assert [got[("ties", b)] for b in ("Low", "Medium", "High", "Very High")] == \
        [(2, 0.0), (1, 0.0), (2, 0.5), (3, 0.6667)]


def test_normalize_cuts(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0), (0.5, 0.4, 0.3), (1.0, 1.0, 1.0)], "a double, b double, c double")
    lo, me, hi = bands.normalize_cuts(F.col("a"), F.col("b"), F.col("c"))
    got = [tuple(round(x, 10) for x in r) for r in df.select(lo, me, hi).collect()]
    assert got == [(0.01, 0.02, 0.03), (0.5, 0.51, 0.52), (0.99, 0.99, 0.99)]


def test_default_band_edges(spark):
    df = spark.createDataFrame([(0.0398,), (0.1,), (0.25,), (0.3267,), (0.5,), (0.9085,), (None,)], "p double")
    got = [r[0] for r in df.select(bands.band_of(F.col("p"), 0.1, 0.25, 0.5)).collect()]
    assert got == ["Low", "Medium", "High", "High", "Very High", "Very High", "Very High"]


def _brute_auc(ps, ys):
    pos = [p for p, y in zip(ps, ys) if y == 1]
    neg = [p for p, y in zip(ps, ys) if y == 0]
    s = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    return s / (len(pos) * len(neg))


def _numpy_quantile(values, q):
    v = sorted(values)
    pos = (len(v) - 1) * q
    lo = int(pos // 1)
    hi = min(lo + 1, len(v) - 1)
    t = pos - lo
    a, b = v[lo], v[hi]
    return b - (b - a) * (1 - t) if t >= 0.5 else a + (b - a) * t


def test_random_scores_against_brute_force(spark):
    rng = random.Random(7)
    data = []
    for g in ("a", "b"):
        for _ in range(400):
            p = round(rng.random(), rng.choice([1, 2, 3, 6]))
            data.append((g, 1 if rng.random() < p else 0, p))
    # A group whose scores crowd one narrow slice of [0, 1].
    data += [("narrow", i % 3 == 0, 0.5 + i * 1e-9) for i in range(50)]
    data = [(g, int(y), float(p)) for g, y, p in data]
    df = spark.createDataFrame(data, "model_version string, y int, p double")
    got = by_group(metrics.ranking_metrics(df, G), "roc_auc")
    for g in ("a", "b", "narrow"):
        ps = [p for gg, _, p in data if gg == g]
        ys = [y for gg, y, _ in data if gg == g]
        assert got[g][0] == pytest.approx(_brute_auc(ps, ys), abs=1e-12)
        approx = by_group(backtest.approx_roc_auc(df), "roc_auc")[g][0]
        assert abs(approx - _brute_auc(ps, ys)) <= 0.002
    levels = [0.0, 0.15, 0.25, 0.5, 0.85, 1.0]
    q = exact_quantiles(df, G, "p", levels, buckets=16).collect()
    for r in q:
        ps = [p for gg, _, p in data if gg == r["model_version"]]
        assert r["v"] == pytest.approx(_numpy_quantile(ps, r["q"]), abs=1e-15)


def test_classification_report_ties(rows):
    rep = metrics.classification_report(rows.filter("model_version = 'ties'"), G, 0.5).collect()
    got = {r["entry"]: (r["precision"], r["recall"], r["f1_score"], r["support"]) for r in rep}
    assert got["0"] == (0.8, 0.8, pytest.approx(0.8), 5)
    assert got["1"][3] == 3 and got["accuracy"] == (None, None, 0.75, 8)
    assert got["weighted avg"][0] == pytest.approx(0.75)


def _exact_cut(values, q):
    """The interpolated quantile in exact fractions, rounded half-up to 4 decimals."""
    ordered, level = sorted(Fraction(str(v)) for v in values), Fraction(str(round(q, 6)))
    place = (len(ordered) - 1) * level
    low = math.floor(place)
    value = ordered[low] + (ordered[min(low + 1, len(ordered) - 1)] - ordered[low]) * (place - low)
    return math.floor(value * 10_000 + Fraction(1, 2)) / 10_000


def test_calibration_matches_brute_force(spark):
    rng = random.Random(3)
    data = [("g", int(rng.random() < p), p) for p in (round(rng.random(), 3) for _ in range(300))]
    df = spark.createDataFrame(data, "model_version string, y int, p double")
    got = by_group(bands.calibrate_bands(df, G), "low_max", "medium_max", "high_max", "feasible_triples")["g"]
    ps = [p for _, _, p in data]
    ys = [y for _, y, _ in data]
    cands = sorted({_exact_cut(ps, q) for q in bands.CANDIDATE_LEVELS
                    if 0.01 < _numpy_quantile(ps, q) < 0.99})
    best, feasible = None, 0
    for a, b, c in itertools.combinations(cands, 3):
        groups = [[], [], [], []]
        for p, y in zip(ps, ys):
            groups[0 if p < a else 1 if p < b else 2 if p < c else 3].append(y)
        if any(not g for g in groups):
            continue
        rates = [sum(g) / len(g) for g in groups]
        if any(x > y for x, y in zip(rates, rates[1:])):
            continue
        feasible += 1
        pen = 0.0
        for r, t, g in zip(rates, bands.TARGET_RATES, groups):
            pen += (r - t) ** 2
            pen += 0.01 / len(g)
        key = (round(pen, 8), (a, b, c))
        best = key if best is None or key < best else best
    assert got[3] == feasible
    if best is not None:
        assert got[:3] == best[1]


def test_metrics_do_not_depend_on_partitioning(rows):
    def snapshot(df):
        rank = sorted(tuple(r) for r in metrics.ranking_metrics(df, G).collect())
        cuts = sorted(tuple(r) for r in bands.calibrate_bands(df, G).collect())
        return rank, cuts
    assert snapshot(rows) == snapshot(rows.repartition(7)) == snapshot(rows.coalesce(1))
