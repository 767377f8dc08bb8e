"""The default model: fit against an independent Newton solver, folds,
plan, weights and bundle round trips."""

from __future__ import annotations

import time

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from loanwise import jobs
from loanwise.operators import model as mo
from loanwise.operators import newton as newton_fit
from loanwise.sources.bundle import BundleError, ModelBundle, load_bundle, save_bundle


def newton(X, y, w):
    """Minimise 0.5 |beta|^2 + sum w log(1 + exp(-s (b + beta.x))), s = +-1."""
    n, d = X.shape
    Xb = np.hstack([np.ones((n, 1)), X])
    beta = np.zeros(d + 1)
    s = np.where(y == 1, 1.0, -1.0)
    for _ in range(200):
        z = Xb @ beta
        g = -(Xb.T @ (w * s / (1 + np.exp(s * z))))
        g[1:] += beta[1:]
        p = 1 / (1 + np.exp(-z))
        H = (Xb.T * (w * p * (1 - p))) @ Xb
        H[1:, 1:] += np.eye(d)
        step = np.linalg.solve(H, g)
        beta -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    return beta


@pytest.fixture(scope="module")
def valid(spark, sf0001):
    return jobs.valid_training_rows(spark, sf0001).persist()


@pytest.fixture(scope="module")
def fitted(valid):
    return mo.fit_default_model(valid)


def test_fit_matches_newton(valid, fitted):
    rows = fitted.transform(valid).select(vector_to_array(mo.FEATURES).alias("x"), mo.LABEL).collect()
    X = np.array([r["x"] for r in rows])
    y = np.array([r[mo.LABEL] for r in rows])
    n1 = y.sum()
    n0 = len(y) - n1
    w = np.where(y == 1, len(y) / (2 * n1), len(y) / (2 * n0))
    exact = newton(X, y, w)
    lr = fitted.stages[-1]
    got = np.concatenate([[lr.intercept], lr.coefficients.toArray()])
    assert np.max(np.abs(got - exact) / np.maximum(1, np.abs(exact))) < 1e-7


def test_a_fit_takes_few_passes(spark, valid):
    valid.count()
    spark.sparkContext.setJobGroup("one-fit", "")
    mo.fit_default_model(valid)
    jobs_of_fit = spark.sparkContext.statusTracker().getJobIdsForGroup("one-fit")
    spark.sparkContext.setJobGroup("other", "")
    assert 0 < len(jobs_of_fit) < 50


def test_missing_numbers_are_refused(valid):
    holes = valid.withColumn("annual_income", F.when(F.col("loan_id") % 2 == 0, F.col("annual_income")))
    with pytest.raises(ValueError, match="missing"):
        mo.fit_default_model(holes)


def test_second_derivatives_are_solved_beyond_the_core(monkeypatch):
    rng = np.random.default_rng(3)
    rows, terms = 400, 60
    numbers = np.hstack([np.ones((rows, 1)), rng.normal(size=(rows, 2))])
    levels = np.column_stack([rng.integers(3, 7, rows), rng.integers(7, terms, rows)])
    label, weight, at = rng.integers(0, 2, rows).astype(float), rng.random(rows), rng.normal(size=terms) / 4
    found = newton_fit.derivatives(numbers, levels, label, weight, at).plus(
        newton_fit.Derivatives(np.zeros(terms + 1), np.arange(1, terms) * (terms + 1), np.ones(terms - 1)))
    x = np.zeros((rows, terms))
    x[:, :3] = numbers
    np.put_along_axis(x, levels, 1, 1)
    p = 1 / (1 + np.exp(-x @ at))
    second = (x.T * (weight * p * (1 - p))) @ x + np.diag([0.0] + [1.0] * (terms - 1))
    assert np.allclose(found.first[1:], x.T @ (weight * (p - label)))
    monkeypatch.setattr(newton_fit, "CORE_TERMS", 8)
    assert np.allclose(newton_fit.solve(found.places, found.second, found.first[1:]), np.linalg.solve(second, found.first[1:]), atol=1e-8)


def test_solving_keeps_to_one_core():
    """Models are fitted side by side on busy cores, where threads of one solution would wait for each other."""
    terms = 2000
    at = np.arange(terms)
    places = np.concatenate([at * (terms + 1), at[:-1] * (terms + 1) + 1])
    second, wanted = np.concatenate([at + 3.0, np.ones(terms - 1)]), np.ones(terms)
    time.sleep(0.5)  # threads of earlier calculations come to rest
    whole, own = time.process_time(), time.thread_time()
    for _ in range(20):
        found = newton_fit.solve(places, second, wanted)
    own = time.thread_time() - own
    assert time.process_time() - whole < 2 * own
    image = (at + 3.0) * found
    image[:-1] += found[1:]
    image[1:] += found[:-1]
    assert np.allclose(image, wanted, atol=1e-8)


def test_design_is_standardised_and_one_hot(spark, valid, fitted):
    scale = {r["feature"]: (r["mean"], r["scale"]) for r in mo.standard_scale(valid).collect()}
    x = np.array([r["x"] for r in fitted.transform(valid).select(
        vector_to_array(mo.FEATURES).alias("x")).collect()])
    assert np.allclose(x[:, :12].mean(axis=0), 0, atol=1e-9)
    for i, f in enumerate(mo.NUMERIC_FEATURES):
        if scale[f][1] != 1.0:
            assert x[:, i].std() == pytest.approx(1.0)
    levels = mo.one_hot_levels(valid).count()
    assert x.shape[1] == 12 + levels
    assert np.all(x[:, 12:].sum(axis=1) == 7)
    terms = mo.model_terms(spark, fitted)
    assert terms.filter(F.col("term_kind") == "indicator").count() == levels


def test_unseen_level_gets_zero_indicators(valid, fitted):
    odd = valid.limit(1).withColumn("city", F.lit("A city never seen"))
    x = fitted.transform(odd).select(vector_to_array(mo.FEATURES).alias("x")).first()["x"]
    assert sum(x[12:]) == 6


def test_plan_and_weights(valid):
    assert mo.plan_folds(3, 2) == (0, mo.TRAINING_FALLBACK)
    assert mo.plan_folds(9, 1) == (0, mo.TRAINING_FALLBACK)
    assert mo.plan_folds(4, 2) == (2, mo.CROSS_VALIDATION)
    assert mo.plan_folds(50, 7) == (5, mo.CROSS_VALIDATION)
    with pytest.raises(mo.SingleClassError):
        mo.plan_folds(10, 0)
    w = {r[mo.LABEL]: (r["rows"], r["weight"]) for r in mo.class_weights(valid).collect()}
    total = sum(r for r, _ in w.values())
    for rows, weight in w.values():
        assert rows * weight == pytest.approx(total / 2)


def test_folds_balanced_disjoint_and_stable(spark, valid):
    k = 3
    a = {r["loan_id"]: r["fold"] for r in mo.stratified_folds(valid, k).collect()}
    b = {r["loan_id"]: r["fold"] for r in mo.stratified_folds(valid.repartition(7), k).collect()}
    assert a == b
    assert len(a) == valid.count()
    labels = {r["loan_id"]: r[mo.LABEL] for r in valid.collect()}
    for cls in (0, 1):
        sizes = [sum(1 for i, f in a.items() if f == fold and labels[i] == cls) for fold in range(k)]
        assert max(sizes) - min(sizes) <= 1


def test_out_of_fold_rows_are_held_out(spark, valid):
    folds = mo.stratified_folds(valid, 2).persist()
    oof = mo.out_of_fold_predict(valid, folds, 2).collect()
    assert len(oof) == valid.count()
    # Doubles saturate for extreme rows of a tiny fold, so the bounds are closed.
    assert all(0 <= r["prob_default"] <= 1 for r in oof)
    # Refit fold 0's model by hand: rows of fold 0 must be scored by it.
    train = valid.join(folds.filter("fold = 1").select("loan_id"), "loan_id")
    held = valid.join(folds.filter("fold = 0").select("loan_id"), "loan_id")
    by_hand = {r["loan_id"]: r["prob_default"] for r in
               mo.predict(mo.fit_default_model(train), held, ["loan_id"]).collect()}
    got = {r["loan_id"]: r["prob_default"] for r in oof if r["fold"] == 0}
    assert got.keys() == by_hand.keys()
    assert max(abs(got[k] - by_hand[k]) for k in got) < 1e-9


def test_bundle_round_trip(spark, valid, fitted, scratch):
    path = save_bundle(spark, ModelBundle(fitted, {"model_version": "v_test",
                                                   "risk_band_thresholds": {"low_max": 0.2, "medium_max": 0.3,
                                                                            "high_max": 0.4}}),
                       f"{scratch}/bundle")
    loaded = load_bundle(spark, path)
    assert loaded.model_version == "v_test" and loaded.cuts == (0.2, 0.3, 0.4)
    before = {r["loan_id"]: r["prob_default"] for r in mo.predict(fitted, valid, ["loan_id"]).collect()}
    after = {r["loan_id"]: r["prob_default"] for r in mo.predict(loaded.model, valid, ["loan_id"]).collect()}
    assert before == after
    bare = save_bundle(spark, ModelBundle(fitted, {}), f"{scratch}/bare")
    assert load_bundle(spark, bare).model_version == "v2_logreg_guarded"
    assert load_bundle(spark, bare).cuts == (0.10, 0.25, 0.50)
    with pytest.raises(BundleError):
        load_bundle(spark, f"{scratch}/no-such-bundle")
