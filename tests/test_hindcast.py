"""Explanations, backtests by year and rescoring against plain Python versions."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from loanwise import jobs
from loanwise.operators import model as mo
from loanwise.operators.explanation import explain_predictions
from loanwise.operators.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from loanwise.plans import hindcast
from loanwise.sources.bundle import ModelBundle


@pytest.fixture(scope="module")
def valid(spark, sf0001):
    return jobs.valid_training_rows(spark, sf0001).persist()


@pytest.fixture(scope="module")
def model(valid):
    return mo.fit_default_model(valid)


def test_each_feature_is_replaced_by_its_mean(spark, valid, model):
    loans = valid.withColumn("city", F.when(F.col("loan_id") % 3 == 0, "Unseen").otherwise(F.col("city")))
    terms = mo.model_terms(spark, model).collect()
    intercept = next(t["coefficient"] for t in terms if t["term_kind"] == "intercept")
    number = {t["feature"]: t["coefficient"] for t in terms if t["term_kind"] == "numeric"}
    level = {(t["feature"], t["level"]): t["coefficient"] for t in terms if t["term_kind"] == "indicator"}
    scale = {r["feature"]: (r["mean"], r["scale"]) for r in mo.standard_scale(valid).collect()}

    def parts(row):
        found = {c: number[c] * (float(row[c]) - scale[c][0]) / scale[c][1] for c in NUMERIC_FEATURES}
        return found | {c: level.get((c, row[c]), 0.0) for c in CATEGORICAL_FEATURES}

    train = [parts(r) for r in valid.collect()]
    mean = {c: sum(p[c] for p in train) / len(train) for c in train[0]}
    want = {}
    for row in loans.collect():
        own = parts(row)
        odds = intercept + sum(own.values())
        for c, part in own.items():
            want[row["loan_id"], c] = (1 / (1 + math.exp(-odds)), 1 / (1 + math.exp(part - mean[c] - odds)))
    rows = explain_predictions(model, valid, loans).collect()
    assert len(rows) == len(want)
    for r in rows:
        assert (r["prob_default"], r["prob_if_average"]) == pytest.approx(want[r["loan_id"], r["feature"]], rel=1e-6)
    by_loan = {}
    for r in sorted(rows, key=lambda r: (r["loan_id"], r["position"])):
        by_loan.setdefault(r["loan_id"], []).append(r["prob_if_average"])
    assert all(len(p) == 19 and all(a <= b * (1 + 1e-9) for a, b in zip(p, p[1:])) for p in by_loan.values())


def test_very_small_probabilities_are_not_zero(spark):
    p = spark.range(1).select(mo.logistic(F.lit(-50.0)).alias("p")).first()["p"]
    assert p == pytest.approx(math.exp(-50), rel=1e-9)


def test_each_year_is_judged_by_earlier_loans(spark, valid):
    recent = valid.withColumn("disdursment_date", F.when(F.year("disdursment_date") < 2022, F.lit("2021-05-05").cast("date"))
                              .when(F.year("disdursment_date") > 2022, F.lit("2023-05-05").cast("date")).otherwise(F.col("disdursment_date")))
    out = {r["year"]: r for r in hindcast.out_of_time_backtest(recent).collect()}
    years = {y: recent.where(F.year("disdursment_date") == y) for y in (2021, 2022, 2023)}
    assert sorted(out) == [2022, 2023]
    assert out[2023]["train_rows"] == years[2021].count() + years[2022].count()
    test = mo.predict(mo.fit_default_model(years[2021].union(years[2022])), years[2023], [mo.LABEL]).collect()
    bad, good = ([r["prob_default"] for r in test if r[mo.LABEL] == y] for y in (1, 0))
    assert (out[2023]["test_rows"], out[2023]["test_defaults"]) == (len(test), len(bad))
    wins = sum((b > g) + (b == g) / 2 for b in bad for g in good)
    assert out[2023]["roc_auc"] == pytest.approx(wins / len(bad) / len(good), abs=1e-4)


def test_one_class_before_a_year_gives_no_metrics(valid):
    out = hindcast.out_of_time_backtest(valid.where("default_flag = 0")).collect()
    assert out and all(r["roc_auc"] is None and r["brier_score"] is None for r in out)


def test_rescoring_covers_every_scored_loan(spark, sf0001, model):
    scores = spark.read.parquet(f"{sf0001}/model_score.parquet")
    dataset = jobs.model_dataset(spark, sf0001)
    cuts = {"low_max": 0.1, "medium_max": 0.25, "high_max": 0.5}
    bundle = ModelBundle(model, {"model_version": "new", "risk_band_thresholds": cuts})
    rows = hindcast.rescore_book(bundle, dataset, scores, jobs.AS_OF).persist()
    found = {r["loan_id"]: r for r in rows.collect()}
    latest = {}
    for s in sorted(scores.collect(), key=lambda s: (s["prediction_date"] is not None, s["prediction_date"] or 0, s["score_id"])):
        latest[s["loan_id"]] = s
    known = {r["loan_id"] for r in dataset.select("loan_id").collect()}
    assert set(found) == set(latest) & known
    assert any(r["rejection_reasons"] for r in found.values()) and any(r["new_band"] for r in found.values())
    for loan, r in found.items():
        s = latest[loan]
        assert (r["stored_version"], r["stored_prob_default"], r["stored_band"]) == (s["model_version"], s["prob_default"], s["risk_band"])
        assert (r["rejection_reasons"] is None) == (r["new_prob_default"] is not None) == (r["new_band"] is not None)
    assert sum(r["loans"] for r in hindcast.band_migration(rows).collect()) == len(found)
