"""The training job: report, bundle, report file, rejections file and refusals."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from loanwise import jobs
from loanwise.operators.model import SingleClassError
from loanwise.operators.validation import MissingColumnsError
from loanwise.plans import training
from loanwise.sources.bundle import load_bundle

AS_OF = dt.date(2026, 1, 1)


@pytest.fixture(scope="module")
def trained(spark, sf0001):
    import tempfile
    work = tempfile.mkdtemp(prefix="loanwise-train-")
    result = training.train_default_model(spark, jobs.model_dataset(spark, sf0001), work, as_of=AS_OF)
    return result, work


def test_report_values(trained, spark, sf0001):
    result, _ = trained
    r = result.report
    summary = jobs.training_validation_summary(spark, sf0001).first()
    assert (r["total_rows"], r["valid_rows"], r["rejected_rows"]) == \
        (summary["total_rows"], summary["valid_rows"], summary["rejected_rows"])
    assert r["validation_mode"] in ("stratified_cross_validation", "training_fallback")
    assert 0.05 <= r["decision_threshold"] <= 0.95
    assert round(r["decision_threshold"] * 100, 6) == round(r["decision_threshold"] * 100)
    assert 0.01 <= r["low_max"] <= r["medium_max"] <= r["high_max"] <= 0.99
    assert r["model_version"] == "v2_logreg_guarded"
    frame = result.report_frame(spark)
    assert frame.count() == 1 and "brier_score" in frame.columns
    bands = result.band_summary.collect()
    assert [b["risk_band"] for b in sorted(bands, key=lambda b: ("Low", "Medium", "High", "Very High").index(b["risk_band"]))] == \
        ["Low", "Medium", "High", "Very High"]
    assert sum(b["rows"] for b in bands) == r["valid_rows"]
    support = {e["entry"]: e["support"] for e in result.classification_report.collect()}
    assert support["0"] + support["1"] == r["valid_rows"]


def test_bundle_and_files(trained, spark):
    result, work = trained
    bundle = load_bundle(spark, result.bundle_path)
    meta = bundle.metadata
    for key in ("model_version", "trained_at", "numeric_features", "categorical_features",
                "decision_threshold", "risk_band_thresholds", "validation_mode", "metrics"):
        assert key in meta
    assert bundle.cuts == (result.report["low_max"], result.report["medium_max"], result.report["high_max"])
    report = json.loads(spark.read.text(f"{result.bundle_path}/report").first()["value"])
    assert set(report["risk_band_summary"]) == {"Low", "Medium", "High", "Very High"}
    assert {"0", "1", "accuracy", "macro avg", "weighted avg"} <= set(report["classification_report"])
    rejections = training.training_rejections_table(spark, work)
    assert rejections.latest()[1] == result.report["rejected_rows"]


def test_refusals(spark, sf0001, scratch):
    dataset = jobs.model_dataset(spark, sf0001)
    with pytest.raises(training.TrainingDataError, match="empty"):
        training.train_default_model(spark, dataset.limit(0), f"{scratch}/a", as_of=AS_OF)
    all_bad = dataset.withColumn("gender", F.lit("not listed"))
    with pytest.raises(training.TrainingDataError, match="rejected"):
        training.train_default_model(spark, all_bad, f"{scratch}/b", as_of=AS_OF)
    # The rejections file of that run holds every row.
    assert training.training_rejections_table(spark, f"{scratch}/b").latest()[1] == dataset.count()
    one_class = dataset.withColumn("loan_status", F.lit("Active")).withColumn("default_flag", F.lit(0))
    with pytest.raises(SingleClassError):
        training.train_default_model(spark, one_class, f"{scratch}/c", as_of=AS_OF)
    with pytest.raises(MissingColumnsError, match=r"\['default_flag', 'state'\]"):
        training.train_default_model(spark, dataset.drop("state", "default_flag"), f"{scratch}/d", as_of=AS_OF)
