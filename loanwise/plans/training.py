"""The training job: validate, cross-validate, tune, fit, save.

Only aggregates and model parameters reach the driver: validation counts,
class sizes, per-fit statistics, the chosen threshold and cuts. The validated
frame is persisted once and reused by every fit; held-out probabilities are
persisted and reduced to small histograms by the tuning operators.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanwise.operators import bands, metrics
from loanwise.operators import model as mo
from loanwise.operators.features import (CATEGORICAL_FEATURES, NUMERIC_FEATURES,
                                         engineered_features)
from loanwise.operators.validation import (REASONS, TRAINING_REQUIRED_COLUMNS,
                                           require_columns, split_valid_rejected,
                                           with_reasons)
from loanwise.sources.bundle import DEFAULT_MODEL_VERSION, BundleRegistry, ModelBundle
from loanwise.sources.csv import CSV_OPTIONS
from loanwise.sources.versioned import VersionedTable

_G = "__run"


class TrainingDataError(ValueError):
    pass


REPORT_SCHEMA = (
    "validation_mode string, total_rows bigint, valid_rows bigint, rejected_rows bigint, "
    "decision_threshold double, balanced_accuracy double, f1 double, precision double, "
    "recall double, low_max double, medium_max double, high_max double, roc_auc double, "
    "average_precision double, brier_score double, model_version string")


@dataclass
class TrainingResult:
    report: dict
    bundle_path: str
    tuning: DataFrame          # loan_id, default_flag, prob_default (held-out when folds)
    band_summary: DataFrame
    classification_report: DataFrame

    def report_frame(self, spark: SparkSession) -> DataFrame:
        cols = [c.split()[0] for c in REPORT_SCHEMA.split(", ")]
        return spark.createDataFrame([tuple(self.report[c] for c in cols)], REPORT_SCHEMA)


def training_rejections_table(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, f"{root}/training_rejections", fmt="csv", options=CSV_OPTIONS)


def train_default_model(spark: SparkSession, dataset: DataFrame, work_root: str,
                        as_of: dt.date | None = None,
                        model_version: str = DEFAULT_MODEL_VERSION,
                        trained_at: dt.datetime | None = None) -> TrainingResult:
    """Train on the model dataset and publish a bundle under ``work_root``.

    Fails when the dataset is empty, every row is rejected, only one class is
    present, or a required column is missing (with the sorted names).
    """
    require_columns(dataset, TRAINING_REQUIRED_COLUMNS)
    engineered = engineered_features(dataset, as_of=as_of)
    flagged = with_reasons(engineered, with_target=True).persist(StorageLevel.MEMORY_AND_DISK)
    counts = flagged.agg(F.count(F.lit(1)).alias("total"),
                         F.count_if(F.size(REASONS) == 0).alias("valid")).first()
    total, valid_rows = int(counts["total"]), int(counts["valid"])
    rejected_rows = total - valid_rows
    if total == 0:
        raise TrainingDataError("the training dataset is empty")
    valid, rejected = split_valid_rejected(flagged)
    training_rejections_table(spark, work_root).publish(rejected, rows=rejected_rows)
    if valid_rows == 0:
        raise TrainingDataError("every training row was rejected by validation")

    valid = valid.persist(StorageLevel.MEMORY_AND_DISK)
    n0, n1 = mo.class_counts(valid)
    folds, mode = mo.plan_folds(n0, n1)
    if folds:
        # The final fit and the k fold fits are independent: fit them together.
        with_folds = mo.with_fold_column(valid, mo.stratified_folds(valid, folds)).persist(
            StorageLevel.MEMORY_AND_DISK)
        final, *fold_models = mo.fit_models([valid] + mo.fold_training_frames(with_folds, folds))
        tuning = mo.held_out_predictions(with_folds, fold_models)
    else:
        final = mo.fit_default_model(valid)
        tuning = mo.predict(final, valid, ["loan_id", mo.LABEL])
    tuning = tuning.select("loan_id", mo.LABEL, "prob_default").checkpoint()

    rows = tuning.select(F.lit(1).alias(_G), F.col(mo.LABEL).alias("y"), F.col("prob_default").alias("p"))
    # The four tuning reductions read the same checkpointed probabilities and
    # do not depend on each other, so their jobs are submitted together.
    with ThreadPoolExecutor(max_workers=4) as pool:
        best_f = pool.submit(lambda: metrics.best_threshold(metrics.threshold_sweep(rows, [_G]), [_G]).first())
        cuts_f = pool.submit(lambda: bands.calibrate_bands(rows, [_G]).first())
        ranking_f = pool.submit(lambda: metrics.ranking_metrics(rows, [_G]).first())
        brier_f = pool.submit(lambda: metrics.brier_score(rows, [_G]).first())
        best, cuts, ranking, brier = best_f.result(), cuts_f.result(), ranking_f.result(), brier_f.result()
    low, medium, high = float(cuts["low_max"]), float(cuts["medium_max"]), float(cuts["high_max"])
    threshold = float(best["threshold"])
    band_summary = bands.band_summary(rows, [_G], low, medium, high).drop(_G)
    report_rows = metrics.classification_report(rows, [_G], threshold).drop(_G)

    def r4(x):
        return None if x is None else float(int(x * 10000 + 0.5)) / 10000

    report = {
        "validation_mode": mode,
        "total_rows": total, "valid_rows": valid_rows, "rejected_rows": rejected_rows,
        "decision_threshold": threshold,
        "balanced_accuracy": best["balanced_accuracy"], "f1": best["f1"],
        "precision": best["precision"], "recall": best["recall"],
        "low_max": low, "medium_max": medium, "high_max": high,
        "roc_auc": r4(ranking["roc_auc"]), "average_precision": r4(ranking["average_precision"]),
        "brier_score": brier["brier_score"],
        "model_version": model_version,
    }
    trained_at = trained_at or dt.datetime.now()
    metadata = {
        "model_version": model_version,
        "trained_at": trained_at.isoformat(),
        "numeric_features": list(NUMERIC_FEATURES),
        "categorical_features": list(CATEGORICAL_FEATURES),
        "decision_threshold": threshold,
        "risk_band_thresholds": {"low_max": low, "medium_max": medium, "high_max": high},
        "validation_mode": mode,
        "metrics": {k: report[k] for k in ("roc_auc", "average_precision", "brier_score",
                                           "balanced_accuracy", "f1", "precision", "recall")},
    }
    run_id = f"{trained_at:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    path = BundleRegistry(spark, work_root).publish(ModelBundle(final, metadata), run_id)
    full_report = dict(report)
    full_report["trained_at"] = metadata["trained_at"]
    full_report["feature_columns"] = {"numeric": list(NUMERIC_FEATURES),
                                      "categorical": list(CATEGORICAL_FEATURES)}
    full_report["risk_band_summary"] = {r["risk_band"]: {"count": r["rows"], "default_rate": r["default_rate"]}
                                        for r in band_summary.collect()}
    full_report["classification_report"] = {
        r["entry"]: {"precision": r["precision"], "recall": r["recall"],
                     "f1_score": r["f1_score"], "support": r["support"]}
        for r in report_rows.collect()}
    spark.createDataFrame([(json.dumps(full_report, sort_keys=True),)], "value string") \
        .coalesce(1).write.text(f"{path}/report")
    flagged.unpersist()
    return TrainingResult(report, path, tuning, band_summary, report_rows)

