"""Which kind of model to train: both are judged on rows they were not fitted on."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanwise.operators import metrics
from loanwise.operators import model as mo
from loanwise.operators.boosted_trees import fit_boosted_trees

#: In order of preference where all else is equal.
MODELS = {"logistic_regression": mo.fit_default_model, "gradient_boosted_trees": fit_boosted_trees}
COMPARISON_SCHEMA = ("model_name string, rows bigint, defaults bigint, roc_auc double, average_precision double, "
                     "brier_score double, selected boolean")


def compare_models(valid: DataFrame) -> DataFrame:
    """Fit each model on the same folds of validated rows and score every row by the fit that did not see it.

    Returns each model's rows and metrics, and marks the one with the higher
    area under the curve, then the higher average precision, then the logistic
    regression. There are no rows where the data are too few for folds.
    """
    valid = valid.persist(StorageLevel.MEMORY_AND_DISK)
    folds, _ = mo.plan_folds(*mo.class_counts(valid))
    if not folds:
        valid.unpersist()
        return valid.sparkSession.createDataFrame([], COMPARISON_SCHEMA)
    rows = mo.with_fold_column(valid, mo.stratified_folds(valid, folds)).persist(StorageLevel.MEMORY_AND_DISK)
    training = mo.fold_training_frames(rows, folds)
    scored = None
    for name, fit in MODELS.items():
        held_out = mo.held_out_predictions(rows, mo.fit_models(training, fit=fit)).select(
            F.lit(name).alias("model_name"), F.col(mo.LABEL).alias("y"), F.col("prob_default").alias("p"))
        scored = held_out if scored is None else scored.unionByName(held_out)
    scored = scored.checkpoint()
    rows.unpersist()
    valid.unpersist()
    by_model = ["model_name"]
    measured = metrics.roc_auc(scored, by_model).join(metrics.average_precision(scored, by_model), by_model).join(
        metrics.brier_score(scored, by_model), by_model)
    preference = Window.partitionBy().orderBy(  # one row per model
        F.desc("roc_auc"), F.desc("average_precision"), F.col("model_name") != next(iter(MODELS)))
    return measured.select("model_name", "rows", F.col("positives").alias("defaults"), "roc_auc", "average_precision", "brier_score",
                           (F.row_number().over(preference) == 1).alias("selected"))
