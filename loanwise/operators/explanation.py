"""Why a loan got its default probability: what it would be if one feature were average."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanwise.operators import model as mo
from loanwise.operators.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from loanwise.operators.ordering import join_small


def explain_predictions(model: PipelineModel, train: DataFrame, loans: DataFrame) -> DataFrame:
    """One row per loan and model feature, for validated ``loans`` and the ``train`` rows that the model was fitted on.

    A feature's part is what it adds to the log-odds: its coefficient times the
    standardised number, or the coefficient of the loan's level (0 for one not
    seen in training). ``prob_if_average`` replaces that part by its mean over
    the training rows and leaves all others. ``position`` 1 raised the risk
    most; equal effects are ordered by feature name.
    """
    code = F.coalesce(F.concat(F.lit(mo.LEVEL_PREFIX), F.col("level")), F.lit(mo.NULL_LEVEL)).alias("code")
    levels = (mo.model_terms(train.sparkSession, model).where("term_kind = 'indicator'")
              .select("feature", code, "coefficient"))
    # One row per categorical feature. Standardised numbers have a mean of 0.
    means = (mo.one_hot_levels(train).select("feature", code, "rows").join(levels, ["feature", "code"])
             .groupBy("feature").agg((F.sum(F.col("coefficient") * F.col("rows")) / F.sum("rows")).alias("mean")))

    fitted = model.stages[-1].coefficients
    numbers = [F.struct(F.lit(name).alias("feature"), F.lit(None).cast("string").alias("code"),
                        (F.col(mo.standardised(name)) * F.lit(float(fitted[i]))).alias("part"))
               for i, name in enumerate(NUMERIC_FEATURES)]
    texts = [F.struct(F.lit(name).alias("feature"), F.col(mo.coded(name)).alias("code"), F.lit(None).cast("double").alias("part"))
             for name in CATEGORICAL_FEATURES]
    parts = (model.transform(loans)
             .select("loan_id", vector_to_array(mo.MARGIN)[1].alias("margin"), F.explode(F.array(*numbers, *texts)).alias("of"))
             .select("loan_id", "margin", "of.*"))
    known = join_small(parts, levels, ["feature", "code"], "left").join(F.broadcast(means), "feature", "left")
    excess = F.coalesce("part", "coefficient", F.lit(0.0)) - F.coalesce("mean", F.lit(0.0))
    strongest = Window.partitionBy("loan_id").orderBy(F.desc("excess"), "feature")
    return known.withColumn("excess", excess).select(
        "loan_id", "feature", mo.logistic(F.col("margin")).alias("prob_default"),
        mo.logistic(F.col("margin") - F.col("excess")).alias("prob_if_average"), F.row_number().over(strongest).alias("position"))
