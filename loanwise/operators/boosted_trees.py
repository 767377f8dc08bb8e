"""Boosted decision trees for the default probability, over the features of the logistic model.

Trees ask for one number per feature. A text is therefore replaced by the
default rate of the training rows that have it. Texts that few of them have,
or none, take the overall rate, as the rate of a few rows would give away
their outcomes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanwise.operators.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from loanwise.operators.model import FEATURES, LABEL, PROBABILITY, ROWS_PER_FIT_TASK, SingleClassError, class_counts

TREES, DEPTH, STEP = 20, 4, 0.2
#: A text needs this share of the training rows, so a feature has 200 rates at most, and this many of them.
LEAST_SHARE, LEAST_ROWS = 0.005, 30
SEED = 42
_NUMBER = "__n_"


@dataclass
class BoostedTrees:
    """Fitted trees with the default rates of texts, ``{feature: {text: rate}}``; a missing text has the empty key."""

    rates: dict[str, dict[str, float]]
    overall_rate: float
    trees: PipelineModel

    @property
    def stages(self) -> list[Transformer]:
        """The fitted stages, as a pipeline of any other kind of model has them."""
        return self.trees.stages

    def transform(self, rows: DataFrame) -> DataFrame:
        return self.trees.transform(with_numbers(rows, self.rates, self.overall_rate))


def _level(feature: str) -> Column:
    """A feature's text as a key that tells NULL from the empty text."""
    return F.coalesce(F.concat(F.lit("="), feature), F.lit(""))


def level_rates(train: DataFrame, rows: int) -> dict[str, dict[str, float]]:
    """The default rate of each text that enough rows have."""
    levels = F.array(*(F.struct(F.lit(name).alias("feature"), _level(name).alias("level")) for name in CATEGORICAL_FEATURES))
    common = train.select(LABEL, F.inline(levels)).groupBy("feature", "level").agg(
        F.count("*").alias("rows"), F.avg(LABEL).alias("rate")).where(F.col("rows") >= max(LEAST_ROWS, LEAST_SHARE * rows))
    rates = {name: {} for name in CATEGORICAL_FEATURES}
    for row in common.collect():
        rates[row["feature"]][row["level"]] = row["rate"]
    return rates


def with_numbers(rows: DataFrame, rates: dict[str, dict[str, float]], overall_rate: float) -> DataFrame:
    """Add a number for every feature."""
    def rate(name: str) -> Column:
        if not rates[name]:
            return F.lit(overall_rate)
        known = F.create_map(*(F.lit(part) for entry in sorted(rates[name].items()) for part in entry))
        return F.coalesce(F.try_element_at(known, _level(name)), F.lit(overall_rate))

    return rows.select("*", *(F.col(name).cast("double").alias(_NUMBER + name) for name in NUMERIC_FEATURES),
                       *(rate(name).alias(_NUMBER + name) for name in CATEGORICAL_FEATURES))


def fit_boosted_trees(train: DataFrame) -> BoostedTrees:
    """Fit the text rates and the trees on the training rows alone."""
    non_defaults, defaults = class_counts(train)
    rows = non_defaults + defaults
    if not (non_defaults and defaults):
        raise SingleClassError("training data holds only one class of default_flag")
    rates, overall_rate = level_rates(train, rows), defaults / rows
    columns = [_NUMBER + name for name in NUMERIC_FEATURES + CATEGORICAL_FEATURES]
    numbers = with_numbers(train, rates, overall_rate).select(*columns, F.col(LABEL).cast("double").alias("__label")).repartition(
        max(1, -(-rows // ROWS_PER_FIT_TASK)))
    trees = GBTClassifier(featuresCol=FEATURES, labelCol="__label", predictionCol="__prediction", maxIter=TREES, maxDepth=DEPTH,
                          stepSize=STEP, seed=SEED).setProbabilityCol(PROBABILITY).setRawPredictionCol("__raw")
    return BoostedTrees(rates, overall_rate, Pipeline(stages=[
        VectorAssembler(inputCols=columns, outputCol=FEATURES), trees]).fit(numbers))
