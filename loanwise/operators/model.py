"""The default-probability model: a weighted, L2-regularised logistic
regression on standardised numeric features and one-hot categoricals.

The objective is 0.5 |beta|^2 + sum_i w_i log(1 + exp(-y_i (b + beta . x_i)))
with balanced class weights w, and the module ``newton`` finds its minimum. The
fitted model is Spark ML's LogisticRegressionModel. Its standardization is
turned off because the numeric block is already standardised with population
statistics, and indicators must be penalised as they are.

Everything that depends on the training rows (means, scales, levels, class
weights) is recomputed for every fit, so each cross-validation fold refits
them on its own training rows.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanwise.operators import newton
from loanwise.operators.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES

LABEL = "default_flag"
FOLD_SEED = 42
MAX_FOLDS = 5
CROSS_VALIDATION = "stratified_cross_validation"
TRAINING_FALLBACK = "training_fallback"
MAX_ITER = 1000
TOLERANCE = 1e-10
# Training rows per task of the iterative fit. Every solver iteration is one
# distributed pass, so tiny partitions only add scheduling cost, while large
# inputs still spread over many tasks.
ROWS_PER_FIT_TASK = 200_000
# Category values are indexed with a one-character prefix, because Spark ML
# refuses an empty category name; NULL becomes a NUL character, a level of its
# own that no prefixed value can equal.
LEVEL_PREFIX = "="
NULL_LEVEL = "\u0000"

_Z = "__z_"
_C = "__c_"
_I = "__i_"
_V = "__v_"
FEATURES = "__features"
PROBABILITY = "__probability"
MARGIN = "__raw"


def standardised(feature: str) -> str:
    """The column in which the fitted pipeline keeps a standardised numeric feature."""
    return _Z + feature


def coded(feature: str) -> str:
    """The column in which the fitted pipeline keeps a category's value with its prefix."""
    return _C + feature


class SingleClassError(ValueError):
    pass


# -- plan, weights and statistics ------------------------------------------------

def class_counts(train: DataFrame) -> tuple[int, int]:
    """(non_defaults, defaults); two aggregated numbers reach the driver."""
    row = train.agg(F.count_if(F.col(LABEL) == 0).alias("n0"),
                    F.count_if(F.col(LABEL) == 1).alias("n1")).first()
    return int(row["n0"]), int(row["n1"])


def plan_folds(non_defaults: int, defaults: int) -> tuple[int, str]:
    """Folds and mode from the class sizes; a missing class is an error."""
    if non_defaults == 0 or defaults == 0:
        raise SingleClassError("training data holds only one class of default_flag")
    rows = non_defaults + defaults
    if rows < 6 or min(non_defaults, defaults) < 2:
        return 0, TRAINING_FALLBACK
    return min(MAX_FOLDS, non_defaults, defaults), CROSS_VALIDATION


def validation_plan(train: DataFrame) -> DataFrame:
    n0, n1 = class_counts(train)
    folds, mode = plan_folds(n0, n1)
    spark = train.sparkSession
    return spark.createDataFrame(
        [(n0 + n1, n1, n0, folds, mode)],
        "rows bigint, defaults bigint, non_defaults bigint, folds int, validation_mode string")


def class_weights(train: DataFrame) -> DataFrame:
    """Balanced weights: total rows / (2 x rows of the class), per class."""
    counts = train.groupBy(LABEL).agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())  # at most two rows
    return counts.select(F.col(LABEL).cast("int").alias(LABEL), "rows",
                         (total / (F.lit(2.0) * F.col("rows"))).alias("weight"))


def _stats_row(train: DataFrame):
    aggs = []
    for name in NUMERIC_FEATURES:
        x = F.col(name).cast("double")
        aggs += [F.avg(x).alias(f"m_{name}"), F.stddev_pop(x).alias(f"s_{name}")]
    aggs += [F.count_if(F.col(LABEL) == 0).alias("n0"), F.count_if(F.col(LABEL) == 1).alias("n1")]
    return train.agg(*aggs).first()


def _scale(sd) -> float:
    return 1.0 if sd is None or sd == 0.0 else float(sd)


def standard_scale(train: DataFrame) -> DataFrame:
    """Mean and population deviation (1.0 when 0) of the numeric features."""
    aggs = []
    for name in NUMERIC_FEATURES:
        x = F.col(name).cast("double")
        aggs.append(F.struct(F.lit(name).alias("feature"), F.avg(x).alias("mean"),
                             F.stddev_pop(x).alias("sd")))
    stats = train.agg(F.array(*aggs).alias("s")).select(F.explode("s").alias("s")).select("s.*")
    return stats.select("feature", "mean",
                        F.when(F.col("sd").isNull() | (F.col("sd") == 0), F.lit(1.0))
                        .otherwise(F.col("sd")).alias("scale"))


def one_hot_levels(train: DataFrame) -> DataFrame:
    """Each categorical feature's distinct values (NULL a level of its own)
    with the rows holding them; one shuffle for all seven features."""
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("level"))
                      for c in CATEGORICAL_FEATURES])
    return (train.select(F.explode(pairs).alias("p")).select("p.feature", "p.level")
            .groupBy("feature", "level").agg(F.count(F.lit(1)).alias("rows")))


# -- folds ----------------------------------------------------------------------

def stratified_folds(train: DataFrame, k: int, seed: int = FOLD_SEED,
                     key: str = "loan_id", slices: int = 4096) -> DataFrame:
    """Assign each row to one of k folds, balanced within each class.

    Rows are ordered within their class by a seeded hash of the key, and the
    i-th row goes to fold i mod k, so fold sizes within a class differ by at
    most one. The rank is taken without a per-class global sort: the hash
    range is cut into ``slices`` ordered slices, each slice's offset comes
    from a window over the slice counts, and rows are numbered inside slices.
    """
    if k <= 0:
        return train.select(key, LABEL, F.lit(None).cast("int").alias("fold")).limit(0)
    h = F.xxhash64(F.lit(seed), F.col(key))
    staged = train.select(key, LABEL, h.alias("__h")).withColumn(
        "__s", (F.floor(F.col("__h") / F.lit(float(2 ** 52))) + F.lit(slices // 2)).cast("int"))
    counts = staged.groupBy(LABEL, "__s").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(LABEL).orderBy("__s").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(LABEL, "__s", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__o"))
    within = Window.partitionBy(LABEL, "__s").orderBy("__h", key)
    ranked = staged.withColumn("__r", F.row_number().over(within) - 1).join(offsets, [LABEL, "__s"])
    return ranked.select(key, F.col(LABEL).cast("int").alias(LABEL),
                         ((F.col("__o") + F.col("__r")) % F.lit(k)).cast("int").alias("fold"))


# -- fit and predict ----------------------------------------------------------------

def _literal(x: float) -> str:
    return f"CAST('{float(x)!r}' AS DOUBLE)"


def _preprocess_statement(means: dict, scales: dict) -> str:
    z = [f"(CAST({c} AS DOUBLE) - {_literal(means[c])}) / {_literal(scales[c])} AS {_Z}{c}"
         for c in NUMERIC_FEATURES]
    cats = [f"coalesce(concat('{LEVEL_PREFIX}', {c}), char(0)) AS {_C}{c}"
            for c in CATEGORICAL_FEATURES]
    return "SELECT *, " + ", ".join(z + cats) + " FROM __THIS__"


@dataclass
class FitInputs:
    means: dict
    scales: dict
    non_defaults: int
    defaults: int


def fit_inputs(train: DataFrame) -> FitInputs:
    row = _stats_row(train)
    means = {c: float(row[f"m_{c}"]) for c in NUMERIC_FEATURES}
    scales = {c: _scale(row[f"s_{c}"]) for c in NUMERIC_FEATURES}
    return FitInputs(means, scales, int(row["n0"]), int(row["n1"]))


def fit_default_model(train: DataFrame, max_iter: int = MAX_ITER,
                      tol: float = TOLERANCE) -> PipelineModel:
    """Fit the full pipeline (scaling, encoding, logistic regression)."""
    stats = fit_inputs(train)
    n0, n1 = stats.non_defaults, stats.defaults
    if n0 == 0 or n1 == 0:
        raise SingleClassError("training data holds only one class of default_flag")
    n = n0 + n1
    w0, w1 = n / (2.0 * n0), n / (2.0 * n1)
    labelled = train.select(
        *[F.col(c) for c in NUMERIC_FEATURES + CATEGORICAL_FEATURES],
        F.col(LABEL).cast("double").alias("__label"),
        F.when(F.col(LABEL) == 1, F.lit(w1)).otherwise(F.lit(w0)).alias("__weight"))
    preparation = Pipeline(stages=[
        SQLTransformer(statement=_preprocess_statement(stats.means, stats.scales)),
        StringIndexer(inputCols=[_C + c for c in CATEGORICAL_FEATURES],
                      outputCols=[_I + c for c in CATEGORICAL_FEATURES],
                      handleInvalid="keep", stringOrderType="alphabetAsc"),
        # The indexer's extra slot holds unseen values; dropLast drops exactly
        # that slot, so an unseen value encodes as all zeros.
        OneHotEncoder(inputCols=[_I + c for c in CATEGORICAL_FEATURES],
                      outputCols=[_V + c for c in CATEGORICAL_FEATURES], dropLast=True),
        VectorAssembler(inputCols=[_Z + c for c in NUMERIC_FEATURES]
                        + [_V + c for c in CATEGORICAL_FEATURES], outputCol=FEATURES),
    ]).fit(labelled)
    regression = LogisticRegression(
        featuresCol=FEATURES, labelCol="__label", weightCol="__weight",
        predictionCol="__prediction", probabilityCol=PROBABILITY,
        rawPredictionCol=MARGIN, family="binomial", fitIntercept=True,
        standardization=False, elasticNetParam=0.0,
        regParam=1.0 / (w0 * n0 + w1 * n1), maxIter=max_iter, tol=tol)
    first = [1 + len(NUMERIC_FEATURES)]  # the place of each categorical feature's first level
    for labels in preparation.stages[1].labelsArray:
        first.append(first[-1] + len(labels))
    numbers, levels = [_Z + c for c in NUMERIC_FEATURES], [_I + c for c in CATEGORICAL_FEATURES]
    places = [(F.col(c) + F.lit(at)).cast("long").alias(c) for c, at in zip(levels, first)]
    rows = preparation.transform(labelled).select(*numbers, *places, "__label", "__weight").repartition(
        max(1, -(-n // ROWS_PER_FIT_TASK))).persist(StorageLevel.MEMORY_AND_DISK)
    coefficients = newton.minimise(rows, numbers, levels, "__label", "__weight", first[-1], max_iter)
    rows.unpersist()
    fitted = newton.as_model(train.sparkSession, regression, coefficients)
    return PipelineModel(stages=[*preparation.stages, fitted])


def logistic(margin: Column) -> Column:
    """The probability for some log-odds, exact for very small ones too."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def predict(model: PipelineModel, df: DataFrame, keep: list[str]) -> DataFrame:
    """Probability of default (unrounded) for each row, beside ``keep`` columns."""
    scored = model.transform(df)
    # Spark's own value is 1 minus the other class's, which is 0 below about 1e-16.
    is_logistic = hasattr(model.stages[-1], "coefficients")
    p = logistic(vector_to_array(MARGIN)[1]) if is_logistic else vector_to_array(PROBABILITY)[1]
    return scored.select(*keep, p.alias("prob_default"))


def model_terms(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """The fitted intercept and coefficients, one row per term."""
    indexer = model.stages[1]
    lr = model.stages[-1]
    coef = lr.coefficients.toArray().tolist()
    rows = [("intercept", None, None, float(lr.intercept))]
    rows += [("numeric", c, None, coef[i]) for i, c in enumerate(NUMERIC_FEATURES)]
    at = len(NUMERIC_FEATURES)
    for feature, labels in zip(CATEGORICAL_FEATURES, indexer.labelsArray):
        for level in labels:
            value = None if level == NULL_LEVEL else level[len(LEVEL_PREFIX):]
            rows.append(("indicator", feature, value, coef[at]))
            at += 1
    return spark.createDataFrame(rows, "term_kind string, feature string, level string, coefficient double")


def fit_models(frames: list[DataFrame], parallelism: int | None = None,
               fit: Callable[[DataFrame], PipelineModel] = fit_default_model) -> list[PipelineModel]:
    """Fit one model per training frame.

    The fits are independent Spark jobs, submitted from a small thread pool
    the way Spark ML's CrossValidator does, so their stages share the cluster.
    """
    with ThreadPoolExecutor(max_workers=parallelism or len(frames)) as pool:
        return list(pool.map(fit, frames))


def with_fold_column(train: DataFrame, folds: DataFrame, key: str = "loan_id") -> DataFrame:
    return train.join(folds.select(key, "fold"), key)


def fold_training_frames(with_folds: DataFrame, k: int) -> list[DataFrame]:
    return [with_folds.filter(F.col("fold") != f) for f in range(k)]


def held_out_predictions(with_folds: DataFrame, models: list[PipelineModel],
                         key: str = "loan_id") -> DataFrame:
    """Each fold's rows scored by the model that did not see them."""
    parts = [predict(m, with_folds.filter(F.col("fold") == f), [key, LABEL, "fold"])
             for f, m in enumerate(models)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def out_of_fold_predict(train: DataFrame, folds: DataFrame, k: int,
                        key: str = "loan_id", parallelism: int | None = None) -> DataFrame:
    """Score each row with a model fitted on the other folds only."""
    with_folds = with_fold_column(train, folds, key)
    models = fit_models(fold_training_frames(with_folds, k), parallelism)
    return held_out_predictions(with_folds, models, key)
