"""Would the model have held up over time, and how would a new one move the scores already given?"""

from __future__ import annotations

import datetime as dt
from itertools import accumulate

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanwise.operators import metrics
from loanwise.operators import model as mo
from loanwise.operators.bands import band_of
from loanwise.operators.book import latest_scores
from loanwise.operators.features import NUMERIC_FEATURES, engineered_features
from loanwise.operators.validation import REASONS, with_reasons
from loanwise.sources.bundle import ModelBundle

YEARS_SCHEMA = "year int, train_rows bigint, test_rows bigint, test_defaults bigint"
#: Models fitted at the same time.
PARALLEL_FITS = 4


def out_of_time_backtest(valid: DataFrame) -> DataFrame:
    """For each year of disbursement but the first: how a model fitted on all earlier loans ranks that year's.

    Loans without a disbursement date are left out. The metrics are NULL where
    the earlier loans hold one class only.
    """
    spark = valid.sparkSession
    dated = (valid.where("disdursment_date is not null").withColumn("year", F.year("disdursment_date"))
             .persist(StorageLevel.MEMORY_AND_DISK))
    years = dated.groupBy("year").agg(F.count("*").alias("rows"), F.sum(mo.LABEL).alias("defaults")).orderBy("year").collect()
    earlier = list(accumulate(r["rows"] for r in years))
    bad = list(accumulate(r["defaults"] for r in years))
    tests = [(r["year"], earlier[i], r["rows"], r["defaults"]) for i, r in enumerate(years[1:])]
    fitted = [r["year"] for i, r in enumerate(years[1:]) if 0 < bad[i] < earlier[i]]
    models = mo.fit_models([dated.where(F.col("year") < y) for y in fitted], PARALLEL_FITS) if fitted else []
    scored = dated.select("year", F.col(mo.LABEL).alias("y"), F.lit(None).cast("double").alias("p")).limit(0)
    for year, model in zip(fitted, models):
        of_year = mo.predict(model, dated.where(F.col("year") == year), ["year", mo.LABEL])
        scored = scored.unionByName(of_year.select("year", F.col(mo.LABEL).alias("y"), F.col("prob_default").alias("p")))
    scored = scored.checkpoint()
    dated.unpersist()
    found = spark.createDataFrame(tests, YEARS_SCHEMA)
    for measure, name in ((metrics.roc_auc, "roc_auc"), (metrics.average_precision, "average_precision"), (metrics.brier_score, "brier_score")):
        found = found.join(measure(scored, ["year"]).select("year", name), "year", "left")
    return found


def rescore_book(bundle: ModelBundle, dataset: DataFrame, model_score: DataFrame, as_of: dt.date) -> DataFrame:
    """Every loan that has a score, with its latest stored one and what the bundle's model gives it now.

    Loans that fail validation keep their reasons and get no new probability.
    The stored scores are not changed.
    """
    stored = latest_scores(model_score).select(
        "loan_id", F.col("model_version").alias("stored_version"), F.col("prob_default").alias("stored_prob_default"),
        F.col("risk_band").alias("stored_band"))
    flagged = with_reasons(engineered_features(dataset.join(stored, "loan_id"), as_of=as_of), with_target=False)
    # Rejected loans pass through the model with zeros for missing numbers, so that all are read once.
    whole = flagged.withColumns({c: F.coalesce(c, F.lit(0)) for c in NUMERIC_FEATURES})
    kept = ["loan_id", "stored_version", "stored_prob_default", "stored_band"]
    is_valid = F.size(REASONS) == 0
    new = F.when(is_valid, F.col("prob_default"))
    return mo.predict(bundle.model, whole, [*kept, REASONS]).select(
        *kept, F.when(~is_valid, F.array_join(REASONS, "; ")).alias(REASONS), new.alias("new_prob_default"),
        F.when(is_valid, band_of(new, *bundle.cuts)).alias("new_band"), F.lit(bundle.model_version).alias("new_version"))


def band_migration(rescored: DataFrame) -> DataFrame:
    """How many loans move from each stored version and band to each new band."""
    return rescored.groupBy("stored_version", "stored_band", "new_band").agg(F.count("*").alias("loans"))
