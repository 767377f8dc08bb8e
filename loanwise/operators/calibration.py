"""True default probabilities for stored scores, by the best non-decreasing map.

Scores have four decimals, so a model version has at most some ten thousand
distinct ones however many loans it scored. Spark counts rows and defaults per
distinct score; one small group per version is then fitted.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanwise.operators.dataset import default_flag

SCHEMA = "model_version string, prob_default decimal(6,4), rows bigint, defaults bigint, calibrated double"


def non_decreasing_rates(rows: list[int], defaults: list[int]) -> list[float]:
    """The non-decreasing sequence with the least squared error to the default rates, weighted by rows.

    Neighbouring scores whose rates fall are pooled until no rate falls. Rates
    are compared as whole-number products, so there is no rounding.
    """
    pools: list[tuple[int, int, int]] = []
    for n, bad in zip(rows, defaults):
        scores = 1
        while pools and pools[-1][1] * n >= bad * pools[-1][0]:
            last_n, last_bad, last_scores = pools.pop()
            n, bad, scores = n + last_n, bad + last_bad, scores + last_scores
        pools.append((n, bad, scores))
    return [bad / n for n, bad, scores in pools for _ in range(scores)]


def _fit(scores: pd.DataFrame) -> pd.DataFrame:
    scores = scores.sort_values("prob_default")
    return scores.assign(calibrated=non_decreasing_rates(scores["rows"].tolist(), scores["defaults"].tolist()))


def calibrate_scores(model_score: DataFrame, loan: DataFrame) -> DataFrame:
    """One row per model version and distinct score: its rows, defaults and calibrated probability.

    Scores without a loan or a probability are left out. A NULL version is a group of its own.
    """
    scored = model_score.where("prob_default is not null").select("loan_id", "model_version", "prob_default")
    counts = (scored.join(loan.select("loan_id", default_flag().alias("y")), "loan_id")
              .groupBy("model_version", "prob_default").agg(F.count("*").alias("rows"), F.sum("y").alias("defaults")))
    return counts.groupBy("model_version").applyInPandas(_fit, SCHEMA)
