"""The repayment history of loans as it was known when they were scored."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanwise.operators.dataset import default_flag, with_borrowers

#: Up to so many scoring times (some 10 MB) are broadcast to the repayments.
BROADCAST_SCORINGS = 500_000
COUNTS = ("num_30_plus_late", "num_missed_payments", "total_sheduled_payments")


def history_at_scoring(repayments: DataFrame, scores: DataFrame) -> DataFrame:
    """The repayment measures of each loan and ``prediction_date``, over the rows entered by then.

    A repayment counts from the first scoring of its loan that knew it. It is
    totalled there, before any shuffle where the scoring times can be broadcast,
    and the totals of a loan are then added up from scoring to scoring. So no
    repayment is copied for several scores, and a loan with very many
    repayments is no burden.
    """
    scorings = scores.select("loan_id", "prediction_date").dropna().distinct()
    of_loan = scorings.groupBy("loan_id").agg(F.array_sort(F.collect_list("prediction_date")).alias("scorings"))
    if scorings.count() <= BROADCAST_SCORINGS:
        of_loan = F.broadcast(of_loan)
    first = F.get(F.filter("scorings", lambda at: at >= F.col("created_at")), F.lit(0))
    entered = repayments.where("created_at IS NOT NULL").join(of_loan, "loan_id").select(
        "loan_id", first.alias("prediction_date"), "days_late", "status").where("prediction_date IS NOT NULL")
    added = entered.groupBy("loan_id", "prediction_date").agg(
        F.sum(F.col("days_late").cast("decimal(10,0)")).alias("days"), F.count("days_late").alias("known_days"),
        F.count_if(F.col("days_late") > 30).alias("num_30_plus_late"),
        F.count_if(F.col("status") == "Missed").alias("num_missed_payments"), F.count("*").alias("total_sheduled_payments"))
    by_then = Window.partitionBy("loan_id").orderBy("prediction_date").rowsBetween(Window.unboundedPreceding, 0)
    known = scorings.join(added, ["loan_id", "prediction_date"], "left").select(
        "loan_id", "prediction_date", *(F.sum(name).over(by_then).alias(name) for name in ("days", "known_days", *COUNTS)))
    return known.select("loan_id", "prediction_date",
                        F.try_divide("days", F.col("known_days").cast("decimal(20,0)")).cast("decimal(14,4)").alias("avg_days_late"), *COUNTS)


def dataset_at_scoring(customers: DataFrame, loan: DataFrame, repayments: DataFrame, scores: DataFrame) -> DataFrame:
    """Each stored score of a loan with a borrower, its repayment history without hindsight, and today's outcome."""
    loans = with_borrowers(loan.select("loan_id", "customer_id", "loan_status"), customers).select(
        "loan_id", "customer_id", default_flag().alias("default_flag"))
    known = history_at_scoring(repayments, scores)
    return scores.select("score_id", "prediction_date", "loan_id").join(loans, "loan_id").join(
        known, ["loan_id", "prediction_date"], "left").select(
        "score_id", "prediction_date", "loan_id", "customer_id", "default_flag",
        F.coalesce("avg_days_late", F.lit(0).cast("decimal(14,4)")).alias("avg_days_late"),
        *(F.coalesce(name, F.lit(0)).alias(name) for name in COUNTS))
