"""The loan book over time: principal outstanding, expected losses, lateness and missing instalments.

Repayments are reduced to one row per loan and month before they meet the loan
table, so a loan with very many instalments adds little to any join. Where a
loan id repeats, its earliest date, smallest term and first type (by text) count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanwise.operators.ordering import null_safe_join

MONEY = "decimal(38,2)"
LATE_DAYS = 30


def latest_scores(model_score: DataFrame) -> DataFrame:
    """One score per loan: the latest prediction_date (NULL is earliest), ties by larger score_id."""
    kept = [c for c in model_score.columns if c != "loan_id"]
    latest = F.max_by(F.struct(*kept), F.struct("prediction_date", "score_id"))
    return model_score.groupBy("loan_id").agg(latest.alias("s")).select("loan_id", "s.*")


def _amount(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(0))


def _month_number(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date)


def expected_loss(loan: DataFrame, repayments: DataFrame, model_score: DataFrame) -> DataFrame:
    """Active loans per type and stored risk band: principal not yet repaid, and that weighted by default probability.

    Loans without a score have a NULL band. Nothing is recovered after a default.
    """
    repaid = (repayments.where("status = 'Paid'").groupBy("loan_id")
              .agg(F.sum("principle_component").alias("repaid")))
    scores = latest_scores(model_score.select("loan_id", "score_id", "prediction_date", "prob_default", "risk_band"))
    active = loan.where("loan_status = 'Active'").select("loan_id", "loan_type", "loan_amount")
    left = F.greatest(_amount("loan_amount") - _amount("repaid"), F.lit(0))
    book = (active.join(repaid, "loan_id", "left").join(scores, "loan_id", "left")
            .select("loan_type", "risk_band", "prob_default", left.alias("left")))
    scored = F.when(F.col("prob_default").isNotNull(), F.col("left"))
    return book.groupBy("loan_type", "risk_band").agg(
        F.count("*").alias("loans"), F.sum("left").cast(MONEY).alias("outstanding"),
        F.coalesce(F.sum(scored), F.lit(0)).cast(MONEY).alias("scored_outstanding"),
        F.coalesce(F.sum(F.col("prob_default") * F.col("left")), F.lit(0)).cast("double").alias("expected_loss"))


def lateness_trend(repayments: DataFrame, loan: DataFrame, as_of: dt.date) -> DataFrame:
    """Share of instalments over 30 days late, per quarter of disbursement and month on book.

    Only instalments due at least 31 days before ``as_of`` count, since later
    ones cannot be that late yet. Those without a loan or a disbursement date
    form one row with NULL keys.
    """
    due = repayments.where(F.col("due_date") < F.lit(as_of - dt.timedelta(days=LATE_DAYS)))
    monthly = due.groupBy("loan_id", _month_number(F.col("due_date")).alias("due")).agg(
        F.count("*").alias("n"), F.count_if(F.col("days_late") > LATE_DAYS).alias("late"))
    lent = loan.groupBy("loan_id").agg(F.min("disdursment_date").alias("lent"))
    aged = monthly.join(lent, "loan_id", "left").select(
        F.trunc("lent", "quarter").alias("vintage"), (F.col("due") - _month_number(F.col("lent"))).alias("months_on_book"), "n", "late")
    return aged.groupBy("vintage", "months_on_book").agg(
        F.sum("n").alias("instalments"), F.sum("late").alias("late_instalments"),
        (F.sum("late") / F.sum("n")).alias("late_share"))


def portfolio_trend(loan: DataFrame, repayments: DataFrame, as_of: dt.date) -> DataFrame:
    """Principal lent, repaid and outstanding per loan type and calendar month before that of ``as_of``.

    Months without entries are included from the earliest entry of any type on.
    A payment without a date counts in the month it was due.
    """
    this_month = as_of.replace(day=1)
    dated = loan.where("disdursment_date is not null")
    lent = dated.select("loan_type", F.trunc("disdursment_date", "month").alias("month"), F.lit(1).alias("loan"),
                        _amount("loan_amount").alias("lent"), F.lit(0).cast(MONEY).alias("repaid"))
    paid_on = F.trunc(F.coalesce("payment_date", "due_date"), "month")
    paid = (repayments.where("status = 'Paid'").groupBy("loan_id", paid_on.alias("month"))
            .agg(F.coalesce(F.sum("principle_component"), F.lit(0)).alias("repaid")))
    types = dated.groupBy("loan_id").agg(F.min("loan_type").alias("loan_type"))
    repaid = paid.join(types, "loan_id").select("loan_type", "month", F.lit(0).alias("loan"), F.lit(0).cast(MONEY).alias("lent"), "repaid")
    sums = (lent.unionByName(repaid).where(F.col("month") < F.lit(this_month)).groupBy("loan_type", "month")
            .agg(F.sum("loan").alias("loans"), F.sum("lent").cast(MONEY).alias("lent"), F.sum("repaid").cast(MONEY).alias("repaid")))
    # One row per loan type reaches this window.
    first = F.min(F.min("month")).over(Window.partitionBy())
    months = F.sequence(F.col("first"), F.add_months(F.lit(this_month), -1), F.expr("interval 1 month"))
    grid = sums.groupBy("loan_type").agg(first.alias("first")).select("loan_type", F.explode(months).alias("month"))
    filled = null_safe_join(grid, sums, ["loan_type", "month"], "left").select(
        "loan_type", "month", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("loans", "lent", "repaid")))
    so_far = Window.partitionBy("loan_type").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    outstanding = F.sum(F.col("lent") - F.col("repaid")).over(so_far)
    return filled.select("loan_type", "month", "loans", F.col("lent").cast(MONEY).alias("lent"),
                         F.col("repaid").cast(MONEY).alias("repaid"), outstanding.cast(MONEY).alias("outstanding"))


def reconcile_instalments(loan: DataFrame, repayments: DataFrame, as_of: dt.date) -> DataFrame:
    """Recorded instalments of every loan against a schedule of one in each month of its term.

    Only months before that of ``as_of`` count. ``missing`` months have no
    instalment, ``surplus`` ones are beyond the first of their month, and
    ``outside`` ones lie in no scheduled month. A loan without a date or a term
    of at least one month has no schedule. Rows without a loan id are left out.
    """
    this_month = as_of.year * 12 + as_of.month
    due = F.when(F.col("due_date") < F.lit(as_of.replace(day=1)), _month_number(F.col("due_date")))
    monthly = (repayments.where("loan_id is not null").groupBy("loan_id", due.alias("due"))
               .agg(F.count("*").alias("n")))
    terms = loan.where("loan_id is not null").groupBy("loan_id").agg(
        _month_number(F.min("disdursment_date")).alias("lent"), F.min("loan_terms_month").alias("term"))
    length = F.least(F.col("term"), F.lit(this_month - 1) - F.col("lent"))
    scheduled = F.when(F.col("lent").isNotNull() & (F.col("term") >= 1), F.greatest(length, F.lit(0)))
    months = terms.select("loan_id", "lent", F.coalesce(scheduled, F.lit(0)).cast("long").alias("expected"))
    met = months.join(monthly, "loan_id", "full_outer")
    counted = F.when(F.col("due").isNotNull(), F.col("n"))
    on_time = (F.col("due") - F.col("lent")).between(F.lit(1), F.col("expected"))
    sums = met.groupBy("loan_id").agg(
        F.coalesce(F.max("expected"), F.lit(0)).alias("expected"), F.coalesce(F.sum(counted), F.lit(0)).alias("recorded"),
        F.count_if(on_time).alias("months"), F.coalesce(F.sum(F.when(on_time, F.col("n"))), F.lit(0)).alias("inside"))
    return sums.select("loan_id", "expected", "recorded", (F.col("expected") - F.col("months")).alias("missing"),
                       (F.col("inside") - F.col("months")).alias("surplus"), (F.col("recorded") - F.col("inside")).alias("outside"))
