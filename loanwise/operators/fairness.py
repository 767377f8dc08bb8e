"""How often stored scores flag borrowers of different groups, and how often wrongly."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanwise.functions.text import strip_space
from loanwise.operators.dataset import default_flag

DAYS_A_YEAR = 365.25


def _age_group(as_of: dt.date) -> Column:
    """The age in full decades, as text: '30' for 30 to under 40."""
    years = F.datediff(F.lit(as_of), "date_of_birth") / F.lit(DAYS_A_YEAR)
    return (F.floor(years / 10) * 10).cast("string")


def audit_fairness(model_score: DataFrame, loan: DataFrame, customers: DataFrame, as_of: dt.date,
                   threshold: float = 0.5) -> DataFrame:
    """Per model version and each group of gender, marital status and age: how scores at the threshold treat it.

    ``false_alarm_rate`` is the flagged share of loans that did not default and
    ``missed_rate`` the unflagged share of those that did. ``pass_ratio``
    compares the group's unflagged share with that of the best-treated group.
    Rates without any row are NULL, and so is the group of a missing value.
    """
    people = customers.select("customer_id", strip_space(F.col("gender")).alias("gender"),
                              strip_space(F.col("marital_status")).alias("marital_status"), _age_group(as_of).alias("age"))
    borrowers = loan.select("loan_id", "customer_id", default_flag().alias("y")).join(people, "customer_id")
    scored = model_score.where("prob_default is not null").select(
        "loan_id", "model_version", (F.col("prob_default").cast("double") >= F.lit(float(threshold))).alias("flag"))
    # Few combinations are left after this, so that listing each under three attributes is cheap.
    counts = scored.join(borrowers, "loan_id").groupBy("model_version", "gender", "marital_status", "age", "y", "flag").count()
    attributes = F.array(*(F.struct(F.lit(a).alias("attribute"), F.col(a).alias("group_value"))
                           for a in ("gender", "marital_status", "age")))

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))

    bad, flag = F.col("y") == 1, F.col("flag")
    groups = (counts.select("model_version", F.explode(attributes).alias("of"), "y", "flag", "count")
              .groupBy("model_version", "of.attribute", "of.group_value")
              .agg(F.sum("count").alias("rows"), total(bad).alias("defaults"), total(flag).alias("flagged"),
                   total(~bad & flag).alias("alarms"), total(bad & ~flag).alias("missed")))
    passed = (F.col("rows") - F.col("flagged")) / F.col("rows")
    best = F.max(passed).over(Window.partitionBy("model_version", "attribute"))
    return groups.select(
        "model_version", "attribute", "group_value", "rows", "defaults", "flagged",
        F.try_divide("alarms", F.col("rows") - F.col("defaults")).alias("false_alarm_rate"),
        F.try_divide("missed", "defaults").alias("missed_rate"), F.try_divide(passed, best).alias("pass_ratio"))
