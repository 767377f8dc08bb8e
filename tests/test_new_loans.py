"""Loading the feed, history at scoring, feature drift and model comparison on small made-up tables."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from loanwise.operators.boosted_trees import fit_boosted_trees
from loanwise.operators.drift import feature_drift
from loanwise.operators.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from loanwise.operators.hindsight import history_at_scoring
from loanwise.operators.model import PROBABILITY, predict
from loanwise.plans.comparison import compare_models
from loanwise.plans.loading import LoanBook
from loanwise.sources.tables import LOAN, LOAN_FEED


def made_up_message(number, loan, sent, received, name, status):
    day = lambda d: None if d is None else dt.datetime(2025, 1, d)
    return (f"m{number}", day(sent), day(received), loan, name, "7", "10", "1", "12", "2025-01-01", status, "Home", None)


def test_the_loan_table_does_not_depend_on_batches(spark, scratch):
    messages = [made_up_message(1, "1", 5, 6, "newest", None), made_up_message(2, "1", 3, 9, "late", "Close"),
                made_up_message(3, "1", 2, 2, "old", "Default"), made_up_message(4, "2", None, 4, "new loan", None),
                made_up_message(5, "abc", 1, 1, "no loan", None), made_up_message(6, "3", 1, 1, "tie", "Close"),
                made_up_message(7, "3", 1, 1, "tie won", None)]
    loans = spark.createDataFrame([(1, "before", 7, None, None, 1, None, "Active", "Gold", "x"),
                                   (3, "before", 7, None, None, 1, None, None, "Gold", "x"),
                                   (4, "untouched", 7, None, None, 1, None, None, "Gold", "x")], LOAN)
    wanted = {1: ("newest", "Close"), 2: ("new loan", "Active"), 3: ("tie won", "Close"), 4: ("untouched", None)}
    for at, batches in enumerate(([messages], [messages[3:], messages[:3], messages], [messages[::-1][:5], messages[:2]])):
        book = LoanBook(spark, f"{scratch}/{at}", loans)
        for batch in batches:
            book.load(spark.createDataFrame(batch, LOAN_FEED))
        assert {r.loan_id: (r.loan_name, r.loan_status) for r in book.loans().collect()} == wanted
        assert [r.message_id for r in book.messages_without_loan().collect()] == ["m5"]
    version = book.table.latest()
    book.load(spark.createDataFrame(messages, LOAN_FEED))
    assert book.table.latest() == version


def test_history_is_what_was_known_at_each_score(spark):
    rng = random.Random(3)
    minute = lambda: dt.datetime(2025, 1, 1) + dt.timedelta(minutes=rng.randint(0, 60))
    repayments = [(rng.choice([1, 1, 1, 2, 3]), rng.choice([minute(), None]), rng.choice([None, -2, 0, 31, 90]),
                   rng.choice(["Paid", "Missed", None])) for _ in range(600)]
    scores = [(rng.choice([1, 2, 4]), rng.choice([minute(), minute(), None])) for _ in range(40)]
    found = history_at_scoring(
        spark.createDataFrame(repayments, "loan_id long, created_at timestamp_ntz, days_late int, status string"),
        spark.createDataFrame(scores, "loan_id long, prediction_date timestamp_ntz")).collect()
    assert len(found) == len({s for s in scores if s[1]})
    for row in found:
        known = [r for r in repayments if r[0] == row.loan_id and r[1] and r[1] <= row.prediction_date]
        days = [r[2] for r in known if r[2] is not None]
        assert (row.total_sheduled_payments or 0, row.num_missed_payments or 0, row.num_30_plus_late or 0) == (
            len(known), sum(r[3] == "Missed" for r in known), sum(d > 30 for d in days))
        assert (row.avg_days_late is None) == (not days)
        assert not days or abs(float(row.avg_days_late) - sum(days) / len(days)) < 0.00006


def test_drift_of_a_worked_example(spark):
    # Baseline 1 to 10; now half the rows are 10 and half lie below all. Gender moves from 50:50 to a NULL and an F.
    rows = [(True, float(n), "M" if n % 2 else "F") for n in range(1, 11)] + [(False, 10.0, None), (False, 0.0, "F")]
    loans = spark.createDataFrame(rows, "old boolean, x double, g string").select(
        "old", *(F.col("x").alias(n) if n == "loan_amount" else F.lit(1.0).alias(n) for n in NUMERIC_FEATURES),
        *(F.col("g").alias(n) if n == "gender" else F.lit("same").alias(n) for n in CATEGORICAL_FEATURES))
    term = lambda before, now: (now - before) * math.log(now / before)
    wanted = dict.fromkeys(NUMERIC_FEATURES + CATEGORICAL_FEATURES, 0.0)
    wanted["loan_amount"] = 2 * term(0.1, 0.5) + 8 * term(0.1, 0.0001)
    wanted["gender"] = term(0.5, 0.0001) + term(0.5, 0.5) + term(0.0001, 0.5)
    found = feature_drift(loans, F.col("old")).collect()
    assert {(r.baseline_rows, r.current_rows) for r in found} == {(10, 2)} and len(found) == len(wanted)
    assert all(math.isclose(r.psi, wanted[r.feature], abs_tol=1e-9) for r in found)
    alone = feature_drift(loans.where("old"), F.col("old")).collect()
    assert len(alone) == len(wanted) and all(r.psi is None and r.current_rows == 0 for r in alone)


def test_trees_give_their_own_probability(spark):
    loans = spark.range(100).select(
        F.col("id").alias("loan_id"), (F.col("id") % 4 == 0).cast("int").alias("default_flag"),
        *((F.col("id") % 4).cast("double").alias(n) for n in NUMERIC_FEATURES), *(F.lit("same").alias(n) for n in CATEGORICAL_FEATURES))
    trees = fit_boosted_trees(loans)
    found = {r.loan_id: r.prob_default for r in predict(trees, loans, ["loan_id"]).collect()}
    own = trees.transform(loans).select("loan_id", vector_to_array(PROBABILITY)[1].alias("p")).collect()
    assert found == {r.loan_id: r.p for r in own} and found[4] > 0.9 > 0.1 > found[5]


def test_one_model_is_selected_on_equal_rows(spark):
    rng = random.Random(1)
    rows = [(i, int(rng.random() < (0.7 if i % 5 in (1, 2) else 0.05)), float(i % 5), "ab"[i % 2]) for i in range(600)]
    loans = spark.createDataFrame(rows, "loan_id long, default_flag int, x double, g string").select(
        "loan_id", "default_flag", *(F.col("x").alias(n) if n == "intrest_rate" else F.lit(1.0).alias(n) for n in NUMERIC_FEATURES),
        *(F.col("g").alias(n) for n in CATEGORICAL_FEATURES))
    found = {r.model_name: r for r in compare_models(loans).collect()}
    trees, line = found["gradient_boosted_trees"], found["logistic_regression"]
    assert trees.rows == line.rows == 600 and trees.defaults == line.defaults == sum(r[1] for r in rows)
    # Risk is high in the middle of the range, which no straight line can tell.
    assert trees.roc_auc > line.roc_auc + 0.05 and trees.selected and not line.selected
    few = loans.where("default_flag = 1").limit(1).union(loans.where("default_flag = 0").limit(3))
    assert compare_models(few).count() == 0
