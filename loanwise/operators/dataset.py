"""The model dataset: loans joined to borrowers and repayment history.

The repayment table is by far the largest, so it is aggregated to one row per
loan *before* any join (partial aggregation on the map side also absorbs the
hot pooled-credit loan that holds a large share of all instalments). The loan
to borrower join is left to Catalyst and AQE: the borrower side is broadcast
only when its measured size is under the broadcast threshold, and a skewed
borrower key is split by AQE's skew-join handling otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanwise.operators.ordering import join_small
from loanwise.operators.validation import require_inputs

REPAYMENT_MEASURES = (
    "avg_days_late",
    "num_30_plus_late",
    "num_missed_payments",
    "total_sheduled_payments",
)

MODEL_DATASET_COLUMNS = (
    "loan_id", "loan_name", "customer_id", "full_name", "date_of_birth", "gender",
    "marital_status", "employment_status", "annual_income", "city", "state",
    "loan_amount", "intrest_rate", "loan_terms_month", "disdursment_date",
    "loan_status", "loan_type", "colletral_type", "avg_days_late",
    "num_30_plus_late", "num_missed_payments", "total_sheduled_payments",
    "default_flag",
)

BORROWER_COLUMNS = (
    "customer_id", "first_name", "last_name", "date_of_birth", "gender",
    "marital_status", "employment_status", "annual_income", "city", "state",
)


def repayment_rollup(repayments: DataFrame) -> DataFrame:
    """Per loan: mean days late (4 decimals), count over 30 days late, count
    missed, count of instalments. No date filter; every row counts."""
    return repayments.groupBy("loan_id").agg(
        F.coalesce(
            F.avg(F.col("days_late").cast("decimal(10,0)")),
            F.lit(0).cast("decimal(14,4)"),
        ).alias("avg_days_late"),
        F.count_if(F.col("days_late") > 30).alias("num_30_plus_late"),
        F.count_if(F.col("status") == F.lit("Missed")).alias("num_missed_payments"),
        F.count(F.lit(1)).alias("total_sheduled_payments"),
    )


def full_name(first: str = "first_name", last: str = "last_name"):
    """First name, one space, last name; NULL when either part is NULL."""
    return F.concat(F.col(first), F.lit(" "), F.col(last))


def default_flag(status: str = "loan_status"):
    """1 when the status is exactly 'Default', otherwise 0 (NULL included)."""
    return F.when(F.col(status) == F.lit("Default"), F.lit(1)).otherwise(F.lit(0)).cast("int")


def with_borrowers(loan: DataFrame, customers: DataFrame) -> DataFrame:
    """Loans that have a borrower, with the borrower's fields (inner join)."""
    return loan.join(customers.select(*BORROWER_COLUMNS), "customer_id", "inner")


def enrich_loans(loans: DataFrame, customers: DataFrame, repayments: DataFrame) -> DataFrame:
    """Shape loan rows as model dataset rows: borrower fields, repayment
    measures (0 when a loan has none) and the default flag. Fails when a
    table's source lacks a column that validation needs."""
    require_inputs(loans, customers, repayments)
    rollup = repayment_rollup(repayments)
    joined = with_borrowers(loans, customers).join(rollup, "loan_id", "left")
    zero_filled = {
        "avg_days_late": F.coalesce(F.col("avg_days_late"), F.lit(0).cast("decimal(14,4)")),
        "num_30_plus_late": F.coalesce(F.col("num_30_plus_late"), F.lit(0).cast("bigint")),
        "num_missed_payments": F.coalesce(F.col("num_missed_payments"), F.lit(0).cast("bigint")),
        "total_sheduled_payments": F.coalesce(F.col("total_sheduled_payments"), F.lit(0).cast("bigint")),
    }
    cols = []
    for name in MODEL_DATASET_COLUMNS:
        if name == "full_name":
            cols.append(full_name().alias(name))
        elif name == "default_flag":
            cols.append(default_flag().alias(name))
        elif name in zero_filled:
            cols.append(zero_filled[name].alias(name))
        else:
            cols.append(F.col(name))
    extra = [c for c in loans.columns if c not in MODEL_DATASET_COLUMNS and c not in BORROWER_COLUMNS]
    return joined.select(*cols, *extra)


def model_dataset(customers: DataFrame, loan: DataFrame, repayments: DataFrame) -> DataFrame:
    """One row per loan with a borrower: 23 columns of borrower, loan and
    repayment-history fields plus the default flag."""
    return enrich_loans(loan, customers, repayments)


def loans_without_repayments(customers: DataFrame, loan: DataFrame,
                             repayments: DataFrame) -> DataFrame:
    """Loans with a borrower whose id appears nowhere in repayments."""
    repaid = repayments.select("loan_id").distinct()
    return (with_borrowers(loan.select("loan_id", "customer_id", "loan_status"), customers)
            .join(repaid, "loan_id", "left_anti")
            .select("loan_id", "customer_id", "loan_status"))


def orphan_loans(customers: DataFrame, loan: DataFrame) -> DataFrame:
    """Loans that drop out of the model dataset for lack of a borrower."""
    known = customers.select("customer_id")
    return (loan.select("loan_id", "customer_id")
            .join(known, "customer_id", "left_anti")
            .select("loan_id", "customer_id",
                    F.when(F.col("customer_id").isNull(), F.lit("missing customer_id"))
                    .otherwise(F.lit("unknown customer_id")).alias("reason")))


def pending_loans(dataset: DataFrame, scores: DataFrame) -> DataFrame:
    """Model-dataset rows that have no stored score, whatever its version."""
    scored = scores.select("loan_id").distinct()
    return dataset.join(scored, "loan_id", "left_anti")


def scored_loans(dataset: DataFrame, scores: DataFrame) -> DataFrame:
    """Model-dataset rows that have a stored score (distinct loan ids)."""
    scored = scores.select("loan_id").distinct()
    return dataset.join(scored, "loan_id", "left_semi")


def pending_dataset(customers: DataFrame, loan: DataFrame, repayments: DataFrame,
                    scores: DataFrame) -> DataFrame:
    """The model-dataset rows of loans without a stored score, built from
    those loans only: their repayments are picked out by a semi-join before
    the roll-up, so a cycle over a mostly scored book aggregates only the
    instalments of its new loans. Equal to pending_loans(model_dataset(...))."""
    scored = scores.select("loan_id").distinct()
    unscored = loan.join(scored, "loan_id", "left_anti")
    wanted = with_borrowers(unscored.select("loan_id", "customer_id"), customers).select("loan_id")
    return enrich_loans(unscored, customers, repayments_of(repayments, wanted))


# Up to this many loan ids (8 bytes each) are broadcast to filter repayments.
ID_BROADCAST_LIMIT = 2_000_000


def repayments_of(repayments: DataFrame, loan_ids: DataFrame) -> DataFrame:
    """The repayment rows of the given loans.

    When the id set is proven small it is broadcast, so repayments are
    filtered inside the scan tasks and only the wanted rows are ever
    shuffled; a larger set is semi-joined with a shuffle instead."""
    return join_small(repayments, loan_ids.select("loan_id").distinct(), ["loan_id"], "left_semi",
                      row_limit=ID_BROADCAST_LIMIT)
