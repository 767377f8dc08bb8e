"""Health checks and previews: table counts, the scoring backlog and the
validation preview."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanwise.functions.numeric import round_half_up
from loanwise.operators.dataset import default_flag, with_borrowers
from loanwise.operators.validation import REASONS


def one_row_counts(**frames: DataFrame) -> DataFrame:
    """One row holding the row count of each frame under its keyword name.

    Each frame contributes one (name, rows) row from its own global count; the
    union is folded into columns by one tiny aggregation, so no cross join
    and no driver round trip is needed.
    """
    parts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("name"), "n")
             for name, df in frames.items()]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union.agg(*[F.coalesce(F.sum(F.when(F.col("name") == name, F.col("n"))),
                                  F.lit(0)).cast("bigint").alias(name)
                       for name in frames])


def table_counts(customers: DataFrame, loan: DataFrame, repayments: DataFrame,
                 dataset: DataFrame) -> DataFrame:
    return one_row_counts(customers_count=customers, loan_count=loan,
                          repayment_count=repayments, model_rows=dataset)


def inspect_validation(flagged: DataFrame, rows: int = 5) -> DataFrame:
    """The validation summary beside the first ``rows`` valid and rejected rows
    by loan_id. ``orderBy().limit()`` runs as a per-partition top-k merge."""
    totals = flagged.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.size(REASONS) == 0).alias("valid_rows"),
        F.count_if(F.size(REASONS) > 0).alias("rejected_rows"),
    )
    valid = (flagged.filter(F.size(REASONS) == 0).orderBy("loan_id").limit(rows)
             .select(F.lit("valid").alias("sample"), "loan_id", "customer_id",
                     F.lit(None).cast("string").alias(REASONS)))
    rejected = (flagged.filter(F.size(REASONS) > 0).orderBy("loan_id").limit(rows)
                .select(F.lit("rejected").alias("sample"), "loan_id", "customer_id",
                        F.array_join(REASONS, "; ").alias(REASONS)))
    # totals is a single-row global aggregate: joining on a constant attaches it.
    return (valid.unionByName(rejected).withColumn("_k", F.lit(1))
            .join(totals.withColumn("_k", F.lit(1)), "_k", "inner").drop("_k"))


def vintage_default_rates(customers: DataFrame, loan: DataFrame) -> DataFrame:
    """Loan cohorts: per disbursement year and loan type (exact text, NULL a
    group of its own), over loans with a borrower, the loans, defaults
    (status exactly 'Default'), default rate and mean interest rate, rounded
    half-up to 4 decimals. Repayments are not read."""
    loans = with_borrowers(loan.select("loan_id", "customer_id", "disdursment_date", "loan_status",
                                       "loan_type", "intrest_rate"), customers)
    cohorts = loans.groupBy(F.year("disdursment_date").alias("disbursement_year"), "loan_type").agg(
        F.count(F.lit(1)).alias("loans"), F.sum(default_flag()).cast("bigint").alias("defaults"),
        F.avg(F.col("intrest_rate").cast("double")).alias("_rate"))
    return cohorts.select("disbursement_year", "loan_type", "loans", "defaults",
                          round_half_up(F.col("defaults") / F.col("loans"), 4).alias("default_rate"),
                          round_half_up(F.col("_rate"), 4).alias("mean_intrest_rate"))
