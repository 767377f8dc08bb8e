"""Export of scored loans with current borrower and loan fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanwise.operators.dataset import full_name, with_borrowers
from loanwise.sources.csv import CSV_OPTIONS
from loanwise.sources.versioned import VersionedTable

EXPORT_COLUMNS = ("loan_id", "customer_id", "full_name", "gender", "marital_status",
                  "employment_status", "annual_income", "city", "state", "loan_amount",
                  "intrest_rate", "loan_terms_month", "loan_type", "colletral_type",
                  "prob_default", "risk_band", "prediction_date", "model_version")


def latest_score_per_loan(scores: DataFrame) -> DataFrame:
    """One score per loan: the latest prediction_date, then larger score_id."""
    return (scores.groupBy("loan_id").agg(F.max_by(
        F.struct("prob_default", "risk_band", "prediction_date", "model_version"),
        F.struct("prediction_date", "score_id")).alias("s"))
        .select("loan_id", "s.*"))


def scored_loan_export(customers: DataFrame, loan: DataFrame, scores: DataFrame) -> DataFrame:
    """Every loan with a borrower and a stored score; borrower and loan fields
    as they are now, score fields as stored. Repayments are not read."""
    current = with_borrowers(loan, customers).withColumn("full_name", full_name())
    return current.join(latest_score_per_loan(scores), "loan_id", "inner").select(*EXPORT_COLUMNS)


def write_export(spark: SparkSession, export: DataFrame, root: str) -> str:
    """Publish the export as the newest CSV version (header, text kept as is,
    quotes doubled, decimals in plain notation); returns its folder."""
    table = VersionedTable(spark, root, fmt="csv", options=CSV_OPTIONS)
    return table.version_path(table.publish(export))
