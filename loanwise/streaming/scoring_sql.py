"""Reference SQL (DuckDB dialect) for the quarantine feed scoring leaves and for the outcomes of the scoring service."""

from loanwise.operators.dataset_sql import REPAYMENT_ROLLUP_SQL, engineered_sql, rule_conditions
from loanwise.operators.feed_sql import CONFORM_LOAN_FEED_SQL



def _enriched(records: str) -> str:
    """Loan records of unscored loans that have a borrower, with borrower and repayment fields."""
    return f"""
SELECT v.message_id, v.received_at, v.loan_id, v.loan_name, v.customer_id,
       c.first_name || ' ' || c.last_name AS full_name, c.date_of_birth, c.gender, c.marital_status,
       c.employment_status, c.annual_income, c.city, c.state, v.loan_amount, v.intrest_rate,
       v.loan_terms_month, v.disdursment_date, v.loan_status, v.loan_type, v.colletral_type,
       coalesce(r.avg_days_late, 0) AS avg_days_late, coalesce(r.num_30_plus_late, 0) AS num_30_plus_late,
       coalesce(r.num_missed_payments, 0) AS num_missed_payments,
       coalesce(r.total_sheduled_payments, 0) AS total_sheduled_payments,
       CASE WHEN v.loan_status = 'Default' THEN 1 ELSE 0 END AS default_flag
FROM ({records}) v
JOIN customers c ON c.customer_id = v.customer_id
LEFT JOIN ({REPAYMENT_ROLLUP_SQL}) r ON r.loan_id = v.loan_id
WHERE v.loan_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM model_score s WHERE s.loan_id = v.loan_id)
"""


_REASONS = ",\n    ".join(f"CASE WHEN {cond} THEN '{msg}' END"
                         for _, msg, cond in rule_conditions(False, with_duplicates=False))

STREAM_QUARANTINE_SQL = f"""
WITH e AS ({engineered_sql(_enriched(CONFORM_LOAN_FEED_SQL), ("message_id", "received_at"))}),
f AS (SELECT *, concat_ws('; ', {_REASONS}) AS rejection_reasons FROM e),
g AS (SELECT *, max(CASE WHEN rejection_reasons = '' THEN 1 ELSE 0 END)
                  OVER (PARTITION BY loan_id) AS any_valid,
             row_number() OVER (PARTITION BY loan_id ORDER BY received_at DESC, message_id DESC) AS rn
      FROM f)
SELECT loan_id, customer_id, 'scoring_validation' AS rejection_stage, rejection_reasons,
       'score_loan_daemon' AS source_script
FROM g WHERE any_valid = 0 AND rn = 1
"""

_RECORDS = f"""
SELECT * EXCLUDE (sent_at) FROM ({CONFORM_LOAN_FEED_SQL}) UNION ALL BY NAME
SELECT *, NULL AS message_id, TIMESTAMP '0001-01-01' AS received_at FROM loan
"""

#: Which loans the service scores or quarantines, and from which record.
LOAN_OUTCOMES_SQL = f"""
WITH e AS ({engineered_sql(_enriched(_RECORDS), ("message_id", "received_at"))}),
f AS (SELECT *, nullif(concat_ws('; ', {_REASONS}), '') AS rejection_reasons FROM e),
g AS (SELECT *, bool_or(rejection_reasons IS NULL) OVER loans AS any_valid,
             row_number() OVER (loans ORDER BY rejection_reasons IS NULL DESC, received_at, message_id NULLS FIRST) AS first_valid,
             row_number() OVER (loans ORDER BY received_at DESC, message_id DESC NULLS LAST) AS last
      FROM f WINDOW loans AS (PARTITION BY loan_id))
SELECT loan_id, CASE WHEN any_valid THEN 'scored' ELSE 'quarantined' END AS outcome, message_id, customer_id, rejection_reasons
FROM g WHERE CASE WHEN any_valid THEN first_valid ELSE last END = 1
"""
