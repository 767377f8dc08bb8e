"""Reference SQL (DuckDB dialect) for status reports, export and audit."""

from loanwise.operators.dataset_sql import (MODEL_DATASET_SQL, PENDING_LOANS_SQL,
                                            SCORING_FLAGGED_SQL, TRAINING_FLAGGED_SQL)

STRANDED_REJECTIONS_SQL = """
WITH s AS (SELECT loan_id, model_version, prediction_date,
                  row_number() OVER (PARTITION BY loan_id ORDER BY prediction_date DESC NULLS LAST,
                                     score_id DESC NULLS LAST) AS rn
           FROM model_score)
SELECT r.rejection_id, r.loan_id, r.rejection_reasons, r.updated_at, s.model_version, s.prediction_date
FROM model_score_rejections r JOIN s ON s.loan_id = r.loan_id AND s.rn = 1
"""

ORPHANS = """
SELECT l.loan_id FROM loan l
WHERE l.customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = l.customer_id)
"""

SCORING_BACKLOG_SQL = f"""
SELECT (SELECT count(*) FROM ({MODEL_DATASET_SQL})) AS view_loans,
       (SELECT count(*) FROM ({MODEL_DATASET_SQL}) d
         WHERE EXISTS (SELECT 1 FROM model_score s WHERE s.loan_id = d.loan_id)) AS scored_view_loans,
       (SELECT count(*) FROM ({PENDING_LOANS_SQL})) AS pending_loans,
       (SELECT count(*) FROM ({SCORING_FLAGGED_SQL}) WHERE rejection_reasons = '') AS pending_valid,
       (SELECT count(*) FROM ({SCORING_FLAGGED_SQL}) WHERE rejection_reasons <> '') AS pending_rejected,
       (SELECT count(*) FROM model_score_rejections) AS quarantine_rows,
       (SELECT count(*) FROM ({STRANDED_REJECTIONS_SQL})) AS stranded_rows,
       (SELECT count(*) FROM ({ORPHANS})) AS orphan_loans
"""

EXPORT_SCORED_LOANS_SQL = """
WITH s AS (SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY prediction_date DESC NULLS LAST,
                                        score_id DESC NULLS LAST) AS rn FROM model_score)
SELECT l.loan_id, l.customer_id, c.first_name || ' ' || c.last_name AS full_name, c.gender,
       c.marital_status, c.employment_status, c.annual_income, c.city, c.state, l.loan_amount,
       l.intrest_rate, l.loan_terms_month, l.loan_type, l.colletral_type, s.prob_default,
       s.risk_band, s.prediction_date, s.model_version
FROM loan l JOIN customers c ON c.customer_id = l.customer_id
JOIN s ON s.loan_id = l.loan_id AND s.rn = 1
"""


def _pk(table: str, key: str) -> str:
    return (f"SELECT '{table}' AS table_name, 'primary_key' AS constraint_name, "
            f"CAST(count(*) AS BIGINT) AS violations FROM {table} t WHERE t.{key} IS NULL OR "
            f"(SELECT count(*) FROM {table} u WHERE u.{key} = t.{key}) > 1")


def _unique(table: str, col: str) -> str:
    return (f"SELECT '{table}', 'unique:{col}', CAST(count(*) AS BIGINT) FROM {table} t "
            f"WHERE t.{col} IS NOT NULL AND (SELECT count(*) FROM {table} u WHERE u.{col} = t.{col}) > 1")


def _not_null(table: str, col: str) -> str:
    return f"SELECT '{table}', 'not_null:{col}', CAST(count_if({col} IS NULL) AS BIGINT) FROM {table}"


def _fk(child: str, col: str, parent: str, pcol: str) -> str:
    return (f"SELECT '{child}', 'foreign_key:{col}', CAST(count(*) AS BIGINT) FROM {child} t "
            f"WHERE t.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pcol} = t.{col})")


def _enum(table: str, col: str, values: tuple[str, ...]) -> str:
    listed = ", ".join(f"'{v}'" for v in values)
    return (f"SELECT '{table}', 'enum:{col}', CAST(count_if({col} IS NOT NULL AND {col} NOT IN ({listed})) "
            f"AS BIGINT) FROM {table}")


AUDIT_CONSTRAINTS_SQL = "\nUNION ALL\n".join([
    _pk("customers", "customer_id"), _pk("loan", "loan_id"), _pk("repayments", "repayment_id"),
    _pk("model_score", "score_id"), _pk("model_score_rejections", "rejection_id"),
    _not_null("repayments", "loan_id"), _not_null("repayments", "due_date"),
    _not_null("model_score", "loan_id"), _not_null("model_score", "customer_id"),
    _not_null("model_score_rejections", "loan_id"), _not_null("model_score_rejections", "rejection_stage"),
    _not_null("model_score_rejections", "rejection_reasons"),
    _not_null("model_score_rejections", "source_script"),
    _unique("model_score", "loan_id"), _unique("model_score_rejections", "loan_id"),
    _fk("loan", "customer_id", "customers", "customer_id"),
    _fk("model_score", "customer_id", "customers", "customer_id"),
    _fk("repayments", "loan_id", "loan", "loan_id"), _fk("model_score", "loan_id", "loan", "loan_id"),
    _enum("customers", "gender", ("Male", "Female", "Other")),
    _enum("customers", "marital_status", ("Single", "Married", "Divorced", "Widowed")),
    _enum("customers", "employment_status", ("Employed", "Business", "Retired", "Student", "Unemployed")),
    _enum("loan", "loan_status", ("Active", "Close", "Default")),
    _enum("loan", "loan_type", ("Home", "Education", "Business", "Personal", "Gold", "Agriculture")),
    _enum("repayments", "status", ("Paid", "Missed", "Partial")),
    _enum("model_score", "risk_band", ("Low", "Medium", "High", "Very High")),
])

INSPECT_TRAINING_DATA_SQL = f"""
WITH f AS ({TRAINING_FLAGGED_SQL}),
t AS (SELECT count(*) AS total_rows, count_if(rejection_reasons = '') AS valid_rows,
             count_if(rejection_reasons <> '') AS rejected_rows FROM f),
v AS (SELECT 'valid' AS sample, loan_id, customer_id, NULL::VARCHAR AS rejection_reasons
      FROM f WHERE rejection_reasons = '' ORDER BY loan_id LIMIT 5),
r AS (SELECT 'rejected' AS sample, loan_id, customer_id, rejection_reasons
      FROM f WHERE rejection_reasons <> '' ORDER BY loan_id LIMIT 5)
SELECT u.*, CAST(t.total_rows AS BIGINT) AS total_rows, CAST(t.valid_rows AS BIGINT) AS valid_rows,
       CAST(t.rejected_rows AS BIGINT) AS rejected_rows
FROM (SELECT * FROM v UNION ALL SELECT * FROM r) u, t
"""

VINTAGE_DEFAULT_RATES_SQL = """
SELECT CAST(year(l.disdursment_date) AS INTEGER) AS disbursement_year, l.loan_type,
       CAST(count(*) AS BIGINT) AS loans,
       CAST(sum(CASE WHEN l.loan_status = 'Default' THEN 1 ELSE 0 END) AS BIGINT) AS defaults,
       floor(sum(CASE WHEN l.loan_status = 'Default' THEN 1 ELSE 0 END) / count(*) * 10000 + 0.500000001) / 10000
           AS default_rate,
       floor(avg(CAST(l.intrest_rate AS DOUBLE)) * 10000 + 0.500000001) / 10000 AS mean_intrest_rate
FROM loan l JOIN customers c ON c.customer_id = l.customer_id
GROUP BY 1, 2
"""
