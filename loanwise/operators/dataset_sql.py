"""Reference SQL (DuckDB dialect) for the dataset and validation operators.

Tests run these statements over the same parquet tables, registered as views
under their table names, and compare the results with the DataFrame operators.
"""

REPAYMENT_ROLLUP_SQL = """
SELECT loan_id,
       CAST(CASE WHEN count(days_late) = 0 THEN 0
            ELSE CAST(sign(sum(days_late)) * ((2 * abs(sum(days_late)) * 10000 + count(days_late))
                 // (2 * count(days_late))) AS DECIMAL(18, 0)) * 0.0001 END AS DECIMAL(14, 4))
           AS avg_days_late,
       CAST(count_if(days_late > 30) AS BIGINT) AS num_30_plus_late,
       CAST(count_if(status = 'Missed') AS BIGINT) AS num_missed_payments,
       CAST(count(*) AS BIGINT) AS total_sheduled_payments
FROM repayments
GROUP BY loan_id
"""

MODEL_DATASET_SQL = f"""
WITH r AS ({REPAYMENT_ROLLUP_SQL})
SELECT l.loan_id, l.loan_name, l.customer_id,
       c.first_name || ' ' || c.last_name AS full_name,
       c.date_of_birth, c.gender, c.marital_status, c.employment_status, c.annual_income,
       c.city, c.state, l.loan_amount, l.intrest_rate, l.loan_terms_month,
       l.disdursment_date, l.loan_status, l.loan_type, l.colletral_type,
       coalesce(r.avg_days_late, CAST(0 AS DECIMAL(14, 4))) AS avg_days_late,
       coalesce(r.num_30_plus_late, 0) AS num_30_plus_late,
       coalesce(r.num_missed_payments, 0) AS num_missed_payments,
       coalesce(r.total_sheduled_payments, 0) AS total_sheduled_payments,
       CAST(CASE WHEN l.loan_status = 'Default' THEN 1 ELSE 0 END AS INTEGER) AS default_flag
FROM loan l
JOIN customers c ON l.customer_id = c.customer_id
LEFT JOIN r ON r.loan_id = l.loan_id
"""

LOANS_WITHOUT_REPAYMENTS_SQL = """
SELECT l.loan_id, l.customer_id, l.loan_status
FROM loan l JOIN customers c ON l.customer_id = c.customer_id
WHERE NOT EXISTS (SELECT 1 FROM repayments r WHERE r.loan_id = l.loan_id)
"""

ORPHAN_LOANS_SQL = """
SELECT l.loan_id, l.customer_id,
       CASE WHEN l.customer_id IS NULL THEN 'missing customer_id'
            ELSE 'unknown customer_id' END AS reason
FROM loan l
WHERE l.customer_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = l.customer_id)
"""

PENDING_LOANS_SQL = f"""
SELECT d.* FROM ({MODEL_DATASET_SQL}) d
WHERE NOT EXISTS (SELECT 1 FROM model_score s WHERE s.loan_id = d.loan_id)
"""

TABLE_COUNTS_SQL = f"""
SELECT (SELECT count(*) FROM customers) AS customers_count,
       (SELECT count(*) FROM loan) AS loan_count,
       (SELECT count(*) FROM repayments) AS repayment_count,
       (SELECT count(*) FROM ({MODEL_DATASET_SQL})) AS model_rows
"""

# Unicode white space as Python's str.strip() sees it, in RE2 syntax.
_WS = (r"[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}"
       r"\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")


def _strip(col: str) -> str:
    return f"regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g')"


def engineered_sql(source: str, extra: tuple[str, ...] = ()) -> str:
    passthrough = "".join(f"{c}, " for c in extra)
    cats = ["gender", "marital_status", "employment_status", "city", "state",
            "loan_type", "colletral_type"]
    stripped = ",\n       ".join(f"{_strip(c)} AS {c}" for c in cats)
    return f"""
WITH s AS (
  SELECT {passthrough}loan_id, loan_name, customer_id, full_name, date_of_birth,
         CAST(annual_income AS DOUBLE) AS annual_income,
         CAST(loan_amount AS DOUBLE) AS loan_amount,
         CAST(intrest_rate AS DOUBLE) AS intrest_rate,
         CAST(loan_terms_month AS DOUBLE) AS loan_terms_month,
         disdursment_date, loan_status,
         coalesce(CAST(avg_days_late AS DOUBLE), 0) AS avg_days_late,
         coalesce(CAST(num_30_plus_late AS DOUBLE), 0) AS num_30_plus_late,
         coalesce(CAST(num_missed_payments AS DOUBLE), 0) AS num_missed_payments,
         coalesce(CAST(total_sheduled_payments AS DOUBLE), 0) AS total_sheduled_payments,
         default_flag,
         {stripped}
  FROM ({source})
)
SELECT {passthrough}loan_id, loan_name, customer_id, full_name, date_of_birth, gender, marital_status,
       employment_status, annual_income, city, state, loan_amount, intrest_rate,
       loan_terms_month, disdursment_date, loan_status, loan_type, colletral_type,
       avg_days_late, num_30_plus_late, num_missed_payments, total_sheduled_payments,
       default_flag,
       datediff('day', date_of_birth, DATE '2026-01-01') / 365.25 AS age_years,
       loan_amount / nullif(coalesce(annual_income, 0) + 1, 0) AS loan_to_income_ratio,
       num_missed_payments / nullif(total_sheduled_payments + 1, 0) AS missed_payment_percentage,
       CAST(CASE WHEN colletral_type IS NULL
                   OR lower(colletral_type) IN ('', 'none', 'null', 'nan') THEN 0 ELSE 1 END
            AS INTEGER) AS is_secured
FROM s
"""


ENGINEERED_FEATURES_SQL = engineered_sql(MODEL_DATASET_SQL)


def _blank(col: str) -> str:
    return f"({col} IS NULL OR {_strip(col)} = '')"


def rule_conditions(with_target: bool, with_duplicates: bool = True) -> list[tuple[str, str, str]]:
    rows = []
    if with_duplicates:
        rows.append(("R01", "duplicate loan_id in dataset", "dup_rows > 1"))
    rows += [
        ("R02", "missing loan_id", "loan_id IS NULL"),
        ("R03", "missing customer_id", "customer_id IS NULL"),
        ("R04", "invalid or missing date_of_birth", "date_of_birth IS NULL"),
        ("R05", "age_years must be between 18 and 100",
         "age_years IS NULL OR age_years < 18 OR age_years > 100"),
        ("R06", "loan_amount must be greater than 0", "loan_amount IS NULL OR loan_amount <= 0"),
        ("R07", "annual_income must be greater than 0",
         "annual_income IS NULL OR annual_income <= 0"),
        ("R08", "intrest_rate must be between 0 and 60",
         "intrest_rate IS NULL OR intrest_rate < 0 OR intrest_rate > 60"),
        ("R09", "loan_terms_month must be between 1 and 480",
         "loan_terms_month IS NULL OR loan_terms_month < 1 OR loan_terms_month > 480"),
        ("R10", "avg_days_late cannot be negative", "avg_days_late IS NULL OR avg_days_late < 0"),
        ("R11", "num_30_plus_late cannot be negative",
         "num_30_plus_late IS NULL OR num_30_plus_late < 0"),
        ("R12", "num_missed_payments cannot be negative",
         "num_missed_payments IS NULL OR num_missed_payments < 0"),
        ("R13", "total_sheduled_payments cannot be negative",
         "total_sheduled_payments IS NULL OR total_sheduled_payments < 0"),
        ("R14", "num_missed_payments cannot exceed total_sheduled_payments",
         "coalesce(num_missed_payments > total_sheduled_payments, false)"),
        ("R15", "num_30_plus_late cannot exceed total_sheduled_payments",
         "coalesce(num_30_plus_late > total_sheduled_payments, false)"),
        ("R16", "city is required", _blank("city")),
        ("R17", "state is required", _blank("state")),
        ("R18", "gender must match allowed values",
         f"{_blank('gender')} OR gender NOT IN ('Male', 'Female', 'Other')"),
        ("R19", "marital_status must match allowed values",
         f"{_blank('marital_status')} OR marital_status NOT IN "
         "('Single', 'Married', 'Divorced', 'Widowed')"),
        ("R20", "employment_status must match allowed values",
         f"{_blank('employment_status')} OR employment_status NOT IN "
         "('Employed', 'Business', 'Retired', 'Student', 'Unemployed')"),
        ("R21", "loan_type must match allowed values",
         f"{_blank('loan_type')} OR loan_type NOT IN "
         "('Home', 'Education', 'Business', 'Personal', 'Gold', 'Agriculture')"),
    ]
    if with_target:
        rows.append(("R22", "default_flag must be 0 or 1",
                     "default_flag IS NULL OR default_flag NOT IN (0, 1)"))
    return rows


def _flagged(source: str, with_target: bool) -> str:
    parts = ",\n    ".join(f"CASE WHEN {cond} THEN '{msg}' END"
                            for _, msg, cond in rule_conditions(with_target))
    return f"""
WITH e AS ({source}),
d AS (SELECT *, count(*) OVER (PARTITION BY loan_id) AS dup_rows FROM e)
SELECT *, concat_ws('; ',
    {parts}) AS rejection_reasons
FROM d
"""


TRAINING_FLAGGED_SQL = _flagged(ENGINEERED_FEATURES_SQL, True)
SCORING_FLAGGED_SQL = _flagged(engineered_sql(PENDING_LOANS_SQL), False)

VALIDATE_TRAINING_ROWS_SQL = f"""
SELECT loan_id, customer_id, rejection_reasons FROM ({TRAINING_FLAGGED_SQL})
WHERE rejection_reasons <> ''
"""

VALID_TRAINING_ROWS_SQL = f"""
SELECT * EXCLUDE (dup_rows, rejection_reasons) FROM ({TRAINING_FLAGGED_SQL})
WHERE rejection_reasons = ''
"""

VALIDATE_SCORING_ROWS_SQL = f"""
SELECT loan_id, customer_id, rejection_reasons FROM ({SCORING_FLAGGED_SQL})
WHERE rejection_reasons <> ''
"""

RULE_FAILURES_SQL = "\nUNION ALL\n".join(
    f"SELECT loan_id, customer_id, '{code}' AS rule, '{msg}' AS message "
    f"FROM (SELECT *, count(*) OVER (PARTITION BY loan_id) AS dup_rows "
    f"FROM ({ENGINEERED_FEATURES_SQL})) WHERE {cond}"
    for code, msg, cond in rule_conditions(True))
