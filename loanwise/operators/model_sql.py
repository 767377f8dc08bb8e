"""Reference SQL (DuckDB dialect) for the model's training-set statistics."""

from loanwise.operators.dataset_sql import VALID_TRAINING_ROWS_SQL

NUMERIC = ("loan_amount", "intrest_rate", "loan_terms_month", "annual_income", "avg_days_late",
           "num_30_plus_late", "num_missed_payments", "total_sheduled_payments", "age_years",
           "loan_to_income_ratio", "missed_payment_percentage", "is_secured")
CATEGORICAL = ("gender", "marital_status", "employment_status", "city", "state", "loan_type",
               "colletral_type")

CLASS_WEIGHTS_SQL = f"""
WITH c AS (SELECT default_flag, count(*) AS rows FROM ({VALID_TRAINING_ROWS_SQL}) GROUP BY default_flag)
SELECT CAST(default_flag AS INTEGER) AS default_flag, CAST(rows AS BIGINT) AS rows,
       (SELECT sum(rows) FROM c) / (2.0 * rows) AS weight FROM c
"""

STANDARD_SCALE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, avg(CAST({c} AS DOUBLE)) AS mean, "
    f"CASE WHEN coalesce(stddev_pop(CAST({c} AS DOUBLE)), 0) = 0 THEN 1.0 "
    f"ELSE stddev_pop(CAST({c} AS DOUBLE)) END AS scale FROM ({VALID_TRAINING_ROWS_SQL})"
    for c in NUMERIC)

ONE_HOT_LEVELS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, {c} AS level, CAST(count(*) AS BIGINT) AS rows "
    f"FROM ({VALID_TRAINING_ROWS_SQL}) GROUP BY {c}"
    for c in CATEGORICAL)

VALIDATION_PLAN_SQL = f"""
WITH c AS (SELECT count(*) AS rows, count_if(default_flag = 1) AS defaults,
                  count_if(default_flag = 0) AS non_defaults FROM ({VALID_TRAINING_ROWS_SQL}))
SELECT CAST(rows AS BIGINT) AS rows, CAST(defaults AS BIGINT) AS defaults,
       CAST(non_defaults AS BIGINT) AS non_defaults,
       CAST(CASE WHEN rows < 6 OR least(defaults, non_defaults) < 2 THEN 0
                 ELSE least(5, defaults, non_defaults) END AS INTEGER) AS folds,
       CASE WHEN rows < 6 OR least(defaults, non_defaults) < 2 THEN 'training_fallback'
            ELSE 'stratified_cross_validation' END AS validation_mode
FROM c
"""
