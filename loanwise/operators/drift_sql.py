"""Reference SQL (DuckDB dialect) for feature drift and for the history known at scoring."""

from loanwise.operators.dataset_sql import VALID_TRAINING_ROWS_SQL
from loanwise.operators.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES

_NUMBERS = " UNION ALL ".join(
    f"SELECT scored, '{name}' AS feature, CAST({name} AS DOUBLE) AS number FROM loans" for name in NUMERIC_FEATURES)
_LEVELS = " UNION ALL ".join(f"SELECT scored, '{name}' AS feature, {name} AS bin FROM loans" for name in CATEGORICAL_FEATURES)

#: Population stability index of every feature, from the scored loans to the pending ones.
FEATURE_DRIFT_SQL = f"""
WITH loans AS (SELECT *, loan_id IN (SELECT loan_id FROM model_score) AS scored FROM ({VALID_TRAINING_ROWS_SQL})),
groups AS (SELECT count(*) FILTER (scored) AS b, count(*) FILTER (NOT scored) AS c FROM loans),
numbers AS ({_NUMBERS}),
cuts AS (SELECT DISTINCT feature, unnest(quantile_disc(number, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9])) AS cut
         FROM numbers WHERE scored GROUP BY feature),
binned AS (SELECT n.scored, n.feature, CAST((SELECT count(*) FROM cuts c WHERE c.feature = n.feature AND c.cut < n.number) AS VARCHAR) AS bin
           FROM numbers n UNION ALL {_LEVELS}),
shares AS (SELECT feature, bin, greatest(count(*) FILTER (scored) / (SELECT b FROM groups), 0.0001) AS b,
                  greatest(count(*) FILTER (NOT scored) / (SELECT c FROM groups), 0.0001) AS c FROM binned GROUP BY feature, bin)
SELECT feature, (SELECT b FROM groups) AS baseline_rows, (SELECT c FROM groups) AS current_rows, sum((c - b) * ln(c / b)) AS psi
FROM shares GROUP BY feature
"""

#: Stored scores with the repayment measures over what had been entered by then.
DATASET_AT_SCORING_SQL = """
SELECT s.score_id, s.prediction_date, l.loan_id, l.customer_id, CAST(coalesce(l.loan_status = 'Default', false) AS INTEGER) AS default_flag,
       coalesce(round(CAST(sum(r.days_late) AS DECIMAL(20, 0)) / count(r.days_late), 4), 0) AS avg_days_late,
       count(*) FILTER (r.days_late > 30) AS num_30_plus_late, count(*) FILTER (r.status = 'Missed') AS num_missed_payments,
       count(r.repayment_id) AS total_sheduled_payments
FROM model_score s JOIN loan l USING (loan_id) JOIN customers c ON c.customer_id = l.customer_id
LEFT JOIN repayments r ON r.loan_id = s.loan_id AND r.created_at <= s.prediction_date
GROUP BY ALL
"""
