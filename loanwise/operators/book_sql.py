"""Reference SQL (DuckDB dialect) for the loan book over time, fairness and calibration; dates as of 2026-01-01."""

from loanwise.operators.dataset_sql import ENGINEERED_FEATURES_SQL

#: Active loans per type and band: outstanding principal and its expected loss.
EXPECTED_LOSS_SQL = """
WITH scores AS (SELECT * FROM model_score QUALIFY row_number() OVER (
    PARTITION BY loan_id ORDER BY prediction_date DESC NULLS LAST, score_id DESC) = 1),
paid AS (SELECT loan_id, sum(principle_component) AS repaid FROM repayments WHERE status = 'Paid' GROUP BY loan_id),
book AS (SELECT l.loan_type, s.risk_band, s.prob_default,
                greatest(coalesce(l.loan_amount, 0) - coalesce(p.repaid, 0), 0) AS outstanding
         FROM loan l LEFT JOIN paid p ON p.loan_id = l.loan_id LEFT JOIN scores s ON s.loan_id = l.loan_id
         WHERE l.loan_status = 'Active')
SELECT loan_type, risk_band, count(*), sum(outstanding), coalesce(sum(outstanding) FILTER (prob_default IS NOT NULL), 0),
       coalesce(sum(prob_default * CAST(outstanding AS DECIMAL(18, 2))), 0)
FROM book GROUP BY loan_type, risk_band
"""

#: Share of late instalments per quarter of disbursement and month on book.
LATENESS_TREND_SQL = """
WITH lent AS (SELECT loan_id, min(disdursment_date) AS lent FROM loan GROUP BY loan_id),
aged AS (SELECT CAST(date_trunc('quarter', l.lent) AS DATE) AS vintage, date_diff('month', l.lent, r.due_date) AS months_on_book,
                coalesce(r.days_late > 30, false) AS late
         FROM repayments r LEFT JOIN lent l USING (loan_id) WHERE r.due_date <= DATE '2026-01-01' - 31)
SELECT vintage, months_on_book, count(*), count(*) FILTER (late), count(*) FILTER (late) / count(*) FROM aged GROUP BY ALL
"""

#: Lent, repaid and outstanding principal per loan type and month.
PORTFOLIO_TREND_SQL = """
WITH types AS (SELECT loan_id, min(loan_type) AS loan_type FROM loan WHERE disdursment_date IS NOT NULL GROUP BY loan_id),
entries AS (
    SELECT loan_type, date_trunc('month', disdursment_date) AS month, 1 AS loans, coalesce(loan_amount, 0) AS lent, 0 AS repaid
    FROM loan WHERE disdursment_date IS NOT NULL
    UNION ALL
    SELECT t.loan_type, date_trunc('month', coalesce(r.payment_date, r.due_date)), 0, 0, coalesce(r.principle_component, 0)
    FROM repayments r JOIN types t USING (loan_id) WHERE r.status = 'Paid'),
past AS (SELECT * FROM entries WHERE month < DATE '2026-01-01'),
months AS (SELECT CAST(unnest(generate_series((SELECT min(month) FROM past), TIMESTAMP '2025-12-01', INTERVAL 1 MONTH)) AS DATE) AS month),
filled AS (SELECT t.loan_type, m.month, coalesce(sum(p.loans), 0) AS loans, coalesce(sum(p.lent), 0) AS lent, coalesce(sum(p.repaid), 0) AS repaid
           FROM (SELECT DISTINCT loan_type FROM past) t CROSS JOIN months m
           LEFT JOIN past p ON p.loan_type IS NOT DISTINCT FROM t.loan_type AND p.month = m.month GROUP BY t.loan_type, m.month)
SELECT loan_type, month, loans, lent, repaid, sum(lent - repaid) OVER (PARTITION BY loan_type ORDER BY month) FROM filled
"""

#: Scheduled months of every loan, listed one by one, against its instalments.
RECONCILE_INSTALMENTS_SQL = """
WITH terms AS (SELECT loan_id, date_trunc('month', min(disdursment_date)) AS lent, min(loan_terms_month) AS term
               FROM loan WHERE loan_id IS NOT NULL GROUP BY loan_id),
numbered AS (SELECT loan_id, lent, unnest(generate_series(1, term)) AS k FROM terms WHERE lent IS NOT NULL AND term >= 1),
schedule AS (SELECT loan_id, CAST(lent + to_months(CAST(k AS INTEGER)) AS DATE) AS month FROM numbered
             WHERE lent + to_months(CAST(k AS INTEGER)) < DATE '2026-01-01'),
entries AS (SELECT loan_id, CAST(date_trunc('month', due_date) AS DATE) AS month, count(*) AS n
            FROM repayments WHERE due_date < DATE '2026-01-01' GROUP BY ALL),
met AS (SELECT coalesce(s.loan_id, e.loan_id) AS loan_id, s.month IS NOT NULL AS planned, coalesce(e.n, 0) AS n
        FROM schedule s FULL JOIN entries e ON s.loan_id = e.loan_id AND s.month = e.month),
ids AS (SELECT loan_id FROM loan UNION SELECT loan_id FROM repayments)
SELECT i.loan_id, count(*) FILTER (planned), coalesce(sum(n), 0), count(*) FILTER (planned AND n = 0),
       coalesce(sum(n - 1) FILTER (planned AND n > 0), 0), coalesce(sum(n) FILTER (NOT planned), 0)
FROM ids i LEFT JOIN met m ON m.loan_id = i.loan_id WHERE i.loan_id IS NOT NULL GROUP BY i.loan_id
"""

#: Treatment of each group of borrowers at a threshold of one half.
AUDIT_FAIRNESS_SQL = f"""
WITH scored AS (SELECT s.model_version, s.prob_default >= 0.5 AS flag, f.default_flag = 1 AS bad, f.gender, f.marital_status,
                       CAST(CAST(floor(f.age_years / 10) * 10 AS INTEGER) AS VARCHAR) AS age
                FROM model_score s JOIN ({ENGINEERED_FEATURES_SQL}) f USING (loan_id) WHERE s.prob_default IS NOT NULL),
listed AS (SELECT model_version, flag, bad, 'gender' AS attribute, gender AS group_value FROM scored
           UNION ALL SELECT model_version, flag, bad, 'marital_status', marital_status FROM scored
           UNION ALL SELECT model_version, flag, bad, 'age', age FROM scored),
groups AS (SELECT model_version, attribute, group_value, count(*) AS n, count(*) FILTER (bad) AS bads, count(*) FILTER (flag) AS flagged,
                  avg(CAST(flag AS INTEGER)) FILTER (NOT bad) AS alarms, avg(CAST(NOT flag AS INTEGER)) FILTER (bad) AS missed,
                  avg(CAST(NOT flag AS INTEGER)) AS passed
           FROM listed GROUP BY ALL)
SELECT model_version, attribute, group_value, n, bads, flagged, alarms, missed,
       passed / nullif(max(passed) OVER (PARTITION BY model_version, attribute), 0) FROM groups
"""

#: The non-decreasing fit as the greatest, over starts at or below a score, of the least mean up to an end at or above it.
CALIBRATE_SCORES_SQL = """
WITH counts AS (SELECT s.model_version, s.prob_default, count(*) AS n, count(*) FILTER (l.loan_status = 'Default') AS bad
                FROM model_score s JOIN loan l USING (loan_id) WHERE s.prob_default IS NOT NULL GROUP BY ALL),
sums AS (SELECT *, sum(n) OVER w AS upto_n, sum(bad) OVER w AS upto_bad FROM counts
         WINDOW w AS (PARTITION BY model_version ORDER BY prob_default)),
spans AS (SELECT a.model_version, a.prob_default AS first, b.prob_default AS last,
                 (b.upto_bad - a.upto_bad + a.bad) / (b.upto_n - a.upto_n + a.n) AS mean
          FROM sums a JOIN sums b ON a.model_version IS NOT DISTINCT FROM b.model_version AND a.prob_default <= b.prob_default),
least_means AS (SELECT model_version, first, last AS prob_default,
                       min(mean) OVER (PARTITION BY model_version, first ORDER BY last DESC) AS mean FROM spans)
SELECT c.model_version, c.prob_default, any_value(c.n), any_value(c.bad), max(m.mean)
FROM counts c JOIN least_means m ON m.model_version IS NOT DISTINCT FROM c.model_version AND m.prob_default = c.prob_default
GROUP BY c.model_version, c.prob_default
"""
