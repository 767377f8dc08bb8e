"""Reference SQL (DuckDB dialect) for the backtests of stored scores."""

BACKTEST_ROWS_SQL = """
SELECT s.model_version, s.loan_id, s.risk_band,
       CASE WHEN l.loan_status = 'Default' THEN 1 ELSE 0 END AS y,
       CAST(s.prob_default AS DOUBLE) AS p
FROM model_score s JOIN loan l ON l.loan_id = s.loan_id
WHERE s.prob_default IS NOT NULL
"""


def _r4(expr: str) -> str:
    return f"floor(({expr}) * 10000 + 0.500000001) / 10000"


_PAIRS = f"""
WITH b AS ({BACKTEST_ROWS_SQL}),
pairs AS (
  SELECT x.model_version,
         sum(CASE WHEN x.p > z.p THEN 1.0 WHEN x.p = z.p THEN 0.5 ELSE 0 END) AS wins
  FROM b x JOIN b z ON x.model_version IS NOT DISTINCT FROM z.model_version
  WHERE x.y = 1 AND z.y = 0
  GROUP BY x.model_version
),
g AS (SELECT model_version, count(*) AS rows, sum(y) AS positives, count(*) - sum(y) AS negatives
      FROM b GROUP BY model_version)
"""

BACKTEST_ROC_AUC_SQL = _PAIRS + f"""
SELECT g.model_version, CAST(g.rows AS BIGINT) AS rows, CAST(g.positives AS BIGINT) AS positives,
       CASE WHEN g.positives > 0 AND g.negatives > 0
            THEN {_r4('pairs.wins / (g.positives * g.negatives)')} END AS roc_auc
FROM g LEFT JOIN pairs ON g.model_version IS NOT DISTINCT FROM pairs.model_version
"""

BACKTEST_AVERAGE_PRECISION_SQL = f"""
WITH b AS ({BACKTEST_ROWS_SQL}),
d AS (SELECT model_version, p, sum(y) AS pos, count(*) - sum(y) AS neg FROM b GROUP BY model_version, p),
c AS (SELECT model_version, p, pos,
             sum(pos) OVER (PARTITION BY model_version ORDER BY p DESC) AS tp,
             sum(neg) OVER (PARTITION BY model_version ORDER BY p DESC) AS fp,
             sum(pos) OVER (PARTITION BY model_version) AS total_pos
      FROM d)
SELECT model_version,
       CASE WHEN max(total_pos) > 0 THEN {_r4('sum(pos * tp / (tp + fp)) / max(total_pos)')} END
           AS average_precision
FROM c GROUP BY model_version
"""

BACKTEST_BRIER_SCORE_SQL = f"""
SELECT model_version, {_r4('avg((p - y) * (p - y))')} AS brier_score
FROM ({BACKTEST_ROWS_SQL}) GROUP BY model_version
"""


def _confusion(tp: str, fp: str, pos: str, neg: str) -> str:
    fn, tn = f"({pos} - {tp})", f"({neg} - {fp})"
    recall = f"CASE WHEN {pos} > 0 THEN {tp} / {pos} ELSE 0 END"
    spec = f"CASE WHEN {neg} > 0 THEN {tn} / {neg} ELSE 0 END"
    bal = (f"CASE WHEN {pos} > 0 AND {neg} > 0 THEN ({recall} + {spec}) / 2 "
           f"WHEN {pos} > 0 THEN {recall} WHEN {neg} > 0 THEN {spec} ELSE 0 END")
    f1 = f"CASE WHEN 2 * {tp} + {fp} + {fn} > 0 THEN 2 * {tp} / (2 * {tp} + {fp} + {fn}) ELSE 0 END"
    prec = f"CASE WHEN {tp} + {fp} > 0 THEN {tp} / ({tp} + {fp}) ELSE 0 END"
    return (f"{_r4(bal)} AS balanced_accuracy, {_r4(f1)} AS f1, "
            f"{_r4(prec)} AS precision, {_r4(recall)} AS recall")


BACKTEST_THRESHOLD_METRICS_SQL = f"""
WITH b AS ({BACKTEST_ROWS_SQL}),
c AS (SELECT model_version,
             CAST(count_if(y = 1 AND p >= 0.5) AS DOUBLE) AS tp,
             CAST(count_if(y = 0 AND p >= 0.5) AS DOUBLE) AS fp,
             CAST(count_if(y = 1) AS DOUBLE) AS pos, CAST(count_if(y = 0) AS DOUBLE) AS neg
      FROM b GROUP BY model_version)
SELECT model_version, 0.5::DOUBLE AS threshold, {_confusion('tp', 'fp', 'pos', 'neg')} FROM c
"""

BACKTEST_THRESHOLD_SWEEP_SQL = f"""
WITH b AS ({BACKTEST_ROWS_SQL}),
t AS (SELECT k / 100.0 AS threshold FROM range(5, 96) r(k)),
c AS (SELECT b.model_version, t.threshold,
             CAST(count_if(b.y = 1 AND b.p >= t.threshold) AS DOUBLE) AS tp,
             CAST(count_if(b.y = 0 AND b.p >= t.threshold) AS DOUBLE) AS fp,
             CAST(count_if(b.y = 1) AS DOUBLE) AS pos, CAST(count_if(b.y = 0) AS DOUBLE) AS neg
      FROM b, t GROUP BY b.model_version, t.threshold)
SELECT model_version, threshold, {_confusion('tp', 'fp', 'pos', 'neg')} FROM c
"""

BACKTEST_BEST_THRESHOLD_SQL = f"""
WITH s AS ({BACKTEST_THRESHOLD_SWEEP_SQL}),
cand AS (
  SELECT *, 0 AS start FROM s
  UNION ALL
  SELECT DISTINCT model_version, 0.5, 0.0, 0.0, 0.0, 0.0, 1 FROM s
),
r AS (SELECT *, row_number() OVER (PARTITION BY model_version ORDER BY balanced_accuracy DESC,
             f1 DESC, recall DESC, -abs(threshold - 0.5) DESC, start DESC, threshold) AS rn FROM cand)
SELECT model_version, threshold, balanced_accuracy, f1, precision, recall FROM r WHERE rn = 1
"""

BACKTEST_BAND_SUMMARY_SQL = f"""
WITH b AS ({BACKTEST_ROWS_SQL}),
banded AS (SELECT model_version, y,
                  CASE WHEN p < 0.10 THEN 'Low' WHEN p < 0.25 THEN 'Medium'
                       WHEN p < 0.50 THEN 'High' ELSE 'Very High' END AS risk_band FROM b),
grid AS (SELECT DISTINCT b.model_version, v.risk_band FROM b,
         (VALUES ('Low'), ('Medium'), ('High'), ('Very High')) v(risk_band))
SELECT grid.model_version, grid.risk_band, CAST(count(banded.y) AS BIGINT) AS rows,
       coalesce({_r4('avg(banded.y)')}, 0.0) AS default_rate
FROM grid LEFT JOIN banded ON grid.model_version IS NOT DISTINCT FROM banded.model_version
     AND grid.risk_band = banded.risk_band
GROUP BY grid.model_version, grid.risk_band
"""

STORED_BAND_DEFAULT_RATES_SQL = f"""
SELECT model_version, risk_band, CAST(count(*) AS BIGINT) AS rows, CAST(sum(y) AS BIGINT) AS defaults,
       {_r4('sum(y) / count(*)')} AS default_rate
FROM ({BACKTEST_ROWS_SQL}) GROUP BY model_version, risk_band
"""

_BAND = ("CASE WHEN prob_default < 0.10 THEN 'Low' WHEN prob_default < 0.25 THEN 'Medium' "
         "WHEN prob_default < 0.50 THEN 'High' ELSE 'Very High' END")

ASSIGN_RISK_BANDS_SQL = f"SELECT score_id, loan_id, prob_default, {_BAND} AS risk_band FROM model_score"

STORED_BAND_MISMATCHES_SQL = f"""
SELECT score_id, loan_id, model_version, prob_default, risk_band AS stored_band,
       {_BAND} AS expected_band
FROM model_score WHERE risk_band IS DISTINCT FROM {_BAND}
"""

QUARTILE_BANDS_SQL = f"""
WITH q AS (SELECT model_version, quantile_cont(p, 0.25) AS a, quantile_cont(p, 0.5) AS b,
                  quantile_cont(p, 0.75) AS c FROM ({BACKTEST_ROWS_SQL}) GROUP BY model_version),
l AS (SELECT *, least(greatest(a, 0.01), 0.99) AS lo FROM q),
m AS (SELECT *, CASE WHEN least(greatest(b, 0.01), 0.99) <= lo THEN least(lo + 0.01, 0.99)
                     ELSE least(greatest(b, 0.01), 0.99) END AS me FROM l)
SELECT model_version, lo AS low_max, me AS medium_max,
       CASE WHEN least(greatest(c, 0.01), 0.99) <= me THEN least(me + 0.01, 0.99)
            ELSE least(greatest(c, 0.01), 0.99) END AS high_max
FROM m
"""

# Quantile levels 0.15..0.85 computed as numpy.linspace does, and linear
# interpolation in the form NumPy uses, so that half-way values round alike.
BAND_CANDIDATES_SQL = f"""
WITH b AS ({BACKTEST_ROWS_SQL}),
o AS (SELECT model_version, p, row_number() OVER (PARTITION BY model_version ORDER BY p) - 1 AS i,
             count(*) OVER (PARTITION BY model_version) AS n FROM b),
g AS (SELECT model_version, max(n) AS n FROM o GROUP BY model_version
      HAVING count(*) >= 4 AND count(DISTINCT p) >= 4),
lv AS (SELECT CASE WHEN k = 7 THEN 0.85::DOUBLE
                   ELSE 0.15::DOUBLE + k * ((0.85::DOUBLE - 0.15::DOUBLE) / 7) END AS q
       FROM range(0, 8) r(k)),
pos AS (SELECT g.model_version, lv.q, (g.n - 1) * lv.q AS x, floor((g.n - 1) * lv.q) AS lo
        FROM g, lv),
v AS (SELECT pos.model_version, pos.x - pos.lo AS t, a.p AS va, coalesce(c.p, a.p) AS vb
      FROM pos
      JOIN o a ON a.model_version IS NOT DISTINCT FROM pos.model_version AND a.i = pos.lo
      LEFT JOIN o c ON c.model_version IS NOT DISTINCT FROM pos.model_version AND c.i = pos.lo + 1),
q AS (SELECT model_version,
             CASE WHEN t >= 0.5 THEN vb - (vb - va) * (1 - t) ELSE va + (vb - va) * t END AS v FROM v)
SELECT DISTINCT model_version, {_r4('v')} AS cut FROM q WHERE v > 0.01 AND v < 0.99
"""

CALIBRATION_BY_MONTH_SQL = f"""
WITH m AS (
  SELECT s.model_version, CAST(date_trunc('month', s.prediction_date) AS DATE) AS prediction_month,
         CAST(count(*) AS BIGINT) AS rows,
         sum(CAST(s.prob_default * 10000 AS BIGINT)) AS p_units,
         sum(CASE WHEN l.loan_status = 'Default' THEN 10000 ELSE 0 END) AS y_units
  FROM model_score s JOIN loan l ON l.loan_id = s.loan_id
  WHERE s.prob_default IS NOT NULL
  GROUP BY 1, 2),
r AS (
  SELECT model_version, prediction_month, rows,
         ((2 * p_units + rows) // (2 * rows)) / 10000.0 AS mean_prob_default,
         ((2 * y_units + rows) // (2 * rows)) / 10000.0 AS default_rate
  FROM m)
SELECT *, {_r4('default_rate - mean_prob_default')} AS calibration_gap FROM r
"""
