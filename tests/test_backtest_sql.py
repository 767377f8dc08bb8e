"""Backtest jobs against their SQL statements run in DuckDB."""

from __future__ import annotations

import pytest

from loanwise import jobs
from loanwise.plans import backtest_sql as sql
from tests.conftest import data_root
from tests.oracle import assert_same, duck

CASES = [
    ("backtest_roc_auc", "BACKTEST_ROC_AUC_SQL"),
    ("backtest_average_precision", "BACKTEST_AVERAGE_PRECISION_SQL"),
    ("backtest_brier_score", "BACKTEST_BRIER_SCORE_SQL"),
    ("backtest_threshold_metrics", "BACKTEST_THRESHOLD_METRICS_SQL"),
    ("backtest_threshold_sweep", "BACKTEST_THRESHOLD_SWEEP_SQL"),
    ("backtest_best_threshold", "BACKTEST_BEST_THRESHOLD_SQL"),
    ("backtest_band_summary", "BACKTEST_BAND_SUMMARY_SQL"),
    ("stored_band_default_rates", "STORED_BAND_DEFAULT_RATES_SQL"),
    ("assign_risk_bands", "ASSIGN_RISK_BANDS_SQL"),
    ("stored_band_mismatches", "STORED_BAND_MISMATCHES_SQL"),
    ("quartile_bands", "QUARTILE_BANDS_SQL"),
    ("band_candidates", "BAND_CANDIDATES_SQL"),
    ("score_calibration_by_month", "CALIBRATION_BY_MONTH_SQL"),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,statement", CASES)
def test_matches_reference_sql(spark, folder, job, statement):
    base = f"{data_root()}/{folder}"
    assert_same(getattr(jobs, job)(spark, base), duck(base), getattr(sql, statement), digits=9)
