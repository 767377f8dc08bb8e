"""The loan book, fairness and calibration against their SQL statements and small made-up cases."""

from __future__ import annotations

import itertools

import pytest

from loanwise import jobs
from loanwise.operators import book_sql
from loanwise.operators.calibration import non_decreasing_rates
from tests.conftest import data_root
from tests.oracle import assert_same, duck

CASES = {
    "expected_loss": book_sql.EXPECTED_LOSS_SQL,
    "repayment_lateness_trend": book_sql.LATENESS_TREND_SQL,
    "portfolio_trend": book_sql.PORTFOLIO_TREND_SQL,
    "reconcile_instalments": book_sql.RECONCILE_INSTALMENTS_SQL,
    "audit_fairness": book_sql.AUDIT_FAIRNESS_SQL,
    "calibrate_scores": book_sql.CALIBRATE_SCORES_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", CASES)
def test_matches_reference_sql(spark, folder, job):
    base = f"{data_root()}/{folder}"
    assert_same(getattr(jobs, job)(spark, base), duck(base), CASES[job], digits=5)


def test_rates_are_pooled_where_they_fall():
    assert non_decreasing_rates([1, 1, 1, 2, 1, 1, 1], [0, 0, 0, 1, 0, 1, 1]) == [0, 0, 0, 1 / 3, 1 / 3, 1, 1]
    assert non_decreasing_rates([], []) == []


def test_pooled_rates_have_the_least_error():
    for defaults in itertools.product((0, 1), repeat=6):
        rates = non_decreasing_rates([1] * 6, list(defaults))
        assert rates == sorted(rates) and sum(rates) == pytest.approx(sum(defaults))
        least = [max(min(sum(defaults[a:b + 1]) / (b - a + 1) for b in range(i, 6)) for a in range(i + 1)) for i in range(6)]
        assert rates == pytest.approx(least)
