"""Quarantine records and approximate quantiles on the test tables."""

from __future__ import annotations

import json


from loanwise import jobs
from tests.conftest import data_root


def test_snapshot_payload_holds_the_whole_row(spark):
    base = f"{data_root()}/odd"
    records = {r["loan_id"]: r for r in jobs.rejection_records(spark, base).collect()}
    rejected = {r["loan_id"]: r for r in jobs.validate_scoring_rows(spark, base).collect()}
    assert records.keys() == rejected.keys() and records
    engineered = {r["loan_id"]: r for r in jobs.engineered_features(spark, base).collect()}
    columns = set(jobs.engineered_features(spark, base).columns) | {"rejection_reasons"}
    for loan_id, rec in records.items():
        payload = json.loads(rec["snapshot_payload"])
        assert set(payload) == columns
        assert rec["rejection_stage"] == "scoring_validation" and rec["source_script"] == "score_loan_once"
        assert payload["rejection_reasons"] == rec["rejection_reasons"] == rejected[loan_id]["rejection_reasons"]
        row = engineered[loan_id]
        for key in ("loan_id", "customer_id", "full_name", "city", "colletral_type", "is_secured"):
            assert payload[key] == row[key]
        assert payload["date_of_birth"] == (row["date_of_birth"].isoformat() if row["date_of_birth"] else None)
        for key in ("loan_amount", "annual_income", "age_years", "loan_to_income_ratio"):
            assert (payload[key] is None and row[key] is None) or abs(payload[key] - row[key]) < 1e-9
    assert "NaN" not in "".join(r["snapshot_payload"] for r in records.values())


def test_approx_quantiles_within_rank_error(spark):
    base = f"{data_root()}/sf0.01"
    rows = jobs._backtest_rows(spark, base).select("model_version", "p").collect()
    by_version = {}
    for r in rows:
        by_version.setdefault(r["model_version"], []).append(r["p"])
    got = jobs.approx_score_quantiles(spark, base).collect()
    assert len(got) == 9 * len(by_version)
    for r in got:
        ps = by_version[r["model_version"]]
        n = len(ps)
        at_or_below = sum(1 for p in ps if p <= r["v"])
        below = sum(1 for p in ps if p < r["v"])
        assert at_or_below >= (r["q"] - 0.001) * n and below <= (r["q"] + 0.001) * n


def test_approx_auc_close_to_exact(spark):
    base = f"{data_root()}/sf0.01"
    approx = {r["model_version"]: r for r in jobs.approx_roc_auc(spark, base).collect()}
    exact = jobs.backtest_roc_auc(spark, base).select("model_version", "rows").collect()
    from loanwise.operators import metrics
    unrounded = {r["model_version"]: r["roc_auc"] for r in
                 metrics.ranking_metrics(jobs._backtest_rows(spark, base), ["model_version"]).collect()}
    for r in exact:
        a = approx[r["model_version"]]
        assert a["rows"] == r["rows"]
        if unrounded[r["model_version"]] is None:
            assert a["roc_auc"] is None
        else:
            assert abs(a["roc_auc"] - unrounded[r["model_version"]]) <= 0.002
