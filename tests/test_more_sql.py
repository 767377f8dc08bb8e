"""Feed, status, export, audit and training-statistics jobs against their SQL statements run in DuckDB."""

from __future__ import annotations

import pytest

from loanwise import jobs
from loanwise.operators import drift_sql, feed_sql, model_sql
from loanwise.plans import status_sql
from tests.conftest import data_root
from tests.oracle import assert_same, duck

CASES = [
    ("conform_loan_feed", feed_sql.CONFORM_LOAN_FEED_SQL),
    ("load_loan_feed", feed_sql.LOAD_LOAN_FEED_SQL),
    ("dataset_at_scoring", drift_sql.DATASET_AT_SCORING_SQL),
    ("feature_drift", drift_sql.FEATURE_DRIFT_SQL),
    ("duplicate_loan_ids", feed_sql.DUPLICATE_LOAN_IDS_SQL),
    ("stranded_rejections", status_sql.STRANDED_REJECTIONS_SQL),
    ("scoring_backlog", status_sql.SCORING_BACKLOG_SQL),
    ("vintage_default_rates", status_sql.VINTAGE_DEFAULT_RATES_SQL),
    ("export_scored_loans", status_sql.EXPORT_SCORED_LOANS_SQL),
    ("audit_constraints", status_sql.AUDIT_CONSTRAINTS_SQL),
    ("inspect_training_data", status_sql.INSPECT_TRAINING_DATA_SQL),
    ("class_weights", model_sql.CLASS_WEIGHTS_SQL),
    ("standard_scale", model_sql.STANDARD_SCALE_SQL),
    ("one_hot_levels", model_sql.ONE_HOT_LEVELS_SQL),
    ("validation_plan", model_sql.VALIDATION_PLAN_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,statement", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, job, statement):
    base = f"{data_root()}/{folder}"
    assert_same(getattr(jobs, job)(spark, base), duck(base), statement, digits=6)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_quarantine_matches_sql(spark, folder):
    from loanwise.streaming import scoring_sql
    base = f"{data_root()}/{folder}"
    assert_same(jobs.stream_quarantine(spark, base), duck(base), scoring_sql.STREAM_QUARANTINE_SQL)
