"""Dataset, features and validation jobs against their SQL statements run in DuckDB."""

from __future__ import annotations

import pytest

from loanwise import jobs
from loanwise.operators import dataset_sql as sql
from tests.oracle import assert_same, duck

CASES = [
    ("repayment_rollup", "REPAYMENT_ROLLUP_SQL"),
    ("model_dataset", "MODEL_DATASET_SQL"),
    ("loans_without_repayments", "LOANS_WITHOUT_REPAYMENTS_SQL"),
    ("orphan_loans", "ORPHAN_LOANS_SQL"),
    ("pending_loans", "PENDING_LOANS_SQL"),
    ("check_table_counts", "TABLE_COUNTS_SQL"),
    ("engineered_features", "ENGINEERED_FEATURES_SQL"),
    ("validate_training_rows", "VALIDATE_TRAINING_ROWS_SQL"),
    ("valid_training_rows", "VALID_TRAINING_ROWS_SQL"),
    ("validate_scoring_rows", "VALIDATE_SCORING_ROWS_SQL"),
    ("rule_failures", "RULE_FAILURES_SQL"),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,statement", CASES)
def test_matches_reference_sql(spark, folder, job, statement):
    from tests.conftest import data_root
    base = f"{data_root()}/{folder}"
    df = getattr(jobs, job)(spark, base)
    assert_same(df, duck(base), getattr(sql, statement))
