"""Small made-up lending tables written to a scratch folder, and a model
bundle fitted on the smallest test scale."""

from __future__ import annotations

import datetime as dt

from loanwise import jobs
from loanwise.operators import model as mo
from loanwise.sources.bundle import BundleRegistry, ModelBundle
from loanwise.sources.tables import SCHEMAS

CUSTOMERS = [
    (10, "Ana", "Lima", dt.date(1990, 1, 1), "Female", "Single", "Employed", 49999, "Springfield",
     "North", dt.datetime(2020, 1, 1)),
    (11, "Ben", "Ode", dt.date(1985, 6, 1), "Male", "Married", "Business", 80000, "Shelby", "South",
     dt.datetime(2020, 1, 1)),
]


def loan_rows(rate_of_loan_3: float = 75.0):
    return [
        (1, "L1", 10, 100000, 10.0, 36, dt.date(2024, 1, 1), "Active", "Home", "House"),
        (2, "L2", 11, 50000, 12.0, 24, dt.date(2024, 3, 1), "Active", "Personal", None),
        (3, "L3", 11, 20000, rate_of_loan_3, 12, dt.date(2024, 5, 1), "Active", "Gold", "Gold"),
    ]


REPAYMENTS = [
    (100, 1, dt.date(2024, 2, 1), None, None, None, None, 0, "Paid", None),
    (101, 1, dt.date(2024, 3, 1), None, None, None, None, 31, "Missed", None),
    (102, 2, dt.date(2024, 4, 1), None, None, None, None, None, "Paid", None),
]


def write_tables(spark, folder: str, loans, customers=None) -> str:
    data = {"customers": customers or CUSTOMERS, "loan": loans, "repayments": REPAYMENTS,
            "model_score": [], "model_score_rejections": [], "loan_feed": []}
    for name, rows in data.items():
        schema = SCHEMAS[name]
        typed = []
        for r in rows:
            typed.append(tuple(_cast(v, f.dataType) for v, f in zip(r, schema.fields)))
        spark.createDataFrame(typed, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _cast(value, dtype):
    import decimal
    if value is None:
        return None
    if dtype.typeName() == "decimal":
        return decimal.Decimal(str(value))
    return value


def publish_bundle(spark, root: str, base_dir: str, version: str = "v_test") -> str:
    valid = jobs.valid_training_rows(spark, base_dir)
    model = mo.fit_default_model(valid)
    return BundleRegistry(spark, root).publish(ModelBundle(model, {"model_version": version}), version)
