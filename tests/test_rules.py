"""Boundaries of the 22 validation rules and of feature engineering.

Each case starts from one valid made-up loan row and changes one thing.
Numeric columns are text here so that junk values can be expressed.
"""

from __future__ import annotations

import datetime as dt

import pytest

from loanwise.operators.features import engineered_features
from loanwise.operators.validation import (MissingColumnsError, rule_failures, validate,
                                           validation_summary, with_reasons)

AS_OF = dt.date(2026, 1, 1)
SCHEMA = ("loan_id bigint, loan_name string, customer_id bigint, full_name string, "
          "date_of_birth string, gender string, marital_status string, employment_status string, "
          "annual_income string, city string, state string, loan_amount string, intrest_rate string, "
          "loan_terms_month string, disdursment_date date, loan_status string, loan_type string, "
          "colletral_type string, avg_days_late string, num_30_plus_late string, "
          "num_missed_payments string, total_sheduled_payments string, default_flag int")
BASE = dict(loan_id=1, loan_name="L1", customer_id=10, full_name="A B", date_of_birth="1990-01-01",
            gender="Female", marital_status="Single", employment_status="Employed",
            annual_income="49999", city="Springfield", state="North", loan_amount="100000",
            intrest_rate="10", loan_terms_month="36", disdursment_date=dt.date(2024, 1, 1),
            loan_status="Active", loan_type="Home", colletral_type="House", avg_days_late="20.3333",
            num_30_plus_late="1", num_missed_payments="2", total_sheduled_payments="4",
            default_flag=0)
COLS = [c.split()[0] for c in SCHEMA.split(", ")]

MSG = {
    "R01": "duplicate loan_id in dataset", "R02": "missing loan_id", "R03": "missing customer_id",
    "R04": "invalid or missing date_of_birth", "R05": "age_years must be between 18 and 100",
    "R06": "loan_amount must be greater than 0", "R07": "annual_income must be greater than 0",
    "R08": "intrest_rate must be between 0 and 60", "R09": "loan_terms_month must be between 1 and 480",
    "R10": "avg_days_late cannot be negative", "R11": "num_30_plus_late cannot be negative",
    "R12": "num_missed_payments cannot be negative", "R13": "total_sheduled_payments cannot be negative",
    "R14": "num_missed_payments cannot exceed total_sheduled_payments",
    "R15": "num_30_plus_late cannot exceed total_sheduled_payments",
    "R16": "city is required", "R17": "state is required",
    "R18": "gender must match allowed values", "R19": "marital_status must match allowed values",
    "R20": "employment_status must match allowed values", "R21": "loan_type must match allowed values",
    "R22": "default_flag must be 0 or 1",
}


def frame(spark, *changes):
    rows = []
    for i, change in enumerate(changes):
        row = dict(BASE, loan_id=i + 1)
        row.update(change)
        rows.append(tuple(row[c] for c in COLS))
    return spark.createDataFrame(rows, SCHEMA)


def reasons(spark, change, training=True):
    df = engineered_features(frame(spark, change), as_of=AS_OF)
    row = with_reasons(df, with_target=training).first()
    return [k for k, v in MSG.items() if v in row["rejection_reasons"]], row


def test_base_row_features(spark):
    got, row = reasons(spark, {})
    assert got == []
    assert row["age_years"] == 36.0
    assert row["loan_to_income_ratio"] == 2.0
    assert row["missed_payment_percentage"] == pytest.approx(0.4)
    assert row["is_secured"] == 1


CASES = [
    ({"customer_id": None}, ["R03"]),
    ({"date_of_birth": "1990-02-30"}, ["R04", "R05"]),
    ({"date_of_birth": "2008-01-01"}, []), ({"date_of_birth": "1926-01-01"}, []),
    ({"date_of_birth": "2008-01-02"}, ["R05"]), ({"date_of_birth": "1925-12-31"}, ["R05"]),
    ({"loan_amount": "0"}, ["R06"]), ({"loan_amount": "abc"}, ["R06"]),
    ({"loan_amount": "1d"}, ["R06"]), ({"loan_amount": "inf"}, ["R06"]),
    ({"annual_income": "-1"}, ["R07"]), ({"annual_income": None}, ["R07"]),
    ({"intrest_rate": "0"}, []), ({"intrest_rate": "60"}, []),
    ({"intrest_rate": "-0.01"}, ["R08"]), ({"intrest_rate": "60.01"}, ["R08"]),
    ({"loan_terms_month": "1"}, []), ({"loan_terms_month": "480"}, []),
    ({"loan_terms_month": "0"}, ["R09"]), ({"loan_terms_month": "481"}, ["R09"]),
    ({"avg_days_late": None}, []), ({"avg_days_late": "abc"}, []),
    ({"avg_days_late": "-1"}, ["R10"]), ({"avg_days_late": "inf"}, ["R10"]),
    ({"num_30_plus_late": "-1"}, ["R11"]), ({"num_missed_payments": "-1"}, ["R12"]),
    ({"total_sheduled_payments": "-1"}, ["R13", "R14", "R15"]),
    ({"num_missed_payments": "5"}, ["R14"]), ({"num_30_plus_late": "5"}, ["R15"]),
    ({"city": "\t"}, ["R16"]), ({"state": None}, ["R17"]),
    ({"gender": "  Female  "}, []), ({"gender": "female"}, ["R18"]),
    ({"marital_status": "x"}, ["R19"]), ({"employment_status": "x"}, ["R20"]),
    ({"loan_type": "x"}, ["R21"]),
    ({"default_flag": 2}, ["R22"]), ({"default_flag": None}, ["R22"]),
]


@pytest.mark.parametrize("change,expected", CASES, ids=[str(c[0]) for c in CASES])
def test_one_change(spark, change, expected):
    assert reasons(spark, change)[0] == expected


def test_scoring_ignores_default_flag(spark):
    assert reasons(spark, {"default_flag": 2}, training=False)[0] == []


def test_ratio_and_fraction_edges(spark):
    assert reasons(spark, {"annual_income": "-1"})[1]["loan_to_income_ratio"] is None
    assert reasons(spark, {"annual_income": None})[1]["loan_to_income_ratio"] == 100000.0
    assert reasons(spark, {"total_sheduled_payments": "-1"})[1]["missed_payment_percentage"] is None


@pytest.mark.parametrize("value,secured", [(None, 0), ("", 0), ("None", 0), ("NULL", 0),
                                           ("nan", 0), (" none ", 0), ("N/A", 1), ("Gold\n", 1)])
def test_collateral(spark, value, secured):
    got, row = reasons(spark, {"colletral_type": value})
    assert got == [] and row["is_secured"] == secured


def test_duplicates_and_null_ids(spark):
    df = engineered_features(frame(spark, {"loan_id": 7}, {"loan_id": 7}, {"loan_id": None},
                                   {"loan_id": None}, {"loan_id": 9}), as_of=AS_OF)
    rows = sorted(((r["loan_id"] is None, r["loan_id"] or 0, r["rejection_reasons"])
                   for r in with_reasons(df, True).collect()))
    assert [r[2] for r in rows] == [[MSG["R01"]], [MSG["R01"]], [], [MSG["R01"], MSG["R02"]],
                                    [MSG["R01"], MSG["R02"]]]
    single_null = engineered_features(frame(spark, {"loan_id": None}), as_of=AS_OF)
    assert with_reasons(single_null, True).first()["rejection_reasons"] == [MSG["R02"]]


def test_split_is_a_partition_and_summary(spark):
    changes = [c for c, _ in CASES]
    df = engineered_features(frame(spark, *changes), as_of=AS_OF)
    valid, rejected = validate(df, with_target=True)
    assert valid.count() + rejected.count() == len(changes)
    assert {r["loan_id"] for r in valid.collect()}.isdisjoint({r["loan_id"] for r in rejected.collect()})
    s = validation_summary(with_reasons(df, True)).first()
    assert s["total_rows"] == len(changes) and s["valid_rows"] + s["rejected_rows"] == len(changes)
    assert s["rejection_breakdown"][MSG["R05"]] == 3
    failures = rule_failures(df).collect()
    assert sum(1 for f in failures if f["rule"] == "R06") == 4
    for r in rejected.collect():
        parts = r["rejection_reasons"].split("; ")
        if MSG["R04"] in parts:
            assert parts[parts.index(MSG["R04"]) + 1] == MSG["R05"]


def test_empty_summary(spark):
    df = engineered_features(frame(spark, {}).limit(0), as_of=AS_OF)
    s = validation_summary(with_reasons(df, True)).first()
    assert (s["total_rows"], s["valid_rows"], s["rejected_rows"], s["rejection_breakdown"]) == (0, 0, 0, {})


def test_missing_columns_are_named_sorted(spark):
    df = engineered_features(frame(spark, {}), as_of=AS_OF).drop("state", "city")
    with pytest.raises(MissingColumnsError, match=r"\['city', 'state'\]"):
        with_reasons(df, True)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from loanwise import jobs
    engineered = jobs.engineered_features(spark, sf001)
    def reasons(df):
        return sorted((r["loan_id"], tuple(r["rejection_reasons"]))
                      for r in with_reasons(df, True).select("loan_id", "rejection_reasons").collect())
    assert reasons(engineered) == reasons(engineered.repartition(13)) == reasons(engineered.coalesce(1))
