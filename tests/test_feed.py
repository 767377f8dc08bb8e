"""Typing raw feed messages: each junk form has an explicit expected value.
The messages below are made up for the test."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest

from loanwise.operators.feed import conform_loan_feed, duplicate_loan_ids

SCHEMA = ("message_id string, sent_at timestamp_ntz, received_at timestamp_ntz, loan_id string, "
          "loan_name string, customer_id string, loan_amount string, intrest_rate string, "
          "loan_terms_month string, disdursment_date string, loan_status string, "
          "loan_type string, colletral_type string")
T = dt.datetime(2025, 3, 1, 10)


def one(spark, **fields):
    base = dict(message_id="m", sent_at=T, received_at=T, loan_id="1", loan_name="L", customer_id="2",
                loan_amount="100", intrest_rate="10", loan_terms_month="12",
                disdursment_date="2025-01-31", loan_status=None, loan_type="Home", colletral_type=None)
    base.update(fields)
    cols = [c.split()[0] for c in SCHEMA.split(", ")]
    return conform_loan_feed(spark.createDataFrame([tuple(base[c] for c in cols)], SCHEMA)).first()


D = decimal.Decimal


@pytest.mark.parametrize("text,expected", [
    ("100", D("100.00")), (" 1234.567 ", D("1234.57")), ("-0.005", D("-0.01")), ("5.", D("5.00")),
    (".5", D("0.50")), ("1,000", None), ("1 000", None), ("1e5", None), ("12.5%", None),
    ("abc", None), ("inf", None), ("NaN", None), ("", None), ("1d", None), ("--1", None),
    ("123456789012345678901", None),
])
def test_amounts(spark, text, expected):
    assert one(spark, loan_amount=text)["loan_amount"] == expected


@pytest.mark.parametrize("text,expected", [("59.995", D("60.00")), ("1000", None), ("7", D("7.00"))])
def test_rates_fit_their_type(spark, text, expected):
    assert one(spark, intrest_rate=text)["intrest_rate"] == expected


@pytest.mark.parametrize("text,expected", [("36", 36), (" 36 ", 36), ("36.0", None), ("-3", -3),
                                           ("3000000000", None), ("thirty", None)])
def test_terms(spark, text, expected):
    assert one(spark, loan_terms_month=text)["loan_terms_month"] == expected


@pytest.mark.parametrize("text,expected", [("2025-01-31", dt.date(2025, 1, 31)), ("2025-02-30", None),
                                           ("2025-13-01", None), ("31/01/2025", None), ("", None),
                                           (" 2024-02-29 ", dt.date(2024, 2, 29))])
def test_dates(spark, text, expected):
    assert one(spark, disdursment_date=text)["disdursment_date"] == expected


def test_ids_and_status(spark):
    row = one(spark, loan_id=" 42\t", customer_id="", loan_status=None)
    assert (row["loan_id"], row["customer_id"], row["loan_status"]) == (42, None, "Active")
    assert one(spark, loan_status="")["loan_status"] == ""
    assert one(spark, loan_id="9223372036854775808")["loan_id"] is None


def test_replays_collapse_and_resends_count(spark):
    rows = [("a", T, T, "7", "L", "2", "1", "1", "1", "2025-01-01", None, "Home", None),
            ("a", T, T, "7", "L", "2", "1", "1", "1", "2025-01-01", None, "Home", None),
            ("b", T, T + dt.timedelta(days=3), " 7", "L", "2", "2", "1", "1", "2025-01-01", None, "Home", None),
            ("c", T, T, None, "L", "2", "1", "1", "1", "2025-01-01", None, "Home", None),
            ("d", T, T, "x", "L", "2", "1", "1", "1", "2025-01-01", None, "Home", None)]
    feed = spark.createDataFrame(rows, SCHEMA)
    conformed = conform_loan_feed(feed)
    assert conformed.count() == 4
    dups = {r["loan_id"]: (r["messages"], r["first_received_at"], r["last_received_at"])
            for r in duplicate_loan_ids(conformed).collect()}
    assert dups == {7: (2, T, T + dt.timedelta(days=3)), None: (2, T, T)}
