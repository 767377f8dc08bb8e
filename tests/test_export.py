"""The scored-loan export written as CSV reads back exactly."""

from __future__ import annotations

import glob

from loanwise import jobs
from loanwise.plans import export
from loanwise.sources.csv import CSV_OPTIONS, CSV_READ_OPTIONS
from loanwise.sources.tables import LendingTables
from tests.conftest import data_root


def test_export_round_trip(spark, scratch):
    base = f"{data_root()}/odd"
    t = LendingTables.from_dir(spark, base)
    out = export.scored_loan_export(t.customers(), t.loan(), t.model_score())
    folder = export.write_export(spark, out, f"{scratch}/exports")
    back = spark.read.options(**CSV_READ_OPTIONS).schema(out.schema).csv(folder)
    assert back.columns == list(export.EXPORT_COLUMNS)
    assert back.count() == out.count() > 0
    assert back.exceptAll(out).count() == 0 and out.exceptAll(back).count() == 0
    text = "".join(open(p, encoding="utf-8").read() for p in glob.glob(f"{folder}/*.csv"))
    assert text.startswith(",".join(export.EXPORT_COLUMNS))
    assert "E+" not in text and "E7" not in text
    # Publishing again makes a new version; the earlier one stays readable.
    again = export.write_export(spark, out, f"{scratch}/exports")
    assert again != folder and spark.read.options(**CSV_OPTIONS).csv(folder).count() == out.count()


def test_export_job_lists_each_scored_loan_once(spark):
    base = f"{data_root()}/sf0.01"
    df = jobs.export_scored_loans(spark, base)
    assert df.count() == df.select("loan_id").distinct().count()
