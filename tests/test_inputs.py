"""How jobs deal with tables that come in other shapes than usual."""

from __future__ import annotations

import pytest

from loanwise import jobs
from loanwise.functions.numeric import round_half_up
from loanwise.operators.validation import MissingColumnsError
from loanwise.sources.tables import SCHEMAS
from pyspark.sql import functions as F

from tests.fixtures import loan_rows, write_tables


def test_absent_input_columns_are_named_sorted(spark, scratch):
    whole = write_tables(spark, f"{scratch}/whole", loan_rows())
    for name in SCHEMAS:
        table = spark.read.parquet(f"{whole}/{name}.parquet")
        table.drop("city", "annual_income", "days_late", "first_name").write.parquet(f"{scratch}/part/{name}.parquet")
    for job in (jobs.validate_training_rows, jobs.train_default_model, jobs.validate_scoring_rows):
        with pytest.raises(MissingColumnsError, match=r"\['annual_income', 'city', 'days_late'\]"):
            job(spark, f"{scratch}/part")


def test_a_feed_in_several_part_files_is_streamed_whole(spark, sf0001, scratch):
    feed = spark.read.parquet(f"{sf0001}/loan_feed.parquet")
    feed.repartition(3).write.parquet(f"{scratch}/loan_feed.parquet")
    expected = jobs.conform_loan_feed(spark, sf0001)
    for folder in (sf0001, scratch):
        landed = jobs.ingest_loan_feed_stream(spark, folder)
        assert landed.count() == expected.count() > 0
        assert landed.exceptAll(expected).isEmpty()


@pytest.mark.parametrize("part, whole, expected", [
    (57, 800, 0.0713), (1, 8, 0.125), (12514, 40000, 0.3129), (23, 32, 0.7188), (1, 3, 0.3333), (0, 5, 0.0), (5, 5, 1.0)])
def test_ratios_on_a_half_round_up(spark, part, whole, expected):
    assert spark.range(1).select(round_half_up(F.lit(part) / F.lit(whole), 4)).first()[0] == expected


def test_an_empty_export_has_its_header(spark, scratch):
    from loanwise.plans import export
    columns = ", ".join(f"{c} string" for c in export.EXPORT_COLUMNS)
    folder = export.write_export(spark, spark.createDataFrame([], columns), f"{scratch}/exports")
    assert spark.read.text(folder).first()["value"] == ",".join(export.EXPORT_COLUMNS)


def test_publishing_leaves_nothing_cached(spark, scratch):
    from loanwise.sources.versioned import VersionedTable
    table = VersionedTable(spark, scratch)
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    for n in range(3):
        table.publish(spark.range(n))
    assert table.latest() == (3, 2)
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == before
