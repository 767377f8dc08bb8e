"""The scoring service: outcomes against SQL, stops between its writes, and cycles without messages."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from loanwise.sources.bundle import BundleRegistry
from loanwise.sources.store import ScoreStore
from loanwise.sources.tables import LendingTables
from loanwise.streaming import scoring_sql
from loanwise.streaming.service import ScoringService
from tests import fixtures
from tests.oracle import assert_same, duck
from tests.test_streaming import AS_OF, FEED_SCHEMA, split_feed, stage

NOW = dt.datetime(2026, 1, 1)


@pytest.fixture(scope="module")
def bundles(spark, tmp_path_factory, sf0001):
    root = str(tmp_path_factory.mktemp("bundles"))
    fixtures.publish_bundle(spark, root, sf0001)
    return root


def service(spark, tables, root, bundles, **store):
    return ScoringService(spark, tables, ScoreStore(spark, f"{root}/store", **store), BundleRegistry(spark, bundles),
                          f"{root}/service", as_of=AS_OF)


def test_outcomes_match_sql_however_the_feed_is_split(spark, odd, bundles, scratch):
    tables = LendingTables.from_dir(spark, odd)
    parts = split_feed(spark, tables.loan_feed(), f"{scratch}/parts")
    start = {"base_scores": tables.model_score(), "base_quarantine": tables.model_score_rejections()}
    whole, resumed = (service(spark, tables, f"{scratch}/{name}", bundles, **start) for name in ("whole", "resumed"))
    stage(spark, parts, f"{scratch}/all")
    whole.run_to_end(f"{scratch}/all", f"{scratch}/checkpoint-all", now=NOW)
    for some in (parts[:1], parts[1:]):
        stage(spark, some, f"{scratch}/some")
        resumed.run_to_end(f"{scratch}/some", f"{scratch}/checkpoint-some", now=NOW)
    columns = ["loan_id", "outcome", "message_id", "customer_id", "rejection_reasons"]
    assert_same(whole.outcomes().select(*columns), duck(odd), scoring_sql.LOAN_OUTCOMES_SQL)
    scored = whole.store.appended_scores()
    assert scored.select("loan_id").distinct().count() == scored.count() == resumed.store.appended_scores().count()
    assert whole.store.quarantine().join(whole.store.scores(), "loan_id", "left_semi").count() == 0


def message(number: int, loan: str, customer: str, rate: str, day: int):
    """A made-up feed message."""
    at = dt.datetime(2025, 6, day)
    return (f"{number:016x}", at, at, loan, f"L{loan}", customer, "1000.50", rate, "24", "2025-05-30", None, "Home", "None")


def results(run: ScoringService):
    outcomes = sorted((r.loan_id, r.outcome, r.message_id) for r in run.outcomes().collect())
    held = sorted(r.loan_id for r in run.store.quarantine().collect())
    path = run.store.latest_rejections_csv()
    listed = sorted(int(r.loan_id) for r in run.spark.read.option("header", True).csv(path).collect()) if path else []
    return outcomes, held, listed


def test_a_stop_between_any_two_writes_loses_and_repeats_nothing(spark, bundles, scratch, monkeypatch):
    # Loan 3 of the table has no valid rate until message 2 corrects it; loan 51 never has one.
    tables = LendingTables.from_dir(spark, fixtures.write_tables(spark, f"{scratch}/t", fixtures.loan_rows(75.0)))
    feed = spark.createDataFrame([message(1, "51", "11", "99", 1), message(2, "3", "11", "12", 2), message(3, "x", "11", "12", 3),
                                  message(4, "52", "10", "9", 4), message(5, "52", "10", "8", 5)], FEED_SCHEMA)
    wanted = ([(1, "scored", None), (2, "scored", None), (3, "scored", f"{2:016x}"), (51, "quarantined", f"{1:016x}"),
               (52, "scored", f"{4:016x}")], [51], [51])

    class Stop(Exception):
        pass

    def stop(*_args, **_kwargs):
        raise Stop

    run = service(spark, tables, f"{scratch}/run", bundles)
    for writer, step in ((run.waiting, "publish"), (run.store, "append_scores"), (run.store, "publish_quarantine"),
                         (run.store, "publish_rejections_csv")):
        with monkeypatch.context() as patched, pytest.raises(Stop):
            patched.setattr(writer, step, stop)
            run.cycle(feed, NOW)
    run = service(spark, tables, f"{scratch}/run", bundles)
    run.cycle(feed, NOW)
    assert results(run) == wanted
    versions = run.store.quarantine_table.latest(), run.waiting.latest()
    run.cycle(feed.limit(0), dt.datetime(2026, 1, 2))
    run.cycle(feed, dt.datetime(2026, 1, 3))
    assert results(run) == wanted and (run.store.quarantine_table.latest(), run.waiting.latest()) == versions
    # A correction frees the last loan: nothing is left in quarantine and no file of rejections.
    run.cycle(spark.createDataFrame([message(6, "51", "11", "20", 6)], FEED_SCHEMA), dt.datetime(2026, 1, 4))
    assert results(run)[0][3] == (51, "scored", f"{6:016x}") and results(run)[1:] == ([], [])


def test_cycles_run_without_messages(spark, bundles, scratch):
    tables = LendingTables.from_dir(spark, fixtures.write_tables(spark, f"{scratch}/t", fixtures.loan_rows(10.0)))
    run = service(spark, tables, f"{scratch}/run", bundles)
    os.makedirs(f"{scratch}/source")
    query = run.start(f"{scratch}/source", f"{scratch}/checkpoint", interval="2 seconds")

    def wait_for(loans: int) -> list[int]:
        for _ in range(40):
            if run.store.scores().count() == loans:
                break
            query.awaitTermination(3)
        return sorted(r.loan_id for r in run.store.scores().collect())

    try:
        assert wait_for(3) == [1, 2, 3]
        spark.createDataFrame([message(1, "52", "10", "9", 4)], FEED_SCHEMA).coalesce(1).write.parquet(f"{scratch}/sent")
        pq.write_table(pq.read_table(f"{scratch}/sent"), f"{scratch}/source/sent.parquet")
        assert wait_for(4) == [1, 2, 3, 52]
    finally:
        query.stop()
