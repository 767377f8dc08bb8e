"""Streams over a feed split into files: restarts, replays and batch sizes
must not change what is landed or scored."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window

from pyspark.sql import functions as F

from loanwise.operators.feed import conform_loan_feed
from loanwise.sources.bundle import BundleRegistry
from loanwise.sources.store import QUARANTINE_SCHEMA, ScoreStore
from loanwise.sources.tables import LendingTables
from loanwise.streaming import ingest
from loanwise.streaming import scoring as feed_scoring
from tests import fixtures

AS_OF = dt.date(2026, 1, 1)


def split_feed(spark, feed, folder: str, parts: int = 3) -> list[str]:
    """Write the feed in arrival order as ``parts`` files, plus one more file
    that replays a few messages of the first part."""
    ordered = feed.withColumn("__n", F.row_number().over(Window.orderBy("received_at", "message_id")))
    n = ordered.count()
    paths = []
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        path = f"{folder}/part{i}"
        ordered.filter((F.col("__n") > lo) & (F.col("__n") <= hi)).drop("__n").coalesce(1) \
            .write.parquet(path)
        paths.append(path)
    replay = f"{folder}/part{parts}"
    ordered.filter(F.col("__n") <= 5).drop("__n").coalesce(1).write.parquet(replay)
    paths.append(replay)
    return paths


def stage(spark, paths, source: str) -> None:
    """Drop each part into the watched folder as one flat file, as an
    upstream writer would."""
    os.makedirs(source, exist_ok=True)
    for p in paths:
        name = p.rsplit("/", 1)[1]
        pq.write_table(pq.read_table(p), f"{source}/{name}.parquet")


def test_ingest_survives_restart_and_replay(spark, odd, scratch):
    feed = LendingTables.from_dir(spark, odd).loan_feed()
    parts = split_feed(spark, feed, f"{scratch}/parts")
    source = f"{scratch}/source"
    stage(spark, parts[:2], source)
    landed, ck = f"{scratch}/landed", f"{scratch}/ck"
    q = ingest.start_feed_ingest(spark, source, landed, ck, file_glob="*.parquet",
                                 max_files_per_trigger=1)
    q.awaitTermination()
    first = ingest.read_landed(spark, landed).count()
    stage(spark, parts[2:], source)
    q = ingest.start_feed_ingest(spark, source, landed, ck, file_glob="*.parquet",
                                 max_files_per_trigger=1)
    q.awaitTermination()
    got = ingest.read_landed(spark, landed)
    want = conform_loan_feed(feed)
    assert 0 < first < want.count()
    assert got.count() == want.count() == got.select("message_id").distinct().count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def run_stream(spark, base, source, work, bundles, max_files):
    t = LendingTables.from_dir(spark, base)
    ctx = feed_scoring.FeedScoring(spark, t, ScoreStore(spark, f"{work}/store", t.model_score(),
                                                        t.model_score_rejections()),
                                   BundleRegistry(spark, bundles), f"{work}/stream", as_of=AS_OF)
    q = feed_scoring.start_feed_scoring(ctx, source, f"{work}/ck", file_glob="*.parquet",
                                        max_files_per_trigger=max_files, now=dt.datetime(2026, 1, 1))
    q.awaitTermination()
    return ctx


def test_feed_scoring_is_independent_of_batching_and_restarts(spark, odd, sf0001, scratch):
    bundles = f"{scratch}/bundles"
    fixtures.publish_bundle(spark, bundles, sf0001)
    t = LendingTables.from_dir(spark, odd)
    parts = split_feed(spark, t.loan_feed(), f"{scratch}/parts")

    one_source = f"{scratch}/one"
    stage(spark, parts, one_source)
    one = run_stream(spark, odd, one_source, f"{scratch}/w1", bundles, None)

    two_source = f"{scratch}/two"
    stage(spark, parts[:1], two_source)
    run_stream(spark, odd, two_source, f"{scratch}/w2", bundles, 1)
    stage(spark, parts[1:], two_source)
    two = run_stream(spark, odd, two_source, f"{scratch}/w2", bundles, 1)

    a = {r["loan_id"]: (r["message_id"], r["customer_id"]) for r in one.stream_scores().collect()}
    b = {r["loan_id"]: (r["message_id"], r["customer_id"]) for r in two.stream_scores().collect()}
    assert a == b and len(a) > 0
    assert two.stream_scores().count() == len(b)
    scored_at_start = {r["loan_id"] for r in t.model_score().select("loan_id").collect()}
    assert not scored_at_start & set(a)
    held = feed_scoring.feed_quarantine(t.loan_feed(), t.customers(), t.repayments(),
                                        t.model_score(), AS_OF)
    held_ids = {r["loan_id"] for r in held.collect()}
    assert not held_ids & set(a)
    # Rows this stream wrote carry its clock; older quarantine rows stay as they were.
    written = two.store.quarantine().filter(F.col("updated_at") == F.lit(dt.datetime(2026, 1, 1)))
    assert {r["loan_id"] for r in written.collect()} == held_ids
    reasons = {r["loan_id"]: r["rejection_reasons"] for r in held.collect()}
    assert {r["loan_id"]: r["rejection_reasons"] for r in written.collect()} == reasons


FEED_SCHEMA = ("message_id string, sent_at timestamp_ntz, received_at timestamp_ntz, loan_id string, "
               "loan_name string, customer_id string, loan_amount string, intrest_rate string, "
               "loan_terms_month string, disdursment_date string, loan_status string, "
               "loan_type string, colletral_type string")


def test_polling_retries_quarantined_feed_loans(spark, sf0001, scratch):
    # Made-up feed messages: loan 50 of borrower 12 (invalid gender), sent twice.
    sent = dt.datetime(2025, 6, 1)
    feed = spark.createDataFrame([
        ("00000000000000a1", sent, sent, " 50", "L50", "12", "1000.50", "9.5", "24", "2025-05-30",
         None, "Home", "None"),
        ("00000000000000a1", sent, sent, " 50", "L50", "12", "1000.50", "9.5", "24", "2025-05-30",
         None, "Home", "None"),
    ], FEED_SCHEMA)
    broken = list(fixtures.CUSTOMERS) + [
        (12, "Cy", "Ray", dt.date(1980, 1, 1), "x", "Single", "Retired", 30000, "Shelby", "South",
         dt.datetime(2020, 1, 1))]
    fixed = list(fixtures.CUSTOMERS) + [
        (12, "Cy", "Ray", dt.date(1980, 1, 1), "Male", "Single", "Retired", 30000, "Shelby", "South",
         dt.datetime(2020, 1, 1))]
    bundles = f"{scratch}/bundles"
    fixtures.publish_bundle(spark, bundles, sf0001)
    before = fixtures.write_tables(spark, f"{scratch}/before", fixtures.loan_rows(10.0), customers=broken)
    after = fixtures.write_tables(spark, f"{scratch}/after", fixtures.loan_rows(10.0), customers=fixed)
    store = ScoreStore(spark, f"{scratch}/store")

    def ctx(base):
        return feed_scoring.FeedScoring(spark, LendingTables.from_dir(spark, base), store,
                                        BundleRegistry(spark, bundles), f"{scratch}/stream", as_of=AS_OF)

    first = ctx(before)
    first.prepare()
    feed_scoring.score_feed_batch(first, feed, dt.datetime(2026, 1, 1))
    held = store.quarantine().collect()
    assert [(r["loan_id"], r["rejection_reasons"], r["source_script"]) for r in held] == \
        [(50, "gender must match allowed values", "score_loan_daemon")]
    # The same message again is ignored: it was processed already.
    feed_scoring.score_feed_batch(first, feed, dt.datetime(2026, 1, 2))
    assert store.quarantine().first()["updated_at"] == dt.datetime(2026, 1, 1)

    scored, quarantined = feed_scoring.retry_quarantined(ctx(after), dt.datetime(2026, 1, 3))
    assert (scored, quarantined) == (1, 0)
    assert store.quarantine().count() == 0
    assert [r["loan_id"] for r in store.scores().collect()] == [50]
    assert [r["message_id"] for r in ctx(after).stream_scores().collect()] == ["00000000000000a1"]


def test_a_batch_stopped_between_its_writes_scores_each_loan_once(spark, sf0001, scratch, monkeypatch):
    # A made-up feed message: loan 50 of a valid borrower.
    sent = dt.datetime(2025, 6, 1)
    feed = spark.createDataFrame([("00000000000000b2", sent, sent, "50", "L50", "11", "1000.50", "9.5", "24",
                                   "2025-05-30", None, "Home", "None")], FEED_SCHEMA)
    base = fixtures.write_tables(spark, f"{scratch}/t", fixtures.loan_rows(10.0))
    fixtures.publish_bundle(spark, f"{scratch}/bundles", sf0001)
    store = ScoreStore(spark, f"{scratch}/store")
    ctx = feed_scoring.FeedScoring(spark, LendingTables.from_dir(spark, base), store,
                                   BundleRegistry(spark, f"{scratch}/bundles"), f"{scratch}/stream", as_of=AS_OF)
    ctx.prepare()

    def stop(*_args, **_kwargs):
        raise InterruptedError

    # The loan waits in quarantine, as after an earlier invalid message.
    at = dt.datetime(2025, 1, 1)
    store.publish_quarantine(spark.createDataFrame([(50, 11, "s", "r", "x", None, at, at)], QUARANTINE_SCHEMA))
    for step in ("append_scores", "publish_quarantine"):
        with monkeypatch.context() as patched, pytest.raises(InterruptedError):
            patched.setattr(store, step, stop)
            feed_scoring.score_feed_batch(ctx, feed, dt.datetime(2026, 1, 1))
    feed_scoring.score_feed_batch(ctx, feed, dt.datetime(2026, 1, 1))
    assert [r["loan_id"] for r in store.scores().collect()] == [50]
    assert [(r["loan_id"], r["message_id"]) for r in ctx.stream_scores().collect()] == [(50, "00000000000000b2")]
    assert store.quarantine().count() == 0
