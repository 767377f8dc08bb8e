"""Scoring cycles on small made-up tables: reject, retry, repair, score,
clear, and an idle cycle that must not touch the model."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from loanwise.operators import quarantine as qu
from loanwise.plans import scoring
from loanwise.sources.bundle import BundleRegistry
from loanwise.sources.store import ScoreStore
from loanwise.sources.tables import LendingTables
from tests import fixtures


def test_four_cycles(spark, scratch, sf0001):
    tables = LendingTables.from_dir(spark, fixtures.write_tables(spark, f"{scratch}/t1",
                                                                 fixtures.loan_rows(75.0)))
    registry = BundleRegistry(spark, f"{scratch}/bundles")
    fixtures.publish_bundle(spark, registry.root, sf0001, "v_old")
    store = ScoreStore(spark, f"{scratch}/store")
    t = [dt.datetime(2026, 1, 1, h) for h in range(1, 6)]

    c1 = scoring.score_pending_once(spark, tables, store, registry, t[0])
    assert (c1.pending, c1.scored, c1.rejected, c1.cleared) == (3, 2, 1, 0)
    assert sorted(r["loan_id"] for r in c1.scores.collect()) == [1, 2]
    q1 = store.quarantine().collect()
    assert [(r["loan_id"], r["created_at"], r["updated_at"]) for r in q1] == [(3, t[0], t[0])]
    assert q1[0]["rejection_reasons"] == "intrest_rate must be between 0 and 60"
    assert store.latest_rejections_csv() is not None

    c2 = scoring.score_pending_once(spark, tables, store, registry, t[1])
    assert (c2.pending, c2.scored, c2.rejected, c2.cleared) == (1, 0, 1, 0)
    q2 = store.quarantine().collect()
    assert [(r["loan_id"], r["created_at"], r["updated_at"]) for r in q2] == [(3, t[0], t[1])]

    repaired = LendingTables.from_dir(spark, fixtures.write_tables(spark, f"{scratch}/t2",
                                                                   fixtures.loan_rows(10.0)))
    fixtures.publish_bundle(spark, registry.root, sf0001, "v_new")
    c3 = scoring.score_pending_once(spark, repaired, store, registry, t[2])
    assert (c3.pending, c3.scored, c3.rejected, c3.cleared) == (1, 1, 0, 1)
    versions = {r["loan_id"]: r["model_version"] for r in store.scores().collect()}
    assert versions == {1: "v_old", 2: "v_old", 3: "v_new"}
    assert store.quarantine().count() == 0
    assert store.latest_rejections_csv() is None

    # An idle cycle loads no model: point the registry at a folder without one.
    registry.log.publish(spark.createDataFrame([(f"{scratch}/nothing-here",)], "path string"), rows=1)
    c4 = scoring.score_pending_once(spark, repaired, store, registry, t[3])
    assert (c4.pending, c4.scored, c4.rejected, c4.cleared) == (0, 0, 0, 0)
    assert store.scores().count() == 3


def test_replayed_cycle_adds_nothing_and_repairs_stranded_rows(spark, scratch, sf0001):
    tables = LendingTables.from_dir(spark, fixtures.write_tables(spark, f"{scratch}/t",
                                                                 fixtures.loan_rows(10.0)))
    registry = BundleRegistry(spark, f"{scratch}/bundles")
    fixtures.publish_bundle(spark, registry.root, sf0001)
    store = ScoreStore(spark, f"{scratch}/store")
    # A quarantine row for loan 1 that a half-finished cycle left behind.
    stale = spark.createDataFrame([(1, 10, qu.SCORING_STAGE, "old reason", qu.SCORE_ONCE, None,
                                    dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 1))],
                                  "loan_id bigint, customer_id bigint, rejection_stage string, "
                                  "rejection_reasons string, source_script string, "
                                  "snapshot_payload string, created_at timestamp_ntz, "
                                  "updated_at timestamp_ntz")
    store.publish_quarantine(stale)
    first = scoring.score_pending_once(spark, tables, store, registry, dt.datetime(2026, 1, 1))
    assert (first.scored, first.cleared) == (3, 1)
    again = scoring.score_pending_once(spark, tables, store, registry, dt.datetime(2026, 1, 2))
    assert (again.pending, again.scored) == (0, 0)
    assert store.scores().groupBy("loan_id").count().filter(F.col("count") > 1).count() == 0
    assert store.quarantine().count() == 0


def test_upsert_keeps_first_seen_and_old_rows(spark):
    t0, t1 = dt.datetime(2025, 1, 1), dt.datetime(2026, 1, 1)
    old = spark.createDataFrame(
        [(1, 5, 10, "s", "a", "x", "{}", t0, t0), (2, 6, 11, "s", "b", "x", "{}", t0, t0),
         (3, 6, 11, "s", "c", "x", "{}", t0, t0)],
        "rejection_id bigint, loan_id bigint, customer_id bigint, rejection_stage string, "
        "rejection_reasons string, source_script string, snapshot_payload string, "
        "created_at timestamp_ntz, updated_at timestamp_ntz")
    new = spark.createDataFrame([(6, 11, "s", "new", "y", '{"a":1}'), (7, 12, "s", "n7", "y", "{}"),
                                 (None, 13, "s", "unkeyed", "y", "{}")],
                                "loan_id bigint, customer_id bigint, rejection_stage string, "
                                "rejection_reasons string, source_script string, snapshot_payload string")
    merged = {r["loan_id"]: r for r in qu.upsert_rejections(old, new, t1).collect()}
    assert set(merged) == {5, 6, 7}
    assert (merged[5]["rejection_reasons"], merged[5]["updated_at"]) == ("a", t0)
    assert (merged[6]["rejection_reasons"], merged[6]["created_at"], merged[6]["updated_at"]) == ("new", t0, t1)
    assert (merged[7]["created_at"], merged[7]["updated_at"]) == (t1, t1)


def test_append_keeps_one_score_per_loan(spark, scratch):
    store = ScoreStore(spark, f"{scratch}/store")
    now = dt.datetime(2026, 1, 1)
    batch = spark.createDataFrame([(1, 10, now, 0.5, "Very High", "v")],
                                  "loan_id bigint, customer_id bigint, prediction_date timestamp_ntz, "
                                  "prob_default double, risk_band string, model_version string")
    store.append_scores(batch)
    store.append_scores(batch)
    assert store.scores().count() == 1


def test_conform_with_defaults(spark):
    from loanwise.sources.tables import conform_with_defaults
    now = dt.datetime(2026, 1, 1, 12)
    raw = spark.createDataFrame([("7", "3", "2025-01-01", None)],
                                "repayment_id string, loan_id string, due_date string, status string")
    row = conform_with_defaults(raw, "repayments", now).first()
    assert (row["repayment_id"], row["loan_id"], row["due_date"]) == (7, 3, dt.date(2025, 1, 1))
    assert row["status"] is None          # sent as NULL: stays NULL
    assert row["days_late"] == 0 and row["created_at"] == now
    loans = conform_with_defaults(spark.createDataFrame([("5", "abc")], "loan_id string, loan_amount string"),
                                  "loan", now).first()
    assert loans["loan_status"] == "Active" and loans["loan_amount"] is None
