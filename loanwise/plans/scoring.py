"""Scoring: one incremental cycle over the pending loans.

A cycle finds loans of the model dataset with no stored score, engineers and
validates them, quarantines the failures, scores the rest with the current
bundle, appends the scores and publishes the quarantine minus every scored
loan. Scores are appended before the quarantine is published, and clearing
runs against all stored scores, so replaying a cycle that stopped half way
repairs it. A scored loan is never scored again.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanwise.functions.numeric import round_half_up
from loanwise.functions.time import ntz_literal
from loanwise.operators import quarantine as qu
from loanwise.operators.bands import band_of
from loanwise.operators.dataset import pending_dataset
from loanwise.operators.features import engineered_features
from loanwise.operators.model import predict
from loanwise.operators.validation import REASONS, split_valid_rejected, with_reasons
from loanwise.sources.bundle import BundleRegistry, ModelBundle
from loanwise.sources.store import ScoreStore
from loanwise.sources.tables import LendingTables


@dataclass
class CycleResult:
    pending: int
    scored: int
    rejected: int
    cleared: int
    scores: DataFrame


def score_frame(bundle: ModelBundle, valid: DataFrame, now: dt.datetime) -> DataFrame:
    """Score validated rows: prob_default rounded half-up to 4 decimals, the
    band taken from the unrounded probability and the bundle's cuts."""
    low, medium, high = bundle.cuts
    p = F.col("prob_default")
    return predict(bundle.model, valid, ["loan_id", "customer_id"]).select(
        "loan_id", "customer_id", ntz_literal(now).alias("prediction_date"),
        round_half_up(p, 4).cast("decimal(6,4)").alias("prob_default"),
        band_of(p, low, medium, high).alias("risk_band"),
        F.lit(bundle.model_version).alias("model_version"))


def score_pending_once(spark: SparkSession, tables: LendingTables, store: ScoreStore,
                       registry: BundleRegistry, now: dt.datetime,
                       source_script: str = qu.SCORE_ONCE,
                       as_of: dt.date | None = None) -> CycleResult:
    scores_before = store.scores()
    pending = pending_dataset(tables.customers(), tables.loan(), tables.repayments(), scores_before)
    engineered = engineered_features(pending, as_of=as_of or now.date())
    flagged = with_reasons(engineered, with_target=False).persist(StorageLevel.MEMORY_AND_DISK)
    counts = flagged.agg(F.count(F.lit(1)).alias("pending"),
                         F.count_if(F.size(REASONS) > 0).alias("rejected")).first()
    n_pending, n_rejected = int(counts["pending"]), int(counts["rejected"])
    valid, rejected = split_valid_rejected(flagged)
    old_quarantine = store.quarantine()
    empty_scores = scores_before.limit(0).select(
        "loan_id", "customer_id", "prediction_date", "prob_default", "risk_band", "model_version")

    if n_pending == 0:
        # Nothing to score: no bundle is loaded and no score is written. A
        # quarantine row stranded by an interrupted cycle is still cleared.
        stranded = old_quarantine.join(scores_before.select("loan_id").distinct(), "loan_id",
                                       "left_semi").count()
        if stranded:
            store.publish_quarantine(qu.clear_scored(old_quarantine, scores_before))
        store.publish_rejections_csv(rejected, rows=0)
        flagged.unpersist()
        return CycleResult(0, 0, 0, stranded, empty_scores)

    records = qu.rejection_records(rejected, source_script)
    store.publish_rejections_csv(rejected, rows=n_rejected)
    n_scored = n_pending - n_rejected
    if n_scored > 0:
        bundle = registry.load_current()
        store.append_scores(score_frame(bundle, valid, now))
    scores_after = store.scores()
    cleared = old_quarantine.join(scores_after.select("loan_id").distinct(), "loan_id",
                                  "left_semi").count()
    store.publish_quarantine(qu.refresh_quarantine(old_quarantine, records, scores_after, now))
    appended = scores_after.join(valid.select("loan_id"), "loan_id", "left_semi").select(
        "loan_id", "customer_id", "prediction_date", "prob_default", "risk_band", "model_version")
    flagged.unpersist()
    return CycleResult(n_pending, n_scored, n_rejected, cleared,
                       appended if n_scored > 0 else empty_scores)


def refresh_scoring_quarantine(tables: LendingTables, store: ScoreStore, now: dt.datetime,
                               source_script: str = qu.SCORE_ONCE,
                               as_of: dt.date | None = None, publish: bool = True) -> DataFrame:
    """The model-free effect of one cycle on the quarantine: pending loans
    that pass validation count as scored this cycle. When ``publish`` is set
    the new table and the latest rejections file are written as new complete
    versions (also when nothing is pending, so a replay repairs a cycle that
    stopped half way); the returned frame is the table as published."""
    scores = store.scores()
    pending = pending_dataset(tables.customers(), tables.loan(), tables.repayments(), scores)
    engineered = engineered_features(pending, as_of=as_of or now.date())
    flagged = with_reasons(engineered, with_target=False).persist(StorageLevel.MEMORY_AND_DISK)
    valid, rejected = split_valid_rejected(flagged)
    scored_ids = scores.select("loan_id").unionByName(valid.select("loan_id"))
    records = qu.rejection_records(rejected, source_script)
    refreshed = qu.refresh_quarantine(store.quarantine(), records, scored_ids, now)
    if not publish:
        return refreshed
    store.publish_rejections_csv(rejected, rows=rejected.count())
    store.publish_quarantine(refreshed)
    flagged.unpersist()
    return store.quarantine()
