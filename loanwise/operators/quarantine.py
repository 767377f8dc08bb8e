"""The scoring quarantine: rejection records, keyed upserts and clearing.

The quarantine is keyed by loan_id. Parquet has no MERGE or DELETE, so an
upsert is a full outer join of the old snapshot with the new records that
produces the next snapshot, and clearing is an anti-join against scored loans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanwise.functions.time import ntz_literal
from loanwise.operators.validation import REASONS

SCORING_STAGE = "scoring_validation"
SCORE_ONCE = "score_loan_once"
SCORE_STREAM = "score_loan_daemon"
SCORING_SERVICE = "scoring_service"

QUARANTINE_COLUMNS = ("loan_id", "customer_id", "rejection_stage", "rejection_reasons",
                      "source_script", "snapshot_payload", "created_at", "updated_at")
RECORD_COLUMNS = QUARANTINE_COLUMNS[:6]


def rejection_records(rejected: DataFrame, source_script: str = SCORE_ONCE,
                      stage: str = SCORING_STAGE) -> DataFrame:
    """Shape rejected rows (engineered columns plus joined reasons) as
    quarantine records with a JSON snapshot of the whole row; NULL is kept as
    null, dates and timestamps are written as ISO text."""
    payload = F.to_json(F.struct(*[F.col(c) for c in rejected.columns]),
                        {"ignoreNullFields": "false"})
    return rejected.select("loan_id", "customer_id", F.lit(stage).alias("rejection_stage"),
                           F.col(REASONS).alias("rejection_reasons"),
                           F.lit(source_script).alias("source_script"),
                           payload.alias("snapshot_payload"))


def latest_per_loan(quarantine: DataFrame) -> DataFrame:
    """One row per loan_id: the one with the greatest rejection_id when the
    table carries that column (rows without one rank last)."""
    if "rejection_id" not in quarantine.columns:
        return quarantine.select(*QUARANTINE_COLUMNS)
    ranked = quarantine.withColumn("__r", F.row_number().over(
        Window.partitionBy("loan_id").orderBy(F.col("rejection_id").desc_nulls_last())))
    return ranked.filter(F.col("__r") == 1).select(*QUARANTINE_COLUMNS)


def upsert_rejections(old: DataFrame, records: DataFrame, now: dt.datetime) -> DataFrame:
    """Merge new records into the quarantine by loan_id, removing nothing.

    Present on both sides: the new values, the old created_at, updated_at now.
    Only new: created_at = updated_at = now. Only old: unchanged. Records
    without a loan_id cannot be keyed and are left out; several records of
    one loan resolve to the one with the greatest payload."""
    ts = ntz_literal(now)
    new = (records.filter(F.col("loan_id").isNotNull())
           .groupBy("loan_id").agg(F.max_by(F.struct(*RECORD_COLUMNS[1:]),
                                            F.col("snapshot_payload")).alias("n"))
           .select("loan_id", "n.*"))
    prev = latest_per_loan(old)
    joined = prev.alias("o").join(new.alias("n"), "loan_id", "full_outer")
    has_new = F.col("n.rejection_stage").isNotNull()
    has_old = F.col("o.rejection_stage").isNotNull()

    def pick(c: str) -> F.Column:
        return F.when(has_new, F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c)

    return joined.select(
        "loan_id", *[pick(c) for c in RECORD_COLUMNS[1:]],
        F.when(has_new & has_old, F.col("o.created_at")).when(has_new, ts)
        .otherwise(F.col("o.created_at")).alias("created_at"),
        F.when(has_new, ts).otherwise(F.col("o.updated_at")).alias("updated_at"))


def changed_records(old: DataFrame, records: DataFrame) -> DataFrame:
    """The records that the quarantine does not hold yet just as they are."""
    content = F.xxhash64(*RECORD_COLUMNS[1:]).alias("content")
    return records.withColumn("content", content).join(
        old.select("loan_id", content), ["loan_id", "content"], "left_anti").drop("content")


def clear_scored(quarantine: DataFrame, scored_loan_ids: DataFrame) -> DataFrame:
    """Drop quarantine rows whose loan has a score."""
    return quarantine.join(scored_loan_ids.select("loan_id").distinct(), "loan_id", "left_anti")


def refresh_quarantine(old: DataFrame, records: DataFrame, scored_loan_ids: DataFrame,
                       now: dt.datetime) -> DataFrame:
    """One cycle's effect: upsert this cycle's rejections, then drop the rows
    of every scored loan (earlier or this cycle); other rows stay as they are."""
    return clear_scored(upsert_rejections(old, records, now), scored_loan_ids)


def stranded_rejections(scores: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Quarantine rows whose loan already has a score, with that score's
    version and date (latest prediction_date, then larger score_id)."""
    latest = scores.groupBy("loan_id").agg(F.max_by(
        F.struct("model_version", "prediction_date"),
        F.struct("prediction_date", "score_id")).alias("s"))
    return (quarantine.join(latest, "loan_id", "inner")
            .select("rejection_id", "loan_id", "rejection_reasons", "updated_at",
                    "s.model_version", "s.prediction_date"))
