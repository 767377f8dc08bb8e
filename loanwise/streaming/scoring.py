"""Score loans arriving in the raw feed, each loan once.

Per micro-batch: type the new messages, drop message_ids already processed,
skip loans that already have a score, enrich each version as the model
dataset does (borrower fields, repayment measures, default flag), validate,
score each loan's earliest valid version, and quarantine the latest invalid
version of loans that have no valid one. Customers, repayments, the score
table and the bundle are read afresh in every batch.

The batch's messages are recorded as processed only after its scores and
quarantine are written. A replayed batch therefore redoes the same work, and
skipping scored loans keeps it from scoring anything twice.

:mod:`loanwise.streaming.service` also scores the loan table and retries
quarantined loans while no message arrives.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanwise.operators import quarantine as qu
from loanwise.operators.dataset import enrich_loans, repayments_of
from loanwise.operators.feed import CONFORMED_SCHEMA, conform_loan_feed, earliest_version, latest_version
from loanwise.operators.features import engineered_features
from loanwise.operators.validation import REASONS, with_reasons
from loanwise.plans.scoring import score_frame
from loanwise.sources.bundle import BundleRegistry
from loanwise.sources.store import ScoreStore
from loanwise.sources.tables import LendingTables
from loanwise.streaming.ingest import ensure_table, feed_stream, read_landed, unseen_messages

LOAN_COLUMNS = ("loan_id", "loan_name", "customer_id", "loan_amount", "intrest_rate",
                "loan_terms_month", "disdursment_date", "loan_status", "loan_type",
                "colletral_type")
STREAM_SCORES_SCHEMA = ("loan_id bigint, message_id string, customer_id bigint, "
                        "prob_default decimal(6,4), risk_band string, model_version string")


@dataclass
class FeedScoring:
    """Where a feed-scoring stream reads and writes."""

    spark: SparkSession
    tables: LendingTables
    store: ScoreStore
    registry: BundleRegistry
    root: str
    as_of: dt.date | None = None

    @property
    def processed_path(self) -> str:
        return f"{self.root}/processed_messages"

    @property
    def stream_scores_path(self) -> str:
        return f"{self.root}/feed_scores"

    def prepare(self) -> None:
        ensure_table(self.spark, self.processed_path, CONFORMED_SCHEMA)
        ensure_table(self.spark, self.stream_scores_path, STREAM_SCORES_SCHEMA)

    def stream_scores(self) -> DataFrame:
        """One row per feed loan scored here, with the message it was scored from.

        A batch writes this table before the score table. If it stops in
        between, its replay writes here again; only rows whose score was
        stored count, and those of one loan are one."""
        written = self.spark.read.schema(STREAM_SCORES_SCHEMA).parquet(self.stream_scores_path)
        stored = self.store.scores().select("loan_id", "prob_default", "risk_band", "model_version")
        return (written.join(stored, ["loan_id", "prob_default", "risk_band", "model_version"], "left_semi")
                .dropDuplicates(["loan_id"]))


def enrich_versions(versions: DataFrame, customers: DataFrame, repayments: DataFrame) -> DataFrame:
    """Feed versions shaped as model-dataset rows. Only repayments of the
    versions' loans are aggregated; the semi-join's small side is the batch."""
    loans = versions.select(*LOAN_COLUMNS, "message_id", "received_at")
    return enrich_loans(loans, customers, repayments_of(repayments, versions))


def flag_versions(versions: DataFrame, ctx_tables: LendingTables, as_of: dt.date) -> DataFrame:
    """Enrich, engineer and validate versions (rules R02-R21), and mark each
    row with whether its loan has any valid version. A window over loan_id
    marks that in one pass; no self-join of the flagged plan is needed."""
    enriched = enrich_versions(versions, ctx_tables.customers(), ctx_tables.repayments())
    engineered = engineered_features(enriched, as_of=as_of)
    flagged = with_reasons(engineered, with_target=False, with_duplicates=False)
    return (flagged.withColumn("__valid", F.size(REASONS) == 0)
            .withColumn("__any_valid", F.max("__valid").over(Window.partitionBy("loan_id"))))


def process_versions(ctx: FeedScoring, versions: DataFrame, now: dt.datetime) -> tuple[int, int]:
    """Score or quarantine typed feed versions; returns (scored, quarantined)."""
    scores = ctx.store.scores()
    keyed = versions.filter(F.col("loan_id").isNotNull()).join(
        scores.select("loan_id").distinct(), "loan_id", "left_anti")
    flagged = flag_versions(keyed, ctx.tables, ctx.as_of or now.date()).persist(
        StorageLevel.MEMORY_AND_DISK)
    chosen = earliest_version(flagged.filter("__valid").drop(REASONS, "__valid", "__any_valid"))
    chosen = chosen.persist(StorageLevel.MEMORY_AND_DISK)
    n_scored = chosen.count()
    if n_scored:
        scored = score_frame(ctx.registry.load_current(), chosen, now).join(
            chosen.select("loan_id", "message_id"), "loan_id").persist()
        scored.select("loan_id", "message_id", "customer_id", "prob_default", "risk_band",
                      "model_version").write.mode("append").parquet(ctx.stream_scores_path)
        ctx.store.append_scores(scored.drop("message_id"))
        scored.unpersist()
    never_valid = latest_version(flagged.filter(~F.col("__any_valid"))).select(
        *[c for c in flagged.columns if c not in ("__valid", "__any_valid", "message_id",
                                                  "received_at")])
    never_valid = never_valid.withColumn(REASONS, F.array_join(REASONS, "; "))
    records = qu.rejection_records(never_valid, qu.SCORE_STREAM).persist()
    n_quarantined = records.count()
    # A batch that stopped after its scores left scored loans in quarantine; its replay clears them.
    held, scored_loans = ctx.store.quarantine(), ctx.store.scores()
    if n_quarantined or n_scored or not held.join(scored_loans, "loan_id", "left_semi").isEmpty():
        ctx.store.publish_quarantine(qu.refresh_quarantine(held, records, scored_loans, now))
    records.unpersist()
    flagged.unpersist()
    chosen.unpersist()
    return n_scored, n_quarantined


def score_feed_batch(ctx: FeedScoring, batch: DataFrame, now: dt.datetime | None = None) -> None:
    spark = ctx.spark
    conformed = conform_loan_feed(batch).persist()
    fresh = unseen_messages(spark, conformed, ctx.processed_path).persist()
    if not fresh.isEmpty():
        process_versions(ctx, fresh, now or dt.datetime.now())
        fresh.write.mode("append").parquet(ctx.processed_path)
    fresh.unpersist()
    conformed.unpersist()


def start_feed_scoring(ctx: FeedScoring, source_dir: str, checkpoint: str,
                       file_glob: str | None = None, max_files_per_trigger: int | None = None,
                       processing_time: str | None = None,
                       now: dt.datetime | None = None) -> StreamingQuery:
    """Start the feed-scoring stream; ``availableNow`` unless a processing time is given."""
    ctx.prepare()
    writer = (feed_stream(ctx.spark, source_dir, file_glob, max_files_per_trigger).writeStream
              .foreachBatch(lambda df, _id: score_feed_batch(ctx, df, now))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(processingTime=processing_time) if processing_time else \
        writer.trigger(availableNow=True)
    return writer.start()


def retry_quarantined(ctx: FeedScoring, now: dt.datetime | None = None) -> tuple[int, int]:
    """Re-validate all processed versions of every feed loan still in
    quarantine, so repaired borrower or repayment data gets it scored from its
    earliest valid version."""
    held = ctx.store.quarantine().filter(F.col("source_script") == qu.SCORE_STREAM).select("loan_id")
    versions = read_landed(ctx.spark, ctx.processed_path).join(held, "loan_id", "left_semi")
    return process_versions(ctx, versions, now or dt.datetime.now())


def feed_quarantine(feed: DataFrame, customers: DataFrame, repayments: DataFrame,
                    scores_at_start: DataFrame, as_of: dt.date) -> DataFrame:
    """The quarantine a complete run of feed scoring leaves, model-free: per
    keyed loan without a score at start and without any valid version, its
    latest version that joins a borrower, with that version's reasons."""
    versions = conform_loan_feed(feed).filter(F.col("loan_id").isNotNull()).join(
        scores_at_start.select("loan_id").distinct(), "loan_id", "left_anti")
    tables = _Borrowers(customers, repayments)
    flagged = flag_versions(versions, tables, as_of)
    return latest_version(flagged.filter(~F.col("__any_valid"))).select(
        "loan_id", "customer_id", F.lit(qu.SCORING_STAGE).alias("rejection_stage"),
        F.array_join(REASONS, "; ").alias("rejection_reasons"),
        F.lit(qu.SCORE_STREAM).alias("source_script"))


@dataclass
class _Borrowers:
    """Borrower and repayment tables given as DataFrames."""

    _customers: DataFrame
    _repayments: DataFrame

    def customers(self) -> DataFrame:
        return self._customers

    def repayments(self) -> DataFrame:
        return self._repayments
