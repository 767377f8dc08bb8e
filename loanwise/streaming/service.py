"""One service that scores the loan table and the arriving feed.

It keeps the messages of all loans that have no score yet. Every cycle checks
these, and the unscored rows of the loan table, against the borrowers,
repayments and model of that moment. A loan is scored from its first valid
record: its row in the loan table, then its messages as received. A loan
without a valid record is quarantined with the reasons of its last one, and
tried again in the next cycle, also when no message has arrived.

A cycle writes in a fixed order: waiting messages, scores, quarantine, latest
rejections. Each write follows from the tables before it and not from the
batch, so after a stop at any point the next cycle completes what is missing.
All writes come from this one stream.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanwise.operators import quarantine as qu
from loanwise.operators.feed import CONFORMED_SCHEMA, conform_loan_feed, earliest_version, latest_version
from loanwise.operators.validation import REASONS
from loanwise.plans.scoring import score_frame
from loanwise.sources.bundle import BundleRegistry
from loanwise.sources.store import ScoreStore
from loanwise.sources.tables import LOAN_FEED, LendingTables, conform
from loanwise.sources.versioned import VersionedTable
from loanwise.streaming.ingest import feed_stream
from loanwise.streaming.scoring import flag_versions


@dataclass
class ScoringService:
    """Where the service reads and writes. ``as_of`` fixes the date that ages refer to; today if None."""

    spark: SparkSession
    tables: LendingTables
    store: ScoreStore
    registry: BundleRegistry
    root: str
    as_of: dt.date | None = None

    def __post_init__(self) -> None:
        self.message_schema = self.spark.createDataFrame([], CONFORMED_SCHEMA).schema
        self.waiting = VersionedTable(self.spark, f"{self.root}/waiting_messages", schema=self.message_schema)
        self.has_published_rejections = False

    def _waiting(self) -> DataFrame:
        messages = self.waiting.read()
        return self.spark.createDataFrame([], self.message_schema) if messages is None else messages

    def _unscored(self, records: DataFrame) -> DataFrame:
        return records.join(self.store.scores().select("loan_id").distinct(), "loan_id", "left_anti")

    def receive(self, messages: DataFrame) -> None:
        """Keep raw messages of unscored loans. A message that comes again is the same row and kept once."""
        known = self._waiting()
        fresh = self._unscored(conform_loan_feed(messages).where("loan_id IS NOT NULL")).join(
            known.select("message_id"), "message_id", "left_anti").select(*known.columns).persist()
        if not fresh.isEmpty():
            self.waiting.publish(self._unscored(known).select(*known.columns).unionByName(fresh))
        fresh.unpersist()

    def score(self, now: dt.datetime) -> None:
        """Check all unscored loans again and bring scores, quarantine and rejections up to date."""
        loans = conform(self.tables.loan(), self.message_schema)
        records = self._unscored(loans.unionByName(self._waiting()))
        flagged = flag_versions(records, self.tables, self.as_of or now.date()).persist(StorageLevel.MEMORY_AND_DISK)
        first = earliest_version(flagged.where("__valid").drop(REASONS, "__valid", "__any_valid")).persist()
        if not first.isEmpty():
            scored = score_frame(self.registry.load_current(), first, now)
            self.store.append_scores(scored.join(first.select("loan_id", "message_id"), "loan_id"))
        first.unpersist()
        rejected = latest_version(flagged.where(~F.col("__any_valid"))).drop("__valid", "__any_valid", "received_at").withColumn(
            REASONS, F.array_join(REASONS, "; ")).persist()
        self._publish(rejected, now)
        rejected.unpersist()
        flagged.unpersist()

    def _publish(self, rejected: DataFrame, now: dt.datetime) -> None:
        """Write quarantine and latest rejections, unless they would stay the same."""
        held, scores = self.store.quarantine(), self.store.scores()
        changed = qu.changed_records(held, qu.rejection_records(rejected, qu.SCORING_SERVICE)).persist()
        is_changed = not changed.isEmpty() or not held.join(scores, "loan_id", "left_semi").isEmpty()
        if is_changed:
            self.store.publish_quarantine(qu.refresh_quarantine(held, changed, scores, now))
        changed.unpersist()
        if is_changed or not self.has_published_rejections:
            self.store.publish_rejections_csv(rejected, rows=rejected.count())
            self.has_published_rejections = True

    def cycle(self, messages: DataFrame, now: dt.datetime | None = None) -> None:
        self.receive(messages)
        self.score(now or dt.datetime.now())

    def start(self, source_dir: str, checkpoint: str, interval: str = "1 minute", file_glob: str | None = None) -> StreamingQuery:
        """Run a cycle at every ``interval``, whether or not messages have arrived."""
        clock = self.spark.readStream.format("rate").load().select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in LOAN_FEED.fields))
        messages = feed_stream(self.spark, source_dir, file_glob).unionByName(clock)
        return (messages.writeStream.foreachBatch(lambda batch, _id: self.cycle(batch.where("message_id IS NOT NULL")))
                .option("checkpointLocation", checkpoint).trigger(processingTime=interval).start())

    def run_to_end(self, source_dir: str, checkpoint: str, file_glob: str | None = None,
                   max_files_per_trigger: int | None = None, now: dt.datetime | None = None) -> None:
        """Take in all messages there are, score once more without new ones, and return."""
        query = (feed_stream(self.spark, source_dir, file_glob, max_files_per_trigger).writeStream
                 .foreachBatch(lambda batch, _id: self.receive(batch))
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()
        self.score(now or dt.datetime.now())

    def outcomes(self) -> DataFrame:
        """One row per loan that the service scored or holds in quarantine."""
        scored = self.store.appended_scores().select(
            "loan_id", F.lit("scored").alias("outcome"), "message_id", "customer_id",
            F.lit(None).cast("string").alias("rejection_reasons"), "prob_default", "risk_band", "model_version")
        held = self.store.quarantine().where(F.col("source_script") == qu.SCORING_SERVICE).select(
            "loan_id", F.lit("quarantined").alias("outcome"),
            F.get_json_object("snapshot_payload", "$.message_id").alias("message_id"), "customer_id", "rejection_reasons",
            *(F.lit(None).cast(scored.schema[name].dataType).alias(name) for name in ("prob_default", "risk_band", "model_version")))
        return scored.unionByName(held)
