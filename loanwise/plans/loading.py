"""Load the raw feed into the loan table: new loans, resends and corrections.

Each loan remembers which message its record came from, and which one its
status came from. A message takes effect only where it is newer than these, so
the order in which messages arrive, and how often, makes no difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from loanwise.operators.feed import CONFORMED_SCHEMA, DEFAULT_LOAN_STATUS, typed_messages
from loanwise.sources.tables import LOAN, conform
from loanwise.sources.versioned import VersionedTable

#: Orders the messages of a loan: when sent, when received, and the id to settle ties.
VERSION = StructType([StructField("sent_at", TimestampNTZType()), StructField("received_at", TimestampNTZType()),
                      StructField("message_id", StringType())])
RECORD = [name for name in LOAN.names if name not in ("loan_id", "loan_status")]


class LoanBook:
    """The loan table under ``root``, which starts as ``loans``."""

    def __init__(self, spark: SparkSession, root: str, loans: DataFrame):
        self.start = conform(loans, LOAN).select("*", F.lit(None).cast(VERSION).alias("version"),
                                                 F.lit(None).cast(VERSION).alias("status_version"))
        self.table = VersionedTable(spark, f"{root}/loan", schema=self.start.schema)
        self.unusable = VersionedTable(spark, f"{root}/messages_without_loan",
                                       schema=spark.createDataFrame([], CONFORMED_SCHEMA).schema)

    def _book(self) -> DataFrame:
        published = self.table.read()
        return self.start if published is None else published

    def loans(self) -> DataFrame:
        """The current row of each loan."""
        return self._book().select(*LOAN.names)

    def messages_without_loan(self) -> DataFrame:
        """The messages set aside because their loan_id is absent or no number."""
        return self.unusable.read()

    def load(self, feed: DataFrame) -> None:
        """Apply raw messages and publish the loan table as a new version, unless they bring nothing new."""
        messages = typed_messages(feed.distinct()).persist()
        self._set_aside(messages.where("loan_id IS NULL"))
        version = F.struct(F.coalesce("sent_at", "received_at").alias("sent_at"), "received_at", "message_id")
        sent_status = F.when(F.col("loan_status").isNotNull(), version)
        # One row per loan is combined before the shuffle, however often a loan is sent.
        newest = messages.where("loan_id IS NOT NULL").groupBy("loan_id").agg(
            F.max_by(F.struct(*RECORD), version).alias("record"), F.max(version).alias("version"),
            F.max_by("loan_status", sent_status).alias("loan_status"), F.max(sent_status).alias("status_version")).alias("new")
        old = self._book().withColumn("known", F.lit(True)).alias("old")

        def is_newer(column: str) -> F.Column:
            return F.coalesce(F.col(f"new.{column}") > F.col(f"old.{column}"), F.col(f"new.{column}").isNotNull())

        newer, newer_status = is_newer("version"), is_newer("status_version")
        news = newest.join(old.select("loan_id", "version", "status_version").alias("old"), "loan_id", "left").where(newer | newer_status)
        if self.table.latest() is None or not news.isEmpty():
            status = F.when(newer_status, F.col("new.loan_status")).when(F.col("known"), F.col("old.loan_status")).otherwise(
                F.lit(DEFAULT_LOAN_STATUS))
            merged = old.join(newest, "loan_id", "full_outer").select(
                "loan_id", *(F.when(newer, F.col(f"new.record.{name}")).otherwise(F.col(f"old.{name}")).alias(name) for name in RECORD),
                status.alias("loan_status"),
                *(F.when(is_newer(name), F.col(f"new.{name}")).otherwise(F.col(f"old.{name}")).alias(name)
                  for name in ("version", "status_version")))
            self.table.publish(merged.select(*self.start.columns))
        messages.unpersist()

    def _set_aside(self, messages: DataFrame) -> None:
        kept = self.unusable.read()
        fresh = messages if kept is None else messages.join(kept.select("message_id"), "message_id", "left_anti")
        if kept is None or not fresh.isEmpty():
            fresh = conform(fresh, self.unusable.schema)
            self.unusable.publish(fresh if kept is None else kept.unionByName(fresh))
