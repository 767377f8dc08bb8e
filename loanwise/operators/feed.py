"""The raw loan feed: typing messages into the loan schema.

Messages arrive as text. Each distinct message_id is one row; a replayed
message is an identical copy and collapses. Numbers must be plain (optional
minus, digits, one decimal point at most); anything else becomes NULL rather
than being guessed at. A status that was not sent takes the table default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanwise.functions.numeric import text_to_decimal, text_to_integer, text_to_iso_date

DEFAULT_LOAN_STATUS = "Active"

CONFORMED_SCHEMA = (
    "message_id string, sent_at timestamp_ntz, received_at timestamp_ntz, loan_id bigint, "
    "loan_name string, customer_id bigint, loan_amount decimal(20,2), intrest_rate decimal(5,2), "
    "loan_terms_month int, disdursment_date date, loan_status string, loan_type string, "
    "colletral_type string")


def typed_messages(feed: DataFrame) -> DataFrame:
    """Type each message (no deduplication); a status that was not sent stays NULL."""
    return feed.select(
        "message_id", "sent_at", "received_at",
        text_to_integer(F.col("loan_id"), "bigint").alias("loan_id"),
        "loan_name",
        text_to_integer(F.col("customer_id"), "bigint").alias("customer_id"),
        text_to_decimal(F.col("loan_amount"), 20, 2).alias("loan_amount"),
        text_to_decimal(F.col("intrest_rate"), 5, 2).alias("intrest_rate"),
        text_to_integer(F.col("loan_terms_month"), "int").alias("loan_terms_month"),
        text_to_iso_date(F.col("disdursment_date")).alias("disdursment_date"),
        "loan_status", "loan_type", "colletral_type")


def conform_loan_feed(feed: DataFrame) -> DataFrame:
    """One typed row per distinct message_id.

    Rows that share a message_id are exact copies (a replayed delivery), so
    dropping repeated whole rows leaves one row per message."""
    return typed_messages(feed.distinct()).withColumn(
        "loan_status", F.coalesce("loan_status", F.lit(DEFAULT_LOAN_STATUS)))


def duplicate_loan_ids(conformed: DataFrame) -> DataFrame:
    """Loan ids (NULL counted as one value) carried by two or more messages."""
    return (conformed.groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("messages"),  # conformed rows are one per message_id
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"))
        .filter(F.col("messages") >= 2))


def earliest_version(versions: DataFrame) -> DataFrame:
    """Per loan, the earliest-received version (ties: smaller message_id)."""
    w = Window.partitionBy("loan_id").orderBy(F.col("received_at").asc(), F.col("message_id").asc())
    return versions.withColumn("__r", F.row_number().over(w)).filter(F.col("__r") == 1).drop("__r")


def latest_version(versions: DataFrame) -> DataFrame:
    """Per loan, the latest-received version (ties: larger message_id)."""
    w = Window.partitionBy("loan_id").orderBy(F.col("received_at").desc(), F.col("message_id").desc())
    return versions.withColumn("__r", F.row_number().over(w)).filter(F.col("__r") == 1).drop("__r")
