"""Land the raw loan feed as a typed, append-only table, each message once.

The stream reads new feed files and, per micro-batch, types the messages,
drops message_ids that are already landed and appends the rest. Skipping
landed ids makes a replayed batch (after a failure between the write and the
checkpoint commit) harmless, and the checkpoint makes a restart resume where
the last committed batch ended. No watermark is used: a message is landed
however late it arrives, and "landed once" never expires.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loanwise.operators.feed import CONFORMED_SCHEMA, conform_loan_feed
from loanwise.sources.tables import LOAN_FEED


def ensure_table(spark: SparkSession, path: str, schema: str) -> None:
    """Create an empty parquet table at ``path`` if none is there yet."""
    spark.createDataFrame([], schema).write.mode("append").parquet(path)


def read_landed(spark: SparkSession, landed: str) -> DataFrame:
    return spark.read.schema(CONFORMED_SCHEMA).parquet(landed)


def unseen_messages(spark: SparkSession, conformed: DataFrame, landed: str) -> DataFrame:
    """Rows of ``conformed`` whose message_id is not landed yet.

    The landed ids are semi-joined to the batch's ids first, so the large
    side is only scanned for one column and the small side can be broadcast
    by the planner; the anti-join then runs between two small frames."""
    batch_ids = conformed.select("message_id")
    seen = read_landed(spark, landed).select("message_id").join(batch_ids, "message_id", "left_semi")
    return conformed.join(seen, "message_id", "left_anti")


def land_batch(spark: SparkSession, batch: DataFrame, landed: str) -> int:
    # The typed batch is cached once: it is both the rows to land and the
    # source of the ids probed against the landed table.
    conformed = conform_loan_feed(batch).persist()
    fresh = unseen_messages(spark, conformed, landed).persist()
    n = fresh.count()
    if n:
        fresh.write.mode("append").parquet(landed)
    fresh.unpersist()
    conformed.unpersist()
    return n


def feed_stream(spark: SparkSession, source_dir: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LOAN_FEED)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def start_feed_ingest(spark: SparkSession, source_dir: str, landed: str, checkpoint: str,
                      file_glob: str | None = None, max_files_per_trigger: int | None = None,
                      processing_time: str | None = None) -> StreamingQuery:
    """Start the landing stream; ``availableNow`` unless a processing time is given."""
    ensure_table(spark, landed, CONFORMED_SCHEMA)
    writer = (feed_stream(spark, source_dir, file_glob, max_files_per_trigger).writeStream
              .foreachBatch(lambda df, _id: land_batch(spark, df, landed))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(processingTime=processing_time) if processing_time else \
        writer.trigger(availableNow=True)
    return writer.start()
