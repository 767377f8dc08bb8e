"""The score store: the append-only score table and the quarantine.

A store starts from the given base tables (read, never written) and keeps its
own writes under ``root``: each scoring batch appends one folder of scores,
and each cycle publishes the quarantine as a new complete version. The latest
scoring rejections are a CSV dataset at one fixed path.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from loanwise.operators.quarantine import QUARANTINE_COLUMNS
from loanwise.sources.csv import CSV_OPTIONS
from loanwise.sources.latest import LatestTable
from loanwise.sources.tables import MODEL_SCORE, conform
from loanwise.sources.versioned import VersionedTable

QUARANTINE_SCHEMA = (
    "loan_id bigint, customer_id bigint, rejection_stage string, rejection_reasons string, "
    "source_script string, snapshot_payload string, created_at timestamp_ntz, "
    "updated_at timestamp_ntz")
SCORE_COLUMNS = ("loan_id", "customer_id", "prediction_date", "prob_default", "risk_band",
                 "model_version")
#: Appended scores also name the message that the loan was scored from, if any.
APPENDED_SCORE = StructType([*MODEL_SCORE.fields, StructField("message_id", StringType())])


class ScoreStore:
    def __init__(self, spark: SparkSession, root: str, base_scores: DataFrame | None = None,
                 base_quarantine: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_scores = base_scores
        self.base_quarantine = base_quarantine
        self.quarantine_table = VersionedTable(spark, f"{self.root}/model_score_rejections",
                                               schema=spark.createDataFrame([], QUARANTINE_SCHEMA).schema)
        self.rejections_csv = LatestTable(spark, f"{self.root}/latest_scoring_rejections", "csv", CSV_OPTIONS)

    @property
    def scores_path(self) -> str:
        return f"{self.root}/model_score"

    def appended_scores(self) -> DataFrame:
        """The scores written here, each with its ``message_id``."""
        try:
            df = self.spark.read.schema(APPENDED_SCORE).parquet(f"{self.scores_path}/*")
        except AnalysisException:
            return self.spark.createDataFrame([], APPENDED_SCORE)
        return df

    def scores(self) -> DataFrame:
        """Every stored score: the base table plus all appended batches.
        Call again after writing: a DataFrame keeps the file listing it saw."""
        appended = self.appended_scores().drop("message_id")
        if self.base_scores is None:
            return appended
        return conform(self.base_scores, MODEL_SCORE).unionByName(appended)

    def append_scores(self, df: DataFrame, batch_id: str | None = None) -> str:
        """Append one batch of scores (score_id is left NULL; loan_id is the
        key). Loans that already have a stored score are dropped, so a loan
        is scored at most once however often a batch is replayed."""
        path = f"{self.scores_path}/batch-{batch_id or uuid.uuid4().hex}"
        fresh = df.join(self.scores().select("loan_id").distinct(), "loan_id", "left_anti")
        conform(fresh, APPENDED_SCORE).write.mode("errorifexists").parquet(path)
        return path

    def quarantine(self) -> DataFrame:
        """The newest published quarantine, else the base table."""
        published = self.quarantine_table.read()
        if published is not None:
            return published
        if self.base_quarantine is not None:
            return self.base_quarantine
        return self.spark.createDataFrame([], QUARANTINE_SCHEMA)

    def publish_quarantine(self, df: DataFrame) -> int:
        return self.quarantine_table.publish(df.select(*QUARANTINE_COLUMNS))

    def publish_rejections_csv(self, rejected: DataFrame, rows: int) -> None:
        """Replace the latest scoring rejections; with no rows there is no file."""
        def plain(c: str):
            # Doubles go through a wide decimal so they print in plain notation.
            if rejected.schema[c].dataType.typeName() == "double":
                return F.col(c).cast("decimal(38,10)").cast("string").alias(c)
            return F.col(c).cast("string").alias(c)

        if rows:
            self.rejections_csv.publish(rejected.select(*[plain(c) for c in rejected.columns]))
        else:
            self.rejections_csv.clear()

    def latest_rejections_csv(self) -> str | None:
        """The folder of the latest scoring rejections, or None when there are none."""
        return self.rejections_csv.path if self.rejections_csv.exists() else None
