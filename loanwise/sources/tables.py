"""The lending tables: canonical schemas and readers.

Tables are read as parquet and projected onto a canonical schema by casts, so
that Catalyst still prunes columns and pushes filters into the scan. Ids are
64-bit integers; timestamps carry no zone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, DecimalType, IntegerType, LongType,
                               StringType, StructField, StructType,
                               TimestampNTZType)

from loanwise.functions.time import ntz_literal


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CUSTOMERS = _schema(
    ("customer_id", LongType()), ("first_name", StringType()), ("last_name", StringType()),
    ("date_of_birth", DateType()), ("gender", StringType()), ("marital_status", StringType()),
    ("employment_status", StringType()), ("annual_income", DecimalType(10, 2)),
    ("city", StringType()), ("state", StringType()), ("account_created_at", TimestampNTZType()),
)

LOAN = _schema(
    ("loan_id", LongType()), ("loan_name", StringType()), ("customer_id", LongType()),
    ("loan_amount", DecimalType(20, 2)), ("intrest_rate", DecimalType(5, 2)),
    ("loan_terms_month", IntegerType()), ("disdursment_date", DateType()),
    ("loan_status", StringType()), ("loan_type", StringType()), ("colletral_type", StringType()),
)

REPAYMENTS = _schema(
    ("repayment_id", LongType()), ("loan_id", LongType()), ("due_date", DateType()),
    ("payment_date", DateType()), ("emi_amount", DecimalType(15, 2)),
    ("principle_component", DecimalType(15, 2)), ("intrest_component", DecimalType(15, 2)),
    ("days_late", IntegerType()), ("status", StringType()), ("created_at", TimestampNTZType()),
)

MODEL_SCORE = _schema(
    ("score_id", LongType()), ("loan_id", LongType()), ("customer_id", LongType()),
    ("prediction_date", TimestampNTZType()), ("prob_default", DecimalType(6, 4)),
    ("risk_band", StringType()), ("model_version", StringType()),
)

MODEL_SCORE_REJECTIONS = _schema(
    ("rejection_id", LongType()), ("loan_id", LongType()), ("customer_id", LongType()),
    ("rejection_stage", StringType()), ("rejection_reasons", StringType()),
    ("source_script", StringType()), ("snapshot_payload", StringType()),
    ("created_at", TimestampNTZType()), ("updated_at", TimestampNTZType()),
)

LOAN_FEED = _schema(
    ("message_id", StringType()), ("sent_at", TimestampNTZType()),
    ("received_at", TimestampNTZType()), ("loan_id", StringType()),
    ("loan_name", StringType()), ("customer_id", StringType()),
    ("loan_amount", StringType()), ("intrest_rate", StringType()),
    ("loan_terms_month", StringType()), ("disdursment_date", StringType()),
    ("loan_status", StringType()), ("loan_type", StringType()),
    ("colletral_type", StringType()),
)

SCHEMAS: dict[str, StructType] = {
    "customers": CUSTOMERS,
    "loan": LOAN,
    "repayments": REPAYMENTS,
    "model_score": MODEL_SCORE,
    "model_score_rejections": MODEL_SCORE_REJECTIONS,
    "loan_feed": LOAN_FEED,
}

# Allowed values of the enumerated columns, exact case.
GENDERS = ("Male", "Female", "Other")
MARITAL_STATUSES = ("Single", "Married", "Divorced", "Widowed")
EMPLOYMENT_STATUSES = ("Employed", "Business", "Retired", "Student", "Unemployed")
LOAN_TYPES = ("Home", "Education", "Business", "Personal", "Gold", "Agriculture")
LOAN_STATUSES = ("Active", "Close", "Default")
REPAYMENT_STATUSES = ("Paid", "Missed", "Partial")
RISK_BANDS = ("Low", "Medium", "High", "Very High")


ABSENT = "absent_in_source"


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: cast present columns, add absent ones as NULL.

    Absent columns are marked as such in their metadata, see ``absent_columns``."""
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name, metadata={ABSENT: True}))
    return df.select(*cols)


def absent_columns(*tables: DataFrame) -> set[str]:
    """Names of the columns that the tables' sources did not have at all."""
    return {f.name for df in tables for f in df.schema.fields if f.metadata.get(ABSENT)}


# Values a column takes when a batch does not carry it at all (explicit NULLs
# stay NULL): loan status Active, instalment status Missed, 0 days late, and
# the load time for creation stamps.
COLUMN_DEFAULTS = {
    "loan": {"loan_status": "Active"},
    "repayments": {"status": "Missed", "days_late": 0, "created_at": None},
    "customers": {"account_created_at": None},
}


def conform_with_defaults(df: DataFrame, name: str, now=None) -> DataFrame:
    """Type a batch as table ``name``: present columns are cast (junk that
    cannot be cast becomes NULL), absent ones take the table's default or
    NULL. Creation stamps without a value default to ``now``."""
    import datetime as dt

    schema = SCHEMAS[name]
    defaults = COLUMN_DEFAULTS.get(name, {})
    now = now or dt.datetime.now()
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
        elif field.name in defaults:
            if defaults[field.name] is None:
                cols.append(ntz_literal(now).cast(field.dataType).alias(field.name))
            else:
                cols.append(F.lit(defaults[field.name]).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one lending table from parquet at ``path`` in its canonical schema."""
    return conform(spark.read.parquet(path), SCHEMAS[name])


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[name])


@dataclass(frozen=True)
class LendingTables:
    """Where the lending tables live; each accessor returns a fresh lazy scan."""

    spark: SparkSession
    paths: dict

    @classmethod
    def from_dir(cls, spark: SparkSession, base_dir: str) -> "LendingTables":
        base = base_dir.rstrip("/")
        return cls(spark, {name: f"{base}/{name}.parquet" for name in SCHEMAS})

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.paths[name], name)

    def customers(self) -> DataFrame:
        return self.read("customers")

    def loan(self) -> DataFrame:
        return self.read("loan")

    def repayments(self) -> DataFrame:
        return self.read("repayments")

    def model_score(self) -> DataFrame:
        return self.read("model_score")

    def model_score_rejections(self) -> DataFrame:
        return self.read("model_score_rejections")

    def loan_feed(self) -> DataFrame:
        return self.read("loan_feed")


# Key column each table is split on when read over JDBC.
JDBC_SPLIT_COLUMNS = {
    "customers": "customer_id", "loan": "loan_id", "repayments": "repayment_id",
    "model_score": "score_id", "model_score_rejections": "rejection_id",
}


@dataclass(frozen=True)
class JdbcLendingTables:
    """The lending tables read from a relational database over JDBC.

    Each table is read in ``partitions`` parallel slices of its integer key
    (bounds come from one min/max query per table), so no single task pulls a
    whole table, and is projected onto the canonical schema like parquet input.
    ``names`` maps table names to the database's names where they differ.
    """

    spark: SparkSession
    url: str
    properties: dict
    partitions: int = 64
    names: dict | None = None

    def _db_name(self, name: str) -> str:
        return (self.names or {}).get(name, name)

    def read(self, name: str) -> DataFrame:
        table = self._db_name(name)
        key = JDBC_SPLIT_COLUMNS.get(name)
        if key is None:
            raw = self.spark.read.jdbc(self.url, table, properties=self.properties)
            return conform(raw, SCHEMAS[name])
        bounds = self.spark.read.jdbc(
            self.url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) key_bounds",
            properties=self.properties).first()
        if bounds is None or bounds["lo"] is None:
            raw = self.spark.read.jdbc(self.url, table, properties=self.properties)
        else:
            raw = self.spark.read.jdbc(self.url, table, column=key, lowerBound=int(bounds["lo"]),
                                       upperBound=int(bounds["hi"]) + 1,
                                       numPartitions=self.partitions, properties=self.properties)
        return conform(raw, SCHEMAS[name])

    def customers(self) -> DataFrame:
        return self.read("customers")

    def loan(self) -> DataFrame:
        return self.read("loan")

    def repayments(self) -> DataFrame:
        return self.read("repayments")

    def model_score(self) -> DataFrame:
        return self.read("model_score")

    def model_score_rejections(self) -> DataFrame:
        return self.read("model_score_rejections")

    def loan_feed(self) -> DataFrame:
        return self.read("loan_feed")
