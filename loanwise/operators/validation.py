"""Row validation: 22 rules, their messages, and the valid/rejected split.

Rules are data: (code, message, failing-condition) triples evaluated in one
projection. A row's reasons are the messages of its failed rules in rule
order. Duplicate detection counts rows per ``loan_id`` with a window, which
reuses the ``loan_id`` hash partitioning the model-dataset join leaves behind.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanwise.functions.text import is_blank
from loanwise.sources.tables import (EMPLOYMENT_STATUSES, GENDERS, LOAN_TYPES,
                                     MARITAL_STATUSES, absent_columns)

REQUIRED_COLUMNS = (
    "loan_id", "customer_id", "date_of_birth", "gender", "marital_status",
    "employment_status", "annual_income", "city", "state", "loan_amount",
    "intrest_rate", "loan_terms_month", "loan_type", "colletral_type",
    "avg_days_late", "num_30_plus_late", "num_missed_payments",
    "total_sheduled_payments",
)
TRAINING_REQUIRED_COLUMNS = REQUIRED_COLUMNS + ("default_flag",)
# Columns of the borrower, loan and repayment tables from which those are made.
INPUT_COLUMNS = frozenset(REQUIRED_COLUMNS) | {"loan_status", "days_late", "status"}

REASONS = "rejection_reasons"
_DUPLICATE_COUNT = "__loan_id_rows"


@dataclass(frozen=True)
class Rule:
    code: str
    message: str
    fails: Column


class MissingColumnsError(ValueError):
    pass


def require_inputs(*tables: DataFrame) -> None:
    """Fail with the sorted names of columns that the rules or the default flag
    need and that the tables' sources lack; NULLs in their place would only
    make every row fail."""
    missing = sorted(absent_columns(*tables) & INPUT_COLUMNS)
    if missing:
        raise MissingColumnsError(f"Missing required columns: {missing}")


def require_columns(df: DataFrame, required) -> None:
    """Fail with the sorted names of absent required columns."""
    missing = sorted(set(required) - set(df.columns))
    if missing:
        raise MissingColumnsError(f"Missing required columns: {missing}")


def _null_or(col: str, bad: Column) -> Column:
    return F.col(col).isNull() | bad


def _not_allowed(col: str, allowed) -> Column:
    return is_blank(col) | ~F.coalesce(F.col(col).isin(*allowed), F.lit(False))


def rules(with_target: bool, with_duplicates: bool = True) -> list[Rule]:
    """The validation rules in order; R22 only when training."""
    c = F.col
    out = []
    if with_duplicates:
        out.append(Rule("R01", "duplicate loan_id in dataset", c(_DUPLICATE_COUNT) > 1))
    out += [
        Rule("R02", "missing loan_id", c("loan_id").isNull()),
        Rule("R03", "missing customer_id", c("customer_id").isNull()),
        Rule("R04", "invalid or missing date_of_birth", c("date_of_birth").isNull()),
        Rule("R05", "age_years must be between 18 and 100",
             _null_or("age_years", (c("age_years") < 18) | (c("age_years") > 100))),
        Rule("R06", "loan_amount must be greater than 0",
             _null_or("loan_amount", c("loan_amount") <= 0)),
        Rule("R07", "annual_income must be greater than 0",
             _null_or("annual_income", c("annual_income") <= 0)),
        Rule("R08", "intrest_rate must be between 0 and 60",
             _null_or("intrest_rate", (c("intrest_rate") < 0) | (c("intrest_rate") > 60))),
        Rule("R09", "loan_terms_month must be between 1 and 480",
             _null_or("loan_terms_month",
                      (c("loan_terms_month") < 1) | (c("loan_terms_month") > 480))),
    ]
    for name in ("avg_days_late", "num_30_plus_late", "num_missed_payments",
                 "total_sheduled_payments"):
        code = {"avg_days_late": "R10", "num_30_plus_late": "R11",
                "num_missed_payments": "R12", "total_sheduled_payments": "R13"}[name]
        out.append(Rule(code, f"{name} cannot be negative", _null_or(name, c(name) < 0)))
    out += [
        Rule("R14", "num_missed_payments cannot exceed total_sheduled_payments",
             F.coalesce(c("num_missed_payments") > c("total_sheduled_payments"), F.lit(False))),
        Rule("R15", "num_30_plus_late cannot exceed total_sheduled_payments",
             F.coalesce(c("num_30_plus_late") > c("total_sheduled_payments"), F.lit(False))),
        Rule("R16", "city is required", is_blank("city")),
        Rule("R17", "state is required", is_blank("state")),
        Rule("R18", "gender must match allowed values", _not_allowed("gender", GENDERS)),
        Rule("R19", "marital_status must match allowed values",
             _not_allowed("marital_status", MARITAL_STATUSES)),
        Rule("R20", "employment_status must match allowed values",
             _not_allowed("employment_status", EMPLOYMENT_STATUSES)),
        Rule("R21", "loan_type must match allowed values", _not_allowed("loan_type", LOAN_TYPES)),
    ]
    if with_target:
        out.append(Rule("R22", "default_flag must be 0 or 1",
                        ~F.coalesce(c("default_flag").isin(0, 1), F.lit(False))))
    return out


NULL_ID_SPREAD = 64


def _with_duplicate_count(df: DataFrame, with_duplicates: bool) -> DataFrame:
    """Add the number of rows sharing each row's loan_id (NULL ids count as
    one shared value).

    Rows are counted per id with a window, which reuses an existing loan_id
    partitioning. Rows without an id would all meet in one window partition,
    so they are spread over NULL_ID_SPREAD partitions instead and take their
    count from a scalar subquery; its IS NULL filter is pushed to the scan,
    so the subquery reads little more than the id column."""
    if not with_duplicates:
        return df
    missing = F.col("loan_id").isNull()
    spread = F.when(missing, F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]),
                                    F.lit(NULL_ID_SPREAD)))
    null_rows = df.filter(missing).agg(F.count(F.lit(1))).scalar()
    per_id = F.count(F.lit(1)).over(Window.partitionBy(F.col("loan_id"), spread))
    return df.withColumn(_DUPLICATE_COUNT, F.when(missing, null_rows).otherwise(per_id))


def with_reasons(df: DataFrame, with_target: bool, with_duplicates: bool = True) -> DataFrame:
    """Add ``rejection_reasons`` (array of failed messages, in rule order)."""
    require_columns(df, TRAINING_REQUIRED_COLUMNS if with_target else REQUIRED_COLUMNS)
    staged = _with_duplicate_count(df, with_duplicates)
    failed = F.array_compact(F.array(*[F.when(r.fails, F.lit(r.message)) for r in
                                       rules(with_target, with_duplicates)]))
    out = staged.withColumn(REASONS, failed)
    return out.drop(_DUPLICATE_COUNT) if with_duplicates else out


def rule_failures(df: DataFrame, with_target: bool = True) -> DataFrame:
    """One row per (row, failed rule): loan_id, customer_id, rule, message."""
    require_columns(df, TRAINING_REQUIRED_COLUMNS if with_target else REQUIRED_COLUMNS)
    staged = _with_duplicate_count(df, True)
    failed = F.array_compact(F.array(*[
        F.when(r.fails, F.struct(F.lit(r.code).alias("rule"), F.lit(r.message).alias("message")))
        for r in rules(with_target)]))
    return (staged.select("loan_id", "customer_id", F.explode(failed).alias("f"))
            .select("loan_id", "customer_id", "f.rule", "f.message"))


def split_valid_rejected(flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid rows (no reasons, reason column dropped) and rejected rows with
    their reasons joined by '; '. Persist ``flagged`` first when both are used."""
    valid = flagged.filter(F.size(REASONS) == 0).drop(REASONS)
    rejected = (flagged.filter(F.size(REASONS) > 0)
                .withColumn(REASONS, F.array_join(F.col(REASONS), "; ")))
    return valid, rejected


def validate(df: DataFrame, with_target: bool,
             with_duplicates: bool = True) -> tuple[DataFrame, DataFrame]:
    return split_valid_rejected(with_reasons(df, with_target, with_duplicates))


def validation_summary(flagged: DataFrame) -> DataFrame:
    """One row: total_rows, valid_rows, rejected_rows and a map from each
    occurring message to the number of rejected rows carrying it."""
    totals = flagged.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.size(REASONS) == 0).alias("valid_rows"),
        F.count_if(F.size(REASONS) > 0).alias("rejected_rows"),
    )
    per_message = (flagged.select(F.explode(REASONS).alias("message"))
                   .groupBy("message").agg(F.count(F.lit(1)).alias("n"))
                   .agg(F.map_from_entries(F.sort_array(
                       F.collect_list(F.struct("message", "n")))).alias("rejection_breakdown")))
    # Both sides are single-row global aggregates, so this join is one row by one row.
    return (totals.withColumn("_k", F.lit(1))
            .join(per_message.withColumn("_k", F.lit(1)), "_k", "left")
            .select("total_rows", "valid_rows", "rejected_rows",
                    F.coalesce(F.col("rejection_breakdown"),
                               F.create_map().cast("map<string,bigint>"))
                    .alias("rejection_breakdown")))
