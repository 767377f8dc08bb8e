"""Constraint audit of the lending tables.

Declared keys, not-null columns, unique columns, foreign keys and allowed
values are checked with one aggregation per table for the row-local checks,
one grouped count per key and one anti-join per foreign key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanwise.sources.tables import (EMPLOYMENT_STATUSES, GENDERS, LOAN_STATUSES, LOAN_TYPES,
                                     MARITAL_STATUSES, REPAYMENT_STATUSES, RISK_BANDS)

PRIMARY_KEYS = {"customers": "customer_id", "loan": "loan_id", "repayments": "repayment_id",
                "model_score": "score_id", "model_score_rejections": "rejection_id"}
NOT_NULL = {"repayments": ("loan_id", "due_date"),
            "model_score": ("loan_id", "customer_id"),
            "model_score_rejections": ("loan_id", "rejection_stage", "rejection_reasons",
                                       "source_script")}
UNIQUE = {"model_score": ("loan_id",), "model_score_rejections": ("loan_id",)}
FOREIGN_KEYS = (("loan", "customer_id", "customers", "customer_id"),
                ("model_score", "customer_id", "customers", "customer_id"),
                ("repayments", "loan_id", "loan", "loan_id"),
                ("model_score", "loan_id", "loan", "loan_id"))
ENUMS = {"customers": (("gender", GENDERS), ("marital_status", MARITAL_STATUSES),
                       ("employment_status", EMPLOYMENT_STATUSES)),
         "loan": (("loan_status", LOAN_STATUSES), ("loan_type", LOAN_TYPES)),
         "repayments": (("status", REPAYMENT_STATUSES),),
         "model_score": (("risk_band", RISK_BANDS),)}


def _rows(table: str, checks: list[tuple[str, Column]], df: DataFrame) -> DataFrame:
    entries = F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(name).alias("constraint_name"),
                                 agg.cast("bigint").alias("violations")) for name, agg in checks])
    return df.agg(entries.alias("e")).select(F.explode("e").alias("e")).select("e.*")


def _key_violations(df: DataFrame, key: str, nulls_count: bool) -> Column:
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    bad = (F.col(key).isNull() | (F.col("n") > 1)) if nulls_count else \
        (F.col(key).isNotNull() & (F.col("n") > 1))
    return counts.agg(F.coalesce(F.sum(F.when(bad, F.col("n"))), F.lit(0)).alias("v"))


def audit_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for table, df in tables.items():
        checks = [(f"not_null:{c}", F.count_if(F.col(c).isNull())) for c in NOT_NULL.get(table, ())]
        checks += [(f"enum:{c}", F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(*allowed)))
                   for c, allowed in ENUMS.get(table, ())]
        if checks:
            parts.append(_rows(table, checks, df))
        key = PRIMARY_KEYS[table]
        parts.append(_key_violations(df, key, True).select(
            F.lit(table).alias("table_name"), F.lit("primary_key").alias("constraint_name"),
            F.col("v").cast("bigint").alias("violations")))
        for col in UNIQUE.get(table, ()):
            parts.append(_key_violations(df, col, False).select(
                F.lit(table).alias("table_name"), F.lit(f"unique:{col}").alias("constraint_name"),
                F.col("v").cast("bigint").alias("violations")))
    for child, col, parent, parent_col in FOREIGN_KEYS:
        keys = tables[parent].select(F.col(parent_col).alias(col)).distinct()
        orphans = tables[child].select(col).filter(F.col(col).isNotNull()).join(keys, col, "left_anti")
        parts.append(orphans.agg(F.count(F.lit(1)).cast("bigint").alias("violations")).select(
            F.lit(child).alias("table_name"), F.lit(f"foreign_key:{col}").alias("constraint_name"),
            "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
