"""Feature engineering shared by training and scoring.

All steps are one projection, evaluated inside whole-stage codegen:
numeric coercion, white-space stripping of categoricals, birth-date parsing,
zero-fill of the repayment measures, the four derived features and, last,
turning infinities into NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, StringType, TimestampNTZType, TimestampType

from loanwise.functions.numeric import infinite_to_null, nan_to_null, text_to_double
from loanwise.functions.text import strip_space

NUMERIC_FEATURES = (
    "loan_amount", "intrest_rate", "loan_terms_month", "annual_income",
    "avg_days_late", "num_30_plus_late", "num_missed_payments",
    "total_sheduled_payments", "age_years", "loan_to_income_ratio",
    "missed_payment_percentage", "is_secured",
)

CATEGORICAL_FEATURES = (
    "gender", "marital_status", "employment_status", "city", "state",
    "loan_type", "colletral_type",
)

# The first eight numeric features come from the data; the other four are derived.
COERCED_NUMERIC = NUMERIC_FEATURES[:8]
ZERO_FILLED = ("avg_days_late", "num_30_plus_late", "num_missed_payments",
               "total_sheduled_payments")
DERIVED_FEATURES = ("age_years", "loan_to_income_ratio", "missed_payment_percentage",
                    "is_secured")

# Collateral text that means "no collateral", compared stripped and lower-cased.
UNSECURED_MARKERS = ("", "none", "null", "nan")

DEFAULT_AS_OF = dt.date(2026, 1, 1)


def _to_double(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    if isinstance(dtype, StringType):
        return text_to_double(F.col(name))
    if isinstance(dtype, NumericType):
        return nan_to_null(F.col(name).cast("double"))
    return F.col(name).cast("double")


def _to_date(df: DataFrame, name: str, date_format: str | None) -> Column:
    if name not in df.columns:
        return F.lit(None).cast("date")
    dtype = df.schema[name].dataType
    if isinstance(dtype, DateType):
        return F.col(name)
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return F.to_date(F.col(name))
    text = strip_space(F.col(name).cast("string"))
    if date_format:
        return F.try_to_date(text, date_format)
    return text.try_cast("date")


def engineered_features(df: DataFrame, as_of: dt.date | None = None,
                        date_format: str | None = None) -> DataFrame:
    """Add typed numerics, cleaned categoricals and the derived features.

    ``as_of`` fixes the date ages are measured to (today when None). Columns
    not touched are passed through in place; the derived ones are appended.
    """
    as_of = as_of or dt.date.today()
    replaced: dict[str, Column] = {}
    for name in COERCED_NUMERIC:
        value = _to_double(df, name)
        if name in ZERO_FILLED:
            value = F.coalesce(value, F.lit(0.0))
        replaced[name] = value
    for name in CATEGORICAL_FEATURES:
        replaced[name] = strip_space(F.col(name))
    replaced["date_of_birth"] = _to_date(df, "date_of_birth", date_format)

    cols = [replaced[c].alias(c) if c in replaced else F.col(c) for c in df.columns]
    staged = df.select(*cols)

    dob = F.col("date_of_birth")
    age = F.datediff(F.lit(as_of), dob) / F.lit(365.25)
    ratio = F.try_divide(F.col("loan_amount"),
                         F.coalesce(F.col("annual_income"), F.lit(0.0)) + F.lit(1.0))
    missed_share = F.try_divide(F.col("num_missed_payments"),
                                F.col("total_sheduled_payments") + F.lit(1.0))
    collateral = F.lower(F.col("colletral_type"))
    secured = F.when(collateral.isNull() | collateral.isin(*UNSECURED_MARKERS), F.lit(0)) \
        .otherwise(F.lit(1)).cast("int")
    derived = staged.select(
        *[F.col(c) for c in staged.columns if c not in DERIVED_FEATURES],
        age.cast("double").alias("age_years"),
        ratio.cast("double").alias("loan_to_income_ratio"),
        missed_share.cast("double").alias("missed_payment_percentage"),
        secured.alias("is_secured"),
    )
    doubles = {f.name for f in derived.schema.fields if f.dataType.typeName() == "double"}
    return derived.select(*[infinite_to_null(F.col(c)).alias(c) if c in doubles else F.col(c)
                            for c in derived.columns])
