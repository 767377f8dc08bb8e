"""Numeric parsing and rounding expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanwise.functions.text import strip_space

# A plain decimal number: optional minus, digits, at most one point with a
# digit on at least one side. No exponent, separators, signs other than minus.
PLAIN_DECIMAL = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)$"
# An optional minus and digits only.
PLAIN_INTEGER = r"^-?[0-9]+$"
# What a lenient numeric parser accepts: plain or scientific notation, and the
# special values inf / infinity / nan in any case.
LENIENT_NUMBER = r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity|nan))$"


# How far below a half, in units of the last digit kept, a double still counts
# as that half. A ratio such as 57 / 800 = 0.07125 has no exact double and can
# fall short of it by about 1e-12 units; true values do not come this close.
HALF_TOLERANCE = 1e-9


def round_half_up(col: Column, digits: int) -> Column:
    """Round a double half-up to ``digits`` decimals, by its decimal value.

    57 / 800 gives 0.0713 at 4 digits, although its double lies below 0.07125.
    """
    scale = float(10 ** digits)
    return F.floor(col * F.lit(scale) + F.lit(0.5 + HALF_TOLERANCE)) / F.lit(scale)


def nan_to_null(col: Column) -> Column:
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)


def infinite_to_null(col: Column) -> Column:
    """Turn +/- infinity into NULL."""
    inf = F.lit(float("inf"))
    return F.when((col == inf) | (col == -inf), F.lit(None).cast("double")).otherwise(col)


def text_to_double(col: Column) -> Column:
    """Parse text leniently to double; junk and NaN become NULL.

    Infinity is kept, so that later steps can tell it from a missing value.
    """
    s = strip_space(col)
    value = F.when(s.rlike(LENIENT_NUMBER), s.try_cast("double"))
    return nan_to_null(value)


def text_to_decimal(col: Column, precision: int, scale: int) -> Column:
    """Plain decimal text to decimal(precision, scale), rounded half-up.

    NULL for any other form or when the value does not fit the type.
    """
    s = strip_space(col)
    return F.when(s.rlike(PLAIN_DECIMAL), s.try_cast(f"decimal({precision},{scale})"))


def text_to_integer(col: Column, type_name: str = "bigint") -> Column:
    """Optional minus and digits that fit the integer type, else NULL."""
    s = strip_space(col)
    return F.when(s.rlike(PLAIN_INTEGER), s.try_cast(type_name))


def text_to_iso_date(col: Column) -> Column:
    """A real calendar date written yyyy-MM-dd, else NULL."""
    s = strip_space(col)
    return F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                  F.try_to_date(s, "yyyy-MM-dd"))
