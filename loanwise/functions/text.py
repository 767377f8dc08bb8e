"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space as Python's str.strip() sees it: Unicode
# White_Space plus the four information separators U+001C..U+001F.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def strip_space(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGE_SPACE, "")


def is_blank(col: Column | str) -> Column:
    """True when the value is NULL or holds only white space."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (strip_space(c) == F.lit(""))
