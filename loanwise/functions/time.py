"""Zone-free timestamp literals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz_literal(value: dt.datetime) -> Column:
    """A timestamp_ntz literal holding exactly this wall-clock time.

    The literal goes through its ISO text, so neither the Python process's
    zone nor the session zone can shift it."""
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")
