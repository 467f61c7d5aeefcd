"""Time rules that don't depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(time: Column) -> Column:
    """The UTC date of a timestamp; null stays null."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))
