"""Calendar fields of instants, independent of the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def utc_day(instant: Column) -> Column:
    """The UTC date of a timestamp; null for null."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds(instant) / 86_400).cast("int"))
