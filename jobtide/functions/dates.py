"""Calendar helpers that do not depend on the session time zone.

Timestamps are instants; the jobs report calendar values (day, month, week)
in UTC whatever zone the session uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def week_start(d: Column) -> Column:
    """The Monday on or before a date."""
    return F.date_sub(d, (F.dayofweek(d) + F.lit(5)) % F.lit(7))


def run_label(d: Column) -> Column:
    """A date as 'yyyy-MM-dd' text, as used in landed folder names."""
    return F.date_format(d, "yyyy-MM-dd")
