"""Type conversions with explicit failure rules.

Each conversion is written so that its result does not depend on the
session's ANSI setting: ``try_*`` variants give NULL on bad input, and the
strict variants raise a clear error themselves.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal number text: optional sign, digits, optional fraction and exponent,
# surrounding white space allowed.
DECIMAL_TEXT = r"^\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*$"


# Timestamps are counted in 64-bit microseconds.
MAX_MILLIS = (2**63 - 1) // 1000


def try_long(c: Column) -> Column:
    """64-bit integer from text; NULL when the text is not an integer."""
    return c.try_cast("bigint")


def to_long(c: Column, what: str = "value") -> Column:
    """64-bit integer from text; non-integer text fails the job."""
    parsed = c.try_cast("bigint")
    return F.when(c.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit(f"not a 64-bit integer in {what}: "), c))
                  ).otherwise(parsed)


def from_epoch_millis(millis: Column) -> Column:
    """Timestamp (an instant) from milliseconds since 1970-01-01 UTC; NULL out of range."""
    return F.when(millis.between(-MAX_MILLIS, MAX_MILLIS), F.timestamp_millis(millis))


def try_decimal(c: Column) -> Column:
    """Double from decimal number text; NULL when the text is not such a number."""
    return F.when(c.rlike(DECIMAL_TEXT), F.trim(c).try_cast("double"))


def failed(source: Column, converted: Column) -> Column:
    """True when the source was present but did not convert."""
    return source.isNotNull() & converted.isNull()


_DATE_ONLY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_HAS_ZONE = r"(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$"


def try_iso_timestamp(c: Column) -> Column:
    """Timestamp from ISO-8601 text; text without a zone is read as UTC.

    NULL when unreadable.  The zone is made explicit before parsing, so the
    result does not depend on the session time zone.
    """
    text = F.trim(c)
    zoned = (F.when(text.rlike(_DATE_ONLY), F.concat(text, F.lit("T00:00:00Z")))
             .when(text.rlike(_HAS_ZONE), text)
             .otherwise(F.concat(text, F.lit("Z"))))
    return F.try_to_timestamp(zoned)


def or_empty(arr: Column) -> Column:
    """An array, or an empty array when it is NULL."""
    return F.coalesce(arr, F.array())
