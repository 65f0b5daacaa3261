"""Pick one row per key by an ordering, with map-side combine.

A window ``row_number() OVER (PARTITION BY key ORDER BY ...)`` puts all rows
of a key in one task, which stalls on a key holding a large share of the
data.  ``min_by`` is an ordinary aggregate: each task keeps its best row per
key before the shuffle, so a hot key costs one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pick_one(df: DataFrame, keys: Sequence[str], rank: Sequence[Column],
             columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row whose ``rank`` tuple is smallest.

    ``rank`` expressions compare left to right; build them so that smaller is
    better (see :func:`desc_nulls_last` and :func:`asc_nulls_last`).
    """
    cols = [c for c in (columns or df.columns) if c not in keys]
    picked = (df.groupBy(*keys)
              .agg(F.min_by(F.struct(*cols), F.struct(*rank)).alias("__row")))
    return picked.select(*keys, *[F.col("__row")[c].alias(c) for c in cols])


def desc_nulls_last(c: Column, kind: str) -> list[Column]:
    """Rank terms preferring the greatest value, NULL least preferred.

    ``kind`` is 'date', 'timestamp' or 'number'.
    """
    if kind == "date":
        num = F.unix_date(c).cast("bigint")
    elif kind == "timestamp":
        num = F.unix_micros(c)
    else:
        num = c.cast("bigint")
    return [c.isNull(), -num]


def asc_nulls_last(c: Column) -> list[Column]:
    """Rank terms preferring the smallest value (binary order), NULL least preferred."""
    return [c.isNull(), c]
