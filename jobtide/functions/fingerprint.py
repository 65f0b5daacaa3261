"""Content fingerprints that tell NULL apart from absence.

Spark's hash functions skip NULL inputs, so hashing ("a", NULL) and
(NULL, "a") naively gives the same value.  Here every value is hashed
together with a NULL flag, and array elements likewise, so values that
differ only in where their NULLs sit get different fingerprints.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _flagged(c: Column, is_array: bool) -> list[Column]:
    if is_array:
        c = F.transform(c, lambda x: F.struct(x.isNull(), x))
    return [c.isNull(), c]


def fingerprint(columns: list[tuple[Column, bool]], seed: int = 42) -> Column:
    """64-bit fingerprint of (column, is_array) pairs, NULL-aware."""
    parts = [p for c, is_array in columns for p in _flagged(c, is_array)]
    return F.xxhash64(F.lit(seed), *parts)


def fingerprint128(columns: list[tuple[Column, bool]]) -> Column:
    """Two independent 64-bit fingerprints as a struct, for collision-safe comparison."""
    return F.struct(fingerprint(columns, 1).alias("h1"), fingerprint(columns, 2).alias("h2"))
