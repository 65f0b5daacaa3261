"""Lateral expansion of array columns (inner and outer unnest).

Unnesting several arrays of one row gives the cross product of their
elements.  Spark runs each ``explode`` as a ``Generate`` inside the scan's
stage: no shuffle, rows stream through, nothing is collected.  Because the
output of one input row can be large (the product of the array lengths),
:func:`fanout` computes that size up front so jobs can report it before
expanding.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def length_or_zero(arr: Column) -> Column:
    """Number of elements, 0 for a NULL array.

    Tests for NULL explicitly: with ANSI mode off, ``size(NULL)`` is -1.
    """
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr)).cast("bigint")


def fanout(arrays: Sequence[Column], outer: bool = False) -> Column:
    """Rows that unnesting ``arrays`` gives for one input row, as a 64-bit integer.

    Inner: the product of the lengths (0 when any array is NULL or empty).
    Outer: the product of max(1, length).
    """
    out = F.lit(1).cast("bigint")
    for arr in arrays:
        n = length_or_zero(arr)
        out = out * (F.greatest(n, F.lit(1).cast("bigint")) if outer else n)
    return out


def unnest(df: DataFrame, arrays: dict[str, Column], outer: bool = False,
           positions: bool = False) -> DataFrame:
    """Cross each row with the elements of several arrays.

    ``arrays`` maps an output column name to an array expression.  Inner
    unnest drops a row when any array is NULL or empty; outer unnest gives a
    single NULL element instead.  Repeated elements stay.  With
    ``positions=True`` a ``<name>_pos`` column holds the element's 0-based
    index (NULL for the outer NULL element).
    """
    staged = df
    tmp = {}
    for i, (name, arr) in enumerate(arrays.items()):
        tmp[name] = f"__arr{i}"
        staged = staged.withColumn(tmp[name], arr)
    for name, col in tmp.items():
        if positions:
            gen = F.posexplode_outer(col) if outer else F.posexplode(col)
            rest = [c for c in staged.columns if c != col]
            staged = staged.select(*rest, gen.alias(f"{name}_pos", name))
        else:
            gen = F.explode_outer(col) if outer else F.explode(col)
            staged = staged.withColumn(name, gen).drop(col)
    return staged.drop(*[c for c in tmp.values() if c in staged.columns])


def mixed_radix_index(positions: Sequence[Column], sizes: Sequence[Column]) -> Column:
    """Index of an element combination in the cross product, NULL position first.

    With outer unnest a NULL or empty array contributes one NULL element whose
    position is NULL; it counts as position 0 of a list of size 1.
    """
    idx = F.lit(0).cast("bigint")
    for pos, size in zip(positions, sizes):
        radix = F.greatest(size, F.lit(1).cast("bigint"))
        idx = idx * radix + F.coalesce(pos, F.lit(0)).cast("bigint")
    return idx
