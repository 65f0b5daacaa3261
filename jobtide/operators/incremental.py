"""Incremental-load operators: which batch rows are new to a target.

Three rules are offered, all expressed as joins and aggregations that Spark
distributes:

* :func:`new_by_key` - a batch row is new when no target row has an equal key,
  NULL equal to NULL (a null-safe left anti join).  Re-running the same batch
  adds nothing.
* :func:`not_in_target` - SQL ``key NOT IN (SELECT key FROM target)`` with
  three-valued logic.  Spark's own rewrite of ``NOT IN`` forces a broadcast of
  the target; here two facts about the target (is it empty, does it hold a
  NULL key) are computed in one aggregation and the rest is a plain anti join.
* :func:`first_arrivals` - the result of loading a sequence of batches one
  after another, computed in a single pass: a row of batch ``b`` is added iff
  its key is not in the target and no earlier batch held that key (rows of
  one batch do not block each other).  Loading batch by batch with
  :func:`new_by_key` gives exactly the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _keys(target: DataFrame, key: str) -> DataFrame:
    # distinct keys, aggregated map-side before the shuffle
    return target.select(F.col(key).alias("__k")).distinct()


def new_by_key(batch: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Batch rows whose key no target row holds, NULL matching NULL."""
    keys = _keys(target, key)
    return batch.join(keys, batch[key].eqNullSafe(keys["__k"]), "left_anti")


def target_facts(target: DataFrame, key: str) -> tuple[int, int]:
    """(rows, rows with a NULL key) of the target, in one aggregation."""
    row = target.agg(F.count(F.lit(1)).alias("n"),
                     F.count_if(F.col(key).isNull()).alias("nulls")).first()
    return int(row["n"]), int(row["nulls"])


def not_in_target(batch: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Batch rows with ``key NOT IN (target keys)`` true under SQL NULL logic.

    Empty target: every row.  A NULL key in the target: no row.  Otherwise the
    rows whose key is not NULL and not held by the target.
    """
    rows, nulls = target_facts(target, key)
    if rows == 0:
        return batch
    if nulls > 0:
        return batch.limit(0)
    keys = _keys(target.where(F.col(key).isNotNull()), key)
    return (batch.where(F.col(key).isNotNull())
            .join(keys, batch[key] == keys["__k"], "left_anti"))


def first_arrivals(batch: DataFrame, target: DataFrame, key: str, order: str) -> DataFrame:
    """Rows a batch-by-batch load would add, batches ordered by ``order``.

    A row is added when its key (NULL equal to NULL) is absent from the target
    and ``order`` equals the smallest ``order`` among the batch rows with that
    key.  The per-key minimum is an aggregation with map-side combine, so a
    key held by a large share of the rows does not land in one task.
    """
    fresh = new_by_key(batch, target, key)
    first = (fresh.groupBy(F.col(key).alias("__k"))
             .agg(F.min(order).alias("__first")))
    return (fresh.join(first, fresh[key].eqNullSafe(first["__k"]), "inner")
            .where(F.col(order) == F.col("__first"))
            .drop("__k", "__first"))
