"""Row identifiers: dense 1..N numbering in a stated order, and sparse unique ids.

Dense numbering with ``row_number()`` over a window with no partition sends
every row to one task.  :func:`prefix_offsets` instead works like a parallel
prefix sum:

1. range-partition the rows by the order columns and sort each partition;
2. checkpoint, so the partition a row belongs to is fixed from here on;
3. total the weights of each partition (one small row per partition);
4. turn the totals into a starting offset per partition on the driver -
   the list has one entry per partition, so its size is bounded by the
   partition count, not the data;
5. add each row's running sum inside its partition to the partition offset.

Each row may carry a *weight* - the number of output ids it needs - so the
offsets of postings can be computed before a fan-out and the expanded rows
numbered without sorting them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtide.session import require_checkpoint_dir


def _partition_count(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def prefix_offsets(df: DataFrame, order: Sequence[str], weight: str,
                   out: str = "offset", partitions: int | None = None) -> DataFrame:
    """Add ``out`` = sum of ``weight`` over all rows before this one in ``order``.

    ``order`` must identify rows uniquely; NULLs sort first.  Returns the
    order columns, the weight and ``out``.
    """
    return prefix_offsets_and_total(df, order, weight, out, partitions)[0]


def prefix_offsets_and_total(df: DataFrame, order: Sequence[str], weight: str,
                             out: str = "offset", partitions: int | None = None) -> tuple[DataFrame, int]:
    """:func:`prefix_offsets` and the sum of all weights, from the same pass."""
    spark = df.sparkSession
    require_checkpoint_dir(spark)
    n = partitions or _partition_count(df)
    keyed = (df.select(*order, F.col(weight).cast("bigint").alias("__w"))
             .repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in order])
             .sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in order])
             .withColumn("__part", F.spark_partition_id())
             .checkpoint(eager=True))
    totals = sorted((r["__part"], int(r["__t"] or 0)) for r in
                    keyed.groupBy("__part").agg(F.sum("__w").alias("__t")).collect())
    bases, running = [], 0
    for part, total in totals:
        bases.append((part, running))
        running += total
    base_df = spark.createDataFrame(bases or [(0, 0)], "__part INT, __base BIGINT")
    w = (Window.partitionBy("__part")
         .orderBy(*[F.col(c).asc_nulls_first() for c in order])
         .rowsBetween(Window.unboundedPreceding, -1))
    # base_df has one row per partition: a broadcast of bounded size
    offsets = (keyed.join(F.broadcast(base_df), "__part")
               .withColumn(out, F.col("__base") + F.coalesce(F.sum("__w").over(w), F.lit(0)))
               .select(*order, F.col("__w").alias(weight), out))
    return offsets, running


def with_row_number(df: DataFrame, order: Sequence[str], out: str = "id") -> DataFrame:
    """Dense ids 1..N in ``order`` (which must identify rows), without one-task windows."""
    offsets = prefix_offsets(df.withColumn("__one", F.lit(1)), order, "__one", out="__o")
    return (df.join(offsets.drop("__one"), list(order))
            .withColumn(out, F.col("__o") + 1).drop("__o"))


def with_unique_id(df: DataFrame, out: str = "id") -> DataFrame:
    """Sparse unique 64-bit ids (unique within this DataFrame, with gaps)."""
    return df.withColumn(out, F.monotonically_increasing_id())
