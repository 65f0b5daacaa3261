"""Writers: replace, append, per-partition replace, line files.

All writes go through Spark's file commit protocol, so a failed or retried
task never leaves half-written output visible, and a failed job leaves the
previous files in place (except plain ``overwrite``, which is why targets
that are read and rewritten use :mod:`jobtide.sinks.versioned`).
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.session import run_dir


def rebalanced(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rows grouped by partition value before a partitioned write.

    Without it every task writes a file for every partition value it holds
    (tasks x values small files).  The ``rebalance`` hint lets adaptive
    execution gather each value's rows into few files while splitting a value
    that holds a large share of the rows.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as the whole content of the Parquet table at ``path``."""
    w = rebalanced(df, partition_by).write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a fresh folder of the shared work root and read back.

    Later steps start from the finished files, also after an executor is lost.
    """
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Add ``df``'s rows to the Parquet table at ``path``."""
    w = rebalanced(df, partition_by).write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str], gather: bool = True) -> str:
    """Replace the partitions present in ``df``; leave all others untouched.

    Re-running with the same rows rewrites the same partitions, so the write
    is idempotent per partition.  ``gather=False`` leaves out the shuffle that
    collects each partition's rows, for rows that all belong to one partition.
    """
    (rebalanced(df, partition_by if gather else ()).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by)
     .parquet(path))
    return path


def replace_one_partition(df: DataFrame, path: str, column: str, value) -> str:
    """Replace exactly the partition ``column=value`` of a partitioned Parquet table.

    Unlike a dynamic overwrite, the partition is cleared even when ``df`` has
    no rows.  It uses a static-partition ``INSERT OVERWRITE`` through a
    temporary external catalog entry for ``path`` (dropping that entry leaves
    the files alone).  ``df`` holds the table's columns except ``column``.
    """
    spark = df.sparkSession
    name = f"jobtide_replace_{uuid.uuid4().hex[:12]}"
    view = f"{name}_rows"
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    col_type = "INT" if isinstance(value, int) else "STRING"
    spark.sql(f"CREATE TABLE {name} ({schema}, `{column}` {col_type}) USING parquet "
              f"PARTITIONED BY (`{column}`) LOCATION '{path}'")
    try:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        df.createOrReplaceTempView(view)
        literal = str(value) if isinstance(value, int) else "'" + str(value).replace("'", "''") + "'"
        cols = ", ".join(f"`{f.name}`" for f in df.schema.fields)
        spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (`{column}` = {literal}) "
                  f"SELECT {cols} FROM {view}")
    finally:
        spark.catalog.dropTempView(view)
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    return path


def write_lines(df: DataFrame, path: str, line: str = "line",
                partition_by: Sequence[str] = (), order: Sequence[str] = ()) -> str:
    """Write one text line per row, replacing ``path``.

    With ``partition_by`` each partition value gets its own folder (one output
    per input file, say); with ``order`` the lines of each folder are written
    in that order, range-partitioned so no single task writes everything.
    """
    out = df
    if order:
        out = out.repartitionByRange(*[F.col(c) for c in (*partition_by, *order)]) \
                 .sortWithinPartitions(*partition_by, *order)
    w = out.select(*partition_by, line).write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.text(path)
    return path
