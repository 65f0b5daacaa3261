"""Readers for stored Parquet tables.

A *tables folder* holds one Parquet dataset per table, named
``<table>.parquet``.  Reading through these helpers keeps column pruning and
filter pushdown intact: callers select and filter, Catalyst pushes both into
the Parquet scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table written by one of the sinks."""
    return spark.read.parquet(path)


def stored_or_none(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing has been written there yet.

    Any other failure, such as storage that doesn't answer, is raised: taking
    it for an empty table would make a load add all its rows again.
    """
    reader = spark.read.schema(schema) if schema else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
