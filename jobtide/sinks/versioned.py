"""A table that is rebuilt into a new folder and then switched to.

Overwriting a Parquet folder that the same query reads fails half-way and
leaves it empty.  A versioned table avoids that: each rebuild is written to
its own folder ``<root>/v-<n>-<id>``, and only after that write has committed
is a row naming the folder appended to ``<root>/_versions``.  Readers always
take the newest committed row, so the old version stays readable until the
switch and a failed rebuild is never seen.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.sources.tables import stored_or_none


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = f"{self.root}/_versions"

    def _latest(self):
        log = stored_or_none(self.spark, self.log)
        if log is None:
            return None
        return log.orderBy(F.col("version").desc()).select("version", "path").first()

    def current_path(self) -> str | None:
        row = self._latest()
        return row["path"] if row else None

    def read(self) -> DataFrame:
        path = self.current_path()
        if path is None:
            raise FileNotFoundError(f"no version of {self.root} has been published")
        return self.spark.read.parquet(path)

    def publish(self, df: DataFrame) -> str:
        """Write ``df`` as a new version, then switch readers to it."""
        row = self._latest()
        version = (row["version"] + 1) if row else 1
        path = f"{self.root}/v-{version}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(path)
        (self.spark.createDataFrame([(version, path)], "version BIGINT, path STRING")
         .withColumn("published_at", F.current_timestamp())
         .coalesce(1).write.mode("append").parquet(self.log))
        return path
