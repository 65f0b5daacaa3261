"""A table in hash buckets of a key, merged by writing only the buckets that change.

Every version of the table says for each bucket which folder holds it.  A merge
writes the buckets of the batch's keys to new folders and then publishes a new
version, which takes all other buckets over as they are.  Readers see the old
version until then, and a failed merge is never seen.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobtide.sinks.files import replace_table
from jobtide.sources.tables import stored_or_none

BUCKET = "_bucket"


class BucketedTable:
    def __init__(self, spark: SparkSession, root: str, key: str, buckets: int = 32):
        """``buckets`` holds from the first version on: about the table's size over that of a large file."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self.buckets = buckets
        self.log = f"{self.root}/_versions"

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def folders(self) -> dict[int, str]:
        """The folder of each bucket in the newest version; buckets without rows have none."""
        log = stored_or_none(self.spark, self.log)
        if log is None:
            return {}
        latest = log.orderBy(F.col("version").desc()).first()
        return dict(zip(latest["buckets"], latest["folders"]))

    def _rows(self, folders: list[str], schema) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def read(self) -> DataFrame:
        """All rows of the newest version."""
        log = stored_or_none(self.spark, self.log)
        if log is None:
            raise FileNotFoundError(f"no version of {self.root} has been published")
        schema = StructType.fromJson(json.loads(log.orderBy(F.col("version").desc()).first()["schema"]))
        return self._rows(list(self.folders().values()), schema)

    def publish(self, rows: DataFrame) -> None:
        """Make ``rows`` the whole table."""
        self._switch(rows, {})

    def merge(self, keys: DataFrame, rows: DataFrame) -> list[int]:
        """Replace all rows whose key is in ``keys`` by ``rows``; returns the buckets written.

        Keys of ``rows`` must be among ``keys``; a key without new rows goes.
        Rows with a null key are never replaced.
        """
        before = self.folders()
        keys = keys.select(self.key).where(F.col(self.key).isNotNull()).distinct()
        touched = sorted(r[0] for r in keys.select(self._bucket()).distinct().collect())
        old = self._rows([before[b] for b in touched if b in before], rows.schema)
        self._switch(old.join(keys, self.key, "left_anti").select(rows.columns).unionByName(rows),
                     {b: folder for b, folder in before.items() if b not in touched})
        return touched

    def _switch(self, rows: DataFrame, others: dict[int, str]) -> None:
        """Write ``rows`` by bucket and publish them together with the folders of the other buckets."""
        folder = f"{self.root}/v-{uuid.uuid4().hex[:12]}"
        replace_table(rows.withColumn(BUCKET, self._bucket()), folder, [BUCKET])
        written = stored_or_none(self.spark, folder, f"{BUCKET} INT")
        found = [] if written is None else [r[0] for r in written.distinct().collect()]
        now = others | {b: f"{folder}/{BUCKET}={b}" for b in found}
        log = stored_or_none(self.spark, self.log)
        version = 1 if log is None else log.agg(F.max("version")).first()[0] + 1
        (self.spark.createDataFrame([(version, list(now), list(now.values()), rows.schema.json())],
                                    "version BIGINT, buckets ARRAY<INT>, folders ARRAY<STRING>, schema STRING")
         .coalesce(1).write.mode("append").parquet(self.log))
