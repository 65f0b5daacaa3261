"""Storage layout of the flat daily target.

The target is an optional read-only *base* table (the rows loaded before this
folder existed) plus the folder ``<root>``, where every load writes its rows
to its own partition ``load=<label>``.  Writing a load is a dynamic partition
overwrite of that one partition, so re-running a load (after a failure, say)
replaces its rows instead of adding them twice, and never touches other
loads or the base table.  ``<root>/_progress`` records completed loads; Spark
skips folders whose names start with '_' when reading the data.

A label names one batch: re-running a label must re-run the same batch (as
a retry does), since the rewrite replaces that label's rows.

Incremental loads only need the set of keys the target holds.  Scanning the
whole target's key column on every load grows with the target, so a key
index is kept beside it for the publication timestamp, the default key:
``<root>/_keys_<key>`` is an append-only table of (key, load) rows, added
with each load (a re-run load appends the same keys again, and is filtered
out while it is being rewritten), and ``<root>/_keys_<key>_base`` holds the
base table's keys, built once on first use.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.functions.dates import utc_month
from jobtide.schemas import DAILY_TARGET_COLUMNS, DAILY_TARGET_DDL
from jobtide.sinks.files import append_table, replace_partitions, replace_table
from jobtide.sources.tables import stored_or_none

LOAD = "load"
INDEXED_KEYS = ("publication_date",)
BASE_LABEL = "__base__"
MONTH = "month"


class DailyTarget:
    def __init__(self, spark: SparkSession, root: str, base_path: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_path = base_path
        self.progress_path = f"{self.root}/_progress"

    # -- reading -----------------------------------------------------------
    def _loads(self) -> DataFrame:
        schema = f"{DAILY_TARGET_DDL}, {LOAD} STRING"
        stored = stored_or_none(self.spark, self.root, schema)
        return self.spark.createDataFrame([], schema) if stored is None else stored

    def loads(self, labels: Iterable[str] | None = None) -> DataFrame:
        """Rows of this folder's loads with their ``load`` label (optionally only some)."""
        df = self._loads()
        if labels is not None:
            df = df.where(F.col(LOAD).isin(list(labels)))
        return df

    def read(self, exclude_loads: Iterable[str] = ()) -> DataFrame:
        """All target rows: the base table plus every load (minus ``exclude_loads``)."""
        loads = self._loads()
        excluded = list(exclude_loads)
        if excluded:
            loads = loads.where(~F.col(LOAD).isin(excluded))
        rows = loads.select(*DAILY_TARGET_COLUMNS)
        if self.base_path:
            base = self.spark.read.parquet(self.base_path).select(*DAILY_TARGET_COLUMNS)
            rows = base.unionByName(rows)
        return rows

    def _index_path(self, key: str) -> str:
        return f"{self.root}/_keys_{key}"

    def key_index(self, key: str, exclude_loads: Iterable[str] = (), batch: DataFrame | None = None) -> DataFrame:
        """``key`` values the target holds (column ``key``).

        With ``batch``, only keys that can equal one of its ``key`` column are
        promised: those of the same months, and NULL if the batch has NULL.

        For the indexed key the values come from the key index (the base
        table is indexed once, on first use); other keys scan the target.
        ``exclude_loads`` are left out (they are being rewritten).
        """
        excluded = sorted(set(exclude_loads))
        if key not in INDEXED_KEYS:
            return self.read(excluded).select(key).distinct()
        path = self._index_path(key)
        schema = f"{key} {self._key_type(key)}, {LOAD} STRING, {MONTH} DATE"
        base_path = f"{path}_base"
        parts = []
        if self.base_path:
            if not self._exists(base_path, schema):
                base = self.spark.read.parquet(self.base_path).select(key).distinct()
                replace_table(base.select(key, F.lit(BASE_LABEL).alias(LOAD), utc_month(F.col(key)).alias(MONTH)),
                              base_path, [MONTH])
            parts.append(self.spark.read.schema(schema).parquet(base_path))
        if self._exists(path, schema):
            loads = self.spark.read.schema(schema).parquet(path)
            if excluded:
                loads = loads.where(~F.col(LOAD).isin(excluded))
            parts.append(loads)
        if not parts:
            return self.spark.createDataFrame([], f"{key} {self._key_type(key)}")
        index = parts[0]
        for p in parts[1:]:
            index = index.unionByName(p)
        if batch is not None:
            # one value per calendar month
            months = [r[0] for r in batch.select(utc_month(F.col(key))).distinct().collect()]
            among = F.col(MONTH).isin([m for m in months if m is not None])
            index = index.where(among | F.col(MONTH).isNull() if None in months else among)
        return index.select(key)

    @staticmethod
    def _key_type(key: str) -> str:
        return dict(x.split(" ", 1) for x in DAILY_TARGET_DDL.split(", "))[key]

    def _exists(self, path: str, schema: str) -> bool:
        """Whether a dataset exists at ``path``: a file listing, no Spark job."""
        return stored_or_none(self.spark, path, schema) is not None

    # -- writing -----------------------------------------------------------
    def write_loads(self, rows: DataFrame, label_col: str | None = None, label: str | None = None,
                    labels: Iterable[str] | None = None) -> None:
        """Write rows as loads, one partition per label; rewrites those labels only.

        With ``label_col``, ``labels`` names the labels the rows may carry.
        The key index entries of the written labels are then rebuilt from the
        written files (reading only the key column).  A load that fails in
        between is re-run under the same label, which excludes and rebuilds
        its index entry.
        """
        if label is not None:
            rows = rows.withColumn(LOAD, F.lit(label))
        elif label_col is not None:
            rows = rows.withColumn(LOAD, F.col(label_col).cast("string"))
        # rows of a single load all go to one folder: every task writes what it has
        replace_partitions(rows.select(*DAILY_TARGET_COLUMNS, LOAD), self.root, [LOAD], gather=label is None)
        written = sorted({label} if label is not None else set(labels or []))
        if written:
            for key in INDEXED_KEYS:
                # an append-only table, not partitioned by label: one small write
                # per load; a rewritten label's old entries are identical keys
                keys = self.loads(written).select(key, LOAD).distinct()
                append_table(keys.withColumn(MONTH, utc_month(F.col(key))), self._index_path(key), [MONTH])

    # -- progress ------------------------------------------------------------
    def completed(self) -> list[str]:
        progress = stored_or_none(self.spark, self.progress_path)
        return [] if progress is None else [r[0] for r in progress.select("load").distinct().collect()]

    def mark_completed(self, labels: Iterable[str]) -> None:
        rows = [(str(x),) for x in labels]
        if rows:
            append_table(self.spark.createDataFrame(rows, "load STRING")
                         .withColumn("completed_at", F.current_timestamp()).coalesce(1),
                         self.progress_path)
