"""The daily load as a Structured Streaming query over run dates.

:func:`land` writes lines into one folder per run date and, once all of their
files are there, adds a small file naming these dates.  The stream follows only
these arrival files, so its offsets are run dates: a date of many files is never
split over two micro-batches, however small they are.  Each micro-batch reads the
folders of its dates and loads them into the daily target by publication timestamp
with :func:`jobtide.plans.daily.first_arrival_lines`.  Several dates in one batch
give the same rows as loading them one by one, and no watermark drops late postings.

Exactly-once: the stream's checkpoint records which arrivals were processed, so a
restart reads only new dates; each micro-batch writes its rows as its own load
partition of the target (``load=batch-<id>``) by dynamic overwrite, so a
micro-batch replayed after a failure replaces its own rows instead of adding
them twice.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobtide.plans.daily import DAILY_COLUMNS, LINE_KEYS, first_arrival_lines, flatten_daily
from jobtide.sinks.daily_target import DailyTarget
from jobtide.sinks.files import replace_partitions


def arrivals(landed_dir: str) -> str:
    """Where arrival files are kept: readers of the lines skip folders that start with '_'."""
    return f"{landed_dir.rstrip('/')}/_arrived"


def land(lines: DataFrame, landed_dir: str) -> None:
    """Write ``lines`` to the folders of their run dates, replacing these, and announce the dates.

    One file names all dates that land together, so they are also loaded together.
    """
    replace_partitions(lines, landed_dir, ["run_date"])
    (lines.select("run_date").distinct().coalesce(1).write.mode("append").option("maxRecordsPerFile", 0)
     .json(arrivals(landed_dir)))


def load_batch(target: DailyTarget, landed_dir: str, schema, key: str = "publication_date"):
    """A ``foreachBatch`` function adding the new rows of each batch of run dates to ``target``."""
    def run(arrived: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id:012d}"
        dates = [r[0] for r in arrived.select("run_date").distinct().collect()]
        batch = target.spark.read.schema(schema).parquet(landed_dir).where(F.col("run_date").isin(dates))
        # the rule reads the batch twice (keys and first dates, then the lines):
        # keep it so the source files are read once per micro-batch
        kept = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            current = target.key_index(key, exclude_loads=[label], batch=kept.withColumnRenamed(LINE_KEYS[key], key))
            added = flatten_daily(first_arrival_lines(kept, current, key), keep=("run_date",))
            target.write_loads(added, label=label)
        finally:
            kept.unpersist()
    return run


def start_daily_stream(spark: SparkSession, landed_dir: str, schema, target: DailyTarget,
                       checkpoint_dir: str, available_now: bool = True,
                       max_arrivals_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream from ``landed_dir``, filled by :func:`land`, into ``target``.

    ``schema`` is the landed line schema including ``run_date``.  With
    ``available_now`` the query processes what has landed and stops.  Dates
    are loaded in the order in which they landed.
    """
    reader = spark.readStream.schema("run_date DATE")
    if max_arrivals_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_arrivals_per_trigger)
    writer = (reader.json(arrivals(landed_dir)).writeStream.foreachBatch(load_batch(target, landed_dir, schema))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def drain(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish, re-raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def landed_schema(lines: DataFrame):
    return lines.select(*DAILY_COLUMNS).schema
