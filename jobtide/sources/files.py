"""Readers for raw files: saved API responses, line files and NDJSON.

These are the file-based counterparts of the stored tables: a fetch job that
saves each response as a file, or yearly export files as delivered, can be
read straight into the same DataFrame shapes the jobs use.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_saved_pages(spark: SparkSession, path: str) -> DataFrame:
    """One row per saved response file: (file_name, body), the whole file as text."""
    return (spark.read.text(path, wholetext=True)
            .select(F.input_file_name().alias("file_name"), F.col("value").alias("body")))


def read_lines(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """UTF-8 files line by line, unparsed: (file_name, line)."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.text(paths).select(F.input_file_name().alias("file_name"),
                                         F.col("value").alias("line"))


def read_exports(spark: SparkSession, exports: Mapping[int, str]) -> DataFrame:
    """Export files given as {export year: path}: (export_year, file_name, line).

    The year comes from the mapping, not from list order or the file name.
    All files are scanned by one job.
    """
    parts = [read_lines(spark, path).withColumn("export_year", F.lit(int(year)))
             for year, path in sorted(exports.items())]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("export_year", "file_name", "line")


def read_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly export files as (file_name, line_no, line), ready to be landed.

    An export is a file, or a folder of part files, whose name holds
    ``export-`` and its year.  ``line_no`` is unique and follows the lines of a
    file, with gaps; a task that runs again gives the same numbers.
    """
    name = F.regexp_extract("_metadata.file_path", r"([^/=]*export-[0-9]{4}[^/]*)(?:/part-[^/]*)?$", 1)
    return (spark.read.option("recursiveFileLookup", "true").text(folder)
            .select(name.alias("file_name"), F.monotonically_increasing_id().alias("line_no"),
                    F.col("value").alias("line")))


def read_saved_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Successful responses saved as ``run_date=D/run_id=R/page_id=P/`` files, as stored pages.

    Of a page saved twice in a run of a date, the highest ``page_id`` is the latest.
    """
    schema = "value STRING, run_date DATE, run_id STRING, page_id BIGINT"
    return (spark.read.schema(schema).text(folder, wholetext=True)
            .select("page_id", F.concat_ws("/", "run_date", "run_id").alias("run_id"), "run_date",
                    F.lit(200).alias("status"), F.lit(None).cast("timestamp").alias("fetched_at"),
                    F.col("value").alias("body")))


def read_ndjson(spark: SparkSession, path: str, schema: str | None = None,
                infer_timestamps: bool = False) -> DataFrame:
    """Newline-delimited JSON with a declared schema, or an inferred one.

    With inference every line is sampled; ``infer_timestamps`` turns ISO-8601
    text into timestamps.  A malformed line becomes a row of NULLs.
    """
    reader = spark.read.option("mode", "PERMISSIVE")
    if schema:
        return reader.schema(schema).json(path)
    return (reader.option("samplingRatio", 1.0)
            .option("inferTimestamp", str(infer_timestamps).lower())
            .json(path))
