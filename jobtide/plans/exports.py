"""Quality jobs over raw export lines: damage, drift, duplicates, rewriting.

* malformed lines are quarantined with a reason instead of passing as empty rows;
* the field profile lists every JSON path with the kinds of value found there,
  per export year, to make drift between years visible;
* duplicate postings are found by their export object id;
* rewriting jobs rewrite special characters in whole lines (values
  included, for landing data built that way) or in object keys only.
"""

from __future__ import annotations

import json
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobtide.functions.json import check_unique_keys, is_blank, is_json_object, rewrite_json_keys
from jobtide.functions.text import sanitize_text
from jobtide.session import run_dir
from jobtide.sinks.files import write_lines
from jobtide.sources.exports import export_year
from jobtide.sources.tables import read_table


def classify_lines(lines: DataFrame) -> DataFrame:
    """Each line with ``reason``: 'blank', 'invalid_json' or NULL for a usable record."""
    reason = (F.when(is_blank(F.col("line")), "blank")
              .when(~is_json_object(F.col("line")), "invalid_json"))
    return lines.withColumn("reason", reason)


def export_malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine blank and unparseable export lines, written unchanged to a side folder."""
    lines = classify_lines(read_table(spark, tables_dir, "export_lines"))
    bad = lines.where(F.col("reason").isNotNull())
    side = run_dir(spark, "export-quarantine")
    bad.select("file_name", "line_no", "reason", "line").write.mode("overwrite").parquet(side)
    return (spark.read.parquet(side)
            .select("file_name", "line_no", export_year(F.col("file_name")).alias("export_year"),
                    "reason", F.char_length("line").cast("int").alias("chars")))


# --- field profile ---------------------------------------------------------------

def _kind(v) -> str:
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    if isinstance(v, list):
        return "array"
    return "object"


def _paths(value, prefix: str, out: set) -> None:
    """Add (path, kind) for a value and everything inside it."""
    out.add((prefix, _kind(value)))
    if isinstance(value, dict):
        for k, v in value.items():
            _paths(v, f"{prefix}.{k}" if prefix else k, out)
    elif isinstance(value, list):
        for v in value:
            _paths(v, f"{prefix}[]", out)


def _profile_batches(batches):
    """Counts of (year, path, kind) over the lines of a task; handed on whenever there are many."""
    counts: Counter = Counter()
    for batch in batches:
        for start in range(0, batch.num_rows, PROFILE_ROWS):
            part = batch.slice(start, PROFILE_ROWS)
            for year, line in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                found: set = set()
                for k, v in _DECODER.decode(line).items():
                    _paths(v, k, found)
                counts.update((year, *pair) for pair in found)
                if len(counts) >= PROFILE_PATHS:
                    yield _counted(counts)
                    counts.clear()
    if counts:
        yield _counted(counts)


def _counted(counts: Counter) -> pa.RecordBatch:
    years, paths, kinds = zip(*counts, strict=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(years, pa.int32()), pa.array(paths, pa.string()), pa.array(kinds, pa.string()),
         pa.array(counts.values(), pa.int64())], names=_PROFILE_SCHEMA.names)


# only the kind of a number matters, and integers of any length can be read this way
PROFILE_ROWS = 256  # lines taken out of an Arrow batch at a time
PROFILE_PATHS = 20_000  # counts that a task keeps
_DECODER = json.JSONDecoder(parse_int=float)

_PROFILE_SCHEMA = T.StructType([T.StructField("export_year", T.IntegerType()),
                                T.StructField("path", T.StringType()),
                                T.StructField("kind", T.StringType()),
                                T.StructField("lines", T.LongType())])


def field_profile(lines: DataFrame) -> DataFrame:
    """(export_year, path, kind, lines) over the export lines that are JSON objects.

    Walking a JSON value of unknown shape is recursive, which SQL expressions
    cannot do, so each task walks its lines, a few at a time, and counts the
    distinct (path, kind) pairs of each; Spark adds the counts up.  A task holds
    a bounded number of lines and counts, however many lines it reads.
    """
    records = (lines.where(is_json_object(F.col("line")))
               .select(export_year(F.col("file_name")).alias("export_year"), "line"))
    counts = records.mapInArrow(_profile_batches, _PROFILE_SCHEMA)
    return counts.groupBy("export_year", "path", "kind").agg(F.sum("lines").alias("lines"))


def export_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which JSON paths appear with which kinds of value, in how many lines per export year."""
    return field_profile(read_table(spark, tables_dir, "export_lines"))


# --- duplicates ------------------------------------------------------------------

def export_duplicate_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings exported more than once, by export object id (``_id.$oid``)."""
    lines = read_table(spark, tables_dir, "export_lines")
    # only the id is read, so a key repeated elsewhere in the record doesn't matter
    oid = F.from_json(F.col("line"), "_id STRUCT<`$oid`: VARIANT>")["_id"]["$oid"]
    rows = (lines.where(is_json_object(F.col("line")))
            .select(export_year(F.col("file_name")).alias("year"), oid.alias("oid_v"),
                    F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2"))
            .where(F.schema_of_variant(F.col("oid_v")) == "STRING")
            .select("year", "h1", "h2", F.col("oid_v").cast("string").alias("oid")))
    # a group's lines are all equal if two 64-bit hashes of them are; no text is shuffled
    return (rows.groupBy("oid")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("year").cast("int").alias("years"),
                 F.min("year").alias("first_year"), F.max("year").alias("last_year"),
                 ((F.min("h1") == F.max("h1")) & (F.min("h2") == F.max("h2"))).alias("identical"))
            .where(F.col("lines") >= 2))


# --- rewriting -------------------------------------------------------------------

def sanitize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite '$' and '-' in whole export lines, one output folder per input file."""
    lines = read_table(spark, tables_dir, "export_lines")
    out = lines.select("file_name", "line_no", sanitize_text(F.col("line")).alias("line"))
    write_lines(out, run_dir(spark, "export-rewritten"), partition_by=["file_name"], order=["line_no"])
    return out


def sanitize_field_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export records with special characters rewritten in keys only, values intact.

    Fails the job if two keys of one object become equal.
    """
    lines = read_table(spark, tables_dir, "export_lines").where(is_json_object(F.col("line")))
    rewritten = rewrite_json_keys(F.col("line"))
    return lines.select("file_name", "line_no",
                        check_unique_keys(F.col("line"), rewritten).alias("record"))


# --- the same results in SQL (DuckDB, tables registered as views under their names) ---

_OBJECT_LINES_SQL = """
l AS (SELECT file_name, line_no, line,
             CAST(regexp_extract(file_name, 'export-([0-9]{4})', 1) AS INTEGER) AS export_year,
             CASE WHEN json_valid(line) THEN line END AS lj
      FROM export_lines),
o AS (SELECT *, coalesce(json_type(lj) = 'OBJECT' AND regexp_matches(lj, '\\}\\s*$'), false) AS is_object
      FROM l)"""

MALFORMED_LINES_SQL = f"""
WITH {_OBJECT_LINES_SQL}
SELECT file_name, line_no, export_year,
       CASE WHEN regexp_matches(line, '^\\s*$') THEN 'blank' ELSE 'invalid_json' END AS reason,
       CAST(length(line) AS INTEGER) AS chars
FROM o WHERE NOT is_object"""

DUPLICATE_POSTINGS_SQL = f"""
WITH {_OBJECT_LINES_SQL},
k AS (SELECT export_year AS year, line, json_extract_string(lj, '$._id."$oid"') AS oid
      FROM o WHERE is_object AND json_type(lj, '$._id."$oid"') = 'VARCHAR')
SELECT oid, count(*) AS lines, CAST(count(DISTINCT year) AS INTEGER) AS years,
       min(year) AS first_year, max(year) AS last_year, count(DISTINCT line) = 1 AS identical
FROM k GROUP BY oid HAVING count(*) >= 2"""

SANITIZE_LINES_SQL = """
SELECT file_name, line_no, replace(replace(replace(line, '$', '_'), '-', '_'), '__', '_') AS line
FROM export_lines"""
