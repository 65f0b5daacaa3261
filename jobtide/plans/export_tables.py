"""Typed tables from raw export records, whatever their fields look like from year to year.

* :func:`load_exports` keeps all years in one table under one schema that is
  merged from every record.  A field has the type its values share; where their
  kind differs, it stays VARIANT, so no value changes because of another.
* :func:`typed_records` takes chosen fields to real types, whichever wrapper or
  notation they came in, and counts what fails while it writes.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from jobtide.functions.convert import from_epoch_millis, try_iso_timestamp
from jobtide.functions.json import is_json_object, unwrapped, without_null_fields
from jobtide.operators.json_layout import AS_WRITTEN, INSTANT, KINDS, exact_type, json_values
from jobtide.session import run_dir, settings
from jobtide.sinks.files import replace_table, stored
from jobtide.sinks.versioned import VersionedTable
from jobtide.sources.tables import read_table

FILE, LINE = "_file_name", "_line_no"
JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
WHOLE_NUMBER = r"^-?(0|[1-9][0-9]*)$"

EXPORT_COLUMNS = {
    "source_no": ("idInSource", "BIGINT"), "created": ("dateCreated", "TIMESTAMP"),
    "expired": ("dateExpired", "TIMESTAMP"), "scraped": ("dateScraped", "TIMESTAMP"),
    "salary_value": ("salary.value", "DOUBLE"), "score": ("score", "DOUBLE")}


def records_of(lines: DataFrame) -> DataFrame:
    """``file_name``, ``line_no`` and the parsed ``record`` of the lines that are JSON objects."""
    return (lines.where(is_json_object(F.col("line")))
            .select("file_name", "line_no", F.try_parse_json("line").alias("record")).where("record is not null"))


def records_in(table: DataFrame) -> DataFrame:
    """Rows of an exports table as ``file_name``, ``line_no`` and ``record``, JSON text without null fields."""
    fields = [F.col(f"`{c.replace('`', '``')}`") for c in table.columns if c not in (FILE, LINE)]
    text = F.to_json(F.struct(*fields)) if fields else F.lit("{}")
    return table.select(F.col(FILE).alias("file_name"), F.col(LINE).alias("line_no"),
                        without_null_fields(text).alias("record"))


def load_exports(lines: DataFrame, table: VersionedTable) -> DataFrame:
    """Load export lines into ``table``, one column per top-level field; returns all of its records.

    Files that are loaded again replace their rows; others stay, under a schema
    that covers them too.  So years can be loaded together or one after the
    other.  Fields whose kind differs between records are listed in
    ``<table>/_drift`` with the number of values of each kind.
    """
    spark = lines.sparkSession
    # names that differ only in case are different fields, and of equal names in an object the last counts
    with settings(spark, spark__sql__caseSensitive="true", spark__sql__variant__allowDuplicateKeys="true",
                  **AS_WRITTEN):
        records = records_of(lines)
        if table.current_path():
            others = records_in(table.read()).join(lines.select("file_name").distinct(), "file_name", "left_anti")
            records = records.unionByName(others.withColumn("record", F.parse_json("record")))
        records = stored(records, "export-records")
        kinds = [*KINDS, "ARRAY"]
        places = stored(json_values(records, [], "record").groupBy("path", "arrays")
                        .agg(*[F.count_if(F.col("kind") == k).alias(k) for k in kinds]), "export-places")
        several = sum((F.col(k) > 0).cast("int") for k in kinds) > 1
        replace_table(places.where(several), f"{table.root}/_drift")
        shape = exact_type(places.collect())  # a row per field
        fields = [] if shape == "variant" else [F.try_variant_get("record", "$", shape).alias("r")]
        table.publish(records.select(F.col("file_name").alias(FILE), F.col("line_no").alias(LINE), *fields)
                      .select(FILE, LINE, *["r.*" for _ in fields]))
        return stored(records_in(table.read()), "export-records")


def historic_drift_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All yearly exports in one table that loses no field or value to drift between the years."""
    return load_exports(read_table(spark, tables_dir, "export_lines"),
                        VersionedTable(spark, run_dir(spark, "exports")))


def converted(value: Column, to: str) -> Column:
    """An unwrapped VARIANT value as BIGINT, DOUBLE, TIMESTAMP or STRING; null if it isn't one."""
    shape, text = F.schema_of_variant(value), F.try_variant_get(value, "$", "string")
    is_text = shape == "STRING"
    whole = F.when((shape == "BIGINT") | (is_text & text.rlike(WHOLE_NUMBER)), text.try_cast("bigint"))
    if to == "BIGINT":
        return whole
    if to == "DOUBLE":
        return F.when(shape.rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)") | (is_text & text.rlike(JSON_NUMBER)),
                      text.try_cast("double"))
    if to == "TIMESTAMP":
        return F.coalesce(from_epoch_millis(whole), F.when(is_text & text.rlike(INSTANT), try_iso_timestamp(text)))
    if to == "STRING":
        return F.when(~shape.rlike("^(OBJECT|ARRAY)"), text)
    raise ValueError(f"no conversion to {to}")


def with_fields(records: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Put ``fields`` of ``record`` (names joined by dots) in its place, as VARIANT columns without wrappers.

    Values are taken in one step and unwrapped in the next, so each is unwrapped
    once, the record too, however many fields are wanted from it.
    """
    taken = records.withColumn("record", unwrapped(F.col("record")))
    source, paths = dict.fromkeys(fields, "record"), {name: field.split(".") for name, field in fields.items()}
    while paths:
        taken = taken.withColumns({n: F.try_variant_get(F.col(source[n]), f'$["{parts[0]}"]', "variant")
                                   for n, parts in paths.items()})
        taken = taken.withColumns({n: unwrapped(F.col(n)) for n in paths})
        source, paths = {n: n for n in paths}, {n: parts[1:] for n, parts in paths.items() if parts[1:]}
    return taken.drop("record")


def typed_records(records: DataFrame, columns: Mapping[str, tuple[str, str]], path: str) -> tuple[DataFrame, dict]:
    """Write chosen fields of ``record`` as typed columns to ``path``; returns the table and failures per column.

    ``columns`` has a field (names joined by dots) and a type per column.  An
    absent or null field gives null.  A value that doesn't fit gives null, too,
    and puts the column's name in ``failed``.  Failures are counted by the write.
    """
    others = [c for c in records.columns if c != "record"]
    taken = with_fields(records, {f"__{name}": field for name, (field, _) in columns.items()})
    results = {name: converted(F.col(f"__{name}"), to) for name, (_, to) in columns.items()}
    taken = taken.select("*", *[v.alias(n) for n, v in results.items()])
    there = {n: F.col(f"__{n}").isNotNull() & ~F.is_variant_null(F.col(f"__{n}")) for n in columns}
    failed = F.array_compact(F.array(*[F.when(there[n] & F.col(n).isNull(), F.lit(n)) for n in columns]))
    seen = Observation()
    (taken.select(*others, *columns, failed.alias("failed"))
     .observe(seen, *[F.count_if(F.array_contains("failed", n)).alias(n) for n in columns])
     .write.mode("overwrite").parquet(path))
    return records.sparkSession.read.parquet(path), seen.get


def export_typed_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export records with their numbers and dates as real types, and what failed to convert."""
    return typed_records(records_of(read_table(spark, tables_dir, "export_lines")), EXPORT_COLUMNS,
                         run_dir(spark, "export-typed"))[0]
