"""Yearly export files: raw lines -> typed landing records.

An export is a file of JSON lines in extended JSON (``{"$date": ...}``,
``{"$numberLong": ...}``).  The stored ``export_lines`` table holds each line
with its file name and position.  Readers here parse lines with a declared
schema, so drift between years (fields added, dropped or reshaped) gives
NULLs instead of failed jobs, and Spark parses only the fields that are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobtide.functions.json import (check_unique_keys, is_blank, is_json_object, rewrite_json_keys,
                                    variant_or_null)
from jobtide.functions.text import sanitize_name, sanitize_text
from jobtide.schemas import (HISTORIC_DECLARED_FIELDS, HISTORIC_LANDING_FIELDS,
                             HISTORIC_RAW_DDL, ddl_of)
from jobtide.session import run_dir


def export_year(file_name: Column) -> Column:
    """The four digits after 'export-' in an export file name."""
    return F.regexp_extract(file_name, r"export-([0-9]{4})", 1).try_cast("int")


def renamed_type(dtype: T.DataType) -> T.DataType:
    """``dtype`` with '$' and '-' rewritten in field names at every depth.

    Raises ``ValueError`` when two fields of one struct would get the same name.
    """
    if isinstance(dtype, T.StructType):
        fields, seen = [], {}
        for f in dtype.fields:
            new = sanitize_name(f.name)
            if new in seen:
                raise ValueError(f"field name collision after rewriting: "
                                 f"{seen[new]!r} and {f.name!r} both become {new!r}")
            seen[new] = f.name
            fields.append(T.StructField(new, renamed_type(f.dataType), f.nullable))
        return T.StructType(fields)
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(renamed_type(dtype.elementType), dtype.containsNull)
    if isinstance(dtype, T.MapType):
        return T.MapType(dtype.keyType, renamed_type(dtype.valueType), dtype.valueContainsNull)
    return dtype


def _any_leaves(dtype: T.DataType) -> T.DataType:
    """``dtype`` with VARIANT in place of text, to see what kind of value was given."""
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, _any_leaves(f.dataType)) for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_any_leaves(dtype.elementType))
    return T.VariantType()


def _texts(c: Column, dtype: T.DataType) -> Column:
    """``c`` as ``dtype``, from a value read with :func:`_any_leaves`; only JSON strings are text."""
    if isinstance(dtype, T.StructType):
        return F.when(c.isNotNull(), F.struct(*[_texts(c.getField(f.name), f.dataType).alias(f.name)
                                                for f in dtype.fields]))
    if isinstance(dtype, T.ArrayType):
        return F.transform(c, lambda x: _texts(x, dtype.elementType))
    return F.when(F.schema_of_variant(c) == "STRING", c.cast("string"))


def raw_schema() -> T.StructType:
    return T.StructType.fromDDL(HISTORIC_RAW_DDL)


def with_line_ids(lines: DataFrame) -> DataFrame:
    """``lines`` with a landing ``id`` from the line position, unique within an export year.

    It is the line number where a year has one file.  Where it has several,
    their lines take turns, so that ids still follow the line numbers.  The
    files are ranked in a small written table, whose size Spark knows when it
    plans the join.
    """
    spark = lines.sparkSession
    year = Window.partitionBy(export_year(F.col("file_name")))
    files = (lines.select("file_name").distinct()
             .select("file_name", (F.row_number().over(year.orderBy("file_name")) - 1).alias("__rank"),
                     F.count(F.lit(1)).over(year).alias("__files")))
    path = run_dir(spark, "export-files")
    files.write.parquet(path)
    ranked = spark.read.parquet(path).withColumnRenamed("file_name", "__name")
    return (lines.join(ranked, F.col("file_name").eqNullSafe(F.col("__name")))
            .withColumn("id", F.when(F.col("__files") == 1, F.col("line_no"))
                        .otherwise(F.col("line_no") * F.col("__files") + F.col("__rank")).cast("bigint"))
            .drop("__name", "__rank", "__files"))


def parse_landing(lines: DataFrame, rewrite_lines: bool = False) -> DataFrame:
    """Landing rows from export lines.

    Blank lines give no row; a line that is not a JSON object gives a row
    whose fields are all NULL, and so does a field of another shape.  Field
    names are rewritten at every depth ('$' and '-' to '_', one pass of '__'
    to '_'), values are not; the job fails if two names of one object become
    equal.  With ``rewrite_lines`` the whole line is rewritten, values included
    (a character-level rewrite of the raw text).

    Returns ``id``, the landing fields and ``export_year``, plus ``file_name``
    and ``line_no`` for tracing.
    """
    renamed = renamed_type(raw_schema())
    read_as = T.StructType([f if f.name == "contact" else T.StructField(f.name, _any_leaves(f.dataType))
                            for f in renamed.fields])
    kept = with_line_ids(lines.where(~is_blank(F.col("line"))))
    text = sanitize_text(F.col("line")) if rewrite_lines else F.col("line")
    # each step is a column of its own, so that none is computed twice
    out = (kept.select("file_name", "line_no", "id", export_year(F.col("file_name")).alias("export_year"),
                       text.alias("__text"))
           .withColumn("__text", F.when(is_json_object(F.col("__text")), F.col("__text"))))
    if not rewrite_lines:
        out = (out.withColumn("__named", rewrite_json_keys(F.col("__text")))
               .withColumn("__text", check_unique_keys(F.col("__text"), F.col("__named"))))
    out = out.withColumn("r", F.from_json("__text", read_as))
    fields = [(F.col("r.contact") if f.name == "contact" else _texts(F.col("r").getField(f.name), f.dataType))
              .alias(f.name if f.name != "dateCreated" else "posted_date") for f in renamed.fields]
    return out.select("file_name", "line_no", "id", *fields, "export_year")


def landing_columns(df: DataFrame) -> DataFrame:
    """The landing table's columns, in order."""
    return df.select("id", *HISTORIC_LANDING_FIELDS, "export_year")


def parse_declared(lines: DataFrame) -> DataFrame:
    """Export lines read with the declared 23-field schema.

    Eight text fields hold their string value (other JSON values as their
    text); fifteen semi-structured fields hold the JSON value as a VARIANT,
    original field names included.  JSON null and absent fields give NULL;
    a line that is not a JSON object gives a row of NULLs; blank lines none.
    """
    kept = lines.where(~is_blank(F.col("line")))
    parsed = F.when(is_json_object(F.col("line")),
                    F.from_json(F.col("line"), ddl_of(HISTORIC_DECLARED_FIELDS)))
    out = kept.select(export_year(F.col("file_name")).alias("export_year"), parsed.alias("r"))
    cols = []
    for name, kind in HISTORIC_DECLARED_FIELDS:
        c = F.col("r").getField(name)
        cols.append((variant_or_null(c) if kind == "VARIANT" else c).alias(name))
    return out.select("export_year", *cols)


def land_raw_lines(lines: DataFrame, path: str, rewrite: bool = False) -> str:
    """Write export lines back out as text files, one folder per export file.

    Lines keep their order within a file.  With ``rewrite`` they are first
    rewritten by :func:`jobtide.functions.text.sanitize_text`.
    """
    from jobtide.sinks.files import write_lines

    out = lines.select("file_name", "line_no",
                       (sanitize_text(F.col("line")) if rewrite else F.col("line")).alias("line"))
    return write_lines(out, path, partition_by=["file_name"], order=["line_no"])


def read_inferred(spark: SparkSession, raw_path: str) -> DataFrame:
    """Read landed export files with a schema inferred from all of their lines.

    Every line is sampled, so the schema covers every year's drift; lines
    that do not parse appear in ``_corrupt_record``.
    """
    return (spark.read.option("samplingRatio", 1.0)
            .option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", "_corrupt_record")
            .json(raw_path))
