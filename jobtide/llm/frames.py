"""Helpers shared by the corpus operators: Arrow columns, array reuse, written tables.

``with_arrow_columns`` runs a plain Python function over slices of rows, so
that memory in a Python worker stays bounded however large a Spark batch is.
``bind`` evaluates an array expression once and hands it to a lambda; without
it, an expression named inside a higher-order function is evaluated again for
every element.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from jobtide.session import run_dir

SLICE_ROWS = 256
MAP_BITS = 1 << 23
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def utf8(column: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of a string column, without decoding them."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return column.cast(kind).to_pylist()


def with_arrow_columns(df: DataFrame, inputs: dict[str, str], ddl: str,
                       make: Callable[..., list], drop: tuple[str, ...] = ()) -> DataFrame:
    """Add the columns that ``ddl`` names, made by ``make`` from the ``inputs`` columns.

    ``inputs`` maps column names to the types they are read as; ``make`` gets
    one Arrow array for each and returns one array per new column.  Columns of
    ``df`` with one of the new names are replaced, whatever their case, and
    those in ``drop`` are left out.
    """
    new = StructType.fromDDL(ddl)
    gone = {f.name.lower() for f in new} | {c.lower() for c in drop}
    kept = [c for c in df.columns if c.lower() not in gone]
    source = df.select(*[F.col(f"`{c}`") for c in kept],
                       *[F.col(f"`{c}`").cast(kind).alias(f"__input{i}")
                         for i, (c, kind) in enumerate(inputs.items())])
    schema = StructType([source.schema[c] for c in kept] + list(new))
    arrow = [to_arrow_type(f.dataType) for f in new]

    def run(batches):
        for part in slices(batches):
            made = make(*part.columns[len(kept):])
            made = [m if isinstance(m, pa.Array) else pa.array(m, kind)
                    for m, kind in zip(made, arrow, strict=True)]
            yield pa.RecordBatch.from_arrays([*part.columns[:len(kept)], *made], names=schema.names)

    return source.mapInArrow(run, schema)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is evaluated once per row."""
    return F.transform(F.array(value), body)[0]


def paired(values: Column, distance: int, combine: Callable[[Column, Column], Column]) -> Column:
    """``combine(a[i], a[i + distance])`` for all i that have both; at most empty otherwise.

    Repeated with doubled distances, this hashes or compares windows in a few
    passes instead of cutting out each window.
    """
    return bind(values, lambda v: bind(F.greatest(F.size(v) - distance, F.lit(0)), lambda n: F.zip_with(
        F.slice(v, F.lit(1), n), F.slice(v, F.lit(1 + distance), n), lambda a, b: combine(a, b))))


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each query run in here as soon as it ends."""
    before = spark.conf.get(CLEANUP, None)
    spark.conf.set(CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(CLEANUP)
        else:
            spark.conf.set(CLEANUP, before)


def written(df: DataFrame, label: str, *more: DataFrame) -> DataFrame:
    """``df``, and ``more`` rows if any, written as Parquet in the shared work folder and read back.

    Later steps then read finished files instead of computing again, also
    after an executor is lost, and the shuffle files behind them can go.
    """
    spark: SparkSession = df.sparkSession
    path = run_dir(spark, label)
    with shuffles_removed(spark):
        for part in (df, *more):
            part.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def passing(df: DataFrame, label: str, *more: DataFrame) -> Iterator[DataFrame]:
    """Like ``written``, but the files go at the end; nothing that reads them may be left to run."""
    spark: SparkSession = df.sparkSession
    path = run_dir(spark, label)
    with shuffles_removed(spark):
        for part in (df, *more):
            part.write.mode("append").parquet(path)
    yield spark.read.schema(df.schema).parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def document(key: str, text: str) -> Column:
    """What tells a document from others and orders it: ``key``, nulls last, then a hash of ``text``.

    As a struct it is never null itself, so it can be joined on and compared.
    """
    return F.struct(F.col(key).isNull().alias("no_key"), F.col(key).alias("key"), F.xxhash64(F.col(text)).alias("hash"))


def parted(rows: DataFrame, hashed: Column, wanted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ``rows`` whose hash may be among ``wanted``, and those whose hash surely isn't.

    ``wanted`` has one column of hashes.  They are marked in a bit map, which
    stays small enough to send to every task however many there are, so neither
    part is shuffled.  A join with few of many long texts then moves only the
    first part; chance matches in it cost a little time and change nothing.
    """
    def place(value: Column) -> Column:
        return F.pmod(value, F.lit(MAP_BITS))

    bit = place(F.col("__bit"))
    marks = (wanted.toDF("__bit").where("__bit is not null").groupBy(F.shiftright(bit, 6).alias("__word"))
             .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int"))).alias("__bits")))
    marked = ((F.shiftright(place(hashed), 6) == F.col("__word"))
              & (F.getbit(F.col("__bits"), (place(hashed) % 64).cast("int")) == 1))
    return rows.join(F.broadcast(marks), marked, "left_semi"), rows.join(F.broadcast(marks), marked, "left_anti")


def with_spans(docs: DataFrame, spans: DataFrame, key: str, text: str) -> DataFrame:
    """Add ``__spans``: what the finished table ``spans`` holds for a document in ``doc``, or null."""
    found = spans.select(F.col("doc").alias("__doc"), F.col("spans").alias("__spans"))
    named, others = parted(docs, F.xxhash64(F.col(text)), found.select("__doc.hash"))
    return (named.join(found, document(key, text) == F.col("__doc"), "left").drop("__doc")
            .union(others.withColumn("__spans", F.lit(None).cast(found.schema["__spans"].dataType))))


def left_out(docs: DataFrame, gone: DataFrame, key: str, text: str) -> DataFrame:
    """``docs`` without those that ``gone`` names by key and hash of the text, in this order."""
    gone = written(gone.toDF("__key", "__hash").distinct(), "left-out")
    named, others = parted(docs, F.xxhash64(F.col(text)), gone.select("__hash"))
    same = F.col(key).eqNullSafe(F.col("__key")) & (F.xxhash64(F.col(text)) == F.col("__hash"))
    return named.join(gone, same, "left_anti").union(others)


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it was."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, upper, upper.lower()))
