"""The layout of JSON records: every field path with the kinds of its values, and columns made from it.

Records are parsed to VARIANT and taken apart level by level, objects into
fields and arrays into elements, until only plain values are left.  Each level
is written once and leaves one short row per value; only objects and arrays go
on to the next.  Counts of kinds are sums, so layouts of days or years can be
added up, and the type of a field follows from its counts alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.functions.convert import try_iso_timestamp
from jobtide.session import settings
from jobtide.sinks.files import stored

KINDS = ["RECORD", "BOOLEAN", "INTEGER", "LONG_INTEGER", "FLOAT", "TIMESTAMP", "STRING"]
# else a stored 1 may come back as 1.0 because of other values beside it
AS_WRITTEN = {"spark__sql__variant__inferShreddingSchema": "false"}
INSTANT = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)$"


def kind_of(value: Column) -> Column:
    """One of ``KINDS``, or ARRAY or NULL.

    INTEGER fits 64 bits, LONG_INTEGER is longer, and FLOAT was written with a
    fraction or an exponent.  TIMESTAMP is valid ISO text with seconds and a zone.
    """
    shape = F.schema_of_variant(value)
    text = F.try_variant_get(value, "$", "string")
    return (F.when(shape.startswith("OBJECT"), "RECORD").when(shape.startswith("ARRAY"), "ARRAY")
            .when(shape == "VOID", "NULL").when(shape == "BOOLEAN", "BOOLEAN").when(shape == "BIGINT", "INTEGER")
            .when(shape.rlike(r"^DECIMAL\((19|[23]\d),0\)"), "LONG_INTEGER").when(shape != "STRING", "FLOAT")
            .when(text.rlike(INSTANT) & try_iso_timestamp(text).isNotNull(), "TIMESTAMP").otherwise("STRING"))


def json_values(records: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """One row per value inside the objects in the VARIANT column ``value``, at any depth.

    ``path`` has the field names from the record down.  An array's elements are
    values of its field, ``arrays`` deep.  ``kind`` says what the value is.
    """
    spark: SparkSession = records.sparkSession
    level = (records.where(F.schema_of_variant(value).startswith("OBJECT"))
             .select(*keys, F.expr("cast(array() as array<string>)").alias("path"), F.lit(0).alias("arrays"),
                     F.col(value).alias("nested")))
    found = []
    while True:
        inside = level.lateralJoin(spark.tvf.variant_explode(F.col("nested").outer()))
        is_field = F.col("key").isNotNull()
        inside = inside.select(
            *keys, F.when(is_field, F.array_append("path", F.col("key"))).otherwise(F.col("path")).alias("path"),
            F.when(is_field, 0).otherwise(F.col("arrays") + 1).alias("arrays"),
            kind_of(F.col("value")).alias("kind"), "value")
        nested = F.when(F.col("kind").isin("RECORD", "ARRAY"), F.col("value"))
        with settings(spark, **AS_WRITTEN):
            found.append(stored(inside.withColumn("nested", nested).drop("value"), f"json-level-{len(found)}"))
        level = found[-1].where(F.col("nested").isNotNull())
        if level.isEmpty():
            break
    rows = found[0].drop("nested")
    for more in found[1:]:
        rows = rows.unionByName(more.drop("nested"))
    return rows


def layout(records: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per ``keys`` and ``path``: the number of values of each kind, and ``arrays``, how deep arrays go.

    Nulls and arrays count as no values; a path with nothing else is left out.
    """
    counts = [F.count_if(F.col("kind") == k).alias(k) for k in KINDS]
    return (json_values(records, keys, value).groupBy(*keys, "path").agg(*counts, F.max("arrays").alias("arrays"))
            .where(filled() > 0))


def add_up(layouts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Layouts of parts as one layout per ``keys``."""
    return layouts.groupBy(*keys, "path").agg(*[F.sum(k).alias(k) for k in KINDS], F.max("arrays").alias("arrays"))


def filled() -> Column:
    """The number of values of a path."""
    return sum((F.col(k) for k in KINDS[1:]), F.col(KINDS[0]))


def common_type() -> Column:
    """The first type that fits all values of a path; STRING fits any."""
    numbers = F.col("INTEGER") + F.col("LONG_INTEGER") + F.col("FLOAT")
    return (F.when(F.col("RECORD") == filled(), "RECORD").when(F.col("BOOLEAN") == filled(), "BOOLEAN")
            .when(F.col("INTEGER") == filled(), "INTEGER").when(numbers == filled(), "FLOAT")
            .when(F.col("TIMESTAMP") == filled(), "TIMESTAMP").otherwise("STRING"))


@dataclass
class Field:
    """A field with its type, how deep it is in arrays, and the fields inside it."""

    type: str = "RECORD"
    arrays: int = 0
    inside: dict[str, Field] = field(default_factory=dict)


def field_tree(rows: Sequence) -> Field:
    """The fields of rows with ``path``, ``type`` and ``arrays``, as a tree below one record."""
    top = Field()
    for row in sorted(rows, key=lambda r: r["path"]):
        at = top
        for name in row["path"][:-1]:
            at = at.inside[name]
        at.inside[row["path"][-1]] = Field(row["type"], row["arrays"])
    return top


def _inside(value: Column, name: str) -> Column:
    for quote in "'\"":
        if quote not in name:
            return F.try_variant_get(value, f"$[{quote}{name}{quote}]", "variant")
    return F.try_variant_get(value, "$", "map<string,variant>")[name]


def _elements(value: Column, deep: int) -> Column:
    """The elements of arrays up to ``deep`` levels; another value is its own only element."""
    listed = F.coalesce(F.try_variant_get(value, "$", "array<variant>"), F.array(value))
    return listed if deep == 1 else F.flatten(F.transform(listed, lambda v: _elements(v, deep - 1)))


def typed(value: Column, of: Field) -> Column:
    """A VARIANT value as a column of its field's type, null where it is JSON null."""
    if of.arrays:
        some = value.isNotNull() & ~F.is_variant_null(value)
        return F.when(some, F.transform(_elements(value, of.arrays), lambda v: typed(v, Field(of.type, 0, of.inside))))
    if of.type == "RECORD":
        fields = [typed(_inside(value, name), f).alias(name) for name, f in of.inside.items()]
        made = F.struct(*fields) if fields else F.expr("named_struct('_', cast(null as boolean))")
        return F.when(value.isNotNull() & ~F.is_variant_null(value), made)
    text = F.try_variant_get(value, "$", "string")
    if of.type == "TIMESTAMP":
        return try_iso_timestamp(text)
    kinds = {"BOOLEAN": "boolean", "INTEGER": "bigint", "FLOAT": "double"}
    return text if of.type == "STRING" else F.try_variant_get(value, "$", kinds[of.type])


def exact_type(rows: Sequence, path: tuple = (), arrays: int = 0) -> str:
    """The Spark type that keeps every value at a place of the records as it is.

    ``rows`` have ``path``, ``arrays`` and the counts of kinds at that place,
    ARRAY among them.  Where kinds differ, the type is VARIANT.
    """
    here = next((r for r in rows if tuple(r["path"]) == path and r["arrays"] == arrays), None)
    kinds = {"STRING" if k == "TIMESTAMP" else k for k in [*KINDS, "ARRAY"] if here and here[k]} if path else {"RECORD"}
    if kinds == {"ARRAY"}:
        return f"array<{exact_type(rows, path, arrays + 1)}>"
    if kinds == {"RECORD"}:
        names = sorted({r["path"][len(path)] for r in rows if len(r["path"]) > len(path) and tuple(r["path"][:len(path)]) == path})
        inside = [f"`{n.replace('`', '``')}`: {exact_type(rows, (*path, n))}" for n in names]
        return f"struct<{', '.join(inside)}>" if inside else "variant"
    simple = {"BOOLEAN": "boolean", "INTEGER": "bigint", "LONG_INTEGER": "decimal(38,0)", "FLOAT": "double",
              "STRING": "string"}
    return simple[kinds.pop()] if len(kinds) == 1 else "variant"
