"""Spread indivisible groups of documents over shards of nearly equal bytes.

Largest-differencing (Karmarkar-Karp): every partial division is a list of
shard sums.  The two divisions with the largest spread are combined again and
again, the fullest shard of one with the emptiest of the other, until one
division is left.  Each task does this for its own groups; what remains of a
task is one list of sums, and the driver combines those lists by the same
rule.  They number tasks x shards, however many documents there are.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from jobtide.llm.frames import written


def difference(divisions: list, shards: int) -> np.ndarray:
    """Combine all divisions; row i says which final place each place of division i gets.

    A division is an array of ``shards`` sums in descending order, or one
    number: a single group's bytes, in place 0.
    """
    n = len(divisions)
    sizes = [(int(d) if np.isscalar(d) else int(d[0] - d[-1])) for d in divisions]
    heap = [(-s, i) for i, s in enumerate(sizes)]
    heapq.heapify(heap)
    sums = dict(enumerate(divisions))
    children, orders = [], np.empty((max(n - 1, 0), shards), dtype=np.int16)

    def full(d):
        if np.isscalar(d):
            wide = np.zeros(shards, dtype=np.int64)
            wide[0] = d
            return wide
        return d

    for step in range(n - 1):
        _, a = heapq.heappop(heap)
        _, b = heapq.heappop(heap)
        both = full(sums.pop(a)) + full(sums.pop(b))[::-1]
        order = np.argsort(-both, kind="stable")
        both = both[order]
        orders[step] = order
        children.append((a, b))
        sums[n + step] = both - both[-1]
        heapq.heappush(heap, (int(both[-1] - both[0]), n + step))
    places = np.empty((2 * n - 1 if n else 0, shards), dtype=np.int16)
    if n:
        places[-1] = np.arange(shards)
    for step in range(n - 2, -1, -1):
        a, b = children[step]
        places[a, orders[step]] = places[n + step]
        places[b, shards - 1 - orders[step]] = places[n + step]
    return places[:n]


def divide_groups(groups: DataFrame, size: str, shards: int) -> DataFrame:
    """Add ``shard`` to a table of groups, one row each, so that the sums of ``size`` are close.

    A group larger than an even share makes its shard that large; the others
    are evened out below it.
    """
    spark = groups.sparkSession
    schema = StructType([*groups.schema, StructField("__task", IntegerType()), StructField("__place", IntegerType())])

    def run(batches):
        table = pa.Table.from_batches(list(batches)) if (batches := [*batches]) else None
        if table is None or not table.num_rows:
            return
        places = difference(table.column(size).to_pylist(), shards)[:, 0].astype(np.int32)
        task = np.full(len(places), TaskContext.get().partitionId(), dtype=np.int32)
        table = table.append_column("__task", pa.array(task)).append_column("__place", pa.array(places))
        yield from table.to_batches(max_chunksize=10_000)

    placed = written(groups.mapInArrow(run, schema), "shard-groups")
    sums = placed.groupBy("__task", "__place").agg(F.sum(size).alias("bytes")).collect()
    tasks = sorted({r["__task"] for r in sums})
    rows = np.zeros((len(tasks), shards), dtype=np.int64)
    for r in sums:
        rows[tasks.index(r["__task"]), r["__place"]] = r["bytes"]
    orders = np.argsort(-rows, axis=1, kind="stable")
    final = difference([row[order] for row, order in zip(rows, orders, strict=True)], shards)
    table = [(task, int(place), int(final[i, rank]))
             for i, task in enumerate(tasks) for rank, place in enumerate(orders[i])]
    lookup = spark.createDataFrame(table, "__task int, __place int, shard int")
    return placed.join(F.broadcast(lookup), ["__task", "__place"]).drop("__task", "__place")


def number_within(rows: DataFrame, group: str, key: list[str], out: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps, no task holding a whole group.

    Rows are dealt by a hash of ``key`` within their group; each part is
    numbered by itself, after the rows that the parts before it hold.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.withColumn("__part", F.pmod(F.xxhash64(*key), F.lit(parts)).cast("int"))
    counts = dealt.groupBy(group, "__part").agg(F.count("*").alias("__n"))
    before = Window.partitionBy(group).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(group, "__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"))
    own = F.row_number().over(Window.partitionBy(group, "__part").orderBy(*key))
    return (dealt.withColumn("__own", own).join(starts, [group, "__part"])
            .withColumn(out, F.col("__start") + F.col("__own") - 1).drop("__part", "__own", "__start"))


def balanced_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text",
                    overhead: int = 16) -> DataFrame:
    """Shard and slot of every document; equal texts share a shard.

    Returns ``key``, ``size`` (UTF-8 bytes plus ``overhead``), ``text_crc32``,
    ``shard`` and ``slot``, the document's gapless position in its shard.  A
    null text counts as empty.  Repeated rows each get a slot of their own.
    """
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    sized = docs.select(F.col(key), (F.octet_length(whole).cast("long") + overhead).alias("size"),
                        F.crc32(whole.cast("binary")).alias("text_crc32"), F.xxhash64(whole).alias("__hash"))
    same = ["__hash", "text_crc32", "size"]
    groups = sized.groupBy(*same).agg(F.sum("size").alias("__bytes"))
    shard = divide_groups(groups, "__bytes", shards).select(*same, "shard")
    return number_within(sized.join(shard, same).drop("__hash"), "shard", [key, "text_crc32"], "slot")
