"""Remove every byte of a string that the corpus already held further ahead.

Two texts that share ``length`` bytes share the smallest hash of the short
grams inside them.  So the starts of all strings are gathered in runs with one
smallest gram, their anchor; equal strings have equal anchors at equal places.  Anchors that
occur once are done with.  Among the others, runs with the same bytes are
settled whole: all but the first are repeats.  Only where runs with one anchor
differ, at the edges of shared passages, are strings compared start by start.
No step gathers the rows of a passage, and all groups shrink before a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.llm.frames import document, parted, passing, utf8, with_arrow_columns, with_spans, written

GRAM = 44
PARTS = 4  # runs and strings are joined in so many parts, which takes as much less disk at a time
FACTOR = np.uint64(0x9E3779B97F4A7C15)
RUN = pa.struct([("anchor", pa.int64()), ("bytes", pa.int64()), ("first", pa.int32()), ("last", pa.int32())])


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * FACTOR
    return values ^ (values >> np.uint64(29))


def _joined(left: np.ndarray, right: np.ndarray, distance: int) -> np.ndarray:
    """Hashes of strings and of those ``distance`` bytes on, as hashes of both together."""
    n = min(len(left), len(right) - distance)
    return _mix(left[:n]) + right[distance:distance + n]


def string_hashes(text: bytes, lengths: tuple[int, ...]) -> list[np.ndarray]:
    """For each of ``lengths``, the hashes of all strings of that many bytes in ``text``."""
    powers = [np.frombuffer(text, dtype=np.uint8).astype(np.uint64) * FACTOR]
    while 2 << len(powers) - 1 <= max(lengths):
        powers.append(_joined(powers[-1], powers[-1], 1 << len(powers) - 1))
    found = []
    for length in lengths:
        whole, done = None, 0
        for k in reversed(range(len(powers))):
            if length >> k & 1:
                whole = powers[k] if whole is None else _joined(whole, powers[k], done)
                done += 1 << k
        found.append(_mix(whole))
    return found


def lowest(values: np.ndarray, span: int) -> np.ndarray:
    """The smallest of every ``span`` neighbouring values."""
    reach = 1
    while 2 * reach <= span:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:len(values) - (span - reach)], values[span - reach:])


def runs(text: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Runs of string starts with one anchor: anchors, hashes of their bytes, first and last starts."""
    if len(text) < length:
        return tuple(np.empty(0, dtype=t) for t in (np.int64, np.int64, np.int32, np.int32))
    grams, strings = string_hashes(text, (GRAM, length))
    anchors = lowest(grams, length - GRAM + 1)
    passed = (anchors[1:] != anchors[:-1]) | (grams[:len(anchors) - 1] == anchors[:-1])  # the anchor's place is new
    first = np.flatnonzero(np.concatenate([[True], passed]))
    last = np.concatenate([first[1:], [len(anchors)]]) - 1
    whole = _mix(_mix(strings[first]) + strings[last] + (last - first).astype(np.uint64))
    return anchors[first].view(np.int64), whole.view(np.int64), first.astype(np.int32), last.astype(np.int32)


def _structs(found: list[tuple], kind: pa.DataType) -> pa.Array:
    """A list column of structs from one tuple of arrays per row."""
    offsets = pa.array(np.cumsum([0, *[len(f[0]) for f in found]]), pa.int32())
    columns = [pa.array(np.concatenate([f[i] for f in found]), kind[i].type) for i in range(kind.num_fields)]
    return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(columns, fields=list(kind)))


def _cut(text: bytes, spans: list[dict], length: int) -> tuple[bytes, int, int]:
    """The text without all strings that start in ``spans``, the bytes removed and in how many places."""
    edges = np.zeros(len(text) + 1, dtype=np.int32)
    np.add.at(edges, [s["first"] for s in spans], 1)
    np.add.at(edges, [s["last"] + length for s in spans], -1)
    gone = np.cumsum(edges[:-1]) > 0
    places = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
    return np.frombuffer(text, dtype=np.uint8)[~gone].tobytes(), int(gone.sum()), places


def _by_parts(table: DataFrame, column: str, join: Callable[[DataFrame], DataFrame]) -> list[DataFrame]:
    """``join`` of the rows of ``table``, dealt by the hash in ``column``, to be made one after another."""
    return [join(table.where(F.pmod(column, F.lit(PARTS)) == part)) for part in range(PARTS)]


def later_strings(strings: DataFrame) -> DataFrame:
    """``doc``, ``first`` and ``last`` of every string that also starts earlier.

    The strings are moved once and sorted, so one that starts earlier is the row
    before.  A window would hold all rows of a common string in memory; here it is
    one row.
    """
    ordered = (strings.repartition("string").sortWithinPartitions("string", "doc", "first")
               .select("doc", "first", F.col("first").alias("last"), "string", F.xxhash64("doc", "first").alias("place")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = np.zeros((2, 0), dtype=np.int64)
        for batch in batches:
            rows = np.hstack([before, np.stack([batch.column(c).to_numpy() for c in ("string", "place")])])
            again = (rows[0, 1:] == rows[0, :-1]) & (rows[1, 1:] != rows[1, :-1])  # a repeated row has the same place
            again = np.concatenate([np.zeros(batch.num_rows - len(again), dtype=bool), again])
            before = rows[:, -1:]
            yield batch.select(["doc", "first", "last"]).filter(pa.array(again))

    return ordered.mapInArrow(run, ordered.select("doc", "first", "last").schema)


def joined_spans(spans: Column) -> Column:
    """Sorted ``spans``, which are apart or equal, with those that follow each other without a gap made one."""
    opening = F.filter(spans, lambda s, i: F.coalesce(F.get(spans, i - 1)["last"] + 1 < s["first"], F.lit(True)))
    closing = F.filter(spans, lambda s, i: F.coalesce(F.get(spans, i + 1)["first"] > s["last"] + 1, F.lit(True)))
    return F.zip_with(opening, closing, lambda a, b: F.struct(a["first"].alias("first"), b["last"].alias("last")))


def repeated_starts(docs: DataFrame, key: str, text: str, length: int) -> DataFrame:
    """Per document with repeats: ``doc`` and ``spans``, the starts of strings that also start earlier."""
    texts = docs.select(document(key, text).alias("doc"), F.col(text).alias("whole"))
    ddl = "runs array<struct<anchor: bigint, bytes: bigint, first: int, last: int>>"
    cut = with_arrow_columns(texts, {"whole": "string"}, ddl,
                             lambda t: [_structs([runs(x or b"", length) for x in utf8(t)], RUN)], drop=("whole",))
    at = F.struct("doc", "first")

    def recurring(found: DataFrame) -> DataFrame:
        again = found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
        return found.join(again, "anchor")

    def strings(whole: pa.Array, spans: pa.Array) -> list:
        rows = []
        for t, s in zip(utf8(whole), spans.to_pylist(), strict=True):
            starts = np.unique(np.concatenate([np.arange(x["first"], x["last"] + 1) for x in s]))
            rows.append((string_hashes(t, (length,))[0][starts].view(np.int64), starts.astype(np.int32)))
        return [_structs(rows, pa.struct([("string", pa.int64()), ("first", pa.int32())]))]

    with ExitStack() as steps:  # what is stored in here goes once the starts are known
        with passing(cut.select("doc", F.inline("runs")), "string-runs") as found:
            part, *more = _by_parts(found, "anchor", recurring)
            shared = steps.enter_context(passing(part, "shared-runs", *more))
        origins = steps.enter_context(passing(
            shared.groupBy("anchor", "bytes").agg(F.min(F.struct("doc", "first", "last")).alias("origin"),
                                                  F.count("*").alias("n")), "run-origins"))
        settled = (shared.join(origins.where("n > 1").select("anchor", "bytes", "origin"), ["anchor", "bytes"])
                   .where(at > F.struct("origin.doc", "origin.first")).select("doc", "first", "last"))

        several = origins.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
        open_runs = steps.enter_context(passing(
            origins.join(several, "anchor").select("origin.*")
            .groupBy("doc").agg(F.collect_list(F.struct("first", "last")).alias("spans")), "open-runs"))
        named, _ = parted(texts, F.col("doc.hash"), open_runs.select("doc.hash"))
        edges = with_arrow_columns(
            named.join(open_runs, "doc"), {"whole": "string", "spans": "array<struct<first: int, last: int>>"},
            "strings array<struct<string: bigint, first: int>>", strings, drop=("whole", "spans"))
        with passing(edges.select("doc", F.inline("strings")), "edge-strings") as single:
            part, *more = _by_parts(single, "string", later_strings)
            repeated = steps.enter_context(passing(part, "later-strings", *more))
        found = (settled.unionByName(repeated).groupBy("doc")
                 .agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("spans")))
        return written(found.select("doc", joined_spans(F.col("spans")).alias("spans")), "repeats")


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 100) -> DataFrame:
    """Add ``kept`` (the bytes left), ``n_bytes``, ``n_removed`` and ``n_spans``; ``text`` is left out.

    A byte goes if it lies in a string of ``length`` UTF-8 bytes that also
    starts earlier: in a document with a smaller ``key``, or before in the same
    one, overlapping or not.  Documents without a key come last, and a hash of
    the text orders texts under one key.  A null text counts as empty.  Rows with
    the same key and text are no repeats of each other.
    """
    marked = with_spans(docs, repeated_starts(docs, key, text, length), key, text)

    def cut(whole: pa.Array, gone: pa.Array) -> list:
        rows = [_cut(t, s, length) if t and s else (t or b"", 0, 0)
                for t, s in zip(utf8(whole), gone.to_pylist(), strict=True)]
        sizes = [len(t or b"") for t in utf8(whole)]
        return [[r[0] for r in rows], sizes, [r[1] for r in rows], [r[2] for r in rows]]

    return with_arrow_columns(marked, {text: "string", "__spans": "array<struct<first: int, last: int>>"},
                              "kept binary, n_bytes bigint, n_removed bigint, n_spans bigint", cut,
                              drop=(text, "__spans"))
