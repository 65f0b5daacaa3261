"""Groups of texts whose word shingles overlap almost wholly, found exactly.

Texts are sets of word shingles.  Sets that are similar enough have close sizes
and differ in few shingles, at most k.  So the shingles are dealt by hash over
more than k / 2 parts: two similar sets differ by at most one shingle in some
part.  Each part is cut in three, and every two of the three make a signature;
one of them holds no difference.  So similar sets always share a signature.
Some parts are spare, so that signatures without a shingle can be left out: as
long as a set has no more parts with such signatures than there are spare ones,
it shares a filled one with each similar set.

Among the sets that share a signature, all are compared with one centre only,
the best connected.  If one of two sets is not similar to the centre, the two
can be similar only if they differ from the centre in the same shingles, and in
about half of the other's differences.  So the first half of every set's
differences from the centre, those of the fewest sets first, is joined with
those of the sets that missed it.  Each set also has a parity sketch: 256 bits, each flipped by every
shingle that falls on it.  Two sketches differ in at most as many bits as their
sets do in shingles, so the join drops pairs whose sketches are too far apart.
A large group of near copies thus costs about as many comparisons as it has
members, and no link is lost.
"""

from __future__ import annotations

from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from jobtide.llm.frames import document, parted, passing, utf8, with_arrow_columns, written
from jobtide.operators.components import components

REMEMBERED = 100_000
ROUNDS = 8  # signatures are joined in so many parts, which takes as much less disk at a time
COMPARED = 4  # so are the differences from a centre, and the sets of pairs
SKETCH_BITS = 256
SKETCH = [f"parity{i}" for i in range(SKETCH_BITS // 64)]
ODD = np.uint64(0x9E3779B97F4A7C15)


class _Words(dict):
    """Hashes of words; starts anew when it has grown large."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = value = xxh3_64_intdigest(word)
        return value


_words = _Words()


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    values = (values ^ (values >> np.uint64(31))) * ODD
    return values ^ (values >> np.uint64(29))


def shingles(text: bytes, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; A-Z count as a-z."""
    words = text.lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    hashes = np.fromiter(map(_words.__getitem__, words), dtype=np.uint64, count=len(words))
    size = min(size, len(words))
    runs = hashes[:len(hashes) - size + 1]
    for k in range(1, size):
        runs = mix(runs) + hashes[k:len(hashes) - size + 1 + k]
    return np.unique(mix(runs + np.uint64(size)))


def bands(percent: int) -> list[tuple[int, int]]:
    """Ranges of set sizes, each reaching a third beyond its start."""
    found, low = [], 1
    while low < 1 << 40:
        high = max(low, low * 4 // 3)
        found.append((low, high))
        low = high + 1
    return found


def signatures(shingle_set: np.ndarray, percent: int, sizes: list[tuple[int, int]]) -> np.ndarray:
    """Signatures of a set; two different sets with ``percent`` of their union in common share one."""
    n, made = len(shingle_set), []
    band = int(np.searchsorted([high for _, high in sizes], n))
    reach = [band] if n * 100 <= percent * sizes[band][1] else [band, band + 1]  # partners may be in the next
    for b in reach if n else []:
        differing = 2 * sizes[b][1] * (100 - percent) // (100 + percent)
        if not differing:
            continue
        spare = differing // 12 + 1
        parts = differing // 2 + 1 + spare
        place = ((shingle_set >> np.uint64(20)) % np.uint64(3 * parts)).astype(np.int64)
        cells = np.zeros(3 * parts, dtype=np.uint64)
        np.add.at(cells, place, mix(shingle_set))
        thirds = cells.reshape(parts, 3)
        counts = np.bincount(place, minlength=3 * parts).reshape(parts, 3)
        filled = counts.sum(axis=1, keepdims=True) > counts
        if np.count_nonzero(~filled.all(axis=1)) > spare:
            filled[:] = True
        pairs = thirds.sum(axis=1, keepdims=True, dtype=np.uint64) - thirds
        names = np.arange(3 * parts, dtype=np.uint64).reshape(parts, 3) + np.uint64(b << 32)
        made.append(mix(mix(pairs) + mix(names))[filled])
    return np.concatenate(made) if made else np.empty(0, dtype=np.uint64)


def parities(shingle_sets: list[np.ndarray]) -> list[np.ndarray]:
    """The parity sketches of sets: one array for each 64 bits."""
    odd = [np.bincount((s >> np.uint64(40)).astype(np.int64) & (SKETCH_BITS - 1), minlength=SKETCH_BITS) & 1
           for s in shingle_sets]
    bits = np.array(odd, dtype=np.uint8).reshape(len(odd), SKETCH_BITS)
    return list(np.packbits(bits, axis=1).view(np.int64).T)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    flat = np.concatenate(arrays).view(np.int64) if arrays else np.empty(0, dtype=np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))


def _compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Add to pairs ``a``, ``b`` whether they are ``similar``, and their differences.

    All shingles that ``b`` lacks come first, then as many of those that ``a`` lacks
    as are needed.  ``n`` counts all differences, and ``shorter`` is by how many shingles
    ``a`` has fewer.  Half of a shingle's hash is enough
    in the list: a chance match only adds a pair to compare.  ``size`` and the
    parity sketch are those of ``a``.
    """
    first, second = (parted(sets, F.col("same"), pairs.select(end))[0] for end in ("a", "b"))
    first = first.select(F.col("same").alias("a"), F.col("shingles").alias("x"), *SKETCH)
    second = second.select(F.col("same").alias("b"), F.col("shingles").alias("y"))
    common = F.size(F.array_intersect("x", "y"))
    free = F.floor(F.size("x") * (100 - percent) / percent).cast("int") + 1
    lacking = F.greatest(free - F.size("x") + common, F.lit(0))
    listed = F.concat(F.array_except("x", "y"), F.slice(F.sort_array(F.array_except("y", "x")), F.lit(1), lacking))
    return (pairs.join(first, "a").join(second, "b")
            .select("a", "b", F.size("x").alias("size"), *SKETCH,
                    (F.size("x") + F.size("y") - 2 * common).alias("n"),
                    (F.size("y") - F.size("x")).alias("shorter"),
                    (100 * common >= percent * (F.size("x") + F.size("y") - common)).alias("similar"),
                    F.transform(listed, lambda d: F.shiftright(d, 32).cast("int")).alias("differences")))


def _parts(table: DataFrame, column: str) -> list[DataFrame]:
    """The rows of ``table`` dealt by the hash in ``column``, to be taken one part after another."""
    return [table.where(F.pmod(column, F.lit(COMPARED)) == part) for part in range(COMPARED)]


def _compared_by_parts(pairs: list[DataFrame], sets: DataFrame, percent: int, label: str, steps: ExitStack) -> DataFrame:
    """``_compared`` for all ``pairs``, with a part of them on disk beside the sets at a time; kept until ``steps`` end."""
    with passing(pairs[0], f"{label}-pairs", *pairs[1:]) as listed:
        first, *more = [_compared(part, sets, percent) for part in _parts(listed.distinct(), "a")]
        return steps.enter_context(passing(first, label, *more))


def _rarest_differences(spokes: DataFrame) -> DataFrame:
    """The ``spokes``, once for each difference by which one may be found: ``shingle`` and its ``place`` among all.

    Shingles that the centre lacks come first, those of the fewest sets before the
    others.  One that no other set of the centre has takes its place but isn't returned.
    """
    several = spokes.groupBy("b").agg(F.count("*").alias("sets"), F.bool_and("similar").alias("all_similar"))
    several = several.where("sets > 1 and not all_similar").select("b")
    own = ((F.col("n") - F.col("shorter")) / 2).cast("int")  # how many the centre lacks
    each = (parted(spokes, F.col("b"), several)[0].select("a", "b", own.alias("own"), F.posexplode("differences").alias("place", "shingle"))
            .select("a", "b", "shingle", F.when(F.col("place") >= F.col("own"), F.col("place")).alias("last")))
    holders = each.groupBy("b", "shingle").agg(F.count("*").alias("holders")).where("holders > 1")
    order = F.struct(F.col("last").isNotNull().alias("late"), F.coalesce("last", "holders").alias("rank"), "shingle")
    listed = each.join(holders, ["b", "shingle"]).groupBy("a", "b").agg(
        F.count_if(F.col("last").isNull()).alias("met"), F.sort_array(F.collect_list(order)).alias("listed"))
    return (listed.join(spokes.drop("differences"), ["a", "b"])
            .select(*[c for c in spokes.columns if c != "differences"], (own - F.col("met")).alias("alone"), F.posexplode("listed").alias("at", "x"))
            .withColumn("place", F.when(F.col("x.late"), F.col("x.rank")).otherwise(F.col("alone") + F.col("at")))
            .withColumn("shingle", F.col("x.shingle")).drop("alone", "at", "x"))


def _through_differences(spokes: DataFrame, percent: int) -> DataFrame:
    """Pairs that may be similar though one of them, ``a``, is not similar to their centre ``b`` of ``spokes``.

    Two sets differ just where their differences from the centre do.  If they are
    similar, these are at most (100 - percent) / (100 + percent) of the sum of
    their sizes.  So in one order for all, few differences come before the first
    that they share, and how many at most on either side follows from both counts.
    Rare differences come first, so that sets which have only common ones in
    common don't meet.  Pairs whose sketches differ in more bits than similar
    sets can in shingles are left out.
    """
    kept = F.col("place") * percent <= F.col("size") * (100 - percent)
    each = _rarest_differences(spokes).where(kept)
    shared = F.floor(((100 + percent) * F.col("n") + (100 - percent) * F.col("shorter")) / (2 * (100 + percent))) + 1
    early = each.where(F.col("place") <= F.col("n") - shared).select(
        "b", "shingle", *[F.col(c).alias(f"other_{c}") for c in ("a", "n", "size", "place", *SKETCH)])
    apart = sum((F.bit_count(F.col(c).bitwiseXOR(F.col(f"other_{c}"))) for c in SKETCH), F.lit(0))
    most = (100 - percent) * (F.col("size") + F.col("other_size"))
    more = F.col("n") - F.col("other_n")
    near = (((100 + percent) * apart <= most)
            & ((100 + percent) * (2 * F.col("place") - more) <= most)
            & ((100 + percent) * (2 * F.col("other_place") + more) <= most))
    return (each.where("not similar").join(early, ["b", "shingle"]).where((F.col("a") != F.col("other_a")) & near)
            .select(F.greatest("a", "other_a").alias("a"), F.least("a", "other_a").alias("b")).distinct())


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5,
                percent: int = 80) -> DataFrame:
    """Per document: ``key``, ``text_hash``, ``n_shingles``, ``component_id`` and ``first``.

    ``component_id`` is the smallest key of its group, null if none has a key;
    ``first`` tells whether the document is the group's first.  Those without a
    key come last, and a hash of the text orders texts under one key.

    Two texts are linked if their sets of ``words``-word shingles have at least
    ``percent`` of their union in common; a group is all that links reach.  A
    text with fewer words is one shingle; a null text or one without words is
    linked with nothing.  Repeated rows are in one group and each keep their row.
    Texts under one key are compared apart.
    """
    sizes = bands(percent)

    def describe(texts: pa.Array) -> list:
        sets = [shingles(t or b"", words) for t in utf8(texts)]
        return [[len(s) for s in sets], [xxh3_64_intdigest(s.tobytes()) >> 1 for s in sets],
                _lists([signatures(s, percent, sizes) for s in sets])]

    texts = docs.select(document(key, text).alias("doc"), F.col(text).alias("whole"))
    described = with_arrow_columns(texts, {"whole": "string"},
                                   "n_shingles bigint, same bigint, signatures array<bigint>", describe, drop=("whole",))
    with ExitStack() as steps:  # what is stored in here goes once the links are known
        with passing(described, "near-signatures") as table:
            known = written(table.drop("signatures"), "near-sizes")
            # from here on a set of shingles stands for all documents that have it
            signed = table.select("same", F.explode("signatures").alias("signature"))

            def shared(part: int) -> DataFrame:
                own = signed.where(F.pmod("signature", F.lit(ROUNDS)) == part)
                several = own.groupBy("signature").agg(F.min("same").alias("a"), F.max("same").alias("b")).where("a != b")
                return own.join(several.select("signature"), "signature").distinct()

            members = steps.enter_context(passing(shared(0), "near-members", *map(shared, range(1, ROUNDS))))
        first = written(known.where("n_shingles > 0").groupBy("same").agg(F.min("doc").alias("doc")), "near-firsts")
        users = members.groupBy("signature").agg(F.count("*").alias("n"))
        weight = members.join(users, "signature").groupBy("same").agg(F.sum("n").alias("weight"))
        centre = (members.join(weight, "same").groupBy("signature")
                  .agg(F.max(F.struct("weight", "same"))["same"].alias("centre")))
        pairs = (members.join(centre, "signature").where("same != centre")
                 .select(F.col("same").alias("a"), F.col("centre").alias("b")))

        def describe_again(texts: pa.Array) -> list:
            sets = [shingles(t or b"", words) for t in utf8(texts)]
            return [_lists(sets), *parities(sets)]

        wanted = first.join(members.select("same").distinct(), "same")
        sets = steps.enter_context(passing(with_arrow_columns(
            texts.join(wanted, "doc").dropDuplicates(["same"]), {"whole": "string"},
            ", ".join(["shingles array<bigint>", *[f"{c} bigint" for c in SKETCH]]), describe_again, drop=("doc", "whole")),
            "near-sets"))
        spokes = _compared_by_parts([pairs], sets, percent, "near-spokes", steps)
        apart = [_through_differences(part, percent) for part in _parts(spokes, "b")]
        others = _compared_by_parts(apart, sets, percent, "near-others", steps)
        links = written(spokes.unionByName(others).where("similar").select("a", "b"), "near-links")
    groups = components(links)
    placed = first.join(groups.withColumnRenamed("a", "same"), "same", "left").select(
        "same", "doc", F.coalesce("b", "same").alias("group"))
    leaders = placed.groupBy("group").agg(F.min("doc").alias("leader"))
    found = placed.join(leaders, "group").select("same", "leader")
    return (known.join(found, "same", "left")
            .withColumn("leader", F.when(F.col("n_shingles") > 0, F.col("leader")).otherwise(F.col("doc")))
            .select(F.col("doc.key").alias(key), F.col("doc.hash").alias("text_hash"), "n_shingles",
                    F.col("leader.key").alias("component_id"), (F.col("doc") == F.col("leader")).alias("first")))
