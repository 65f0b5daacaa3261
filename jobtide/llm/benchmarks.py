"""Find benchmark passages in training texts by winnowing.

Both sides hash every run of six words and keep the smallest hash of every
eight neighbouring runs.  Eight runs of six span thirteen words, so any thirteen
words that both sides hold leave the same fingerprint on both.  Fingerprints
are joined; from each hit the match is extended both ways, by comparing whole
windows of words around it with the windows of the benchmark items.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.llm.frames import bind, left_out, lower_ascii, paired, parted, written

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW = 13
GRAM = 6
PLACE_BITS = 28  # a fingerprint holds a gram's hash above its place in the text


def words_of(text: Column) -> Column:
    """Words of ASCII letters, digits and all other characters beyond ASCII; A-Z as a-z."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text.cast("string"), F.lit(""))), SEPARATORS), "")


def run_hash(words: Column, start: Column, length: int) -> Column:
    return F.xxhash64(*[F.get(words, start + k) for k in range(length)])


def all_runs(length: int) -> Callable[[Column], Column]:
    """Of words, every run of ``length``: where it starts and its hash."""
    def runs(words: Column) -> Column:
        return F.when(F.size(words) >= length, F.transform(
            F.sequence(F.lit(0), F.size(words) - length),
            lambda i: F.struct(i.alias("start"), run_hash(words, i, length).alias("window"))))
    return runs


def fingerprints(words: Column) -> Column:
    """The smallest gram of each window, as hash and place in one number; none if too short."""
    two = paired(F.transform(words, lambda w: F.xxhash64(w)), 1, F.xxhash64)
    grams = paired(paired(two, 2, F.xxhash64), 2, F.xxhash64)  # words 0-3 and 2-5
    placed = F.transform(grams, lambda g, i: (
        F.shiftleft(F.shiftright(g, PLACE_BITS), PLACE_BITS).bitwiseOR(i.cast("long"))))
    lowest = paired(paired(paired(placed, 1, F.least), 2, F.least), 4, F.least)
    return F.array_distinct(lowest)


def marked(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Per document: key, hash of the text, number of words and fingerprints."""
    each = bind(words_of(F.col(text)), lambda w: F.struct(F.size(w).cast("long").alias("n_words"),
                                                          fingerprints(w).alias("marks")))
    return docs.select(F.col(key).alias("__key"), F.xxhash64(F.col(text)).alias("__hash"),
                       each.alias("x")).select("__key", "__hash", "x.*")


def overlaps(docs: DataFrame, marks: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
             item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """Documents that hold a window of an item: ``__key``, ``__hash``, ``n_hit`` and ``items``.

    ``marks`` is what ``marked`` gives for ``docs``.  A window is thirteen
    consecutive words of an item, or all words of an item that has fewer.
    """
    own = docs.select(F.col(key).alias("__key"), F.xxhash64(F.col(text)).alias("__hash"), F.col(text).alias("__text"))
    own = own.where(F.col("__text").isNotNull())
    cut = items.select(F.col(item_key).cast("string").alias("item"), words_of(F.col(item_text)).alias("w"))
    long_items = cut.where(F.size("w") >= WINDOW)
    prints = (long_items.select(F.explode(fingerprints(F.col("w"))).alias("mark"))
              .select(F.shiftright("mark", PLACE_BITS).alias("print")).distinct())
    seen = marks.select("__key", "__hash", F.explode("marks").alias("mark"))
    hits = written(
        seen.withColumn("print", F.shiftright("mark", PLACE_BITS)).join(prints, "print")
        .groupBy("__key", "__hash")
        .agg(F.collect_set(F.col("mark").bitwiseAND(F.lit((1 << PLACE_BITS) - 1)).cast("int")).alias("places")),
        "passage-hits")

    def around(w):
        starts = F.array_distinct(F.flatten(F.transform("places", lambda p: F.sequence(
            F.greatest(p - (WINDOW - GRAM), F.lit(0)), F.least(p, F.size(w) - WINDOW)))))
        return F.transform(starts, lambda s: F.struct(s.alias("start"), run_hash(w, s, WINDOW).alias("window")))

    touched, _ = parted(own, F.col("__hash"), hits.select("__hash"))
    near = (touched.join(hits, ["__key", "__hash"])
            .select("__key", "__hash", F.explode(bind(words_of(F.col("__text")), around)).alias("x"))
            .select("__key", "__hash", "x.*", F.lit(WINDOW).alias("length")))
    windows = long_items.select("item", F.lit(WINDOW).alias("length"), F.explode(F.transform(
        F.sequence(F.lit(0), F.size("w") - WINDOW), lambda i: run_hash(F.col("w"), i, WINDOW))).alias("window"))
    # items shorter than a window leave no fingerprints; their whole run of words is looked up
    short = cut.where(F.size("w").between(1, WINDOW - 1))
    for (n,) in short.select(F.size("w")).distinct().collect():
        runs = bind(words_of(F.col("__text")), all_runs(n))
        near = near.unionByName(own.select("__key", "__hash", F.explode(runs).alias("x"))
                                .select("__key", "__hash", "x.*", F.lit(n).alias("length")))
        windows = windows.unionByName(short.where(F.size("w") == n).select(
            "item", F.lit(n).alias("length"), run_hash(F.col("w"), F.lit(0), n).alias("window")))

    found = near.join(windows.distinct(), ["length", "window"])
    spans = F.sort_array(F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("end"))))
    covered = F.aggregate(spans, F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")), lambda a, s: F.struct(
        (a["n"] + F.greatest(s["end"] - F.greatest(s["start"], a["upto"]), F.lit(0))).alias("n"),
        F.greatest(s["end"], a["upto"]).alias("upto")), lambda a: a["n"])
    return (found.groupBy("__key", "__hash")
            .agg(covered.cast("long").alias("n_hit"), F.sort_array(F.collect_set("item")).alias("items")))


def contamination(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                  item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """Per document: key, ``n_words``, ``n_hit``, ``items`` and ``contaminated``.

    ``n_hit`` counts the document's words inside any window of an item and
    ``items`` lists the items concerned, as sorted strings.  A document is
    contaminated if at least one word in twenty is hit.  A text that is null or
    without words matches nothing.  Repeated rows each keep their row, and
    texts under one key are judged apart.
    """
    marks = written(marked(docs, key, text), "document-marks")
    found = overlaps(docs, marks, items, key, text, item_key, item_text)
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    same = F.col("d.__hash").eqNullSafe(F.col("f.__hash")) & F.col("d.__key").eqNullSafe(F.col("f.__key"))
    return (marks.drop("marks").alias("d").join(found.alias("f"), same, "left")
            .select(F.col("d.__key").alias(key), F.col("d.__hash").alias("text_hash"), "n_words",
                    n_hit.alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated")))


def decontaminated(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", **names) -> DataFrame:
    """``docs`` without the contaminated ones; all columns stay as they are."""
    gone = contamination(docs, items, key, text, **names).where("contaminated")
    return left_out(docs, gone.select(key, "text_hash"), key, text)
