"""Quality rules for documents, sharpened by how a document's host does as a whole.

Every document is measured and held against fixed rules.  Failures are then
counted per host.  A host with few documents says little about itself, so its
failure rate is drawn towards the rate of all hosts: a beta distribution is
fitted to the hosts' rates and serves as the prior of each.  On a host whose
rate is still high, documents must keep to stricter limits.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.llm.frames import bind, paired, parted, written

SPACES = r"[\x20\x09-\x0D]+"
WINDOW = 5


@dataclass(frozen=True)
class Limits:
    """What a document may have at most (and of mean word length also at least)."""

    symbols_per_word: float = 0.1
    repeated_lines: float = 0.3
    shortest_word: float = 2.0
    longest_word: float = 12.0

    def failed(self) -> Column:
        words = F.greatest(F.col("n_words"), F.lit(1))
        length = F.col("word_chars") / words
        return ((F.col("n_symbols") > self.symbols_per_word * words)
                | (F.col("n_dup_lines") > self.repeated_lines * F.greatest(F.col("n_lines"), F.lit(1)))
                | ~length.between(self.shortest_word, self.longest_word))


USUAL = Limits()
STRICT = Limits(symbols_per_word=0.05, repeated_lines=0.15, shortest_word=2.5, longest_word=10.0)


def _covered(starts: Column) -> Column:
    """Words in windows that begin at the sorted ``starts``, each word counted once."""
    def lengths(p):
        return F.transform(p, lambda s, i: F.least(F.coalesce(F.get(p, i + 1) - s, F.lit(WINDOW)), F.lit(WINDOW)))
    return bind(starts, lambda p: F.aggregate(lengths(p), F.lit(0), lambda a, n: a + n))


def _repeated_words(words: Column) -> Column:
    """Words inside windows of five words that the text holds more than once."""
    def starts(grams):
        ranked = F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))
        return bind(ranked, lambda r: F.sort_array(F.transform(
            F.filter(F.transform(r, lambda e, i: F.struct(
                e["i"].alias("i"),
                (F.coalesce(F.get(r, i - 1)["g"] == e["g"], F.lit(False))
                 | F.coalesce(F.get(r, i + 1)["g"] == e["g"], F.lit(False))).alias("again"))),
                lambda e: e["again"]), lambda e: e["i"])))

    two = paired(F.transform(words, lambda w: F.xxhash64(w)), 1, F.xxhash64)
    grams = paired(paired(two, 2, F.xxhash64), 1, F.xxhash64)  # words 0-3 and 1-4
    found = bind(grams, lambda g: F.when(F.size(F.array_distinct(g)) < F.size(g), _covered(starts(g)))
                 .otherwise(F.lit(0)))
    return F.when(F.size(words) > WINDOW, found).otherwise(F.lit(0))


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures that the rules use, over the whole text; null counts as empty.

    ``n_words`` (parted by white space), ``word_chars``, ``n_symbols``,
    ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal to an
    earlier one), ``n_repeat_words`` and ``base_failed``: under ten words, or
    over a fifth of them in repeated windows.
    """
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    words = F.array_remove(F.split(whole, SPACES), "")
    of_words = bind(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeated_words(w).cast("long").alias("n_repeat_words")))
    lines = F.filter(F.split(whole, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    of_lines = bind(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    names = ["n_words", "word_chars", "n_repeat_words", "n_lines", "n_dup_lines", "n_symbols", "base_failed"]
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in names]
    return (docs.select(*kept, of_words.alias("__w"), of_lines.alias("__l"),
                        F.regexp_count(whole, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"))
            .select(*kept, "__w.*", "__l.*", "n_symbols")
            .withColumn("base_failed", (F.col("n_words") < 10)
                        | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))))


def host_rates(measures: DataFrame, host: str) -> DataFrame:
    """Per host: documents, failures, and the failure rate drawn towards the common one.

    The prior's mean and spread are those of the hosts' rates, by moments and
    weighted by documents.  Rows without a host are left out.
    """
    failed = (F.col("base_failed") | USUAL.failed()).cast("long")
    hosts = (measures.where(F.col(host).isNotNull()).groupBy(F.col(host).alias("__host"))
             .agg(F.count("*").alias("n"), F.sum(failed).alias("failures")))
    rate = F.col("failures") / F.col("n")
    all_hosts = hosts.agg(F.sum("n").alias("n"), F.sum("failures").alias("f"), F.count("*").alias("hosts"),
                          F.sum(F.col("n") * rate * rate).alias("squares")).first()
    total = all_hosts["n"] or 1
    mean = min(max((all_hosts["f"] or 0) / total, 1e-6), 1 - 1e-6)
    # the rates scatter by chance alone; only what goes beyond that tells hosts apart
    chance = mean * (1 - mean) * all_hosts["hosts"] / total
    spread = max((all_hosts["squares"] or 0) / total - mean * mean - chance, 1e-6)
    strength = max(mean * (1 - mean) / spread - 1, 1.0)
    return hosts.withColumn("rate", (F.col("failures") + mean * strength) / (F.col("n") + strength))


def judged(docs: DataFrame, text: str = "text", host: str = "source", worst_rate: float = 0.5,
           drop: tuple[str, ...] = ()) -> DataFrame:
    """Add the measures and ``kept`` to every document.

    A document goes if it fails the usual limits, or the strict ones on a host
    whose failure rate is above ``worst_rate``.  Without a host only the usual
    limits hold.  Repeated rows are judged alike; columns in ``drop`` are left out.
    """
    measures = written(measured(docs, text).drop(*drop), "document-measures")
    bad = written(host_rates(measures, host).where(F.col("rate") > worst_rate).select("__host"), "bad-hosts")
    fails = F.col("base_failed") | USUAL.failed()
    suspect, others = parted(measures, F.xxhash64(F.col(host)), bad.select(F.xxhash64("__host")))
    strict = fails | (F.col("__host").isNotNull() & STRICT.failed())
    return (suspect.join(bad, F.col(host) == F.col("__host"), "left").withColumn("kept", ~strict).drop("__host")
            .union(others.withColumn("kept", ~fails)))
