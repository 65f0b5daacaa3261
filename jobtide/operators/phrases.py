"""Find which phrases of a vocabulary occur in texts, as whole words.

A phrase occurs in a text when it appears as a substring with no letter or
digit directly before or after it.  Matching every phrase against every text
would cost vocabulary x texts regex scans; instead both sides are cut into
*pieces* - maximal runs of letters/digits and of other characters, which
alternate - and joined on an equality key:

* a phrase is split into a *core* (from its first to its last letter/digit
  run, separators included) plus a symbol prefix and suffix, e.g. '.net' is
  prefix '.', core 'net'; 'c#' is core 'c', suffix '#';
* every letter/digit run of a text that begins some phrase core is found by an
  equality join, and the runs after it are compared with the rest of the core;
* then the prefix must end the piece before the core and the suffix start the
  piece after it, leaving a non-letter/digit (or the text's edge) around them.

A phrase of symbols only, such as '++', lies within one piece of symbols.  Such
pieces are cut into their substrings, which are joined with the phrases.

Everything is built-in expressions plus equality joins, whose vocabulary side
Spark broadcasts when it is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.sinks.files import stored

_ALNUM = r"\p{L}\p{N}"
_BOUNDARY = rf"(?<=[{_ALNUM}])(?=[^{_ALNUM}])|(?<=[^{_ALNUM}])(?=[{_ALNUM}])"
_IS_WORD = rf"^[{_ALNUM}]"


def pieces(c):
    """Alternating runs of letters/digits and of other characters."""
    return F.split(c, _BOUNDARY)


def phrase_parts(phrases: DataFrame, phrase: str = "phrase") -> DataFrame:
    """Per phrase: core, prefix, suffix and the number of letter/digit runs in the core."""
    p = phrases.select(F.col(phrase).alias("phrase")).where(F.col("phrase").isNotNull()).distinct()
    p = p.withColumn("__p", pieces(F.col("phrase")))
    word_idx = F.filter(F.sequence(F.lit(1), F.size("__p")),
                        lambda i: F.element_at(F.col("__p"), i).rlike(_IS_WORD))
    p = p.withColumn("__w", word_idx)
    first = F.try_element_at(F.col("__w"), F.lit(1))
    last = F.try_element_at(F.col("__w"), F.lit(-1))
    return p.select(
        "phrase",
        F.array_join(F.slice("__p", first, last - first + 1), "").alias("core"),
        F.array_join(F.slice("__p", F.lit(1), first - 1), "").alias("prefix"),
        F.array_join(F.slice("__p", last + 1, F.size("__p")), "").alias("suffix"),
        F.size("__w").alias("words"))


def phrase_occurrences(texts: DataFrame, keys: list[str], text: str,
                       phrases: DataFrame, phrase: str = "phrase") -> DataFrame:
    """Distinct (keys..., phrase) where ``phrase`` occurs in ``text`` as a whole word.

    Both sides are compared as given; lower-case them first to ignore case.
    """
    # stored, its size is known beforehand; else the words of all texts are shuffled before Spark finds it small
    parts = stored(phrase_parts(phrases, phrase), "phrases")
    most, longest = parts.agg(F.coalesce(F.max("words"), F.lit(0)),
                              F.coalesce(F.max(F.when(F.col("words") == 0, F.length("phrase"))), F.lit(0))).first()
    t = texts.select(*keys, pieces(F.col(text)).alias("__p")).where(F.col("__p").isNotNull())
    found = (_with_words(t, keys, parts.where("words > 0"), most)
             .unionByName(_of_symbols(t, keys, parts.where("words = 0"), longest)))
    return found.select(*keys, F.col("phrase").alias(phrase)).distinct()


def _positions(first, last, step: int = 1):
    return F.when(first <= last, F.sequence(first, last, F.lit(step))).otherwise(F.array().cast("array<int>"))


def _first_word(t_pieces):
    """Where the first letter/digit run stands; runs and symbols alternate from there."""
    return F.when(F.element_at(t_pieces, 1).rlike(_IS_WORD), F.lit(1)).otherwise(F.lit(2))


def _with_words(t: DataFrame, keys: list[str], parts: DataFrame, most: int) -> DataFrame:
    """(keys..., phrase) for phrases with letters or digits; cores have up to ``most`` runs."""
    p, n = F.col("__p"), F.size("__p")
    starts = F.transform(_positions(_first_word(p), n, 2), lambda i: F.struct(
        F.element_at(p, i).alias("first"),
        F.when(i > 1, F.get(p, i - 2)).alias("before"),
        (i == 2).alias("before_is_edge"),
        F.slice(p, i, F.lit(max(2 * most, 1))).alias("span"),
        (n - i + 1).alias("left")))
    cores = parts.withColumn("first", F.element_at(pieces(F.col("core")), 1))
    after = F.get("span", 2 * F.col("words") - 1)
    prefix_ok = (F.col("prefix") == "") | (
        F.col("before").endswith(F.col("prefix"))
        & ((F.length("before") > F.length("prefix")) | F.col("before_is_edge")))
    suffix_ok = (F.col("suffix") == "") | (
        after.startswith(F.col("suffix"))
        & ((F.length(after) > F.length("suffix")) | (F.col("left") == 2 * F.col("words"))))
    same = F.array_join(F.slice("span", F.lit(1), 2 * F.col("words") - 1), "") == F.col("core")
    return (t.select(*keys, F.explode(starts).alias("w")).select(*keys, "w.*")
            .join(cores, "first").where(same & prefix_ok & suffix_ok).select(*keys, "phrase"))


def _of_symbols(t: DataFrame, keys: list[str], parts: DataFrame, longest: int) -> DataFrame:
    """(keys..., phrase) for phrases of symbols only, of up to ``longest`` characters."""
    p, n = F.col("__p"), F.size("__p")
    # the character next to a letter or digit can't belong to an occurrence
    inner = F.transform(_positions(F.lit(3) - _first_word(p), n, 2), lambda i: F.substring(
        F.element_at(p, i), F.when(i > 1, 2).otherwise(1),
        F.length(F.element_at(p, i)) - (i > 1).cast("int") - (i < n).cast("int")))
    runs = (t.select(*keys, F.explode(F.array_distinct(inner)).alias("run")).where(F.length("run") > 0))
    cuts = F.flatten(F.transform(_positions(F.lit(1), F.length("run")), lambda i: F.transform(
        _positions(F.lit(1), F.least(F.lit(longest), F.length("run") - i + 1)),
        lambda k: F.substring(F.col("run"), i, k))))
    return (runs.select(*keys, F.explode(F.array_distinct(cuts)).alias("phrase"))
            .join(parts.select("phrase"), "phrase").select(*keys, "phrase"))
