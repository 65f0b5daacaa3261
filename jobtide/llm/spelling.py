"""Groups of spelling variants: words that differ by one letter, tied to the usual form.

All distinct words take part.  They are dealt out to cells of a k-d tree over
their letter counts, one tree for each length of word; a sample of the words
decides only where cells are cut.  Every word visits the cells whose boxes are
in reach of one edit, also those of the neighbouring lengths, and is compared
there by a finer tree.  Each visit leaves one row, whatever it finds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.llm import letter_tree
from jobtide.llm.frames import lower_ascii, passing, written

LETTERS = "A-Za-zÀ-ÿ"
SHORTEST = 5
CELL_WORDS = 20_000
MOST_SAMPLED = 100_000
SPREAD = 1 << 16  # the most parts of a cell


def words_in(docs: DataFrame, text: str = "text", shortest: int = SHORTEST) -> DataFrame:
    """One row per run of at least ``shortest`` letters in ``text``, A-Z lower-cased, as ``word``.

    Other columns stay; null texts have no words.
    """
    runs = F.regexp_extract_all(lower_ascii(F.col(text)), F.lit(f"([{LETTERS}]{{{shortest},}})"), F.lit(1))
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in {text.lower(), "word"}]
    return docs.select(*kept, F.explode(runs).alias("word"))


class Cells:
    """Which cells of which length a word belongs to and visits."""

    def __init__(self, sample: list[str], share: float, cell_words: int):
        by_length: dict[int, list[str]] = {}
        for word in sample:
            by_length.setdefault(len(word), []).append(word)
        self.alphabet = np.unique(np.concatenate([np.unique(letter_tree.codes(w)) for w in by_length.values()]))
        self.trees = {length: letter_tree.build(letter_tree.letter_counts(letter_tree.codes(words), self.alphabet),
                                                max(int(cell_words * share), 1))
                      for length, words in by_length.items()}

    def _within(self, length: int, counts: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
        if length in self.trees:
            return self.trees[length].within(counts, reach)
        return np.arange(len(counts)), np.zeros(len(counts), dtype=np.int64)  # one cell for rare lengths

    def visits(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Rows of ``words``, the cells they visit, and whether that cell is their own."""
        lengths = np.array([len(w) for w in words])
        for length in np.unique(lengths).tolist():
            rows = np.flatnonzero(lengths == length)
            counts = letter_tree.letter_counts(letter_tree.codes([words[i] for i in rows]), self.alphabet)
            who, leaf = self._within(length, counts, 0)
            home = np.zeros(len(rows), dtype=np.int64)
            home[who] = leaf
            for other in (length - 1, length, length + 1):
                who, leaf = self._within(other, counts, 2 if other == length else 1)
                yield rows[who], leaf << 16 | other, (leaf == home[who]) & (other == length)


def _dealt(words: DataFrame, cells, own_only: bool) -> DataFrame:
    """``word`` and ``n`` once for each ``cell`` that the word visits, or only for its ``own``."""
    def run(batches):
        for batch in batches:
            for rows, cell, own in cells.value.visits(batch.column(0).to_pylist()):
                if own_only:
                    rows, cell, own = rows[own], cell[own], own[own]
                taken = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(cell), pa.array(own)],
                                                 names=["word", "n", "cell", "own"])

    return words.select("word", "n").mapInArrow(run, "word string, n bigint, cell bigint, own boolean")


def _near_in_cell(cell: pa.Table) -> pa.Table:
    """Per word of a cell: how many of the cell's own words are near, and the most frequent of them."""
    words, n = np.array(cell["word"].to_pylist(), dtype=object), cell["n"].to_numpy()
    own = np.flatnonzero(cell["own"].to_numpy())
    lengths = np.array([len(w) for w in words])
    near, form = np.zeros(len(words), dtype=np.int64), np.full(len(words), -1)
    if len(own):
        own = own[np.lexsort((np.argsort(np.argsort(words[own], kind="stable")), -n[own]))]  # best form first
        target = letter_tree.codes(words[own].tolist())
        for length in np.unique(lengths).tolist():
            rows = np.flatnonzero(lengths == length)
            who, found = letter_tree.near_pairs(target, letter_tree.codes(words[rows].tolist()))
            near[rows] = np.bincount(who, minlength=len(rows))
            best = np.full(len(rows), len(own))
            np.minimum.at(best, who, found)
            some = best < len(own)
            form[rows[some]] = own[best[some]]
    forms = pa.array([words[i] if i >= 0 else None for i in form], pa.string())
    return pa.table({"word": cell["word"], "n": cell["n"], "n_near": near, "form": forms,
                     "form_n": pa.array(np.where(form >= 0, n[form], 0), mask=form < 0)})


def near_words(counted: DataFrame, cell_words: int = CELL_WORDS, most_sampled: int = MOST_SAMPLED) -> DataFrame:
    """For distinct words with counts ``n``: ``n_near``, and the most frequent near word as ``form``, ``form_n``.

    Of equally frequent ones, the form is the first in code-point order.
    ``most_sampled`` words, drawn by hash, decide where cells are cut.  A cell
    that still gets far more than ``cell_words`` is searched in parts.
    """
    spark = counted.sparkSession
    total = counted.count()
    if not total:
        return counted.select("word", "n", F.lit(0).cast("bigint").alias("n_near"),
                              F.lit(None).cast("string").alias("form"), F.lit(None).cast("bigint").alias("form_n"))
    share = min(1.0, most_sampled / total)
    draw = F.pmod(F.xxhash64("word"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1
    sample = [r[0] for r in counted.where(draw).select("word").collect()] or [counted.first()["word"]]
    cells = spark.sparkContext.broadcast(Cells(sample, share, cell_words))
    parts = (_dealt(counted, cells, own_only=True).groupBy("cell").count().where(F.col("count") > 2 * cell_words)
             .select("cell", F.least(F.ceil(F.col("count") / cell_words), F.lit(SPREAD)).alias("parts")))
    dealt = (_dealt(counted, cells, own_only=False).join(F.broadcast(parts), "cell", "left")
             .withColumn("parts", F.coalesce("parts", F.lit(1)))
             .withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)))
             .withColumn("own", F.col("own") & (F.pmod(F.xxhash64("word"), F.col("parts")) == F.col("part"))))
    found = (dealt.groupBy("cell", "part")
             .applyInArrow(_near_in_cell, "word string, n bigint, n_near bigint, form string, form_n bigint"))
    best = F.min(F.when(F.col("form").isNotNull(), F.struct(-F.col("form_n"), F.col("form").alias("form"), "form_n")))
    return (found.groupBy("word").agg(F.first("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n", "n_near", "best.form", "best.form_n"))


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and the last ``root`` on its way from form to form.

    Every round doubles the steps that are taken; since forms are ever more
    frequent, there are no circles.
    """
    while True:
        after = forms.select(F.col("word").alias("root"), F.col("root").alias("__next"))
        stepped = written(forms.join(after, "root", "left")
                          .select("word", F.coalesce("__next", "root").alias("root"),
                                  F.col("__next").isNotNull().alias("moved")), "word-roots")
        forms = stepped.select("word", "root")
        if stepped.where("moved").isEmpty():
            return forms


def variants(words: DataFrame, shortest: int = SHORTEST, least: int = 3, times: int = 2) -> DataFrame:
    """Distinct words with their usual form, given one row per occurrence in column ``word``.

    Words of fewer than ``shortest`` characters or ``least`` occurrences (``n``)
    don't count.  ``n_near`` is the number of words one insertion, deletion or
    replacement away.  The most frequent of them is the word's ``form`` if it
    has at least ``times`` the word's occurrences, else ``form`` and ``form_n``
    are null.  ``root`` is the last form on the way, the word itself without one.
    Null words are ignored; without words the result is empty.
    """
    counted = (words.where(F.char_length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n"))
               .where(F.col("n") >= least))
    with passing(counted, "word-counts") as counted:
        near = written(near_words(counted), "near-words")
    usual = F.col("form_n") >= times * F.col("n")
    near = near.select("word", F.when(usual, F.col("form")).alias("form"), "n", "n_near",
                       F.when(usual, F.col("form_n")).alias("form_n"))
    last = roots(near.where("form is not null").select("word", F.col("form").alias("root")))
    return near.join(last, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
