"""Spelling variants against comparing all words with each other."""

from __future__ import annotations

import random

import pytest

from jobtide.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(counts: dict[str, int]) -> set[tuple]:
    near = {w: [x for x in counts if x != w and abs(len(x) - len(w)) < 2 and one_edit(w, x)] for w in counts}
    best = {w: min(near[w], key=lambda x: (-counts[x], x)) for w in counts if near[w]}
    form = {w: f for w, f in best.items() if counts[f] >= 2 * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word
    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def made_up_words() -> dict[str, int]:
    draw = random.Random(8)
    words = {"".join(draw.choice("abcé") for _ in range(draw.randint(5, 8))) for _ in range(700)}
    return {w: draw.choice([3, 3, 4, 6, 9, 20, 41]) for w in sorted(words)} | {"straße": 5, "strasse": 12, "𝒳ylophone": 3}


def test_variants_equal_comparing_all_words(spark):
    counts = made_up_words()
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [("rarely",)] * 2 + [("four",)] * 9 + [(None,)] * 5
    found = spelling.variants(spark.createDataFrame(rows, "word string").repartition(4))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {tuple(r) for r in found.collect()} == expected(counts)


@pytest.mark.parametrize("cell_words, most_sampled", [(40, 10_000), (25, 60), (10, 1)])
def test_cells_lose_no_near_words(spark, cell_words, most_sampled):
    """Also where few words decide on the cells, and where cells must be searched in parts."""
    counts = made_up_words()
    df = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = spelling.near_words(df, cell_words, most_sampled).collect()
    near = {w: [x for x in counts if x != w and abs(len(x) - len(w)) < 2 and one_edit(w, x)] for w in counts}
    assert {r.word: r.n_near for r in found} == {w: len(x) for w, x in near.items()}
    assert {r.word: r.form for r in found} == {w: min(x, key=lambda y: (-counts[y], y), default=None)
                                               for w, x in near.items()}


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Größe, GRÖSSE-classe don't été's\nshort", "own"), (2, None, ""), (3, "", "")],
                                 "doc_id long, text string, word string")
    rows = spelling.words_in(docs).collect()
    assert [(r.doc_id, r.word) for r in rows] == [(1, "größe"), (1, "grÖsse"), (1, "classe"), (1, "short")]


def test_no_words(spark):
    assert spelling.variants(spark.createDataFrame([], "word string")).collect() == []
