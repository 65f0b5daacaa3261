"""Vacancies from copied advertisements, against comparing all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from jobtide.operators import families
from jobtide.plans.historic_reports import deduplicated_vacancies, vacancies
from jobtide.sources.tables import read_table
from tests.conftest import tables


def shingles(text: str | None) -> frozenset:
    words = [w.lower() for w in re.findall(r"[^\W_]+", text or "")]
    return frozenset(zip(words, words[1:], words[2:]))


def connected(nodes, links) -> dict:
    top = {n: n for n in nodes}

    def find(n):
        while top[n] != n:
            top[n] = n = top[top[n]]
        return n
    for a, b in links:
        a, b = find(a), find(b)
        top[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def check(ads: list, found: list) -> None:
    """Recall, connection and exact counts of the vacancies found."""
    by_set = defaultdict(list)
    for a in ads:
        by_set[shingles(a.text)].append((a.export_year, a.id))
    vacancy = {(r.export_year, r.id): (r.vacancy_year, r.vacancy_id) for r in found}
    assert len(found) == len(ads)
    assert all(vacancy[k] == k for k in by_set.pop(frozenset(), []))
    assert all(len({vacancy[k] for k in keys}) == 1 for keys in by_set.values())
    sets, homes = list(by_set), [vacancy[keys[0]] for keys in by_set.values()]
    alike = {(i, j): len(sets[i] & sets[j]) / len(sets[i] | sets[j]) for i, j in combinations(range(len(sets)), 2)}
    near = [homes[i] == homes[j] for (i, j), same in alike.items() if same >= 0.9]
    assert sum(near) >= 0.95 * len(near)
    inside = connected(range(len(sets)), [(i, j) for (i, j), same in alike.items() if same >= 0.7 and homes[i] == homes[j]])
    assert len(set(inside.values())) == len(set(homes))
    size, boards = Counter(), defaultdict(set)
    for a in ads:
        home = vacancy[a.export_year, a.id]
        size[home] += 1
        boards[home] |= {a.source} - {None}
        assert home <= (a.export_year, a.id) and vacancy[home] == home
    for r in found:
        home = r.vacancy_year, r.vacancy_id
        assert (r.ads, r.boards) == (size[home], len(boards[home]))


def test_vacancies_of_the_stored_exports(spark):
    ads = read_table(spark, tables("sf0.01"), "recent_landing").select("export_year", "id", "source", "text").collect()
    found = deduplicated_vacancies(spark, tables("sf0.01")).collect()
    check(ads, found)
    assert max(r.ads for r in found) > 3 and max(r.boards for r in found) > 1


def made_up_ads(size: int) -> list[tuple]:
    """A large family whose members differ a little, with short, missing and repeated texts around it."""
    draw = random.Random(size)
    words = [f"w{i}" for i in range(400)]
    base = [draw.choice(words) for _ in range(120)]
    texts = []
    for _ in range(size):
        text = list(base)
        for _ in range(draw.choice([1, 2, 3, 4])):
            text[draw.randrange(120)] = draw.choice(words)
        texts.append(" ".join(text))
    texts += [" ".join(draw.choice(words) for _ in range(60)) for _ in range(40)]
    texts += [texts[0].upper(), texts[1].replace(" ", " - "), "", None, "two words", "İstanbul office now", None]
    return [(2023 + i % 2, i, draw.choice(["a", "b", None]), t) for i, t in enumerate(texts)]


def test_vacancies_of_made_up_ads(spark):
    df = spark.createDataFrame(made_up_ads(80), "export_year int, id long, source string, text string").repartition(4)
    check(df.collect(), vacancies(df).collect())
    assert vacancies(df.limit(0)).collect() == []


@pytest.mark.parametrize("changes", [3, 14])
def test_comparisons_grow_with_the_family_not_its_square(spark, monkeypatch, changes):
    """For families of copies, and for texts that are all a little too different."""
    compared = []

    def counting(df, label):
        out = keep(df, label)
        if label == "family-judged":
            compared[-1] += out.count()
        return out

    keep = families.stored
    monkeypatch.setattr(families, "stored", counting)
    for size in (100, 400):
        draw = random.Random(1)
        base = [f"w{draw.randrange(900)}" for _ in range(150)]
        rows = []
        for i in range(size):
            text = list(base)
            for place in draw.sample(range(150), changes // 2):
                text[place] = f"x{draw.randrange(10**6)}"
            rows.append((i, " ".join(text)))
        compared.append(0)
        df = spark.createDataFrame(rows, "id int, text string")
        families.with_families(df, "text").select(F.count_distinct("family")).collect()
    assert compared[1] < 8 * compared[0]
