"""Joins with a few documents leave the other texts where they are."""

from __future__ import annotations

import os

import pytest

from jobtide.llm import benchmarks, frames, lines, repeats
from jobtide.session import work_root

DOCS = "doc_id BIGINT, text STRING"


def words(name: str, n: int = 60) -> str:
    return " ".join(f"{name}x{i}" for i in range(n))


@pytest.fixture
def moved(monkeypatch):
    """How many rows each join with found documents takes."""
    counts, plain = [], frames.parted

    def counted(*args):
        named, others = plain(*args)
        counts.append(named.count())
        return named, others

    monkeypatch.setattr(frames, "parted", counted)
    return counts


def test_rows_are_parted_by_what_is_wanted(spark):
    rows = spark.range(-500, 500).selectExpr("id", "xxhash64(id) AS hash")
    wanted = rows.where("id % 100 = 0").select("hash").union(spark.sql("SELECT CAST(NULL AS BIGINT)"))
    named, others = ([r.id for r in part.collect()] for part in frames.parted(rows, rows["hash"], wanted))
    assert sorted(named + others) == list(range(-500, 500))
    assert {i for i in range(-500, 500) if i % 100 == 0} <= set(named)
    assert len(named) < 20


def test_clean_documents_stay_in_place(spark, moved):
    rows = [(i, words(f"d{i}")) for i in range(50)] + [(90, words("d7")), (None, words("e")), (None, None)]
    items = spark.createDataFrame([("a", words("d7", 20))], "item_id STRING, text STRING")
    left = benchmarks.decontaminated(spark.createDataFrame(rows, DOCS), items).collect()
    assert sorted(map(str, left)) == sorted(str(r) for r in spark.createDataFrame(
        [r for r in rows if r[1] != words("d7")], DOCS).collect())
    assert moved == [2]


def test_lines_are_cut_without_moving_other_texts(spark, moved):
    rows = [(i, words(f"d{i}")) for i in range(50)] + [(90, "new\n" + words("d7")), (None, None)]
    left = lines.without_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id: r.text for r in left} == dict(rows) | {90: "new"}
    assert moved == [1]


def test_runs_of_strings_are_not_kept_on_disk(spark, moved):
    folder = f"{work_root(spark)}/jobtide"
    os.makedirs(folder, exist_ok=True)
    before = set(os.listdir(folder))
    rows = [(i, words(f"d{i}")) for i in range(50)] + [(90, "new " + words("d7")), (None, None)]
    left = repeats.without_repeats(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id: bytes(r.kept) for r in left if r.n_removed} == {90: b"new "}
    assert {name.rsplit("-", 1)[0] for name in set(os.listdir(folder)) - before} == {"repeats"}
    assert moved == [1]
