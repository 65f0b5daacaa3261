"""Repeated strings: how they are found and how their places are kept."""

from __future__ import annotations

import pytest

from jobtide.llm import repeats
from jobtide.session import settings

DOC = "doc struct<no_key: boolean, key: bigint, hash: bigint>"
TEXT = " ".join(f"word{i}" for i in range(200))


@pytest.mark.parametrize("rows_at_once", ["1", "2", "10000"])
def test_a_string_is_later_if_it_also_starts_earlier(spark, rows_at_once):
    a, b, none, other = (False, 1, 10), (False, 2, 20), (True, None, 5), (True, None, 6)
    rows = [(a, 1, 7), (a, 1, 8), (a, 1, 8), (b, 2, 7), (b, 2, 7), (a, 4, 9), (a, 3, 9), (none, 0, 7), (other, 0, 7), (none, 1, 6)]
    strings = spark.createDataFrame([(d, s, f) for d, f, s in rows], f"{DOC}, string bigint, first int")
    with settings(spark, spark__sql__execution__arrow__maxRecordsPerBatch=rows_at_once):
        found = repeats.later_strings(strings)
        assert {(tuple(r.doc), r.first, r.last) for r in found.collect()} == {
            (b, 2, 2), (a, 4, 4), (none, 0, 0), (other, 0, 0)}
        assert found._jdf.queryExecution().sparkPlan().toString().count("Exchange") == 1  # no second copy to join with


def test_a_copied_text_is_one_span(spark):
    docs = spark.createDataFrame([(1, TEXT), (2, TEXT), (2, TEXT), (None, "new " + TEXT), (4, None), (5, ""), (6, TEXT[:99])],
                                 "doc_id bigint, text string")
    found = {r.doc.key: [tuple(s) for s in r.spans] for r in repeats.repeated_starts(docs, "doc_id", "text", 100).collect()}
    assert found == {2: [(0, len(TEXT) - 100)], None: [(4, len(TEXT) - 96)]}


def test_spans_are_joined_only_without_a_gap(spark):
    spans = [[(0, 3), (4, 4), (4, 4), (5, 9), (11, 12), (20, 20)], [(7, 7)], []]
    df = spark.createDataFrame([(s,) for s in spans], "spans array<struct<first: int, last: int>>")
    assert [[tuple(s) for s in r[0]] for r in df.select(repeats.joined_spans(df.spans)).collect()] == [
        [(0, 9), (11, 12), (20, 20)], [(7, 7)], []]
