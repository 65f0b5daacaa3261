"""File readers, set operations and small column helpers."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from jobtide.functions.convert import or_empty, to_long
from jobtide.operators.numbering import with_row_number, with_unique_id
from jobtide.operators.setops import merge_by_key, union_all
from jobtide.session import run_dir
from jobtide.sources.files import read_exports, read_lines, read_ndjson, read_saved_pages


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_file_readers_round_trip(spark):
    root = run_dir(spark, "test-files")
    # made-up responses and export lines for the test
    _write(f"{root}/pages/p1.json", json.dumps({"page": 1, "page_count": 1, "results": [{"id": 1}]}))
    _write(f"{root}/2020/a.json", '{"source":"a"}\n{"source":"b"}\n')
    _write(f"{root}/2021/b.json", '{"source":"c"}\n')
    pages = read_saved_pages(spark, f"{root}/pages").collect()
    assert len(pages) == 1 and json.loads(pages[0].body)["page"] == 1
    assert read_lines(spark, f"{root}/2020/a.json").count() == 2
    ex = read_exports(spark, {2021: f"{root}/2021/b.json", 2020: f"{root}/2020/a.json"})
    assert sorted((r.export_year, r.line) for r in ex.collect()) == [
        (2020, '{"source":"a"}'), (2020, '{"source":"b"}'), (2021, '{"source":"c"}')]
    declared = read_ndjson(spark, f"{root}/2020/a.json", schema="source STRING, missing STRING")
    assert sorted(r.source for r in declared.collect()) == ["a", "b"]
    assert read_ndjson(spark, f"{root}/2020/a.json").columns == ["source"]


def test_union_all_fills_missing_fields(spark):
    a = spark.createDataFrame([(1, (1, "x"))], "k INT, s STRUCT<a: INT, b: STRING>")
    b = spark.createDataFrame([(2, (2,))], "k INT, s STRUCT<a: INT>")
    out = sorted(union_all([a, b]).collect())
    assert out[1].s.b is None and len(out) == 2


def test_merge_by_key_replaces_all_rows_of_a_key(spark):
    t = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "k INT, v STRING")
    b = spark.createDataFrame([(1, "z")], "k INT, v STRING")
    assert sorted(map(tuple, merge_by_key(t, b, "k").collect())) == [(1, "z"), (2, "c")]


def test_numbering_and_ids(spark):
    df = spark.range(0, 1000).withColumn("g", F.col("id") % 7).select(F.col("id").alias("x"), "g")
    numbered = with_row_number(df, ["g", "x"]).collect()
    assert sorted(r.id for r in numbered) == list(range(1, 1001))
    first = min(numbered, key=lambda r: (r.g, r.x))
    assert first.id == 1
    ids = [r.id for r in with_unique_id(df).collect()]
    assert len(set(ids)) == 1000


def test_small_helpers(spark):
    df = spark.createDataFrame([(None, "12"), (["a"], None)], "a ARRAY<STRING>, t STRING")
    rows = df.select(F.size(or_empty("a")).alias("n"), to_long(F.col("t")).alias("v")).collect()
    assert [(r.n, r.v) for r in rows] == [(0, 12), (1, None)]


def test_phrase_matching_edges(spark):
    from jobtide.operators.phrases import phrase_occurrences
    # made-up texts for the test
    texts = spark.createDataFrame([
        (1, ".net developer, c# and node.js"),
        (2, "asp.net and c#m and node.jsx"),
        (3, "project  management / project management"),
        (4, "c#"),
        (5, ""),
        (6, None),
    ], "id BIGINT, t STRING")
    vocab = spark.createDataFrame([(".net",), ("c#",), ("node.js",), ("project management",), ("net",)], "phrase STRING")
    got = sorted((r.id, r.phrase) for r in phrase_occurrences(texts, ["id"], "t", vocab).collect())
    assert got == [(1, ".net"), (1, "c#"), (1, "net"), (1, "node.js"),
                   (2, "net"), (3, "project management"), (4, "c#")]


def test_phrases_of_symbols_only(spark):
    from jobtide.operators.phrases import phrase_occurrences
    # made-up texts for the test
    texts = spark.createDataFrame([(1, "c++ and a ++ b"), (2, "c++"), (3, "++"), (4, "a+++b"), (5, "x (++) y"),
                                   (6, "")], "id BIGINT, t STRING")
    vocab = spark.createDataFrame([("++",), ("c++",)], "phrase STRING")
    got = sorted((r.id, r.phrase) for r in phrase_occurrences(texts, ["id"], "t", vocab).collect())
    assert got == [(1, "++"), (1, "c++"), (2, "c++"), (3, "++"), (5, "++")]


def test_iso_timestamps_are_utc_whatever_the_session_zone(spark):
    import datetime as dt

    from jobtide.functions.convert import try_iso_timestamp
    df = spark.createDataFrame([("2024-12-26T12:20:00.000000Z",), ("2024-12-26T12:20:00",),
                                ("2024-12-26T13:20:00+01:00",), ("garbage",), (None,)], "t STRING")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = [r[0] for r in df.select(F.unix_micros(try_iso_timestamp(F.col("t")))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    want = int(dt.datetime(2024, 12, 26, 12, 20, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    assert got == [want, want, want, None, None]


def test_read_ndjson_infers_timestamps_on_request(spark):
    from pyspark.sql import types as T
    root = run_dir(spark, "test-ndjson")
    # made-up landed lines for the test
    _write(f"{root}/day/part.json", '{"id": 1, "publication_date": "2024-11-01T09:00:00Z"}\n'
                                    '{"id": 2, "publication_date": null}\n')
    plain = read_ndjson(spark, f"{root}/day")
    typed = read_ndjson(spark, f"{root}/day", infer_timestamps=True)
    assert isinstance(plain.schema["publication_date"].dataType, T.StringType)
    assert isinstance(typed.schema["publication_date"].dataType, T.TimestampType)
    assert typed.where("publication_date IS NULL").count() == 1


def test_small_vocabulary_leaves_the_words_of_texts_in_place(spark):
    from jobtide.operators.phrases import phrase_occurrences
    texts = spark.createDataFrame([(1, "c# developer")], "id BIGINT, t STRING")
    vocab = spark.createDataFrame([("c#",)], "phrase STRING")
    plan = phrase_occurrences(texts, ["id"], "t", vocab)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
