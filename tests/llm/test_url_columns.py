"""Columns of the pages stay, whatever they are called."""

from __future__ import annotations

from jobtide.llm.urls import judged_urls


def test_columns_named_like_parts_of_the_filter_stay(spark):
    pages = spark.createDataFrame([(1, "http://a.example/x", 7, "kept"), (2, "http://b.example/y", 8, None)],
                                  "page_id INT, url STRING, block INT, w0 STRING")
    listed = spark.createDataFrame([("a.example/x",)], "address STRING")
    found = {r.page_id: (r.block, r.w0, r.verdict) for r in judged_urls(pages, listed, [("allow", "org/")]).collect()}
    assert found == {1: (7, "kept", "block"), 2: (8, None, "allow")}
