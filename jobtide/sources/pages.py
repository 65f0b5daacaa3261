"""Saved responses of the paged postings API.

Each stored page is one HTTP response: a status and a JSON body with
``page``, ``page_count`` and a ``results`` array of posting objects.  The
daily load asks for pages 1..min(page_count, 99) of each fetch run, so a page
is *usable* when the request succeeded, the body is a JSON object with
integer ``page`` and ``page_count``, and the page lies in that range.  A page
saved twice within one run (a retried request) counts once: the copy fetched
last wins, then the higher page id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtide.functions.convert import try_iso_timestamp
from jobtide.functions.json import is_json_object
from jobtide.schemas import DAILY_RECORD_DDL, PAGE_DDL

FIRST_PAGE = 1
LAST_PAGE = 99


def last_requested_page(page_count: Column, first: int = FIRST_PAGE, last: int = LAST_PAGE) -> Column:
    """The last page the loader asks for: max(first, min(page_count, last))."""
    return F.greatest(F.lit(first), F.least(page_count, F.lit(last)))


def parse_pages(pages: DataFrame) -> DataFrame:
    """Stored pages with the body's fields parsed.

    Adds ``valid_json`` (the body is one JSON object), ``page`` and
    ``page_count`` (JSON integers, else NULL), ``has_results`` (the body has
    a ``results`` field) and ``results`` (the elements as JSON text).
    """
    valid = is_json_object(F.col("body"))
    parsed = F.when(valid, F.from_json(F.col("body"), PAGE_DDL))
    return pages.select(
        "*",
        valid.alias("valid_json"),
        parsed["page"].alias("page"),
        parsed["page_count"].alias("page_count"),
        F.when(valid, F.array_contains(F.json_object_keys(F.col("body")), "results")).alias("has_results"),
        parsed["results"].alias("results"))


def in_bounds(first: int = FIRST_PAGE, last: int = LAST_PAGE) -> Column:
    return F.col("page").between(F.lit(first), last_requested_page(F.col("page_count"), first, last))


def usable_pages(pages: DataFrame, first: int = FIRST_PAGE, last: int = LAST_PAGE) -> DataFrame:
    """Parsed pages the daily load uses, one per (run_id, page).

    The retry copies of one page of one run are few, so the window that keeps
    the latest copy works on small groups.
    """
    parsed = parse_pages(pages)
    ok = (parsed.where((F.col("status") == 200) & F.col("valid_json")
                       & F.col("page").isNotNull() & F.col("page_count").isNotNull())
          .where(in_bounds(first, last)))
    latest = Window.partitionBy("run_id", "page").orderBy(F.col("fetched_at").desc(), F.col("page_id").desc())
    return ok.withColumn("__n", F.row_number().over(latest)).where("__n = 1").drop("__n")


def page_records(pages: DataFrame) -> DataFrame:
    """One row per element of ``results`` of usable pages: run_date, run_id, page, record.

    ``record`` is the posting object as one line of JSON text (nulls kept).
    No deduplication: a posting on several pages or runs gives several rows.
    """
    return usable_pages(pages).select("run_date", "run_id", "page",
                                      F.explode("results").alias("record"))


def parse_records(records: DataFrame, text: str = "record") -> DataFrame:
    """Typed posting fields from JSON text; ``publication_date`` read as UTC."""
    r = F.col("__parsed")  # a column of its own, so that each record is parsed once
    return records.withColumn("__parsed", F.from_json(F.col(text), DAILY_RECORD_DDL)).select(
        *records.columns,
        r["id"].alias("id"),
        try_iso_timestamp(r["publication_date"]).alias("publication_date"),
        r["name"].alias("name"),
        r["contents"].alias("contents"),
        r["company"].alias("company"),
        r["categories"].alias("categories"),
        r["levels"].alias("levels"),
        r["locations"].alias("locations"))
