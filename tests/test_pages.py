"""API pages: audit, completeness, record flattening, landing and the daily load."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from jobtide.plans import pages
from jobtide.session import run_dir
from jobtide.sinks.daily_target import DailyTarget
from jobtide.sources.pages import usable_pages
from tests.conftest import tables
from tests.oracle import assert_same_rows

CASES = [
    (pages.page_audit, pages.PAGE_AUDIT_SQL),
    (pages.page_completeness, pages.PAGE_COMPLETENESS_SQL),
    (pages.page_postings, pages.PAGE_POSTINGS_SQL),
    (pages.daily_land_ndjson, pages.LAND_NDJSON_SQL),
    (pages.daily_load, pages.DAILY_LOAD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, scale):
    d = tables(scale)
    assert_same_rows(job(spark, d), d, sql)


def _pages(spark, rows):
    return spark.createDataFrame(
        rows, "page_id BIGINT, run_id BIGINT, run_date DATE, location STRING, fetched_at TIMESTAMP, "
              "status INT, body STRING")


def _body(page, count, n=1):
    """A made-up API response for the tests."""
    results = [{"id": page * 100 + i, "publication_date": "2025-01-01T10:00:00Z", "name": "x",
                "categories": [{"name": "IT"}], "levels": [{"name": "Mid"}],
                "locations": [{"name": "Cork"}]} for i in range(n)]
    return json.dumps({"page": page, "page_count": count, "results": results})


D = dt.date(2025, 1, 1)
T0 = dt.datetime(2025, 1, 1, 2, 0)


def test_page_bounds(spark):
    def kept(count, pages_saved):
        rows = [(p, 1, D, "cork", T0, 200, _body(p, count)) for p in pages_saved]
        return sorted(r.page for r in usable_pages(_pages(spark, rows)).collect())

    assert kept(0, range(0, 121)) == [1]
    assert kept(3, range(0, 121)) == [1, 2, 3]
    assert kept(120, range(0, 121)) == list(range(1, 100))


def test_retried_page_counts_once_and_problems(spark):
    rows = [
        (1, 1, D, "cork", T0, 200, _body(1, 2)),
        (2, 1, D, "cork", T0 + dt.timedelta(seconds=5), 200, _body(1, 2, n=2)),  # retry wins
        (3, 1, D, "cork", T0, 429, '{"code": 429, "error": "Rate limit exceeded"}'),
        # deliberately cut-off body, made up for the test
        (4, 1, D, "cork", T0, 200, '{"page": 2, "page_count": 2, "results": [{"id": 1'),
        (5, 1, D, "cork", T0, 200, '{"page": 2, "page_count": 2}'),
        (6, 1, D, "cork", T0, 200, '{"page": 1.5, "page_count": 2}'),
    ]
    audit = {r.page_id: r for r in pages.audit_pages(_pages(spark, rows)).collect()}
    assert audit[1].problem == "retried" and not audit[1].usable
    assert audit[2].problem is None and audit[2].results == 2
    assert audit[3].problem == "http_error"
    assert audit[4].problem == "invalid_json" and audit[4].results is None
    assert audit[5].problem == "no_results" and audit[5].usable and audit[5].results == 0
    assert audit[6].problem == "missing_page"
    with pytest.raises(Exception, match="page or page_count missing"):
        pages.audit_pages(_pages(spark, rows), strict=True).collect()


def test_rerunning_loaded_dates_adds_nothing(spark):
    rows = [(1, 1, D, "cork", T0, 200, _body(1, 1, n=3))]
    workspace = run_dir(spark, "test-daily-load")
    target = DailyTarget(spark, f"{workspace}/target")
    first = pages.run_daily(spark, _pages(spark, rows), workspace, target).count()
    assert first == 3
    again = pages.run_daily(spark, _pages(spark, rows), workspace, target).count()
    assert again == 3  # the loads so far; nothing new was added
    assert target.read().count() == 3
