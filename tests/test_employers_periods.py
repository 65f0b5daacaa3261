"""Employer names and period counts against exact Python and SQL."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from jobtide.plans.employers import directory, employer_directory
from jobtide.plans.period_counts import PeriodCounts, posting_counts_any_period
from jobtide.session import run_dir
from jobtide.sources.tables import read_table
from tests.conftest import tables
from tests.oracle import rows_of_sql

EXACT_COUNTS_SQL = """
WITH d AS (
    SELECT id, CAST(publication_date AT TIME ZONE 'UTC' AS DATE) AS day, unnest([
        {'d': 'company', 'v': [company.name]}, {'d': 'category', 'v': [x.name FOR x IN categories]},
        {'d': 'level', 'v': [x.name FOR x IN levels]}, {'d': 'location', 'v': [x.name FOR x IN locations]}]) AS g
    FROM daily_postings WHERE publication_date IS NOT NULL),
v AS (SELECT id, day, g.d AS dimension, unnest(g.v) AS value FROM d),
p AS (SELECT id, dimension, value, day, unnest(['day', 'week', 'month', 'quarter']) AS period FROM v WHERE value IS NOT NULL)
SELECT dimension, value, period, CAST(date_trunc(period, day) AS DATE) AS start, count(DISTINCT id) FROM p GROUP BY ALL"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_period_counts_are_close_to_exact(spark, scale):
    exact = {tuple(map(str, r[:4])): r[4] for r in rows_of_sql(tables(scale), EXACT_COUNTS_SQL)}
    found = {tuple(map(str, r[:4])): r[4] for r in posting_counts_any_period(spark, tables(scale)).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - n) <= max(0.05 * n, 1) for k, n in exact.items())


def test_run_dates_can_be_added_one_by_one_and_again(spark):
    lines = read_table(spark, tables("sf0.01"), "daily_postings")
    dates = sorted(r[0] for r in lines.select("run_date").distinct().collect())[-4:]
    lines = lines.where(F.col("run_date") >= dates[0])
    parts, whole = (PeriodCounts(spark, run_dir(spark, "periods")) for _ in range(2))
    for date in [*dates, dates[1]]:
        parts.add(lines.where(F.col("run_date") == date))
    whole.add(lines)
    assert sorted(parts.counts().collect()) == sorted(whole.counts().collect())
    assert parts.read().count() == whole.read().select("dimension", "value", "day").distinct().count()


def clean(name: str | None) -> str | None:
    return " ".join(name.lower().split()) or None if name else None


def expected(jobs: list, exports: list) -> set[tuple]:
    top = {}

    def find(name):
        top.setdefault(name, name)
        while top[name] != name:
            name = top[name]
        return name
    for pair in exports:
        known = sorted(find(n) for n in pair if n)
        if known:
            top[known[-1]] = known[0]
    names, ids, rows = defaultdict(set), defaultdict(set), defaultdict(int)
    for job, name in jobs:
        if name:
            ids[find(name)].add(job)
    for pair in exports:
        if any(pair):
            rows[find(next(n for n in pair if n))] += 1
    for name in list(top):
        names[find(name)].add(name)
    return {(n, e, len(own), len(ids[e]), rows[e]) for e, own in names.items() for n in own}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_employers_of_both_feeds(spark, scale):
    read = lambda t, *c: read_table(spark, tables(scale), t).select(*c).collect()
    jobs = read("job_stage", "job_id", "company_name") + read("daily_postings", "id", "company.name")
    exports = [r for t in ("historic_landing", "recent_landing") for r in read(t, "orgCompany.name", "orgCompany.nameOrg")]
    rows = employer_directory(spark, tables(scale)).collect()
    assert {tuple(r) for r in rows} == expected([(i, clean(n)) for i, n in jobs], [tuple(map(clean, r)) for r in exports])
    assert len({r.name for r in rows}) == len(rows)


def test_names_tied_through_others_are_one_employer(spark):
    jobs = [(1, "b"), (1, "c"), (2, "x"), (3, None), (2, "x")]
    exports = [("a", "b"), ("c", "b"), ("c", "d"), (None, "e"), ("f", None), (None, None), ("a", "a"), ("a", "b")]
    found = directory(spark.createDataFrame(jobs, "job_id int, name string"), spark.createDataFrame(exports, "name string, org string"))
    assert {tuple(r) for r in found.collect()} == expected(jobs, exports)
