"""Streaming daily load, sampling, approximate and similarity jobs."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from jobtide.plans import daily, historic_reports as hr, reports as r, streaming_jobs as sj
from jobtide.session import run_dir
from jobtide.sinks.daily_target import DailyTarget
from jobtide.sources.tables import read_table, table_path
from jobtide.streaming.daily_stream import drain, land, landed_schema, start_daily_stream
from tests.conftest import tables
from tests.oracle import rows_of_spark, rows_of_sql


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stream_equals_batch_replay(spark, scale):
    d = tables(scale)
    streamed = sj.daily_stream_load(spark, d)
    target = DailyTarget(spark, run_dir(spark, "test-replay"), base_path=table_path(d, "job_stage"))
    daily.catch_up(target, read_table(spark, d, "daily_postings"))
    assert Counter(rows_of_spark(streamed)) == Counter(rows_of_spark(target.read()))


def test_stream_restart_reads_only_new_dates(spark):
    """Small batches, many files per run date and a restart in between give the replay's target."""
    d = tables("sf0.01")
    lines = read_table(spark, d, "daily_postings")
    dates = sorted(x[0] for x in lines.select("run_date").distinct().collect())[-40:]
    lines = lines.where(F.col("run_date") >= dates[0])
    work = run_dir(spark, "test-stream")
    target = DailyTarget(spark, f"{work}/target", base_path=table_path(d, "job_stage"))
    for part in (dates[:20], dates[20:]):
        for some in (part[:9], part[9:10], part[10:]):
            with_files = lines.where(F.col("run_date").isin(some)).repartition(5)
            spark.conf.set("spark.sql.files.maxRecordsPerFile", 3)
            land(with_files, f"{work}/landed")
            spark.conf.unset("spark.sql.files.maxRecordsPerFile")
        query = start_daily_stream(spark, f"{work}/landed", landed_schema(lines), target, f"{work}/ckpt",
                                   max_arrivals_per_trigger=1)
        drain(query)
        assert [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]] == [9, 1, 10]
    replay = DailyTarget(spark, run_dir(spark, "test-replay"), base_path=table_path(d, "job_stage"))
    daily.catch_up(replay, lines)
    assert Counter(rows_of_spark(target.read())) == Counter(rows_of_spark(replay.read()))


def test_sample_is_within_bounds_and_stable(spark):
    d = tables("sf0.1")
    sample = sj.posting_sample_by_category(spark, d)
    got = rows_of_spark(sample)
    assert len(got) == len(set(got))
    again = rows_of_spark(sj.posting_sample_by_category(spark, d))
    assert Counter(got) == Counter(again)
    pop = rows_of_sql(d, "SELECT category_name, count(DISTINCT job_id) FROM job_stage "
                         "WHERE category_name IS NOT NULL GROUP BY 1")
    stage_pairs = set(rows_of_sql(d, "SELECT DISTINCT category_name, job_id FROM job_stage"))
    assert set(got) <= stage_pairs
    per_cat = Counter(c for c, _ in got)
    for cat, n in pop:
        k = per_cat.get(cat, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1


def test_distinct_postings_estimate_within_five_percent(spark):
    d = tables("sf0.1")
    est = {m: e for m, e in rows_of_spark(r.distinct_postings_approx(spark, d))}
    exact = dict(rows_of_sql(d, "SELECT CAST(date_trunc('month', publication_date AT TIME ZONE 'UTC') AS DATE), "
                                "count(DISTINCT id) FROM daily_postings WHERE publication_date IS NOT NULL GROUP BY 1"))
    assert set(est) == set(exact)
    for m, n in exact.items():
        assert abs(est[m] - n) <= 0.05 * n


def test_salary_percentiles_rank_error(spark):
    d = tables("sf0.1")
    got = {row[0]: row for row in rows_of_spark(hr.salary_percentiles_approx(spark, d))}
    values = defaultdict(list)
    pat = re.compile(r"^\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*$")
    for row in read_table(spark, d, "historic_landing").select(
            "export_year", F.col("salary.value._numberDouble").alias("s")).collect():
        if row.s is not None and pat.match(row.s):
            values[row.export_year].append(float(row.s))
    assert set(got) == set(values)
    for year, vals in values.items():
        n = len(vals)
        _, count, p10, p50, p90 = got[year]
        assert count == n
        for q, v in ((0.1, p10), (0.5, p50), (0.9, p90)):
            assert sum(x < v for x in vals) <= (q + 0.01) * n
            assert sum(x <= v for x in vals) >= (q - 0.01) * n


def _shingles(text):
    toks = re.findall(r"[^\W_]+", text.lower())
    return {" ".join(toks[i:i + 3]) for i in range(len(toks) - 2)} if len(toks) >= 3 else None


def test_near_duplicates_against_brute_force(spark):
    d = tables("sf0.01")
    rows = [r for t in ("historic_landing", "recent_landing")
            for r in read_table(spark, d, t).select("export_year", "id", "text").collect()]
    sets = {(x.export_year, x.id): _shingles(x.text) for x in rows if x.text is not None}
    sets = {k: v for k, v in sets.items() if v}
    keys = sorted(sets)
    truth = {}
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            inter = len(sets[a] & sets[b])
            if inter:
                j = inter / len(sets[a] | sets[b])
                if j >= 0.7:
                    truth[(a, b)] = j
    got = {((y1, i1), (y2, i2)): j for y1, i1, y2, i2, j in hr.near_duplicate_postings(spark, d).collect()}
    # equal texts are paired with the first of them, which stands for all in other pairs
    first: dict = {}
    for k in keys:
        first.setdefault(frozenset(sets[k]), k)
    rep = {k: first[frozenset(sets[k])] for k in keys}
    assert {p for p, j in got.items() if j == 1} == {(rep[k], k) for k in keys if rep[k] != k}
    high = [p for p, j in truth.items() if j >= 0.9]
    assert sum(rep[a] == rep[b] or tuple(sorted((rep[a], rep[b]))) in got for a, b in high) >= 0.95 * len(high)
    for p, j in got.items():
        assert p in truth and abs(truth[p] - j) < 1e-9
