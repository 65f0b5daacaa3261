"""Daily pipeline: flattening, first and incremental loads, merge, replay, checks."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from jobtide.plans import daily
from jobtide.schemas import DAILY_TARGET_COLUMNS
from jobtide.session import run_dir
from jobtide.sinks.bucketed import BucketedTable
from jobtide.sinks.daily_target import DailyTarget
from jobtide.sources.tables import read_table, table_path
from tests.oracle import assert_same_rows
from tests.test_plans import plan

CASES = [
    (daily.daily_first_load, daily.FIRST_LOAD_SQL),
    (daily.unnest_daily_outer, daily.OUTER_UNNEST_SQL),
    (daily.daily_incremental_load, daily.INCREMENTAL_BY_TIMESTAMP_SQL),
    (daily.daily_incremental_by_job, daily.INCREMENTAL_BY_JOB_SQL),
    (daily.daily_incremental_not_in, daily.NOT_IN_SQL),
    (daily.daily_merge_by_job, daily.MERGE_BY_JOB_SQL),
    (daily.daily_catch_up_replay, daily.CATCH_UP_SQL),
    (daily.daily_fanout_report, daily.FANOUT_REPORT_SQL),
    (daily.daily_line_dedup, daily.LINE_DEDUP_SQL),
    (daily.daily_batch_validation, daily.BATCH_VALIDATION_SQL),
    (daily.daily_load_summary, daily.LOAD_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, scale):
    from tests.conftest import tables
    d = tables(scale)
    assert_same_rows(job(spark, d), d, sql)


def _lines(spark, rows):
    schema = ("id BIGINT, run_date DATE, publication_date TIMESTAMP, name STRING, short_name STRING, "
              "type STRING, contents STRING, company STRUCT<id: BIGINT, name: STRING, short_name: STRING>, "
              "categories ARRAY<STRUCT<name: STRING>>, levels ARRAY<STRUCT<name: STRING, short_name: STRING>>, "
              "locations ARRAY<STRUCT<name: STRING>>, refs STRUCT<landing_page: STRING>")
    return spark.createDataFrame(rows, schema)


def _line(i, day, pub, cats, levels, locs, company="Acme"):
    """A made-up landed posting line for the tests."""
    return (i, day, pub, f"job {i}", None, "external", "<p>x</p>",
            None if company is None else (1, company, None),
            None if cats is None else [(c,) for c in cats],
            None if levels is None else [(lv, None) for lv in levels],
            None if locs is None else [(lc,) for lc in locs], None)


T9 = dt.datetime(2024, 11, 1, 9, 0)
T10 = dt.datetime(2024, 11, 1, 10, 0)
D1, D2 = dt.date(2024, 11, 1), dt.date(2024, 11, 2)


def test_flatten_golden_case(spark):
    lines = _lines(spark, [
        _line(1, D1, T9, ["Data", "IT"], ["Senior"], ["Dublin", "Remote"]),
        _line(2, D1, T10, [], ["Mid"], ["Cork"]),
        _line(3, D1, T9, ["IT", "IT"], ["Mid"], ["Cork"], company=None),
    ])
    flat = daily.flatten_daily(lines)
    assert flat.count() == 6
    assert flat.where("job_id = 3 AND company_name IS NULL").count() == 2
    assert daily.flatten_daily(lines, outer=True).count() == 7


def test_incremental_second_run_adds_nothing(spark):
    lines = _lines(spark, [
        _line(1, D1, T9, ["Data"], ["Senior"], ["Dublin"]),
        _line(4, D1, None, ["IT"], ["Mid"], ["Cork"]),
    ])
    target = DailyTarget(spark, run_dir(spark, "test-target"))
    first = daily.load_new_rows(target, daily.flatten_daily(lines), "publication_date", "a")
    assert first.count() == 2
    again = daily.load_new_rows(target, daily.flatten_daily(lines), "publication_date", "b")
    assert again.count() == 0
    # re-running a load with the same label replaces it instead of doubling it
    rerun = daily.load_new_rows(target, daily.flatten_daily(lines), "publication_date", "a")
    assert rerun.count() == 2
    assert target.read().count() == 2


def test_not_in_null_rules(spark):
    from jobtide.operators.incremental import not_in_target
    batch = spark.createDataFrame([(1,), (2,), (None,)], "k INT")

    def keep(target_keys):
        target = spark.createDataFrame([(k,) for k in target_keys], "k INT")
        return sorted(r.k if r.k is not None else -1 for r in not_in_target(batch, target, "k").collect())

    assert keep([]) == [-1, 1, 2]
    assert keep([1]) == [2]
    assert keep([1, None]) == []


def test_catch_up_resumes_with_same_result(spark):
    lines = _lines(spark, [
        _line(1, D1, T9, ["Data"], ["Senior"], ["Dublin"]),
        _line(2, D1, T9, ["IT"], ["Mid"], ["Cork"]),          # same batch: both kept
        _line(3, D2, T9, ["IT"], ["Mid"], ["Cork"]),          # later batch: blocked
        _line(4, D2, T10, ["IT"], ["Mid"], ["Galway"]),
    ])
    one_go = DailyTarget(spark, run_dir(spark, "test-replay"))
    all_rows = daily.catch_up(one_go, lines).collect()
    stepped = DailyTarget(spark, run_dir(spark, "test-replay"))
    daily.catch_up(stepped, lines.where(F.col("run_date") == D1))
    resumed = daily.catch_up(stepped, lines).collect()
    assert sorted(map(tuple, all_rows)) == sorted(map(tuple, resumed))
    assert sorted(r.job_id for r in all_rows) == [1, 2, 4]


def test_merge_rewrites_only_the_buckets_of_its_jobs(spark, sf001):
    table = BucketedTable(spark, run_dir(spark, "test-merge"), "job_id", buckets=16)
    with pytest.raises(FileNotFoundError):
        table.read()
    stage = read_table(spark, sf001, "job_stage").select("job_id", "job_name")
    stage = stage.unionByName(spark.createDataFrame([(None, "no id"), (None, "no id")], stage.schema))
    table.publish(stage)
    old, before = table.read(), table.folders()
    some = [r[0] for r in stage.where("job_id is not null").select("job_id").distinct().orderBy("job_id").limit(3).collect()]
    keys = spark.createDataFrame([(i,) for i in [*some, -1, None]], "job_id long")
    rows = spark.createDataFrame([(some[0], "new"), (some[0], "new"), (-1, "added")], stage.schema)
    written = table.merge(keys, rows)
    after = table.folders()
    assert 0 < len(written) <= 4 and all((before.get(b) == after.get(b)) == (b not in written) for b in range(16))
    assert Counter(map(tuple, old.collect())) == Counter(map(tuple, stage.collect()))  # the old version is still there
    kept = [tuple(r) for r in stage.collect() if r.job_id not in some or r.job_id is None]
    assert Counter(map(tuple, table.read().collect())) == Counter(kept + [tuple(r) for r in rows.collect()])


def test_flattening_sizes_do_not_depend_on_ansi_mode(spark):
    from jobtide.operators.unnest import fanout
    lines = _lines(spark, [_line(1, D1, T9, None, ["Mid"], ["Cork"]), _line(2, D1, T9, ["A"], ["B"], ["C", "D"])])
    old = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        sizes = sorted(r[0] for r in lines.select(
            fanout([F.col("categories"), F.col("levels"), F.col("locations")])).collect())
        outer = sorted(r[0] for r in lines.select(
            fanout([F.col("categories"), F.col("levels"), F.col("locations")], outer=True)).collect())
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)
    assert sizes == [0, 2] and outer == [1, 2]


def test_two_day_golden_case(spark):
    """First load, then a second day keyed on the timestamp or on the job id."""
    T10b = dt.datetime(2024, 11, 1, 10, 0)
    day1 = _lines(spark, [
        _line(1, D1, T9, ["Data", "IT"], ["Senior"], ["Dublin", "Remote"]),
        _line(2, D1, T10b, [], ["Mid"], ["Cork"]),
        _line(3, D1, T9, ["IT", "IT"], ["Mid"], ["Cork"], company=None),
    ])
    day2 = _lines(spark, [
        _line(1, D2, T9, ["Data"], ["Senior"], ["Dublin"]),
        _line(2, D2, T10b, ["Data"], ["Mid"], ["Cork"]),
        _line(3, D2, dt.datetime(2024, 11, 2, 9, 0), ["IT"], ["Mid"], ["Cork"]),
        _line(4, D2, T9, ["IT"], ["Mid"], ["Cork"]),
        _line(5, D2, dt.datetime(2024, 10, 1, 9, 0), ["IT"], ["Mid"], ["Cork"]),
    ])
    for key, want in (("publication_date", {2, 3, 5}), ("job_id", {2, 4, 5})):
        target = DailyTarget(spark, run_dir(spark, "test-golden"))
        first = daily.load_new_rows(target, daily.flatten_daily(day1), key, "day1")
        assert first.count() == 6
        added = daily.load_new_rows(target, daily.flatten_daily(day2), key, "day2")
        assert {r.job_id for r in added.collect()} == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("outer", [False, True])
def test_flat_row_count_is_the_sum_of_length_products(spark, scale, outer):
    from jobtide.operators.unnest import fanout
    from tests.conftest import tables
    lines = read_table(spark, tables(scale), "daily_postings")
    expected = lines.select(F.sum(fanout([F.col("categories"), F.col("levels"), F.col("locations")],
                                         outer=outer))).first()[0]
    assert daily.flatten_daily(lines, outer=outer).count() == expected


def test_replay_in_chunks_equals_one_pass(spark, sf001):
    from tests.oracle import rows_of_spark
    lines = read_table(spark, sf001, "daily_postings")
    one = DailyTarget(spark, run_dir(spark, "test-replay"), base_path=table_path(sf001, "job_stage"))
    chunked = DailyTarget(spark, run_dir(spark, "test-replay"), base_path=table_path(sf001, "job_stage"))
    a = rows_of_spark(daily.catch_up(one, lines))
    b = rows_of_spark(daily.catch_up(chunked, lines, dates_per_job=40))
    from collections import Counter
    assert Counter(a) == Counter(b) and a


def test_a_load_reads_only_the_key_months_of_its_batch(spark):
    days = [dt.datetime(2023, 12, 31, 23, 59, 59, 999999), dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 29, 12), None]
    stored = spark.createDataFrame([(i, d) for i, d in enumerate(days)], "job_id BIGINT, publication_date TIMESTAMP")
    missing = [F.lit(None).cast("string").alias(c) for c in DAILY_TARGET_COLUMNS[2:]]
    base = f"{run_dir(spark, 'test-months')}/base"
    stored.select("*", *missing).write.parquet(base)
    target = DailyTarget(spark, run_dir(spark, "test-months"), base_path=base)
    target.write_loads(stored.where("job_id = 1").select("*", *missing), label="first")

    def held(*batch):
        index = target.key_index("publication_date", batch=spark.createDataFrame([(d,) for d in batch], "publication_date TIMESTAMP"))
        return plan(index), {r[0] for r in index.collect()}

    shown, keys = held(dt.datetime(2024, 1, 31))
    assert keys == {days[1]}
    scans = [line for line in shown.splitlines() if "PartitionFilters" in line]
    assert len(scans) == 2 and all(re.search(r"PartitionFilters: \[[^\]]*month#\d+ (=|IN) ", line) for line in scans)
    assert held(None)[1] == {None}
    assert held(days[0], None)[1] == {days[0], None}
    assert held()[1] == set()
    assert {r[0] for r in target.key_index("publication_date").collect()} == set(days)
