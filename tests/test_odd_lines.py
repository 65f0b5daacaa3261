"""Damaged, ambiguous and extreme values in lines and times.  All input is made up for the tests."""

import json
import time

import pytest
from pyspark.sql import functions as F

from jobtide.functions.convert import from_epoch_millis, try_iso_timestamp
from jobtide.functions.json import is_json_object, rewrite_json_keys
from jobtide.plans import exports, pages
from jobtide.session import run_dir
from jobtide.sinks.daily_target import DailyTarget
from jobtide.sources.exports import parse_landing

OBJECTS = ['{"a":1}', ' {"a":{"b":[1,2]}} ', "{}", '{"a":1,"a":2}', '{"a":"}{"}', '{"n":' + "9" * 900 + "}"]
DAMAGED = ['{"a":1}{"b":2}', '{"a":1} junk}', "{'a':1}", '{"a":"\t"}', '{"a":1},{"b":2}', '{"a":1}] }',
           "[1]", '"{}"', '{"a":1', "", "7", None, '{"a":NaN}']


def _lines(spark, lines, name="postings-export-2020-10_ie.json"):
    return spark.createDataFrame([(name, i, x) for i, x in enumerate(lines)],
                                 "file_name STRING, line_no BIGINT, line STRING")


def test_only_single_objects_count(spark):
    df = _lines(spark, OBJECTS + DAMAGED).select("line_no", is_json_object(F.col("line")).alias("ok"))
    assert [r.ok for r in df.orderBy("line_no").collect()] == [True] * len(OBJECTS) + [False] * len(DAMAGED)


def test_profile_survives_every_line(spark):
    got = {(r.path, r.kind): r.lines for r in exports.field_profile(_lines(spark, OBJECTS + DAMAGED)).collect()}
    assert got[("n", "number")] == 1 and got[("a", "number")] == 2


def test_keys_are_rewritten_and_values_kept(spark):
    cases = {'{"a":[-1,": x"]}': '{"a":[-1,": x"]}',
             '{"$a-b" : "c-d:", "e":{"f--g":"$\\""}}': '{"_a_b" : "c-d:", "e":{"f_g":"$\\""}}'}
    got = _lines(spark, list(cases)).select("line", rewrite_json_keys(F.col("line")).alias("r")).collect()
    assert {r.line: r.r for r in got} == cases


def test_long_record_is_rewritten_in_linear_time(spark):
    line = json.dumps({"a-b": "x-\"$ " * 80_000})
    df = _lines(spark, [line]).select(rewrite_json_keys(F.col("line")).alias("r"))
    start = time.monotonic()
    assert df.first().r == line.replace("a-b", "a_b")
    assert time.monotonic() - start < 10


@pytest.mark.parametrize("millis, known", [(0, True), (2**63 - 1, False), (-2**63, False), (None, False)])
def test_times_out_of_range_are_null(spark, millis, known):
    df = spark.createDataFrame([(millis,)], "m BIGINT").select(F.unix_micros(from_epoch_millis(F.col("m"))).alias("t"))
    assert (df.first().t is not None) == known


def test_date_only_text_is_utc(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2024-11-01",)], "t STRING")
        assert df.select(F.unix_seconds(try_iso_timestamp(F.col("t")))).first()[0] == 1730419200
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_two_files_of_a_year_are_numbered_by_line(spark):
    both = _lines(spark, ['{"name":"a"}'] * 3).unionByName(
        _lines(spark, ['{"name":"b"}'] * 3, "postings-export-2020-11_ie.json"))
    rows = parse_landing(both).orderBy("id").collect()
    assert [r.line_no for r in rows] == [0, 0, 1, 1, 2, 2] and len({r.id for r in rows}) == 6


def test_rerun_without_records_empties_its_date(spark):
    root = run_dir(spark, "test-relanding") + "/ndjson"
    rows = spark.sql("SELECT '2024-11-0' || d AS run_date, '{}' AS record FROM VALUES 1, 2 AS t(d)")
    pages.land_ndjson(rows, root, rows)
    pages.land_ndjson(rows.where("false"), root, rows.where("run_date LIKE '%1'"))
    assert [str(r.run_date) for r in spark.read.text(root).collect()] == ["2024-11-02"]


def test_single_load_is_written_without_a_shuffle(spark, monkeypatch):
    from jobtide.sinks import files
    hints = []
    monkeypatch.setattr(files, "rebalanced", lambda df, by: hints.append(tuple(by)) or df)
    target = DailyTarget(spark, run_dir(spark, "test-single-load"))
    target.write_loads(target.read(), label="one")
    assert hints[0] == ()
