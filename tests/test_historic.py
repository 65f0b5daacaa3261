"""Historic pipeline: ingest, line rewrite, year replacement, transform and numbering."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobtide.plans import historic
from jobtide.session import run_dir
from jobtide.sources.exports import parse_landing, renamed_type
from tests.conftest import tables
from tests.oracle import assert_same_rows

CASES = [
    (historic.historic_transform, historic.TRANSFORM_SQL),
    (historic.historic_fanout_report, historic.FANOUT_REPORT_SQL),
    (historic.historic_ingest, historic.INGEST_SQL),
    (historic.historic_ingest_line_rewrite, historic.INGEST_LINE_REWRITE_SQL),
    (historic.historic_replace_year, historic.REPLACE_YEAR_SQL),
    (historic.historic_end_to_end, historic.END_TO_END_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, scale):
    d = tables(scale)
    assert_same_rows(job(spark, d), d, sql)


# Three invented export lines, one per year (made up for the test).
GOLDEN = [
    ("postings-export-2020-10_ie.json", 1,
     '{"source":"a","text":"On-call role","position":{"workType":"Full-Time"},'
     '"salary":{"text":"$50-60k","value":{"$numberDouble":"55000.0"}},'
     '"orgTags":{"JOBNAMES":["Engineer","Developer"],"CATEGORIES":["IT"],"REQUIREMENTS":[],'
     '"SKILLS":["SQL","Python","Spark"]},"dateCreated":{"$date":{"$numberLong":"1601510400123"}}}'),
    ("postings-export-2021-10_ie.json", 1,
     '{"source":"b","contact":{"team":"HR"},"salary":{"value":{"$numberInt":"40000"}},'
     '"dateCreated":{"$date":{"$numberLong":"1633046400000"}}}'),
    ("postings-export-2022-10_ie.json", 1,
     '{"source":"c","score":-6.26,"orgTags":{"SKILLS":["SQL","SQL"]},'
     '"dateCreated":{"$date":{"$numberLong":"1664582400000"}}}'),
    ("postings-export-2022-10_ie.json", 2, "   "),
]


def _golden(spark):
    return spark.createDataFrame(GOLDEN, "file_name STRING, line_no BIGINT, line STRING")


def test_names_rewrite_keeps_values(spark):
    landing = parse_landing(_golden(spark))
    flat = historic.flatten_historic(landing)
    rows = flat.collect()
    assert len(rows) == 9
    a = [r for r in rows if r.job_source == "a"]
    assert len(a) == 6
    assert {r.work_type for r in a} == {"Full-Time"}
    assert {r.salary_in_text for r in a} == {"$50-60k"}
    assert {r.salary for r in a} == {"55000.0"}
    assert a[0].posted_time_stamp == dt.datetime(2020, 10, 1, 0, 0, 0, 123000)
    b = [r for r in rows if r.job_source == "b"]
    assert len(b) == 1 and b[0].salary is None and b[0].job_name is None
    assert sorted(r.id for r in rows) == list(range(1, 10))
    contact = landing.where("source = 'b'").first().contact
    assert contact == '{"team":"HR"}'


def test_whole_line_rewrite_damages_values(spark):
    landing = parse_landing(_golden(spark), rewrite_lines=True)
    flat = historic.flatten_historic(landing)
    rows = flat.collect()
    assert len(rows) == 8
    a = [r for r in rows if r.job_source == "a"]
    assert {r.work_type for r in a} == {"Full_Time"}
    assert {r.salary_in_text for r in a} == {"_50_60k"}
    broken = [r for r in rows if r.job_source is None]
    assert len(broken) == 1 and broken[0].posted_time_stamp is None


def test_numbering_is_dense_in_order(spark):
    flat = historic.historic_transform(spark, tables("sf0.01"))
    ids = [r.id for r in flat.select("id").collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))


def test_field_name_collision_is_rejected():
    t = T.StructType([T.StructField("a-b", T.StringType()), T.StructField("a_b", T.StringType())])
    with pytest.raises(ValueError, match="collision"):
        renamed_type(t)


def test_replace_year_clears_empty_year_and_keeps_others(spark):
    from jobtide.sinks.files import replace_partitions
    from jobtide.sources.exports import landing_columns
    path = run_dir(spark, "test-landing") + "/landing"
    replace_partitions(landing_columns(parse_landing(_golden(spark))), path, ["export_year"])
    before = spark.read.parquet(path).where("export_year <> 2021").collect()
    no_2021 = _golden(spark).where(~F.col("file_name").contains("2021"))
    historic.replace_year(no_2021, path, 2021)
    after = spark.read.parquet(path)
    assert after.where("export_year = 2021").count() == 0
    assert sorted(map(str, after.collect())) == sorted(map(str, before))


def test_strict_time_fails_on_bad_text(spark):
    line = '{"source":"x","dateCreated":{"$date":{"$numberLong":"_5"}}}'
    df = spark.createDataFrame([("postings-export-2020-10_ie.json", 1, line)],
                               "file_name STRING, line_no BIGINT, line STRING")
    with pytest.raises(Exception, match="not a 64-bit integer"):
        historic.flatten_historic(parse_landing(df)).collect()
    lenient = historic.flatten_historic(parse_landing(df), strict_time=False).collect()
    assert lenient[0].posted_time_stamp is None


def _obj(line):
    import json
    try:
        v = json.loads(line)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_declared_load_matches_python_parse(spark, scale):
    import json

    from jobtide.schemas import HISTORIC_DECLARED_FIELDS
    from jobtide.sources.tables import read_table
    d = tables(scale)
    lines = [r for r in read_table(spark, d, "export_lines").collect() if r.line.strip()]
    out = historic.historic_declared_load(spark, d)
    text_cols = [n for n, t in HISTORIC_DECLARED_FIELDS if t == "STRING"]
    json_cols = [n for n, t in HISTORIC_DECLARED_FIELDS if t == "VARIANT"]
    got = out.select("export_year", *text_cols,
                     *[F.to_json(F.col(c)).alias(c) for c in json_cols]).collect()
    assert len(got) == len(lines)

    def expected(r):
        rec = _obj(r.line) or {}
        year = int(r.file_name.split("export-")[1][:4])
        texts = []
        for c in text_cols:
            v = rec.get(c)
            texts.append(v if isinstance(v, str) or v is None else json.dumps(v, separators=(",", ":")))
        objs = [rec.get(c) for c in json_cols]
        return (year, tuple(texts), json.dumps(objs, sort_keys=True))

    def actual(r):
        objs = [json.loads(r[c]) if r[c] is not None else None for c in json_cols]
        return (r.export_year, tuple(r[c] for c in text_cols), json.dumps(objs, sort_keys=True))

    from collections import Counter
    assert Counter(map(actual, got)) == Counter(map(expected, lines))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_inferred_load_reads_every_record(spark, scale):
    from jobtide.sources.tables import read_table
    d = tables(scale)
    out = historic.historic_inferred_load(spark, d)
    lines = read_table(spark, d, "export_lines").collect()
    records = [r for r in lines if _obj(r.line) is not None]
    assert "export_year" in out.columns and "orgTags" in out.columns
    parsed = out.where(F.col("_corrupt_record").isNull()).count() if "_corrupt_record" in out.columns \
        else out.count()
    assert parsed == len(records)


def test_ingest_rejects_keys_that_collide_after_rewriting(spark):
    # made-up record holding both '$date' and '_date'
    line = '{"source":"x","dateCreated":{"$date":{"$numberLong":"1"},"_date":{"_numberLong":"2"}}}'
    df = spark.createDataFrame([("postings-export-2020-10_ie.json", 1, line)],
                               "file_name STRING, line_no BIGINT, line STRING")
    with pytest.raises(Exception, match="collision"):
        parse_landing(df).collect()


def _one_line(spark, line, year=2020):
    return spark.createDataFrame([(f"postings-export-{year}-10_ie.json", 1, line)],
                                 "file_name STRING, line_no BIGINT, line STRING")


def test_values_of_another_shape_are_null(spark):
    # made-up record whose fields hold numbers, objects and lists where text belongs
    line = ('{"source":5,"text":{"a":1},"name":"x","position":["y"],"orgCompany":{"name":true,"nameOrg":"z"},'
            '"orgTags":{"SKILLS":["sql",7,null],"JOBNAMES":"cook"}}')
    row = parse_landing(_one_line(spark, line)).first()
    assert (row.source, row.text, row.name, row.position) == (None, None, "x", None)
    assert (row.orgCompany.name, row.orgCompany.nameOrg) == (None, "z")
    assert (row.orgTags.SKILLS, row.orgTags.JOBNAMES) == (["sql", None, None], None)


def test_ingest_rejects_any_names_that_collide(spark):
    # made-up record with two names that the landing table doesn't keep
    with pytest.raises(Exception, match="collision"):
        parse_landing(_one_line(spark, '{"source":"x","other":{"a-b":1,"a_b":2}}')).collect()


def test_year_with_only_blank_lines_is_cleared(spark):
    path = run_dir(spark, "test-blank-year") + "/landing"
    historic.ingest(_golden(spark), path)
    historic.ingest(_one_line(spark, "  ", 2021), path)
    assert {r.export_year for r in spark.read.parquet(path).collect()} == {2020, 2022}


def test_export_files_are_loaded(spark):
    out = run_dir(spark, "test-export-files")
    for name, _, line in GOLDEN[:3]:
        spark.createDataFrame([(line,)], "value STRING").write.text(f"{out}/exports/{name}")
    got = historic.load_export_files(spark, f"{out}/exports", out)
    expected = historic.flatten_historic(parse_landing(_golden(spark)))
    columns = [c for c in got.columns if c != "id"]
    assert sorted(map(str, got.select(columns).collect())) == sorted(map(str, expected.select(columns).collect()))
    assert sorted(r.id for r in got.collect()) == list(range(1, 10))
