"""Exports tables against the records as Python parses them."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F

from jobtide.functions.json import without_null_fields
from jobtide.plans import export_tables
from jobtide.session import run_dir, settings
from jobtide.sinks.versioned import VersionedTable
from jobtide.sources.tables import read_table
from tests.conftest import tables

# records made up for the test: fields of differing kinds, names and wrappers
ODD = ['{"a":1,"b":{"x":null,"y":[1,null,[]]},"c":"t"}', '{"a":"one","b":{"x":{}},"A":2,"c":null}', '{"b":[],"d":1.5}',
       '{"b":"\\":null,","d":2,"e":12345678901234567890}', '{"e":7,"f":[{"g":null,"h":1},null,{}]}', "{}", '{"i":{"j":null}}',
       '{"a":true,"x.y":[[1],[2.5]],"`":"q","i":{"j":{"k":[]}}}', "[1]", "", "{", '{"a":1} {"a":2}', "null"]


def cleaned(value):
    if isinstance(value, dict):
        return {k: cleaned(v) for k, v in value.items() if v is not None}
    return [cleaned(v) for v in value] if isinstance(value, list) else value


def expected(lines: list) -> list:
    found = []
    for row in lines:
        try:
            record = json.loads(row.line)
        except ValueError:
            continue
        if isinstance(record, dict):
            found.append((row.file_name, row.line_no, record))
    return found


def same(rows: list, lines: list) -> None:
    key = lambda r: (r[0], r[1], json.dumps(r[2], sort_keys=True))
    assert sorted([(r.file_name, r.line_no, json.loads(r.record)) for r in rows], key=key) == sorted(
        [(f, n, cleaned(r)) for f, n, r in expected(lines)], key=key)


@pytest.fixture(scope="module")
def odd_lines(spark):
    rows = [(f"postings-export-{2020 + i % 3}.json", i, line) for i, line in enumerate(ODD)] + [("more", 99, ODD[0])] * 2
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_no_value_is_lost_to_drift(spark, scale):
    same(export_tables.historic_drift_load(spark, tables(scale)).collect(),
         read_table(spark, tables(scale), "export_lines").collect())


def test_years_can_be_loaded_in_turn(spark, odd_lines):
    table = VersionedTable(spark, run_dir(spark, "drift"))
    for part in ("2020", "2021|more", "2022", "2021"):
        rows = export_tables.load_exports(odd_lines.where(F.col("file_name").rlike(part)), table)
    same(rows.collect(), odd_lines.collect())
    drift = {(".".join(r.path), r.arrays) for r in spark.read.parquet(f"{table.root}/_drift").collect()}
    assert drift == {("a", 0), ("b", 0), ("b.y", 1), ("d", 0), ("e", 0), ("x.y", 2)}
    with settings(spark, spark__sql__caseSensitive="true"):
        types = {f.name: f.dataType.simpleString() for f in table.read().schema}
    assert types["c"] == "string" and types["A"] == "bigint" and types["a"] == "variant"
    assert types["f"] == "array<struct<g:variant,h:bigint>>"


def test_null_fields_go_at_every_depth(spark):
    texts = [t for t in ODD if t.startswith("{") and t != "{" and "} {" not in t] + ['{"a":null}', '{"a":null,"b":null}', '{"b":1,"a":null}']
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", without_null_fields(F.col("t"))).collect()
    assert [json.loads(r[1]) for r in rows] == [cleaned(json.loads(t)) for t in texts]


def unwrap(value):
    while isinstance(value, dict) and len(value) == 1 and next(iter(value)).startswith("$"):
        value = next(iter(value.values()))
    return value


def convert(value, to: str):
    number = value if isinstance(value, str) else json.dumps(value) if type(value) in (int, float) else ""
    whole = int(number) if re.fullmatch(r"-?(0|[1-9]\d*)", number, re.A) and abs(int(number)) < 2**63 else None
    if to == "BIGINT":
        return whole
    if to == "DOUBLE":
        return float(number) if re.fullmatch(r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?", number, re.A) else None
    if whole is not None:
        return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=whole)
    if isinstance(value, str) and re.fullmatch(export_tables.INSTANT[1:-1], value, re.A):
        try:
            return dt.datetime.fromisoformat(value).astimezone(dt.timezone.utc).replace(tzinfo=None)
        except ValueError:
            return None
    return None


def typed_as_expected(rows: list, lines: list) -> None:
    wanted = []
    for file_name, line_no, record in expected(lines):
        values, failed = [], []
        for name, (field, to) in export_tables.EXPORT_COLUMNS.items():
            value = record
            for part in field.split("."):
                value = unwrap(value)
                value = value.get(part) if isinstance(value, dict) else None
            value = unwrap(value)
            values.append(None if value is None else convert(value, to))
            if value is not None and values[-1] is None:
                failed.append(name)
        wanted.append((file_name, line_no, *values, failed))
    assert sorted(map(repr, wanted)) == sorted(repr(tuple(r)) for r in rows)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_typed_load_equals_python(spark, scale):
    rows = export_tables.export_typed_load(spark, tables(scale))
    times = [F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS").alias(c) if t == "timestamp" else F.col(c) for c, t in rows.dtypes]
    found = [[dt.datetime.fromisoformat(v) if isinstance(v, str) and c in ("created", "expired", "scraped") else v
              for c, v in r.asDict().items()] for r in rows.select(*times).collect()]
    typed_as_expected(found, read_table(spark, tables(scale), "export_lines").collect())


def test_failures_are_counted_by_the_write(spark):
    lines = ['{"n":{"$numberLong":"5"}}', '{"n":5.0}', '{"n":"05"}', '{"n":{"$a":{"$b":6}}}', '{"n":null}', "{}", '{"n":[1]}',
             '{"n":{"$a":null}}', '{"n":9223372036854775808}', '{"n":{"$a":1,"$b":2}}', '{"$w":{"n":"7"}}']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "i int, t string")
    table, failures = export_tables.typed_records(df.select("i", F.parse_json("t").alias("record")),
                                                  {"whole": ("n", "BIGINT"), "any": ("n", "DOUBLE")}, run_dir(spark, "typed"))
    assert [r.whole for r in table.orderBy("i").collect()] == [5, None, None, 6, None, None, None, None, None, None, 7]
    assert failures == {"whole": 5, "any": 3}


def test_a_record_is_unwrapped_once_for_all_fields(spark):
    # records made up for the test: wrappers around, above and beside the wanted fields, and values without any
    texts = ['{"a":{"$x":{"b":{"$y":{"$z":1}}}},"c":{"$d":2}}', '{"$r":{"$s":{"a":{"b":3},"c":{"$d":[{"$e":4}]}}}}',
             '{"a":{"$x":1,"b":5},"c":{"$d":null}}', '{"a":[{"b":6}],"c":{}}', '{"c":"{\\"$d\\":7}"}', "{}", "null", "[]", None]
    records = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    taken = export_tables.with_fields(records.select("i", F.parse_json("t").alias("record")), {"b": "a.b", "c": "c", "d": "c"})
    rows = taken.select("i", *[F.to_json(n).alias(n) for n in ("b", "c", "d")]).orderBy("i").collect()
    assert [r.b for r in rows] == ["1", "3", "5", None, None, None, None, None, None]
    assert [r.c for r in rows] == [r.d for r in rows] == ["2", '[{"$e":4}]', "null", "{}", '"{\\"$d\\":7}"', None, None, None, None]
    plan = taken._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("aggregate(") == 5  # the record, a, a.b and c for each of its two columns
