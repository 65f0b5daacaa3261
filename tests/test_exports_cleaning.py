"""Export quality jobs and cleaning steps."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from jobtide.functions.text import sanitize_text, strip_html
from jobtide.plans import cleaning, exports
from jobtide.sources.tables import read_table
from tests.conftest import tables
from tests.oracle import assert_same_rows

CASES = [
    (exports.export_malformed_lines, exports.MALFORMED_LINES_SQL),
    (exports.export_duplicate_postings, exports.DUPLICATE_POSTINGS_SQL),
    (exports.sanitize_lines, exports.SANITIZE_LINES_SQL),
    (cleaning.strip_html_contents, cleaning.STRIP_HTML_SQL),
    (cleaning.convert_historic_types, cleaning.CONVERT_TYPES_SQL),
    (cleaning.impute_defaults, cleaning.IMPUTE_DEFAULTS_SQL),
    (cleaning.filter_location, cleaning.FILTER_LOCATION_SQL),
    (cleaning.keyword_search, cleaning.KEYWORD_SEARCH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, scale):
    d = tables(scale)
    assert_same_rows(job(spark, d), d, sql)


def test_sanitize_text_cases(spark):
    df = spark.createDataFrame([("a___b",), ("a----b",), ("$$",), ("-$",), ("x–y",)], "s STRING")
    got = [r[0] for r in df.select(sanitize_text(F.col("s"))).collect()]
    assert got == ["a__b", "a__b", "_", "_", "x–y"]


def test_strip_html_cases(spark):
    df = spark.createDataFrame([
        ("<p>Build &amp; run</p>",),
        ("<SCRIPT>var x = '</p>';</SCRIPT><p>a&amp;lt;b</p><!-- c --> \n d",),
        ("<style>p {}</style>x &copy; y&nbsp;&middot;z",),
        (None,),
    ], "h STRING")
    got = [r[0] for r in df.select(strip_html(F.col("h"))).collect()]
    assert got == ["Build & run", "a&lt;b d", "x © y ·z", None]


def _rewrite_keys(value):
    if isinstance(value, dict):
        out = {}
        for k, v in value.items():
            nk = k.replace("$", "_").replace("-", "_").replace("__", "_")
            assert nk not in out
            out[nk] = _rewrite_keys(v)
        return out
    if isinstance(value, list):
        return [_rewrite_keys(v) for v in value]
    return value


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sanitize_field_names_matches_brute_force(spark, scale):
    d = tables(scale)
    got = {(r.file_name, r.line_no): json.loads(r.record)
           for r in exports.sanitize_field_names(spark, d).collect()}
    lines = read_table(spark, d, "export_lines").collect()
    want = {}
    for r in lines:
        try:
            value = json.loads(r.line)
        except ValueError:
            continue
        if isinstance(value, dict):
            want[(r.file_name, r.line_no)] = _rewrite_keys(value)
    assert got == want


def test_sanitize_field_names_rejects_collisions(spark):
    # made-up record whose keys collide after rewriting
    from jobtide.functions.json import check_unique_keys, rewrite_json_keys
    df = spark.createDataFrame([('{"a-b": 1, "a_b": 2}',), ('{"x": "$-", "k$": {"y-z": [1]}}',)], "l STRING")
    ok = df.where("l LIKE '%x%'").select(check_unique_keys(F.col("l"), rewrite_json_keys(F.col("l"))))
    assert json.loads(ok.first()[0]) == {"x": "$-", "k_": {"y_z": [1]}}
    with pytest.raises(Exception, match="collision"):
        df.select(check_unique_keys(F.col("l"), rewrite_json_keys(F.col("l")))).collect()


def _profile(value, prefix, out):
    kind = ("null" if value is None else "boolean" if isinstance(value, bool)
            else "number" if isinstance(value, (int, float)) else "string" if isinstance(value, str)
            else "array" if isinstance(value, list) else "object")
    out.add((prefix, kind))
    if isinstance(value, dict):
        for k, v in value.items():
            _profile(v, f"{prefix}.{k}", out)
    elif isinstance(value, list):
        for v in value:
            _profile(v, f"{prefix}[]", out)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_field_profile_matches_brute_force(spark, scale):
    d = tables(scale)
    got = {(r.export_year, r.path, r.kind): r.lines for r in exports.export_field_profile(spark, d).collect()}
    want = Counter()
    for r in read_table(spark, d, "export_lines").collect():
        try:
            value = json.loads(r.line)
        except ValueError:
            continue
        if not isinstance(value, dict):
            continue
        year = int(r.file_name.split("export-")[1][:4])
        found = set()
        for k, v in value.items():
            _profile(v, k, found)
        for p, kind in found:
            want[(year, p, kind)] += 1
    assert got == dict(want)


def test_serialize_ndjson_round_trip(spark):
    d = tables("odd")
    lines = read_table(spark, d, "daily_postings")
    out = cleaning.serialize_ndjson(spark, d)
    schema = lines.schema
    back = out.select(F.from_json("line", schema).alias("r")).select("r.*")
    from tests.oracle import rows_of_spark
    assert Counter(rows_of_spark(back)) == Counter(rows_of_spark(lines))
    first = json.loads(out.first().line)
    assert set(first) == set(lines.columns)


def test_convert_types_counts_failures(spark):
    df = spark.createDataFrame(
        [(1, 2020, (None, ("55000.0",)), (("1601510400123",),)),
         (2, 2020, (None, ("abc",)), (("1.5",),)),
         (3, 2020, None, None)],
        "id BIGINT, export_year INT, salary STRUCT<text: STRING, value: STRUCT<_numberDouble: STRING>>, "
        "posted_date STRUCT<_date: STRUCT<_numberLong: STRING>>")
    typed = cleaning.convert_types(df)
    assert cleaning.conversion_failures(typed) == {"salary_value": 1, "posted_time": 1}
    row = typed.where("id = 1").first()
    assert row.salary_value == 55000.0
    assert row.posted_time == dt.datetime(2020, 10, 1, 0, 0, 0, 123000)


def test_field_profile_hands_on_counts_not_lines():
    import pyarrow as pa

    from jobtide.plans.exports import _profile_batches
    batch = pa.RecordBatch.from_pydict({"export_year": pa.array([2021] * 1000, pa.int32()), "line": ['{"a":{"b":1}}'] * 1000})
    rows = [r for made in _profile_batches(iter([batch, batch])) for r in made.to_pylist()]
    assert sorted((r["path"], r["kind"], r["lines"]) for r in rows) == [("a", "object", 2000), ("a.b", "number", 2000)]
