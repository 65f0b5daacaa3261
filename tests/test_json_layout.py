"""Detected types and layouts against walking the records in Python."""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from jobtide.operators import json_layout
from jobtide.plans import pages
from jobtide.session import run_dir
from tests.conftest import tables



def kind(value) -> str:
    if isinstance(value, bool):
        return "BOOLEAN"
    if isinstance(value, int):
        return "INTEGER" if -2**63 <= value < 2**63 else "FLOAT"
    if isinstance(value, str) and re.match(json_layout.INSTANT, value, re.A):
        try:
            datetime.fromisoformat(value)
            return "TIMESTAMP"
        except ValueError:
            return "STRING"
    return {dict: "RECORD", float: "FLOAT", str: "STRING"}[type(value)]


def walk(value, path: str, found: dict, repeated: set) -> None:
    if isinstance(value, list):
        if value:
            repeated.add(path)
        for element in value:
            walk(element, path, found, repeated)
    elif value is not None:
        if path:
            found[path][kind(value)] += 1
        if isinstance(value, dict):
            for name, inner in value.items():
                walk(inner, f"{path}.{name}" if path else name, found, repeated)


def table_layout(records: list[dict]) -> set[tuple]:
    found, repeated = defaultdict(Counter), set()
    for record in records:
        walk(record, "", found, repeated)
    rows = set()
    for path, kinds in found.items():
        fits = next((k for k in ("RECORD", "BOOLEAN", "INTEGER") if set(kinds) == {k}), None)
        fits = fits or ("FLOAT" if set(kinds) <= {"INTEGER", "FLOAT"} else "TIMESTAMP" if set(kinds) == {"TIMESTAMP"}
                        else "STRING")
        rows.add((path, fits, path in repeated, sum(kinds.values())))
    return rows


def usable(stored: list) -> dict:
    """Records per run date of the pages that the daily load uses."""
    latest = {}
    for page in sorted(stored, key=lambda p: (p.fetched_at, p.page_id)):
        try:
            body = json.loads(page.body)
        except ValueError:
            continue
        whole = isinstance(body, dict) and all(type(body.get(k)) is int for k in ("page", "page_count"))
        if page.status == 200 and whole and 1 <= body["page"] <= max(1, min(body["page_count"], 99)):
            latest[page.run_id, body["page"]] = (page.run_date, body.get("results") or [])
    days = defaultdict(list)
    for day, records in latest.values():
        days[day] += records
    return days


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_detected_layout_equals_a_walk(spark, scale):
    stored = spark.read.parquet(f"{tables(scale)}/api_pages.parquet").collect()
    expected = {(day, *row) for day, records in usable(stored).items() for row in table_layout(records)}
    rows = pages.daily_autotyped_load(spark, tables(scale)).collect()
    assert len(rows) == len(expected) and {tuple(r) for r in rows} == expected


# records made up for the test
RECORDS = [
    '{"a":1,"b":1.0,"c":1e2,"d":12345678901234567890,"e":[[1,null],[]],"f":{"x.y":"é"},"g":null,"j":true}',
    '{"a":2.5,"b":"x","e":5,"f":{"x.y":null,"z\'":7},"g":[null],"i":{},"m":[{"q":1},{"q":[2,3]}],"j":false}',
    '{"h":"2025-01-01T02:00:00.5+01:00","t":"2025-02-30T00:00:00Z","m":{"q":4}}']


def test_landing_table_has_the_detected_types_of_the_last_day(spark):
    body = '{"page":1,"page_count":1,"results":[%s]}'
    stored = spark.createDataFrame(
        [(1, 1, "2025-01-01", "2025-01-01", 200, body % '{"a":"early","gone":1}'),
         (2, 2, "2025-01-02", "2025-01-02", 200, body % ",".join(RECORDS))],
        "page_id long, run_id long, run_date string, fetched_at string, status int, body string"
    ).withColumns({"run_date": F.to_date("run_date"), "fetched_at": F.to_timestamp("fetched_at")})
    workspace = run_dir(spark, "detected")
    found = pages.load_detected(spark, stored, workspace).where("run_date = '2025-01-02'").collect()
    assert {(".".join(r.path), r.type, r.arrays > 0, r.filled) for r in found} == table_layout(map(json.loads, RECORDS))
    landing = spark.read.parquet(f"{workspace}/landing")
    types = dict(landing.dtypes)
    assert types["a"] == "double" and types["b"] == "string" and types["e"] == "array<bigint>"
    assert types["h"] == "timestamp" and types["t"] == "string" and "gone" not in types
    rows = sorted((json.loads(r[0]) for r in landing.select(F.to_json(F.struct("a", "e", "f", "m"))).collect()), key=str)
    assert rows == sorted([{"a": 1.0, "e": [1, None], "f": {"x.y": "é"}}, {"m": [{"q": [4]}]},
                           {"a": 2.5, "e": [5], "f": {"z'": 7}, "m": [{"q": [1]}, {"q": [2, 3]}]}], key=str)


def test_layouts_of_parts_add_up(spark):
    rows = spark.createDataFrame(list(enumerate(RECORDS)), "part int, line string")
    rows = rows.select("part", F.parse_json("line").alias("record"))
    together = json_layout.layout(rows, [], "record")
    added = json_layout.add_up(json_layout.layout(rows, ["part"], "record"), [])
    assert sorted(map(tuple, added.collect())) == sorted(map(tuple, together.collect()))


def test_nothing_landed_gives_no_layout(spark):
    stored = spark.read.parquet(f"{tables('sf0.01')}/api_pages.parquet").limit(0)
    assert pages.load_detected(spark, stored, run_dir(spark, "detected")).collect() == []
