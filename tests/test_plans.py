"""Plan shape: pruned scans, no Python in core jobs, no single-task steps."""

from __future__ import annotations

from pyspark.sql import functions as F

from jobtide.operators.incremental import new_by_key
from jobtide.operators.numbering import prefix_offsets
from jobtide.plans import daily, historic, reports
from jobtide.sources.tables import read_table
from tests.conftest import tables


def plan(df) -> str:
    import contextlib
    import io
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_flatten_reads_only_used_columns_and_stays_in_jvm(spark):
    lines = read_table(spark, tables("sf0.01"), "daily_postings")
    p = plan(daily.flatten_daily(lines))
    assert "PythonEval" not in p and "ArrowEvalPython" not in p
    assert "short_name" not in p and "landing_page" not in p
    assert "Exchange" not in p          # unnesting never shuffles


def test_anti_join_runs_before_the_fan_out(spark):
    d = tables("sf0.01")
    lines = read_table(spark, d, "daily_postings")
    stage = read_table(spark, d, "job_stage")
    p = plan(new_by_key(daily.flatten_daily(lines), stage, "publication_date"))
    join_at = min(i for i in (p.find("LeftAnti"), p.find("left_anti")) if i >= 0)
    assert join_at > p.find("Generate explode")   # printed below the explodes = runs first


def test_dense_numbering_has_no_single_partition_exchange(spark):
    landing = read_table(spark, tables("sf0.01"), "historic_landing")
    offsets = prefix_offsets(historic.expansion_sizes(landing), ["export_year", "id"], "rows")
    p = plan(offsets)
    assert "SinglePartition" not in p


def test_report_filters_reach_the_scan(spark):
    p = plan(reports.late_postings(spark, tables("sf0.01")))
    assert "PushedFilters: [IsNotNull(publication_date)" in p or "isnotnull(publication_date" in p
    assert "contents" not in p
