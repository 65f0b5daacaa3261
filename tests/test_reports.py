"""Reports over the daily target, the landed lines and the historic landing table."""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict

import pytest

from jobtide.plans import historic_reports as hr
from jobtide.plans import reports as r
from jobtide.sources.tables import read_table
from tests.conftest import tables
from tests.oracle import assert_same_rows

CASES = [
    (r.dashboard_counts, r.DASHBOARD_COUNTS_SQL),
    (r.category_level_matrix, r.CATEGORY_LEVEL_MATRIX_SQL),
    (r.weekly_company_trend, r.WEEKLY_COMPANY_TREND_SQL),
    (r.top_companies_by_month, r.TOP_COMPANIES_BY_MONTH_SQL),
    (r.new_companies_by_month, r.NEW_COMPANIES_BY_MONTH_SQL),
    (r.rolling_7day_by_category, r.ROLLING_7DAY_SQL),
    (r.location_counts_normalized, r.LOCATION_COUNTS_SQL),
    (r.company_activity_across_feeds, r.COMPANY_ACTIVITY_SQL),
    (r.late_postings, r.LATE_POSTINGS_SQL),
    (r.target_null_key_check, r.TARGET_NULL_KEY_SQL),
    (r.timestamp_key_losses, r.TIMESTAMP_KEY_LOSSES_SQL),
    (r.posting_lifetime, r.POSTING_LIFETIME_SQL),
    (r.vacancy_flow, r.VACANCY_FLOW_SQL),
    (r.posting_latest_snapshot, r.LATEST_SNAPSHOT_SQL),
    (r.republished_postings, r.REPUBLISHED_SQL),
    (r.posting_change_history, r.CHANGE_HISTORY_SQL),
    (r.target_duplicate_rows, r.TARGET_DUPLICATE_ROWS_SQL),
    (hr.historic_dashboard_counts, hr.HISTORIC_DASHBOARD_SQL),
    (hr.skill_counts_by_year, hr.SKILL_COUNTS_BY_YEAR_SQL),
    (hr.skill_pairs, hr.SKILL_PAIRS_SQL),
    (hr.top_skills_approx, hr.TOP_SKILLS_SQL),
    (hr.year_over_year_categories, hr.YEAR_OVER_YEAR_SQL),
    (hr.source_share_by_year, hr.SOURCE_SHARE_SQL),
    (hr.salary_by_category, hr.SALARY_BY_CATEGORY_SQL),
    (hr.cross_source_duplicates, hr.CROSS_SOURCE_DUPLICATES_SQL),
    (hr.company_skill_similarity, hr.COMPANY_SKILL_SIMILARITY_SQL),
    (hr.unified_postings, hr.UNIFIED_POSTINGS_SQL),
    (hr.skill_mentions_in_daily, hr.SKILL_MENTIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, scale):
    d = tables(scale)
    assert_same_rows(job(spark, d), d, sql)


def test_history_store_appends_only_new_versions(spark):
    from pyspark.sql import functions as F

    from jobtide.session import run_dir
    from tests.oracle import rows_of_spark
    d = tables("sf0.01")
    lines = read_table(spark, d, "daily_postings")
    dates = sorted(x[0] for x in lines.select("run_date").distinct().collect())
    store = r.VersionStore(spark, run_dir(spark, "test-history") + "/versions")
    store.update(lines.where(F.col("run_date") <= dates[len(dates) // 3]))
    closed_before = {row for row in rows_of_spark(store.read()) if row[4] is False}
    store.update(lines.where(F.col("run_date") <= dates[2 * len(dates) // 3]))
    store.update(lines)
    store.update(lines)  # nothing new: adds nothing
    stepped = Counter(rows_of_spark(store.read()))
    full = Counter(rows_of_spark(r.change_history(lines)))
    assert stepped == full
    assert closed_before <= set(stepped)


@pytest.mark.parametrize("job", [r.dashboard_counts, r.weekly_company_trend, r.late_postings,
                                 r.rolling_7day_by_category, hr.cross_source_duplicates])
def test_calendar_reports_ignore_the_session_zone(spark, job):
    from tests.oracle import rows_of_spark
    d = tables("sf0.01")
    utc = Counter(rows_of_spark(job(spark, d)))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
        other = Counter(rows_of_spark(job(spark, d)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert other == utc


def test_history_resumes_cleanly_after_a_stop_between_writes(spark):
    from pyspark.sql import functions as F

    from jobtide.session import run_dir
    from tests.oracle import rows_of_spark
    d = tables("sf0.01")
    lines = read_table(spark, d, "daily_postings")
    dates = sorted(x[0] for x in lines.select("run_date").distinct().collect())
    store = r.VersionStore(spark, run_dir(spark, "test-history") + "/versions")
    store.update(lines.where(F.col("run_date") <= dates[len(dates) // 2]))
    # a run that appended its versions but stopped before recording progress
    later = lines.where(F.col("run_date") <= dates[3 * len(dates) // 4])
    current = r.pick_one(store.versions(), ["id"], [-F.col("version")], ["version", "state"])
    last = store.versions().agg(F.max("valid_from")).first()[0]
    r.new_versions(r.run_states(later.where(F.col("run_date") > F.lit(last))), current) \
        .write.mode("append").parquet(store.path)
    store.update(lines)
    assert Counter(rows_of_spark(store.read())) == Counter(rows_of_spark(r.change_history(lines)))
