"""The catalogue of jobs by name, for the command line and schedulers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from jobtide.plans import (cleaning, daily, employers, export_tables, exports, historic, historic_reports,
                           learning, market, pages, period_counts, reports, streaming_jobs)

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = [daily, pages, historic, exports, cleaning, reports, historic_reports, market, learning,
            streaming_jobs, export_tables, employers, period_counts]

# Functions of the plan modules that are jobs: (spark, tables_dir) -> DataFrame.
JOB_NAMES = [
    "daily_first_load", "unnest_daily_outer", "daily_incremental_load", "daily_incremental_by_job",
    "daily_incremental_not_in", "daily_merge_by_job", "daily_catch_up_replay", "daily_fanout_report",
    "daily_line_dedup", "daily_batch_validation", "daily_load_summary", "daily_stream_load",
    "page_audit", "page_completeness", "page_postings", "daily_land_ndjson", "daily_load", "daily_autotyped_load",
    "historic_transform", "historic_fanout_report", "historic_ingest", "historic_ingest_line_rewrite",
    "historic_replace_year", "historic_end_to_end", "historic_declared_load", "historic_inferred_load",
    "historic_drift_load", "export_typed_load",
    "export_malformed_lines", "export_field_profile", "export_duplicate_postings", "sanitize_lines",
    "sanitize_field_names", "strip_html_contents", "convert_historic_types", "impute_defaults",
    "serialize_ndjson", "filter_location", "keyword_search", "dashboard_counts", "category_level_matrix",
    "weekly_company_trend", "top_companies_by_month", "new_companies_by_month", "rolling_7day_by_category",
    "distinct_postings_approx", "location_counts_normalized", "company_activity_across_feeds",
    "late_postings", "target_null_key_check", "timestamp_key_losses", "target_duplicate_rows",
    "posting_lifetime", "vacancy_flow", "posting_latest_snapshot", "republished_postings", "posting_change_history",
    "posting_sample_by_category", "historic_dashboard_counts", "skill_counts_by_year", "skill_pairs",
    "top_skills_approx", "year_over_year_categories", "source_share_by_year", "salary_by_category",
    "salary_percentiles_approx", "cross_source_duplicates", "company_skill_similarity",
    "near_duplicate_postings", "deduplicated_vacancies", "skill_mentions_in_daily", "unified_postings", "salary_text_parse",
    "title_normalization", "category_classifier", "salary_estimator", "posting_topic_clusters",
    "employer_directory", "posting_counts_any_period",
]


def job(name: str) -> Job:
    """The job function called ``name``."""
    if name not in JOB_NAMES:
        raise KeyError(f"unknown job {name!r}")
    for module in _MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(f"job {name!r} is listed but not defined")
