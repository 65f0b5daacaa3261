"""Cleaning steps for landed and target data: text, types, defaults, export, search.

These are the optional cleaning steps of the daily and historic feeds: HTML
removal, typed conversion of wrapped values (with failure counts), NULL
imputation for dashboards, NDJSON serialisation for downstream loaders, and
location / keyword filters.  All are column expressions over one scan.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.functions.convert import failed, from_epoch_millis, try_decimal, try_long
from jobtide.functions.text import contains_word, strip_html
from jobtide.operators.unnest import length_or_zero
from jobtide.plans.daily import DAILY_COLUMNS
from jobtide.schemas import DAILY_TARGET_COLUMNS
from jobtide.session import run_dir
from jobtide.sources.tables import read_table

log = logging.getLogger(__name__)


def strip_html_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain-text descriptions of landed postings."""
    lines = read_table(spark, tables_dir, "daily_postings")
    return lines.select("id", "run_date", strip_html(F.col("contents")).alias("text"))


def convert_types(landing: DataFrame) -> DataFrame:
    """Typed salary and creation time of landing rows, with per-row failure flags."""
    salary_text = F.col("salary.value._numberDouble")
    millis_text = F.col("posted_date._date._numberLong")
    salary = try_decimal(salary_text)
    millis = try_long(millis_text)
    return landing.select("id", "export_year",
                          salary.alias("salary_value"),
                          from_epoch_millis(millis).alias("posted_time"),
                          failed(salary_text, salary).alias("salary_bad"),
                          failed(millis_text, millis).alias("time_bad"))


def conversion_failures(converted: DataFrame) -> dict[str, int]:
    """Number of failed conversions per column, in one aggregation."""
    row = converted.agg(F.count_if("salary_bad").alias("salary_value"),
                        F.count_if("time_bad").alias("posted_time")).first()
    return row.asDict()


def convert_historic_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convert wrapped landing values to real types; bad values become NULL and are counted."""
    out = run_dir(spark, "historic-typed")
    convert_types(read_table(spark, tables_dir, "historic_landing")).write.parquet(f"{out}/typed")
    typed = spark.read.parquet(f"{out}/typed")
    failures = conversion_failures(typed)
    log.info("failed conversions: %s", failures)
    (spark.createDataFrame(sorted(failures.items()), "column STRING, failed BIGINT")
     .coalesce(1).write.parquet(f"{out}/failures"))
    return typed


# Dashboard defaults for NULLs in the daily target.
TARGET_DEFAULTS = {
    "company_name": "Unknown",
    "category_name": "Uncategorised",
    "level_name": "Unspecified",
    "location_name": "Unspecified",
    "job_name": "",
    "job_description": "",
}


def impute(df: DataFrame, defaults: dict[str, str]) -> DataFrame:
    """Replace NULLs with a default per column; other values and columns unchanged."""
    return df.select(*[F.coalesce(F.col(c), F.lit(defaults[c])).alias(c) if c in defaults else F.col(c)
                       for c in df.columns])


def impute_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily target with dashboard defaults in place of NULLs."""
    stage = read_table(spark, tables_dir, "job_stage").select(*DAILY_TARGET_COLUMNS)
    return impute(stage, TARGET_DEFAULTS)


def to_ndjson(df: DataFrame, columns: list[str]) -> DataFrame:
    """One JSON object per row holding every column, NULLs written as null.

    Dates as 'yyyy-MM-dd', timestamps as ISO-8601 in UTC.
    """
    return F.to_json(F.struct(*columns), {
        "ignoreNullFields": "false",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "dateFormat": "yyyy-MM-dd",
        "timeZone": "UTC",
    })


def serialize_ndjson(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed postings written back out as NDJSON, one folder per run date."""
    lines = read_table(spark, tables_dir, "daily_postings")
    out = lines.select("id", "run_date", to_ndjson(lines, DAILY_COLUMNS).alias("line"))
    path = run_dir(spark, "daily-ndjson")
    out.select("run_date", F.col("line").alias("value")).write.partitionBy("run_date").text(path)
    return out


def filter_location(spark: SparkSession, tables_dir: str, place: str = "dublin") -> DataFrame:
    """Landed lines with a location containing ``place`` (case ignored), with the match count."""
    lines = read_table(spark, tables_dir, "daily_postings")
    needle = place.lower()
    matches = length_or_zero(F.filter("locations", lambda x: F.lower(x["name"]).contains(needle)))
    return (lines.select("id", "run_date", "publication_date", matches.cast("int").alias("matches"))
            .where(F.col("matches") > 0))


def keyword_search(spark: SparkSession, tables_dir: str, word: str = "sql") -> DataFrame:
    """Postings whose title or description holds ``word`` as a whole word, case ignored."""
    lines = read_table(spark, tables_dir, "daily_postings")
    hit = contains_word(F.col("name"), word) | contains_word(F.col("contents"), word)
    return (lines.where(F.coalesce(hit, F.lit(False)))
            .groupBy("id")
            .agg(F.count(F.lit(1)).alias("lines_matched"), F.max("run_date").alias("last_run_date")))


# --- the same results in SQL (DuckDB, tables registered as views under their names) ---

STRIP_HTML_SQL = r"""
SELECT id, run_date,
  trim(regexp_replace(
    replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(
      regexp_replace(
        regexp_replace(contents, '(?is)<script\b[^>]*>.*?</script\s*>|<style\b[^>]*>.*?</style\s*>|<!--.*?-->', '', 'g'),
        '<[A-Za-z/!][^>]*>', ' ', 'g'),
      '&nbsp;', ' '), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&apos;', ''''),
      '&ndash;', '–'), '&mdash;', '—'), '&copy;', '©'), '&middot;', '·'), '&euro;', '€'), '&amp;', '&'),
    '\s+', ' ', 'g')) AS text
FROM daily_postings"""

CONVERT_TYPES_SQL = r"""
WITH t AS (
    SELECT id, export_year, salary.value._numberDouble AS s, posted_date._date._numberLong AS m
    FROM historic_landing),
c AS (
    SELECT id, export_year, s, m,
        CASE WHEN regexp_matches(s, '^\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*$')
             THEN TRY_CAST(trim(s) AS DOUBLE) END AS salary_value,
        CASE WHEN regexp_matches(m, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(m) AS BIGINT) END AS millis
    FROM t)
SELECT id, export_year, salary_value, epoch_ms(millis) AS posted_time,
       s IS NOT NULL AND salary_value IS NULL AS salary_bad,
       m IS NOT NULL AND millis IS NULL AS time_bad
FROM c"""

IMPUTE_DEFAULTS_SQL = """
SELECT job_id, publication_date, coalesce(category_name, 'Uncategorised') AS category_name,
       coalesce(company_name, 'Unknown') AS company_name, coalesce(level_name, 'Unspecified') AS level_name,
       coalesce(location_name, 'Unspecified') AS location_name, coalesce(job_name, '') AS job_name,
       coalesce(job_description, '') AS job_description
FROM job_stage"""

FILTER_LOCATION_SQL = """
SELECT id, run_date, publication_date,
       CAST(len(list_filter(locations, lambda x: contains(lower(x.name), 'dublin'))) AS INTEGER) AS matches
FROM daily_postings
WHERE len(list_filter(locations, lambda x: contains(lower(x.name), 'dublin'))) > 0"""

KEYWORD_SEARCH_SQL = r"""
SELECT id, count(*) AS lines_matched, max(run_date) AS last_run_date
FROM daily_postings
WHERE coalesce(regexp_matches(lower(name), '(^|[^\p{L}\p{N}])sql([^\p{L}\p{N}]|$)'), false)
   OR coalesce(regexp_matches(lower(contents), '(^|[^\p{L}\p{N}])sql([^\p{L}\p{N}]|$)'), false)
GROUP BY id"""
