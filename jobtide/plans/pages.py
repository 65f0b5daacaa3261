"""Jobs over saved API pages: audit, completeness, flattening, landing, daily load.

The daily load runs as: saved pages -> posting records -> NDJSON files landed
per run date -> landing table (the day's records read back with a declared
schema) -> flat rows -> rows added to the target by publication timestamp,
run date by run date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobtide.functions.convert import try_iso_timestamp
from jobtide.operators.json_layout import common_type, field_tree, filled, layout, typed
from jobtide.operators.unnest import length_or_zero
from jobtide.plans.daily import catch_up
from jobtide.schemas import DAILY_RECORD_DDL
from jobtide.session import run_dir
from jobtide.sinks.daily_target import DailyTarget
from jobtide.sinks.files import replace_table
from jobtide.sources.files import read_saved_runs
from jobtide.sources.pages import in_bounds, last_requested_page, page_records, parse_pages, parse_records
from jobtide.sources.tables import read_table, table_path


def audit_pages(pages: DataFrame, strict: bool = False) -> DataFrame:
    """Per stored page: parsed fields, the first problem found, and whether it is usable.

    Problems, first that applies: http_error, invalid_json, missing_page,
    out_of_bounds, retried (a later copy of the same page of the run exists),
    no_results.  ``strict`` fails the job when a successful response lacks
    ``page`` or ``page_count``.
    """
    parsed = parse_pages(pages)
    later = Window.partitionBy("run_id", "page").orderBy(F.col("fetched_at").desc(), F.col("page_id").desc())
    parsed = parsed.withColumn(
        "__rank", F.when(F.col("page").isNotNull(), F.row_number().over(later)))
    missing = F.col("page").isNull() | F.col("page_count").isNull()
    problem = (F.when(F.col("status") != 200, "http_error")
               .when(~F.col("valid_json"), "invalid_json")
               .when(missing, "missing_page")
               .when(~in_bounds(), "out_of_bounds")
               .when(F.col("__rank") > 1, "retried")
               .when(~F.col("has_results"), "no_results"))
    if strict:
        problem = F.when((F.col("status") == 200) & F.col("valid_json") & missing,
                         F.raise_error(F.concat(F.lit("page or page_count missing in page "),
                                                F.col("page_id").cast("string")))).otherwise(problem)
    results = F.when(F.col("valid_json"), length_or_zero(F.col("results")))
    return parsed.select(
        "page_id", "run_id", "valid_json", "page", "page_count",
        results.cast("int").alias("results"),
        problem.alias("problem"),
        (problem.isNull() | (problem == "no_results")).alias("usable"))


def page_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit every stored API page."""
    return audit_pages(read_table(spark, tables_dir, "api_pages"))


def page_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fetch run, the pages between the first and the last requested page that are missing."""
    parsed = parse_pages(read_table(spark, tables_dir, "api_pages"))
    runs = parsed.groupBy("run_id").agg(F.min("run_date").alias("run_date"),
                                        F.min("location").alias("location"))
    valid = parsed.where((F.col("status") == 200) & F.col("valid_json")
                         & F.col("page").isNotNull() & F.col("page_count").isNotNull())
    counts = valid.groupBy("run_id").agg(F.max("page_count").alias("page_count"))
    expected = F.when(F.col("page_count").isNotNull(), last_requested_page(F.col("page_count")))
    counts = counts.withColumn("expected", expected)
    pages = valid.select("run_id", "page").distinct().join(counts, "run_id")
    saved = (pages.where(F.col("page").between(F.lit(1), F.col("expected")))
             .groupBy("run_id").agg(F.count(F.lit(1)).alias("saved")))
    out = (runs.join(counts, "run_id", "left").join(saved, "run_id", "left")
           .withColumn("saved", F.coalesce("saved", F.lit(0))))
    missing = F.col("expected") - F.col("saved")
    return out.select("run_id", "run_date", "location",
                      F.col("page_count").cast("int").alias("page_count"),
                      F.col("expected").cast("int").alias("expected"),
                      F.col("saved").cast("int").alias("saved"),
                      missing.cast("int").alias("missing"),
                      (missing == 0).alias("complete"))


def _names(c: str):
    return F.transform(F.col(c), lambda x: x["name"])


def page_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per posting record of the usable pages."""
    recs = parse_records(page_records(read_table(spark, tables_dir, "api_pages")))
    return recs.select("run_date", "run_id", "page", "id", "publication_date", "name", "contents",
                       F.col("company.name").alias("company_name"),
                       _names("categories").alias("categories"),
                       _names("levels").alias("levels"),
                       _names("locations").alias("locations"))


def land_ndjson(records: DataFrame, root: str, run_dates: DataFrame) -> str:
    """Write posting records as NDJSON, one folder per run date (``run_date=yyyy-MM-dd``).

    Re-landing a run date replaces that date's folder only.  ``run_dates`` has
    the dates that were fetched; the folder of one without records is emptied.
    """
    dated = run_dates.select("run_date").where(F.col("run_date").isNotNull()).distinct()
    nothing = records.sparkSession.createDataFrame([], "value STRING")
    for row in dated.join(records.select("run_date"), "run_date", "left_anti").collect():
        nothing.write.mode("overwrite").text(f"{root}/run_date={row['run_date']}")
    (records.select("run_date", F.col("record").alias("value"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_date").text(root))
    return root


def daily_land_ndjson(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land each run date's posting records from the saved pages as NDJSON files."""
    pages = read_table(spark, tables_dir, "api_pages")
    records = page_records(pages)
    land_ndjson(records, run_dir(spark, "daily-landed") + "/ndjson", pages)
    return records.select("run_date", "run_id", "page", F.col("record").alias("line"))


def read_landed(spark: SparkSession, root: str) -> DataFrame:
    """The landed NDJSON read back with the declared daily record schema."""
    df = spark.read.schema(DAILY_RECORD_DDL).json(root)
    return df.withColumn("publication_date", try_iso_timestamp(F.col("publication_date")))


def run_daily(spark: SparkSession, pages: DataFrame, workspace: str, target: DailyTarget) -> DataFrame:
    """The daily job over all saved pages not loaded yet.

    Lands each run date's records as NDJSON, replaces the landing table with
    this batch, and adds the flat rows to the target by publication
    timestamp in run-date order.  A run date already loaded adds nothing.
    """
    done = target.completed()

    def new(df: DataFrame) -> DataFrame:
        return df.where(F.col("run_date") > F.lit(max(done)).cast("date")) if done else df

    pages = new(pages)
    land_ndjson(page_records(pages), f"{workspace}/ndjson", pages)
    landed = new(read_landed(spark, f"{workspace}/ndjson"))  # reads the new dates' folders only
    replace_table(landed, f"{workspace}/landing", ["run_date"])
    return catch_up(target, spark.read.schema(landed.schema).parquet(f"{workspace}/landing"))


def load_saved_runs(spark: SparkSession, responses: str, workspace: str, base_path: str) -> DataFrame:
    """The daily job over responses saved as files; the target in ``workspace`` extends ``base_path``."""
    target = DailyTarget(spark, f"{workspace}/target", base_path=base_path)
    return run_daily(spark, read_saved_runs(spark, responses), workspace, target)


def daily_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily job end to end: saved pages to rows added to the stored target."""
    workspace = run_dir(spark, "daily-load")
    target = DailyTarget(spark, f"{workspace}/target", base_path=table_path(tables_dir, "job_stage"))
    return run_daily(spark, read_table(spark, tables_dir, "api_pages"), workspace, target)


def load_detected(spark: SparkSession, pages: DataFrame, workspace: str) -> DataFrame:
    """Load each run date's postings with column types detected from all of its values.

    Records are landed as NDJSON; ``<workspace>/landing`` is then replaced with
    one run date after the other, in order, and so holds the last one in the end.
    Returns the layout: per run date and field path, ``type``, ``arrays`` (how
    deep the field is in arrays) and ``filled``, its number of values.
    """
    landed = f"{workspace}/ndjson"
    land_ndjson(page_records(pages), landed, pages)
    lines = spark.read.text(landed)
    run_date = F.col("run_date") if "run_date" in lines.columns else F.lit(None)  # where nothing has landed
    records = lines.select(run_date.cast("date").alias("run_date"), F.try_parse_json("value").alias("record"))
    found = replace_table(layout(records, ["run_date"], "record").select(
        "run_date", "path", common_type().alias("type"), "arrays", filled().alias("filled")), f"{workspace}/layout")
    found = spark.read.parquet(found)
    fields: dict = {}
    for row in found.collect():  # one row per field and day
        fields.setdefault(row["run_date"], []).append(row)
    for run_date, rows in sorted(fields.items()):
        record = typed(F.col("record"), field_tree(rows))
        replace_table(records.where(F.col("run_date") == F.lit(run_date))
                      .select("run_date", record.alias("posting")).select("run_date", "posting.*"),
                      f"{workspace}/landing")
    return found


def daily_autotyped_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the saved pages day by day with detected types; returns the table layout of each day."""
    found = load_detected(spark, read_table(spark, tables_dir, "api_pages"), run_dir(spark, "daily-autotyped"))
    return found.select("run_date", F.array_join("path", ".").alias("path"), "type",
                        (F.col("arrays") > 0).alias("repeated"), "filled")


# --- the same results in SQL (DuckDB, tables registered as views under their names) ---

_PARSED_PAGES_SQL = """
p AS (SELECT page_id, run_id, run_date, location, status, fetched_at,
             CASE WHEN json_valid(body) THEN body END AS bj
      FROM api_pages),
q AS (SELECT *, coalesce(json_type(bj) = 'OBJECT' AND regexp_matches(bj, '\\}\\s*$'), false) AS valid_json
      FROM p),
r AS (SELECT page_id, run_id, run_date, location, status, fetched_at, valid_json, bj,
             CASE WHEN valid_json AND json_type(bj, '$.page') IN ('UBIGINT', 'BIGINT')
                  THEN TRY_CAST(json_extract(bj, '$.page') AS INTEGER) END AS page,
             CASE WHEN valid_json AND json_type(bj, '$.page_count') IN ('UBIGINT', 'BIGINT')
                  THEN TRY_CAST(json_extract(bj, '$.page_count') AS INTEGER) END AS page_count,
             CASE WHEN valid_json THEN CAST(coalesce(json_array_length(bj, '$.results'), 0) AS INTEGER) END AS results,
             CASE WHEN valid_json THEN json_exists(bj, '$.results') END AS has_results
      FROM q)"""

PAGE_AUDIT_SQL = f"""
WITH {_PARSED_PAGES_SQL},
a AS (
    SELECT page_id, run_id, valid_json, page, page_count, results,
        CASE WHEN status <> 200 THEN 'http_error'
             WHEN NOT valid_json THEN 'invalid_json'
             WHEN page IS NULL OR page_count IS NULL THEN 'missing_page'
             WHEN page < 1 OR page > greatest(1, least(page_count, 99)) THEN 'out_of_bounds'
             WHEN EXISTS (SELECT 1 FROM r r2 WHERE r2.run_id = r.run_id AND r2.page = r.page
                          AND (r2.fetched_at > r.fetched_at
                               OR (r2.fetched_at = r.fetched_at AND r2.page_id > r.page_id))) THEN 'retried'
             WHEN NOT has_results THEN 'no_results' END AS problem
    FROM r)
SELECT *, problem IS NULL OR problem = 'no_results' AS usable FROM a"""

PAGE_COMPLETENESS_SQL = f"""
WITH {_PARSED_PAGES_SQL},
v AS (SELECT * FROM r WHERE status = 200 AND valid_json AND page IS NOT NULL AND page_count IS NOT NULL),
e AS (SELECT run_id, max(page_count) AS page_count, greatest(1, least(max(page_count), 99)) AS expected
      FROM v GROUP BY run_id),
s AS (SELECT v.run_id, count(DISTINCT v.page) AS saved FROM v JOIN e USING (run_id)
      WHERE v.page BETWEEN 1 AND e.expected GROUP BY v.run_id),
runs AS (SELECT run_id, min(run_date) AS run_date, min(location) AS location FROM api_pages GROUP BY run_id)
SELECT runs.run_id, run_date, location, e.page_count, CAST(e.expected AS INTEGER) AS expected,
       CAST(coalesce(s.saved, 0) AS INTEGER) AS saved,
       CAST(e.expected - coalesce(s.saved, 0) AS INTEGER) AS missing,
       e.expected - coalesce(s.saved, 0) = 0 AS complete
FROM runs LEFT JOIN e USING (run_id) LEFT JOIN s USING (run_id)"""

_RECORDS_SQL = f"""
{_PARSED_PAGES_SQL},
u AS (SELECT * FROM r
      WHERE status = 200 AND valid_json AND page IS NOT NULL AND page_count IS NOT NULL
        AND page BETWEEN 1 AND greatest(1, least(page_count, 99))
      QUALIFY row_number() OVER (PARTITION BY run_id, page ORDER BY fetched_at DESC, page_id DESC) = 1),
recs AS (SELECT run_date, run_id, page, unnest(json_extract(bj, '$.results[*]')) AS e
         FROM u WHERE json_type(bj, '$.results') = 'ARRAY'),
typed AS (
    SELECT run_date, run_id, page, e,
        CASE WHEN json_type(e, '$.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(e, '$.id') AS BIGINT) END AS id,
        TRY_CAST(json_extract_string(e, '$.publication_date') AS TIMESTAMPTZ) AS publication_date,
        json_extract_string(e, '$.name') AS name,
        json_extract_string(e, '$.contents') AS contents,
        CASE WHEN json_type(e, '$.company') = 'OBJECT' THEN json_extract_string(e, '$.company.name') END AS company_name,
        CASE WHEN json_type(e, '$.categories') = 'ARRAY' THEN
            [json_extract_string(x, '$.name') FOR x IN json_extract(e, '$.categories[*]')] END AS categories,
        CASE WHEN json_type(e, '$.levels') = 'ARRAY' THEN
            [json_extract_string(x, '$.name') FOR x IN json_extract(e, '$.levels[*]')] END AS levels,
        CASE WHEN json_type(e, '$.locations') = 'ARRAY' THEN
            [json_extract_string(x, '$.name') FOR x IN json_extract(e, '$.locations[*]')] END AS locations
    FROM recs)"""

PAGE_POSTINGS_SQL = f"""
WITH {_RECORDS_SQL}
SELECT run_date, run_id, page, id, publication_date, name, contents, company_name,
       categories, levels, locations
FROM typed"""

LAND_NDJSON_SQL = f"""
WITH {_RECORDS_SQL}
SELECT run_date, run_id, page, CAST(e AS VARCHAR) AS line FROM recs"""

DAILY_LOAD_SQL = f"""
WITH {_RECORDS_SQL},
flat AS (
    SELECT run_date, id AS job_id, publication_date, c AS category_name, company_name,
           l AS level_name, o AS location_name, name AS job_name, contents AS job_description
    FROM typed, UNNEST(categories) AS t1(c), UNNEST(levels) AS t2(l), UNNEST(locations) AS t3(o)),
fresh AS (
    SELECT * FROM flat f
    WHERE NOT EXISTS (SELECT 1 FROM job_stage s
                      WHERE s.publication_date IS NOT DISTINCT FROM f.publication_date))
SELECT * FROM fresh f
WHERE f.run_date = (SELECT min(g.run_date) FROM fresh g
                    WHERE g.publication_date IS NOT DISTINCT FROM f.publication_date)"""
