"""The daily pipeline: landed postings -> flat target, first and incremental loads.

A landed posting line is one nested record (categories, levels, locations
arrays).  The flat target holds one row per posting x category x level x
location.  Loads add the flattened rows of a batch whose *publication
timestamp* the target does not hold yet (or, as options, whose job id it does
not hold, or that pass a SQL ``NOT IN`` test).

Each job function takes ``(spark, tables_dir)``: ``tables_dir`` holds the
stored tables (``daily_postings``, ``job_stage``, ...).  Jobs that write
tables write under a fresh run folder of the session's work root and return
what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.operators.incremental import new_by_key, not_in_target
from jobtide.operators.unnest import fanout, length_or_zero, unnest
from jobtide.schemas import DAILY_TARGET_COLUMNS
from jobtide.session import run_dir
from jobtide.sinks.bucketed import BucketedTable
from jobtide.sinks.daily_target import LOAD, DailyTarget
from jobtide.sources.tables import read_table, table_path

DAILY_COLUMNS = ["id", "run_date", "publication_date", "name", "short_name", "type",
                 "contents", "company", "categories", "levels", "locations", "refs"]


def _names(arr: str):
    return F.transform(F.col(arr), lambda x: x["name"])


def flatten_daily(lines: DataFrame, outer: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Flat target rows from landed posting lines.

    One row per element of categories x levels x locations.  Inner (default):
    a NULL or empty array drops the line.  Outer: it gives one NULL instead.
    Element names are kept as stored; repeated elements and lines stay.
    ``keep`` carries extra input columns (such as ``run_date``) through.
    """
    base = lines.select(
        *keep,
        F.col("id").alias("job_id"), "publication_date",
        F.col("company.name").alias("company_name"),
        F.col("name").alias("job_name"), F.col("contents").alias("job_description"),
        _names("categories").alias("_cats"), _names("levels").alias("_levels"),
        _names("locations").alias("_locs"))
    flat = unnest(base, {"category_name": F.col("_cats"), "level_name": F.col("_levels"),
                         "location_name": F.col("_locs")}, outer=outer)
    return flat.select(*keep, *DAILY_TARGET_COLUMNS)


# Target key -> the landed line column it comes from.
LINE_KEYS = {"publication_date": "publication_date", "job_id": "id"}


def first_arrival_lines(lines: DataFrame, target_keys: DataFrame, key: str) -> DataFrame:
    """Landed lines a run-date-ordered load adds, decided before flattening.

    The key and the run date are line-level, so the rule of
    :func:`jobtide.operators.incremental.first_arrivals` is evaluated on
    narrow (key, run date) data: per new key, the first run date holding a
    line that flattens to at least one row.  The lines are then matched to
    that small table, so only unexpanded lines (never the fanned-out rows)
    can be shuffled, and only when the table is too large to broadcast.
    """
    col = LINE_KEYS[key]
    fan = fanout([F.col("categories"), F.col("levels"), F.col("locations")])
    narrow = lines.where(fan > 0).select(F.col(col).alias("__k"), "run_date")
    firsts = narrow.groupBy("__k").agg(F.min("run_date").alias("__first"))
    keys = target_keys.select(F.col(key).alias("__t")).distinct()
    fresh = firsts.join(keys, firsts["__k"].eqNullSafe(keys["__t"]), "left_anti")
    cond = lines[col].eqNullSafe(fresh["__k"]) & (lines["run_date"] == fresh["__first"])
    return lines.join(fresh, cond, "left_semi")


# --- jobs ---------------------------------------------------------------------

def daily_first_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First run of the daily model: create the target from every landed line."""
    lines = read_table(spark, tables_dir, "daily_postings")
    target = DailyTarget(spark, run_dir(spark, "daily-target"))
    target.write_loads(flatten_daily(lines), label="first")
    return target.read()


def unnest_daily_outer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten landed lines so none disappears: missing arrays give NULL names."""
    return flatten_daily(read_table(spark, tables_dir, "daily_postings"), outer=True)


def load_new_rows(target: DailyTarget, batch_rows: DataFrame, key: str, label: str) -> DataFrame:
    """Append the batch rows whose ``key`` the target lacks (NULL = NULL) as load ``label``.

    The comparison ignores a previous attempt of the same label, so re-running
    a load gives the same rows; a second, differently labelled run of the same
    batch adds nothing.  Returns the rows added, read back from the target.
    """
    current = target.key_index(key, exclude_loads=[label], batch=batch_rows)
    added = new_by_key(batch_rows, current, key)
    target.write_loads(added, label=label)
    return target.loads([label]).select(*DAILY_TARGET_COLUMNS)


def daily_incremental_load(spark: SparkSession, tables_dir: str,
                           key: str = "publication_date") -> DataFrame:
    """Incremental load of all landed lines into the stored target, by publication timestamp."""
    lines = read_table(spark, tables_dir, "daily_postings")
    target = DailyTarget(spark, run_dir(spark, "daily-target"),
                         base_path=table_path(tables_dir, "job_stage"))
    return load_new_rows(target, flatten_daily(lines), key, label="incremental")


def daily_incremental_by_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incremental load keyed on the job id: add every row of jobs the target lacks."""
    return daily_incremental_load(spark, tables_dir, key="job_id")


def daily_incremental_not_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows a ``publication_date NOT IN (target)`` filter keeps, SQL NULL logic included."""
    lines = read_table(spark, tables_dir, "daily_postings")
    stage = read_table(spark, tables_dir, "job_stage")
    return not_in_target(flatten_daily(lines), stage, "publication_date")


def latest_lines(lines: DataFrame) -> DataFrame:
    """Each id's lines of its latest run date, identical lines once."""
    last = lines.groupBy(F.col("id").alias("__id")).agg(F.max("run_date").alias("__last"))
    return (lines.join(last, (lines["id"] == last["__id"]) & (lines["run_date"] == last["__last"]))
            .select(*lines.columns).dropDuplicates())


def daily_merge_by_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge landed lines into the target by job id; only the target's buckets with such jobs are rewritten."""
    table = BucketedTable(spark, run_dir(spark, "daily-merged"), "job_id")
    table.publish(read_table(spark, tables_dir, "job_stage").select(*DAILY_TARGET_COLUMNS))
    lines = read_table(spark, tables_dir, "daily_postings")
    table.merge(lines.select(F.col("id").alias("job_id")), flatten_daily(latest_lines(lines)))
    return table.read()


def catch_up(target: DailyTarget, lines: DataFrame, key: str = "publication_date",
             dates_per_job: int | None = None) -> DataFrame:
    """Load landed run dates in ascending order, resuming after the last completed one.

    Every run date is its own load (``load=<run date>``).  Pending dates are
    processed ``dates_per_job`` at a time (all at once by default) with
    :func:`first_arrival_lines`, which gives the same rows as loading them one by
    one.  After each group has committed, its dates are recorded as completed.
    Returns every row added by this folder's loads, with its run date.
    """
    spark = lines.sparkSession
    done = target.completed()
    pending = lines
    if done:
        pending = lines.where(F.col("run_date") > F.lit(max(done)).cast("date"))
    # one value per run date: a day list, bounded by the calendar
    dates = sorted(r[0] for r in pending.select("run_date").distinct().collect())
    step = dates_per_job or max(1, len(dates))
    for i in range(0, len(dates), step):
        group = [d.isoformat() for d in dates[i:i + step]]
        batch = pending.where(F.col("run_date").isin(dates[i:i + step]))
        current = target.key_index(key, exclude_loads=group, batch=batch.withColumnRenamed(LINE_KEYS[key], key))
        added = flatten_daily(first_arrival_lines(batch, current, key), keep=("run_date",))
        target.write_loads(added, label_col="run_date", labels=group)
        target.mark_completed([group[-1]])
    # run-date loads only: other loads of the same target carry other labels
    return (target.loads()
            .select(F.col(LOAD).try_cast("date").alias("run_date"), *DAILY_TARGET_COLUMNS)
            .where(F.col("run_date").isNotNull()))


def daily_catch_up_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay all landed run dates into the stored target, date by date in effect."""
    target = DailyTarget(spark, run_dir(spark, "daily-target"),
                         base_path=table_path(tables_dir, "job_stage"))
    return catch_up(target, read_table(spark, tables_dir, "daily_postings"))


def daily_fanout_report(spark: SparkSession, tables_dir: str, threshold: int = 50) -> DataFrame:
    """Landed lines whose flattening gives at least ``threshold`` target rows."""
    lines = read_table(spark, tables_dir, "daily_postings")
    return (lines.select(
        "id", "run_date",
        fanout([F.col("categories"), F.col("levels"), F.col("locations")]).alias("rows"),
        F.coalesce(F.length("contents"), F.lit(0)).cast("bigint").alias("description_chars"))
        .where(F.col("rows") >= threshold))


def daily_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per group of identical landed lines, with the number of copies."""
    lines = read_table(spark, tables_dir, "daily_postings").select(*DAILY_COLUMNS)
    return lines.groupBy(*DAILY_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def batch_problems(lines: DataFrame) -> DataFrame:
    """Identical lines grouped, with their copy count and content problems.

    ``problems`` lists the reasons that apply to the line's content;
    repetition is handled by the caller from ``copies``.
    """
    grouped = lines.select(*DAILY_COLUMNS).groupBy(*DAILY_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"))

    def empty(c):
        return length_or_zero(F.col(c)) == 0

    reasons = [
        (F.col("publication_date").isNull(), "null_publication_date"),
        (empty("categories"), "no_category"),
        (empty("levels"), "no_level"),
        (empty("locations"), "no_location"),
        (F.col("company").isNull() | F.col("company.name").isNull(), "no_company"),
    ]
    problems = F.filter(F.array(*[F.when(cond, F.lit(name)) for cond, name in reasons]),
                        lambda x: x.isNotNull())
    return grouped.withColumn("problems", problems)


def validate_batch(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split landed lines into (lines to load, quarantined lines with reasons).

    Of k identical lines, one copy goes on (if nothing else is wrong with it)
    and k-1 are quarantined as 'repeated_line'.
    """
    checked = batch_problems(lines)
    passed = (checked.where(F.size("problems") == 0)
              .select(*DAILY_COLUMNS))
    quarantined = (checked
                   .withColumn("reasons", F.when(F.col("copies") > 1,
                                                 F.array_append("problems", F.lit("repeated_line")))
                               .otherwise(F.col("problems")))
                   .where(F.size("reasons") > 0))
    return passed, quarantined


def daily_batch_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reasons landed lines would be lost or mangled, counted per id and run date.

    Quarantined lines are written, with their reasons and copy counts, to a
    side folder; the lines that pass go on unchanged to a landing folder.
    """
    lines = read_table(spark, tables_dir, "daily_postings")
    passed, quarantined = validate_batch(lines)
    out = run_dir(spark, "daily-validation")
    quarantined.write.mode("overwrite").parquet(f"{out}/quarantine")
    passed.write.mode("overwrite").parquet(f"{out}/passed")
    q = spark.read.parquet(f"{out}/quarantine")
    per_reason = q.select("id", "run_date", "copies", F.explode("reasons").alias("reason"))
    n = F.when(F.col("reason") == "repeated_line", F.col("copies") - 1).otherwise(F.col("copies"))
    return (per_reason.groupBy("id", "run_date", "reason")
            .agg(F.sum(n).cast("bigint").alias("n")))


def daily_load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed run date: what a timestamp-keyed replay of that date does.

    lines and postings (distinct ids) landed; lines that flatten to nothing
    (an empty or NULL category, level or location list); flat rows the lines
    give; and rows a run-date-ordered load into the stored target would add.
    """
    lines = read_table(spark, tables_dir, "daily_postings")
    fan = fanout([F.col("categories"), F.col("levels"), F.col("locations")])
    per_date = lines.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("id").alias("postings"),
        F.count_if(fan == 0).cast("bigint").alias("lines_without_rows"),
        F.sum(fan).cast("bigint").alias("flat_rows"))
    stage_keys = read_table(spark, tables_dir, "job_stage").select("publication_date")
    added = (first_arrival_lines(lines, stage_keys, "publication_date")
             .groupBy("run_date").agg(F.sum(fan).cast("bigint").alias("rows_added")))
    return (per_date.join(added, "run_date", "left")
            .select("run_date", "lines", "postings", "lines_without_rows", "flat_rows",
                    F.coalesce("rows_added", F.lit(0)).cast("bigint").alias("rows_added")))


# --- the same results in SQL (DuckDB, tables registered as views under their names) ---

_FLAT_SQL = """
    SELECT d.run_date, d.id AS job_id, d.publication_date, c.name AS category_name,
           d.company.name AS company_name, l.name AS level_name, o.name AS location_name,
           d.name AS job_name, d.contents AS job_description
    FROM daily_postings d, UNNEST(d.categories) AS t1(c), UNNEST(d.levels) AS t2(l),
         UNNEST(d.locations) AS t3(o)"""

_TARGET_COLS_SQL = ("job_id, publication_date, category_name, company_name, level_name, "
                    "location_name, job_name, job_description")

FIRST_LOAD_SQL = f"SELECT {_TARGET_COLS_SQL} FROM ({_FLAT_SQL})"

OUTER_UNNEST_SQL = f"""
SELECT d.id AS job_id, d.publication_date, c.name AS category_name,
       d.company.name AS company_name, l.name AS level_name, o.name AS location_name,
       d.name AS job_name, d.contents AS job_description
FROM daily_postings d
LEFT JOIN UNNEST(d.categories) AS t1(c) ON true
LEFT JOIN UNNEST(d.levels) AS t2(l) ON true
LEFT JOIN UNNEST(d.locations) AS t3(o) ON true"""

INCREMENTAL_BY_TIMESTAMP_SQL = f"""
SELECT {_TARGET_COLS_SQL} FROM ({_FLAT_SQL}) f
WHERE NOT EXISTS (SELECT 1 FROM job_stage s
                  WHERE s.publication_date IS NOT DISTINCT FROM f.publication_date)"""

INCREMENTAL_BY_JOB_SQL = f"""
SELECT {_TARGET_COLS_SQL} FROM ({_FLAT_SQL}) f
WHERE NOT EXISTS (SELECT 1 FROM job_stage s WHERE s.job_id = f.job_id)"""

NOT_IN_SQL = f"""
SELECT {_TARGET_COLS_SQL} FROM ({_FLAT_SQL}) f
WHERE f.publication_date NOT IN (SELECT publication_date FROM job_stage)"""

MERGE_BY_JOB_SQL = f"""
WITH latest AS (
    SELECT DISTINCT d.* FROM daily_postings d
    WHERE d.run_date = (SELECT max(x.run_date) FROM daily_postings x WHERE x.id = d.id))
SELECT {_TARGET_COLS_SQL} FROM job_stage s
WHERE s.job_id NOT IN (SELECT id FROM daily_postings)
UNION ALL
SELECT d.id, d.publication_date, c.name, d.company.name, l.name, o.name, d.name, d.contents
FROM latest d, UNNEST(d.categories) AS t1(c), UNNEST(d.levels) AS t2(l), UNNEST(d.locations) AS t3(o)"""

CATCH_UP_SQL = f"""
WITH fresh AS (
    SELECT * FROM ({_FLAT_SQL}) f
    WHERE NOT EXISTS (SELECT 1 FROM job_stage s
                      WHERE s.publication_date IS NOT DISTINCT FROM f.publication_date))
SELECT run_date, {_TARGET_COLS_SQL} FROM fresh f
WHERE f.run_date = (SELECT min(g.run_date) FROM fresh g
                    WHERE g.publication_date IS NOT DISTINCT FROM f.publication_date)"""

FANOUT_REPORT_SQL = """
SELECT id, run_date,
       CAST(coalesce(len(categories), 0) * coalesce(len(levels), 0) * coalesce(len(locations), 0) AS BIGINT) AS rows,
       CAST(coalesce(length(contents), 0) AS BIGINT) AS description_chars
FROM daily_postings
WHERE coalesce(len(categories), 0) * coalesce(len(levels), 0) * coalesce(len(locations), 0) >= 50"""

LINE_DEDUP_SQL = """
SELECT id, run_date, publication_date, name, short_name, type, contents, company,
       categories, levels, locations, refs, count(*) AS copies
FROM daily_postings
GROUP BY ALL"""

BATCH_VALIDATION_SQL = """
WITH g AS (
    SELECT id, run_date, publication_date, categories, levels, locations, company,
           count(*) AS k
    FROM daily_postings
    GROUP BY id, run_date, publication_date, name, short_name, type, contents, company,
             categories, levels, locations, refs),
r AS (
    SELECT id, run_date, 'null_publication_date' AS reason, k AS n FROM g WHERE publication_date IS NULL
    UNION ALL SELECT id, run_date, 'no_category', k FROM g WHERE coalesce(len(categories), 0) = 0
    UNION ALL SELECT id, run_date, 'no_level', k FROM g WHERE coalesce(len(levels), 0) = 0
    UNION ALL SELECT id, run_date, 'no_location', k FROM g WHERE coalesce(len(locations), 0) = 0
    UNION ALL SELECT id, run_date, 'no_company', k FROM g WHERE company IS NULL OR company.name IS NULL
    UNION ALL SELECT id, run_date, 'repeated_line', k - 1 FROM g WHERE k > 1)
SELECT id, run_date, reason, CAST(sum(n) AS BIGINT) AS n FROM r GROUP BY ALL"""

LOAD_SUMMARY_SQL = f"""
WITH d AS (
    SELECT run_date, count(*) AS lines, count(DISTINCT id) AS postings,
           count(*) FILTER (WHERE coalesce(len(categories), 0) * coalesce(len(levels), 0)
                                  * coalesce(len(locations), 0) = 0) AS lines_without_rows,
           CAST(sum(coalesce(len(categories), 0) * coalesce(len(levels), 0) * coalesce(len(locations), 0)) AS BIGINT)
               AS flat_rows
    FROM daily_postings GROUP BY run_date),
a AS (SELECT run_date, count(*) AS rows_added FROM ({CATCH_UP_SQL}) GROUP BY run_date)
SELECT d.run_date, lines, postings, lines_without_rows, flat_rows, coalesce(rows_added, 0) AS rows_added
FROM d LEFT JOIN a USING (run_date)"""
