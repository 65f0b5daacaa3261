"""Dashboard and monitoring reports over the daily target and the landed daily lines.

Counts of postings are counts of *distinct* posting ids: the flat target
repeats a posting once per category x level x location, so ``count(*)``
would count the fan-out.  Distinct counts are planned by Spark as two
aggregations with map-side combine (first by value and id, then by value),
so a value held by a large share of the rows - one very active company, say -
never gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobtide.functions.dates import utc_date, utc_month, week_start
from jobtide.functions.text import nfc, normalize_location, normalize_name
from jobtide.functions.fingerprint import fingerprint128
from jobtide.operators.latest import asc_nulls_last, desc_nulls_last, pick_one
from jobtide.session import run_dir
from jobtide.sources.tables import read_table, stored_or_none

DIMENSIONS = {"company": "company_name", "category": "category_name",
              "level": "level_name", "location": "location_name"}


def posting_counts(rows: DataFrame, key: str, dimensions: dict[str, str], period) -> DataFrame:
    """Distinct ``key`` per (dimension, value, period); NULL values and periods are groups too."""
    stacked = rows.select(F.col(key).alias("__key"), period.alias("__period"),
                          F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"),
                                                       F.col(c).cast("string").alias("value"))
                                              for d, c in dimensions.items()])).alias("__d"))
    return (stacked.select("__d.dimension", "__d.value", "__period", "__key")
            .groupBy("dimension", "value", "__period")
            .agg(F.count_distinct("__key").alias("postings")))


def dashboard_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct postings per month for each company, category, level and location."""
    stage = read_table(spark, tables_dir, "job_stage")
    counts = posting_counts(stage, "job_id", DIMENSIONS, utc_month(F.col("publication_date")))
    return counts.select("dimension", "value", F.col("__period").alias("month"), "postings")


def category_level_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct postings per (category, level) pair of the daily target."""
    stage = read_table(spark, tables_dir, "job_stage")
    return (stage.groupBy("category_name", "level_name")
            .agg(F.count_distinct("job_id").alias("postings")))


def weekly_company_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each company's distinct postings per week and the change from the week before."""
    stage = read_table(spark, tables_dir, "job_stage").where(
        F.col("company_name").isNotNull() & F.col("publication_date").isNotNull())
    weekly = (stage.groupBy("company_name", week_start(utc_date(F.col("publication_date"))).alias("week_start"))
              .agg(F.count_distinct("job_id").alias("postings")))
    prev = weekly.select("company_name", F.date_add("week_start", 7).alias("week_start"),
                         F.col("postings").alias("prev_postings"))
    return (weekly.join(prev, ["company_name", "week_start"], "left")
            .select("company_name", "week_start", "postings",
                    F.coalesce("prev_postings", F.lit(0)).cast("bigint").alias("prev_postings"))
            .withColumn("change", F.col("postings") - F.col("prev_postings")))


def top_companies_by_month(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` companies by distinct postings in each publication month.

    ``row_number() <= top`` lets Spark keep only the top rows of each month in
    every task before the shuffle (a window group limit).
    """
    lines = read_table(spark, tables_dir, "daily_postings").where(
        F.col("publication_date").isNotNull() & F.col("company.name").isNotNull())
    counts = (lines.groupBy(utc_month(F.col("publication_date")).alias("month"),
                            F.col("company.name").alias("company_name"))
              .agg(F.count_distinct("id").alias("postings")))
    w = Window.partitionBy("month").orderBy(F.col("postings").desc(), F.col("company_name").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("month", F.col("rank").cast("int"), "company_name", "postings"))


def new_companies_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, companies active and companies seen for the first time, over both feeds."""
    stage = read_table(spark, tables_dir, "job_stage").select(
        F.col("company_name").alias("company"), utc_month(F.col("publication_date")).alias("month"))
    lines = read_table(spark, tables_dir, "daily_postings").select(
        F.col("company.name").alias("company"), utc_month(F.col("publication_date")).alias("month"))
    events = (stage.unionByName(lines)
              .where(F.col("company").isNotNull() & F.col("month").isNotNull()).distinct())
    first = events.groupBy("company").agg(F.min("month").alias("month"))
    active = events.groupBy("month").agg(F.count(F.lit(1)).alias("active"))
    new = first.groupBy("month").agg(F.count(F.lit(1)).alias("new"))
    return (active.join(new, "month", "left")
            .select("month", "active", F.coalesce("new", F.lit(0)).cast("bigint").alias("new")))


def rolling_7day_by_category(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Distinct newly published postings per category: that day and the ``days``-day window.

    Each (category, posting, day) is spread to the ``days`` windows that
    contain it - a bounded fan-out - so every count is an exact distinct count
    with map-side combine, and no window gathers a category's rows in one task.
    """
    lines = read_table(spark, tables_dir, "daily_postings").where(F.col("publication_date").isNotNull())
    triples = (lines.select(F.explode(F.transform("categories", lambda x: x["name"])).alias("category"),
                            "id", utc_date(F.col("publication_date")).alias("day"))
               .where(F.col("category").isNotNull()).distinct())
    daily = triples.groupBy("category", "day").agg(F.count(F.lit(1)).alias("postings_day"))
    spread = triples.select("category", "id",
                            F.explode(F.sequence(F.col("day"), F.date_add("day", days - 1))).alias("day"))
    rolling = spread.groupBy("category", "day").agg(F.count_distinct("id").alias("postings_7d"))
    return daily.join(rolling, ["category", "day"]).select("category", "day", "postings_day", "postings_7d")


def distinct_postings_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct postings per publication month (HyperLogLog++, relative std. error ``rsd``)."""
    lines = read_table(spark, tables_dir, "daily_postings").where(F.col("publication_date").isNotNull())
    return (lines.groupBy(utc_month(F.col("publication_date")).alias("month"))
            .agg(F.approx_count_distinct("id", rsd).cast("double").alias("estimate")))


def location_counts_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct postings per normalized place, and how many raw spellings fold into it.

    Unicode composition runs in Python, so it is applied to the distinct raw
    spellings only, then joined back.
    """
    lines = read_table(spark, tables_dir, "daily_postings")
    pairs = (lines.select("id", F.explode(F.transform("locations", lambda x: x["name"])).alias("raw"))
             .where(F.col("raw").isNotNull()).distinct())
    spellings = pairs.select("raw").distinct()
    folded = spellings.select("raw", normalize_location(nfc(F.col("raw"))).alias("location"))
    return (pairs.join(folded, "raw").where(F.col("location") != "")
            .groupBy("location")
            .agg(F.count_distinct("id").alias("postings"), F.count_distinct("raw").alias("spellings")))


def company_activity_across_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per normalized company name: postings in the target, the landed lines and the exports."""
    def named(df, col):
        return df.withColumn("company", normalize_name(col)).where(
            F.col("company").isNotNull() & (F.col("company") != ""))

    stage = (named(read_table(spark, tables_dir, "job_stage"), F.col("company_name"))
             .groupBy("company").agg(F.count_distinct("job_id").alias("stage_jobs")))
    daily = (named(read_table(spark, tables_dir, "daily_postings"), F.col("company.name"))
             .groupBy("company").agg(F.count_distinct("id").alias("daily_jobs")))
    hist = (named(read_table(spark, tables_dir, "historic_landing"), F.col("orgCompany.name"))
            .groupBy("company").agg(F.count(F.lit(1)).alias("historic_postings")))
    out = stage.join(daily, "company", "full").join(hist, "company", "full")
    return out.select("company", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                   for c in ["stage_jobs", "daily_jobs", "historic_postings"]])


def late_postings(spark: SparkSession, tables_dir: str, max_days: int = 30) -> DataFrame:
    """Landed lines that arrived more than ``max_days`` after publication."""
    lines = read_table(spark, tables_dir, "daily_postings").where(F.col("publication_date").isNotNull())
    lag = F.datediff("run_date", utc_date(F.col("publication_date")))
    return (lines.select("id", "run_date", "publication_date", lag.cast("int").alias("lag_days"))
            .where(F.col("lag_days") > max_days))


def target_null_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the daily target holds a NULL publication timestamp (which blocks NOT IN loads)."""
    stage = read_table(spark, tables_dir, "job_stage")
    return stage.agg(F.count(F.lit(1)).alias("rows"),
                     F.count_if(F.col("publication_date").isNull()).cast("bigint").alias("null_keys"),
                     F.count_distinct("publication_date").alias("distinct_keys")) \
        .withColumn("blocked", F.col("null_keys") > 0)


def timestamp_key_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New jobs a timestamp-keyed load drops because a stored job shares their timestamp."""
    lines = read_table(spark, tables_dir, "daily_postings").where(F.col("publication_date").isNotNull())
    stage = read_table(spark, tables_dir, "job_stage")
    new = (lines.select("id", "publication_date").distinct()
           .join(stage.select(F.col("job_id").alias("id")).distinct(), "id", "left_anti"))
    blockers = (stage.where(F.col("publication_date").isNotNull())
                .groupBy("publication_date").agg(F.count_distinct("job_id").alias("blocking_jobs")))
    return new.join(blockers, "publication_date").select("id", "publication_date", "blocking_jobs")


def target_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows stored more than once in the daily target, with their copy count.

    A category repeated within one posting makes identical flat rows, which
    inflate any ``count(*)`` over the target; this report finds them.  Rows
    compare in all eight columns, NULL equal to NULL.
    """
    stage = read_table(spark, tables_dir, "job_stage")
    cols = ["job_id", "publication_date", "category_name", "company_name", "level_name",
            "location_name", "job_name", "job_description"]
    return (stage.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


# --- posting histories over landed runs ---------------------------------------------

def posting_lifetime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last run date each posting was fetched on, and on how many runs."""
    lines = read_table(spark, tables_dir, "daily_postings")
    return (lines.groupBy("id")
            .agg(F.min("run_date").alias("first_run_date"), F.max("run_date").alias("last_run_date"),
                 F.count_distinct("run_date").cast("int").alias("runs"),
                 F.count(F.lit(1)).alias("lines"))
            .withColumn("days_span", (F.datediff("last_run_date", "first_run_date") + 1).cast("int"))
            .select("id", "first_run_date", "last_run_date", "runs", "days_span", "lines"))


def vacancy_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per employer and day: jobs live, newly opened and closed.

    A job is live from its first to its last run date and closes the day after,
    unless it was seen on the latest run date of all.  Days on which nothing
    opens or closes are filled in from the day before, so an employer's jobs
    are never multiplied by days.
    """
    lines = read_table(spark, tables_dir, "daily_postings").select("id", "run_date", F.col("company.name").alias("company"))
    latest = F.lit(lines.agg(F.max("run_date")).first()[0]).cast("date")
    jobs = lines.groupBy("id").agg(F.min("run_date").alias("first"), F.max("run_date").alias("last"))
    changes = F.array(F.struct(F.col("first").alias("start"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
                      F.struct(F.date_add("last", 1).alias("start"), F.lit(0).alias("opened"), F.lit(1).alias("closed")))
    days = (lines.where("company IS NOT NULL").select("id", "company").distinct().join(jobs, "id")
            .select("company", F.inline(changes)).where(F.col("start") <= latest)
            .groupBy("company", "start").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed")))
    in_order = Window.partitionBy("company").orderBy("start")  # at most one row per day
    live = days.select("*", F.sum(F.col("opened") - F.col("closed")).over(in_order).alias("live"),
                       F.coalesce(F.date_sub(F.lead("start").over(in_order), 1), latest).alias("until"))
    end = F.when(F.col("live") > 0, F.col("until")).otherwise(F.col("start"))
    changed = F.col("day") == F.col("start")
    return (live.withColumn("day", F.explode(F.sequence("start", end)))
            .select("company", "day", "live", F.when(changed, F.col("opened")).otherwise(0).alias("opened"),
                    F.when(changed, F.col("closed")).otherwise(0).alias("closed")))


def _names(c: str):
    return F.transform(F.col(c), lambda x: x["name"])


def latest_versions(lines: DataFrame) -> DataFrame:
    """One line per posting id: latest run date, then greatest publication date, then smallest name."""
    rank = [*desc_nulls_last(F.col("run_date"), "date"),
            *desc_nulls_last(F.col("publication_date"), "timestamp"),
            *asc_nulls_last(F.col("name"))]
    slim = lines.select("id", "run_date", "publication_date", "name",
                        F.col("company.name").alias("company_name"),
                        _names("categories").alias("categories"), _names("levels").alias("levels"),
                        _names("locations").alias("locations"))
    return pick_one(slim, ["id"], rank)


def posting_latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current state of every posting, from its most recent landed run."""
    return latest_versions(read_table(spark, tables_dir, "daily_postings"))


def republished_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings seen under two or more publication timestamps."""
    lines = read_table(spark, tables_dir, "daily_postings").where(F.col("publication_date").isNotNull())
    return (lines.groupBy("id")
            .agg(F.count_distinct("publication_date").cast("int").alias("publications"),
                 F.min("publication_date").alias("first_publication"),
                 F.max("publication_date").alias("last_publication"))
            .where(F.col("publications") >= 2))


def _state():
    return fingerprint128([(F.col("publication_date"), False), (F.col("name"), False),
                           (F.col("contents"), False), (F.col("company.name"), False),
                           (_names("categories"), True), (_names("levels"), True),
                           (_names("locations"), True)])


def run_states(lines: DataFrame) -> DataFrame:
    """(id, run_date, state): the posting's content on each run date as a sorted fingerprint set.

    A run date's state is the set of distinct content tuples of the posting's
    lines that day, kept as 128-bit fingerprints, so states compare without
    moving descriptions around.
    """
    return (lines.select("id", "run_date", _state().alias("fp"))
            .groupBy("id", "run_date").agg(F.array_sort(F.collect_set("fp")).alias("state")))


def new_versions(states: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Version starts (id, version, valid_from, state) found in ``states``.

    ``current`` holds each posting's latest stored version (id, version,
    state); a run date starts a new version when its state differs from the
    previous run date's, or from the stored one for the first new run date.
    The window runs over one row per (posting, run date).
    """
    rows = states.select("id", "run_date", "state", F.lit(0).alias("__stored"))
    if current is not None:
        rows = rows.unionByName(current.select(
            "id", F.lit(None).cast("date").alias("run_date"), "state", F.col("version").alias("__stored")))
    by_date = Window.partitionBy("id").orderBy(F.col("run_date").asc_nulls_first())
    changed = F.coalesce(F.lag("state").over(by_date) != F.col("state"), F.lit(True))
    base = F.max("__stored").over(Window.partitionBy("id"))
    marked = rows.withColumn("__changed", changed).withColumn("__base", base)
    numbered = (marked.where(F.col("run_date").isNotNull())
                .withColumn("__n", F.sum(F.col("__changed").cast("int")).over(by_date)))
    starts = numbered.where("__changed").select(
        "id", (F.col("__base") + F.col("__n")).cast("int").alias("version"),
        F.col("run_date").alias("valid_from"), "state")
    return starts


def history_view(versions: DataFrame) -> DataFrame:
    """Versions with valid_to (the next version's start) and is_current."""
    nxt = Window.partitionBy("id").orderBy("version")
    return (versions.withColumn("valid_to", F.lead("valid_from").over(nxt))
            .select("id", F.col("version").cast("int"), "valid_from", "valid_to",
                    F.col("valid_to").isNull().alias("is_current")))


def change_history(lines: DataFrame) -> DataFrame:
    """Versions of each posting across run dates: a new version when its content changed."""
    return history_view(new_versions(run_states(lines)))


class VersionStore:
    """Posting versions kept append-only at ``path``: later runs add new versions,
    closed versions are never rewritten (valid_to is derived when reading).
    ``<path>_progress`` records the last run date processed."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def versions(self) -> DataFrame | None:
        return stored_or_none(self.spark, self.path)

    def update(self, lines: DataFrame) -> None:
        """Add the versions that run dates after the last processed one start."""
        stored = self.versions()
        current = None
        # resume after the later of the recorded run date and the newest stored
        # version start: if a run stopped between its two writes, the dates it
        # covered only repeat the current states and add nothing
        marks = [self._last_processed()]
        if stored is not None:
            marks.append(stored.agg(F.max("valid_from")).first()[0])
            current = pick_one(stored, ["id"], [-F.col("version")], ["version", "state"])
        marks = [m for m in marks if m is not None]
        if marks:
            lines = lines.where(F.col("run_date") > F.lit(max(marks)))
        states = run_states(lines)
        newest = states.agg(F.max("run_date")).first()[0]
        if newest is None:
            return
        new_versions(states, current).write.mode("append").parquet(self.path)
        (self.spark.createDataFrame([(newest,)], "run_date DATE").coalesce(1)
         .write.mode("append").parquet(f"{self.path}_progress"))

    def _last_processed(self):
        progress = stored_or_none(self.spark, f"{self.path}_progress")
        return None if progress is None else progress.agg(F.max("run_date")).first()[0]

    def read(self) -> DataFrame:
        return history_view(self.versions())


def posting_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Version history of each posting across landed runs, kept in an append-only store."""
    store = VersionStore(spark, run_dir(spark, "posting-history"))
    store.update(read_table(spark, tables_dir, "daily_postings"))
    return store.read()


# --- the same results in SQL (DuckDB, tables registered as views under their names) ---

DASHBOARD_COUNTS_SQL = """
WITH r AS (SELECT job_id, CAST(date_trunc('month', publication_date AT TIME ZONE 'UTC') AS DATE) AS month,
                  company_name, category_name, level_name, location_name FROM job_stage)
SELECT 'company' AS dimension, company_name AS value, month, count(DISTINCT job_id) AS postings FROM r GROUP BY ALL
UNION ALL SELECT 'category', category_name, month, count(DISTINCT job_id) FROM r GROUP BY ALL
UNION ALL SELECT 'level', level_name, month, count(DISTINCT job_id) FROM r GROUP BY ALL
UNION ALL SELECT 'location', location_name, month, count(DISTINCT job_id) FROM r GROUP BY ALL"""

CATEGORY_LEVEL_MATRIX_SQL = """
SELECT category_name, level_name, count(DISTINCT job_id) AS postings FROM job_stage GROUP BY ALL"""

WEEKLY_COMPANY_TREND_SQL = """
WITH w AS (
    SELECT company_name, CAST(date_trunc('week', CAST(publication_date AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS week_start,
           count(DISTINCT job_id) AS postings
    FROM job_stage WHERE company_name IS NOT NULL AND publication_date IS NOT NULL GROUP BY ALL)
SELECT a.company_name, a.week_start, a.postings, coalesce(b.postings, 0) AS prev_postings,
       a.postings - coalesce(b.postings, 0) AS change
FROM w a LEFT JOIN w b ON a.company_name = b.company_name AND b.week_start = a.week_start - INTERVAL 7 DAY"""

TOP_COMPANIES_BY_MONTH_SQL = """
WITH c AS (
    SELECT CAST(date_trunc('month', publication_date AT TIME ZONE 'UTC') AS DATE) AS month,
           company.name AS company_name, count(DISTINCT id) AS postings
    FROM daily_postings WHERE publication_date IS NOT NULL AND company.name IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY postings DESC, company_name) AS INTEGER) AS rank FROM c)
SELECT month, rank, company_name, postings FROM r WHERE rank <= 10"""

NEW_COMPANIES_BY_MONTH_SQL = """
WITH e AS (
    SELECT DISTINCT company, month FROM (
        SELECT company_name AS company, CAST(date_trunc('month', publication_date AT TIME ZONE 'UTC') AS DATE) AS month FROM job_stage
        UNION ALL
        SELECT company.name, CAST(date_trunc('month', publication_date AT TIME ZONE 'UTC') AS DATE) FROM daily_postings)
    WHERE company IS NOT NULL AND month IS NOT NULL),
f AS (SELECT company, min(month) AS month FROM e GROUP BY company)
SELECT e.month, count(*) AS active, (SELECT count(*) FROM f WHERE f.month = e.month) AS new
FROM e GROUP BY e.month"""

ROLLING_7DAY_SQL = """
WITH t AS (
    SELECT DISTINCT c.name AS category, d.id, CAST(d.publication_date AT TIME ZONE 'UTC' AS DATE) AS day
    FROM daily_postings d, UNNEST(d.categories) AS u(c)
    WHERE d.publication_date IS NOT NULL AND c.name IS NOT NULL),
days AS (SELECT category, day, count(*) AS postings_day FROM t GROUP BY ALL)
SELECT d.category, d.day, d.postings_day,
       (SELECT count(DISTINCT t.id) FROM t WHERE t.category = d.category
          AND t.day BETWEEN d.day - INTERVAL 6 DAY AND d.day) AS postings_7d
FROM days d"""

LOCATION_COUNTS_SQL = r"""
WITH p AS (
    SELECT DISTINCT d.id, o.name AS raw FROM daily_postings d, UNNEST(d.locations) AS u(o) WHERE o.name IS NOT NULL),
n AS (SELECT id, raw, trim(regexp_replace(regexp_replace(lower(nfc_normalize(raw)), '\s*,\s*', ', ', 'g'), '\s+', ' ', 'g')) AS location FROM p)
SELECT location, count(DISTINCT id) AS postings, count(DISTINCT raw) AS spellings
FROM n WHERE location <> '' GROUP BY location"""

COMPANY_ACTIVITY_SQL = r"""
WITH s AS (SELECT lower(trim(regexp_replace(company_name, '\s+', ' ', 'g'))) AS company, count(DISTINCT job_id) AS stage_jobs
           FROM job_stage GROUP BY 1),
d AS (SELECT lower(trim(regexp_replace(company.name, '\s+', ' ', 'g'))) AS company, count(DISTINCT id) AS daily_jobs
      FROM daily_postings GROUP BY 1),
h AS (SELECT lower(trim(regexp_replace(orgCompany.name, '\s+', ' ', 'g'))) AS company, count(*) AS historic_postings
      FROM historic_landing GROUP BY 1),
names AS (SELECT company FROM s UNION SELECT company FROM d UNION SELECT company FROM h)
SELECT names.company, coalesce(stage_jobs, 0) AS stage_jobs, coalesce(daily_jobs, 0) AS daily_jobs,
       coalesce(historic_postings, 0) AS historic_postings
FROM names LEFT JOIN s USING (company) LEFT JOIN d USING (company) LEFT JOIN h USING (company)
WHERE names.company IS NOT NULL AND names.company <> ''"""

LATE_POSTINGS_SQL = """
SELECT id, run_date, publication_date,
       CAST(run_date - CAST(publication_date AT TIME ZONE 'UTC' AS DATE) AS INTEGER) AS lag_days
FROM daily_postings
WHERE publication_date IS NOT NULL AND run_date - CAST(publication_date AT TIME ZONE 'UTC' AS DATE) > 30"""

TARGET_NULL_KEY_SQL = """
SELECT count(*) AS rows, count(*) - count(publication_date) AS null_keys,
       count(DISTINCT publication_date) AS distinct_keys, count(*) - count(publication_date) > 0 AS blocked
FROM job_stage"""

TIMESTAMP_KEY_LOSSES_SQL = """
SELECT d.id, d.publication_date, count(DISTINCT s.job_id) AS blocking_jobs
FROM (SELECT DISTINCT id, publication_date FROM daily_postings WHERE publication_date IS NOT NULL) d
JOIN job_stage s ON s.publication_date = d.publication_date
WHERE d.id NOT IN (SELECT job_id FROM job_stage)
GROUP BY d.id, d.publication_date"""

POSTING_LIFETIME_SQL = """
SELECT id, min(run_date) AS first_run_date, max(run_date) AS last_run_date,
       CAST(count(DISTINCT run_date) AS INTEGER) AS runs,
       CAST(max(run_date) - min(run_date) + 1 AS INTEGER) AS days_span, count(*) AS lines
FROM daily_postings GROUP BY id"""

VACANCY_FLOW_SQL = """
WITH jobs AS (SELECT id, min(run_date) AS f, max(run_date) AS l FROM daily_postings GROUP BY id),
employers AS (SELECT DISTINCT id, company.name AS company FROM daily_postings WHERE company.name IS NOT NULL),
days AS (
    SELECT company, f, l, CAST(unnest(generate_series(CAST(f AS TIMESTAMP), CAST(l AS TIMESTAMP) + INTERVAL 1 DAY,
                                                      INTERVAL 1 DAY)) AS DATE) AS day
    FROM employers JOIN jobs USING (id))
SELECT company, day, count(*) FILTER (day <= l) AS live, count(*) FILTER (day = f) AS opened,
       count(*) FILTER (day > l) AS closed
FROM days WHERE day <= (SELECT max(run_date) FROM daily_postings)
GROUP BY company, day"""

LATEST_SNAPSHOT_SQL = """
SELECT id, run_date, publication_date, name, company.name AS company_name,
       [c.name FOR c IN categories] AS categories, [l.name FOR l IN levels] AS levels,
       [o.name FOR o IN locations] AS locations
FROM daily_postings
QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_date DESC, publication_date DESC NULLS LAST,
                                                 name ASC NULLS LAST) = 1"""

REPUBLISHED_SQL = """
SELECT id, CAST(count(DISTINCT publication_date) AS INTEGER) AS publications,
       min(publication_date) AS first_publication, max(publication_date) AS last_publication
FROM daily_postings WHERE publication_date IS NOT NULL
GROUP BY id HAVING count(DISTINCT publication_date) >= 2"""

CHANGE_HISTORY_SQL = """
WITH s AS (
    SELECT id, run_date,
           list_sort(list(DISTINCT {'p': publication_date, 'n': name, 'c': contents, 'k': company.name,
                 'cat': [x.name FOR x IN categories], 'lv': [x.name FOR x IN levels],
                 'lo': [x.name FOR x IN locations]}::VARCHAR)) AS state
    FROM daily_postings GROUP BY id, run_date),
f AS (
    SELECT *, CASE WHEN lag(state) OVER (PARTITION BY id ORDER BY run_date) IS DISTINCT FROM state
                   THEN 1 ELSE 0 END AS changed
    FROM s),
v AS (SELECT *, sum(changed) OVER (PARTITION BY id ORDER BY run_date) AS version FROM f),
g AS (SELECT id, version, min(run_date) AS valid_from FROM v GROUP BY id, version)
SELECT id, CAST(version AS INTEGER) AS version, valid_from,
       lead(valid_from) OVER (PARTITION BY id ORDER BY version) AS valid_to,
       lead(valid_from) OVER (PARTITION BY id ORDER BY version) IS NULL AS is_current
FROM g"""

TARGET_DUPLICATE_ROWS_SQL = """
SELECT job_id, publication_date, category_name, company_name, level_name, location_name,
       job_name, job_description, count(*) AS copies
FROM job_stage GROUP BY ALL HAVING count(*) > 1"""
