"""Reports over the historic landing table (and, for some, the daily feed too).

A historic posting is one landing row, identified by (export_year, id).  Tag
values (categories, skills, ...) are exploded from the row's own arrays, so
per-posting de-duplication (``array_distinct``) happens inside the row
before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobtide.functions.convert import from_epoch_millis, try_decimal, try_long
from jobtide.functions.dates import utc_date
from jobtide.operators.phrases import phrase_occurrences
from jobtide.operators.families import with_families
from jobtide.operators.similarity import near_duplicate_pairs, top_k_jaccard
from jobtide.plans.reports import latest_versions
from jobtide.sources.tables import read_table

YEARS = (2020, 2021, 2022)


def _landing(spark, tables_dir):
    return read_table(spark, tables_dir, "historic_landing")


def tag_set(tags, lower: bool):
    """A row's tags trimmed (and lower-cased), NULL and empty dropped, each once."""
    def trimmed(x):
        return F.regexp_replace(x, r"^\s+|\s+$", "")
    cleaned = F.transform(tags, lambda x: F.lower(trimmed(x)) if lower else trimmed(x))
    return F.array_distinct(F.filter(cleaned, lambda x: x.isNotNull() & (x != "")))


def salary_value(landing: DataFrame):
    return try_decimal(F.col("salary.value._numberDouble"))


def historic_dashboard_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct postings per export year for each company, city, category, industry and skill."""
    landing = _landing(spark, tables_dir)
    scalars = F.array(F.struct(F.lit("company").alias("dimension"), F.col("orgCompany.name").alias("value")),
                      F.struct(F.lit("city").alias("dimension"), F.col("orgAddress.city").alias("value")))

    def tagged(dim, name):
        return F.transform(F.coalesce(F.array_distinct(F.col("orgTags").getField(name)), F.array()),
                           lambda x: F.struct(F.lit(dim).alias("dimension"), x.alias("value")))

    values = F.concat(scalars, tagged("category", "CATEGORIES"), tagged("industry", "INDUSTRIES"),
                      tagged("skill", "SKILLS"))
    return (landing.select("export_year", "id", F.explode(values).alias("d"))
            .select("d.dimension", "d.value", "export_year", "id")
            .groupBy("dimension", "value", "export_year")
            .agg(F.count_distinct("id").alias("postings")))


def skill_counts_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings asking for each skill per export year, and their share of the year's postings."""
    landing = _landing(spark, tables_dir)
    totals = landing.groupBy("export_year").agg(F.count(F.lit(1)).alias("__total"))
    skills = (landing.select("export_year", F.explode(tag_set(F.col("orgTags.SKILLS"), True)).alias("skill"))
              .groupBy("export_year", "skill").agg(F.count(F.lit(1)).alias("postings")))
    return (skills.join(totals, "export_year")
            .select("export_year", "skill", "postings",
                    (F.col("postings") / F.col("__total")).alias("share")))


def skill_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings listing each pair of skills together.

    Pairs are formed inside each row from that row's own skill set, then
    counted with map-side combine.
    """
    landing = _landing(spark, tables_dir)
    # the set is a column, so the nested lambdas below do not rebuild it per element
    sets = landing.select(tag_set(F.col("orgTags.SKILLS"), True).alias("s"))
    s = F.col("s")
    pairs = F.flatten(F.transform(s, lambda a: F.transform(
        F.filter(s, lambda b: b > a), lambda b: F.struct(a.alias("skill_a"), b.alias("skill_b")))))
    return (sets.select(F.explode(pairs).alias("p")).select("p.*")
            .groupBy("skill_a", "skill_b").agg(F.count(F.lit(1)).alias("postings")))


def top_skills_approx(spark: SparkSession, tables_dir: str, support: float = 0.01) -> DataFrame:
    """Skills asked for by at least ``support`` of all postings, with their counts.

    The counts are exact (a map-side-combined count per skill, whose shuffle
    is the size of the skill vocabulary, not of the data), which satisfies
    any approximate-count bound.
    """
    landing = _landing(spark, tables_dir)
    total = landing.count()
    counts = (landing.select(F.explode(tag_set(F.col("orgTags.SKILLS"), True)).alias("skill"))
              .groupBy("skill").agg(F.count(F.lit(1)).cast("double").alias("estimate")))
    return counts.where(F.col("estimate") >= F.lit(support * total))


def year_over_year_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings per category in each export year, with growth into the latest year."""
    landing = _landing(spark, tables_dir)
    per_year = (landing.select("export_year", F.explode(tag_set(F.col("orgTags.CATEGORIES"), False))
                               .alias("category")))
    counts = per_year.groupBy("category").agg(
        *[F.count_if(F.col("export_year") == y).cast("bigint").alias(f"p{y}") for y in YEARS])
    growth = F.when(F.col("p2021") != 0, (F.col("p2022") - F.col("p2021")) / F.col("p2021"))
    return counts.withColumn("growth", growth.cast("double"))


def source_share_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each export year's postings split across job boards."""
    landing = _landing(spark, tables_dir)
    counts = landing.groupBy("export_year", "source").agg(F.count(F.lit(1)).alias("postings"))
    year = Window.partitionBy("export_year")
    return counts.withColumn("share", F.col("postings") / F.sum("postings").over(year))


def salary_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salary statistics per category over postings with a numeric salary."""
    landing = _landing(spark, tables_dir)
    rows = (landing.select(salary_value(landing).alias("salary"),
                           F.explode(tag_set(F.col("orgTags.CATEGORIES"), False)).alias("category"))
            .where(F.col("salary").isNotNull()))
    return rows.groupBy("category").agg(
        F.count(F.lit(1)).alias("postings"), F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"), F.avg("salary").alias("mean_salary"),
        F.median("salary").alias("median_salary"))


def salary_percentiles_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """10th, 50th and 90th salary percentiles per export year (rank error 1/``accuracy``)."""
    landing = _landing(spark, tables_dir)
    rows = landing.select("export_year", salary_value(landing).alias("salary")).where(
        F.col("salary").isNotNull())
    q = F.percentile_approx("salary", [0.1, 0.5, 0.9], accuracy)
    return (rows.groupBy("export_year").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("export_year", "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p90")))


def cross_source_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same job on several boards: same employer, city, title and posting day."""
    landing = _landing(spark, tables_dir)
    day = utc_date(from_epoch_millis(try_long(F.col("posted_date._date._numberLong"))))
    keyed = landing.select(F.lower(F.trim("orgCompany.name")).alias("company"),
                           F.lower(F.trim("orgAddress.city")).alias("city"),
                           F.lower(F.trim("name")).alias("title"), day.alias("day"), "source")
    keyed = keyed.where(F.col("company").isNotNull() & F.col("city").isNotNull()
                        & F.col("title").isNotNull() & F.col("day").isNotNull())
    return (keyed.groupBy("company", "city", "title", "day")
            .agg(F.count_distinct("source").cast("int").alias("sources"),
                 F.count(F.lit(1)).alias("postings"))
            .where(F.col("sources") >= 2))


def company_skill_similarity(spark: SparkSession, tables_dir: str, min_rows: int = 5,
                             top: int = 5) -> DataFrame:
    """For each employer with ``min_rows`` postings, the ``top`` employers with the most alike skills."""
    landing = _landing(spark, tables_dir)
    rows = landing.select(F.trim("orgCompany.name").alias("company"),
                          tag_set(F.col("orgTags.SKILLS"), True).alias("skills"))
    rows = rows.where(F.col("company").isNotNull() & (F.col("company") != ""))
    # distinct (company, skill) first, so a company's gathered set is bounded by
    # the skill vocabulary however many rows the company has
    sizes = rows.groupBy("company").agg(F.count(F.lit(1)).alias("__rows"))
    sets = (rows.select("company", F.explode("skills").alias("skill")).distinct()
            .groupBy("company").agg(F.collect_list("skill").alias("skills")))
    companies = (sets.join(sizes.where(F.col("__rows") >= min_rows), "company")
                 .select("company", "skills"))
    best = top_k_jaccard(companies, "company", "skills", k=top)
    return best.select(F.col("entity").alias("company"), "rank",
                       F.col("other").alias("other_company"), "jaccard")


def near_duplicate_postings(spark: SparkSession, tables_dir: str, threshold: float = 0.8) -> DataFrame:
    """Pairs of postings of all export years with nearly the same description (exact Jaccard >= ``threshold``)."""
    columns = ["export_year", "id", "text"]
    landing = _landing(spark, tables_dir).select(columns).unionByName(
        read_table(spark, tables_dir, "recent_landing").select(columns))
    pairs = near_duplicate_pairs(landing, ["export_year", "id"], "text", threshold=threshold)
    return pairs.select(F.col("a.export_year").alias("year_a"), F.col("a.id").alias("id_a"),
                        F.col("b.export_year").alias("year_b"), F.col("b.id").alias("id_b"),
                        F.col("jaccard").cast("double"))


def vacancies(landing: DataFrame) -> DataFrame:
    """Each advertisement with its vacancy: all advertisements joined by nearly equal texts.

    A vacancy is named after its smallest (export_year, id), with the number of
    its advertisements (``ads``) and of the boards that carried them.  One whose
    text has no three words in a row is a vacancy of its own.
    """
    ads = landing.select("export_year", "id", "source", "text")
    ads = with_families(ads, "text").select("export_year", "id", "source", "family")
    first = F.min(F.struct("export_year", "id"))
    whole = (ads.where("family is not null").groupBy("family")
             .agg(first.alias("first"), F.count("*").alias("ads"), F.count_distinct("source").alias("boards")))
    own = F.col("family").isNull()
    return ads.join(whole, "family", "left").select(
        "export_year", "id",
        F.when(own, F.col("export_year")).otherwise(F.col("first.export_year")).alias("vacancy_year"),
        F.when(own, F.col("id")).otherwise(F.col("first.id")).alias("vacancy_id"),
        F.coalesce("ads", F.lit(1)).cast("bigint").alias("ads"),
        F.coalesce("boards", F.col("source").isNotNull().cast("bigint")).alias("boards"))


def deduplicated_vacancies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Advertisements of the later exports, copied or edited ones counted as one vacancy."""
    return vacancies(read_table(spark, tables_dir, "recent_landing"))


def skill_mentions_in_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed daily postings mentioning each skill of the historic tag vocabulary."""
    landing = _landing(spark, tables_dir)
    vocab = (landing.select(F.explode(tag_set(F.col("orgTags.SKILLS"), True)).alias("skill"))
             .distinct())
    lines = read_table(spark, tables_dir, "daily_postings")
    texts = (lines.select("id", F.explode(F.array(F.lower("name"), F.lower("contents"))).alias("t"))
             .where(F.col("t").isNotNull()))
    found = phrase_occurrences(texts, ["id"], "t", vocab, "skill")
    counts = found.groupBy("skill").agg(F.count_distinct("id").alias("postings"))
    return (vocab.join(counts, "skill", "left")
            .select("skill", F.coalesce("postings", F.lit(0)).cast("bigint").alias("postings")))


def unified_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One conformed postings table: latest state of each daily posting and every historic row."""
    daily = latest_versions(read_table(spark, tables_dir, "daily_postings"))
    d = daily.select(F.lit("daily").alias("origin"),
                     F.concat(F.lit("d:"), F.col("id").cast("string")).alias("posting_key"),
                     F.col("publication_date").alias("published"), "company_name",
                     F.col("name").alias("title"), F.col("locations").alias("places"), "categories")
    landing = _landing(spark, tables_dir)
    h = landing.select(
        F.lit("historic").alias("origin"),
        F.concat(F.lit("h:"), F.col("export_year").cast("string"), F.lit(":"),
                 F.col("id").cast("string")).alias("posting_key"),
        from_epoch_millis(try_long(F.col("posted_date._date._numberLong"))).alias("published"),
        F.col("orgCompany.name").alias("company_name"), F.col("name").alias("title"),
        F.when(F.col("orgAddress.city").isNotNull(), F.array(F.col("orgAddress.city"))).alias("places"),
        F.col("orgTags.CATEGORIES").alias("categories"))
    return d.unionByName(h)


# --- the same results in SQL (DuckDB, tables registered as views under their names) ---

HISTORIC_DASHBOARD_SQL = """
SELECT 'company' AS dimension, orgCompany.name AS value, export_year, count(DISTINCT id) AS postings
FROM historic_landing GROUP BY ALL
UNION ALL SELECT 'city', orgAddress.city, export_year, count(DISTINCT id) FROM historic_landing GROUP BY ALL
UNION ALL SELECT 'category', v, export_year, count(DISTINCT id)
    FROM historic_landing, UNNEST(orgTags.CATEGORIES) AS u(v) GROUP BY ALL
UNION ALL SELECT 'industry', v, export_year, count(DISTINCT id)
    FROM historic_landing, UNNEST(orgTags.INDUSTRIES) AS u(v) GROUP BY ALL
UNION ALL SELECT 'skill', v, export_year, count(DISTINCT id)
    FROM historic_landing, UNNEST(orgTags.SKILLS) AS u(v) GROUP BY ALL"""

_SKILL_SETS_SQL = """
sk AS (SELECT DISTINCT export_year, id, lower(trim(v)) AS skill
       FROM historic_landing, UNNEST(orgTags.SKILLS) AS u(v)
       WHERE v IS NOT NULL AND lower(trim(v)) <> '')"""

SKILL_COUNTS_BY_YEAR_SQL = f"""
WITH {_SKILL_SETS_SQL},
t AS (SELECT export_year, count(*) AS total FROM historic_landing GROUP BY ALL)
SELECT sk.export_year, skill, count(*) AS postings, count(*) / any_value(t.total) AS share
FROM sk JOIN t USING (export_year) GROUP BY sk.export_year, skill"""

SKILL_PAIRS_SQL = f"""
WITH {_SKILL_SETS_SQL}
SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS postings
FROM sk a JOIN sk b ON a.export_year = b.export_year AND a.id = b.id AND a.skill < b.skill
GROUP BY ALL"""

TOP_SKILLS_SQL = f"""
WITH {_SKILL_SETS_SQL}
SELECT skill, CAST(count(*) AS DOUBLE) AS estimate FROM sk GROUP BY skill
HAVING count(*) >= 0.01 * (SELECT count(*) FROM historic_landing)"""

YEAR_OVER_YEAR_SQL = """
WITH c AS (SELECT DISTINCT export_year, id, trim(v) AS category
           FROM historic_landing, UNNEST(orgTags.CATEGORIES) AS u(v)
           WHERE v IS NOT NULL AND trim(v) <> ''),
p AS (SELECT category, count(*) FILTER (WHERE export_year = 2020) AS p2020,
             count(*) FILTER (WHERE export_year = 2021) AS p2021,
             count(*) FILTER (WHERE export_year = 2022) AS p2022 FROM c GROUP BY category)
SELECT category, p2020, p2021, p2022,
       CASE WHEN p2021 <> 0 THEN (p2022 - p2021) / p2021 END AS growth FROM p"""

SOURCE_SHARE_SQL = """
SELECT export_year, source, count(*) AS postings,
       count(*) / sum(count(*)) OVER (PARTITION BY export_year) AS share
FROM historic_landing GROUP BY export_year, source"""

_SALARIES_SQL = r"""
s AS (SELECT export_year, id, orgTags,
             CASE WHEN regexp_matches(salary.value._numberDouble, '^\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*$')
                  THEN TRY_CAST(trim(salary.value._numberDouble) AS DOUBLE) END AS salary
      FROM historic_landing)"""

SALARY_BY_CATEGORY_SQL = f"""
WITH {_SALARIES_SQL},
c AS (SELECT DISTINCT export_year, id, salary, trim(v) AS category
      FROM s, UNNEST(orgTags.CATEGORIES) AS u(v)
      WHERE salary IS NOT NULL AND v IS NOT NULL AND trim(v) <> '')
SELECT category, count(*) AS postings, min(salary) AS min_salary, max(salary) AS max_salary,
       avg(salary) AS mean_salary, median(salary) AS median_salary
FROM c GROUP BY category"""

CROSS_SOURCE_DUPLICATES_SQL = r"""
WITH k AS (
    SELECT lower(trim(orgCompany.name)) AS company, lower(trim(orgAddress.city)) AS city,
           lower(trim(name)) AS title,
           CAST(epoch_ms(CASE WHEN regexp_matches(posted_date._date._numberLong, '^\s*[+-]?[0-9]+\s*$')
                              THEN TRY_CAST(trim(posted_date._date._numberLong) AS BIGINT) END) AS DATE) AS day,
           source
    FROM historic_landing)
SELECT company, city, title, day, CAST(count(DISTINCT source) AS INTEGER) AS sources, count(*) AS postings
FROM k WHERE company IS NOT NULL AND city IS NOT NULL AND title IS NOT NULL AND day IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT source) >= 2"""

COMPANY_SKILL_SIMILARITY_SQL = """
WITH r AS (SELECT trim(orgCompany.name) AS company, orgTags FROM historic_landing
           WHERE orgCompany.name IS NOT NULL AND trim(orgCompany.name) <> ''),
n AS (SELECT company, count(*) AS rows FROM r GROUP BY company),
s AS (SELECT DISTINCT company, lower(trim(v)) AS skill FROM r, UNNEST(orgTags.SKILLS) AS u(v)
      WHERE v IS NOT NULL AND lower(trim(v)) <> ''),
e AS (SELECT company FROM n WHERE rows >= 5 AND company IN (SELECT company FROM s)),
es AS (SELECT * FROM s WHERE company IN (SELECT company FROM e)),
sz AS (SELECT company, count(*) AS size FROM es GROUP BY company),
i AS (SELECT a.company AS company, b.company AS other_company, count(*) AS inter
      FROM es a JOIN es b ON a.skill = b.skill AND a.company <> b.company GROUP BY ALL),
j AS (SELECT i.company, other_company, inter / (x.size + y.size - inter) AS jaccard
      FROM i JOIN sz x ON x.company = i.company JOIN sz y ON y.company = i.other_company)
SELECT company, CAST(row_number() OVER (PARTITION BY company ORDER BY jaccard DESC, other_company) AS INTEGER) AS rank,
       other_company, jaccard
FROM j WHERE jaccard > 0
QUALIFY rank <= 5"""

UNIFIED_POSTINGS_SQL = r"""
SELECT 'daily' AS origin, 'd:' || CAST(id AS VARCHAR) AS posting_key, publication_date AS published,
       company.name AS company_name, name AS title, [o.name FOR o IN locations] AS places,
       [c.name FOR c IN categories] AS categories
FROM daily_postings
QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_date DESC, publication_date DESC NULLS LAST,
                                                 name ASC NULLS LAST) = 1
UNION ALL
SELECT 'historic', 'h:' || CAST(export_year AS VARCHAR) || ':' || CAST(id AS VARCHAR),
       epoch_ms(CASE WHEN regexp_matches(posted_date._date._numberLong, '^\s*[+-]?[0-9]+\s*$')
                     THEN TRY_CAST(trim(posted_date._date._numberLong) AS BIGINT) END),
       orgCompany.name, name, CASE WHEN orgAddress.city IS NOT NULL THEN [orgAddress.city] END,
       orgTags.CATEGORIES
FROM historic_landing"""

SKILL_MENTIONS_SQL = r"""
WITH v AS (SELECT DISTINCT lower(trim(s)) AS skill FROM historic_landing, UNNEST(orgTags.SKILLS) AS u(s)
           WHERE s IS NOT NULL AND lower(trim(s)) <> ''),
m AS (SELECT v.skill, count(DISTINCT d.id) AS postings
      FROM v JOIN daily_postings d
        ON regexp_matches(lower(d.name), '(^|[^\p{L}\p{N}])' || regexp_escape(v.skill) || '([^\p{L}\p{N}]|$)')
        OR regexp_matches(lower(d.contents), '(^|[^\p{L}\p{N}])' || regexp_escape(v.skill) || '([^\p{L}\p{N}]|$)')
      GROUP BY v.skill)
SELECT v.skill, coalesce(m.postings, 0) AS postings FROM v LEFT JOIN m USING (skill)"""
