"""The historic pipeline: yearly exports -> landing table -> flat target.

* ingest: export lines are parsed with a declared schema, field names are
  rewritten, the used fields kept, and the rows written to a landing table
  partitioned by export year (each loaded year replaced);
* transform: each landing row is crossed with the elements of its five tag
  lists (outer unnest: an empty list gives one NULL), the creation time is
  unwrapped to a timestamp, and the rows are numbered 1..N in a stated order.

Numbering does not sort the expanded rows: the number of rows each landing
row expands to is known up front, so a distributed prefix sum over landing
rows gives each its first id, and each expanded row adds its position in
the cross product.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.functions.convert import from_epoch_millis, to_long
from jobtide.functions.json import is_blank
from jobtide.operators.numbering import prefix_offsets_and_total
from jobtide.operators.unnest import fanout, length_or_zero, mixed_radix_index, unnest
from jobtide.schemas import HISTORIC_TAG_LISTS, HISTORIC_TARGET_COLUMNS
from jobtide.session import run_dir
from jobtide.sinks.files import replace_one_partition, replace_partitions, replace_table
from jobtide.sources.exports import (export_year, land_raw_lines, landing_columns,
                                     parse_declared, parse_landing, read_inferred)
from jobtide.sources.files import read_export_files
from jobtide.sources.tables import read_table

log = logging.getLogger(__name__)

# Output column for each tag list, in expansion order.
TAG_OUTPUTS = {
    "JOBNAMES": "job_name",
    "CATEGORIES": "job_category",
    "INDUSTRIES": "job_industry",
    "REQUIREMENTS": "job_requirements",
    "SKILLS": "job_skills",
}


def _tags(name: str):
    return F.col("orgTags").getField(name)


def expansion_sizes(landing: DataFrame) -> DataFrame:
    """Rows each landing row expands to: the product of max(1, length) of its tag lists."""
    return landing.select("export_year", "id",
                          fanout([_tags(t) for t in HISTORIC_TAG_LISTS], outer=True).alias("rows"))


def flatten_historic(landing: DataFrame, strict_time: bool = True) -> DataFrame:
    """The flat historic target from landing rows, numbered 1..N.

    Order: export year, landing id, then the positions of job name, category,
    industry, requirement and skill (an empty list's NULL first).  With
    ``strict_time`` a creation time that is not an integer fails the job;
    otherwise it becomes NULL.
    """
    sizes = expansion_sizes(landing)
    offsets, total = prefix_offsets_and_total(sizes, ["export_year", "id"], "rows", out="first_id")
    log.info("historic target will hold %d rows", total)
    millis_text = F.col("posted_date._date._numberLong")
    millis = to_long(millis_text, "posted_date") if strict_time else millis_text.try_cast("bigint")
    wide = landing.select(
        "export_year", "id",
        from_epoch_millis(millis).alias("posted_time_stamp"),
        F.col("orgCompany.name").alias("company_name"),
        F.col("orgAddress.city").alias("job_city"),
        F.col("orgCompany.nameOrg").alias("org_name"),
        F.col("position.careerLevel").alias("career_level"),
        F.col("position.department").alias("department"),
        F.col("position.workType").alias("work_type"),
        F.col("salary.text").alias("salary_in_text"),
        F.col("salary.value._numberDouble").alias("salary"),
        F.col("source").alias("job_source"),
        F.col("text").alias("job_description"),
        *[_tags(t).alias(f"__{t}") for t in HISTORIC_TAG_LISTS])
    wide = wide.join(offsets.select("export_year", "id", "first_id"), ["export_year", "id"])
    sizes_cols = [length_or_zero(F.col(f"__{t}")).alias(f"__n_{t}") for t in HISTORIC_TAG_LISTS]
    wide = wide.select("*", *sizes_cols)
    expanded = unnest(wide, {TAG_OUTPUTS[t]: F.col(f"__{t}") for t in HISTORIC_TAG_LISTS},
                      outer=True, positions=True)
    local = mixed_radix_index([F.col(f"{TAG_OUTPUTS[t]}_pos") for t in HISTORIC_TAG_LISTS],
                              [F.col(f"__n_{t}") for t in HISTORIC_TAG_LISTS])
    return (expanded.withColumn("id", F.col("first_id") + local + 1)
            .select(*HISTORIC_TARGET_COLUMNS))


def historic_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the flat historic target from the stored landing table."""
    landing = read_table(spark, tables_dir, "historic_landing")
    out = run_dir(spark, "historic-target")
    expansion_sizes(landing).write.mode("overwrite").parquet(f"{out}/expansion")
    replace_table(flatten_historic(landing), f"{out}/target")
    return spark.read.parquet(f"{out}/target")


def historic_fanout_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The size of the five-way tag expansion of every landing row."""
    return expansion_sizes(read_table(spark, tables_dir, "historic_landing"))


def ingest(lines: DataFrame, landing_path: str, rewrite_lines: bool = False,
           raw_path: str | None = None) -> DataFrame:
    """Parse export lines and replace their years in the landing table at ``landing_path``.

    With ``raw_path`` the (possibly rewritten) lines are also written there as
    text, one folder per input file.  A year that has only blank lines left is
    cleared.
    """
    if raw_path:
        land_raw_lines(lines, raw_path, rewrite=rewrite_lines)
    parsed = landing_columns(parse_landing(lines, rewrite_lines=rewrite_lines))
    replace_partitions(parsed, landing_path, ["export_year"])
    # one row per year, few of them
    filled = lines.groupBy(export_year(F.col("file_name")).alias("year")).agg(
        F.bool_or(~is_blank(F.col("line"))).alias("filled"))
    for row in filled.where("year IS NOT NULL AND NOT coalesce(filled, false)").collect():
        replace_one_partition(parsed.where("false").drop("export_year"), landing_path, "export_year", row["year"])
    return parsed


def _read_landing(spark: SparkSession, path: str) -> DataFrame:
    return landing_columns(spark.read.parquet(path))


def historic_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest raw export lines into a landing table partitioned by export year."""
    out = run_dir(spark, "historic-landing")
    ingest(read_table(spark, tables_dir, "export_lines"), f"{out}/landing")
    return _read_landing(spark, f"{out}/landing")


def historic_ingest_line_rewrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest after rewriting whole lines character by character, values included."""
    out = run_dir(spark, "historic-landing")
    ingest(read_table(spark, tables_dir, "export_lines"), f"{out}/landing",
           rewrite_lines=True, raw_path=f"{out}/rewritten")
    return _read_landing(spark, f"{out}/landing")


def replace_year(lines: DataFrame, landing_path: str, year: int) -> None:
    """Reload one export year of the landing table from its raw lines.

    Only that year's partition is rewritten; it is cleared when the year has
    no lines.  Other years' files are not touched.
    """
    rows = landing_columns(parse_landing(
        lines.where(export_year(F.col("file_name")) == year)))
    replace_one_partition(rows.drop("export_year"), landing_path, "export_year", int(year))


def historic_replace_year(spark: SparkSession, tables_dir: str, year: int = 2021) -> DataFrame:
    """Reload ``year`` into a copy of the stored landing table, other years untouched."""
    out = run_dir(spark, "historic-landing")
    landing_path = f"{out}/landing"
    replace_partitions(landing_columns(read_table(spark, tables_dir, "historic_landing")),
                       landing_path, ["export_year"])
    replace_year(read_table(spark, tables_dir, "export_lines"), landing_path, year)
    return _read_landing(spark, landing_path)


def load_exports(lines: DataFrame, folder: str) -> DataFrame:
    """Land export lines by year and replace the flat historic target, both in ``folder``."""
    spark = lines.sparkSession
    ingest(lines, f"{folder}/landing")
    replace_table(flatten_historic(_read_landing(spark, f"{folder}/landing"), strict_time=False), f"{folder}/target")
    return spark.read.parquet(f"{folder}/target")


def load_export_files(spark: SparkSession, exports: str, folder: str) -> DataFrame:
    """Backfill ``folder`` from the yearly export files in the folder ``exports``."""
    return load_exports(read_export_files(spark, exports), folder)


def historic_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw export lines straight to the flat historic target in one job.

    Lines are ingested by their original field names (values not rewritten),
    landed by export year, and expanded and numbered by export year and line.
    """
    return load_exports(read_table(spark, tables_dir, "export_lines"), run_dir(spark, "historic-e2e"))


def historic_declared_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines read with the declared 23-field schema, JSON fields as VARIANT."""
    return parse_declared(read_table(spark, tables_dir, "export_lines"))


def historic_inferred_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines loaded with a schema inferred from the data itself, drift included.

    The lines are landed as files (one folder per export file), read back
    with full-sample inference, tagged with their export year and written as
    a landing table partitioned by year (undamaged lines have a NULL
    ``_corrupt_record``).
    """
    out = run_dir(spark, "historic-inferred")
    land_raw_lines(read_table(spark, tables_dir, "export_lines"), f"{out}/raw")
    df = read_inferred(spark, f"{out}/raw")
    df = df.withColumn("export_year", export_year(F.col("file_name"))).drop("file_name")
    replace_partitions(df, f"{out}/landing", ["export_year"])
    return spark.read.parquet(f"{out}/landing")


# --- the same results in SQL (DuckDB, tables registered as views under their names) ---

TRANSFORM_SQL = """
WITH x AS (
    SELECT h.*, j.v AS job_name, j.p AS pj, c.v AS job_category, c.p AS pc,
           i.v AS job_industry, i.p AS pi, r.v AS job_requirements, r.p AS pr,
           s.v AS job_skills, s.p AS ps
    FROM historic_landing h
    LEFT JOIN LATERAL (SELECT unnest(h.orgTags.JOBNAMES) AS v, generate_subscripts(h.orgTags.JOBNAMES, 1) AS p) j ON true
    LEFT JOIN LATERAL (SELECT unnest(h.orgTags.CATEGORIES) AS v, generate_subscripts(h.orgTags.CATEGORIES, 1) AS p) c ON true
    LEFT JOIN LATERAL (SELECT unnest(h.orgTags.INDUSTRIES) AS v, generate_subscripts(h.orgTags.INDUSTRIES, 1) AS p) i ON true
    LEFT JOIN LATERAL (SELECT unnest(h.orgTags.REQUIREMENTS) AS v, generate_subscripts(h.orgTags.REQUIREMENTS, 1) AS p) r ON true
    LEFT JOIN LATERAL (SELECT unnest(h.orgTags.SKILLS) AS v, generate_subscripts(h.orgTags.SKILLS, 1) AS p) s ON true)
SELECT CAST(row_number() OVER (ORDER BY export_year, id, pj NULLS FIRST, pc NULLS FIRST,
                               pi NULLS FIRST, pr NULLS FIRST, ps NULLS FIRST) AS BIGINT) AS id,
       epoch_ms(CAST(posted_date._date._numberLong AS BIGINT)) AS posted_time_stamp,
       orgCompany.name AS company_name, orgAddress.city AS job_city,
       job_name, job_category, job_industry, job_requirements, job_skills,
       orgCompany.nameOrg AS org_name, position.careerLevel AS career_level,
       position.department AS department, position.workType AS work_type,
       salary.text AS salary_in_text, salary.value._numberDouble AS salary,
       source AS job_source, text AS job_description
FROM x"""

FANOUT_REPORT_SQL = """
SELECT export_year, id,
       CAST(greatest(1, coalesce(len(orgTags.JOBNAMES), 0)) * greatest(1, coalesce(len(orgTags.CATEGORIES), 0))
          * greatest(1, coalesce(len(orgTags.INDUSTRIES), 0)) * greatest(1, coalesce(len(orgTags.REQUIREMENTS), 0))
          * greatest(1, coalesce(len(orgTags.SKILLS), 0)) AS BIGINT) AS rows
FROM historic_landing"""

# Landing rows parsed from export lines; {line} is the text that is parsed and
# {k} prefixes the special characters of the export's key names ('$' when the
# keys are read as they are, '_' after whole-line rewriting).
_LANDING_FROM_LINES_SQL = """
WITH l AS (
    SELECT line_no, CAST(regexp_extract(file_name, 'export-([0-9]{{4}})', 1) AS INTEGER) AS export_year,
           {line} AS t
    FROM export_lines
    WHERE NOT regexp_matches(line, '^\\s*$')),
v AS (SELECT line_no, export_year, CASE WHEN json_valid(t) THEN t END AS tj FROM l),
w AS (SELECT line_no, export_year,
             CASE WHEN json_type(tj) = 'OBJECT' AND regexp_matches(tj, '\\}}\\s*$') THEN tj END AS t,
             t IS NOT NULL AS ok
      FROM v)
SELECT line_no AS id,
    CASE WHEN ok THEN json_extract_string(t, '$.source') END AS source,
    CASE WHEN ok THEN json_extract_string(t, '$.text') END AS text,
    CASE WHEN ok AND json_type(t, '$.position') = 'OBJECT' THEN struct_pack(
        careerLevel := json_extract_string(t, '$.position.careerLevel'),
        department := json_extract_string(t, '$.position.department'),
        workType := json_extract_string(t, '$.position.workType')) END AS position,
    CASE WHEN ok AND json_type(t, '$.salary') = 'OBJECT' THEN struct_pack(
        text := json_extract_string(t, '$.salary.text'),
        value := CASE WHEN json_type(t, '$.salary.value') = 'OBJECT' THEN struct_pack(
            _numberDouble := json_extract_string(t, '$.salary.value."{k}numberDouble"')) END) END AS salary,
    CASE WHEN ok THEN json_extract_string(t, '$.contact') END AS contact,
    CASE WHEN ok AND json_type(t, '$.orgAddress') = 'OBJECT' THEN struct_pack(
        city := json_extract_string(t, '$.orgAddress.city')) END AS orgAddress,
    CASE WHEN ok AND json_type(t, '$.orgCompany') = 'OBJECT' THEN struct_pack(
        name := json_extract_string(t, '$.orgCompany.name'),
        nameOrg := json_extract_string(t, '$.orgCompany.nameOrg')) END AS orgCompany,
    CASE WHEN ok THEN json_extract_string(t, '$.name') END AS name,
    CASE WHEN ok AND json_type(t, '$.orgTags') = 'OBJECT' THEN struct_pack(
        CATEGORIES := CASE WHEN json_type(t, '$.orgTags.CATEGORIES') = 'ARRAY' THEN json_extract_string(t, '$.orgTags.CATEGORIES[*]') END,
        INDUSTRIES := CASE WHEN json_type(t, '$.orgTags.INDUSTRIES') = 'ARRAY' THEN json_extract_string(t, '$.orgTags.INDUSTRIES[*]') END,
        JOBNAMES := CASE WHEN json_type(t, '$.orgTags.JOBNAMES') = 'ARRAY' THEN json_extract_string(t, '$.orgTags.JOBNAMES[*]') END,
        REQUIREMENTS := CASE WHEN json_type(t, '$.orgTags.REQUIREMENTS') = 'ARRAY' THEN json_extract_string(t, '$.orgTags.REQUIREMENTS[*]') END,
        SKILLS := CASE WHEN json_type(t, '$.orgTags.SKILLS') = 'ARRAY' THEN json_extract_string(t, '$.orgTags.SKILLS[*]') END) END AS orgTags,
    CASE WHEN ok AND json_type(t, '$.dateCreated') = 'OBJECT' THEN struct_pack(
        _date := CASE WHEN json_type(t, '$.dateCreated."{k}date"') = 'OBJECT' THEN struct_pack(
            _numberLong := json_extract_string(t, '$.dateCreated."{k}date"."{k}numberLong"')) END) END AS posted_date,
    export_year
FROM w"""

INGEST_SQL = _LANDING_FROM_LINES_SQL.format(line="line", k="$")

INGEST_LINE_REWRITE_SQL = _LANDING_FROM_LINES_SQL.format(
    line="replace(replace(replace(line, '$', '_'), '-', '_'), '__', '_')", k="_")

REPLACE_YEAR_SQL = f"""
SELECT id, source, text, position, salary, contact, orgAddress, orgCompany, name, orgTags,
       posted_date, export_year
FROM historic_landing WHERE export_year <> 2021
UNION ALL
SELECT * FROM ({INGEST_SQL}) WHERE export_year = 2021"""

END_TO_END_SQL = TRANSFORM_SQL.replace("FROM historic_landing h", f"FROM ({INGEST_SQL}) h")
