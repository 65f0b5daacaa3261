"""One employer behind many names, and everything it advertised in both feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.functions.text import normalize_name
from jobtide.operators.components import components
from jobtide.sinks.files import stored
from jobtide.sources.tables import read_table


def _named(c: str) -> Column:
    name = normalize_name(F.col(c))
    return F.when(name != "", name)


def directory(jobs: DataFrame, exports: DataFrame) -> DataFrame:
    """Every name with its employer, the employer's number of names, jobs and export postings.

    ``jobs`` has ``job_id`` and ``name``, ``exports`` the two names ``name`` and
    ``org`` of each posting; null names are ignored.  An export posting with
    both ties them together, and names tied directly or through others are one
    employer, called by the smallest of them.
    """
    jobs = stored(jobs.where("name is not null").distinct(), "employer-jobs")
    exports = stored(exports.groupBy("name", "org").count(), "employer-exports")
    first = components(exports.where("name != org").select(F.col("name").alias("a"), F.col("org").alias("b")))
    names = (jobs.select("name").unionByName(exports.select("name")).unionByName(exports.select(F.col("org").alias("name")))
             .where("name is not null").distinct())
    found = stored(names.join(first.withColumnRenamed("a", "name"), "name", "left")
                   .select("name", F.coalesce("b", "name").alias("employer")), "employer-names")
    sizes = found.groupBy("employer").agg(F.count("*").alias("names"))
    daily = jobs.join(found, "name").groupBy("employer").agg(F.count_distinct("job_id").alias("daily_jobs"))
    postings = (exports.select(F.coalesce("name", "org").alias("name"), "count").join(found, "name")
                .groupBy("employer").agg(F.sum("count").alias("export_postings")))
    totals = sizes.join(daily, "employer", "left").join(postings, "employer", "left").fillna(0)
    return found.join(totals, "employer").select("name", "employer", "names", "daily_jobs", "export_postings")


def employer_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employers of the daily and the yearly feeds under all of their names."""
    jobs = read_table(spark, tables_dir, "job_stage").select("job_id", _named("company_name").alias("name")).unionByName(
        read_table(spark, tables_dir, "daily_postings").select(F.col("id").alias("job_id"), _named("company.name").alias("name")))
    both = [_named("orgCompany.name").alias("name"), _named("orgCompany.nameOrg").alias("org")]
    exports = read_table(spark, tables_dir, "historic_landing").select(both).unionByName(
        read_table(spark, tables_dir, "recent_landing").select(both))
    return directory(jobs, exports)
