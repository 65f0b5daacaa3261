"""Distinct postings for any period, from small stored summaries instead of the postings.

A HyperLogLog sketch of posting ids is kept per dimension, value and publication
day.  Sketches can be merged, so every longer period comes from the days in it,
and adding the same lines again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.functions.dates import utc_date
from jobtide.session import run_dir
from jobtide.sinks.files import replace_partitions, stored
from jobtide.sources.tables import read_table, stored_or_none

PERIODS = ["day", "week", "month", "quarter"]
PRECISION = 14  # 2^14 registers: a standard error of 0.8 %, and at most 16 KB a summary
SUMMARY_DDL = "dimension STRING, value STRING, day DATE, ids BINARY, month DATE"


def summaries(lines: DataFrame) -> DataFrame:
    """A sketch of the ids for each dimension, value and UTC publication day of landed lines."""
    def named(dimension: str, names):
        return F.transform(F.coalesce(names, F.array()), lambda n: F.struct(F.lit(dimension).alias("dimension"), n.alias("value")))

    lists = [named("company", F.array("company.name"))]
    lists += [named(d, F.transform(c, lambda x: x["name"]))
              for d, c in (("category", "categories"), ("level", "levels"), ("location", "locations"))]
    return (lines.where(F.col("publication_date").isNotNull())
            .select("id", utc_date(F.col("publication_date")).alias("day"), F.explode(F.concat(*lists)).alias("d"))
            .where("d.value is not null").groupBy("d.dimension", "d.value", "day")
            .agg(F.hll_sketch_agg("id", PRECISION).alias("ids")).withColumn("month", F.trunc("day", "month")))


class PeriodCounts:
    """The stored summaries in the folder ``path``, one per dimension, value and day, in a part for each month."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def read(self) -> DataFrame:
        found = stored_or_none(self.spark, self.path, SUMMARY_DDL)
        return self.spark.createDataFrame([], SUMMARY_DDL) if found is None else found

    def add(self, lines: DataFrame) -> None:
        """Add landed lines, such as a further run date; only the months in which they were published are rewritten."""
        new = stored(summaries(lines), "period-summaries")
        months = [r[0] for r in new.select("month").distinct().collect()]
        both = new.unionByName(self.read().where(F.col("month").isin(months)))
        merged = both.groupBy("dimension", "value", "day", "month").agg(F.hll_union_agg("ids").alias("ids"))
        replace_partitions(stored(merged, "period-merged").select(new.columns), self.path, ["month"])

    def counts(self, periods: list[str] = PERIODS) -> DataFrame:
        """Estimated distinct ids per dimension, value and period, which begins on ``start``."""
        starts = F.array(*[F.struct(F.lit(p).alias("period"), F.date_trunc(p, "day").cast("date").alias("start"))
                           for p in periods])
        return (self.read().withColumn("p", F.explode(starts)).groupBy("dimension", "value", "p.period", "p.start")
                .agg(F.hll_sketch_estimate(F.hll_union_agg("ids")).cast("double").alias("estimate")))


def posting_counts_any_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct landed postings per company, category, level and location by day, week, month and quarter."""
    stored_counts = PeriodCounts(spark, run_dir(spark, "period-counts"))
    stored_counts.add(read_table(spark, tables_dir, "daily_postings"))
    return stored_counts.counts()
