"""Jobs built on the streaming daily load and on sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.session import run_dir
from jobtide.sinks.daily_target import DailyTarget
from jobtide.sources.tables import read_table, table_path
from jobtide.streaming.daily_stream import drain, land, landed_schema, start_daily_stream


def daily_stream_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the daily target current from landed daily files read as a stream.

    The stored landed lines are written as landed files (one folder per run
    date), the stream drains them into a target that starts as the stored
    target, and the final target is returned.
    """
    work = run_dir(spark, "daily-stream")
    lines = read_table(spark, tables_dir, "daily_postings")
    land(lines, f"{work}/landed")
    target = DailyTarget(spark, f"{work}/target", base_path=table_path(tables_dir, "job_stage"))
    query = start_daily_stream(spark, f"{work}/landed", landed_schema(lines), target,
                               f"{work}/checkpoint")
    drain(query)
    return target.read()


def bernoulli(seed: int, rate: float, *cols) -> F.Column:
    """True for a pseudo-random share ``rate`` of rows, fixed per value of ``cols``.

    Hash-based, so a recomputed task (after an executor loss, say) keeps the
    same rows.
    """
    scale = 1_000_000
    return F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(scale)) < F.lit(int(round(rate * scale)))


def posting_sample_by_category(spark: SparkSession, tables_dir: str, rate: float = 0.01,
                               seed: int = 20240901) -> DataFrame:
    """A ``rate`` sample of the jobs of each category of the daily target, for manual review."""
    stage = read_table(spark, tables_dir, "job_stage")
    # the draw is a function of the pair, so sampling before de-duplication keeps
    # the same pairs and shuffles a hundredth of the rows
    picked = stage.where(F.col("category_name").isNotNull()
                         & bernoulli(seed, rate, F.col("category_name"), F.col("job_id")))
    return picked.select("category_name", "job_id").distinct()


# --- the same results in SQL (DuckDB, tables registered as views under their names) ---

def _stream_final_sql() -> str:
    from jobtide.plans.daily import CATCH_UP_SQL
    cols = ("job_id, publication_date, category_name, company_name, level_name, location_name, "
            "job_name, job_description")
    return f"SELECT {cols} FROM job_stage UNION ALL SELECT {cols} FROM ({CATCH_UP_SQL})"


STREAM_FINAL_TARGET_SQL = _stream_final_sql()
