"""Conforming free text for market reports: salary text and job titles.

Both are rules expressed with built-in regular expressions, so they run in
the scan's stage; the title rule is applied to distinct titles only and
joined back, since titles repeat heavily.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.functions.text import squeeze_spaces
from jobtide.sources.tables import read_table

# Currency symbols and the ISO codes they stand for.
CURRENCIES = {"€": "EUR", "$": "USD", "£": "GBP"}

# Period phrases (lower case, regex) and the period they name, tried in order.
PERIODS = [
    (r"per hour|an hour|hourly|/ ?h(ou)?r\b|p\.?h\.?\b", "hour"),
    (r"per day|a day|daily|/ ?day\b", "day"),
    (r"per week|a week|weekly|/ ?w(ee)?k\b", "week"),
    (r"per month|a month|monthly|/ ?month\b", "month"),
    (r"per annum|per year|a year|annual|yearly|p\.?a\.?\b|/ ?y(ea)?r\b", "year"),
]

_NUMBER = r"([0-9][0-9,]*(?:\.[0-9]+)?)\s*([kK])?"
_RANGE = _NUMBER + r"\s*(?:-|–|to)\s*[€$£]?\s*" + _NUMBER


def _amount(number: Column, thousands: Column) -> Column:
    value = F.regexp_replace(number, ",", "").try_cast("double")
    return F.when(thousands != "", value * 1000).otherwise(value)


def parse_salary_text(text: Column) -> Column:
    """A struct (min_amount, max_amount, currency, period, negotiable) from salary text.

    Ranges ('€38,000 - €48,000', '$50-60k', a 'k' on the second number
    applying to both), single amounts and hourly or annual rates are read;
    'DOE' and 'negotiable' set ``negotiable``.  The period comes from phrases
    such as 'per hour' or 'per annum'; without one, amounts of 1,000 or more
    (or with 'k') are taken as yearly.
    """
    low = F.lower(text)
    is_range = text.rlike(_RANGE)
    a1, k1 = F.regexp_extract(text, _RANGE, 1), F.regexp_extract(text, _RANGE, 2)
    a2, k2 = F.regexp_extract(text, _RANGE, 3), F.regexp_extract(text, _RANGE, 4)
    s1, sk = F.regexp_extract(text, _NUMBER, 1), F.regexp_extract(text, _NUMBER, 2)
    # '50-60k': the thousands mark on the upper bound applies to the lower one too
    low_k = F.when((k1 == "") & (k2 != ""), k2).otherwise(k1)
    lo = F.when(is_range, _amount(a1, low_k)).when(s1 != "", _amount(s1, sk))
    hi = F.when(is_range, _amount(a2, k2)).when(s1 != "", _amount(s1, sk))
    currency = F.lit(None).cast("string")
    for symbol, code in reversed(list(CURRENCIES.items())):
        currency = F.when(F.instr(text, symbol) > 0, F.lit(code)).otherwise(currency)
    period = F.lit(None).cast("string")
    for pattern, name in reversed(PERIODS):
        period = F.when(low.rlike(pattern), F.lit(name)).otherwise(period)
    period = F.when(period.isNull() & lo.isNotNull() & ((hi >= 1000) | (k2 != "") | (sk != "")),
                    F.lit("year")).otherwise(period)
    negotiable = low.rlike(r"\bdoe\b|negotiable|depending on experience")
    return F.struct(lo.alias("min_amount"), hi.alias("max_amount"), currency.alias("currency"),
                    period.alias("period"), negotiable.alias("negotiable"))


def salary_text_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salary text of historic postings as minimum, maximum, currency and period."""
    landing = read_table(spark, tables_dir, "historic_landing")
    parsed = landing.select("export_year", "id", F.col("salary.text").alias("salary_text"),
                            parse_salary_text(F.col("salary.text")).alias("p"))
    return parsed.where(F.col("salary_text").isNotNull()).select(
        "export_year", "id", "salary_text", "p.min_amount", "p.max_amount", "p.currency",
        "p.period", "p.negotiable")


# Leading words that mark seniority or training level rather than the role.
SENIORITY_WORDS = ["senior", "junior", "lead", "trainee", "graduate", "principal",
                   "apprentice", "intern", "sr", "jr"]

_SUFFIX = r"\s+[-–—|]\s+.*$"          # ' - Immediate Start', ' – Night Shift', ' | Dublin'
_BRACKETS = r"\s*[(\[][^)\]]*[)\]]"     # '(m/f/d)', '[Remote]'


def canonical_title(title: Column) -> Column:
    """One canonical spelling per role: lower case, no bracketed notes, no
    ' - ...' suffix, no leading seniority word, spaces squeezed."""
    t = F.lower(title)
    t = F.regexp_replace(t, _BRACKETS, " ")
    t = F.regexp_replace(t, _SUFFIX, "")
    t = squeeze_spaces(t)
    lead = r"^(" + "|".join(SENIORITY_WORDS) + r")\.?\s+(?=\S)"
    t = F.regexp_replace(t, lead, "")
    return F.when(t != "", t)


def title_normalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw job title of both feeds with its canonical title and postings per feed.

    Daily postings count distinct ids; historic postings count landing rows.
    """
    daily = (read_table(spark, tables_dir, "daily_postings")
             .select(F.col("name").alias("raw_title"), "id")
             .groupBy("raw_title").agg(F.count_distinct("id").alias("daily_postings")))
    hist = (read_table(spark, tables_dir, "historic_landing")
            .groupBy(F.col("name").alias("raw_title")).agg(F.count(F.lit(1)).alias("historic_postings")))
    titles = daily.join(hist, "raw_title", "full").where(F.col("raw_title").isNotNull())
    return titles.select("raw_title", canonical_title(F.col("raw_title")).alias("canonical_title"),
                         F.coalesce("daily_postings", F.lit(0)).alias("daily_postings"),
                         F.coalesce("historic_postings", F.lit(0)).alias("historic_postings"))
