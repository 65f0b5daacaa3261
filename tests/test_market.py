"""Salary text parsing and title normalisation against independent Python rules."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from jobtide.plans import market
from tests.conftest import tables


def _py_amount(num, k):
    v = float(num.replace(",", ""))
    return v * 1000 if k else v


def py_salary(text):
    """Straightforward Python reading of salary text, used as the brute-force check."""
    if text is None:
        return None
    num = r"([0-9][0-9,]*(?:\.[0-9]+)?)\s*([kK])?"
    rng = re.search(num + r"\s*(?:-|–|to)\s*[€$£]?\s*" + num, text)
    single = re.search(num, text)
    if rng:
        lo_k = rng.group(4) if not rng.group(2) and rng.group(4) else rng.group(2)
        lo, hi = _py_amount(rng.group(1), lo_k), _py_amount(rng.group(3), rng.group(4))
        k_any = bool(rng.group(4))
    elif single:
        lo = hi = _py_amount(single.group(1), single.group(2))
        k_any = bool(single.group(2))
    else:
        lo = hi = None
        k_any = False
    currency = next((code for sym, code in market.CURRENCIES.items() if sym in text), None)
    low = text.lower()
    period = next((name for pat, name in market.PERIODS if re.search(pat, low)), None)
    if period is None and lo is not None and (hi >= 1000 or k_any):
        period = "year"
    negotiable = bool(re.search(r"\bdoe\b|negotiable|depending on experience", low))
    return (lo, hi, currency, period, negotiable)


CASES = ["€38,000 - €48,000 per annum", "$50-60k", "€14.50 per hour", "Negotiable - DOE",
         "£30k to £35k", "up to €20 an hour", "€400 per day", "Competitive", "", "€ 45,000"]


def test_salary_cases(spark):
    df = spark.createDataFrame([(t,) for t in CASES], "t STRING")
    got = [tuple(r.p) for r in df.select(market.parse_salary_text(F.col("t")).alias("p")).collect()]
    assert got == [py_salary(t) for t in CASES]
    assert got[0] == (38000.0, 48000.0, "EUR", "year", False)
    assert got[1] == (50000.0, 60000.0, "USD", "year", False)
    assert got[2] == (14.5, 14.5, "EUR", "hour", False)
    assert got[3] == (None, None, None, None, True)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_salary_matches_python_rules(spark, scale):
    out = market.salary_text_parse(spark, tables(scale)).collect()
    for r in out:
        assert (r.min_amount, r.max_amount, r.currency, r.period, r.negotiable) == py_salary(r.salary_text)


def py_title(t):
    t = t.lower()
    t = re.sub(r"\s*[(\[][^)\]]*[)\]]", " ", t)
    t = re.sub(r"\s+[-–—|]\s+.*$", "", t)
    t = " ".join(t.split(" ")).strip()
    t = re.sub(r"\s+", " ", t).strip()
    t = re.sub(r"^(" + "|".join(market.SENIORITY_WORDS) + r")\.?\s+(?=\S)", "", t)
    return t or None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_titles_match_python_rules(spark, scale):
    out = market.title_normalization(spark, tables(scale)).collect()
    assert out
    for r in out:
        assert r.canonical_title == py_title(r.raw_title)


def test_title_variants_fold(spark):
    titles = ["Senior Data Analyst", "Data Analyst (m/f/d)", "Data Analyst - Immediate Start",
              "  Data  Analyst ", "Trainee Data Analyst – Night Shift"]
    df = spark.createDataFrame([(t,) for t in titles], "t STRING")
    got = {r[0] for r in df.select(market.canonical_title(F.col("t"))).collect()}
    assert got == {"data analyst"}
