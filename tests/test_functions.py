"""Edge cases of the parsing rules and recodes, with ANSI mode on and off."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from paysift.functions.parsing import integer_text, money_exact, money_whole_dollars, split_part_number
from paysift.functions.recode import age_band, recode_gender, risk_tier, yes_no_flag

MONEY = [
    ("$14.57", 14), ("$-77.99", -77), ("$0.999", 0), ("$-0.99", 0), ("$.5", 0), ("$2147483647.9", 2147483647),
    ("$2147483648", None), ("$1,200", None), ("$1e3", None), ("($5.00)", None), ("$", None), (" $12.50 ", 12),
    ("$ 45000", 45000), ("$12", 12), ("unknown", None), ("", None), (None, None), ("$007", 7),
    ("$-2147483648", -2147483648), ("$99999999999999999999", None), ("$12.", 12), (".", None),
]

INTEGER_TEXT = [(" +5 ", 5), ("007", 7), ("36.84", None), ("31245.0", None), ("2147483648", None),
                ("-2147483648", -2147483648), ("", None), (None, None), ("x1", None), ("00000000000000000042", 42)]


def _apply(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(fn(F.col("s"))).collect()]


def test_money_whole_dollars(spark, ansi):
    assert _apply(spark, [m for m, _ in MONEY], money_whole_dollars) == [e for _, e in MONEY]


def test_integer_text(spark, ansi):
    assert _apply(spark, [m for m, _ in INTEGER_TEXT], integer_text) == [e for _, e in INTEGER_TEXT]


def test_integer_text_bigint(spark, ansi):
    got = _apply(spark, ["9223372036854775807", "9223372036854775808", "-12"], lambda c: integer_text(c, "bigint"))
    assert got == [9223372036854775807, None, -12]


def test_money_exact(spark, ansi):
    got = _apply(spark, ["$1,171.46", " $12.50 ", "$-12.50", "unknown", "", None, "$1.234", "$12"], money_exact)
    assert [None if g is None else str(g) for g in got] == ["1171.46", "12.50", "-12.50", None, None, None, None,
                                                           "12.00"]


def test_month_year_split(spark, ansi):
    values = ["03/2024", "2024", "13/2024", "2011-03", None, "7/24"]
    months = _apply(spark, values, lambda c: split_part_number(c, 0))
    years = _apply(spark, values, lambda c: split_part_number(c, 1))
    assert list(zip(months, years)) == [(3, 2024), (2024, None), (13, 2024), (None, None), (None, None), (7, 24)]


def test_flags_and_gender(spark):
    vals = ["YES", "NO", "Yes", " NO", None]
    assert _apply(spark, vals, lambda c: yes_no_flag(c, "YES", "NO")) == [True, False, None, None, None]
    genders = ["Male", "Female", "male", " Female", "FEMALE", "Other", None]
    assert _apply(spark, genders, recode_gender) == ["M", "F", "male", " Female", "FEMALE", "Other", None]


def test_bands_and_tiers(spark):
    ages = spark.createDataFrame([(a,) for a in [29, 30, 49, 50, 64, 65, None]], "a int")
    assert [r[0] for r in ages.select(age_band(F.col("a"))).collect()] == [
        "Under 30", "30-49", "30-49", "50-64", "50-64", "65+", "65+"]
    ratios = spark.createDataFrame([(r,) for r in [0.0, 0.4, 0.41, 0.6, 0.61, None]], "r double")
    assert [r[0] for r in ratios.select(risk_tier(F.col("r"))).collect()] == [
        "Low Risk", "Low Risk", "Medium Risk", "Medium Risk", "High Risk", "Low Risk"]
