"""Monthly spend per category, carried forward by the method that did best on the past."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Months ahead that are forecast, and past three-month spans on which methods are compared.
AHEAD, TRIALS = 3, 4


def _number(month: Column) -> Column:
    return 12 * F.year(month) + F.month(month) - 1


def forecast_category_spend(monthly: DataFrame, as_of: dt.date) -> DataFrame:
    """(description, month, forecast) for the three months from `as_of`, the first day of a month.

    `monthly(month, description, total_spent)` may go on after `as_of`; that part
    is not used. Each method sees the twelve months before a start: their mean,
    the mean of the last three, the same month a year before, or the mean of all
    these. The one with the least absolute error over the last four spans before
    `as_of` makes the forecast. Categories without payments in the last twelve months get none.
    """
    start = 12 * as_of.year + as_of.month - 1
    spent = monthly.where(F.col("month") < F.lit(as_of)).select("description", _number(F.col("month")).alias("m"), F.coalesce("total_spent", F.lit(0)).alias("spent"))
    starts = F.array(*[F.lit(start - AHEAD * k) for k in range(TRIALS + 1)])
    seen = spent.select("*", F.explode(starts).alias("start")).withColumn("back", F.col("start") - F.col("m")).where(F.col("back").between(1 - AHEAD, 12))

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("spent"))), F.lit(0)).cast("double")

    back = F.col("back")
    year, quarter = total(back > 0) / 12, total(back.between(1, 3)) / 3
    spans = seen.groupBy("description", "start").agg(F.count_if(back > 0).alias("months"), F.array(*[F.struct(
        F.lit(step).alias("step"), total(back == -step).alias("actual"), year.alias("year"), quarter.alias("quarter"), total(back == 12 - step).alias("season")
    ) for step in range(AHEAD)]).alias("steps"))
    rows = spans.where("months > 0").select("description", "start", F.inline("steps")).withColumn("blend", (F.col("year") + F.col("quarter") + F.col("season")) / 3)

    methods = ["year", "quarter", "season", "blend"]
    errors = rows.where(F.col("start") < start).agg(*[F.coalesce(F.sum(F.abs(F.col("actual") - F.col(m))), F.lit(0.0)).alias(m) for m in methods]).first()
    best = min(methods, key=lambda m: errors[m])
    month = F.add_months(F.lit(as_of), F.col("step"))
    return rows.where(F.col("start") == start).select("description", month.alias("month"), F.col(best).alias("forecast"))
