"""Spend forecasts against the actual months, and against a plain forecast."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import data_dir
from paysift import queries
from paysift.operators.forecast import forecast_category_spend

AS_OF = dt.date(2019, 10, 1)


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
def test_forecast_is_near_the_plain_one_or_better(spark, scale):
    root = data_dir(scale)
    spent = {(r["description"], r["month"]): r["total_spent"] or 0 for r in queries.monthly_spend_by_category(spark, root).collect()}
    found = {(r["description"], r["month"]): r["forecast"] for r in queries.forecast_category_spend(spark, root).collect()}
    year = {(d, m): v for (d, m), v in spent.items() if m is not None and dt.date(2018, 10, 1) <= m < AS_OF}
    months = [dt.date(2019, m, 1) for m in (10, 11, 12)]
    plain = {(d, m): sum(v for (e, _), v in year.items() if e == d) / 12 for d in {d for d, _ in year} for m in months}
    assert found.keys() == plain.keys()
    error, bound = (sum(abs(f[k] - spent.get(k, 0)) for k in plain) for f in (found, plain))
    assert error <= 1.1 * bound


def test_forecast_follows_the_season_and_ignores_the_future(spark):
    # Made-up spend: a lot every December, nothing known of the last months; and a category that ended long ago.
    months = [dt.date(y, m, 1) for y in (2017, 2018, 2019) for m in range(1, 13)]
    rows = [(m, None, 900 if m.month == 12 else 10) for m in months] + [(months[0], "old", 5)]
    schema = "month date, description string, total_spent long"
    found = forecast_category_spend(spark.createDataFrame(rows, schema), AS_OF).collect()
    assert {tuple(r) for r in found} == {(None, dt.date(2019, m, 1), 900.0 if m == 12 else 10.0) for m in (10, 11, 12)}
    changed = [(m, d, v if m < AS_OF else 7777) for m, d, v in rows]
    assert sorted(forecast_category_spend(spark.createDataFrame(changed, schema), AS_OF).collect()) == sorted(found)
    assert forecast_category_spend(spark.createDataFrame([], schema), AS_OF).collect() == []
