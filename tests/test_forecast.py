"""Demand forecasts beat the mean of the last four weeks on weeks they haven't seen."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerflow.analytics.forecast import backtest, daily_units, day_factors, demand_forecast
from ledgerflow.jobs.sales import category_demand_forecast, current_lines
from ledgerflow.sources.files import read_table

AS_OF = dt.date(2025, 1, 1)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_held_out_weeks(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    daily = daily_units(current_lines(spark, path), read_table(spark, path, "product_catalog")).checkpoint()
    sums = backtest(daily, AS_OF).groupBy("category", "origin").agg(F.sum("forecast").alias("f"), F.sum("recent").alias("r"), F.sum("units").alias("u"))
    missed = sums.agg(F.avg(F.abs(F.col("f") - F.col("u"))), F.avg(F.abs(F.col("r") - F.col("u")))).first()
    assert missed[0] < 0.9 * missed[1]


def test_one_row_per_category_and_day_from_earlier_sales_only(spark, sf001):
    found = category_demand_forecast(spark, sf001, "2024-11-15").collect()
    catalog = read_table(spark, sf001, "product_catalog")
    lines = read_table(spark, sf001, "order_lines").where("order_date < '2024-11-15'")
    assert len(found) == 28 * len({r["category"] for r in found}) and min(r["expected_units"] for r in found) >= 0
    assert {r["forecast_date"] for r in found} == {dt.date(2024, 11, 15) + dt.timedelta(days=i) for i in range(28)}
    later = lines.withColumn("order_date", F.expr("order_date + interval 5 years"))
    one, two = (demand_forecast(x, catalog, dt.date(2024, 11, 15)).collect() for x in (lines, lines.union(later)))
    assert sorted(map(tuple, one)) == sorted(map(tuple, two))
    assert demand_forecast(lines.limit(0), catalog, AS_OF).count() == 0


def test_factors_follow_weekdays_and_last_years_season():
    days = [AS_OF - dt.timedelta(days=i) for i in range(1, 800)]
    weekend = {d: 14.0 if d.weekday() > 4 else 7.0 for d in days}
    factors = day_factors(weekend, AS_OF, 7)
    assert [round(f, 6) for f in factors] == [round((14 if (AS_OF + dt.timedelta(days=i)).weekday() > 4 else 7) / 9, 6) for i in range(7)]
    january = {d: 30.0 if d.month == 1 else 10.0 for d in days}
    assert 2 < day_factors(january, AS_OF)[14] < 4
    assert day_factors({}, AS_OF) == [1.0] * 28
