"""Daily demand forecasts per category, with a backtest.

Units come from order lines: a category's level is its lines per day over the last
four weeks, times its units per line over the last year, which a few large orders
disturb far less than the units of four weeks. How demand moves from those weeks to
each coming day is taken from the same weeks of earlier years and from the weekdays,
over the lines of all categories together, as one category alone is too noisy.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Days that a level is measured over and days that are forecast; whole weeks, so weekdays weigh the same.
LEVEL_DAYS, HORIZON_DAYS = 28, 28
#: A year in whole weeks, and the days on each side that smooth a day of an earlier year.
YEAR, SMOOTH = 364, 3
#: Quantities outside these are taken for typing errors.
QUANTITIES = (1, 100)


def daily_units(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Completed lines and their units per catalog category and day; products that the catalog doesn't know are left out."""
    sold = lines.where((F.col("order_status") == "Completed") & F.col("quantity").between(*QUANTITIES))
    per_product = sold.groupBy("product_id", F.to_date("order_date").alias("day")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units")
    )
    categories = catalog.where(F.col("category").isNotNull()).select("product_id", "category")
    return per_product.join(categories, "product_id").groupBy("category", "day").agg(
        F.sum("lines").alias("lines"), F.sum("units").alias("units")
    )


def _mean(totals: Mapping[dt.date, float], start: dt.date, days: int) -> float:
    return sum(totals.get(start + dt.timedelta(days=i), 0.0) for i in range(days)) / days


def day_factors(totals: Mapping[dt.date, float], origin: dt.date, horizon: int = HORIZON_DAYS) -> list[float]:
    """How demand on each day from ``origin`` on compares with the mean of the last four weeks before it.

    ``totals`` are lines per day; only days before ``origin`` are used. Without a
    whole earlier year the factors are those of the weekdays alone.
    """
    past = {day: lines for day, lines in totals.items() if day < origin}
    if not past:
        return [1.0] * horizon
    first = min(past)
    weeks = min((origin - first).days // 7, YEAR // 7)
    recent = _mean(past, origin - dt.timedelta(weeks=weeks), 7 * weeks) if weeks else 0.0
    factors = []
    for ahead in range(horizon):
        day = origin + dt.timedelta(days=ahead)
        same = [past.get(day - dt.timedelta(weeks=w), 0.0) for w in range(1, weeks + ahead // 7 + 1) if day - dt.timedelta(weeks=w) < origin]
        factor = sum(same) / len(same) / recent if same and recent else 1.0
        moves = []
        for back in range(YEAR, (origin - first).days - LEVEL_DAYS + 1, YEAR):
            before = _mean(past, origin - dt.timedelta(days=back + LEVEL_DAYS), LEVEL_DAYS)
            if before:
                moves.append(_mean(past, day - dt.timedelta(days=back + SMOOTH), 2 * SMOOTH + 1) / before)
        factors.append(factor * (sum(moves) / len(moves) if moves else 1.0))
    return factors


def forecast_from(daily: DataFrame, origins: Sequence[dt.date], horizon: int = HORIZON_DAYS) -> DataFrame:
    """Forecasts made at each of ``origins`` from the days before it: ``category, origin, day, forecast, recent``.

    ``recent`` is the plain mean of the last four weeks' units. The lines of all
    categories per day come to the driver: one number per day of the calendar.
    """
    totals = {r["day"]: float(r["lines"]) for r in daily.groupBy("day").agg(F.sum("lines").alias("lines")).collect()}
    factors = [
        (origin, origin + dt.timedelta(days=ahead), factor)
        for origin in origins for ahead, factor in enumerate(day_factors(totals, origin, horizon))
    ]
    coming = daily.sparkSession.createDataFrame(factors, "origin date, day date, factor double")
    # A day counts for every origin that it comes at most a year before.
    ends = F.filter(F.array(*[F.lit(o) for o in origins]), lambda o: (F.col("day") < o) & (F.col("day") >= F.date_sub(o, YEAR)))
    known = daily.select("*", F.explode(ends).alias("origin"))
    late = F.col("day") >= F.date_sub("origin", LEVEL_DAYS)
    levels = known.groupBy("category", "origin").agg(
        (F.coalesce(F.sum(F.when(late, F.col("lines"))), F.lit(0)) / LEVEL_DAYS).alias("_lines"),
        (F.sum("units") / F.sum("lines")).alias("_per_line"),
        (F.coalesce(F.sum(F.when(late, F.col("units"))), F.lit(0)) / LEVEL_DAYS).alias("recent"),
    )
    forecast = (F.col("_lines") * F.col("_per_line") * F.col("factor")).alias("forecast")
    return levels.join(coming, "origin").select("category", "origin", "day", forecast, "recent")


def backtest(daily: DataFrame, as_of: dt.date, periods: int = 12, horizon: int = HORIZON_DAYS) -> DataFrame:
    """What forecasts made before ``as_of`` would have missed: ``category, origin, day, forecast, recent, units``."""
    origins = [as_of - dt.timedelta(days=horizon * k) for k in range(periods, 0, -1)]
    made = forecast_from(daily, origins, horizon)
    return made.join(daily.drop("lines"), ["category", "day"], "left").withColumn("units", F.coalesce("units", F.lit(0)))


def demand_forecast(lines: DataFrame, catalog: DataFrame, as_of: dt.date, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Units expected per category and day from ``as_of`` on: ``category, forecast_date, expected_units, typical_error``.

    ``typical_error`` is the mean absolute error per day of the category's
    forecasts over the year before. Only sales before ``as_of`` are used.
    """
    daily = daily_units(lines.where(F.to_date("order_date") < F.lit(as_of)), catalog).checkpoint()
    errors = backtest(daily, as_of, horizon=horizon).groupBy("category").agg(F.avg(F.abs(F.col("forecast") - F.col("units"))).alias("typical_error"))
    return forecast_from(daily, [as_of], horizon).join(errors, "category", "left").select(
        "category", F.col("day").alias("forecast_date"), F.col("forecast").alias("expected_units"), "typical_error"
    )
