"""Drift between months, price periods and the chance of another order, on small and on unseen data."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from ledgerflow.analytics.drift import monthly_drift
from ledgerflow.analytics.price_impact import price_change_impact
from ledgerflow.analytics.retention import return_forecast
from ledgerflow.sources.files import read_table

NAN = float("nan")


def _cumulative_gap(old, new):
    def rank(v):
        return (math.isnan(v), 0.0 if math.isnan(v) else v)

    def share(values, v):
        return sum(rank(x) <= rank(v) for x in values) / len(values)

    return max(abs(share(old, v) - share(new, v)) for v in old + new)


def test_distance_of_numbers_equals_a_direct_count(spark):
    old = [-5.0, -0.5, 0.0, 0.0, 3.0, 3.01, 1e12, NAN]
    new = [-5.0, 0.0, 2.99, 3.0, 3.0, float("inf"), NAN, NAN, NAN]
    rows = [(dt.datetime(2024, 1, 5), v, "a") for v in old] + [(dt.datetime(2024, 4, 9), v, "A ") for v in new]
    rows += [(dt.datetime(2024, 4, 30, 23), None, None), (dt.datetime(2024, 5, 1), None, "a"), (None, 7.0, "b")]
    df = spark.createDataFrame(rows, "at TIMESTAMP_NTZ, v DOUBLE, t STRING")
    got = {(r["month"].month, r["column_name"]): r for r in monthly_drift(df, "at", ["v"], ["t"]).collect()}
    assert len(got) == 6  # months without rows are skipped, not compared
    assert got[1, "v"]["distance"] is None and not got[1, "v"]["drifted"]
    assert got[4, "v"]["distance"] == pytest.approx(_cumulative_gap(old, new))
    assert got[4, "v"]["null_share_change"] == pytest.approx(0.1)
    assert got[4, "t"]["distance"] == 1.0 and got[4, "t"]["drifted"]
    assert got[5, "v"]["distance"] is None and got[5, "v"]["drifted"]  # nothing but NULLs now
    assert monthly_drift(df.limit(0), "at", ["v"], ["t"]).count() == 0


def test_repeated_prices_start_no_period(spark):
    day = [dt.datetime(2024, 1, 1) + dt.timedelta(days=i) for i in range(60)]
    updates = spark.createDataFrame(
        [
            (1, 7, 10.0, "usd", day[0], day[0]),
            (2, 7, 10.0, "USD", day[5], day[5]),
            (3, 7, 99.0, "USD", day[10], day[10]),
            (4, 7, 20.0, "USD", day[10], day[11]),  # a later delivery for the same moment
            (5, 7, 20.0, "EUR", day[40], day[40]),
            (6, 7, None, "EUR", day[41], day[41]),
            (7, 7, 30.0, "EUR", day[50], day[50]),
            (8, None, 30.0, "EUR", day[3], day[3]),
        ],
        "update_id BIGINT, product_id BIGINT, price DOUBLE, currency STRING, effective_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ",
    )
    lines = spark.createDataFrame(
        [(7, day[0], 30, "Completed"), (7, day[9], None, "Completed"), (7, day[10], 15, "Completed"), (7, day[12], 9, "completed"),
         (7, day[50], 9, "Completed"), (8, day[10], 9, "Completed"), (None, day[10], 9, "Completed")],
        "product_id BIGINT, order_date TIMESTAMP_NTZ, quantity INT, order_status STRING",
    )
    got = price_change_impact(updates, lines, "2024-02-20").orderBy("valid_from").collect()
    assert [tuple(r)[1:] for r in got] == [
        (day[0], day[10], 10.0, "USD", 30, 3.0, None, None),
        (day[10], day[40], 20.0, "USD", 15, 0.5, 100.0, pytest.approx(-250 / 3)),
        (day[40], dt.datetime(2024, 2, 20), 20.0, "EUR", 0, 0.0, None, -100.0),
    ]


def _ranked_right(scores, back):
    """Share of pairs of a returning and another customer in which the returning one scores higher; ties count half."""
    yes, no = ([s for s, b in zip(scores, back) if b == side] for side in (True, False))
    return sum((y > n) + (y == n) / 2 for y in yes for n in no) / (len(yes) * len(no))


@pytest.mark.parametrize("as_of", [dt.date(2024, 10, 1), dt.date(2024, 4, 1), dt.date(2023, 7, 1)])
def test_forecast_holds_on_what_happened(spark, sf001, as_of):
    lines = read_table(spark, sf001, "order_lines")
    day = F.to_date("order_date")
    came = lines.where((day >= F.lit(as_of)) & (day < F.lit(as_of + dt.timedelta(days=90))))
    back = {r[0] for r in came.select("customer_id").distinct().collect()}
    got = return_forecast(lines, as_of).collect()
    outcome = [r["customer_id"] in back for r in got]
    chances = [r["return_probability"] for r in got]
    share = sum(outcome) / len(outcome)
    assert sum((c - o) ** 2 for c, o in zip(chances, outcome)) / len(got) < share * (1 - share)
    assert _ranked_right(chances, outcome) >= _ranked_right([r["order_count"] for r in got], outcome) - 0.02


def test_forecast_ignores_repeats_and_later_rows(spark, sf001):
    lines = read_table(spark, sf001, "order_lines")
    as_of = dt.date(2024, 10, 1)
    known = lines.where("order_date < '2024-10-01'")
    one, two = (return_forecast(x, as_of).orderBy("customer_id").collect() for x in (lines, known.union(known)))
    assert [tuple(r)[:3] for r in one] == [tuple(r)[:3] for r in two]
    assert [r[3] for r in one] == pytest.approx([r[3] for r in two])
    assert return_forecast(lines.limit(0), as_of).count() == 0
    first = spark.createDataFrame([(5, 1, dt.datetime(2024, 9, 30)), (None, 2, dt.datetime(2024, 9, 30))], "customer_id BIGINT, order_id BIGINT, order_date TIMESTAMP_NTZ")
    assert [tuple(r) for r in return_forecast(first, as_of).collect()] == [(5, 1, dt.date(2024, 9, 30), 0.5)]
