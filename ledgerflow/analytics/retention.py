"""The chance that a customer orders again soon, learned from what customers did before.

The past gives the examples: customers as they stood one horizon ago (and two, and
so on), and whether they ordered within the horizon that followed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How many horizons back examples are taken from; four of 90 days cover every season.
PERIODS = 4
TRAITS = ("_orders", "_recent", "_idle", "_rate", "_overdue")


def _standing(orders: DataFrame, day: dt.date, horizon_days: int) -> DataFrame:
    """One row per customer with an order before ``day``: how often and how lately they had ordered by then."""
    end = F.lit(day)
    known = orders.where(F.col("first_day") < end).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_count"),
        F.count_if(F.col("first_day") >= F.date_sub(end, horizon_days)).alias("_lately"),
        F.datediff(end, F.max("first_day")).alias("_since_last"),
        F.datediff(end, F.min("first_day")).alias("_since_first"),
    )
    rate = F.col("_count") / (F.col("_since_first") + horizon_days)
    return known.select(
        "customer_id",
        F.log1p("_count").alias("_orders"),
        F.log1p("_lately").alias("_recent"),
        F.log1p("_since_last").alias("_idle"),
        F.exp(-rate * horizon_days).alias("_rate"),
        F.log1p(rate * F.col("_since_last")).alias("_overdue"),
    )


def return_forecast(lines: DataFrame, as_of: dt.date, horizon_days: int = 90) -> DataFrame:
    """Every customer's chance of another order in the ``horizon_days`` from ``as_of`` on.

    One row per customer with an order before ``as_of``: order_count, last_order_date
    and return_probability. Later rows are never read, rows without a customer are left
    out, and repeated rows change nothing. Where the past holds no examples, or only
    customers who all did the same, everyone gets the share that returned, drawn towards a half.
    """
    if horizon_days < 1:
        raise ValueError("horizon_days must be at least 1")
    day = F.to_date("order_date")
    orders = (
        lines.where((day < F.lit(as_of)) & F.col("customer_id").isNotNull())
        .groupBy("customer_id", "order_id")
        .agg(F.min(day).alias("first_day"), F.max(day).alias("last_day"))
        .checkpoint()
    )
    examples = None
    for period in range(1, PERIODS + 1):
        start = as_of - dt.timedelta(days=period * horizon_days)
        end = start + dt.timedelta(days=horizon_days)
        back = orders.where((F.col("last_day") >= F.lit(start)) & (F.col("first_day") < F.lit(end)))
        seen = _standing(orders, start, horizon_days).join(
            back.select("customer_id", F.lit(1.0).alias("_back")).distinct(), "customer_id", "left"
        ).fillna(0.0, ["_back"])
        examples = seen if examples is None else examples.union(seen)
    traits = VectorAssembler(inputCols=list(TRAITS), outputCol="_traits")
    examples = traits.transform(examples).select("_traits", "_back").checkpoint()
    total, back = examples.agg(F.count(F.lit(1)), F.coalesce(F.sum("_back"), F.lit(0.0))).first()
    now = traits.transform(_standing(orders, as_of, horizon_days))
    if 0 < back < total:
        model = LogisticRegression(featuresCol="_traits", labelCol="_back", probabilityCol="_chances", regParam=0.01).fit(examples)
        chances = model.transform(now).select("customer_id", vector_to_array("_chances")[1].alias("return_probability"))
    else:
        chances = now.select("customer_id", F.lit((back + 1.0) / (total + 2.0)).alias("return_probability"))
    customers = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"), F.max("last_day").alias("last_order_date")
    )
    return customers.join(chances, "customer_id").select("customer_id", "order_count", "last_order_date", "return_probability")
