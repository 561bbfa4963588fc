"""Products that customers left in their carts, kept up to date from the behaviour stream."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.columns import wall_time
from ledgerflow.operators.versions import latest_versions, merge_into, read_current
from ledgerflow.streaming.streams import EVENT_SCHEMA, read_stream, run_landed

CART_EVENTS = ("add_to_cart", "remove_from_cart", "purchase")
CART_SCHEMA = (
    "customer_id BIGINT, product_id BIGINT, ahead BIGINT, event_time TIMESTAMP_NTZ, event_id BIGINT, "
    "event_type STRING, session_id STRING"
)


def _last_events(events: DataFrame) -> DataFrame:
    return latest_versions(events, ["customer_id", "product_id"], ["event_time", "event_id"])


def update_carts(
    spark: SparkSession, source: str, table_path: str, checkpoint: str, as_of: dt.datetime, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Take in newly landed events; return each customer's last cart event per product before ``as_of``.

    The table keeps the last event of every customer and product, also of products
    bought or taken out again, so an event that comes late never brings them back.
    Events from ``as_of`` on are kept one by one (``ahead`` holds their id) for the runs
    after this one, whose ``as_of`` must not be earlier. A batch that runs again after a
    stop merges the same rows and changes nothing.
    """
    events = read_stream(spark, source, EVENT_SCHEMA, max_files_per_trigger=max_files_per_trigger)
    cart = events.where(
        F.col("event_type").isin(*CART_EVENTS) & F.col("customer_id").isNotNull()
        & F.col("product_id").isNotNull() & F.col("event_time").isNotNull()
    ).select(
        "customer_id", "product_id",
        F.when(F.col("event_time") >= wall_time(as_of), F.col("event_id")).otherwise(F.lit(-1)).alias("ahead"),
        "event_time", "event_id", "event_type", "session_id",
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_into(batch.sparkSession, table_path, batch, ["customer_id", "product_id", "ahead"], ["event_time", "event_id"])

    run_landed(cart.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge))
    kept = read_current(spark, table_path, CART_SCHEMA)
    if kept is None:
        kept = spark.createDataFrame([], CART_SCHEMA)
    return _last_events(kept.where(F.col("event_time") < wall_time(as_of))).drop("ahead")


def abandoned_carts(
    last_events: DataFrame, catalog: DataFrame, prices: DataFrame, stock: DataFrame, as_of: dt.datetime, idle_hours: int = 24
) -> DataFrame:
    """Products added to a cart at least ``idle_hours`` before ``as_of`` and neither bought nor taken out since.

    Each comes with its name, its current price (``prices``, one row per product) and what
    all warehouses of ``stock`` have available; what isn't known is NULL.
    """
    idle_since = as_of - dt.timedelta(hours=idle_hours)
    left = last_events.where((F.col("event_type") == "add_to_cart") & (F.col("event_time") <= wall_time(idle_since)))
    available = stock.groupBy("product_id").agg(F.sum("available").cast("long").alias("available"))
    return (
        left.select("customer_id", "product_id", F.col("event_time").alias("added_at"), "session_id")
        .join(catalog.select("product_id", "product_name"), "product_id", "left")
        .join(prices.select("product_id", "price", "currency"), "product_id", "left")
        .join(available, "product_id", "left")
        .select("customer_id", "product_id", "product_name", "added_at", "session_id", "price", "currency", "available")
    )
