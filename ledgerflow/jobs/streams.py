"""Streaming jobs over a folder of tables: each function takes ``(spark, data_dir)``.

The landed files matching ``<table>*.parquet`` in ``data_dir`` are the stream's
source; state and outputs go to fresh folders under the shared root.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.jobs import operations
from ledgerflow.runtime import work_dir
from ledgerflow.sources.files import read_table
from ledgerflow.streaming import carts, streams

AS_OF = "2025-01-01 00:00:00"


def _landing(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}*.parquet"


def event_stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behaviour events written once per event id."""
    root = work_dir(spark, "event_dedup")
    return streams.dedup_events(spark, _landing(data_dir, "user_events"), f"{root}/out", f"{root}/checkpoint")


def event_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behaviour events cleaned and enriched with catalog categories, each file once."""
    root = work_dir(spark, "event_ingest")
    return streams.ingest_events(
        spark, _landing(data_dir, "user_events"), read_table(spark, data_dir, "product_catalog"),
        f"{root}/out", f"{root}/checkpoint",
    )


def event_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct events, customers and sessions per hour and event type."""
    root = work_dir(spark, "event_hourly")
    return streams.hourly_event_counts(spark, _landing(data_dir, "user_events"), f"{root}/state", f"{root}/checkpoint")


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed daily sales kept current from the order-line stream."""
    root = work_dir(spark, "daily_sales_stream")
    return streams.daily_sales_stream(spark, _landing(data_dir, "order_lines"), f"{root}/results", f"{root}/checkpoint")


def abandoned_carts(
    spark: SparkSession, data_dir: str, as_of: str = AS_OF, idle_hours: int = 24, state_dir: str | None = None
) -> DataFrame:
    """Products left in customers' carts, with price and stock. With ``state_dir``, a run takes in only new events."""
    root = state_dir or work_dir(spark, "carts")
    end = dt.datetime.fromisoformat(as_of)
    last = carts.update_carts(spark, _landing(data_dir, "user_events"), f"{root}/carts", f"{root}/checkpoint", end)
    return carts.abandoned_carts(
        last, read_table(spark, data_dir, "product_catalog"), operations.price_current_upsert(spark, data_dir),
        operations.current_stock_position(spark, data_dir, end.date().isoformat()), end, idle_hours,
    )


# Check SQL (DuckDB dialect, tables registered as views by name).

EVENT_STREAM_DEDUP_SQL = "SELECT DISTINCT ON (event_id) * FROM user_events"

EVENT_STREAM_INGEST_SQL = """
SELECT e.event_id, e.event_time, CAST(e.event_time AS DATE) AS event_date, e.received_at, e.customer_id,
       e.session_id, e.event_type, e.product_id, p.category, e.page, lower(trim(e.device)) AS device, e.properties
FROM user_events e LEFT JOIN product_catalog p ON e.product_id = p.product_id
"""

EVENT_HOURLY_COUNTS_SQL = """
SELECT date_trunc('hour', event_time) AS window_start, event_type, COUNT(DISTINCT event_id) AS events,
       COUNT(DISTINCT customer_id) AS customers, COUNT(DISTINCT session_id) AS sessions
FROM user_events GROUP BY 1, 2
"""

STREAM_DAILY_SALES_SQL = """
SELECT CAST(order_date AS DATE) AS sale_date, COUNT(order_id) AS total_orders,
       SUM(total_amount) AS total_revenue, AVG(total_amount) AS avg_order_value,
       COUNT(DISTINCT customer_id) AS unique_customers
FROM order_lines WHERE order_status = 'Completed' GROUP BY 1 ORDER BY 1
"""

ABANDONED_CARTS_SQL = f"""
WITH e AS (SELECT DISTINCT event_id, event_time, customer_id, product_id, event_type, session_id FROM user_events
           WHERE event_type IN ('add_to_cart', 'remove_from_cart', 'purchase') AND customer_id IS NOT NULL
             AND product_id IS NOT NULL AND event_time < TIMESTAMP '2025-01-01'),
l AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id, product_id ORDER BY event_time DESC, event_id DESC) AS rn FROM e),
s AS (SELECT product_id, CAST(SUM(available) AS BIGINT) AS available FROM ({operations.CURRENT_STOCK_POSITION_SQL}) GROUP BY 1)
SELECT l.customer_id, l.product_id, c.product_name, l.event_time AS added_at, l.session_id, p.price, p.currency, s.available
FROM l LEFT JOIN product_catalog c ON l.product_id = c.product_id
LEFT JOIN ({operations.PRICE_CURRENT_UPSERT_SQL}) p ON l.product_id = p.product_id
LEFT JOIN s ON l.product_id = s.product_id
WHERE rn = 1 AND event_type = 'add_to_cart' AND event_time <= TIMESTAMP '2024-12-31'
"""
