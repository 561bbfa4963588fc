"""Inventory, pricing, partner, log, event and run-history jobs: ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.analytics import operations as ops
from ledgerflow.analytics import runs
from ledgerflow.operators.versions import merge_into
from ledgerflow.runtime import work_dir
from ledgerflow.sources.files import read_table, with_lineage

AS_OF = "2025-01-01"


def current_stock_position(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Latest corrected stock count and available stock per product and warehouse."""
    return ops.current_stock_position(read_table(spark, data_dir, "stock_snapshots"), as_of)


def inventory_indicators(
    spark: SparkSession, data_dir: str, as_of: str = AS_OF, period_days: int = 28, current_table: str | None = None
) -> DataFrame:
    """Daily sales rate, stock on hand, days of cover and reorder flag per product."""
    from ledgerflow.jobs.sales import current_lines

    return ops.inventory_indicators(
        current_lines(spark, data_dir, current_table),
        read_table(spark, data_dir, "stock_snapshots"),
        read_table(spark, data_dir, "product_catalog"),
        as_of, period_days,
    )


def price_current_upsert(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge price updates into the table of winning updates and return current prices."""
    updates = read_table(spark, data_dir, "price_updates")
    catalog = read_table(spark, data_dir, "product_catalog")
    table_path = table_path or work_dir(spark, "winning_prices")
    winners = merge_into(
        spark, table_path, ops.winning_prices(updates), ["product_id"], ops.PRICE_ORDER
    )
    return ops.current_prices(winners, catalog)


def stock_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-hand change between consecutive corrected snapshots per product and warehouse."""
    return ops.stock_movement(read_table(spark, data_dir, "stock_snapshots"))


def inventory_turnover(spark: SparkSession, data_dir: str, current_table: str | None = None) -> DataFrame:
    """Units sold over mean on-hand stock per product and month with stock counts."""
    from ledgerflow.jobs.sales import current_lines

    return ops.inventory_turnover(
        current_lines(spark, data_dir, current_table), read_table(spark, data_dir, "stock_snapshots")
    )


def price_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price history per product with the previous price and the change."""
    return ops.price_change_log(read_table(spark, data_dir, "price_updates"))


def partner_sales_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, units and amount per partner, day and currency from parsed partner rows."""
    parsed = ops.parse_partner_sales(read_table(spark, data_dir, "partner_sales"))
    return ops.partner_daily_summary(parsed.where("size(reject_reasons) = 0"))


def partner_sku_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of parsed partner sales per partner and month whose sku is not in the catalog."""
    parsed = ops.parse_partner_sales(read_table(spark, data_dir, "partner_sales"))
    return ops.partner_sku_coverage(
        parsed.where("size(reject_reasons) = 0"), read_table(spark, data_dir, "product_catalog")
    )


def log_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, errors and error rate per service and day."""
    return ops.log_error_rates(read_table(spark, data_dir, "app_logs"))


def log_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate request-duration percentiles per service and day."""
    return ops.log_latency_percentiles(read_table(spark, data_dir, "app_logs"))


def event_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily shopping funnel of sessions."""
    return ops.event_funnel_daily(read_table(spark, data_dir, "user_events"))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ETL run: records extracted, mean quality score and total duration."""
    return runs.run_summary(read_table(spark, data_dir, "etl_run_log"))


def run_health_alerts(
    spark: SparkSession,
    data_dir: str,
    max_processing_time: float = 600.0,
    min_quality_score: float = 95.0,
    expected_record_count: int = 50_000,
) -> DataFrame:
    """Performance, quality and volume alerts per ETL run."""
    return runs.run_health_alerts(
        run_summary(spark, data_dir), max_processing_time, min_quality_score, expected_record_count
    )


FRESHNESS_SOURCES = {
    "order_lines": "updated_at",
    "user_events": "received_at",
    "app_logs": "logged_at",
    "price_updates": "received_at",
}


def freshness_check(
    spark: SparkSession, data_dir: str, as_of: str = "2025-01-01T00:00:00", max_lag_hours: float = 24
) -> DataFrame:
    """How far each source's newest timestamp lags behind the run time."""
    sources = {name: (read_table(spark, data_dir, name), col) for name, col in FRESHNESS_SOURCES.items()}
    return ops.freshness(sources, as_of, max_lag_hours)


def lineage_stamped_orders(
    spark: SparkSession, data_dir: str, source_name: str = "orders", run_id: str = "run-1"
) -> DataFrame:
    """Order lines stamped with source name, source file and run id."""
    return with_lineage(read_table(spark, data_dir, "order_lines"), source_name, run_id)


# Check SQL (DuckDB dialect, tables registered as views by name).

CURRENT_STOCK_SQL = """
SELECT product_id, warehouse, snapshot_date, on_hand, reserved FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id, warehouse
                               ORDER BY snapshot_date DESC, received_at DESC) AS rn
  FROM stock_snapshots WHERE snapshot_date <= DATE '2025-01-01') WHERE rn = 1
"""

CURRENT_STOCK_POSITION_SQL = f"""
SELECT *, on_hand - reserved AS available FROM ({CURRENT_STOCK_SQL})
"""

INVENTORY_INDICATORS_SQL = f"""
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id, line_no ORDER BY updated_at DESC) AS rn
    FROM order_lines) WHERE rn = 1),
s AS (SELECT product_id, SUM(quantity) AS units FROM cur
      WHERE order_status = 'Completed' AND order_date >= TIMESTAMP '2024-12-04' AND order_date < TIMESTAMP '2025-01-01'
      GROUP BY product_id),
st AS (SELECT product_id, SUM(on_hand) AS on_hand FROM ({CURRENT_STOCK_SQL}) GROUP BY product_id),
b AS (SELECT p.product_id, COALESCE(s.units, 0) / 28.0 AS units_per_day, CAST(st.on_hand AS BIGINT) AS on_hand,
             p.supplier.lead_time_days AS lead_time_days
      FROM product_catalog p LEFT JOIN s ON p.product_id = s.product_id LEFT JOIN st ON p.product_id = st.product_id)
SELECT product_id, units_per_day, on_hand,
       CASE WHEN units_per_day <> 0 THEN on_hand / units_per_day END AS days_of_cover, lead_time_days,
       COALESCE(CASE WHEN units_per_day <> 0 THEN on_hand / units_per_day END < lead_time_days, false) AS reorder
FROM b
"""

PRICE_CURRENT_UPSERT_SQL = """
WITH w AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id
                                 ORDER BY effective_at DESC, received_at DESC, update_id DESC) AS rn
    FROM price_updates WHERE price IS NOT NULL) WHERE rn = 1),
ids AS (SELECT product_id FROM product_catalog UNION SELECT product_id FROM price_updates WHERE product_id IS NOT NULL)
SELECT ids.product_id,
       CASE WHEN w.update_id IS NOT NULL THEN w.price ELSE c.price END AS price,
       CASE WHEN w.update_id IS NOT NULL THEN upper(w.currency) ELSE 'USD' END AS currency,
       w.effective_at, w.update_id,
       CASE WHEN w.update_id IS NOT NULL THEN 'update' ELSE 'catalog' END AS price_source
FROM ids LEFT JOIN w ON ids.product_id = w.product_id LEFT JOIN product_catalog c ON ids.product_id = c.product_id
"""

PRICE_CHANGE_LOG_SQL = """
WITH d AS (SELECT DISTINCT ON (update_id) * FROM price_updates WHERE price IS NOT NULL ORDER BY update_id)
SELECT product_id, update_id, effective_at, price, LAG(price) OVER w AS previous_price,
       CASE WHEN LAG(price) OVER w <> 0 THEN 100.0 * (price - LAG(price) OVER w) / LAG(price) OVER w END AS change_pct
FROM d WINDOW w AS (PARTITION BY product_id ORDER BY effective_at, received_at, update_id)
"""


def _partner_parsed_sql() -> str:
    from ledgerflow.jobs.sales import PARTNER_PARSED_SQL

    return PARTNER_PARSED_SQL


PARTNER_SALES_DAILY_SUMMARY_SQL = f"""
SELECT partner_code, sale_date, currency, COUNT(*) AS sales, CAST(SUM(quantity) AS BIGINT) AS units,
       CAST(SUM(amount) AS DECIMAL(28,2)) AS amount
FROM ({_partner_parsed_sql()}) GROUP BY 1, 2, 3
"""

LOG_ERROR_RATES_SQL = """
WITH d AS (SELECT DISTINCT ON (log_id) * FROM app_logs),
n AS (SELECT service, CAST(logged_at AS DATE) AS log_date,
             CASE WHEN upper(trim(level)) = 'WARNING' THEN 'WARN' ELSE upper(trim(level)) END AS lvl,
             status_code, duration_ms FROM d)
SELECT service, log_date, COUNT(*) AS records, COUNT(*) FILTER (WHERE lvl = 'ERROR') AS errors,
       COUNT(*) FILTER (WHERE lvl = 'WARN') AS warnings,
       COUNT(*) FILTER (WHERE status_code BETWEEN 500 AND 599) AS server_errors,
       COUNT(*) FILTER (WHERE lvl = 'ERROR') / COUNT(*) AS error_rate, AVG(duration_ms) AS mean_duration_ms
FROM n GROUP BY 1, 2
"""

EVENT_FUNNEL_DAILY_SQL = """
WITH s AS (
  SELECT session_id, MIN(event_time) AS started,
         MAX(CASE WHEN event_type = 'product_view' THEN 1 ELSE 0 END) AS v,
         MAX(CASE WHEN event_type = 'add_to_cart' THEN 1 ELSE 0 END) AS c,
         MAX(CASE WHEN event_type = 'checkout' THEN 1 ELSE 0 END) AS k,
         MAX(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS p
  FROM user_events GROUP BY session_id)
SELECT CAST(started AS DATE) AS event_date, COUNT(*) AS sessions, CAST(SUM(v) AS BIGINT) AS viewed,
       CAST(SUM(c) AS BIGINT) AS carted, CAST(SUM(k) AS BIGINT) AS checked_out, CAST(SUM(p) AS BIGINT) AS purchased,
       SUM(p) / COUNT(*) AS conversion_rate
FROM s GROUP BY 1
"""

RUN_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM etl_run_log)
SELECT run_id, ANY_VALUE(pipeline) AS pipeline, ANY_VALUE(run_status) AS run_status,
       CAST(MIN(started_at) AS DATE) AS run_date,
       CAST(COALESCE(SUM(record_count) FILTER (WHERE stage_kind = 'extraction'), 0) AS BIGINT)
         AS total_records_processed,
       AVG(COALESCE(quality_score, 0)) FILTER (WHERE stage_kind = 'data_quality') AS average_quality_score,
       SUM(COALESCE(duration_seconds, 0)) AS total_pipeline_duration
FROM d GROUP BY run_id
"""

RUN_HEALTH_ALERTS_SQL = f"""
WITH s AS ({RUN_SUMMARY_SQL})
SELECT run_id, pipeline, 'PERFORMANCE_ALERT' AS alert_type, 'HIGH' AS severity,
       total_pipeline_duration AS observed FROM s WHERE total_pipeline_duration > 600
UNION ALL
SELECT run_id, pipeline, 'QUALITY_ALERT', 'CRITICAL', average_quality_score FROM s WHERE average_quality_score < 95
UNION ALL
SELECT run_id, pipeline, 'DATA_VOLUME_ALERT', 'MEDIUM', CAST(total_records_processed AS DOUBLE) FROM s
WHERE abs(total_records_processed - 50000) / 50000.0 > 0.1
"""

FRESHNESS_CHECK_SQL = """
WITH n AS (
  SELECT 'order_lines' AS source, MAX(updated_at) AS newest FROM order_lines
  UNION ALL SELECT 'user_events', MAX(received_at) FROM user_events
  UNION ALL SELECT 'app_logs', MAX(logged_at) FROM app_logs
  UNION ALL SELECT 'price_updates', MAX(received_at) FROM price_updates)
SELECT source, newest,
       CAST(trunc((epoch_us(TIMESTAMP '2025-01-01') - epoch_us(newest)) / 1000000.0) AS BIGINT) AS lag_seconds,
       COALESCE(trunc((epoch_us(TIMESTAMP '2025-01-01') - epoch_us(newest)) / 1000000.0) <= 86400, false) AS fresh
FROM n
"""

LINEAGE_STAMPED_ORDERS_SQL = """
SELECT *, 'orders' AS source_name, 'order_lines.parquet' AS source_file, 'run-1' AS run_id FROM order_lines
"""

STOCK_MOVEMENT_SQL = """
WITH s AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id, warehouse, snapshot_date ORDER BY received_at DESC) AS rn
    FROM stock_snapshots) WHERE rn = 1)
SELECT product_id, warehouse, snapshot_date, on_hand, LAG(snapshot_date) OVER w AS previous_snapshot_date,
       LAG(on_hand) OVER w AS previous_on_hand, on_hand - LAG(on_hand) OVER w AS on_hand_change
FROM s WINDOW w AS (PARTITION BY product_id, warehouse ORDER BY snapshot_date)
"""

INVENTORY_TURNOVER_SQL = """
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id, line_no ORDER BY updated_at DESC) AS rn
    FROM order_lines) WHERE rn = 1),
s AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id, warehouse, snapshot_date ORDER BY received_at DESC) AS rn
    FROM stock_snapshots WHERE product_id IS NOT NULL) WHERE rn = 1),
w AS (SELECT product_id, warehouse, CAST(date_trunc('month', snapshot_date) AS DATE) AS month,
             AVG(on_hand) FILTER (WHERE on_hand >= 0) AS m
      FROM s GROUP BY 1, 2, 3),
st AS (SELECT product_id, month, SUM(m) AS avg_on_hand FROM w GROUP BY 1, 2),
so AS (SELECT product_id, CAST(date_trunc('month', order_date) AS DATE) AS month, SUM(quantity) AS units
       FROM cur WHERE order_status = 'Completed' AND product_id IS NOT NULL GROUP BY 1, 2)
SELECT st.product_id, st.month, CAST(COALESCE(so.units, 0) AS BIGINT) AS units_sold, st.avg_on_hand,
       CASE WHEN st.avg_on_hand > 0 THEN COALESCE(so.units, 0) / st.avg_on_hand END AS turnover
FROM st LEFT JOIN so ON st.product_id = so.product_id AND st.month = so.month
"""

PARTNER_SKU_COVERAGE_SQL = f"""
SELECT partner_code, CAST(date_trunc('month', sale_date) AS DATE) AS sale_month, COUNT(*) AS sales,
       COUNT(*) FILTER (WHERE p.product_id IS NULL) AS unknown_sku_sales,
       COUNT(*) FILTER (WHERE p.product_id IS NULL) / COUNT(*) AS unknown_share
FROM ({_partner_parsed_sql()}) s
LEFT JOIN (SELECT DISTINCT product_id FROM product_catalog) p ON s.product_id = p.product_id
GROUP BY 1, 2
"""
