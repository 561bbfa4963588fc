"""Sales jobs over a folder of tables: each function takes ``(spark, data_dir)``.

Parameters default to the values a daily reporting run uses; pass others as
keyword arguments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.analytics import affinity, drift, forecast, price_impact, retention, sales
from ledgerflow.analytics import operations as ops
from ledgerflow.functions.columns import order_size
from ledgerflow.operators.aggregates import aggregate_grouped
from ledgerflow.operators.quality import anomaly_counts, flag_outliers, range_violations
from ledgerflow.operators.versions import merge_into, read_current
from ledgerflow.runtime import work_dir
from ledgerflow.sources.files import read_table

AS_OF = "2025-01-01"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_lines")


def current_lines(spark: SparkSession, data_dir: str, current_table: str | None = None) -> DataFrame:
    """The newest version of every order line.

    With ``current_table`` (a table kept by ``order_line_upsert``) the state is
    read as stored, so later filters reach its Parquet scan; otherwise it is
    computed from the landed order lines.
    """
    if current_table:
        return read_current(spark, current_table)
    return sales.current_order_lines(_lines(spark, data_dir))


def _current_lines(spark: SparkSession, data_dir: str, current_table: str | None = None) -> DataFrame:
    return current_lines(spark, data_dir, current_table)


def daily_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed sales per day: orders, revenue, mean amount, exact distinct customers."""
    return sales.daily_sales_summary(_lines(spark, data_dir))


def approx_daily_unique_customers(spark: SparkSession, data_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Completed sales per day with an approximate distinct-customer count."""
    return sales.approx_daily_unique_customers(_lines(spark, data_dir), lg_config_k)


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed lines, units, revenue and mean unit price per category, by revenue."""
    return sales.product_performance(_lines(spark, data_dir))


def customer_spend_since(spark: SparkSession, data_dir: str, cutoff: str = "2023-01-01") -> DataFrame:
    """Spend per customer since a cut-off date, largest first."""
    return sales.customer_spend_since(_lines(spark, data_dir), cutoff)


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime spend, line count, mean amount and active span per customer."""
    return sales.customer_lifetime_value(_lines(spark, data_dir), read_table(spark, data_dir, "customer_master"))


def customer_rfm_segments(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Recency, frequency and spend segment per customer."""
    return sales.customer_rfm_segments(_lines(spark, data_dir), as_of)


def order_metrics(spark: SparkSession, data_dir: str, current_table: str | None = None) -> DataFrame:
    """Per order: lines, units, amount and amount per unit over current line versions."""
    return sales.order_metrics(_current_lines(spark, data_dir, current_table))


def regional_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed orders, revenue and customers per region and country with revenue share."""
    return sales.regional_analysis(
        _lines(spark, data_dir), read_table(spark, data_dir, "customer_master"),
        read_table(spark, data_dir, "country_regions"),
    )


def seasonal_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed orders and revenue per year and month with a seasonal index."""
    return sales.seasonal_analysis(_lines(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str, top: int = 5, current_table: str | None = None) -> DataFrame:
    """Top revenue ranks of products within each catalog category."""
    return sales.top_products_per_category(
        _current_lines(spark, data_dir, current_table), read_table(spark, data_dir, "product_catalog"), top
    )


def customer_order_gaps(spark: SparkSession, data_dir: str, current_table: str | None = None) -> DataFrame:
    """Each customer's orders with the previous order and the days since it."""
    return sales.customer_order_gaps(_current_lines(spark, data_dir, current_table))


def customer_running_spend(spark: SparkSession, data_dir: str, current_table: str | None = None) -> DataFrame:
    """Running spend of each customer by order date."""
    return sales.customer_running_spend(_current_lines(spark, data_dir, current_table))


# Declared aggregations of the status report: {column: functions}.
STATUS_AGGREGATIONS = {
    "order_id": ["count"],
    "total_amount": ["sum", "avg"],
    "quantity": ["max"],
    "order_date": ["min"],
}


def order_totals_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared per-column aggregates of order lines per status."""
    return aggregate_grouped(
        _lines(spark, data_dir), {"group_by": ["order_status"], "aggregations": STATUS_AGGREGATIONS}
    )


def order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of completed line amounts per category."""
    return sales.order_value_percentiles(_lines(spark, data_dir))


def order_lines_with_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines enriched with catalog attributes (catalog broadcast after a size check)."""
    return sales.order_lines_with_product(_lines(spark, data_dir), read_table(spark, data_dir, "product_catalog"))


def order_price_asof(spark: SparkSession, data_dir: str, current_table: str | None = None) -> DataFrame:
    """Current lines with the list price in force at order time."""
    return sales.order_price_asof(_current_lines(spark, data_dir, current_table), read_table(spark, data_dir, "price_updates"))


def customer_order_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer match of customer ids and their order lines."""
    return sales.customer_order_match(read_table(spark, data_dir, "customer_master"), _lines(spark, data_dir))


def customers_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer rows with no order line."""
    return sales.customers_without_orders(read_table(spark, data_dir, "customer_master"), _lines(spark, data_dir))


def order_size_category(spark: SparkSession, data_dir: str, low: float = 100.0, high: float = 1000.0) -> DataFrame:
    """Each line as Small, Medium or Large by amount."""
    return _lines(spark, data_dir).select(
        "order_id", "line_no", "total_amount", order_size("total_amount", low, high).alias("order_size")
    )


def range_violations_job(spark: SparkSession, data_dir: str, low: int = 1, high: int = 1000) -> DataFrame:
    """Order lines whose quantity lies outside the allowed range."""
    return range_violations(_lines(spark, data_dir), "quantity", low, high)


def order_amount_anomalies(spark: SparkSession, data_dir: str, k: float = 3.0) -> DataFrame:
    """Lines whose amount is more than k standard deviations from their category mean."""
    flagged = flag_outliers(_lines(spark, data_dir), "product_category", "total_amount", k)
    return flagged.select(
        "order_id", "line_no", "product_category", "total_amount", "group_mean", "group_stddev", "is_anomaly"
    )


def order_amount_anomaly_report(spark: SparkSession, data_dir: str, k: float = 3.0) -> DataFrame:
    """Rows and flagged rows per category."""
    return anomaly_counts(order_amount_anomalies(spark, data_dir, k), "product_category")


def order_line_upsert(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge the landed order lines into the current order-lines table and return it."""
    table_path = table_path or work_dir(spark, "current_order_lines")
    return merge_into(spark, table_path, _lines(spark, data_dir), sales.LINE_KEYS, ["updated_at"])


def combined_daily_revenue(spark: SparkSession, data_dir: str, currency: str = "USD", current_table: str | None = None) -> DataFrame:
    """Daily revenue by channel: direct completed orders plus cleaned partner sales."""
    parsed = ops.parse_partner_sales(read_table(spark, data_dir, "partner_sales"))
    partner = parsed.where("size(reject_reasons) = 0").select(*ops.PARTNER_COLUMNS)
    return sales.combined_daily_revenue(_current_lines(spark, data_dir, current_table), partner, currency)


def bought_together(spark: SparkSession, data_dir: str, top: int = 5, current_table: str | None = None) -> DataFrame:
    """For each product the products most often bought in the same order, for shop recommendations."""
    return affinity.bought_together(_current_lines(spark, data_dir, current_table), top)


def category_demand_forecast(spark: SparkSession, data_dir: str, as_of: str = AS_OF, current_table: str | None = None) -> DataFrame:
    """Units expected to sell per catalog category and day over the next four weeks, with the usual error."""
    lines = _current_lines(spark, data_dir, current_table)
    return forecast.demand_forecast(lines, read_table(spark, data_dir, "product_catalog"), dt.date.fromisoformat(as_of))


def customer_return_forecast(spark: SparkSession, data_dir: str, as_of: str = "2024-10-01", horizon_days: int = 90) -> DataFrame:
    """Every customer's chance of another order within the horizon, for marketing to act before they leave."""
    return retention.return_forecast(_lines(spark, data_dir), dt.date.fromisoformat(as_of), horizon_days)


def price_change_impact(spark: SparkSession, data_dir: str, as_of: str = AS_OF, current_table: str | None = None) -> DataFrame:
    """Units sold per day under each price of a product, against the price before it."""
    return price_impact.price_change_impact(read_table(spark, data_dir, "price_updates"), _current_lines(spark, data_dir, current_table), as_of)


def order_data_drift(spark: SparkSession, data_dir: str, max_change: float = 0.1) -> DataFrame:
    """Months whose order data differ from the month before: other values, or more or fewer NULLs."""
    return drift.monthly_drift(
        _lines(spark, data_dir), "order_date", ["quantity", "unit_price", "total_amount"],
        ["product_category", "order_status", "payment_method"], max_change,
    )


# Check SQL (DuckDB dialect, tables registered as views by name). Each
# states the query's result in the most direct way, with no regard to scale,
# and serves as an independent check of the Spark plan above.

CURRENT_ORDER_LINES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id, line_no ORDER BY updated_at DESC) AS rn
  FROM order_lines) WHERE rn = 1
"""

DAILY_SALES_SUMMARY_SQL = """
SELECT CAST(order_date AS DATE) AS sale_date, COUNT(order_id) AS total_orders,
       SUM(total_amount) AS total_revenue, AVG(total_amount) AS avg_order_value,
       COUNT(DISTINCT customer_id) AS unique_customers
FROM order_lines WHERE order_status = 'Completed' GROUP BY 1 ORDER BY 1
"""

PRODUCT_PERFORMANCE_SQL = """
SELECT product_category, COUNT(order_id) AS total_orders, CAST(SUM(quantity) AS BIGINT) AS total_units_sold,
       SUM(total_amount) AS total_revenue, AVG(unit_price) AS avg_unit_price
FROM order_lines WHERE order_status = 'Completed'
GROUP BY product_category ORDER BY total_revenue DESC NULLS LAST
"""

CUSTOMER_SPEND_SINCE_SQL = """
SELECT customer_id, SUM(total_amount) AS total_spent FROM order_lines
WHERE order_date >= TIMESTAMP '2023-01-01' GROUP BY customer_id ORDER BY total_spent DESC NULLS LAST
"""

CUSTOMER_LIFETIME_VALUE_SQL = """
SELECT c.customer_id, c.first_name, c.last_name, SUM(o.total_amount) AS lifetime_value,
       COUNT(o.order_id) AS total_orders, AVG(o.total_amount) AS avg_order_value,
       MIN(o.order_date) AS first_order_date, MAX(o.order_date) AS last_order_date,
       CAST(date_diff('day', CAST(MIN(o.order_date) AS DATE), CAST(MAX(o.order_date) AS DATE)) AS INTEGER)
         AS customer_lifespan_days
FROM order_lines o JOIN customer_master c ON o.customer_id = c.customer_id
GROUP BY c.customer_id, c.first_name, c.last_name
"""

RFM_CASE_SQL = """
CASE WHEN recency <= 30 AND frequency >= 5 AND lifetime_value >= 1000 THEN 'Champions'
     WHEN recency <= 60 AND frequency >= 3 AND lifetime_value >= 500 THEN 'Loyal Customers'
     WHEN recency <= 90 AND frequency >= 2 THEN 'Potential Loyalists'
     WHEN recency <= 180 THEN 'At Risk' ELSE 'Lost' END
"""

CUSTOMER_RFM_SEGMENTS_SQL = f"""
WITH m AS (
  SELECT customer_id, SUM(total_amount) AS lifetime_value, COUNT(order_id) AS frequency,
         CAST(date_diff('day', CAST(MAX(order_date) AS DATE), DATE '2025-01-01') AS INTEGER) AS recency
  FROM order_lines GROUP BY customer_id)
SELECT customer_id, lifetime_value, frequency, recency, {RFM_CASE_SQL} AS segment FROM m
"""

ORDER_METRICS_SQL = f"""
WITH cur AS ({CURRENT_ORDER_LINES_SQL})
SELECT order_id, COUNT(*) AS line_count, CAST(SUM(quantity) AS BIGINT) AS total_units,
       SUM(total_amount) AS total_amount,
       CASE WHEN SUM(quantity) <> 0 THEN SUM(total_amount) / SUM(quantity) END AS amount_per_unit
FROM cur GROUP BY order_id
"""

REGIONAL_ANALYSIS_SQL = """
WITH cm AS (
  SELECT DISTINCT c.customer_id, r.region, r.country
  FROM customer_master c JOIN country_regions r ON lower(trim(c.country)) = lower(trim(r.country))
  WHERE c.customer_id IS NOT NULL),
agg AS (
  SELECT cm.region, cm.country, COUNT(DISTINCT l.order_id) AS completed_orders, SUM(l.total_amount) AS revenue,
         COUNT(DISTINCT l.customer_id) AS unique_customers
  FROM order_lines l JOIN cm ON l.customer_id = cm.customer_id
  WHERE l.order_status = 'Completed' GROUP BY cm.region, cm.country)
SELECT *, CASE WHEN SUM(revenue) OVER (PARTITION BY region) <> 0
               THEN revenue / SUM(revenue) OVER (PARTITION BY region) END AS revenue_share
FROM agg
"""

SEASONAL_ANALYSIS_SQL = """
WITH m AS (
  SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
         COUNT(DISTINCT order_id) AS completed_orders, SUM(total_amount) AS revenue
  FROM order_lines WHERE order_status = 'Completed' GROUP BY 1, 2)
SELECT *, CASE WHEN AVG(revenue) OVER (PARTITION BY year) <> 0
               THEN revenue / AVG(revenue) OVER (PARTITION BY year) END AS seasonal_index
FROM m
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
WITH cur AS ({CURRENT_ORDER_LINES_SQL}),
rev AS (SELECT product_id, SUM(total_amount) AS revenue FROM cur WHERE order_status = 'Completed' GROUP BY product_id),
j AS (SELECT p.category, r.product_id, r.revenue FROM rev r JOIN product_catalog p ON r.product_id = p.product_id
      WHERE r.revenue IS NOT NULL AND p.category IS NOT NULL)
SELECT * FROM (
  SELECT *, CAST(RANK() OVER (PARTITION BY category ORDER BY revenue DESC) AS INTEGER) AS revenue_rank FROM j)
WHERE revenue_rank <= 5
"""

CUSTOMER_ORDER_GAPS_SQL = f"""
WITH cur AS ({CURRENT_ORDER_LINES_SQL}),
o AS (SELECT DISTINCT customer_id, order_id, order_date FROM cur WHERE customer_id IS NOT NULL)
SELECT customer_id, order_id, order_date,
       LAG(order_id) OVER w AS previous_order_id, LAG(order_date) OVER w AS previous_order_date,
       CAST(date_diff('day', CAST(LAG(order_date) OVER w AS DATE), CAST(order_date AS DATE)) AS INTEGER)
         AS days_since_previous
FROM o WINDOW w AS (PARTITION BY customer_id ORDER BY order_date, order_id)
"""

CUSTOMER_RUNNING_SPEND_SQL = f"""
WITH cur AS ({CURRENT_ORDER_LINES_SQL}),
o AS (SELECT customer_id, order_id, order_date, SUM(total_amount) AS order_amount
      FROM cur WHERE customer_id IS NOT NULL GROUP BY 1, 2, 3)
SELECT *, SUM(order_amount) OVER (PARTITION BY customer_id ORDER BY order_date
                                  RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_spend
FROM o
"""

ORDER_TOTALS_BY_STATUS_SQL = """
SELECT order_status, COUNT(order_id) AS count_order_id, SUM(total_amount) AS sum_total_amount,
       AVG(total_amount) AS avg_total_amount, MAX(quantity) AS max_quantity, MIN(order_date) AS min_order_date
FROM order_lines GROUP BY order_status
"""

ORDER_LINES_WITH_PRODUCT_SQL = """
SELECT o.order_id, o.line_no, o.customer_id, o.order_date, o.quantity, o.total_amount, o.order_status,
       o.product_id, p.sku, p.product_name AS catalog_name, p.category, p.price AS list_price,
       p.supplier.supplier_id AS supplier_id
FROM order_lines o JOIN product_catalog p ON o.product_id = p.product_id
"""

ORDER_PRICE_ASOF_SQL = f"""
WITH cur AS ({CURRENT_ORDER_LINES_SQL}),
p AS (SELECT product_id, effective_at, price FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id, effective_at
                                     ORDER BY received_at DESC, update_id DESC) AS rn
        FROM price_updates WHERE price IS NOT NULL) WHERE rn = 1)
SELECT c.order_id, c.line_no, c.product_id, c.order_date, c.unit_price, p.price AS list_price,
       p.effective_at AS list_effective_at, c.unit_price - p.price AS price_gap
FROM cur c ASOF LEFT JOIN p ON c.product_id = p.product_id AND c.order_date >= p.effective_at
"""

CUSTOMER_ORDER_MATCH_SQL = """
WITH m AS (SELECT DISTINCT customer_id FROM customer_master WHERE customer_id IS NOT NULL),
o AS (SELECT customer_id, COUNT(*) AS n, SUM(total_amount) AS total_amount FROM order_lines GROUP BY customer_id)
SELECT COALESCE(m.customer_id, o.customer_id) AS customer_id, m.customer_id IS NOT NULL AS in_master,
       COALESCE(o.n, 0) AS order_lines, o.total_amount
FROM m FULL OUTER JOIN o ON m.customer_id = o.customer_id
"""

CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT * FROM customer_master c
WHERE NOT EXISTS (SELECT 1 FROM order_lines o WHERE o.customer_id = c.customer_id)
"""

ORDER_SIZE_CATEGORY_SQL = """
SELECT order_id, line_no, total_amount,
       CASE WHEN total_amount < 100 THEN 'Small' WHEN total_amount < 1000 THEN 'Medium'
            WHEN total_amount IS NOT NULL THEN 'Large' END AS order_size
FROM order_lines
"""

RANGE_VIOLATIONS_SQL = "SELECT * FROM order_lines WHERE quantity < 1 OR quantity > 1000"

ORDER_AMOUNT_ANOMALIES_SQL = """
WITH s AS (SELECT product_category, AVG(total_amount) AS group_mean, STDDEV_SAMP(total_amount) AS group_stddev
           FROM order_lines GROUP BY product_category)
SELECT o.order_id, o.line_no, o.product_category, o.total_amount, s.group_mean, s.group_stddev,
       COALESCE(s.group_stddev > 0 AND abs(o.total_amount - s.group_mean) > 3 * s.group_stddev, false) AS is_anomaly
FROM order_lines o JOIN s ON o.product_category IS NOT DISTINCT FROM s.product_category
"""

ORDER_LINE_UPSERT_SQL = CURRENT_ORDER_LINES_SQL

# Partner rows parsed as the partner ingest does, repeats once, unparseable rows out.
PARTNER_PARSED_SQL = r"""
SELECT partner_code, partner_order_ref, sale_date, sku, product_id, quantity, amount, currency, channel, region,
       source_file
FROM (
  SELECT partner_code, partner_order_ref,
    CASE WHEN regexp_full_match(trim(sold_on), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           THEN CAST(try_strptime(trim(sold_on), '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(trim(sold_on), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
           THEN CAST(try_strptime(trim(sold_on), '%d/%m/%Y') AS DATE) END AS sale_date,
    upper(sku) AS sku,
    CASE WHEN regexp_full_match(upper(sku), 'SKU-[0-9]+') THEN TRY_CAST(substr(upper(sku), 5) AS BIGINT) END
      AS product_id,
    CASE WHEN regexp_full_match(trim(quantity), '[0-9]+(\.0)?')
           THEN TRY_CAST(regexp_extract(trim(quantity), '^([0-9]+)', 1) AS INTEGER) END AS quantity,
    CASE WHEN regexp_full_match(trim(amount), '\$?([0-9]{1,3}(,[0-9]{3})+|[0-9]+)(\.[0-9]{1,2})?')
           THEN TRY_CAST(replace(replace(trim(amount), '$', ''), ',', '') AS DECIMAL(18,2)) END AS amount,
    upper(currency) AS currency, lower(channel) AS channel, region, source_file
  FROM (SELECT DISTINCT * FROM partner_sales))
WHERE sale_date IS NOT NULL AND quantity IS NOT NULL AND amount IS NOT NULL
"""

COMBINED_DAILY_REVENUE_SQL = f"""
WITH cur AS ({CURRENT_ORDER_LINES_SQL}), parsed AS ({PARTNER_PARSED_SQL})
SELECT sale_date, channel, SUM(amount) AS revenue, COUNT(*) AS line_count FROM (
  SELECT CAST(order_date AS DATE) AS sale_date, 'direct' AS channel, total_amount AS amount
  FROM cur WHERE order_status = 'Completed'
  UNION ALL
  SELECT sale_date, channel, CAST(amount AS DOUBLE) FROM parsed WHERE currency = 'USD')
GROUP BY 1, 2
"""

ORDER_AMOUNT_ANOMALY_REPORT_SQL = f"""
SELECT product_category, COUNT(*) AS rows, COUNT(*) FILTER (WHERE is_anomaly) AS anomalies
FROM ({ORDER_AMOUNT_ANOMALIES_SQL}) GROUP BY product_category
"""

BOUGHT_TOGETHER_SQL = f"""
WITH i AS (SELECT DISTINCT order_id, product_id FROM ({CURRENT_ORDER_LINES_SQL})
           WHERE order_status = 'Completed' AND product_id IS NOT NULL),
n AS (SELECT product_id, COUNT(*) AS orders FROM i GROUP BY product_id),
p AS (SELECT a.product_id, b.product_id AS companion_id, COUNT(*) AS orders_together
      FROM i a JOIN i b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY ALL),
r AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY orders_together DESC, companion_id) AS INTEGER) AS companion_rank FROM p)
SELECT r.product_id, companion_id, companion_rank, orders_together, orders_together / a.orders AS confidence,
       (orders_together / a.orders) / (b.orders / (SELECT COUNT(DISTINCT order_id) FROM i)) AS lift
FROM r JOIN n a ON r.product_id = a.product_id JOIN n b ON companion_id = b.product_id WHERE companion_rank <= 5
"""

PRICE_CHANGE_IMPACT_SQL = f"""
WITH u AS (SELECT product_id, effective_at, price, upper(currency) AS currency FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id, effective_at ORDER BY received_at DESC, update_id DESC) AS rn
  FROM price_updates WHERE price IS NOT NULL AND effective_at < TIMESTAMP '2025-01-01') WHERE rn = 1),
f AS (SELECT *, ROW_NUMBER() OVER w AS n, LAG(price) OVER w AS old_price, LAG(currency) OVER w AS old_currency
      FROM u WINDOW w AS (PARTITION BY product_id ORDER BY effective_at)),
p AS (SELECT product_id, effective_at AS valid_from, price, currency,
             COALESCE(LEAD(effective_at) OVER (PARTITION BY product_id ORDER BY effective_at), TIMESTAMP '2025-01-01') AS valid_to
      FROM f WHERE n = 1 OR price <> old_price OR currency <> old_currency),
r AS (SELECT p.product_id, valid_from, valid_to, price, currency, CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS units,
             COALESCE(SUM(quantity), 0) / ((epoch_us(valid_to) - epoch_us(valid_from)) / 86400000000.0) AS units_per_day
      FROM p LEFT JOIN ({CURRENT_ORDER_LINES_SQL}) o ON o.product_id = p.product_id AND order_status = 'Completed'
        AND order_date >= valid_from AND order_date < valid_to
      GROUP BY p.product_id, valid_from, valid_to, price, currency)
SELECT product_id, valid_from, valid_to, price, currency, units, units_per_day,
       CASE WHEN LAG(currency) OVER w = currency THEN 100 * (price - LAG(price) OVER w) / NULLIF(LAG(price) OVER w, 0) END AS price_change_pct,
       100 * (units_per_day - LAG(units_per_day) OVER w) / NULLIF(LAG(units_per_day) OVER w, 0) AS demand_change_pct
FROM r WINDOW w AS (PARTITION BY product_id ORDER BY valid_from)
"""

_DRIFT_CELLS = " UNION ALL ".join(
    [f"SELECT order_date, '{c}' AS column_name, CAST({c} AS DOUBLE) AS v, CAST(NULL AS VARCHAR) AS t FROM order_lines"
     for c in ("quantity", "unit_price", "total_amount")]
    + [f"SELECT order_date, '{c}', NULL, {c} FROM order_lines" for c in ("product_category", "order_status", "payment_method")]
)
ORDER_DATA_DRIFT_SQL = f"""
WITH c AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, column_name, v, t FROM ({_DRIFT_CELLS})),
m AS (SELECT month, column_name, COUNT(*) AS row_count, COUNT(v) + COUNT(t) AS known FROM c GROUP BY ALL),
pm AS (SELECT *, LAG(month) OVER w AS old_month, LAG(known) OVER w AS old_known, (row_count - known) / row_count AS null_share
       FROM m WINDOW w AS (PARTITION BY column_name ORDER BY month)),
s AS (SELECT pm.month, pm.column_name, v, t, COUNT(*) FILTER (WHERE c.month = pm.month) / NULLIF(ANY_VALUE(known), 0) AS new_share,
             COUNT(*) FILTER (WHERE c.month = old_month) / NULLIF(ANY_VALUE(old_known), 0) AS old_share
      FROM pm JOIN c ON c.column_name = pm.column_name AND c.month IN (pm.month, pm.old_month)
      WHERE v IS NOT NULL OR t IS NOT NULL GROUP BY ALL),
g AS (SELECT month, column_name, t, abs(new_share - old_share) AS apart,
             abs(SUM(new_share - old_share) OVER (PARTITION BY month, column_name ORDER BY v)) AS gap FROM s),
d AS (SELECT month, column_name, CASE WHEN COUNT(t) > 0 THEN SUM(apart) / 2 ELSE MAX(gap) END AS distance FROM g GROUP BY ALL),
r AS (SELECT month, column_name, row_count, null_share,
             null_share - LAG(null_share) OVER (PARTITION BY column_name ORDER BY month) AS null_share_change, distance
      FROM pm LEFT JOIN d USING (month, column_name))
SELECT *, COALESCE(distance > 0.1, false) OR COALESCE(abs(null_share_change) > 0.1, false) AS drifted FROM r
"""
