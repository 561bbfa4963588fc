"""Customer jobs over a folder of tables: each function takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.analytics import customers as cust
from ledgerflow.sources.files import read_table

AS_OF = "2025-01-01"


def _customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_master")


def active_customers(spark: SparkSession, data_dir: str, as_of: str = AS_OF, days: int = 90) -> DataFrame:
    """Customers with an email who were active in the last ``days`` days."""
    return cust.active_customers(_customers(spark, data_dir), as_of, days)


def customer_spend_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basic, Regular or Premium spend segment per customer row."""
    return cust.spend_segments(_customers(spark, data_dir))


def email_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each customer row's email matches the declared address pattern."""
    return cust.email_validation(_customers(spark, data_dir))


def phone_standardization(spark: SparkSession, data_dir: str) -> DataFrame:
    """North American phone numbers in +1 digits form."""
    return cust.phone_standardization(_customers(spark, data_dir))


def customer_360(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """One profile row per customer across contact data, orders and recent events."""
    return cust.customer_360(
        _customers(spark, data_dir), read_table(spark, data_dir, "order_lines"),
        read_table(spark, data_dir, "user_events"), as_of,
    )


def customer_value_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, buyers and lifetime value per registration month."""
    return cust.customer_value_cohorts(_customers(spark, data_dir), read_table(spark, data_dir, "order_lines"))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer accounts that belong together because they share an email address or phone number."""
    return cust.identity_groups(_customers(spark, data_dir))


# Check SQL (DuckDB dialect, tables registered as views by name).

EMAIL_MATCH_SQL = (
    "COALESCE(regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\\.[a-zA-Z]{2,}'), false)"
)
PHONE_STANDARD_SQL = """
CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) = 10
       THEN '+1' || regexp_replace(phone, '[^0-9]', '', 'g')
     WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) = 11
          AND starts_with(regexp_replace(phone, '[^0-9]', '', 'g'), '1')
       THEN '+' || regexp_replace(phone, '[^0-9]', '', 'g') END
"""
SPEND_SEGMENT_SQL = """
CASE WHEN total_spent < 500 THEN 'Basic' WHEN total_spent < 1000 THEN 'Regular'
     WHEN total_spent IS NOT NULL THEN 'Premium' END
"""

ACTIVE_CUSTOMERS_SQL = """
SELECT * FROM customer_master WHERE email IS NOT NULL AND last_active >= DATE '2025-01-01' - 90
"""

CUSTOMER_SPEND_SEGMENT_SQL = f"SELECT customer_id, total_spent, {SPEND_SEGMENT_SQL} AS spend_segment FROM customer_master"

EMAIL_VALIDATION_SQL = f"SELECT customer_id, email, {EMAIL_MATCH_SQL} AS email_valid FROM customer_master"

PHONE_STANDARDIZATION_SQL = f"SELECT customer_id, phone, {PHONE_STANDARD_SQL} AS phone_standard FROM customer_master"

CUSTOMER_360_SQL = f"""
WITH p AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id
                                 ORDER BY last_active DESC NULLS LAST, total_spent DESC NULLS LAST,
                                          name IS NULL, email IS NULL, name DESC, email DESC,
                                          {", ".join(f"{c} DESC NULLS LAST" for c in cust.PROFILE_TIE_COLUMNS)}) AS rn
    FROM customer_master WHERE customer_id IS NOT NULL) WHERE rn = 1),
o AS (
  SELECT customer_id, SUM(total_amount) AS lifetime_value, COUNT(order_id) AS frequency,
         CAST(date_diff('day', CAST(MAX(order_date) AS DATE), DATE '2025-01-01') AS INTEGER) AS recency
  FROM order_lines WHERE customer_id IS NOT NULL GROUP BY customer_id),
e AS (
  SELECT customer_id, COUNT(DISTINCT event_id) AS n FROM user_events
  WHERE customer_id IS NOT NULL AND event_time >= TIMESTAMP '2024-12-02' AND event_time < TIMESTAMP '2025-01-01'
  GROUP BY customer_id)
SELECT p.customer_id, p.name, p.email, {EMAIL_MATCH_SQL.replace("email", "p.email")} AS email_valid,
       {PHONE_STANDARD_SQL.replace("phone", "p.phone")} AS phone_standard, p.country,
       date_diff('day', p.birth_date, DATE '2025-01-01') / 365.0 AS customer_age,
       {SPEND_SEGMENT_SQL.replace("total_spent", "p.total_spent")} AS spend_segment,
       o.lifetime_value, COALESCE(o.frequency, 0) AS total_orders,
       CASE WHEN o.customer_id IS NOT NULL THEN
         CASE WHEN recency <= 30 AND frequency >= 5 AND o.lifetime_value >= 1000 THEN 'Champions'
              WHEN recency <= 60 AND frequency >= 3 AND o.lifetime_value >= 500 THEN 'Loyal Customers'
              WHEN recency <= 90 AND frequency >= 2 THEN 'Potential Loyalists'
              WHEN recency <= 180 THEN 'At Risk' ELSE 'Lost' END END AS rfm_segment,
       COALESCE(e.n, 0) AS events_30d
FROM p LEFT JOIN o ON p.customer_id = o.customer_id LEFT JOIN e ON p.customer_id = e.customer_id
"""

CUSTOMER_VALUE_COHORTS_SQL = f"""
WITH p AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id
                                 ORDER BY last_active DESC NULLS LAST, total_spent DESC NULLS LAST,
                                          name IS NULL, email IS NULL, name DESC, email DESC,
                                          {", ".join(f"{c} DESC NULLS LAST" for c in cust.PROFILE_TIE_COLUMNS)}) AS rn
    FROM customer_master WHERE customer_id IS NOT NULL) WHERE rn = 1),
v AS (SELECT customer_id, SUM(total_amount) AS ltv, COUNT(*) AS n FROM order_lines
      WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT CAST(date_trunc('month', p.registration_date) AS DATE) AS cohort_month, COUNT(*) AS customers,
       COUNT(v.n) AS buyers, SUM(v.ltv) AS lifetime_value,
       CASE WHEN COUNT(v.n) > 0 THEN SUM(v.ltv) / COUNT(v.n) END AS value_per_buyer
FROM p LEFT JOIN v ON p.customer_id = v.customer_id GROUP BY 1
"""
