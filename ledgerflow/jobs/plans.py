"""Spec-driven runs over a folder of tables: each function takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.plans.multi_output import run_multi_output
from ledgerflow.plans.named_sql import run_named_sql
from ledgerflow.plans.runner import run_spec
from ledgerflow.runtime import work_dir
from ledgerflow.sources.files import read_table


def category_revenue_spec(data_dir: str, output_path: str) -> dict:
    """A sample spec: valid, de-duplicated order lines joined to the catalog, monthly
    revenue per category, checked and written partitioned by year."""
    base = data_dir.rstrip("/")
    return {
        "sources": {
            "orders": {"type": "parquet", "path": f"{base}/order_lines.parquet"},
            "customers": {"type": "parquet", "path": f"{base}/customer_master.parquet"},
            "products": {"type": "parquet", "path": f"{base}/product_catalog.parquet"},
        },
        "input": "orders",
        "profile": True,
        "steps": [
            {"op": "valid_orders"},
            {"op": "clean", "rules": {"remove_duplicates": True}},
            {"op": "join", "joins": [
                {"reference": "products", "on": ["product_id"], "how": "left",
                 "columns": ["product_id", "category"], "broadcast": True},
            ]},
            {"op": "derive", "columns": {
                "category": "coalesce(category, 'Unknown')",
                "order_year": "year(order_date)",
                "order_month": "month(order_date)",
            }},
            {"op": "aggregate", "group_by": ["category", "order_year", "order_month"],
             "aggregations": {"total_amount": ["sum", "avg"], "order_id": ["count_distinct"],
                              "customer_id": ["count_distinct"]}},
        ],
        "checks": [
            {"type": "completeness", "columns": ["category", "sum_total_amount"]},
            {"type": "table_profile", "name": "category_revenue"},
        ],
        "sinks": [{"type": "parquet", "path": output_path, "mode": "overwrite", "partition_by": ["order_year"],
                   "name": "category_revenue"}],
    }


def config_etl_run(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Run the sample spec and return its status, profile, checks and records per stage as rows."""
    output_path = output_path or work_dir(spark, "category_revenue")
    return run_spec(spark, category_revenue_spec(data_dir, output_path)).table(spark)


ENRICHED_ORDER_COLUMNS = [
    "order_id", "line_no", "updated_at", "customer_id", "order_date", "product_id", "quantity", "unit_price",
    "total_amount", "order_status", "payment_method", "order_year", "gross_amount", "order_total", "customer_sequence",
]


def order_enrichment_spec(data_dir: str, output_path: str) -> dict:
    """Order lines with derived amounts, the order's total, the customer's sequence and the catalog category."""
    base = data_dir.rstrip("/")
    return {
        "sources": {
            "orders": {"type": "parquet", "path": f"{base}/order_lines.parquet"},
            "products": {"type": "parquet", "path": f"{base}/product_catalog.parquet"},
        },
        "input": "orders",
        "steps": [
            {"op": "clean", "rules": {
                "remove_duplicates": True,
                "fill_values": {"payment_method": "Unknown"},
                "drop_null_columns": ["customer_id", "total_amount"],
            }},
            {"op": "enrich", "rules": {
                "calculated_columns": {"order_year": "year(order_date)", "gross_amount": "quantity * unit_price"},
                "window_functions": [
                    {"column_name": "order_total", "function": "sum", "column": "total_amount",
                     "partition_by": ["order_id"], "whole_partition": True},
                    {"column_name": "customer_sequence", "function": "rank", "partition_by": ["customer_id"],
                     "order_by": ["order_date"], "split_by": "day"},
                ],
                "joins": [{"reference": "products", "on": ["product_id"], "columns": ["product_id", "category"]}],
            }},
            {"op": "select", "columns": [*ENRICHED_ORDER_COLUMNS, "category AS catalog_category"]},
        ],
        "checks": [
            {"type": "null_tolerance", "of": "input", "limits": {"order_id": 0.0, "customer_id": 0.02, "total_amount": 0.02}},
            {"type": "range", "rules": {
                "quantity": {"column": "quantity", "min_value": 1, "max_value": 1000},
                "total_amount": {"column": "total_amount", "min_value": 0, "max_value": 100_000},
            }},
            {"type": "format", "patterns": {"order_status": r"^[A-Z][a-z]+\z"}},
            {"type": "reference", "of": "input", "rules": {
                "known_product": {"foreign_key": "product_id", "reference": "products", "primary_key": "product_id"},
            }},
        ],
        "sinks": [{"type": "parquet", "path": output_path, "partition_by": ["order_year"], "name": "enriched_orders"}],
    }


def order_enrichment_run(spark: SparkSession, data_dir: str, output_path: str | None = None, report_path: str | None = None) -> DataFrame:
    """Run the order enrichment spec and return what it wrote.

    Its status with the profile and all checks, or the error, is appended to the table at ``report_path``.
    """
    output_path = output_path or work_dir(spark, "enriched_orders")
    result = run_spec(spark, order_enrichment_spec(data_dir, output_path), report_path=report_path or work_dir(spark, "run_reports"))
    if result.status != "success":
        raise result.error
    return spark.read.parquet(output_path).select(*ENRICHED_ORDER_COLUMNS, "catalog_category")


def multi_output_etl_run(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Write the four flag-selected outputs and return each output's row count, read back."""
    output_root = output_root or work_dir(spark, "multi_output")
    paths = run_multi_output(
        spark, read_table(spark, data_dir, "customer_master"), read_table(spark, data_dir, "order_lines"),
        read_table(spark, data_dir, "country_regions"), output_root, catalog=read_table(spark, data_dir, "product_catalog"),
    )
    csv_opts = {"header": True, "nullValue": "\\N", "multiLine": True, "escape": '"'}
    frames = {
        "processed_customers": spark.read.options(**csv_opts).csv(paths["processed_customers"]),
        "order_analytics": spark.read.options(**csv_opts).csv(paths["order_analytics"]),
        "quality_report": spark.read.schema(
            "table_name STRING, check_name STRING, column_name STRING, value DOUBLE, passed BOOLEAN"
        ).json(paths["quality_report"]),
        "dashboard_data": spark.read.schema("section STRING, key STRING, metric STRING, value DOUBLE").json(
            paths["dashboard_data"]
        ),
    }
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("output"), "rows")
             for name, df in frames.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def named_sql_transform(
    spark: SparkSession, data_dir: str, query: str = "customers.returning_by_country",
    as_of: str = "2025-01-01",
) -> DataFrame:
    """Run a named SQL query over the customer and order datasets."""
    base = data_dir.rstrip("/")
    datasets = {
        "customer_master": {"type": "parquet", "path": f"{base}/customer_master.parquet"},
        "order_lines": {"type": "parquet", "path": f"{base}/order_lines.parquet"},
    }
    return run_named_sql(spark, datasets, query, {"as_of": as_of})


# Check SQL (DuckDB dialect, tables registered as views by name).

ORDER_ENRICHMENT_RUN_SQL = """
WITH c AS (SELECT DISTINCT * FROM order_lines),
k AS (SELECT * REPLACE (COALESCE(payment_method, 'Unknown') AS payment_method) FROM c
      WHERE customer_id IS NOT NULL AND total_amount IS NOT NULL),
w AS (SELECT *, SUM(total_amount) OVER (PARTITION BY order_id) AS order_total,
             RANK() OVER (PARTITION BY customer_id ORDER BY order_date) AS customer_sequence FROM k)
SELECT order_id, line_no, w.updated_at, customer_id, order_date, w.product_id, quantity, unit_price, total_amount,
       order_status, payment_method, CAST(year(order_date) AS INTEGER) AS order_year, quantity * unit_price AS gross_amount,
       order_total, customer_sequence, p.category AS catalog_category
FROM w JOIN product_catalog p ON w.product_id = p.product_id
"""

#: What the sample spec writes.
CATEGORY_REVENUE_SQL = """
WITH v AS (SELECT DISTINCT * FROM order_lines WHERE total_amount > 0 AND customer_id IS NOT NULL),
j AS (SELECT v.*, COALESCE(p.category, 'Unknown') AS cat FROM v LEFT JOIN product_catalog p ON v.product_id = p.product_id)
SELECT cat AS category, CAST(month(order_date) AS INTEGER) AS order_month, SUM(total_amount) AS sum_total_amount,
       AVG(total_amount) AS avg_total_amount, COUNT(DISTINCT order_id) AS count_distinct_order_id,
       COUNT(DISTINCT customer_id) AS count_distinct_customer_id, CAST(year(order_date) AS INTEGER) AS order_year
FROM j GROUP BY cat, year(order_date), month(order_date)
"""


NAMED_SQL_TRANSFORM_SQL = """
WITH months AS (SELECT DISTINCT customer_id, year(order_date) AS y, month(order_date) AS m FROM order_lines WHERE order_date < DATE '2025-01-01'),
b AS (SELECT customer_id, COUNT(*) AS n FROM months GROUP BY customer_id)
SELECT country, COUNT(DISTINCT c.customer_id) AS customers, COUNT(DISTINCT b.customer_id) AS buyers,
       COUNT(DISTINCT b.customer_id) FILTER (WHERE n > 1) AS returning_buyers
FROM customer_master c LEFT JOIN b ON c.customer_id = b.customer_id GROUP BY country
"""
