"""Named SQL transforms over named datasets.

Queries are grouped by subject and take named parameters (``:as_of``), which
Spark binds as literals, so no value is ever spliced into SQL text. Datasets
are registered as temporary views under their names before a query runs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.sources.files import register_catalog

NAMED_QUERIES: dict[str, dict[str, str]] = {
    "customers": {
        # Per country of the customer profiles: customers, those who bought before a date, and those who came back in another month.
        "returning_by_country": """
            WITH buyers AS (
                SELECT customer_id, COUNT(DISTINCT YEAR(order_date) * 12 + MONTH(order_date)) AS months
                FROM order_lines
                WHERE order_date < :as_of
                GROUP BY customer_id
            )
            SELECT country,
                   COUNT(DISTINCT p.customer_id) AS customers,
                   COUNT(DISTINCT b.customer_id) AS buyers,
                   COUNT(DISTINCT IF(b.months > 1, b.customer_id, NULL)) AS returning_buyers
            FROM customer_master p LEFT JOIN buyers b ON p.customer_id = b.customer_id
            GROUP BY country
        """,
    },
    "orders": {
        # How each month's turnover before a date splits over payment methods.
        "payment_mix": """
            WITH paid AS (
                SELECT YEAR(order_date) AS year, MONTH(order_date) AS month, payment_method, SUM(total_amount) AS turnover
                FROM order_lines
                WHERE order_date < :as_of
                GROUP BY ALL
            )
            SELECT *, turnover / SUM(turnover) OVER (PARTITION BY year, month) AS share
            FROM paid
            ORDER BY year, month, payment_method
        """,
    },
}


def _bind(args: Mapping | None) -> dict | None:
    if not args:
        return None
    out = {}
    for k, v in args.items():
        out[k] = dt.date.fromisoformat(v) if isinstance(v, str) and len(v) == 10 and v[4] == "-" else v
    return out


def run_named_sql(
    spark: SparkSession,
    datasets: Mapping[str, Mapping],
    query: str,
    args: Mapping | None = None,
    queries: Mapping[str, Mapping[str, str]] = NAMED_QUERIES,
) -> DataFrame:
    """Register ``datasets`` as views and run ``group.name`` from ``queries`` with ``args``."""
    group, _, name = query.partition(".")
    if group not in queries or name not in queries[group]:
        raise KeyError(f"unknown named query {query!r}")
    register_catalog(spark, datasets)
    return spark.sql(queries[group][name], args=_bind(args))
