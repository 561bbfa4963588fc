"""Flag-selected transforms feeding four outputs from customers and orders.

Flags (all default on) pick the work per output:

processed customers  ``calculate_age``, ``segment_customers``, ``standardize_phone``, ``validate_email``
order analytics      ``calculate_metrics``, ``flag_anomalies``, ``categorize_orders``, ``seasonal_analysis``
quality report       ``null_checks``, ``duplicate_detection``, ``anomaly_detection``, ``format_validation``
dashboard data       ``daily_sales``, ``customer_lifetime_value``, ``product_performance``, ``regional_analysis``

Each output is its own lazy plan written once; shared inputs are plain scans
that Spark prunes per output, so nothing is cached across outputs. The four
writes run as concurrent jobs.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.analytics import reports, sales
from ledgerflow.analytics.customers import customer_cleaning_rules
from ledgerflow.functions.columns import (
    customer_age,
    date_parts,
    email_valid,
    order_size,
    phone_standard,
    spend_segment,
)
from ledgerflow.operators.aggregates import to_long
from ledgerflow.operators.cleaning import clean
from ledgerflow.operators.quality import anomaly_counts, flag_outliers
from ledgerflow.operators.joins import join_small
from ledgerflow.plans.runner import SINK_TYPES, write_sink

FLAG_GROUPS = {
    "customer_enrichment": ["calculate_age", "segment_customers", "standardize_phone", "validate_email"],
    "order_analysis": ["calculate_metrics", "flag_anomalies", "categorize_orders", "seasonal_analysis"],
    "data_quality": ["null_checks", "duplicate_detection", "anomaly_detection", "format_validation"],
    "data_aggregation": ["daily_sales", "customer_lifetime_value", "product_performance", "regional_analysis"],
}
#: How and where, below the output folder, each output is written unless told otherwise.
OUTPUTS = {
    "processed_customers": {"type": "csv", "partition_by": ["country", "customer_segment"]},
    # Each task writes a file per month: whole lines are many, months few.
    "order_analytics": {"type": "csv", "partition_by": ["year", "month"], "rebalance": False},
    "quality_report": {"type": "json"},
    "dashboard_data": {"type": "json"},
}
ALL_FLAGS = [f for group in FLAG_GROUPS.values() for f in group]


def resolve_flags(flags: Mapping | None) -> dict[str, bool]:
    """Flat flags from ``{flag: bool}`` or ``{group: {flag: bool}}``; unknown flags are rejected."""
    out = {f: True for f in ALL_FLAGS}
    for key, value in (flags or {}).items():
        if key in FLAG_GROUPS and isinstance(value, Mapping):
            for f, on in value.items():
                if f not in FLAG_GROUPS[key]:
                    raise ValueError(f"unknown flag {key}.{f}")
                out[f] = bool(on)
        elif key in out:
            out[key] = bool(value)
        else:
            raise ValueError(f"unknown flag {key!r}")
    return out


def processed_customers(customers: DataFrame, flags: Mapping[str, bool], as_of) -> DataFrame:
    df = clean(customers, customer_cleaning_rules())
    extra = {}
    if flags["calculate_age"]:
        extra["customer_age"] = customer_age("birth_date", as_of)
    if flags["segment_customers"]:
        extra["spend_segment"] = spend_segment("total_spent")
    if flags["standardize_phone"]:
        extra["phone_standard"] = phone_standard("phone")
    if flags["validate_email"]:
        extra["email_valid"] = email_valid("email")
    return df.withColumns(extra) if extra else df


def resolve_outputs(outputs: Mapping[str, Mapping] | None, root: str) -> dict[str, dict]:
    """The sink of each output to write; None stands for all four as declared in ``OUTPUTS``."""
    sinks = {}
    for name, changes in (OUTPUTS if outputs is None else outputs).items():
        if name not in OUTPUTS:
            raise ValueError(f"unknown output {name!r}")
        sinks[name] = {"path": f"{root}/{name}"} | OUTPUTS[name] | dict(changes)
        if sinks[name]["type"] not in SINK_TYPES:
            raise ValueError(f"unknown output type {sinks[name]['type']!r}")
    return sinks


def order_analytics(lines: DataFrame, flags: Mapping[str, bool], k: float = 3.0, catalog: DataFrame | None = None) -> DataFrame:
    def with_catalog(rows: DataFrame) -> DataFrame:
        if catalog is None:
            return rows
        return join_small(rows, catalog.select("product_id", F.col("category").alias("catalog_category")), "product_id", "left")

    # Whole lines are shuffled once, by order, which serves their latest versions and the join
    # with the metrics. The metrics, the seasonal index and the spread per category need few
    # columns: those are computed apart, once, and kept in the shared checkpoint folder.
    current = sales.current_order_lines(lines.repartition("order_id"))
    figures = current.select(
        "order_id", "order_date", "order_status", "product_id", "product_category", "quantity", "total_amount"
    ).checkpoint(eager=True)
    df = with_catalog(current.select("*", *[c.alias(n) for n, c in date_parts("order_date", ("year", "month")).items()]))
    if flags["categorize_orders"]:
        df = df.withColumn("order_size", order_size("total_amount"))
    if flags["flag_anomalies"]:
        df = flag_outliers(df, "product_category", "total_amount", k, spread_of=with_catalog(figures)).drop("group_mean", "group_stddev")
    if flags["calculate_metrics"]:
        metrics = sales.order_metrics(figures).select(
            "order_id", F.col("line_count").alias("order_line_count"),
            F.col("total_units").alias("order_units"), F.col("total_amount").alias("order_amount"),
            F.col("amount_per_unit").alias("order_amount_per_unit"),
        )
        # Both sides are dealt by order_id; the per-order side is already one row per key.
        df = df.join(metrics, "order_id", "left")
    if flags["seasonal_analysis"]:
        season = sales.seasonal_analysis(figures).select("year", "month", "seasonal_index")
        # One row per calendar month of the data (twelve per year), so the broadcast
        # grows with the date span and never with the number of lines.
        df = df.join(F.broadcast(season), ["year", "month"], "left")
    return df


def quality_rows(customers: DataFrame, lines: DataFrame, flags: Mapping[str, bool]) -> DataFrame:
    report = reports.quality_report(customers, "customers", reports.CUSTOMER_RULES).unionByName(
        reports.quality_report(lines, "orders", reports.ORDER_RULES)
    )
    keep = ["total_rows"]
    if flags["null_checks"]:
        keep += ["null_percentage", "null_tolerance"]
    if flags["duplicate_detection"]:
        keep.append("duplicate_rows")
    if flags["format_validation"]:
        keep += ["email_format", "range"]
    report = report.where(F.col("check_name").isin(keep))
    if flags["anomaly_detection"]:
        counts = anomaly_counts(flag_outliers(lines, "product_category", "total_amount"), "product_category")
        report = report.unionByName(counts.select(
            F.lit("orders").alias("table_name"), F.lit("anomalies").alias("check_name"),
            F.coalesce(F.col("product_category"), F.lit("")).alias("column_name"),
            F.col("anomalies").cast("double").alias("value"), F.lit(None).cast("boolean").alias("passed"),
        ))
    return report


def dashboard_rows(lines: DataFrame, customers: DataFrame, regions: DataFrame, flags: Mapping[str, bool]) -> DataFrame:
    parts = []
    if flags["daily_sales"]:
        d = sales.daily_sales_summary(lines, sort=False)
        parts.append(to_long(d.withColumn("key", F.date_format("sale_date", "yyyy-MM-dd")).drop("sale_date"),
                             ["key"], ["total_orders", "total_revenue", "avg_order_value", "unique_customers"])
                     .withColumn("section", F.lit("daily")))
    if flags["product_performance"]:
        p = sales.product_performance(lines, sort=False).withColumnRenamed("product_category", "key")
        parts.append(to_long(p, ["key"], ["total_orders", "total_units_sold", "total_revenue", "avg_unit_price"])
                     .withColumn("section", F.lit("category")))
    if flags["regional_analysis"]:
        r = sales.regional_analysis(lines, customers, regions).withColumn("key", F.concat_ws(" / ", "region", "country"))
        parts.append(to_long(r.drop("region", "country"), ["key"],
                             ["completed_orders", "revenue", "unique_customers", "revenue_share"])
                     .withColumn("section", F.lit("region")))
    if flags["customer_lifetime_value"]:
        c = sales.customer_lifetime_value(lines, customers).groupBy().agg(
            F.count(F.lit(1)).alias("customers"), F.sum("lifetime_value").alias("lifetime_value"),
            F.avg("lifetime_value").alias("mean_lifetime_value"),
        ).withColumn("key", F.lit("all"))
        parts.append(to_long(c, ["key"], ["customers", "lifetime_value", "mean_lifetime_value"])
                     .withColumn("section", F.lit("customer_value")))
    if not parts:
        return lines.sparkSession.createDataFrame([], "section string, key string, metric string, value double")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("section", "key", "metric", "value")


def run_multi_output(
    spark: SparkSession,
    customers: DataFrame,
    lines: DataFrame,
    regions: DataFrame,
    output_root: str,
    flags: Mapping | None = None,
    as_of="2025-01-01",
    catalog: DataFrame | None = None,
    outputs: Mapping[str, Mapping] | None = None,
) -> dict[str, str]:
    """Write the outputs and return their paths.

    ``outputs`` names those to write with what differs from ``OUTPUTS``, such as
    ``{"quality_report": {"type": "parquet", "path": "/reports/quality"}}``; by default all
    four go under ``output_root``. With ``catalog`` order lines get their catalog category.
    """
    import datetime as dt

    f = resolve_flags(flags)
    as_of = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    sinks = resolve_outputs(outputs, output_root)
    frames = {
        "processed_customers": lambda: processed_customers(customers, f, as_of),
        "order_analytics": lambda: order_analytics(lines, f, catalog=catalog),
        "quality_report": lambda: quality_rows(customers, lines, f),
        "dashboard_data": lambda: dashboard_rows(lines, customers, regions, f),
    }

    def write(name: str) -> None:
        write_sink(frames[name](), sinks[name])

    # The outputs share no intermediate result, so their jobs are submitted together
    # and the scheduler interleaves their tasks instead of idling between writes.
    # Any failed write is raised here after the others finish.
    with ThreadPoolExecutor(max_workers=len(OUTPUTS)) as pool:
        for done in [pool.submit(write, name) for name in sinks]:
            done.result()
    return {name: sink["path"] for name, sink in sinks.items()}
