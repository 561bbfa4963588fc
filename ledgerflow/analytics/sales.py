"""Sales analytics over order lines.

Conventions: the completed-sales filter compares ``order_status`` exactly
(case and spaces matter); sums skip NULLs and are NULL when no value exists;
divisions use ``try_divide`` so an empty group gives NULL instead of failing.

Scale: wherever a result is keyed by something coarser than the line, lines
are aggregated first (Spark does this partially on every task), so a customer
holding a third of all lines costs a handful of rows in each shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.columns import normalized_text, wall_time
from ledgerflow.operators.joins import asof_join, join_small
from ledgerflow.operators.versions import latest_versions
from ledgerflow.operators.windows import previous_row_split, running_sum_split

COMPLETED = "Completed"
LINE_KEYS = ("order_id", "line_no")


def _as_date(value):
    if isinstance(value, str):
        return dt.date.fromisoformat(value)
    if isinstance(value, dt.datetime):
        return value.date()
    return value


def completed(lines: DataFrame, status: str = "order_status") -> DataFrame:
    return lines.where(F.col(status) == F.lit(COMPLETED))


def current_order_lines(lines: DataFrame) -> DataFrame:
    """The latest version of every (order_id, line_no) by ``updated_at``."""
    return latest_versions(lines, LINE_KEYS, ["updated_at"])


def daily_sales_summary(lines: DataFrame, sort: bool = True) -> DataFrame:
    """Completed sales per calendar day with exact distinct customers, by date."""
    out = (
        completed(lines)
        .groupBy(F.to_date("order_date").alias("sale_date"))
        .agg(
            F.count("order_id").alias("total_orders"),
            F.sum("total_amount").alias("total_revenue"),
            F.avg("total_amount").alias("avg_order_value"),
            F.count_distinct("customer_id").alias("unique_customers"),
        )
    )
    return out.orderBy("sale_date") if sort else out


def approx_daily_unique_customers(lines: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Completed sales per day with a sketch estimate of distinct customers.

    Uses the DataSketches HLL sketch: small days stay an exact list of hashed
    coupons, large days switch to ``2^lg_config_k`` registers (relative standard
    error about ``1.04 / sqrt(2^lg_config_k)``, 0.8% at the default). Sketches
    merge across tasks, so no per-day customer set is ever shuffled.
    """
    return (
        completed(lines)
        .groupBy(F.to_date("order_date").alias("sale_date"))
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k)).alias("approx_unique_customers"),
            F.count("order_id").alias("total_orders"),
        )
        .orderBy("sale_date")
    )


def product_performance(lines: DataFrame, sort: bool = True) -> DataFrame:
    """Completed lines, units, revenue and plain mean unit price per category."""
    out = (
        completed(lines)
        .groupBy("product_category")
        .agg(
            F.count("order_id").alias("total_orders"),
            F.sum("quantity").cast("long").alias("total_units_sold"),
            F.sum("total_amount").alias("total_revenue"),
            F.avg("unit_price").alias("avg_unit_price"),
        )
    )
    return out.orderBy(F.col("total_revenue").desc_nulls_last()) if sort else out


def order_value_percentiles(lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of completed line amounts per category.

    ``percentile_approx`` keeps a mergeable quantile summary per task; rank
    error is at most about ``1 / accuracy`` of the group size.
    """
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    return (
        completed(lines)
        .where(F.col("total_amount").isNotNull())
        .groupBy("product_category")
        .agg(F.count(F.lit(1)).alias("line_count"), q.alias("_q"))
        .select("product_category", "line_count",
                F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def customer_spend_since(lines: DataFrame, cutoff) -> DataFrame:
    """Spend per customer on or after ``cutoff`` (inclusive, every status), largest first."""
    cutoff = dt.datetime.combine(_as_date(cutoff), dt.time())
    return (
        lines.where(F.col("order_date") >= wall_time(cutoff))
        .groupBy("customer_id")
        .agg(F.sum("total_amount").alias("total_spent"))
        .orderBy(F.col("total_spent").desc_nulls_last())
    )


def _per_customer(lines: DataFrame) -> DataFrame:
    return lines.groupBy("customer_id").agg(
        F.sum("total_amount").alias("_sum"),
        F.count("order_id").alias("_orders"),
        F.count("total_amount").alias("_amounts"),
        F.min("order_date").alias("_first"),
        F.max("order_date").alias("_last"),
    )


def customer_lifetime_value(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Spend, line count, mean line amount and active span per customer with orders.

    Lines are reduced to one row per customer before meeting the customer
    table; a customer row that repeats counts that customer's lines again,
    exactly as joining every line to every matching customer row would.
    """
    per = _per_customer(lines.where(F.col("customer_id").isNotNull()))
    names = customers.select("customer_id", "first_name", "last_name").where(F.col("customer_id").isNotNull())
    joined = per.join(names, "customer_id", "inner")
    return joined.groupBy("customer_id", "first_name", "last_name").agg(
        F.sum("_sum").alias("lifetime_value"),
        F.sum("_orders").cast("long").alias("total_orders"),
        F.try_divide(F.max("_sum"), F.max("_amounts")).alias("avg_order_value"),
        F.min("_first").alias("first_order_date"),
        F.max("_last").alias("last_order_date"),
        F.datediff(F.to_date(F.max("_last")), F.to_date(F.min("_first"))).alias("customer_lifespan_days"),
    )


RFM_RULES = (
    # (segment, recency at most, frequency at least, value at least)
    ("Champions", 30, 5, 1000),
    ("Loyal Customers", 60, 3, 500),
    ("Potential Loyalists", 90, 2, None),
    ("At Risk", 180, None, None),
)
RFM_DEFAULT = "Lost"


def rfm_segment(recency="recency", frequency="frequency", value="lifetime_value") -> "F.Column":
    """The first RFM rule that holds; a NULL in a compared value fails that rule."""
    r, f, v = F.col(recency), F.col(frequency), F.col(value)
    expr = None
    for name, max_r, min_f, min_v in RFM_RULES:
        cond = r <= F.lit(max_r)
        if min_f is not None:
            cond = cond & (f >= F.lit(min_f))
        if min_v is not None:
            cond = cond & (v >= F.lit(min_v))
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise(RFM_DEFAULT)


def customer_rfm_segments(lines: DataFrame, as_of) -> DataFrame:
    """Recency, frequency, spend and segment per customer id (NULL id is one group)."""
    as_of = _as_date(as_of)
    per = lines.groupBy("customer_id").agg(
        F.sum("total_amount").alias("lifetime_value"),
        F.count("order_id").alias("frequency"),
        F.max("order_date").alias("_last"),
    )
    return per.select(
        "customer_id", "lifetime_value", "frequency",
        F.datediff(F.lit(as_of), F.to_date("_last")).alias("recency"),
    ).withColumn("segment", rfm_segment())


def order_metrics(current_lines: DataFrame) -> DataFrame:
    """Per order: lines, units, amount and amount per unit."""
    return current_lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").cast("long").alias("total_units"),
        F.sum("total_amount").alias("total_amount"),
    ).withColumn(
        "amount_per_unit",
        F.when(F.col("total_units") != 0, F.try_divide(F.col("total_amount"), F.col("total_units").cast("double"))),
    )


def customer_regions(customers: DataFrame, regions: DataFrame) -> DataFrame:
    """Distinct (customer_id, region, country) with countries matched ignoring case and spaces."""
    canon = regions.select(
        normalized_text("country").alias("_match"), F.col("country").alias("country"), "region"
    )
    cust = customers.where(F.col("customer_id").isNotNull()).select(
        "customer_id", normalized_text("country").alias("_match")
    )
    return join_small(cust, canon, "_match", "inner").select("customer_id", "region", "country").distinct()


def regional_analysis(
    lines: DataFrame, customers: DataFrame, regions: DataFrame
) -> DataFrame:
    """Completed orders, revenue and distinct customers per region and country, with
    each country's share of its region's revenue.

    Lines are first reduced to (customer, order) sums; the customer-to-country
    table is broadcast when its size check passes.
    """
    per_order = (
        completed(lines)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "order_id")
        .agg(F.sum("total_amount").alias("_amount"))
    )
    mapped = join_small(
        per_order, customer_regions(customers, regions), "customer_id", "inner", materialize=True
    )
    by_country = mapped.groupBy("region", "country").agg(
        F.count_distinct("order_id").alias("completed_orders"),
        F.sum("_amount").alias("revenue"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )
    region_total = F.sum("revenue").over(Window.partitionBy("region"))
    return by_country.withColumn(
        "revenue_share", F.when(region_total != 0, F.try_divide(F.col("revenue"), region_total))
    )


def seasonal_analysis(lines: DataFrame) -> DataFrame:
    """Completed orders and revenue per year and month, relative to the year's mean month."""
    monthly = (
        completed(lines)
        .groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"))
        .agg(F.count_distinct("order_id").alias("completed_orders"), F.sum("total_amount").alias("revenue"))
    )
    mean = F.avg("revenue").over(Window.partitionBy("year"))
    return monthly.withColumn("seasonal_index", F.when(mean != 0, F.try_divide(F.col("revenue"), mean)))


def top_products_per_category(
    current_lines: DataFrame, catalog: DataFrame, top: int = 5
) -> DataFrame:
    """Products ranked by completed revenue within their catalog category; ranks up to ``top``.

    Ties share a rank, so a category can return more than ``top`` rows.
    """
    revenue = (
        completed(current_lines)
        .groupBy("product_id")
        .agg(F.sum("total_amount").alias("revenue"))
        .where(F.col("revenue").isNotNull() & F.col("product_id").isNotNull())
    )
    cats = catalog.select("product_id", "category").where(F.col("category").isNotNull())
    ranked = join_small(revenue, cats, "product_id", "inner").withColumn(
        "revenue_rank", F.rank().over(Window.partitionBy("category").orderBy(F.col("revenue").desc()))
    )
    return ranked.where(F.col("revenue_rank") <= top).select("category", "product_id", "revenue", "revenue_rank")


def customer_orders(current_lines: DataFrame) -> DataFrame:
    """Distinct (customer_id, order_id, order_date) with an order amount, known customers only."""
    return (
        current_lines.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "order_id", "order_date")
        .agg(F.sum("total_amount").alias("order_amount"))
    )


def customer_order_gaps(current_lines: DataFrame) -> DataFrame:
    """Each customer's orders with the previous order and the days since it."""
    orders = customer_orders(current_lines).drop("order_amount")
    with_prev = previous_row_split(
        orders, "customer_id", ["order_date", "order_id"], ["order_id", "order_date"], F.date_trunc("day", "order_date"),
    )
    return with_prev.select(
        "customer_id", "order_id", "order_date", "previous_order_id", "previous_order_date",
        F.datediff(F.to_date("order_date"), F.to_date("previous_order_date")).alias("days_since_previous"),
    )


def customer_running_spend(current_lines: DataFrame) -> DataFrame:
    """Running total of each customer's order amounts by order date; orders on the
    same timestamp share one total."""
    orders = customer_orders(current_lines)
    return running_sum_split(
        orders, "customer_id", "order_date", "order_amount", F.date_trunc("day", "order_date"), output="running_spend",
    ).select("customer_id", "order_id", "order_date", "order_amount", "running_spend")


def order_lines_with_product(
    lines: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Every line with catalog attributes; lines without a known product drop.

    The catalog is broadcast after a size check, so the large table is never
    shuffled to meet it.
    """
    cat = catalog.select(
        "product_id", "sku", F.col("product_name").alias("catalog_name"), "category",
        F.col("price").alias("list_price"), F.col("supplier.supplier_id").alias("supplier_id"),
    )
    base = lines.select(
        "order_id", "line_no", "customer_id", "order_date", "quantity", "total_amount", "order_status", "product_id"
    )
    return join_small(base, cat, "product_id", "inner").select(
        *base.columns, *[c for c in cat.columns if c != "product_id"]
    )


def order_price_asof(current_lines: DataFrame, price_updates: DataFrame) -> DataFrame:
    """Each line with the list price in force at its order time and the gap to the charged price.

    Ties on effective time go to the latest received, then the highest update id.
    """
    prices = price_updates.where(F.col("price").isNotNull()).select(
        "product_id", "effective_at", "received_at", "update_id", "price"
    )
    lines = current_lines.select("order_id", "line_no", "product_id", "order_date", "unit_price")
    joined = asof_join(
        lines, prices, key="product_id", left_time="order_date", right_time="effective_at",
        right_values=["price"], right_order=["received_at", "update_id"],
        bucket="day", prefix="_p_",
    )
    return joined.select(
        "order_id", "line_no", "product_id", "order_date", "unit_price",
        F.col("_p_price").alias("list_price"),
        F.col("_p_effective_at").alias("list_effective_at"),
        (F.col("unit_price") - F.col("_p_price")).alias("price_gap"),
    )


def customer_order_match(customers: DataFrame, lines: DataFrame) -> DataFrame:
    """Full outer match of customer ids and per-id order totals (NULL ids are one group)."""
    known = customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct().withColumn(
        "_in", F.lit(True)
    )
    per = lines.groupBy(F.col("customer_id").alias("_oid")).agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("total_amount").alias("total_amount")
    )
    joined = known.join(per, known["customer_id"] == per["_oid"], "full")
    return joined.select(
        F.coalesce(F.col("customer_id"), F.col("_oid")).alias("customer_id"),
        F.coalesce(F.col("_in"), F.lit(False)).alias("in_master"),
        F.coalesce(F.col("_lines"), F.lit(0)).cast("long").alias("order_lines"),
        "total_amount",
    )


def customers_without_orders(customers: DataFrame, lines: DataFrame) -> DataFrame:
    """Customer rows whose id appears on no order line (NULL ids never match)."""
    ordered = lines.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    return customers.join(ordered, "customer_id", "left_anti")


def combined_daily_revenue(current_lines: DataFrame, partner_rows: DataFrame, currency: str = "USD") -> DataFrame:
    """Daily revenue and line counts by channel: direct completed orders plus partner sales
    in one currency (other currencies are left out, never converted)."""
    direct = completed(current_lines).select(
        F.to_date("order_date").alias("sale_date"), F.lit("direct").alias("channel"),
        F.col("total_amount").cast("double").alias("amount"),
    )
    partner = partner_rows.where(F.col("currency") == F.lit(currency)).select(
        "sale_date", "channel", F.col("amount").cast("double").alias("amount")
    )
    return direct.unionByName(partner).groupBy("sale_date", "channel").agg(
        F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("line_count")
    )


def sales_dashboard_data(daily: DataFrame, categories: DataFrame, regional: DataFrame) -> DataFrame:
    """Daily, category and regional figures as one ``(section, key, metric, value)`` table."""
    def long(df, section, key, metrics):
        return df.select(
            F.lit(section).alias("section"), key.alias("key"),
            F.inline(F.array(*[
                F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics
            ])),
        )

    return (
        long(daily, "daily", F.date_format("sale_date", "yyyy-MM-dd"),
             ["total_orders", "total_revenue", "avg_order_value", "unique_customers"])
        .unionByName(long(categories, "category", F.col("product_category"),
                          ["total_orders", "total_units_sold", "total_revenue", "avg_unit_price"]))
        .unionByName(long(regional, "region", F.concat_ws(" / ", "region", "country"),
                          ["completed_orders", "revenue", "unique_customers", "revenue_share"]))
    )


ORDER_RULES = (
    # (reason code, broken when)
    ("null_order_id", "order_id IS NULL"),
    ("null_customer_id", "customer_id IS NULL"),
    ("null_total_amount", "total_amount IS NULL"),
    ("quantity_range", "quantity IS NULL OR quantity < 1 OR quantity > 100"),
    ("amount_range", "total_amount IS NOT NULL AND (total_amount < 0 OR total_amount > 100000)"),
)


def order_validation(lines: DataFrame) -> DataFrame:
    """Every line with ``is_valid`` and the codes of the rules it breaks, in rule order."""
    from ledgerflow.analytics.customers import reasons

    rules = [(code, F.expr(cond)) for code, cond in ORDER_RULES]
    return lines.withColumn("reasons", reasons(rules)).select(
        *lines.columns, (F.size("reasons") == 0).alias("is_valid"), "reasons"
    )
