"""Inventory, pricing, partner files, application logs and behaviour events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import wall_time
from ledgerflow.operators.joins import join_small
from ledgerflow.operators.versions import latest_versions
from ledgerflow.operators.windows import previous_row_split

PRICE_ORDER = ["effective_at", "received_at", "update_id"]


def _as_date(value):
    if isinstance(value, str):
        return dt.date.fromisoformat(value)
    if isinstance(value, dt.datetime):
        return value.date()
    return value


# ---------------------------------------------------------------- inventory


def latest_stock(snapshots: DataFrame, as_of) -> DataFrame:
    """Per (product, warehouse): the latest snapshot on or before ``as_of``; within
    that date the latest received row (a correction wins)."""
    as_of = _as_date(as_of)
    picked = latest_versions(
        snapshots.where(F.col("snapshot_date") <= F.lit(as_of)),
        ["product_id", "warehouse"], ["snapshot_date", "received_at"],
    )
    return picked.select("product_id", "warehouse", "snapshot_date", "on_hand", "reserved")


def current_stock_position(snapshots: DataFrame, as_of) -> DataFrame:
    """Latest stock per product and warehouse with available = on hand - reserved."""
    return latest_stock(snapshots, as_of).withColumn("available", F.col("on_hand") - F.col("reserved"))


def inventory_indicators(
    current_lines: DataFrame,
    snapshots: DataFrame,
    catalog: DataFrame,
    as_of,
    period_days: int = 28,
) -> DataFrame:
    """Per catalog product: units sold per day over a trailing period, stock on hand,
    days of cover and a reorder flag when cover is below the supplier lead time."""
    as_of = _as_date(as_of)
    end = dt.datetime.combine(as_of, dt.time())
    start = end - dt.timedelta(days=period_days)
    sold = (
        current_lines.where(
            (F.col("order_status") == "Completed")
            & (F.col("order_date") >= wall_time(start)) & (F.col("order_date") < wall_time(end))
        )
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("_units"))
    )
    stock = latest_stock(snapshots, as_of).groupBy("product_id").agg(F.sum("on_hand").cast("long").alias("on_hand"))
    products = catalog.select("product_id", F.col("supplier.lead_time_days").alias("lead_time_days"))
    out = products.join(sold, "product_id", "left").join(stock, "product_id", "left")
    units = F.coalesce(F.col("_units"), F.lit(0)).cast("double") / F.lit(float(period_days))
    out = out.withColumn("units_per_day", units)
    cover = F.when(F.col("units_per_day") != 0, F.try_divide(F.col("on_hand").cast("double"), F.col("units_per_day")))
    out = out.withColumn("days_of_cover", cover)
    return out.select(
        "product_id", "units_per_day", "on_hand", "days_of_cover", "lead_time_days",
        F.coalesce(F.col("days_of_cover") < F.col("lead_time_days"), F.lit(False)).alias("reorder"),
    )


# ---------------------------------------------------------------- pricing


def winning_prices(updates: DataFrame) -> DataFrame:
    """Per product, the update in force: latest effective time, then latest received,
    then highest update id. Updates without a price are ignored, but a product that
    has no others keeps a row without values, so it stays known."""
    priced = F.col("price").isNotNull()
    values = ["effective_at", "received_at", "update_id", "price", "currency"]
    return latest_versions(updates.select("product_id", *[F.when(priced, F.col(c)).alias(c) for c in values]), ["product_id"], PRICE_ORDER)


def current_prices(winners: DataFrame, catalog: DataFrame) -> DataFrame:
    """Current price of every product in either table: the winning update, else the catalog price in USD."""
    w = winners.where(F.col("product_id").isNotNull()).select(
        "product_id", F.col("price").alias("_w_price"), F.col("currency").alias("_w_currency"),
        F.col("effective_at").alias("_w_eff"), F.col("update_id").alias("_w_id"),
    )
    out = w.join(catalog.select("product_id", F.col("price").alias("_catalog_price")), "product_id", "full")
    has = F.col("_w_id").isNotNull()
    return out.select(
        "product_id",
        F.when(has, F.col("_w_price")).otherwise(F.col("_catalog_price")).alias("price"),
        F.when(has, F.upper("_w_currency")).otherwise(F.lit("USD")).alias("currency"),
        F.when(has, F.col("_w_eff")).alias("effective_at"),
        F.when(has, F.col("_w_id")).alias("update_id"),
        F.when(has, F.lit("update")).otherwise(F.lit("catalog")).alias("price_source"),
    )


def price_change_log(updates: DataFrame) -> DataFrame:
    """Each distinct priced update in effective order with the previous price and change.

    An update that names no product has no previous price.
    """
    distinct = updates.where(F.col("price").isNotNull()).dropDuplicates(["update_id"]).select(
        "product_id", "update_id", "effective_at", "received_at", "price"
    )
    with_prev = previous_row_split(
        distinct.where(F.col("product_id").isNotNull()),
        "product_id", PRICE_ORDER, ["price"], F.date_trunc("day", "effective_at"),
    ).unionByName(distinct.where(F.col("product_id").isNull()), allowMissingColumns=True)
    change = F.when(
        F.col("previous_price") != 0,
        F.try_divide((F.col("price") - F.col("previous_price")) * F.lit(100.0), F.col("previous_price")),
    )
    return with_prev.select(
        "product_id", "update_id", "effective_at", "price", "previous_price", change.alias("change_pct")
    )


# ---------------------------------------------------------------- partner files

# Accepted text forms of landed partner fields (after trimming spaces).
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DMY_DATE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
QUANTITY = r"^[0-9]+(\.0)?\z"
AMOUNT = r"^\$?([0-9]{1,3}(,[0-9]{3})+|[0-9]+)(\.[0-9]{1,2})?\z"
SKU = r"^SKU-([0-9]+)\z"
PARTNER_SCHEMA = (
    "partner_code STRING, partner_order_ref STRING, sold_on STRING, sku STRING, quantity STRING, "
    "amount STRING, currency STRING, channel STRING, region STRING, source_file STRING"
)


def parse_partner_sales(raw: DataFrame) -> DataFrame:
    """Typed partner sales from all-text rows: exact repeats once, dates in ISO or
    day/month/year form, whole quantities, amounts with optional ``$`` and thousands
    separators. Unparseable fields become NULL and the row gets ``reject_reasons``."""
    d = raw.dropDuplicates()
    sold = F.trim("sold_on")
    qty = F.trim("quantity")
    amt = F.trim("amount")
    sale_date = (
        F.when(sold.rlike(ISO_DATE), F.try_to_date(sold, "yyyy-MM-dd"))
        .when(sold.rlike(DMY_DATE), F.try_to_date(sold, "dd/MM/yyyy"))
    )
    quantity = F.when(qty.rlike(QUANTITY), F.regexp_extract(qty, r"^([0-9]+)", 1).try_cast("int"))
    amount = F.when(amt.rlike(AMOUNT), F.regexp_replace(amt, r"[$,]", "").try_cast("decimal(18,2)"))
    sku = F.upper("sku")
    parsed = d.select(
        "partner_code", "partner_order_ref", sale_date.alias("sale_date"), sku.alias("sku"),
        F.when(sku.rlike(SKU), F.regexp_extract(sku, SKU, 1).try_cast("bigint")).alias("product_id"),
        quantity.alias("quantity"), amount.alias("amount"),
        F.upper("currency").alias("currency"), F.lower("channel").alias("channel"),
        "region", "source_file",
        F.col("sold_on").alias("_sold_on"), F.col("quantity").alias("_quantity"), F.col("amount").alias("_amount"),
    )
    return parsed.withColumn("reject_reasons", F.filter(F.array(
        F.when(F.col("sale_date").isNull(), F.lit("bad_sale_date")),
        F.when(F.col("quantity").isNull(), F.lit("bad_quantity")),
        F.when(F.col("amount").isNull(), F.lit("bad_amount")),
    ), lambda x: x.isNotNull()))


PARTNER_COLUMNS = [
    "partner_code", "partner_order_ref", "sale_date", "sku", "product_id", "quantity", "amount",
    "currency", "channel", "region", "source_file",
]


def partner_daily_summary(partner_rows: DataFrame) -> DataFrame:
    """Sales, units and amount per partner, day and currency (never converted)."""
    return partner_rows.groupBy("partner_code", "sale_date", "currency").agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum("quantity").cast("long").alias("units"),
        F.sum("amount").cast("decimal(28,2)").alias("amount"),
    )


# ---------------------------------------------------------------- application logs


def normalize_level(level="level"):
    """Trimmed, upper-cased level with WARNING read as WARN."""
    lv = F.upper(F.trim(F.col(level)))
    return F.when(lv == "WARNING", F.lit("WARN")).otherwise(lv)


def clean_app_logs(logs: DataFrame) -> DataFrame:
    """One row per log id, normalised level and the log date."""
    d = logs.dropDuplicates(["log_id"])
    return d.select(
        "log_id", "logged_at", F.to_date("logged_at").alias("log_date"), normalize_level().alias("level"),
        "service", "host", "endpoint", "status_code", "duration_ms", "request_id", "customer_id", "message",
    )


def log_error_rates(logs: DataFrame) -> DataFrame:
    """Records, errors, warnings, server errors, error rate and mean duration per service and day."""
    d = clean_app_logs(logs)
    return d.groupBy("service", "log_date").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("level") == "ERROR").alias("errors"),
        F.count_if(F.col("level") == "WARN").alias("warnings"),
        F.count_if(F.col("status_code").between(500, 599)).alias("server_errors"),
        F.avg("duration_ms").alias("mean_duration_ms"),
    ).select("service", "log_date", "records", "errors", "warnings", "server_errors",
             (F.col("errors") / F.col("records")).alias("error_rate"), "mean_duration_ms")


def log_latency_percentiles(logs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 95th and 99th percentile duration per service and day."""
    d = logs.where(F.col("duration_ms").isNotNull()).dropDuplicates(["log_id"])
    q = F.percentile_approx("duration_ms", [0.5, 0.95, 0.99], accuracy)
    return d.groupBy("service", F.to_date("logged_at").alias("log_date")).agg(
        F.count(F.lit(1)).alias("requests"), q.alias("_q")
    ).select("service", "log_date", "requests",
             F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"))


# ---------------------------------------------------------------- behaviour events

FUNNEL_STEPS = (
    ("viewed", "product_view"),
    ("carted", "add_to_cart"),
    ("checked_out", "checkout"),
    ("purchased", "purchase"),
)


def event_funnel_daily(events: DataFrame) -> DataFrame:
    """Sessions per day of their first event, and how many reached each funnel step.

    Session start and step flags are minima and maxima, which repeated
    deliveries cannot change, so no separate deduplication pass is needed.
    """
    sessions = events.groupBy("session_id").agg(
        F.min("event_time").alias("_start"),
        *[F.max((F.col("event_type") == step).cast("int")).alias(name) for name, step in FUNNEL_STEPS],
    )
    daily = sessions.groupBy(F.to_date("_start").alias("event_date")).agg(
        F.count(F.lit(1)).alias("sessions"),
        *[F.sum(name).cast("long").alias(name) for name, _ in FUNNEL_STEPS],
    )
    return daily.withColumn("conversion_rate", F.col("purchased") / F.col("sessions"))


def hour_start(ts):
    """The clock hour ``[h, h + 1 hour)`` holding a zone-less timestamp, as a zone-less timestamp."""
    c = F.col(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def event_hourly_counts(events: DataFrame) -> DataFrame:
    """Distinct events, customers and sessions per event-time hour and event type."""
    return events.groupBy(hour_start("event_time").alias("window_start"), "event_type").agg(
        F.count_distinct("event_id").alias("events"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("session_id").alias("sessions"),
    )


def enrich_events(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Trim and lower-case the device, add the event date and the catalog category."""
    cats = catalog.select("product_id", F.col("category").alias("category"))
    out = join_small(events, cats, "product_id", "left")
    return out.select(
        "event_id", "event_time", F.to_date("event_time").alias("event_date"), "received_at", "customer_id",
        "session_id", "event_type", "product_id", "category", "page",
        F.lower(F.trim("device")).alias("device"), "properties",
    )


# ---------------------------------------------------------------- sources


def freshness(sources: dict[str, tuple[DataFrame, str]], as_of, max_lag_hours: float = 24) -> DataFrame:
    """Per source: newest timestamp, its lag behind ``as_of`` in seconds and a verdict."""
    parts = []
    for name, (df, col) in sources.items():
        parts.append(df.agg(F.max(col).cast("timestamp_ntz").alias("newest")).select(F.lit(name).alias("source"), "newest"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    lag = F.timestamp_diff("SECOND", F.col("newest"), wall_time(as_of))
    return out.select(
        "source", "newest", lag.cast("long").alias("lag_seconds"),
        F.coalesce(lag <= F.lit(int(max_lag_hours * 3600)), F.lit(False)).alias("fresh"),
    )



def stock_movement(snapshots: DataFrame) -> DataFrame:
    """Change of on-hand stock between consecutive corrected snapshots of each
    product and warehouse. NULL counts give a NULL change."""
    corrected = latest_versions(snapshots, ["product_id", "warehouse", "snapshot_date"], ["received_at"]).select(
        F.struct("product_id", "warehouse").alias("_pw"), "product_id", "warehouse", "snapshot_date", "on_hand"
    )
    with_prev = previous_row_split(
        corrected, "_pw", ["snapshot_date"], ["snapshot_date", "on_hand"], F.date_trunc("day", "snapshot_date")
    )
    return with_prev.select(
        "product_id", "warehouse", "snapshot_date", "on_hand", "previous_snapshot_date", "previous_on_hand",
        (F.col("on_hand") - F.col("previous_on_hand")).alias("on_hand_change"),
    )


def inventory_turnover(current_lines: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per product and calendar month with stock counts: completed units sold in the
    month over the mean on-hand stock of that month.

    Snapshots are corrected first (the latest received row per product, warehouse
    and date). The month's mean stock adds up each warehouse's mean over the counts
    it reported that month, so a missed weekly count does not read as zero stock;
    NULL and negative counts are not valid counts and are skipped. Turnover is NULL
    when the mean is NULL or not positive. Both sides reduce to one row per
    (product, month) before they meet, so a hot product never skews the join.
    """
    corrected = latest_versions(
        snapshots.where(F.col("product_id").isNotNull()), ["product_id", "warehouse", "snapshot_date"], ["received_at"]
    )
    valid = F.when(F.col("on_hand") >= 0, F.col("on_hand"))
    per_warehouse = corrected.groupBy(
        "product_id", "warehouse", F.trunc("snapshot_date", "month").alias("month")
    ).agg(F.avg(valid).alias("_mean"))
    stock = per_warehouse.groupBy("product_id", "month").agg(F.sum("_mean").alias("avg_on_hand"))
    sold = (
        current_lines.where((F.col("order_status") == "Completed") & F.col("product_id").isNotNull())
        .groupBy("product_id", F.trunc(F.to_date("order_date"), "month").alias("month"))
        .agg(F.sum("quantity").cast("long").alias("_units"))
    )
    out = stock.join(sold, ["product_id", "month"], "left")
    units = F.coalesce(F.col("_units"), F.lit(0)).cast("long")
    return out.select(
        "product_id", "month", units.alias("units_sold"), "avg_on_hand",
        F.when(F.col("avg_on_hand") > 0, units / F.col("avg_on_hand")).alias("turnover"),
    )


def partner_sku_coverage(
    partner_rows: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Per partner and month: parsed partner sales, those whose sku names no catalog
    product (unknown form or unknown id), and their share."""
    known = catalog.select("product_id").where(F.col("product_id").isNotNull()).distinct().withColumn(
        "_known", F.lit(True)
    )
    joined = join_small(partner_rows, known, "product_id", "left")
    per = joined.groupBy("partner_code", F.trunc("sale_date", "month").alias("sale_month")).agg(
        F.count(F.lit(1)).alias("sales"), F.count_if(F.col("_known").isNull()).alias("unknown_sku_sales")
    )
    return per.withColumn("unknown_share", F.col("unknown_sku_sales") / F.col("sales"))
