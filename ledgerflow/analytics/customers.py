"""Customer master cleaning, enrichment, validation and the customer profile."""

from __future__ import annotations

import datetime as dt
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import (
    wall_time,
    customer_age,
    email_valid,
    is_premium,
    phone_standard,
    spend_segment,
)
from ledgerflow.operators.cleaning import clean
from ledgerflow.operators.components import connected_groups, links_by_shared_value

# Declared customer master schema, in file order.
CUSTOMER_SCHEMA = (
    "customer_id BIGINT, first_name STRING, last_name STRING, email STRING, phone STRING, "
    "company STRING, city STRING, country STRING, registration_date DATE, birth_date DATE, "
    "total_spent DOUBLE, is_active BOOLEAN, customer_segment STRING, name STRING, last_active DATE"
)

# Fill values and required columns of the processed-customers job.
CUSTOMER_FILL = {"phone": "Unknown", "email": "no-email@domain.com"}
CUSTOMER_REQUIRED = ["customer_id", "name"]
CUSTOMER_CASTS = {"customer_id": "bigint", "registration_date": "timestamp_ntz"}

# Last tie-breakers of the customer profile, so the chosen row never depends on input order.
PROFILE_TIE_COLUMNS = [
    "first_name", "last_name", "phone", "company", "city", "country", "registration_date", "birth_date",
    "is_active", "customer_segment",
]


def _as_date(value):
    if isinstance(value, str):
        return dt.date.fromisoformat(value)
    if isinstance(value, dt.datetime):
        return value.date()
    return value


def customer_cleaning_rules() -> dict:
    return {
        "remove_duplicates": True,
        "fill_values": dict(CUSTOMER_FILL),
        "drop_null_columns": list(CUSTOMER_REQUIRED),
        "type_conversions": dict(CUSTOMER_CASTS),
    }


def enrich_customers(df: DataFrame, as_of) -> DataFrame:
    """Add ``customer_age`` (days since birth over 365) and ``is_premium``."""
    return df.withColumns({
        "customer_age": customer_age("birth_date", _as_date(as_of)),
        "is_premium": is_premium("total_spent"),
    })


def process_customers(raw: DataFrame, as_of) -> DataFrame:
    """Deduplicate, fill phone and email, require id and name, cast, then enrich."""
    return enrich_customers(clean(raw, customer_cleaning_rules()), as_of)


def active_customers(customers: DataFrame, as_of, days: int = 90) -> DataFrame:
    from ledgerflow.operators.cleaning import filter_active_customers

    return filter_active_customers(customers, _as_date(as_of), days)


def spend_segments(customers: DataFrame) -> DataFrame:
    return customers.select("customer_id", "total_spent", spend_segment("total_spent").alias("spend_segment"))


def email_validation(customers: DataFrame) -> DataFrame:
    return customers.select("customer_id", "email", email_valid("email").alias("email_valid"))


def phone_standardization(customers: DataFrame) -> DataFrame:
    return customers.select("customer_id", "phone", phone_standard("phone").alias("phone_standard"))


def reasons(rules: list[tuple[str, Column]]) -> Column:
    """The codes of the broken rules, in rule order; an empty list when none is broken."""
    return F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(code)) for code, cond in rules]),
        lambda x: x.isNotNull(),
    )


def customer_validation(customers: DataFrame, low: float = 0.0, high: float = 50_000.0) -> DataFrame:
    """Per row: broken key, email-format and spend-range rules. NULL email and spend
    break no rule."""
    email, spent = F.col("email"), F.col("total_spent")
    rules = [
        ("null_customer_id", F.col("customer_id").isNull()),
        ("email_format", email.isNotNull() & ~email_valid(email)),
        ("spent_range", spent.isNotNull() & ~spent.between(low, high)),
    ]
    return customers.select("customer_id", "email", "total_spent").withColumn(
        "reasons", reasons(rules)
    ).select("customer_id", "email", "total_spent", (F.size("reasons") == 0).alias("is_valid"), "reasons")


def latest_profile(customers: DataFrame) -> DataFrame:
    """One row per non-NULL id: the row with the latest ``last_active`` (NULL oldest),
    ties to the larger ``total_spent`` (NULL smallest), then to a row with a name and email."""
    from ledgerflow.operators.versions import latest_versions

    order = [
        F.col("last_active").desc_nulls_last(), F.col("total_spent").desc_nulls_last(),
        # Remaining ties are free to break; prefer complete rows, then a fixed order.
        F.col("name").isNull().asc(), F.col("email").isNull().asc(),
        F.col("name").desc_nulls_last(), F.col("email").desc_nulls_last(),
        *[F.col(c).desc_nulls_last() for c in PROFILE_TIE_COLUMNS if c in customers.columns],
    ]
    return latest_versions(customers.where(F.col("customer_id").isNotNull()), ["customer_id"], order)


def customer_360(
    customers: DataFrame, lines: DataFrame, events: DataFrame, as_of, event_days: int = 30
) -> DataFrame:
    """One profile row per customer: cleaned contact data, age, spend segment,
    lifetime value, RFM segment and recent activity.

    Every input is reduced to one row per customer before the joins, so the
    joins are between distinct-key tables whatever the skew of the inputs.
    """
    from ledgerflow.analytics.sales import rfm_segment

    as_of = _as_date(as_of)
    profile = latest_profile(customers)
    orders = lines.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.sum("total_amount").alias("_ltv"),
        F.count("order_id").alias("_orders"),
        F.max("order_date").alias("_last"),
    ).withColumn("_recency", F.datediff(F.lit(as_of), F.to_date("_last")))
    orders = orders.withColumn("_rfm", rfm_segment("_recency", "_orders", "_ltv"))
    start = dt.datetime.combine(as_of - dt.timedelta(days=event_days), dt.time())
    end = dt.datetime.combine(as_of, dt.time())
    recent = (
        events.where(F.col("customer_id").isNotNull()
                     & (F.col("event_time") >= wall_time(start)) & (F.col("event_time") < wall_time(end)))
        .groupBy("customer_id")
        .agg(F.count_distinct("event_id").alias("_events"))
    )
    out = profile.join(orders, "customer_id", "left").join(recent, "customer_id", "left")
    return out.select(
        "customer_id", "name", "email",
        email_valid("email").alias("email_valid"),
        phone_standard("phone").alias("phone_standard"),
        "country",
        customer_age("birth_date", as_of).alias("customer_age"),
        spend_segment("total_spent").alias("spend_segment"),
        F.col("_ltv").alias("lifetime_value"),
        F.coalesce(F.col("_orders"), F.lit(0)).cast("long").alias("total_orders"),
        F.col("_rfm").alias("rfm_segment"),
        F.coalesce(F.col("_events"), F.lit(0)).cast("long").alias("events_30d"),
    )


def customer_value_cohorts(customers: DataFrame, lines: DataFrame) -> DataFrame:
    """Customers, buyers and lifetime value per registration month.

    Each customer id counts once, with the registration date of its profile
    row; lifetime value is the sum of its order lines (all statuses).
    """
    profile = latest_profile(customers).select(
        "customer_id", F.trunc("registration_date", "month").alias("cohort_month")
    )
    value = lines.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.sum("total_amount").alias("_ltv"), F.count(F.lit(1)).alias("_lines")
    )
    joined = profile.join(value, "customer_id", "left")
    return joined.groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count("_lines").alias("buyers"),
        F.sum("_ltv").alias("lifetime_value"),
        F.try_divide(F.sum("_ltv"), F.count("_lines").cast("double")).alias("value_per_buyer"),
    )


def identity_groups(customers: DataFrame) -> DataFrame:
    """Accounts that share a valid email address or a phone number, directly or through others.

    One row per customer id with the smallest id of its group and the group's
    size. Addresses are compared without surrounding spaces and letter case,
    phone numbers in standard form. Rows without an id are ignored.
    """
    address = F.translate(F.trim("email"), string.ascii_uppercase, string.ascii_lowercase)
    known = customers.where(F.col("customer_id").isNotNull())
    contacts = known.select(
        "customer_id",
        F.explode(F.array(F.when(email_valid(address), F.concat(F.lit("email "), address)), F.concat(F.lit("phone "), phone_standard("phone")))).alias("contact"),
    )
    groups = connected_groups(links_by_shared_value(contacts, "customer_id", "contact"))
    ids = known.select("customer_id").distinct()
    grouped = ids.join(groups.withColumnRenamed("id", "customer_id"), "customer_id", "left")
    grouped = grouped.withColumn("group_id", F.coalesce("group_id", "customer_id"))
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return grouped.join(sizes, "group_id").select("customer_id", "group_id", "group_size")
