"""Ingest landed files: partner CSV drops, the product JSON feed and JSON-lines logs.

Each reader uses a declared schema, so no inference pass runs over the files,
and writes Parquet for downstream jobs.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.analytics.operations import PARTNER_COLUMNS, PARTNER_SCHEMA, clean_app_logs, parse_partner_sales
from ledgerflow.sinks.files import write_parquet
from ledgerflow.sources.files import read_csv, read_json

PRODUCT_FEED_SCHEMA = (
    "product_id BIGINT, sku STRING, product_name STRING, category STRING, price DOUBLE, stock_quantity INT, "
    "supplier STRUCT<supplier_id: BIGINT, name: STRING, country: STRING, lead_time_days: INT>, "
    "tags ARRAY<STRING>, is_active BOOLEAN, description STRING, updated_at TIMESTAMP_NTZ"
)
APP_LOG_SCHEMA = (
    "log_id BIGINT, logged_at TIMESTAMP_NTZ, level STRING, service STRING, host STRING, endpoint STRING, "
    "status_code INT, duration_ms DOUBLE, request_id STRING, customer_id BIGINT, message STRING"
)
JSON_TIME_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}

# Marker for NULL in landed partner files (the landing format writes it for missing values).
PARTNER_NULL_MARKER = "\\N"


def read_partner_files(spark: SparkSession, landing_pattern: str, null_marker: str = PARTNER_NULL_MARKER) -> DataFrame:
    """Every landed partner file matching the pattern, all fields as text.

    Spaces are data here (quantities arrive padded), so nothing is trimmed on read.
    """
    return read_csv(
        spark, landing_pattern, PARTNER_SCHEMA, header=True, multiLine=True, nullValue=null_marker,
        emptyValue="", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, escape='"',
    )


def ingest_partner_sales(
    spark: SparkSession,
    landing_pattern: str,
    output_path: str,
    quarantine_path: str,
    null_marker: str = PARTNER_NULL_MARKER,
) -> DataFrame:
    """Parse landed partner sales, drop reloaded repeats, quarantine unparseable rows.

    The parsed rows are persisted once and written twice (clean rows and the
    quarantine with its reasons), so the files are read a single time.
    """
    parsed = parse_partner_sales(read_partner_files(spark, landing_pattern, null_marker))
    parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        clean = parsed.where(F.size("reject_reasons") == 0).select(*PARTNER_COLUMNS)
        rejected = parsed.where(F.size("reject_reasons") > 0).select(
            "partner_code", "partner_order_ref", F.col("_sold_on").alias("sold_on"), "sku",
            F.col("_quantity").alias("quantity"), F.col("_amount").alias("amount"), "currency", "channel",
            "region", "source_file", "reject_reasons",
        )
        write_parquet(clean, output_path)
        write_parquet(rejected, quarantine_path)
    finally:
        parsed.unpersist()
    return spark.read.parquet(output_path)


def flatten_catalog(feed: DataFrame) -> DataFrame:
    """Replace the supplier structure with four flat columns; tags keep their order."""
    return feed.select(
        "product_id", "sku", "product_name", "category", "price", "stock_quantity",
        F.col("supplier.supplier_id").alias("supplier_id"),
        F.col("supplier.name").alias("supplier_name"),
        F.col("supplier.country").alias("supplier_country"),
        F.col("supplier.lead_time_days").alias("lead_time_days"),
        "tags", "is_active", "description", "updated_at",
    )


def ingest_product_catalog(spark: SparkSession, feed_path: str, output_path: str) -> DataFrame:
    """Read the whole-file JSON feed (top-level array), flatten it, overwrite the snapshot."""
    feed = read_json(spark, feed_path, PRODUCT_FEED_SCHEMA, multiline=True, **JSON_TIME_OPTIONS)
    write_parquet(flatten_catalog(feed), output_path)
    return spark.read.parquet(output_path)


def ingest_app_logs(spark: SparkSession, logs_path: str, output_path: str) -> DataFrame:
    """Read JSON-lines logs, keep each log id once, normalise levels, write by day."""
    logs = read_json(spark, logs_path, APP_LOG_SCHEMA, multiline=False, **JSON_TIME_OPTIONS)
    cleaned = clean_app_logs(logs)
    write_parquet(cleaned, output_path, partition_by=["log_date"])
    return spark.read.parquet(output_path).select(*cleaned.columns)
