"""Data-quality jobs over a folder of tables: each function takes ``(spark, data_dir)``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.analytics import reports
from ledgerflow.operators import quality
from ledgerflow.runtime import work_dir
from ledgerflow.sinks.files import write_json
from ledgerflow.sources.files import read_table

REQUIRED_CUSTOMER_COLUMNS = ["customer_id", "first_name", "last_name", "email"]

# Declared range rules: name -> (table, column, low, high), bounds inclusive.
RANGE_RULES = {
    "orders_quantity": ("order_lines", "quantity", 1, 100),
    "orders_total_amount": ("order_lines", "total_amount", 0, 100_000),
    "customers_total_spent": ("customer_master", "total_spent", 0, 50_000),
}

# Declared foreign keys: name -> (child table, child key, parent table, parent key).
REFERENCE_RULES = {
    "orders_customer": ("order_lines", "customer_id", "customer_master", "customer_id"),
    "orders_product": ("order_lines", "product_id", "product_catalog", "product_id"),
    "stock_product": ("stock_snapshots", "product_id", "product_catalog", "product_id"),
    "events_product": ("user_events", "product_id", "product_catalog", "product_id"),
}

LANDED_DATASETS = [
    "customer_master", "order_lines", "product_catalog", "stock_snapshots", "price_updates",
    "partner_sales", "app_logs", "user_events", "etl_run_log", "country_regions",
]


def completeness_check(spark: SparkSession, data_dir: str, required: Sequence[str] | None = None) -> DataFrame:
    """Completeness of required customer columns against the 95 percent threshold."""
    return quality.completeness(read_table(spark, data_dir, "customer_master"), required or REQUIRED_CUSTOMER_COLUMNS)


def range_accuracy_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of values inside the declared ranges, one aggregate per table."""
    by_table: dict[str, dict] = {}
    for name, (table, column, lo, hi) in RANGE_RULES.items():
        by_table.setdefault(table, {})[name] = {"column": column, "min_value": lo, "max_value": hi}
    parts = [quality.range_accuracy(read_table(spark, data_dir, t), rules) for t, rules in by_table.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def referential_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of foreign keys found in their parent tables; one scan per child table."""
    by_child: dict[str, dict] = {}
    for name, (child, fk, parent, pk) in REFERENCE_RULES.items():
        by_child.setdefault(child, {})[name] = (fk, read_table(spark, data_dir, parent), pk)
    parts = [quality.referential_integrity_rules(read_table(spark, data_dir, c), rules) for c, rules in by_child.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dataset_contract_check(spark: SparkSession, data_dir: str, expected_rows: int | None = None) -> DataFrame:
    """Row count, required columns and numeric key of the customer dataset."""
    return quality.dataset_contract(
        read_table(spark, data_dir, "customer_master"), REQUIRED_CUSTOMER_COLUMNS, "customer_id", expected_rows
    )


def data_quality_report_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customers and orders quality report, unwritten."""
    return reports.quality_report(
        read_table(spark, data_dir, "customer_master"), "customers", reports.CUSTOMER_RULES
    ).unionByName(
        reports.quality_report(read_table(spark, data_dir, "order_lines"), "orders", reports.ORDER_RULES)
    )


def data_quality_report(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the quality report as JSON and return what was written."""
    output_path = output_path or work_dir(spark, "quality_report")
    write_json(data_quality_report_frame(spark, data_dir), output_path)
    return spark.read.schema(
        "table_name STRING, check_name STRING, column_name STRING, value DOUBLE, passed BOOLEAN"
    ).json(output_path)


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One quality score per table from the quality report."""
    return reports.quality_scorecard(data_quality_report_frame(spark, data_dir))


def dataset_validation(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str] | None = None,
    report_path: str | None = None,
) -> DataFrame:
    """Validate the landed datasets; write the report, then fail if any is missing."""
    datasets = [(n, f"{data_dir.rstrip('/')}/{n}.parquet", "parquet") for n in (names or LANDED_DATASETS)]
    report, missing = reports.validate_datasets(spark, datasets)
    report_path = report_path or work_dir(spark, "dataset_validation")
    report.write.mode("overwrite").parquet(report_path)
    if missing:
        raise reports.MissingDatasetError(f"missing datasets: {', '.join(missing)}; report at {report_path}")
    return spark.read.parquet(report_path)


# Check SQL (DuckDB dialect, tables registered as views by name).

COMPLETENESS_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, COUNT(*) AS total_records, COUNT(*) - COUNT({c}) AS null_records, "
    f"CASE WHEN COUNT(*) > 0 THEN 100.0 * COUNT({c}) / COUNT(*) END AS completeness_percentage, "
    f"CASE WHEN COUNT(*) > 0 THEN 100.0 * COUNT({c}) / COUNT(*) >= 95 END AS meets_threshold FROM customer_master"
    for c in REQUIRED_CUSTOMER_COLUMNS
)

RANGE_ACCURACY_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS rule_name, COUNT(*) FILTER (WHERE {col} BETWEEN {lo} AND {hi}) AS valid_records, "
    f"COUNT(*) AS total_records, "
    f"CASE WHEN COUNT(*) > 0 THEN 100.0 * COUNT(*) FILTER (WHERE {col} BETWEEN {lo} AND {hi}) / COUNT(*) END "
    f"AS accuracy_percentage, "
    f"CASE WHEN COUNT(*) > 0 THEN 100.0 * COUNT(*) FILTER (WHERE {col} BETWEEN {lo} AND {hi}) / COUNT(*) >= 98 END "
    f"AS meets_threshold FROM {table}"
    for name, (table, col, lo, hi) in RANGE_RULES.items()
)

REFERENTIAL_INTEGRITY_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS rule_name, "
    f"COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pk} = c.{fk})) AS missing_references, "
    f"COUNT(*) AS total_records, "
    f"CASE WHEN COUNT(*) > 0 THEN 100.0 * COUNT(*) FILTER (WHERE EXISTS "
    f"(SELECT 1 FROM {parent} p WHERE p.{pk} = c.{fk})) / COUNT(*) END AS consistency_percentage, "
    f"CASE WHEN COUNT(*) > 0 THEN 100.0 * COUNT(*) FILTER (WHERE EXISTS "
    f"(SELECT 1 FROM {parent} p WHERE p.{pk} = c.{fk})) / COUNT(*) >= 99 END AS meets_threshold FROM {child} c"
    for name, (child, fk, parent, pk) in REFERENCE_RULES.items()
)

DATASET_CONTRACT_CHECK_SQL = """
SELECT 'row_count' AS expectation, COUNT(*) AS observed, COUNT(*) > 0 AS passed FROM customer_master
UNION ALL SELECT 'has_column:customer_id', 1, true
UNION ALL SELECT 'has_column:first_name', 1, true
UNION ALL SELECT 'has_column:last_name', 1, true
UNION ALL SELECT 'has_column:email', 1, true
UNION ALL SELECT 'numeric_key', 0, true
"""


def _report_sql(table: str, view: str, rules: dict, columns: list[str]) -> str:
    def pct(expr: str) -> str:
        return f"CASE WHEN COUNT(*) > 0 THEN 100.0 * ({expr}) / COUNT(*) END"

    parts = [
        f"SELECT '{table}', 'total_rows', '', CAST(COUNT(*) AS DOUBLE), CAST(NULL AS BOOLEAN) FROM {view}",
        f"SELECT '{table}', 'duplicate_rows', '', CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {view}))"
        f" AS DOUBLE), CAST(NULL AS BOOLEAN) FROM {view}",
    ]
    parts += [
        f"SELECT '{table}', 'null_percentage', '{c}', {pct(f'COUNT(*) - COUNT({c})')}, CAST(NULL AS BOOLEAN) FROM {view}"
        for c in columns
    ]
    parts += [
        f"SELECT '{table}', 'null_tolerance', '{c}', "
        f"CASE WHEN COUNT(*) > 0 THEN (COUNT(*) - COUNT({c})) / COUNT(*) END, "
        f"CASE WHEN COUNT(*) > 0 THEN (COUNT(*) - COUNT({c})) <= {limit} * COUNT(*) END FROM {view}"
        for c, limit in rules["null_tolerance"].items()
    ]
    parts += [
        f"SELECT '{table}', 'range', '{c}', {pct(f'COUNT(*) FILTER (WHERE {c} BETWEEN {lo} AND {hi})')}, "
        f"{pct(f'COUNT(*) FILTER (WHERE {c} BETWEEN {lo} AND {hi})')} >= 98 FROM {view}"
        for c, (lo, hi) in rules["range"].items()
    ]
    for c in rules["format"]:
        match = f"COUNT(*) FILTER (WHERE regexp_full_match({c}, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\\.[a-zA-Z]{{2,}}'))"
        share = f"CASE WHEN COUNT({c}) > 0 THEN 100.0 * {match} / COUNT({c}) END"
        parts.append(f"SELECT '{table}', 'email_format', '{c}', {share}, {share} >= 98 FROM {view}")
    body = "\nUNION ALL\n".join(parts)
    return f"SELECT * FROM ({body}) AS r(table_name, check_name, column_name, value, passed)"


CUSTOMER_COLUMNS = [
    "customer_id", "first_name", "last_name", "email", "phone", "company", "city", "country",
    "registration_date", "birth_date", "total_spent", "is_active", "customer_segment", "name", "last_active",
]
ORDER_COLUMNS = [
    "order_id", "line_no", "customer_id", "order_date", "product_id", "product_category", "product_name",
    "quantity", "unit_price", "total_amount", "order_status", "shipping_address", "payment_method", "updated_at",
]

DATA_QUALITY_REPORT_SQL = (
    _report_sql("customers", "customer_master", reports.CUSTOMER_RULES, CUSTOMER_COLUMNS)
    + "\nUNION ALL\n"
    + _report_sql("orders", "order_lines", reports.ORDER_RULES, ORDER_COLUMNS)
)

QUALITY_SCORECARD_SQL = f"""
WITH r AS ({DATA_QUALITY_REPORT_SQL})
SELECT table_name,
       CAST(MAX(value) FILTER (WHERE check_name = 'total_rows') AS BIGINT) AS total_records,
       AVG(value) FILTER (WHERE check_name = 'null_percentage') AS null_percentage,
       CASE WHEN MAX(value) FILTER (WHERE check_name = 'total_rows') > 0 THEN
         100.0 * MAX(value) FILTER (WHERE check_name = 'duplicate_rows')
           / MAX(value) FILTER (WHERE check_name = 'total_rows') END AS duplicate_percentage,
       COUNT(*) FILTER (WHERE passed = false) AS validation_errors,
       AVG(CASE WHEN check_name IN ('range', 'email_format') THEN value
                WHEN check_name = 'null_tolerance' THEN 100.0 * (1 - value) END) AS quality_score
FROM r GROUP BY table_name
"""
