"""Quality report, scorecard and dataset validation built from one pass per table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ledgerflow.functions.columns import EMAIL_PATTERN
from ledgerflow.operators.quality import ACCURACY_THRESHOLD, grouped_profile

# Declared rules per table: NULL tolerances (fractions), inclusive ranges and formats.
CUSTOMER_RULES = {
    "null_tolerance": {"customer_id": 0.0, "first_name": 0.05, "last_name": 0.05, "email": 0.1},
    "range": {"total_spent": (0, 50_000)},
    "format": {"email": EMAIL_PATTERN},
}
ORDER_RULES = {
    "null_tolerance": {"order_id": 0.0, "customer_id": 0.0, "total_amount": 0.0},
    "range": {"quantity": (1, 100), "total_amount": (0, 100_000)},
    "format": {},
}

REPORT_COLUMNS = ["table_name", "check_name", "column_name", "value", "passed"]


def _row(check: str, column: str, value: Column, passed: Column | None = None) -> Column:
    return F.struct(
        F.lit(check).alias("check_name"), F.lit(column).alias("column_name"),
        value.cast("double").alias("value"),
        (passed if passed is not None else F.lit(None)).cast("boolean").alias("passed"),
    )


def quality_report(df: DataFrame, table_name: str, rules: Mapping, threshold: float = ACCURACY_THRESHOLD) -> DataFrame:
    """Counts, duplicates, NULL shares, tolerances, ranges and formats of one table.

    Equal rows are first merged with their number; every check is then a sum over
    those groups, so the whole report costs one scan and one shuffle of row
    fingerprints and check outcomes.
    """
    cols = df.columns
    ranges = list(rules.get("range", {}).items())
    formats = list(rules.get("format", {}).items())
    checks = {f"_null{i}": F.col(c).isNull() for i, c in enumerate(cols)}
    checks |= {f"_in{i}": F.col(c).between(lo, hi) for i, (c, (lo, hi)) in enumerate(ranges)}
    checks |= {f"_fmtn{i}": F.col(c).isNotNull() for i, (c, _) in enumerate(formats)}
    checks |= {f"_fmtm{i}": F.col(c).rlike(p) for i, (c, p) in enumerate(formats)}
    n = F.col("_n")
    wide = grouped_profile(df, checks).agg(
        F.sum(n).alias("_rows"), F.count(F.lit(1)).alias("_distinct"),
        *[F.sum(F.when(F.col(name), n).otherwise(0)).alias(name) for name in checks],
    )

    rows_ = F.coalesce(F.col("_rows"), F.lit(0))
    total = rows_.cast("double")

    def pct(x):
        return F.try_divide(F.coalesce(x, F.lit(0)).cast("double") * 100.0, total)

    entries = [
        _row("total_rows", "", rows_),
        _row("duplicate_rows", "", rows_ - F.col("_distinct")),
    ]
    entries += [_row("null_percentage", c, pct(F.col(f"_null{i}"))) for i, c in enumerate(cols)]
    idx = {c: i for i, c in enumerate(cols)}
    for c, limit in rules.get("null_tolerance", {}).items():
        nulls = F.coalesce(F.col(f"_null{idx[c]}"), F.lit(0))
        entries.append(_row(
            "null_tolerance", c, F.try_divide(nulls.cast("double"), total),
            F.when(rows_ > 0, nulls.cast("decimal(38,6)") <= F.lit(limit).cast("decimal(38,6)") * rows_),
        ))
    for i, (c, _) in enumerate(ranges):
        v = pct(F.col(f"_in{i}"))
        entries.append(_row("range", c, v, v >= F.lit(threshold)))
    for i, (c, _) in enumerate(formats):
        v = F.try_divide(F.col(f"_fmtm{i}").cast("double") * 100.0, F.col(f"_fmtn{i}").cast("double"))
        entries.append(_row("email_format" if c == "email" else "format", c, v, v >= F.lit(threshold)))
    return wide.select(F.inline(F.array(*entries))).select(F.lit(table_name).alias("table_name"), "*")


def quality_scorecard(report: DataFrame) -> DataFrame:
    """One score per table from its report rows.

    quality_score is the mean of range and format percentages together with
    ``100 x (1 - NULL fraction)`` for each NULL-tolerance row.
    """
    check = F.col("check_name")
    scored = F.when(check.isin("range", "email_format", "format"), F.col("value")).when(
        check == "null_tolerance", F.lit(100.0) * (F.lit(1.0) - F.col("value"))
    )
    per = report.groupBy("table_name").agg(
        F.max(F.when(check == "total_rows", F.col("value"))).alias("_total"),
        F.max(F.when(check == "duplicate_rows", F.col("value"))).alias("_dups"),
        F.avg(F.when(check == "null_percentage", F.col("value"))).alias("null_percentage"),
        F.count_if(F.col("passed") == F.lit(False)).alias("validation_errors"),
        F.avg(scored).alias("quality_score"),
    )
    return per.select(
        "table_name", F.col("_total").cast("long").alias("total_records"), "null_percentage",
        F.try_divide(F.col("_dups") * 100.0, F.col("_total")).alias("duplicate_percentage"),
        "validation_errors", "quality_score",
    )


VALIDATION_SCHEMA = (
    "dataset STRING, present BOOLEAN, total_rows BIGINT, total_columns INT, column_name STRING, "
    "null_count BIGINT, size_bytes BIGINT"
)


class MissingDatasetError(RuntimeError):
    """A listed dataset has no data; raised after the validation report is written."""


def _read_dataset(spark: SparkSession, path: str, fmt: str) -> DataFrame | None:
    """The dataset, or None where there is nothing to read or no row in it."""
    try:
        df = spark.read.format(fmt).load(path)
    except AnalysisException:
        return None
    return None if df.isEmpty() else df


def validate_datasets(spark: SparkSession, datasets: Sequence[tuple[str, str, str]]) -> tuple[DataFrame, list[str]]:
    """Presence, rows, columns, NULLs per column and stored bytes for every dataset.

    ``datasets`` holds ``(name, path, format)``. Each present dataset costs one
    aggregate over its rows and one over its files' metadata.
    """
    parts, missing = [], []
    for name, path, fmt in datasets:
        df = _read_dataset(spark, path, fmt)
        if df is None:
            missing.append(name)
            parts.append(spark.createDataFrame([(name, False, None, None, None, None, None)], VALIDATION_SCHEMA))
            continue
        cols = df.columns
        stats = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)],
        )
        size = (
            df.select(F.col("_metadata.file_path").alias("_f"), F.col("_metadata.file_size").alias("_s"))
            .groupBy("_f").agg(F.max("_s").alias("_s"))
            .agg(F.sum("_s").cast("long").alias("size_bytes"))
        )
        rows = F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").cast("long").alias("null_count"))
            for i, c in enumerate(cols)
        ])
        parts.append(
            stats.crossJoin(size).select(
                F.lit(name).alias("dataset"), F.lit(True).alias("present"),
                F.col("_rows").cast("long").alias("total_rows"), F.lit(len(cols)).alias("total_columns"),
                F.inline(rows), "size_bytes",
            ).select("dataset", "present", "total_rows", "total_columns", "column_name", "null_count", "size_bytes")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out, missing
