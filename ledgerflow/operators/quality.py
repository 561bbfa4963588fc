"""Data-quality checks as DataFrames.

Every check of one table is folded into a single aggregate, so a table is
scanned once however many columns and rules are checked (a per-column loop of
actions would scan it N + 2 times). Percentages are unrounded doubles; an empty
table gives zero counts and NULL percentages and verdicts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import EMAIL_PATTERN
from ledgerflow.operators.fingerprints import HALVES, with_fingerprint

COMPLETENESS_THRESHOLD = 95.0
ACCURACY_THRESHOLD = 98.0
CONSISTENCY_THRESHOLD = 99.0

# Text that reads as a whole number: optional sign, digits, optional ".0...".
WHOLE_NUMBER = r"^\s*[+-]?[0-9]+(\.0*)?\s*\z"


def _pct(part: Column, total: Column) -> Column:
    return F.try_divide(part.cast("double") * F.lit(100.0), total.cast("double"))


def _verdict(pct: Column, threshold: float) -> Column:
    return pct >= F.lit(float(threshold))


def _long_rows(df: DataFrame, rows: Sequence[Column]) -> DataFrame:
    """Turn one wide aggregate row into one row per struct in ``rows``."""
    return df.select(F.inline(F.array(*rows)))


def grouped_profile(df: DataFrame, checks: Mapping[str, Column] | None = None) -> DataFrame:
    """Equal rows as one, with their number ``_n`` and the boolean ``checks`` of the row.

    Rows are told apart by their fingerprints, where NULL equals NULL, so only
    those and the outcomes of the checks are shuffled, after each task has
    merged its repeats.
    """
    checks = checks or {}
    rows = with_fingerprint(df, *[F.coalesce(c, F.lit(False)).alias(name) for name, c in checks.items()])
    return rows.groupBy(*HALVES, *checks).agg(F.count(F.lit(1)).alias("_n"))


def table_profile(df: DataFrame, table_name: str) -> DataFrame:
    """``table_name, total_rows, total_columns, duplicate_rows`` in one pass."""
    g = grouped_profile(df)
    return g.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("total_rows"),
        F.count(F.lit(1)).alias("_distinct"),
    ).select(
        F.lit(table_name).alias("table_name"),
        "total_rows",
        F.lit(len(df.columns)).alias("total_columns"),
        (F.col("total_rows") - F.col("_distinct")).cast("long").alias("duplicate_rows"),
    )


def null_profile(df: DataFrame, table_name: str | None = None) -> DataFrame:
    """Per column ``null_count`` and ``null_percentage`` (2 decimals, half up).

    NaN and empty strings are values, not NULL. One aggregate for all columns.
    """
    cols = df.columns
    agg = df.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)],
    )
    rows = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"),
                 F.col("_total").alias("total_rows"))
        for i, c in enumerate(cols)
    ]
    out = _long_rows(agg, rows)
    # Round half up in integers so the percentage never depends on binary fractions.
    pct = F.try_divide(F.col("null_count") * 20000 + F.col("total_rows"), F.col("total_rows") * 2)
    out = out.withColumn("null_percentage", F.floor(pct).cast("double") / 100.0)
    if table_name is not None:
        out = out.select(F.lit(table_name).alias("table_name"), "*")
    return out


def completeness(df: DataFrame, required: Sequence[str], threshold: float = COMPLETENESS_THRESHOLD) -> DataFrame:
    """Per required column: total, NULL count, completeness percentage and verdict."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"unknown required columns {missing}")
    agg = df.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(required)],
    )
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("_total").alias("total_records"),
            F.col(f"_n{i}").alias("null_records"),
        )
        for i, c in enumerate(required)
    ]
    out = _long_rows(agg, rows)
    pct = _pct(F.col("total_records") - F.col("null_records"), F.col("total_records"))
    return out.select(
        "column_name", "total_records", "null_records",
        pct.alias("completeness_percentage"), _verdict(pct, threshold).alias("meets_threshold"),
    )


def range_accuracy(df: DataFrame, rules: Mapping[str, Mapping], threshold: float = ACCURACY_THRESHOLD) -> DataFrame:
    """Per rule ``{name: {column, min_value, max_value}}``: values inside inclusive bounds.

    NULL counts as invalid.
    """
    names = list(rules)
    agg = df.agg(
        F.count(F.lit(1)).alias("_total"),
        *[
            F.count_if(F.col(r["column"]).between(r["min_value"], r["max_value"])).alias(f"_v{i}")
            for i, r in enumerate(rules.values())
        ],
    )
    rows = [
        F.struct(F.lit(n).alias("rule_name"), F.col(f"_v{i}").alias("valid_records"),
                 F.col("_total").alias("total_records"))
        for i, n in enumerate(names)
    ]
    out = _long_rows(agg, rows)
    pct = _pct(F.col("valid_records"), F.col("total_records"))
    return out.select(
        "rule_name", "valid_records", "total_records",
        pct.alias("accuracy_percentage"), _verdict(pct, threshold).alias("meets_threshold"),
    )


def range_violations(df: DataFrame, column: str, low, high) -> DataFrame:
    """Rows whose value is outside ``[low, high]``; NULL (and NaN) rows are not returned."""
    c = F.col(column)
    outside = (c < F.lit(low)) | (c > F.lit(high))
    if dict(df.dtypes)[column] in ("double", "float"):
        outside = outside & ~F.isnan(c)
    return df.where(outside)


def referential_integrity(
    child: DataFrame,
    parent: DataFrame,
    foreign_key: str,
    primary_key: str,
    rule_name: str,
    threshold: float = CONSISTENCY_THRESHOLD,
) -> DataFrame:
    """Child rows whose key is NULL or absent from the parent, as one report row."""
    return referential_integrity_rules(child, {rule_name: (foreign_key, parent, primary_key)}, threshold)


def referential_integrity_rules(
    child: DataFrame,
    rules: Mapping[str, tuple],
    threshold: float = CONSISTENCY_THRESHOLD,
) -> DataFrame:
    """Several foreign-key rules of one child table, ``{name: (foreign_key, parent, primary_key)}``,
    in one scan of the child.

    Each child row becomes one ``(rule, key)`` row per rule, reduced to one row
    per distinct key with its count before the shuffle, so a key holding a
    third of the rows costs one row per task; the join is then between
    distinct-key tables.
    """
    names = list(rules)
    integral = {"tinyint", "smallint", "int", "bigint"}
    types = dict(child.dtypes)
    key_type = "bigint" if all(types[fk] in integral for fk, _, _ in rules.values()) else "string"
    pairs = F.array(*[
        F.struct(F.lit(name).alias("_rule"), F.col(fk).cast(key_type).alias("_key"))
        for name, (fk, _, _) in rules.items()
    ])
    counts = child.select(F.inline(pairs)).groupBy("_rule", "_key").agg(F.count(F.lit(1)).alias("_n"))
    parents = None
    for name, (_, parent, pk) in rules.items():
        keys = parent.select(F.lit(name).alias("_rule"), F.col(pk).cast(key_type).alias("_key")).where(
            F.col("_key").isNotNull()
        )
        parents = keys if parents is None else parents.unionByName(keys)
    marked = counts.join(parents.distinct().withColumn("_hit", F.lit(True)), ["_rule", "_key"], "left")
    per_rule = marked.groupBy("_rule").agg(
        F.sum("_n").cast("long").alias("total_records"),
        F.coalesce(F.sum(F.when(F.col("_hit").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias(
            "missing_references"
        ),
    )
    # Rules over an empty child still get a row.
    all_rules = child.sparkSession.createDataFrame([(n,) for n in names], "_rule string")
    out = all_rules.join(per_rule, "_rule", "left").select(
        F.col("_rule").alias("rule_name"),
        F.coalesce(F.col("missing_references"), F.lit(0)).cast("long").alias("missing_references"),
        F.coalesce(F.col("total_records"), F.lit(0)).cast("long").alias("total_records"),
    )
    pct = _pct(F.col("total_records") - F.col("missing_references"), F.col("total_records"))
    return out.select(
        "rule_name", "missing_references", "total_records",
        pct.alias("consistency_percentage"), _verdict(pct, threshold).alias("meets_threshold"),
    )


def format_check(df: DataFrame, column: str, pattern: str = EMAIL_PATTERN) -> DataFrame:
    """Matching share of non-NULL values; NULLs are left to the NULL checks."""
    agg = df.agg(
        F.count(column).alias("checked"),
        F.count_if(F.col(column).rlike(pattern)).alias("matching"),
    )
    pct = _pct(F.col("matching"), F.col("checked"))
    return agg.select(F.lit(column).alias("column_name"), "checked", "matching", pct.alias("match_percentage"))


def format_checks(df: DataFrame, patterns: Mapping[str, str], threshold: float = ACCURACY_THRESHOLD) -> DataFrame:
    """Per column the share of non-NULL values that match its pattern, and the verdict; one aggregate for all."""
    columns = list(patterns)
    agg = df.agg(
        *[F.count(c).alias(f"_c{i}") for i, c in enumerate(columns)],
        *[F.count_if(F.col(c).rlike(patterns[c])).alias(f"_m{i}") for i, c in enumerate(columns)],
    )
    rows = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"_c{i}").alias("checked"), F.col(f"_m{i}").alias("matching"))
        for i, c in enumerate(columns)
    ]
    pct = _pct(F.col("matching"), F.col("checked"))
    return _long_rows(agg, rows).select("*", pct.alias("match_percentage"), _verdict(pct, threshold).alias("meets_threshold"))


def null_tolerance(df: DataFrame, limits: Mapping[str, float]) -> DataFrame:
    """Per column the NULL share and whether it is at most its limit, a fraction."""
    agg = df.agg(F.count(F.lit(1)).alias("_total"), *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(limits)])
    nulls = {c: F.col(f"_n{i}") for i, c in enumerate(limits)}
    return _long_rows(agg, null_tolerance_rows(F.col("_total"), nulls, limits))


def dataset_contract(
    df: DataFrame,
    required: Sequence[str],
    key: str,
    expected_rows: int | None = None,
) -> DataFrame:
    """One row per expectation: row count, each required column, a numeric key.

    ``row_count`` passes at exactly ``expected_rows`` when given, else when the
    table has rows. ``numeric_key`` counts non-NULL keys that are not whole numbers.
    """
    present = set(df.columns)
    if key in present:
        kind = dict(df.dtypes)[key]
        c = F.col(key)
        if kind in ("tinyint", "smallint", "int", "bigint"):
            not_whole = F.lit(False)
        elif kind in ("float", "double") or kind.startswith("decimal"):
            not_whole = F.isnan(c.cast("double")) | (c != F.floor(c))
        else:
            not_whole = ~c.cast("string").rlike(WHOLE_NUMBER)
        bad_key = F.count_if(c.isNotNull() & not_whole)
    else:
        bad_key = F.lit(None).cast("long")
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), bad_key.alias("_bad"))
    row_ok = (F.col("_rows") == F.lit(expected_rows)) if expected_rows is not None else (F.col("_rows") > 0)
    rows = [F.struct(F.lit("row_count").alias("expectation"), F.col("_rows").cast("long").alias("observed"),
                     row_ok.alias("passed"))]
    for c in required:
        ok = c in present
        rows.append(F.struct(F.lit(f"has_column:{c}").alias("expectation"), F.lit(int(ok)).cast("long").alias("observed"),
                             F.lit(ok).alias("passed")))
    rows.append(F.struct(F.lit("numeric_key").alias("expectation"), F.col("_bad").cast("long").alias("observed"),
                         F.coalesce(F.col("_bad") == 0, F.lit(False)).alias("passed")))
    return _long_rows(agg, rows)


def null_tolerance_rows(total: Column, nulls: Mapping[str, Column], limits: Mapping[str, float]) -> list[Column]:
    """Structs ``(column_name, value, passed)`` for NULL-share limits given as fractions."""
    out = []
    for c, limit in limits.items():
        n = nulls[c]
        out.append(F.struct(
            F.lit(c).alias("column_name"),
            F.try_divide(n.cast("double"), total.cast("double")).alias("value"),
            F.when(total > 0, n.cast("decimal(38,6)") <= F.lit(limit).cast("decimal(38,6)") * total).alias("passed"),
        ))
    return out


def flag_outliers(
    df: DataFrame,
    group: str,
    value: str,
    k: float = 3.0,
    spread_of: DataFrame | None = None,
) -> DataFrame:
    """Add group mean, sample standard deviation and ``is_anomaly`` (more than ``k``
    deviations away). No spread (fewer than two values, or all equal) means no flag.

    The statistics are a partial aggregate (one row per group per task) joined
    back, never a window over the whole group. ``spread_of`` may hold the same
    groups and values as ``df`` where those are cheaper to read.
    """
    from ledgerflow.operators.joins import join_small

    stats = (df if spread_of is None else spread_of).groupBy(F.col(group).alias("_g")).agg(
        F.avg(value).alias("group_mean"), F.stddev_samp(value).alias("group_stddev")
    )
    flagged = join_small(df, stats, F.col(group).eqNullSafe(F.col("_g")), "left", materialize=True)
    dev = F.abs(F.col(value) - F.col("group_mean"))
    is_anomaly = F.coalesce(
        (F.col("group_stddev") > 0) & (dev > F.lit(float(k)) * F.col("group_stddev")), F.lit(False)
    )
    return flagged.drop("_g").withColumn("is_anomaly", is_anomaly)


def anomaly_counts(flagged: DataFrame, group: str) -> DataFrame:
    """Rows and flagged rows per group, for the anomaly report."""
    return flagged.groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("is_anomaly").alias("anomalies")
    )
