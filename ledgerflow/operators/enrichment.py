"""Enrichment rules: derived columns, windows and joins, in a fixed order."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.joins import apply_joins
from ledgerflow.operators.windows import apply_windows


def derive(df: DataFrame, columns: Mapping) -> DataFrame:
    """Add or replace columns, ``{name: SQL text or Column}``, in declared order; later ones can use earlier ones."""
    for name, expr in columns.items():
        df = df.withColumn(name, F.expr(expr) if isinstance(expr, str) else expr)
    return df


def enrich(df: DataFrame, rules: Mapping) -> DataFrame:
    """Derived columns, then windows, then joins, whatever their order in ``rules``.

    ``rules`` keys: ``calculated_columns`` (see ``derive``), ``window_functions``
    and ``joins`` (see ``apply_windows`` and ``apply_joins``). Windows see the rows as
    they are before any join drops or multiplies them.
    """
    unknown = set(rules) - {"calculated_columns", "window_functions", "joins"}
    if unknown:
        raise ValueError(f"unknown enrichment rules {sorted(unknown)}")
    df = derive(df, rules.get("calculated_columns") or {})
    df = apply_windows(df, rules.get("window_functions") or [])
    return apply_joins(df, rules.get("joins") or [])
