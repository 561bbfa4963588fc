"""Declared grouped aggregation and long-form reshaping."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AGG_FUNCTIONS = {
    "count": F.count,
    "sum": F.sum,
    "avg": F.avg,
    "mean": F.avg,
    "min": F.min,
    "max": F.max,
    "count_distinct": F.count_distinct,
    "approx_count_distinct": F.approx_count_distinct,
    "stddev": F.stddev_samp,
    "stddev_samp": F.stddev_samp,
    "variance": F.var_samp,
    "first": lambda c: F.first(c, ignorenulls=True),
    "last": lambda c: F.last(c, ignorenulls=True),
}


def aggregate_columns(aggregations) -> list[Column]:
    """Turn ``{column: function or [functions]}`` into aliased aggregate columns.

    Outputs are named ``<function>_<column>`` in declared order. A ``Column``
    or a list of ``Column`` objects is passed through as is.
    """
    if isinstance(aggregations, Column):
        return [aggregations]
    if isinstance(aggregations, Sequence) and not isinstance(aggregations, str):
        return list(aggregations)
    out = []
    for column, fns in aggregations.items():
        for fn in [fns] if isinstance(fns, str) else fns:
            if fn not in AGG_FUNCTIONS:
                raise ValueError(f"unknown aggregate function {fn!r}")
            out.append(AGG_FUNCTIONS[fn](F.col(column)).alias(f"{fn}_{column}"))
    return out


def aggregate_grouped(df: DataFrame, spec: Mapping) -> DataFrame:
    """Group by ``spec['group_by']`` (none gives one row) and apply ``spec['aggregations']``.

    Spark aggregates partially on each task before the shuffle, so a hot group
    costs one row per task in the exchange.
    """
    keys = list(spec.get("group_by") or [])
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"unknown group columns {missing}")
    aggs = aggregate_columns(spec["aggregations"])
    return df.groupBy(*keys).agg(*aggs)


def to_long(df: DataFrame, ids: Sequence[str], values: Sequence[str], name: str = "metric",
            value: str = "value", value_type: str = "double") -> DataFrame:
    """Unpivot ``values`` into ``(name, value)`` rows, casting them to one type."""
    cast = df.select(*ids, *[F.col(v).cast(value_type).alias(v) for v in values])
    return cast.unpivot(list(ids), list(values), name, value)
