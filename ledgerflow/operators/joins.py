"""Join rules: generic joins, lookup joins and an as-of join.

Broadcasts are left to Spark's own size statistics; larger lookups are joined by
a shuffle, where adaptive execution can split skewed partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.runtime import work_dir
from ledgerflow.sinks.files import write_parquet

JOIN_TYPES = {
    "inner", "left", "left_outer", "right", "right_outer", "full", "full_outer", "outer",
    "left_semi", "semi", "left_anti", "anti", "cross",
}


def join_small(large: DataFrame, small: DataFrame, on, how: str = "inner", materialize: bool = False) -> DataFrame:
    """Join a large table to a lookup.

    No side is forced: Spark broadcasts the lookup when its size statistics, or
    the size measured while running, stay below
    ``spark.sql.autoBroadcastJoinThreshold``, and else shuffles both sides and
    splits skewed partitions. Set ``materialize`` when the lookup is itself
    computed from large inputs (an aggregate or a join): it is then written once
    below the shared checkpoint folder, as a table whose size Spark knows, so that
    a short lookup is broadcast however large its inputs are.
    """
    if how not in JOIN_TYPES:
        raise ValueError(f"unknown join type {how!r}")
    if materialize:
        path = work_dir(small.sparkSession, "lookup")
        write_parquet(small, path)
        small = small.sparkSession.read.schema(small.schema).parquet(path)
    return large.join(small, on, how)


def apply_joins(df: DataFrame, joins: Sequence[Mapping]) -> DataFrame:
    """Join a list of reference tables from left to right.

    Each rule holds ``reference`` (a DataFrame), ``on`` (column names, or a SQL
    boolean condition over aliases ``l`` and ``r``), ``how`` (default inner) and
    optionally ``columns`` (the reference columns to keep) and ``broadcast``
    (True for a lookup join).
    """
    for rule in joins or ():
        ref = rule["reference"]
        if rule.get("columns"):
            ref = ref.select(*rule["columns"])
        how = rule.get("how", "inner")
        if how not in JOIN_TYPES:
            raise ValueError(f"unknown join type {how!r}")
        on = rule["on"]
        if isinstance(on, str) and not on.isidentifier():
            cond = F.expr(on)
            df = df.alias("l").join(ref.alias("r"), cond, how)
            continue
        if isinstance(on, Column):
            df = df.join(ref, on, how)
            continue
        if rule.get("broadcast"):
            df = join_small(df, ref, on, how)
        else:
            df = df.join(ref, on, how)
    return df


def asof_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    right_values: Sequence[str],
    right_order: Sequence[str] = (),
    bucket: str = "day",
    prefix: str = "",
    materialize: bool = True,
) -> DataFrame:
    """For each left row, the right row of the same key with the latest time <= the left time.

    Ties in ``right_time`` go to the largest ``right_order`` values. ``bucket``
    is a ``date_trunc`` unit, the same for all keys. Left rows
    are kept whole (a left outer as-of join); unmatched rows and rows with a
    NULL key or time get NULLs.

    Skew: instead of one window per key (a hot key would land in one task), the
    work is split by (key, time bucket). Within a bucket a running
    ``last(ignorenulls)`` over the union of both sides finds the row in force;
    the value carried into a bucket from earlier buckets comes from a small
    per-(key, bucket) table, so no task ever holds a whole key. Left rows travel
    through the union as one struct. Both inputs feed several branches, so with
    ``materialize`` each is computed once and written to the shared checkpoint
    folder instead of being recomputed per branch.
    """
    if materialize:
        left = left.checkpoint(eager=True)
        right = right.checkpoint(eager=True)
    payload = [*right_values, right_time]
    order = [right_time, *right_order]
    lt = F.col(left_time)
    left_columns = list(left.columns)
    left_struct = F.struct(*[F.col(c) for c in left_columns])

    def trunc(c):
        return F.date_trunc(bucket, c)

    r = right.where(F.col(key).isNotNull() & F.col(right_time).isNotNull()).select(
        F.col(key).alias("_k"),
        trunc(F.col(right_time)).alias("_b"),
        F.col(right_time).cast("timestamp_ntz").alias("_t"),
        F.struct(*[F.col(c) for c in order]).alias("_ord"),
        F.struct(*[F.col(c) for c in payload]).alias("_val"),
    )
    val_type = r.schema["_val"].dataType
    ord_type = r.schema["_ord"].dataType
    matchable = left.where(F.col(key).isNotNull() & lt.isNotNull())
    unmatchable = left.where(F.col(key).isNull() | lt.isNull()).select(*left_columns)

    # Latest right row per (key, bucket): what a bucket hands on to later buckets.
    bucket_last = r.groupBy("_k", "_b").agg(F.max_by("_val", "_ord").alias("_val"))
    left_keys = matchable.select(F.col(key).alias("_k"), trunc(lt).alias("_b")).distinct()
    w_prev = Window.partitionBy("_k").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        left_keys.join(bucket_last, ["_k", "_b"], "full")
        .withColumn("_carry", F.last("_val", ignorenulls=True).over(w_prev))
        .join(left_keys, ["_k", "_b"], "left_semi")
        .where(F.col("_carry").isNotNull())
    )
    # One ordered stream per (key, bucket): the carried value first, then right
    # and left rows by time; at equal times right rows sort before left rows.
    no_left = F.lit(None).cast(matchable.select(left_struct.alias("x")).schema["x"].dataType)
    sides = (
        carry.select("_k", "_b", F.lit(None).cast("timestamp_ntz").alias("_t"), F.lit(0).alias("_kind"),
                     F.lit(None).cast(ord_type).alias("_ord"), F.col("_carry").alias("_val"),
                     no_left.alias("_left"))
        .unionByName(r.select("_k", "_b", "_t", F.lit(1).alias("_kind"), "_ord", "_val", no_left.alias("_left")))
        .unionByName(
            matchable.select(
                F.col(key).alias("_k"), trunc(lt).alias("_b"), lt.cast("timestamp_ntz").alias("_t"),
                F.lit(2).alias("_kind"), F.lit(None).cast(ord_type).alias("_ord"),
                F.lit(None).cast(val_type).alias("_val"), left_struct.alias("_left"))
        )
    )
    w_run = (
        Window.partitionBy("_k", "_b")
        .orderBy(F.col("_t").asc_nulls_first(), "_kind", F.col("_ord").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matched = (
        sides.withColumn("_hit", F.last("_val", ignorenulls=True).over(w_run))
        .where(F.col("_kind") == 2)
        .select(*[F.col("_left").getField(c).alias(c) for c in left_columns],
                *[F.col("_hit").getField(c).alias(prefix + c) for c in payload])
    )
    missing = unmatchable.select(
        *left_columns, *[F.lit(None).cast(val_type[c].dataType).alias(prefix + c) for c in payload]
    )
    return matched.unionByName(missing)
