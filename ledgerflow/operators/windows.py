"""Window rules and skew-split ordered windows.

``apply_windows`` is the generic rule: any function over a partition and an
ordering, with Spark's default frame. The ``*_split`` operators compute
per-key ordered results (previous row, running total) without sending a whole
key to one task: rows are windowed within (key, time bucket) and each bucket
receives what earlier buckets hand on from a small per-(key, bucket) table.
A customer holding a third of all rows is then spread over its buckets.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANKING = {
    "row_number": F.row_number, "rank": F.rank, "dense_rank": F.dense_rank,
    "percent_rank": F.percent_rank, "cume_dist": F.cume_dist,
}
ANALYTIC = {"lag": F.lag, "lead": F.lead}
RUNNING = {"sum": F.sum, "avg": F.avg, "count": F.count, "min": F.min, "max": F.max}
VALUE = {"first": F.first, "last": F.last, "nth_value": F.nth_value}


def _order_cols(order_by):
    cols = []
    for o in [order_by] if isinstance(order_by, str) else order_by:
        if isinstance(o, str) and o.lower().endswith(" desc"):
            cols.append(F.col(o[:-5].strip()).desc())
        elif isinstance(o, str) and o.lower().endswith(" asc"):
            cols.append(F.col(o[:-4].strip()).asc())
        else:
            cols.append(F.col(o) if isinstance(o, str) else o)
    return cols


def window_column(rule: Mapping):
    """One window rule: ``function``, ``partition_by``, ``order_by`` and optional
    ``column``, ``offset``, ``n``. No frame can be given, so running aggregates
    use Spark's default RANGE frame: rows tied on the ordering share a value."""
    fn = rule["function"]
    if not rule.get("partition_by") or not rule.get("order_by"):
        raise ValueError("a window rule needs partition_by and order_by")
    w = Window.partitionBy(*rule["partition_by"]).orderBy(*_order_cols(rule["order_by"]))
    if fn in RANKING:
        return RANKING[fn]().over(w)
    if fn == "ntile":
        return F.ntile(int(rule.get("n", 4))).over(w)
    if fn in ANALYTIC:
        return ANALYTIC[fn](rule["column"], int(rule.get("offset", 1))).over(w)
    if fn == "nth_value":
        return F.nth_value(rule["column"], int(rule.get("n", 1))).over(w)
    if fn in VALUE:
        return VALUE[fn](rule["column"]).over(w)
    if fn in RUNNING:
        return RUNNING[fn](rule["column"]).over(w)
    raise ValueError(f"unknown window function {fn!r}")


def apply_windows(df: DataFrame, rules: Sequence[Mapping]) -> DataFrame:
    """Add one column per rule, named by ``column_name``.

    Two kinds of rules don't bring a whole partition to one task, whatever its
    size: an aggregate with ``whole_partition`` set (and no ``order_by``), and a
    ``rank`` with ``split_by``, a ``date_trunc`` unit of its only ordering column.
    They read the rows more than once, which are stored for that in the shared
    checkpoint folder.
    """
    rules = rules or ()
    if any(rule.get("whole_partition") or rule.get("split_by") for rule in rules):
        df = df.checkpoint()
    for rule in rules:
        if rule.get("whole_partition"):
            df = partition_total(df, rule["partition_by"], RUNNING[rule["function"]](rule["column"]), rule["column_name"])
        elif rule.get("split_by"):
            if rule["function"] != "rank" or len(rule["order_by"]) != 1:
                raise ValueError("split_by needs the function rank and one ordering column")
            df = rank_split(df, rule["partition_by"], rule["order_by"][0], rule["split_by"], rule["column_name"])
        else:
            df = df.withColumn(rule["column_name"], window_column(rule))
    return df


def _joined_by(df: DataFrame, small: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join where NULL keys meet NULL keys; ``small`` is left with its other columns."""
    renamed = small.withColumnsRenamed({k: f"_{k}_of" for k in keys})
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}_of"))
    return df.join(renamed, same, "left").drop(*[f"_{k}_of" for k in keys])


def partition_total(df: DataFrame, keys: Sequence[str], aggregate, output: str) -> DataFrame:
    """Add an aggregate over all rows with the same ``keys``, computed per key first and joined back."""
    return _joined_by(df, df.groupBy(*keys).agg(aggregate.alias(output)), keys)


def rank_split(df: DataFrame, keys: Sequence[str], order: str, unit: str, output: str) -> DataFrame:
    """Add 1 + the number of rows of the same ``keys`` that come earlier by ``order``; NULLs come first.

    Rows are ranked within each ``unit`` of time, and every unit adds the rows of
    the units before it, from a table with one row per key and unit.
    """
    df = df.withColumn("_bucket", F.date_trunc(unit, order))
    counts = df.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select(*keys, "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = F.rank().over(Window.partitionBy(*keys, "_bucket").orderBy(order))
    ranked = _joined_by(df.withColumn("_rank", within), before, [*keys, "_bucket"])
    return ranked.withColumn(output, (F.col("_before") + F.col("_rank")).cast("long")).drop("_bucket", "_before", "_rank")


def previous_row_split(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    carry: Sequence[str],
    bucket_col,
    prefix: str = "previous_",
    materialize: bool = True,
) -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry``: its value on the row just
    before, within ``key``, in ``order``. The first row of a key gets NULLs.

    ``bucket_col`` must not decrease along ``order`` (for example the day of the
    first ordering column); rows are windowed per (key, bucket). ``key``
    must not be NULL; callers drop or route NULL keys first. The windowed rows
    feed both the result and the hand-on table, so with ``materialize`` they
    are computed once and written to the shared checkpoint folder.
    """
    payload = F.struct(*[F.col(c) for c in carry])
    b = df.withColumn("_bucket", bucket_col).withColumn("_payload", payload)
    w_in = Window.partitionBy(key, "_bucket").orderBy(*[F.col(c) for c in order])
    # One window pass gives each row its predecessor and marks each bucket's last row.
    within = b.withColumn("_prev", F.lag("_payload").over(w_in)).withColumn(
        "_is_last", F.lead(F.lit(1)).over(w_in).isNull()
    )
    if materialize:
        within = within.checkpoint(eager=True)
    hand_on = (
        within.where("_is_last")
        .select(key, "_bucket", F.col("_payload").alias("_last"))
        .withColumn("_carry", F.lag("_last").over(Window.partitionBy(key).orderBy("_bucket")))
        .select(key, "_bucket", "_carry")
    )
    # Joining on exactly the window's partition keys reuses its partitioning:
    # only the small hand-on table moves.
    joined = within.join(hand_on, [key, "_bucket"], "left")
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    return joined.select(
        *df.columns, *[prev.getField(c).alias(prefix + c) for c in carry]
    )


def running_sum_split(
    df: DataFrame,
    key: str,
    order: str,
    value: str,
    bucket_col,
    output: str = "running_total",
    materialize: bool = True,
) -> DataFrame:
    """Running sum of ``value`` within ``key`` by ``order`` with a RANGE frame:
    rows tied on ``order`` share one total. NULL values are skipped; the total is
    NULL only while every value so far is NULL.

    ``bucket_col`` must be a function of ``order`` that does not decrease with it, so tied rows always
    share a bucket. ``key`` must not be NULL. Bucket totals
    come from the same window pass; with ``materialize`` the windowed rows are
    computed once and written to the shared checkpoint folder.
    """
    b = df.withColumn("_bucket", bucket_col)
    w_in = (
        Window.partitionBy(key, "_bucket").orderBy(order)
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    whole_bucket = Window.partitionBy(key, "_bucket")
    within = b.withColumn("_run", F.sum(value).over(w_in)).withColumn("_bsum", F.sum(value).over(whole_bucket))
    if materialize:
        within = within.checkpoint(eager=True)
    per_bucket = within.select(key, "_bucket", "_bsum").dropDuplicates([key, "_bucket"])
    before = per_bucket.withColumn(
        "_carry",
        F.sum("_bsum").over(
            Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
        ),
    ).select(key, "_bucket", "_carry")
    joined = within.join(before, [key, "_bucket"], "left")
    total = (
        F.when(F.col("_run").isNull() & F.col("_carry").isNull(), F.lit(None))
        .otherwise(F.coalesce(F.col("_run"), F.lit(0.0)) + F.coalesce(F.col("_carry"), F.lit(0.0)))
    )
    return joined.select(*df.columns, total.cast("double").alias(output))
