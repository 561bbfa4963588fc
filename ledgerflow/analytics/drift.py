"""Month-by-month drift of a table's columns: shifted values and more or fewer NULLs.

Rows are reduced to one count per month, column and distinct value first; what
follows works on those counts, whatever the number of rows behind them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Slices per factor e of a number. Running shares are added up within slices, then over them.
SLICES = 64


def _value_counts(df: DataFrame, time_column: str, numbers: Sequence[str], texts: Sequence[str]) -> DataFrame:
    """Rows per month, column and distinct value; a NULL value has neither ``_number`` nor ``_text``."""
    cells = [
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("_number"), F.lit(None).cast("string").alias("_text"))
        for c in numbers
    ] + [
        F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("double").alias("_number"), F.col(c).alias("_text"))
        for c in texts
    ]
    month = F.trunc(F.to_date(time_column), "month").alias("month")
    cell = df.where(F.col(time_column).isNotNull()).select(month, F.explode(F.array(*cells)).alias("_cell"))
    return cell.select("month", "_cell.*").groupBy("month", "column_name", "_number", "_text").agg(F.count(F.lit(1)).alias("_n"))


def _largest_gap(values: DataFrame) -> DataFrame:
    """Per month and column, the largest difference between both months' shares of values up to any value."""
    keys = ["month", "column_name"]
    number = F.col("_number")
    # Grows with the number, so each slice continues where the one before it ended; NaN has a slice of its own.
    sliced = values.withColumn("_slice", F.rint(F.signum(number) * F.log1p(F.abs(number)) * SLICES))
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    earlier = sliced.groupBy(*keys, "_slice").agg(F.sum("_new").alias("_new"), F.sum("_old").alias("_old")).select(
        *keys, "_slice", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("_new", "_old")]
    )
    within = Window.partitionBy(*keys, "_slice").orderBy("_number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = sliced.select("*", *[F.sum(c).over(within).alias(f"{c}_within") for c in ("_new", "_old")]).join(earlier, [*keys, "_slice"])
    share = {c: F.try_divide(F.col(f"{c}_before") + F.col(f"{c}_within"), F.col(f"{c}_total")) for c in ("_new", "_old")}
    return running.groupBy(*keys).agg(F.max(F.abs(share["_new"] - share["_old"])).alias("distance"))


def monthly_drift(
    df: DataFrame, time_column: str, numbers: Sequence[str], texts: Sequence[str], max_change: float = 0.1
) -> DataFrame:
    """Compare every month's columns with the latest earlier month that has rows.

    One row per month and column. ``distance`` runs from 0 (the same mix of values)
    to 1 (no value in common): for numbers the largest gap between the cumulative
    shares (NaN counts as the largest number), for texts half the summed differences
    of the values' shares. It is NULL for the first month and where either month has
    only NULLs. ``drifted`` is true when ``distance`` or the change of the share of
    NULLs exceeds ``max_change``. Repeated rows count each time; rows without a time
    belong to no month and are left out.
    """
    keys = ["month", "column_name"]
    counts = _value_counts(df, time_column, numbers, texts).checkpoint()
    known = F.coalesce(F.col("_number").isNotNull() | F.col("_text").isNotNull(), F.lit(False))
    by_month = Window.partitionBy("column_name").orderBy("month")
    months = counts.groupBy(*keys).agg(
        F.sum("_n").alias("row_count"), F.coalesce(F.sum(F.when(known, F.col("_n"))), F.lit(0)).alias("_new_total")
    )
    months = months.withColumn("null_share", (F.col("row_count") - F.col("_new_total")) / F.col("row_count")).select(
        "*",
        (F.col("null_share") - F.lag("null_share").over(by_month)).alias("null_share_change"),
        F.lag("_new_total").over(by_month).alias("_old_total"),
        F.lead("month").over(by_month).alias("_next"),
    )
    values = counts.where(known)
    following = months.where(F.col("_next").isNotNull()).select(*keys, "_next")
    sides = values.select(*keys, "_number", "_text", F.col("_n").alias("_new"), F.lit(0).alias("_old")).union(
        values.join(following, keys).select(F.col("_next"), "column_name", "_number", "_text", F.lit(0), F.col("_n"))
    )
    pairs = sides.groupBy(*keys, "_number", "_text").agg(F.sum("_new").alias("_new"), F.sum("_old").alias("_old")).join(
        months.select(*keys, "_new_total", "_old_total"), keys
    )
    apart = F.abs(F.try_divide(F.col("_new"), F.col("_new_total")) - F.try_divide(F.col("_old"), F.col("_old_total")))
    distances = _largest_gap(pairs.where(F.col("column_name").isin(*numbers))).union(
        pairs.where(F.col("column_name").isin(*texts)).groupBy(*keys).agg((F.sum(apart) / 2).alias("distance"))
    )
    exceeds = (F.col("distance") > max_change, F.abs("null_share_change") > max_change)
    return months.join(distances, keys, "left").select(
        *keys, "row_count", "null_share", "null_share_change", "distance",
        (F.coalesce(exceeds[0], F.lit(False)) | F.coalesce(exceeds[1], F.lit(False))).alias("drifted"),
    )
