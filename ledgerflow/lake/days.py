"""A data lake of Parquet files partitioned by year, month and day, kept equal to its source.

Days are compared by fingerprints that don't depend on the order of rows, so
only the days that differ are compared row by row and written again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.columns import date_parts
from ledgerflow.operators.fingerprints import HALVES, set_fingerprint, with_fingerprint
from ledgerflow.sinks.files import write_parquet

PARTS = ("year", "month", "day")


def read_lake(spark: SparkSession, path: str, columns: str) -> DataFrame:
    """The lake's rows with their partition columns. ``columns`` is the schema of the rows as DDL text."""
    return spark.read.schema(f"{columns}, year INT, month INT, day INT").parquet(path)


def write_days(rows: DataFrame, path: str, time_column: str, emptied: Iterable[dt.date] = ()) -> None:
    """Write rows into the lake, replacing just the days that they fall on.

    Days in ``emptied`` are left without rows. The files of all other days stay
    as they are, and writing the same rows again gives the same lake.
    """
    parted = rows.select("*", *[part.alias(name) for name, part in date_parts(time_column, PARTS).items()])
    write_parquet(parted, path, partition_by=PARTS, dynamic_overwrite=True)
    nothing = rows.limit(0)
    for day in emptied:
        write_parquet(nothing, f"{path}/year={day.year}/month={day.month}/day={day.day}")


def on_days(days: Iterable[dt.date]) -> Column:
    """Rows in the partitions of ``days``; the files of other days aren't read."""
    return F.make_date(*PARTS).isin(sorted(days))


def _differing_days(source: DataFrame, lake: DataFrame, time_column: str) -> list[dt.date]:
    """The days whose rows aren't the same on both sides. There are no more of them than days in the calendar."""
    day = F.to_date(time_column).alias("_day")
    ours = with_fingerprint(source, day).groupBy("_day").agg(*set_fingerprint()).alias("s")
    theirs = with_fingerprint(lake.drop(*PARTS), day).groupBy("_day").agg(*set_fingerprint()).alias("t")
    sums = ["_rows", *[f"{h}_sum" for h in HALVES]]
    same = F.lit(True)
    for name in sums:
        same = same & F.col(f"s.{name}").eqNullSafe(F.col(f"t.{name}"))
    return [r[0] for r in ours.join(theirs, "_day", "full").where(~same).select("_day").collect()]


def repair_days(source: DataFrame, lake_path: str, time_column: str) -> DataFrame:
    """Bring every day of the lake back to what the source holds; report the days that differed.

    One row per such day: order_day, lake_lines and source_lines (rows before
    the repair), missing_lines (source rows that the lake lacked) and stale_lines
    (lake rows that the source doesn't hold). A changed row counts in both. Days
    that the source no longer has are emptied. ``time_column`` must not be NULL;
    pass a stored source, as it is read up to three times. A repair that stops
    midway leaves some days as they were, and the next one finds those.
    """
    spark = source.sparkSession
    lake = read_lake(spark, lake_path, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema))
    days = _differing_days(source, lake, time_column)
    changed = source.where(F.to_date(time_column).isin(days))
    day = F.to_date(time_column).alias("order_day")
    sides = with_fingerprint(changed, day, F.lit(1).alias("_side")).union(
        with_fingerprint(lake.where(on_days(days)).drop(*PARTS), day, F.lit(-1).alias("_side"))
    )
    per_row = sides.groupBy("order_day", *HALVES).agg(
        F.sum("_side").alias("_more"), F.count_if(F.col("_side") < 0).alias("_lake"), F.count_if(F.col("_side") > 0).alias("_source")
    )
    report = per_row.groupBy("order_day").agg(
        F.sum("_lake").alias("lake_lines"),
        F.sum("_source").alias("source_lines"),
        F.sum(F.greatest("_more", F.lit(0))).alias("missing_lines"),
        F.sum(F.greatest(-F.col("_more"), F.lit(0))).alias("stale_lines"),
    )
    report = report.checkpoint()  # what the lake held before it is written
    if days:
        write_days(changed, lake_path, time_column, [r[0] for r in report.where("source_lines = 0").select("order_day").collect()])
    return report
