"""File sinks: Parquet, CSV and JSON, optionally partitioned.

CSV output uses an explicit NULL marker so NULL and empty text stay distinct,
quotes every value that needs it (delimiters, quotes, line breaks) and is read
back with ``multiLine`` so embedded line breaks survive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Written for NULL in CSV output; chosen so it cannot be confused with empty text.
CSV_NULL_MARKER = "\\N"
# Written before a text that names a partition folder if it is empty, as Spark takes an
# empty one for NULL, or starts with the marker itself.
FOLDER_TEXT_MARKER = '""'
WRITE_MODES = {"overwrite", "append", "error", "errorifexists", "ignore"}


def _check_mode(mode: str) -> None:
    if mode not in WRITE_MODES:
        raise ValueError(f"unknown write mode {mode!r}")


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] | None = None,
    mode: str = "overwrite",
    compression: str = "snappy",
    dynamic_overwrite: bool = False,
    rebalance: bool = True,
) -> None:
    """Write Parquet; with ``partition_by``, one folder per value combination.

    Partitioned writes first rebalance rows on the partition columns so each
    task writes few folders. Pass ``rebalance=False`` when the partition
    columns take a handful of values: every task then writes at most that many
    files and the table is not shuffled at all. ``dynamic_overwrite`` replaces
    only the partitions present in ``df``.
    """
    _check_mode(mode)
    writer_df = df
    if partition_by and rebalance:
        writer_df = df.hint("rebalance", *partition_by)
    w = writer_df.write.mode(mode).option("compression", compression)
    if dynamic_overwrite:
        w = w.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def csv_options(header: bool = True, delimiter: str = ",") -> dict:
    return {
        "header": header,
        "sep": delimiter,
        "nullValue": CSV_NULL_MARKER,
        "emptyValue": '""',
        "quoteAll": False,
        "escape": '"',
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        "dateFormat": "yyyy-MM-dd",
        # Spark trims values on write by default; spaces are data here.
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }


def write_csv(
    df: DataFrame,
    path: str,
    header: bool = True,
    delimiter: str = ",",
    partition_by: Sequence[str] | None = None,
    single_file: bool = False,
    mode: str = "overwrite",
    rebalance: bool = True,
) -> None:
    """Write CSV. ``single_file`` funnels everything through one task and is opt-in;
    ``rebalance`` is as in ``write_parquet``.

    Empty text in a partition column gets a folder of its own, which
    ``read_csv_output`` turns back into empty text.
    """
    _check_mode(mode)
    for c in partition_by or ():
        if dict(df.dtypes)[c] == "string":
            marked = (F.col(c) == "") | F.startswith(F.col(c), F.lit(FOLDER_TEXT_MARKER))
            df = df.withColumn(c, F.when(marked, F.concat(F.lit(FOLDER_TEXT_MARKER), c)).otherwise(F.col(c)))
    out = df.coalesce(1) if single_file else df
    if partition_by and rebalance and not single_file:
        out = out.hint("rebalance", *partition_by)
    w = out.write.mode(mode).options(**csv_options(header, delimiter))
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)


def read_csv_output(
    spark: SparkSession, path: str, schema: StructType | str, header: bool = True, delimiter: str = ",",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Read back what ``write_csv`` wrote, with the same options and a declared schema."""
    opts = csv_options(header, delimiter)
    opts.pop("quoteAll")
    opts["emptyValue"] = ""
    df = spark.read.options(**opts).option("multiLine", True).schema(schema).csv(path)
    for c in partition_by:
        if dict(df.dtypes)[c] == "string":
            marked = F.startswith(F.col(c), F.lit(FOLDER_TEXT_MARKER))
            df = df.withColumn(c, F.when(marked, F.substr(F.col(c), F.lit(len(FOLDER_TEXT_MARKER) + 1))).otherwise(F.col(c)))
    return df


def write_json(df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] | None = None) -> None:
    """Write a folder of JSON Lines files."""
    _check_mode(mode)
    w = df.write.mode(mode).option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.json(path)
