"""File sources: Parquet, CSV, JSON, globs, a catalog of named datasets and lineage.

Readers are lazy: filters and projections applied later reach the scan
(``PushedFilters`` / ``ReadSchema`` in the plan). Schema inference is the only
reader work done eagerly, so declared schemas are preferred.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow.functions.columns import wall_time
from ledgerflow.runtime import resolve_placeholders

FORMATS = {"parquet", "csv", "json", "jsonl", "orc", "text", "jdbc"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    header: bool = True,
    delimiter: str = ",",
    **options,
) -> DataFrame:
    """CSV with a header. With a schema, fields bind by position; without one,
    types are inferred (one extra pass over the files)."""
    reader = spark.read.option("header", header).option("sep", delimiter).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def read_json(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multiline: bool = True,
    **options,
) -> DataFrame:
    """Whole-file JSON (a top-level array gives one row per element) by default,
    or one record per line with ``multiline=False``. Whole-file JSON cannot be
    split, so each file is read by one task."""
    reader = spark.read.option("multiLine", multiline).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_source(spark: SparkSession, spec: Mapping) -> DataFrame:
    """Read one named-dataset spec ``{type, path, schema?, options?}``.

    Every option is passed through; ``${VAR}`` placeholders are resolved from the
    environment. Unknown types are rejected before any job runs.
    """
    spec = resolve_placeholders(dict(spec))
    kind = spec.get("type", "parquet").lower()
    if kind not in FORMATS:
        raise ValueError(f"unknown source type {kind!r}")
    options = dict(spec.get("options") or {})
    schema = spec.get("schema")
    if isinstance(schema, Mapping):
        schema = ", ".join(f"`{k}` {v}" for k, v in schema.items())
    if kind == "jdbc":
        from ledgerflow.sources.jdbc import read_jdbc

        return read_jdbc(spark, spec["url"], spec["table"], **options)
    if kind == "csv":
        df = read_csv(spark, spec["path"], schema, header=spec.get("header", True),
                      delimiter=spec.get("delimiter", ","), **options)
    elif kind in ("json", "jsonl"):
        df = read_json(spark, spec["path"], schema, multiline=spec.get("multiline", kind == "json"), **options)
    else:
        reader = spark.read.format(kind).options(**options)
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.load(spec["path"])
    if spec.get("lineage"):
        df = with_lineage(df, spec.get("name", spec["path"]), spec.get("run_id"))
    return df


def register_catalog(spark: SparkSession, catalog: Mapping[str, Mapping]) -> dict[str, DataFrame]:
    """Read every named dataset and register it as a temporary view of that name."""
    frames = {}
    for name, spec in catalog.items():
        df = read_source(spark, {"name": name, **spec})
        df.createOrReplaceTempView(name)
        frames[name] = df
    return frames


def with_lineage(df: DataFrame, source_name: str, run_id: str | None = None) -> DataFrame:
    """Stamp each row with its source name, the file it was read from and the run id."""
    return df.select(
        "*",
        F.lit(source_name).alias("source_name"),
        F.col("_metadata.file_name").alias("source_file"),
        F.lit(run_id).cast("string").alias("run_id"),
    )


def window_filter(column: str, start, end):
    """``start <= column < end`` with literal bounds, so the scan can skip data."""
    return (F.col(column) >= wall_time(start)) & (F.col(column) < wall_time(end))
