"""Deal documents into shards that are equal in bytes, tokens and rows at the same time.

This is vector bin packing: each group of equal texts has a load in every
measure, each shard a capacity left in every measure, and a group goes where
the dot product of the two is highest. So a group of long texts meets the shard
that lacks bytes, and a group of many short ones the shard that lacks rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.packing import default_tokenizer, encode

#: Parts of a shard's fair share: what is larger is placed by itself, the rest in bundles of about this size.
GRAIN = 256
#: A group of copies above this part of a shard's fair share is dealt out over all shards.
TOGETHER = 0.25
#: Rows that one task numbers.
NUMBERED_ROWS = 1_000_000


def token_count(texts: Column, tokenizer: str) -> Column:
    """The number of tokens of each text; none for a null one."""

    @F.pandas_udf("long")
    def count(batch: pd.Series) -> pd.Series:
        return pd.Series([len(ids) // 4 for ids in encode(batch.tolist(), tokenizer)], dtype="int64")

    return count(texts)


def place(loads: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each item, large items first.

    ``loads`` has a row per item and a column per measure, as parts of a shard's
    fair share. An item goes where its dot product with the residual capacity is highest.
    """
    left, where = np.ones((shards, loads.shape[1])), np.zeros(len(loads), np.int32)
    for i in np.argsort(-loads.max(axis=1, initial=0), kind="stable").tolist():
        where[i] = np.argmax(left @ loads[i])
        left[where[i]] -= loads[i]
    return where


def balance(rows: DataFrame, shards: int, measures: tuple[str, ...], group: str, together: float = TOGETHER, grain: int = GRAIN) -> DataFrame:
    """Give each row a ``shard`` (from 0) and a ``slot`` there (from 0, without gaps).

    The sums of the ``measures`` and the numbers of rows become nearly equal.
    Rows with the same ``group`` share a shard, unless they fill more than the
    part ``together`` of a shard's fair share in some measure; as no other rows
    could make up for that, such a group is dealt out over all shards. Groups below
    a ``grain``-th of the share are placed in bundles, so the driver places at most
    ``(len(measures) + 1) * shards * (shards / together + grain) + shards * grain``
    items, however many rows there are.
    All columns are kept, but for an earlier shard or slot; a null measure counts
    as 0, and rows with a null group form one group.
    """
    rows = rows.drop("shard", "slot").checkpoint()
    # The rows are stored by now, so their numbers stay the same when a task runs again.
    rows = rows.withColumns({"_row": F.monotonically_increasing_id(), "_group": F.xxhash64(group)})
    sums = [F.coalesce(F.sum(m), F.lit(0)).cast("double").alias(f"_load{i}") for i, m in enumerate(measures)]
    sums.append(F.count("*").cast("double").alias(f"_load{len(measures)}"))
    names = [f"_load{i}" for i in range(len(sums))]
    share = np.array(rows.agg(*sums).first()) / shards
    share[share == 0] = 1

    load = F.greatest(*[F.col(name) / float(s) for name, s in zip(names, share, strict=True)])
    large = rows.groupBy("_group").agg(*sums).where(load > 1 / grain).select("_group", F.when(load > together, shards).otherwise(1).alias("_parts"))
    rows = rows.join(F.broadcast(large), "_group", "left")  # at most (len(measures) + 1) * shards * grain groups
    part = F.when(F.col("_parts").isNotNull(), F.pmod(F.xxhash64("_row"), "_parts"))
    bundle = F.when(F.col("_parts").isNull(), F.pmod("_group", F.lit(shards * grain))).otherwise(F.col("_group"))
    rows = rows.withColumns({"_part": F.coalesce(part, F.lit(-1)), "_bundle": bundle}).drop("_group", "_parts")

    items = rows.groupBy("_bundle", "_part").agg(*sums).orderBy("_bundle", "_part").toPandas()
    items["shard"] = place(items[names].to_numpy() / share, shards)
    spark = rows.sparkSession
    placed = spark.createDataFrame(items[["_bundle", "_part", "shard"]], "_bundle long, _part long, shard int")
    return _numbered(rows.join(F.broadcast(placed), ["_bundle", "_part"]).drop("_bundle", "_part"), int(share[-1]))


def _numbered(rows: DataFrame, expected: int) -> DataFrame:
    """Number the rows of each shard; every shard is counted in lots, so that no task sorts a whole one."""
    lots = expected // NUMBERED_ROWS + 1
    rows = rows.withColumn("_lot", F.pmod(F.xxhash64("_row"), F.lit(lots)))
    earlier = Window.partitionBy("shard").orderBy("_lot").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy("shard", "_lot").agg(F.count("*").alias("_n"))
    before = before.select("shard", "_lot", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("shard", "_lot").orderBy("_row"))
    rows = rows.withColumn("_place", within).join(before, ["shard", "_lot"])
    return rows.withColumn("slot", F.col("_before") + F.col("_place") - 1).drop("_lot", "_row", "_place", "_before")


def write_shards(balanced: DataFrame, path: str) -> None:
    """Write each shard to a folder of its own (``shard=0`` and so on), with the slot of every row."""
    balanced.write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """The shard and slot of each document. ``size`` is its bytes and 16 for the row itself; copies share a shard."""
    text = F.coalesce("text", F.lit(""))
    sized = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
        token_count(text, default_tokenizer()).alias("tokens"),
    )
    return balance(sized, shards, ("size", "tokens"), "text_hash").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "tokens"
    )
