"""Current state from row versions, and idempotent merges into versioned tables.

``latest_versions`` keeps, per key, the row with the greatest version ordering.
Spark trims each key to its newest row on every task before the shuffle, so
replays, exact repeats and late older versions are absorbed map-side.

``merge_into`` keeps a table as hash buckets of the key with numbered versions.
A merge reads only the buckets its batch touches, keeps the newest row per key
and writes those buckets as the next version; merging the same batch twice, or
the batches in any order, gives the same content.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.sinks.files import write_parquet


#: The file in each version that says how the table's rows are dealt to buckets.
RULE_FILE = "_bucket_rule"
#: The folder name Spark gives to rows whose partition value is NULL.
NULL_BUCKET = "__HIVE_DEFAULT_PARTITION__"


class ConcurrentMergeError(RuntimeError):
    """Another merge was committed since this one read the table. Nothing was changed; merge the batch again."""


def latest_versions(df: DataFrame, keys: Sequence[str], order: Sequence) -> DataFrame:
    """One row per ``keys``: the row that sorts first by ``order`` descending
    (NULLs last, so they count as oldest).

    Rows tied on keys and order must be identical (exact repeats), so the
    result does not depend on input order or batching. ``row_number() = 1``
    lets Spark keep only each key's newest row on every task before the
    shuffle (a partial group limit), and the per-key pick is a streaming
    window over sorted rows rather than an aggregate over whole-row structs.
    """
    ordering = [o if isinstance(o, Column) else F.col(o).desc_nulls_last() for o in order]
    w = Window.partitionBy(*keys).orderBy(*ordering)
    return df.withColumn("_version_rank", F.row_number().over(w)).where(F.col("_version_rank") == 1).drop(
        "_version_rank"
    )


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed_versions(spark: SparkSession, table_path: str) -> list[int]:
    """Committed version numbers of a versioned table (folders with ``_SUCCESS``)."""
    fs, root = _hadoop_fs(spark, table_path)
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("version="):
            if fs.exists(st.getPath().suffix("/_SUCCESS")):
                out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def current_buckets(spark: SparkSession, table_path: str, versions: Sequence[int] | None = None) -> dict[str, str]:
    """``{bucket value: folder}``: for every bucket, the folder of its newest version, among all committed ones by default."""
    fs, _ = _hadoop_fs(spark, table_path)
    latest: dict[str, str] = {}
    for v in committed_versions(spark, table_path) if versions is None else versions:
        _, vpath = _hadoop_fs(spark, f"{table_path}/version={v:08d}")
        for st in fs.listStatus(vpath):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith("bucket="):
                latest[name.split("=", 1)[1]] = st.getPath().toString()
    return latest


def read_current(spark: SparkSession, table_path: str, schema=None, buckets: Iterable[str] | None = None) -> DataFrame | None:
    """The current table, or just the named ``buckets`` of it; None when nothing of it has been committed yet."""
    latest = current_buckets(spark, table_path)
    paths = [latest[b] for b in sorted(latest if buckets is None else latest.keys() & set(buckets))]
    if not paths:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*paths)


def _stored_rule(spark: SparkSession, version_path: str) -> str | None:
    fs, path = _hadoop_fs(spark, f"{version_path}/{RULE_FILE}")
    if not fs.exists(path):
        return None
    stream = fs.open(path)
    try:
        return stream.readUTF()
    finally:
        stream.close()


def _commit(spark: SparkSession, staged: str, version_path: str, rule: str) -> None:
    """Give a written version its final name, which succeeds for one writer only."""
    fs, source = _hadoop_fs(spark, staged)
    stream = fs.create(_hadoop_fs(spark, f"{staged}/{RULE_FILE}")[1])
    stream.writeUTF(rule)
    stream.close()
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    files = hadoop.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    no_overwrite = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    try:
        files.rename(fs.makeQualified(source), fs.makeQualified(hadoop.Path(version_path)), no_overwrite)
    except Py4JJavaError as error:
        if not fs.exists(hadoop.Path(version_path)):
            raise
        fs.delete(source, True)  # this merge's own rows, which no reader has seen
        raise ConcurrentMergeError(f"{version_path} was committed by another merge") from error


def bucket_of(keys: Sequence[str], buckets: int):
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def merge_into(
    spark: SparkSession,
    table_path: str,
    batch: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    buckets: int = 64,
    bucket_col: Column | None = None,
) -> DataFrame:
    """Merge ``batch`` into the versioned table at ``table_path`` and return the new state.

    Rows live in buckets: ``buckets`` hash buckets of the key by default, or the
    value of ``bucket_col`` (an integer or date column that is constant per key,
    such as a day). A merge reads only the folders of the buckets its batch
    touches, keeps the newest version per key and writes those buckets as the
    next version; untouched buckets are neither read nor rewritten. An empty batch
    changes nothing.

    A version is written aside and gets its name when it is complete, so a merge
    stopped part-way leaves the previous state intact and can simply be rerun. Of two
    merges that started from the same state, the second fails with
    ``ConcurrentMergeError``. The bucket rule is stored with the table; another one
    raises ``ValueError``, as rows of one key would end up in two buckets. Both need a
    file system that renames folders in one step, such as HDFS. Older versions stay.
    """
    bucket = bucket_col if bucket_col is not None else bucket_of(keys, buckets)
    rule = f"column {bucket_col}" if bucket_col is not None else f"hash of {', '.join(keys)} in {buckets}"
    versions = committed_versions(spark, table_path)
    stored = _stored_rule(spark, f"{table_path}/version={versions[-1]:08d}") if versions else None
    if stored not in (None, rule):
        raise ValueError(f"{table_path} is kept in buckets by {stored}, not by {rule}")
    staged = batch.select(*batch.columns, bucket.alias("_bucket"))
    named = F.coalesce(F.col("_bucket").cast("string"), F.lit(NULL_BUCKET))
    touched = {r[0] for r in staged.select(named).distinct().collect()}
    if not touched:
        current = read_current(spark, table_path, batch.schema)
        return batch if current is None else current.select(*batch.columns)
    existing = current_buckets(spark, table_path, versions)
    old_paths = [existing[b] for b in sorted(touched) if b in existing]
    if old_paths:
        old = spark.read.schema(batch.schema).parquet(*old_paths).select(*batch.columns, bucket.alias("_bucket"))
        staged = old.unionByName(staged)
    state = latest_versions(staged, keys, order)
    nxt = (versions[-1] + 1) if versions else 1
    staged_path = f"{table_path}/_merge-{uuid.uuid4().hex}"
    # Rebalancing on the bucket keeps each bucket in few files rather than one per task.
    write_parquet(state.withColumnRenamed("_bucket", "bucket"), staged_path, partition_by=["bucket"])
    _commit(spark, staged_path, f"{table_path}/version={nxt:08d}", rule)
    return read_current(spark, table_path, batch.schema).select(*batch.columns)
