"""Session-level helpers: shared work folders and configuration placeholders."""

from __future__ import annotations

import os
import re
import uuid

from pyspark.sql import SparkSession

_PLACEHOLDER = re.compile(r"\$\{([A-Za-z_][A-Za-z0-9_]*)\}")


def shared_root(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    Outputs that other executors must read (checkpoints, staged tables,
    stream state) live here, never in a machine-local temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the shared root for one run of ``label``."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on whatever file system ``path`` names."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where)


def resolve_placeholders(value, env=None):
    """Replace ``${VAR}`` in strings (recursively in dicts and lists) from the environment.

    Credentials in specs are written as placeholders and never as literals; a
    missing variable raises instead of silently becoming empty.
    """
    env = os.environ if env is None else env
    if isinstance(value, str):
        def sub(m):
            name = m.group(1)
            if name not in env:
                raise KeyError(f"environment variable {name} is not set")
            return env[name]

        return _PLACEHOLDER.sub(sub, value)
    if isinstance(value, dict):
        return {k: resolve_placeholders(v, env) for k, v in value.items()}
    if isinstance(value, (list, tuple)):
        return type(value)(resolve_placeholders(v, env) for v in value)
    return value
