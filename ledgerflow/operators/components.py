"""Groups of ids that are linked, directly or through other ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.fingerprints import set_fingerprint


def links_by_shared_value(pairs: DataFrame, id_col: str, value_col: str) -> DataFrame:
    """Link every id to the smallest id with the same value: ``a``, ``b``.

    A value shared by n ids gives n - 1 links, never all their pairs. The
    smallest id of each value is found by a partial aggregate, so a value that
    very many ids share costs one row per task there.
    """
    known = pairs.where(F.col(id_col).isNotNull() & F.col(value_col).isNotNull())
    known = known.select(F.col(id_col).alias("a"), F.col(value_col).alias("_value")).distinct()
    smallest = known.groupBy("_value").agg(F.min("a").alias("b"))
    return known.join(smallest, "_value").where("a <> b").select("a", "b")


def connected_groups(links: DataFrame) -> DataFrame:
    """For each linked id the smallest id that it is connected with: ``id``, ``group_id``.

    ``links`` has the columns ``a`` and ``b``. Every round turns links towards
    smaller ids in two steps, first of the larger then of the smaller neighbours,
    until each id is linked to the smallest of its group alone. Chains shrink by a
    factor per round, so a chain of a million ids takes about twenty. The links of
    a round are stored in the shared checkpoint folder.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        # Larger neighbours of an id are linked to the smallest of its neighbourhood instead.
        nearest = both.groupBy("a").agg(F.min("b").alias("_min")).select("a", F.least("a", "_min").alias("_min"))
        turned = links.select(F.col("b").alias("a"), F.col("a").alias("_larger")).join(nearest, "a")
        links = turned.select(F.col("_larger").alias("a"), F.col("_min").alias("b")).distinct()
        # Then an id and its smaller neighbours are linked to the smallest of these.
        nearest = links.groupBy("a").agg(F.min("b").alias("_min"))
        smaller = links.join(nearest, "a").where("b <> _min").select(F.col("b").alias("a"), F.col("_min").alias("b"))
        links = nearest.select("a", F.col("_min").alias("b")).union(smaller).distinct().checkpoint()
        prints = links.select(F.xxhash64("a", "b").alias("_link"))
        now = tuple(prints.agg(*set_fingerprint(["_link"])).first())
        if now == state:
            return links.select(F.col("a").alias("id"), F.col("b").alias("group_id"))
        state = now
