"""Which products are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Products of an order that one task pairs with all others of that order.
SLICE = 1_000


def item_pairs(items: DataFrame, basket: str, item: str, slice_size: int = SLICE) -> DataFrame:
    """In how many baskets each two different items meet: ``a`` < ``b``, ``together``.

    ``items`` holds each (basket, item) once. The items of a very large basket
    are dealt into slices, and each slice meets the basket's items in a task of its own.
    """
    sized = items.select(F.col(basket).alias("_basket"), F.col(item).alias("_item"))
    size = F.count(F.lit(1)).over(Window.partitionBy("_basket"))
    sized = sized.withColumn("_slices", F.ceil(size / slice_size).cast("int"))
    left = sized.select("_basket", F.col("_item").alias("a"), F.pmod(F.hash("_item"), "_slices").alias("_slice"))
    right = sized.select("_basket", F.col("_item").alias("b"), F.explode(F.sequence(F.lit(0), F.col("_slices") - 1)).alias("_slice"))
    met = left.join(right, ["_basket", "_slice"]).where("a < b")
    return met.groupBy("a", "b").agg(F.count(F.lit(1)).alias("together"))


def bought_together(lines: DataFrame, top: int = 5) -> DataFrame:
    """For each product the ``top`` products most often in the same completed order.

    ``confidence`` is the share of the product's orders that hold the companion;
    ``lift`` compares it with the companion's share of all orders. An order
    counts a product once. Ties go to the smaller companion id.
    """
    completed = lines.where((F.col("order_status") == "Completed") & F.col("product_id").isNotNull())
    items = completed.select("order_id", "product_id").distinct().checkpoint()
    orders = items.select("order_id").distinct().count()
    pairs = item_pairs(items, "order_id", "product_id")
    both = pairs.select(F.col("a").alias("product_id"), F.col("b").alias("companion_id"), "together").union(pairs.select("b", "a", "together"))
    rank = F.row_number().over(Window.partitionBy("product_id").orderBy(F.col("together").desc(), "companion_id"))
    best = both.withColumn("companion_rank", rank).where(F.col("companion_rank") <= top)
    sold = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("_orders"))
    of_companion = sold.select(F.col("product_id").alias("companion_id"), F.col("_orders").alias("_companion_orders"))
    return best.join(sold, "product_id").join(of_companion, "companion_id").select(
        "product_id",
        "companion_id",
        "companion_rank",
        F.col("together").alias("orders_together"),
        (F.col("together") / F.col("_orders")).alias("confidence"),
        (F.col("together") * F.lit(float(orders)) / (F.col("_orders") * F.col("_companion_orders")).cast("double")).alias("lift"),
    )
