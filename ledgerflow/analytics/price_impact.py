"""How demand answered price changes: units sold per day under each price."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import wall_time
from ledgerflow.operators.joins import asof_join
from ledgerflow.operators.versions import latest_versions
from ledgerflow.operators.windows import previous_row_split


def _with_previous(df: DataFrame, carry: list[str]) -> DataFrame:
    return previous_row_split(df, "product_id", ["valid_from"], carry, F.date_trunc("month", "valid_from"))


def price_periods(updates: DataFrame, as_of) -> DataFrame:
    """The stretches of time in which a product's price and currency stay the same.

    Of updates that take effect at the same time, the latest received counts, then
    the highest id. Updates that repeat the price in force start no new period, and
    those without a product, a price or a time are ignored. Periods end where the
    next one starts (``valid_to`` is exclusive), the last one at ``as_of``.
    """
    usable = F.col("price").isNotNull() & F.col("product_id").isNotNull() & (F.col("effective_at") < wall_time(as_of))
    in_force = latest_versions(updates.where(usable), ["product_id", "effective_at"], ["received_at", "update_id"]).select(
        "product_id", F.col("effective_at").alias("valid_from"), "price", F.upper("currency").alias("currency"), F.lit(False).alias("_end")
    )
    seen = _with_previous(in_force, ["valid_from", "price", "currency"])
    same = F.col("price").eqNullSafe(F.col("previous_price")) & F.col("currency").eqNullSafe(F.col("previous_currency"))
    changes = seen.where(F.col("previous_valid_from").isNull() | ~same).select(*in_force.columns)
    # A last row per product at as_of closes its last period, so each period is what lies between a row and the next.
    ends = changes.select("product_id").distinct().select(
        "product_id", wall_time(as_of).alias("valid_from"), F.lit(None).cast("double").alias("price"),
        F.lit(None).cast("string").alias("currency"), F.lit(True).alias("_end"),
    )
    bounds = _with_previous(changes.union(ends), ["valid_from", "price", "currency"])
    return bounds.where(F.col("previous_valid_from").isNotNull()).select(
        "product_id", F.col("previous_valid_from").alias("valid_from"), F.col("valid_from").alias("valid_to"),
        F.col("previous_price").alias("price"), F.col("previous_currency").alias("currency"),
    )


def _change_pct(new: str, old: str):
    return F.when(F.col(old) != 0, (F.col(new) - F.col(old)) * 100.0 / F.col(old))


def price_change_impact(updates: DataFrame, current_lines: DataFrame, as_of) -> DataFrame:
    """Units sold per day in every price period, with the changes against the period before.

    Completed lines count in the period that their order time falls in. Changes are in
    percent and NULL for a product's first period or where the old value is 0; the
    change of price is also NULL when the currency changed.
    """
    periods = price_periods(updates, as_of).checkpoint()
    sold = current_lines.where((F.col("order_status") == "Completed") & (F.col("order_date") < wall_time(as_of)))
    sold = sold.groupBy("product_id", "order_date").agg(F.sum("quantity").alias("_units"))
    per_period = asof_join(sold, periods.select("product_id", "valid_from"), "product_id", "order_date", "valid_from", []).groupBy(
        "product_id", "valid_from"
    ).agg(F.sum("_units").alias("_units"))
    seconds = (F.col("valid_to") - F.col("valid_from")).cast("interval second").cast("decimal(18,6)").cast("double")
    units = F.coalesce(F.col("_units"), F.lit(0))
    rated = periods.join(per_period, ["product_id", "valid_from"], "left").select(
        *periods.columns, units.alias("units"), (units / (seconds / 86400.0)).alias("units_per_day")
    )
    out = _with_previous(rated, ["price", "currency", "units_per_day"])
    one_currency = F.col("currency").eqNullSafe(F.col("previous_currency"))
    return out.select(
        *rated.columns,
        F.when(one_currency, _change_pct("price", "previous_price")).alias("price_change_pct"),
        _change_pct("units_per_day", "previous_units_per_day").alias("demand_change_pct"),
    )
