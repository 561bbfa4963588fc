"""Properties that hold whatever the data: partitions of the input and independence
from the number of shuffle partitions."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerflow.jobs import customers as cj
from ledgerflow.jobs import sales as sj
from ledgerflow.sources.files import read_table


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_anti_and_semi_join_partition_the_customers(spark, odd):
    customers = read_table(spark, odd, "customer_master")
    lines = read_table(spark, odd, "order_lines")
    without = sj.customers_without_orders(spark, odd)
    ids = lines.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    matching = customers.join(ids, "customer_id", "left_semi")
    assert without.count() + matching.count() == customers.count()
    assert _bag(without.unionByName(matching)) == _bag(customers)


def test_range_rows_add_up(spark, odd):
    lines = read_table(spark, odd, "order_lines")
    outside = sj.range_violations_job(spark, odd).count()
    inside = lines.where(F.col("quantity").between(1, 1000)).count()
    nulls = lines.where(F.col("quantity").isNull()).count()
    assert outside + inside + nulls == lines.count()


def test_results_do_not_depend_on_shuffle_partitions(spark, odd):
    jobs = [sj.customer_lifetime_value, sj.regional_analysis, sj.customer_running_spend, sj.order_price_asof,
            cj.customer_360]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for parts in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append([_bag(job(spark, odd)) for job in jobs])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for a, b in zip(*results):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            assert all((u == v) or (isinstance(u, float) and abs(u - v) < 1e-6) for u, v in zip(x, y))


def test_sorted_reports_come_back_in_order(spark, odd):
    from ledgerflow.jobs import plans as pj

    days = [r.sale_date for r in sj.daily_sales_summary(spark, odd).collect()]
    assert days == sorted(days)
    revenue = [r.total_revenue for r in sj.product_performance(spark, odd).collect()]
    present = [v for v in revenue if v is not None]
    assert present == sorted(present, reverse=True) and revenue[: len(present)] == present
    spent = [r.total_spent for r in sj.customer_spend_since(spark, odd).collect()]
    present = [v for v in spent if v is not None]
    assert present == sorted(present, reverse=True) and spent[: len(present)] == present
    mix = pj.named_sql_transform(spark, odd, "orders.payment_mix").where("year is not null").collect()
    months = [(r.year, r.month) for r in mix]
    assert months == sorted(months)
    shares = {m: sum(r.share for r in mix if (r.year, r.month) == m and r.share is not None) for m in months}
    assert all(abs(total - 1) < 1e-9 for total in shares.values())
