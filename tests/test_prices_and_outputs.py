"""Prices over several batches, strict partner fields, folder names of CSV output and chosen outputs; rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerflow.analytics import operations as ops
from ledgerflow.analytics.customers import customer_360
from ledgerflow.analytics.reports import validate_datasets
from ledgerflow.operators.versions import merge_into
from ledgerflow.plans.multi_output import order_analytics, resolve_flags, run_multi_output
from ledgerflow.sinks.files import read_csv_output, write_csv
from ledgerflow.sources.files import read_table

UPDATES = "update_id long, product_id long, price double, currency string, effective_at timestamp_ntz, received_at timestamp_ntz"


def update(i, product, price, day):
    return i, product, price, "usd", dt.datetime(2024, 1, day), dt.datetime(2024, 1, day)


def test_prices_don_t_depend_on_batches(spark, scratch):
    rows = [update(1, 10, 5.0, 1), update(2, 11, None, 2), update(3, 10, 6.0, 3), update(4, 12, None, 1), update(5, 12, 2.0, 1)]
    catalog = spark.createDataFrame([(10, 1.0), (20, None)], "product_id long, price double")
    expected = [(10, 6.0, "USD", 3, "update"), (11, None, "USD", None, "catalog"), (12, 2.0, "USD", 5, "update"), (20, None, "USD", None, "catalog")]
    for name, batches in {"one": [rows], "each": [[r] for r in rows], "back": [[r] for r in reversed(rows)]}.items():
        for batch in batches:
            winners = merge_into(spark, f"{scratch}/{name}", ops.winning_prices(spark.createDataFrame(batch, UPDATES)), ["product_id"], ops.PRICE_ORDER, buckets=2)
        assert sorted(map(tuple, ops.current_prices(winners, catalog).drop("effective_at").collect())) == expected


def test_an_update_without_product_stays_in_the_price_log(spark):
    log = ops.price_change_log(spark.createDataFrame([update(1, None, 5.0, 1), update(2, None, 6.0, 2), update(3, 1, 1.0, 1), update(4, 1, 2.0, 2)], UPDATES))
    assert sorted((r["update_id"], r["previous_price"], r["change_pct"]) for r in log.collect()) == [(1, None, None), (2, None, None), (3, None, None), (4, 1.0, 100.0)]


def test_partner_fields_with_a_line_break_are_refused(spark):
    fields = ("P", "r1", "2024-01-02", "SKU-1", "3", "4.50", "usd", "web", None, "f")
    broken = [fields[:1] + (f"r{i}",) + tuple(v + "\n" if k == i else v for k, v in enumerate(fields) if k > 1) for i in (2, 3, 4, 5)]
    found = {r["partner_order_ref"]: r for r in ops.parse_partner_sales(spark.createDataFrame([fields, *broken], ops.PARTNER_SCHEMA)).collect()}
    assert found["r1"]["reject_reasons"] == []
    assert [found[f"r{i}"]["reject_reasons"] for i in (2, 4, 5)] == [["bad_sale_date"], ["bad_quantity"], ["bad_amount"]]
    assert found["r3"]["product_id"] is None


def test_folder_names_keep_empty_text_and_null_apart(spark, scratch):
    rows = [(1, ""), (2, None), (3, '""'), (4, '""x'), (5, " a "), (6, '"')]
    write_csv(spark.createDataFrame(rows, "id int, place string"), scratch + "/csv", partition_by=["place"])
    assert sorted(map(tuple, read_csv_output(spark, scratch + "/csv", "id int, place string", partition_by=["place"]).collect())) == rows


def test_only_the_chosen_outputs_are_written(spark, sf001, scratch):
    tables = [read_table(spark, sf001, t) for t in ("customer_master", "order_lines", "country_regions")]
    catalog = read_table(spark, sf001, "product_catalog")
    chosen = {"order_analytics": {"type": "parquet", "partition_by": ["year"], "path": f"{scratch}/lines"}}
    assert run_multi_output(spark, *tables, scratch, catalog=catalog, outputs=chosen) == {"order_analytics": f"{scratch}/lines"}
    categories = {r[0] for r in spark.read.parquet(f"{scratch}/lines").select("catalog_category").distinct().collect()}
    assert categories == {r[0] for r in catalog.select("category").distinct().collect()} | {None}
    with pytest.raises(ValueError):
        run_multi_output(spark, *tables, scratch, outputs={"other": {}})


def test_whole_order_lines_are_shuffled_once(spark):
    columns = ("order_id long, line_no int, order_date timestamp_ntz, product_id long, product_category string, quantity int, "
               "total_amount double, order_status string, shipping_address string, updated_at timestamp_ntz")
    day = dt.datetime(2024, 1, 2)
    # Made-up lines for the test: order 1 with two versions of its first line, and order 2.
    lines = [(1, 1, day, 7, "Toys", 1, 10.0, "Completed", "a", day), (1, 1, day, 7, "Toys", 2, 20.0, "Completed", "b", day + dt.timedelta(1)),
             (1, 2, day, 8, None, 3, 5.0, "Completed", "c", day), (2, 1, day, 7, "Toys", 4, 40.0, "Pending", "d", day)]
    out = order_analytics(spark.createDataFrame(lines, columns), resolve_flags(None))
    steps = spark._jvm.PythonSQLUtils.explainString(out._jdf.queryExecution(), "formatted").split("\n\n")
    assert len([s for s in steps if ") Exchange" in s.strip().split("\n")[0] and "shipping_address" in s]) == 1
    assert sorted((r["shipping_address"], r["order_units"], r["order_amount"], r["seasonal_index"], r["is_anomaly"]) for r in out.collect()) == [
        ("b", 5, 25.0, 1.0, False), ("c", 5, 25.0, 1.0, False), ("d", 4, 40.0, 1.0, False)]


def test_a_customer_without_lines_has_no_value_and_no_orders(spark, sf001):
    customers, events = read_table(spark, sf001, "customer_master").limit(5), read_table(spark, sf001, "user_events").limit(0)
    rows = customer_360(customers, read_table(spark, sf001, "order_lines").limit(0), events, "2025-01-01").collect()
    assert {(r["lifetime_value"], r["total_orders"]) for r in rows} == {(None, 0)}
