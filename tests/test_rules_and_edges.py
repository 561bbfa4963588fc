"""Business rules and edge cases on small literal tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerflow.analytics import runs, sales
from ledgerflow.functions import columns as C
from ledgerflow.operators import quality, windows


def rows(df, *cols):
    return [tuple(r) for r in df.select(*cols).collect()] if cols else [tuple(r) for r in df.collect()]


def test_spend_rules_disagree_at_edges(spark):
    df = spark.createDataFrame([(500.0,), (1000.0,), (1000.01,), (None,), (0.0,), (1500.0,), (5000.0,)], "s double")
    out = rows(df.select("s", C.is_premium("s"), C.spend_tier("s"), C.spend_segment("s")).orderBy("s"))
    assert out == [
        (None, False, "Standard", None),
        (0.0, False, "Standard", "Basic"),
        (500.0, False, "Standard", "Regular"),
        (1000.0, False, "Gold", "Premium"),
        (1000.01, True, "Premium", "Premium"),
        (1500.0, True, "Premium", "Premium"),
        (5000.0, True, "Premium", "Premium"),
    ]


def test_order_size_edges(spark):
    df = spark.createDataFrame([(-5.0,), (99.99,), (100.0,), (999.99,), (1000.0,), (None,)], "a double")
    got = [r[0] for r in df.select(C.order_size("a", 100, 1000)).collect()]
    assert got == ["Small", "Small", "Medium", "Medium", "Large", None]


def test_phone_standard_forms(spark):
    # Made-up phone numbers for the test.
    df = spark.createDataFrame(
        [("(212) 555-0142",), ("+1 415.555.0117",), ("555-0199",), ("",), (None,), ("21255501423",)], "p string"
    )
    got = [r[0] for r in df.select(C.phone_standard("p")).collect()]
    assert got == ["+12125550142", "+14155550117", None, None, None, None]


def test_email_pattern_is_whole_string_and_ascii(spark):
    # Made-up addresses for the test.
    df = spark.createDataFrame(
        [("a.b@example.com",), (" a@example.com",), ("a@example.com\n",), ("ü@example.com",), ("a@b",), (None,)],
        "e string",
    )
    got = [r[0] for r in df.select(C.email_valid("e")).collect()]
    assert got == [True, False, False, False, False, False]


def test_customer_age_whole_years_example(spark):
    df = spark.createDataFrame([(dt.date(1990, 1, 1),)], "b date")
    age = df.select(C.customer_age("b", dt.date(2025, 1, 1), 365.25)).first()[0]
    assert round(age) == 35


def test_running_window_default_frame_shares_ties(spark):
    df = spark.createDataFrame([("k", 1, 1), ("k", 1, 1), ("k", 2, 2)], "k string, o int, v int")
    out = windows.apply_windows(
        df, [{"column_name": "run", "function": "sum", "column": "v", "partition_by": ["k"], "order_by": ["o"]}]
    )
    assert sorted(r[0] for r in out.select("run").collect()) == [2, 2, 4]


@pytest.mark.parametrize(
    "recency,frequency,value,segment",
    [(30, 5, 1000.0, "Champions"), (30, 5, 999.99, "Loyal Customers"), (60, 3, 499.99, "Potential Loyalists"),
     (0, 1, 9999.0, "At Risk"), (181, 9, 9999.0, "Lost"), (None, 9, 9999.0, "Lost")],
)
def test_rfm_rules_in_order(spark, recency, frequency, value, segment):
    df = spark.createDataFrame([(recency, frequency, value)], "recency int, frequency long, lifetime_value double")
    assert df.select(sales.rfm_segment()).first()[0] == segment


def test_duplicate_rows_count_nulls_as_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, None)], "a int, b string")
    prof = quality.table_profile(df, "t").first()
    assert (prof.total_rows, prof.duplicate_rows, prof.total_columns) == (3, 2, 2)


def test_completeness_threshold_edges(spark):
    five = spark.createDataFrame([(None if i < 5 else i,) for i in range(100)], "c int")
    six = spark.createDataFrame([(None if i < 6 else i,) for i in range(100)], "c int")
    assert quality.completeness(five, ["c"]).first().meets_threshold is True
    assert quality.completeness(six, ["c"]).first().meets_threshold is False


def test_range_accuracy_and_violations_add_up(spark):
    df = spark.createDataFrame([(-1,), (0,), (120,), (121,), (None,)], "age int")
    acc = quality.range_accuracy(df, {"age": {"column": "age", "min_value": 0, "max_value": 120}}).first()
    assert (acc.valid_records, acc.total_records) == (2, 5)
    assert sorted(r[0] for r in quality.range_violations(df, "age", 0, 120).collect()) == [-1, 121]


def test_referential_integrity_null_key_is_missing(spark):
    child = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    parent = spark.createDataFrame([(1,), (1,)], "k int")
    r = quality.referential_integrity(child, parent, "k", "k", "rule").first()
    assert (r.missing_references, r.total_records) == (2, 3)


def test_empty_table_gives_zero_counts_and_null_verdicts(spark):
    empty = spark.createDataFrame([], "k int, age int")
    c = quality.completeness(empty, ["k"]).first()
    assert (c.total_records, c.null_records, c.completeness_percentage, c.meets_threshold) == (0, 0, None, None)
    a = quality.range_accuracy(empty, {"r": {"column": "age", "min_value": 0, "max_value": 1}}).first()
    assert (a.total_records, a.accuracy_percentage, a.meets_threshold) == (0, None, None)
    r = quality.referential_integrity(empty, empty, "k", "k", "x").first()
    assert (r.total_records, r.missing_references, r.consistency_percentage, r.meets_threshold) == (0, 0, None, None)


def test_volume_alert_is_strict(spark):
    summary = spark.createDataFrame(
        [(1, "p", 110, 99.0, 10.0), (2, "p", 111, 99.0, 10.0), (3, "p", 100, None, 10.0)],
        "run_id long, pipeline string, total_records_processed long, average_quality_score double, "
        "total_pipeline_duration double",
    )
    alerts = runs.run_health_alerts(summary, 600, 95, 100)
    assert rows(alerts, "run_id", "alert_type") == [(2, "DATA_VOLUME_ALERT")]
    assert runs.run_health_alerts(summary, 600, 95, 0).count() == 0


def test_dataset_contract_flags_fractional_keys(spark):
    df = spark.createDataFrame([("1", "a"), ("2.5", "b"), (None, "c"), ("x", "d")], "customer_id string, first_name string")
    out = {r.expectation: (r.observed, r.passed) for r in quality.dataset_contract(df, ["first_name", "email"],
                                                                                     "customer_id").collect()}
    assert out["numeric_key"] == (2, False)
    assert out["has_column:email"] == (0, False)
    assert out["row_count"] == (4, True)


def test_outlier_flag_needs_spread(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("b", 5.0)] + [("c", float(i)) for i in range(20)] + [("c", 1000.0)],
                               "g string, v double")
    flagged = quality.flag_outliers(df, "g", "v", 3.0)
    got = {r.g: r.n for r in flagged.groupBy("g").agg(F.count_if("is_anomaly").alias("n")).collect()}
    assert got == {"a": 0, "b": 0, "c": 1}


@pytest.mark.parametrize(
    "sold_on,quantity,amount,expected",
    [
        ("2024-02-29", " 3", "1,234.50", (dt.date(2024, 2, 29), 3, "1234.50")),
        ("29/02/2024", "3.0", "$12", (dt.date(2024, 2, 29), 3, "12.00")),
        (" 2024-01-05 ", "12", "$1,000,000.5", (dt.date(2024, 1, 5), 12, "1000000.50")),
        ("2023-02-29", "1", "5", None),  # not a calendar date
        ("05-01-2024", "1", "5", None),
        ("2024-01-05", "two", "5", None),
        ("2024-01-05", "3.5", "5", None),
        ("2024-01-05", "1", "N/A", None),
        ("2024-01-05", "1", "12.345", None),
        ("2024-01-05", "1", "1,23", None),
        ("", "1", "5", None),
    ],
)
def test_partner_field_parsing(spark, sold_on, quantity, amount, expected):
    from ledgerflow.analytics.operations import PARTNER_SCHEMA, parse_partner_sales

    # Made-up partner rows for the test.
    raw = spark.createDataFrame(
        [("P1", "PO-1", sold_on, "sku-0042", quantity, amount, "usd", "Retail", None, "f.csv")], PARTNER_SCHEMA
    )
    r = parse_partner_sales(raw).first()
    if expected is None:
        assert len(r.reject_reasons) > 0
    else:
        assert r.reject_reasons == []
        assert (r.sale_date, r.quantity, str(r.amount)) == expected
        assert (r.sku, r.product_id, r.currency, r.channel) == ("SKU-0042", 42, "USD", "retail")


def test_inventory_turnover_edges(spark):
    from ledgerflow.analytics.operations import inventory_turnover

    d, t = dt.date, dt.datetime
    snaps = spark.createDataFrame(
        [
            # product 1, November: north counted twice (the second a correction), south once.
            (1, "N", d(2024, 11, 4), 100, t(2024, 11, 4, 8)),
            (1, "N", d(2024, 11, 4), 60, t(2024, 11, 6, 8)),
            (1, "N", d(2024, 11, 11), 80, t(2024, 11, 11, 8)),
            (1, "N", d(2024, 11, 11), 80, t(2024, 11, 11, 8)),
            (1, "S", d(2024, 11, 4), 30, t(2024, 11, 4, 8)),
            (1, "S", d(2024, 11, 11), -5, t(2024, 11, 11, 8)),
            # product 1, December: only invalid counts.
            (1, "N", d(2024, 12, 2), None, t(2024, 12, 2, 8)),
            # product 2, November: a zero mean.
            (2, "N", d(2024, 11, 4), 0, t(2024, 11, 4, 8)),
            (None, "N", d(2024, 11, 4), 10, t(2024, 11, 4, 8)),
        ],
        "product_id bigint, warehouse string, snapshot_date date, on_hand int, received_at timestamp_ntz",
    )
    lines = spark.createDataFrame(
        [
            (1, 4, "Completed", t(2024, 11, 20, 10)),
            (1, 3, "Completed", t(2024, 11, 30, 23)),
            (1, 9, "Cancelled", t(2024, 11, 20, 10)),
            (1, 5, "Completed", t(2024, 10, 20, 10)),
            (2, 2, "Completed", t(2024, 11, 2, 10)),
            (3, 7, "Completed", t(2024, 11, 2, 10)),
        ],
        "product_id bigint, quantity int, order_status string, order_date timestamp_ntz",
    )
    got = {(r.product_id, r.month): (r.units_sold, r.avg_on_hand, r.turnover)
           for r in inventory_turnover(lines, snaps).collect()}
    # North mean (60 + 80) / 2 = 70 plus south mean 30 (the negative count skipped).
    assert got == {
        (1, d(2024, 11, 1)): (7, 100.0, 0.07),
        (1, d(2024, 12, 1)): (0, None, None),
        (2, d(2024, 11, 1)): (2, 0.0, None),
    }
