"""Reruns, restarts, approximations, plan shape and failure reporting of the jobs."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerflow.analytics import reports
from ledgerflow.jobs import customers as cj
from ledgerflow.jobs import operations as oj
from ledgerflow.jobs import plans as pj
from ledgerflow.jobs import quality as qj
from ledgerflow.jobs import sales as sj
from ledgerflow.plans.runner import run_spec, validate_spec
from ledgerflow.sources.files import read_table
from ledgerflow.streaming import streams

# ---------------------------------------------------------------- reruns and restarts


def test_incremental_filter_reaches_the_scan(spark, sf001, scratch):
    src = f"{sf001}/order_lines.parquet"
    from ledgerflow.sources.files import window_filter

    plan = _plan(spark.read.parquet(src).where(window_filter("order_date", "2024-12-31", "2025-01-01")))
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date" in plan


def _land(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(path)


def test_event_dedup_stream_restart_adds_no_duplicates(spark, scratch):
    t = dt.datetime(2024, 11, 1, 10)
    schema = streams.EVENT_SCHEMA
    # Made-up behaviour events for the test: a redelivery, then a late event in a later file.
    e1 = (1, t, t, 7, "s1", "page_view", None, "/", "Mobile ", None)
    e2 = (2, t, t, None, "s2", "search", None, "/q", "desktop", '{"q":"x"}')
    landing = f"{scratch}/landing"
    _land(spark, [e1, e2, e1], schema, f"{landing}/batch1")
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    src = f"{landing}/*"
    assert streams.dedup_events(spark, src, out, ckpt).count() == 2
    late = (3, t - dt.timedelta(days=20), t + dt.timedelta(days=1), 7, "s1", "purchase", 5, "/p", "mobile", None)
    _land(spark, [e2, late], schema, f"{landing}/batch2")
    res = streams.dedup_events(spark, src, out, ckpt)
    assert sorted(r.event_id for r in res.collect()) == [1, 2, 3]
    res = streams.dedup_events(spark, src, out, ckpt)  # restart with nothing new
    assert res.count() == 3


def test_event_ingest_keeps_repeats_but_never_a_file_twice(spark, scratch):
    t = dt.datetime(2024, 11, 1, 10)
    # Made-up behaviour events for the test.
    e1 = (1, t, t, 7, "s1", "product_view", 40001, "/p", " Mobile ", None)
    landing = f"{scratch}/landing"
    _land(spark, [e1, e1], streams.EVENT_SCHEMA, f"{landing}/a")
    catalog = spark.createDataFrame([(40001, "Toys")], "product_id long, category string")
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    first = streams.ingest_events(spark, f"{landing}/*", catalog, out, ckpt)
    assert [(r.device, r.category, str(r.event_date)) for r in first.collect()] == [("mobile", "Toys", "2024-11-01")] * 2
    again = streams.ingest_events(spark, f"{landing}/*", catalog, out, ckpt)
    assert again.count() == 2


def test_daily_sales_stream_late_row_updates_only_its_day(spark, scratch):
    d1, d2 = dt.datetime(2024, 5, 1, 9), dt.datetime(2024, 5, 2, 9)
    schema = streams.ORDER_LINE_STREAM_SCHEMA

    def line(order, cust, when, amount, status="Completed"):
        return (order, 1, cust, when, 1, "c", "p", 1, 1.0, amount, status, "a", "card", when)

    landing = f"{scratch}/landing"
    _land(spark, [line(1, 10, d1, 5.0), line(2, 11, d2, 7.0), line(3, 12, d2, 1.0, "completed")], schema, f"{landing}/1")
    updates, ckpt = f"{scratch}/updates", f"{scratch}/ckpt"
    first = {r.sale_date: tuple(r)[1:] for r in streams.daily_sales_stream(spark, f"{landing}/*", updates, ckpt).collect()}
    assert first == {dt.date(2024, 5, 1): (1, 5.0, 5.0, 1), dt.date(2024, 5, 2): (1, 7.0, 7.0, 1)}
    _land(spark, [line(4, 10, d1, 3.0), line(5, None, d1, None)], schema, f"{landing}/2")  # late rows for day 1
    second = {r.sale_date: tuple(r)[1:] for r in streams.daily_sales_stream(spark, f"{landing}/*", updates, ckpt).collect()}
    assert second[dt.date(2024, 5, 1)] == (3, 8.0, 4.0, 1)
    assert second[dt.date(2024, 5, 2)] == first[dt.date(2024, 5, 2)]
    third = {r.sale_date: tuple(r)[1:] for r in streams.daily_sales_stream(spark, f"{landing}/*", updates, ckpt).collect()}
    assert third == second


# ---------------------------------------------------------------- approximations


def test_approx_distinct_within_five_percent(spark, sf001):
    approx = {r.sale_date: (r.approx_unique_customers, r.total_orders)
              for r in sj.approx_daily_unique_customers(spark, sf001).collect()}
    exact = {r.sale_date: (r.unique_customers, r.total_orders) for r in sj.daily_sales_summary(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for day, (est, orders) in approx.items():
        true, true_orders = exact[day]
        assert orders == true_orders
        assert abs(est - true) <= 0.05 * true


def _rank_ok(values, got, q):
    values = sorted(values)
    n = len(values)
    lo = sum(1 for v in values if v < got)
    hi = sum(1 for v in values if v <= got)
    return got in values and (lo - 0.01 * n <= q * n <= hi + 0.01 * n)


def test_percentiles_within_rank_error(spark, sf001):
    lines = read_table(spark, sf001, "order_lines").where(
        (F.col("order_status") == "Completed") & F.col("total_amount").isNotNull()
    )
    groups = {}
    for r in lines.select("product_category", "total_amount").collect():
        groups.setdefault(r[0], []).append(r[1])
    for r in sj.order_value_percentiles(spark, sf001).collect():
        vals = groups[r.product_category]
        assert r.line_count == len(vals)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, got, q), (r.product_category, q)


def test_latency_percentiles_within_rank_error(spark, sf001):
    logs = read_table(spark, sf001, "app_logs").where(F.col("duration_ms").isNotNull()).dropDuplicates(["log_id"])
    groups = {}
    for r in logs.select("service", F.to_date("logged_at").alias("d"), "duration_ms").collect():
        groups.setdefault((r[0], r[1]), []).append(r[2])
    out = oj.log_latency_percentiles(spark, sf001).collect()
    assert len(out) == len(groups)
    for r in out:
        vals = groups[(r.service, r.log_date)]
        assert r.requests == len(vals)
        for q, got in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert _rank_ok(vals, got, q)


# ---------------------------------------------------------------- plan shape


def _plan(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_catalog_join_broadcasts_and_never_shuffles_lines(spark, sf001):
    plan = _plan(sj.order_lines_with_product(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(cj.active_customers(spark, sf001))
    assert "GreaterThanOrEqual(last_active" in plan
    plan = _plan(sj.daily_sales_summary(spark, sf001))
    assert "EqualTo(order_status,Completed)" in plan
    assert "ReadSchema: struct<order_id:bigint,customer_id:bigint,order_date:timestamp_ntz,total_amount:double,order_status:string>" in plan


def test_no_python_evaluation_in_query_plans(spark, sf001):
    jobs = [sj.daily_sales_summary, sj.customer_lifetime_value, sj.order_price_asof, sj.customer_running_spend,
            cj.customer_360, oj.price_change_log, qj.data_quality_report_frame, oj.partner_sales_daily_summary]
    for job in jobs:
        plan = _plan(job(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__


def test_quality_report_scans_each_table_once(spark, sf001):
    plan = _plan(qj.data_quality_report_frame(spark, sf001))
    assert plan.count("order_lines.parquet]") == 1
    assert plan.count("customer_master.parquet]") == 1


def test_inventory_turnover_scans_once_and_prunes_columns(spark, sf001):
    plan = _plan(oj.inventory_turnover(spark, sf001))
    assert plan.count("stock_snapshots.parquet]") == 1
    assert plan.count("order_lines.parquet]") == 1
    assert "reorder_point" not in plan and "reserved" not in plan


# ---------------------------------------------------------------- specs, SQL and failures


def test_spec_validation_rejects_before_running():
    base = {"sources": {"a": {"type": "parquet", "path": "/nowhere"}}, "input": "a"}
    with pytest.raises(ValueError):
        validate_spec({**base, "steps": [{"op": "explode_everything"}]})
    with pytest.raises(ValueError):
        validate_spec({**base, "sinks": [{"type": "ftp", "path": "x"}]})
    with pytest.raises(ValueError):
        validate_spec({**base, "input": "b"})
    with pytest.raises(ValueError):
        validate_spec({**base, "sources": {"a": {"type": "xml", "path": "x"}}, "sinks": [{"type": "parquet", "mode": "merge", "path": "x"}]})


def test_failed_run_reports_error_and_keeps_session(spark, scratch):
    spec = {"sources": {"a": {"type": "parquet", "path": f"{scratch}/missing"}}, "input": "a",
            "sinks": [{"type": "parquet", "path": f"{scratch}/out"}]}
    result = run_spec(spark, spec)
    assert result.status == "failed" and result.error is not None
    assert "error" in result.report()
    assert spark.range(1).count() == 1


def test_dataset_validation_fails_after_writing_report(spark, sf001, scratch):
    report = f"{scratch}/report"
    with pytest.raises(reports.MissingDatasetError):
        qj.dataset_validation(spark, sf001, ["order_lines", "no_such_table"], report_path=report)
    written = spark.read.parquet(report)
    missing = written.where("dataset = 'no_such_table'").collect()
    assert len(missing) == 1 and missing[0].present is False and missing[0].total_rows is None
    present = written.where("dataset = 'order_lines'")
    assert present.count() == 14
    assert present.first().size_bytes == os.path.getsize(f"{sf001}/order_lines.parquet")


def test_multi_output_writes_four_outputs_and_honours_flags(spark, sf001, scratch):
    from ledgerflow.plans.multi_output import resolve_flags, run_multi_output

    paths = run_multi_output(
        spark, read_table(spark, sf001, "customer_master"), read_table(spark, sf001, "order_lines"),
        read_table(spark, sf001, "country_regions"), scratch,
        {"customer_enrichment": {"validate_email": False}, "daily_sales": False},
    )
    assert set(paths) == {"processed_customers", "order_analytics", "quality_report", "dashboard_data"}
    header = spark.read.option("header", True).csv(paths["processed_customers"]).columns
    assert "email_valid" not in header and "customer_age" in header
    sections = {r.section for r in spark.read.json(paths["dashboard_data"]).select("section").distinct().collect()}
    assert "daily" not in sections and "region" in sections
    with pytest.raises(ValueError):
        resolve_flags({"unknown_flag": True})


def test_multi_output_raises_when_one_output_fails(spark, sf001, scratch):
    from pyspark.errors import AnalysisException

    from ledgerflow.plans.multi_output import run_multi_output

    lines = read_table(spark, sf001, "order_lines").drop("total_amount")
    with pytest.raises(AnalysisException):
        run_multi_output(spark, read_table(spark, sf001, "customer_master"), lines,
                         read_table(spark, sf001, "country_regions"), scratch)


def test_event_dedup_keeps_events_that_land_late(spark, scratch):
    t = dt.datetime(2024, 11, 1, 10)
    # Made-up behaviour events for the test: one redelivered, one received days before its file lands.
    e1 = (1, t, t, 7, "s1", "page_view", None, "/", "mobile", None)
    e1_again = (1, t, t + dt.timedelta(hours=1), 7, "s1", "page_view", None, "/", "mobile", None)
    early = t - dt.timedelta(days=9)
    e2 = (2, early, early, 8, "s2", "search", None, "/q", "desktop", None)
    landing = f"{scratch}/landing"
    _land(spark, [e1], streams.EVENT_SCHEMA, f"{landing}/1")
    _land(spark, [e1_again], streams.EVENT_SCHEMA, f"{landing}/2")
    _land(spark, [e2], streams.EVENT_SCHEMA, f"{landing}/3")
    out = streams.dedup_events(spark, f"{landing}/*", f"{scratch}/out", f"{scratch}/ckpt",
                               max_files_per_trigger=1)
    assert sorted(r.event_id for r in out.collect()) == [1, 2]


def test_reports_over_maintained_current_table_match_recomputed(spark, odd, scratch):
    table = f"{scratch}/current_lines"
    lines = read_table(spark, odd, "order_lines")
    halves = lines.randomSplit([0.5, 0.5], seed=3)
    from ledgerflow.operators.versions import merge_into

    for part in (halves[1], halves[0], halves[1]):  # out of order, with a replay
        merge_into(spark, table, part, ["order_id", "line_no"], ["updated_at"])
    for job in (sj.order_metrics, oj.inventory_indicators, oj.inventory_turnover, sj.customer_running_spend):
        a = sorted(map(tuple, job(spark, odd).collect()), key=lambda r: repr(r[:3]))
        b = sorted(map(tuple, job(spark, odd, current_table=table).collect()), key=lambda r: repr(r[:3]))
        assert len(a) == len(b), job.__name__
        for x, y in zip(a, b):
            for u, v in zip(x, y):
                assert u == v or (isinstance(u, float) and abs(u - v) <= 1e-9 * max(1.0, abs(u))), job.__name__


def test_dataset_validation_counts_match_duckdb(spark, odd, scratch):
    from tests.oracle import duck

    con = duck(odd)
    report = qj.dataset_validation(spark, odd, report_path=f"{scratch}/report")
    got = {(r.dataset, r.column_name): (r.total_rows, r.total_columns, r.null_count) for r in report.collect()}
    for name in qj.LANDED_DATASETS:
        cols = [c[0] for c in con.execute(f"DESCRIBE {name}").fetchall()]
        total = con.execute(f"SELECT COUNT(*) FROM {name}").fetchall()[0][0]
        for c in cols:
            nulls = con.execute(f'SELECT COUNT(*) - COUNT("{c}") FROM {name}').fetchall()[0][0]
            assert got[(name, c)] == (total, len(cols), nulls), (name, c)


def _stages_of_write(spark, write, group):
    sc = spark.sparkContext
    sc.setJobGroup(group, "stage count of one write")
    try:
        write()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
        sc.setLocalProperty("spark.job.description", None)
    tracker = sc.statusTracker()
    return sum(len(tracker.getJobInfo(j).stageIds) for j in tracker.getJobIdsForGroup(group))


def test_few_folder_write_skips_the_shuffle(spark, odd, scratch):
    from ledgerflow.sinks.files import write_parquet

    df = read_table(spark, odd, "order_lines").withColumn(
        "target", F.when(F.col("quantity") > 0, F.lit("clean")).otherwise(F.lit("quarantine"))
    )
    plain = _stages_of_write(
        spark, lambda: write_parquet(df, f"{scratch}/plain", partition_by=["target"], rebalance=False), "plain-write"
    )
    rebalanced = _stages_of_write(
        spark, lambda: write_parquet(df, f"{scratch}/rebalanced", partition_by=["target"]), "rebalanced-write"
    )
    assert plain == 1 and rebalanced > 1
    assert spark.read.parquet(f"{scratch}/plain").count() == df.count()
