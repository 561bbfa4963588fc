"""Results that must not depend on the session's time zone, and merges of unusual batches."""

from __future__ import annotations

import pathlib

import pytest
from pyspark.sql import functions as F

from ledgerflow.jobs import customers as cj
from ledgerflow.jobs import operations as oj
from ledgerflow.jobs import sales as sj
from ledgerflow.operators import versions
from ledgerflow.operators.versions import ConcurrentMergeError, merge_into, read_current
from ledgerflow.plans.runner import run_spec
from ledgerflow.sources.files import window_filter


def rows(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("job", [sj.customer_spend_since, oj.inventory_indicators, oj.freshness_check, cj.customer_360])
def test_results_are_alike_in_every_time_zone(spark, sf001, job):
    zone, found = spark.conf.get("spark.sql.session.timeZone"), {}
    try:
        for name in ("UTC", "Asia/Tokyo", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", name)
            result = job(spark, sf001)
            sums = [F.round(F.sum(c), 2).alias(c) for c, kind in result.dtypes if kind in ("bigint", "int", "double")]
            found[name] = rows(result.agg(F.count("*"), *sums))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found["UTC"] == found["Asia/Tokyo"] == found["America/Los_Angeles"]


def test_time_window_is_pushed_to_the_scan(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/order_lines.parquet").where(window_filter("order_date", "2024-06-01", "2024-06-02"))
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(order_date,2024-06-01" in plan


def test_merge_keeps_rows_without_a_bucket_and_accepts_empty_batches(spark, scratch):
    kind = "id long, day date, v long"
    merge = lambda data: merge_into(spark, f"{scratch}/t", spark.createDataFrame(data, kind), ["id"], ["v"], bucket_col=F.col("day"))
    assert merge([]).count() == 0
    assert merge([(1, None, 1), (2, None, 1)]).count() == 2
    assert merge([(3, None, 1)]).count() == 3
    assert merge([]).count() == 3


def test_second_of_two_merges_fails_and_can_run_again(spark, scratch, monkeypatch):
    table = f"{scratch}/t"

    def merge(*data):
        return merge_into(spark, table, spark.createDataFrame(data, "id long, v long"), ["id"], ["v"], buckets=2)

    merge((1, 1), (2, 1))
    write, others = versions.write_parquet, [(1, 5), (3, 5)]

    def write_while_another_merge_commits(*args, **kwargs):
        write(*args, **kwargs)
        monkeypatch.setattr(versions, "write_parquet", write)
        merge(*others)

    monkeypatch.setattr(versions, "write_parquet", write_while_another_merge_commits)
    with pytest.raises(ConcurrentMergeError):
        merge((1, 3), (2, 3))
    assert rows(read_current(spark, table).select("id", "v")) == ["Row(id=1, v=5)", "Row(id=2, v=1)", "Row(id=3, v=5)"]
    assert rows(merge((1, 3), (2, 3))) == ["Row(id=1, v=5)", "Row(id=2, v=3)", "Row(id=3, v=5)"]
    assert not list(pathlib.Path(table).glob("_merge-*"))


def test_another_bucket_rule_is_refused(spark, scratch):
    batch = spark.createDataFrame([(1, 1)], "id long, v long")
    merge_into(spark, f"{scratch}/t", batch, ["id"], ["v"], buckets=2)
    for other in ({"buckets": 4}, {"bucket_col": F.col("id")}):
        with pytest.raises(ValueError, match="in 2, not by"):
            merge_into(spark, f"{scratch}/t", batch, ["id"], ["v"], **other)


def test_spec_without_profile_counts_its_input(spark, sf001, scratch):
    spec = {
        "sources": {"orders": {"type": "parquet", "path": f"{sf001}/order_lines.parquet"}},
        "input": "orders",
        "profile": False,
        "sinks": [{"type": "parquet", "path": f"{scratch}/out"}],
    }
    result = run_spec(spark, spec)
    assert result.status == "success", result.error
    assert result.metrics[0]["output_records"] == spark.read.parquet(f"{scratch}/out").count()
