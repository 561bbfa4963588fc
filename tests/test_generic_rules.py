"""The generic rule operators: joins, windows, declared aggregation and spec steps."""

from __future__ import annotations

import pytest

from ledgerflow.operators.aggregates import aggregate_grouped, to_long
from ledgerflow.operators.joins import apply_joins, join_small
from ledgerflow.operators.windows import apply_windows
from ledgerflow.plans.runner import run_spec


@pytest.fixture()
def orders(spark):
    return spark.createDataFrame(
        [(1, "a", 10.0, 1), (2, "a", 20.0, 2), (3, "b", 5.0, 1), (4, None, 7.0, 3), (5, "c", None, 2)],
        "order_id int, customer string, amount double, day int",
    )


@pytest.fixture()
def customers(spark):
    return spark.createDataFrame([("a", "gold"), ("b", "basic"), ("d", "new")], "customer string, tier string")


def test_equi_joins_of_every_kind(orders, customers):
    def ids(how):
        out = apply_joins(orders, [{"reference": customers, "on": ["customer"], "how": how}])
        return sorted(r.order_id for r in out.select("order_id").collect() if r.order_id is not None)

    assert ids("inner") == [1, 2, 3]
    assert ids("left") == [1, 2, 3, 4, 5]
    assert ids("left_semi") == [1, 2, 3]
    assert ids("left_anti") == [4, 5]
    full = apply_joins(orders, [{"reference": customers, "on": ["customer"], "how": "full"}])
    assert full.count() == 6  # customer "d" has no orders


def test_condition_join_covers_range_joins(spark, orders):
    bands = spark.createDataFrame([(0.0, 10.0, "low"), (10.0, 100.0, "high")], "lo double, hi double, band string")
    out = apply_joins(orders, [{"reference": bands, "on": "l.amount >= r.lo AND l.amount < r.hi", "how": "left"}])
    got = {r.order_id: r.band for r in out.select("order_id", "band").collect()}
    assert got == {1: "high", 2: "high", 3: "low", 4: "low", 5: None}


def test_join_small_rejects_unknown_type_and_broadcasts_small_side(spark, orders, customers, scratch):
    with pytest.raises(ValueError):
        join_small(orders, customers, "customer", "sideways")
    customers.write.parquet(f"{scratch}/customers")  # a stored table has the size statistics that Spark decides by
    customers = spark.read.parquet(f"{scratch}/customers")
    plan = join_small(orders, customers, "customer", "left")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan


def test_window_rules_of_each_family(orders):
    rules = [
        {"column_name": "rn", "function": "row_number", "partition_by": ["customer"], "order_by": ["day", "order_id"]},
        {"column_name": "rk", "function": "dense_rank", "partition_by": ["customer"], "order_by": ["amount desc"]},
        {"column_name": "prev", "function": "lag", "column": "amount", "partition_by": ["customer"],
         "order_by": ["day"]},
        {"column_name": "run", "function": "sum", "column": "amount", "partition_by": ["customer"],
         "order_by": ["day"]},
    ]
    out = {r.order_id: (r.rn, r.rk, r.prev, r.run) for r in apply_windows(orders, rules).collect()}
    assert out[1] == (1, 2, None, 10.0)
    assert out[2] == (2, 1, 10.0, 30.0)
    with pytest.raises(ValueError):
        apply_windows(orders, [{"column_name": "x", "function": "rank", "partition_by": [], "order_by": ["day"]}])


def test_declared_aggregation_names_and_no_keys(orders):
    out = aggregate_grouped(orders, {"aggregations": {"amount": ["sum", "max"], "order_id": "count"}})
    assert out.columns == ["sum_amount", "max_amount", "count_order_id"]
    assert tuple(out.first()) == (42.0, 20.0, 5)
    with pytest.raises(ValueError):
        aggregate_grouped(orders, {"group_by": ["nope"], "aggregations": {"amount": "sum"}})
    with pytest.raises(ValueError):
        aggregate_grouped(orders, {"aggregations": {"amount": "median_of_medians"}})


def test_to_long_unpivots_metrics(orders):
    long = to_long(orders.where("order_id = 1"), ["order_id"], ["amount", "day"])
    assert sorted((r.metric, r.value) for r in long.collect()) == [("amount", 10.0), ("day", 1.0)]


def test_spec_runs_window_sql_and_transform_steps(spark, scratch, orders):
    orders.write.parquet(f"{scratch}/orders")
    spec = {
        "sources": {"orders": {"type": "parquet", "path": f"{scratch}/orders"}},
        "input": "orders",
        "steps": [
            {"op": "filter", "condition": "amount IS NOT NULL"},
            {"op": "window", "rules": [{"column_name": "rank_in_customer", "function": "rank",
                                        "partition_by": ["customer"], "order_by": ["amount desc"]}]},
            {"op": "sql", "query": "SELECT *, amount * :rate AS amount_eur FROM {input}", "args": {"rate": 0.5}},
            {"op": "transform", "function": lambda df: df.where("rank_in_customer = 1")},
        ],
        "sinks": [{"type": "parquet", "path": f"{scratch}/out"}],
    }
    result = run_spec(spark, spec)
    assert result.status == "success", result.error
    out = spark.read.parquet(f"{scratch}/out")
    assert sorted((r.order_id, r.amount_eur) for r in out.collect()) == [(2, 10.0), (3, 2.5), (4, 3.5)]
    stages = [m["stage"] for m in result.metrics]
    assert stages[0] == "extract" and stages[-1] == "load"
