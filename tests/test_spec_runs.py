"""Spec runs: the fixed order of enrichment, split windows, declared checks, own times and reports; all rows are made up."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from ledgerflow.jobs import plans
from ledgerflow.operators.enrichment import enrich
from ledgerflow.operators.windows import apply_windows
from ledgerflow.plans.runner import run_spec, validate_spec


@pytest.fixture(scope="module")
def visits(spark):
    """Half of all rows belong to one customer; some have no customer or no time."""
    pick = random.Random(1)
    rows = [(pick.choice((1, 1, 1, 2, 3, None)), dt.datetime(2024, 1, pick.randint(1, 9), pick.randint(0, 3)), pick.randint(1, 9)) for _ in range(400)]
    return spark.createDataFrame(rows + [(1, None, 5), (1, None, None)], "who long, at timestamp_ntz, n int").checkpoint()


def test_split_windows_equal_plain_ones(visits):
    rules = [{"column_name": "seq", "function": "rank", "partition_by": ["who"], "order_by": ["at"]}]
    split = apply_windows(visits, [rules[0] | {"split_by": "day"}, {"column_name": "total", "function": "sum", "column": "n", "partition_by": ["who"], "whole_partition": True}])
    totals = {r["who"]: r["total"] for r in visits.groupBy("who").agg(F.sum("n").alias("total")).collect()}
    expected = [(*r, totals[r["who"]]) for r in apply_windows(visits, rules).collect()]
    assert sorted(map(tuple, split.collect()), key=repr) == sorted(expected, key=repr)
    with pytest.raises(ValueError):
        apply_windows(visits, [rules[0] | {"split_by": "day", "function": "lag"}])


def test_enrichment_derives_then_windows_then_joins(spark, visits):
    people = spark.createDataFrame([(1, "a"), (1, "b")], "who long, name string")
    rules = {  # declared the other way round
        "joins": [{"reference": people, "on": ["who"]}],
        "window_functions": [{"column_name": "rows", "function": "count", "column": "double_n", "partition_by": ["n"], "whole_partition": True}],
        "calculated_columns": {"double_n": "n * 2", "more": "double_n + 1"},
    }
    found = enrich(visits, rules)
    per_n = {r["n"]: r["c"] for r in visits.groupBy("n").agg(F.count("n").alias("c")).collect()}
    rows = found.collect()
    assert len(rows) == 2 * visits.where("who = 1").count()
    assert all(r["rows"] == per_n[r["n"]] and (r["n"] is None or r["more"] == 2 * r["n"] + 1) for r in rows)
    with pytest.raises(ValueError):
        enrich(visits, {"calculated": {}})


def spec_of(visits, folder, **changes):
    visits.write.mode("overwrite").parquet(f"{folder}/visits")
    visits.select("who").where("who < 3").distinct().write.mode("overwrite").parquet(f"{folder}/people")
    return {
        "sources": {"visits": {"path": f"{folder}/visits"}, "people": {"path": f"{folder}/people"}},
        "input": "visits",
        "steps": [{"op": "filter", "condition": "n > 2"}, {"op": "derive", "columns": {"text": "concat('x', n)"}}],
        "checks": [
            {"type": "null_tolerance", "limits": {"who": 0.5, "at": 0.0}},
            {"type": "format", "patterns": {"text": "^x[3-8]$"}},
            {"type": "reference", "of": "input", "rules": {"known": {"foreign_key": "who", "reference": "people", "primary_key": "who"}}},
        ],
        "sinks": [{"type": "parquet", "path": f"{folder}/out"}],
    } | changes


@pytest.mark.parametrize("timed", [False, True])
def test_reports_hold_all_declared_checks_and_counts(spark, visits, scratch, timed):
    result = run_spec(spark, spec_of(visits, scratch, time_stages=timed), report_path=f"{scratch}/reports")
    assert result.status == "success", result.error
    rows = visits.collect()
    kept = [r for r in rows if (r["n"] or 0) > 2]
    figures = {(r["section"], r["item"], r["metric"]): r for r in spark.read.parquet(f"{scratch}/reports").collect()}
    assert figures["check", "who", "null_tolerance value"]["value"] == sum(r["who"] is None for r in kept) / len(kept)
    assert figures["check", "at", "null_tolerance passed"]["value"] == 0
    assert figures["check", "text", "format matching"]["value"] == sum(r["n"] < 9 for r in kept)
    assert figures["check", "known", "reference missing_references"]["value"] == sum(r["who"] not in (1, 2) for r in rows)
    assert [(m["stage"], m["input_records"], m["output_records"]) for m in result.metrics] == [
        ("extract", len(rows), len(rows)), ("clean", len(rows), len(kept)), ("enrich", len(kept), len(kept)), ("load", len(kept), len(kept))]
    times = [m["duration_seconds"] for m in result.metrics]
    assert (len(set(times)) == 4 and all(t > 0 for t in times)) if timed else times[:3] == [None] * 3


def test_unknown_references_are_refused_before_any_job(spark, visits, scratch):
    rules = {"known": {"foreign_key": "who", "reference": "nobody", "primary_key": "who"}}
    with pytest.raises(ValueError, match="nobody"):
        validate_spec(spec_of(visits, scratch, checks=[{"type": "reference", "rules": rules}]))
    with pytest.raises(ValueError, match="nobody"):
        validate_spec(spec_of(visits, scratch, steps=[{"op": "enrich", "rules": {"joins": [{"reference": "nobody", "on": ["who"]}]}}]))


def test_order_enrichment_appends_its_report(spark, sf001, scratch):
    plans.order_enrichment_run(spark, sf001, f"{scratch}/out", f"{scratch}/reports")
    sections = {(r["section"], r["status"]) for r in spark.read.parquet(f"{scratch}/reports").collect()}
    assert sections == {("quality", "success"), ("check", "success"), ("performance", "success")}
