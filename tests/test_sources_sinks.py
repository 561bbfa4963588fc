"""Readers, writers and spec plumbing."""

from __future__ import annotations

import glob
import os

import pytest
from ledgerflow.runtime import resolve_placeholders
from ledgerflow.sinks.files import read_csv_output, write_csv
from ledgerflow.sources.files import read_source, register_catalog


def test_csv_round_trip_keeps_delimiters_quotes_breaks_nulls_and_spaces(spark, scratch):
    # Made-up text values for the test, including awkward characters.
    rows = [(1, 'a;b, "quoted"', "line1\nline2"), (2, "", None), (3, "  padded  ", "x")]
    df = spark.createDataFrame(rows, "id int, a string, b string")
    for delimiter in (",", ";", "|"):
        path = f"{scratch}/out_{ord(delimiter)}"
        write_csv(df, path, delimiter=delimiter)
        back = read_csv_output(spark, path, "id int, a string, b string", delimiter=delimiter)
        assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_placeholders_come_from_environment():
    env = {"DB_USER": "etl", "DB_PASS": "s3cret"}  # made-up credentials for the test
    spec = {"url": "jdbc:postgresql://db/${DB_USER}", "options": {"password": "${DB_PASS}"}}
    assert resolve_placeholders(spec, env) == {"url": "jdbc:postgresql://db/etl", "options": {"password": "s3cret"}}
    with pytest.raises(KeyError):
        resolve_placeholders("${NOT_SET_ANYWHERE_12345}", {})


def test_catalog_reads_every_format_and_rejects_unknown(spark, sf001, scratch):
    spark.read.parquet(f"{sf001}/country_regions.parquet").write.json(f"{scratch}/regions_json")
    spark.read.parquet(f"{sf001}/country_regions.parquet").write.option("header", True).csv(f"{scratch}/regions_csv")
    frames = register_catalog(spark, {
        "regions_parquet": {"type": "parquet", "path": f"{sf001}/country_regions.parquet"},
        "regions_jsonl": {"type": "jsonl", "path": f"{scratch}/regions_json"},
        "regions_csv": {"type": "csv", "path": f"{scratch}/regions_csv",
                        "schema": {"country": "string", "region": "string", "iso_code": "string"}},
    })
    counts = {k: v.count() for k, v in frames.items()}
    assert len(set(counts.values())) == 1
    assert spark.sql("SELECT COUNT(*) FROM regions_csv").first()[0] == counts["regions_csv"]
    with pytest.raises(ValueError):
        read_source(spark, {"type": "xml", "path": "x"})


def test_lineage_columns(spark, sf001):
    from ledgerflow.jobs.operations import lineage_stamped_orders

    r = lineage_stamped_orders(spark, sf001, "orders", "run-7").select("source_name", "source_file", "run_id").distinct()
    assert [tuple(x) for x in r.collect()] == [("orders", "order_lines.parquet", "run-7")]
