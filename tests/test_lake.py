"""The order lake: windows, emptied days and repairs, on small rows made up for these tests."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from ledgerflow.lake.days import read_lake, repair_days, write_days

SCHEMA = "id BIGINT, at TIMESTAMP_NTZ, note STRING, other STRING"


def at(day, hour=12):
    return dt.datetime(2024, 5, day, hour)


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def stored(df):
    return sorted(map(tuple, df.drop("year", "month", "day").collect()), key=repr)


def files(path):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/**/*.parquet", recursive=True)}


@pytest.fixture()
def lake(spark, scratch):
    rows = [(1, at(1), "a", None), (2, at(1), None, "a"), (3, at(2), "b", None), (3, at(2), "b", None), (4, at(3), "c", None), (5, at(4), "d", None)]
    path = f"{scratch}/lake"
    write_days(frame(spark, rows), path, "at")
    return path


def test_repair_reports_and_reloads_only_days_that_differ(spark, lake):
    before = files(lake)
    source = frame(spark, [
        (1, at(1), "a", None), (2, at(1), "a", None),  # the NULL has changed places
        (3, at(2), "b", None),  # one of two equal rows is gone
        (4, at(3), "c", None),  # the same; day 4 is gone, day 9 is new
        (6, at(9), "", None),
    ]).checkpoint()
    report = repair_days(source, lake, "at")
    assert sorted(map(tuple, report.collect())) == [
        (dt.date(2024, 5, 1), 2, 2, 1, 1),
        (dt.date(2024, 5, 2), 2, 1, 0, 1),
        (dt.date(2024, 5, 4), 1, 0, 0, 1),
        (dt.date(2024, 5, 9), 0, 1, 1, 0),
    ]
    assert stored(read_lake(spark, lake, SCHEMA)) == stored(source)
    after = files(lake)
    assert {f for f in before if after.get(f) == before[f]} == {f for f in before if "day=3" in f}
    assert repair_days(source, lake, "at").count() == 0
    assert files(lake) == after


def test_lines_that_change_their_day_differ_on_both(spark, lake):
    rows = [tuple(r) for r in read_lake(spark, lake, SCHEMA).drop("year", "month", "day").collect()]
    moved = frame(spark, [(r[0], at(4, 13) if r[0] == 4 else r[1], *r[2:]) for r in rows]).checkpoint()
    assert sorted(map(tuple, repair_days(moved, lake, "at").collect())) == [(dt.date(2024, 5, 3), 1, 0, 0, 1), (dt.date(2024, 5, 4), 1, 2, 1, 0)]
    assert stored(read_lake(spark, lake, SCHEMA)) == stored(moved)
