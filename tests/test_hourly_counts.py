"""Hourly event counts over several runs: only days with new events are counted again."""

from __future__ import annotations

import datetime as dt
import pathlib

from ledgerflow.streaming.streams import EVENT_SCHEMA, hourly_event_counts


def _land(spark, root, *events):
    rows = [(i, dt.datetime(2024, 5, day, hour, 30), None, customer, "s", "search", None, None, None, None) for i, day, hour, customer in events]
    spark.createDataFrame(rows, EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/landing")


def _counts(spark, root):
    got = hourly_event_counts(spark, f"{root}/landing", f"{root}/state", f"{root}/checkpoint").collect()
    return {(r["window_start"].day, r["window_start"].hour): (r["events"], r["customers"], r["sessions"]) for r in got}


def test_late_events_correct_their_own_hour(spark, scratch):
    _land(spark, scratch, (1, 1, 9, 7), (2, 1, 9, 7), (3, 2, 9, None), (3, 2, 9, None))
    assert _counts(spark, scratch) == {(1, 9): (2, 1, 1), (2, 9): (1, 0, 1)}
    _land(spark, scratch, (1, 1, 9, 7), (4, 1, 9, 8), (5, 1, 23, 8))
    late = {(1, 9): (3, 2, 1), (1, 23): (1, 1, 1), (2, 9): (1, 0, 1)}
    assert _counts(spark, scratch) == late
    for table in ("events", "counts"):
        assert [p.name for p in pathlib.Path(scratch, "state", table, "version=00000002").glob("bucket=*")] == ["bucket=2024-05-01"]
    assert _counts(spark, scratch) == late
