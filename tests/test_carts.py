"""The cart list over several runs: late, repeated and reordered deliveries give the same list."""

from __future__ import annotations

import datetime as dt

from ledgerflow.streaming.carts import update_carts
from ledgerflow.streaming.streams import EVENT_SCHEMA

NOON = dt.datetime(2024, 5, 1, 12)


def _event(event_id, hours, kind, customer=1, product=1):
    at = NOON + dt.timedelta(hours=hours)
    return (event_id, at, at, customer, f"s{event_id}", kind, product, None, None, None)


def _land(spark, folder, events):
    spark.createDataFrame(events, EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _carts(spark, root, as_of):
    got = update_carts(spark, f"{root}/landing", f"{root}/carts", f"{root}/checkpoint", as_of)
    return {(r["customer_id"], r["product_id"]): (r["event_type"], r["event_id"]) for r in got.collect()}


def test_runs_pick_up_where_the_last_one_ended(spark, scratch):
    landing = f"{scratch}/landing"
    _land(spark, landing, [
        _event(1, -5, "add_to_cart"), _event(2, -4, "purchase"), _event(3, -4, "add_to_cart", product=2),
        _event(4, 1, "remove_from_cart", product=2), _event(5, 2, "add_to_cart", product=2),
        _event(6, -1, "add_to_cart", customer=None), _event(7, -1, "page_view", product=3),
    ])
    first = {(1, 1): ("purchase", 2), (1, 2): ("add_to_cart", 3)}
    assert _carts(spark, scratch, NOON) == first
    assert _carts(spark, scratch, NOON) == first  # nothing new has landed
    _land(spark, landing, [_event(1, -5, "add_to_cart"), _event(8, -4.5, "add_to_cart"), _event(9, -4, "purchase", product=2)])
    # The late add doesn't bring the bought product back; of events at one time the higher id counts.
    assert _carts(spark, scratch, NOON) == {(1, 1): ("purchase", 2), (1, 2): ("purchase", 9)}
    # What lay ahead of the earlier runs counts once its time has come, event by event.
    assert _carts(spark, scratch, NOON + dt.timedelta(hours=1.5))[1, 2] == ("remove_from_cart", 4)
    assert _carts(spark, scratch, NOON + dt.timedelta(hours=3))[1, 2] == ("add_to_cart", 5)


def test_nothing_but_other_events(spark, scratch):
    _land(spark, f"{scratch}/landing", [_event(1, -1, "search")])
    assert _carts(spark, scratch, NOON) == {}
