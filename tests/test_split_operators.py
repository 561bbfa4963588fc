"""The skew-split operators equal their one-window and brute-force definitions,
including for one key holding most rows across many time buckets."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerflow.operators.joins import asof_join
from ledgerflow.operators.versions import latest_versions, merge_into
from ledgerflow.operators.windows import previous_row_split, running_sum_split

BASE = dt.datetime(2024, 1, 1)


def _orders(spark, n=600, seed=7):
    rnd = random.Random(seed)
    data = []
    for i in range(n):
        key = 1 if rnd.random() < 0.6 else rnd.randint(2, 6)  # key 1 is hot
        ts = BASE + dt.timedelta(days=rnd.randint(0, 200), hours=rnd.choice([0, 0, 5]))
        amount = None if rnd.random() < 0.1 else round(rnd.uniform(-5, 100), 2)
        data.append((key, i, ts, amount))
    return spark.createDataFrame(data, "k long, id long, ts timestamp_ntz, amount double")


def test_previous_row_split_equals_lag(spark):
    df = _orders(spark)
    got = previous_row_split(df, "k", ["ts", "id"], ["id", "ts"], F.date_trunc("month", "ts"))
    w = Window.partitionBy("k").orderBy("ts", "id")
    want = df.select("*", F.lag("id").over(w).alias("previous_id"), F.lag("ts").over(w).alias("previous_ts"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_running_sum_split_equals_range_window(spark):
    df = _orders(spark)
    got = running_sum_split(df, "k", "ts", "amount", F.date_trunc("month", "ts"), "run")
    w = Window.partitionBy("k").orderBy("ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    want = df.select("*", F.sum("amount").over(w).alias("run"))
    a = {r.id: r.run for r in got.collect()}
    b = {r.id: r.run for r in want.collect()}
    assert a.keys() == b.keys()
    for key in a:
        assert (a[key] is None and b[key] is None) or abs(a[key] - b[key]) < 1e-6


def test_asof_join_equals_brute_force(spark):
    rnd = random.Random(3)
    prices = []
    for u in range(300):
        key = rnd.choice([1, 1, 1, 2, 3, None])
        eff = BASE + dt.timedelta(days=rnd.randint(0, 90), minutes=rnd.choice([0, 30]))
        prices.append((u, key, eff, BASE + dt.timedelta(days=rnd.randint(0, 120)), float(rnd.randint(1, 50))))
    prices.append((999, 1, prices[0][2], prices[0][3], 7.0))  # exact tie on time and receipt: id decides
    lines = [(i, rnd.choice([1, 1, 2, 3, 4, None]), BASE + dt.timedelta(days=rnd.randint(-5, 100), hours=rnd.randint(0, 23)))
             for i in range(400)]
    lines.append((1000, 1, None))
    p = spark.createDataFrame(prices, "update_id long, k long, eff timestamp_ntz, rcv timestamp_ntz, price double")
    left = spark.createDataFrame(lines, "line long, k long, t timestamp_ntz")
    got = {r.line: (r.p_price, r.p_eff) for r in
           asof_join(left, p, "k", "t", "eff", ["price"], ["rcv", "update_id"], prefix="p_").collect()}

    def best(k, t):
        cands = [x for x in prices if x[1] is not None and k is not None and t is not None and x[1] == k and x[2] <= t]
        if not cands:
            return (None, None)
        w = max(cands, key=lambda x: (x[2], x[3], x[0]))
        return (w[4], w[2])

    assert len(got) == len(lines)
    for line, k, t in lines:
        assert got[line] == best(k, t), line


def test_latest_versions_ignore_order_and_batching(spark, scratch):
    rnd = random.Random(11)
    versions = []
    for key in range(40):
        for v in range(rnd.randint(1, 4)):
            versions.append((key, v, BASE + dt.timedelta(hours=v), f"state-{key}-{v}"))
    versions += versions[:10]  # replays
    schema = "k long, v int, updated_at timestamp_ntz, s string"
    want = sorted(map(tuple, latest_versions(spark.createDataFrame(versions, schema), ["k"], ["updated_at"]).collect()))
    shuffled = versions[:]
    rnd.shuffle(shuffled)
    path = f"{scratch}/table"
    for i in range(0, len(shuffled), 25):
        merge_into(spark, path, spark.createDataFrame(shuffled[i:i + 25], schema), ["k"], ["updated_at"])
    again = merge_into(spark, path, spark.createDataFrame(shuffled[:30], schema), ["k"], ["updated_at"])
    assert sorted(map(tuple, again.collect())) == want


def test_merge_rewrites_only_touched_buckets(spark, scratch):
    import glob
    import os

    schema = "k long, updated_at timestamp_ntz, s string"
    path = f"{scratch}/table"
    first = [(k, BASE, f"v0-{k}") for k in range(500)]
    merge_into(spark, path, spark.createDataFrame(first, schema), ["k"], ["updated_at"], buckets=32)
    assert len(glob.glob(os.path.join(path, "version=00000001", "bucket=*"))) == 32
    update = [(7, BASE + dt.timedelta(hours=1), "v1-7"), (7, BASE - dt.timedelta(hours=1), "stale-7")]
    state = merge_into(spark, path, spark.createDataFrame(update, schema), ["k"], ["updated_at"], buckets=32)
    assert len(glob.glob(os.path.join(path, "version=00000002", "bucket=*"))) == 1
    got = {r.k: r.s for r in state.collect()}
    assert len(got) == 500 and got[7] == "v1-7" and got[8] == "v0-8"


def test_day_and_hour_buckets_match_plain_windows_with_a_hot_key(spark):
    df = _orders(spark, n=800, seed=5)
    w = Window.partitionBy("k").orderBy("ts", "id")
    want = sorted(map(tuple, df.select("*", F.lag("id").over(w).alias("previous_id")).collect()))
    wr = Window.partitionBy("k").orderBy("ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ref = {r.id: r.run for r in df.select("id", F.sum("amount").over(wr).alias("run")).collect()}
    for unit in ("day", "hour"):
        got = previous_row_split(df, "k", ["ts", "id"], ["id"], F.date_trunc(unit, "ts"))
        assert sorted(map(tuple, got.collect())) == want
        for r in running_sum_split(df, "k", "ts", "amount", F.date_trunc(unit, "ts"), "run").collect():
            assert (r.run is None and ref[r.id] is None) or abs(r.run - ref[r.id]) < 1e-6


def test_asof_join_is_the_same_for_every_bucket_unit(spark):
    rnd = random.Random(9)
    prices = [(u, rnd.choice([1, 1, 1, 2]), BASE + dt.timedelta(hours=rnd.randint(0, 2000)),
               BASE + dt.timedelta(hours=rnd.randint(0, 3000)), float(u)) for u in range(200)]
    lines = [(i, rnd.choice([1, 1, 1, 1, 2, 3]), BASE + dt.timedelta(hours=rnd.randint(-10, 2500))) for i in range(500)]
    p = spark.createDataFrame(prices, "update_id long, k long, eff timestamp_ntz, rcv timestamp_ntz, price double")
    left = spark.createDataFrame(lines, "line long, k long, t timestamp_ntz")
    args = dict(key="k", left_time="t", right_time="eff", right_values=["price"], right_order=["rcv", "update_id"])
    by_month, by_hour = (sorted(map(tuple, asof_join(left, p, bucket=unit, **args).collect()), key=repr)
                         for unit in ("month", "hour"))
    assert by_month == by_hour


def test_merge_reads_only_touched_buckets(spark, scratch):
    import glob

    schema = "k long, day date, updated_at timestamp_ntz, s string"
    path = f"{scratch}/by_day"
    d1, d2 = dt.date(2024, 5, 1), dt.date(2024, 5, 2)
    rows = [(1, d1, BASE, "a"), (2, d2, BASE, "b")]
    merge_into(spark, path, spark.createDataFrame(rows, schema), ["k"], ["updated_at"], bucket_col=F.col("day"))
    # Damage day 2's files: a merge that touches only day 1 must never open them.
    for f in glob.glob(f"{path}/version=00000001/bucket=2024-05-02/*.parquet"):
        with open(f, "wb") as out:
            out.write(b"not parquet")  # made-up corrupt file for the test
    update = spark.createDataFrame([(1, d1, BASE + dt.timedelta(hours=1), "a2")], schema)
    merge_into(spark, path, update, ["k"], ["updated_at"], bucket_col=F.col("day"))
    assert len(glob.glob(f"{path}/version=00000002/bucket=*")) == 1
    day1 = spark.read.parquet(f"{path}/version=00000002/bucket=2024-05-01")
    assert [(r.k, r.s) for r in day1.collect()] == [(1, "a2")]
