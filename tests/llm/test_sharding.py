"""Balanced shards, on small rows made up for these tests."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from ledgerflow.llm import sharding
from ledgerflow.llm.sharding import balance, document_shards, place, write_shards


def totals(rows, measures):
    found = defaultdict(lambda: [0] * (len(measures) + 1))
    for r in rows:
        for i, m in enumerate(measures):
            found[r["shard"]][i] += r[m] or 0
        found[r["shard"]][-1] += 1
    return np.array([found[s] for s in sorted(found)], float)


@pytest.fixture(scope="module")
def rows(spark):
    """Sizes and tokens that don't go together; a third of all rows are copies of one text; odd rows with nulls."""
    pick = random.Random(1)
    made = [(i, f"text {i // 2}", pick.choice((10, 100, 1000)), pick.randint(1, 500), "a", 7) for i in range(6000)]
    made += [(10_000 + i, "the same", 40, 10, "b", 8) for i in range(3000)]
    made += [(None, None, None, None, None, None), (1, None, 5, None, "c", 9), (1, None, 5, None, "c", 9)]
    return spark.createDataFrame(made, "doc_id long, text string, size long, tokens int, shard string, slot int")


def test_all_measures_are_balanced_and_copies_stay_together(spark, rows, monkeypatch, scratch):
    monkeypatch.setattr(sharding, "NUMBERED_ROWS", 50)
    balanced = balance(rows, 10, ("size", "tokens"), "text").checkpoint()
    found = balanced.collect()
    assert sorted(((r["doc_id"], r["text"], r["size"]) for r in found), key=repr) == sorted(((r["doc_id"], r["text"], r["size"]) for r in rows.collect()), key=repr)
    sums = totals(found, ("size", "tokens"))
    assert len(sums) == 10 and np.abs(sums / sums.mean(0) - 1).max() < 0.02
    slots, shards = defaultdict(list), defaultdict(set)
    for r in found:
        slots[r["shard"]].append(r["slot"])
        shards[r["text"]].add(r["shard"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for text, s in shards.items() if text != "the same")
    assert len(shards["the same"]) == 10  # a third of the rows is too much for one shard

    write_shards(balanced, f"{scratch}/shards")
    assert spark.read.parquet(f"{scratch}/shards/shard=3").count() == len(slots[3])


def test_items_go_where_they_fit_best():
    loads = np.array([[0.9, 0.1], [0.1, 0.9], [0.8, 0.05], [0.05, 0.8]])
    where = place(loads, 2)
    assert where[0] != where[2] and where[1] != where[3]
    assert place(np.zeros((0, 2)), 3).tolist() == []


def test_few_and_no_rows(spark, rows):
    assert balance(rows.limit(0), 4, ("size",), "text").count() == 0
    assert [(r["shard"], r["slot"]) for r in balance(rows.limit(1), 4, ("size",), "text").collect()] == [(0, 0)]


def test_document_shards(spark, data_root):
    folder = f"{data_root}/sf0.01"
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = document_shards(spark, folder).collect()
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in found} == {i: (len(t) + 16, zlib.crc32(t)) for i, t in texts.items()}
    assert len(found) == len(texts) and {r["law"] for r in found} == {"bytes"} and {r["grown_shard"] for r in found} == {None}
    sums = totals(found, ("size", "tokens"))
    assert len(sums) == 40 and np.abs(sums / sums.mean(0) - 1).max() < 0.06
