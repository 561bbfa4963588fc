"""The corpus-wide exchange gives the same totals, and sends arrays in proportion to the text, however many steps it takes."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import census, ppm, set_join, substring_dedup


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts that share words and passages."""
    pick = random.Random(9)
    words = [f"w{pick.randrange(300)}" for _ in range(9000)]
    rows = [(i, " ".join(words[a : a + pick.randint(5, 90)])) for i, a in enumerate(pick.choices(range(8900), k=400))]
    return spark.createDataFrame([*rows, (1000, None), (1001, ""), (7, rows[7][1])], "doc_id long, text string").checkpoint()


def small(monkeypatch, step=2, bucket=1000, codes=100):
    monkeypatch.setattr(census, "STEP", step)
    monkeypatch.setattr(census, "BUCKET_BYTES", bucket)
    monkeypatch.setattr(census, "SHARD_CODES", codes)


@pytest.mark.parametrize("operator", [
    lambda docs: substring_dedup.remove_repeats(docs, 5),
    lambda docs: set_join.similar_sets(docs, 2, 30),
    lambda docs: ppm.score_texts(docs, F.col("doc_id") % 5 == 1).withColumns({c: F.round(c, 6) for c in ("base_score", "score")}),
], ids=["repeats", "similar sets", "scores"])
def test_results_don_t_depend_on_the_steps(docs, monkeypatch, operator):
    expected = sorted(map(tuple, operator(docs).collect()), key=repr)
    small(monkeypatch)
    assert census.deal(docs).shape.buckets > 4**2  # three levels
    assert sorted(map(tuple, operator(docs).collect()), key=repr) == expected


def asking(shape):
    """A question of 200 made-up codes for each bucket."""

    def ask(table: pa.Table) -> pa.Table:
        bucket = table["id"][0].as_py()
        codes = np.unique(np.random.default_rng(bucket).integers(0, 2**64, 200, np.uint64))
        return census.question(bucket, codes, np.ones(len(codes), np.int64), shape)

    return ask


def test_arrays_sent_grow_with_the_text(spark):
    sent = {}
    for buckets in (60, 240):
        shape = census.Shape(bits=(buckets // 4).bit_length(), buckets=buckets, step=2)
        asked = spark.range(buckets).groupBy("id").applyInArrow(asking(shape), census.QUESTION)
        sent[buckets] = asked.count()
        values = np.concatenate([np.frombuffer(r["values"], "i8") for r in census.answers(asked, shape, "add", "i8").collect()])
        assert (values == 1).all() and len(values) == 200 * buckets
    assert sent == {60: 240, 240: 960}
