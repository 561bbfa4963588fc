"""Vector codes against a plain Python version, on small vectors made up for these tests."""

from __future__ import annotations

import hashlib
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import vector_codes
from ledgerflow.llm.vector_codes import compress, digest, embedding_codes

SCHEMA = "vec_id long, embedding array<float>, label int, home string"  # an extra column named like an internal one


def expected(rows, parts=16, entries=64, rounds=2):
    """Codes and errors by (id, label), and the codebooks, one part at a time."""
    kept = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (r[0] is None, r[0], r[1]))
    width = len(kept[0][1]) // parts
    found = [(i, label, [], []) for i, _, label in kept]
    books = []
    for p in range(parts):
        members = [v[p * width : (p + 1) * width] for _, v, _ in kept]
        book = members[:entries]

        def nearest(m, book):
            return min((sum((a - b) ** 2 for a, b in zip(m, e, strict=True)), k) for k, e in enumerate(book))

        for _ in range(rounds):
            groups = defaultdict(list)
            for m in members:
                groups[nearest(m, book)[1]].append(m)
            book = [[sum(c) // len(groups[k]) for c in zip(*groups[k], strict=True)] if k in groups else e for k, e in enumerate(book)]
        for row, m in zip(found, members, strict=True):
            error, k = nearest(m, book)
            row[2].append(k)
            row[3].append(error)
        books.append(book)
    return [(i, label, bytes(code), sum(error)) for i, label, code, error in found], books


def made_up(n, length, seed=5):
    pick = random.Random(seed)
    rows = [(i * 3 % 1001, [pick.choice((pick.gauss(0, 1), 0.5, -0.25)) for _ in range(length)], pick.choice((None, 1, 2))) for i in range(n)]
    rows += [(2000 + i, rows[7][1], 1) for i in range(n // 2)]  # a third of all vectors are equal
    odd = [(None, rows[3][1], None), (3000, None, 1), (3001, [], 1), (3002, [None] + [0.0] * (length - 1), 1), rows[0], rows[0], (rows[0][0], rows[1][1], 2)]
    return rows + odd + [(-5, [math.nan] + [0.0] * (length - 1), 1), (-4, [0.0] * (length - 1) + [-math.inf], 1)]


@pytest.mark.parametrize(("parts", "entries", "rounds", "owned"), [(16, 64, 2, 500_000), (4, 7, 4, 10), (8, 200, 0, 50)])
def test_codes_equal_a_plain_version(spark, monkeypatch, parts, entries, rounds, owned):
    monkeypatch.setattr(vector_codes, "OWNED", owned)
    rows = made_up(120, 32)
    docs = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(3)
    found, books = compress(docs, parts=parts, entries=entries, rounds=rounds)
    codes, plain_books = expected([(i, v and [None if x is None else float(x) for x in v], label) for i, v, label in rows], parts, entries, rounds)
    assert books.tolist() == plain_books
    assert sorted(((r["id"], r["label"], bytes(r["code"]), r["error"]) for r in found.collect()), key=repr) == sorted(codes, key=repr)


def test_only_parts_that_change_entry_are_shuffled_again(spark):
    vectors = spark.createDataFrame([(i, [float(i % 5)] * 4, 1) for i in range(500)], "vec_id long, embedding array<float>, label int")
    settled = []
    original = vector_codes._settled
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(vector_codes, "_settled", lambda blocks, salts: settled.append(blocks) or original(blocks, salts))
        compress(vectors, parts=2, entries=5, rounds=3)
    moved = [b.where("position is not null").agg(F.coalesce(F.sum(F.length("rows") / 2), F.lit(0))).first()[0] for b in settled]
    assert moved == [1000, 0, 0]  # the first entries are right already


def test_odd_inputs(spark):
    schema = "vec_id long, embedding array<double>, label string"
    none = compress(spark.createDataFrame([(1, None, "a")], schema))
    assert none.rows.count() == 0 and none.codebooks.shape == (16, 0, 0)
    with pytest.raises(ValueError, match="equal parts"):
        compress(spark.createDataFrame([(1, [1.0] * 5, "a")], schema))
    with pytest.raises(ValueError, match="must stay below"):
        compress(spark.createDataFrame([(1, [1e30] * 16, "a")], schema))
    with pytest.raises(Exception, match="must have 16 components"):
        compress(spark.createDataFrame([(1, [1.0] * 16, "a"), (2, [1.0] * 32, "a")], schema), entries=1)


def test_embeddings(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = [(r["vec_id"], r["embedding"], r["label"]) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    codes, books = expected(rows)
    by_label = defaultdict(int)
    for _, label, _, error in codes:
        by_label[label] += error
    books = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    assert sorted(map(tuple, embedding_codes(spark, folder).collect())) == sorted((i, code.hex(), error, by_label[label], books) for i, label, code, error in codes)
    assert digest(vector_codes.np.array([[[1, -2]]])) == hashlib.sha256(b"1,-2").hexdigest()
