"""Fill-in-the-middle examples against a plain Python version, on small rows made up for these tests."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from ledgerflow.llm.fill_in_middle import MARKERS, fill_in_middle, middle_examples, restore

SCHEMA = "doc_id long, text string, n string, form string, output string"  # extra columns named like the results


def expected(doc_id, text, percent=90, suffix_first=20):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(m in text for m in MARKERS) or h[2] % 100 >= percent:
        return doc_id, len(units), "plain", None, None, text
    if h[3] % 100 < suffix_first:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def rows():
    texts = [None, "", " ", "a", "one word\nand\r\n more", "$1 \\E \\Q {2} (x)", "é𝒳ß 漢字", "<P", "<<S>", "has <M> in it", "tail <", "> head", "x\u0000y", "Ab9-" * 50_000]
    found = [(i, text) for i, text in enumerate(texts * 6)]
    return found + [found[4], found[4], (4, "another text"), (None, "no id"), (-7, "below zero")]


def test_examples_equal_a_plain_version_and_restore_every_text(spark):
    docs = spark.createDataFrame([(i, text, "x", "y", "z") for i, text in rows()], SCHEMA)
    made = fill_in_middle(docs).withColumn("back", restore(F.col("output"), F.col("form"))).collect()
    key = repr
    assert sorted((tuple(r)[:-1] for r in made), key=key) == sorted((expected(*r) for r in rows()), key=key)
    assert sorted(r["back"] for r in made) == sorted(text or "" for _, text in rows())
    assert {r["form"] for r in made} == {"plain", "psm", "spm"}


def test_other_markers_and_shares(spark):
    docs = spark.createDataFrame([(i, f"text {i} costs $5") for i in range(40)], "doc_id long, text string")
    markers = ("[$1]", "\\s", "|m|")
    made = fill_in_middle(docs, percent=100, suffix_first=50, markers=markers)
    made = made.withColumn("back", restore(F.col("output"), F.col("form"), markers)).collect()
    assert all(r["back"] == f"text {r['doc_id']} costs $5" and all(m in r["output"] for m in markers) for r in made)
    assert {r["form"] for r in made} == {"psm", "spm"}


def test_empty_table_gives_no_rows(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_digests_of_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    found = middle_examples(spark, folder).collect()
    assert len(found) == len(texts)
    for row in found:
        want = expected(row["doc_id"], texts[row["doc_id"]])
        assert tuple(row) == (*want[:5], digest(want[5]), digest(texts[row["doc_id"]] or ""))
