"""Remove passages that already occur in an earlier document.

A *phrase* is a run of ``n`` words. Two rounds of corpus-wide totals
(``census``) confirm which phrases recur and the first document of each; every
bucket of documents then compiles the confirmed phrases that concern it into an
Aho-Corasick automaton and streams its documents through it to locate every
occurrence.
"""

from __future__ import annotations

from itertools import compress

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import census
from ledgerflow.llm.words import SPACED, grams_of, slices, texts_of, words_of
from ledgerflow.llm.worker import free

NO_ID = np.iinfo(np.int64).max
RESULT = "doc_id long, text_hash long, n_words long, n_removed long, kept string"


def _phrases(table: pa.Table, n: int):
    """Words and phrases of a bucket: text rows, word codes, first words of phrases, their codes and document ids."""
    free()
    rows, codes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for first, part in slices(texts_of(table["text"])):
        words = words_of(part, SPACED)
        rows.append(words.row + first)
        codes.append(words.code)
    row, code = np.concatenate(rows), np.concatenate(codes)
    at, gram = grams_of(row, code, n)
    ids = table["doc_id"].fill_null(NO_ID).to_numpy()
    return row, code, at, gram, ids


def _per_code(codes: np.ndarray, values: np.ndarray):
    """Pairs ordered by code, then value, and where each code starts."""
    order = np.lexsort((values, codes))
    codes, values = codes[order], values[order]
    return codes, values, np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]]) if len(codes) else np.zeros(0, np.int64)


def _automaton(phrases: np.ndarray, firsts: np.ndarray) -> ahocorasick.Automaton:
    """An automaton over texts recoded as one character per word; finding a phrase gives its first document."""
    machine, n = ahocorasick.Automaton(), phrases.shape[1]
    text = phrases.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")
    for i, first in enumerate(firsts.tolist()):
        machine.add_word(text[i * n : i * n + n], first)
    machine.make_automaton()
    return machine


def _covering(at: np.ndarray, row: np.ndarray, n: int) -> np.ndarray:
    """Of phrases starting at words ``at``, enough to cover every word that all of them cover."""
    new = np.r_[True, (at[1:] != at[:-1] + 1) | (row[at[1:]] != row[at[:-1]])]
    start = np.repeat(np.flatnonzero(new), np.diff(np.r_[np.flatnonzero(new), len(at)]))
    last = np.r_[new[1:], True]
    return ((np.arange(len(at)) - start) % n == 0) | last


def remove_repeats(docs: DataFrame, n: int = 13) -> DataFrame:
    """Cut from each document the words of every ``n``-word phrase that also starts in a document with a smaller id.

    Words are runs of anything but ASCII white space; phrases are looked up in
    the documents as given, not in what is left of them. Returns doc_id,
    text_hash (xxhash64 of the text), n_words, n_removed and ``kept``, the kept
    words joined by single spaces, one row for each row of ``docs``. A null or empty text has no words and stays
    empty. Rows without an id count as coming after all others; rows that share
    an id count as one document.
    """
    texts, shape = census.deal(docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")))

    def count(table: pa.Table) -> pa.Table:
        """In how many documents each phrase starts."""
        row, _, at, gram, ids = _phrases(table, n)
        codes, ids, starts = _per_code(census.shorten(gram, shape.bits), ids[row[at]])
        new = np.r_[True, (codes[1:] != codes[:-1]) | (ids[1:] != ids[:-1])] if len(codes) else np.zeros(0, bool)
        found = np.add.reduceat(new, starts, dtype=np.uint32) if len(codes) else np.zeros(0, np.uint32)
        return census.question(table["bucket"][0].as_py(), codes[starts], found, shape, short=True)

    def locate_first(table: pa.Table, counts: pa.Table) -> pa.Table:
        """The smallest document id here of each phrase that seems to recur."""
        row, _, at, gram, ids = _phrases(table, n)
        found = census.joined(counts.sort_by("shard")["values"], np.uint32)
        short = census.shorten(gram, shape.bits)
        recurs = found[np.searchsorted(np.unique(short), short)] > 1 if len(short) else np.zeros(0, bool)
        codes, ids, starts = _per_code(gram[recurs], ids[row[at[recurs]]])
        return census.question(table["bucket"][0].as_py(), codes[starts], ids[starts], shape)

    def cut(table: pa.Table, firsts: pa.Table) -> pa.Table:
        row, code, at, gram, ids = _phrases(table, n)
        known, first = census.answer(firsts, np.int64)
        gone = np.zeros(len(code) + 1, np.int64)
        if len(known) and len(gram):
            place = np.minimum(np.searchsorted(known, gram), len(known) - 1)
            again = (known[place] == gram) & (first[place] < ids[row[at]])
            at, place = at[again], place[again]
            if len(at):
                chosen = _covering(at, row, n)
                at, place = at[chosen], place[chosen]
                _, once = np.unique(known[place], return_index=True)
                at, place = at[once], place[once]
                phrases = code[at[:, None] + np.arange(n)]
                letters = np.unique(phrases)
                letter = np.searchsorted(letters, code)
                letter = np.where(letters[np.minimum(letter, len(letters) - 1)] == code, letter + 1, 0)
                machine = _automaton(letter[at[:, None] + np.arange(n)], first[place])
                bounds = np.searchsorted(row, np.arange(len(ids) + 1))
                for i, doc_id in enumerate(ids.tolist()):
                    a, b = bounds[i], bounds[i + 1]
                    if b - a >= n:
                        text = letter[a:b].astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")
                        ends = [end for end, earliest in machine.iter(text) if earliest < doc_id]
                        if ends:
                            ends = np.array(ends) + a + 1
                            gone[ends - n] += 1
                            np.subtract.at(gone, ends, 1)
        gone = np.cumsum(gone)[:-1] > 0
        bounds = np.searchsorted(row, np.arange(len(ids) + 1))
        lost = np.diff(np.r_[0, np.cumsum(gone)][bounds])
        kept = []
        for i, text in enumerate(table["text"].cast(pa.binary()).to_pylist()):
            words = (text or b"").split()
            kept.append(b" ".join(compress(words, (~gone[bounds[i] : bounds[i + 1]]).tolist()) if lost[i] else words))
        return pa.table(
            {
                "doc_id": table["doc_id"],
                "text_hash": table["text_hash"],
                "n_words": np.diff(bounds),
                "n_removed": lost,
                "kept": pa.array(kept, pa.binary()).cast(pa.string()),
            }
        )

    buckets = texts.groupBy("bucket")
    counts = census.answers(buckets.applyInArrow(count, census.QUESTION), shape, "add", "u4", short=True)
    recurring = buckets.cogroup(counts.groupBy("bucket")).applyInArrow(locate_first, census.QUESTION)
    firsts = census.answers(recurring, shape, "minimum", "i8")
    return buckets.cogroup(firsts.groupBy("bucket")).applyInArrow(cut, RESULT)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its words, those removed as repeats of earlier documents, and a digest of the rest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
