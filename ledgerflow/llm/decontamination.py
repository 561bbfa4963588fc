"""Find and cut benchmark passages out of training documents.

A generalised suffix automaton of the normalised benchmark items is streamed
over the documents' words. It tracks the longest run of words up to each
position that occurs in some item; where that reaches the window length, a
window of the item ends.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.automaton import SuffixAutomaton
from ledgerflow.llm.words import ALPHANUMERIC_LOWER, grams_of, slices, texts_of, words_of
from ledgerflow.llm.worker import keep

#: Bytes of benchmark text in one automaton; a larger benchmark is looked for in several passes.
PART_BYTES = 8_000_000


class ItemAutomaton(SuffixAutomaton):
    """The suffix automaton of several sequences, with the items that own each window."""

    def __init__(self, items: list[tuple[str, list[int]]], window: int):
        super().__init__(words for _, words in items)
        self.sizes = sorted({min(window, len(words)) for _, words in items if words}, reverse=True)
        self.owners: dict[tuple[int, int], set[str]] = {}
        for item, words in items:
            size = min(window, len(words))
            for end, state, longest in self.states(words):
                if longest >= size and (size == window or end == len(words) - 1):
                    self.owners.setdefault((self._holding(state, size), size), set()).add(item)

    def _holding(self, state: int, size: int) -> int:
        """The state of the last ``size`` words of a match."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def windows(self, words: list[int]):
        """The end, size and owners of every window that occurs."""
        for at, state, longest in self.states(words):
            for size in self.sizes:
                if size <= longest and (owners := self.owners.get((self._holding(state, size), size))):
                    yield at, size, owners


def _prepared(items: tuple[tuple[str, str], ...], window: int):
    """The automaton over word codes, the known words, and the known pairs of adjacent words."""
    words = words_of(texts_of(pa.array([text for _, text in items], pa.string())), ALPHANUMERIC_LOWER)
    bounds = np.searchsorted(words.row, np.arange(len(items) + 1)).tolist()
    codes = words.code.tolist()
    machine = ItemAutomaton([(item, codes[a:b]) for (item, _), a, b in zip(items, bounds, bounds[1:], strict=False)], window)
    return machine, np.unique(words.code), np.unique(grams_of(words.row, words.code, 2)[1])


def _among(codes: np.ndarray, known: np.ndarray) -> np.ndarray:
    return known[np.minimum(np.searchsorted(known, codes), len(known) - 1)] == codes if len(known) else np.zeros(len(codes), bool)


def _spans(row: np.ndarray, code: np.ndarray, known: np.ndarray, pairs: np.ndarray, least: int) -> list[tuple[int, int]]:
    """Runs of at least ``least`` words whose neighbours are also neighbours in an item."""
    starts = _among(code, known) if least == 1 else np.zeros(len(code), bool)
    at, pair = grams_of(row, code, 2)
    linked = np.zeros(len(code) + 1, bool)
    linked[at[_among(pair, pairs)]] = True
    edge = np.diff(np.r_[False, linked].astype(np.int8))
    runs = np.stack([np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) + 1], 1) if len(code) else np.zeros((0, 2), np.int64)
    spans = [(a, b) for a, b in runs.tolist() if b - a >= least]
    for a, b in spans:
        starts[a:b] = False
    return spans + [(i, i + 1) for i in np.flatnonzero(starts).tolist()]


FOUND = "text_hash long, n_words long, n_hit long, item_ids array<string>, kept string"


def find_items(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Mark the words of each document that lie inside a window of a benchmark item.

    Words are runs of letters, digits and characters beyond ASCII, in lower case
    (A-Z). A window is ``window`` consecutive words of an item; a shorter item is
    one window. Returns one row for each row of ``docs``: doc_id,
    text_hash (xxhash64 of the text), n_words,
    n_hit, the sorted distinct item_ids found, and ``kept``, the text without
    the marked spans, null where nothing is marked. Null or empty texts and
    items have no words; an item without an id goes by the empty id.
    """
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // PART_BYTES + 1
    found = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"), F.lit(None).cast("binary").alias("hit"), F.expr("array()").cast("array<string>").alias("item_ids"))
    for part in range(parts):
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).where("text is not null")
        chosen = chosen.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text").distinct()
        mark = _marker(tuple(sorted(map(tuple, chosen.collect()))), window)
        if part < parts - 1:  # stored, so that a task holds one automaton at a time
            found = found.mapInArrow(mark, found.schema).checkpoint()
    return found.mapInArrow(lambda batches: _cut(mark(batches)), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {FOUND}")


def _marker(items: tuple[tuple[str, str], ...], window: int):
    def mark(batches):
        machine, known, pairs = keep(_prepared, items, window)
        least = min(machine.sizes, default=window)
        for batch in batches:
            hits, owners = batch["hit"].to_pylist(), batch["item_ids"].to_pylist()
            for first, part in slices(texts_of(batch["text"])):
                words = words_of(part, ALPHANUMERIC_LOWER)
                heads = np.searchsorted(words.row, np.arange(len(part.bounds)))
                for a, b in _spans(words.row, words.code, known, pairs, least):
                    doc = int(words.row[a])
                    for end, size, names in machine.windows(words.code[a:b].tolist()):
                        if hits[first + doc] is None or isinstance(hits[first + doc], bytes):
                            hits[first + doc] = bytearray(hits[first + doc] or heads[doc + 1] - heads[doc])
                        last = a + end + 1 - int(heads[doc])
                        hits[first + doc][last - size : last] = b"\1" * size
                        owners[first + doc] = sorted({*owners[first + doc], *names})
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text"], batch["text_hash"], pa.array([h and bytes(h) for h in hits], pa.binary()), pa.array(owners, pa.list_(pa.string()))], names=batch.schema.names
            )

    return mark


def _cut(batches):
    """Count the words and marks of each text, and drop the marked spans."""
    for batch in batches:
        n_words, n_hit, kept = [], [], [None] * len(batch)
        hits = batch["hit"].to_pylist()
        for first, part in slices(texts_of(batch["text"])):
            words = words_of(part, ALPHANUMERIC_LOWER)
            heads = np.searchsorted(words.row, np.arange(len(part.bounds)))
            n_words += np.diff(heads).tolist()
            for i in range(len(part.bounds) - 1):
                hit = hits[first + i]
                n_hit.append(hit.count(1) if hit else 0)
                if hit:
                    edge = np.diff(np.r_[0, np.frombuffer(hit, np.uint8), 0].astype(np.int8))
                    starts, ends = np.flatnonzero(edge == 1) + heads[i], np.flatnonzero(edge == -1) + heads[i] - 1
                    text, at, left = part.data, int(part.bounds[i]), []
                    for a, b in zip(words.start[starts].tolist(), words.end[ends].tolist(), strict=True):
                        left.append(text[at:a].tobytes())
                        at = b
                    kept[first + i] = b"".join([*left, text[at : int(part.bounds[i + 1])].tobytes()])
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["text_hash"], pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()), batch["item_ids"], pa.array(kept, pa.binary()).cast(pa.string())],
            names=["doc_id", "text_hash", "n_words", "n_hit", "item_ids", "kept"],
        )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the words inside benchmark windows, and a digest of the items found."""
    docs, items = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return find_items(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
