"""Score texts by prediction by partial matching: a byte-context model trained on the corpus.

The model is a trie of byte contexts with counts. A byte is predicted from the
longest context it was seen after; each step to a shorter context costs an
escape, estimated from how many different bytes followed the longer one, and
bytes seen there are excluded from the shorter one. Buckets of documents ask for
the probabilities of just their distinct byte runs; the runs that end in the
same context byte, and so share their shorter contexts, are estimated together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import census
from ledgerflow.llm.words import SPACED_LOWER, Texts, slices, texts_of, words_of

#: Context bytes of the longest runs.
ORDER = 4
ONE = np.uint64(8)
SCORES = "doc_id {}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def byte_runs(texts: Texts) -> np.ndarray:
    """Each byte with the ``ORDER`` before it in its text (0 before the first), as codes led by the nearest context byte."""
    data = texts.data.astype(np.uint64)
    codes = data.copy()
    since = np.arange(len(data)) - np.repeat(texts.bounds[:-1], np.diff(texts.bounds))
    for back in range(1, ORDER + 1):
        before = np.zeros_like(data)
        before[back:] = data[:-back] if len(data) > back else data[:0]
        before[since < back] = 0
        codes |= before << np.uint64(8 * (ORDER + 1 - back))
    return codes << np.uint64(8 * (7 - ORDER))


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def log_probabilities(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """log10 of the probability of each run's last byte after its context.

    ``codes`` are sorted and hold every run with the same nearest context byte;
    ``counts`` says how often each occurs in the training texts.
    """
    runs = codes >> np.uint64(8 * (7 - ORDER))
    symbol = runs & np.uint64(255)
    trained = counts > 0
    levels = []  # for each context length the pairs (context, byte) seen, and sums by context
    for order in range(ORDER + 1):
        context = runs >> np.uint64(8 * (ORDER + 1 - order)) if order else np.zeros_like(runs)
        pairs, inverse = np.unique((context << ONE | symbol)[trained], return_inverse=True)
        seen = np.bincount(inverse, counts[trained], len(pairs))
        contexts, inverse = np.unique(pairs >> ONE, return_inverse=True)
        below = np.zeros(len(contexts))
        if order > 1:
            lower = levels[-1]
            at, _ = _find(lower[0], (pairs >> np.uint64(16)) << ONE | (pairs & np.uint64(255)))
            below = np.bincount(inverse, lower[1][at], len(contexts))
        levels.append((pairs, seen, contexts, np.bincount(inverse, seen, len(contexts)), np.bincount(inverse, minlength=len(contexts)), below))
    out = np.zeros(len(runs))
    open_ = np.ones(len(runs), bool)
    out_total, out_kinds = np.zeros(len(runs)), np.zeros(len(runs))  # excluded at this level
    for order in range(ORDER, 0, -1):
        pairs, seen, contexts, total, kinds, below = levels[order]
        context = runs >> np.uint64(8 * (ORDER + 1 - order))
        at, met = _find(contexts, context)
        pair, hit = _find(pairs, context << ONE | symbol)
        met &= open_
        if not met.any():
            continue
        left, new = total[at] - out_total, kinds[at] - out_kinds
        hit &= met
        out[hit] += np.log10(seen[pair[hit]] / (left + new)[hit])
        escape = met & ~hit & (new > 0)
        out[escape] += np.log10(new[escape] / (left + new)[escape])
        open_ &= ~hit
        out_total, out_kinds = np.where(met, below[at], out_total), np.where(met, kinds[at], out_kinds)
    out[open_] -= np.log10(256 - np.minimum(out_kinds[open_], 255))
    return out


def _counted(codes: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes and the sums of their weights."""
    order = np.argsort(codes)
    codes = codes[order]
    starts = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]]) if len(codes) else np.zeros(0, np.int64)
    return codes[starts], np.add.reduceat(weights[order], starts, dtype=np.int64) if len(codes) else np.zeros(0, np.int64)


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    return _counted(np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]))


def score_texts(docs: DataFrame, held_out) -> DataFrame:
    """Score every text by a byte model and a word model learned from the rows where ``held_out`` is not true.

    Returns doc_id, held_out, n_tokens (lower-cased words and one end mark),
    n_known (tokens that occur in training texts), train_tokens, base_score (the
    smoothed word frequencies' log10 probability) and score (the byte model's).
    A null text counts as empty: its score is 0, the probability of no bytes.
    """
    held = F.coalesce(held_out, F.lit(False))
    texts, shape = census.deal(docs.select("doc_id", "text", held.alias("held_out")))
    buckets = texts.groupBy("bucket")
    ends = docs.where(~held).count()
    by_byte = shape._replace(bits=8)  # runs after the same byte share a shard
    reserved = census.reserved_codes(shape, 2)

    def word_counts(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Distinct words and how often they occur in training texts; each range has two more codes, for its totals."""
        train, parts = ~table["held_out"].to_numpy(), []
        for first, part in slices(texts_of(table["text"])):
            words = words_of(part, SPACED_LOWER)
            parts.append(_counted(words.code, train[words.row + first]))
        return _merged([*parts, (reserved, np.zeros(len(reserved), np.int64))])

    def ask_words(table: pa.Table) -> pa.Table:
        return census.question(table["bucket"][0].as_py(), *word_counts(table), shape)

    def with_totals(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Put the shard's number of words and of distinct words at its two reserved codes, its first."""
        return np.r_[counts.sum(), np.count_nonzero(counts), counts[2:]]

    def ask_runs(table: pa.Table) -> pa.Table:
        train, parts = ~table["held_out"].to_numpy(), []
        for first, part in slices(texts_of(table["text"])):
            owner = np.repeat(np.arange(len(part.bounds) - 1) + first, np.diff(part.bounds))
            parts.append(_counted(byte_runs(part), train[owner]))
        return census.question(table["bucket"][0].as_py(), *_merged(parts), by_byte)

    def score(table: pa.Table, replies: pa.Table) -> pa.Table:
        of_words = replies.filter(replies["shard"].to_numpy() >= 0)
        of_runs = replies.filter(replies["shard"].to_numpy() < 0)
        words, counts = word_counts(table)[0], census.joined(of_words.sort_by("shard")["values"], np.int64)
        totals = counts[np.searchsorted(words, reserved)].reshape(-1, 2).sum(0)
        runs, chances = census.answer(of_runs.set_column(1, "shard", pa.array(-1 - of_runs["shard"].to_numpy())), np.float64)
        n, known, base, total = (np.zeros(len(table), t) for t in (np.int64, np.int64, float, float))
        for first, part in slices(texts_of(table["text"])):
            here, size = slice(first, first + len(part.bounds) - 1), len(part.bounds) - 1
            found = words_of(part, SPACED_LOWER)
            count = counts[np.searchsorted(words, found.code)]
            n[here] = np.bincount(found.row, minlength=size)
            known[here] = np.bincount(found.row, count > 0, size)
            base[here] = np.bincount(found.row, np.log10(count + 0.5), size)
            sums = np.r_[0, np.cumsum(chances[np.searchsorted(runs, byte_runs(part))])]
            total[here] = np.diff(sums[part.bounds])
        tokens, kinds = int(totals[0]) + ends, int(totals[1]) + (ends > 0)
        base += np.log10(ends + 0.5) - (n + 1) * np.log10(tokens + 0.5 * (kinds + 1))
        return pa.table(
            {
                "doc_id": table["doc_id"],
                "held_out": table["held_out"],
                "n_tokens": n + 1,
                "n_known": known + (ends > 0),
                "train_tokens": np.full(len(table), tokens),
                "base_score": base,
                "score": total,
            }
        )

    words = census.answers(buckets.applyInArrow(ask_words, census.QUESTION), shape, "add", "i8", then=with_totals, echo=False, reserved=2)
    runs = census.answers(buckets.applyInArrow(ask_runs, census.QUESTION), by_byte, "add", "i8", then=log_probabilities, gives="f8")
    replies = words.union(runs.withColumn("shard", -1 - F.col("shard")))
    return buckets.cogroup(replies.groupBy("bucket")).applyInArrow(score, SCORES.format(docs.schema["doc_id"].dataType.simpleString()))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of all documents; a fifth of them, chosen by id, is held out of training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 5 == 1)
