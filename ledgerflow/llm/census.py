"""Corpus-wide totals for the word codes of each text, without a row per word.

Texts are dealt into buckets of a few megabytes. Each bucket packs its distinct
codes, with a value for each, into one array per range of codes (a *shard*);
each shard merges the arrays of all buckets and sends every bucket the merged
values of just the codes it asked about. So a code that occurs in every text
travels once per bucket, and no task ever holds more than a bucket or a shard.

A bucket sends at most ``2**STEP`` arrays. Where there are more buckets than that,
groups of them merge their arrays first, one task for each group and range, and
ask on as one, in narrower ranges; the answers come back the same way. So the
arrays sent grow with the text, and not with its square.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.worker import free

#: Bytes of text in a bucket, and about how many distinct codes a shard merges.
BUCKET_BYTES, SHARD_CODES = 4_000_000, 4_000_000
#: Buckets merged by one task, and ranges that one asks in, as a power of two.
STEP = 8
QUESTION = "bucket long, shard int, codes binary, values binary"


class Shape(NamedTuple):
    """Shards are ranges of the codes' first ``bits`` bits, reached in steps of ``step`` bits."""

    bits: int
    buckets: int
    step: int

    def known(self, level: int) -> int:
        """The bits that tell the ranges of a level apart."""
        return min(self.bits, self.step * level)


class Deal(NamedTuple):
    """``texts`` has a column ``bucket``."""

    texts: DataFrame
    shape: Shape


def deal(texts: DataFrame, by: tuple[str, ...] = ("doc_id", "text")) -> Deal:
    """Assign each row a bucket by a hash of the columns ``by``."""
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shape = Shape(max(1, int(total // 6 // SHARD_CODES).bit_length()), int(total // BUCKET_BYTES) + 1, STEP)
    return Deal(texts.withColumn("bucket", F.pmod(F.xxhash64(*by), F.lit(shape.buckets))), shape)


def question(bucket: int, codes: np.ndarray, values: np.ndarray, shape: Shape, short: bool = False, level: int = 1) -> pa.Table:
    """One row per range for sorted distinct ``codes``; ``short`` codes (see ``shorten``) travel as 32 bits if one step reaches all shards."""
    shard = codes >> np.uint64((32 + shape.bits if short else 64) - shape.known(level))
    at = np.r_[np.flatnonzero(np.r_[True, shard[1:] != shard[:-1]]), len(codes)] if len(codes) else np.zeros(1, np.int64)
    sent = codes.astype(_width(shape, short))
    cut = list(zip(at[:-1].tolist(), at[1:].tolist(), strict=True))
    return pa.table(
        {
            "bucket": pa.array([bucket] * len(cut), pa.int64()),
            "shard": pa.array(shard[at[:-1]].astype(np.int32), pa.int32()),
            "codes": pa.array([sent[a:b].tobytes() for a, b in cut], pa.binary()),
            "values": pa.array([values[a:b].tobytes() for a, b in cut], pa.binary()),
        }
    )


def _width(shape: Shape, short: bool):
    return np.uint32 if short and shape.bits <= shape.step else np.uint64


def reserved_codes(shape: Shape, n: int, level: int = 1, within: int = 0) -> np.ndarray:
    """The first ``n`` codes of every range of a level, or just of those in range ``within`` of the level before."""
    before = shape.known(level - 1)
    new = shape.known(level) - before
    ranges = (np.uint64(within) << np.uint64(new)) | np.arange(1 << new, dtype=np.uint64)
    return (ranges[:, None] << np.uint64(64 - before - new) | np.arange(n, dtype=np.uint64)).ravel()


def shorten(codes: np.ndarray, bits: int) -> np.ndarray:
    """The first ``bits`` + 32 bits of each code: enough for estimates, half the bytes to send."""
    return codes >> np.uint64(32 - bits)


def joined(column: pa.ChunkedArray, dtype) -> np.ndarray:
    """The packed arrays of a binary column, one after the other."""
    parts = [np.frombuffer(b, dtype) for b in column.to_pylist()]
    return np.concatenate(parts) if parts else np.zeros(0, dtype)


def _merge(codes: np.ndarray, values: np.ndarray, how: str):
    """Distinct codes, their merged values, and how the given codes map to them."""
    free()
    order = np.argsort(codes, kind="stable")
    ranked = codes[order]
    starts = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]])
    return ranked[starts], getattr(np, how).reduceat(values[order], starts).astype(values.dtype), order, starts


def _replied(table: pa.Table, values: np.ndarray, itemsize: int, echo: bool) -> pa.Table:
    """The rows of a question with ``values``, one per code, in place of what they asked with."""
    ends = np.cumsum([len(b) // itemsize for b in table["codes"].to_pylist()])
    packed = [part.tobytes() for part in np.split(values, ends[:-1])]
    codes = table["codes"] if echo else pa.array([b""] * len(packed), pa.binary())
    return pa.table({"bucket": table["bucket"], "shard": table["shard"], "codes": codes, "values": pa.array(packed, pa.binary())})


def answers(
    questions: DataFrame, shape: Shape, how: str, dtype: str, short: bool = False, then=None, gives: str | None = None, echo: bool = True,
    reserved: int = 0, level: int = 1,
) -> DataFrame:
    """Merge the values of equal codes over all buckets (``how``: "add" or "minimum").

    ``then`` may turn a shard's distinct codes and merged values into other values,
    of type ``gives``. It may put totals of the shard at its first ``reserved``
    codes, which buckets ask for in every range; they get the sums over the range.

    Returns the rows of the questions with the merged value of each code, in the
    order of the question. Short codes, and all codes without ``echo``, are left
    out; the bucket can derive them again.
    """
    wide, echo, gives = _width(shape, short), echo and not short, gives or dtype

    def merge(table: pa.Table) -> pa.Table:
        codes = joined(table["codes"], wide)
        distinct, merged, order, starts = _merge(codes, joined(table["values"], dtype), how)
        if then is not None:
            merged = then(distinct, merged)
        del distinct
        out = np.empty(len(codes), merged.dtype)
        out[order] = np.repeat(merged, np.diff(np.r_[starts, len(codes)]))
        return _replied(table, out, codes.itemsize, echo)

    if shape.buckets <= 1 << shape.step:
        return questions.groupBy("shard").applyInArrow(merge, QUESTION)

    narrower = shape.known(level + 1) - shape.known(level)

    def with_reserved(codes: np.ndarray, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """The codes that a group asks for, and where the reserved ones of its ranges are among them."""
        more = reserved_codes(shape, reserved, level + 1, shard) if reserved and narrower else codes[:0]
        codes = np.union1d(codes, more)
        return codes, np.searchsorted(codes, more)

    def ask_together(table: pa.Table) -> pa.Table:
        distinct, merged, _, _ = _merge(joined(table["codes"], wide), joined(table["values"], dtype), how)
        group, shard = table["group"][0].as_py(), table["shard"][0].as_py()
        if not narrower:
            return pa.table({"bucket": [group], "shard": pa.array([shard], pa.int32()), "codes": pa.array([distinct.tobytes()], pa.binary()), "values": pa.array([merged.tobytes()], pa.binary())})
        codes, _ = with_reserved(distinct, shard)
        values = np.zeros(len(codes), merged.dtype)
        values[np.searchsorted(codes, distinct)] = merged
        return question(group, codes, values, shape, short, level + 1)

    def pass_on(asked: pa.Table, found: pa.Table) -> pa.Table:
        codes = joined(asked["codes"], wide)
        known, at = with_reserved(np.unique(codes), asked["shard"][0].as_py())
        values = joined(found.sort_by("shard")["values"], gives).copy()
        if len(at):
            values[at[:reserved]] = values[at].reshape(-1, reserved).sum(0)
        return _replied(asked, values[np.searchsorted(known, codes)], codes.itemsize, echo)

    asked = questions.withColumn("group", F.shiftright("bucket", shape.step))
    fewer = shape._replace(buckets=((shape.buckets - 1) >> shape.step) + 1)
    found = answers(asked.groupBy("group", "shard").applyInArrow(ask_together, QUESTION), fewer, how, dtype, short, then, gives, False, reserved, level + 1)
    found = found.withColumn("range", F.shiftright("shard", narrower))
    return asked.groupBy("group", "shard").cogroup(found.groupBy("bucket", "range")).applyInArrow(pass_on, QUESTION)


def answer(table: pa.Table, dtype) -> tuple[np.ndarray, np.ndarray]:
    """The codes (whole ones only) and merged values that came back to a bucket, in order of the codes."""
    table = table.sort_by("shard")
    return joined(table["codes"], np.uint64), joined(table["values"], dtype)
