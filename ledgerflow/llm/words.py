"""Words and word n-grams of many texts at once, as NumPy arrays over Arrow buffers.

A text column is scanned as one run of bytes. Every word gets a 64-bit code that
depends only on its bytes, and every n-gram a 64-bit code that depends only on
its words, so codes can be compared between tasks and machines.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Odd multipliers, so that their powers have inverses modulo 2**64.
BYTE_BASE, WORD_BASE = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F
MASK = 2**64 - 1
#: Bytes of text looked at in one go; bounds the size of the working arrays.
SLICE_BYTES = 1_000_000
#: Powers of each base that a worker keeps: enough for a slice.
KEPT_POWERS = 1 << 20


def byte_table(separator, lower: bool = True) -> np.ndarray:
    """For each byte 0 if ``separator(byte)``, else a number of its own; A-Z as a-z if ``lower``."""
    table, n = np.zeros(256, np.uint8), 0
    for b in range(256):
        if not separator(b):
            n += 1
            table[b] = n
    if lower:
        table[65:91] = table[97:123]
    return table


def is_space(b: int) -> bool:
    return b == 0x20 or 0x09 <= b <= 0x0D


#: Words are runs of anything but ASCII white space.
SPACED = byte_table(is_space, lower=False)
SPACED_LOWER = byte_table(is_space)
#: Words are runs of ASCII letters, digits and all characters beyond ASCII.
ALPHANUMERIC_LOWER = byte_table(lambda b: b < 128 and not chr(b).isalnum())


@lru_cache(maxsize=2)
def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i for i < n, modulo 2**64."""
    out = []
    for b in (base, pow(base, -1, 2**64)):
        p = np.ones(n, np.uint64)
        done = 1
        while done < n:
            more = min(done, n - done)
            p[done : done + more] = p[:more] * np.uint64(pow(b, done, 2**64))
            done += more
        out.append(p)
    return out[0], out[1]


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(base, KEPT_POWERS) if n <= KEPT_POWERS else _powers.__wrapped__(base, n)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of every bit over all 64 bits."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def codes_of(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A code for each of the runs ``data[start:end]``; values of 0 don't count."""
    up, down = powers(BYTE_BASE, len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * up[: len(data)], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start])


class Texts(NamedTuple):
    """Texts as bytes: text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray


def texts_of(column: pa.Array | pa.ChunkedArray) -> Texts:
    """The bytes of a string column; a null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    if isinstance(column, pa.ChunkedArray):  # more than an Arrow string array can hold
        column = pa.concat_arrays([c.cast(pa.large_string()) for c in column.chunks])
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, at, data = column.buffers()
    if not len(column):
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    bounds = np.frombuffer(at, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data is not None else np.zeros(0, np.uint8)
    return Texts(data, bounds - bounds[0])


def slices(texts: Texts, size: int = SLICE_BYTES) -> Iterator[tuple[int, Texts]]:
    """Whole texts in groups of about ``size`` bytes, each with the row of its first text."""
    first, n = 0, len(texts.bounds) - 1
    while first < n:
        last = int(np.searchsorted(texts.bounds, texts.bounds[first] + size, "right")) - 1
        last = min(max(last, first + 1), n)
        at = texts.bounds[first : last + 1]
        yield first, Texts(texts.data[at[0] : at[-1]], at - at[0])
        first = last


class Words(NamedTuple):
    """For each word its text's row, its first byte, the byte after its last, and its code."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    code: np.ndarray


def words_of(texts: Texts, table: np.ndarray) -> Words:
    """All words of the texts, in order; no word spans two texts."""
    data = table[texts.data]
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = data != 0
    first = inside[:-1].copy()
    first[1:] &= ~inside[:-2]
    heads = texts.bounds[:-1][np.diff(texts.bounds) > 0]
    first[heads] = inside[heads]
    last = inside[:-1] & ~inside[1:]
    tails = texts.bounds[1:][np.diff(texts.bounds) > 0] - 1
    last[tails] = inside[tails]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(np.searchsorted(texts.bounds, start, "right") - 1, start, end, codes_of(data, start, end))


def grams_of(row: np.ndarray, code: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The index of the first word and the code of every run of ``n`` words in one text."""
    if len(code) < n:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    up, down = powers(WORD_BASE, len(code) + 1)
    sums = np.zeros(len(code) + 1, np.uint64)
    np.cumsum(code * up[: len(code)], out=sums[1:])
    at = np.flatnonzero(row[: len(row) - n + 1] == row[n - 1 :])
    return at, mix((sums[at + n] - sums[at]) * down[at])
