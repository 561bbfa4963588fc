"""Cut tokenised documents into pieces and pack the pieces into training sequences.

Packing follows the sum-of-squares rule: a piece goes where it makes the sum of
the squared numbers of open sequences per residual gap smallest, which keeps
gaps of every size at hand, so that later pieces find one that they fill.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.worker import keep

#: Tokens of a training sequence, and about how many pieces are packed by one task.
CAPACITY, LOT = 2048, 40_000
#: How byte-level tokenizers split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = "doc_id {}, piece int, start long, length long, ids binary"


def _byte_of() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others as the characters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _encoders(path: str):
    """The tokenizer, the special strings it knows, and, if its merges rank by id, a faster encoder for its vocabulary."""
    import tiktoken
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    spec = json.loads(tokenizer.to_str())
    special = [t["content"] for t in spec["added_tokens"]]
    model, split = spec["model"], spec["pre_tokenizer"] or {}
    if model["type"] != "BPE" or spec["normalizer"] or split != {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}:
        return tokenizer, special, None
    ids = [model["vocab"]["".join(pair)] for pair in model["merges"]]
    if ids != sorted(ids) or model["ignore_merges"]:
        return tokenizer, special, None
    byte = _byte_of()
    ranks = {bytes(map(byte.__getitem__, piece)): i for piece, i in model["vocab"].items() if piece not in special}
    return tokenizer, special, tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def encode(texts: list[str | None], path: str) -> list[bytes]:
    """The token ids of each text, as little-endian unsigned 32-bit numbers; a null text has none.

    ``path`` is a tokenizer file of the tokenizers library, whose ids these are.
    Texts that hold one of its special strings are encoded by the library itself.
    """
    tokenizer, special, fast = keep(_encoders, path)
    out = []
    for text in texts:
        text = text or ""
        if fast is None or any(s in text for s in special):
            ids = tokenizer.encode(text, add_special_tokens=False).ids
        else:
            ids = fast.encode_ordinary(text)
        out.append(np.array(ids, "<u4").tobytes())
    return out


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """The token ids of each text and ``end_id``, cut into pieces of ``capacity`` where they are more.

    Returns doc_id, piece, start (ids before the piece), length and ids
    (little-endian unsigned 32-bit numbers). The first piece takes what is left
    over. A null or empty text is one piece of ``end_id`` alone.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches):
        for batch in batches:
            rows, pieces, starts, ids = [], [], [], []
            for row, tokens in enumerate(encode(batch["text"].to_pylist(), tokenizer)):
                tokens += end
                n = len(tokens) // 4
                at = [0, *range(n % capacity or capacity, n, capacity), n]
                rows += [row] * (len(at) - 1)
                pieces += range(len(at) - 1)
                starts += at[:-1]
                ids += [tokens[4 * a : 4 * b] for a, b in zip(at, at[1:], strict=False)]
            length = pa.array([len(x) // 4 for x in ids], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()), length, pa.array(ids, pa.binary())],
                names=["doc_id", "piece", "start", "length", "ids"],
            )

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES.format(docs.schema["doc_id"].dataType.simpleString()))


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and offset of each piece, long pieces first, by the sum-of-squares rule."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    count = np.zeros(capacity + 1, np.int64)  # open sequences by residual gap
    open_: list[list[int]] = [[] for _ in range(capacity + 1)]
    made = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        gaps = np.flatnonzero(count[size:]) + size
        if len(gaps):
            # Moving one sequence from gap g to g - size changes the sum by 2 * (count[g - size] - count[g] + 1).
            left = count[gaps - size]
            left[gaps == size] = -1  # a full sequence is no longer open
            gap = int(gaps[np.argmin(left - count[gaps])])
            count[gap] -= 1
            which = open_[gap].pop()
        else:
            gap, which = capacity, made
            made += 1
        sequence[i], offset[i] = which, capacity - gap
        if gap > size:
            count[gap - size] += 1
            open_[gap - size].append(which)
    return sequence, offset


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give each piece (``length`` up to ``capacity``) a sequence_id and its offset there.

    Sequences have no gaps between pieces. Pieces are dealt at random into lots,
    each packed by one task from the lengths alone; other columns are kept as they are, but for earlier
    sequence_id and offset, which are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset").checkpoint()
    lots = pieces.count() // LOT + 1
    # The rows are stored by now, so their numbers stay the same when a task runs again.
    pieces = pieces.withColumn("_row", F.monotonically_increasing_id())
    dealt = pieces.select("_row", "length", F.pmod(F.xxhash64("_row"), F.lit(lots)).alias("_lot"))

    def fill(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("_row", "ascending")])
        sequence, offset = place(table["length"].to_numpy(), capacity)
        first = table["_lot"][0].as_py() << 32
        return pa.table({"_row": table["_row"], "sequence_id": sequence + first, "offset": offset})

    places = dealt.groupBy("_lot").applyInArrow(fill, "_row long, sequence_id long, offset long")
    return pieces.join(places, "_row").drop("_row")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    pieces = token_pieces(spark.read.parquet(f"{data_dir}/documents.parquet"), default_tokenizer())
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
