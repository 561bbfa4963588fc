"""Count the tokens of texts of any length, encoding long ones in overlapping chunks.

Neighbouring chunks share some text. Both encodings are cut at a boundary that
they have in common and that is proven stable: white space after another
character, where the vocabulary has no piece that reaches across. Where the
shared text holds no such boundary, or the encodings disagree behind it, the
overlap is widened.
"""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.worker import keep

#: Characters of a chunk and of the first overlap tried.
CHUNK, OVERLAP = 40_000, 200
SPACE = "▁"


class ChunkedTokenizer:
    """A sentencepiece model that counts the tokens of long texts chunk by chunk."""

    def __init__(self, path: str, chunk: int = CHUNK, overlap: int = OVERLAP):
        from sentencepiece import SentencePieceProcessor

        self.model, self.chunk, self.overlap = SentencePieceProcessor(model_file=path), chunk, overlap
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        #: No piece holds a space behind another character, so no token spans that boundary.
        self.splits = not any(SPACE in piece.lstrip(SPACE) for piece in pieces)

    def _encoded(self, text: str, start: int, end: int) -> list[tuple[int, int]]:
        """Where each token of a chunk begins in the whole text, and its id."""
        found = self.model.encode(text[start:end], return_type="offset_mapping")
        return [(start + at, token) for (at, _), token in zip(found["offsets"], found["ids"], strict=True)]

    def _boundary(self, text: str, a: list[tuple[int, int]], b: list[tuple[int, int]], low: int, high: int) -> int | None:
        """The last stable boundary in ``text[low:high]`` that is one in both encodings, with the same tokens up to the next."""
        stable = [at for at in range(low + 1, high) if text[at] == " " and not text[at - 1].isspace() and text[at - 1] != SPACE]
        for at, after in reversed(list(zip(stable, stable[1:], strict=False))):
            left, right = ([x for x in tokens if at <= x[0] < after] for tokens in (a, b))
            if left and left == right and left[0][0] == at:
                return at
        return None

    def count(self, text: str) -> int:
        """The number of tokens that encoding the whole text would give."""
        total, start, done = 0, 0, 0
        end = min(len(text), self.chunk)
        tokens = self._encoded(text, start, end)
        while end < len(text):
            overlap, cut = self.overlap, None
            while cut is None:
                start = end - overlap
                if not self.splits or start <= done:  # nothing to splice at: take more text into this chunk
                    end = min(len(text), end + max(self.chunk, end - done))
                    tokens = self._encoded(text, done + (done > 0), end)  # the model puts back the space at a boundary
                    break
                following = min(len(text), start + self.chunk + overlap)
                more = self._encoded(text, start, following)
                cut = self._boundary(text, tokens, more, start, end)
                overlap *= 2
            else:
                total += sum(done <= at < cut for at, _ in tokens)
                tokens = [x for x in more if x[0] >= cut]
                done, end = cut, following
        return total + len(tokens)

    def counts(self, texts: list[str | None]) -> list[int]:
        short = self.model.encode([t if t and len(t) <= self.chunk else "" for t in texts], num_threads=1)
        return [self.count(t) if t and len(t) > self.chunk else len(ids) for t, ids in zip(texts, short, strict=True)]


def count_tokens(docs: DataFrame, model: str) -> DataFrame:
    """doc_id, n_bytes (UTF-8) and n_tokens of each whole text; a null text has none of either.

    ``model`` is the path of a sentencepiece model that every executor can read.
    """

    def count(batches):
        for batch in batches:
            n_tokens: list[int] = []
            for at in range(0, len(batch), 500):
                n_tokens += keep(ChunkedTokenizer, model).counts(batch["text"].slice(at, 500).to_pylist())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], pa.array(n_tokens, pa.int64())], names=["doc_id", "n_bytes", "n_tokens"])

    sized = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return sized.mapInArrow(count, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens per document, and whether it exceeds a context of 4096 tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    counted = count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 4096)
